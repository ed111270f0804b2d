"""Replaying a recorded load run against a working copy of the position store.

A run-log row keeps what a load was asked to do: the operation (``MERGE``, ``merge /*+ ... */``,
``DELETE NOT IN``, ...), the source and target names, the key list and the filter clause. A replay
turns that row back into a load request and runs it on a fresh copy of ``positions``, so an
operator can see what rerunning a failed or killed run would change before doing it for real.

* The mode is the operation's first word; ``DELETE`` followed by ``NOT`` is a ``NOT IN`` delete.
  Hint comments are dropped (Spark plans the join itself).
* The source name (any case, schema part ignored) names a table of the data folder or the
  latest-line-per-key view of the feed; a name with a database link cannot be read here.
* Keys are the comma list, trimmed, empty items dropped; none means the primary key.
* The filter is the clause without its leading ``WHERE`` and without the ``q.`` source alias,
  handed to Spark as a SQL predicate over the source.

The replay reports its outcome and counts as one row; a request the data cannot satisfy (an
unknown column in the filter, two source rows for one target row, ...) is reported as failed
with the error, as the original run would have been.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.load import MODES
from tablesync.operators.validate import LoadError
from tablesync.plans.feed import DEFAULT_LOAD_TS, FEED_ORDER, POSITIONS_SPEC, read_feed, read_positions
from tablesync.plans.positions import REJECT_TABLE, PositionsJob, keyed_source, next_run_id
from tablesync.sources.tables import read_table, split_qualified_name

REPLAY_SCHEMA = ("run_id bigint, operation string, mode string, source_name string, "
                 "key_columns array<string>, filter string, outcome string, inserted bigint, "
                 "updated bigint, deleted bigint, rejected bigint")

# Source names the position loads read, by table name (lower case): the raw feed, the feed reduced
# to its latest line per key, and the position table itself.
SOURCES = {
    "position_feed": lambda spark, data_dir: read_feed(spark, data_dir),
    "v_position_feed_latest": lambda spark, data_dir: keyed_source(spark, data_dir),
    "positions": lambda spark, data_dir: read_positions(spark, data_dir),
}

_HINT = re.compile(r"/\*.*?\*/", re.S)
_ALIAS = re.compile(r"\bq\.", re.I)


def request_mode(operation: str | None) -> tuple[str | None, bool]:
    """The load mode of an operation text and whether a delete is ``NOT IN``; None if no load."""
    words = _HINT.sub(" ", operation or "").upper().split()
    if not words:
        return None, False
    if words[0] == "DELETE":
        return "DELETE", words[1:2] == ["NOT"]
    return (words[0], False) if words[0] in MODES else (None, False)


def request_keys(key_list: str | None) -> list[str]:
    """The key columns of a comma list, trimmed and lower-cased, empty items dropped."""
    return [k.strip().lower() for k in (key_list or "").split(",") if k.strip()]


def request_filter(filter_text: str | None) -> str | None:
    """The filter clause as a Spark SQL predicate: no leading ``WHERE``, no ``q.`` alias."""
    text = (filter_text or "").strip()
    if text.upper().startswith("WHERE"):
        text = text[5:]
    text = _ALIAS.sub("", text).strip()
    return text or None


def replayable_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed or unfinished runs whose operation is a load and whose source is a local name."""
    runs = read_table(spark, data_dir, "load_runs")
    first_word = F.upper(F.split(F.trim(F.regexp_replace(F.col("operation"), r"/\*.*?\*/", " ")), r"\s+")[0])
    load = first_word.isin(*MODES, "DELETE")
    unfinished = F.col("result").isNull() | F.col("result").startswith("Failed")
    local = ~F.coalesce(F.col("source_name").contains("@"), F.lit(True))
    return runs.where(unfinished & load & local)


def _report(run, mode, keys, where, outcome, rep=None) -> tuple:
    counts = (rep.inserted, rep.updated, rep.deleted, rep.rejected) if rep is not None else (None,) * 4
    return (run["run_id"], run["operation"], mode, run["source_name"], keys, where, outcome, *counts)


def load_run_replay(spark: SparkSession, data_dir: str, run_id: int | None = None,
                    load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Replay one recorded run (by default the latest failed or unfinished local load) on a copy.

    Returns one row: the request as read back (mode, source, keys, filter), the outcome (``ok`` or
    the error) and the counts; no row when there is no such run.
    """
    runs = replayable_runs(spark, data_dir) if run_id is None else \
        read_table(spark, data_dir, "load_runs").where(F.col("run_id") == F.lit(run_id))
    picked = runs.orderBy(F.col("start_ts").desc_nulls_last(), F.col("run_id").desc()).limit(1).collect()
    if not picked:
        return spark.createDataFrame([], REPLAY_SCHEMA)
    run = picked[0].asDict()
    mode, not_in = request_mode(run["operation"])
    keys = request_keys(run["key_list"])
    where = request_filter(run["filter_text"])
    _, table, link = split_qualified_name((run["source_name"] or "").strip())
    if mode is None:
        row = _report(run, None, keys, where, "not a load")
    elif link is not None or table.lower() not in SOURCES:
        row = _report(run, mode, keys, where, f"source not readable here: {run['source_name']}")
    else:
        source = SOURCES[table.lower()](spark, data_dir)
        job = PositionsJob(spark, data_dir, "load_run_replay", next_run_id(spark, data_dir), load_ts)
        operation = f"DELETE {'NOT IN' if not_in else 'IN'}" if mode == "DELETE" else mode
        order = FEED_ORDER if set(FEED_ORDER) <= set(source.columns) else None

        def body():
            if mode == "DELETE":
                return job.loader.delete_data("positions", source, POSITIONS_SPEC, keys=keys or None, where=where,
                                              not_in=not_in, source_name=run["source_name"])
            return job.loader.add_data(mode, "positions", source, POSITIONS_SPEC, keys=keys or None, where=where,
                                       order_by=order, reject_table=REJECT_TABLE, run_id=job.run_id,
                                       load_ts=job.load_ts, insert_values=job.insert_values(),
                                       source_name=run["source_name"])

        try:
            rep = job.run("load_run_replay", operation, body)
            row = _report(run, mode, keys, where, "ok", rep)
        except (LoadError, AnalysisException) as exc:
            row = _report(run, mode, keys, where, f"failed: {type(exc).__name__}: {str(exc).splitlines()[0]}")
    return spark.createDataFrame([row], REPLAY_SCHEMA)

