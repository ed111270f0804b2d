"""Reports over the run log: timings, unfinished and failed actions, nesting depth, summaries.

``load_runs`` holds one row per run; ``load_actions`` holds begin rows (``end_ts`` NULL) and end
rows of nested actions, in ``seq`` order within a run. An end row repeats its begin row's
``start_ts``, which is how the two are paired. Rows written twice are identical copies and are
dropped on ``(run_id, seq)``. One run may hold a large share of all rows, so per-run sequences
are computed with a skew-safe running sum rather than a window over the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.text import concat_ordered, split_qualified_name, split_to_rows
from tablesync.operators.ordering import running_sum, with_position
from tablesync.sources.tables import read_table

PAIR = ["run_id", "action", "start_ts"]


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-log action rows, one per (run_id, seq) (a row written twice is an identical copy)."""
    return read_table(spark, data_dir, "load_actions").distinct()


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_runs")


def unfinished(rows: DataFrame) -> DataFrame:
    """Begin rows with no end row of the same run, action and start time."""
    begins = rows.where(F.col("end_ts").isNull())
    ends = rows.where(F.col("end_ts").isNotNull()).select(*PAIR).distinct()
    return begins.join(ends, PAIR, "left_anti")


def with_depth(rows: DataFrame) -> DataFrame:
    """Add ``is_end`` and ``depth``: begin rows up to this one minus end rows before it."""
    is_end = F.col("end_ts").isNotNull()
    step = F.when(is_end, F.lit(-1)).otherwise(F.lit(1))
    out = running_sum(rows.withColumn("is_end", is_end), ["run_id"], ["seq"], step, "_open")
    return out.withColumn("depth", (F.col("_open") + F.when(F.col("is_end"), 1).otherwise(0)).cast("bigint")).drop("_open")


def action_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed calls and their total time in microseconds per run and action."""
    ends = actions(spark, data_dir).where(F.col("end_ts").isNotNull())
    return ends.groupBy("run_id", "action").agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"),
        F.sum(F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("end_ts"))).cast("bigint").alias("total_us"))


def unfinished_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions that began but never ended."""
    return unfinished(actions(spark, data_dir)).select("run_id", "seq", "action", "start_ts", "comment")


def action_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run-log row with the nesting depth of its action, rebuilt from the stored rows."""
    return with_depth(actions(spark, data_dir)).select("run_id", "seq", "action", "is_end", "depth")


def runs_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load runs newest first, numbered."""
    r = runs(spark, data_dir).select("run_id", "name", "operation", "result", "start_ts", "end_ts")
    ranked = with_position(r, [F.col("start_ts").desc(), F.col("run_id").desc()], "position")
    return ranked.select("position", *r.columns)


def reject_counts_for(runs_df: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per run, reject rows under its tag entered at or after its start; 0 when none.

    Rejects are first counted per (tag, entry time), a partial aggregate that collapses a hot tag
    before the shuffle; the join to runs is then an equi-join on the tag.
    """
    per_tag = rejects.groupBy("err_tag", "entry_ts").agg(F.count(F.lit(1)).alias("_n"))
    joined = runs_df.select("run_id", "start_ts").join(
        per_tag, (F.col("err_tag") == F.col("run_id")) & (F.col("entry_ts") >= F.col("start_ts")), "left")
    return joined.groupBy("run_id").agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rejects"))


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject rows filed under each run's tag since the run began."""
    return reject_counts_for(runs(spark, data_dir), read_table(spark, data_dir, "reject_log"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per run: outcome, duration, begin/end rows, unfinished actions, deepest nesting, rejects."""
    r = runs(spark, data_dir)
    a = actions(spark, data_dir)
    counts = a.groupBy("run_id").agg(F.count_if(F.col("end_ts").isNull()).alias("begin_rows"),
                                     F.count_if(F.col("end_ts").isNotNull()).alias("end_rows"))
    open_ = unfinished(a).groupBy("run_id").agg(F.count(F.lit(1)).alias("unfinished"))
    depth = with_depth(a).groupBy("run_id").agg(F.max("depth").alias("max_depth"))
    rej = reject_counts_for(r, read_table(spark, data_dir, "reject_log"))
    out = (r.join(counts, "run_id", "left").join(open_, "run_id", "left").join(depth, "run_id", "left")
           .join(rej, "run_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select("run_id", "result",
                      F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("end_ts")).cast("bigint").alias("duration_us"),
                      *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
                        for c in ["begin_rows", "end_rows", "unfinished", "max_depth", "rejects"]])


def run_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's comma-separated key list, one row per token in order."""
    return split_to_rows(runs(spark, data_dir), "key_list", ",", "position", "token", keep=["run_id"])


def run_source_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source and target names of each run split into upper-case schema, table and link."""
    r = runs(spark, data_dir)

    def side(role: str, col: str) -> DataFrame:
        parts = split_qualified_name(F.col(col))
        return r.select("run_id", F.lit(role).alias("role"), parts["schema_name"].alias("schema_name"),
                        parts["table_name"].alias("table_name"), parts["link"].alias("link"))
    return side("source", "source_name").unionByName(side("target", "target_name"))


def run_actions_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's begin-row action names joined by ',' in log order."""
    begins = actions(spark, data_dir).where(F.col("end_ts").isNull())
    return concat_ordered(begins, ["run_id"], "action", ["seq"], ",", "actions", "n_actions")


def failed_run_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For failed or unfinished runs: error end rows and actions left open."""
    r = runs(spark, data_dir).where(F.col("result").isNull() | F.col("result").startswith("Failed")).select("run_id")
    a = actions(spark, data_dir).join(r, "run_id", "left_semi")
    errors = (a.where(F.col("end_ts").isNotNull() & F.col("comment").startswith("ERR-"))
              .select("run_id", "seq", F.lit("error").alias("kind"), "action", "comment", "start_ts"))
    opened = unfinished(a).select("run_id", "seq", F.lit("open").alias("kind"), "action", "comment", "start_ts")
    return errors.unionByName(opened)


# The column a reject message names: the identifier after its last "column", "into", "on" or
# "for" (database messages such as "cannot insert NULL into REVALDATE" and this library's
# "<check> check failed on column <name>"); a composite key keeps its commas.
REJECT_COLUMN_PATTERN = r".*\s(column|into|on|for)\s+([A-Za-z_][A-Za-z0-9_$#,]*)"


def reject_column(message):
    """The upper-cased column named in a reject message, NULL when it names none."""
    return F.upper(F.nullif(F.regexp_extract(message, REJECT_COLUMN_PATTERN, 2), F.lit("")))


def reject_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per tag, failed check and column, with the run's name and operation.

    Shows which checks and columns turn rows away in each load, and since when. Every reject row
    counts, whatever its entry time; a tag that is no run in the log (a session id, or 0) keeps
    NULL run fields. Rows are counted per (tag, check, column) first, a partial aggregate that
    collapses a tag holding a large share of the rows before the shuffle; the run names are then
    joined on the tag.
    """
    rejects = read_table(spark, data_dir, "reject_log")
    per_cause = (rejects.groupBy("err_tag", "err_code", reject_column(F.col("err_message")).alias("err_column"))
                 .agg(F.count(F.lit(1)).cast("bigint").alias("rejects"),
                      F.min("entry_ts").alias("first_entry_ts"), F.max("entry_ts").alias("last_entry_ts")))
    named = runs(spark, data_dir).select(F.col("run_id").alias("err_tag"), F.col("name").alias("run_name"),
                                         "operation")
    return (per_cause.join(named, "err_tag", "left")
            .select("err_tag", "run_name", "operation", "err_code", "err_column", "rejects",
                    "first_entry_ts", "last_entry_ts"))


# Reference SQL (DuckDB, tables as views under their names) for the run-log reports.
_ACTIONS = "(SELECT DISTINCT * FROM load_actions)"
_UNFINISHED = f"""(SELECT b.* FROM {_ACTIONS} b WHERE b.end_ts IS NULL AND NOT EXISTS (
  SELECT 1 FROM {_ACTIONS} e WHERE e.end_ts IS NOT NULL AND e.run_id = b.run_id AND e.action = b.action
  AND e.start_ts = b.start_ts))"""
_DEPTH = f"""(SELECT *, end_ts IS NOT NULL AS is_end,
  sum(CASE WHEN end_ts IS NULL THEN 1 ELSE -1 END) OVER (PARTITION BY run_id ORDER BY seq)
  + CASE WHEN end_ts IS NOT NULL THEN 1 ELSE 0 END AS depth FROM {_ACTIONS})"""
_REJECTS = """(SELECT r.run_id, count(j.err_tag) AS rejects FROM load_runs r
  LEFT JOIN reject_log j ON j.err_tag = r.run_id AND j.entry_ts >= r.start_ts GROUP BY r.run_id)"""

ACTION_TIMING_SQL = f"""
SELECT run_id, action, count(*) AS calls, sum(date_diff('microsecond', start_ts, end_ts)) AS total_us
FROM {_ACTIONS} WHERE end_ts IS NOT NULL GROUP BY run_id, action
"""

UNFINISHED_ACTIONS_SQL = f"SELECT run_id, seq, action, start_ts, comment FROM {_UNFINISHED}"

ACTION_DEPTH_SQL = f"SELECT run_id, seq, action, is_end, depth FROM {_DEPTH}"

RUNS_NEWEST_FIRST_SQL = """
SELECT row_number() OVER (ORDER BY start_ts DESC, run_id DESC) AS position, run_id, name, operation, result,
       start_ts, end_ts
FROM load_runs
"""

REJECT_COUNTS_SQL = f"SELECT * FROM {_REJECTS}"

RUN_SUMMARY_SQL = f"""
SELECT r.run_id, r.result, date_diff('microsecond', r.start_ts, r.end_ts) AS duration_us,
  (SELECT count(*) FROM {_ACTIONS} a WHERE a.run_id = r.run_id AND a.end_ts IS NULL) AS begin_rows,
  (SELECT count(*) FROM {_ACTIONS} a WHERE a.run_id = r.run_id AND a.end_ts IS NOT NULL) AS end_rows,
  (SELECT count(*) FROM {_UNFINISHED} u WHERE u.run_id = r.run_id) AS unfinished,
  coalesce((SELECT max(depth) FROM {_DEPTH} d WHERE d.run_id = r.run_id), 0) AS max_depth,
  j.rejects
FROM load_runs r JOIN {_REJECTS} j ON j.run_id = r.run_id
"""

RUN_KEY_COLUMNS_SQL = """
SELECT run_id, generate_subscripts(string_split(key_list, ','), 1) AS position,
       unnest(string_split(key_list, ',')) AS token
FROM load_runs WHERE key_list IS NOT NULL AND key_list <> ''
"""

_NAME_PARTS = """
SELECT run_id, role, CASE WHEN dot > 0 THEN u[1:dot - 1] END AS schema_name,
       CASE WHEN sign = 0 THEN u[dot + 1:] WHEN sign > dot THEN u[dot + 1:sign - 1] END AS table_name,
       CASE WHEN sign > 0 THEN u[sign:] END AS link
FROM (SELECT run_id, role, upper(name) AS u, instr(upper(name), '.') AS dot, instr(upper(name), '@') AS sign FROM ({names}))
"""

RUN_SOURCE_NAMES_SQL = _NAME_PARTS.format(names="""
SELECT run_id, 'source' AS role, source_name AS name FROM load_runs UNION ALL
SELECT run_id, 'target' AS role, target_name AS name FROM load_runs""")

RUN_ACTIONS_CONCAT_SQL = f"""
SELECT run_id, string_agg(action, ',' ORDER BY seq) AS actions, count(action) AS n_actions
FROM {_ACTIONS} WHERE end_ts IS NULL GROUP BY run_id
"""

FAILED_RUN_ACTIONS_SQL = f"""
WITH r AS (SELECT run_id FROM load_runs WHERE result IS NULL OR starts_with(result, 'Failed'))
SELECT run_id, seq, 'error' AS kind, action, comment, start_ts FROM {_ACTIONS}
WHERE run_id IN (SELECT run_id FROM r) AND end_ts IS NOT NULL AND starts_with(comment, 'ERR-')
UNION ALL
SELECT run_id, seq, 'open' AS kind, action, comment, start_ts FROM {_UNFINISHED}
WHERE run_id IN (SELECT run_id FROM r)
"""

REJECT_CAUSES_SQL = r"""
SELECT c.err_tag, r.name AS run_name, r.operation, c.err_code, c.err_column, c.rejects, c.first_entry_ts,
       c.last_entry_ts
FROM (SELECT err_tag, err_code,
             upper(nullif(regexp_extract(err_message, '.*\s(column|into|on|for)\s+([A-Za-z_][A-Za-z0-9_$#,]*)', 2), ''))
               AS err_column,
             count(*) AS rejects, min(entry_ts) AS first_entry_ts, max(entry_ts) AS last_entry_ts
      FROM reject_log GROUP BY ALL) c
LEFT JOIN load_runs r ON r.run_id = c.err_tag
"""

REFERENCE_SQL = {
    "action_timing": ACTION_TIMING_SQL,
    "unfinished_actions": UNFINISHED_ACTIONS_SQL,
    "action_depth": ACTION_DEPTH_SQL,
    "runs_newest_first": RUNS_NEWEST_FIRST_SQL,
    "reject_counts": REJECT_COUNTS_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "run_key_columns": RUN_KEY_COLUMNS_SQL,
    "run_source_names": RUN_SOURCE_NAMES_SQL,
    "run_actions_concat": RUN_ACTIONS_CONCAT_SQL,
    "failed_run_actions": FAILED_RUN_ACTIONS_SQL,
    "reject_causes": REJECT_CAUSES_SQL,
}
