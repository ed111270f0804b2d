"""Load jobs that keep the position store in step with the trade feed.

Each job opens a run in the run log, loads ``position_feed`` into ``positions`` in one mode,
writes rejected lines to the reject table tagged with the run id, publishes the new snapshot and
returns the resulting table. A job works in a fresh store folder under the session's checkpoint
folder; the data folder it reads from is never written.

``run_id`` defaults to one above the highest run in ``load_runs`` and ``load_ts`` to a fixed
time, so repeated runs give the same rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.times import parse_wall_time
from tablesync.operators.audit import RunLog
from tablesync.operators.load import Loader, LoadReport
from tablesync.operators.validate import RejectedRowsError, TargetSpec
from tablesync.plans.feed import (DEFAULT_LOAD_TS, FEED_KEY_SQL, FEED_LATEST_PER_KEY_SQL, FEED_ORDER, FEED_TARGET_COLUMNS,
                                  POSITIONS_SCHEMA, POSITIONS_SPEC, TYPED_FEED_SQL, first_failure_sql,
                                  feed_key, latest_per_key, read_feed)
from tablesync.session import new_work_dir
from tablesync.sources.rejects import reject_schema, stored_reject_schema
from tablesync.sources.store import TableStore
from tablesync.sources.tables import read_table, table_path

REJECT_TABLE = "err_positions"
REJECT_COLUMNS = [f.name for f in reject_schema(POSITIONS_SCHEMA).fields]


class PositionsJob:
    """A store whose ``positions`` begin with the data folder's, a run log and a loader for one run."""

    def __init__(self, spark: SparkSession, data_dir: str, job: str, run_id: int | None = None,
                 load_ts: str = DEFAULT_LOAD_TS, root: str | None = None):
        self.spark, self.data_dir = spark, data_dir
        self.store = TableStore(spark, root or new_work_dir(spark, job))
        if not self.store.exists("positions"):
            self.store.adopt("positions", table_path(data_dir, "positions"))
        self.run_id = run_id if run_id is not None else next_run_id(spark, data_dir)
        self.load_ts = load_ts
        self.run_log = RunLog(self.store)
        self.loader = Loader(self.store, self.run_log)

    def insert_values(self) -> dict:
        return {"loaded_at": self.load_ts, "load_tag": self.run_id}

    def run(self, name: str, operation: str, body) -> LoadReport:
        """Run ``body()`` inside a logged run; on error every open action is closed and it re-raises."""
        self.run_log.open_run(self.run_id, name, f"{operation} position_feed -> positions",
                              operation=operation, source_name="position_feed", target_name="positions")
        try:
            report = body()
        except Exception as exc:
            self.run_log.fail(f"{type(exc).__name__}: {exc}")
            raise
        self.run_log.close_run("Successfully completed")
        return report

    def load(self, operation: str, source: DataFrame, *, reject: bool = True, keys=None, where=None,
             source_unique: bool = False, spec: TargetSpec = POSITIONS_SPEC) -> LoadReport:
        return self.run(f"positions_{operation.lower()}", operation, lambda: self.loader.add_data(
            operation, "positions", source, spec, keys=keys, where=where, order_by=FEED_ORDER,
            reject_table=REJECT_TABLE if reject else None, run_id=self.run_id, load_ts=self.load_ts,
            insert_values=self.insert_values(), source_unique=source_unique, source_name="position_feed"))

    def positions(self) -> DataFrame:
        return self.store.read("positions")

    def rejects(self) -> DataFrame:
        if not self.store.exists(REJECT_TABLE):
            return self.spark.createDataFrame([], reject_schema(POSITIONS_SCHEMA))
        return self.store.read(REJECT_TABLE, stored_reject_schema(POSITIONS_SCHEMA)).select(*REJECT_COLUMNS)


def next_run_id(spark: SparkSession, data_dir: str) -> int:
    """One above the highest run id in the run log."""
    top = read_table(spark, data_dir, "load_runs").agg(F.max("run_id")).collect()[0][0]
    return int(top or 0) + 1


def keyed_source(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    """Latest line per key (key text as delivered), optionally after a filter on feed lines."""
    feed = read_feed(spark, data_dir)
    if where is not None:
        feed = feed.where(where)
    return latest_per_key(feed, typed_key=False).drop("arrival_ts")


def positions_insert(spark: SparkSession, data_dir: str, run_id: int | None = None,
                     load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Insert every feed line through the shared columns; lines the target cannot take are rejected.

    Lines are offered in ``(batch_no, line_no)`` order; a key already stored or inserted by an
    earlier line is a ``unique`` reject. Published by appending to the current snapshot.
    """
    job = PositionsJob(spark, data_dir, "positions_insert", run_id, load_ts)
    job.load("INSERT", read_feed(spark, data_dir))
    return job.positions()


def positions_insert_all_keys(spark: SparkSession, data_dir: str, run_id: int | None = None,
                              load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Insert the feed while the position key and the trade key both stay unique; what became of every line, and why.

    A line delivered twice is offered once. Of a unique reject, ``clash`` names the key that was held.
    """
    job = PositionsJob(spark, data_dir, "positions_insert_all_keys", run_id, load_ts)
    spec = replace(POSITIONS_SPEC, unique={"trade": ("sourcesystemuid", "tradeid")})
    lines = job.load("INSERT", read_feed(spark, data_dir).dropDuplicates(FEED_ORDER), spec=spec).staged
    return lines.select(*FEED_ORDER, F.col("_err").alias("err_code"), F.col("_clash").alias("clash"))


def positions_append(spark: SparkSession, data_dir: str, run_id: int | None = None,
                     load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Insert the whole feed with the ``APPEND`` operation, the bulk-write spelling of an insert.

    The rows, checks and rejects are those of an insert; the run is logged as an append. Both
    publish by adding files to the current snapshot, so no stored row is rewritten.
    """
    job = PositionsJob(spark, data_dir, "positions_append", run_id, load_ts)
    job.load("APPEND", read_feed(spark, data_dir))
    return job.positions()


def feed_reject_capture(spark: SparkSession, data_dir: str, run_id: int | None = None,
                        load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """The reject rows an insert of the whole feed appends: error code, offered text, run tag."""
    job = PositionsJob(spark, data_dir, "feed_reject_capture", run_id, load_ts)
    job.load("INSERT", read_feed(spark, data_dir))
    return job.rejects()


def positions_strict_insert(spark: SparkSession, data_dir: str, run_id: int | None = None,
                            load_ts: str = DEFAULT_LOAD_TS, where: str | None = None) -> DataFrame:
    """Insert with no reject table: one bad line fails the load and nothing is written.

    Returns ``positions`` after the attempt: unchanged when the load failed.
    """
    job = PositionsJob(spark, data_dir, "positions_strict_insert", run_id, load_ts)
    try:
        job.load("INSERT", read_feed(spark, data_dir), reject=False, where=where)
    except RejectedRowsError:
        pass
    return job.positions()


def positions_replace(spark: SparkSession, data_dir: str, run_id: int | None = None,
                      load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Empty positions and reload it from the feed; the new rows are staged before the overwrite."""
    job = PositionsJob(spark, data_dir, "positions_replace", run_id, load_ts)
    job.load("REPLACE", read_feed(spark, data_dir))
    return job.positions()


def positions_update(spark: SparkSession, data_dir: str, run_id: int | None = None,
                     load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Overwrite the shared non-key columns of rows whose key has a latest feed line."""
    job = PositionsJob(spark, data_dir, "positions_update", run_id, load_ts)
    job.load("UPDATE", keyed_source(spark, data_dir), source_unique=True)
    return job.positions()


def positions_merge(spark: SparkSession, data_dir: str, run_id: int | None = None,
                    load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Upsert the latest feed line per key: update matched rows, insert new keys."""
    job = PositionsJob(spark, data_dir, "positions_merge", run_id, load_ts)
    job.load("MERGE", keyed_source(spark, data_dir), source_unique=True)
    return job.positions()


def load_audit_log(spark: SparkSession, data_dir: str, run_id: int | None = None,
                   load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """The begin and end rows a merge run appends to the run log for its load action."""
    job = PositionsJob(spark, data_dir, "load_audit_log", run_id, load_ts)
    job.load("MERGE", keyed_source(spark, data_dir), source_unique=True)
    actions = job.store.read("load_actions")
    return (actions.where(F.col("action") == "Adding data: position_feed -> positions")
            .select("run_id", "seq", "action", "comment", "start_ts", "end_ts"))


def positions_load_outcomes(spark: SparkSession, data_dir: str, run_id: int | None = None,
                            load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Merge the feed with a parent check on the book; what became of every source key, and why.

    The books are those that positions named before the load.
    """
    job = PositionsJob(spark, data_dir, "positions_load_outcomes", run_id, load_ts)
    job.store.overwrite("books", job.positions().select("bookmapid").where("bookmapid IS NOT NULL").distinct())
    spec = replace(POSITIONS_SPEC, parents={"bookmapid": ("books", "bookmapid")})
    lines = job.load("MERGE", keyed_source(spark, data_dir), source_unique=True, spec=spec).staged
    outcome = F.when(F.col("_action") == "insert", "inserted").when(F.col("_action") == "update", "updated").otherwise("rejected")
    return lines.select("tradeselectpositionuid", outcome.alias("outcome"), F.col("_err").alias("err_code"),
                        F.when(F.col("_err") == "parent", F.col("bookmapid")).alias("missing_book"))


def equalize_run_log(spark: SparkSession, data_dir: str, run_id: int | None = None,
                     load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """The run-log rows of an equalize: its source size, and the begin and end of the load and its deletes."""
    job = PositionsJob(spark, data_dir, "equalize_run_log", run_id, load_ts)
    source = job.store.stage("source", keyed_source(spark, data_dir))

    def body() -> LoadReport:
        job.run_log.write_line("Source rows", f"{source.count()} rows")
        return job.loader.add_data("EQUALIZE", "positions", source, POSITIONS_SPEC, order_by=FEED_ORDER,
                                   reject_table=REJECT_TABLE, run_id=job.run_id, load_ts=job.load_ts,
                                   insert_values=job.insert_values(), source_unique=True, source_name="position_feed")

    job.run("equalize_run_log", "EQUALIZE", body)
    return job.store.read("load_actions").select("run_id", "seq", "action", "comment", "start_ts", "end_ts")


def positions_merge_keys_only(spark: SparkSession, data_dir: str, run_id: int | None = None,
                              load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Merge the distinct typed (key, revaldate) pairs under that composite key.

    No non-key column is shared, so nothing is updated: missing pairs are inserted, and a pair
    whose position key is already stored, or offered earlier (by revaldate), is a ``unique`` reject.
    """
    job = PositionsJob(spark, data_dir, "positions_merge_keys_only", run_id, load_ts)
    feed = read_feed(spark, data_dir)
    key = feed_key()
    day = parse_wall_time(F.col("revaldate"), POSITIONS_SPEC.text_formats["revaldate"])
    pairs = (feed.select(key.alias("tradeselectpositionuid"), day.alias("revaldate"))
             .where(F.col("tradeselectpositionuid").isNotNull() & F.col("revaldate").isNotNull())
             .distinct())
    job.run("positions_merge_keys_only", "MERGE", lambda: job.loader.add_data(
        "MERGE", "positions", pairs, POSITIONS_SPEC, keys=["tradeselectpositionuid", "revaldate"],
        order_by=["revaldate", "tradeselectpositionuid"], reject_table=REJECT_TABLE, run_id=job.run_id, load_ts=job.load_ts,
        insert_values=job.insert_values(), source_unique=True, source_name="position_feed"))
    return job.positions()


def positions_equalize(spark: SparkSession, data_dir: str, run_id: int | None = None,
                       load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Synchronise positions with the latest feed line per key: delete absent keys, then merge."""
    job = PositionsJob(spark, data_dir, "positions_equalize", run_id, load_ts)
    job.load("EQUALIZE", keyed_source(spark, data_dir), source_unique=True)
    return job.positions()


def positions_equalize_counts(spark: SparkSession, data_dir: str, run_id: int | None = None,
                              load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """The counts an equalize of positions from the feed reports, as one row."""
    job = PositionsJob(spark, data_dir, "positions_equalize_counts", run_id, load_ts)
    report = job.load("EQUALIZE", keyed_source(spark, data_dir), source_unique=True)
    c = report.as_dict()
    return spark.createDataFrame([(c["inserted"], c["updated"], c["deleted"], c["rejected"], c["added"])],
                                 "inserted bigint, updated bigint, deleted bigint, rejected bigint, added bigint")


def positions_equalize_filtered(spark: SparkSession, data_dir: str, portfolio: str = "GLOBAL RATES BOOK",
                                run_id: int | None = None, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Equalize from the feed lines of one portfolio (exact text match).

    The filter limits only the source, so every other positions row is deleted.
    """
    job = PositionsJob(spark, data_dir, "positions_equalize_filtered", run_id, load_ts)
    source = keyed_source(spark, data_dir, where=F.col("portfolioname") == F.lit(portfolio))
    job.load("EQUALIZE", source, source_unique=True)
    return job.positions()


def _typed_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir).select(feed_key().alias("tradeselectpositionuid")) \
        .where(F.col("tradeselectpositionuid").isNotNull())


def positions_delete_matching(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Delete positions rows whose key is among the feed's typed keys."""
    job = PositionsJob(spark, data_dir, "positions_delete_matching", run_id)
    job.run("positions_delete_matching", "DELETE", lambda: job.loader.delete_data(
        "positions", _typed_feed_keys(spark, data_dir), POSITIONS_SPEC, source_name="position_feed"))
    return job.positions()


def positions_delete_not_matching(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Delete positions rows whose key is NOT IN the feed's typed keys (SQL semantics)."""
    job = PositionsJob(spark, data_dir, "positions_delete_not_matching", run_id)
    job.run("positions_delete_not_matching", "DELETE", lambda: job.loader.delete_data(
        "positions", _typed_feed_keys(spark, data_dir), POSITIONS_SPEC, not_in=True,
        source_name="position_feed", source_keys_nullable=False, target_keys_nullable=False))
    return job.positions()


def positions_update_by_trade(spark: SparkSession, data_dir: str, run_id: int | None = None,
                              load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Update positions by the natural key (sourcesystemuid, tradeid), NULL matching NULL.

    The source is the latest line per (typed sourcesystemuid, tradeid), among lines whose
    sourcesystemuid is NULL or types; it omits the position key.
    """
    job = PositionsJob(spark, data_dir, "positions_update_by_trade", run_id, load_ts)
    feed = read_feed(spark, data_dir)
    ssu = feed_key("sourcesystemuid")
    lines = feed.where(F.col("sourcesystemuid").isNull() | ssu.isNotNull()).withColumn("_ssu", ssu)
    others = [c for c in FEED_TARGET_COLUMNS if c not in ("tradeselectpositionuid", "sourcesystemuid", "tradeid")]
    latest = lines.groupBy("_ssu", "tradeid").agg(
        F.max(F.struct("batch_no", "line_no", "sourcesystemuid", *others)).alias("_l"))
    source = latest.select(*[F.col(f"_l.{c}").alias(c) for c in ["batch_no", "line_no", "sourcesystemuid", *others]],
                           "tradeid")
    job.run("positions_update_by_trade", "UPDATE", lambda: job.loader.add_data(
        "UPDATE", "positions", source, POSITIONS_SPEC, keys=["sourcesystemuid", "tradeid"], order_by=FEED_ORDER,
        reject_table=REJECT_TABLE, run_id=job.run_id, load_ts=job.load_ts, insert_values=job.insert_values(),
        source_unique=True, source_name="position_feed"))
    return job.positions()


def positions_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every row of the stored positions table, keeping its schema."""
    job = PositionsJob(spark, data_dir, "positions_truncate")
    job.store.truncate("positions")
    return job.store.read("positions", POSITIONS_SCHEMA)


# Reference SQL (DuckDB) for the counts of an equalize and for the keyed deletes.
POSITIONS_EQUALIZE_COUNTS_SQL = f"""
WITH s AS ({FEED_LATEST_PER_KEY_SQL}),
c AS (SELECT s.*, {first_failure_sql('revaldate IS NULL', key_is_text=False)} AS err,
             s.tradeselectpositionuid IN (SELECT tradeselectpositionuid FROM positions) AS matched FROM s)
SELECT count(*) FILTER (WHERE err IS NULL AND NOT matched) AS inserted,
       count(*) FILTER (WHERE err IS NULL AND matched) AS updated,
       (SELECT count(*) FROM positions WHERE tradeselectpositionuid NOT IN (SELECT tradeselectpositionuid FROM s))
         AS deleted,
       count(*) FILTER (WHERE err IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE err IS NULL) AS added
FROM c
"""

FEED_KEYS_SQL = rf"""SELECT {FEED_KEY_SQL} AS k FROM position_feed
WHERE regexp_full_match(tradeselectpositionuid, '\s*[+-]?[0-9]+\s*') AND {FEED_KEY_SQL} IS NOT NULL"""

POSITIONS_LOAD_OUTCOMES_SQL = f"""
WITH s AS ({FEED_LATEST_PER_KEY_SQL}),
c AS (SELECT *, {first_failure_sql('revaldate IS NULL', key_is_text=False)} AS err,
             TRY_CAST(trim(bookmapid) AS BIGINT) AS book FROM s),
d AS (SELECT *, coalesce(err, CASE WHEN book NOT IN (SELECT bookmapid FROM positions WHERE bookmapid IS NOT NULL)
                              THEN 'parent' END) AS code FROM c)
SELECT tradeselectpositionuid, CASE WHEN code IS NOT NULL THEN 'rejected'
         WHEN tradeselectpositionuid IN (SELECT tradeselectpositionuid FROM positions) THEN 'updated' ELSE 'inserted' END,
       code, CASE WHEN code = 'parent' THEN book END
FROM d
"""

POSITIONS_DELETE_MATCHING_SQL = f"""
SELECT * FROM positions WHERE tradeselectpositionuid NOT IN ({FEED_KEYS_SQL})
"""

POSITIONS_DELETE_NOT_MATCHING_SQL = f"""
SELECT * FROM positions WHERE tradeselectpositionuid IN ({FEED_KEYS_SQL})
"""

# The tables that the loads leave behind. S holds the typed source with each row's first failure.
_STAMPS = f"TIMESTAMP '{DEFAULT_LOAD_TS}' AS loaded_at, (SELECT max(run_id) + 1 FROM load_runs) AS load_tag"
_LATEST = f"""WITH l AS ({FEED_LATEST_PER_KEY_SQL}),
s AS (SELECT {TYPED_FEED_SQL}, err FROM (SELECT * REPLACE (CAST(tradeselectpositionuid AS VARCHAR) AS tradeselectpositionuid),
                                                {first_failure_sql('revaldate IS NULL', key_is_text=False)} AS err FROM l))"""
_UPDATED = "SELECT s.* EXCLUDE (err), p.loaded_at, p.load_tag FROM s JOIN positions p USING (tradeselectpositionuid) WHERE err IS NULL"
_KEPT = "SELECT * FROM positions WHERE tradeselectpositionuid NOT IN (SELECT tradeselectpositionuid FROM s WHERE err IS NULL)"
_ADDED = f"""SELECT s.* EXCLUDE (err), {_STAMPS} FROM s
WHERE err IS NULL AND tradeselectpositionuid NOT IN (SELECT tradeselectpositionuid FROM positions)"""
_MET = "tradeselectpositionuid IN (SELECT tradeselectpositionuid FROM s)"

POSITIONS_UPDATE_SQL = f"{_LATEST} {_UPDATED} UNION ALL {_KEPT}"
POSITIONS_MERGE_SQL = f"{_LATEST} {_UPDATED} UNION ALL {_KEPT} UNION ALL {_ADDED}"
POSITIONS_EQUALIZE_SQL = f"{_LATEST} {_UPDATED} UNION ALL {_KEPT} AND {_MET} UNION ALL {_ADDED}"
POSITIONS_EQUALIZE_FILTERED_SQL = POSITIONS_EQUALIZE_SQL.replace(
    "FROM position_feed", "FROM (SELECT * FROM position_feed WHERE portfolioname = 'GLOBAL RATES BOOK')")

# Of the lines that pass, the first delivered for each key.
_FIRST = f"""WITH f AS (SELECT *, row_number() OVER (PARTITION BY {FEED_KEY_SQL} ORDER BY batch_no, line_no) AS rn FROM position_feed
           WHERE {first_failure_sql('tradeselectpositionuid IS NULL OR revaldate IS NULL')} IS NULL),
s AS (SELECT {TYPED_FEED_SQL}, NULL AS err FROM f WHERE rn = 1)"""
POSITIONS_INSERT_SQL = f"{_FIRST} SELECT * FROM positions UNION ALL {_ADDED}"
POSITIONS_REPLACE_SQL = f"{_FIRST} SELECT s.* EXCLUDE (err), {_STAMPS} FROM s"
POSITIONS_STRICT_INSERT_SQL = "SELECT * FROM positions"  # the feed has lines that can't be stored, so nothing is
POSITIONS_TRUNCATE_SQL = "SELECT * FROM positions WHERE false"

POSITIONS_MERGE_KEYS_ONLY_SQL = f"""WITH s AS (SELECT {TYPED_FEED_SQL} FROM position_feed)
SELECT * FROM positions UNION ALL
SELECT tradeselectpositionuid, min(revaldate), NULL, NULL, NULL, NULL, NULL, NULL, NULL, {_STAMPS} FROM s
WHERE revaldate IS NOT NULL AND tradeselectpositionuid NOT IN (SELECT tradeselectpositionuid FROM positions) GROUP BY tradeselectpositionuid
"""

POSITIONS_UPDATE_BY_TRADE_SQL = f"""
WITH l AS (SELECT * REPLACE (NULL AS tradeselectpositionuid), row_number() OVER (
             PARTITION BY {FEED_KEY_SQL.replace('tradeselectpositionuid', 'sourcesystemuid')}, tradeid ORDER BY batch_no DESC, line_no DESC) AS rn
           FROM position_feed WHERE sourcesystemuid IS NULL OR {FEED_KEY_SQL.replace('tradeselectpositionuid', 'sourcesystemuid')} IS NOT NULL),
s AS (SELECT {TYPED_FEED_SQL} FROM l WHERE rn = 1 AND {first_failure_sql('revaldate IS NULL')} IS NULL)
SELECT p.tradeselectpositionuid, CASE WHEN m THEN s.revaldate ELSE p.revaldate END, CASE WHEN m THEN s.bookmapid ELSE p.bookmapid END,
       p.sourcesystemuid, CASE WHEN m THEN s.portfolioname ELSE p.portfolioname END, CASE WHEN m THEN s.bondidtypeuid ELSE p.bondidtypeuid END,
       CASE WHEN m THEN s.bondid ELSE p.bondid END, CASE WHEN m THEN s.numlots ELSE p.numlots END, p.tradeid, p.loaded_at, p.load_tag
FROM positions p LEFT JOIN (SELECT *, true AS m FROM s) s
  ON p.sourcesystemuid IS NOT DISTINCT FROM s.sourcesystemuid AND p.tradeid IS NOT DISTINCT FROM s.tradeid
"""

LOAD_AUDIT_LOG_SQL = f"""{_LATEST}, n AS (SELECT count(*) FILTER (WHERE err IS NULL) AS added, count(*) FILTER (WHERE err IS NOT NULL) AS bad FROM s)
SELECT 'Started' AS comment UNION ALL SELECT added || ' rows added; ' || bad || ' errors found' FROM n
"""

REFERENCE_SQL = {
    "positions_insert": POSITIONS_INSERT_SQL,
    "positions_append": POSITIONS_INSERT_SQL,
    "positions_strict_insert": POSITIONS_STRICT_INSERT_SQL,
    "positions_replace": POSITIONS_REPLACE_SQL,
    "positions_truncate": POSITIONS_TRUNCATE_SQL,
    "positions_update": POSITIONS_UPDATE_SQL,
    "positions_merge": POSITIONS_MERGE_SQL,
    "positions_equalize": POSITIONS_EQUALIZE_SQL,
    "positions_equalize_filtered": POSITIONS_EQUALIZE_FILTERED_SQL,
    "positions_merge_keys_only": POSITIONS_MERGE_KEYS_ONLY_SQL,
    "positions_update_by_trade": POSITIONS_UPDATE_BY_TRADE_SQL,
    "positions_load_outcomes": POSITIONS_LOAD_OUTCOMES_SQL,
    "positions_equalize_counts": POSITIONS_EQUALIZE_COUNTS_SQL,
    "positions_delete_matching": POSITIONS_DELETE_MATCHING_SQL,
    "positions_delete_not_matching": POSITIONS_DELETE_NOT_MATCHING_SQL,
}
