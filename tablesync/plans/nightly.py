"""The nightly run: retention of the reject table, the merge of the feed, and its rejects, accounted for row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.operators.load import LoadReport
from tablesync.plans.feed import DEFAULT_LOAD_TS, FEED_LATEST_PER_KEY_SQL, FEED_ORDER, POSITIONS_SPEC, first_failure_sql
from tablesync.plans.partitions import REJECT_PARTITION_RETENTION_SQL
from tablesync.plans.positions import PositionsJob, keyed_source
from tablesync.sources.partitions import IntervalTables
from tablesync.sources.tables import read_table

REJECTS = "reject_log"


def nightly_load(spark: SparkSession, data_dir: str, run_id: int | None = None, load_ts: str = DEFAULT_LOAD_TS, keep: int = 2) -> DataFrame:
    """Drop old partitions of the reject table, merge the feed into positions, and file the rejects of the merge.

    All three steps belong to one logged run. Each returns a row: what its table held before and after, and the rows
    added, changed and removed. Counts of stored tables come from their writes or from file footers.
    """
    job = PositionsJob(spark, data_dir, "nightly_load", run_id, load_ts)
    tables = IntervalTables(spark, job.store.root)
    rejects, positions = [tables.store(REJECTS, read_table(spark, data_dir, REJECTS), "err_tag")], [job.positions().count()]
    job.loader.reject_tables = tables

    def body() -> LoadReport:
        tables.drop_old(keep, run_log=job.run_log)
        rejects.append(tables.read(REJECTS).count())
        return job.loader.add_data("MERGE", "positions", keyed_source(spark, data_dir), POSITIONS_SPEC, order_by=FEED_ORDER, reject_table=REJECTS,
                                   run_id=job.run_id, load_ts=job.load_ts, insert_values=job.insert_values(), source_unique=True,
                                   source_name="position_feed")

    report = job.run("nightly_load", "MERGE", body)
    rejects.append(tables.read(REJECTS).count())
    positions.append(job.positions().count())
    return spark.createDataFrame(
        [(1, REJECTS, rejects[0], 0, 0, rejects[0] - rejects[1], rejects[1]),
         (2, "positions", positions[0], report.inserted, report.updated, 0, positions[1]),
         (3, REJECTS, rejects[1], report.rejected, 0, 0, rejects[2])],
        "step bigint, table_name string, rows_before bigint, added bigint, changed bigint, removed bigint, rows_after bigint")


NIGHTLY_LOAD_SQL = f"""
WITH s AS ({FEED_LATEST_PER_KEY_SQL}),
c AS (SELECT {first_failure_sql('revaldate IS NULL', key_is_text=False)} AS err,
             tradeselectpositionuid IN (SELECT tradeselectpositionuid FROM positions) AS matched FROM s),
n AS (SELECT count(*) FILTER (WHERE err IS NULL AND NOT matched) AS new, count(*) FILTER (WHERE err IS NULL AND matched) AS old,
             count(*) FILTER (WHERE err IS NOT NULL) AS bad FROM c),
r AS (SELECT (SELECT count(*) FROM reject_log) AS stored, (SELECT count(*) FROM ({REJECT_PARTITION_RETENTION_SQL})) AS kept,
             (SELECT count(*) FROM positions) AS held)
SELECT 1 AS step, 'reject_log' AS table_name, stored AS rows_before, 0 AS added, 0 AS changed, stored - kept AS removed, kept AS rows_after FROM r
UNION ALL SELECT 2, 'positions', held, new, old, 0, held + new FROM r, n
UNION ALL SELECT 3, 'reject_log', kept, bad, 0, 0, kept + bad FROM r, n
"""

REFERENCE_SQL = {"nightly_load": NIGHTLY_LOAD_SQL}
