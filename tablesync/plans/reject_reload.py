"""Second chance for rejected rows: offer those whose position is still missing, and clear what could be loaded."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.load import LoadReport
from tablesync.plans.feed import DEFAULT_LOAD_TS, FEED_TARGET_COLUMNS, POSITIONS_SPEC, feed_key, first_failure_sql
from tablesync.plans.positions import PositionsJob
from tablesync.sources.tables import table_path

KEY = "tradeselectpositionuid"
REJECTS = "reject_log"


def reload_rejects(job: PositionsJob) -> DataFrame:
    """Offer the newest reject of each key that positions lack, and take the rejects of loaded keys out of the reject table.

    Rows are checked like those of a merge, with the books that positions name as parents. Positions are published
    first: should the second step fail, no reject is lost, and the next run passes over keys that are stored by then.
    """
    rejects = job.store.read(REJECTS).withColumn("_key", feed_key())
    missing = rejects.where("_key IS NOT NULL").join(job.positions().select(F.col(KEY).alias("_key")), "_key", "left_anti")
    newest = missing.groupBy("_key").agg(F.max(F.struct("entry_ts", *FEED_TARGET_COLUMNS)).alias("r"), F.count("*").alias("rejects"))
    offers = job.store.stage("offered_rejects", newest.select("_key", "rejects", "r.*"))
    job.store.overwrite("books", job.positions().select("bookmapid").where("bookmapid IS NOT NULL").distinct())
    spec = replace(POSITIONS_SPEC, parents={"bookmapid": ("books", "bookmapid")})

    def body() -> LoadReport:
        report = job.loader.add_data("MERGE", "positions", offers.select(*FEED_TARGET_COLUMNS), spec, reject_table="failed_again", run_id=job.run_id,
                                     load_ts=job.load_ts, insert_values=job.insert_values(), source_unique=True, source_name=REJECTS)
        job.run_log.begin_action(f"Clearing loaded rows from {REJECTS}")
        loaded = report.staged.where("_action = 'insert'").select(F.col(KEY).alias("_key"))
        job.store.overwrite(REJECTS, rejects.join(loaded, "_key", "left_anti").drop("_key"))
        job.run_log.end_action(f"{report.inserted} keys cleared")
        return report

    outcome = F.when(F.col("_err").isNull(), "loaded").otherwise("failed")
    # A key's text was typed when it was grouped, so the typed key is never NULL here.
    lines = job.run("reject_reload", "MERGE", body).staged.select(F.col(KEY).alias("_key"), outcome.alias("outcome"), F.col("_err").alias("err_code"))
    return offers.join(lines, "_key").select(F.col("_key").alias(KEY), "outcome", "err_code", "entry_ts", "rejects")


def reject_reload(spark: SparkSession, data_dir: str, run_id: int | None = None, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Offer the folder's rejected rows to its positions again; one row for each key offered."""
    job = PositionsJob(spark, data_dir, "reject_reload", run_id, load_ts)
    job.store.adopt(REJECTS, table_path(data_dir, REJECTS))
    return reload_rejects(job)


_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ["entry_ts", *FEED_TARGET_COLUMNS])

REJECT_RELOAD_SQL = rf"""
WITH k AS (SELECT *, TRY_CAST(regexp_extract({KEY}, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS k FROM reject_log
           WHERE regexp_full_match({KEY}, '\s*[+-]?[0-9]+\s*')),
m AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY {_ORDER}) AS rn, count(*) OVER (PARTITION BY k) AS rejects
      FROM k WHERE k IS NOT NULL AND k NOT IN (SELECT {KEY} FROM positions)),
c AS (SELECT *, {first_failure_sql('revaldate IS NULL')} AS err FROM m WHERE rn = 1),
d AS (SELECT *, coalesce(err, CASE WHEN TRY_CAST(trim(bookmapid) AS BIGINT) NOT IN (SELECT bookmapid FROM positions WHERE bookmapid IS NOT NULL)
                              THEN 'parent' END) AS code FROM c)
SELECT k, CASE WHEN code IS NULL THEN 'loaded' ELSE 'failed' END, code, entry_ts, rejects FROM d
"""

REFERENCE_SQL = {"reject_reload": REJECT_RELOAD_SQL}
