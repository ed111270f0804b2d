"""Each position's state on every valuation day, kept up to date by a feed whose lines may come late.

The table is stored in partitions by valuation day. Merging lines rewrites only the days they have news for, so a late
line for a day in the past costs no more than that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.operators.load import Loader, LoadReport
from tablesync.operators.validate import TargetSpec
from tablesync.plans.feed import (FEED_ORDER, FEED_TARGET_COLUMNS, POSITIONS_SCHEMA, POSITIONS_SPEC, first_failure_sql, read_feed,
                                  read_positions)
from tablesync.session import new_work_dir
from tablesync.sources.store import TableStore
from tablesync.types import schema

TABLE = "position_states"
PAIR = ["tradeselectpositionuid", "revaldate"]
#: Which line gave the state: its portion, and its number in it.
ORIGIN = ["from_batch", "from_line"]

STATES_SPEC = TargetSpec(
    schema=StructType([*[POSITIONS_SCHEMA[c] for c in FEED_TARGET_COLUMNS], *schema("from_batch bigint, from_line bigint").fields]),
    keys=tuple(PAIR), partition_by={"day": "CAST(revaldate AS DATE)"}, versions=tuple(ORIGIN))


def start_states(store: TableStore, positions: DataFrame) -> None:
    """Store the table, with the given positions as the first known states."""
    rows = positions.select(*FEED_TARGET_COLUMNS, *[F.lit(None).cast("bigint").alias(c) for c in ORIGIN])
    rows = rows.withColumns({name: F.expr(e) for name, e in STATES_SPEC.partition_by.items()})
    store.overwrite(TABLE, rows.hint("rebalance", *STATES_SPEC.partition_by), list(STATES_SPEC.partition_by))


def merge_lines(store: TableStore, lines: DataFrame, run_id: int = 0, reject_table: str = "err_positions") -> LoadReport:
    """Merge feed lines of one or more portions, in any order of portions.

    Of the lines for a position and day that the table can take, the latest delivered gives the state, also
    when an earlier merge brought it. Lines the table can't take go to the reject table.
    """
    loader = Loader(store)
    typed, shared = loader.prepare(lines, POSITIONS_SPEC, "MERGE", FEED_ORDER, number_copies=False)
    rejected = F.col("_err").isNotNull()
    typed = store.stage("state_lines", typed.withColumn("_op", F.lit("I")).withColumn("_action", F.when(rejected, "reject").otherwise("insert")))
    loader._write_rejects(reject_table, loader.reject_rows(typed, POSITIONS_SPEC, shared, {}, run_id, None))
    others = [c for c in shared if c not in PAIR]
    newest = typed.where(~rejected).groupBy(*PAIR).agg(F.max(F.struct(*FEED_ORDER, *others)).alias("l"))
    states = newest.select(*PAIR, *[F.col(f"l.{c}").alias(c) for c in others], *[F.col(f"l.{c}").alias(o) for c, o in zip(FEED_ORDER, ORIGIN)])
    return loader.add_data("MERGE", TABLE, states, STATES_SPEC, run_id=run_id, source_unique=True)


def position_daily_states(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The stored positions as first states, then every portion of the feed merged into them."""
    store = TableStore(spark, root or new_work_dir(spark, "position_daily_states"))
    start_states(store, read_positions(spark, data_dir))
    merge_lines(store, read_feed(spark, data_dir))
    return store.read(TABLE).select(*FEED_TARGET_COLUMNS, "from_batch")


POSITION_DAILY_STATES_SQL = rf"""
WITH l AS (SELECT *, {first_failure_sql('tradeselectpositionuid IS NULL OR revaldate IS NULL')} AS err FROM position_feed),
t AS (SELECT TRY_CAST(trim(tradeselectpositionuid) AS BIGINT) AS k, try_strptime(revaldate, '%Y-%m-%d') AS d, * FROM l WHERE err IS NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY k, d ORDER BY batch_no DESC, line_no DESC) AS rn FROM t),
n AS (SELECT k, d, TRY_CAST(trim(bookmapid) AS BIGINT) AS b, TRY_CAST(trim(sourcesystemuid) AS BIGINT) AS s, portfolioname AS p,
             TRY_CAST(trim(bondidtypeuid) AS BIGINT) AS i, bondid AS o, CAST(numlots AS DECIMAL(18,4)) AS q, tradeid AS e, batch_no FROM r WHERE rn = 1)
SELECT * FROM n
UNION ALL
SELECT tradeselectpositionuid, revaldate, bookmapid, sourcesystemuid, portfolioname, bondidtypeuid, bondid, numlots, tradeid, NULL
FROM positions WHERE (tradeselectpositionuid, revaldate) NOT IN (SELECT (k, d) FROM n)
"""

REFERENCE_SQL = {"position_daily_states": POSITION_DAILY_STATES_SQL}
