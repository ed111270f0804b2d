"""The reject table's layout, its interval partitions, their listing and their retention.

The reject table is range-partitioned on ``err_tag`` in intervals 10,000 wide from 1 (``hi`` is the exclusive
bound), with tags below 1 in a seed partition that is never listed or dropped.
The run log's actions table can be partitioned the same way on ``run_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.operators.audit import RunLog
from tablesync.plans.feed import POSITIONS_SCHEMA
from tablesync.session import new_work_dir
from tablesync.sources.partitions import IntervalTables, parse_table_list
from tablesync.sources.rejects import partition_counts, reject_layout, reject_schema, route_to_partitions
from tablesync.sources.store import TableStore
from tablesync.sources.tables import read_table

# Which column each partitioned table is routed on.
PARTITION_COLUMNS = {"reject_log": "err_tag", "load_actions": "run_id"}
RUN_LOG_TABLE = "load_actions"


def reject_table_layout(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Derive the reject table of ``positions`` and create it, empty and partitioned on the tag."""
    positions = read_table(spark, data_dir, "positions")
    tables = IntervalTables(spark, root or new_work_dir(spark, "reject_table_layout"))
    tables.create("err_positions", reject_schema(positions.schema), "err_tag")
    return reject_layout(spark, positions.schema)


def stored_tables(spark: SparkSession, data_dir: str, names: list[str], root: str) -> IntervalTables:
    """The listed tables, stored in partitions by interval."""
    tables = IntervalTables(spark, root)
    for name in names:
        tables.store(name, read_table(spark, data_dir, name), PARTITION_COLUMNS[name])
    return tables


def reject_partition_routing(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every reject row with ``hi``, its partition's upper bound, stored partitioned by ``hi``."""
    return stored_tables(spark, data_dir, ["reject_log"], root or new_work_dir(spark, "reject_partition_routing")).read("reject_log")


def reject_partition_info(spark: SparkSession, data_dir: str, tables: str = "reject_log") -> DataFrame:
    """Non-empty interval partitions of the listed tables with their bounds and row counts.

    The bound follows from one column, so that column is all that is read, and nothing is written.
    """
    out = None
    for name in parse_table_list(tables):
        part = partition_counts(name, route_to_partitions(read_table(spark, data_dir, name), PARTITION_COLUMNS[name]))
        out = part if out is None else out.unionByName(part)
    return out


def _retention(spark: SparkSession, data_dir: str, names: list[str], keep: int, root: str) -> tuple[IntervalTables, DataFrame]:
    """Store the tables, drop their old partitions in a logged run, and return the tables and the drop list."""
    tables = stored_tables(spark, data_dir, names, root)
    log = RunLog(TableStore(spark, root))
    log.open_run(0, "drop_old_partitions", f"retention of {', '.join(names)}")
    dropped = tables.drop_old(keep, RUN_LOG_TABLE, log)
    log.close_run()
    return tables, dropped


def partition_drop_list(spark: SparkSession, data_dir: str, tables: str = "reject_log, load_actions", keep: int = 2,
                        root: str | None = None) -> DataFrame:
    """The interval partitions that retention dropped, in order, with the run log's table last."""
    return _retention(spark, data_dir, parse_table_list(tables), keep, root or new_work_dir(spark, "partition_drop_list"))[1]


def reject_partition_retention(spark: SparkSession, data_dir: str, keep: int = 2, root: str | None = None) -> DataFrame:
    """Keep the newest ``keep`` interval partitions and the seed; drop the rest; return survivors."""
    return _retention(spark, data_dir, ["reject_log"], keep, root or new_work_dir(spark, "reject_partition_retention"))[0].read("reject_log")


# Reference SQL (DuckDB) for partition routing, listing and retention (width 10,000 from 1).
_HI = "CASE WHEN {c} < 1 THEN 1 ELSE {c} - (({c} - 1) % 10000) + 10000 END"

REJECT_PARTITION_ROUTING_SQL = f"SELECT *, {_HI.format(c='err_tag')} AS hi FROM reject_log"

REJECT_PARTITION_INFO_SQL = f"""
SELECT 'reject_log' AS table_name, hi, count(*) AS row_count FROM ({REJECT_PARTITION_ROUTING_SQL})
WHERE hi > 1 GROUP BY hi
"""

PARTITION_DROP_LIST_SQL = f"""
WITH p AS (SELECT DISTINCT 'reject_log' AS table_name, {_HI.format(c='err_tag')} AS hi FROM reject_log
           UNION SELECT DISTINCT 'load_actions', {_HI.format(c='run_id')} FROM load_actions),
r AS (SELECT *, rank() OVER (PARTITION BY table_name ORDER BY hi DESC) AS rnk FROM p WHERE hi > 1)
SELECT row_number() OVER (ORDER BY CASE WHEN table_name = 'load_actions' THEN 2 ELSE 1 END, table_name, hi)
       AS position, table_name, hi, rnk
FROM r WHERE rnk > 2
"""

REJECT_PARTITION_RETENTION_SQL = f"""
WITH r AS ({REJECT_PARTITION_ROUTING_SQL}),
k AS (SELECT hi, rank() OVER (ORDER BY hi DESC) AS rnk FROM (SELECT DISTINCT hi FROM r WHERE hi > 1))
SELECT * FROM r WHERE hi = 1 OR hi IN (SELECT hi FROM k WHERE rnk <= 2)
"""

REFERENCE_SQL = {
    "reject_partition_routing": REJECT_PARTITION_ROUTING_SQL,
    "reject_partition_info": REJECT_PARTITION_INFO_SQL,
    "partition_drop_list": PARTITION_DROP_LIST_SQL,
    "reject_partition_retention": REJECT_PARTITION_RETENTION_SQL,
}
