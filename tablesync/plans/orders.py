"""Equalize one copy of ``orders`` from another: the smallest complete load.

The target is the orders whose key is not a multiple of 5; the source, the orders whose key is
not a multiple of 7, with ``o_totalprice + 1`` and without ``o_orderpriority``. Equalize deletes
target rows absent from the source, overwrites the shared columns of matched rows (keeping the
target-only ``o_orderpriority``) and inserts new keys with ``o_orderpriority`` NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.types import schema
from tablesync.operators.audit import RunLog
from tablesync.operators.load import Loader, LoadReport
from tablesync.operators.validate import TargetSpec
from tablesync.session import new_work_dir
from tablesync.sources.store import TableStore
from tablesync.sources.tables import read_table

ORDERS_SCHEMA = schema(
    "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
    "o_orderdate timestamp_ntz, o_orderpriority string")

ORDERS_SPEC = TargetSpec(schema=ORDERS_SCHEMA, keys=("o_orderkey",))


def equalize_orders(spark: SparkSession, data_dir: str, root: str | None = None) -> tuple[DataFrame, LoadReport]:
    """Run the equalize and return (published table, report with inserted/updated/deleted counts)."""
    orders = read_table(spark, data_dir, "orders", ORDERS_SCHEMA)
    store = TableStore(spark, root or new_work_dir(spark, "orders_equalize"))
    store.overwrite("orders_copy", orders.where(F.col("o_orderkey") % 5 != 0))
    source = (orders.where(F.col("o_orderkey") % 7 != 0)
              .withColumn("o_totalprice", F.col("o_totalprice") + 1)
              .drop("o_orderpriority"))
    log = RunLog(store)
    log.open_run(1, "orders_equalize", "EQUALIZE orders -> orders_copy", operation="EQUALIZE",
                 source_name="orders", target_name="orders_copy", key_list="o_orderkey")
    try:
        report = Loader(store, log).add_data("EQUALIZE", "orders_copy", source, ORDERS_SPEC,
                                             source_unique=True, source_name="orders")
    except Exception as exc:
        log.fail(str(exc))
        raise
    log.close_run()
    return store.read("orders_copy"), report


def orders_equalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The equalized copy of orders, one row per key."""
    table, _ = equalize_orders(spark, data_dir)
    return table


# Reference SQL (DuckDB): the equalized copy of orders.
ORDERS_EQUALIZE_SQL = """
WITH t AS (SELECT * FROM orders WHERE o_orderkey % 5 <> 0),
s AS (SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice + 1 AS o_totalprice, o_orderdate
      FROM orders WHERE o_orderkey % 7 <> 0)
SELECT s.o_orderkey, s.o_custkey, s.o_orderstatus, s.o_totalprice, s.o_orderdate, t.o_orderpriority
FROM s LEFT JOIN t ON s.o_orderkey = t.o_orderkey
"""

REFERENCE_SQL = {"orders_equalize": ORDERS_EQUALIZE_SQL}
