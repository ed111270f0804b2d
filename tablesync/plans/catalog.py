"""Catalog reports built from the stored schemas of the data set and its declared keys.

Parquet stores no constraints, so keys are declared here. Column descriptions come from each
table's Parquet footer (Spark reads only metadata), then lists are built with Spark aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tablesync.functions.text import concat_ordered
from tablesync.sources.tables import read_table

# The tables of the position store, its feed, reject table, run log and activity exports.
TABLES = ["positions", "position_feed", "reject_log", "load_runs", "load_actions", "session_snapshots",
          "session_stats", "lock_snapshots", "sql_texts", "sql_history", "login_audit", "db_users"]

# Declared primary keys, in key order.
PRIMARY_KEYS = {
    "positions": ["tradeselectpositionuid"],
    "load_runs": ["run_id"],
    "db_users": ["user_id"],
    "load_actions": ["run_id", "seq"],
    "session_stats": ["snapshot_id", "inst_id", "sid", "statistic_no"],
    "sql_texts": ["sql_id", "piece"],
}

# Declared unique keys: (table, constraint name, columns in key order).
UNIQUE_KEYS = [("positions", "positions_trade_uk", ["tradeid", "sourcesystemuid"])]


def columns_frame(spark: SparkSession, data_dir: str, tables: list[str] | None = None) -> DataFrame:
    """One row per table and column from the stored schemas, with its place in the primary key."""
    rows = []
    for table in tables or TABLES:
        schema = read_table(spark, data_dir, table).schema
        key = [k.lower() for k in PRIMARY_KEYS.get(table, [])]
        for i, f in enumerate(schema.fields):
            dt = f.dataType
            prec, scale = (dt.precision, dt.scale) if isinstance(dt, DecimalType) else (None, None)
            name = f.name.lower()
            rows.append((table.lower(), i + 1, name, dt.simpleString(), prec, scale,
                         key.index(name) + 1 if name in key else None))
    return spark.createDataFrame(rows, "table_name string, column_id bigint, column_name string, data_type string, "
                                       "data_precision bigint, data_scale bigint, key_position bigint")


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of every table with its type, precision, scale and place in the key."""
    return columns_frame(spark, data_dir)


def column_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's lower-case column names joined by ',' in stored order."""
    return concat_ordered(columns_frame(spark, data_dir), ["table_name"], "column_name", ["column_id"], ",",
                          "columns", "n_columns")


def constraint_columns(spark: SparkSession) -> DataFrame:
    """``(table_name, constraint_name, column_name, position)`` of the declared keys."""
    rows = [(t, "primary", c, i + 1) for t, cols in PRIMARY_KEYS.items() for i, c in enumerate(cols)]
    rows += [(t, n, c, i + 1) for t, n, cols in UNIQUE_KEYS for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "table_name string, constraint_name string, column_name string, position bigint")


def key_column_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of each table's primary key, or of a named unique key, joined by ',' in key order."""
    cols = columns_frame(spark, data_dir, list(PRIMARY_KEYS)).select("table_name", "column_name")
    keys = constraint_columns(spark).join(cols, ["table_name", "column_name"], "left_semi")
    return concat_ordered(keys, ["table_name", "constraint_name"], "column_name", ["position"], ",", "key_columns")
