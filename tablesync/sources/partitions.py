"""Interval-partitioned tables in Spark's catalog: storing rows, listing partitions and dropping old ones.

``IntervalTables`` keeps managed tables that are partitioned by ``hi``, the upper bound of each row's interval. Retention
ranks the interval partitions of each table by their bound as a number (not as text: 100001 is newer than 90001), keeps
the newest N and the seed, and drops the older ones in order with ``ALTER TABLE ... DROP PARTITION``, many in a statement.
That takes the partitions out of the table and removes their files; kept partitions are never rewritten.
"""

from __future__ import annotations

import re
import uuid
from itertools import groupby

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.operators.audit import RunLog
from tablesync.operators.ordering import with_position
from tablesync.sources.rejects import PARTITION_START, route_to_partitions


#: Partitions that one statement drops.
DROPPED_AT_ONCE = 500


def parse_table_list(text: str) -> list[str]:
    """A comma list of table names, case and spaces ignored."""
    return [t for t in re.sub(r"\s+", "", text or "").lower().split(",") if t]


class IntervalTables:
    """Managed tables in a database of their own, whose files lie under ``root``.

    The database and its tables are made here, so dropping a partition only removes files that this object wrote.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.database = f"tablesync_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE {self.database} LOCATION '{root.rstrip('/')}/{self.database}'")
        self._columns: dict[str, str] = {}

    def _name(self, table: str) -> str:
        return f"{self.database}.`{table.lower()}`"

    def create(self, table: str, schema: StructType, column: str) -> None:
        """An empty table whose rows go to partitions by the value of ``column``."""
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}" for f in schema.fields)
        self.spark.sql(f"CREATE TABLE {self._name(table)} ({fields}, hi bigint) USING parquet PARTITIONED BY (hi)")
        self._columns[table.lower()] = column

    def append(self, table: str, rows: DataFrame) -> int:
        """Add rows, whose columns are matched by name; returns how many.

        Rebalancing gives a partition few files and splits large ones. Rows are counted as they are written: reading
        the table back would list the folder of every partition.
        """
        routed, written = route_to_partitions(rows, self._columns[table.lower()]), Observation()
        balanced = routed.select(self.read(table).columns).hint("rebalance", "hi")
        balanced.observe(written, F.count(F.lit(1)).alias("n")).write.insertInto(self._name(table))
        return written.get.get("n") or 0

    def store(self, table: str, rows: DataFrame, column: str) -> int:
        """Create a table from its first rows; returns how many."""
        self.create(table, rows.schema, column)
        return self.append(table, rows)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._name(table))

    def partitions(self, table: str) -> DataFrame:
        """``(table_name, hi)`` of the interval partitions, from the catalog alone."""
        bound = F.regexp_extract("partition", r"^hi=(\d+)$", 1).try_cast("bigint")
        return (self.spark.sql(f"SHOW PARTITIONS {self._name(table)}").select(F.lit(table.lower()).alias("table_name"), bound.alias("hi"))
                .where(F.col("hi") > PARTITION_START))

    def drop_old(self, keep: int = 2, last_table: str | None = None, run_log: RunLog | None = None) -> DataFrame:
        """Drop all but the newest ``keep`` interval partitions of each table; returns the drop list.

        Each drop is one logged action, in the order of the list, with ``last_table`` after all others.
        """
        parts = None
        for table in self._columns:
            found = self.partitions(table)
            parts = found if parts is None else parts.unionByName(found)
        # The list is bounded by the number of partitions; its position is written down before they go.
        rows = drop_list(parts, keep, last_table).orderBy("position").collect()
        for table, of_table in groupby(rows, key=lambda row: row["table_name"]):
            bounds = [row["hi"] for row in of_table]
            for first in range(0, len(bounds), DROPPED_AT_ONCE):
                self._drop(table, bounds[first:first + DROPPED_AT_ONCE], run_log)
        return self.spark.createDataFrame(rows, "position bigint, table_name string, hi bigint, rnk bigint")

    def _drop(self, table: str, bounds: list[int], run_log: RunLog | None) -> None:
        """Drop partitions in one statement; each is an action of its own in the log, with the statement's times and result."""
        start, result = run_log.clock() if run_log else None, "Done"
        try:
            self.spark.sql(f"ALTER TABLE {self._name(table)} DROP {', '.join(f'PARTITION (hi={hi})' for hi in bounds)}")
        except Exception as exc:
            result = f"ERR-{type(exc).__name__}: {exc}"
            raise
        finally:
            for hi in bounds if run_log else []:
                run_log.begin_action(f"Dropping partition hi={hi} of {table}", start=start)
                run_log.end_action(result)


def drop_list(partitions: DataFrame, keep: int = 2, last_table: str | None = None) -> DataFrame:
    """Partitions ranked above ``keep`` per table (newest first, ties share a rank), in drop order.

    The frame holds one row per partition, a number bounded by the value range over the
    partition width, so ranking it with a window per table is cheap.
    """
    rnk = F.rank().over(Window.partitionBy("table_name").orderBy(F.col("hi").desc()))
    old = partitions.withColumn("rnk", rnk.cast("bigint")).where(F.col("rnk") > keep)
    last = F.when(F.col("table_name") == F.lit((last_table or "").lower()), 2).otherwise(1)
    ranked = with_position(old, [last.asc(), F.col("table_name").asc(), F.col("hi").asc()], "position")
    return ranked.select("position", "table_name", "hi", "rnk")
