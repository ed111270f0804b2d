"""The reject table: layout derived from a target, interval partitions on the run tag, retention.

A reject row holds five error fields, every target column as text (the value offered) and the
time it was entered. The table is range-partitioned on ``err_tag`` in intervals of a fixed width
(10,000 by default) starting at 1; lower tags share one seed partition. On disk each interval is a
``hi=<exclusive upper bound>`` folder, so a filter on ``hi`` prunes partitions at the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType, TimestampType

# Error fields that open every reject row, in order.
REJECT_ERROR_FIELDS = [("err_code", StringType()), ("err_message", StringType()), ("err_key", StringType()),
                       ("err_op", StringType()), ("err_tag", LongType())]

PARTITION_WIDTH = 10_000
PARTITION_START = 1


def reject_schema(target: StructType) -> StructType:
    """Error fields, each target column as nullable text, then a required ``entry_ts``."""
    fields = [StructField(n, t, True) for n, t in REJECT_ERROR_FIELDS]
    fields += [StructField(f.name.lower(), StringType(), True) for f in target.fields]
    fields.append(StructField("entry_ts", TimestampNTZType(), False))
    return StructType(fields)


def stored_reject_schema(target: StructType) -> StructType:
    """The reject columns and ``hi``, the partition; an empty reject table has no file to tell them."""
    return StructType([*reject_schema(target).fields, StructField("hi", LongType())])


def reject_layout(spark: SparkSession, target: StructType) -> DataFrame:
    """One row per reject-table column: position, name, type and nullability."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(reject_schema(target).fields)]
    return spark.createDataFrame(rows, "position bigint, column_name string, data_type string, nullable boolean")


def value_as_text(c: Column, dtype) -> Column:
    """Text form of a stored value, timestamps with six fraction digits."""
    if isinstance(dtype, TimestampNTZType):  # formatting it would go through the session's zone
        text = c.cast("string")
        return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))
    if isinstance(dtype, TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def interval_upper_bound(value: Column, width: int = PARTITION_WIDTH, start: int = PARTITION_START) -> Column:
    """Exclusive upper bound of the interval partition holding ``value``; ``start`` is the seed."""
    v = value.cast("bigint")
    return (F.when(v < start, F.lit(start))
            .otherwise(v - F.pmod(v - F.lit(start), F.lit(width)) + F.lit(width))).cast("bigint")


def route_to_partitions(rejects: DataFrame, column: str = "err_tag", width: int = PARTITION_WIDTH,
                        start: int = PARTITION_START) -> DataFrame:
    """Add ``hi``, the interval partition bound of each row (the seed bound for low values)."""
    return rejects.withColumn("hi", interval_upper_bound(F.col(column), width, start))


def partition_counts(table_name: str, partitioned: DataFrame, start: int = PARTITION_START) -> DataFrame:
    """Non-empty interval partitions of one table, seed left out: ``(table_name, hi, row_count)``.

    A grouped count on the partition column; Spark answers it from the ``hi`` folders with a
    partial aggregate per task, so no row data is shuffled.
    """
    return (partitioned.where(F.col("hi") > F.lit(start)).groupBy("hi").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table_name.lower()).alias("table_name"), F.col("hi").cast("bigint").alias("hi"),
                    F.col("row_count").cast("bigint").alias("row_count")))
