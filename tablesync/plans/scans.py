"""Reading a load's source or target by the name it is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.sources.tables import scan_by_name as _scan_by_name
from tablesync.sources.tables import scan_remote


def scan_by_name(spark: SparkSession, data_dir: str, name: str = "POSDATA.POSITIONS") -> DataFrame:
    """Every row of the table named ``[schema.]name`` (any case, surrounding spaces ignored)."""
    return _scan_by_name(spark, data_dir, name)


def scan_linked(spark: SparkSession, url: str, table: str, key: str, bounds: tuple[int, int],
                partitions: int = 8) -> DataFrame:
    """A source table and its schema from another database, read in parallel key ranges."""
    return scan_remote(spark, url, table, partition_column=key, lower_bound=bounds[0], upper_bound=bounds[1],
                       num_partitions=partitions)
