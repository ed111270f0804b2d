"""Reading tables by name: a folder of Parquet tables, case-insensitive names, remote sources.

Loads name their source and target as ``[schema.]name[@link]``. Here a plain or schema-qualified
name selects a Parquet table of a data folder (the schema part is accepted and ignored); a name
with ``@link`` refers to another database, read over JDBC with ``scan_remote``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.operators.validate import UnknownNameError


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """One Parquet table of a data folder, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def split_qualified_name(name: str) -> tuple[str | None, str, str | None]:
    """``[schema.]name[@link]`` upper-cased into (schema, table, link); the link keeps its ``@``."""
    text = name.upper()
    at = text.find("@", text.find(".") + 1 if "." in text else 0)
    dot = text.find(".")
    if dot >= 0 and (at < 0 or dot < at):
        schema, rest = text[:dot], text[dot + 1:]
    else:
        schema, rest = None, text
    at = rest.find("@")
    if at >= 0:
        return schema, rest[:at], rest[at:]
    return schema, rest, None


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Names of the Parquet tables in a data folder (listed with Hadoop's FileSystem API)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName()[: -len(".parquet")] for s in fs.listStatus(path)
                  if s.getPath().getName().endswith(".parquet"))


def scan_by_name(spark: SparkSession, data_dir: str, name: str, known: list[str] | None = None) -> DataFrame:
    """Read a table by a case-insensitive, optionally schema-qualified name.

    Surrounding white space is ignored; the schema part is accepted and does not change the result.
    A name with ``@link`` refers to another database (use ``scan_remote``); an unknown name fails.
    """
    schema, table, link = split_qualified_name(name.strip())
    if link is not None or "@" in name:
        raise UnknownNameError(f"{name.strip()!r} names a remote table; read it with scan_remote")
    tables = known if known is not None else list_tables(spark, data_dir)
    by_lower = {t.lower(): t for t in tables}
    key = table.strip().lower()
    if key not in by_lower:
        raise UnknownNameError(f"unknown table {name.strip()!r}")
    return read_table(spark, data_dir, by_lower[key])


def scan_remote(spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
                lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int | None = None,
                properties: dict | None = None) -> DataFrame:
    """Read a table and its schema from another database over JDBC.

    With a numeric ``partition_column`` and bounds, Spark splits the read into ``num_partitions``
    range queries run in parallel by the executors; filters and column selections on the result
    are pushed into those queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()
