"""A folder of Parquet tables published as numbered snapshots.

Each table lives at ``<root>/<name>/`` as snapshot folders ``v000001``, ``v000002``, ... A snapshot
is visible once Spark's job commit has written its ``_SUCCESS`` marker, so an overwrite is staged by
construction: the new snapshot is written next to the current one and only becomes current when the
write commits. A failed write leaves the previous snapshot current and untouched. Appends add files
to the current snapshot through Spark's commit protocol, so a failed append adds nothing.

A table can also begin with Parquet files that lie elsewhere (``adopt``): its first snapshot names their folder
and holds only what is added to them, so nothing is copied and the adopted files are only ever read.

Listing goes through Hadoop's FileSystem API, so the root may be on HDFS, S3 or a local disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Names the adopted files in a snapshot; Spark doesn't read files that begin with an underscore.
BASE = "_base"


class TableStore:
    """Named tables under one root folder, read and written as whole DataFrames."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name.lower()}"

    def _versions(self, name: str) -> list[int]:
        base = self._Path(self._table_dir(name))
        if not self._fs.exists(base):
            return []
        found = []
        for status in self._fs.listStatus(base):
            leaf = status.getPath().getName()
            if status.isDirectory() and leaf.startswith("v") and leaf[1:].isdigit():
                if self._fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                    found.append(int(leaf[1:]))
        return sorted(found)

    def _next_version_dir(self, name: str) -> str:
        base = self._Path(self._table_dir(name))
        highest = 0
        if self._fs.exists(base):
            for status in self._fs.listStatus(base):
                leaf = status.getPath().getName()
                if leaf.startswith("v") and leaf[1:].isdigit():
                    highest = max(highest, int(leaf[1:]))
        return f"{self._table_dir(name)}/v{highest + 1:06d}"

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def location(self, name: str) -> str:
        versions = self._versions(name)
        if not versions:
            raise KeyError(f"table {name!r} does not exist in {self.root}")
        return f"{self._table_dir(name)}/v{versions[-1]:06d}"

    def adopt(self, name: str, path: str) -> str:
        """Begin a table with the Parquet files at ``path``, without copying them."""
        folder = self._next_version_dir(name)
        for leaf, text in ((BASE, path), ("_SUCCESS", "")):
            out = self._fs.create(self._Path(folder, leaf))
            out.write(bytearray(text.encode()))
            out.close()
        return folder

    def _base(self, folder: str) -> list[str]:
        """The adopted files that a snapshot adds to, if any."""
        if not self._fs.exists(self._Path(folder, BASE)):
            return []
        source = self._fs.open(self._Path(folder, BASE))
        try:
            return [bytes(source.readAllBytes()).decode()]
        finally:
            source.close()

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        folder = self.location(name)
        return reader.parquet(*self._base(folder), folder)

    def overwrite(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new snapshot; it becomes current only when the write commits."""
        path = self._next_version_dir(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Add the rows of ``df`` to the current snapshot, creating the table if needed."""
        if not self.exists(name):
            return self.overwrite(name, df, partition_by)
        path = self.location(name)
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def replace_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> str:
        """Put ``df`` in the place of the partitions it holds rows of; all others stay as they are."""
        if not self.exists(name):
            return self.overwrite(name, df, partition_by)
        path = self.location(name)
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
        return path

    def truncate(self, name: str) -> str:
        """Publish an empty snapshot with the same schema."""
        current = self.read(name)
        return self.overwrite(name, current.limit(0))

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to a staging snapshot under ``_staging`` and return it read back.

        Staging cuts the lineage, fixes non-deterministic values once, and lets several outputs
        (new table, rejects, counts) read the same rows without recomputing the source.
        """
        path = self._next_version_dir(f"_staging/{name}")
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)
