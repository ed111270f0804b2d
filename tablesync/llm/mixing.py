"""Mix sources to target weights with Pareto order sampling.

Each source has a target in words; a document's rate is its source's target over the source's size.
The whole part of the rate is taken for certain, as so many whole copies. For the rest documents are
ranked by their random odds over their odds of inclusion, and a source takes them in that order until
its remaining words are used up, the last one if at least half of it fits. Random numbers come from
the document's key and a seed, so reruns agree. All of it is DataFrame operations.

A NULL or empty text has size 0 and is taken 0 times. NULL is a source of its own. Repeated rows
are documents of their own; equal ones may stand in either order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.operators.ordering import running_sum
from tablesync.session import checkpoint_root


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """One row per source: its rank, size and target.

    Targets share all words by weight, and none is above ``most`` times its source's size. Sources
    are sorted by the share at which they reach that limit: those before some point are at it, and the
    rest share what is left, at the first share that none of them exceeds.
    """
    by_name, by_limit = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("limit", "rank")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # From here on one row per source, few enough for a window without a partition.
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("rank", F.row_number().over(by_name))
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") - 1) % len(weights) + 1))
               .withColumn("limit", most * F.col("source_size") / F.col("weight")))
    total = F.sum("source_size").over(Window.partitionBy())
    left = total - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    share = sources.withColumn("share", left / F.sum("weight").over(onward))
    fits = F.min(F.when(F.col("share") <= F.col("limit"), F.struct("limit", "rank", "share"))).over(Window.partitionBy())
    return share.select("source", "rank", "source_size", F.least(
        most * F.col("source_size"), F.col("weight") * fits["share"]).alias("target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, seed: int = 0,
        key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``key``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` for every document.

    ``weights`` go to the sources in order of their names, repeating.
    """
    checkpoint_root(docs.sparkSession)
    sizes = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")).checkpoint()
    # Written, so that the join below meets two plain tables and Spark can split a large source.
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "name").checkpoint()
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = (F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    part = F.col("rate") - F.col("whole")
    ranked = (sizes.join(targets, F.col("source").eqNullSafe(F.col("name")))
              .withColumn("rate", rate).withColumn("whole", F.floor("rate"))
              .withColumn("odds", F.when(part > 0, draw / (1 - draw) / (part / (1 - part)))))
    summed = running_sum(ranked, ["rank"], ["odds", "key"], F.col("size"), "so_far")
    more = F.col("so_far") - F.col("size") / 2 < F.col("target") - F.col("whole") * F.col("source_size")
    copies = F.when(F.col("size") > 0, F.col("whole") + F.when(more, 1).otherwise(0)).otherwise(0).cast("long")
    return summed.select(F.col("key").alias(key), "size", "source_size", "target", copies.alias("copies"),
                         (copies * F.col("size")).alias("taken"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents with source weights 1, 2, 3: what each source should give and each document does."""
    return mix(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("copies")
