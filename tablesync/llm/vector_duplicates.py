"""Group near-duplicate vectors by cosine, comparing all pairs that can be near.

Equal vectors are first folded into one. Spherical k-means on a bounded sample then gives cell
centres, and every vector has a home cell: the one whose centre is nearest. Two near vectors with
different homes lie on either side of the plane midway between the two centres, so neither is
further from it than their difference is long. A vector meets the cells for which that holds, which
leaves out no pair. Tight groups meet few cells; vectors spread evenly meet nearly all of them, and
the work then grows with the square of their number. Cells are cut into blocks of bounded size; a
task compares two blocks with matrix products, counts links for both ends and passes on only a tree
of each connected group, not its pairs.

Vectors that are NULL, zero, or hold NULL or non-finite components link with nothing. Vectors with
different numbers of components are never near; each number is compared for itself. Repeated rows are linked with each other. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tablesync.llm.components import connected_components
from tablesync.llm.sampling import hashed_sample
from tablesync.session import checkpoint_root

#: Vectors that the centres are fitted on, vectors a cell should hold, cells, and vectors in a block.
SAMPLE, PER_CELL, MOST_CELLS, BLOCK = 20_000, 8192, 256, 8192
#: From so many blocks on they grow, up to so many times, so that vectors are sent to fewer tasks.
MANY_BLOCKS, MOST_GROWTH = 64, 8
#: Vectors on each side of a matrix product.
TILE = 2048


def unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64) if len(vectors) else np.zeros((0, 1))
    x /= np.maximum(np.abs(x).max(1, keepdims=True), np.finfo(float).tiny)  # so that no square overflows
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def centres(x: np.ndarray, cells: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means: unit centres that maximise the cosine with their vectors."""
    found = x[np.random.default_rng(0).choice(len(x), min(cells, len(x)), replace=False)]
    for _ in range(rounds):
        home = (x @ found.T).argmax(1)
        sums = np.zeros_like(found)
        np.add.at(sums, home, x)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), found)
    return found


def _cells(c: np.ndarray, least: float, reach: float | None):
    """Adds each vector's home cell, and all cells that may hold a partner."""
    border = np.sqrt(2 - 2 * least) * (1 if reach is None else min(1, reach / np.sqrt(c.shape[1])))
    apart = np.linalg.norm(c[:, None] - c[None], axis=2)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for _, some in part.groupby([part.vector.map(len), np.arange(len(part)) // 4096]):
                x = unit(some.vector)[:, :c.shape[1]]  # leaving out components brings vectors no further apart
                near = x @ c[:, :x.shape[1]].T
                home = near.argmax(1)
                meets = near.max(1)[:, None] - near <= border * apart[home] + 1e-9
                yield some.assign(cell=home, meets=[np.flatnonzero(m) for m in meets])
    return run


def near_pairs(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Which unit vectors of ``a`` and ``b`` have a cosine of ``least`` or more.

    Single precision takes half the time. Rows with a cosine too close to ``least`` for it are computed again in double precision.
    """
    cosines = a.astype(np.float32) @ b.astype(np.float32).T
    margin = (a.shape[1] + 2) * float(np.finfo(np.float32).eps)  # twice the largest rounding error
    near = cosines >= least - margin
    unsure = (near & (cosines < least + margin)).any(1)
    del cosines
    if unsure.any():
        near[unsure] = a[unsure] @ b.T >= least
    return near


def _compare(least: float):
    """Compares two blocks, or one with itself: each pair once, counted for both ends."""
    def run(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        same = key[0] == key[1]
        sides = [part[~part.second], part if same else part[part.second]]
        ids, copies = [s.id.to_numpy() for s in sides], [s.copies.to_numpy() for s in sides]
        x = [unit(s.vector) for s in sides]
        links = [np.zeros(len(i)) for i in ids]
        trees = []
        for s in range(0, len(ids[0]), TILE):
            for t in range(s if same else 0, len(ids[1]), TILE):
                a, b = slice(s, s + TILE), slice(t, t + TILE)
                near = near_pairs(x[0][a], x[1][b], least)
                near = np.triu(near, 1) if same and s == t else near
                rows, columns = np.unravel_index(np.flatnonzero(near), near.shape)
                if not len(rows):
                    continue
                of_a, of_b = ids[0][a].copy(), ids[1][b].copy()
                links[0][a] += np.bincount(rows, copies[1][b][columns], len(of_a))
                links[1][b] += np.bincount(columns, copies[0][a][rows], len(of_b))
                while True:  # the smallest id spreads through each group
                    before = of_a.copy(), of_b.copy()
                    np.minimum.at(of_b, columns, of_a[rows])
                    np.minimum.at(of_a, rows, of_b[columns])
                    if (before[0] == of_a).all() and (before[1] == of_b).all():
                        break
                trees += [pd.DataFrame({"id": ids[0][a], "links": 0, "root": of_a}), pd.DataFrame({"id": ids[1][b], "links": 0, "root": of_b})]
        counted = [pd.DataFrame({"id": i, "links": n.astype(np.int64), "root": i}) for i, n in zip(ids, links)]
        edges = pd.concat([counted[0][:0], *trees]).query("id != root").drop_duplicates()
        return pd.concat([*(c[c.links > 0] for c in counted), edges])
    return run


def near_vectors(vectors: DataFrame, least: float = 0.9, reach: float | None = None, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """``key``, ``n_links`` (other vectors with a cosine of ``least`` or more), ``component_id`` (the
    smallest key that links lead to) and ``kept`` (that key's own row).

    All links are found, unless a ``reach`` below the square root of the number of components narrows the
    border in which vectors meet other cells: less work, for links that may be missed.
    """
    checkpoint_root(vectors.sparkSession)
    # Vectors of floats stay so: as doubles they would take twice the room in each shuffle.
    kind = "array<float>" if vectors.select(vector).schema[0].dataType == ArrayType(FloatType()) else "array<double>"
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast(kind).alias("vector"))
    fine = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(
        "vector", lambda v: v != 0)
    usable = F.coalesce(fine & F.col("id").isNotNull(), F.lit(False))
    distinct = rows.filter(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    total = distinct.count()
    alone = rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if total:
        growth = min(MOST_GROWTH, max(1, total // (MANY_BLOCKS * PER_CELL)))
        usual = distinct.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
        sample = hashed_sample(distinct.filter(F.size("vector") == usual["size"]).select("id", "vector"), "id", SAMPLE, usual["count"])
        c = centres(unit(sample.vector), max(1, min(MOST_CELLS, total // (PER_CELL * growth))))
        placed = distinct.mapInPandas(
            _cells(c, least, reach), f"vector {kind}, id long, copies long, cell int, meets array<int>").checkpoint()
        # At most as many rows as there are cells.
        sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / (BLOCK * growth)).cast("int").alias("blocks")).checkpoint()
        block = lambda cell, place: F.shiftleft(F.col(cell).cast("long"), 32) + place
        own = placed.join(F.broadcast(sizes), "cell").withColumn("own", block("cell", F.pmod(F.xxhash64("id"), F.col("blocks")))).drop("blocks")
        met = (own.withColumn("met", F.explode("meets")).join(F.broadcast(sizes.withColumnRenamed("cell", "met")), "met")
               .withColumn("place", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("other", block("met", F.col("place"))))
        found = (met.select(F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).alias("second"),
                            "id", "copies", "vector")
                 .groupBy("i", "j", F.size("vector")).applyInPandas(_compare(least), "id long, links long, root long").checkpoint())
        groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
        linked = found.groupBy("id").agg(F.sum("links").alias("links"))
        known = (distinct.join(linked, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
                 .select(F.xxhash64("vector").alias("hash"), "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n"),
                         F.coalesce("component", "id").alias("component")).checkpoint())
        # The hash comes first, so that the join's sort seldom has to compare whole vectors.
        alone = rows.select("id", F.xxhash64("vector").alias("hash"), F.when(usable, F.col("vector")).alias("vector")).join(
            known, ["hash", "vector"], "left").select(
            F.col("id").alias(key), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return alone.withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(False)))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding at a cosine of 0.9 or more."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
