"""Hard negatives: for an anchor and each of its closest rows of the same label, the closest rows of other labels
whose score lies in a window below that positive's.

The windows of an anchor overlap. Their upper limits split the scores into disjoint slots, and only the best
rows of each slot are kept: first in each block of rows, then before and after the shuffle. A window's
answer is the top of the slots from its own limit downwards, cut at its lower limit.

Scores are inner products of components scaled and rounded down to integers, so that results and ties
are the same on every cluster. Anchors and rows meet in blocks; no task holds more than one block of each.

Rows with a NULL id, label or vector, or a NULL or non-finite component take no part; of rows with one id the
smallest (label, vector) does. Only vectors of equal length are compared. Scores beyond 64 bits
stop at the largest or smallest value. Other columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.session import checkpoint_root

#: Rows and anchors in a block, and anchors scored at once.
ROWS, ANCHORS, STEP = 8192, 16384, 64
LONG = np.iinfo(np.int64)
FOUND = "anchor_id long, slot int, vec_id long, score long"


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` highest scores are; of equal ones the first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, -k)[-k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where no sum can lose a digit, else with whole numbers of any size."""
    highest = lambda x: max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0))))
    if highest(anchors) * highest(rows) * max(1, rows.shape[1]) < 2 ** 53:
        return (anchors.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return np.clip(anchors.astype(object) @ rows.T.astype(object), LONG.min, LONG.max).astype(np.int64)


def _search(rows: pd.DataFrame, anchors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of a block in each slot of each anchor.

    An anchor with ``limits`` looks for other labels: slot i holds scores up to its i-th highest limit and above the
    next; none below ``least`` count. One without looks for its own label, in slot 0.
    """
    found = []
    if len(rows) and len(anchors):
        rows = rows.sort_values("vec_id")
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        vectors = np.stack(rows["vector"].to_numpy())
        for label, group in anchors.groupby("label"):
            near = np.flatnonzero((labels != label) if "limits" in group else (labels == label))
            for at in range(0, len(group), STEP) if len(near) else ():
                part = group.iloc[at:at + STEP]
                scores = _scores(np.stack(part["vector"].to_numpy()), vectors[near])
                for i, anchor in enumerate(part["vec_id"]):
                    if "limits" in part:
                        limits, least = np.asarray(part["limits"].iloc[i]), part["least"].iloc[i]
                        chosen = np.flatnonzero((scores[i] <= limits[0]) & (scores[i] >= least))
                        slots = np.searchsorted(-limits, -scores[i, chosen], "right") - 1
                    else:
                        chosen = np.flatnonzero(ids[near] != anchor)
                        slots = np.zeros(len(chosen), int)
                    for slot in np.unique(slots):
                        inside = chosen[slots == slot]
                        best = inside[_best(scores[i, inside], k)]
                        found.append(pd.DataFrame({"anchor_id": anchor, "slot": slot, "vec_id": ids[near[best]], "score": scores[i, best]}))
    return pd.concat(found) if found else pd.DataFrame(columns=["anchor_id", "slot", "vec_id", "score"]).astype("int64")


def _top(rows: DataFrame, anchors: DataFrame, k: int, blocks: tuple[int, int]) -> DataFrame:
    """Search all rows for all anchors and keep the ``k`` best of each slot."""
    def dealt(frame: DataFrame, own: str, other: str, n_own: int, n_other: int) -> DataFrame:
        frame = frame.select(*[F.col(c).alias(c) for c in frame.columns])  # both sides come from one table
        return (frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int")).withColumn("size", F.size("vector"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))))

    grid = [dealt(rows, "i", "j", *blocks), dealt(anchors, "j", "i", *blocks[::-1])]
    sides = [side.groupBy("size", "i", "j") for side in grid]
    found = sides[0].cogroup(sides[1]).applyInPandas(lambda block, wanted: _search(block, wanted, k), FOUND)
    # Spark cuts each task's rows down to k before it shuffles them.
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _share(score: str, percent: int, up: bool) -> Column:
    """``percent`` of a whole number, rounded up or down, without leaving the range of 64 bits."""
    rest = F.pmod(F.col(score), F.lit(100))
    return F.expr(f"{score} div 100 - if({score} % 100 < 0, 1, 0)") * percent + F.floor((rest * percent + (99 if up else 0)) / 100)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   scale: int = 256) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. An anchor's positives are its ``positives`` highest-scoring
    other rows of the same label. For each, the ``negatives`` highest-scoring rows of other labels are returned whose
    score is between ``low`` and ``high`` percent of the positive's. Of equal scores, smaller ids come first.
    """
    checkpoint_root(vectors.sparkSession)
    value = F.col("embedding").cast("array<double>")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & value.isNotNull() & usable)
            .select("vec_id", "label", F.transform(value, lambda x: F.floor(x * scale)).alias("vector"), is_anchor.alias("anchor"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r")).select("vec_id", "r.*").checkpoint())
    anchors = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")
    blocks = rows.count() // ROWS + 1, anchors.count() // ANCHORS + 1

    close = (_top(rows, anchors, positives, blocks).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
             .withColumn("upper", _share("positive_score", high, up=False)).withColumn("lower", _share("positive_score", low, up=True))
             .where("lower <= upper").checkpoint())
    limits = close.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_set("upper"), asc=False).alias("limits"), F.min("lower").alias("least"))
    slots = _top(rows, anchors.join(limits, "vec_id"), negatives, blocks)
    # At most positives * negatives rows for each anchor, slot after slot from the top.
    ranked = slots.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "score"))).alias("all"))
    window = F.slice(F.filter("all", lambda n: n["score"] <= F.col("upper")), 1, negatives)
    return (close.join(ranked, "anchor_id").withColumn("all", window).withColumn("all", F.filter("all", lambda n: n["score"] >= F.col("lower")))
            .select("anchor_id", "positive_id", "positive_score", F.posexplode("all").alias("at", "n"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("n.vec_id").alias("negative_id"),
                    "positive_score", F.col("n.score").alias("negative_score")))
