"""Score documents for quality by what preferences between pairs of them teach.

Each labelled good document is preferred to some labelled bad ones. A Bradley-Terry model, in which the chance
that one document is preferred follows from the difference of their scores, is fitted to these pairs: a logistic loss on
differences of features. A document's score is a sum of steps, one for the bin that each statistic of its whole
text falls into. The threshold is the quantile of the training documents' scores with the share of bad ones below it.

Statistics are gathered by Spark over all texts. The model is fitted on at most ``TRAINING_ROWS`` labelled
documents, picked by a hash of their ids. NULL and empty texts are scored like any text without words. Without
both good and bad labels every score is 0.5. Repeated rows are scored alike, a document with several labels counts with
each, labels that are NULL are left out, other columns are ignored and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.quality import features, text_statistics
from tablesync.llm.sampling import hashed_sample
from tablesync.session import checkpoint_root

TRAINING_ROWS = 20_000
#: Bins of a feature, bad documents that each good one is compared with (and the reverse), and the weight of the penalty.
BINS, PARTNERS, PENALTY = 24, 4, 1e-4


@dataclass
class Ranking:
    """Steps of a score for each feature, and the score that parts good from bad."""

    borders: list[np.ndarray]
    steps: np.ndarray
    threshold: float = 0.0

    def bins(self, values: np.ndarray) -> np.ndarray:
        """One column for each feature and bin: 1 where the value is in this bin or a higher one."""
        return np.concatenate([values[:, i, None] >= b for i, b in enumerate(self.borders)], axis=1).astype(float)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Between 0 and 1, with the threshold at 0.5."""
        return 1 / (1 + np.exp(np.clip(self.threshold - self.bins(values) @ self.steps, -500, 500)))


def preference_pairs(good: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Rows preferred and rows they are preferred to: every row meets ``PARTNERS`` of the other kind."""
    draw = np.random.default_rng(seed)
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    return (np.concatenate([np.repeat(better, PARTNERS), draw.choice(better, len(worse) * PARTNERS)]),
            np.concatenate([draw.choice(worse, len(better) * PARTNERS), np.repeat(worse, PARTNERS)]))


def fit(values: np.ndarray, good: np.ndarray, rounds: int = 25) -> Ranking:
    """Fit the steps by Newton's method to preferences of good rows over bad ones."""
    model = Ranking([np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:])) if len(column) else column for column in values.T], np.zeros(0))
    if good.all() or not good.any():
        return Ranking([], np.zeros(0))
    binned = model.bins(values)
    preferred, other = preference_pairs(good)
    difference = binned[preferred] - binned[other]
    steps = np.zeros(difference.shape[1])
    for _ in range(rounds):
        surprise = 1 / (1 + np.exp(difference @ steps))
        slope = difference.T @ surprise / len(difference) - PENALTY * steps
        curve = (difference * (surprise * (1 - surprise))[:, None]).T @ difference / len(difference) + PENALTY * np.eye(len(steps))
        change = np.linalg.solve(curve, slope)
        steps += change
        if np.abs(change).max() < 1e-6:
            break
    scores = binned @ steps
    middle = (np.sum(~good) - 0.5) / (len(good) - 1)  # between the last of the bad rows and the first of the good ones
    return Ranking(model.borders, steps, float(np.quantile(scores, middle)))


def train(stats: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", most: int = TRAINING_ROWS) -> Ranking:
    """Fit on about ``most`` of the labelled documents, or all if there are fewer."""
    rows = hashed_sample(stats.join(labels.select(key, label).dropna(), key), key, most, labels.count())
    return fit(features(rows), rows[label].to_numpy(float) >= 0.5)


def score(stats: DataFrame, model: Ranking, key: str = "doc_id") -> DataFrame:
    """``key``, ``score`` (0 to 1) and ``predicted`` (1 from the threshold on) for every row of text statistics."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.score(features(batch.to_pandas())) if model.borders else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(found), pa.array((found >= 0.5).astype(np.int32))], ["key", "score", "predicted"])

    return stats.mapInArrow(run, f"key {stats.schema[key].dataType.simpleString()}, score double, predicted int").withColumnRenamed("key", key)


def held_out_rows(key: str = "doc_id") -> Column:
    """The third of documents that is never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document of the folder, learned from two thirds of the labelled ones."""
    checkpoint_root(spark)
    stats = text_statistics(spark.read.parquet(f"{data_dir}/documents.parquet")).checkpoint()
    model = train(stats.where(~held_out_rows()), spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out_rows()))
    return score(stats, model).select("doc_id", held_out_rows().alias("held_out"), "score", "predicted")
