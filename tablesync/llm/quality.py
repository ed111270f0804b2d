"""Keep or drop documents by fixed rules and a learned score over their statistics.

Tasks gather each document's statistics from its whole text with numpy. Boosted trees learn from
documents with a quality label what good ones look like; more symbols, repeated lines or repeated
word triples never raise the score. A document that fails the fixed rules is dropped whatever its
score.

A NULL or empty text has no words and fails. Words are split at ASCII white space. Repeated rows are
judged alike; where a label's document is repeated, each copy counts in training.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.boosted_trees import Trees, fit
from tablesync.llm.sampling import hashed_sample
from tablesync.llm.text_blocks import IS_SPACE, Block, blocks, pieces, words
from tablesync.session import checkpoint_root

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_upper", "n_digits", "n_marks")
#: What the trees see, and the direction in which the score may move with it.
FEATURES = {"log_words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeats": -1, "distinct": 0, "upper": 0, "digits": 0, "marks": 0}
#: Labelled documents that the trees are fitted on at most.
TRAINING_ROWS = 20_000


def _in(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(chars))


SYMBOL, UPPER, DIGIT = _in(b"#*$%&|<>"), _in(bytes(range(65, 91))), _in(b"0123456789")
MARK = _in(bytes(range(0x21, 0x7F))) & ~_in(bytes(range(97, 123))) & ~UPPER & ~DIGIT


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def statistics(block: Block) -> dict[str, np.ndarray]:
    data, bounds = block.data, block.bounds
    coded, ends = words(block)
    word = coded.indices.to_numpy().astype(np.uint64)
    document = np.repeat(np.arange(len(block)), np.diff(ends)).astype(np.uint64)
    per_document = lambda marks: np.bincount(document[marks].astype(np.int64), minlength=len(block))
    repeated, seen = np.zeros(len(word), bool), np.zeros(len(word), bool)
    if len(word) > 2:
        # A 64-bit hash of the triple and its document stands for both.
        key = (word[:-2] * np.uint64(0x9E3779B97F4A7C15) + word[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + word[2:]
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) + document[2:] * np.uint64(0xA0761D6478BD642F)
        inside = document[:-2] == document[2:]
        windows = np.flatnonzero(inside)[_repeats(key[inside])]
        for k in range(3):
            repeated[windows + k] = True
    seen[np.unique(document * np.uint64(len(coded.dictionary) + 1) + word, return_index=True)[1]] = True

    is_break = data == 0x0A
    begins = ~is_break
    begins[1:] &= is_break[:-1]
    firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[firsts] = ~is_break[firsts]
    starts = np.flatnonzero(begins)  # of lines that aren't empty
    lines = pieces(data[~is_break], np.cumsum(~is_break)[starts] - 1).dictionary_encode()
    of = np.searchsorted(bounds, starts, "right") - 1
    key = of * (len(lines.dictionary) + 1) + lines.indices.to_numpy()
    again = np.ones(len(starts), bool)
    again[np.unique(key, return_index=True)[1]] = False
    visible = np.concatenate(([0], np.cumsum(~IS_SPACE[data])))
    has_word = visible[np.append(starts[1:], len(data))] > visible[starts] if len(starts) else again
    return dict(zip(COUNTS, (
        np.diff(ends), block.per_document(~IS_SPACE[data] & ((data & 0xC0) != 0x80)), block.per_document(SYMBOL[data]),
        np.bincount(of[again & has_word], minlength=len(block)), per_document(repeated), np.bincount(of[has_word], minlength=len(block)),
        per_document(seen), block.per_document(UPPER[data]), block.per_document(DIGIT[data]), block.per_document(MARK[data]))))


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the statistics in ``COUNTS`` of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = statistics(block)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("key"), *[pa.array(v.astype(np.int64)) for v in found.values()]], ["key", *found])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = ", ".join([f"key {rows.schema['key'].dataType.simpleString()}", *[f"{c} long" for c in COUNTS]])
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def features(rows: pd.DataFrame) -> np.ndarray:
    count, chars = np.maximum(rows.n_words, 1), np.maximum(rows.word_chars, 1)
    return np.stack([np.log1p(rows.n_words), rows.word_chars / count, rows.n_symbols / chars, rows.n_dup_lines / np.maximum(rows.n_lines, 1),
                     rows.n_repeat_words / count, rows.n_distinct / count, rows.n_upper / chars, rows.n_digits / chars, rows.n_marks / chars], 1)


def train(stats: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", most: int = TRAINING_ROWS) -> Trees:
    """Fit on the labelled documents, about ``most`` of them by the hash of their keys."""
    rows = hashed_sample(stats.join(labels.select(key, label).dropna(), key), key, most, labels.count())
    return fit(features(rows), rows[label].to_numpy(float), list(FEATURES.values()))


def judge(stats: DataFrame, model: Trees, least: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``score`` and ``kept`` to document statistics."""
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in stats.schema] + ["score double"])

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part.assign(score=model.score(features(part)))

    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return stats.mapInPandas(run, schema).withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= least))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether to keep it, learned from the labelled ones."""
    checkpoint_root(spark)
    stats = text_statistics(spark.read.parquet(f"{data_dir}/documents.parquet")).checkpoint()
    model = train(stats, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judge(stats, model).select("doc_id", *COUNTS[:5], "base_failed", "kept", "score")
