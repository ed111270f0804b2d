"""Predict the language of texts with multinomial naive Bayes over hashed character n-grams.

Letters are lower-cased and everything between words becomes one space; pairs and triples of the
characters left are hashed into a fixed number of buckets. Training counts buckets per language over
all labelled texts: each task adds up its own counts, Spark sums them, and only languages x buckets
numbers reach the driver. The log-probability matrix goes to every task, which scores whole blocks
of texts with numpy.

A text that is NULL or has no letter is ``und`` with score 0, as is every text when nothing was
labelled. Equal scores go to the language first in order. Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.text_blocks import Block, blocks, flat_bytes

BITS = 16
UNKNOWN = "und"


@cache
def _is_letter() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def ngrams(block: Block) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Bucket of the pair and of the triple that begins at each kept character (the number of buckets
    where none fits into the document), the documents' bounds, and which documents have a letter."""
    data, bounds = flat_bytes(pc.utf8_lower(block.rows.column("text").cast(pa.large_string())))
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    bounds = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[bounds]
    letter = _is_letter()[chars]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    counts = lambda marks: np.concatenate(([0], np.cumsum(marks)))[bounds]
    has_letter = np.diff(counts(letter)) > 0
    text, ends = np.where(letter, chars, 32)[keep].astype(np.uint32), counts(keep)
    found = []
    for n in (2, 3):
        code = np.zeros(len(text), np.uint32)
        for k in range(n):
            code[:len(text) - k] = code[:len(text) - k] * np.uint32(0x9E3779B1) + text[k:]
        code = ((code ^ (code >> 15)) * np.uint32(0x85EBCA77)) >> np.uint32(32 - BITS)
        for k in range(1, n):
            last = ends[1:] - k
            code[last[last >= ends[:-1]]] = 1 << BITS
        found.append(code)
    return found, ends, has_letter


def train(labelled: DataFrame, text: str = "text", label: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages in order, and the log probability of each bucket in each; the last bucket counts 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for block in blocks(batches):
            codes, ends, _ = ngrams(block)
            names = block.rows.column("label").dictionary_encode()
            of = np.repeat(names.indices.to_numpy(), np.diff(ends))
            for i, name in enumerate(names.dictionary.to_pylist()):
                sums[name] = sums.get(name, 0) + sum(np.bincount(c[of == i], minlength=(1 << BITS) + 1) for c in codes)
        for name, counts in sums.items():
            at = np.flatnonzero(counts[:-1])
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()),
                                              pa.array(counts[at], pa.int64())], ["label", "bucket", "n"])

    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("label")).dropna()
    found = (rows.mapInArrow(run, "label string, bucket int, n long")
             .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["label"].unique())
    counts = np.zeros((len(languages), (1 << BITS) + 1))
    counts[np.searchsorted(languages, found["label"]) if languages else [], found["bucket"].astype(int)] = found["n"]
    logs = np.log((counts + 0.5) / (counts + 0.5).sum(1, keepdims=True))
    logs[:, -1] = 0
    return languages, logs.astype(np.float32)


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text") -> DataFrame:
    """All columns of ``docs``, then ``lang_pred`` and ``score``, the probability of that language."""
    languages, logs = model
    names = [f"c{i}" for i in range(len(docs.columns))]
    held = docs.sparkSession.sparkContext.broadcast(logs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            best, score = np.full(len(block), UNKNOWN, object), np.zeros(len(block))
            if languages:
                codes, ends, known = ngrams(block)
                total = np.stack([np.diff(np.concatenate(([0], np.cumsum(sum(row[c] for c in codes), dtype=np.float64)))[ends])
                                  for row in held.value], 1)
                total = np.exp(total - total.max(1, keepdims=True))
                best[known] = np.array(languages, object)[total.argmax(1)][known]
                score[known] = (total.max(1) / total.sum(1))[known]
            yield pa.RecordBatch.from_arrays([*block.rows.columns[:-1], pa.array(best, pa.string()), pa.array(score)],
                                             [*names, "lang_pred", "score"])

    rows = docs.toDF(*names).withColumn("text", F.col(names[docs.columns.index(text)]))
    schema = ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, docs.schema))
    return rows.mapInArrow(run, f"{schema}, lang_pred string, score double").toDF(*docs.columns, "lang_pred", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; the rest are held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = train(docs.filter(~held_out))
    return predict(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
