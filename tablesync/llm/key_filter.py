"""A bit table of fixed size that says which keys can't be in a set.

It lets tasks drop most rows before a shuffle. Its size doesn't grow with the set: with more keys it
only lets more rows through, and the join that follows decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25


def _place(key: Column) -> tuple[Column, Column]:
    """The word of the table that a hash falls on, and its bit there."""
    return F.floor(F.pmod(key, F.lit(BITS)) / 64), F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(key, F.lit(64)).cast("int"))


def key_words(hashes: DataFrame, column: str) -> DataFrame:
    """The table for a column of 64-bit hashes, as ``word`` and ``bits``; it has BITS / 64 rows at most."""
    word, bit = _place(F.col(column))
    return hashes.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))


def key_bits(hashes: DataFrame, column: str) -> np.ndarray:
    """The same table as an array; BITS / 64 numbers at most reach the driver."""
    found = key_words(hashes, column).toPandas()
    words = np.zeros(BITS // 64, np.int64)
    words[found["word"].to_numpy(np.int64)] = found["bits"]
    return words.view(np.uint64)


def parted(rows: DataFrame, key: Column, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` may be in the only column of ``hashes``, and those whose key can't. No row leaves its partition."""
    word, bit = _place(key)
    table = key_words(hashes, hashes.columns[0]).select(F.col("word").alias("_key_word"), F.col("bits").alias("_key_bits"))
    marked = rows.join(F.broadcast(table), word == F.col("_key_word"), "left")
    held = F.coalesce(F.col("_key_bits").bitwiseAND(bit) != 0, F.lit(False))
    columns = [F.col(f"`{c}`") for c in rows.columns]
    return marked.filter(held).select(columns), marked.filter(~held).select(columns)


def may_hold(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes.astype(np.uint64) & np.uint64(BITS - 1)
    return (words[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
