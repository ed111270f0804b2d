"""Texts of Arrow batches as flat byte arrays, so that tasks work on whole blocks with numpy.

A block holds the UTF-8 bytes of some whole documents one after another, and the bounds between
them. Blocks are cut by size, so a task's memory follows the block and not the table; one very long
document makes a block of its own. NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed and carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@dataclass
class Block:
    rows: pa.RecordBatch
    data: np.ndarray  # uint8, all documents in a row
    bounds: np.ndarray  # int64, one more than documents

    def __len__(self) -> int:
        return self.rows.num_rows

    def per_document(self, marks: np.ndarray) -> np.ndarray:
        """How many marked bytes each document has."""
        return np.diff(np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))[self.bounds])


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without gaps, and the bounds of its values."""
    kind = pa.large_string() if pa.types.is_string(column.type) else column.type
    if column.null_count:
        column = pc.fill_null(column, "" if pa.types.is_large_string(kind) else b"")
    column = column.cast(kind).cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if column.buffers()[2] is None or not len(bounds):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = 1 << 20) -> Iterator[Block]:
    """Cut batches into blocks of about ``size`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, bounds = flat_bytes(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
            last = min(last, batch.num_rows)
            yield Block(batch.slice(first, last - first), data[bounds[first]:bounds[last]],
                        bounds[first:last + 1] - bounds[first])
            first = last
    pa.default_memory_pool().release_unused()  # the worker may sit idle after this task


def pieces(data: np.ndarray, starts: np.ndarray) -> pa.LargeBinaryArray:
    """The pieces of ``data`` that begin at ``starts``, each reaching to the next one."""
    offsets = np.append(starts, len(data)).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def word_bytes(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The block's bytes without white space, where each word begins in them, and the bounds of the
    documents in the list of words."""
    inside = ~IS_SPACE[block.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = block.bounds[:-1][block.bounds[:-1] < block.bounds[1:]]
    begins[firsts] = inside[firsts]
    bounds = np.concatenate(([0], np.cumsum(begins, dtype=np.int64)))[block.bounds]
    return block.data[inside], np.flatnonzero(begins[inside]), bounds


def words(block: Block) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Every word between white space as an index into the block's distinct words, and the bounds of
    the documents in them."""
    data, starts, bounds = word_bytes(block)
    return pieces(data, starts).dictionary_encode(), bounds
