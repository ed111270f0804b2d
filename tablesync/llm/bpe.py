"""Encode texts with a byte-pair tokenizer through a table of distinct words, and decode them.

Every task cuts its documents into words where no token can reach across, looks each word up in a
table, and hands only words that it has not met before to the tokenizer; the ids then go back to the
words' positions with one gather. Decoding gathers the pieces of the vocabulary by id. Nothing is
shuffled, and the word table is emptied when it reaches its limit, so memory stays bounded.

NULL and empty texts give no ids and an empty text. Rows are kept as they are, repeated ones too, and
only the columns named are read.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.text_blocks import IS_SPACE, Block, blocks, pieces

#: Words that a task remembers at most.
TABLE_LIMIT = 500_000

IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
#: Marks before which a run of letters ends for every tokenizer.
CLOSES = np.zeros(256, bool)
CLOSES[list(b",.;:!?#&%*$+=/()")] = True


def cut_points(block: Block) -> np.ndarray:
    """Where white space follows a visible character, where closing marks follow a letter, and where
    documents begin.

    White space goes with the word after it, as byte-level tokenizers take it. After a character
    beyond Latin-1 letters there is no cut: it might itself be white space. Marks that occur in
    contractions or special tokens stay with their word.
    """
    data = block.data
    cut = np.zeros(len(data), bool)
    cut[1:] = IS_SPACE[data[1:]] & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    cut[1:] |= CLOSES[data[1:]] & IS_LETTER[data[:-1]]
    cut[2:] |= IS_SPACE[data[2:]] & (data[:-2] == 0xC3) & (data[1:-1] >= 0x80)
    cut[block.bounds[:-1][block.bounds[:-1] < block.bounds[1:]]] = True
    return np.flatnonzero(cut)


class WordTable:
    """Ids of the words met so far."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.clear()

    def clear(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def lookup(self, distinct: list[bytes]) -> np.ndarray:
        """The table's row for each word; new words are encoded once."""
        if len(self.rows) > TABLE_LIMIT:
            self.clear()
        new = [w for w in distinct if w not in self.rows]
        if new:
            found = [e.ids for e in self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)]
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32))
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(x) for x in found]))
        return np.fromiter(map(self.rows.__getitem__, distinct), np.int64, len(distinct))

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block, and the bounds of its documents in them."""
        starts = cut_points(block)
        coded = pieces(block.data, starts).dictionary_encode()
        row = self.lookup(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        counts = self.ends[row + 1] - self.ends[row]
        ends = np.concatenate(([0], np.cumsum(counts)))
        ids = self.ids[np.repeat(self.ends[row] - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(starts, block.bounds)]


class ByteTable(WordTable):
    """Ids of whole texts for byte-level vocabularies whose ids follow the order of their merges.

    tiktoken gives the same ids there in less time than it takes to look words up. Texts whose white space is too long
    for its pattern are left to the tokenizer itself.
    """

    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, path: str, ranks: dict[bytes, int], special: dict[str, int]):
        import tiktoken

        super().__init__(path)
        self.ranked = tiktoken.Encoding("ranks", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def ids_of(self, text: str) -> list[int]:
        try:
            return self.ranked.encode(text, allowed_special="all")
        except ValueError:
            return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        found = [self.ids_of(text) if text else [] for text in block.rows.column("text").to_pylist()]
        ends = np.concatenate(([0], np.cumsum([len(ids) for ids in found])))
        return np.fromiter(chain.from_iterable(found), np.uint32, ends[-1]), ends


def word_table(path: str) -> WordTable:
    """The faster of both tables that fits the tokenizer file."""
    with open(path, encoding="utf-8") as source:
        file = json.load(source)
    vocabulary, added = file["model"].get("vocab", {}), {t["content"]: t["id"] for t in file["added_tokens"]}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in file["model"].get("merges", [])]
    plain = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    in_order = isinstance(vocabulary, dict) and [vocabulary.get(m) for m in merged] == list(range(256, 256 + len(merged)))
    if file["normalizer"] or file["pre_tokenizer"] != plain or not merged or not in_order:
        return WordTable(path)
    # Printable Latin-1 characters stand for their own bytes, and the characters from 256 on for all others, in order.
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b and b != 0xAD]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in added}
    return ByteTable(path, ranks, added)


def binary(data: np.ndarray, bounds: np.ndarray, kind: pa.DataType = pa.binary()) -> pa.Array:
    """Slices of an array as a binary or string column."""
    return pa.Array.from_buffers(kind, len(bounds) - 1, [
        None, pa.py_buffer((bounds * data.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


class Pieces:
    """The vocabulary by id, to turn ids into text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        size = max(self.library.get_vocab(with_added_tokens=True).values()) + 1
        self.by_id = pa.array([f" {self.library.id_to_token(i) or ''}".encode() for i in range(size)], pa.large_binary())

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Each document's pieces joined by a space, or as the tokenizer's own decoder joins them."""
        if self.library.decoder is not None:
            return pa.array([self.library.decode(ids[a:b].tolist(), skip_special_tokens=False)
                             for a, b in zip(bounds, bounds[1:])], pa.string())
        joined = self.by_id.take(pa.array(ids))
        data, ends = np.frombuffer(joined.buffers()[2] or b"", np.uint8), np.frombuffer(joined.buffers()[1], np.int64)
        ends = ends[bounds] if len(ids) else np.zeros(len(bounds), np.int64)
        keep = np.ones(ends[-1], bool)
        keep[ends[:-1][ends[:-1] < ends[1:]]] = False  # the space before a document's first piece
        return binary(data[:len(keep)][keep], np.concatenate(([0], np.cumsum(keep)))[ends], pa.string())


def encode(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """``key`` and ``ids``: the text's ids as little-endian unsigned 32-bit integers.

    With ``decoded`` the same tasks turn the ids back into text. ``tokenizer`` is the path of a
    tokenizer file that every executor can open.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, vocabulary = WordTable(tokenizer), Pieces(tokenizer) if decoded else None
        for block in blocks(batches, "text"):
            ids, bounds = table.encode(block)
            columns = {"key": block.rows.column("key"), "ids": binary(ids, bounds)}
            if vocabulary:
                columns["decoded"] = vocabulary.decode(ids, bounds)
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, ids binary" + ", decoded string" * decoded
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, to all columns."""
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in encoded.schema)}, decoded string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Pieces(tokenizer)
        for block in blocks(batches, "ids"):
            texts = vocabulary.decode(block.data.view(np.uint32), block.bounds // 4)
            yield pa.RecordBatch.from_arrays([*block.rows.columns, texts], [*block.rows.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema)


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; number of ids, and digests of the ids and the decoded text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = encode(spark.read.parquet(f"{data_dir}/documents.parquet"), path, decoded=True)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
