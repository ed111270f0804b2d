"""Write documents as token ids into compressed, ordered files, and read them back.

A token file is a Parquet folder with one row per block. A block's payload holds the ids of some
documents in ascending key order, each document compressed on its own with a zstandard dictionary
that all share; ``offsets`` says where in the payload each one lies, so a short document is read
without unpacking its neighbours. The dictionary is a small table beside the blocks, and every block
names the hash of the dictionary it needs.

NULL and empty texts give only the end id. Rows with a NULL key come first; repeated keys are kept,
in no set order among themselves. An empty table gives a file without blocks.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.bpe import word_table
from tablesync.llm.text_blocks import blocks, flat_bytes
from tablesync.session import new_work_dir

BLOCK = ("shard int, first_key long, last_key long, dictionary string, tokens_before long, tokens long, "
         "keys array<long>, offsets array<int>, counts array<int>, payload binary")


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int, documents: int = 1000, size: int = 64 << 10) -> bytes:
    """A zstandard dictionary from the ids of about ``documents`` documents, taken by the hash of their
    keys; at most 16 KB of each and twice that many documents reach the driver. Empty for tiny tables."""
    import zstandard

    share = min(1.0, documents / max(1, docs.count()))
    few = docs.filter(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * documents)
    found = [bytes(r.frame) for r in few.mapInArrow(_encoder(tokenizer, end_id, b"", []), "key long, shard int, n int, frame binary")
             .select(F.substring("frame", 1, 16 << 10).alias("frame")).collect()]
    try:
        return zstandard.train_dictionary(size, found).as_bytes()
    except zstandard.ZstdError:
        return b""


def _encoder(tokenizer: str, end_id: int, dictionary: bytes, bounds: list[int], level: int | None = None):
    """Encodes and packs each document; ``level`` None leaves the ids unpacked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        table = word_table(tokenizer)
        packer = level is not None and zstandard.ZstdCompressor(
            level=level, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for block in blocks(batches):
            ids, ends = table.encode(block)
            ids = np.insert(ids, ends[1:], end_id)
            ends = ends + np.arange(len(ends))
            raw = memoryview(ids.astype("<u4").tobytes())
            frames = (raw[4 * a:4 * b] for a, b in zip(ends.tolist(), ends[1:].tolist()))
            key = block.rows.column("key")
            shard = np.searchsorted(np.array(bounds, np.int64), key.fill_null(-1 << 63).to_numpy(zero_copy_only=False), "left")
            yield pa.RecordBatch.from_arrays(
                [key, pa.array(shard, pa.int32()), pa.array(np.diff(ends), pa.int32()),
                 pa.array([packer.compress(f) if packer else bytes(f) for f in frames], pa.binary())],
                ["key", "shard", "n", "frame"])
    return run


def _packer(digest: str, block_bytes: int):
    """Gathers sorted documents into blocks; a task holds one block at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before, held, held_bytes = None, 0, [], 0

        def block() -> pa.RecordBatch:
            keys, counts, frames = (pa.concat_arrays([h.column(c) for h in held]) for c in ("key", "n", "frame"))
            data, offsets = flat_bytes(frames)
            known = [k for k in (keys[0].as_py(), keys[-1].as_py()) if k is not None]
            row = {"shard": shard, "first_key": keys[0].as_py(), "last_key": known[-1] if known else None, "dictionary": digest,
                   "tokens_before": before, "tokens": int(np.sum(counts.to_numpy(), dtype=np.int64)), "keys": keys.to_pylist(),
                   "offsets": offsets.tolist(), "counts": counts.to_pylist(), "payload": data.tobytes()}
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64()),
                     pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), kinds)], list(row))

        for batch in batches:
            shards = batch.column("shard").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
            for a, b in zip(cuts, cuts[1:]):
                for at in range(a, b, 256):  # a block is closed between so many documents
                    part = batch.slice(at, min(256, b - at))
                    if held and (shards[a] != shard or held_bytes >= block_bytes):
                        yield (done := block())
                        before, held, held_bytes = before + done.column("tokens")[0].as_py(), [], 0
                    if shards[a] != shard:
                        shard, before = int(shards[a]), 0
                    held.append(part)
                    held_bytes += int(flat_bytes(part.column("frame"))[1][-1])
        if held:
            yield block()
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
                 shards: int | None = None, level: int = 3, block_bytes: int = 4 << 20) -> None:
    """Encode every text, append ``end_id`` to each and write all in ascending order of ``key``.

    Shards are key ranges of about equal numbers of documents; the split points come from the key
    column alone, so texts are encoded once and only packed ids are shuffled.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / shards for i in range(1, shards)]
    bounds = sorted(set(rows.select(F.percentile_approx("key", steps)).first()[0] or [])) if steps else []
    dictionary = train_dictionary(rows, tokenizer, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "hash string, content binary").write.parquet(f"{path}/dictionary")
    (rows.mapInArrow(_encoder(tokenizer, end_id, dictionary, bounds, level), "key long, shard int, n int, frame binary")
     .repartition(len(bounds) + 1, "shard").sortWithinPartitions("shard", "key")
     .mapInArrow(_packer(digest, block_bytes), BLOCK)
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_tokens(spark: SparkSession, path: str, only: list[int] | None = None) -> DataFrame:
    """``key``, ``start`` (ids before the document in the whole file), ``n`` and ``ids`` (little-endian
    unsigned 32-bit). ``only`` names the keys to read: other blocks are skipped by their key range, and
    other documents of a block are not unpacked."""
    dictionaries = {r.hash: bytes(r.content) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    stored = spark.read.schema(BLOCK).parquet(f"{path}/blocks")
    # One row per shard, so the running sum is over a small table of known size.
    totals = stored.groupBy("shard").agg(F.sum("tokens").alias("t"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("shard", F.coalesce(F.sum("t").over(earlier), F.lit(0)).alias("shard_start"))
    if only is not None:
        stored = stored.filter((F.col("last_key") >= min(only, default=0)) & (F.col("first_key") <= max(only, default=-1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            content = dictionaries[row["dictionary"]]
            unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content) if content else None).decompress
            keys, counts = row["keys"], np.array(row["counts"], np.int64)
            starts = row["tokens_before"] + np.cumsum(counts) - counts
            wanted = range(len(keys)) if only is None else [i for i, k in enumerate(keys) if k in only]
            payload, cut = memoryview(row["payload"]), row["offsets"]
            for at in range(0, len(wanted), 512):
                some = list(wanted[at:at + 512])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(some), pa.int32()), pa.array([keys[i] for i in some], pa.int64()),
                     pa.array(starts[some], pa.int64()), pa.array(counts[some], pa.int64()),
                     pa.array([unpack(payload[cut[i]:cut[i + 1]]) for i in some], pa.binary())],
                    ["shard", "key", "start", "n", "ids"])

    found = stored.select("shard", "dictionary", "tokens_before", "keys", "offsets", "counts", "payload").mapInArrow(
        run, "shard int, key long, start long, n long, ids binary")
    return found.join(F.broadcast(offsets), "shard").select(
        "key", (F.col("start") + F.col("shard_start")).alias("start"), "n", "ids")


def token_file_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids and report from the files where each one lies, and its checksum."""
    path = new_work_dir(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer, end_id=2)
    return read_tokens(spark, path).select(
        F.col("key").alias("doc_id"), "start", F.col("n").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
