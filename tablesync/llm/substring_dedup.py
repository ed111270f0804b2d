"""Remove every byte that lies in a long string occurring more than once in the corpus.

The suffixes of all texts are sorted into buckets by their first ``LENGTH`` bytes; strings that share
a bucket are repeats. As in bucket-pointer refinement, buckets begin with short grams, and a bucket of
twice the length is named by the identifiers of two shorter ones, at an offset and further on; each
step reuses what the step before has named. Identifiers are 64-bit hashes, so tasks can name buckets
without talking to each other.

Most suffixes can't have a partner, so a coarser sorting comes first. Every long string belongs to the
bucket of the smallest gram in it, which equal strings share. Neighbouring strings with the same smallest gram form a
run. A first pass counts the smallest grams. A second one compares whole runs where the gram is
repeated: equal runs need no closer look. The third passes on the single strings of runs whose gram
has different surroundings, and sorts them by identifier. Strings of a very frequent gram are dealt to
several tasks by their identifier.

A NULL text counts as empty; shorter texts than ``LENGTH`` bytes lose nothing. Rows are told apart by key and text,
so repeated rows are repeats of each other and lose all long strings. Keys may be NULL.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.bpe import binary
from tablesync.llm.key_filter import key_bits, may_hold
from tablesync.llm.text_blocks import Block, blocks
from tablesync.session import checkpoint_root

LENGTH, GRAM = 200, 32
WINDOW = LENGTH - GRAM + 1
#: Different runs of one gram that a task compares; more are dealt out. So many grams are dealt out at most.
MOST_RUNS, MOST_HOT = 20_000, 1 << 16


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Name a bucket by the identifiers of two others."""
    h = a * np.uint64(0x9E3779B97F4A7C15)
    h += b
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def bucket_ids(data: np.ndarray, step: int = 1 << 15) -> tuple[np.ndarray, np.ndarray]:
    """For each offset with ``LENGTH`` bytes from it on, the string's bucket and its smallest gram."""
    count = max(0, len(data) - LENGTH + 1)
    whole, least = np.empty(count, np.uint64), np.empty(count, np.uint64)
    for at in range(0, count, step):
        part = data[at:at + step + LENGTH - 1]
        ids, size = part.astype(np.uint64), 1
        while size < 8:  # the bytes themselves
            ids = ids[:-size] | ids[size:] << np.uint64(8 * size)
            size *= 2
        while size < GRAM:
            ids, size = _pair(ids[:-size], ids[size:]), 2 * size
        low, span = ids, 1
        while 2 * span <= WINDOW:
            low, span = np.minimum(low[:-span], low[span:]), 2 * span
        low = np.minimum(low[:len(low) - WINDOW + span], low[WINDOW - span:]) if span < WINDOW else low
        while 2 * size <= LENGTH:
            ids, size = _pair(ids[:-size], ids[size:]), 2 * size
        ids = _pair(ids[:len(ids) - LENGTH + size], ids[LENGTH - size:])
        whole[at:at + step], least[at:at + step] = ids, low
    return whole, least


def runs(block: Block) -> tuple[np.ndarray, ...]:
    """Buckets of all strings; and per run its gram, first offset, number of strings, document, and
    whether strings of its own may be equal, as in texts that go round in a short circle."""
    whole, least = bucket_ids(block.data)
    fits = np.zeros(len(whole), bool)
    long = np.flatnonzero(np.diff(block.bounds) >= LENGTH)
    edge = np.zeros(len(block.data) + 1, np.int8)
    edge[block.bounds[long]] += 1
    edge[block.bounds[long + 1] - LENGTH + 1] -= 1
    fits = np.cumsum(edge[:len(whole)], dtype=np.int8) > 0
    new = fits.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~fits[:-1]
    new[block.bounds[long]] = True
    start = np.flatnonzero(new)
    end = np.minimum(np.append(start[1:], len(whole)), block.bounds[np.searchsorted(block.bounds, start, "right")] - LENGTH + 1)
    # The first and the last string of a run have to cover it: longer ones are cut.
    parts = -(-(end - start) // WINDOW)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start, end = np.repeat(start, parts) + within * WINDOW, np.repeat(end, parts)
    n = np.minimum(end - start, WINDOW)
    again = np.zeros(len(whole) + 1, np.int64)
    for at in range(0, len(whole), 1 << 15):
        part = whole[at:at + (1 << 15) + WINDOW]
        ordered = np.sort(part)
        if (same := ordered[1:] == ordered[:-1]).any():
            again[at:at + len(part)] |= np.isin(part, ordered[1:][same])
    again = np.concatenate(([0], np.cumsum(again)))
    return whole, least[start], start, n, np.searchsorted(block.bounds, start, "right") - 1, again[start + n] - again[start] > 1


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        _, gram, _, _, _, circular = runs(block)
        gram, n = np.unique(np.concatenate((gram, gram[circular])), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(n)], ["gram", "n"])


def _run_names(repeated):
    """Runs whose gram may be repeated, named by their first and last string."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            whole, *found = runs(block)
            some = may_hold(repeated.value, found[0])
            gram, start, n, of, circular = (x[some] for x in found)
            name = _pair(_pair(whole[start], whole[start + n - 1]), n.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("row").take(pa.array(of)), pa.array(gram.view(np.int64)), pa.array(name.view(np.int64)),
                 pa.array(start - block.bounds[of]), pa.array(n), pa.array(circular)], ["row", "gram", "name", "start", "n", "circular"])
    return run


def _strings(mixed, hot):
    """The single strings of runs that need a closer look; equal runs of a task once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, shares = hot.value
        for block in blocks(batches):
            whole, gram, start, n, of, _ = runs(block)
            some = np.flatnonzero(may_hold(mixed.value, gram))
            name = _pair(_pair(whole[start[some]], whole[start[some] + n[some] - 1]), n[some].astype(np.uint64))
            some = some[np.sort(np.concatenate([np.unique(name, return_index=True)[1], _second(name)]))]
            gram, start, n, of = gram[some], start[some], n[some], of[some]
            ends = np.concatenate(([0], np.cumsum(n)))
            offset = np.arange(ends[-1]) + np.repeat(start - ends[:-1], n)
            row, share = np.repeat(np.arange(len(n)), n), np.zeros(ends[-1], np.int64)
            if len(frequent):
                place = np.minimum(np.searchsorted(frequent, gram), len(frequent) - 1)
                parts = np.repeat(np.where(frequent[place] == gram, shares[place], 1), n)
                share = (whole[offset] % parts.astype(np.uint64)).astype(np.int64)
                order = np.lexsort((offset, share, row))
                row, share, offset = row[order], share[order], offset[order]
            cut = np.flatnonzero(np.concatenate((np.ones(min(1, len(row)), bool), (row[1:] != row[:-1]) | (share[1:] != share[:-1]))))
            first, bounds = row[cut], np.append(cut, len(row))
            # Steps from one string to the next are mostly 1, which packs well.
            at = offset - block.bounds[of[row]]
            steps = np.diff(at, prepend=0)
            steps[cut] = at[cut]
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("row").take(pa.array(of[first])), pa.array(gram[first].view(np.int64)), pa.array(share[cut]),
                 binary(whole[offset], bounds), binary(steps.astype(np.uint32), bounds)], ["row", "gram", "share", "ids", "steps"])
    return run


def _second(name: np.ndarray) -> np.ndarray:
    """Where each repeated name occurs again: one more witness that the run is a repeat."""
    order = np.argsort(name, kind="stable")
    same = name[order][1:] == name[order][:-1]
    first_repeat = same & ~np.concatenate(([False], same[:-1])) if len(same) else same
    return order[1:][first_repeat]


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte spans of strings that share a bucket; a gram's strings arrive together."""
    def found(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids = np.concatenate([np.frombuffer(i, np.uint64) for b in held for i in b.column("ids").to_pylist()])
        steps = np.concatenate([np.frombuffer(i, np.uint32) for b in held for i in b.column("steps").to_pylist()]).astype(np.int64)
        rows = np.concatenate([b.column("row").to_numpy() for b in held])
        n = np.concatenate([[len(i) // 8 for i in b.column("ids").to_pylist()] for b in held]).astype(np.int64)
        at, first = np.cumsum(steps), np.cumsum(n) - n
        at -= np.repeat(at[first] - steps[first], n)
        ordered = np.sort(ids)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        place = np.minimum(np.searchsorted(twice, ids), max(0, len(twice) - 1))
        at, row = (x[twice[place] == ids] if len(twice) else x[:0] for x in (at, np.repeat(np.arange(len(n)), n)))
        new = np.concatenate((np.ones(min(1, len(at)), bool), (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)))
        last = np.append(np.flatnonzero(new)[1:], len(at)) - 1 if len(at) else np.zeros(0, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(rows[row[new]]), pa.array(at[new]), pa.array(at[last] + LENGTH)], ["row", "start", "end"])

    held, size, last = [], 0, None
    for batch in batches:
        key = batch.column("gram").to_numpy()
        if held and size > 48 << 20:  # up to the end of the gram that is being read
            cut = int(np.searchsorted(key != last, True)) if key[0] == last else 0
            held.append(batch.slice(0, cut))
            if cut < len(key):
                yield found(held)
                held, size = [], 0
            batch = batch.slice(cut)
        if batch.num_rows:
            held.append(batch)
            size, last = size + batch.nbytes, key[-1]
    if held:
        yield found(held)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the spans from the texts."""
    for block in blocks(batches):
        edge = np.zeros(len(block.data) + 1, np.int64)
        for column, sign in (("starts", 1), ("ends", -1)):
            spans = block.rows.column(column)
            of = np.repeat(block.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy())
            np.add.at(edge, spans.flatten().to_numpy() + of, sign)
        gone = np.cumsum(edge[:-1]) > 0
        new = gone.copy()
        new[1:] &= ~gone[:-1]
        firsts = block.bounds[:-1][block.bounds[:-1] < block.bounds[1:]]
        new[firsts] = gone[firsts]
        kept = block.data[~gone]
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("key"), pa.array(np.diff(block.bounds)), pa.array(block.per_document(gone)), pa.array(block.per_document(new)),
             binary(kept, np.concatenate(([0], np.cumsum(~gone)))[block.bounds])], ["key", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate stretches removed) and ``kept``, the bytes that remain."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    share = spark.sparkContext.broadcast
    texts = docs.select(F.xxhash64(key, text).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    grams = texts.select("text").mapInArrow(_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).filter("n > 1")
    named = (texts.select("row", "text").mapInArrow(_run_names(share(key_bits(grams, "gram"))), "row long, gram long, name long, start long, n long, circular boolean")
             .checkpoint())
    kinds = named.groupBy("gram", "name").agg(F.count("*").alias("times"), F.max("circular").alias("circular")).checkpoint()
    equal = (named.join(kinds.filter("times > 1"), ["gram", "name"])
             .select("row", "start", (F.col("start") + F.col("n") + LENGTH - 1).alias("end")))
    mixed = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.max("circular").alias("circular")).filter("kinds > 1 OR circular").checkpoint()
    hot = mixed.filter(F.col("kinds") > MOST_RUNS).orderBy(F.desc("kinds"), "gram").limit(MOST_HOT).toPandas()
    hot = hot.assign(gram=hot["gram"].to_numpy(np.int64).view(np.uint64)).sort_values("gram")
    frequent = hot["gram"].to_numpy(np.uint64), -(-hot["kinds"].to_numpy(np.int64) // MOST_RUNS)
    close = (texts.select("row", "text").mapInArrow(_strings(share(key_bits(mixed, "gram")), share(frequent)),
                                                    "row long, gram long, share long, ids binary, steps binary")
             .repartition("gram", "share").sortWithinPartitions("gram", "share").mapInArrow(_repeats, "row long, start long, end long"))
    spans = equal.unionByName(close).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans")).select(
        "row", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))
    kind = docs.select(key).schema[0].dataType.simpleString()
    return (texts.join(spans, "row", "left").select("key", "text", "starts", "ends")
            .mapInArrow(_cut, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("key", key))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when strings of 200 bytes that occur elsewhere are removed."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
