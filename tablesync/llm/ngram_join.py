"""Join documents whose sets of word shingles have a high Jaccard similarity, with prefix trees.

1. Shingles that many documents share are counted and put last in the global order of shingles; the
   rest are ordered by their hash. The order steers the work only, not the result.
2. Two similar sets share one of their first shingles. Each set lists as many of them as it takes to
   miss a partner with a probability of ``miss`` at most, and never more than prefix filtering needs
   to be certain; with ``miss=0`` always those. Documents with equal sets go on as one.
3. A sketch of each set, one bit for a shingle, bounds from below in how many shingles two sets differ. Of the sets
   that share a first shingle, those go on as candidates whose sketches leave a link possible.
4. Candidates form clusters. Only their shingles are shuffled. A task
   stores the sets of a cluster in a trie, most frequent shingle first, and walks it with all sets at
   once: a shared beginning is compared once, and a branch is left when the shingles that remain can't
   lift any set over the bound. Clusters too large for a task are parted by the size of their sets,
   each part with the next, as similar sets have similar sizes, and then cut into blocks compared in pairs.

Tasks pass on a tree of each linked group and never its pairs. A document without words, NULL or empty,
has an empty set and links with nothing. Rows that share a key count as one document; rows with a
NULL key link with nothing, and their component is NULL.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.bpe import binary
from tablesync.llm.components import connected_components
from tablesync.llm.key_filter import key_bits, may_hold
from tablesync.llm.shingle_sets import mix, shingle_sets
from tablesync.llm.text_blocks import blocks, flat_bytes
from tablesync.session import checkpoint_root

MISS = 1e-15
#: A shingle is common from so many documents on; so many of the most common ones are put last.
COMMON, MOST_COMMON = 8, 1 << 20
#: Shingles in a block of a cluster.
BLOCK = 1_000_000
#: Sets that share a shingle are compared by their sketches up to so many; more go into one cluster unseen.
CROWD = 1000


def common_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """Shingles that many documents share, in ascending order. Tasks report what they met three times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            ordered = np.concatenate(held)
            held.clear()
            ordered.sort()
            at = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True])))
            often = np.diff(at) >= 3
            return pa.RecordBatch.from_arrays([pa.array(ordered[at[:-1][often]].view(np.int64)), pa.array(np.diff(at)[often])], ["shingle", "n"])

        for block in blocks(batches):
            held += shingle_sets(block, size)
            if sum(map(len, held)) > 8_000_000:
                yield counted()
        if held:
            yield counted()

    found = (texts.mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
             .filter(F.col("n") >= COMMON).orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).select("shingle").toPandas())
    return np.sort(found["shingle"].to_numpy(np.int64).view(np.uint64))


def first_shingles(shingles: np.ndarray, is_common: np.ndarray, least: int, miss: float = MISS) -> np.ndarray:
    """The beginning of a set in the global order that a similar set shares a shingle with."""
    total, rare = len(shingles), len(shingles) - int(is_common.sum())
    missing = total - -(-total * least // 100)  # most shingles that a similar set may lack
    before, among, lost = (0, rare, missing) if rare > missing else (rare, total - rare, missing - rare)
    enough = missing + 1
    if miss:
        enough = min(enough, before + (int(np.ceil(np.log(miss) / np.log(lost / among))) if lost else 1))
    return np.concatenate((shingles[~is_common], shingles[is_common]))[:enough]


def sketches(shingles: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set how many of its shingles fall on each bit, modulo 2, as 64-bit words and their bounds.

    Two sets differ in at least as many shingles as their sketches differ in bits. The number of bits is a power of two
    that follows the size of the set, so the sketch of a larger set can be folded onto that of a smaller one.
    """
    bits = 1 << np.ceil(np.log2(np.maximum(128, np.diff(ends) * 3 // 4))).astype(np.int64)
    bounds = np.concatenate(([0], np.cumsum(bits)))
    at = np.repeat(bounds[:-1], np.diff(ends)) + (shingles & np.repeat(bits - 1, np.diff(ends)).astype(np.uint64)).astype(np.int64)
    odd = (np.bincount(at, minlength=bounds[-1]) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(np.uint64), bounds // 64


def sketch_distance(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bits the sketches ``a`` and ``b`` differ, the longer ones folded onto the shorter."""
    found, short = np.zeros(len(a), np.int64), np.minimum(lengths[a], lengths[b])
    for width in np.unique(short):
        pairs = np.flatnonzero(short == width)
        differ = np.zeros((len(pairs), width), np.uint64)
        for side in (a[pairs], b[pairs]):
            for fold in range(int(lengths[side].max() // width)):
                some = np.flatnonzero(lengths[side] > fold * width)
                differ[some] ^= words[(starts[side[some]] + fold * width)[:, None] + np.arange(width)]
        found[pairs] = np.bitwise_count(differ).sum(axis=1)
    return found


def _candidates(least: int):
    """Links sets that share a shingle and may be similar; rows arrive by shingle and then by size.

    Sets that are linked already are not compared again, so a group of copies gives few links.
    """
    def linked(rows: pa.Table) -> pa.RecordBatch:
        shingle, n, ids = (rows.column(c).to_numpy() for c in ("shingle", "n", "id"))
        data, bounds = flat_bytes(rows.column("sketch").combine_chunks())
        words, starts, lengths = np.ascontiguousarray(data).view(np.uint64), bounds[:-1] // 8, np.diff(bounds) // 8
        root, left, step, found = np.arange(len(ids)), np.arange(len(ids)), 1, []
        while len(left := left[left + step < len(ids)]):
            left = left[(shingle[left] == shingle[left + step]) & (100 * n[left] >= least * n[left + step])]
            a = left[root[left] != root[left + step]]
            near = sketch_distance(words, starts, lengths, a, a + step) * (100 + least) <= (n[a] + n[a + step]) * (100 - least)
            a = a[near]
            if len(a):
                found.append((a, a + step))
                low = np.minimum(root[a], root[a + step])
                np.minimum.at(root, a, low)
                np.minimum.at(root, a + step, low)
                while (root[root] != root).any():
                    root = root[root]
            step += 1
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            shingle = batch.column("shingle").to_numpy()
            last = int(np.searchsorted(shingle, shingle[-1]))  # its group may go on in the next batch
            if last or (held and held[-1].column("shingle")[-1].as_py() != shingle[0]):
                yield linked(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield linked(pa.Table.from_batches(held))
    return run


def _summaries(common: pa.Array, size: int, least: int, miss: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets = list(shingle_sets(block, size))
            whole = np.concatenate(sets)
            place = np.minimum(np.searchsorted(common, whole), max(0, len(common) - 1))
            is_common = common[place] == whole if len(common) else np.zeros(len(whole), bool)
            ends = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
            digests = [np.diff(np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(whole ^ np.uint64(seed)))))[ends]).view(np.int64) for seed in (1, 2)]
            firsts = [first_shingles(s, is_common[a:a + len(s)], least, miss) if len(s) else s for s, a in zip(sets, ends)]
            cuts = np.concatenate(([0], np.cumsum([len(f) for f in firsts]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("key"), pa.array(np.diff(ends)), *map(pa.array, digests), binary(*sketches(whole, ends)),
                 pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate(firsts).view(np.int64)))],
                ["key", "n", "d1", "d2", "sketch", "firsts"])
    return run


def _sets_of(wanted, size: int):
    """Shingles of the documents that may be in a cluster."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = (b.filter(pa.array(may_hold(wanted.value, b.column("hash").to_numpy()))) for b in batches)
        for block in blocks(some):
            sets = list(shingle_sets(block, size))
            ends = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
            yield pa.RecordBatch.from_arrays([block.rows.column("key"), binary(np.concatenate(sets), ends)], ["key", "shingles"])
    return run


def similar_sets(left: list[np.ndarray], right: list[np.ndarray], least: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set on the right the sets on the left with a similarity of ``least`` percent or more.

    The sets on the right are walked in the order of a trie. ``path`` keeps the overlaps of all sets on
    the left at the depths where the next sets branch off.
    """
    tokens, rank, count = np.unique(np.concatenate(left + right), return_inverse=True, return_counts=True)
    order = np.empty(len(tokens), np.int64)
    order[np.argsort(-count, kind="stable")] = np.arange(len(tokens))
    rank, shared = order[rank], (count > 1)[rank]  # a shingle of one set alone adds to no overlap
    cuts = np.cumsum([len(s) for s in left + right])[:-1]
    ranks = [np.sort(r[s]) for r, s in zip(np.split(rank, cuts), np.split(shared, cuts))]
    probes, stored = ranks[:len(left)], ranks[len(left):]
    of = np.repeat(np.arange(len(left)), [len(p) for p in probes])
    flat = np.concatenate(probes)
    by_token = np.argsort(flat, kind="stable")
    owners, starts = of[by_token], np.searchsorted(flat[by_token], np.arange(len(tokens) + 1))
    sizes = np.array([len(s) for s in left])
    walk = sorted(range(len(right)), key=lambda i: stored[i].astype(">u4").tobytes())

    def together(a: np.ndarray, b: np.ndarray) -> int:
        same = a[:min(len(a), len(b))] == b[:min(len(a), len(b))]
        return len(same) if same.all() else int(same.argmin())

    path = [(0, np.zeros(len(left), np.int64))]
    for i, after in zip(walk, [*walk[1:], None]):
        node = stored[i]
        branch = together(node, stored[after]) if after is not None else 0
        needed = -(-least * (sizes + len(right[i])) // (100 + least))
        depth, overlap = path[-1]
        while (overlap + len(node) - depth >= needed).any() and depth < len(node):
            to = min(len(node), depth + 64, branch if depth < branch else len(node))
            first, last = starts[node[depth:to]], starts[node[depth:to] + 1]
            among = np.repeat(first - np.concatenate(([0], np.cumsum(last - first)[:-1])), last - first) + np.arange((last - first).sum())
            depth, overlap = to, overlap + np.bincount(owners[among], minlength=len(left))
            if depth <= branch:
                path.append((depth, overlap))
        if depth == len(node):
            yield i, np.flatnonzero(overlap >= needed)
        while path[-1][0] > branch:
            path.pop()


def _link(least: int):
    """Compares two blocks of a cluster, or one with itself; links each document to the smallest of its group."""
    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("key", ignore_index=True)
        sets = [np.frombuffer(s, np.uint64) for s in part.shingles]
        sides = [np.flatnonzero(part.own == block) for block in (part.i[0], part.j[0])]
        root = np.arange(len(part))
        pairs = similar_sets(*[[sets[k] for k in side] for side in sides], least) if min(map(len, sides)) else ()
        for i, found in pairs:
            roots = np.unique(np.append(root[sides[0][found]], root[sides[1][i]]))
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
        keys = part.key.to_numpy()
        return pd.DataFrame({"a": keys, "b": keys[root]})[keys != keys[root]]
    return run


def similar_documents(docs: DataFrame, least: int = 80, size: int = 5, key: str = "doc_id", text: str = "text",
                      miss: float = MISS) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key that links of ``least`` percent reach.

    ``miss`` bounds the chance to overlook a link; 0 makes the join exact, with more candidates to compare.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(F.col(key).cast("long")).alias("hash"), F.col(text).alias("text"))
    common = common_shingles(texts.select("text"), size)
    rows = texts.select("key", "text").mapInArrow(
        _summaries(common, size, least, miss), "key long, n long, d1 long, d2 long, sketch binary, firsts array<long>").checkpoint()
    sets = (rows.filter("n > 0 AND key IS NOT NULL").groupBy("d1", "d2")
            .agg(F.min("key").alias("id"), F.max("n").alias("n"), F.first("sketch").alias("sketch"), F.first("firsts").alias("firsts")).checkpoint())
    postings = sets.select("id", F.explode("firsts").alias("shingle"))
    shared = postings.groupBy("shingle").agg(F.min("id").alias("first"), F.count("*").alias("sets")).filter("sets > 1")
    met = postings.join(shared, "shingle").checkpoint()
    crowds = met.filter(F.col("sets") > CROWD).select(F.col("id").alias("a"), F.col("first").alias("b"))
    near = (met.filter(F.col("sets") <= CROWD).select("shingle", "id").join(sets.select("id", "n", "sketch"), "id")
            .repartition("shingle").sortWithinPartitions("shingle", "n").mapInArrow(_candidates(least), "a long, b long"))
    clusters = connected_components(near.unionByName(crowds))
    members = clusters.join(sets.select(F.col("id").alias("node"), "n"), "node").checkpoint()
    step = F.floor(F.log("n") / (np.log(100 / min(least, 99)) + 1e-9))
    parts = F.when(F.sum("n").over(Window.partitionBy("component")) > BLOCK, F.array(step, step + 1)).otherwise(F.array(F.lit(-1).cast("long")))
    placed = members.withColumn("parts", parts).withColumn("part", F.explode("parts")).drop("parts").checkpoint()
    sizes = placed.groupBy("component", "part").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    own = placed.join(sizes, ["component", "part"]).select(
        F.col("node").alias("key"), F.col("component").alias("cluster"), "part", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("own"))
    wanted = spark.sparkContext.broadcast(key_bits(members.select(F.xxhash64("node").alias("hash")), "hash"))
    # Each block meets every block of its part once, itself included.
    dealt = (texts.mapInArrow(_sets_of(wanted, size), "key long, shingles binary").join(own, "key")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("key", "shingles", "cluster", "part", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    links = dealt.groupBy("cluster", "part", "i", "j").applyInPandas(_link(least), "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "id")
    known = sets.join(groups, "id", "left").select("d1", "d2", F.coalesce("component", "id").alias("component")).checkpoint()
    found = rows.join(known, ["d1", "d2"], "left")
    component = F.when(F.col("key").isNotNull(), F.coalesce("component", "key"))
    return found.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
