"""A prefix tree over conversations: which openings they share, and what encoding those once would save.

Every distinct sequence of first turns (role and text) is a node. Turns become 128-bit ids, and a
conversation a row of ids. The distinct rows are range-partitioned into shards, so that the
conversations of a node lie next to each other. A task lays its shard out as a padded matrix of turn ids
and sorts it with ``numpy.lexsort``; a row starts a node where it differs from the row above in that column or an
earlier one, and ``reduceat`` adds up every depth at once. Each shard also sees the last row before it and
the first row after it, so each node starts in one shard only and the parts of a node that reaches over
a border can be added up.

Bounded memory: copies of a conversation are one row with a count. Conversations longer than ``SEGMENT``
turns are cut into segments, each keyed by a hash of all turns before it; what lies below a segment is
carried up along one conversation that runs through it. Ids of conversations that end at one node
are hashed as a sorted stream of short pieces.

Rows without a ``conv_id`` take no part, NULL roles and texts count as empty, turns with equal numbers follow each
other by role and then text, repeated rows are turns of their own, and other columns are ignored. Texts are only read
whole. An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.session import checkpoint_root

#: Turns in a row of the matrix, rows in a shard, and conversation ids in a piece of a hashed list.
SEGMENT = 256
SHARD_ROWS = 5000
PIECE = 4096
ROOT = bytes(16)
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE_FIELDS = """conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,
                 saved_tokens long, ends_sha256 string, node binary, parent binary"""


def short_hash(value: Column) -> Column:
    """The first 128 bits of the SHA-256 hash, as hex digits."""
    return F.substring(F.sha2(value, 256), 1, 32)


def prefix_key(before: bytes, ids: bytes) -> bytes:
    return hashlib.sha256(before + hashlib.sha256(ids).digest()).digest()[:16]


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``pos`` (from 1), ``turn_id`` and ``n_bytes`` of every turn, without its text.

    One global sort, which spreads a long conversation over several tasks.
    """
    checkpoint_root(turns.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    rows = rows.orderBy("conv_id", F.col("turn").asc_nulls_first(), "role", "text").select(
        "conv_id", short_hash(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")).alias("turn_id"),
        F.octet_length("text").cast("long").alias("n_bytes"), F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_at")).checkpoint()
    # One row for each conversation and task that holds turns of it.
    slices = rows.groupBy("conv_id", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("conv_id", "_part", (F.col("_first") - F.coalesce(F.sum("_n").over(earlier), F.lit(0))).alias("_first"))
    return rows.join(slices, ["conv_id", "_part"]).select("conv_id", (F.col("_at") - F.col("_first") + 1).alias("pos"), "turn_id", "n_bytes")


def _chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The key before and after each segment; segments arrive by conversation and in order."""
    conversation, key = None, ROOT
    for batch in batches:
        before, after = [], []
        for conv_id, digest in zip(batch["conv_id"], batch["digest"]):
            if conv_id != conversation:
                conversation, key = conv_id, ROOT
            before.append(key)
            key = hashlib.sha256(key + digest).digest()[:16]
            after.append(key)
        yield pd.DataFrame({"conv_id": batch["conv_id"], "seg": batch["seg"], "before": before, "after": after})


def _segments(turns: DataFrame, conversations: DataFrame, segment: int) -> DataFrame:
    """One row for up to ``segment`` turns of a conversation, with the key of the turns before them
    (``before``) and up to its end (``after``), and whether there are ``more``."""
    marks = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().selectExpr("conv_id", "0L AS pos", "'' AS turn_id", "0L AS n_bytes")
    listed = (turns.select("conv_id", "pos", "turn_id", "n_bytes").unionByName(marks)
              .groupBy("conv_id", F.floor(F.greatest(F.col("pos") - 1, F.lit(0)) / segment).alias("seg"))
              .agg(F.array_sort(F.collect_list(F.struct("pos", "turn_id", "n_bytes"))).alias("t")).withColumn("t", F.filter("t", lambda t: t["pos"] > 0)))
    rows = (listed.select("conv_id", "seg", F.unhex(F.array_join("t.turn_id", "")).alias("ids"), F.col("t.n_bytes").alias("n_bytes"))
            .withColumn("digest", F.unhex(F.sha2("ids", 256))).checkpoint())
    long = rows.where("seg > 0").select("conv_id").distinct()
    keys = (rows.join(long, "conv_id", "left_semi").select("conv_id", "seg", "digest").repartition("conv_id").sortWithinPartitions("conv_id", "seg")
            .mapInPandas(_chain, "conv_id long, seg long, before binary, after binary"))
    followed = rows.where("seg > 0").select("conv_id", (F.col("seg") - 1).alias("seg"), F.lit(True).alias("more"))
    return (rows.join(keys, ["conv_id", "seg"], "left").join(followed, ["conv_id", "seg"], "left")
            .select("conv_id", "seg", "ids", "n_bytes", F.coalesce("before", F.lit(ROOT)).alias("before"),
                    F.coalesce("after", F.unhex(short_hash(F.concat(F.lit(ROOT), "digest")))).alias("after"), F.coalesce("more", F.lit(False)).alias("more"))
            .checkpoint())


def _hash_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash of each key's pieces, joined by commas; they arrive by key and in order."""
    key, digest = None, None
    for batch in batches:
        done = []
        for after, piece in zip(batch["after"], batch["piece"]):
            if after == key:
                digest.update(b",")
            else:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = after, hashlib.sha256()
            digest.update(piece.encode())
        yield pd.DataFrame(done, columns=["after", "ends"])
    if key is not None:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["after", "ends"])


def _ends(segments: DataFrame, piece: int) -> DataFrame:
    """For each key at which conversations end, the hash of their ids in ascending order."""
    ordered = (segments.where("NOT more").select("after", "conv_id").orderBy("after", "conv_id")
               .withColumn("_piece", F.floor(F.monotonically_increasing_id() / piece)))
    pieces = ordered.groupBy("after", "_piece").agg(F.array_sort(F.collect_list("conv_id")).alias("convs"))
    return (pieces.select("after", "_piece", F.array_join(F.col("convs").cast("array<string>"), ",").alias("piece"))
            .repartition("after").sortWithinPartitions("after", "_piece").mapInPandas(_hash_pieces, "after binary, ends string"))


def _shards(rows: DataFrame, shard_rows: int) -> DataFrame:
    """Deal distinct rows out in the order of their ids; a shard borrows one row from each neighbour."""
    n = rows.count() // shard_rows + 1
    rows = rows.repartitionByRange(n, "before", "ids").withColumn("shard", F.spark_partition_id()).withColumn("own", F.lit(True)).checkpoint()
    ends = rows.groupBy("shard").agg(F.min(F.struct("before", "ids")).alias("first"), F.max(F.struct("before", "ids")).alias("last"))
    by_shard = Window.orderBy("shard")  # one row for each shard
    borrowed = (ends.select("shard", F.array(F.lag("last").over(by_shard), F.lead("first").over(by_shard)).alias("r")).withColumn("r", F.explode("r"))
                .where("r IS NOT NULL").select("shard", "r.before", "r.ids", F.lit(False).alias("own")))
    return rows.unionByName(borrowed, allowMissingColumns=True).fillna(0).fillna(False)


class _Shard:
    """A shard as a sorted, padded matrix of turn ids; column 0 stands for the turns before it."""

    def __init__(self, rows: pd.DataFrame):
        lengths = np.array([len(x) // 16 for x in rows["ids"]])
        width = lengths.max() + 1
        halves = np.frombuffer(b"".join([*rows["before"], *rows["ids"]]), ">u8").astype(np.uint64).reshape(-1, 2)
        by_id = np.lexsort((halves[:, 1], halves[:, 0]))
        rank = np.empty(len(halves), np.int64)
        rank[by_id] = np.cumsum(np.append(True, (halves[by_id[1:]] != halves[by_id[:-1]]).any(axis=1)))
        inside = np.arange(width) <= lengths[:, None]
        matrix = np.zeros((len(rows), width), np.int64)
        matrix[:, 0] = rank[:len(rows)]
        matrix[:, 1:][inside[:, 1:]] = rank[len(rows):]
        order = np.lexsort(matrix.T[::-1])
        matrix, inside, lengths = matrix[order], inside[order], lengths[order]
        changed = np.ones(matrix.shape, bool)
        changed[1:] = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1)

        own = rows["own"].to_numpy()[order]
        first, last = np.flatnonzero(own)[[0, -1]]
        here = slice(first, last + 1)
        self.rows = rows.iloc[order[here]].reset_index(drop=True)
        self.lengths, self.inside, self.starts = lengths[here], inside[here], (changed & inside)[here]
        #: Up to which column the last row goes on in the next shard.
        self.goes_on = ~changed[last + 1] if last + 1 < len(rows) else np.zeros(width, bool)
        extended = np.append(~changed[np.arange(1, len(rows)), lengths[:-1]], False)[here]
        self.leaves = (~extended & ~self.rows["more"].to_numpy(bool)).astype(np.int64)
        self.n = self.rows["n"].to_numpy(np.int64)
        size = np.zeros(self.inside.shape, np.int64)
        size[:, 1:][self.inside[:, 1:]] = np.concatenate([np.asarray(x, np.int64) for x in self.rows["n_bytes"]])
        saved = (self.n[:, None] - self.starts) * size
        self.saved = np.cumsum(saved[:, ::-1], axis=1)[:, ::-1]  # from this column on


def _row_totals(rows: pd.DataFrame) -> pd.DataFrame:
    """Leaves and saved bytes of each row of a shard."""
    shard = _Shard(rows)
    return pd.DataFrame({"conv_id": shard.rows["conv_id"], "seg": shard.rows["seg"], "leaves": shard.leaves, "saved": shard.saved[:, 0]})


def _nodes(rows: pd.DataFrame, segment: int) -> pd.DataFrame:
    """The nodes of a shard. Those that other shards or segments have a part of carry a key (``node``)."""
    shard = _Shard(rows)
    rows, lengths, starts = shard.rows, shard.lengths, shard.starts
    before, ids, convs, more, ends = (rows[c].to_numpy() for c in ("before", "ids", "conv_id", "more", "ends"))
    leaves = shard.leaves + rows["leaves"].to_numpy(np.int64)
    below = rows["saved"].to_numpy(np.int64)
    found, parents = [], None
    for depth in range(starts.shape[1]):
        members = np.flatnonzero(shard.inside[:, depth])
        if not len(members):
            break
        begun = starts[members, depth]
        at = np.flatnonzero(np.append(True, begun[1:]))
        heads = members[at]
        conv = np.minimum.reduceat(convs[members].astype(np.int64), at)
        count = np.add.reduceat(shard.n[members], at)
        leaf = np.add.reduceat(leaves[members], at)
        saved = np.add.reduceat(shard.saved[members, depth] + below[members], at)
        children = np.add.reduceat(starts[members, depth + 1].astype(np.int64), at) if depth + 1 < starts.shape[1] else np.zeros(len(at), np.int64)

        shared = more[heads].astype(bool) & (lengths[heads] == depth) | (depth == 0)
        shared[0] |= not begun[0]
        shared[-1] |= shard.goes_on[depth]
        keys = np.full(len(at), None, object)
        for i in np.flatnonzero(shared):
            keys[i] = prefix_key(before[heads[i]], ids[heads[i]][:16 * depth]) if depth else before[heads[i]]
        nodes = pd.DataFrame({"conv_id": pd.array(conv, "Int64"), "depth": rows["seg"].to_numpy(np.int64)[heads] * segment + depth,
                              "parent_conv_id": pd.array([None] * len(at), "Int64"), "n_convs": count, "n_children": children, "n_leaves": leaf,
                              "saved_tokens": saved, "ends_sha256": np.where((lengths[heads] == depth) & starts[heads, depth], ends[heads], None),
                              "node": keys, "parent": None})
        if depth:
            above = np.searchsorted(parents[0], heads, "right") - 1
            nodes["parent"] = parents[2][above]
            nodes["parent_conv_id"] = pd.array(parents[1][above], "Int64")
            nodes.loc[nodes["parent"].notna(), "parent_conv_id"] = pd.NA
        else:  # the end of an earlier segment counts all but the children
            nodes.loc[nodes["depth"] > 0, ["n_convs", "n_leaves", "saved_tokens"]] = 0
            nodes.loc[nodes["depth"] > 0, ["conv_id", "ends_sha256"]] = pd.NA
        parents = heads, conv, keys
        found.append(nodes)
    return pd.concat(found)


def prefix_nodes(turns: DataFrame, conversations: DataFrame, segment: int | None = None, shard_rows: int | None = None,
                 piece: int | None = None) -> DataFrame:
    """All nodes of the tree over ``turns`` (as ``number_turns`` returns them; ``pos`` without gaps).

    ``conversations`` lists every ``conv_id``; those without turns belong to the root alone. Per node:
    ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (the parent's ``conv_id``), ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (bytes of text that its subtree need not hold twice), and ``ends_sha256``
    (the hash of the comma-joined ids of conversations that end here).
    """
    segment, shard_rows, piece = segment or SEGMENT, shard_rows or SHARD_ROWS, piece or PIECE
    checkpoint_root(turns.sparkSession)
    segments = _segments(turns, conversations, segment)
    distinct = segments.groupBy("after").agg(
        F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.max("more").alias("more"), F.first("seg").alias("seg"),
        F.first("before").alias("before"), F.first("ids").alias("ids"), F.first("n_bytes").alias("n_bytes"))
    distinct = distinct.join(_ends(segments, piece), "after", "left").checkpoint()

    # What lies below a segment: totals of later segments, carried up along their smallest conversation.
    later = distinct.where("seg > 0")
    totals = _shards(later, shard_rows).groupBy("shard").applyInPandas(_row_totals, "conv_id long, seg long, leaves long, saved long")
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("seg")).rowsBetween(Window.unboundedPreceding, -1)
    steps = segments.join(later.select("conv_id").distinct(), "conv_id", "left_semi").select("conv_id", "seg", "after")
    below = (steps.join(totals, ["conv_id", "seg"], "left").select("after", *[F.sum(c).over(deeper).alias(c) for c in ("leaves", "saved")])
             .groupBy("after").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")))

    rows = _shards(distinct.join(below, "after", "left").fillna(0, ["leaves", "saved"]), shard_rows)
    nodes = rows.groupBy("shard").applyInPandas(lambda shard: _nodes(shard, segment), NODE_FIELDS).checkpoint()
    lowest, sums = ("conv_id", "parent_conv_id", "parent", "ends_sha256"), ("n_convs", "n_children", "n_leaves", "saved_tokens")
    shared = (nodes.where("node IS NOT NULL").groupBy("node")
              .agg(F.min("depth").alias("depth"), *[F.min(c).alias(c) for c in lowest], *[F.sum(c).alias(c) for c in sums]).checkpoint())
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    return (nodes.where("node IS NULL").unionByName(shared).join(parents, "parent", "left")
            .select("conv_id", "depth", F.coalesce("_above", "parent_conv_id").alias("parent_conv_id"), *sums,
                    F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
