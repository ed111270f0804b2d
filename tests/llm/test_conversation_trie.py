"""The prefix tree of conversations against a plain Python tree."""

import hashlib
import random
from collections import defaultdict

import pytest

from tablesync.llm.conversation_trie import number_turns, prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, n long, node string"


def brute_force(rows, others=()):
    """Each node as (conv_id, depth, parent, n_convs, n_children, n_leaves, saved_tokens, ends_sha256)."""
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(found)) for c, found in turns.items()} | {c: () for c in others}
    members = defaultdict(set)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv_id)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    below = {}
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        below[path] = (sum(below[c][0] for c in children[path]) or 1, own + sum(below[c][1] for c in children[path]))
    ends = defaultdict(list)
    for conv_id in sorted(paths):
        ends[paths[conv_id]].append(str(conv_id))
    return {(min(found), len(path), min(members[path[:-1]]) if path else None, len(found), len(children[path]), *below[path],
             hashlib.sha256(",".join(ends[path]).encode()).hexdigest()) for path, found in members.items()}


def nodes(spark, rows, others=(), **sizes):
    turns = number_turns(spark.createDataFrame(rows, SCHEMA).repartition(3))
    listed = turns.select("conv_id").union(spark.createDataFrame([(c,) for c in others], "conv_id long"))
    found = [tuple(r) for r in prefix_nodes(turns, listed, **sizes).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("sizes", [{}, {"segment": 3, "shard_rows": 4, "piece": 2}])
def test_nodes_match_a_plain_tree(spark, sizes):
    # Made-up chats: shared beginnings, copies, one much longer than the rest and one turn many begin with.
    rng = random.Random(3)
    rows = []
    for conv_id in range(60):
        said = [rng.choice("abé") for _ in range(rng.randrange(1, 8))]
        if conv_id % 3 == 0:
            said = ["hello"] + said[:1]
        if conv_id % 7 == 0:
            said = list("abcdefghijklmnop")[:16 - conv_id // 14]
        rows += [(conv_id + 2 ** 60, i, "user" if i % 2 == 0 else None, text, None, None) for i, text in enumerate(said)]
    rows += [(5, None, "user", "b", 1, "x"), (5, None, "user", None, 1, "x"), (5, 0, "", "a", 1, "x"), (5, 0, "", "a", 1, "x"),
             (None, 0, "user", "hello", 1, "x"), (6, 1, "us", "era", 1, "x"), (7, 1, "user", "a", 1, "x"), (8, 1, "user", "é" * 50000, 1, "x")]
    others = [9, 10, 5]
    assert nodes(spark, rows, others[:2], **sizes) == brute_force(rows, others[:2])


def test_tables_without_turns(spark):
    assert nodes(spark, []) == set()
    assert nodes(spark, [], [3, 4]) == brute_force([], [3, 4])
