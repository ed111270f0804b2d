"""Nested actions against a stack kept by hand, and sequences that reach over several sorted slices."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablesync.operators.ordering import running_min, with_neighbours
from tablesync.plans.trends import action_profile


def profile_by_hand(rows):
    """(path, runs, calls, total_us, self_us) with one stack per run."""
    stacks, paths = defaultdict(list), defaultdict(lambda: [set(), 0, 0, 0])
    for run_id, _, action, start, end in sorted(rows, key=lambda r: r[:2]):
        stack = stacks[run_id]
        if end is None:
            stack.append([action, 0])
        elif stack:
            path, inner = " > ".join(a for a, _ in stack), stack.pop()[1]
            us = (end - start) // dt.timedelta(microseconds=1)
            if stack:
                stack[-1][1] += us
            entry = paths[path]
            entry[0].add(run_id)
            entry[1:] = entry[1] + 1, entry[2] + us, entry[3] + us - inner
    return {(p, len(e[0]), *e[1:]) for p, e in paths.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_of_stored_runs(spark, data_root, folder):
    rows = {(r.run_id, r.seq): (r.run_id, r.seq, r.action, r.start_ts, r.end_ts)
            for r in spark.read.parquet(f"{data_root}/{folder}/load_actions.parquet").collect()}
    assert {tuple(r) for r in action_profile(spark, f"{data_root}/{folder}").collect()} == profile_by_hand(rows.values())


def test_profile_with_ends_that_close_nothing(spark, workdir):
    # Made-up runs: B begins an action, E ends one; the second run starts with ends, and one action is never closed.
    at = dt.datetime(2024, 1, 1)
    rows = []
    for run_id, steps in ((1, "BBEEEBEBB"), (2, "EEBEEBBBEEE"), (3, "E"), (4, "B")):
        for seq, kind in enumerate(steps):
            rows.append((run_id, seq, "ab"[seq % 2], at, at + dt.timedelta(seconds=seq) if kind == "E" else None))
    frame = spark.createDataFrame(rows * 2, "run_id long, seq long, action string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    frame.write.parquet(f"{workdir}/load_actions.parquet")
    assert {tuple(r) for r in action_profile(spark, workdir).collect()} == profile_by_hand(rows)


def test_neighbours_and_lows_over_slices(spark):
    values = [(i * 37) % 101 for i in range(400)]
    rows = [("hot", i, v) for i, v in enumerate(values)] + [("x", 0, 5), (None, 1, 6)]
    frame = spark.createDataFrame(rows, "g string, i long, v long").repartition(6)
    found = {r.i: (r.previous and r.previous.v, r.next and r.next.v) for r in with_neighbours(frame.where("g = 'hot'"), ["g"], ["i"], ["v"]).collect()}
    assert found == {i: (values[i - 1] if i else None, values[i + 1] if i < 399 else None) for i in range(400)}
    lows = {r.i: r.low for r in running_min(frame.where("g = 'hot'"), ["g"], ["i"], F.col("v"), "low").collect()}
    assert lows == {i: min(values[:i + 1]) for i in range(400)}
