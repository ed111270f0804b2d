"""Blocking chains, ordered positions and running sums against brute-force versions."""

import random

from pyspark.sql import Row
from pyspark.sql import functions as F

from tablesync.operators.ordering import running_sum, with_group_position, with_position
from tablesync.plans import activity
from tablesync.plans.reconcile import position_history


def brute_roots(rows):
    """Follow waits one hop at a time per snapshot; cycles give None."""
    by = {(r[0], r[1], r[2]): (r[3], r[4]) for r in rows}
    out = {}
    for (snap, inst, sid), (b_inst, b_sid) in by.items():
        if b_sid is None:
            continue
        seen = {(inst, sid)}
        cur = (b_inst, b_sid)
        hops = 1
        while True:
            if cur in seen:
                out[(snap, inst, sid)] = (None, None, None)
                break
            nxt = by.get((snap, *cur))
            if nxt is None or nxt[1] is None:
                out[(snap, inst, sid)] = (cur[0], cur[1], hops)
                break
            seen.add(cur)
            cur = (nxt[0] if nxt[0] is not None else cur[0], nxt[1])
            hops += 1
    return out


def test_blocking_chain_roots_matches_brute_force(spark, workdir, monkeypatch):
    rng = random.Random(7)
    rows = []
    for snap in range(1, 4):
        sids = list(range(1, 40))
        for sid in sids:
            blocker = rng.choice(sids + [None] * 20 + [99])
            if blocker == sid:
                blocker = None
            rows.append((snap, 1, sid, 1 if blocker is not None else None, blocker))
    # A deliberate cycle 200 -> 201 -> 202 -> 200 and a long chain 300 -> 301 -> ... -> 340.
    rows += [(1, 1, 200, 1, 201), (1, 1, 201, 1, 202), (1, 1, 202, 1, 200), (1, 1, 203, 1, 200)]
    rows += [(2, 1, 300 + i, 1, 301 + i) for i in range(40)] + [(2, 1, 340, None, None)]
    df = spark.createDataFrame(rows, "snapshot_id bigint, inst_id bigint, sid bigint, blocking_instance bigint, "
                                     "blocking_session bigint")
    monkeypatch.setattr(activity, "sessions", lambda s, d, *args, **kwargs: df)
    got = {(r.snapshot_id, r.inst_id, r.sid): (r.root_inst_id, r.root_sid, r.hops)
           for r in activity.blocking_chain_roots(spark, "unused").collect()}
    assert got == brute_roots(rows)
    assert got[(2, 1, 300)] == (1, 340, 40) and got[(1, 1, 203)] == (None, None, None)


def test_positions_are_a_permutation_in_order(spark):
    rng = random.Random(3)
    data = [(rng.randint(0, 5), rng.random()) for _ in range(2000)]
    df = spark.createDataFrame(data, "g int, v double").repartition(7)
    pos = with_position(df, [F.col("v").desc()], "p").collect()
    ordered = sorted(pos, key=lambda r: r.p)
    assert [r.p for r in ordered] == list(range(1, 2001))
    assert all(a.v >= b.v for a, b in zip(ordered, ordered[1:]))
    grp = with_group_position(df, ["g"], [F.col("v").asc()], "r").collect()
    for g in range(6):
        mine = sorted((r for r in grp if r.g == g), key=lambda r: r.r)
        assert [r.r for r in mine] == list(range(1, len(mine) + 1))
        assert all(a.v <= b.v for a, b in zip(mine, mine[1:]))


def test_running_sum_matches_cumulative_sum(spark):
    rng = random.Random(5)
    # One hot group holding most rows, as a skewed run would.
    data = [(0 if rng.random() < 0.7 else rng.randint(1, 9), i, rng.choice([1, -1])) for i in range(3000)]
    df = spark.createDataFrame(data, "g int, seq int, step int").repartition(5)
    got = {(r.g, r.seq): r.total for r in running_sum(df, ["g"], ["seq"], F.col("step"), "total").collect()}
    totals = {}
    for g, seq, step in sorted(data, key=lambda x: (x[0], x[1])):
        totals[g] = totals.get(g, 0) + step
        assert got[(g, seq)] == totals[g]


def test_position_history_is_the_same_for_keys_of_any_size(spark, workdir):
    line = lambda batch, no, key, book, day="2024-01-02", lots="1": Row(
        batch_no=batch, line_no=no, tradeselectpositionuid=key, revaldate=day, bookmapid=book, numlots=lots)
    feed = [line(1, 1, "7", "1"), line(1, 1, "7", "1"), line(1, 2, " +7 ", "1"), line(1, 3, "7", None), line(2, 1, "7", None),
            line(2, 2, "7", "x"), line(2, 3, "7", "1"), line(1, 4, None, "1"), line(1, 5, "8", "1", None), line(1, 6, "9", "1", lots=None),
            # One line number with two contents, one of them twice.
            line(3, 1, "6", "1"), line(3, 1, "6", "2"), line(3, 1, "6", "1")]
    feed += [line(4, i, "5", str(i // 3)) for i in range(60)]
    kinds = "batch_no long, line_no long, tradeselectpositionuid string, revaldate string, bookmapid string, numlots string"
    spark.createDataFrame(feed, kinds).repartition(5).write.parquet(f"{workdir}/position_feed.parquet")
    shown = lambda most: sorted((r.tradeselectpositionuid, r.version_no, r.bookmapid, r.from_batch, r.from_line, r.to_batch, r.to_line)
                                for r in position_history(spark, workdir, most).collect())
    found = shown(1000)
    assert found[:2] == [(5, 1, 0, 4, 0, 4, 3), (5, 2, 1, 4, 3, 4, 6)] and len(found) == 26
    assert found[20:] == [(6, 1, 1, 3, 1, 3, 1), (6, 2, 2, 3, 1, None, None), (7, 1, 1, 1, 1, 1, 3), (7, 2, None, 1, 3, 2, 3),
                          (7, 3, 1, 2, 3, None, None), (9, 1, 1, 1, 6, None, None)]
    assert shown(5) == shown(0) == found  # some or all keys are too large for one task
