"""Inserts under several unique keys against a loop that offers one row after the other."""

import random

import pytest

from tablesync import TableStore
from tablesync.operators.unique_keys import first_come
from tablesync.plans.feed import read_feed, read_positions
from tablesync.plans.positions import positions_insert_all_keys


def one_by_one(stored, offers):
    """The name of the held key for each refused row."""
    primary, pairs, refused = {r[0] for r in stored}, {r[1:] for r in stored} - {(None, None)}, {}
    for at, *row in offers:
        if row[0] in primary:
            refused[at] = "primary"
        elif tuple(row[1:]) in pairs:
            refused[at] = "trade"
        else:
            primary.add(row[0])
            if row[1:] != [None, None]:
                pairs.add(tuple(row[1:]))
    return refused


@pytest.mark.parametrize("last_rows", [0, 10, 1000])
def test_rows_are_taken_first_come_first_served(spark, workdir, last_rows):
    rng = random.Random(8)
    row = lambda: (rng.randrange(90), rng.choice([None, 1, 2, 3]), rng.choice([None, *"abcdefghij"]))
    stored = [row() for _ in range(12)]
    offers = [(i, *row()) for i in range(200)]
    # A chain in which each row depends on the one before, and one key that many rows share.
    offers += [(200 + i, 1000 + i // 2, 9, f"c{(i + 1) // 2}") for i in range(12)] + [(300 + i, 5000, 8, f"h{i}") for i in range(50)]
    kinds = "id long, source long, trade string"
    found = first_come(TableStore(spark, workdir), spark.createDataFrame(offers, f"_at long, {kinds}").repartition(5),
                       spark.createDataFrame(stored, kinds), {"primary": ("id",), "trade": ("source", "trade")}, last_rows)
    assert {r._at: r._clash for r in found.collect()} == one_by_one(stored, offers)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_lines_under_both_keys(spark, data_root, folder):
    from tablesync.operators.validate import align_columns, first_failure
    from tablesync.plans.feed import POSITIONS_SPEC
    path = f"{data_root}/{folder}"
    lines, shared = align_columns(read_feed(spark, path).dropDuplicates(["batch_no", "line_no"]), POSITIONS_SPEC, keep=["batch_no", "line_no"])
    code, _ = first_failure(shared, POSITIONS_SPEC, required=("tradeselectpositionuid", "revaldate"))
    keys = ["tradeselectpositionuid", "sourcesystemuid", "tradeid"]
    rows = lines.select("batch_no", "line_no", code.alias("err"), *keys).orderBy("batch_no", "line_no").collect()
    refused = one_by_one([tuple(r) for r in read_positions(spark, path).select(*keys).collect()],
                         [((r.batch_no, r.line_no), *r[3:]) for r in rows if r.err is None])
    expected = {(r.batch_no, r.line_no, r.err or ("unique" if (r.batch_no, r.line_no) in refused else None), refused.get((r.batch_no, r.line_no))) for r in rows}
    found = positions_insert_all_keys(spark, path).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
