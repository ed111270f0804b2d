"""Property checks of the load modes on small random tables with composite and NULL keys."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablesync import Loader, TableStore, TargetSpec
from tablesync.types import schema

SCHEMA = schema("a bigint, b bigint, v string")
SPEC = TargetSpec(schema=SCHEMA, keys=("a", "b"))

keys = st.tuples(st.integers(0, 3), st.integers(0, 2))
table = st.lists(st.tuples(keys, st.sampled_from(["x", "y", None])), max_size=8,
                 unique_by=lambda r: r[0]).map(lambda rows: [(k[0], k[1], v) for k, v in rows])
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
_counter = [0]


def fresh(spark, workdir, target):
    _counter[0] += 1
    store = TableStore(spark, f"{workdir}/{_counter[0]}")
    store.overwrite("t", spark.createDataFrame(target, SCHEMA))
    return store, Loader(store)


def rows(store):
    return sorted(tuple(r) for r in store.read("t").collect())


@SETTINGS
@given(target=table, source=table)
def test_merge_is_idempotent_and_equalize_leaves_source_keys(spark, workdir, target, source):
    store, loader = fresh(spark, workdir, target)
    src = spark.createDataFrame(source, SCHEMA)
    loader.add_data("MERGE", "t", src, SPEC, reject_table="err", source_unique=True)
    once = rows(store)
    loader.add_data("MERGE", "t", src, SPEC, reject_table="err", source_unique=True)
    assert rows(store) == once
    store2, loader2 = fresh(spark, workdir, target)
    rep = loader2.add_data("EQUALIZE", "t", src, SPEC, reject_table="err", source_unique=True)
    assert sorted((a, b) for a, b, _ in rows(store2)) == sorted((a, b) for a, b, _ in source)
    assert rep.deleted == len({(a, b) for a, b, _ in target} - {(a, b) for a, b, _ in source})


@SETTINGS
@given(target=table, source=table)
def test_in_and_not_in_split_the_target(spark, workdir, target, source):
    src = spark.createDataFrame(source, SCHEMA)
    s1, l1 = fresh(spark, workdir, target)
    l1.delete_data("t", src, SPEC)
    s2, l2 = fresh(spark, workdir, target)
    l2.delete_data("t", src, SPEC, not_in=True)
    assert sorted(rows(s1) + rows(s2)) == sorted(target)


@SETTINGS
@given(target=table, source=st.lists(st.tuples(st.sampled_from(["1", " 2 ", "x", "", None, "3"]),
                                               st.sampled_from(["0", "1", "7"]),
                                               st.sampled_from(["ok", "a" * 31, None])), max_size=8))
def test_insert_loaded_plus_rejected_is_source(spark, workdir, target, source):
    store, loader = fresh(spark, workdir, target)
    spec = TargetSpec(schema=SCHEMA, keys=("a", "b"), max_bytes={"v": 30})
    # Made-up text rows: untyped keys, empty text and an over-long value among good rows.
    src = spark.createDataFrame(source, "a string, b string, v string")
    rep = loader.add_data("INSERT", "t", src, spec, reject_table="err")
    assert rep.inserted + rep.rejected == len(source)
    assert len(rows(store)) == len(target) + rep.inserted


def merge_model(target, source):
    """Brute-force MERGE: matched keys take the source value; the first copy of a new key is inserted."""
    table = {(a, b): v for a, b, v in target}
    original = set(table)
    inserted = updated = rejected = 0
    for a, b, v, _ in sorted(source, key=lambda r: r[3]):
        if (a, b) in original:
            table[(a, b)] = v
            updated += 1
        elif (a, b) in table:
            rejected += 1
        else:
            table[(a, b)] = v
            inserted += 1
    return sorted((a, b, v) for (a, b), v in table.items()), (inserted, updated, rejected)


@SETTINGS
@given(target=table, lines=st.lists(st.tuples(keys, st.sampled_from(["x", "y", None])), max_size=10),
       order=st.randoms())
def test_merge_with_repeated_new_keys_matches_model(spark, workdir, target, lines, order):
    present = {(a, b) for a, b, _ in target}
    seen, source = set(), []
    for (a, b), v in lines:
        if (a, b) in present and (a, b) in seen:
            continue
        seen.add((a, b))
        source.append((a, b, v))
    positions = list(range(len(source)))
    order.shuffle(positions)
    source = [(a, b, v, o) for (a, b, v), o in zip(source, positions)]
    store, loader = fresh(spark, workdir, target)
    src = spark.createDataFrame(source, "a bigint, b bigint, v string, o int").repartition(3)
    rep = loader.add_data("MERGE", "t", src, SPEC, order_by=["o"], reject_table="err")
    expected_rows, counts = merge_model(target, source)
    assert rows(store) == expected_rows
    assert (rep.inserted, rep.updated, rep.rejected) == counts


@SETTINGS
@given(target=table, lines=st.lists(st.tuples(keys, st.sampled_from(["x", "y", None])), max_size=10),
       order=st.randoms())
def test_equalize_with_repeated_new_keys_matches_model(spark, workdir, target, lines, order):
    present = {(a, b) for a, b, _ in target}
    seen, source = set(), []
    for (a, b), v in lines:
        if (a, b) in present and (a, b) in seen:
            continue
        seen.add((a, b))
        source.append((a, b, v))
    positions = list(range(len(source)))
    order.shuffle(positions)
    source = [(a, b, v, o) for (a, b, v), o in zip(source, positions)]
    keys_in_source = {(a, b) for a, b, _, _ in source}
    kept = [r for r in target if (r[0], r[1]) in keys_in_source]
    store, loader = fresh(spark, workdir, target)
    src = spark.createDataFrame(source, "a bigint, b bigint, v string, o int").repartition(3)
    rep = loader.add_data("EQUALIZE", "t", src, SPEC, order_by=["o"], reject_table="err")
    expected_rows, counts = merge_model(kept, source)
    assert rows(store) == expected_rows
    assert (rep.inserted, rep.updated, rep.rejected) == counts
    assert rep.deleted == len(target) - len(kept)
