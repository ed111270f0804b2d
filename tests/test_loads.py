"""Load modes, NULL-key deletes and strict failures on small hand-built tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.types import schema
from tablesync import Loader, TableStore, TargetSpec
from tablesync.operators.validate import (DuplicateSourceRowError, NoSharedColumnError, RejectedRowsError,
                                          UnknownNameError, UnknownOperationError)

SCHEMA = schema("k bigint, v string, note string")
SPEC = TargetSpec(schema=SCHEMA, keys=("k",), defaults={"note": "d"})
TARGET = [(1, "a", "x"), (2, "b", "y"), (3, "c", "z")]
SOURCE = [(2, None, 0), (3, "c", 0), (4, "e", 0)]


def setup(spark, workdir, target=TARGET):
    store = TableStore(spark, workdir)
    store.overwrite("t", spark.createDataFrame(target, SCHEMA))
    source = spark.createDataFrame(SOURCE, "k bigint, v string, extra int")
    return store, Loader(store), source


def rows(store):
    return sorted(tuple(r) for r in store.read("t").collect())


def test_insert_with_filter(spark, workdir):
    store, loader, src = setup(spark, workdir)
    rep = loader.add_data("INSERT", "t", src, SPEC, where="k = 4", reject_table="err_t")
    assert rows(store) == [(1, "a", "x"), (2, "b", "y"), (3, "c", "z"), (4, "e", "d")]
    assert rep.added == 1 and rep.rejected == 0


def test_append_is_insert(spark, workdir):
    store, loader, src = setup(spark, workdir)
    rep = loader.add_data("append /*+ bulk */", "t", src, SPEC, where="k = 4", reject_table="err_t")
    assert rep.added == 1 and rows(store)[-1] == (4, "e", "d")


def test_insert_with_reject_table(spark, workdir):
    store, loader, src = setup(spark, workdir)
    rep = loader.add_data("INSERT", "t", src, SPEC, reject_table="err_t", run_id=7)
    assert rows(store) == [(1, "a", "x"), (2, "b", "y"), (3, "c", "z"), (4, "e", "d")]
    assert (rep.added, rep.rejected) == (1, 2)
    rej = store.read("err_t").collect()
    assert sorted((r.err_code, r.k, r.err_tag) for r in rej) == [("unique", "2", 7), ("unique", "3", 7)]


def test_strict_insert_raises_and_changes_nothing(spark, workdir):
    store, loader, src = setup(spark, workdir)
    before = store.location("t")
    with pytest.raises(RejectedRowsError) as err:
        loader.add_data("INSERT", "t", src, SPEC)
    assert err.value.check == "unique"
    assert store.location("t") == before and rows(store) == sorted(TARGET)


def test_replace(spark, workdir):
    store, loader, src = setup(spark, workdir)
    rep = loader.add_data("REPLACE", "t", src, SPEC, reject_table="err_t")
    assert rows(store) == [(2, None, "d"), (3, "c", "d"), (4, "e", "d")] and rep.added == 3


def test_update(spark, workdir):
    store, loader, src = setup(spark, workdir)
    rep = loader.add_data("UPDATE", "t", src, SPEC, reject_table="err_t")
    assert rows(store) == [(1, "a", "x"), (2, None, "y"), (3, "c", "z")] and rep.added == 2


def test_merge(spark, workdir):
    store, loader, src = setup(spark, workdir)
    rep = loader.add_data("MERGE", "t", src, SPEC, reject_table="err_t")
    assert rows(store) == [(1, "a", "x"), (2, None, "y"), (3, "c", "z"), (4, "e", "d")] and rep.added == 3


def test_merge_is_idempotent(spark, workdir):
    store, loader, src = setup(spark, workdir)
    loader.add_data("MERGE", "t", src, SPEC, reject_table="err_t")
    first = rows(store)
    loader.add_data("MERGE", "t", src, SPEC, reject_table="err_t")
    assert rows(store) == first


def test_merge_keys_only(spark, workdir):
    store, loader, src = setup(spark, workdir)
    rep = loader.add_data("MERGE", "t", src.select("k"), SPEC, reject_table="err_t")
    assert rows(store) == [(1, "a", "x"), (2, "b", "y"), (3, "c", "z"), (4, None, "d")] and rep.added == 1


def test_equalize(spark, workdir):
    store, loader, src = setup(spark, workdir)
    rep = loader.add_data("EQUALIZE", "t", src, SPEC, reject_table="err_t")
    assert rows(store) == [(2, None, "y"), (3, "c", "z"), (4, "e", "d")]
    assert (rep.added, rep.deleted) == (3, 1)


def test_equalize_filtered_deletes_outside_filter(spark, workdir):
    store, loader, src = setup(spark, workdir)
    rep = loader.add_data("EQUALIZE", "t", src, SPEC, where="k = 4", reject_table="err_t")
    assert rows(store) == [(4, "e", "d")] and (rep.added, rep.deleted) == (1, 3)


def test_delete_matching_and_not_matching(spark, workdir):
    store, loader, src = setup(spark, workdir)
    rep = loader.delete_data("t", src, SPEC)
    assert rows(store) == [(1, "a", "x")] and rep.deleted == 2
    store2, loader2, src2 = setup(spark, workdir + "/b")
    rep2 = loader2.delete_data("t", src2, SPEC, not_in=True)
    assert rows(store2) == [(2, "b", "y"), (3, "c", "z")] and rep2.deleted == 1


def test_errors_before_any_write(spark, workdir):
    store, loader, src = setup(spark, workdir)
    with pytest.raises(UnknownOperationError):
        loader.add_data("UPSERT", "t", src, SPEC)
    with pytest.raises(UnknownNameError):
        loader.add_data("MERGE", "t", src, SPEC, keys=["nope"])
    with pytest.raises(UnknownNameError):
        loader.add_data("MERGE", "missing", src, SPEC)
    with pytest.raises(NoSharedColumnError):
        loader.add_data("INSERT", "t", spark.createDataFrame([(1,)], "zz int"), SPEC)
    with pytest.raises(NoSharedColumnError):
        loader.add_data("UPDATE", "t", src.select("k"), SPEC)
    assert rows(store) == sorted(TARGET)


def test_two_source_rows_for_one_target_row_raise(spark, workdir):
    store, loader, _ = setup(spark, workdir)
    dup = spark.createDataFrame([(2, "p"), (2, "q")], "k bigint, v string")
    with pytest.raises(DuplicateSourceRowError):
        loader.add_data("MERGE", "t", dup, SPEC, reject_table="err_t")


NULL_CASES = [
    ([1, 2, None], [1], [2, None], [1, None]),
    ([1, 2, None], [1, None], [2, None], [1, 2, None]),
    ([1, 2, None], [], [1, 2, None], []),
]


@pytest.mark.parametrize("target,source,after_in,after_not_in", NULL_CASES)
def test_null_keys_in_deletes(spark, workdir, target, source, after_in, after_not_in):
    sch = schema("k bigint, v string")
    spec = TargetSpec(schema=sch, keys=("k",))
    for not_in, expected in ((False, after_in), (True, after_not_in)):
        store = TableStore(spark, f"{workdir}/{not_in}")
        store.overwrite("t", spark.createDataFrame([(k, "v") for k in target], sch))
        src = spark.createDataFrame([(k,) for k in source], "k bigint")
        Loader(store).delete_data("t", src, spec, not_in=not_in, keys=["k"])
        got = sorted((r.k for r in store.read("t").collect()), key=lambda x: (x is None, x))
        assert got == sorted(expected, key=lambda x: (x is None, x))


def test_composite_not_in_with_null_source_part(spark, workdir):
    sch = schema("a bigint, b bigint")
    spec = TargetSpec(schema=sch, keys=("a", "b"))
    store = TableStore(spark, workdir)
    store.overwrite("t", spark.createDataFrame([(1, 1), (2, 1), (None, 1)], sch))
    src = spark.createDataFrame([(1, None)], "a bigint, b bigint")
    Loader(store).delete_data("t", src, spec, not_in=True)
    got = sorted((tuple(r) for r in store.read("t").collect()), key=str)
    assert got == sorted([(1, 1), (None, 1)], key=str)
    store2 = TableStore(spark, workdir + "/in")
    store2.overwrite("t", spark.createDataFrame([(1, 1), (2, 1), (None, 1)], sch))
    Loader(store2).delete_data("t", src, spec)
    assert store2.read("t").count() == 3


def test_null_safe_merge_key_matches_null(spark, workdir):
    sch = schema("id bigint, grp bigint, code string, val string")
    spec = TargetSpec(schema=sch, keys=("id",))
    store = TableStore(spark, workdir)
    # Made-up rows: one key part NULL on both sides, and a sentinel-looking value that must not match NULL.
    store.overwrite("t", spark.createDataFrame([(1, None, "A", "old"), (2, -101010101, "A", "old")], sch))
    src = spark.createDataFrame([(None, "A", "new")], "grp bigint, code string, val string")
    rep = Loader(store).add_data("UPDATE", "t", src, spec, keys=["grp", "code"], reject_table="err_t")
    got = {r.id: r.val for r in store.read("t").collect()}
    assert got == {1: "new", 2: "old"} and rep.updated == 1


def test_hot_repeated_line_inserts_once(spark, workdir):
    # One line repeated 300 times over 8 partitions, plus a NULL key, a bad number and a normal row.
    store = TableStore(spark, workdir)
    store.overwrite("t", spark.createDataFrame(TARGET, SCHEMA))
    spec = TargetSpec(schema=SCHEMA, keys=("k",), defaults={"note": "d"})
    lines = [("9", "hot", 1, 1)] * 300 + [(None, "n", 2, 1), ("x1", "bad", 3, 1), ("5", "ok", 4, 1)]
    src = spark.createDataFrame(lines, "k string, v string, batch int, line int").repartition(8)
    rep = Loader(store).add_data("INSERT", "t", src, spec, order_by=["batch", "line"], reject_table="err_t", run_id=3)
    assert (rep.inserted, rep.rejected) == (2, 301)
    assert [r for r in rows(store) if r[0] in (5, 9)] == [(5, "ok", "d"), (9, "hot", "d")]
    codes = {}
    for r in store.read("err_t").collect():
        codes[r.err_code] = codes.get(r.err_code, 0) + 1
    assert codes == {"unique": 299, "required": 1, "cast": 1}


def test_positions_append_matches_insert(spark, sf001):
    from tablesync.plans import positions
    appended = positions.positions_append(spark, sf001)
    inserted = positions.positions_insert(spark, sf001)
    assert appended.count() == inserted.count()
    assert appended.exceptAll(inserted).count() == 0


def test_equalize_with_hot_unmatched_key(spark, workdir):
    # A key absent from the target repeated 300 times over 8 partitions, a matched key, a bad row.
    store = TableStore(spark, workdir)
    store.overwrite("t", spark.createDataFrame(TARGET, SCHEMA))
    lines = [("9", "hot", 1, i) for i in range(300)] + [("2", "new", 2, 1), ("x", "bad", 3, 1), ("3", "c", 4, 1)]
    src = spark.createDataFrame(lines, "k string, v string, batch int, line int").repartition(8)
    rep = Loader(store).add_data("EQUALIZE", "t", src, SPEC, order_by=["batch", "line"], reject_table="err_t")
    assert rows(store) == [(2, "new", "y"), (3, "c", "z"), (9, "hot", "d")]
    assert (rep.inserted, rep.updated, rep.deleted, rep.rejected) == (1, 2, 1, 300)


def test_merge_keeps_first_copy_of_new_key(spark, workdir):
    store = TableStore(spark, workdir)
    store.overwrite("t", spark.createDataFrame(TARGET, SCHEMA))
    lines = [("4", "second", 2, 1), ("4", "first", 1, 5), ("2", "upd", 1, 1)]
    src = spark.createDataFrame(lines, "k string, v string, batch int, line int").repartition(3)
    rep = Loader(store).add_data("MERGE", "t", src, SPEC, order_by=["batch", "line"], reject_table="err_t")
    assert rows(store) == [(1, "a", "x"), (2, "upd", "y"), (3, "c", "z"), (4, "first", "d")]
    assert (rep.inserted, rep.updated, rep.rejected) == (1, 1, 1)
    assert [(r.err_code, r.v) for r in store.read("err_t").collect()] == [("unique", "second")]


@pytest.mark.parametrize("mode,after", [("INSERT", 3), ("MERGE", 3), ("EQUALIZE", 0), ("REPLACE", 0)])
def test_empty_source_counts_zero(spark, workdir, mode, after):
    store, loader, src = setup(spark, workdir)
    rep = loader.add_data(mode, "t", src.where("false"), SPEC, reject_table="err_t")
    assert rep.as_dict() == {"inserted": 0, "updated": 0, "deleted": 3 if mode == "EQUALIZE" else 0,
                             "rejected": 0, "added": 0}
    assert len(rows(store)) == after


def test_equalize_on_nullable_key_counts_deletes(spark, workdir):
    store, loader, _ = setup(spark, workdir, target=[(1, "a", "x"), (2, None, "y"), (3, "c", "z")])
    src = spark.createDataFrame([(3, "c"), (4, "e")], "k bigint, v string")
    rep = loader.add_data("EQUALIZE", "t", src, SPEC, keys=["v"], reject_table="err_t")
    # v = 'a' is not in the source: deleted; a NULL v is UNKNOWN under NOT IN: kept.
    assert rows(store) == [(2, None, "y"), (3, "c", "z"), (4, "e", "d")]
    assert (rep.inserted, rep.updated, rep.deleted, rep.rejected) == (1, 1, 1, 0)
