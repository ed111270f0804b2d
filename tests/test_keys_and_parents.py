"""Updates that write the primary key, parent checks, and the heads of wait chains, on small tables."""

from tablesync import Loader, TableStore, TargetSpec
from tablesync.plans.activity import head_blockers
from tablesync.plans.positions import equalize_run_log
from tablesync.types import schema

SCHEMA = schema("id bigint, code string, book bigint")


def loaded(spark, workdir, mode, source, target, **options):
    store = TableStore(spark, workdir)
    store.overwrite("t", spark.createDataFrame(target, SCHEMA))
    store.overwrite("books", spark.createDataFrame([(1,), (2,), (None,)], "nr bigint"))
    spec = TargetSpec(schema=SCHEMA, keys=("id",), parents={"book": ("books", "nr")})
    Loader(store).add_data(mode, "t", spark.createDataFrame(source, SCHEMA), spec, reject_table="err", **options)
    rejects = {(r.err_code, r.id, r.code) for r in store.read("err").collect()} if store.exists("err") else set()
    return {tuple(r) for r in store.read("t").collect()}, rejects


def test_update_by_another_key_keeps_the_primary_key_sound(spark, workdir):
    target = [(1, "a", 1), (2, "b", 1), (3, "c", 1), (4, "d", 1), (5, "d", 1)]
    source = [(9, "a", 2), (1, "b", 2), (None, "c", 2), (8, "d", 2), (7, "x", 2)]
    table, rejects = loaded(spark, workdir, "UPDATE", source, target, keys=["code"])
    assert table == {(9, "a", 2), *target[1:]}
    assert rejects == {("unique", "1", "b"), ("required", None, "c"), ("unique", "8", "d")}


def test_merge_by_another_key_gives_a_new_key_once(spark, workdir):
    table, rejects = loaded(spark, workdir, "MERGE", [(9, "a", 1), (9, "new", 1), (2, "b", 2)], [(1, "a", 1), (2, "b", 1)],
                            keys=["code"])
    assert table == {(9, "a", 1), (2, "b", 2)} and rejects == {("unique", "9", "new")}


def test_missing_parents_are_rejected(spark, workdir):
    table, rejects = loaded(spark, workdir, "INSERT", [(2, "b", 7), (2, "c", 2), (3, "d", None)], [(1, "a", 1)])
    assert table == {(1, "a", 1), (2, "c", 2), (3, "d", None)} and rejects == {("parent", "2", "b")}


def test_equalize_log_counts_add_up(spark, data_root):
    rows = equalize_run_log(spark, f"{data_root}/sf0.001").orderBy("seq").collect()
    assert [(r.action.split()[0], r.comment == "Started", r.end_ts is None) for r in rows] == [
        ("Source", False, False), ("Adding", True, True), ("Deleting", True, True), ("Deleting", False, False),
        ("Adding", False, False)]
    added, errors = (int(part.split()[0]) for part in rows[4].comment.split("; "))
    assert int(rows[0].comment.split()[0]) == added + errors


def test_head_blockers(spark, workdir):
    sessions = [(1, 1, 10, None, None, 0, 5, "U", "s1"), (1, 1, 11, 1, 10, 7, 6, "V", None), (1, 1, 12, 1, 11, 9, 7, "V", None),
                (1, 1, 20, 1, 21, 1, 1, "W", None), (1, 1, 21, 1, 20, 1, 1, "W", None), (1, 2, 30, None, 99, 3, 1, "X", None)]
    spark.createDataFrame(sessions + sessions[:2], "snapshot_id long, inst_id long, sid long, blocking_instance long, "
                          "blocking_session long, seconds_in_wait long, serial_no long, username string, sql_id string"
                          ).write.parquet(f"{workdir}/session_snapshots.parquet")
    locks = [(1, 1, 10, "DML", "P", "B"), (1, 1, 10, "DML", "P", "A"), (1, 1, 10, "DML", "P", "A"), (1, 1, 10, "DDL", "P", "C")]
    spark.createDataFrame(locks, "snapshot_id long, inst_id long, session_id long, lock_kind string, owner string, "
                          "object_name string").write.parquet(f"{workdir}/lock_snapshots.parquet")
    spark.createDataFrame([("s1", 1, " 1"), ("s1", 0, "SELECT"), ("s1", 0, "SELECT")], "sql_id string, piece long, sql_text string"
                          ).write.parquet(f"{workdir}/sql_texts.parquet")
    assert {tuple(r) for r in head_blockers(spark, workdir).collect()} == {
        (1, 1, 10, 5, "U", 2, 1, 9, "P.A,P.B", "SELECT 1"), (1, None, 99, None, None, 1, 1, 3, None, None)}
