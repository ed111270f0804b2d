"""Reject capture, interval partitions and retention, and the run log's nesting."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from tablesync import Loader, TableStore
from tablesync.operators.audit import RunLog
from tablesync.plans.feed import POSITIONS_SCHEMA, POSITIONS_SPEC
from tablesync.plans.runlog import unfinished, with_depth
from tablesync.sources.partitions import IntervalTables
from tablesync.sources.rejects import interval_upper_bound, reject_schema

FEED_COLS = ["tradeselectpositionuid", "revaldate", "bookmapid", "sourcesystemuid", "portfolioname",
             "bondidtypeuid", "bondid", "numlots", "tradeid"]


def test_rejects_one_good_four_bad(spark, workdir):
    store = TableStore(spark, workdir)
    target = spark.createDataFrame([(7, dt.datetime(2024, 1, 2), 1, 1, "P", 1, "B", None, "T", None, None)],
                                   POSITIONS_SCHEMA)
    store.overwrite("positions", target)
    # Made-up feed lines: one good row, then a bad number, a missing date, a 32-byte name and a stored key.
    lines = [("1", "2024-01-05", "1", "1", "Good", "1", "B", "1.5e3", "T1"),
             ("2", "2024-01-05", "1", "1", "Bad number", "1", "B", "x", "T2"),
             ("3", None, "1", "1", "No date", "1", "B", "1", "T3"),
             ("4", "2024-01-05", "1", "1", "é" * 16, "1", "B", "1", "T4"),
             ("7", "2024-01-05", "1", "1", "Stored key", "1", "B", "1", "T7")]
    src = spark.createDataFrame(lines, ", ".join(f"{c} string" for c in FEED_COLS))
    rep = Loader(store).add_data("INSERT", "positions", src, POSITIONS_SPEC, reject_table="err", run_id=48510,
                                 load_ts="2024-04-01 00:00:00", insert_values={"loaded_at": "2024-04-01 00:00:00",
                                                                                "load_tag": 48510})
    assert (rep.inserted, rep.rejected) == (1, 4)
    rej = {r.tradeselectpositionuid: r for r in store.read("err").collect()}
    assert {k: r.err_code for k, r in rej.items()} == {"2": "cast", "3": "required", "4": "length", "7": "unique"}
    assert all(r.err_op == "I" and r.err_tag == 48510 and r.hi == 50001 for r in rej.values())
    assert rej["2"].numlots == "x" and rej["2"].loaded_at == "2024-04-01 00:00:00.000000"
    new = store.read("positions").where(F.col("tradeselectpositionuid") == 1).collect()[0]
    assert str(new.numlots) == "1500.0000" and new.load_tag == 48510


def test_reject_schema_layout():
    fields = reject_schema(POSITIONS_SCHEMA).fields
    assert [f.name for f in fields[:5]] == ["err_code", "err_message", "err_key", "err_op", "err_tag"]
    assert len(fields) == 17 and fields[-1].name == "entry_ts" and not fields[-1].nullable


def test_interval_bounds(spark):
    tags = [0, 1, 10000, 10001, 48510, 90000, 90001, -5]
    got = spark.createDataFrame([(t,) for t in tags], "t bigint").select(interval_upper_bound(F.col("t")).alias("hi"))
    assert [r.hi for r in got.collect()] == [1, 10001, 10001, 20001, 50001, 90001, 100001, 1]


def test_retention_ranks_bounds_as_numbers(spark, workdir):
    tables = IntervalTables(spark, workdir)
    rows = spark.createDataFrame([(t, "x") for t in [0, 5, 15000, 85000, 90001, 95000]], "err_tag bigint, v string")
    tables.store("rej", rows, "err_tag")
    tables.store("runs", rows.withColumnRenamed("err_tag", "run_id"), "run_id")
    files = {f: Path(f.removeprefix("file:")).stat().st_mtime_ns for f in tables.read("rej").where("hi IN (1, 90001, 100001)").inputFiles()}
    store = TableStore(spark, workdir)
    log = RunLog(store)
    log.open_run(1, "retention", None)
    plan = tables.drop_old(keep=2, last_table="rej", run_log=log)
    log.close_run()
    order = [("runs", 10001), ("runs", 20001), ("rej", 10001), ("rej", 20001)]
    assert [(r.table_name, r.hi) for r in plan.orderBy("position").collect()] == order
    actions = store.read("load_actions").where("end_ts IS NOT NULL").orderBy("seq").collect()
    assert [r.action for r in actions] == [f"Dropping partition hi={hi} of {table}" for table, hi in order]
    left = tables.read("rej")
    assert sorted(r.err_tag for r in left.collect()) == [0, 85000, 90001, 95000]
    # The files of dropped partitions are gone, and those of kept ones are as they were.
    assert {f: Path(f.removeprefix("file:")).stat().st_mtime_ns for f in left.inputFiles()} == files
    assert {p.name for p in Path(workdir).glob("*/rej/*")} >= {"hi=1"} and not list(Path(workdir).glob("*/rej/hi=10001"))


def test_one_statement_drops_many_partitions(spark, workdir, monkeypatch):
    tables = IntervalTables(spark, workdir)
    tables.store("rej", spark.range(1, 100_000, 10_000).withColumnRenamed("id", "err_tag"), "err_tag")
    log, run, statements = RunLog(TableStore(spark, workdir)), spark.sql, []
    monkeypatch.setattr(spark, "sql", lambda text: statements.append(text) or run(text))
    log.open_run(1, "retention")
    dropped = [r.hi for r in tables.drop_old(keep=2, run_log=log).orderBy("position").collect()]
    log.close_run()
    assert sum(text.startswith("ALTER") for text in statements) == 1
    assert dropped == [10_001 + 10_000 * i for i in range(8)]
    actions = log.store.read("load_actions").where("end_ts IS NOT NULL").orderBy("seq").collect()
    assert [r.action for r in actions] == [f"Dropping partition hi={hi} of rej" for hi in dropped]
    assert {r.comment for r in actions} == {"Done"} and {r.hi for r in tables.read("rej").collect()} == {90_001, 100_001}


def test_stored_rows_are_counted_as_they_are_written(spark, workdir):
    tables, rows = IntervalTables(spark, workdir), spark.range(-5, 50_000).withColumnRenamed("id", "err_tag")
    assert tables.store("rej", rows, "err_tag") == tables.read("rej").count() == 50_005
    assert (tables.append("rej", rows.limit(7)), tables.append("rej", rows.where("err_tag > 60000"))) == (7, 0)


def test_an_empty_reject_table_can_be_read_and_filled(spark, workdir):
    tables = IntervalTables(spark, workdir)
    tables.create("err_positions", reject_schema(POSITIONS_SCHEMA), "err_tag")
    assert tables.read("err_positions").columns == [*reject_schema(POSITIONS_SCHEMA).names, "hi"] and tables.read("err_positions").count() == 0
    row = {f.name: None for f in reject_schema(POSITIONS_SCHEMA).fields} | {"err_tag": 7, "entry_ts": dt.datetime(2024, 1, 1)}
    tables.append("err_positions", spark.createDataFrame([tuple(row.values())], reject_schema(POSITIONS_SCHEMA)))
    assert [(r.err_tag, r.hi) for r in tables.read("err_positions").collect()] == [(7, 10001)]


def test_uneven_nesting_with_a_failure_inside(spark, workdir):
    store = TableStore(spark, workdir)
    log = RunLog(store)
    log.open_run(1, "nightly sync", None)
    log.write_line("source size", "12 rows")
    log.begin_action("copy")
    log.end_action()
    log.begin_action("merge")
    log.begin_action("check keys")
    log.begin_action("read parent")
    log.end_actions("ERR: gone", depth=1)
    assert log.depth == 1
    log.end_action("3 rows added")
    log.close_run()
    actions = store.read("load_actions")
    ends = {r.action: r.comment for r in actions.where("end_ts IS NOT NULL").collect()}
    assert ends == {"source size": "12 rows", "copy": "Done", "read parent": "ERR: gone", "check keys": "ERR: gone",
                    "merge": "3 rows added"}
    assert with_depth(actions.where("seq > 1")).agg(F.max("depth")).first()[0] == 3
    assert unfinished(actions.where("seq > 1")).count() == 0


def test_a_run_of_thousands_of_actions_is_logged(spark, workdir):
    log = RunLog(TableStore(spark, workdir))
    log.open_run(1, "long")
    for i in range(3000):
        log.begin_action(f'step "{i}" \\ é')
        log.end_action("" if i else "a\nb")
    plan = log.actions_frame()._jdf.queryExecution().analyzed().treeString()
    assert plan.count("cast(") < 20
    log.close_run()
    rows = log.store.read("load_actions").where("end_ts IS NOT NULL").orderBy("seq").collect()
    assert [(r.seq, r.action, r.comment) for r in rows] == [(2 * i + 2, f'step "{i}" \\ é', "" if i else "a\nb") for i in range(3000)]


def test_a_killed_run_stays_visible(spark, workdir):
    store = TableStore(spark, workdir)
    RunLog(store).open_run(7, "killed", None)
    other = RunLog(store)
    other.open_run(8, "finished", None)
    other.close_run("fine")
    rows = {r.run_id: (r.result, r.end_ts is None) for r in store.read("load_runs").collect()}
    assert rows == {7: (None, True), 8: ("fine", False)}


def test_failure_closes_every_open_action(spark, workdir):
    store = TableStore(spark, workdir)
    log = RunLog(store)
    log.open_run(2, "FAIL", None)
    log.begin_action("outer")
    log.begin_action("inner")
    log.fail("ERR-1: boom")
    actions = store.read("load_actions")
    assert unfinished(actions).count() == 0
    assert store.read("load_runs").collect()[0].result.startswith("Failed")


def test_reject_column_from_messages(spark):
    from tablesync.plans.runlog import reject_column
    cases = [
        ("cannot insert NULL into REVALDATE", "REVALDATE"),
        ("value too large for column BONDID (actual: 35, maximum: 30)", "BONDID"),
        ("unique key violated on TRADESELECTPOSITIONUID", "TRADESELECTPOSITIONUID"),
        ("parent key not found for BOOKMAPID", "BOOKMAPID"),
        ("unique check failed on column tradeid,sourcesystemuid", "TRADEID,SOURCESYSTEMUID"),
        ("load aborted", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(m,) for m, _ in cases], "m string")
    got = [r[0] for r in df.select(reject_column(F.col("m"))).collect()]
    assert got == [c for _, c in cases]


def test_reject_causes_counts_every_row_once(spark, workdir):
    from tablesync.plans.runlog import reject_causes
    # Made-up reject rows and runs: a hot run tag, a session tag that is no run, and a NULL message.
    ts = dt.datetime(2024, 1, 2, 3, 4, 5)
    rows = [("required", "cannot insert NULL into REVALDATE", 7, ts)] * 40 + [
        ("length", "value too large for column BONDID (actual: 35, maximum: 30)", 7, ts + dt.timedelta(hours=1)),
        ("cast", "invalid number in column NUMLOTS", 900001, ts),
        ("cast", None, 0, ts),
    ]
    folder = f"{workdir}/tables"
    spark.createDataFrame(rows, "err_code string, err_message string, err_tag bigint, entry_ts timestamp_ntz") \
        .repartition(4).write.parquet(f"{folder}/reject_log.parquet")
    spark.createDataFrame([(7, "POS_LOAD_MERGE", "MERGE"), (8, "POS_LOAD_INSERT", "INSERT")],
                          "run_id bigint, name string, operation string").write.parquet(f"{folder}/load_runs.parquet")
    got = {(r.err_tag, r.err_code, r.err_column): (r.run_name, r.operation, r.rejects)
           for r in reject_causes(spark, folder).collect()}
    assert got == {
        (7, "required", "REVALDATE"): ("POS_LOAD_MERGE", "MERGE", 40),
        (7, "length", "BONDID"): ("POS_LOAD_MERGE", "MERGE", 1),
        (900001, "cast", "NUMLOTS"): (None, None, 1),
        (0, "cast", None): (None, None, 1),
    }
