"""Plan checks: loads and reports run as JVM operators, with no Python evaluation and no product joins."""

import pytest

from tablesync import Loader, TableStore
from tablesync.plans import activity, feed, feed_columns, key_sets, runlog
from tablesync.plans.feed import FEED_ORDER, POSITIONS_SPEC, read_feed, read_positions

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_clean(df):
    text = plan_text(df)
    for node in FORBIDDEN:
        assert node not in text, node


def test_insert_classification_plan(spark, sf001, workdir):
    loader = Loader(TableStore(spark, workdir))
    classified, _ = loader.classify_insert(read_positions(spark, sf001), read_feed(spark, sf001), POSITIONS_SPEC,
                                           FEED_ORDER)
    assert_clean(classified)


@pytest.mark.parametrize("fn", [feed.feed_latest_per_key, feed.feed_batch_quality, feed_columns.exec_time_format,
                                feed_columns.exec_zone_abbreviation, activity.running_queries,
                                activity.locked_objects, activity.statement_history, activity.account_lockout_report,
                                runlog.run_summary, runlog.reject_causes, key_sets.matched_keys_unrejected])
def test_report_plans(spark, sf001, fn):
    assert_clean(fn(spark, sf001))


def test_feed_scan_prunes_columns_and_pushes_filters(spark, sf001):
    df = feed_columns.exec_time_fixed_zone_shift(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "exec_zone" in text and "attributes" not in text and "posting_note" not in text
    held = activity.held_ddl_locks(spark, sf001)
    assert "PushedFilters: [IsNotNull(lock_kind)" in plan_text(held)


def test_a_source_hint_reaches_the_join_with_the_target(spark, workdir, monkeypatch):
    from tablesync import Loader, TableStore, TargetSpec
    store, plans = TableStore(spark, workdir), []
    rows = spark.createDataFrame([(i, "a") for i in range(50)], "k long, v string")
    store.overwrite("t", rows)
    publish = store.overwrite
    monkeypatch.setattr(store, "overwrite", lambda name, df, *a: (plans.append(df._jdf.queryExecution().sparkPlan().toString()), publish(name, df, *a))[1])
    spec = TargetSpec(schema=rows.schema, keys=("k",))
    for hint in ("broadcast", "merge", "shuffle_hash"):
        Loader(store).add_data("MERGE", "t", rows.where("k < 9"), spec, hint=hint)
    assert [next(j for j in ("BroadcastHashJoin", "SortMergeJoin", "ShuffledHashJoin") if j in p) for p in plans] == [
        "BroadcastHashJoin", "SortMergeJoin", "ShuffledHashJoin"]


def test_history_is_scanned_from_the_first_recent_snapshot(spark, sf001):
    from tablesync.plans.activity import since_first_snapshot
    from tablesync.sources.tables import read_table
    plan = since_first_snapshot(read_table(spark, sf001, "sql_history"))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(snap_id," in plan[plan.index("PushedFilters"):]


def test_position_history_shuffles_the_feed_once(spark, sf001):
    from tablesync.plans.reconcile import position_history
    plan = plan_text(position_history(spark, sf001))
    assert plan.count("Exchange ") == 1 and plan.count("Sort ") == 1 and "Join" not in plan
