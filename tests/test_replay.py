"""Replaying recorded runs: the request read back from a run-log row, and the replayed counts."""

import datetime as dt

from tablesync.plans.positions import positions_equalize_counts
from tablesync.plans.replay import load_run_replay, request_filter, request_keys, request_mode

RUNS = ("run_id bigint, name string, description string, operation string, source_name string, "
        "target_name string, key_list string, filter_text string, result string, start_ts timestamp_ntz, "
        "end_ts timestamp_ntz")


def test_request_read_back_from_odd_texts():
    assert request_mode("merge /*+ parallel(8) */") == ("MERGE", False)
    assert request_mode("  DELETE NOT IN") == ("DELETE", True)
    assert request_mode("delete") == ("DELETE", False)
    assert request_mode("drop_old_partitions") == (None, False)
    assert request_mode(None) == (None, False)
    assert request_keys("sourcesystemuid,,tradeid") == ["sourcesystemuid", "tradeid"]
    assert request_keys(" SOURCESYSTEMUID, TRADEID ") == ["sourcesystemuid", "tradeid"]
    assert request_keys("") == [] and request_keys(None) == []
    assert request_filter("WHERE q.batch_no > 82") == "batch_no > 82"
    assert request_filter("where portfolioname = 'GLOBAL RATES BOOK'") == "portfolioname = 'GLOBAL RATES BOOK'"
    assert request_filter(None) is None and request_filter("  ") is None


def copy_folder(spark, src, dest, runs):
    for name in ["position_feed", "positions"]:
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{dest}/{name}.parquet")
    spark.createDataFrame(runs, RUNS).write.parquet(f"{dest}/load_runs.parquet")


def test_replay_of_failed_equalize_matches_the_equalize_job(spark, sf001, workdir):
    t = dt.datetime(2024, 1, 1)
    # Made-up run-log rows: a failed equalize from the latest-line view, an older failed merge
    # from a linked source and a newer successful run, which is not picked.
    runs = [
        (7, "POS_LOAD_EQUALIZE", None, "EQUALIZE", "stage.V_Position_Feed_Latest", "POSDATA.POSITIONS",
         "TRADESELECTPOSITIONUID", None, "Failed: ERR-20000 load aborted", t, t),
        (6, "POS_LOAD_MERGE", None, "merge /*+ parallel(8) */", "POSITION_FEED@FEEDLINK", "POSDATA.POSITIONS",
         None, None, None, t - dt.timedelta(days=1), None),
        (8, "POS_LOAD_INSERT", None, "INSERT", "STAGE.POSITION_FEED", "POSDATA.POSITIONS",
         None, None, "Successfully completed", t + dt.timedelta(days=1), t + dt.timedelta(days=1)),
    ]
    folder = f"{workdir}/tables"
    copy_folder(spark, sf001, folder, runs)
    got = load_run_replay(spark, folder).collect()
    assert len(got) == 1 and got[0].run_id == 7 and got[0].outcome == "ok"
    expected = positions_equalize_counts(spark, folder).collect()[0]
    assert (got[0].inserted, got[0].updated, got[0].deleted, got[0].rejected) == \
        (expected.inserted, expected.updated, expected.deleted, expected.rejected)
    linked = load_run_replay(spark, folder, run_id=6).collect()[0]
    assert linked.mode == "MERGE" and linked.outcome.startswith("source not readable here")
    assert linked.inserted is None
