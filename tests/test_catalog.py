"""Catalog reports, the run log of a merge and captured rejects against what the stored tables say."""

from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from tablesync.plans import catalog, positions
from tablesync.plans.feed import FEED_TARGET_COLUMNS, read_feed


def test_columns_of_every_table(spark, sf01):
    stored = {t: pq.read_schema(f"{sf01}/{t}.parquet").names for t in catalog.TABLES}
    info = catalog.column_info(spark, sf01).collect()
    assert [(r.table_name, r.column_id, r.column_name) for r in info] == [(t, i, c) for t, names in stored.items() for i, c in enumerate(names, 1)]
    found = {(r.table_name, r.column_name): r for r in info}
    lots = found["positions", "numlots"]
    assert (lots.data_type, lots.data_precision, lots.data_scale, lots.key_position) == ("decimal(18,4)", 18, 4, None)
    assert [found["session_stats", c].key_position for c in ("snapshot_id", "inst_id", "sid", "statistic_no", "value")] == [1, 2, 3, 4, None]
    assert {(r.table_name, r.columns, r.n_columns) for r in catalog.column_list(spark, sf01).collect()} == {
        (t, ",".join(names), len(names)) for t, names in stored.items()}


def test_keys_in_key_order(spark, sf01):
    assert {tuple(r) for r in catalog.key_column_list(spark, sf01).collect()} == {
        ("positions", "primary", "tradeselectpositionuid"), ("positions", "positions_trade_uk", "tradeid,sourcesystemuid"),
        ("load_runs", "primary", "run_id"), ("load_actions", "primary", "run_id,seq"), ("db_users", "primary", "user_id"),
        ("session_stats", "primary", "snapshot_id,inst_id,sid,statistic_no"), ("sql_texts", "primary", "sql_id,piece")}


@pytest.fixture(scope="module")
def duck(sf01):
    connection = duckdb.connect()
    for table in ("positions", "position_feed", "load_runs"):
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{sf01}/{table}.parquet'")
    return connection


def test_a_merge_logs_its_counts(spark, sf01, duck):
    rows = positions.load_audit_log(spark, sf01).orderBy("seq").collect()
    assert sorted(r.comment for r in rows) == sorted(c for c, in duck.execute(positions.LOAD_AUDIT_LOG_SQL).fetchall())
    assert [r.end_ts is None for r in rows] == [True, False] and rows[0].start_ts == rows[1].start_ts
    assert {r.run_id for r in rows} == {duck.execute("SELECT max(run_id) + 1 FROM load_runs").fetchone()[0]}


def test_every_line_is_inserted_or_rejected(spark, sf01):
    """The rejects of an insert are the lines that did not become rows, as they were delivered."""
    lines = Counter(tuple(r) for r in read_feed(spark, sf01).select(*FEED_TARGET_COLUMNS).collect())
    rejects = positions.feed_reject_capture(spark, sf01).collect()
    offered = Counter(tuple(r[c] for c in FEED_TARGET_COLUMNS) for r in rejects)
    added = positions.positions_insert(spark, sf01).count() - pq.read_metadata(f"{sf01}/positions.parquet").num_rows
    assert not offered - lines and sum((lines - offered).values()) == added > 0
    assert {r.err_code for r in rejects} == {"cast", "required", "length", "unique"} and {r.err_op for r in rejects} == {"I"}
