"""Each query with reference SQL gives the same rows as DuckDB over the same tables.

Run over sf0.01 and over the small odd copy of the tables (NULLs, repeated rows, repeated keys).
"""

import datetime as dt
import decimal
import importlib
import os

import pytest

MODULES = ["orders", "positions", "feed", "feed_columns", "activity", "runlog", "partitions", "key_sets", "catalog", "reconcile", "nightly", "daily_states", "reject_reload", "trends"]


def reference_cases():
    cases = []
    for m in MODULES:
        mod = importlib.import_module(f"tablesync.plans.{m}")
        for name, sql in getattr(mod, "REFERENCE_SQL", {}).items():
            cases.append(pytest.param(mod, name, sql, id=name))
    return cases


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (tuple, list)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def duck_views(data_root):
    import duckdb
    cons = {}

    def views(folder):
        if folder not in cons:
            base = f"{data_root}/{folder}"
            if not os.path.isdir(base):
                pytest.skip(f"no {folder} tables under {data_root}")
            con = duckdb.connect()
            for f in os.listdir(base):
                if f.endswith(".parquet"):
                    con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base}/{f}')")
            cons[folder] = con
        return cons[folder]
    return views


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("mod,name,sql", reference_cases())
def test_matches_reference(spark, data_root, duck_views, folder, mod, name, sql):
    duck = duck_views(folder)
    got = getattr(mod, name)(spark, f"{data_root}/{folder}")
    expected = duck.execute(sql).fetchall()
    rows = got.collect()
    assert len(rows) == len(expected)
    assert canon(rows) == canon(expected)
