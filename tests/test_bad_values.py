"""One bad value gives NULL or a reject and leaves all other rows alone."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tablesync.functions import text as T
from tablesync.functions import times as Z
from tablesync.operators.validate import text_to_decimal
from tablesync.plans.activity import distinct_plans
from tablesync.sources.rejects import value_as_text
from tablesync.sources.tables import UnknownNameError, scan_by_name


def column(spark, values, expression, kind="string"):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r.x for r in rows.select("i", expression(F.col("v")).alias("x")).orderBy("i").collect()]


def test_extreme_exponents(spark):
    given = ["1e-999999999", "1e999999999", "0e999999999", "-2.5e1", "1e-99999999999999999999999", "7\n", "x", None]
    assert column(spark, given, lambda c: text_to_decimal(c, DecimalType(18, 4))) == [
        Decimal("0.0000"), None, Decimal("0.0000"), Decimal("-25.0000"), Decimal("0.0000"), None, None, None]


def test_unknown_zones_give_null(spark):
    noon = F.lit("2024-07-01 12:00:00").cast("timestamp_ntz")
    assert column(spark, ["Europe/London", "Mars/Base", "", "EST", "+02:00", None], lambda c: Z.wall_to_utc(noon, c)) == [
        dt.datetime(2024, 7, 1, 11), None, None, dt.datetime(2024, 7, 1, 17), dt.datetime(2024, 7, 1, 10), None]


def test_trailing_line_breaks_do_not_match(spark):
    assert column(spark, ["2024-01-05", "2024-01-05\n"], lambda c: Z.parse_wall_time(c, "yyyy-MM-dd")) == [dt.datetime(2024, 1, 5), None]


def test_wall_times_ignore_the_session_zone(spark):
    usual = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        gap = F.lit("2024-03-10 02:30:00.5").cast("timestamp_ntz")
        found = spark.range(1).select(Z.format_with_region(gap, F.lit("UTC")).alias("a"), value_as_text(gap, dt_type()).alias("b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", usual)
    assert tuple(found) == ("2024-03-10 02:30:00 UTC", "2024-03-10 02:30:00.500000")


def dt_type():
    from pyspark.sql.types import TimestampNTZType
    return TimestampNTZType()


def test_matches_from_a_position_on(spark):
    assert column(spark, ["[a] [b] [c]"], lambda c: T.regexp_nth_match(c, r"\[(\w)\]", 2, 1, 3)) == ["c"]


def test_linked_names_are_refused(spark, sf001):
    for name in ("POSITION_FEED@PROD.POSITIONS", "positions@prod"):
        with pytest.raises(UnknownNameError):
            scan_by_name(spark, sf001, name)


def test_plans_without_a_hash_are_kept(spark, workdir):
    rows = [(1, "a", None, 5), (1, "a", 0, 4), (1, "a", 7, 3), (1, None, 7, 1)]
    spark.createDataFrame(rows, "dbid long, sql_id string, sql_plan_hash_value long, sample_time long").write.parquet(f"{workdir}/sql_history.parquet")
    assert {tuple(r) for r in distinct_plans(spark, workdir).collect()} == {(1, "a", None, 5), (1, "a", 7, 3)}
