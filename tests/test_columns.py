"""Golden cases for the text and time column functions, including odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from tablesync.functions import text as T
from tablesync.functions import times as Z
from tablesync.plans.feed_columns import (BRACKET_PATTERN, EXEC_TIME_FORMATS, NEW_VERSION_PATTERN, OLD_VERSION_PATTERN,
                                          normalized_times)


def one(spark, value, expr, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0].r


def test_bracket_matches(spark):
    rows = [("Joseph Bloggs (Joe) (THIS)",), ("Robert Holnas (Bob) (THAT)",), ("Mary Mild (THIS)",),
            ("Jack Jill (THIS)",), ("Empty () (X)",), (None,)]
    df = spark.createDataFrame(rows, "v1 string").select(
        "v1", T.regexp_nth_match(F.col("v1"), BRACKET_PATTERN, 1).alias("b1"),
        T.regexp_nth_match(F.col("v1"), BRACKET_PATTERN, 2).alias("b2"))
    got = {r.v1: (r.b1, r.b2) for r in df.collect()}
    assert got["Joseph Bloggs (Joe) (THIS)"] == ("Joe", "THIS")
    assert got["Robert Holnas (Bob) (THAT)"] == ("Bob", "THAT")
    assert got["Mary Mild (THIS)"] == ("THIS", None)
    assert got["Jack Jill (THIS)"] == ("THIS", None)
    assert got["Empty () (X)"] == (None, "X")
    assert got[None] == (None, None)


def test_posting_versions(spark):
    note = "1,500,000 @ 100; Posted By: Somebody -> test; Posting Status: U->C; Posting Version: 12->43"
    assert one(spark, note, T.regexp_capture(F.col("s"), OLD_VERSION_PATTERN)) == " 12"
    assert one(spark, note, T.trim_spaces(T.regexp_capture(F.col("s"), OLD_VERSION_PATTERN))) == "12"
    note2 = "1,500,000 @ 100; Posted By: Adapter->test; Posting Status: U->C; Posting Version: 66->67"
    assert one(spark, note2, T.regexp_capture(F.col("s"), NEW_VERSION_PATTERN)) == "67"
    assert one(spark, "no version here", T.regexp_capture(F.col("s"), OLD_VERSION_PATTERN)) is None


def test_name_values_and_split(spark):
    df = spark.createDataFrame([(1, "a=1,b=2"), (2, "x=1=2,,flag,x=3"), (3, ""), (4, None)], "id int, s string")
    got = [tuple(r) for r in T.name_values_to_rows(df, "s", keep=["id"]).orderBy("id", "position").collect()]
    assert got == [(1, 1, "a", "1"), (1, 2, "b", "2"), (2, 1, "x", "1=2"), (2, 2, "", None),
                   (2, 3, "flag", None), (2, 4, "x", "3")]
    toks = T.split_to_rows(spark.createDataFrame([(1, "a, b,,c")], "id int, s string"), "s", keep=["id"])
    assert [r.token for r in toks.orderBy("position").collect()] == ["a", " b", "", "c"]


def test_split_qualified_name(spark):
    parts = one(spark, "Stage.Position_Feed@feedlink.corp", T.split_qualified_name(F.col("s")))
    assert tuple(parts) == ("STAGE", "POSITION_FEED", "@FEEDLINK.CORP")
    assert tuple(one(spark, "POSITION_FEED@FEEDLINK", T.split_qualified_name(F.col("s")))) == \
        (None, "POSITION_FEED", "@FEEDLINK")
    assert tuple(one(spark, "posdata.positions", T.split_qualified_name(F.col("s")))) == ("POSDATA", "POSITIONS", None)
    assert tuple(one(spark, "position_feed@feedlink.corp", T.split_qualified_name(F.col("s")))) == \
        ("POSITION_FEED@FEEDLINK", None, "@FEEDLINK.CORP")
    assert tuple(one(spark, "plain", T.split_qualified_name(F.col("s")))) == (None, "PLAIN", None)


def test_parse_exec_time_formats(spark):
    expr = Z.parse_first(F.col("s"), EXEC_TIME_FORMATS)
    assert one(spark, "02/01/2017 12:15:00 AM", expr) == dt.datetime(2017, 2, 1, 0, 15)
    assert one(spark, "02/01/2017 12:15:00 PM", expr) == dt.datetime(2017, 2, 1, 12, 15)
    assert one(spark, "27-OCT-92 00:00:00", expr) == dt.datetime(2092, 10, 27)
    assert one(spark, "20240214 231120", expr) == dt.datetime(2024, 2, 14, 23, 11, 20)
    assert one(spark, "2024-02-30 00:00:00", expr) is None
    assert one(spark, "27-Oct-92 00:00:00", expr) is None
    assert one(spark, "TBD", expr) is None


def test_times_are_checked_against_the_calendar(spark):
    expr = Z.parse_first(F.col("s"), EXEC_TIME_FORMATS)
    assert one(spark, "29-FEB-24 23:59:59", expr) == dt.datetime(2024, 2, 29, 23, 59, 59)
    assert one(spark, "12/31/2024 12:00:00 AM", expr) == dt.datetime(2024, 12, 31)
    for text in ("29-FEB-23 00:00:00", "12/31/2024 13:00:00 AM", "12/31/2024 00:00:00 AM", "20240101 240000", "2024-01-01 00:00:60",
                 "2024-00-01 00:00:00", "2024-1-01 00:00:00", " 2024-01-01 00:00:00", "", None):
        assert one(spark, text, expr) is None, text
    for offset, hours in (("+18:00", -18), ("-18:00", 18), ("+18:01", None), ("+05:60", None), ("05:30", None)):
        z = one(spark, f"2024-01-02 00:00:00.001 {offset}", Z.parse_zoned(F.col("s")))
        assert (z and z.utc) == (hours and dt.datetime(2024, 1, 2, 0, 0, 0, 1000) + dt.timedelta(hours=hours)), offset


def test_time_fields_are_cut_out_by_place(spark):
    frame = spark.createDataFrame([], "batch_no long, line_no long, exec_time string, exec_zone string, booked_at string, feed_stamp string")
    plan = normalized_times(frame)._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" in plan and "regexp_extract" not in plan


def test_compact_stamp(spark):
    assert one(spark, "20170811094631934993", Z.reformat_compact_stamp(F.col("s"))) == "20170811-09:46:31.934"
    assert one(spark, "2017081109463193499", Z.reformat_compact_stamp(F.col("s"))) is None
    assert one(spark, "20170811T94631934993", Z.reformat_compact_stamp(F.col("s"))) is None


def test_zoned_parse_and_cast(spark):
    z = one(spark, "1970-01-01 00:00:00.000 +00:00", Z.parse_zoned(F.col("s")))
    assert z.utc == dt.datetime(1970, 1, 1) and z.zone == "+00:00"
    z = one(spark, "2024-01-15 21:50:18.850 +05:30", Z.parse_zoned(F.col("s")))
    assert z.utc == dt.datetime(2024, 1, 15, 16, 20, 18, 850000)
    wall = one(spark, "2024-01-15 21:50:18.850 -03:30", Z.zoned_wall(Z.parse_zoned(F.col("s"))))
    assert wall == dt.datetime(2024, 1, 15, 21, 50, 18, 850000)


def test_zone_conversions(spark):
    ny = one(spark, dt.datetime(1999, 12, 1, 11), Z.convert_zone(F.col("t"), F.lit("America/New_York"),
                                                                F.lit("America/Los_Angeles")), "t timestamp_ntz")
    assert ny == dt.datetime(1999, 12, 1, 8)
    gmt = one(spark, dt.datetime(2017, 2, 1, 12, 15), Z.convert_zone(F.col("t"), F.lit("GMT"),
                                                                    F.lit("America/New_York")), "t timestamp_ntz")
    assert gmt == dt.datetime(2017, 2, 1, 7, 15)
    summer = one(spark, dt.datetime(2017, 7, 1, 12, 15), Z.convert_zone(F.col("t"), F.lit("Europe/London"),
                                                                       F.lit("EST")), "t timestamp_ntz")
    assert summer == dt.datetime(2017, 7, 1, 6, 15)
    shifted = one(spark, dt.datetime(2016, 5, 27, 22, 15, 1), Z.shift_fixed_zone(F.col("t"), F.lit("EST"), "PST"),
                  "t timestamp_ntz")
    assert shifted == dt.datetime(2016, 5, 27, 19, 15, 1)
    fmt = one(spark, dt.datetime(2016, 5, 25, 9, 24, 8), Z.format_with_offset(F.col("t"), F.lit("America/New_York")),
              "t timestamp_ntz")
    assert fmt == "2016-05-25 09:24:08 -04:00"


def test_truncate(spark):
    assert one(spark, dt.datetime(2092, 10, 27, 5, 6), Z.floor_year(F.col("t")), "t timestamp_ntz") == \
        dt.datetime(2092, 1, 1)
    assert one(spark, dt.datetime(2092, 10, 27, 5, 6), Z.floor_day(F.col("t")), "t timestamp_ntz") == \
        dt.datetime(2092, 10, 27)


def test_zone_abbreviations(spark):
    rows = [(dt.datetime(2024, 1, 15, 12), "Europe/London"), (dt.datetime(2024, 7, 15, 12), "Europe/London"),
            (dt.datetime(2024, 7, 15, 12), "America/New_York"), (dt.datetime(2024, 7, 15, 12), "EST"),
            (dt.datetime(2024, 1, 15, 12), "Europe/Berlin"), (dt.datetime(2024, 7, 15, 12), "Asia/Tokyo"),
            (None, "UTC")]
    df = spark.createDataFrame(rows, "utc timestamp_ntz, zone string")
    got = [(r.zone, r.abbreviation) for r in Z.label_zone_abbreviation(df, "utc", "zone").orderBy("utc", "zone").collect()]
    assert sorted(got, key=str) == sorted([("Europe/London", "GMT"), ("Europe/London", "BST"),
                                           ("America/New_York", "EDT"), ("EST", "EST"), ("Europe/Berlin", "CET"),
                                           ("Asia/Tokyo", "JST"), ("UTC", None)], key=str)


def test_zone_abbreviations_of_earlier_years(spark):
    cases = [("Europe/London", (1970, 1, 15), "BST"), ("Europe/London", (1972, 1, 15), "GMT"), ("Europe/Moscow", (2010, 7, 1), "MSD"),
             ("Europe/Moscow", (2012, 7, 1), "MSK"), ("Europe/Moscow", (2011, 3, 26, 22, 59, 59), "MSK"), ("Europe/Moscow", (2011, 3, 26, 23), "MSK"),
             ("Europe/Moscow", (2010, 10, 30, 22, 59, 59), "MSD"), ("America/New_York", (1943, 7, 1), "EWT"), ("America/New_York", (2060, 7, 1), "EDT"),
             ("Europe/Berlin", (1850, 1, 1), "LMT"), ("Mars/Base", (2024, 1, 1), None)]
    df = spark.createDataFrame([(i, dt.datetime(*at), zone) for i, (zone, at, _) in enumerate(cases)], "i long, utc timestamp_ntz, zone string")
    got = {r.i: r.abbreviation for r in Z.label_zone_abbreviation(df, "utc", "zone").collect()}
    assert got == {i: name for i, (_, _, name) in enumerate(cases)}


def test_normalized_times_agree_with_the_single_field_jobs(spark, sf001):
    from tablesync.plans import feed_columns as fc
    lines = fc.feed_lines(spark, sf001, "exec_time", "exec_zone", "booked_at", "feed_stamp")
    got = {(r.batch_no, r.line_no): (r.exec_local, r.exec_utc, r.booked_utc, r.stamp_text)
           for r in fc.normalized_times(lines).collect()}
    local = {(r.batch_no, r.line_no): r.exec_local for r in fc.exec_time_parse(spark, sf001).collect()}
    utc = {(r.batch_no, r.line_no): r.exec_utc for r in fc.exec_utc_lines(spark, sf001).collect()}
    booked = {(r.batch_no, r.line_no): (r.booked.utc if r.booked else None)
              for r in fc.booked_at_parse(spark, sf001).collect()}
    stamp = {(r.batch_no, r.line_no): r.stamp_text for r in fc.feed_stamp_reformat(spark, sf001).collect()}
    assert len(got) == len(local) > 0
    assert got == {k: (local[k], utc[k], booked[k], stamp[k]) for k in local}


def test_convert_zone_job_agrees_with_the_parsed_local_time(spark, sf001):
    from pyspark.sql import functions as F

    from tablesync.functions import times as Z
    from tablesync.plans import feed_columns as fc
    zones = fc.feed_lines(spark, sf001, "exec_zone")
    parsed = fc.exec_time_parse(spark, sf001).join(zones, fc.LINE)
    expected = {(r.batch_no, r.line_no): r.t for r in parsed.select(
        *fc.LINE, Z.convert_zone(F.col("exec_local"), F.col("exec_zone"), F.lit("America/New_York")).alias("t")
    ).collect()}
    got = {(r.batch_no, r.line_no): r.exec_target for r in fc.exec_time_convert_zone(spark, sf001).collect()}
    assert len(got) > 0 and got == expected
