"""Column jobs over the trade feed: regex extraction, text normalisation and time handling.

Each job works on the whole feed. Jobs reporting one row per line first drop exported copies on
``(batch_no, line_no)`` (copies are identical), after projecting only the columns they need, so
the shuffle carries as little as possible. All expressions are native Spark functions.

Execution times arrive in each source system's own format and zone: ``exec_time`` is read by the
first of ``EXEC_TIME_FORMATS`` that fits, and ``exec_zone`` is a tz-database region or a legacy
fixed code (EST, PST, ...). Booking times carry a numeric offset; feed stamps are 20 digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions import text as T
from tablesync.functions import times as Z
from tablesync.plans.feed import read_feed
from tablesync.session import new_work_dir
from tablesync.sources.store import TableStore

# Source-system formats of exec_time, tried in this order.
EXEC_TIME_FORMATS = ["yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy hh:mm:ss a", "dd-MMM-yy HH:mm:ss", "yyyyMMdd HHmmss"]
BOOKED_AT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS XXX"

# Regexes of the posting note and trader label.
OLD_VERSION_PATTERN = r"Posting Version:(.*?)->"
NEW_VERSION_PATTERN = r"Posting Version:.*->(.*?)$"
BRACKET_PATTERN = r"\((.*?)\)"

LINE = ["batch_no", "line_no"]


def feed_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One row per distinct ``(batch_no, line_no)`` with the named columns.

    Lines delivered twice are identical copies, so a ``distinct`` over the projected columns keeps
    one row per line; it runs as a hash aggregate with partial aggregation in each task.
    """
    return read_feed(spark, data_dir).select(*LINE, *columns).distinct()


def exec_local() -> F.Column:
    return Z.parse_first(F.col("exec_time"), EXEC_TIME_FORMATS)


def posting_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old and new posting version from each posting note, as raw captures, and the old one trimmed."""
    lines = feed_lines(spark, data_dir, "posting_note")
    old = T.regexp_capture(F.col("posting_note"), OLD_VERSION_PATTERN)
    return lines.select(*LINE, old.alias("old_version"),
                        T.regexp_capture(F.col("posting_note"), NEW_VERSION_PATTERN).alias("new_version"),
                        T.trim_spaces(old).alias("old_trimmed"))


def trader_label_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text inside the first and second bracket pairs of each trader label."""
    lines = feed_lines(spark, data_dir, "trader_label")
    label = F.col("trader_label")
    return lines.select(*LINE, T.regexp_nth_match(label, BRACKET_PATTERN, 1, 1).alias("bracket1"),
                        T.regexp_nth_match(label, BRACKET_PATTERN, 2, 1).alias("bracket2"))


def feed_text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio names folded to lower case and right-trimmed, a slug, and a line reference."""
    lines = feed_lines(spark, data_dir, "portfolioname")
    norm = T.normalize_name(F.col("portfolioname"))
    return lines.select(*LINE, norm.alias("portfolio_norm"), F.replace(norm, F.lit(" "), F.lit("_")).alias("portfolio_slug"),
                        F.concat_ws("-", F.col("batch_no").cast("string"), F.col("line_no").cast("string")).alias("line_ref"))


def feed_null_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaults for missing values, a presence flag and a mapped zone kind."""
    lines = feed_lines(spark, data_dir, "trader_label", "posting_note", "exec_zone")
    zone = F.col("exec_zone")
    return lines.select(
        *LINE, F.coalesce(F.col("trader_label"), F.lit("(unknown)")).alias("trader"),
        F.when(F.col("posting_note").isNotNull(), "Y").otherwise("N").alias("has_note"),
        F.when(zone.isNull(), "none").when(zone.isin(*Z.FIXED_ZONE_OFFSETS), "fixed").otherwise("region").alias("zone_kind"))


def feed_attributes_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ``name=value`` pair of each line's attribute list."""
    lines = feed_lines(spark, data_dir, "attributes")
    return T.name_values_to_rows(lines, "attributes", keep=LINE)


def exec_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execution time text, in each source system's format, as a wall-clock timestamp."""
    return feed_lines(spark, data_dir, "exec_time").select(*LINE, exec_local().alias("exec_local"))


def feed_stamp_reformat(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-digit feed stamps as ``yyyyMMdd-HH:mm:ss.SSS``, the fraction truncated."""
    lines = feed_lines(spark, data_dir, "feed_stamp")
    return lines.select(*LINE, Z.reformat_compact_stamp(F.col("feed_stamp")).alias("stamp_text"))


def booked_at_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking times with a numeric offset as ``struct<utc, zone>``."""
    lines = feed_lines(spark, data_dir, "booked_at")
    return lines.select(*LINE, Z.parse_zoned(F.col("booked_at"), BOOKED_AT_FORMAT).alias("booked"))


def booked_at_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zoned booking times cast to the wall time, a whole-second date and the UTC instant."""
    lines = feed_lines(spark, data_dir, "booked_at")
    zoned = Z.parse_zoned(F.col("booked_at"), BOOKED_AT_FORMAT)
    return (lines.select(*LINE, zoned.alias("_z"))
            .select(*LINE, Z.zoned_wall(F.col("_z")).alias("booked_wall"),
                    Z.whole_seconds(Z.zoned_wall(F.col("_z"))).alias("booked_date"),
                    F.col("_z.utc").alias("booked_utc")))


def exec_time_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each execution time rendered with its zone region and with the UTC offset in force."""
    lines = feed_lines(spark, data_dir, "exec_time", "exec_zone").withColumn("_local", exec_local())
    zone = F.col("exec_zone")
    return lines.select(*LINE, Z.format_with_region(F.col("_local"), zone).alias("with_region"),
                        Z.format_with_offset(F.col("_local"), zone).alias("with_offset"))


def exec_time_convert_zone(spark: SparkSession, data_dir: str, target_zone: str = "America/New_York") -> DataFrame:
    """Each execution time, read in its own zone, shown as a wall time in ``target_zone``."""
    lines = feed_lines(spark, data_dir, "exec_time", "exec_zone").withColumn("_local", exec_local())
    return lines.select(*LINE, Z.convert_zone(F.col("_local"), F.col("exec_zone"), F.lit(target_zone))
                        .alias("exec_target"))


def exec_time_fixed_zone_shift(spark: SparkSession, data_dir: str, target_code: str = "PST") -> DataFrame:
    """Shift execution times between legacy fixed-offset codes, the same all year."""
    lines = feed_lines(spark, data_dir, "exec_time", "exec_zone").where(F.col("exec_zone").isin(*Z.FIXED_ZONE_OFFSETS))
    return lines.select(*LINE, "exec_zone",
                        Z.shift_fixed_zone(exec_local(), F.col("exec_zone"), target_code).alias("exec_shifted"))


def exec_utc_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line, repeats kept, with the execution time as a UTC wall time."""
    feed = read_feed(spark, data_dir)
    return feed.select(*LINE, Z.wall_to_utc(exec_local(), F.col("exec_zone")).alias("exec_utc"))


def exec_time_to_utc(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rewrite the execution-time column to UTC and publish the feed with it (staged snapshot)."""
    feed = read_feed(spark, data_dir)
    local = exec_local()
    rewritten = (feed.withColumn("exec_utc", Z.wall_to_utc(local, F.col("exec_zone")))
                 .drop("exec_time").withColumnRenamed("exec_utc", "exec_time"))
    store = TableStore(spark, root or new_work_dir(spark, "exec_time_to_utc"))
    store.overwrite("position_feed", rewritten)
    return store.read("position_feed").select(*LINE, F.col("exec_time").alias("exec_utc"))


def exec_zone_abbreviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone abbreviation in force at each execution instant (GMT/BST, EST/EDT, ...)."""
    lines = feed_lines(spark, data_dir, "exec_time", "exec_zone").withColumn("_local", exec_local())
    utc = lines.withColumn("_utc", Z.wall_to_utc(F.col("_local"), F.col("exec_zone")))
    return Z.label_zone_abbreviation(utc, "_utc", "exec_zone").select(*LINE, "abbreviation")


def exec_time_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each execution time floored to its day and to its year."""
    lines = feed_lines(spark, data_dir, "exec_time").withColumn("_local", exec_local())
    return lines.select(*LINE, Z.floor_day(F.col("_local")).alias("exec_day"),
                        Z.floor_year(F.col("_local")).alias("exec_year"))


def stamp_load_time(spark: SparkSession, data_dir: str, as_of: str = "2024-04-01 00:00:00",
                    zone: str = "Europe/London") -> DataFrame:
    """Every feed line stamped with the load time as UTC, as a wall time in ``zone``, and the zone."""
    utc, local, z = Z.stamp_time(as_of, zone)
    return read_feed(spark, data_dir).select(*LINE, utc.alias("stamped_utc"), local.alias("stamped_local"),
                                             z.alias("stamped_zone"))


def normalized_times(lines: DataFrame) -> DataFrame:
    """Parse, place in zone, convert to UTC and reformat every time field in one pass.

    The local execution time is parsed once, as its own column, and the UTC time is derived from
    that column; Spark keeps the two projections apart rather than parse the text twice.
    """
    parsed = lines.withColumn("exec_local", exec_local())
    return parsed.select(*LINE, "exec_local",
                         Z.wall_to_utc(F.col("exec_local"), F.col("exec_zone")).alias("exec_utc"),
                         Z.parse_zoned(F.col("booked_at"), BOOKED_AT_FORMAT)["utc"].alias("booked_utc"),
                         Z.reformat_compact_stamp(F.col("feed_stamp")).alias("stamp_text"))


def feed_time_normalization(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """All time fields normalised in one pass and written alongside the feed."""
    lines = feed_lines(spark, data_dir, "exec_time", "exec_zone", "booked_at", "feed_stamp")
    store = TableStore(spark, root or new_work_dir(spark, "feed_time_normalization"))
    store.overwrite("position_feed_times", normalized_times(lines))
    return store.read("position_feed_times")


# Reference SQL (DuckDB, tables as views under their names) for the zone-free column jobs.
_LINES = "(SELECT DISTINCT ON (batch_no, line_no) * FROM position_feed)"
_MONTHS = "JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC"
EXEC_LOCAL_SQL = rf"""coalesce(
  CASE WHEN regexp_full_match(exec_time, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
       THEN try_strptime(exec_time, '%Y-%m-%d %H:%M:%S') END,
  CASE WHEN regexp_full_match(exec_time, '\d{{2}}/\d{{2}}/\d{{4}} \d{{2}}:\d{{2}}:\d{{2}} (AM|PM)')
       THEN try_strptime(exec_time, '%m/%d/%Y %I:%M:%S %p') END,
  CASE WHEN regexp_full_match(exec_time, '\d{{2}}-({_MONTHS})-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
       THEN try_strptime(substr(exec_time, 1, 7) || '20' || substr(exec_time, 8), '%d-%b-%Y %H:%M:%S') END,
  CASE WHEN regexp_full_match(exec_time, '\d{{8}} \d{{6}}') THEN try_strptime(exec_time, '%Y%m%d %H%M%S') END)"""

POSTING_VERSION_CHANGES_SQL = rf"""
SELECT batch_no, line_no, nullif(regexp_extract(posting_note, 'Posting Version:(.*?)->', 1), '') AS old_version,
       nullif(regexp_extract(posting_note, 'Posting Version:.*->(.*?)$', 1), '') AS new_version,
       regexp_replace(nullif(regexp_extract(posting_note, 'Posting Version:(.*?)->', 1), ''), '^\s+|\s+$', '', 'g')
         AS old_trimmed
FROM {_LINES}
"""

TRADER_LABEL_BRACKETS_SQL = rf"""
SELECT batch_no, line_no, nullif(regexp_extract_all(trader_label, '\((.*?)\)', 1)[1], '') AS bracket1,
       nullif(regexp_extract_all(trader_label, '\((.*?)\)', 1)[2], '') AS bracket2
FROM {_LINES}
"""

FEED_TEXT_NORMALIZE_SQL = f"""
SELECT batch_no, line_no, rtrim(lower(portfolioname)) AS portfolio_norm,
       replace(rtrim(lower(portfolioname)), ' ', '_') AS portfolio_slug,
       CAST(batch_no AS VARCHAR) || '-' || CAST(line_no AS VARCHAR) AS line_ref
FROM {_LINES}
"""

FEED_NULL_DEFAULTS_SQL = f"""
SELECT batch_no, line_no, coalesce(trader_label, '(unknown)') AS trader,
       CASE WHEN posting_note IS NOT NULL THEN 'Y' ELSE 'N' END AS has_note,
       CASE WHEN exec_zone IS NULL THEN 'none' WHEN exec_zone IN ('EST', 'PST', 'MST', 'AST') THEN 'fixed'
            ELSE 'region' END AS zone_kind
FROM {_LINES}
"""

FEED_ATTRIBUTES_TO_ROWS_SQL = f"""
WITH t AS (SELECT batch_no, line_no, generate_subscripts(string_split(attributes, ','), 1) AS position,
                  unnest(string_split(attributes, ',')) AS token
           FROM {_LINES} WHERE attributes IS NOT NULL AND attributes <> '')
SELECT batch_no, line_no, position,
       CASE WHEN instr(token, '=') > 0 THEN token[1:instr(token, '=') - 1] ELSE token END AS name,
       CASE WHEN instr(token, '=') > 0 THEN token[instr(token, '=') + 1:] END AS value
FROM t
"""

EXEC_TIME_PARSE_SQL = f"SELECT batch_no, line_no, {EXEC_LOCAL_SQL} AS exec_local FROM {_LINES}"

FEED_STAMP_REFORMAT_SQL = rf"""
SELECT batch_no, line_no,
       CASE WHEN regexp_full_match(feed_stamp, '\d{{20}}') AND try_strptime(substr(feed_stamp, 1, 14), '%Y%m%d%H%M%S')
                 IS NOT NULL
            THEN substr(feed_stamp, 1, 8) || '-' || substr(feed_stamp, 9, 2) || ':' || substr(feed_stamp, 11, 2) || ':'
                 || substr(feed_stamp, 13, 2) || '.' || substr(feed_stamp, 15, 3) END AS stamp_text
FROM {_LINES}
"""

_BOOKED = rf"""(SELECT batch_no, line_no,
  CASE WHEN regexp_full_match(booked_at, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}\.\d{{3}} [+-]\d{{2}}:\d{{2}}')
       THEN try_strptime(substr(booked_at, 1, 23), '%Y-%m-%d %H:%M:%S.%g') END AS wall,
  substr(booked_at, 25) AS zone,
  CASE WHEN substr(booked_at, 25, 1) = '-' THEN -1 ELSE 1 END
    * (TRY_CAST(substr(booked_at, 26, 2) AS INT) * 60 + TRY_CAST(substr(booked_at, 29, 2) AS INT)) AS mins
FROM {_LINES})"""

BOOKED_AT_PARSE_SQL = f"""
SELECT batch_no, line_no, CASE WHEN wall IS NOT NULL THEN {{'utc': wall - to_minutes(mins), 'zone': zone}} END AS booked
FROM {_BOOKED}
"""

BOOKED_AT_CAST_SQL = f"""
SELECT batch_no, line_no, wall AS booked_wall, date_trunc('second', wall) AS booked_date,
       wall - to_minutes(mins) AS booked_utc
FROM {_BOOKED}
"""

EXEC_TIME_FIXED_ZONE_SHIFT_SQL = f"""
SELECT batch_no, line_no, exec_zone,
       {EXEC_LOCAL_SQL} + to_hours(-8 - CASE exec_zone WHEN 'AST' THEN -4 WHEN 'EST' THEN -5 WHEN 'MST' THEN -7
                                                        ELSE -8 END) AS exec_shifted
FROM {_LINES} WHERE exec_zone IN ('AST', 'EST', 'MST', 'PST')
"""

EXEC_TIME_TRUNCATE_SQL = f"""
SELECT batch_no, line_no, date_trunc('day', {EXEC_LOCAL_SQL}) AS exec_day,
       date_trunc('year', {EXEC_LOCAL_SQL}) AS exec_year
FROM {_LINES}
"""

STAMP_LOAD_TIME_SQL = """
SELECT batch_no, line_no, TIMESTAMP '2024-04-01 00:00:00' AS stamped_utc, TIMESTAMP '2024-04-01 01:00:00' AS stamped_local,
       'Europe/London' AS stamped_zone
FROM position_feed
"""

REFERENCE_SQL = {
    "posting_version_changes": POSTING_VERSION_CHANGES_SQL,
    "trader_label_brackets": TRADER_LABEL_BRACKETS_SQL,
    "feed_text_normalize": FEED_TEXT_NORMALIZE_SQL,
    "feed_null_defaults": FEED_NULL_DEFAULTS_SQL,
    "feed_attributes_to_rows": FEED_ATTRIBUTES_TO_ROWS_SQL,
    "exec_time_parse": EXEC_TIME_PARSE_SQL,
    "feed_stamp_reformat": FEED_STAMP_REFORMAT_SQL,
    "booked_at_parse": BOOKED_AT_PARSE_SQL,
    "booked_at_cast": BOOKED_AT_CAST_SQL,
    "exec_time_fixed_zone_shift": EXEC_TIME_FIXED_ZONE_SHIFT_SQL,
    "exec_time_truncate": EXEC_TIME_TRUNCATE_SQL,
    "stamp_load_time": STAMP_LOAD_TIME_SQL,
}
