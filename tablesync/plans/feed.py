"""The position store and its raw trade feed: declared schemas, the load spec and feed jobs.

``positions`` is the load target (key ``tradeselectpositionuid``). ``position_feed`` delivers the
target's columns as text, in portions (``batch_no``) of numbered lines (``line_no``); a line may be
delivered twice, and a key may appear in many lines. The keyed loads take one line per key: the
latest delivered, by ``(batch_no, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.types import schema
from tablesync.operators.validate import (NoSharedColumnError, TargetSpec, align_columns, first_failure,
                                          text_to_integer)
from tablesync.sources.tables import read_table

POSITIONS_SCHEMA = schema(
    "tradeselectpositionuid bigint, revaldate timestamp_ntz, bookmapid bigint, sourcesystemuid bigint, "
    "portfolioname string, bondidtypeuid bigint, bondid string, numlots decimal(18,4), tradeid string, "
    "loaded_at timestamp_ntz, load_tag bigint")

# The feed as delivered: portion, line and arrival time, then every other field as text.
FEED_SCHEMA = schema(
    "batch_no bigint, line_no bigint, arrival_ts timestamp_ntz, tradeselectpositionuid string, "
    "revaldate string, bookmapid string, sourcesystemuid string, portfolioname string, bondidtypeuid string, "
    "bondid string, numlots string, tradeid string, trader_label string, posting_note string, exec_time string, "
    "exec_zone string, booked_at string, feed_stamp string, attributes string")

# Target columns that the feed delivers, in target order.
FEED_TARGET_COLUMNS = ["tradeselectpositionuid", "revaldate", "bookmapid", "sourcesystemuid", "portfolioname",
                       "bondidtypeuid", "bondid", "numlots", "tradeid"]

POSITIONS_SPEC = TargetSpec(
    schema=POSITIONS_SCHEMA,
    keys=("tradeselectpositionuid",),
    required=("revaldate",),
    max_bytes={"portfolioname": 30},
    text_formats={"revaldate": "yyyy-MM-dd"},
)

FEED_ORDER = ["batch_no", "line_no"]
DEFAULT_LOAD_TS = "2024-04-01 00:00:00"


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with its declared all-text schema."""
    return read_table(spark, data_dir, "position_feed", FEED_SCHEMA)


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "positions", POSITIONS_SCHEMA)


def feed_key(col: str = "tradeselectpositionuid"):
    """The typed position key of a feed line: trimmed sign-and-digits text as bigint, else NULL."""
    return text_to_integer(F.col(col))


def latest_per_key(feed: DataFrame, typed_key: bool = True) -> DataFrame:
    """One line per position key: the line with the greatest ``(batch_no, line_no)``.

    Lines whose key text does not type are dropped. A grouped ``max`` over a struct led by
    ``(batch_no, line_no)`` picks the line; it is partially aggregated in each task before the
    shuffle, so a key repeated in many lines costs one row per task, not a hot partition.
    With ``typed_key`` the key is returned as bigint; otherwise as the chosen line's text.
    """
    others = [c for c in FEED_TARGET_COLUMNS if c != "tradeselectpositionuid"]
    keyed = feed.withColumn("_key", feed_key()).where(F.col("_key").isNotNull())
    latest = keyed.groupBy("_key").agg(
        F.max(F.struct("batch_no", "line_no", "arrival_ts", "tradeselectpositionuid", *others)).alias("_l"))
    key = F.col("_key") if typed_key else F.col("_l.tradeselectpositionuid")
    return latest.select(key.alias("tradeselectpositionuid"),
                         *[F.col(f"_l.{c}").alias(c) for c in ["batch_no", "line_no", "arrival_ts", *others]])


def feed_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the feed to the latest line per position key, as the keyed loads take their source."""
    return latest_per_key(read_feed(spark, data_dir))


def feed_align_columns(spark: SparkSession, data_dir: str, run_id: int = 0,
                       load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Feed lines projected onto the target's columns, typed, in target order, with defaults.

    Shared columns match by lower-case name and feed-only columns drop; text that does not type
    (and ``''``) becomes NULL. ``loaded_at`` and ``load_tag`` take the load's time and run id.
    """
    feed = read_feed(spark, data_dir)
    aligned, shared = align_columns(feed, POSITIONS_SPEC)
    cols = []
    for f in POSITIONS_SCHEMA.fields:
        if f.name in shared:
            cols.append(F.col(f.name))
        elif f.name == "loaded_at":
            cols.append(F.lit(load_ts).cast("timestamp_ntz").alias(f.name))
        elif f.name == "load_tag":
            cols.append(F.lit(run_id).cast("bigint").alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    if not shared:
        raise NoSharedColumnError("feed and target share no column")
    return aligned.select(*cols)


def feed_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed portion: lines, repeated lines, first failure counts, clean lines, keys, late lines.

    Each line's first failure (cast, required, length) is judged on its own, without the target.
    One grouped aggregate per portion (partial aggregation before the shuffle); ``repeated_lines``
    is lines minus distinct line numbers, since copies of a line are identical. Late lines are
    counted against the portion's earliest arrival, a one-row-per-portion frame joined back.
    """
    feed = read_feed(spark, data_dir)
    aligned, shared = align_columns(feed, POSITIONS_SPEC, keep=["batch_no", "line_no", "arrival_ts"])
    code, _ = first_failure(shared, POSITIONS_SPEC, required=("tradeselectpositionuid", "revaldate"))
    lines = aligned.withColumn("_err", code)
    # Copies of one line are identical, so (batch_no, line_no) identifies a distinct line.
    earliest = feed.groupBy("batch_no").agg(F.min("arrival_ts").alias("_first_arrival"))
    per_batch = lines.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("line_no").alias("_distinct_lines"),
        F.count_if(F.col("_err") == "cast").alias("cast_errors"),
        F.count_if(F.col("_err") == "required").alias("required_errors"),
        F.count_if(F.col("_err") == "length").alias("length_errors"),
        F.count_if(F.col("_err").isNull()).alias("clean_lines"),
        F.count_distinct("tradeselectpositionuid").alias("distinct_keys"),
    )
    late = (feed.join(earliest, "batch_no")
            .groupBy("batch_no")
            .agg(F.count_if(F.col("arrival_ts") > F.timestamp_add("HOUR", F.lit(24), F.col("_first_arrival")))
                 .alias("late_lines")))
    out = per_batch.join(late, "batch_no")
    return out.select(
        F.col("batch_no").cast("bigint"), F.col("lines").cast("bigint"),
        (F.col("lines") - F.col("_distinct_lines")).cast("bigint").alias("repeated_lines"),
        *[F.col(c).cast("bigint") for c in ["cast_errors", "required_errors", "length_errors", "clean_lines",
                                           "distinct_keys", "late_lines"]])


# Reference SQL (DuckDB, tables as views under their names) stating what the feed jobs return.
FEED_KEY_SQL = r"TRY_CAST(regexp_extract(tradeselectpositionuid, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)"

FEED_LATEST_PER_KEY_SQL = rf"""
WITH k AS (
  SELECT *, {FEED_KEY_SQL} AS k FROM position_feed
  WHERE regexp_full_match(tradeselectpositionuid, '\s*[+-]?[0-9]+\s*')),
r AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY batch_no DESC, line_no DESC) AS rn
      FROM k WHERE k IS NOT NULL)
SELECT k AS tradeselectpositionuid, batch_no, line_no, arrival_ts, revaldate, bookmapid, sourcesystemuid,
       portfolioname, bondidtypeuid, bondid, numlots, tradeid
FROM r WHERE rn = 1
"""


def first_failure_sql(required: str, key_is_text: bool = True) -> str:
    """CASE expression (DuckDB) giving a feed line's first failure among cast, required, length."""
    def bad_int(c):
        return (rf"({c} IS NOT NULL AND (NOT regexp_full_match({c}, '\s*[+-]?[0-9]+\s*') "
                rf"OR TRY_CAST(regexp_extract({c}, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NULL))")
    bad_date = ("(revaldate IS NOT NULL AND (NOT regexp_full_match(revaldate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                "OR try_strptime(revaldate, '%Y-%m-%d') IS NULL))")
    bad_num = (r"(numlots IS NOT NULL AND (NOT regexp_full_match(numlots, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
               "OR TRY_CAST(numlots AS DECIMAL(18,4)) IS NULL))")
    casts = " OR ".join([bad_int("tradeselectpositionuid") if key_is_text else "FALSE", bad_date, bad_int("bookmapid"),
                         bad_int("sourcesystemuid"), bad_int("bondidtypeuid"), bad_num])
    return (f"CASE WHEN {casts} THEN 'cast' WHEN {required} THEN 'required' "
            f"WHEN strlen(portfolioname) > 30 THEN 'length' END")


def _typed_integer_sql(c: str) -> str:
    return rf"TRY_CAST(regexp_extract({c}, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS {c}"


# The feed's columns (DuckDB) typed like the target's, in its order; NULL where text does not type.
TYPED_FEED_SQL = ", ".join([
    _typed_integer_sql("tradeselectpositionuid"),
    "CASE WHEN regexp_full_match(revaldate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(revaldate, '%Y-%m-%d') END AS revaldate",
    _typed_integer_sql("bookmapid"), _typed_integer_sql("sourcesystemuid"), "portfolioname", _typed_integer_sql("bondidtypeuid"), "bondid",
    r"CASE WHEN regexp_full_match(numlots, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(numlots AS DECIMAL(18,4)) END AS numlots",
    "tradeid"])

FEED_ALIGN_COLUMNS_SQL = f"SELECT {TYPED_FEED_SQL}, TIMESTAMP '{DEFAULT_LOAD_TS}', 0 FROM position_feed"

FEED_BATCH_QUALITY_SQL = f"""
WITH l AS (SELECT *, {first_failure_sql('tradeselectpositionuid IS NULL OR revaldate IS NULL')} AS err,
                  {FEED_KEY_SQL} AS k FROM position_feed),
f AS (SELECT batch_no, min(arrival_ts) AS first_arrival FROM position_feed GROUP BY batch_no)
SELECT l.batch_no, count(*) AS lines, count(*) - count(DISTINCT line_no) AS repeated_lines,
       count(*) FILTER (WHERE err = 'cast') AS cast_errors,
       count(*) FILTER (WHERE err = 'required') AS required_errors,
       count(*) FILTER (WHERE err = 'length') AS length_errors,
       count(*) FILTER (WHERE err IS NULL) AS clean_lines,
       count(DISTINCT CASE WHEN regexp_full_match(tradeselectpositionuid, '\\s*[+-]?[0-9]+\\s*') THEN k END) AS distinct_keys,
       count(*) FILTER (WHERE arrival_ts > f.first_arrival + INTERVAL 24 HOUR) AS late_lines
FROM l JOIN f USING (batch_no) GROUP BY l.batch_no
"""

REFERENCE_SQL = {"feed_align_columns": FEED_ALIGN_COLUMNS_SQL, "feed_latest_per_key": FEED_LATEST_PER_KEY_SQL, "feed_batch_quality": FEED_BATCH_QUALITY_SQL}
