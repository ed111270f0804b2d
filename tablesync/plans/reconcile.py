"""Compare positions with what the feed and past loads say about them.

``positions_reconcile`` lists where the table and the latest feed lines disagree, ``position_history``
rebuilds every state a position went through, and ``reject_backlog`` lists the keys that loads turned
away and that are still missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.ordering import MOST_IN_TASK, large_groups, with_group_position, with_neighbours
from tablesync.operators.validate import align_columns, first_failure
from tablesync.plans.feed import (FEED_KEY_SQL, FEED_LATEST_PER_KEY_SQL, FEED_ORDER, FEED_TARGET_COLUMNS, POSITIONS_SPEC,
                                  feed_key, first_failure_sql, latest_per_key, read_feed, read_positions)
from tablesync.sources.tables import read_table

KEY, *VALUES = FEED_TARGET_COLUMNS


def _shown(column: str, value: Column) -> Column:
    """A typed value as text; the date column without its time of day."""
    return (value.cast("date") if column == "revaldate" else value).cast("string")


def positions_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every break between positions and the latest feed line per key, one row per key and column.

    A key on one side only is ``missing`` (from positions) or ``extra``; a value of a key on both
    sides is ``invalid`` if the feed's text cannot be typed and ``different`` if the sides differ.
    """
    feed, _ = align_columns(latest_per_key(read_feed(spark, data_dir)), POSITIONS_SPEC)
    stored = read_positions(spark, data_dir)
    both = feed.alias("s").join(stored.alias("t"), F.col(f"s.{KEY}") == F.col(f"t.{KEY}"), "full")
    s_key, t_key = F.col(f"s.{KEY}"), F.col(f"t.{KEY}")

    def found(column: str, kind: Column, target: Column, source: Column) -> Column:
        return F.struct(F.lit(column).alias("column_name"), kind.cast("string").alias("kind"),
                        target.alias("target_value"), source.alias("source_value"))

    breaks = [found(KEY, F.when(t_key.isNull(), "missing").when(s_key.isNull(), "extra"),
                    t_key.cast("string"), s_key.cast("string"))]
    for c in VALUES:
        s, t, invalid = F.col(f"s.{c}"), F.col(f"t.{c}"), F.col(f"s._bad_{c}")
        kind = F.when(invalid, "invalid").when(~s.eqNullSafe(t), "different")
        breaks.append(found(c, F.when(s_key.isNotNull() & t_key.isNotNull(), kind), _shown(c, t),
                            F.when(invalid, F.col(f"s._raw_{c}")).otherwise(_shown(c, s))))
    return (both.select(F.coalesce(s_key, t_key).alias(KEY), F.explode(F.array(*breaks)).alias("b"))
            .where("b.kind IS NOT NULL").select(KEY, "b.*"))


def _states(feed: DataFrame, whole_keys: bool) -> DataFrame:
    """The states that the feed's lines give each position, numbered, each with the line that began the next one."""
    lines, shared = align_columns(feed, POSITIONS_SPEC, keep=FEED_ORDER)
    failure, _ = first_failure(shared, POSITIONS_SPEC)
    lines = lines.where(failure.isNull()).select(KEY, *VALUES, *FEED_ORDER)
    # Copies of a line lie side by side in this order, so they begin no state of their own.
    order = [*FEED_ORDER, *VALUES]
    lines = with_neighbours(lines, [KEY], order, VALUES, whole_keys)
    begun = lines.where(~F.struct(*VALUES).eqNullSafe(F.col("previous"))).drop("previous", "next")
    begun = with_neighbours(begun, [KEY], order, FEED_ORDER, whole_keys)
    return with_group_position(begun, [KEY], [F.col(c).asc() for c in order], "version_no", whole_keys)


def position_history(spark: SparkSession, data_dir: str, most: int = MOST_IN_TASK) -> DataFrame:
    """Every state of each position with the feed line that began it and the one that replaced it.

    Only lines that positions could store count. The lines of a key meet in one task, where windows compare and number
    them; those of keys with more than ``most`` lines are sorted over all tasks instead.
    """
    feed = read_feed(spark, data_dir)
    large = large_groups(feed.select(feed_key().alias("_large")), ["_large"], most)
    if large is None:
        states = _states(feed, True)
    else:
        is_large = feed_key() == F.col("_large")
        states = _states(feed.join(F.broadcast(large), is_large, "left_anti"), True).unionByName(
            _states(feed.join(F.broadcast(large), is_large, "left_semi"), False))
    return states.select(KEY, "version_no", *VALUES, F.col("batch_no").alias("from_batch"), F.col("line_no").alias("from_line"),
                         F.col("next.batch_no").alias("to_batch"), F.col("next.line_no").alias("to_line"))


def reject_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected position keys that are still missing: how often, since when and why.

    Rejects without a readable key cannot be matched and form one row with a NULL key.
    """
    rejects = read_table(spark, data_dir, "reject_log").groupBy(feed_key().alias(KEY)).agg(
        F.count(F.lit(1)).alias("rejects"), F.count_distinct("err_tag").alias("loads"),
        F.min("entry_ts").alias("first_entry"), F.max("entry_ts").alias("last_entry"),
        F.array_sort(F.collect_set("err_code")).alias("codes"))
    missing = rejects.join(read_positions(spark, data_dir).select(KEY), KEY, "left_anti")
    codes = F.when(F.size("codes") > 0, F.array_join("codes", ","))
    return missing.select(KEY, "rejects", "loads", "first_entry", "last_entry", codes.alias("err_codes"))


# Reference SQL (DuckDB) for the comparisons above.
def _typed_sql(c: str) -> str:
    if c == "revaldate":
        return ("CASE WHEN regexp_full_match(revaldate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                "THEN try_strptime(revaldate, '%Y-%m-%d') END")
    if c == "numlots":
        return (r"CASE WHEN regexp_full_match(numlots, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
                "THEN TRY_CAST(numlots AS DECIMAL(18,4)) END")
    if c in ("portfolioname", "bondid", "tradeid"):
        return c
    return rf"TRY_CAST(regexp_extract({c}, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)"


def _column_breaks_sql(c: str) -> str:
    shown = "strftime({}, '%Y-%m-%d')" if c == "revaldate" else "CAST({} AS VARCHAR)"
    return f"""
SELECT {KEY}, '{c}' AS column_name, CASE WHEN raw IS NOT NULL AND s IS NULL THEN 'invalid' ELSE 'different' END AS kind,
       {shown.format('t')} AS target_value, CASE WHEN s IS NULL THEN raw ELSE {shown.format('s')} END AS source_value
FROM (SELECT l.{KEY}, l.{c} AS raw, ({_typed_sql(c).replace(c, 'l.' + c)}) AS s, p.{c} AS t
      FROM latest l JOIN positions p USING ({KEY}))
WHERE (raw IS NOT NULL AND s IS NULL) OR s IS DISTINCT FROM t"""


POSITIONS_RECONCILE_SQL = f"""
WITH latest AS ({FEED_LATEST_PER_KEY_SQL})
SELECT {KEY}, '{KEY}' AS column_name, 'missing' AS kind, NULL AS target_value, CAST({KEY} AS VARCHAR) AS source_value
FROM latest WHERE {KEY} NOT IN (SELECT {KEY} FROM positions)
UNION ALL
SELECT {KEY}, '{KEY}', 'extra', CAST({KEY} AS VARCHAR), NULL FROM positions WHERE {KEY} NOT IN (SELECT {KEY} FROM latest)
""" + reduce(lambda sql, c: f"{sql}UNION ALL{_column_breaks_sql(c)}\n", VALUES, "")

POSITION_HISTORY_SQL = f"""
WITH l AS (SELECT DISTINCT {', '.join(f'{_typed_sql(c)} AS v_{c}' for c in FEED_TARGET_COLUMNS)}, batch_no, line_no
           FROM position_feed WHERE {first_failure_sql(f'{KEY} IS NULL OR revaldate IS NULL')} IS NULL),
n AS (SELECT *, row({', '.join(f'v_{c}' for c in VALUES)}) AS state, row_number() OVER w AS n,
             lag(row({', '.join(f'v_{c}' for c in VALUES)})) OVER w AS before
      FROM l WINDOW w AS (PARTITION BY v_{KEY} ORDER BY batch_no, line_no))
SELECT v_{KEY}, row_number() OVER w, {', '.join(f'v_{c}' for c in VALUES)}, batch_no, line_no,
       lead(batch_no) OVER w, lead(line_no) OVER w
FROM n WHERE n = 1 OR state IS DISTINCT FROM before WINDOW w AS (PARTITION BY v_{KEY} ORDER BY batch_no, line_no)
"""

REJECT_BACKLOG_SQL = f"""
SELECT k, count(*), count(DISTINCT err_tag), min(entry_ts), max(entry_ts), string_agg(DISTINCT err_code, ',' ORDER BY err_code)
FROM (SELECT *, {FEED_KEY_SQL} AS k FROM reject_log)
WHERE k IS NULL OR k NOT IN (SELECT {KEY} FROM positions) GROUP BY k
"""

REFERENCE_SQL = {
    "positions_reconcile": POSITIONS_RECONCILE_SQL,
    "position_history": POSITION_HISTORY_SQL,
    "reject_backlog": REJECT_BACKLOG_SQL,
}
