"""Set operations over keys and rows of the target, the feed and the reject table.

Keys of text rows count when, trimmed, they are an optional sign and digits (read as bigint).
``key_presence_tagged`` is a distinct union labelled by side; ``matched_keys_unrejected`` is
(target keys INTERSECT feed keys) MINUS rejected keys with set semantics; ``reject_replay_union``
stacks rejected rows under the feed's lines by column name, keeping duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.plans.feed import FEED_TARGET_COLUMNS, feed_key, read_feed, read_positions
from tablesync.sources.tables import read_table

KEY = "tradeselectpositionuid"


def _feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir).select(feed_key().alias(KEY)).where(F.col(KEY).isNotNull())


def key_presence_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys of target (side 'TGT') and feed (side 'SRC') as one distinct union."""
    tgt = read_positions(spark, data_dir).select(F.lit("TGT").alias("side"), F.col(KEY))
    src = _feed_keys(spark, data_dir).select(F.lit("SRC").alias("side"), F.col(KEY))
    return tgt.unionByName(src).distinct()


def matched_keys_unrejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys in both target and feed that no reject row names: (T INTERSECT F) MINUS R."""
    tgt = read_positions(spark, data_dir).select(KEY)
    rejected = read_table(spark, data_dir, "reject_log").select(feed_key().alias(KEY)).where(F.col(KEY).isNotNull())
    # One row per key on each side, so that a key repeated in the feed stays small.
    return tgt.intersect(_feed_keys(spark, data_dir).distinct()).subtract(rejected.distinct())


def reject_replay_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line followed by every reject row, on the nine target columns as text."""
    feed = read_feed(spark, data_dir).select(*FEED_TARGET_COLUMNS)
    rejects = read_table(spark, data_dir, "reject_log").select(*FEED_TARGET_COLUMNS)
    return feed.unionByName(rejects)


# Reference SQL (DuckDB) for the set operations.
_TEXT_KEY = r"TRY_CAST(regexp_extract({c}, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)"
_FEED_KEYS = ("SELECT " + _TEXT_KEY.format(c="tradeselectpositionuid") + " AS k FROM position_feed "
              r"WHERE regexp_full_match(tradeselectpositionuid, '\s*[+-]?[0-9]+\s*')")
_REJECT_KEYS = ("SELECT " + _TEXT_KEY.format(c="tradeselectpositionuid") + " AS k FROM reject_log "
                r"WHERE regexp_full_match(tradeselectpositionuid, '\s*[+-]?[0-9]+\s*')")

KEY_PRESENCE_TAGGED_SQL = f"""
SELECT 'TGT' AS side, tradeselectpositionuid FROM positions
UNION
SELECT 'SRC' AS side, k FROM ({_FEED_KEYS}) WHERE k IS NOT NULL
"""

MATCHED_KEYS_UNREJECTED_SQL = f"""
(SELECT tradeselectpositionuid FROM positions INTERSECT SELECT k FROM ({_FEED_KEYS}))
EXCEPT SELECT k FROM ({_REJECT_KEYS})
"""

REJECT_REPLAY_UNION_SQL = """
SELECT tradeselectpositionuid, revaldate, bookmapid, sourcesystemuid, portfolioname, bondidtypeuid, bondid, numlots,
       tradeid FROM position_feed
UNION ALL
SELECT tradeselectpositionuid, revaldate, bookmapid, sourcesystemuid, portfolioname, bondidtypeuid, bondid, numlots,
       tradeid FROM reject_log
"""

REFERENCE_SQL = {
    "key_presence_tagged": KEY_PRESENCE_TAGGED_SQL,
    "matched_keys_unrejected": MATCHED_KEYS_UNREJECTED_SQL,
    "reject_replay_union": REJECT_REPLAY_UNION_SQL,
}
