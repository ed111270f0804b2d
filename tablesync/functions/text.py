"""Text column jobs: regex extraction, name splitting, normalisation, NULL defaults, lists to rows.

All are native Spark expressions or generators (``posexplode``), so they run inside whole-stage
code generation and scale with the number of rows. Regular expressions use Java syntax.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _non_empty(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def regexp_capture(text: Column, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the first match of ``pattern``; NULL on no match or an empty capture."""
    return F.when(text.rlike(pattern), _non_empty(F.regexp_extract(text, pattern, group)))


def regexp_nth_match(text: Column, pattern: str, occurrence: int = 1, group: int = 1,
                     position: int = 1, flags: str = "") -> Column:
    """Group ``group`` of the ``occurrence``-th match, searching from 1-based ``position``.

    Matches do not overlap and count left to right. ``flags`` are inline regex flags such as
    ``i`` (ignore case). NULL when there is no such match or the capture is empty.
    """
    rx = f"(?{flags}){pattern}" if flags else pattern
    tail = text.substr(F.lit(position), F.length(text)) if position > 1 else text
    return _non_empty(F.try_element_at(F.regexp_extract_all(tail, F.lit(rx), F.lit(group)), F.lit(occurrence)))


def trim_spaces(c: Column) -> Column:
    """White space trimmed at both ends (spaces, tabs and line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def split_qualified_name(name: Column) -> Column:
    """``[schema.]name[@link]`` upper-cased into ``struct<schema, table, link>``; link keeps its ``@``.

    The link begins at the first ``@``. With a ``.``, the schema is all text before the first one, and the table the text from
    there to the link: NULL if the link begins before that ``.``. Without one the schema is NULL. No trimming.
    """
    u = F.upper(name)
    dot, at = F.instr(u, "."), F.instr(u, "@")
    end = F.when(at > 0, at).otherwise(F.length(u) + 1)
    return F.struct(F.when(dot > 0, u.substr(F.lit(1), dot - 1)).alias("schema_name"),
                    F.when(dot < end, u.substr(dot + 1, end - dot - 1)).alias("table_name"),
                    F.when(at > 0, u.substr(at, F.length(u))).alias("link"))


def normalize_name(text: Column) -> Column:
    """Full Unicode lower case with trailing spaces removed; leading spaces stay."""
    return F.rtrim(F.lower(text))


def split_to_rows(df: DataFrame, column: str, sep: str = ",", position: str = "position",
                  token: str = "token", keep: list[str] | None = None) -> DataFrame:
    """One row per ``sep``-separated token, in order, with its 1-based position.

    Tokens are not trimmed and empty tokens are kept; a NULL or empty list gives no rows.
    """
    keep = keep or []
    parts = F.split(F.when(F.col(column) != "", F.col(column)), "\\Q" + sep + "\\E", -1)
    return (df.select(*keep, F.posexplode(parts).alias("_pos", token))
            .select(*keep, (F.col("_pos") + 1).cast("bigint").alias(position), F.col(token)))


def name_values_to_rows(df: DataFrame, column: str, keep: list[str] | None = None) -> DataFrame:
    """One ``(position, name, value)`` row per comma-separated ``name=value`` pair.

    A token splits at its first ``=``; the value may hold further ``=``. A token without ``=``
    gives the whole token as name and a NULL value. Repeated names give separate rows.
    """
    keep = keep or []
    tokens = split_to_rows(df, column, ",", "position", "_token", keep)
    eq = F.instr(F.col("_token"), "=")
    return tokens.select(*keep, "position",
                         F.when(eq > 0, F.col("_token").substr(F.lit(1), eq - 1)).otherwise(F.col("_token")).alias("name"),
                         F.when(eq > 0, F.col("_token").substr(eq + 1, F.length(F.col("_token")))).alias("value"))


def concat_ordered(df: DataFrame, group_by: list[str], value: str, order_by: list[str], sep: str = ",",
                   out: str = "text", count: str | None = None) -> DataFrame:
    """Per group, the values joined by ``sep`` in ``order_by`` order; NULL values are skipped.

    ``listagg ... WITHIN GROUP`` runs as a partial aggregate per task and one merge per group.
    The joined string is the output itself, so a group's size is bounded by the result it returns.
    """
    order = ", ".join(f"`{c}`" for c in order_by)
    agg = [F.expr(f"listagg(`{value}`, '{sep}') WITHIN GROUP (ORDER BY {order})").alias(out)]
    if count:
        agg.append(F.count(F.col(value)).cast("bigint").alias(count))
    return df.groupBy(*group_by).agg(*agg)


def contains_ignore_case(text: Column, needle: str) -> Column:
    """Substring test after full Unicode lower-casing of both sides; ``%`` and ``_`` are literal."""
    return F.contains(F.lower(text), F.lower(F.lit(needle)))
