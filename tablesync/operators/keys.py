"""Key matching: plain and NULL-safe equi-joins, and SQL ``IN`` / ``NOT IN`` deletes.

Merges match keys NULL-safely (NULL meets NULL, never a real value). Deletes follow SQL's
three-valued logic, as a ``DELETE ... WHERE (k) [NOT] IN (SELECT k ...)`` does. Every match is an
equi-join, so Spark plans a shuffle (or broadcast) hash / sort-merge join, never a nested loop.
For NOT-NULL key columns the plain ``=`` is used: it shuffles on the bare columns, while ``<=>``
shuffles on derived expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_condition(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]], null_safe: bool) -> Column:
    """Conjunction of ``left.a = right.b`` (or ``<=>``) over the key pairs."""
    conds = [(left[a].eqNullSafe(right[b]) if null_safe else left[a] == right[b]) for a, b in pairs]
    return reduce(lambda x, y: x & y, conds)


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    """Rename every column with a prefix so both join sides can be referenced unambiguously."""
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def delete_matching(target: DataFrame, source_keys: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that survive ``DELETE WHERE (keys) IN (source)``: a row with a NULL key never matches."""
    s = prefixed(source_keys.select(*keys).distinct(), "_k_")
    return target.join(s, key_condition(target, s, [(k, "_k_" + k) for k in keys], False), "left_anti")


def _null_patterns(df: DataFrame, keys: list[str]) -> list[tuple[bool, ...]]:
    """Distinct NULL patterns of the key columns: at most 2**len(keys) rows."""
    rows = df.select(*[F.col(k).isNull().alias(k) for k in keys]).distinct().collect()
    return [tuple(bool(r[k]) for k in keys) for r in rows]


def not_in_survivors(target: DataFrame, source_keys: DataFrame, keys: list[str],
                     target_keys_nullable: bool = True, source_keys_nullable: bool = True) -> DataFrame:
    """Rows that survive ``DELETE WHERE (keys) NOT IN (source)`` under SQL's three-valued logic.

    A target row survives when some source row agrees with it on every key column where both are
    non-NULL (the comparison is then TRUE or UNKNOWN, so ``NOT IN`` is not TRUE). With an empty
    source every row is deleted. The rows are split by NULL pattern (a bounded set: at most
    ``2**len(keys)`` per side, found by one small aggregate unless the caller knows a side has no
    NULL key); each pattern pair is one semi join on the columns non-NULL in both, and anti joins
    carry the unmatched rows on, so no row is emitted twice.
    """
    s_pats = _null_patterns(source_keys, keys) if source_keys_nullable else [tuple(False for _ in keys)]
    t_pats = _null_patterns(target, keys) if target_keys_nullable else [tuple(False for _ in keys)]
    if not source_keys_nullable and not target_keys_nullable:
        s = prefixed(source_keys.select(*keys).distinct(), "_k_")
        return target.join(s, key_condition(target, s, [(k, "_k_" + k) for k in keys], False), "left_semi")

    def with_pattern(df: DataFrame, pat: tuple[bool, ...]) -> DataFrame:
        return df.where(reduce(lambda a, b: a & b,
                               [(F.col(k).isNull() if n else F.col(k).isNotNull()) for k, n in zip(keys, pat)]))

    parts = []
    for tp in t_pats:
        remaining = with_pattern(target, tp)
        for sp in s_pats:
            common = [k for k, a, b in zip(keys, tp, sp) if not a and not b]
            src = with_pattern(source_keys, sp)
            if not common:
                # Every comparison is UNKNOWN: any source row with this pattern protects them all.
                if src.limit(1).count() > 0:
                    parts.append(remaining)
                    remaining = remaining.limit(0)
                continue
            s = prefixed(src.select(*common).distinct(), "_k_")
            cond = key_condition(remaining, s, [(k, "_k_" + k) for k in common], False)
            parts.append(remaining.join(s, cond, "left_semi"))
            remaining = remaining.join(s, cond, "left_anti")
    if not parts:
        return target.limit(0)
    return reduce(lambda a, b: a.unionByName(b), parts)
