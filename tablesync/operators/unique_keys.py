"""Several unique keys at once: which of the offered rows a table takes, first come, first served.

A row is taken unless a stored row or an earlier taken row holds one of its keys. A refused row holds no key, so it frees
the others for later rows, and what becomes of a row can depend on a chain of earlier ones.

Rows are decided in rounds. A row that comes first for all of its keys among the undecided is taken, and then those that
share a key with it are refused. Each round needs one row per key, found by partial aggregation, so a key that many rows
share costs no more than others, and few rounds leave few rows. Once those fit one task, it decides them in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.sources.store import TableStore

#: Undecided rows that one task settles.
LAST_ROWS = 50_000


def _key_text(columns: tuple[str, ...]) -> Column:
    """The key as text, in which NULL equals NULL; a key of NULLs alone is no key."""
    return F.when(reduce(or_, [F.col(c).isNotNull() for c in columns]), F.to_json(F.struct(*columns)))


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Take rows, which arrive in order, as long as none of their keys is held."""
    held: list[set] | None = None
    for batch in batches:
        keys = [batch[c] for c in batch.columns if c != "_at"]
        held = held or [set() for _ in keys]
        taken = []
        for row in zip(*keys):
            free = not any(k is not None and k in h for k, h in zip(row, held))
            taken.append(free)
            if free:
                for k, h in zip(row, held):
                    h.add(k)
        yield batch[taken]


def first_come(store: TableStore, offers: DataFrame, stored: DataFrame | None, keys: dict[str, tuple[str, ...]],
               last_rows: int | None = None) -> DataFrame:
    """``_at`` of every offer that is refused, and ``_clash``, the first of its ``keys`` that is held.

    ``offers`` have a position ``_at`` of their own; ``keys`` maps names to columns that ``stored`` has too.
    """
    names = list(keys)
    rows = store.stage("offers", offers.select("_at", *[_key_text(columns).alias(n) for n, columns in keys.items()]))
    held, open_rows = {}, rows
    for name, columns in keys.items():
        wanted = rows.select(name).where(F.col(name).isNotNull()).distinct()
        if stored is not None:
            held[name] = store.stage("held_keys", stored.select(_key_text(columns).alias(name)).distinct().join(wanted, name, "left_semi"))
            open_rows = open_rows.join(held[name], name, "left_anti")
    open_rows = store.stage("open_offers", open_rows)

    taken = []
    while (left := open_rows.count()) > (LAST_ROWS if last_rows is None else last_rows):
        first = open_rows
        for name in names:
            firsts = open_rows.where(F.col(name).isNotNull()).groupBy(name).agg(F.min("_at").alias("_first"))
            first = first.join(firsts, name, "left").where(F.col(name).isNull() | (F.col("_at") == F.col("_first"))).drop("_first")
        taken.append(store.stage("taken_offers", first.select("_at", *names)))
        open_rows = open_rows.join(taken[-1].select("_at"), "_at", "left_anti")
        for name in names:
            open_rows = open_rows.join(taken[-1].select(name).where(F.col(name).isNotNull()), name, "left_anti")
        open_rows = store.stage("open_offers", open_rows.select("_at", *names))
    if left:
        in_order = open_rows.select("_at", *names).coalesce(1).sortWithinPartitions("_at")
        taken.append(store.stage("taken_offers", in_order.mapInPandas(_settle, in_order.schema)))

    refused = rows
    for name in names:
        holders = [frame.select(name, "_at") for frame in taken]
        if name in held:
            holders.append(held[name].select(name, F.lit(-1).cast("bigint").alias("_at")))
        if holders:
            first = store.stage("holders", reduce(DataFrame.unionByName, holders).where(F.col(name).isNotNull()).withColumnRenamed("_at", f"_by_{name}"))
            refused = refused.join(first, name, "left")
        else:
            refused = refused.withColumn(f"_by_{name}", F.lit(None).cast("bigint"))
    clash = F.coalesce(*[F.when(F.col(f"_by_{n}") < F.col("_at"), n) for n in names])
    return refused.select("_at", clash.alias("_clash")).where("_clash IS NOT NULL")
