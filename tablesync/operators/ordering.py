"""Position numbers for ordered reports, without funnelling rows through one task.

``row_number()`` over a window with no partition moves every row to a single task, and a window
partitioned by a hot group (one snapshot holding a third of the rows) does the same to that
group. Instead the rows are sorted globally (Spark range-partitions the sort from a sample, so a
hot group spreads over several tasks), the sorted partitions are checkpointed to the shared
checkpoint folder so their layout is fixed, and each row's position is its index within its
partition plus the row count of all earlier partitions. Per-group positions subtract the
position of the group's first row, found with a grouped ``min``.

All of that is only needed for groups too large for one task. ``large_groups`` finds them; for the
others ``whole_groups=True`` asks for plain windows, which share one shuffle and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.session import checkpoint_root

#: Rows of a group that one task may sort and number on its own.
MOST_IN_TASK = 100_000


def large_groups(df: DataFrame, group: list[str], most: int = MOST_IN_TASK) -> DataFrame | None:
    """The groups with more than ``most`` rows, or None. There is at most one for so many rows, so the list can be broadcast."""
    checkpoint_root(df.sparkSession)
    found = df.groupBy(*group).agg(F.count("*").alias("_n")).where(F.col("_n") > most).select(*group).checkpoint()
    return None if found.isEmpty() else found


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add 1-based positions in ``order`` (a total order: ties get distinct, arbitrary positions)."""
    checkpoint_root(df.sparkSession)
    cols = df.columns
    ranked = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded, tiny frame, so the running sum runs in one task.
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (ranked.join(F.broadcast(offsets), "_pid")
            .select(*cols, (F.col("_off") + index + 1).cast("bigint").alias(name)))


def with_group_position(df: DataFrame, group: list[str], order: list[Column], name: str = "rank", whole_groups: bool = False) -> DataFrame:
    """Add 1-based positions within each group, in ``order``. ``whole_groups``: no group is too large for one task."""
    if whole_groups:
        return df.select(*df.columns, F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("bigint").alias(name))
    g = [F.col(c) for c in group]
    ranked = with_position(df, [*[c.asc_nulls_first() for c in g], *order], "_gpos")
    starts = ranked.groupBy(*group).agg(F.min("_gpos").alias("_start"))
    keyed = ranked.withColumn("_gk", F.struct(*g))
    starts = starts.withColumn("_gk", F.struct(*[F.col(c) for c in group])).select("_gk", "_start")
    out = keyed.join(starts, keyed["_gk"].eqNullSafe(starts["_gk"])).drop(starts["_gk"])
    return out.select(*df.columns, (F.col("_gpos") - F.col("_start") + 1).cast("bigint").alias(name))


def _slices(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """The rows sorted over all tasks, with ``_pid``, so that a group larger than one task has several slices."""
    checkpoint_root(df.sparkSession)
    return df.orderBy(*group, *order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)


def _running(df: DataFrame, group: list[str], order: list[str], value: Column, name: str, total, combine) -> DataFrame:
    """Each slice of a group is summed up on its own; what the slices before it hold (one small row each) is added."""
    cols = df.columns
    ranked = _slices(df.withColumn("_v", value), group, order)
    local_w = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranked.withColumn("_local", total("_v").over(local_w))
    slices = ranked.groupBy("_pid", *group).agg(total("_v").alias("_tot"))
    prior = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("_pid", *group, total("_tot").over(prior).alias("_off"))
    return local.join(offsets, ["_pid", *group]).select(*cols, combine(F.col("_local"), F.col("_off")).alias(name))


def running_sum(df: DataFrame, group: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """Add the running sum of ``value`` per group in ``order`` (rows up to and including this one)."""
    return _running(df, group, order, value, name, F.sum, lambda here, before: here + F.coalesce(before, F.lit(0)))


def running_min(df: DataFrame, group: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """Add the least ``value`` per group up to and including each row in ``order``."""
    return _running(df, group, order, value, name, F.min, F.least)


def with_neighbours(df: DataFrame, group: list[str], order: list[str], columns: list[str], whole_groups: bool = False) -> DataFrame:
    """Add ``previous`` and ``next``, the named columns of the rows before and after each row of its group.

    ``whole_groups``: no group is too large for one task.
    """
    if whole_groups:
        rows = Window.partitionBy(*group).orderBy(*order)
        # Column by column, since a struct of them would be shuffled and sorted along with the columns themselves.
        beside = lambda move: F.when(move(F.lit(True)).over(rows), F.struct(*[move(c).over(rows).alias(c) for c in columns]))
        return df.select(*df.columns, beside(F.lag).alias("previous"), beside(F.lead).alias("next"))
    ranked = _slices(df, group, order)
    near, place = F.struct(*columns), F.struct(*order)
    local_w = Window.partitionBy("_pid", *group).orderBy(*order)
    slices = ranked.groupBy("_pid", *group).agg(F.min_by(near, place).alias("_first"), F.max_by(near, place).alias("_last"))
    by_pid = Window.partitionBy(*group).orderBy("_pid")
    borders = slices.select("_pid", *group, F.lag("_last").over(by_pid).alias("_before"), F.lead("_first").over(by_pid).alias("_after"))
    local = ranked.withColumn("_lag", F.lag(near).over(local_w)).withColumn("_lead", F.lead(near).over(local_w))
    return local.join(borders, ["_pid", *group]).select(
        *df.columns, F.coalesce("_lag", "_before").alias("previous"), F.coalesce("_lead", "_after").alias("next"))
