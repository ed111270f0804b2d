"""Bounded samples for the driver to learn from."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, key: str, most: int, total: int) -> pd.DataFrame:
    """About ``most`` of the ``total`` rows, in the order of a hash of their keys; all if there are no more.

    Rows are left out by their hash inside the tasks, so what tasks send does not grow with their number. Should one key
    fill the sample, at most twice as many rows arrive.
    """
    chosen = int(min(1.0, most / max(1, total)) * (1 << 30))
    picked = rows.withColumn("_hash", F.xxhash64(key)).where(F.pmod("_hash", F.lit(1 << 30)) < chosen).limit(2 * most)
    return picked.toPandas().sort_values(["_hash", key], ignore_index=True).drop(columns="_hash")
