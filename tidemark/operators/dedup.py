"""Newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first(*cols: str) -> list[Column]:
    """Sort order 'greatest first, NULLs last' over the given columns, in priority order."""
    return [F.col(c).desc_nulls_last() for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep each key's first row under ``order`` (usually newest first, NULLs last).

    Expressed as ``row_number() == 1`` so the optimizer plans a partial
    top-1 before the shuffle (WindowGroupLimit): a hot key is reduced to one
    row per input partition on the map side and cannot swamp a single task.
    Callers pass a complete tie-break so the kept row is deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
