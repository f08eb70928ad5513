"""Projections configured as SQL text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def staged_select(df: DataFrame, stages: Sequence[Sequence[str]] | None) -> DataFrame:
    """Apply lists of SQL expressions in order; a stage sees only the previous stage's output.

    ``None`` or an empty list leaves the frame as it is.  ``"* except(c)"``
    keeps every column but ``c``.
    """
    for stage in stages or ():
        df = df.selectExpr(*stage)
    return df


def transform_columns(df: DataFrame, transforms: Sequence[tuple[str, str]]) -> DataFrame:
    """Add or replace columns from SQL expressions, in order: later ones see earlier results."""
    for column, expression in transforms:
        df = df.withColumn(column, F.expr(expression))
    return df


def map_columns(df: DataFrame, mapping: Sequence[tuple[str, str]], now: Column) -> DataFrame:
    """Source columns renamed to sink columns and rendered as text, plus ``ingestion_time``.

    ``mapping`` lists (source column, sink column) in sink order.
    """
    return df.select(
        *[F.col(src).cast("string").alias(dst) for src, dst in mapping],
        now.cast("timestamp").alias("ingestion_time"),
    )


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to a target table's types by name, in the target's order.

    Writers of plain Parquet do not cast on insert (text to boolean fails),
    so the cast is explicit here.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
