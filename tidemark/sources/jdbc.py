"""Incremental extract from an operational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def changed_rows(
    spark: SparkSession,
    url: str,
    table: str,
    columns: list[str],
    change_col: str,
    low: str,
    high: str,
    properties: dict[str, str] | None = None,
    partitions: int = 1,
    bounds: tuple[int, int] | None = None,
    partition_col: str | None = None,
) -> DataFrame:
    """Rows with ``low < change_col <= high``, read in parallel when asked.

    The range is a DataFrame filter on the bare column, which the JDBC
    source turns into a WHERE clause run by the database.  With
    ``partition_col`` and ``bounds`` the read is split into ``partitions``
    ranges of that numeric column, one query per task.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_col and bounds and partitions > 1:
        reader = (
            reader.option("partitionColumn", partition_col)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(partitions))
        )
    ts = F.col(change_col)
    return reader.load().select(*columns).where(
        (ts > F.lit(low).cast("timestamp")) & (ts <= F.lit(high).cast("timestamp"))
    )
