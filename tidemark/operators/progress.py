"""Job progress: high-water marks and keyed progress values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.casting import safe_timestamp
from tidemark.operators.dedup import latest_per_key, newest_first

EPOCH_START = "1970-01-01 00:00:00"


def high_watermark(df: DataFrame, ts_col: str) -> DataFrame:
    """Greatest change time of a source, fixed before copying (one row, NULL when empty)."""
    return df.agg(F.max(ts_col).alias("high_mark"))


def watermark_range(df: DataFrame, ts_col: str, low, high) -> DataFrame:
    """Rows with ``low < ts <= high``: a row exactly at the old mark was copied last time."""
    ts = F.col(ts_col)
    return df.where((ts > low) & (ts <= high))


def advance(old, mark):
    """The new stored mark: the greater of old and the copy's mark, never NULL or lower."""
    return F.greatest(old, F.coalesce(mark, old))


def read_progress(params: DataFrame, group: str, name: str, default: str | None = None) -> DataFrame:
    """A job's stored value as one row, ``default`` when it has never stored one."""
    wanted = params.sparkSession.createDataFrame([(group, name)], "param_group string, param_name string")
    return wanted.join(params, ["param_group", "param_name"], "left").select(
        F.coalesce(F.col("param_value"), F.lit(default)).alias("param_value")
    )


def audit_updates(audit: DataFrame) -> DataFrame:
    """Progress updates derived from commits: group = layer, name = table, value = version."""
    return audit.select(
        F.substring_index("table_name", ".", 1).alias("param_group"),
        F.col("table_name").alias("param_name"),
        F.col("version").cast("string").alias("param_value"),
        F.col("committed_at").alias("update_ts"),
        F.col("version").alias("_order"),
    )


def apply_updates(updates: DataFrame) -> DataFrame:
    """Upsert updates in time order: per (group, name) the last one wins (ties by ``_order``).

    Applying the same updates again gives the same rows.
    """
    latest = latest_per_key(updates, ["param_group", "param_name"], newest_first("update_ts", "_order"))
    return latest.select("param_group", "param_name", "param_value", "update_ts")


def watermark_replay(rows: DataFrame, ts_text: str = "ingestion_time", change_text: str = "updatetime") -> DataFrame:
    """The extract's stored mark after each landed load.

    A load is the rows sharing one ``ts_text``; its mark is the greatest
    parsable ``change_text``.  The stored mark starts at 1970-01-01 and after
    each load becomes the greater of itself and the load's mark, so it is a
    running maximum in load order.  The running maximum is computed in two
    levels so no single task holds every load: a per-minute maximum, a
    prefix over the minutes (one row each, about 44,000 a month), then a
    running maximum inside each minute.
    """
    loads = (
        rows.select(F.col(ts_text).alias("_text"), safe_timestamp(change_text).alias("_mark"))
        .groupBy("_text")
        .agg(F.count("*").alias("rows_in_load"), F.max("_mark").alias("load_mark"))
        .withColumn("ingestion_time", safe_timestamp("_text"))
        .where(F.col("ingestion_time").isNotNull())
        .withColumn("_bucket", F.date_trunc("minute", "ingestion_time"))
    )
    buckets = loads.groupBy("_bucket").agg(F.max("load_mark").alias("_bucket_mark"))
    before = buckets.select(
        "_bucket",
        F.max("_bucket_mark")
        .over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
    )
    in_bucket = Window.partitionBy("_bucket").orderBy("ingestion_time").rangeBetween(Window.unboundedPreceding, 0)
    start = F.lit(EPOCH_START).cast("timestamp")
    return loads.join(before, "_bucket").select(
        "ingestion_time",
        "rows_in_load",
        "load_mark",
        F.greatest(start, F.col("_before"), F.max("load_mark").over(in_bucket)).alias("watermark"),
    )
