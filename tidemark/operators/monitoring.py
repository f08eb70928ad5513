"""Table freshness and flow-lag monitors over the load audit.

The audit has one row per commit to a lake table (table_name, version,
committed_at, operation, num_output_rows).  Each monitor is one DataFrame
query over all tables at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.casting import epoch_seconds
from tidemark.functions.timegrid import interval_cutoff

# Operations that can write data rows (exact text).
DATA_WRITE_OPERATIONS = ("WRITE", "MERGE", "UPDATE", "INSERT", "STREAMING UPDATE")

ALERT_COLUMNS = ("id_message", "origin", "message", "timestamp")


def recent_loads(audit: DataFrame, n: int = 500) -> DataFrame:
    """Each table's ``n`` highest versions, whatever the operation.

    ``row_number() <= n`` is planned as a partial top-n before the shuffle,
    so a table with a very long history is cut to n rows per input partition.
    """
    w = Window.partitionBy("table_name").orderBy(F.col("version").desc())
    return audit.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def last_data_write(audit: DataFrame, n: int = 500) -> DataFrame:
    """Per table, the latest of its recent commits that wrote at least one row."""
    writes = recent_loads(audit, n).where(
        F.col("operation").isin(*DATA_WRITE_OPERATIONS) & (F.col("num_output_rows") > 0)
    )
    return writes.groupBy("table_name").agg(F.max("committed_at").alias("last_write"))


def first_load(audit: DataFrame) -> DataFrame:
    """Per table, its lowest version and when that version was committed."""
    return audit.groupBy("table_name").agg(
        F.min("version").alias("first_version"),
        F.min_by("committed_at", "version").alias("first_committed_at"),
    )


def load_audit_summary(audit: DataFrame) -> DataFrame:
    """Per table and UTC day: commits, empty commits, rows written and the last commit."""
    return audit.groupBy("table_name", F.to_date("committed_at").alias("day")).agg(
        F.count("*").alias("commits"),
        F.count(F.when(F.col("num_output_rows") == 0, True)).alias("empty_commits"),
        F.coalesce(F.sum("num_output_rows"), F.lit(0)).cast("bigint").alias("rows_written"),
        F.max("committed_at").alias("last_commit"),
    )


def step_last_write(steps: DataFrame, writes: DataFrame) -> DataFrame:
    """Per flow step, the latest data write among its tables (NULL when none wrote)."""
    exploded = steps.select(
        "flow_name", "sequence", "step_name", "max_delay_seconds", F.explode_outer("tables").alias("table_name")
    )
    return (
        exploded.join(writes, "table_name", "left")
        .groupBy("flow_name", "sequence", "step_name", "max_delay_seconds")
        .agg(F.max("last_write").alias("step_time"))
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """Signed whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    return F.timestamp_diff("SECOND", earlier, later)


def flow_lag(step_times: DataFrame, now: Column) -> DataFrame:
    """Per step: signed lag behind the previous step, and late / stalled flags.

    late: lag above the step's limit.  stalled: the previous step is newer
    (or this step never wrote) and has waited longer than the limit.  The
    first step of a flow is neither.  Flows are few, so the per-flow window
    is small.
    """
    w = Window.partitionBy("flow_name").orderBy("sequence")
    prev = F.lag("step_time").over(w)
    first = F.row_number().over(w) == 1
    with_prev = step_times.withColumn("_prev", prev).withColumn("_first", first)
    lag = F.when(~F.col("_first"), seconds_between(F.col("step_time"), F.col("_prev")))
    limit = F.col("max_delay_seconds")
    late = F.coalesce(~F.col("_first") & (F.col("lag_seconds") > limit), F.lit(False))
    behind = F.col("_prev").isNotNull() & (F.col("step_time").isNull() | (F.col("_prev") > F.col("step_time")))
    stalled = F.coalesce(~F.col("_first") & behind & (seconds_between(now, F.col("_prev")) > limit), F.lit(False))
    return (
        with_prev.withColumn("lag_seconds", lag.cast("bigint"))
        .select(
            "flow_name",
            "sequence",
            "step_name",
            "step_time",
            "lag_seconds",
            late.alias("late"),
            stalled.alias("stalled"),
        )
    )


def flow_alerts(lags: DataFrame, now: Column) -> DataFrame:
    """One alert per flow with late steps, listed in sequence order."""
    late = lags.where(F.col("late"))
    grouped = late.groupBy("flow_name").agg(
        F.array_sort(F.collect_list(F.struct("sequence", "step_name", "lag_seconds"))).alias("_steps")
    )
    names = F.array_join(F.transform("_steps", lambda s: s["step_name"]), " | ")
    details = F.array_join(
        F.transform("_steps", lambda s: F.format_string("%s (%d s behind)", s["step_name"], s["lag_seconds"])), " | "
    )
    origin = F.concat(F.lit("monitor_data_flow_"), F.col("flow_name"))
    return grouped.select(
        "flow_name",
        names.alias("late_steps"),
        F.concat(F.upper(origin), F.lit("_"), epoch_seconds(now).cast("string")).alias("id_message"),
        origin.alias("origin"),
        F.format_string("Flow '%s' has late steps: %s", F.col("flow_name"), details).alias("message"),
        now.alias("timestamp"),
    )


def table_freshness(audit: DataFrame, limits: DataFrame, now: Column) -> DataFrame:
    """Per limit row: last modification, cut-off, delayed flag and the limit's label."""
    last = audit.groupBy("table_name").agg(F.max("committed_at").alias("last_modified"))
    cutoff = interval_cutoff(now, F.col("amount"), F.col("unit"))
    return limits.join(last, "table_name", "left").select(
        "table_name",
        "last_modified",
        cutoff.alias("cutoff"),
        (F.col("last_modified") < cutoff).alias("delayed"),
        F.concat_ws(" ", F.col("amount").cast("string"), F.col("unit")).alias("limit_label"),
    )


def freshness_alerts(freshness: DataFrame, now: Column) -> DataFrame:
    """One alert per delayed table, in the monitor's id format."""
    return freshness.where(F.col("delayed")).select(
        F.concat(F.lit("MONITOR_LAST_REFRESH_"), epoch_seconds(now).cast("string")).alias("id_message"),
        F.lit("monitor_last_refresh").alias("origin"),
        "table_name",
        F.format_string(
            "Table '%s' was last modified at %s, older than its limit of %s",
            F.col("table_name"),
            F.date_format("last_modified", "yyyy-MM-dd HH:mm:ss"),
            F.col("limit_label"),
        ).alias("message"),
        now.alias("timestamp"),
    )
