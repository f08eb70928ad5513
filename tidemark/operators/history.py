"""Point-in-time history: snapshot grids and states at past instants.

A keyed table's history is a list of loads, each committed at some instant.
A snapshot at instant t is the state of the latest load committed at or
before t.  Rather than re-reading the table once per instant, each state is
given the range of grid instants it is current for, and the instants inside
that range are generated next to it: the whole catch-up is one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timegrid import align_to_grid


def snapshot_grid(audit: DataFrame, minutes: int) -> DataFrame:
    """Per table, grid instants from its aligned first load through its last load.

    first = committed_at of the lowest version; last = greatest committed_at.
    Tables whose aligned start falls after their last load give no rows.
    """
    bounds = audit.groupBy("table_name").agg(
        F.min_by("committed_at", "version").alias("_first"), F.max("committed_at").alias("_last")
    )
    start = align_to_grid(F.col("_first"), minutes)
    instants = F.when(
        start <= F.col("_last"), F.sequence(start, F.col("_last"), F.make_interval(mins=F.lit(minutes)))
    )
    return bounds.select("table_name", F.explode(instants).alias("snapshot_timestamp"))


def running_best(
    versions: DataFrame, keys: Sequence[str], load_col: str, order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Per key and load, the row stored after that load under an ordered merge.

    ``versions`` holds at most one row per (key, load).  After each load the
    stored row is the best so far by ``order`` (greatest first), so the stored
    row is a running maximum.  Each output row also gets ``valid_until``: the
    key's next load (NULL for its last).  The window is per key and spans one
    row per load of that key, so no key can grow a task beyond its load count.
    """
    by_load = Window.partitionBy(*keys).orderBy(load_col)
    running = by_load.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(f"_v{i}") for i, c in enumerate(value_cols)]
    best = F.max(F.struct(*fields)).over(running)
    out = versions.select(
        *keys, load_col, best.alias("_best"), F.lead(load_col).over(by_load).alias("valid_until")
    )
    return out.select(
        *keys, load_col, "valid_until", *[F.col(f"_best._v{i}").alias(c) for i, c in enumerate(value_cols)]
    )


def expand_to_loads(states: DataFrame, load_col: str, loads: DataFrame, last_load: Column) -> DataFrame:
    """One row per commit load at which each state is current.

    ``states`` carries [``load_col``, ``valid_until``) ranges of dates;
    ``loads`` lists the commit dates (one column ``load_col``).  Dates in each
    range are generated and kept when they are commit dates (equi-join).
    """
    start = F.col(load_col)
    stop = F.least(F.coalesce(F.date_sub("valid_until", 1), last_load), last_load)
    days = F.when(start <= stop, F.sequence(start, stop))
    dated = states.withColumn("_day", F.explode(days)).drop(load_col, "valid_until")
    return dated.join(loads.withColumnRenamed(load_col, "_day"), "_day").withColumnRenamed("_day", load_col)


def instants_per_load(commits: DataFrame, load_col: str, minutes: int) -> DataFrame:
    """Grid instants that fall to each commit: from its commit up to the next commit.

    ``commits`` has one row per load (``load_col``, ``committed_at``).  The
    grid starts at the aligned first commit and ends at the last commit,
    inclusive.  Loads are few (one per capture date), so the per-load window
    and the generated instants stay small.
    """
    step = 60 * minutes
    w = Window.orderBy("committed_at")
    with_next = commits.select(
        load_col,
        "committed_at",
        F.lead("committed_at").over(w).alias("_next"),
        F.min("committed_at").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_first"),
    )
    start = F.unix_timestamp(align_to_grid(F.col("_first"), minutes))
    commit_s = F.unix_micros("committed_at") / F.lit(1_000_000)
    k_first = F.greatest(F.ceil((commit_s - start) / step), F.lit(0))
    first_instant = start + k_first * step
    # Last instant strictly before the next commit; the final commit keeps instants up to itself.
    next_s = F.unix_micros("_next") / F.lit(1_000_000)
    k_last = F.when(F.col("_next").isNotNull(), F.ceil((next_s - start) / step) - 1).otherwise(
        F.floor((commit_s - start) / step)
    )
    last_instant = start + k_last * step
    seconds = F.when(
        last_instant >= first_instant, F.sequence(first_instant.cast("bigint"), last_instant.cast("bigint"), F.lit(step).cast("bigint"))
    )
    return with_next.select(load_col, F.explode(seconds).alias("_s")).select(
        load_col, F.timestamp_seconds("_s").alias("snapshot_timestamp")
    )


def instant_runs(instants: DataFrame, groups: Sequence[str], minutes: int) -> DataFrame:
    """Unbroken runs of grid instants within each group: ``first_instant`` and the number of ``instants``."""
    place = F.row_number().over(Window.partitionBy(*groups).orderBy("snapshot_timestamp"))
    start = F.unix_seconds("snapshot_timestamp") - place * F.lit(60 * minutes)
    return (
        instants.withColumn("_start", start).groupBy(*groups, "_start")
        .agg(F.min("snapshot_timestamp").alias("first_instant"), F.count("*").alias("instants"))
        .drop("_start")
    )


def validity_periods(versions: DataFrame, keys: Sequence[str], at: str, compared: Sequence[str]) -> DataFrame:
    """Periods [``valid_from``, ``valid_to``) of each key's versions, without gaps or overlaps.

    ``versions`` has one row per key and instant ``at``, in any order of arrival.  Neighbours in time that agree
    in all ``compared`` columns (NULL equals NULL) are one version; the last one is open (NULL).
    """
    in_time = Window.partitionBy(*keys).orderBy(at)
    state = F.struct(*compared)
    before = F.lag(state).over(in_time)
    starts = versions.withColumn("_new", before.isNull() | ~before.eqNullSafe(state)).where("_new")
    return starts.select(*keys, F.col(at).alias("valid_from"), F.lead(at).over(in_time).alias("valid_to"), *compared)


def _epoch_seconds(c: Column) -> Column:
    """Fractional epoch seconds of a timestamp."""
    return F.unix_micros(c) / F.lit(1_000_000)


def winning_changes(changes: DataFrame, keys: Sequence[str], order: Sequence[Column], load_col: str) -> DataFrame:
    """Changes that became the current row of their key when they were loaded.

    A late change that ``order`` ranks below an earlier load's never was current.
    """
    best_so_far = Window.partitionBy(*keys).orderBy(*order, F.col(load_col).desc())
    later_better = F.min(load_col).over(best_so_far.rowsBetween(Window.unboundedPreceding, -1))
    return changes.withColumn("_beaten_by", later_better).where(
        F.col("_beaten_by").isNull() | (F.col("_beaten_by") > F.col(load_col))
    ).drop("_beaten_by")


def snapshot_history(
    changes: DataFrame, keys: Sequence[str], minutes: int, committed_col: str = "committed_at", load_col: str = "batch_id",
    order: Sequence[Column] = (),
) -> DataFrame:
    """Every row of a keyed change table at every grid instant, as of that instant.

    The grid runs from the aligned first commit through the last commit (two
    scalars, read once).  A key's row from one load stays current from its
    commit until the key's next load, so each row version is repeated only
    over the grid instants inside its own validity range; versions are never
    joined with the whole grid.  ``order`` decides which load of a key wins, then
    the later one does, as in an upsert.  Adds
    ``snapshot_timestamp`` and ``snapshot_date``; bookkeeping columns are dropped.
    """
    first, last = changes.agg(F.min(committed_col), F.max(committed_col)).first()
    if first is None:
        return changes.drop(committed_col, load_col).withColumns(
            {"snapshot_timestamp": F.lit(None).cast("timestamp"), "snapshot_date": F.lit(None).cast("date")}
        ).limit(0)
    if order:
        changes = winning_changes(changes, keys, order, load_col)
    step = 60 * minutes
    start = F.unix_timestamp(align_to_grid(F.lit(first).cast("timestamp"), minutes))
    end_k = F.floor((_epoch_seconds(F.lit(last).cast("timestamp")) - start) / step)
    until = F.lead(committed_col).over(Window.partitionBy(*keys).orderBy(load_col))
    versions = changes.withColumn("_until", until)
    first_k = F.greatest(F.ceil((_epoch_seconds(F.col(committed_col)) - start) / step), F.lit(0))
    last_k = F.when(
        F.col("_until").isNotNull(), F.least(F.ceil((_epoch_seconds(F.col("_until")) - start) / step) - 1, end_k)
    ).otherwise(end_k)
    first_s, last_s = start + first_k * step, start + last_k * step
    instants = F.when(
        last_s >= first_s, F.sequence(first_s.cast("bigint"), last_s.cast("bigint"), F.lit(step).cast("bigint"))
    )
    exploded = versions.withColumn("_s", F.explode(instants))
    return (
        exploded.withColumn("snapshot_timestamp", F.timestamp_seconds("_s"))
        .withColumn("snapshot_date", F.to_date("snapshot_timestamp"))
        .drop("_s", "_until", committed_col, load_col)
    )
