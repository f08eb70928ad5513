"""Time helpers: snapshot grid alignment and calendar-aware cut-offs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units a freshness limit may use, smallest first.
INTERVAL_UNITS = ("seconds", "minutes", "hours", "days", "months")


def align_to_grid(ts: Column, minutes: int) -> Column:
    """First snapshot instant after ``ts`` on an m-minute grid.

    Add m minutes, drop seconds and below, then raise the minute of the hour
    to the next multiple of m (a multiple stays; 60 rolls into the next hour).
    With m=2: 10:00:00 -> 10:02, 10:01:10 -> 10:04; with m=7: 10:50 -> 11:03.
    """
    shifted = F.date_trunc("minute", F.timestamp_add("MINUTE", F.lit(minutes), ts))
    raise_by = F.pmod(F.lit(minutes) - F.pmod(F.minute(shifted), F.lit(minutes)), F.lit(minutes))
    return F.timestamp_add("MINUTE", raise_by, shifted)


def interval_cutoff(now: Column, amount: Column, unit: Column) -> Column:
    """``now`` minus ``amount`` units; months follow the calendar (03-31 minus 1 month is 02-29)."""
    u = F.lower(F.trim(unit))
    interval = (
        F.when(u == "seconds", F.make_interval(secs=amount.cast("decimal(18,6)")))
        .when(u == "minutes", F.make_interval(mins=amount))
        .when(u == "hours", F.make_interval(hours=amount))
        .when(u == "days", F.make_interval(days=amount))
        .when(u == "months", F.make_interval(months=amount))
    )
    return now - interval


def date_keys(ts: Column) -> tuple[Column, Column]:
    """Folder labels of an instant: ``yyyy-MM-dd`` and ``HHmmss`` (UTC session)."""
    return F.date_format(ts, "yyyy-MM-dd"), F.date_format(ts, "HHmmss")
