"""Returns of the clients' holdings, day by day.

Each day starts from the holdings and quotes known when it began.  They are never read
again for every day: each key gets one row for each day that brought news, holding the
best row so far, and that row stands until the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.dedup import latest_per_key, newest_first
from tidemark.operators.history import running_best
from tidemark.operators.quality import PASSED, gate_flag
from tidemark.plans import layers
from tidemark.plans.broker import BrokerData
from tidemark.plans.feeds import POSITIONS, QUOTES, SilverSpec


def opening_states(data: BrokerData, bronze: DataFrame, spec: SilverSpec, loaded: str, value: str, first: Column, last: Column) -> DataFrame:
    """Per key and ``day`` from ``first`` to ``last``, the ``value`` of its silver row as that day began.

    Only rows whose date ``loaded`` lies before the day count.  A newest row that fails the rules hides
    older ones: ``_passed`` is false then.
    """
    typed = layers.type_columns(bronze, spec)
    versions = latest_per_key(typed, [*spec.keys, loaded], newest_first(*layers.tie_break(spec)))
    order = [c for c in layers.tie_break(spec) if c in versions.columns]
    states = running_best(versions.withColumn(PASSED, gate_flag(data.rule_set(spec))), spec.keys, loaded, order, [value, PASSED])
    start = F.greatest(F.date_add(loaded, 1), first)
    stop = F.least(F.coalesce("valid_until", last), last)
    return states.withColumn("day", F.explode(F.when(start <= stop, F.sequence(start, stop)))).select(*spec.keys, "day", value, PASSED)


def client_returns(data: BrokerData, first_day: str, last_day: str) -> DataFrame:
    """Per client, the growth of its holdings over the days from ``first_day`` to ``last_day``.

    Holdings as a day begins are valued at that day's opening quotes and at the next day's; the ratio
    of the two sums is the day's.  Holdings without a quantity or either price are left out, and days
    without a positive opening value do not count.
    """
    first, last = (F.lit(day).cast("date") for day in (first_day, last_day))
    landed = layers.land_quote_pages(data.table("quote_pages"), data.now, carry=("fetched_at",)).withColumn("fetch_day", F.to_date("fetched_at"))
    quotes = opening_states(data, landed, QUOTES, "fetch_day", "regularMarketPrice", first, last)
    price = F.when(F.col(PASSED), F.col("regularMarketPrice"))
    next_price = F.lead(price).over(Window.partitionBy("symbol").orderBy("day"))  # a symbol's days have no gaps
    quotes = quotes.select("symbol", "day", price.alias("opening"), next_price.alias("closing"))
    held = opening_states(data, data.bronze_positions_by_day(), POSITIONS, "dat_ref_carga", "quantity", first, F.date_sub(last, 1))
    whole = F.expr("quantity + opening + closing IS NOT NULL")
    value = {c: F.sum(F.when(whole, F.col("quantity").cast("decimal(10,0)") * F.col(c))) for c in ("opening", "closing")}
    days = (
        held.where(PASSED).join(quotes, ["symbol", "day"], "left").groupBy("clientId", "day")
        .agg(*(total.alias(c) for c, total in value.items()))
        .withColumn("ratio", F.expr("CASE WHEN opening > 0 THEN double(closing) / double(opening) END"))
    )
    # One number a day for each client, multiplied in the order of days.
    in_order = F.array_sort(F.collect_list(F.when(F.col("ratio").isNotNull(), F.struct("day", "ratio"))))
    return days.groupBy(F.col("clientId").alias("client_id")).agg(
        F.count("ratio").alias("days"),
        F.aggregate(in_order, F.lit(1.0), lambda product, day: product * day["ratio"]).alias("growth"),
        F.min("ratio").alias("worst_ratio"),
    )
