"""Gold: client positions valued at the latest quote, and views over it.

Positions join quotes on the exact symbol text.  Quotes hold one row per
symbol, so the join is many-to-one; its strategy is left to adaptive
execution, which broadcasts the quote side only when its measured size is
under the broadcast threshold and otherwise splits skewed symbol partitions
(a few symbols are held by nearly every client).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.dedup import latest_per_key, newest_first
from tidemark.operators.groups import linked_groups, shared_value_links

GOLD_COLUMNS = ("client_id", "stock_symbol", "stock_name", "quantity", "market_price", "total_value")


def position_value(quantity: Column, price: Column) -> Column:
    """Exact quantity x price as decimal(23,3); NULL if either is NULL or on overflow."""
    return (quantity.cast("decimal(10,0)") * price).try_cast("decimal(23,3)")


def client_portfolio(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row per current position, valued at its symbol's quote (NULL when unquoted).

    Quantities are current holdings and are never summed; zero stays.  Quotes
    nobody holds give no row.
    """
    q = quotes.select(
        "symbol",
        F.col("longName").alias("stock_name"),
        F.col("regularMarketPrice").cast("decimal(23,3)").alias("market_price"),
    )
    p = positions.select(F.col("clientId").alias("client_id"), "symbol", "quantity")
    joined = p.join(q, "symbol", "left")
    return joined.select(
        "client_id",
        F.col("symbol").alias("stock_symbol"),
        "stock_name",
        "quantity",
        "market_price",
        position_value(F.col("quantity"), F.col("market_price")).alias("total_value"),
    )


def positions_with_quotes(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every position with its current quote columns (NULL when unquoted)."""
    q = quotes.select("symbol", "longName", "regularMarketPrice", "requestedAt")
    return positions.select("clientId", "symbol", "quantity").join(q, "symbol", "left").select(
        "clientId", "symbol", "quantity", "longName", "regularMarketPrice", "requestedAt"
    )


def unquoted_positions(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Positions whose exact symbol has no current quote."""
    return positions.join(quotes.select("symbol"), "symbol", "left_anti").select(
        "clientId", "symbol", "quantity", "timestamp"
    )


def changed_since(df: DataFrame, ts_col: str, last_epoch: int, lookback_seconds: int) -> DataFrame:
    """Rows whose whole-second epoch time is strictly above ``last - lookback``.

    Written on the bare column (``ts >= cutoff + 1 s``) so the filter can reach
    the Parquet scan; equal to ``floor(epoch(ts)) > last - lookback``.
    """
    cutoff = F.timestamp_seconds(F.lit(last_epoch - lookback_seconds + 1))
    return df.where(F.col(ts_col) >= cutoff)


def quotes_to_holders(quotes: DataFrame, positions: DataFrame, last_epoch: int, lookback: int) -> DataFrame:
    """Each recently changed quote fanned out to every client holding its symbol."""
    changed = changed_since(quotes, "requestedAt", last_epoch, lookback).select(
        "symbol", "longName", "regularMarketPrice"
    )
    return changed.join(positions.select("symbol", "clientId", "quantity"), "symbol").select(
        "symbol", "longName", "regularMarketPrice", "clientId", "quantity"
    )


def changed_positions_since(positions: DataFrame, quotes: DataFrame, last_epoch: int, lookback: int) -> DataFrame:
    """Positions changed after ``last - lookback`` with their current quote."""
    changed = changed_since(positions, "timestamp", last_epoch, lookback)
    q = quotes.select("symbol", "longName", "regularMarketPrice")
    return changed.join(q, "symbol", "left").select(
        "clientId", "symbol", "quantity", "timestamp", "longName", "regularMarketPrice"
    )


def client_total_value(gold: DataFrame) -> DataFrame:
    """Per client: holdings, priced holdings and their exact total value."""
    return gold.groupBy("client_id").agg(
        F.count("*").alias("holdings"),
        F.count("total_value").alias("priced"),
        F.sum("total_value").cast("decimal(33,3)").alias("total_value"),
    )


def symbol_exposure(gold: DataFrame) -> DataFrame:
    """Per held symbol: clients holding shares, shares held now and their value."""
    return gold.groupBy("stock_symbol").agg(
        F.count(F.when(F.col("quantity") > 0, True)).alias("holders"),
        F.sum("quantity").cast("bigint").alias("shares"),
        F.sum("total_value").cast("decimal(33,3)").alias("total_value"),
    )


def portfolio_with_client_details(gold: DataFrame, clients: DataFrame, postal: DataFrame) -> DataFrame:
    """Gold rows with the client's masked profile and postal address (NULL when unmatched)."""
    c = clients.select(F.col("id").alias("client_id"), "name", "inv_prof_type", "postal_code")
    a = postal.select(F.col("cep").alias("postal_code"), "localidade", "uf", "regiao")
    # Gold, the largest side, is joined once, on a key that is never null.
    return gold.join(c.join(a, "postal_code", "left"), "client_id", "left").select(
        "client_id", "stock_symbol", "total_value", "name", "inv_prof_type", "postal_code", "localidade", "uf", "regiao"
    )


def portfolio_value_by_state(details: DataFrame) -> DataFrame:
    """Per (state, region): distinct clients and exact total value (0 if none priced)."""
    return details.groupBy("uf", "regiao").agg(
        F.countDistinct("client_id").alias("clients"),
        F.coalesce(F.sum("total_value"), F.lit(0)).cast("decimal(33,3)").alias("total_value"),
    )


def orphan_positions(positions: DataFrame, clients: DataFrame) -> DataFrame:
    """Positions whose client has no current client row."""
    ids = clients.select(F.col("id").alias("clientId"))
    return positions.join(ids, "clientId", "left_anti").select("clientId", "symbol", "quantity")


POSTAL_CODE_PATTERN = r"^[0-9]{5}-[0-9]{3}\z"


def postal_enrichment_coverage(clients: DataFrame, postal: DataFrame) -> DataFrame:
    """Clients whose postal code finds no postal-code row: missing, malformed or unknown."""
    ceps = postal.select(F.col("cep").alias("postal_code"))
    unmatched = clients.select("id", "postal_code").join(ceps, "postal_code", "left_anti")
    reason = (
        F.when(F.col("postal_code").isNull(), "missing")
        .when(~F.col("postal_code").rlike(POSTAL_CODE_PATTERN), "malformed")
        .otherwise("unknown")
    )
    return unmatched.select("id", "postal_code", reason.alias("reason"))


def quote_staleness(positions: DataFrame, quotes: DataFrame, now: Column, max_age_minutes: int) -> DataFrame:
    """Held symbols whose quote is older than ``max_age`` (or missing), with holder counts."""
    held = positions.groupBy("symbol").agg(F.count("*").alias("holders"))
    q = quotes.select("symbol", "requestedAt")
    cutoff = now - F.make_interval(mins=F.lit(max_age_minutes))
    joined = held.join(q, "symbol", "left")
    return joined.where(F.col("requestedAt").isNull() | (F.col("requestedAt") < cutoff)).select(
        "symbol", "requestedAt", "holders"
    )



def client_profile(clients: DataFrame, addresses: DataFrame) -> DataFrame:
    """Every silver client with the address of its exact postal code (NULL when there is none)."""
    address = addresses.select(F.col("cep").alias("postal_code"), "logradouro", "bairro", "localidade", "uf", "estado", "regiao")
    return clients.join(address, "postal_code", "left").select(
        F.col("id").alias("client_id"), "name", "email", "phone", "doc_type", "doc_number", "account_type",
        "account_number", "inv_prof_type", "inv_prof_monthly_income", "inv_prof_patrimony", "inv_prof_objectives",
        "postal_code", "logradouro", "bairro", "localidade", "uf", "estado", "regiao", "updatetime",
    )


def value_change_by_cause(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per client, the change in value between two portfolios, split into price moves and changed holdings.

    A holding found in one portfolio only counts as quantity 0 at the same price in
    the other.  Holdings that lack a quantity or price are counted in ``unpriced``
    and left out of the sums.
    """
    columns = ["client_id", "stock_symbol", F.col("quantity").cast("decimal(11,0)").alias("q"), F.col("market_price").alias("p")]
    sides = before.select(F.lit(1).alias("side"), *columns).union(after.select(F.lit(2).alias("side"), *columns))
    holdings = sides.groupBy("client_id", "stock_symbol").agg(
        *(F.expr(f"max({c}) FILTER (WHERE side = {i})").alias(f"{c}{i}") for c in "qp" for i in (1, 2)),
        F.expr("bool_or(side = 1)").alias("in1"), F.expr("bool_or(side = 2)").alias("in2"),
    ).selectExpr(
        "client_id", "if(in1, q1, 0) AS q1", "if(in2, q2, 0) AS q2", "if(in1, p1, p2) AS p1", "if(in2, p2, p1) AS p2"
    )
    priced = "q1 IS NOT NULL AND q2 IS NOT NULL AND p1 IS NOT NULL AND p2 IS NOT NULL"
    sums = {
        "value_before": "q1 * p1", "value_after": "q2 * p2",
        "price_effect": "q1 * (p2 - p1)", "holding_effect": "(q2 - q1) * p2",
    }
    return holdings.groupBy("client_id").agg(
        *(
            F.expr(f"cast(coalesce(sum({value}) FILTER (WHERE {priced}), 0) AS decimal(33,3))").alias(name)
            for name, value in sums.items()
        ),
        F.expr(f"count_if(NOT ({priced}))").alias("unpriced"),
    )


def implied_trades(decoded: DataFrame, quotes: DataFrame) -> DataFrame:
    """What each client bought (positive) or sold, priced at the newest quote known at that moment.

    ``decoded`` holds typed position messages, ``quotes`` typed quote rows.  Prices are
    looked up within the hour of the trade, and from the last quoted hour before it
    where that hour has none yet, so a symbol that everyone trades is spread over tasks.
    """
    held = latest_per_key(
        decoded.dropna(subset=["symbol", "clientId", "quantity", "ts"]),
        ["clientId", "symbol", "ts"],
        newest_first("SequenceNumber"),
    )
    trades = held.withColumn(
        "previous_quantity", F.expr("lag(quantity, 1, 0) OVER (PARTITION BY clientId, symbol ORDER BY ts)")
    ).where("quantity != previous_quantity")
    prices = quotes.where("regularMarketPrice IS NOT NULL AND requestedAt IS NOT NULL").select(
        "symbol", F.col("requestedAt").alias("ts"), "page_id", "result_index",
        F.col("regularMarketPrice").cast("decimal(23,3)").alias("quoted"),
    )
    events = (
        trades.select("SequenceNumber", "clientId", "symbol", "ts", "previous_quantity", "quantity")
        .unionByName(prices, allowMissingColumns=True)
        .withColumn("hour", F.date_trunc("hour", "ts"))
    )
    # Quotes of the same instant come first: a trade has no page and sorts last.
    order = "ORDER BY ts, page_id NULLS LAST, result_index"
    in_hour = events.withColumn(
        "price", F.expr(f"last_value(quoted) IGNORE NULLS OVER (PARTITION BY symbol, hour {order} ROWS UNBOUNDED PRECEDING)")
    ).where("SequenceNumber IS NOT NULL")
    hours = events.groupBy("symbol", "hour").agg(
        F.expr("max(struct(ts, page_id, result_index, quoted)) FILTER (WHERE quoted IS NOT NULL)").alias("closing")
    ).selectExpr(
        "symbol", "hour",
        "last_value(closing.quoted) IGNORE NULLS OVER "
        "(PARTITION BY symbol ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier",
    )
    traded = F.col("quantity").cast("long") - F.col("previous_quantity")
    return (
        in_hour.join(hours, ["symbol", "hour"])
        .withColumn("price", F.coalesce("price", "earlier"))
        .select(
            "SequenceNumber", "clientId", "symbol", "ts", "previous_quantity", "quantity", traded.alias("traded"), "price",
            (traded.cast("decimal(11,0)") * F.col("price")).cast("decimal(33,3)").alias("traded_value"),
        )
    )


def customer_groups(clients: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Per client, the least client id among the accounts of the same person, and their number.

    Accounts belong together if they share type and number of a document, or both e-mail and phone.
    Numbers compare by their digits, e-mails without case and outer spaces; missing or empty values
    link nobody.  ``store`` keeps intermediate tables, which hold ids only.
    """
    digits = {c: F.regexp_replace(c, "[^0-9]", "") for c in ("doc_number", "phone")}
    document = [F.col("doc_type"), digits["doc_number"]]
    contact = [F.lower(F.trim("email")), digits["phone"]]

    def value(kind: str, parts: list[Column]) -> Column:
        # to_json keeps the parts apart; the digest keeps rows that are shuffled short.
        whole = (parts[0] != "") & (parts[1] != "")
        return F.when(whole, F.sha2(F.to_json(F.array(F.lit(kind), *parts)), 256))

    values = clients.select("id", F.explode(F.array(value("document", document), value("contact", contact))).alias("value"))
    groups = linked_groups(shared_value_links(values.where("value IS NOT NULL")), store)
    customers = clients.select("id").join(groups, "id", "left").select("id", F.coalesce("root", "id").alias("customer_id"))
    sizes = customers.groupBy("customer_id").agg(F.count("*").alias("accounts"))
    return customers.join(sizes, "customer_id").select("id", "customer_id", "accounts")
