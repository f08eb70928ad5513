"""Reference SQL (DuckDB dialect) stating what each job returns.

The tests run these statements over the same input tables, registered as
views under their names, and compare the rows with the Spark jobs.  They
restate the rules independently of the library: the typing patterns, the
newest-row choice, the quality rules of the shipped rule catalog and the
masks.  Only jobs whose result SQL can state exactly have an entry.
"""

from __future__ import annotations

# Text accepted by the safe casts (same rules as tidemark.functions.casting).
INT_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
TIMESTAMP_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)
RUN_TIME = "TIMESTAMP '2024-04-04 00:00:00'"


def as_int(x: str) -> str:
    return f"CASE WHEN regexp_matches(trim({x}), '{INT_TEXT}') THEN TRY_CAST(trim({x}) AS INTEGER) END"


def as_decimal(x: str, p: int, s: int) -> str:
    return f"CASE WHEN regexp_matches(trim({x}), '{DECIMAL_TEXT}') THEN TRY_CAST(trim({x}) AS DECIMAL({p},{s})) END"


def as_timestamp(x: str) -> str:
    t = f"regexp_replace(trim({x}), '([.][0-9]{{6}})[0-9]+', '\\1')"
    zoned = f"regexp_matches(trim({x}), '(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)\\z') AND regexp_matches(trim({x}), '[T ]')"
    return (
        f"CASE WHEN NOT regexp_matches(trim({x}), '{TIMESTAMP_TEXT}') THEN NULL "
        f"WHEN {zoned} THEN TRY_CAST({t} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' "
        f"ELSE TRY_CAST({t} AS TIMESTAMP) END"
    )


def mask_email(x: str) -> str:
    p = f"(length({x}) - strpos(reverse({x}), '@') + 1)"
    return (
        f"CASE WHEN strpos(reverse({x}), '@') > 0 AND {p} >= 4 "
        f"THEN left({x}, 1) || repeat('*', {p} - 3) || substr({x}, {p} - 1) ELSE {x} END"
    )


def mask_phone(x: str) -> str:
    return f"CASE WHEN length({x}) >= 3 THEN left({x}, 1) || repeat('*', length({x}) - 2) || right({x}, 1) ELSE {x} END"


def mask_generic(x: str) -> str:
    return (
        f"regexp_replace(regexp_replace(regexp_replace({x}, '\\p{{Lu}}', 'X', 'g'), "
        f"'\\p{{Ll}}', 'x', 'g'), '\\p{{Nd}}', 'n', 'g')"
    )


def json_object(x: str) -> str:
    return f"CASE WHEN json_valid({x}) AND json_type({x}) = 'OBJECT' THEN {x} END"


QUOTE_FIELDS = (
    "currency", "shortName", "longName", "regularMarketChange", "regularMarketChangePercent",
    "regularMarketTime", "regularMarketPrice", "regularMarketDayHigh", "regularMarketDayRange",
    "regularMarketDayLow", "regularMarketVolume", "regularMarketPreviousClose", "regularMarketOpen",
    "fiftyTwoWeekRange", "fiftyTwoWeekLow", "fiftyTwoWeekHigh", "symbol", "priceEarnings",
    "earningsPerShare", "logourl",
)
QUOTE_DECIMALS = {
    "regularMarketChange": (23, 3), "regularMarketChangePercent": (6, 3), "regularMarketPrice": (23, 3),
    "regularMarketDayHigh": (23, 3), "regularMarketDayLow": (23, 3), "regularMarketVolume": (23, 3),
    "regularMarketPreviousClose": (23, 3), "regularMarketOpen": (23, 3), "fiftyTwoWeekLow": (23, 3),
    "fiftyTwoWeekHigh": (23, 3), "priceEarnings": (30, 3), "earningsPerShare": (30, 3),
}
SILVER_QUOTE_COLUMNS = (
    "symbol", "currency", "shortName", "longName", "regularMarketChange", "regularMarketChangePercent",
    "regularMarketTime", "regularMarketPrice", "regularMarketDayHigh", "regularMarketDayLow",
    "regularMarketVolume", "regularMarketPreviousClose", "regularMarketOpen", "fiftyTwoWeekLow",
    "fiftyTwoWeekHigh", "priceEarnings", "earningsPerShare", "requestedAt",
)
INVESTOR_TEXT = (
    "id", "name", "email", "phone", "postal_code", "doc_number", "doc_type", "account_number",
    "account_type", "inv_prof_type", "inv_prof_monthly_income", "inv_prof_patrimony",
    "inv_prof_objectives", "updatetime",
)
POSTAL_TEXT = (
    "cep", "logradouro", "complemento", "unidade", "bairro", "localidade", "uf", "estado", "regiao",
    "ibge", "gia", "ddd", "siafi", "requestedAt",
)

# Bronze position messages: envelope key, capture date and the body's text fields.
BRONZE_ORDERS = f"""
pm_text AS (
  SELECT SequenceNumber, EnqueuedTimeUtc, dat_ref_carga, try(decode(Body)) AS _txt FROM position_messages
), pm_json AS (
  SELECT *, {json_object('_txt')} AS _j FROM pm_text
), bronze_orders AS (
  SELECT SequenceNumber, EnqueuedTimeUtc, dat_ref_carga, _j IS NOT NULL AS body_ok,
         json_extract_string(_j, '$.symbol') AS symbol,
         json_extract_string(_j, '$.clientId') AS clientId,
         json_extract_string(_j, '$.quantity') AS quantity,
         json_extract_string(_j, '$.timestamp') AS "timestamp"
  FROM pm_json
), typed_orders AS (
  SELECT SequenceNumber, symbol, {as_int('clientId')} AS clientId, {as_int('quantity')} AS quantity,
         {as_timestamp('"timestamp"')} AS "timestamp", dat_ref_carga
  FROM bronze_orders
)"""

# Silver positions: newest per (typed client, symbol), then the active rules of silver.orders.
def rest_desc(cols: tuple[str, ...], used: tuple[str, ...]) -> str:
    """Remaining columns as a final tie-break, greatest first, NULLs last."""
    return "".join(f", {c} DESC NULLS LAST" for c in cols if c.strip('"') not in used)


ORDERS_REST = rest_desc(('quantity',), ())
QUOTES_REST = rest_desc(SILVER_QUOTE_COLUMNS, ("symbol", "requestedAt"))
CLIENTS_REST = rest_desc(
    ("name", "email", "phone", "postal_code", "doc_number", "doc_type", "account_number", "account_type",
     "inv_prof_type", "inv_prof_monthly_income", "inv_prof_patrimony", "inv_prof_objectives"), ())
CEPS_REST = rest_desc(POSTAL_TEXT[1:] , ("requestedAt",))

ORDERS_RULES = (
    "coalesce((clientId IS NOT NULL) AND (symbol IS NOT NULL AND trim(symbol) <> '') "
    "AND (\"timestamp\" IS NOT NULL) AND (quantity IS NULL OR quantity >= 0), false)"
)
SILVER_ORDERS = f"""{BRONZE_ORDERS},
kept_orders AS (
  SELECT * FROM typed_orders
  QUALIFY row_number() OVER (PARTITION BY clientId, symbol
                             ORDER BY "timestamp" DESC NULLS LAST, SequenceNumber DESC{ORDERS_REST}) = 1
), silver_orders AS (
  SELECT SequenceNumber, symbol, clientId, quantity, "timestamp" FROM kept_orders WHERE {ORDERS_RULES}
)"""

# Landed quote rows: one per results element of successful pages.
LANDED_QUOTES = f"""
qp AS (
  SELECT page_id, fetched_at, {json_object('body')} AS _j FROM quote_pages WHERE http_status = 200
), qidx AS (
  SELECT page_id, fetched_at, _j, unnest(range(CAST(json_array_length(_j, '$.results') AS BIGINT))) AS result_index
  FROM qp WHERE _j IS NOT NULL AND json_type(_j, '$.results') = 'ARRAY'
), qitems AS (
  SELECT page_id, fetched_at, result_index, json_extract_string(_j, '$.requestedAt') AS requestedAt,
         json_extract_string(_j, '$.took') AS took,
         json_extract(_j, '$.results[' || result_index || ']') AS _it
  FROM qidx
), landed_quotes AS (
  SELECT page_id, result_index, {", ".join(f"json_extract_string(_it, '$.{f}') AS {f}" for f in QUOTE_FIELDS)},
         requestedAt, took, fetched_at
  FROM qitems
)"""

QUOTES_RULES = "coalesce((requestedAt IS NOT NULL) AND (symbol IS NOT NULL AND trim(symbol) <> ''), false)"
SILVER_QUOTES = f"""{LANDED_QUOTES},
typed_quotes AS (
  SELECT page_id, result_index, symbol, currency, shortName, longName,
         {", ".join(f"{as_decimal(c, p, s)} AS {c}" for c, (p, s) in QUOTE_DECIMALS.items())},
         {as_timestamp('regularMarketTime')} AS regularMarketTime,
         {as_timestamp('requestedAt')} AS requestedAt, fetched_at
  FROM landed_quotes
), kept_quotes AS (
  SELECT * FROM typed_quotes
  QUALIFY row_number() OVER (PARTITION BY symbol
                             ORDER BY requestedAt DESC NULLS LAST, page_id DESC, result_index DESC{QUOTES_REST}) = 1
), silver_quotes AS (
  SELECT {", ".join(SILVER_QUOTE_COLUMNS)} FROM kept_quotes WHERE {QUOTES_RULES}
)"""

CLIENTS_RULES = (
    "coalesce((id IS NOT NULL) AND (name IS NOT NULL AND trim(name) <> '') AND (updatetime IS NOT NULL) "
    "AND (inv_prof_monthly_income >= 0), false)"
)
SILVER_CLIENTS = f"""
typed_clients AS (
  SELECT {as_int('id')} AS id, name, email, phone, postal_code, doc_number, doc_type, account_number,
         account_type, inv_prof_type,
         {as_decimal('inv_prof_monthly_income', 23, 3)} AS inv_prof_monthly_income,
         {as_decimal('inv_prof_patrimony', 23, 3)} AS inv_prof_patrimony,
         inv_prof_objectives, {as_timestamp('updatetime')} AS updatetime,
         {as_timestamp('ingestion_time')} AS ingestion_time, source_file AS raw_input_file_name
  FROM investor_rows
), kept_clients AS (
  SELECT * FROM typed_clients
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updatetime DESC NULLS LAST,
                             ingestion_time DESC NULLS LAST, raw_input_file_name DESC NULLS LAST{CLIENTS_REST}) = 1
), masked_clients AS (
  SELECT id, name, {mask_email('email')} AS email, {mask_phone('phone')} AS phone, postal_code,
         md5(doc_number) AS doc_number, doc_type, {mask_generic('account_number')} AS account_number,
         '[REDACTED]' AS account_type, inv_prof_type, inv_prof_monthly_income, inv_prof_patrimony,
         inv_prof_objectives, updatetime, ingestion_time, raw_input_file_name,
         {CLIENTS_RULES} AS _passed
  FROM kept_clients
), silver_clients AS (
  SELECT * EXCLUDE (_passed) FROM masked_clients WHERE _passed
)"""

CEPS_RULES = "coalesce((cep IS NOT NULL) AND (len(cep) = 9) AND (requestedAt IS NOT NULL), false)"
SILVER_CEPS = f"""
typed_ceps AS (
  SELECT cep, logradouro, complemento, unidade, bairro, localidade, uf, estado, regiao,
         {as_int('ibge')} AS ibge, {as_int('gia')} AS gia, {as_int('ddd')} AS ddd, {as_int('siafi')} AS siafi,
         {as_timestamp('requestedAt')} AS requestedAt, {as_timestamp('ingestion_time')} AS ingestion_time,
         source_file AS raw_input_file_name
  FROM postal_rows
), kept_ceps AS (
  SELECT * FROM typed_ceps
  QUALIFY row_number() OVER (PARTITION BY cep ORDER BY requestedAt DESC NULLS LAST,
                             ingestion_time DESC NULLS LAST, raw_input_file_name DESC NULLS LAST{CEPS_REST}) = 1
), silver_ceps AS (
  SELECT * FROM kept_ceps WHERE {CEPS_RULES}
)"""

GOLD = f"""{SILVER_ORDERS},{SILVER_QUOTES},
gold AS (
  SELECT o.clientId AS client_id, o.symbol AS stock_symbol, q.longName AS stock_name, o.quantity,
         CAST(q.regularMarketPrice AS DECIMAL(23,3)) AS market_price,
         TRY_CAST(CAST(o.quantity AS DECIMAL(10,0)) * q.regularMarketPrice AS DECIMAL(23,3)) AS total_value
  FROM silver_orders o LEFT JOIN silver_quotes q ON o.symbol = q.symbol
)"""

CLIENT_PORTFOLIO = f"WITH {GOLD} SELECT * FROM gold"
SILVER_POSITIONS = f"WITH {SILVER_ORDERS} SELECT * FROM silver_orders"
SILVER_QUOTES_RESULT = f"WITH {SILVER_QUOTES} SELECT * FROM silver_quotes"
SILVER_INVESTORS = f"WITH {SILVER_CLIENTS} SELECT * FROM silver_clients"
SILVER_POSTAL_CODES = f"WITH {SILVER_CEPS} SELECT * FROM silver_ceps"

POSITIONS_WITH_QUOTES = f"""WITH {SILVER_ORDERS},{SILVER_QUOTES}
SELECT o.clientId, o.symbol, o.quantity, q.longName, q.regularMarketPrice, q.requestedAt
FROM silver_orders o LEFT JOIN silver_quotes q ON o.symbol = q.symbol"""

UNQUOTED_POSITIONS = f"""WITH {SILVER_ORDERS},{SILVER_QUOTES}
SELECT clientId, symbol, quantity, "timestamp" FROM silver_orders
WHERE symbol NOT IN (SELECT symbol FROM silver_quotes)"""

LAST_REFRESH = 1711756800
QUOTES_TO_HOLDERS = f"""WITH {SILVER_ORDERS},{SILVER_QUOTES}
SELECT q.symbol, q.longName, q.regularMarketPrice, o.clientId, o.quantity
FROM silver_quotes q JOIN silver_orders o ON q.symbol = o.symbol
WHERE floor(epoch(q.requestedAt)) > {LAST_REFRESH} - 30"""

CHANGED_POSITIONS_SINCE = f"""WITH {SILVER_ORDERS},{SILVER_QUOTES}
SELECT o.clientId, o.symbol, o.quantity, o."timestamp", q.longName, q.regularMarketPrice
FROM silver_orders o LEFT JOIN silver_quotes q ON o.symbol = q.symbol
WHERE floor(epoch(o."timestamp")) > {LAST_REFRESH} - 30"""

CLIENT_TOTAL_VALUE = f"""WITH {GOLD}
SELECT client_id, count(*) AS holdings, count(total_value) AS priced,
       CAST(sum(total_value) AS DECIMAL(33,3)) AS total_value
FROM gold GROUP BY client_id"""

SYMBOL_EXPOSURE = f"""WITH {GOLD}
SELECT stock_symbol, count(*) FILTER (WHERE quantity > 0) AS holders, CAST(sum(quantity) AS BIGINT) AS shares,
       CAST(sum(total_value) AS DECIMAL(33,3)) AS total_value
FROM gold GROUP BY stock_symbol"""

DETAILS = f"""{GOLD},{SILVER_CLIENTS},{SILVER_CEPS},
details AS (
  SELECT g.client_id, g.stock_symbol, g.total_value, c.name, c.inv_prof_type, c.postal_code, p.localidade, p.uf, p.regiao
  FROM gold g LEFT JOIN silver_clients c ON g.client_id = c.id LEFT JOIN silver_ceps p ON c.postal_code = p.cep
)"""

PORTFOLIO_WITH_CLIENT_DETAILS = f"""WITH {DETAILS}
SELECT client_id, stock_symbol, total_value, name, inv_prof_type, postal_code, localidade, uf FROM details"""

PORTFOLIO_VALUE_BY_STATE = f"""WITH {DETAILS}
SELECT uf, regiao, count(DISTINCT client_id) AS clients,
       CAST(coalesce(sum(total_value), 0) AS DECIMAL(33,3)) AS total_value
FROM details GROUP BY uf, regiao"""

ORPHAN_POSITIONS = f"""WITH {SILVER_ORDERS},{SILVER_CLIENTS}
SELECT clientId, symbol, quantity FROM silver_orders o
WHERE NOT EXISTS (SELECT 1 FROM silver_clients c WHERE c.id = o.clientId)"""

POSTAL_ENRICHMENT_COVERAGE = f"""WITH {SILVER_CLIENTS},{SILVER_CEPS}
SELECT id, postal_code,
       CASE WHEN postal_code IS NULL THEN 'missing'
            WHEN NOT regexp_matches(postal_code, '^[0-9]{{5}}-[0-9]{{3}}\\z') THEN 'malformed'
            ELSE 'unknown' END AS reason
FROM silver_clients c
WHERE NOT EXISTS (SELECT 1 FROM silver_ceps p WHERE p.cep = c.postal_code)"""

QUOTE_STALENESS = f"""WITH {SILVER_ORDERS},{SILVER_QUOTES}
SELECT o.symbol, q.requestedAt, count(*) AS holders
FROM silver_orders o LEFT JOIN silver_quotes q ON o.symbol = q.symbol
GROUP BY o.symbol, q.requestedAt
HAVING q.requestedAt IS NULL OR q.requestedAt < {RUN_TIME} - INTERVAL 15 MINUTE"""

CLIENT_PROFILE = f"""WITH {SILVER_CLIENTS},{SILVER_CEPS}
SELECT c.id AS client_id, c.name, c.email, c.phone, c.doc_type, c.doc_number, c.account_type, c.account_number,
       c.inv_prof_type, c.inv_prof_monthly_income, c.inv_prof_patrimony, c.inv_prof_objectives, c.postal_code,
       p.logradouro, p.bairro, p.localidade, p.uf, p.estado, p.regiao, c.updatetime
FROM silver_clients c LEFT JOIN silver_ceps p ON p.cep = c.postal_code"""


def opening_gold(day: str) -> str:
    return f"""(WITH quote_pages AS (SELECT * FROM main.quote_pages WHERE fetched_at < '{day}'),
position_messages AS (SELECT * FROM main.position_messages WHERE dat_ref_carga < '{day}'),{GOLD}
SELECT client_id, stock_symbol, CAST(quantity AS HUGEINT) AS q, market_price AS p FROM gold)"""


VALUE_CHANGE_BY_CAUSE = f"""WITH held AS (
  SELECT coalesce(a.client_id, b.client_id) AS client_id,
         CASE WHEN a.client_id IS NULL THEN 0 ELSE a.q END AS q1, CASE WHEN b.client_id IS NULL THEN 0 ELSE b.q END AS q2,
         CASE WHEN a.client_id IS NULL THEN b.p ELSE a.p END AS p1, CASE WHEN b.client_id IS NULL THEN a.p ELSE b.p END AS p2
  FROM {opening_gold('2024-03-11')} a FULL JOIN {opening_gold('2024-03-21')} b
    ON a.client_id = b.client_id AND a.stock_symbol = b.stock_symbol
), priced AS (
  SELECT client_id, CAST(q1 AS DECIMAL(11,0)) AS q1, CAST(q2 AS DECIMAL(11,0)) AS q2, p1, p2,
         q1 + q2 IS NOT NULL AND p1 + p2 IS NOT NULL AS ok FROM held
)
SELECT client_id, coalesce(sum(q1 * p1) FILTER (ok), 0)::DECIMAL(33,3), coalesce(sum(q2 * p2) FILTER (ok), 0)::DECIMAL(33,3),
       coalesce(sum(q1 * (p2 - p1)) FILTER (ok), 0)::DECIMAL(33,3),
       coalesce(sum((q2 - q1) * p2) FILTER (ok), 0)::DECIMAL(33,3), count(*) FILTER (NOT ok)
FROM priced GROUP BY client_id"""

QUOTE_HISTORY_AS_OF = f"""WITH quote_pages AS (
  SELECT * FROM main.quote_pages WHERE fetched_at <= '2024-03-15 12:00:00'
),{SILVER_QUOTES} SELECT * FROM silver_quotes"""

QUALITY_GATE_COUNTS = f"""WITH {SILVER_ORDERS},{SILVER_QUOTES},{SILVER_CLIENTS},{SILVER_CEPS}
SELECT 'silver.ceps' AS target_table, count(*) AS gate_input,
       count(*) FILTER (WHERE {CEPS_RULES}) AS passed, count(*) FILTER (WHERE NOT {CEPS_RULES}) AS rejected
FROM kept_ceps
UNION ALL
SELECT 'silver.clients', count(*), count(*) FILTER (WHERE _passed), count(*) FILTER (WHERE NOT _passed) FROM masked_clients
UNION ALL
SELECT 'silver.orders', count(*), count(*) FILTER (WHERE {ORDERS_RULES}), count(*) FILTER (WHERE NOT {ORDERS_RULES})
FROM kept_orders
UNION ALL
SELECT 'silver.stockquotes', count(*), count(*) FILTER (WHERE {QUOTES_RULES}), count(*) FILTER (WHERE NOT {QUOTES_RULES})
FROM kept_quotes"""

REFERENCE_QUERIES: dict[str, str] = {
    "client_portfolio": CLIENT_PORTFOLIO,
    "client_profile": CLIENT_PROFILE,
    "value_change_by_cause": VALUE_CHANGE_BY_CAUSE,
    "quote_history_as_of": QUOTE_HISTORY_AS_OF,
    "silver_positions": SILVER_POSITIONS,
    "silver_quotes": SILVER_QUOTES_RESULT,
    "silver_investors": SILVER_INVESTORS,
    "silver_postal_codes": SILVER_POSTAL_CODES,
    "positions_with_quotes": POSITIONS_WITH_QUOTES,
    "unquoted_positions": UNQUOTED_POSITIONS,
    "quotes_to_holders": QUOTES_TO_HOLDERS,
    "changed_positions_since": CHANGED_POSITIONS_SINCE,
    "client_total_value": CLIENT_TOTAL_VALUE,
    "symbol_exposure": SYMBOL_EXPOSURE,
    "portfolio_with_client_details": PORTFOLIO_WITH_CLIENT_DETAILS,
    "portfolio_value_by_state": PORTFOLIO_VALUE_BY_STATE,
    "orphan_positions": ORPHAN_POSITIONS,
    "postal_enrichment_coverage": POSTAL_ENRICHMENT_COVERAGE,
    "quote_staleness": QUOTE_STALENESS,
    "quality_gate_counts": QUALITY_GATE_COUNTS,
}

PORTFOLIO_REFRESH = CLIENT_PORTFOLIO

AUDIT = """
audit AS (
  SELECT table_name, version, committed_at AT TIME ZONE 'UTC' AS committed_at, operation, num_output_rows
  FROM load_audit
)"""

RECENT = f"""{AUDIT},
recent AS (
  SELECT * FROM audit QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY version DESC) <= 500
), writes AS (
  SELECT table_name, max(committed_at) AS last_write FROM recent
  WHERE operation IN ('WRITE', 'MERGE', 'UPDATE', 'INSERT', 'STREAMING UPDATE') AND num_output_rows > 0
  GROUP BY table_name
)"""

RECENT_LOADS = f"WITH {RECENT} SELECT table_name, version, committed_at, operation, num_output_rows FROM recent"
LAST_DATA_WRITE = f"WITH {RECENT} SELECT * FROM writes"
FIRST_LOAD = f"""WITH {AUDIT}
SELECT table_name, min(version) AS first_version, arg_min(committed_at, version) AS first_committed_at
FROM audit GROUP BY table_name"""
LOAD_AUDIT_SUMMARY = f"""WITH {AUDIT}
SELECT table_name, CAST(committed_at AS DATE) AS day, count(*) AS commits,
       count(*) FILTER (WHERE num_output_rows = 0) AS empty_commits,
       CAST(coalesce(sum(num_output_rows), 0) AS BIGINT) AS rows_written, max(committed_at) AS last_commit
FROM audit GROUP BY ALL"""

STEPS = f"""{RECENT},
step_tables AS (
  SELECT flow_name, sequence, step_name, max_delay_seconds, unnest(CASE WHEN len(tables) = 0 THEN [NULL] ELSE tables END) AS table_name
  FROM flow_steps
), steps AS (
  SELECT s.flow_name, s.sequence, s.step_name, s.max_delay_seconds, max(w.last_write) AS step_time
  FROM step_tables s LEFT JOIN writes w ON s.table_name = w.table_name
  GROUP BY ALL
)"""
STEP_LAST_WRITE = f"WITH {STEPS} SELECT flow_name, sequence, step_name, step_time FROM steps"


def _seconds(later: str, earlier: str) -> str:
    return f"CAST(trunc((epoch_us({later}) - epoch_us({earlier})) / 1000000) AS BIGINT)"


FLOW_LAG_CTE = f"""{STEPS},
lagged AS (
  SELECT *, lag(step_time) OVER (PARTITION BY flow_name ORDER BY sequence) AS prev,
         row_number() OVER (PARTITION BY flow_name ORDER BY sequence) = 1 AS is_first
  FROM steps
), lags AS (
  SELECT flow_name, sequence, step_name, step_time,
         CASE WHEN NOT is_first THEN {_seconds('step_time', 'prev')} END AS lag_seconds,
         coalesce(NOT is_first AND {_seconds('step_time', 'prev')} > max_delay_seconds, false) AS late,
         coalesce(NOT is_first AND prev IS NOT NULL AND (step_time IS NULL OR prev > step_time)
                  AND {_seconds(RUN_TIME, 'prev')} > max_delay_seconds, false) AS stalled
  FROM lagged
)"""
FLOW_LAG = f"WITH {FLOW_LAG_CTE} SELECT * FROM lags"
FLOW_ALERTS = f"""WITH {FLOW_LAG_CTE}
SELECT flow_name, string_agg(step_name, ' | ' ORDER BY sequence) AS late_steps,
       upper('monitor_data_flow_' || flow_name) || '_' || CAST(epoch({RUN_TIME})::BIGINT AS VARCHAR) AS id_message,
       'monitor_data_flow_' || flow_name AS origin,
       'Flow ''' || flow_name || ''' has late steps: ' ||
         string_agg(step_name || ' (' || CAST(lag_seconds AS VARCHAR) || ' s behind)', ' | ' ORDER BY sequence) AS message,
       {RUN_TIME} AS "timestamp"
FROM lags WHERE late GROUP BY flow_name"""

FRESHNESS_CTE = f"""{AUDIT},
last_mod AS (SELECT table_name, max(committed_at) AS last_modified FROM audit GROUP BY table_name),
fresh AS (
  SELECT l.table_name, m.last_modified,
         {RUN_TIME} - CASE lower(trim(l.unit))
            WHEN 'seconds' THEN to_seconds(l.amount) WHEN 'minutes' THEN to_minutes(l.amount)
            WHEN 'hours' THEN to_hours(l.amount) WHEN 'days' THEN to_days(l.amount)
            WHEN 'months' THEN to_months(l.amount) END AS cutoff,
         CAST(l.amount AS VARCHAR) || ' ' || l.unit AS limit_label
  FROM freshness_limits l LEFT JOIN last_mod m ON l.table_name = m.table_name
)"""
TABLE_FRESHNESS = f"""WITH {FRESHNESS_CTE}
SELECT table_name, last_modified, cutoff, last_modified < cutoff AS delayed, limit_label FROM fresh"""
FRESHNESS_ALERTS = f"""WITH {FRESHNESS_CTE}
SELECT 'MONITOR_LAST_REFRESH_' || CAST(epoch({RUN_TIME})::BIGINT AS VARCHAR) AS id_message,
       'monitor_last_refresh' AS origin, table_name,
       'Table ''' || table_name || ''' was last modified at ' || strftime(last_modified, '%Y-%m-%d %H:%M:%S')
         || ', older than its limit of ' || limit_label AS message,
       {RUN_TIME} AS "timestamp"
FROM fresh WHERE last_modified < cutoff"""


def _align(ts: str, m: int) -> str:
    shifted = f"date_trunc('minute', {ts} + INTERVAL {m} MINUTE)"
    return f"({shifted} + to_minutes(CAST(({m} - minute({shifted}) % {m}) % {m} AS INTEGER)))"


SNAPSHOT_GRID = f"""WITH {AUDIT},
bounds AS (
  SELECT table_name, arg_min(committed_at, version) AS first_at, max(committed_at) AS last_at FROM audit GROUP BY table_name
), aligned AS (SELECT table_name, {_align('first_at', 2)} AS start_at, last_at FROM bounds)
SELECT table_name, unnest(generate_series(start_at, last_at, INTERVAL 2 MINUTE)) AS snapshot_timestamp
FROM aligned WHERE start_at <= last_at"""

PROGRESS_UPSERT = f"""WITH {AUDIT}
SELECT split_part(table_name, '.', 1) AS param_group, table_name AS param_name,
       CAST(version AS VARCHAR) AS param_value, committed_at AS update_ts
FROM audit
QUALIFY row_number() OVER (PARTITION BY split_part(table_name, '.', 1), table_name
                           ORDER BY committed_at DESC, version DESC) = 1"""

ADVANCE_CLIENT_WATERMARK = f"""WITH loads AS (
  SELECT ingestion_time AS _text, count(*) AS rows_in_load, max({as_timestamp('updatetime')}) AS load_mark
  FROM investor_rows GROUP BY ingestion_time
), parsed AS (
  SELECT {as_timestamp('_text')} AS ingestion_time, rows_in_load, load_mark FROM loads
)
SELECT ingestion_time, rows_in_load, load_mark,
       greatest(TIMESTAMP '1970-01-01 00:00:00',
                coalesce(max(load_mark) OVER (ORDER BY ingestion_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                         TIMESTAMP '1970-01-01 00:00:00')) AS watermark
FROM parsed WHERE ingestion_time IS NOT NULL"""

RESOLVED = """
resolved AS (
  SELECT DISTINCT t.id_tbl_qlty, upper(t.target_tbl_schm || '.' || t.target_tbl_nm) AS target_name, r.id_stmt, r.stmt
  FROM quality_links l
  JOIN quality_targets t ON l.id_tbl_qlty = t.id_tbl_qlty AND t.active
  JOIN quality_rules r ON l.id_stmt = r.id_stmt AND r.active
)"""
RESOLVE_QUALITY_RULES = f"WITH {RESOLVED} SELECT * FROM resolved"
COMPILE_RULE_SETS = f"""WITH {RESOLVED}
SELECT id_tbl_qlty, target_name, string_agg('(' || stmt || ')', ' and ' ORDER BY id_stmt) AS filter_stmt,
       CAST(count(*) AS INTEGER) AS rule_count
FROM resolved GROUP BY id_tbl_qlty, target_name"""

LOAD_GOVERNANCE_CATALOG = """SELECT table_name, protect_column, protect_operation, active,
       protect_operation IN ('MASK_EMAIL', 'MASK_PHONE', 'HASH', 'MASK_GENERIC', 'REDACTED') AS stored
FROM masking_policies"""

MASK_INVESTOR_PII = f"""WITH {SILVER_CLIENTS}
SELECT id, email, phone, doc_number, account_number, account_type, name FROM masked_clients"""

DECODED = f"""{BRONZE_ORDERS},
decoded AS (
  SELECT SequenceNumber, symbol, clientId AS clientId_text, quantity AS quantity_text, "timestamp" AS timestamp_text,
         {as_int('clientId')} AS clientId, {as_int('quantity')} AS quantity, {as_timestamp('"timestamp"')} AS ts,
         coalesce(body_ok, false) AS body_ok,
         try_strptime(EnqueuedTimeUtc, '%-m/%-d/%Y %-I:%M:%S %p') AS enqueued
  FROM bronze_orders
)"""
DECODE_POSITION_BODIES = f"WITH {DECODED} SELECT * EXCLUDE (enqueued) FROM decoded"
IMPLIED_TRADES = f"""WITH {DECODED},{SILVER_QUOTES},
held AS (
  SELECT SequenceNumber, clientId, symbol, ts, quantity FROM decoded
  WHERE symbol IS NOT NULL AND clientId IS NOT NULL AND quantity IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY clientId, symbol, ts ORDER BY SequenceNumber DESC) = 1
), steps AS (
  SELECT *, lag(quantity, 1, 0) OVER (PARTITION BY clientId, symbol ORDER BY ts) AS previous_quantity FROM held
), trades AS (
  SELECT s.*, (SELECT max(struct_pack(at := q.requestedAt, page := q.page_id, i := q.result_index, price := q.regularMarketPrice))
               FROM typed_quotes q WHERE q.symbol = s.symbol AND q.requestedAt <= s.ts AND q.regularMarketPrice IS NOT NULL).price
         AS price
  FROM steps s WHERE quantity <> previous_quantity
)
SELECT SequenceNumber, clientId, symbol, ts, previous_quantity, quantity,
       CAST(quantity AS BIGINT) - previous_quantity AS traded, price,
       CAST(CAST(CAST(quantity AS BIGINT) - previous_quantity AS DECIMAL(11,0)) * price AS DECIMAL(33,3)) AS traded_value
FROM trades"""
LATE_POSITION_MESSAGES = f"""WITH {DECODED},
once AS (SELECT * FROM decoded WHERE ts IS NOT NULL QUALIFY row_number() OVER (PARTITION BY SequenceNumber) = 1)
SELECT SequenceNumber, clientId, symbol, ts, enqueued, {_seconds('enqueued', 'ts')} AS delay_seconds
FROM once WHERE {_seconds('enqueued', 'ts')} > 30"""
DUPLICATE_DELIVERIES = """SELECT SequenceNumber, count(*) AS copies FROM position_messages
GROUP BY SequenceNumber HAVING count(*) > 1"""
POSITION_CHANGE_ACTIVITY = f"""WITH {DECODED},
once AS (SELECT * FROM decoded WHERE clientId IS NOT NULL AND ts IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY SequenceNumber) = 1)
SELECT clientId, CAST(ts AS DATE) AS day, count(*) AS messages, count(DISTINCT symbol) AS symbols
FROM once GROUP BY ALL"""


def _failures(feed: str, source: str, cols: dict[str, str]) -> str:
    parts = []
    for c, typed_sql in cols.items():
        parts.append(
            f"SELECT '{feed}' AS feed, '{c.strip(chr(34))}' AS column_name, count({c}) AS present, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({typed_sql}) IS NULL) AS failed FROM {source}"
        )
    return " UNION ALL ".join(parts)


CAST_FAILURE_REPORT = f"""WITH {BRONZE_ORDERS},{LANDED_QUOTES},
ceps_text AS (SELECT * FROM postal_rows), clients_text AS (SELECT * FROM investor_rows)
{_failures('ceps', 'ceps_text', {c: as_int(c) for c in ('ibge', 'gia', 'ddd', 'siafi')} | {'requestedAt': as_timestamp('requestedAt'), 'ingestion_time': as_timestamp('ingestion_time')})}
UNION ALL
{_failures('clients', 'clients_text', {'id': as_int('id'), 'inv_prof_monthly_income': as_decimal('inv_prof_monthly_income', 23, 3), 'inv_prof_patrimony': as_decimal('inv_prof_patrimony', 23, 3), 'updatetime': as_timestamp('updatetime'), 'ingestion_time': as_timestamp('ingestion_time')})}
UNION ALL
{_failures('orders', 'bronze_orders', {'clientId': as_int('clientId'), 'quantity': as_int('quantity'), '"timestamp"': as_timestamp('"timestamp"')})}
UNION ALL
{_failures('stockquotes', 'landed_quotes', {c: as_decimal(c, p, s) for c, (p, s) in QUOTE_DECIMALS.items()} | {'regularMarketTime': as_timestamp('regularMarketTime'), 'requestedAt': as_timestamp('requestedAt')})}
UNION ALL
SELECT 'stockquotes', 'ingestion_time', count(*), 0 FROM landed_quotes"""

DAILY_LAST_QUOTE = f"""WITH {SILVER_QUOTES},
rows AS (SELECT *, CAST(requestedAt AS DATE) AS day FROM typed_quotes
         WHERE requestedAt IS NOT NULL AND symbol IS NOT NULL AND trim(symbol) <> '')
SELECT symbol, day, requestedAt, regularMarketPrice, count(*) OVER (PARTITION BY symbol, day) AS quotes
FROM rows QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY requestedAt DESC, page_id DESC, result_index DESC) = 1"""

QUOTE_FETCH_ERRORS = f"""WITH pages AS (
  SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, http_status, {json_object('body')} AS _j FROM quote_pages
), classified AS (
  SELECT day,
         CASE WHEN http_status <> 200 THEN 'http_error'
              WHEN _j IS NULL OR json_type(_j, '$.results') IS DISTINCT FROM 'ARRAY' THEN 'bad_body'
              ELSE 'ok' END AS outcome, _j
  FROM pages
)
SELECT day, outcome, count(*) AS pages,
       CAST(sum(CASE WHEN outcome = 'ok' THEN json_array_length(_j, '$.results') ELSE 0 END) AS BIGINT) AS results
FROM classified GROUP BY day, outcome"""

BRONZE_FILE_LINEAGE = f"""SELECT 'bronze.clients' AS table_name, source_file AS raw_input_file_name, count(*) AS rows,
       min({as_timestamp('ingestion_time')}) AS first_ingestion, max({as_timestamp('ingestion_time')}) AS last_ingestion
FROM investor_rows GROUP BY source_file
UNION ALL
SELECT 'bronze.ceps', source_file, count(*), min({as_timestamp('ingestion_time')}), max({as_timestamp('ingestion_time')})
FROM postal_rows GROUP BY source_file"""

# Daily micro-batches: newest per (capture date, key), gated, then the greatest (event time, date) per key.
BATCHED_ORDERS = f"""{BRONZE_ORDERS},
day_kept AS (
  SELECT * FROM typed_orders
  QUALIFY row_number() OVER (PARTITION BY dat_ref_carga, clientId, symbol
                             ORDER BY "timestamp" DESC NULLS LAST, SequenceNumber DESC{ORDERS_REST}) = 1
), day_passed AS (SELECT * FROM day_kept WHERE {ORDERS_RULES})"""

SILVER_POSITIONS_BATCHED = f"""WITH {BATCHED_ORDERS}
SELECT SequenceNumber, symbol, clientId, quantity, "timestamp", dat_ref_carga FROM day_passed
QUALIFY row_number() OVER (PARTITION BY clientId, symbol ORDER BY "timestamp" DESC, dat_ref_carga DESC) = 1"""

AS_OF = "TIMESTAMP '2024-03-15 12:00:00'"
BATCHED_QUOTES = f"""{LANDED_QUOTES},
typed_quotes AS (
  SELECT page_id, result_index, symbol, longName, {as_decimal('regularMarketPrice', 23, 3)} AS regularMarketPrice,
         {as_timestamp('requestedAt')} AS requestedAt, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS quote_day
  FROM landed_quotes
), qday_passed AS (
  SELECT * FROM typed_quotes
  QUALIFY row_number() OVER (PARTITION BY quote_day, symbol
                             ORDER BY requestedAt DESC NULLS LAST, page_id DESC, result_index DESC) = 1
)"""
PORTFOLIO_AS_OF = f"""WITH {BATCHED_ORDERS},{BATCHED_QUOTES},
commit_day AS (
  SELECT max(dat_ref_carga) AS d FROM (SELECT DISTINCT dat_ref_carga FROM position_messages)
  WHERE CAST(dat_ref_carga + INTERVAL 1 DAY AS TIMESTAMP) <= {AS_OF}
), pos AS (
  SELECT * FROM day_passed WHERE dat_ref_carga <= (SELECT d FROM commit_day)
  QUALIFY row_number() OVER (PARTITION BY clientId, symbol ORDER BY "timestamp" DESC, dat_ref_carga DESC) = 1
), q AS (
  SELECT * FROM qday_passed WHERE {QUOTES_RULES} AND quote_day <= (SELECT d FROM commit_day)
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY requestedAt DESC, quote_day DESC) = 1
)
SELECT p.clientId AS client_id, p.symbol AS stock_symbol, q.longName AS stock_name, p.quantity,
       q.regularMarketPrice AS market_price,
       TRY_CAST(CAST(p.quantity AS DECIMAL(10,0)) * q.regularMarketPrice AS DECIMAL(23,3)) AS total_value
FROM pos p LEFT JOIN q ON p.symbol = q.symbol"""

# Gold after each daily commit, then spread over the grid instants that commit covers.
GOLD_STATES = f"""{BATCHED_ORDERS},{BATCHED_QUOTES},
days AS (SELECT DISTINCT dat_ref_carga AS day FROM position_messages),
pos_states AS (
  SELECT d.day, p.clientId, p.symbol, arg_max_null(p.quantity, (p."timestamp", p.dat_ref_carga)) AS quantity
  FROM days d JOIN day_passed p ON p.dat_ref_carga <= d.day GROUP BY ALL
), quote_states AS (
  SELECT d.day, q.symbol, arg_max_null(q.longName, (q.requestedAt, q.quote_day)) AS longName,
         arg_max_null(q.regularMarketPrice, (q.requestedAt, q.quote_day)) AS regularMarketPrice
  FROM days d JOIN (SELECT * FROM qday_passed WHERE {QUOTES_RULES}) q ON q.quote_day <= d.day GROUP BY ALL
), gold_states AS (
  SELECT p.day, p.clientId AS client_id, p.symbol AS stock_symbol, q.longName AS stock_name, p.quantity,
         q.regularMarketPrice AS market_price,
         TRY_CAST(CAST(p.quantity AS DECIMAL(10,0)) * q.regularMarketPrice AS DECIMAL(23,3)) AS total_value
  FROM pos_states p LEFT JOIN quote_states q ON p.day = q.day AND p.symbol = q.symbol
), commits AS (
  SELECT day, CAST(day + INTERVAL 1 DAY AS TIMESTAMP) AS committed_at FROM days
), grid AS (
  SELECT unnest(generate_series({_align('(SELECT min(committed_at) FROM commits)', 2)},
                                (SELECT max(committed_at) FROM commits), INTERVAL 2 MINUTE)) AS snapshot_timestamp
), instants AS (
  SELECT g.snapshot_timestamp, (SELECT max(day) FROM commits c WHERE c.committed_at <= g.snapshot_timestamp) AS day
  FROM grid g
)"""
PORTFOLIO_SNAPSHOTS = f"""WITH {GOLD_STATES}
SELECT i.snapshot_timestamp, CAST(i.snapshot_timestamp AS DATE) AS snapshot_date, g.client_id, g.stock_symbol,
       g.stock_name, g.quantity, g.market_price, g.total_value
FROM instants i JOIN gold_states g ON g.day = i.day"""
CLIENT_VALUE_HISTORY = f"""WITH {GOLD_STATES},
per_day AS (
  SELECT day, client_id, CAST(sum(total_value) AS DECIMAL(33,3)) AS total_value, count(*) AS positions,
         count(*) FILTER (WHERE total_value IS NULL) AS unpriced
  FROM gold_states GROUP BY ALL
)
SELECT i.snapshot_timestamp, p.client_id, p.total_value, p.positions, p.unpriced
FROM instants i JOIN per_day p ON p.day = i.day"""

QUARANTINE_SUMMARY = f"""WITH {SILVER_ORDERS},{SILVER_QUOTES},{SILVER_CLIENTS},{SILVER_CEPS},
failures AS (
  SELECT 'bronze.ceps' AS origin_table, unnest([
      CASE WHEN NOT coalesce(cep IS NOT NULL, false) THEN {{'id': 1, 'nm': 'cep_present'}} END,
      CASE WHEN NOT coalesce(len(cep) = 9, false) THEN {{'id': 2, 'nm': 'cep_nine_chars'}} END,
      CASE WHEN NOT coalesce(requestedAt IS NOT NULL, false) THEN {{'id': 5, 'nm': 'requested_at_parsed'}} END]) AS f
  FROM kept_ceps WHERE NOT {CEPS_RULES}
  UNION ALL
  SELECT 'bronze.clients', unnest([
      CASE WHEN NOT coalesce(id IS NOT NULL, false) THEN {{'id': 6, 'nm': 'id_present'}} END,
      CASE WHEN NOT coalesce(name IS NOT NULL AND trim(name) <> '', false) THEN {{'id': 7, 'nm': 'name_not_blank'}} END,
      CASE WHEN NOT coalesce(updatetime IS NOT NULL, false) THEN {{'id': 8, 'nm': 'updatetime_parsed'}} END,
      CASE WHEN NOT coalesce(inv_prof_monthly_income >= 0, false) THEN {{'id': 13, 'nm': 'income_not_negative'}} END])
  FROM kept_clients WHERE NOT {CLIENTS_RULES}
  UNION ALL
  SELECT 'bronze.orders', unnest([
      CASE WHEN NOT coalesce(clientId IS NOT NULL, false) THEN {{'id': 9, 'nm': 'client_present'}} END,
      CASE WHEN NOT coalesce(symbol IS NOT NULL AND trim(symbol) <> '', false) THEN {{'id': 10, 'nm': 'symbol_not_blank'}} END,
      CASE WHEN NOT coalesce("timestamp" IS NOT NULL, false) THEN {{'id': 11, 'nm': 'timestamp_parsed'}} END,
      CASE WHEN NOT coalesce(quantity IS NULL OR quantity >= 0, false) THEN {{'id': 12, 'nm': 'quantity_not_negative'}} END])
  FROM kept_orders WHERE NOT {ORDERS_RULES}
  UNION ALL
  SELECT 'bronze.stockquotes', unnest([
      CASE WHEN NOT coalesce(requestedAt IS NOT NULL, false) THEN {{'id': 5, 'nm': 'requested_at_parsed'}} END,
      CASE WHEN NOT coalesce(symbol IS NOT NULL AND trim(symbol) <> '', false) THEN {{'id': 10, 'nm': 'symbol_not_blank'}} END])
  FROM kept_quotes WHERE NOT {QUOTES_RULES}
), totals AS (
  SELECT 'bronze.ceps' AS origin_table, count(*) AS total_rejected FROM kept_ceps WHERE NOT {CEPS_RULES}
  UNION ALL SELECT 'bronze.clients', count(*) FROM kept_clients WHERE NOT {CLIENTS_RULES}
  UNION ALL SELECT 'bronze.orders', count(*) FROM kept_orders WHERE NOT {ORDERS_RULES}
  UNION ALL SELECT 'bronze.stockquotes', count(*) FROM kept_quotes WHERE NOT {QUOTES_RULES}
)
SELECT f.origin_table, CAST(f.f.id AS INTEGER) AS id_stmt, f.f.nm AS nm_stmt, count(*) AS rejected_rows, t.total_rejected
FROM failures f JOIN totals t ON f.origin_table = t.origin_table
WHERE f.f IS NOT NULL GROUP BY ALL"""

REFERENCE_QUERIES.update(
    {
        "portfolio_refresh": PORTFOLIO_REFRESH,
        "recent_loads": RECENT_LOADS,
        "last_data_write": LAST_DATA_WRITE,
        "first_load": FIRST_LOAD,
        "load_audit_summary": LOAD_AUDIT_SUMMARY,
        "step_last_write": STEP_LAST_WRITE,
        "flow_lag": FLOW_LAG,
        "flow_alerts": FLOW_ALERTS,
        "table_freshness": TABLE_FRESHNESS,
        "freshness_alerts": FRESHNESS_ALERTS,
        "snapshot_grid": SNAPSHOT_GRID,
        "progress_upsert": PROGRESS_UPSERT,
        "advance_client_watermark": ADVANCE_CLIENT_WATERMARK,
        "resolve_quality_rules": RESOLVE_QUALITY_RULES,
        "compile_rule_sets": COMPILE_RULE_SETS,
        "load_governance_catalog": LOAD_GOVERNANCE_CATALOG,
        "mask_investor_pii": MASK_INVESTOR_PII,
        "decode_position_bodies": DECODE_POSITION_BODIES,
        "implied_trades": IMPLIED_TRADES,
        "late_position_messages": LATE_POSITION_MESSAGES,
        "duplicate_deliveries": DUPLICATE_DELIVERIES,
        "position_change_activity": POSITION_CHANGE_ACTIVITY,
        "cast_failure_report": CAST_FAILURE_REPORT,
        "daily_last_quote": DAILY_LAST_QUOTE,
        "quote_fetch_errors": QUOTE_FETCH_ERRORS,
        "bronze_file_lineage": BRONZE_FILE_LINEAGE,
        "silver_positions_batched": SILVER_POSITIONS_BATCHED,
        "portfolio_as_of": PORTFOLIO_AS_OF,
        "quarantine_summary": QUARANTINE_SUMMARY,
    }
)

CAPTURE_POSITION_MESSAGES = """SELECT SequenceNumber, "Offset", EnqueuedTimeUtc, SystemProperties, Properties, Body,
       event_hub, topic, dat_ref_carga FROM position_messages"""

BRONZE_INVESTORS = f"""SELECT {", ".join(INVESTOR_TEXT)}, ingestion_time, source_file AS raw_input_file_name,
       {RUN_TIME} AS process_timestamp FROM investor_rows"""

BRONZE_POSTAL_CODES = f"""SELECT {", ".join(POSTAL_TEXT)}, ingestion_time, source_file AS raw_input_file_name,
       {RUN_TIME} AS process_timestamp FROM postal_rows"""

BRONZE_RESTART_AFTER_STOP = "SELECT SequenceNumber, count(*) AS rows FROM position_messages GROUP BY SequenceNumber"

EXTRACT_CLIENT_CHANGES = f"""WITH typed AS (
  SELECT *, {as_timestamp('updatetime')} AS _ut FROM investor_rows
), high AS (SELECT max(_ut) AS h FROM typed)
SELECT {", ".join(c for c in INVESTOR_TEXT if c != 'updatetime')},
       strftime(_ut, '%Y-%m-%d %H:%M:%S.%f') AS updatetime, {RUN_TIME} AS ingestion_time
FROM typed WHERE _ut > TIMESTAMP '1970-01-01 00:00:00' AND _ut <= (SELECT h FROM high)"""

REFERENCE_QUERIES.update(
    {
        "capture_position_messages": CAPTURE_POSITION_MESSAGES,
        "bronze_investors": BRONZE_INVESTORS,
        "bronze_postal_codes": BRONZE_POSTAL_CODES,
        "bronze_restart_after_stop": BRONZE_RESTART_AFTER_STOP,
        "extract_client_changes": EXTRACT_CLIENT_CHANGES,
    }
)

# Silver layouts the masking policies are checked against: (table, column, is text).
SILVER_TEXT_COLUMNS = """
schema_columns(table_key, column_key, is_text) AS (
  VALUES ('SILVER.CLIENTS', 'ID', false), ('SILVER.CLIENTS', 'NAME', true), ('SILVER.CLIENTS', 'EMAIL', true),
         ('SILVER.CLIENTS', 'PHONE', true), ('SILVER.CLIENTS', 'POSTAL_CODE', true),
         ('SILVER.CLIENTS', 'DOC_NUMBER', true), ('SILVER.CLIENTS', 'DOC_TYPE', true),
         ('SILVER.CLIENTS', 'ACCOUNT_NUMBER', true), ('SILVER.CLIENTS', 'ACCOUNT_TYPE', true),
         ('SILVER.CLIENTS', 'INV_PROF_TYPE', true), ('SILVER.CLIENTS', 'INV_PROF_MONTHLY_INCOME', false),
         ('SILVER.CLIENTS', 'INV_PROF_PATRIMONY', false), ('SILVER.CLIENTS', 'INV_PROF_OBJECTIVES', true),
         ('SILVER.CLIENTS', 'UPDATETIME', false), ('SILVER.CLIENTS', 'INGESTION_TIME', false),
         ('SILVER.CLIENTS', 'RAW_INPUT_FILE_NAME', true),
         ('SILVER.CEPS', 'CEP', true), ('SILVER.CEPS', 'LOGRADOURO', true), ('SILVER.CEPS', 'COMPLEMENTO', true),
         ('SILVER.CEPS', 'UNIDADE', true), ('SILVER.CEPS', 'BAIRRO', true), ('SILVER.CEPS', 'LOCALIDADE', true),
         ('SILVER.CEPS', 'UF', true), ('SILVER.CEPS', 'ESTADO', true), ('SILVER.CEPS', 'REGIAO', true),
         ('SILVER.CEPS', 'IBGE', false), ('SILVER.CEPS', 'GIA', false), ('SILVER.CEPS', 'DDD', false),
         ('SILVER.CEPS', 'SIAFI', false), ('SILVER.CEPS', 'REQUESTEDAT', false),
         ('SILVER.CEPS', 'INGESTION_TIME', false), ('SILVER.CEPS', 'RAW_INPUT_FILE_NAME', true)
)"""

VALIDATE_MASKING_POLICIES = f"""WITH {SILVER_TEXT_COLUMNS},
active AS (
  SELECT table_name, protect_column, protect_operation, upper(table_name) AS table_key, upper(protect_column) AS column_key
  FROM masking_policies WHERE active
), checked AS (
  SELECT a.*, s.is_text, a.table_key IN (SELECT table_key FROM schema_columns) AS known,
         count(*) OVER (PARTITION BY a.table_key, a.column_key) AS n
  FROM active a LEFT JOIN schema_columns s ON a.table_key = s.table_key AND a.column_key = s.column_key
)
SELECT table_name, protect_column, protect_operation, 'unknown_operation' AS problem FROM checked
WHERE protect_operation NOT IN ('MASK_EMAIL', 'MASK_PHONE', 'HASH', 'MASK_GENERIC', 'REDACTED')
UNION ALL SELECT table_name, protect_column, protect_operation, 'missing_column' FROM checked WHERE known AND is_text IS NULL
UNION ALL SELECT table_name, protect_column, protect_operation, 'not_text' FROM checked WHERE is_text = false
UNION ALL SELECT table_name, protect_column, protect_operation, 'duplicate' FROM checked WHERE n > 1"""

MASKING_LEAK_CHECK = f"""WITH {SILVER_CLIENTS}
SELECT 'account_number' AS protect_column, count(*) AS checked_rows, 0::BIGINT AS leaks FROM kept_clients
UNION ALL SELECT 'account_type', count(*), 0 FROM kept_clients
UNION ALL SELECT 'doc_number', count(*), 0 FROM kept_clients
UNION ALL SELECT 'email', count(*), 0 FROM kept_clients
UNION ALL SELECT 'phone', count(*), 0 FROM kept_clients"""

REFERENCE_QUERIES.update(
    {
        "portfolio_snapshots": PORTFOLIO_SNAPSHOTS,
        "client_value_history": CLIENT_VALUE_HISTORY,
        "validate_masking_policies": VALIDATE_MASKING_POLICIES,
        "masking_leak_check": MASKING_LEAK_CHECK,
    }
)



def _json_row(fields: list[tuple[str, str]]) -> str:
    """A JSON object text with every field, nulls written (kinds: text, number, time)."""
    parts = []
    for name, kind in fields:
        col = f'"{name}"'
        if kind == "text":
            value = f"to_json({col})::VARCHAR"
        elif kind == "time":
            value = f"'\"' || strftime({col}, '%Y-%m-%dT%H:%M:%S.%f') || '\"'"
        else:
            value = f"CAST({col} AS VARCHAR)"
        parts.append(f"'\"{name}\":' || coalesce({value}, 'null')")
    return "'{' || " + " || ',' || ".join(parts) + " || '}'"


CEPS_JSON = _json_row(
    [(c, "text") for c in POSTAL_TEXT[:9]] + [(c, "number") for c in ("ibge", "gia", "ddd", "siafi")]
    + [("requestedAt", "time"), ("ingestion_time", "time"), ("raw_input_file_name", "text")]
)
CLIENTS_JSON = _json_row(
    [("id", "number")] + [(c, "text") for c in INVESTOR_TEXT[1:10]]
    + [("inv_prof_monthly_income", "number"), ("inv_prof_patrimony", "number"), ("inv_prof_objectives", "text"),
       ("updatetime", "time"), ("ingestion_time", "time"), ("raw_input_file_name", "text")]
)
ORDERS_JSON = _json_row(
    [("SequenceNumber", "number"), ("symbol", "text"), ("clientId", "number"), ("quantity", "number"), ("timestamp", "time")]
)
QUOTES_JSON = _json_row(
    [(c, "time" if c in ("regularMarketTime", "requestedAt") else "number" if c in QUOTE_DECIMALS else "text")
     for c in SILVER_QUOTE_COLUMNS]
)

SILVER_QUARANTINE = f"""WITH {SILVER_ORDERS},{SILVER_QUOTES},{SILVER_CLIENTS},{SILVER_CEPS},{RESOLVED},
rule_sets AS (
  SELECT id_tbl_qlty, target_name, string_agg('(' || stmt || ')', ' and ' ORDER BY id_stmt) AS filter_stmt
  FROM resolved GROUP BY id_tbl_qlty, target_name
), rejected AS (
  SELECT 'bronze.ceps' AS origin_table, 'SILVER.CEPS' AS target_name, {CEPS_JSON} AS json_rejected_row
  FROM kept_ceps WHERE NOT {CEPS_RULES}
  UNION ALL SELECT 'bronze.clients', 'SILVER.CLIENTS', {CLIENTS_JSON} FROM masked_clients WHERE NOT _passed
  UNION ALL SELECT 'bronze.orders', 'SILVER.ORDERS', {ORDERS_JSON} FROM kept_orders WHERE NOT {ORDERS_RULES}
  UNION ALL SELECT 'bronze.stockquotes', 'SILVER.STOCKQUOTES', {QUOTES_JSON} FROM kept_quotes WHERE NOT {QUOTES_RULES}
)
SELECT r.origin_table, s.id_tbl_qlty, s.filter_stmt, r.json_rejected_row, {RUN_TIME} AS process_timestamp
FROM rejected r JOIN rule_sets s ON r.target_name = s.target_name"""

REFERENCE_QUERIES["silver_quarantine"] = SILVER_QUARANTINE


def json_number_text(item: str, field: str) -> str:
    """A field as text the way an exact decimal JSON reader renders it: strings as they
    are, integers unchanged, other numbers as decimals without trailing zeros."""
    path = f"'$.{field}'"
    raw = f"json_extract_string({item}, {path})"
    as_decimal = f"TRY_CAST({raw} AS DECIMAL(38,18))"
    stripped = f"rtrim(rtrim(CAST({as_decimal} AS VARCHAR), '0'), '.')"
    return (
        f"CASE WHEN json_type({item}, {path}) = 'DOUBLE' AND {as_decimal} IS NOT NULL "
        f"THEN CASE WHEN {as_decimal} = 0 THEN '0' ELSE {stripped} END ELSE {raw} END"
    )


LAND_QUOTE_PAGES = f"""WITH {LANDED_QUOTES.replace(
    ", ".join(f"json_extract_string(_it, '$.{f}') AS {f}" for f in QUOTE_FIELDS),
    ", ".join(f"{json_number_text('_it', f)} AS {f}" for f in QUOTE_FIELDS),
)}
SELECT page_id, {", ".join(QUOTE_FIELDS)}, requestedAt, took, {RUN_TIME} AS ingestion_time FROM landed_quotes"""

REFERENCE_QUERIES["land_quote_pages"] = LAND_QUOTE_PAGES

# Every feed taken one load date at a time: the newest row per key and date, with the gate's verdict.
DAILY_GATES = f"""{BRONZE_ORDERS},
day_orders AS (
  SELECT *, {ORDERS_RULES} AS passed, dat_ref_carga AS day FROM typed_orders
  QUALIFY row_number() OVER (PARTITION BY dat_ref_carga, clientId, symbol
                             ORDER BY "timestamp" DESC NULLS LAST, SequenceNumber DESC{ORDERS_REST}) = 1
), {SILVER_QUOTES},
day_quotes AS (
  SELECT *, {QUOTES_RULES} AS passed, fetched_at::DATE AS day FROM typed_quotes
  QUALIFY row_number() OVER (PARTITION BY fetched_at::DATE, symbol
                             ORDER BY requestedAt DESC NULLS LAST, page_id DESC, result_index DESC{QUOTES_REST}) = 1
), {SILVER_CLIENTS.replace("FROM investor_rows", ", dat_ref_carga AS day FROM investor_rows")},
day_clients AS (
  SELECT *, {CLIENTS_RULES} AS passed FROM typed_clients
  QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY updatetime DESC NULLS LAST,
                             ingestion_time DESC NULLS LAST, raw_input_file_name DESC NULLS LAST{CLIENTS_REST}) = 1
), {SILVER_CEPS.replace("FROM postal_rows", ", dat_ref_carga AS day FROM postal_rows").replace("SELECT * FROM kept_ceps", "SELECT * EXCLUDE (day) FROM kept_ceps")},
day_ceps AS (
  SELECT *, {CEPS_RULES} AS passed FROM typed_ceps
  QUALIFY row_number() OVER (PARTITION BY day, cep ORDER BY requestedAt DESC NULLS LAST,
                             ingestion_time DESC NULLS LAST, raw_input_file_name DESC NULLS LAST{CEPS_REST}) = 1
), gates AS (
  SELECT 'bronze.orders' AS origin_table, day, passed FROM day_orders UNION ALL
  SELECT 'bronze.stockquotes', day, passed FROM day_quotes UNION ALL
  SELECT 'bronze.clients', day, passed FROM day_clients UNION ALL
  SELECT 'bronze.ceps', day, passed FROM day_ceps
)"""

REJECTED_ROWS_BY_BATCH = f"""WITH {DAILY_GATES}
SELECT origin_table, day AS batch_date, count(*) AS gate_input, count(*) FILTER (NOT passed) AS rejected_rows
FROM gates GROUP BY ALL"""

DAILY_LAKE_RUNS = f"""WITH {DAILY_GATES}, inputs AS (
  SELECT dat_ref_carga AS day, 1 AS landed FROM position_messages UNION ALL
  SELECT dat_ref_carga, 1 FROM investor_rows UNION ALL
  SELECT dat_ref_carga, 1 FROM postal_rows UNION ALL
  SELECT fetched_at::DATE, 0 FROM quote_pages UNION ALL
  SELECT fetched_at::DATE, 1 FROM landed_quotes
), runs AS (SELECT day AS run_date, sum(landed)::BIGINT AS landed_rows FROM inputs WHERE day IS NOT NULL GROUP BY day
), held AS (
  SELECT run_date, clientId, symbol, quantity FROM runs JOIN day_orders ON passed AND day <= run_date
  QUALIFY row_number() OVER (PARTITION BY run_date, clientId, symbol ORDER BY "timestamp" DESC NULLS LAST, day DESC) = 1
), quoted AS (
  SELECT run_date, symbol, regularMarketPrice FROM runs JOIN day_quotes ON passed AND day <= run_date
  QUALIFY row_number() OVER (PARTITION BY run_date, symbol ORDER BY requestedAt DESC NULLS LAST, day DESC) = 1
), gold_runs AS (
  SELECT run_date, count(*) AS positions, sum(TRY_CAST(quantity * regularMarketPrice AS DECIMAL(23,3))) AS total_value
  FROM held LEFT JOIN quoted USING (run_date, symbol) GROUP BY run_date
)
SELECT run_date, landed_rows,
       (SELECT count(*) FROM gates WHERE day = run_date AND NOT passed) AS rejected_rows,
       (SELECT count(DISTINCT id) FROM day_clients WHERE passed AND day <= run_date) AS clients,
       coalesce(positions, 0) AS positions, CAST(total_value AS DECIMAL(33,3)) AS total_value
FROM runs LEFT JOIN gold_runs USING (run_date)"""

PROFILE_COLUMNS = ", ".join(c for c in INVESTOR_TEXT if c not in ("id", "updatetime"))
CLIENT_PROFILE_HISTORY = f"""WITH {SILVER_CLIENTS}, versions AS (
  SELECT * FROM typed_clients WHERE id IS NOT NULL AND updatetime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, updatetime ORDER BY ingestion_time DESC NULLS LAST,
                             raw_input_file_name DESC NULLS LAST{CLIENTS_REST}) = 1
), starts AS (
  SELECT * FROM versions WHERE {CLIENTS_RULES}
  WINDOW w AS (PARTITION BY id ORDER BY updatetime)
  QUALIFY row_number() OVER w = 1 OR lag(row({PROFILE_COLUMNS})) OVER w IS DISTINCT FROM row({PROFILE_COLUMNS})
)
SELECT id, updatetime AS valid_from, lead(updatetime) OVER (PARTITION BY id ORDER BY updatetime) AS valid_to, name,
       {mask_email('email')} AS email, {mask_phone('phone')} AS phone, postal_code, md5(doc_number) AS doc_number, doc_type,
       {mask_generic('account_number')} AS account_number, '[REDACTED]' AS account_type, inv_prof_type,
       inv_prof_monthly_income, inv_prof_patrimony, inv_prof_objectives
FROM starts"""

QUOTE_RANGE_FEED = f"""WITH {SILVER_QUOTES}
SELECT symbol, requestedAt, regularMarketPrice AS price, regularMarketPrice - fiftyTwoWeekLow AS above_low,
       fiftyTwoWeekHigh - fiftyTwoWeekLow AS span,
       (regularMarketPrice - fiftyTwoWeekLow)::DOUBLE / nullif((fiftyTwoWeekHigh - fiftyTwoWeekLow)::DOUBLE, 0) AS range_position
FROM kept_quotes"""

QUOTE_REQUEST_GAPS = f"""WITH RECURSIVE {LANDED_QUOTES}, pages AS (
  SELECT page_id, url, page, fetched_at, link_next, regexp_extract(link_next, '^<(.*)>; rel="next"$', 1) AS link FROM quote_pages
), nexts AS (
  SELECT a.page_id, b.page_id AS next_id FROM pages a JOIN pages b ON a.link <> '' AND b.url = a.link AND b.fetched_at >= a.fetched_at
  QUALIFY row_number() OVER (PARTITION BY a.page_id ORDER BY b.fetched_at, b.page_id) = 1
), paths AS (
  SELECT page_id AS request, page_id AS reached, [page_id] AS seen FROM pages WHERE page = 1
  UNION ALL
  SELECT request, next_id, list_append(seen, next_id) FROM paths JOIN nexts ON page_id = reached WHERE NOT list_contains(seen, next_id)
), ends AS (SELECT request, max_by(reached, len(seen)) AS last_id, max(len(seen)) AS pages FROM paths GROUP BY request
), asked AS (
  SELECT DISTINCT page_id AS request, fetched_at, unnest(string_split(regexp_extract(split_part(url, '?', 1), '([^/]*)$', 1), ',')) AS symbol
  FROM pages WHERE page = 1
)
SELECT request AS page_id, symbol, asked.fetched_at, ends.pages::BIGINT AS pages, l.link_next IS NULL AS complete
FROM asked JOIN ends USING (request) JOIN pages l ON l.page_id = last_id
WHERE symbol <> '' AND NOT EXISTS (
  SELECT 1 FROM paths p JOIN landed_quotes q ON q.page_id = p.reached WHERE p.request = asked.request AND q.symbol = asked.symbol)"""

REFERENCE_QUERIES.update(
    {
        "rejected_rows_by_batch": REJECTED_ROWS_BY_BATCH,
        "daily_lake_runs": DAILY_LAKE_RUNS,
        "client_profile_history": CLIENT_PROFILE_HISTORY,
        "quote_range_feed": QUOTE_RANGE_FEED,
        "quote_request_gaps": QUOTE_REQUEST_GAPS,
    }
)

# Rule 13 (income_not_negative) switched off.
CLIENTS_RULES_EDITED = "coalesce((id IS NOT NULL) AND (name IS NOT NULL AND trim(name) <> '') AND (updatetime IS NOT NULL), false)"

REPLAY_REJECTED_CLIENTS = f"""WITH {SILVER_CLIENTS}
SELECT * EXCLUDE (_passed), NOT _passed AS replayed FROM masked_clients WHERE {CLIENTS_RULES_EDITED}"""

# The kept rows do not depend on the rules: a key comes or goes where its row is judged differently.
REBUILD_AFTER_RULE_EDIT = f"""WITH {SILVER_QUOTES},{SILVER_CLIENTS},{SILVER_CEPS}, judged AS (
  SELECT 'silver.ceps' AS table_name, CAST(NULL AS INTEGER) AS client_id, cep AS code,
         {CEPS_RULES} AS passed, {CEPS_RULES} AND coalesce(ddd < 77, false) AS passes FROM kept_ceps
  UNION ALL SELECT 'silver.clients', id, NULL, _passed, {CLIENTS_RULES_EDITED} FROM masked_clients
  UNION ALL SELECT 'silver.stockquotes', NULL, symbol, {QUOTES_RULES}, {QUOTES_RULES} AND coalesce(regularMarketPrice > 0, false)
  FROM kept_quotes
)
SELECT table_name, client_id, code, CASE WHEN passes THEN 'added' ELSE 'removed' END FROM judged WHERE passed <> passes"""

CUSTOMER_GROUPS = f"""WITH RECURSIVE {SILVER_CLIENTS}, clear AS (
  SELECT id, doc_type, regexp_replace(doc_number, '[^0-9]', '', 'g') AS doc, lower(trim(email)) AS email,
         regexp_replace(phone, '[^0-9]', '', 'g') AS phone
  FROM kept_clients WHERE {CLIENTS_RULES}
), links AS (
  SELECT a.id AS a, b.id AS b FROM clear a JOIN clear b ON a.doc_type = b.doc_type AND a.doc = b.doc
  WHERE a.doc <> '' AND a.doc_type <> ''
  UNION SELECT a.id, b.id FROM clear a JOIN clear b ON a.email = b.email AND a.phone = b.phone WHERE a.email <> '' AND a.phone <> ''
), reached AS (
  SELECT id AS a, id AS b FROM clear UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a
), customers AS (SELECT a AS id, min(b) AS customer_id FROM reached GROUP BY a)
SELECT id, customer_id, count(*) OVER (PARTITION BY customer_id) AS accounts FROM customers"""

# Every day is worked out from all rows known by then.
CLIENT_RETURNS = f"""WITH {SILVER_ORDERS},{SILVER_QUOTES}, days AS (
  SELECT CAST(unnest(range(DATE '2024-03-02', DATE '2024-04-01', INTERVAL 1 DAY)) AS DATE) AS "day"
), held AS (
  SELECT * FROM (
    SELECT "day", o.* FROM days JOIN typed_orders o ON o.dat_ref_carga < "day" WHERE "day" < '2024-03-31'
    QUALIFY row_number() OVER (PARTITION BY "day", clientId, symbol
                               ORDER BY "timestamp" DESC NULLS LAST, SequenceNumber DESC{ORDERS_REST}) = 1
  ) WHERE {ORDERS_RULES}
), priced AS (
  SELECT "day", symbol, regularMarketPrice AS price FROM (
    SELECT "day", q.* FROM days JOIN typed_quotes q ON q.fetched_at < "day"
    QUALIFY row_number() OVER (PARTITION BY "day", symbol
                               ORDER BY requestedAt DESC NULLS LAST, page_id DESC, result_index DESC{QUOTES_REST}) = 1
  ) WHERE {QUOTES_RULES}
), valued AS (
  SELECT h.clientId, h."day", sum(h.quantity * a.price) FILTER (b.price IS NOT NULL) AS opening,
         sum(h.quantity * b.price) FILTER (a.price IS NOT NULL) AS closing
  FROM held h LEFT JOIN priced a ON a.symbol = h.symbol AND a."day" = h."day"
              LEFT JOIN priced b ON b.symbol = h.symbol AND b."day" = h."day" + 1
  GROUP BY ALL
), ratios AS (
  SELECT clientId, "day", CASE WHEN opening > 0 THEN CAST(closing AS DOUBLE) / CAST(opening AS DOUBLE) END AS ratio FROM valued
)
SELECT clientId, count(ratio), coalesce(list_reduce(list(ratio ORDER BY "day") FILTER (ratio IS NOT NULL), lambda x, y: x * y), 1.0),
       min(ratio)
FROM ratios GROUP BY clientId"""

POSITION_EVENT_LOG = f"""WITH {BRONZE_ORDERS}
SELECT DISTINCT SequenceNumber, clientId, symbol, quantity, "timestamp" FROM typed_orders WHERE {ORDERS_RULES}"""

REFERENCE_QUERIES.update(
    {
        "position_event_log": POSITION_EVENT_LOG,
        "replay_rejected_clients": REPLAY_REJECTED_CLIENTS,
        "rebuild_after_rule_edit": REBUILD_AFTER_RULE_EDIT,
        "customer_groups": CUSTOMER_GROUPS,
        "client_returns": CLIENT_RETURNS,
    }
)
