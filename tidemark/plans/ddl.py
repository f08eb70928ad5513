"""Layout of the lake: schemas and located, partitioned Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.feeds import INVESTOR_COLUMNS, POSTAL_COLUMNS, QUOTE_RESULT_FIELDS, QUOTE_ROOT_FIELDS

LAYERS = ("bronze", "silver", "gold", "mngt")

ENVELOPE_DDL = (
    "SequenceNumber BIGINT, Offset STRING, EnqueuedTimeUtc STRING, "
    "SystemProperties MAP<STRING, STRUCT<member0: BIGINT, member1: DOUBLE, member2: STRING, member3: BINARY>>, "
    "Properties MAP<STRING, STRUCT<member0: BIGINT, member1: DOUBLE, member2: STRING, member3: BINARY>>"
)
LINEAGE_DDL = "raw_input_file_name STRING, process_timestamp TIMESTAMP"
CHANGE_DDL = "committed_at TIMESTAMP, batch_id BIGINT"
GOLD_DDL = (
    "client_id INT, stock_symbol STRING, stock_name STRING, quantity INT, "
    "market_price DECIMAL(23,3), total_value DECIMAL(23,3)"
)


def _text(cols) -> str:
    return ", ".join(f"`{c}` STRING" for c in cols)


# (table, columns, partition columns)
TABLES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("bronze.ceps", f"{_text(POSTAL_COLUMNS)}, ingestion_time STRING, {LINEAGE_DDL}, batch_id BIGINT", ("batch_id",)),
    ("bronze.clients", f"{_text(INVESTOR_COLUMNS)}, ingestion_time STRING, {LINEAGE_DDL}, batch_id BIGINT", ("batch_id",)),
    (
        "bronze.orders",
        f"{ENVELOPE_DDL}, symbol STRING, clientId STRING, quantity STRING, `timestamp` STRING, "
        f"{LINEAGE_DDL.replace(', process', ', ingestion_time STRING, process')}, batch_id BIGINT",
        ("batch_id",),
    ),
    (
        "bronze.stockquotes",
        f"{_text(QUOTE_RESULT_FIELDS + QUOTE_ROOT_FIELDS)}, ingestion_time STRING, {LINEAGE_DDL}, batch_id BIGINT",
        ("batch_id",),
    ),
    (
        "silver.ceps",
        "cep STRING, logradouro STRING, complemento STRING, unidade STRING, bairro STRING, localidade STRING, "
        "uf STRING, estado STRING, regiao STRING, ibge INT, gia INT, ddd INT, siafi INT, requestedAt TIMESTAMP, "
        f"ingestion_time TIMESTAMP, {LINEAGE_DDL}, {CHANGE_DDL}",
        ("batch_id",),
    ),
    (
        "silver.clients",
        "id INT, name STRING, email STRING, phone STRING, postal_code STRING, doc_number STRING, doc_type STRING, "
        "account_number STRING, account_type STRING, inv_prof_type STRING, inv_prof_monthly_income DECIMAL(23,3), "
        "inv_prof_patrimony DECIMAL(23,3), inv_prof_objectives STRING, updatetime TIMESTAMP, "
        f"ingestion_time TIMESTAMP, {LINEAGE_DDL}, {CHANGE_DDL}",
        ("batch_id",),
    ),
    (
        "silver.orders",
        f"SequenceNumber BIGINT, symbol STRING, clientId INT, quantity INT, `timestamp` TIMESTAMP, "
        f"process_timestamp TIMESTAMP, {CHANGE_DDL}",
        ("batch_id",),
    ),
    (
        "silver.stockquotes",
        "symbol STRING, currency STRING, shortName STRING, longName STRING, regularMarketChange DECIMAL(23,3), "
        "regularMarketChangePercent DECIMAL(6,3), regularMarketTime TIMESTAMP, regularMarketPrice DECIMAL(23,3), "
        "regularMarketDayHigh DECIMAL(23,3), regularMarketDayLow DECIMAL(23,3), regularMarketVolume DECIMAL(23,3), "
        "regularMarketPreviousClose DECIMAL(23,3), regularMarketOpen DECIMAL(23,3), fiftyTwoWeekLow DECIMAL(23,3), "
        "fiftyTwoWeekHigh DECIMAL(23,3), priceEarnings DECIMAL(30,3), earningsPerShare DECIMAL(30,3), "
        f"requestedAt TIMESTAMP, process_timestamp TIMESTAMP, {CHANGE_DDL}",
        ("batch_id",),
    ),
    ("gold.client_portfolio", f"{GOLD_DDL}, process_timestamp TIMESTAMP, {CHANGE_DDL}", ("batch_id",)),
    (
        "gold.client_portfolio_hist",
        f"snapshot_timestamp TIMESTAMP, {GOLD_DDL}, process_timestamp TIMESTAMP, snapshot_date DATE",
        ("snapshot_date",),
    ),
    (
        "mngt.control_proc_params",
        "param_name STRING, param_value STRING, update_ts TIMESTAMP, param_group STRING",
        ("param_group", "param_name"),
    ),
    ("mngt.dq_rule_stmt", "id_stmt INT, nm_stmt STRING, stmt STRING, active BOOLEAN", ()),
    ("mngt.dq_table_qlty", "id_tbl_qlty INT, target_tbl_schm STRING, target_tbl_nm STRING, active BOOLEAN", ()),
    ("mngt.dq_table_rule_stmts", "id_tbl_qlty INT, id_stmt INT", ()),
    (
        "mngt.dq_rejected_rows",
        "origin_table STRING, filter_stmt STRING, json_rejected_row STRING, process_timestamp TIMESTAMP, id_tbl_qlty INT",
        ("id_tbl_qlty",),
    ),
    ("mngt.pii_table_config", "table_name STRING, protect_column STRING, protect_operation STRING, active BOOLEAN", ()),
    ("mngt.monitor_alerts", "id_message STRING, message STRING, `timestamp` TIMESTAMP, origin STRING", ("origin",)),
    (
        "mngt.load_audit",
        "table_name STRING, committed_at TIMESTAMP, operation STRING, num_output_rows BIGINT, _table STRING, version BIGINT",
        ("_table", "version"),
    ),
)


def create_lake_layers(spark: SparkSession, root: str) -> DataFrame:
    """Create the four schemas and every table under ``root``; repeating it changes nothing.

    Returns one row per table: name, location, partition columns and column count.
    """
    root = root.rstrip("/")
    for layer in LAYERS:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION '{root}/{layer}'")
    rows = []
    for name, columns, partitions in TABLES:
        layer, table = name.split(".")
        location = f"{root}/{layer}/{table}"
        part = f" PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet{part} LOCATION '{location}'")
        meta = spark.catalog.getTable(name)
        n_cols = len(spark.catalog.listColumns(name))
        rows.append((layer, table, str(meta.tableType), ", ".join(partitions), n_cols))
    return spark.createDataFrame(
        rows, "schema_name string, table_name string, table_type string, partition_columns string, columns int"
    )
