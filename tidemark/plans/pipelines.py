"""Runnable streaming and landing jobs: capture, bronze ingestion, silver
streams with live configuration edits, raw-zone landings and extracts.

Each job writes under a fresh folder of the shared checkpoint root and
returns what it stored, read back from the lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.casting import safe_timestamp
from tidemark.operators.projection import staged_select
from tidemark.operators.progress import advance, high_watermark, watermark_range
from tidemark.plans import ddl, layers
from tidemark.plans.broker import BrokerData
from tidemark.plans.jobs import RUN_TIME
from tidemark.plans.feeds import (
    CAPTURE_PARTITIONS,
    ENVELOPE_COLUMNS,
    INVESTOR_COLUMNS,
    INVESTORS,
    POSITIONS,
    QUOTE_RANGES,
    QUOTE_RESULT_FIELDS,
    QUOTE_ROOT_FIELDS,
    QUOTES,
    SilverSpec,
)
from tidemark.session import prepare, run_folder
from tidemark.sources import landing
from tidemark.sources.lake import PROGRESS_KEYS, PROGRESS_TABLE, Lake
from tidemark.sources.tables import stream_table
from tidemark.streaming import event_log
from tidemark.streaming.bronze import BronzeSpec, bronze_ingest, file_lineage, read_bronze, start_bronze_stream
from tidemark.streaming.runner import Trigger, run_to_end
from tidemark.streaming.silver import Catalog, batch_log, current_silver, silver_refine_stream, with_file_sizes

# The first arrival of a two-part delivery: capture dates up to this one.
FIRST_ARRIVAL_END = "2024-03-15"
# Text rendering of change times written by the client extract.
UPDATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
EPOCH_START = "1970-01-01 00:00:00"

ARCHIVE = "raw.orders"
CAPTURE_COLUMNS = ENVELOPE_COLUMNS + ("Body",) + CAPTURE_PARTITIONS


def _start(spark: SparkSession, data_dir: str, label: str, now: str = RUN_TIME) -> tuple[BrokerData, Lake]:
    prepare(spark)
    return BrokerData(spark, data_dir, now), Lake(spark, run_folder(spark, label))


# ---------------------------------------------------------------- capture


def _capture(data: BrokerData, lake: Lake, messages: DataFrame | None = None) -> None:
    stream = messages if messages is not None else stream_table(data.spark, data.data_dir, "position_messages")
    query = landing.capture_stream(stream, lake.path(ARCHIVE), lake.checkpoint(ARCHIVE), CAPTURE_PARTITIONS)
    run_to_end(query)


def _archive(data: BrokerData, lake: Lake) -> DataFrame:
    archived = landing.read_archive(lake.spark, lake.path(ARCHIVE), data.table("position_messages").schema)
    return archived.select(
        *ENVELOPE_COLUMNS, "Body", "event_hub", "topic", F.col("dat_ref_carga").cast("date").alias("dat_ref_carga")
    )


def capture_position_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the message stream as Avro by hub, topic and capture date; a rerun adds nothing."""
    data, lake = _start(spark, data_dir, "capture")
    _capture(data, lake)
    _capture(data, lake)  # restarted from the same checkpoint: nothing new to write
    return _archive(data, lake)


# ----------------------------------------------------------------- bronze


def _bronze_orders(data: BrokerData, lake: Lake) -> None:
    raw = landing.stream_archive(data.spark, lake.path(ARCHIVE), data.table("position_messages").schema)
    bronze_ingest(
        lake, raw, lambda df: layers.bronze_positions(df, data.now, file_lineage()), POSITIONS.source_table, data.now_text
    )


def bronze_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture, then stream the archive into bronze with each body decoded into text columns."""
    data, lake = _start(spark, data_dir, "bronze-orders")
    _capture(data, lake)
    _bronze_orders(data, lake)
    _bronze_orders(data, lake)  # restart adds nothing
    return read_bronze(lake, POSITIONS.source_table)


def bronze_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed client rows into bronze with lineage, unmasked and untyped."""
    data, lake = _start(spark, data_dir, "bronze-clients")
    for _ in range(2):  # the second run resumes from the checkpoint and adds nothing
        raw = stream_table(spark, data_dir, "investor_rows")
        bronze_ingest(lake, raw, lambda df: layers.bronze_investors(df, data.now), "bronze.clients", data.now_text)
    return read_bronze(lake, "bronze.clients")


def bronze_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed postal-code rows into bronze with lineage."""
    data, lake = _start(spark, data_dir, "bronze-ceps")
    for _ in range(2):
        raw = stream_table(spark, data_dir, "postal_rows")
        bronze_ingest(lake, raw, lambda df: layers.bronze_postal_codes(df, data.now), "bronze.ceps", data.now_text)
    return read_bronze(lake, "bronze.ceps")


LANDED_QUOTE_TEXT = ("page_id", "result_index") + QUOTE_RESULT_FIELDS + QUOTE_ROOT_FIELDS + ("ingestion_time",)
LANDED_QUOTE_SCHEMA = "page_id bigint, result_index int, " + ", ".join(f"`{c}` string" for c in LANDED_QUOTE_TEXT[2:]) + ", dat_ref_carga date"
FEED_STEPS = "mngt.feed_steps"


def _land_quotes(data: BrokerData, lake: Lake) -> bool:
    landed = layers.land_quote_pages(data.table("quote_pages"), data.now)
    if landed.isEmpty():
        return False
    landing.land_csv(landed.withColumn("dat_ref_carga", F.to_date("ingestion_time")), lake.path("raw.stockquotes"))
    return True


def land_quote_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten successful quote pages into one text row per quoted symbol, landed as CSV."""
    data, lake = _start(spark, data_dir, "land-quotes")
    schema = ", ".join(
        ["page_id bigint", "result_index int"]
        + [f"`{c}` string" for c in QUOTE_RESULT_FIELDS + QUOTE_ROOT_FIELDS]
        + ["ingestion_time timestamp", "dat_ref_carga date"]
    )
    if not _land_quotes(data, lake):
        return spark.createDataFrame([], schema).drop("result_index", "dat_ref_carga")
    return landing.read_csv(spark, lake.path("raw.stockquotes"), schema).drop("result_index", "dat_ref_carga")


def quote_range_feed(spark: SparkSession, data_dir: str, feed: dict[str, list[list[str]]] = QUOTE_RANGES) -> DataFrame:
    """Each symbol's price within its 52-week range, by a feed that is nothing but configuration.

    ``feed`` lists the bronze stages and silver columns as SQL texts.  They are kept in the
    lake's ``mngt.feed_steps`` and read from there; other texts give another table.
    """
    data, lake = _start(spark, data_dir, "quote-ranges")
    steps = [("bronze", i, None, text) for i, stage in enumerate(feed["bronze"]) for text in stage]
    steps += [("silver", i, name, text) for i, (name, text) in enumerate(feed["silver"])]
    numbered = [(place, *step) for place, step in enumerate(steps)]
    lake.overwrite(spark.createDataFrame(numbered, "place int, layer string, stage int, name string, expression string"), FEED_STEPS)

    stored = lake.read(FEED_STEPS).orderBy("place").collect()
    columns = [(r.name, r.expression) for r in stored if r.layer == "silver"]
    stages = {}
    for r in stored:
        if r.layer == "bronze":
            stages.setdefault(r.stage, []).append(r.expression)
    landed = _land_quotes(data, lake)
    bronze = BronzeSpec(
        "bronze.quote_ranges", lake.path("raw.stockquotes"), "csv", LANDED_QUOTE_SCHEMA, stages=tuple(map(tuple, stages.values()))
    )
    shape = staged_select(spark.createDataFrame([], LANDED_QUOTE_SCHEMA), bronze.stages)
    kept = [c for c in shape.columns if c not in ("page_id", "result_index")]
    silver = SilverSpec(
        "quote_ranges", bronze.table, "silver.quote_ranges", types=(("requestedAt", "timestamp"),), keys=("symbol",),
        newest_by=QUOTES.newest_by, columns=(*kept, *(name for name, _ in columns)), event_time="requestedAt", transforms=tuple(columns),
    )
    if not landed:
        return layers.type_columns(shape, silver).select(*silver.columns)
    for _ in range(2):  # restarting from the checkpoints adds nothing
        start_bronze_stream(lake, bronze, data.now_text, Trigger())
        rows = lake.read(bronze.table)
        stream = spark.readStream.schema(rows.schema).parquet(lake.path(bronze.table)).drop("batch_id")
        silver_refine_stream(lake, stream, silver, None, data.now_text)
    return current_silver(lake, silver)


def bronze_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the quote pages, then stream the landed CSV rows into bronze."""
    data, lake = _start(spark, data_dir, "bronze-quotes")
    _land_quotes(data, lake)
    text_schema = ", ".join(f"`{c}` string" for c in LANDED_QUOTE_TEXT) + ", dat_ref_carga date"
    for _ in range(2):
        raw = landing.stream_csv(spark, lake.path("raw.stockquotes"), text_schema)
        bronze_ingest(
            lake,
            raw,
            lambda df: layers.bronze_text_feed(df, QUOTE_RESULT_FIELDS + QUOTE_ROOT_FIELDS, data.now, file_lineage()),
            "bronze.stockquotes",
            data.now_text,
        )
    return read_bronze(lake, "bronze.stockquotes")


def bronze_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver messages in two arrivals, stopping and restarting capture and bronze
    between them; count bronze rows per sequence number."""
    data, lake = _start(spark, data_dir, "bronze-restart")
    messages = data.table("position_messages")
    inbox = lake.path("landing.position_messages")
    schema = messages.schema
    first = F.col("dat_ref_carga") <= F.lit(FIRST_ARRIVAL_END).cast("date")
    for arrival in (messages.where(first), messages.where(~first)):
        arrival.write.mode("append").parquet(inbox)
        _capture(data, lake, spark.readStream.schema(schema).parquet(inbox))
        _bronze_orders(data, lake)
    return read_bronze(lake, POSITIONS.source_table).groupBy("SequenceNumber").agg(F.count("*").alias("rows"))


# ----------------------------------------------------------------- silver


def _store_catalog(data: BrokerData, lake: Lake) -> Catalog:
    catalog = Catalog(lake)
    catalog.store(
        data.table("quality_rules"), data.table("quality_targets"), data.table("quality_links"), data.policies
    )
    return catalog


def rate_limited_silver_stream(spark: SparkSession, data_dir: str, micro_batches: int = 4) -> DataFrame:
    """Silver positions streamed from bronze with a byte cap per micro-batch on the reader.

    The cap is set so the bronze files take about ``micro_batches`` batches.
    Returns one row per micro-batch with the files and bytes it read and the
    cap; a batch exceeds the cap only when a single file is larger.
    """
    data, lake = _start(spark, data_dir, "silver-rate-limited")
    catalog = _store_catalog(data, lake)
    bronze_path = lake.path(POSITIONS.source_table)
    bronze = data.bronze_positions_by_day()
    bronze.write.partitionBy("dat_ref_carga").parquet(bronze_path)
    sizes = spark.read.schema(bronze.schema).parquet(bronze_path).select(F.col("_metadata.file_size").alias("s"), F.col("_metadata.file_path").alias("p"))
    total = sizes.distinct().agg(F.sum("s")).first()[0] or 0
    cap = max(1, total // micro_batches)
    stream = spark.readStream.schema(bronze.schema).option("maxBytesPerTrigger", str(cap)).parquet(bronze_path)
    silver_refine_stream(lake, with_file_sizes(stream), POSITIONS, catalog, data.now_text)
    return batch_log(lake).select(
        "batch_id", "files", "bytes", "largest_file", F.lit(cap).cast("bigint").alias("byte_cap"),
        "gate_input", "passed", "rejected",
    )


def _live_silver(data: BrokerData, lake: Lake, bronze: DataFrame, spec, catalog: Catalog, edit) -> None:
    """Run a silver stream continuously over two arrivals, applying ``edit`` between them."""
    path = lake.path(spec.source_table)
    first = F.col("dat_ref_carga") <= F.lit(FIRST_ARRIVAL_END).cast("date")
    schema = bronze.drop("dat_ref_carga").schema
    bronze.where(first).drop("dat_ref_carga").write.mode("append").parquet(path)
    stream = data.spark.readStream.schema(schema).parquet(path)
    query = silver_refine_stream(lake, stream, spec, catalog, data.now_text, Trigger(available_now=False, seconds=1))
    try:
        query.processAllAvailable()
        edit()
        bronze.where(~first).drop("dat_ref_carga").write.mode("append").parquet(path)
        query.processAllAvailable()
    finally:
        query.stop()


def rule_edit_between_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """A running silver position stream picks up a rule edit at its next micro-batch.

    After the first arrival the rule requiring a non-blank symbol is switched
    off; later batches show the shorter predicate and admit blank symbols.
    Returns the per-batch log: predicate used and rows in, passed, rejected.
    """
    data, lake = _start(spark, data_dir, "silver-rule-edit")
    catalog = _store_catalog(data, lake)
    bronze = data.bronze_positions_by_day()

    def edit() -> None:
        # Write the edited catalog beside the old one, then swap it in: a job
        # must not overwrite the folder it is reading.
        rules = lake.read("mngt.dq_rule_stmt")
        edited = rules.withColumn("active", F.when(F.col("nm_stmt") == "symbol_not_blank", False).otherwise(F.col("active")))
        lake.overwrite(edited, "mngt.dq_rule_stmt_next")
        lake.overwrite(lake.read("mngt.dq_rule_stmt_next"), "mngt.dq_rule_stmt")

    _live_silver(data, lake, bronze, POSITIONS, catalog, edit)
    return batch_log(lake).where(F.col("gate_input") > 0).select(
        "batch_id", "filter_stmt", "gate_input", "passed", "rejected"
    )


def policy_edit_between_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """A running client stream picks up masking policy edits at its next micro-batch.

    After the first arrival the phone policy switches from MASK_PHONE to
    REDACTED.  Returns each stored client change with the batch that stored it
    and the masks that batch applied.
    """
    data, lake = _start(spark, data_dir, "silver-policy-edit")
    catalog = _store_catalog(data, lake)
    bronze = data.bronze_investors().withColumn(
        "dat_ref_carga", F.to_date(F.regexp_extract("raw_input_file_name", r"dat_ref_carga=([0-9-]+)", 1))
    )

    def edit() -> None:
        policies = lake.read("mngt.pii_table_config")
        edited = policies.withColumn(
            "protect_operation",
            F.when(F.lower("protect_column") == "phone", F.lit("REDACTED")).otherwise(F.col("protect_operation")),
        )
        lake.overwrite(edited, "mngt.pii_table_config_next")
        lake.overwrite(lake.read("mngt.pii_table_config_next"), "mngt.pii_table_config")

    _live_silver(data, lake, bronze, INVESTORS, catalog, edit)
    changes = lake.read(INVESTORS.target_table).select(
        F.col("batch_id").cast("bigint").alias("batch_id"), "id", "email", "phone", "account_type"
    )
    log = batch_log(lake).select("batch_id", "masks")
    return changes.join(log, "batch_id")


def silver_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture, bronze and silver as three chained streams; returns current silver positions."""
    data, lake = _start(spark, data_dir, "silver-stream")
    catalog = _store_catalog(data, lake)
    _capture(data, lake)
    _bronze_orders(data, lake)
    bronze = lake.read(POSITIONS.source_table)
    for _ in range(2):  # restarting from the checkpoint adds nothing
        stream = spark.readStream.schema(bronze.schema).parquet(lake.path(POSITIONS.source_table))
        silver_refine_stream(lake, stream.drop("batch_id"), POSITIONS, catalog, data.now_text)
    return current_silver(lake, POSITIONS)


def position_event_log(spark: SparkSession, data_dir: str, retried: str = FIRST_ARRIVAL_END) -> DataFrame:
    """Every accepted position message once, although the bronze load of the date ``retried`` ran twice.

    Bronze holds one partition for each load date.  The log reads those up to ``retried``, then that
    date's rewritten files, then the later dates, each time restarting from its checkpoint.
    """
    data, lake = _start(spark, data_dir, "event-log")
    catalog, bronze = _store_catalog(data, lake), data.bronze_positions_by_day()
    lake.declare(POSITIONS.source_table, bronze.schema)
    for arrived in ("<=", "=", ">"):
        lake.replace_partitions(bronze.where(f"dat_ref_carga {arrived} DATE'{retried}'"), POSITIONS.source_table, ["dat_ref_carga"])
        event_log.log_messages(lake, POSITIONS, catalog, "SequenceNumber", "dat_ref_carga", data.now_text)
    accepted, _ = event_log.log_tables(POSITIONS)
    return lake.read(accepted).select("SequenceNumber", "clientId", "symbol", "quantity", "timestamp")


# ------------------------------------------------------- extract and layout


def extract_client_changes(spark: SparkSession, data_dir: str, last: str = EPOCH_START, now: str = RUN_TIME) -> DataFrame:
    """Copy client rows changed in (last, high mark] to the raw zone as text, then advance
    the stored watermark.

    The operational table is read with the range predicate on its change
    column, which the scan pushes down to the source.
    """
    data, lake = _start(spark, data_dir, "extract-clients", now)
    source_path = lake.path("source.clients")
    operational = data.table("investor_rows").select(
        *[safe_timestamp(c).alias(c) if c == "updatetime" else F.col(c) for c in INVESTOR_COLUMNS]
    )
    operational.write.parquet(source_path)
    source = spark.read.parquet(source_path)
    high = high_watermark(source, "updatetime").first()["high_mark"]
    low = F.lit(last).cast("timestamp")
    raw_path = lake.path("raw.clients")
    schema = ", ".join([f"`{c}` string" for c in INVESTOR_COLUMNS] + ["ingestion_time timestamp", "dat_ref_carga date"])
    if high is not None:
        changed = watermark_range(source, "updatetime", low, F.lit(high).cast("timestamp"))
        text = changed.select(
            *[F.date_format(c, UPDATETIME_FORMAT).alias(c) if c == "updatetime" else F.col(c) for c in INVESTOR_COLUMNS],
            data.now.alias("ingestion_time"),
            F.to_date(data.now).alias("dat_ref_carga"),
        )
        landing.land_csv(text, raw_path)
    stored = spark.createDataFrame([("extract", "clients")], "param_group string, param_name string").select(
        "param_group",
        "param_name",
        advance(low, F.lit(high).cast("timestamp")).cast("string").alias("param_value"),
        data.now.alias("update_ts"),
    )
    lake.replace_partitions(stored, PROGRESS_TABLE, PROGRESS_KEYS)
    if high is None or not lake.exists("raw.clients"):
        return spark.createDataFrame([], schema).drop("dat_ref_carga")
    return landing.read_csv(spark, raw_path, schema).drop("dat_ref_carga")


def create_lake_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the layer schemas and their tables twice over; the second pass changes nothing."""
    prepare(spark)
    root = run_folder(spark, "lake")
    ddl.create_lake_layers(spark, root)
    return ddl.create_lake_layers(spark, root)
