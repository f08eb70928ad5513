"""Runnable jobs of the broker lakehouse, one per published result.

Each job takes a Spark session and the folder holding the raw input tables,
runs its step of the pipeline (writing lake tables under a fresh folder of
the shared checkpoint root where the step writes) and returns the result as
a DataFrame.  Parameters that a scheduler would pass (the run's clock, the
last refresh, the snapshot spacing) have documented defaults.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.masking import mask_column
from tidemark.operators import history, monitoring, privacy, progress
from tidemark.operators.dedup import latest_per_key, newest_first
from tidemark.operators.quality import PASSED, failed_rule_counts, gate_flag, quarantine_records
from tidemark.plans import corrections, daily, layers, portfolio, refresh, reports, requests, returns, snapshots
from tidemark.plans.broker import BrokerData
from tidemark.plans.corrections import REJECTS_TABLE
from tidemark.plans.feeds import INVESTOR_COLUMNS, INVESTORS, POSITIONS, POSTAL_CODES, QUOTES, SILVER_SPECS, SilverSpec
from tidemark.session import prepare, run_folder
from tidemark.sources.lake import AUDIT_TABLE, BATCH_ID, COMMITTED_AT, PROGRESS_KEYS, PROGRESS_TABLE, Lake

# Clock of a run: after the last late arrival of the March 2024 data window.
RUN_TIME = "2024-04-04 00:00:00"
# Last gold refresh (epoch seconds of 2024-03-30 00:00:00 UTC) and its lookback.
LAST_REFRESH_EPOCH = 1711756800
LOOKBACK_SECONDS = 30
# Largest age of a quote that still counts as current.
QUOTE_MAX_AGE_MINUTES = 15
# Messages enqueued later than this after their event time are late.
LATE_LIMIT_SECONDS = 30
# Spacing of portfolio snapshots.
SNAPSHOT_MINUTES = 2
# Past instant for reads of the portfolio history.
AS_OF = "2024-03-15 12:00:00"
# Days whose opening portfolios are compared.
COMPARED_DAYS = ("2024-03-11", "2024-03-21")
# Split between the first gold build and its incremental refresh.
REFRESH_CUT = "2024-03-20 00:00:00"

# Load date whose batches run a second time.
RETRIED_DAY = "2024-03-15"
# The client rule that is switched off before rejected rows are judged again, and the rule edits of a rebuild.
RETIRED_RULE = 13
RULE_EDITS = {4: True, 13: False, 14: True}
# First and last day over which returns are followed.
RETURN_DAYS = ("2024-03-02", "2024-03-31")

GOLD_KEYS = ("client_id", "stock_symbol")
REJECTS_SCHEMA = (
    "origin_table string, id_tbl_qlty int, filter_stmt string, json_rejected_row string, process_timestamp timestamp"
)

# Anything that takes the alert rows: a table append, a chat or e-mail sender.
AlertSink = Callable[[DataFrame], None]


def _data(spark: SparkSession, data_dir: str, now: str = RUN_TIME) -> BrokerData:
    return BrokerData(prepare(spark), data_dir, now)


def _union(spark: SparkSession, schema: str, parts: list[DataFrame]) -> DataFrame:
    """All parts by column name; an empty table of ``schema`` if there are none."""
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def store_rejects(lake: Lake, records: DataFrame, load: str) -> None:
    """Add one load's rejected rows; a retry of the load replaces its own and no others."""
    lake.replace_partitions(records.withColumn("load", F.lit(load)), REJECTS_TABLE, ["id_tbl_qlty", "load"])


# ------------------------------------------------------------------ gold


def client_portfolio(spark: SparkSession, data_dir: str, now: str = RUN_TIME) -> DataFrame:
    """Each client's current holdings valued at the latest quote, stored as gold."""
    data = _data(spark, data_dir, now)
    lake = Lake(spark, run_folder(spark, "client-portfolio"))
    gold = data.gold().withColumn("process_timestamp", data.now)
    lake.write_changes(gold, "gold.client_portfolio", batch_id=0, committed_at=now)
    return lake.current("gold.client_portfolio", GOLD_KEYS).select(*portfolio.GOLD_COLUMNS)


def positions_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    return portfolio.positions_with_quotes(data.silver_positions(), data.silver_quotes())


def unquoted_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    return portfolio.unquoted_positions(data.silver_positions(), data.silver_quotes())


def quotes_to_holders(
    spark: SparkSession, data_dir: str, last_epoch: int = LAST_REFRESH_EPOCH, lookback: int = LOOKBACK_SECONDS
) -> DataFrame:
    data = _data(spark, data_dir)
    return portfolio.quotes_to_holders(data.silver_quotes(), data.silver_positions(), last_epoch, lookback)


def changed_positions_since(
    spark: SparkSession, data_dir: str, last_epoch: int = LAST_REFRESH_EPOCH, lookback: int = LOOKBACK_SECONDS
) -> DataFrame:
    data = _data(spark, data_dir)
    return portfolio.changed_positions_since(data.silver_positions(), data.silver_quotes(), last_epoch, lookback)


def client_total_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.client_total_value(_data(spark, data_dir).gold())


def symbol_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.symbol_exposure(_data(spark, data_dir).gold())


def portfolio_with_client_details(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    details = portfolio.portfolio_with_client_details(data.gold(), data.silver_investors(), data.silver_postal_codes())
    return details.drop("regiao")


def portfolio_value_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    details = portfolio.portfolio_with_client_details(data.gold(), data.silver_investors(), data.silver_postal_codes())
    return portfolio.portfolio_value_by_state(details)


def orphan_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    return portfolio.orphan_positions(data.silver_positions(), data.silver_investors())


def postal_enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    return portfolio.postal_enrichment_coverage(data.silver_investors(), data.silver_postal_codes())


def quote_staleness(
    spark: SparkSession, data_dir: str, now: str = RUN_TIME, max_age_minutes: int = QUOTE_MAX_AGE_MINUTES
) -> DataFrame:
    data = _data(spark, data_dir, now)
    return portfolio.quote_staleness(data.silver_positions(), data.silver_quotes(), data.now, max_age_minutes)


def client_profile(spark: SparkSession, data_dir: str, now: str = RUN_TIME) -> DataFrame:
    """Each current client, masked, with its postal address; stored as gold and audited."""
    data = _data(spark, data_dir, now)
    lake = Lake(spark, run_folder(spark, "client-profile"))
    profile = portfolio.client_profile(data.silver_investors(), data.silver_postal_codes())
    lake.write_changes(profile.withColumn("process_timestamp", data.now), "gold.client_profile", batch_id=0, committed_at=now)
    lake.record_load("gold.client_profile", 0, now, "MERGE", lake.read("gold.client_profile").count())
    return lake.current("gold.client_profile", ["client_id"]).select(*profile.columns)


def _known_before(spark: SparkSession, data_dir: str, day: str) -> BrokerData:
    """The broker's inputs as they were when ``day`` began (UTC)."""
    only = {"position_messages": f"dat_ref_carga < DATE'{day}'", "quote_pages": f"fetched_at < TIMESTAMP'{day} 00:00:00'"}
    return BrokerData(prepare(spark), data_dir, f"{day} 00:00:00", only)


def value_change_by_cause(
    spark: SparkSession, data_dir: str, first_day: str = COMPARED_DAYS[0], second_day: str = COMPARED_DAYS[1]
) -> DataFrame:
    """How far price moves and changed holdings moved each client's value between two days."""
    before, after = (_known_before(spark, data_dir, day).gold() for day in (first_day, second_day))
    return portfolio.value_change_by_cause(before, after)


def implied_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and sales derived from successive position messages."""
    data = _data(spark, data_dir)
    quotes = layers.type_columns(data.landed_quotes(), QUOTES)
    return portfolio.implied_trades(reports.decoded_messages(data.table("position_messages")), quotes)


def quote_history_as_of(spark: SparkSession, data_dir: str, at: str = AS_OF) -> DataFrame:
    """The silver quotes as they stood at a past instant: only pages fetched by then count."""
    data = BrokerData(prepare(spark), data_dir, at, {"quote_pages": f"fetched_at <= TIMESTAMP'{at}'"})
    return data.silver_quotes().select(*QUOTES.columns)


# ---------------------------------------------------------------- silver


def _silver_load(spark: SparkSession, data_dir: str, spec: SilverSpec, now: str) -> DataFrame:
    lake = Lake(spark, run_folder(spark, f"silver-{spec.entity}"))
    _load_silver(lake, _data(spark, data_dir, now), spec)
    return lake.current(spec.target_table, spec.keys).select(*spec.columns)


def _load_silver(lake: Lake, data: BrokerData, spec: SilverSpec) -> None:
    """One silver load: refine the feed as one batch, quarantine, upsert, audit."""
    now = data.now_text
    refined = data.refined(spec)
    gated = refined.gated.persist()
    try:
        rule_set = data.rule_set(spec)
        if rule_set is not None:
            rejected = gated.where(~F.col(PASSED)).drop(PASSED)
            records = quarantine_records(rejected, spec.source_table, rule_set, spec.columns, data.now)
            store_rejects(lake, records, now)
        passed = gated.where(F.col(PASSED)).drop(PASSED).withColumn("process_timestamp", data.now)
        lake.write_changes(passed, spec.target_table, batch_id=0, committed_at=now)
    finally:
        gated.unpersist()
    written = lake.read(spec.target_table)
    lake.record_load(spec.target_table, 0, now, "MERGE", written.count())


def replay_rejected_clients(spark: SparkSession, data_dir: str, rule: int = RETIRED_RULE, now: str = RUN_TIME) -> DataFrame:
    """Silver clients after the rule ``rule`` was switched off and the quarantined rows were judged again."""
    data, lake = _data(spark, data_dir, now), Lake(spark, run_folder(spark, "replay-clients"))
    _load_silver(lake, data, INVESTORS)
    corrections.replay_rejected(lake, data.with_rule_edits({rule: False}), INVESTORS, batch_id=1)
    return corrections.current_with_origin(lake, INVESTORS)


def rebuild_after_rule_edit(
    spark: SparkSession, data_dir: str, edits: dict[int, bool] | None = None, now: str = RUN_TIME
) -> DataFrame:
    """Keys that come or go when all of silver is built again under edited rules (id to on or off).

    The rebuilt tables lie beside the old ones, so readers of these keep whole tables, and a rebuild
    that was cut short leaves nothing half done.
    """
    data, root = _data(spark, data_dir, now), run_folder(spark, "rule-edit")
    edited = data.with_rule_edits(RULE_EDITS if edits is None else edits)
    before, after = Lake(spark, f"{root}/loaded"), Lake(spark, f"{root}/rebuilt")
    after.overwrite(edited.rules, "mngt.dq_rule_stmt")
    loads = [(lake, rules, spec) for lake, rules in ((before, data), (after, edited)) for spec in SILVER_SPECS]
    # The tables do not depend on one another.
    with ThreadPoolExecutor(len(SILVER_SPECS)) as pool:
        list(pool.map(lambda load: _load_silver(*load), loads))
    return corrections.changed_keys(before, after)


def customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts of one person: clients linked by document, or by e-mail and phone, and so on along the chain.

    Clear values are compared but never stored: the tables of the search hold ids alone.
    """
    data, lake = _data(spark, data_dir), Lake(spark, run_folder(spark, "customers"))
    clients = layers.refine(data.bronze_investors(), INVESTORS, data.rule_set(INVESTORS), {}).passed

    def store(df: DataFrame, name: str) -> DataFrame:
        lake.overwrite(df, f"work.{name}")
        return lake.read(f"work.{name}")

    return portfolio.customer_groups(clients, store)


def client_returns(spark: SparkSession, data_dir: str, first_day: str = RETURN_DAYS[0], last_day: str = RETURN_DAYS[1]) -> DataFrame:
    """How each client's holdings did from day to day, whatever was bought or sold meanwhile."""
    return returns.client_returns(_data(spark, data_dir), first_day, last_day)


def silver_quotes(spark: SparkSession, data_dir: str, now: str = RUN_TIME) -> DataFrame:
    return _silver_load(spark, data_dir, QUOTES, now)


def silver_investors(spark: SparkSession, data_dir: str, now: str = RUN_TIME) -> DataFrame:
    return _silver_load(spark, data_dir, INVESTORS, now)


def silver_postal_codes(spark: SparkSession, data_dir: str, now: str = RUN_TIME) -> DataFrame:
    return _silver_load(spark, data_dir, POSTAL_CODES, now)


def silver_quarantine(spark: SparkSession, data_dir: str, now: str = RUN_TIME) -> DataFrame:
    """Rows rejected by the four silver gates, with table, rule set and predicate."""
    data = _data(spark, data_dir, now)
    parts = []
    for spec in SILVER_SPECS:
        rule_set = data.rule_set(spec)
        if rule_set is None:
            continue
        rejected = data.refined(spec).rejected
        parts.append(quarantine_records(rejected, spec.source_table, rule_set, spec.columns, data.now))
    lake = Lake(spark, run_folder(spark, "quarantine"))
    store_rejects(lake, _union(spark, REJECTS_SCHEMA, parts), now)
    return lake.read(REJECTS_TABLE).select(
        "origin_table", F.col("id_tbl_qlty").cast("int").alias("id_tbl_qlty"), "filter_stmt", "json_rejected_row", "process_timestamp"
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per origin table and failed rule, with the origin's total."""
    data = _data(spark, data_dir)
    parts = []
    for spec in SILVER_SPECS:
        rule_set = data.rule_set(spec)
        if rule_set is None:
            continue
        bronze = data.bronze_for(spec)
        rejected = layers.refine(bronze, spec, rule_set, {}).rejected
        parts.append(failed_rule_counts(rejected, rule_set).select(F.lit(spec.source_table).alias("origin_table"), "*"))
    schema = "origin_table string, id_stmt int, nm_stmt string, rejected_rows long, total_rejected long"
    return _union(spark, schema, parts)


def quality_gate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per silver load: rows entering the gate, passing and rejected."""
    data = _data(spark, data_dir)
    parts = [
        data.refined(spec).gated.agg(
            F.lit(spec.target_table).alias("target_table"),
            F.count("*").alias("gate_input"),
            F.count(F.when(F.col(PASSED), True)).alias("passed"),
            F.count(F.when(~F.col(PASSED), True)).alias("rejected"),
        )
        for spec in SILVER_SPECS
    ]
    return _union(spark, "target_table string, gate_input long, passed long, rejected long", parts)


# ------------------------------------------------------------ monitoring


def _audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).table("load_audit")


def last_data_write(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.last_data_write(_audit(spark, data_dir))


def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.first_load(_audit(spark, data_dir))


def recent_loads(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    return monitoring.recent_loads(_audit(spark, data_dir), n).select(
        "table_name", "version", "committed_at", "operation", "num_output_rows"
    )


def load_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.load_audit_summary(_audit(spark, data_dir))


def step_last_write(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    writes = monitoring.last_data_write(data.table("load_audit"))
    return monitoring.step_last_write(data.table("flow_steps"), writes).select(
        "flow_name", "sequence", "step_name", "step_time"
    )


def flow_lag(spark: SparkSession, data_dir: str, now: str = RUN_TIME) -> DataFrame:
    data = _data(spark, data_dir, now)
    writes = monitoring.last_data_write(data.table("load_audit"))
    steps = monitoring.step_last_write(data.table("flow_steps"), writes)
    return monitoring.flow_lag(steps, data.now)


def _alert_log(spark: SparkSession, label: str) -> AlertSink:
    """The default alert sender: append to the partitioned alert table of a fresh lake folder."""
    lake = Lake(spark, run_folder(spark, label))
    return lambda alerts: lake.append(alerts.select(*monitoring.ALERT_COLUMNS), "mngt.monitor_alerts", ["origin"])


def flow_alerts(spark: SparkSession, data_dir: str, now: str = RUN_TIME, send: AlertSink | None = None) -> DataFrame:
    """One alert per flow with late steps, handed to ``send`` (default: the alert table)."""
    data = _data(spark, data_dir, now)
    alerts = monitoring.flow_alerts(flow_lag(spark, data_dir, now), data.now)
    (send or _alert_log(spark, "flow-alerts"))(alerts)
    return alerts


def table_freshness(spark: SparkSession, data_dir: str, now: str = RUN_TIME) -> DataFrame:
    data = _data(spark, data_dir, now)
    return monitoring.table_freshness(data.table("load_audit"), data.table("freshness_limits"), data.now)


def freshness_alerts(
    spark: SparkSession, data_dir: str, now: str = RUN_TIME, send: AlertSink | None = None
) -> DataFrame:
    """One alert per delayed table, handed to ``send`` (default: the alert table)."""
    data = _data(spark, data_dir, now)
    freshness = monitoring.table_freshness(data.table("load_audit"), data.table("freshness_limits"), data.now)
    alerts = monitoring.freshness_alerts(freshness, data.now)
    (send or _alert_log(spark, "freshness-alerts"))(alerts)
    return alerts


# --------------------------------------------------------------- reports


def decode_position_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's body fields as text and typed, with a readability flag."""
    decoded = reports.decoded_messages(_data(spark, data_dir).table("position_messages"))
    return decoded.drop("enqueued")


def late_position_messages(spark: SparkSession, data_dir: str, limit_seconds: int = LATE_LIMIT_SECONDS) -> DataFrame:
    decoded = reports.decoded_messages(_data(spark, data_dir).table("position_messages"))
    return reports.late_position_messages(decoded, limit_seconds)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_deliveries(_data(spark, data_dir).table("position_messages"))


def position_change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = reports.decoded_messages(_data(spark, data_dir).table("position_messages"))
    return reports.position_change_activity(decoded)


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and typed column: present texts and those that fail to parse."""
    data = _data(spark, data_dir)
    parts = [reports.cast_failures(data.bronze_for(spec), spec, spec.entity) for spec in SILVER_SPECS]
    return reduce(DataFrame.unionByName, parts)


def daily_last_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    return reports.daily_last_quote(layers.type_columns(data.landed_quotes(), QUOTES))


def quote_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quote_fetch_errors(_data(spark, data_dir).table("quote_pages"))


def bronze_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bronze client / postal-code table and source file: rows and ingestion span."""
    data = _data(spark, data_dir)
    return reports.file_lineage(data.bronze_investors(), INVESTORS.source_table).unionByName(
        reports.file_lineage(data.bronze_postal_codes(), POSTAL_CODES.source_table)
    )


# ------------------------------------------------------------ governance


def resolve_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).resolved_rules.select("id_tbl_qlty", "target_name", "id_stmt", "stmt")


def compile_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).compiled_rules


def _silver_schemas(data: BrokerData) -> dict:
    return {
        spec.target_table: layers.type_columns(data.bronze_for(spec), spec).select(*spec.columns).schema
        for spec in (INVESTORS, POSTAL_CODES)
    }


def validate_masking_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active masking policies that cannot be applied, one row per problem."""
    data = _data(spark, data_dir)
    columns = privacy.schema_columns(spark, _silver_schemas(data))
    return privacy.policy_problems(data.policies, columns)


def load_governance_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rule catalog and the valid masking policies; list every policy with ``stored``."""
    data = _data(spark, data_dir)
    lake = Lake(spark, run_folder(spark, "governance"))
    rules = data.table("quality_rules").select(
        F.col("id_stmt").cast("int"), "nm_stmt", "stmt", F.col("active").cast("boolean")
    )
    targets = data.table("quality_targets").select(
        F.col("id_tbl_qlty").cast("int"), "target_tbl_schm", "target_tbl_nm", F.col("active").cast("boolean")
    )
    links = data.table("quality_links").select(F.col("id_tbl_qlty").cast("int"), F.col("id_stmt").cast("int"))
    lake.overwrite(rules, "mngt.dq_rule_stmt")
    lake.overwrite(targets, "mngt.dq_table_qlty")
    lake.overwrite(links, "mngt.dq_table_rule_stmts")
    status = privacy.policy_status(data.policies)
    lake.overwrite(status.where(F.col("stored")).drop("stored"), "mngt.pii_table_config")
    return status


def mask_investor_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client rows kept per id, with the active masking policies applied."""
    gated = _data(spark, data_dir).refined(INVESTORS).gated
    return gated.select("id", "email", "phone", "doc_number", "account_number", "account_type", "name")


def masking_leak_check(spark: SparkSession, data_dir: str, now: str = RUN_TIME) -> DataFrame:
    """Per protected column: stored client values (silver and quarantine) equal to a clear
    value the mask would change.  Stored rows are read back from the written tables and
    matched to their clear bronze rows by id and lineage."""
    data = _data(spark, data_dir, now)
    lake = Lake(spark, run_folder(spark, "leak-check"))
    spec = INVESTORS
    bronze = data.bronze_for(spec)
    masks = layers.silver_masks(data.policies, spec, bronze)
    clear = layers.refine(bronze, spec, data.rule_set(spec), {}).gated.drop(PASSED)
    refined = layers.refine(bronze, spec, data.rule_set(spec), masks)
    lake.write_changes(refined.passed, spec.target_table, 0, now)
    rule_set = data.rule_set(spec)
    if rule_set is not None:
        lake.append(quarantine_records(refined.rejected, spec.source_table, rule_set, spec.columns, data.now), "mngt.dq_rejected_rows")
    schema = layers.type_columns(bronze, spec).select(*spec.columns).schema
    stored = lake.read(spec.target_table).select(*spec.columns)
    if rule_set is not None:
        quarantined = lake.read("mngt.dq_rejected_rows").select(
            F.from_json("json_rejected_row", schema, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}).alias("r")
        ).select("r.*")
        stored = stored.unionByName(quarantined)
    # Kept rows are one per typed id (NULL ids form one group), so the id
    # alone matches a stored row to its clear row.
    cols = sorted(masks)
    c = clear.select(F.col("id").alias("_clear_id"), *[F.col(x).alias(f"_clear_{x}") for x in cols])
    s = stored.select("id", *cols)
    joined = s.join(c, s["id"].eqNullSafe(c["_clear_id"]), "inner")
    checks = [
        F.struct(
            F.lit(x).alias("protect_column"),
            (
                F.col(x).eqNullSafe(F.col(f"_clear_{x}"))
                & ~mask_column(F.col(f"_clear_{x}"), masks[x]).eqNullSafe(F.col(f"_clear_{x}"))
            ).alias("_leak"),
        )
        for x in cols
    ]
    return (
        joined.select(F.explode(F.array(*checks)).alias("_c"))
        .groupBy(F.col("_c.protect_column").alias("protect_column"))
        .agg(F.count("*").alias("checked_rows"), F.count(F.when(F.col("_c._leak"), True)).alias("leaks"))
    )


# ---------------------------------------------------- progress and history


def progress_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One progress value per (group, name), the last update applied in commit order.

    Updates come from the load audit; each group is written to its own
    partition so a job only ever replaces its own progress.
    """
    data = _data(spark, data_dir)
    lake = Lake(spark, run_folder(spark, "progress"))
    updates = progress.audit_updates(data.table("load_audit"))
    current = progress.apply_updates(updates)
    lake.replace_partitions(current, PROGRESS_TABLE, PROGRESS_KEYS)
    return lake.read("mngt.control_proc_params").select("param_group", "param_name", "param_value", "update_ts")


def advance_client_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client extract's stored high-water mark after each landed load."""
    return progress.watermark_replay(_data(spark, data_dir).table("investor_rows"))


def snapshot_grid(spark: SparkSession, data_dir: str, minutes: int = SNAPSHOT_MINUTES) -> DataFrame:
    return history.snapshot_grid(_data(spark, data_dir).table("load_audit"), minutes)


def silver_positions_batched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current positions when each capture date is one load, merged by event time.

    Every capture date is refined on its own (newest row per key within the
    date, then the gate) and stored as its own batch of the silver change
    table, with its quarantine rows and audit entry; all dates are written by
    one distributed job.  The current state is the stored row with the newest
    event time per key (equal times go to the later date), so storing a date
    again changes nothing.
    """
    data = _data(spark, data_dir)
    lake = Lake(spark, run_folder(spark, "silver-orders-daily"))
    spec = POSITIONS
    rule_set = data.rule_set(spec)
    refined = layers.refine(data.bronze_positions_by_day(), spec, rule_set, {}, batch_col="dat_ref_carga")
    batch = F.date_format("dat_ref_carga", "yyyyMMdd").cast("bigint")
    gated = refined.gated.withColumn(BATCH_ID, batch).persist()
    try:
        passed = gated.where(F.col(PASSED)).drop(PASSED)
        stored = passed.withColumn("process_timestamp", data.now).withColumn(
            COMMITTED_AT, F.to_timestamp(F.date_add("dat_ref_carga", 1))
        )
        lake.replace_partitions(stored, spec.target_table, [BATCH_ID])
        if rule_set is not None:
            rejected = gated.where(~F.col(PASSED)).drop(PASSED)
            records = quarantine_records(rejected, spec.source_table, rule_set, spec.columns, data.now, [BATCH_ID])
            lake.replace_partitions(records, "mngt.dq_rejected_rows", ["id_tbl_qlty", BATCH_ID])
        audit = passed.groupBy(BATCH_ID, "dat_ref_carga").agg(F.count("*").alias("num_output_rows")).select(
            F.lit(spec.target_table).alias("table_name"),
            F.col(BATCH_ID).alias("version"),
            F.to_timestamp(F.date_add("dat_ref_carga", 1)).alias(COMMITTED_AT),
            F.lit("MERGE").alias("operation"),
            "num_output_rows",
            F.lit(spec.target_table).alias("_table"),
        )
        lake.replace_partitions(audit, AUDIT_TABLE, ["_table", "version"])
    finally:
        gated.unpersist()
    return lake.current(spec.target_table, spec.keys, newest_first("timestamp")).select(*spec.columns, "dat_ref_carga")


def portfolio_snapshots(spark: SparkSession, data_dir: str, minutes: int = SNAPSHOT_MINUTES) -> DataFrame:
    """Full portfolio at every grid instant, stored partitioned by snapshot date.

    Only instants after the stored progress are inserted, so running the
    catch-up again adds nothing; the last instant done is kept as progress.
    """
    data = _data(spark, data_dir)
    lake = Lake(spark, run_folder(spark, "portfolio-history"))
    snapshots.store_snapshots(lake, data, minutes)
    snapshots.store_snapshots(lake, data, minutes)  # a second catch-up finds nothing pending
    stored = lake.read(snapshots.HISTORY_TABLE)
    return stored.select(
        "snapshot_timestamp",
        F.col("snapshot_date").cast("date").alias("snapshot_date"),
        *portfolio.GOLD_COLUMNS,
    )


def client_value_history(spark: SparkSession, data_dir: str, minutes: int = SNAPSHOT_MINUTES) -> DataFrame:
    return snapshots.client_value_history(_data(spark, data_dir), minutes)


def portfolio_as_of(spark: SparkSession, data_dir: str, at: str = AS_OF) -> DataFrame:
    return snapshots.portfolio_as_of(_data(spark, data_dir), at)


def portfolio_refresh(spark: SparkSession, data_dir: str, cut: str = REFRESH_CUT, now: str = RUN_TIME) -> DataFrame:
    """Build gold from the loads before ``cut``, load the rest, then refresh only changed rows."""
    data = _data(spark, data_dir, now)
    lake = Lake(spark, run_folder(spark, "portfolio-refresh"))
    return refresh.run_refresh(data, lake, cut, now)


def daily_lake_runs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One run of the whole lake per load day, each carrying on from what the last one stored.

    ``root`` is the folder of a lasting lake: days that it has seen are not run again, and
    without new input nothing changes.  By default a new lake is built from the first day on.
    """
    root = root or run_folder(spark, "daily")
    daily.run_pending_days(spark, data_dir, root)
    lake = Lake(spark, root)
    if not lake.exists(AUDIT_TABLE):
        return spark.createDataFrame(
            [], "run_date date, landed_rows long, rejected_rows long, clients long, positions long, total_value decimal(33,3)"
        )
    return daily.run_report(lake)


def rejected_rows_by_batch(spark: SparkSession, data_dir: str, again: str = RETRIED_DAY) -> DataFrame:
    """Quarantined rows per feed and load date, after the batches of the date ``again`` ran twice."""
    root = run_folder(spark, "rejected-by-batch")
    daily.run_pending_days(spark, data_dir, root, gold=False, again=[date.fromisoformat(again)])
    lake = Lake(spark, root)
    if not lake.exists(AUDIT_TABLE):
        return spark.createDataFrame([], "origin_table string, batch_date date, gate_input long, rejected_rows long")
    return daily.rejects_by_batch(lake)


def quote_request_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested symbols that none of a request's pages answered."""
    data = _data(spark, data_dir)
    return requests.request_gaps(data.table("quote_pages"), Lake(spark, run_folder(spark, "requests")), data.now)


def client_profile_history(spark: SparkSession, data_dir: str, now: str = RUN_TIME) -> DataFrame:
    """Every version of each client's record with its period, masked; stored as gold."""
    data, spec = _data(spark, data_dir, now), INVESTORS
    bronze = data.bronze_investors()
    typed = layers.type_columns(bronze, spec).where("id IS NOT NULL AND updatetime IS NOT NULL")
    versions = latest_per_key(typed, ["id", "updatetime"], newest_first(*layers.tie_break(spec))).where(gate_flag(data.rule_set(spec)))
    profile = [c for c in INVESTOR_COLUMNS if c not in ("id", "updatetime")]
    periods = history.validity_periods(versions, ["id"], "updatetime", profile)
    lake = Lake(spark, run_folder(spark, "client-history"))
    lake.overwrite(privacy.apply_policies(periods, layers.silver_masks(data.policies, spec, bronze)), "gold.client_profile_hist")
    return lake.read("gold.client_profile_hist")
