"""Bronze to silver as a micro-batch stream.

Every micro-batch re-reads the governance tables, so rule and masking policy
edits reach a running stream at its next batch and only affect later rows.
Each batch is typed, deduplicated per key, gated, masked and then stored as
its own partition of the silver change table; rejected rows go to the
quarantine table and every batch is audited.  All writes are keyed by the
batch id, so a re-run batch replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.dedup import newest_first
from tidemark.operators.privacy import policy_status
from tidemark.operators.quality import PASSED, RuleSet, quarantine_records, resolve_rules, rule_set_for
from tidemark.plans import layers
from tidemark.plans.feeds import SilverSpec
from tidemark.sources.lake import BATCH_ID, COMMITTED_AT, Lake
from tidemark.streaming.runner import Trigger, run_to_end, start_batches

RULES_TABLE = "mngt.dq_rule_stmt"
TARGETS_TABLE = "mngt.dq_table_qlty"
LINKS_TABLE = "mngt.dq_table_rule_stmts"
POLICIES_TABLE = "mngt.pii_table_config"
QUARANTINE_TABLE = "mngt.dq_rejected_rows"
BATCH_LOG_TABLE = "mngt.silver_batches"

BATCH_LOG_SCHEMA = (
    "target_table string, batch_id bigint, gate_input bigint, passed bigint, rejected bigint, filter_stmt string, masks string"
)

FILE_PATH = "_file_path"
FILE_SIZE = "_file_size"


class Catalog:
    """Governance configuration, read from the management tables whenever asked."""

    def __init__(self, lake: Lake):
        self.lake = lake

    def store(self, rules: DataFrame, targets: DataFrame, links: DataFrame, policies: DataFrame) -> DataFrame:
        """Replace the rule catalog; store the policies naming a known operation.

        Returns every policy with its ``stored`` flag, so invalid ones can be reported.
        """
        self.lake.overwrite(rules.select(F.col("id_stmt").cast("int"), "nm_stmt", "stmt", F.col("active").cast("boolean")), RULES_TABLE)
        self.lake.overwrite(
            targets.select(F.col("id_tbl_qlty").cast("int"), "target_tbl_schm", "target_tbl_nm", F.col("active").cast("boolean")),
            TARGETS_TABLE,
        )
        self.lake.overwrite(links.select(F.col("id_tbl_qlty").cast("int"), F.col("id_stmt").cast("int")), LINKS_TABLE)
        status = policy_status(policies)
        self.lake.overwrite(status.where(F.col("stored")).drop("stored"), POLICIES_TABLE)
        return status

    def rule_set(self, spec: SilverSpec) -> RuleSet | None:
        resolved = resolve_rules(self.lake.read(RULES_TABLE), self.lake.read(TARGETS_TABLE), self.lake.read(LINKS_TABLE))
        return rule_set_for(resolved, spec.target_table)

    def policies(self) -> DataFrame:
        return self.lake.read(POLICIES_TABLE)


def refine_batches(
    lake: Lake, spec: SilverSpec, catalog: Catalog | None, committed_at: str
) -> Callable[[DataFrame, int], None]:
    """The per-batch silver load: dedup, type, gate, quarantine, mask, store, audit.

    Without a catalog the target has neither rules nor masks.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        files = None
        if FILE_PATH in batch.columns:
            files = batch.select(FILE_PATH, FILE_SIZE).distinct()
            batch = batch.drop(FILE_PATH, FILE_SIZE)
        rule_set = catalog.rule_set(spec) if catalog else None
        masks = layers.silver_masks(catalog.policies(), spec, batch) if catalog else {}
        refined = layers.refine(batch, spec, rule_set, masks)
        gated = refined.gated.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")).persist()
        now = F.lit(committed_at).cast("timestamp")
        try:
            counts = gated.agg(
                F.count("*").alias("gate_input"),
                F.count(F.when(F.col(PASSED), True)).alias("passed"),
            ).first()
            if rule_set is not None:
                rejected = gated.where(~F.col(PASSED)).drop(PASSED)
                records = quarantine_records(rejected, spec.source_table, rule_set, spec.columns, now)
                lake.replace_partitions(
                    records.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")).withColumn("_origin", F.lit(spec.entity)),
                    QUARANTINE_TABLE,
                    ["id_tbl_qlty", "_origin", BATCH_ID],
                )
            passed = gated.where(F.col(PASSED)).drop(PASSED, BATCH_ID).withColumn("process_timestamp", now)
            lake.write_changes(passed, spec.target_table, batch_id, committed_at)
            lake.record_load(spec.target_table, batch_id, committed_at, "MERGE", counts["passed"])
            log = gated.sparkSession.createDataFrame(
                [(spec.target_table, batch_id, counts["gate_input"], counts["passed"],
                  counts["gate_input"] - counts["passed"], rule_set.filter_stmt if rule_set else None,
                  ", ".join(f"{c}:{op}" for c, op in sorted(masks.items())))],
                BATCH_LOG_SCHEMA,
            )
            if files is not None:
                sizes = files.agg(F.count("*").alias("files"), F.sum(FILE_SIZE).alias("bytes"), F.max(FILE_SIZE).alias("largest_file")).first()
                log = log.withColumns({k: F.lit(sizes[k]).cast("bigint") for k in ("files", "bytes", "largest_file")})
            lake.replace_partitions(log.withColumn("_target", F.lit(spec.entity)).withColumn("_batch", F.lit(batch_id)), BATCH_LOG_TABLE, ["_target", "_batch"])
        finally:
            gated.unpersist()

    return write


def with_file_sizes(stream: DataFrame) -> DataFrame:
    """Carry each row's source file path and size, for per-batch byte accounting."""
    return stream.select("*", F.col("_metadata.file_path").alias(FILE_PATH), F.col("_metadata.file_size").alias(FILE_SIZE))


def silver_refine_stream(
    lake: Lake, bronze_stream: DataFrame, spec: SilverSpec, catalog: Catalog | None, committed_at: str,
    trigger: Trigger = Trigger(),
):
    """Run the silver load of ``spec`` over a bronze stream."""
    layout = layers.type_columns(bronze_stream, spec).select(
        *spec.columns, *(F.lit(None).cast("timestamp").alias(c) for c in ("process_timestamp", COMMITTED_AT)), F.lit(0).cast("bigint").alias(BATCH_ID)
    )
    lake.declare(spec.target_table, layout.schema)
    query = start_batches(
        bronze_stream, f"silver_{spec.entity}", lake.checkpoint(spec.target_table),
        refine_batches(lake, spec, catalog, committed_at), trigger,
    )
    return run_to_end(query) if trigger.available_now else query


def start_silver_stream(
    lake: Lake,
    spec: SilverSpec,
    catalog: Catalog,
    committed_at: str,
    max_bytes_per_trigger: int | None = None,
    trigger: Trigger = Trigger(available_now=False, seconds=60),
):
    """Stream the bronze table of ``spec`` into silver.

    ``max_bytes_per_trigger`` caps how much each micro-batch reads; it is a
    reader option, so it bounds the batch rather than the write.
    """
    path = lake.path(spec.source_table)
    reader = lake.spark.readStream.schema(lake.read(spec.source_table).schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    stream = with_file_sizes(reader.parquet(path)).drop(BATCH_ID)
    return silver_refine_stream(lake, stream, spec, catalog, committed_at, trigger)


def current_silver(lake: Lake, spec: SilverSpec) -> DataFrame:
    """Silver now: per key the stored row with the newest event time, later batch on ties."""
    return lake.current(spec.target_table, spec.keys, newest_first(spec.event_time)).select(*spec.columns)


def batch_log(lake: Lake) -> DataFrame:
    """One row per micro-batch; files and bytes are there if the stream carried them."""
    if not lake.exists(BATCH_LOG_TABLE):
        return lake.spark.createDataFrame([], BATCH_LOG_SCHEMA + ", files bigint, bytes bigint, largest_file bigint")
    return lake.read(BATCH_LOG_TABLE).drop("_target", "_batch")
