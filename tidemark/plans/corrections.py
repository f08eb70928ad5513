"""Corrections of a loaded lake after its quality rules were edited.

Edited rules reach only the rows of later loads.  What was loaded before is corrected
here in two ways: rejected rows that now pass are brought into silver one by one, or
all of silver is built again from bronze.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.dedup import latest_per_key, newest_first
from tidemark.operators.privacy import apply_policies
from tidemark.operators.quality import JSON_OPTIONS, gate_flag, row_to_json
from tidemark.plans import layers
from tidemark.plans.broker import BrokerData
from tidemark.plans.feeds import INVESTORS, POSITIONS, POSTAL_CODES, QUOTES, SilverSpec
from tidemark.sources.lake import AUDIT_TABLE, BATCH_ID, Lake

REJECTS_TABLE = "mngt.dq_rejected_rows"
#: Quarantined rows that have since passed.  The quarantine itself is never rewritten.
RELEASED_TABLE = "mngt.dq_released_rows"
RECORD = ["origin_table", "load", "json_rejected_row"]
REPLAY = "REPLAY"


def quarantined(lake: Lake) -> DataFrame:
    """The rows that are still in quarantine."""
    rejects = lake.read(REJECTS_TABLE)
    if not lake.exists(RELEASED_TABLE):
        return rejects
    return rejects.join(lake.read(RELEASED_TABLE).select(*RECORD).distinct(), RECORD, "left_anti")


def clear_rows(records: DataFrame, bronze: DataFrame, spec: SilverSpec, masks: dict[str, str]) -> DataFrame:
    """The typed bronze row behind each quarantine record, with its values from before masking.

    A record holds every silver column, masked ones included, so a row is known by the columns that
    no mask touches.  Rows that agree in all of these differ in masked values only; the one that the
    load had chosen is the first of them in the load's own order.
    """
    typed = layers.type_columns(bronze, spec)
    visible = [c for c in spec.columns if c not in masks]
    row = F.from_json("json_rejected_row", typed.select(*spec.columns).schema, JSON_OPTIONS)
    wanted = records.select(*RECORD, row.alias("row")).select(*RECORD, row_to_json([f"row.{c}" for c in visible]).alias("_trace"))
    found = typed.withColumn("_trace", row_to_json(visible)).join(wanted, "_trace").drop("_trace")
    return latest_per_key(found, RECORD, newest_first(*layers.tie_break(spec)))


def replay_rejected(lake: Lake, data: BrokerData, spec: SilverSpec, batch_id: int) -> None:
    """Judge ``spec``'s quarantined rows by the rules that ``data`` holds now, and let those that pass into silver.

    Rules see clear values; rows are masked once, on their way into silver.  Rows are written to silver
    first and released from quarantine after that: a replay that was cut short can be run again, and
    running one twice changes nothing.  A client's newer row in silver stays the current one.
    """
    if lake.exists(REJECTS_TABLE):
        bronze = data.bronze_for(spec)
        masks = layers.silver_masks(data.policies, spec, bronze)
        records = quarantined(lake).where(F.col("origin_table") == spec.source_table)
        passing = clear_rows(records, bronze, spec, masks).where(gate_flag(data.rule_set(spec))).persist()
        try:
            newest = latest_per_key(passing, spec.keys, newest_first(*layers.tie_break(spec))).select(*spec.columns)
            stored = apply_policies(newest, masks).withColumn("process_timestamp", data.now)
            lake.write_changes(stored, spec.target_table, batch_id, data.now_text)
            lake.replace_partitions(passing.select(*RECORD, F.lit(batch_id).cast("bigint").alias(BATCH_ID)), RELEASED_TABLE, [BATCH_ID])
        finally:
            passing.unpersist()
    rows = lake.read(spec.target_table).where(F.col(BATCH_ID) == batch_id).count()
    lake.record_load(spec.target_table, batch_id, data.now_text, REPLAY, rows)


def current_with_origin(lake: Lake, spec: SilverSpec) -> DataFrame:
    """Silver's current rows; ``replayed`` tells which of them came out of quarantine."""
    newest = latest_per_key(lake.read(spec.target_table), spec.keys, [*newest_first(spec.event_time), F.col(BATCH_ID).desc()])
    replays = lake.read(AUDIT_TABLE).where((F.col("table_name") == spec.target_table) & (F.col("operation") == REPLAY))
    replays = replays.select(F.col("version").cast("bigint").alias(BATCH_ID), F.lit(True).alias("_replay")).distinct()
    return newest.join(replays, BATCH_ID, "left").select(*spec.columns, F.coalesce("_replay", F.lit(False)).alias("replayed"))


#: How each silver table's key is reported: the client's id and the code, where it has them.
REPORTED_KEYS = ((POSTAL_CODES, None, "cep"), (INVESTORS, "id", None), (POSITIONS, "clientId", "symbol"), (QUOTES, None, "symbol"))


def _keys(lake: Lake, rebuilt: bool) -> DataFrame:
    """The keys of all silver tables."""
    return reduce(DataFrame.unionByName, [
        lake.read(spec.target_table).select(
            F.lit(spec.target_table).alias("table_name"),
            (F.col(client) if client else F.lit(None)).cast("int").alias("client_id"),
            (F.col(code) if code else F.lit(None)).cast("string").alias("code"),
            F.lit(rebuilt).alias("_rebuilt"),
        )
        for spec, client, code in REPORTED_KEYS
    ])


def changed_keys(before: Lake, after: Lake) -> DataFrame:
    """Keys that only one of two lakes has in silver (NULL equals NULL), as 'added' or 'removed'."""
    both = _keys(before, False).unionByName(_keys(after, True))
    sides = both.groupBy("table_name", "client_id", "code").agg(F.min("_rebuilt").alias("_added"), F.max("_rebuilt").alias("_in_new"))
    return sides.where("_added = _in_new").select(
        "table_name", "client_id", "code", F.when(F.col("_added"), "added").otherwise("removed").alias("change")
    )
