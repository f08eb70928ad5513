"""An append-only log of messages, each kept exactly once.

Brokers deliver messages again, and a bronze load that is retried writes its rows into new
files, which a stream reads like any others.  The log therefore takes a message only if it
does not hold it yet.  Copies of a message carry the same load date, so each micro-batch is
compared with the logged messages of its own dates alone, however long the log has grown.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.quality import PASSED, gate_flag, quarantine_records
from tidemark.plans import layers
from tidemark.plans.feeds import SilverSpec
from tidemark.sources.lake import BATCH_ID, Lake
from tidemark.streaming.runner import Trigger, run_to_end, start_batches
from tidemark.streaming.silver import Catalog


def log_tables(spec: SilverSpec) -> tuple[str, str]:
    """The log of accepted messages and that of failed ones."""
    return f"{spec.target_table}_log", f"mngt.rejected_{spec.entity}_log"


def append_once(lake: Lake, spec: SilverSpec, catalog: Catalog, message: str, day: str, now: str) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: type, judge and append the messages (known by ``message``) that neither log holds.

    A micro-batch that runs again does not count its own earlier rows as known, so it writes the same ones in their place.
    """
    accepted, failed = log_tables(spec)
    staged = f"work.{spec.entity}_log"

    def write(batch: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in batch.select(day).distinct().collect()]  # load dates: few, whatever the volume
        known = [
            lake.read(t).where(F.col(day).isin(days) & (F.col(BATCH_ID) != batch_id)).select(day, message)
            for t in (accepted, failed) if lake.exists(t)
        ]
        rule_set = catalog.rule_set(spec)
        new = layers.type_columns(batch, spec).dropDuplicates([day, message])
        for logged in known:
            new = new.join(logged, [day, message], "left_anti")
        # Stored before the logs change, because what is new depends on what they hold.
        judged = new.withColumns({PASSED: gate_flag(rule_set), BATCH_ID: F.lit(batch_id).cast("bigint")})
        lake.replace_partitions(judged.select(*spec.columns, day, PASSED, BATCH_ID), staged, [BATCH_ID])
        judged = lake.read(staged).where(F.col(BATCH_ID) == batch_id)
        lake.replace_partitions(judged.where(PASSED).drop(PASSED), accepted, [day, BATCH_ID])
        if rule_set is not None:
            rejected = judged.where(~F.col(PASSED))
            records = quarantine_records(rejected, spec.source_table, rule_set, spec.columns, F.lit(now), [message, day, BATCH_ID])
            lake.replace_partitions(records, failed, [day, BATCH_ID])
        lake.record_load(accepted, batch_id, now, "STREAMING UPDATE", judged.where(PASSED).count())

    return write


def log_messages(lake: Lake, spec: SilverSpec, catalog: Catalog, message: str, day: str, now: str, trigger: Trigger = Trigger()):
    """Stream ``spec``'s bronze table, partitioned by ``day``, into its log."""
    schema = lake.read(spec.source_table).schema
    accepted, _ = log_tables(spec)
    # A retried load can replace files that the stream has listed but not read: their rows come with the new files.
    stream = lake.spark.readStream.schema(schema).option("ignoreMissingFiles", "true").parquet(lake.path(spec.source_table))
    layout = layers.type_columns(stream, spec).select(*spec.columns, day, F.lit(0).cast("bigint").alias(BATCH_ID))
    lake.declare(accepted, layout.schema)
    query = start_batches(stream, f"log_{spec.entity}", lake.checkpoint(accepted), append_once(lake, spec, catalog, message, day, now), trigger)
    return run_to_end(query) if trigger.available_now else query
