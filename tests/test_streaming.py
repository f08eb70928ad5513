"""Streams on made-up inputs: restart from a checkpoint, rule reload, byte caps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.plans.feeds import POSITIONS
from tidemark.session import run_folder
from tidemark.sources.lake import Lake
from tidemark.streaming.silver import Catalog, current_silver, silver_refine_stream

BRONZE_SCHEMA = (
    "SequenceNumber bigint, symbol string, clientId string, quantity string, timestamp string, "
    "raw_input_file_name string"
)


def bronze_rows(spark, rows):
    # Made-up position messages for the test.
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def store_catalog(spark, lake, rule_active=True):
    catalog = Catalog(lake)
    catalog.store(
        spark.createDataFrame(
            [(9, "client_present", "clientId is not null", True),
             (10, "symbol_not_blank", "symbol is not null and trim(symbol) <> ''", rule_active)],
            "id_stmt int, nm_stmt string, stmt string, active boolean",
        ),
        spark.createDataFrame([(3, "silver", "orders", True)], "id_tbl_qlty int, target_tbl_schm string, target_tbl_nm string, active boolean"),
        spark.createDataFrame([(3, 9), (3, 10)], "id_tbl_qlty int, id_stmt int"),
        spark.createDataFrame([], "table_name string, protect_column string, protect_operation string, active boolean"),
    )
    return catalog


def test_later_batch_with_older_event_does_not_overwrite(spark):
    lake = Lake(spark, run_folder(spark, "test-order"))
    catalog = store_catalog(spark, lake)
    path = lake.path(POSITIONS.source_table)
    bronze_rows(spark, [(1, "AAA", "1", "5", "2024-03-01 10:05:00", "f1")]).write.parquet(path)
    schema = spark.read.parquet(path).schema
    silver_refine_stream(lake, spark.readStream.schema(schema).parquet(path), POSITIONS, catalog, "2024-04-01")
    bronze_rows(spark, [(2, "AAA", "1", "9", "2024-03-01 10:00:00", "f2")]).write.mode("append").parquet(path)
    silver_refine_stream(lake, spark.readStream.schema(schema).parquet(path), POSITIONS, catalog, "2024-04-01")
    got = current_silver(lake, POSITIONS).collect()
    assert [(r.clientId, r.quantity, r.timestamp) for r in got] == [(1, 5, dt.datetime(2024, 3, 1, 10, 5))]
    assert lake.read(POSITIONS.target_table).select("batch_id").distinct().count() == 2


def test_a_retried_batch_replaces_its_own_output(spark):
    from tidemark.streaming.silver import QUARANTINE_TABLE, refine_batches

    lake = Lake(spark, run_folder(spark, "test-retry"))
    catalog = store_catalog(spark, lake)
    batch = bronze_rows(
        spark,
        [(1, "AAA", "1", "5", "2024-03-01 10:00:00", "f"), (2, " ", "2", "5", "2024-03-01 10:00:00", "f")],
    )
    write = refine_batches(lake, POSITIONS, catalog, "2024-04-01 00:00:00")
    write(batch, 7)
    write(batch, 7)  # the same batch again, as after a failure before the checkpoint commit
    assert lake.read(POSITIONS.target_table).count() == 1
    assert lake.read(QUARANTINE_TABLE).count() == 1
    assert lake.audit().where("table_name = 'silver.orders'").count() == 1


def test_log_keeps_each_message_once_when_a_load_is_retried(spark, small_data):
    """Three load dates, the second of them written twice, and a micro-batch that runs again."""
    from tidemark.plans.broker import BrokerData
    from tidemark.plans.feeds import POSITIONS
    from tidemark.session import prepare
    from tidemark.streaming import event_log
    from tidemark.streaming.silver import Catalog

    now, days = "2024-04-01 00:00:00", ["2024-03-02", "2024-03-03", "2024-03-04"]
    data, lake = BrokerData(prepare(spark), small_data, now), Lake(spark, run_folder(spark, "test-event-log"))
    catalog = Catalog(lake)
    catalog.store(*(data.table(t) for t in ("quality_rules", "quality_targets", "quality_links", "masking_policies")))
    bronze = data.bronze_positions_by_day().where(F.col("dat_ref_carga").cast("string").isin(days))
    accepted, failed = event_log.log_tables(POSITIONS)
    for day in [days[0], days[1], days[1], days[2]]:
        lake.replace_partitions(bronze.where(F.col("dat_ref_carga") == day), POSITIONS.source_table, ["dat_ref_carga"])
        event_log.log_messages(lake, POSITIONS, catalog, "SequenceNumber", "dat_ref_carga", now)
    write = event_log.append_once(lake, POSITIONS, catalog, "SequenceNumber", "dat_ref_carga", now)
    write(bronze.where(F.col("dat_ref_carga") == days[2]), 3)
    logged = [r[0] for t in (accepted, failed) for r in lake.read(t).select("SequenceNumber").collect()]
    assert sorted(logged) == sorted(r[0] for r in bronze.select("SequenceNumber").distinct().collect())
    assert lake.read(failed).count() > 0
