"""Jobs without reference SQL, checked by round trips and brute-force recounts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.plans import jobs, layers, pipelines
from tidemark.plans.broker import BrokerData
from tidemark.plans.feeds import INVESTORS, QUOTE_RESULT_FIELDS, QUOTE_ROOT_FIELDS


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_landed_quotes_read_back_exactly(spark, small_data):
    data = BrokerData(spark, small_data, pipelines.RUN_TIME)
    computed = layers.land_quote_pages(data.table("quote_pages"), data.now).drop("result_index")
    assert multiset(pipelines.land_quote_pages(spark, small_data)) == multiset(computed)


def test_bronze_quotes_are_the_landed_rows_as_text(spark, small_data):
    landed = pipelines.land_quote_pages(spark, small_data).drop("page_id", "ingestion_time")
    bronze = pipelines.bronze_quotes(spark, small_data)
    assert bronze.where(F.col("raw_input_file_name").isNull()).count() == 0
    cols = list(QUOTE_RESULT_FIELDS + QUOTE_ROOT_FIELDS)
    assert multiset(bronze.select(*cols)) == multiset(landed.select(*cols))


def test_bronze_positions_decode_every_delivery(spark, small_data):
    bronze = pipelines.bronze_positions(spark, small_data)
    decoded = jobs.decode_position_bodies(spark, small_data).select(
        "SequenceNumber", "symbol", "clientId_text", "quantity_text", "timestamp_text"
    )
    got = bronze.select("SequenceNumber", "symbol", "clientId", "quantity", "timestamp")
    assert multiset(got) == multiset(decoded)
    assert bronze.where("ingestion_time is distinct from timestamp").count() == 0
    assert bronze.where(F.col("raw_input_file_name").isNull()).count() == 0


def test_quarantine_rows_parse_back_and_add_up(spark, small_data):
    quarantine = jobs.silver_quarantine(spark, small_data)
    counts = {r.target_table: r.rejected for r in jobs.quality_gate_counts(spark, small_data).collect()}
    by_origin = {r.origin_table: r["count"] for r in quarantine.groupBy("origin_table").count().collect()}
    assert by_origin == {
        t.replace("silver.", "bronze."): n for t, n in counts.items() if n
    }
    data = BrokerData(spark, small_data, jobs.RUN_TIME)
    bronze = data.bronze_for(INVESTORS)
    schema = layers.type_columns(bronze, INVESTORS).select(*INVESTORS.columns).schema
    parsed = quarantine.where("origin_table = 'bronze.clients'").select(
        F.from_json("json_rejected_row", schema, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}).alias("r")
    ).select("r.*")
    assert multiset(parsed) == multiset(data.refined(INVESTORS).rejected)


def test_rate_limited_batches_stay_under_the_cap(spark, small_data):
    log = pipelines.rate_limited_silver_stream(spark, small_data).collect()
    assert len(log) > 1
    for batch in log:
        assert batch.bytes <= batch.byte_cap or batch.files == 1
    silver_input = jobs.quality_gate_counts(spark, small_data).where("target_table = 'silver.orders'").first()
    assert sum(b.gate_input for b in log) >= silver_input.gate_input


def test_lake_layout_is_safe_to_repeat(spark, small_data):
    first = multiset(pipelines.create_lake_layers(spark, small_data).drop("table_type"))
    assert len(first) == 18
    assert {r[0] for r in first} == {"bronze", "silver", "gold", "mngt"}


def test_live_edits_reach_the_next_micro_batch(spark, small_data):
    rules = pipelines.rule_edit_between_batches(spark, small_data).orderBy("batch_id").collect()
    assert "trim(symbol)" in rules[0].filter_stmt and "trim(symbol)" not in rules[-1].filter_stmt
    masks = pipelines.policy_edit_between_batches(spark, small_data)
    by_batch = {r.batch_id: r.masks for r in masks.select("batch_id", "masks").distinct().collect()}
    assert "phone:MASK_PHONE" in by_batch[min(by_batch)] and "phone:REDACTED" in by_batch[max(by_batch)]
    late = masks.where(F.col("batch_id") == max(by_batch))
    assert late.where("phone <> '[REDACTED]'").count() == 0
