"""What lake tables keep between runs, and jobs on inputs without rows."""

from __future__ import annotations

import os

import pytest

from tidemark.operators.dedup import newest_first
from tidemark.operators.history import instant_runs
from tidemark.plans import jobs, pipelines
from tidemark.session import prepare, run_folder
from tidemark.sources.lake import PROGRESS_TABLE, Lake
from tidemark.sources.rest import flatten_collection


def test_progress_values_of_one_group_survive_each_other(spark):
    lake = Lake(spark, run_folder(spark, "test-progress"))
    lake.store_progress("gold", "a", "1", "2024-01-01")
    lake.store_progress("gold", "b", "2", "2024-01-02")
    lake.store_progress("gold", "a", "3", "2024-01-03")
    stored = Lake(spark, lake.root).read(PROGRESS_TABLE)
    assert {(r.param_name, r.param_value) for r in stored.collect()} == {("a", "3"), ("b", "2")}


def test_lost_progress_adds_no_snapshots_and_late_events_change_none(spark):
    lake = Lake(spark, run_folder(spark, "test-snapshots"))
    schema = "key string, v int, ts string"
    lake.write_changes(spark.createDataFrame([("k", 9, "10:00")], schema), "silver.t", 1, "2024-01-01 10:00:00")
    lake.write_changes(spark.createDataFrame([("k", 5, "09:00")], schema), "silver.t", 2, "2024-01-01 10:04:00")
    order = newest_first("ts")
    assert lake.snapshot("silver.t", "gold.h", ["key"], 2, "2024-01-02", order) == 2
    lake.store_progress("history", "history:gold.h", "1970-01-01 00:00:00", "2024-01-02")
    assert lake.snapshot("silver.t", "gold.h", ["key"], 2, "2024-01-02", order) == 0
    assert [r.v for r in lake.read("gold.h").collect()] == [9, 9]


def test_rows_of_a_history_travel_once_per_unbroken_run_of_instants(spark):
    times = ["2024-01-01 23:56:00", "2024-01-01 23:58:00", "2024-01-02 00:00:00", "2024-01-02 00:02:00", "2024-01-02 00:08:00"]
    instants = spark.createDataFrame([(t,) for t in times], "t string").selectExpr("timestamp(t) AS snapshot_timestamp", "date(t) AS snapshot_date")
    runs = instant_runs(instants, ["snapshot_date"], 2)
    assert sorted(r.instants for r in runs.collect()) == [1, 2, 2]
    states = spark.createDataFrame([(1, "A", 1.5), (2, None, None)], "id int, name string, price double")
    states = states.selectExpr("id", "name", "CAST(price AS decimal(23,3)) AS price")
    expected = instants.crossJoin(states).select("snapshot_timestamp", "id", "name", "price", "snapshot_date")
    lake = Lake(spark, run_folder(spark, "test-runs"))
    lake.append_runs(runs.crossJoin(states).sort("snapshot_date"), "gold.h", expected.schema, 120)
    stored = lake.read("gold.h")
    assert stored.count() == 10
    assert stored.exceptAll(expected).count() == 0


def test_two_loads_keep_both_sets_of_rejects(spark):
    lake = Lake(spark, run_folder(spark, "test-rejects"))
    row = spark.createDataFrame([("t", 1, "x > 0", "{}", None)], jobs.REJECTS_SCHEMA)
    for load in ("2024-01-01", "2024-01-02", "2024-01-02"):
        jobs.store_rejects(lake, row, load)
    assert lake.read(jobs.REJECTS_TABLE).count() == 2


def test_pages_that_repeat_a_key_keep_their_rows(spark):
    pages = prepare(spark).createDataFrame([('{"results": [{"symbol": "A", "p": 1.10, "p": 0.0009}], "took": "1", "took": "2"}',)], "body string")
    assert flatten_collection(pages, "body", "results", ["symbol", "p"], ["took"]).first()[:2] == ("A", "0.0009")


@pytest.fixture(scope="module")
def without_rows(spark, small_data, tmp_path_factory):
    """The small tables with no position messages and no rule links."""
    folder = tmp_path_factory.mktemp("data")
    for name in os.listdir(small_data):
        if name not in ("position_messages.parquet", "quality_links.parquet"):
            os.symlink(os.path.join(small_data, name), folder / name)
    for name in ("position_messages", "quality_links"):
        spark.read.parquet(f"{small_data}/{name}.parquet").limit(0).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", [
    "capture_position_messages", "bronze_positions", "silver_positions", "rate_limited_silver_stream", "position_event_log",
])
def test_streams_accept_inputs_without_rows(spark, without_rows, job):
    assert getattr(pipelines, job)(spark, without_rows).count() == 0


@pytest.mark.parametrize("job", ["client_portfolio", "portfolio_refresh", "silver_quarantine", "quarantine_summary", "silver_positions_batched", "portfolio_snapshots", "client_returns"])
def test_jobs_accept_inputs_without_rows(spark, without_rows, job):
    assert getattr(jobs, job)(spark, without_rows).count() == 0
