"""Rejected rows judged again, and rows grouped by links."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.groups import linked_groups, shared_value_links
from tidemark.plans import corrections, jobs
from tidemark.plans.broker import BrokerData
from tidemark.plans.feeds import INVESTORS
from tidemark.session import prepare, run_folder
from tidemark.sources.lake import Lake


@pytest.fixture
def poor_clients(spark, small_data, tmp_path):
    """The small tables, with every fourth client's incomes made negative for the test."""
    for name in ("quality_rules", "quality_targets", "quality_links", "masking_policies"):
        os.symlink(f"{small_data}/{name}.parquet", tmp_path / f"{name}.parquet")
    income = F.when(F.crc32("id") % 4 == 0, "-1.5").otherwise(F.col("inv_prof_monthly_income"))
    rows = prepare(spark).read.parquet(f"{small_data}/investor_rows.parquet")
    rows.withColumn("inv_prof_monthly_income", income).write.parquet(str(tmp_path / "investor_rows.parquet"))
    return str(tmp_path)


def test_replay_equals_a_load_without_the_rule_and_repeats_nothing(spark, poor_clients):
    data = BrokerData(spark, poor_clients, jobs.RUN_TIME)
    edited = data.with_rule_edits({13: False, 999: True})
    lake = Lake(spark, run_folder(spark, "test-replay"))
    jobs._load_silver(lake, data, INVESTORS)
    rejected = corrections.quarantined(lake).count()

    def state():
        return sorted(map(repr, corrections.current_with_origin(lake, INVESTORS).collect())), corrections.quarantined(lake).count()

    corrections.replay_rejected(lake, edited, INVESTORS, 1)
    rows, left = state()
    current = corrections.current_with_origin(lake, INVESTORS)
    replayed = current.where("replayed").count()
    assert replayed > 10 and left == rejected - replayed
    without_rule = edited.silver_investors().select(*INVESTORS.columns)
    assert sorted(map(repr, current.drop("replayed").collect())) == sorted(map(repr, without_rule.collect()))
    corrections.replay_rejected(lake, edited, INVESTORS, 1)  # the same run once more
    corrections.replay_rejected(lake, edited, INVESTORS, 2)  # a later one
    assert state() == (rows, left)
    assert lake.audit().where("operation = 'REPLAY'").agg(F.sum("num_output_rows")).first()[0] == replayed


def test_corrections_accept_inputs_without_rows(spark, small_data, tmp_path):
    for file in os.listdir(small_data):
        if file.startswith(("quality_", "masking_")):
            os.symlink(f"{small_data}/{file}", tmp_path / file)
        elif file.startswith(("position_messages", "quote_pages", "investor_rows", "postal_rows")):
            spark.read.parquet(f"{small_data}/{file}").limit(0).write.parquet(str(tmp_path / file))
    for job in (jobs.replay_rejected_clients, jobs.rebuild_after_rule_edit, jobs.customer_groups):
        assert job(spark, str(tmp_path)).count() == 0


def test_groups_follow_long_chains_and_shared_values(spark):
    order = list(range(60))
    random.Random(5).shuffle(order)
    chain = [(i, f"link {k + d}") for k, i in enumerate(order) for d in (0, 1)]
    crowd = [(i, "everyone") for i in range(100, 400)]
    lake = Lake(spark, run_folder(spark, "test-groups"))

    def store(df, name):
        lake.overwrite(df, f"work.{name}")
        return lake.read(f"work.{name}")

    values = spark.createDataFrame(chain + crowd + crowd[:5] + [(1000, "alone")], "id int, value string")
    links = shared_value_links(values)
    assert links.count() < 60 + 300  # one for each row of the crowd, not one for each pair
    assert {tuple(r) for r in linked_groups(links, store).collect()} == {(i, 0) for i in range(60)} | {(i, 100) for i in range(100, 400)}
    assert linked_groups(links.limit(0), store).count() == 0
