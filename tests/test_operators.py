"""Operators on small hand-built tables, including the odd cases they must handle."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators import history, monitoring, privacy, progress
from tidemark.operators.dedup import latest_per_key, newest_first
from tidemark.operators.merge import insert_missing, merge_by_sequence, upsert
from tidemark.operators.quality import (
    compile_rules,
    failed_rule_counts,
    quality_gate,
    resolve_rules,
    rule_set_for,
)
from tidemark.plans import portfolio

T = dt.datetime


def rows(df, *order):
    if order:
        return [tuple(r) for r in df.orderBy(*order).collect()]
    return sorted((tuple(r) for r in df.collect()), key=repr)


def catalog(spark, rules, targets, links):
    return (
        spark.createDataFrame(rules, "id_stmt int, nm_stmt string, stmt string, active boolean"),
        spark.createDataFrame(targets, "id_tbl_qlty int, target_tbl_schm string, target_tbl_nm string, active boolean"),
        spark.createDataFrame(links, "id_tbl_qlty int, id_stmt int"),
    )


def test_latest_per_key_newest_first_nulls_last_with_tiebreak(spark):
    df = spark.createDataFrame(
        [(1, T(2024, 1, 1, 10), 1), (1, T(2024, 1, 1, 10, 5), 2), (1, None, 3), (2, None, 4), (2, None, 5)],
        "k int, ts timestamp, seq int",
    )
    got = rows(latest_per_key(df, ["k"], newest_first("ts", "seq")))
    assert got == [(1, T(2024, 1, 1, 10, 5), 2), (2, None, 5)]


def test_upsert_replaces_inserts_and_never_matches_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "c"), (None, "m")], "k int, v string")
    once = upsert(target, source, ["k"])
    assert rows(once) == sorted([(1, "a"), (2, "B"), (3, "c"), (None, "n"), (None, "m")], key=repr)
    twice = upsert(once.where(F.col("k").isNotNull()), source.where(F.col("k").isNotNull()), ["k"])
    assert rows(twice) == rows(once.where(F.col("k").isNotNull()))


def test_insert_missing_and_ordered_merge(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    source = spark.createDataFrame([(1, "x"), (2, "y"), (2, "z")], "k int, v string")
    assert rows(insert_missing(target, source, ["k"])) == [(2, "y"), (2, "z")]
    # Batch 1 holds quantity 5 at 10:05; batch 2 brings 9 at 10:00: event time decides.
    stored = spark.createDataFrame([("c", 5, T(2024, 1, 1, 10, 5), 1)], "k string, q int, ts timestamp, b int")
    late = spark.createDataFrame([("c", 9, T(2024, 1, 1, 10, 0), 2)], "k string, q int, ts timestamp, b int")
    assert rows(upsert(stored, late, ["k"]).select("q")) == [(9,)]
    assert rows(merge_by_sequence(stored, late, ["k"], newest_first("ts", "b")).select("q")) == [(5,)]


def test_rules_resolve_without_case_and_compile_in_id_order(spark):
    rules, targets, links = catalog(
        spark,
        [(2, "c", "c = 1", True), (1, "ab", "a = 1 or b = 1", True), (3, "off", "x < 77", False)],
        [(7, "Silver", "T", True), (8, "silver", "old", False)],
        [(7, 2), (7, 1), (7, 1), (7, 3), (8, 1)],
    )
    resolved = resolve_rules(rules, targets, links)
    assert rows(resolved.select("id_tbl_qlty", "target_name", "id_stmt")) == [(7, "SILVER.T", 1), (7, "SILVER.T", 2)]
    compiled = compile_rules(resolved).collect()
    assert [(r.filter_stmt, r.rule_count) for r in compiled] == [("(a = 1 or b = 1) and (c = 1)", 2)]
    rule_set = rule_set_for(resolved, "silver.t")
    data = spark.createDataFrame([(1, 0, 0), (1, 0, 1), (None, 1, 1)], "a int, b int, c int")
    passed, rejected = quality_gate(data, rule_set)
    # The 'or' stays inside its own rule: a=1, b=0, c=0 fails.
    assert rows(passed) == [(1, 0, 1), (None, 1, 1)]
    assert rows(rejected) == [(1, 0, 0)]
    assert rows(failed_rule_counts(rejected, rule_set).select("id_stmt", "rejected_rows", "total_rejected")) == [(2, 1, 1)]


def test_gate_rejects_null_predicates_and_passes_all_without_rules(spark):
    rules, targets, links = catalog(spark, [(4, "ddd", "ddd < 77", True)], [(1, "s", "t", True)], [(1, 4)])
    rule_set = rule_set_for(resolve_rules(rules, targets, links), "S.T")
    data = spark.createDataFrame([(10,), (None,), (80,)], "ddd int")
    passed, rejected = quality_gate(data, rule_set)
    assert rows(passed) == [(10,)]
    assert rows(rejected, "ddd") == [(None,), (80,)]
    passed, rejected = quality_gate(data, None)
    assert passed.count() == 3 and rejected.count() == 0


def test_two_active_rule_sets_for_one_table_fail(spark):
    rules, targets, links = catalog(
        spark, [(1, "a", "a = 1", True)], [(1, "s", "t", True), (2, "S", "T", True)], [(1, 1), (2, 1)]
    )
    with pytest.raises(ValueError):
        rule_set_for(resolve_rules(rules, targets, links), "s.t")


def test_policy_validation_and_application(spark):
    policies = spark.createDataFrame(
        [
            ("silver.clients", "email", "MASK_EMAIL", True),
            ("Silver.Clients", "name", "MASK_ALL", True),
            ("silver.clients", "income", "REDACTED", True),
            ("silver.clients", "nope", "HASH", True),
            ("silver.clients", "phone", "MASK_PHONE", False),
            ("silver.ceps", "logradouro", "mask_generic", True),
        ],
        "table_name string, protect_column string, protect_operation string, active boolean",
    )
    # Made-up client row for the test.
    clients = spark.createDataFrame(
        [("helena@example.org", "Helena", Decimal("10.000"), "555-0142")],
        "email string, name string, income decimal(23,3), phone string",
    )
    columns = privacy.schema_columns(spark, {"silver.clients": clients.schema})
    problems = rows(privacy.policy_problems(policies, columns).select("protect_column", "problem"))
    assert problems == [
        ("income", "not_text"),
        ("logradouro", "unknown_operation"),
        ("name", "unknown_operation"),
        ("nope", "missing_column"),
    ]
    masked = privacy.apply_pii_policy(clients, policies, "SILVER.CLIENTS").first()
    assert masked.email == "h****a@example.org" and masked.name == "Helena" and masked.phone == "555-0142"
    dupes = policies.unionByName(
        spark.createDataFrame([("silver.clients", "EMAIL", "HASH", True)], policies.schema)
    )
    with pytest.raises(ValueError):
        privacy.apply_pii_policy(clients, dupes, "silver.clients")


def test_portfolio_values_positions_and_drops_unheld_quotes(spark):
    positions = spark.createDataFrame(
        [(1, "AAA", 3), (1, "BBB", 2), (2, "AAA", 0)], "clientId int, symbol string, quantity int"
    )
    quotes = spark.createDataFrame(
        [("AAA", "Aaa S.A.", Decimal("10.125")), ("CCC", "Ccc", Decimal("1.000")), ("aaa", "lower", Decimal("9"))],
        "symbol string, longName string, regularMarketPrice decimal(23,3)",
    )
    got = rows(portfolio.client_portfolio(positions, quotes))
    assert got == [
        (1, "AAA", "Aaa S.A.", 3, Decimal("10.125"), Decimal("30.375")),
        (1, "BBB", None, 2, None, None),
        (2, "AAA", "Aaa S.A.", 0, Decimal("10.125"), Decimal("0.000")),
    ]


def test_changed_since_cuts_at_whole_seconds(spark):
    df = spark.createDataFrame([(1, 970.9), (2, 971.0), (3, 1000.5)], "id int, s double").withColumn(
        "ts", F.timestamp_micros((F.col("s") * 1_000_000).cast("bigint"))
    )
    assert rows(portfolio.changed_since(df, "ts", 1000, 30).select("id")) == [(2,), (3,)]


def test_flow_lag_flags_late_and_stalled_steps(spark):
    steps = spark.createDataFrame(
        [
            ("f", 1, "bronze", None, T(2024, 1, 1, 10, 0, 0)),
            ("f", 2, "silver", 30, T(2024, 1, 1, 10, 0, 45)),
            ("f", 3, "gold", 30, T(2024, 1, 1, 9, 0, 0)),
            ("f", 4, "report", 30, None),
        ],
        "flow_name string, sequence int, step_name string, max_delay_seconds int, step_time timestamp",
    )
    now = F.lit("2024-01-01 10:05:00").cast("timestamp")
    got = rows(monitoring.flow_lag(steps, now).select("sequence", "lag_seconds", "late", "stalled"), "sequence")
    assert got == [(1, None, False, False), (2, 45, True, False), (3, -3645, False, True), (4, None, False, True)]
    alerts = monitoring.flow_alerts(monitoring.flow_lag(steps, now), now).first()
    assert alerts.late_steps == "silver" and alerts.id_message == "MONITOR_DATA_FLOW_F_1704103500"


def test_freshness_exactly_at_the_cutoff_is_not_delayed(spark):
    audit = spark.createDataFrame(
        [("a", 1, T(2024, 3, 21), "WRITE", 1), ("b", 1, T(2024, 3, 20, 23, 59), "WRITE", 1)],
        "table_name string, version bigint, committed_at timestamp, operation string, num_output_rows bigint",
    )
    limits = spark.createDataFrame([("a", 10, "days"), ("b", 10, "days"), ("c", 1, "days")], "table_name string, amount int, unit string")
    got = rows(monitoring.table_freshness(audit, limits, F.lit("2024-03-31 00:00:00").cast("timestamp")).select("table_name", "delayed", "limit_label"))
    assert got == [("a", False, "10 days"), ("b", True, "10 days"), ("c", None, "1 days")]


def test_recent_loads_and_last_data_write(spark):
    audit = spark.createDataFrame(
        [("t", v, T(2024, 1, 1, 0, v), op, n) for v, op, n in [
            (1, "WRITE", 5), (2, "OPTIMIZE", None), (3, "MERGE", 0), (4, "STREAMING UPDATE", 2), (5, "DELETE", 9)
        ]],
        "table_name string, version bigint, committed_at timestamp, operation string, num_output_rows bigint",
    )
    assert [r.version for r in monitoring.recent_loads(audit, 2).orderBy("version").collect()] == [4, 5]
    assert rows(monitoring.last_data_write(audit)) == [("t", T(2024, 1, 1, 0, 4))]
    assert rows(monitoring.last_data_write(audit, 1)) == []


def test_snapshot_grid_and_history_instants(spark):
    audit = spark.createDataFrame(
        [("t", 1, T(2024, 1, 1, 10, 0, 30)), ("t", 2, T(2024, 1, 1, 10, 4)), ("t", 3, T(2024, 1, 1, 10, 7)),
         ("u", 1, T(2024, 1, 1, 10, 59, 0))],
        "table_name string, version bigint, committed_at timestamp",
    )
    grid = rows(history.snapshot_grid(audit, 2).select("table_name", "snapshot_timestamp"))
    assert grid == [("t", T(2024, 1, 1, 10, 2)), ("t", T(2024, 1, 1, 10, 4)), ("t", T(2024, 1, 1, 10, 6))]
    commits = audit.where("table_name = 't'").select(F.col("version").alias("load"), "committed_at")
    instants = rows(history.instants_per_load(commits, "load", 2))
    assert instants == [(1, T(2024, 1, 1, 10, 2)), (2, T(2024, 1, 1, 10, 4)), (2, T(2024, 1, 1, 10, 6))]


def test_running_best_and_expansion_over_loads(spark):
    d = dt.date
    versions = spark.createDataFrame(
        [("k", d(2024, 3, 1), T(2024, 3, 1, 9), 5), ("k", d(2024, 3, 3), T(2024, 2, 28), 9), ("k", d(2024, 3, 4), T(2024, 3, 4), 7)],
        "key string, day date, ts timestamp, q int",
    )
    best = history.running_best(versions, ["key"], "day", ["ts", "day"], ["q"])
    loads = spark.createDataFrame([(d(2024, 3, x),) for x in (1, 2, 3, 4, 5)], "day date")
    got = rows(history.expand_to_loads(best, "day", loads, F.lit(d(2024, 3, 5))).select("day", "q"), "day")
    # The late event of 03-03 is older than the stored one and does not replace it.
    assert got == [(d(2024, 3, 1), 5), (d(2024, 3, 2), 5), (d(2024, 3, 3), 5), (d(2024, 3, 4), 7), (d(2024, 3, 5), 7)]


def test_watermark_replay_never_falls_or_goes_null(spark):
    inv = spark.createDataFrame(
        [
            ("2024-03-01T01:00:00Z", "2024-03-01 00:50:00"),
            ("2024-03-01T01:00:00Z", "2024-03-01 00:55:00"),
            ("2024-03-01T02:00:00Z", "2024-02-01 00:00:00"),
            ("2024-03-01T03:00:00Z", "garbage"),
            ("not a time", "2025-01-01 00:00:00"),
        ],
        "ingestion_time string, updatetime string",
    )
    got = rows(progress.watermark_replay(inv), "ingestion_time")
    mark = T(2024, 3, 1, 0, 55)
    assert got == [
        (T(2024, 3, 1, 1), 2, mark, mark),
        (T(2024, 3, 1, 2), 1, T(2024, 2, 1), mark),
        (T(2024, 3, 1, 3), 1, None, mark),
    ]
    empty = inv.where("false")
    assert progress.watermark_replay(empty).count() == 0


def test_progress_updates_apply_in_time_order(spark):
    audit = spark.createDataFrame(
        [("silver.a", 1, T(2024, 1, 1, 1)), ("silver.a", 2, T(2024, 1, 1, 1)), ("gold.b", 5, T(2024, 1, 1))],
        "table_name string, version bigint, committed_at timestamp",
    )
    once = progress.apply_updates(progress.audit_updates(audit))
    assert rows(once) == [("gold", "gold.b", "5", T(2024, 1, 1)), ("silver", "silver.a", "2", T(2024, 1, 1, 1))]
    twice = progress.apply_updates(progress.audit_updates(audit.unionByName(audit)))
    assert rows(twice) == rows(once)


def test_read_progress_defaults_when_never_stored(spark):
    params = spark.createDataFrame(
        [("gold", "last", "2024-03-01 00:00:00", T(2024, 3, 1))],
        "param_group string, param_name string, param_value string, update_ts timestamp",
    )
    assert progress.read_progress(params, "gold", "last").first()[0] == "2024-03-01 00:00:00"
    assert progress.read_progress(params, "gold", "other", "1970-01-01 00:00:00").first()[0] == "1970-01-01 00:00:00"


def test_conform_and_map_columns(spark):
    from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

    from tidemark.operators.projection import conform, map_columns

    df = spark.createDataFrame([("1", "true", "x")], "a string, b string, c string")
    target = StructType([StructField("b", BooleanType()), StructField("a", IntegerType())])
    assert tuple(conform(df, target).first()) == (True, 1)
    mapped = map_columns(df, [("c", "name"), ("a", "id")], F.lit("2024-04-01 00:00:00"))
    assert mapped.columns == ["name", "id", "ingestion_time"]


def test_alert_jobs_hand_rows_to_any_sender(spark, small_data):
    from tidemark.plans import jobs

    sent = []
    alerts = jobs.freshness_alerts(spark, small_data, send=lambda df: sent.append(df.count()))
    assert sent == [alerts.count()]


def test_compaction_keeps_current_and_past_states(spark):
    from tidemark.session import run_folder
    from tidemark.sources.lake import Lake, state_as_of

    lake = Lake(spark, run_folder(spark, "test-compact"))
    schema = "k string, v int, ts timestamp"
    lake.write_changes(spark.createDataFrame([("a", 1, T(2024, 1, 1)), ("b", 1, T(2024, 1, 1))], schema), "silver.t", 0, "2024-01-01")
    lake.write_changes(spark.createDataFrame([("a", 2, T(2024, 1, 2))], schema), "silver.t", 1, "2024-01-02")
    before = rows(lake.current("silver.t", ["k"], newest_first("ts")))
    lake.compact("silver.t", ["k"], newest_first("ts"), 2, "2024-01-03")
    lake.write_changes(spark.createDataFrame([("b", 3, T(2024, 1, 4))], schema), "silver.t", 3, "2024-01-04")
    after = rows(lake.current("silver.t", ["k"], newest_first("ts")))
    assert before == [("a", 2, T(2024, 1, 2)), ("b", 1, T(2024, 1, 1))]
    assert after == [("a", 2, T(2024, 1, 2)), ("b", 3, T(2024, 1, 4))]
    past = state_as_of(lake.read("silver.t"), ["k"], F.lit("2024-01-01 12:00:00").cast("timestamp"), newest_first("ts"))
    assert rows(past) == [("a", 1, T(2024, 1, 1)), ("b", 1, T(2024, 1, 1))]


def test_snapshot_history_equals_reads_as_of_each_instant(spark):
    from tidemark.sources.lake import state_as_of

    changes = spark.createDataFrame(
        [
            ("k", 1, T(2024, 1, 1, 10, 0, 30), 1),
            ("j", 7, T(2024, 1, 1, 10, 0, 30), 1),
            ("k", 2, T(2024, 1, 1, 10, 4, 0), 2),
            ("k", 3, T(2024, 1, 1, 10, 7, 0), 3),
        ],
        "key string, v int, committed_at timestamp, batch_id int",
    )
    snaps = history.snapshot_history(changes, ["key"], 2)
    got = rows(snaps.select("snapshot_timestamp", "key", "v"))
    assert [(t, v) for t, k, v in got if k == "k"] == [
        (T(2024, 1, 1, 10, 2), 1), (T(2024, 1, 1, 10, 4), 2), (T(2024, 1, 1, 10, 6), 2),
    ]
    # Brute force: read the table as of every grid instant.
    expected = []
    for instant in (T(2024, 1, 1, 10, 2), T(2024, 1, 1, 10, 4), T(2024, 1, 1, 10, 6)):
        state = state_as_of(changes, ["key"], F.lit(instant))
        expected += [(instant, r.key, r.v) for r in state.collect()]
    assert got == sorted(expected, key=repr)


def test_history_catch_up_inserts_only_new_instants(spark):
    from tidemark.session import run_folder
    from tidemark.sources.lake import Lake

    lake = Lake(spark, run_folder(spark, "test-history"))
    schema = "key string, v int"
    lake.write_changes(spark.createDataFrame([("k", 1)], schema), "silver.t", 1, "2024-01-01 10:00:30")
    lake.write_changes(spark.createDataFrame([("k", 2)], schema), "silver.t", 2, "2024-01-01 10:04:00")
    assert lake.snapshot("silver.t", "gold.t_hist", ["key"], 2, "2024-01-02") == 2
    assert lake.snapshot("silver.t", "gold.t_hist", ["key"], 2, "2024-01-02") == 0
    lake.write_changes(spark.createDataFrame([("k", 3)], schema), "silver.t", 3, "2024-01-01 10:07:00")
    assert lake.snapshot("silver.t", "gold.t_hist", ["key"], 2, "2024-01-02") == 1
    got = rows(lake.read("gold.t_hist").select("snapshot_timestamp", "v"), "snapshot_timestamp")
    assert got == [(T(2024, 1, 1, 10, 2), 1), (T(2024, 1, 1, 10, 4), 2), (T(2024, 1, 1, 10, 6), 2)]


def test_request_paths_with_loops_and_retries(spark):
    from tidemark.plans.requests import followed_pages
    from tidemark.session import run_folder
    from tidemark.sources.lake import Lake

    # Made-up pages: a long chain, a loop among pages of one instant, a retried page and a link to nowhere.
    to = lambda url: f'<{url}>; rel="next"'
    rows = [(i, f"a?page={i}", i, 100 + i, to(f"a?page={i + 1}") if i < 40 else None) for i in range(1, 41)]
    rows += [(50, "b", 1, 5, to("b2")), (51, "b2", 2, 5, to("b3")), (52, "b3", 3, 5, to("b2"))]
    rows += [(60, "c", 1, 10, to("c2")), (61, "c2", 2, 9, None), (63, "c2", 2, 12, to("gone")), (62, "c2", 2, 12, None), (64, "c", 1, 13, to("c2"))]
    rows += [(70, "d", 1, 1, "next: d2"), (71, "d2", 2, 2, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, page int, s long, link_next string").withColumn("fetched_at", F.timestamp_seconds("s"))
    found = {}
    for r in followed_pages(pages, Lake(spark, run_folder(spark, "test-requests"))).orderBy("step").collect():
        found.setdefault(r.request, []).append(r.page)
    assert found == {1: list(range(1, 41)), 50: [50, 51, 52], 60: [60, 62], 64: [64], 70: [70]}


def test_validity_periods_merge_equal_neighbours(spark):
    from tidemark.operators.history import validity_periods

    rows = [(1, 30, "b"), (1, 10, None), (1, 20, None), (1, 40, "b"), (1, 50, None), (2, 5, "x")]
    periods = validity_periods(spark.createDataFrame(rows, "id int, at int, name string"), ["id"], "at", ["name"])
    assert {tuple(r) for r in periods.collect()} == {(1, 10, 30, None), (1, 30, 50, "b"), (1, 50, None, None), (2, 5, None, "x")}
