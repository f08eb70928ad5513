"""Readers and raw-zone writers: message bodies, REST pages, quoted CSV, plans."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tidemark.plans import layers
from tidemark.plans.feeds import QUOTE_RESULT_FIELDS
from tidemark.sources.messages import POSITION_BODY_FIELDS, decode_json_body
from tidemark.sources.rest import flatten_collection


def test_bodies_decode_to_text_fields(spark):
    bodies = [
        b'{"symbol": " abcd3 ", "clientId": 12, "quantity": "3.5", "timestamp": null, "extra": [1]}',
        b'{"symbol": "X"}',
        b'{"symbol": "X", "quantity": 3',
        b"",
        None,
        b"[1, 2]",
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "id int, Body binary")
    got = decode_json_body(df, "Body", POSITION_BODY_FIELDS, ["id"]).orderBy("id").collect()
    assert [tuple(r)[1:] for r in got] == [
        (" abcd3 ", "12", "3.5", None),
        ("X", None, None, None),
        (None, None, None, None),
        (None, None, None, None),
        (None, None, None, None),
        (None, None, None, None),
    ]


def test_quote_pages_flatten_keeps_json_number_text(spark):
    page = (
        '{"results": [{"symbol": "AAA", "regularMarketPrice": 12.30, "priceEarnings": 0.0009, '
        '"regularMarketVolume": 85454188.5, "longName": "Ação S.A."}, {"symbol": "AAA", "regularMarketPrice": 1}], '
        '"requestedAt": "2024-03-04T10:11:12.345Z", "took": "12ms"}'
    )
    pages = spark.createDataFrame(
        [(1, 200, page), (2, 429, page), (3, 200, '{"results": [{"symbol"'), (4, 500, None), (5, 200, '{"error": 1}')],
        "page_id bigint, http_status int, body string",
    )
    landed = layers.land_quote_pages(pages, F.lit("2024-04-01 00:00:00").cast("timestamp")).orderBy("result_index")
    got = landed.select("page_id", "result_index", "symbol", "regularMarketPrice", "priceEarnings",
                        "regularMarketVolume", "longName", "requestedAt", "took").collect()
    assert [tuple(r) for r in got] == [
        (1, 0, "AAA", "12.3", "0.0009", "85454188.5", "Ação S.A.", "2024-03-04T10:11:12.345Z", "12ms"),
        (1, 1, "AAA", "1", None, None, None, "2024-03-04T10:11:12.345Z", "12ms"),
    ]
    assert set(QUOTE_RESULT_FIELDS) <= set(landed.columns)


def test_flatten_ignores_non_objects_and_missing_arrays(spark):
    pages = spark.createDataFrame([('{"results": 3}',), ("[]",), ('{"results": [5, null]}',)], "body string")
    got = flatten_collection(pages, "body", "results", ["a"], ["b"]).collect()
    assert [tuple(r) for r in got] == [(None, None), (None, None)]


def test_plans_stay_in_the_jvm_and_push_filters(spark, small_data):
    from tidemark.plans import portfolio
    from tidemark.plans.broker import BrokerData

    data = BrokerData(spark, small_data, "2024-04-04 00:00:00")
    gold = data.gold()
    plan = gold._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # Top-1 per key is cut on the map side before the shuffle.
    assert "WindowGroupLimit" in plan
    changed = portfolio.changed_since(data.table("load_audit"), "committed_at", 1710000000, 30)
    scan = changed._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(committed_at), GreaterThanOrEqual(committed_at" in scan


def test_next_links_are_followed_until_none():
    from tidemark.sources.rest_pages import follow_pages, next_link

    assert next_link('<https://q.test/a?page=2>; rel="next"') == "https://q.test/a?page=2"
    assert next_link('<https://q.test/a?page=1>; rel="prev"') is None
    pages = {
        "u1": (200, '<u2>; rel="next"', '{"results": [1]}'),
        "u2": (429, '<u3>; rel="next"', '{"error": "slow down"}'),
        "u3": (200, None, '{"results": []}'),
    }
    got = list(follow_pages("u1", lambda u: pages[u], pause_seconds=0))
    assert [(r[0], r[1], r[4]) for r in got] == [("u1", 1, 200), ("u2", 2, 429), ("u3", 3, 200)]
    assert got[-1][2] is None


def test_rest_pages_source_reads_each_start_url_in_its_own_task(spark, tmp_path):
    from tidemark.sources.rest_pages import read_pages

    urls = []
    for i in range(2):
        f = tmp_path / f"page{i}.json"
        f.write_text('{"results": [{"symbol": "AAA"}], "requestedAt": "2024-03-04T10:11:12.345Z"}')
        urls.append(f.as_uri())
    pages = read_pages(spark, urls)
    assert pages.rdd.getNumPartitions() == 2
    got = sorted((r.url, r.page, r.http_status) for r in pages.collect())
    assert got == [(urls[0], 1, 200), (urls[1], 1, 200)]


def test_jdbc_range_read_runs_the_filter_in_the_database(spark):
    import datetime as dt

    from tidemark.sources.jdbc import changed_rows

    # An in-process embedded database: no server, nothing outside this JVM.
    url = "jdbc:derby:memory:tidemark_clients;create=true"
    rows = [(i, f"client {i}", dt.datetime(2024, 3, 1, 0, 0, i)) for i in range(6)]
    spark.createDataFrame(rows, "id int, name string, updatetime timestamp").write.mode("overwrite").option(
        "driver", "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    ).jdbc(url, "CLIENTS")
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    got = changed_rows(
        spark, url, "CLIENTS", ["id", "name", "updatetime"], "updatetime",
        "2024-03-01 00:00:01", "2024-03-01 00:00:04", props, partitions=2, bounds=(0, 6), partition_col="id",
    )
    assert sorted(r.id for r in got.collect()) == [2, 3, 4]
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = got.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "*GreaterThan(updatetime" in plan and "*LessThanOrEqual(updatetime" in plan
    assert got.rdd.getNumPartitions() == 2
