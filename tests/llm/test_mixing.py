"""Targets, bounds and repeatability of source mixes."""

from __future__ import annotations

import random

from tidemark.llm.mixing import mix_sources, quotas, route
from tidemark.llm.pipeline_stages import mix

SCHEMA = "doc_id long, text string, source string, size int"


def test_quotas_share_the_excess_again():
    assert quotas([10, 100, 100], [3, 1, 2], 150, 2) == [20.0, 130 / 3, 260 / 3]
    assert quotas([0, 5], [1, 1], 7.5, 2) == [0.0, 7.5]
    assert quotas([], [], 0, 2) == []


def test_overlapping_patterns_serve_the_source_that_needs_them():
    # Documents of both sources must all go to "b", which has nothing of its own.
    patterns = [(frozenset("a"), 100), (frozenset("ab"), 50)]
    assert route(patterns, {"a": 90, "b": 60}, 2) == [90, 60]


def test_each_source_comes_near_its_target(spark):
    rng = random.Random(4)
    rows = [(i, " ".join("w" * rng.randrange(1, 400)), rng.choice(["a", "B", "c", "é", None]), 0) for i in range(1500)]
    rows += [(5000, None, "a", 0), (5001, "", "only", 0), (5002, "x y", None, 0), (5002, "x y", None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(docs.repartition(4)).collect()
    assert len(found) == len(rows)
    source = {i: s for i, _, s, _ in rows}
    words = {i: len((t or "").split()) for i, t, _, _ in rows}
    assert all(r.size == words[r.doc_id] and r.taken in (0, r.size, 2 * r.size) for r in found)
    for name in set(source.values()):
        own = [r for r in found if source[r.doc_id] == name]
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert abs(sum(r.taken for r in own) - own[0].target) <= 5 + own[0].target / 1000, name
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, again))
    assert mix_sources(docs.limit(0)).count() == 0


def test_arrays_of_sources(spark):
    docs = spark.createDataFrame([(1, "a b", ["x", "y"]), (2, "c", []), (3, "d", None)], "doc_id long, text string, source array<string>")
    assert {r.doc_id: r.size for r in mix_sources(docs).collect()} == {1: 2, 2: 1, 3: 1}


def test_mixed_corpus_keeps_documents_without_an_id_once(spark):
    rows = [(None, "no id", "a", 1), (None, "nor here", "b", 1), *((i, "some words here", "ab"[i % 2], 1) for i in range(20))]
    kept = [r.text for r in mix(spark, spark.createDataFrame(rows, SCHEMA), "").where("doc_id IS NULL").collect()]
    assert sorted(kept) == ["no id", "nor here"]
