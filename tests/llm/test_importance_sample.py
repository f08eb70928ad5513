"""The sample follows the target, has the asked size, and repeats."""

from __future__ import annotations

import os
import random

from tidemark.llm.importance_sample import largest, sample_like_target, sampled_documents


def test_keeps_what_looks_like_the_target(spark):
    rng = random.Random(11)
    good, bad = [f"g{i}" for i in range(200)], [f"b{i}" for i in range(200)]
    rows = [(i, " ".join(rng.choices(good if i % 3 else good + bad, k=120)), 0) for i in range(600)]
    rows += [(700, None, 0), (701, "", 0), (5, rows[5][1], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    target = docs.where("doc_id % 3 != 0 AND doc_id < 300").select("doc_id")
    found = sample_like_target(docs, target, 0.6)
    kept = [r.doc_id for r in found.where("kept").collect()]
    assert found.count() == len(rows) and abs(len(kept) - round(0.6 * len(rows))) <= 1
    assert sum(i % 3 != 0 for i in kept) > 0.99 * len(kept)
    assert sorted(kept) == sorted(r.doc_id for r in sample_like_target(docs.repartition(5), target, 0.6).where("kept").collect())
    assert sample_like_target(docs, target.limit(0), 0.5).where("kept").count() in (301, 302)
    assert sample_like_target(docs.limit(0), target, 0.5).count() == 0


def test_edge_of_the_largest_rows(spark):
    values = [1.0] * 5 + [2.0, 2.5, 1e9, -1e-9, 3.0] * 3
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 3, 4, 13, 17, 20):
        edge, ties = largest(rows, "v", k)
        assert edge == sorted(values, reverse=True)[k - 1] and sum(v > edge for v in values) + ties == k


def test_few_toxic_documents_stay_and_most_clean_ones_do(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).where("quality = 1")
    found = sampled_documents(spark, folder).join(labels, "doc_id").groupBy("toxic").agg({"*": "count", "kept": "count_if"})
    stay = {r.toxic: r["count_if(kept)"] / r["count(1)"] for r in found.collect()}
    assert stay[1] < 0.05 and stay[0] > 0.95
