"""Planted benchmark items, whole and edited, in invented prose."""

from __future__ import annotations

import random

import numpy as np

from tidemark.llm.decontamination import GAP, MATCH, MISMATCH, benchmark_leaks, local_scores


def score_by_cells(a, b):
    h = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            same = MATCH if a[i - 1] == b[j - 1] else MISMATCH
            h[i][j] = max(0, h[i - 1][j - 1] + same, h[i - 1][j] + GAP, h[i][j - 1] + GAP)
    return max(map(max, h))


def test_alignment_equals_the_cell_by_cell_table():
    rng = np.random.default_rng(1)
    a, b = rng.integers(1, 5, (30, 25)).astype(np.uint64), rng.integers(1, 5, (30, 12)).astype(np.uint64)
    scores, _ = local_scores(a, b)
    assert [score_by_cells(list(x), list(y)) for x, y in zip(a, b, strict=True)] == scores.tolist()


def test_finds_whole_and_edited_items_only(spark):
    rng = random.Random(2)
    vocabulary = ["the", "of", "and"] * 60 + [f"v{i}é" for i in range(900)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [prose(rng.randrange(15, 60)) for _ in range(20)]
    docs, expected = [(None, "x y z"), (1, None), (2, ""), (3, "..."), (4, "the of and")], set()
    for i in range(10, 130):
        words = prose(rng.choice([5, 80, 700]))
        if i % 4 == 0:
            k = rng.randrange(len(items))
            copy = list(items[k])
            if i % 8 == 0:  # every sixth word changed, one added
                for p in range(rng.randrange(6), len(copy), 6):
                    copy[p] = "changed"
                copy.insert(7, "added")
            at = rng.randrange(len(words))
            words[at:at] = [w.upper() if i % 3 == 0 and w.isascii() else w + rng.choice(["", ",", "!"]) for w in copy]
            expected.add((i, k))
        docs.append((i, " ".join(words)))
    documents = spark.createDataFrame([(i, t, "a", 1) for i, t in docs], "doc_id long, text string, item string, item_id int")
    benchmark = spark.createDataFrame(
        [(k, " ".join(w)) for k, w in enumerate(items)] + [(98, None), (99, "the of")], "item_id long, text string"
    )
    found = benchmark_leaks(documents.repartition(3), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert benchmark_leaks(documents, benchmark.limit(0)).count() == 0
    assert benchmark_leaks(documents.limit(0), benchmark).count() == 0
