"""Passage deduplication against a table of all windows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tidemark.llm import repeated_passages
from tidemark.llm.repeated_passages import drop_repeated_passages

SCHEMA = "doc_id long, text string, start int, row string"


def brute_force(rows):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    lowest = {}
    for i, w in words:
        for k in range(len(w) - 49):
            key = tuple(w[k : k + 50])
            lowest[key] = min(i, lowest.get(key, i))
    for i, w in words:
        gone = {p for k in range(len(w) - 49) if lowest[tuple(w[k : k + 50])] < i for p in range(k, k + 50)}
        kept = " ".join(x for p, x in enumerate(w) if p not in gone)
        yield i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()


def made_up_rows():
    rng = random.Random(21)
    prose = lambda n: [rng.choice(["a", "é", "the", *(f"w{k}" for k in range(60))]) for _ in range(n)]
    passages = [prose(n) for n in (49, 50, 51, 70, 200)] + [["x"] * 120, ["x", "y"] * 40]
    texts = [None, "", "short"]
    for _ in range(150):
        words = prose(rng.choice([0, 5, 60, 300]))
        for _ in range(rng.randrange(3)):
            passage, at = rng.choice(passages), rng.randrange(len(words) + 1)
            cut = rng.randrange(12)
            words[at:at] = passage[cut if rng.random() < 0.3 else 0 :]
        texts.append(rng.choice([" ", "\n ", "\t"]).join(words))
    texts += [texts[9]] * 4 + [" ".join(prose(9000))]
    return [(5 * i - 20, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("most_pieces", [2000, 3])
def test_equals_the_table_of_all_windows(spark, monkeypatch, most_pieces):
    monkeypatch.setattr(repeated_passages, "MOST_PIECES", most_pieces)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1, "r") for i, t in rows], SCHEMA).repartition(3)
    found = drop_repeated_passages(docs)
    assert {(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in found.collect()} == set(brute_force(rows))


def test_equal_pieces_of_a_crowded_passage_are_removed_whole(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "MOST_PIECES", 5)
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join(words)] * 30 + [" ".join(words[:k] + ["edited"] + words[k:]) for k in (100, 200, 300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = repeated_passages.repeated_passages(docs.selectExpr("doc_id AS id", "doc_id AS row", "text")).collect()
    assert {s.row for s in spans} == set(range(1, 33))
    # One span for each piece; single windows would give 351 for each copy.
    assert len(spans) < 33 * 60
    found = drop_repeated_passages(docs).collect()
    assert {(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in found} == set(brute_force(enumerate(texts)))


def test_odd_ids_and_no_rows(spark):
    text = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(None, text), (2, text), (2, text), (2, text + " z"), (3, text)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_removed) for r in drop_repeated_passages(docs).collect())
    assert found == [(0, 0), (2, 0), (2, 0), (2, 0), (3, 60)]
    assert drop_repeated_passages(docs.limit(0)).count() == 0
