"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import tidemark.llm.near_duplicates as near_duplicates_module
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.pipeline_stages import keep_one_of_each_group

SCHEMA = "doc_id long, text string, id string, key int"


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def brute_force(rows, percent=85):
    sets = {i: shingle_set(text) for i, text in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low = min(group[a], group[b])
                    changed |= group[a] != low or group[b] != low
                    group[a] = group[b] = low
    return {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def made_up_rows(seed=3):
    """Invented word lists: copies, chains of edited copies, a group around the threshold, odd texts."""
    rng = random.Random(seed)
    vocabulary = ["Wort", "é", "x", "Straße", *(f"w{i}" for i in range(300))]
    texts = [None, "", " \n\t", "one", "ONE", "one two three four", "One two\nthree four", "a b c d e", "a b c d e f"]
    for _ in range(12):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([8, 40, 150, 400]))]
        for _ in range(rng.choice([1, 2, 6])):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    base = [rng.choice(vocabulary) for _ in range(120)]
    for _ in range(40):
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "edit"
        texts.append(" ".join(words).upper() if rng.random() < 0.3 else "  ".join(words))
    texts.append("long " * 60_000)
    rng.shuffle(texts)
    return [(3 * i - 7, text) for i, text in enumerate(texts)]


def test_groups_equal_those_of_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in rows], SCHEMA).repartition(5)
    found = near_duplicates(docs)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert {tuple(r) for r in found.collect()} == brute_force(rows)


def test_pairs_between_both_limits(spark):
    # Invented word lists: one changed word of 54 leaves 45 of 55 shingles in common, two of 100 leave 86 of 106.
    rows = []
    for i in range(0, 120, 2):
        words = [f"w{i}x{k}" for k in range(54 if i % 4 else 100)]
        edited = [*words]
        for k in (20,) if i % 4 else (20, 70):
            edited[k] = "edit"
        rows += [(i, " ".join(words)), (i + 1, " ".join(edited))]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in rows], SCHEMA)
    assert {tuple(r) for r in near_duplicates(docs, percent=80).collect()} == brute_force(rows, 80)
    assert near_duplicates(docs, percent=85).where("kept").count() == len(rows)
    assert {r.doc_id for r in keep_one_of_each_group(spark, docs, "").collect()} == set(range(0, 120, 2))


def test_empty_table_and_rows_without_an_id(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f", "", 0), (4, "a b c d e f", "", 0), (None, "z", "", 0)], SCHEMA)
    assert {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()} == {
        (None, 4, False), (4, 4, True), (None, None, True)
    }


def test_many_copies_just_below_the_limit(spark, monkeypatch):
    # Invented copies of one text with four or five changed words: most pairs fall short of the limit, some do not.
    monkeypatch.setattr(near_duplicates_module, "TILE", 20)
    rng = random.Random(8)
    base = [f"w{k}" for k in range(300)]
    rows = []
    for i in range(90):
        words = [*base]
        for k in rng.sample(range(2, 298, 5), rng.choice([4, 5])):
            words[k] = f"edit{i if rng.random() < 0.8 else 0}"
        rows.append((i, " ".join(words)))
    expected = brute_force(rows)
    assert 10 < sum(kept for *_, kept in expected) < 90
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in rows], SCHEMA).repartition(4)
    assert {tuple(r) for r in near_duplicates(docs).collect()} == expected


def test_copies_that_fall_short_are_sent_once_per_tile(spark, monkeypatch):
    # Invented copies of one text with so many changed words that hardly any pair reaches the limit.
    stored, store = [], near_duplicates_module.Workspace.store
    monkeypatch.setattr(near_duplicates_module.Workspace, "store", lambda work, df: stored.append(store(work, df)) or stored[-1])
    rng = random.Random(9)
    rows = []
    for i in range(120):
        words = [f"w{k}" for k in range(300)]
        for k in rng.sample(range(2, 298, 5), 5):
            words[k] = f"edit{i}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in rows], SCHEMA).repartition(4)
    assert {tuple(r) for r in near_duplicates(docs).collect()} == brute_force(rows)
    # Rows per key at most: 60 keys for each text, not one row for each of its pairs.
    per_key = [df.groupBy("key", "id").count().agg({"count": "max"}).first()[0] for df in stored if {"key", "id"} <= set(df.columns)]
    assert max(filter(None, per_key)) == 1
    assert all("key" not in df.columns for df in stored if {"a", "b"} <= set(df.columns))


def test_tables_that_grow_with_the_documents_are_never_broadcast(spark, monkeypatch):
    plans, store = [], near_duplicates_module.Workspace.store
    plan = lambda df: df._jdf.queryExecution().toString()
    monkeypatch.setattr(near_duplicates_module.Workspace, "store", lambda work, df: plans.append(plan(df)) or store(work, df))
    docs = spark.createDataFrame([(i, f"one two three four five {i % 3}", "x", 1) for i in range(9)], SCHEMA)
    plans.append(plan(near_duplicates(docs)))
    assert sum("SortMergeJoin" in text for text in plans) > 5
    assert not any("Broadcast" in text for text in plans)
