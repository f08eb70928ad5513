"""Line deduplication against plain Python, and the perfect hash."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from tidemark.llm.perfect_hash import PerfectHash
from tidemark.llm.repeated_lines import drop_repeated_lines


def test_hash_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 20_000, dtype=np.uint64))
    for some in (keys, keys[:1], keys[:0]):
        index = PerfectHash.build(some)
        assert sorted(index.find(some)) == list(range(len(some))) and index.size == len(some)


def brute_force(rows):
    lower = {c: c + 32 for c in range(65, 91)}
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(lower)
    holders = {}
    for i, text in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            holders.setdefault(k, []).append(i)
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        yield i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_shared_lines_go_except_in_the_last_document(spark):
    rng = random.Random(8)
    shared = ["é" * 39, "É" * 40, "All rights reserved, in any form or by any means", "x" * 39, "y" * 40 + "\x85"]
    rows = [(0, None), (1, ""), (2, "\n\n"), (3, "\n".join(shared * 3000))]
    for i in range(10, 120):
        lines = [f"own line {rng.random()}" * rng.randrange(4) for _ in range(rng.randrange(5))] + rng.sample(shared, rng.randrange(5))
        rows.append((i, "\n".join(rng.choice(["", " ", "\r"]) + (x.upper() if x.isascii() and i % 3 else x) + rng.choice(["", "\t"]) for x in lines)))
    docs = spark.createDataFrame([(i, t, 5, "l") for i, t in rows], "doc_id long, text string, n long, line string").repartition(4)
    found = drop_repeated_lines(docs)
    assert {(r.doc_id, r.n_lines, r.n_dropped, r.kept_sha256) for r in found.collect()} == set(brute_force(rows))
    assert drop_repeated_lines(docs.limit(0)).count() == 0
    # Repeated rows count each, and a missing id never is the last.
    line = "the same made-up line in every one of these rows"
    odd = spark.createDataFrame([(None, line)] * 3 + [(4, line)] * 2, "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_dropped) for r in drop_repeated_lines(odd).collect()) == [(0, 1)] * 3 + [(4, 0)] * 2
