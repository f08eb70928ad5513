"""Whitened vectors against the same computation in numpy."""

from __future__ import annotations

import math
import random

import numpy as np

from tidemark.llm.embedding_whitening import _deviations, whiten

SCHEMA = "vec_id long, embedding array<float>, id string, block int"


def test_coordinates_equal_those_of_numpy(spark):
    rng = random.Random(5)
    made = [[rng.gauss(0, 1 + k) + (0.5 if k else 2) for k in range(6)] for _ in range(300)]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0]]
    rows = [(i, v, "x", 0) for i, v in enumerate([*made, *odd, *[made[0]] * 200])] + [(None, made[1], "x", 0), (3, made[3], "x", 0)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), most=4).collect()

    sound = [(i, v) for i, v, *_ in rows if v and len(v) == 6 and all(c is not None and math.isfinite(c) for c in v)]
    x = np.floor(64 * np.array([v for _, v in sound], np.float32).astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    want = (x - sums / n) @ vectors / np.sqrt(values)
    # Components may point either way, but for all rows alike.
    table = {(r.vec_id, r.component): r for r in found}
    signs = [np.sign(table[0, k + 1].whitened * want[0, k]) for k in range(4)]
    assert len(found) == 4 * len(sound)
    for (i, _), row, deviation in zip(sound, want, ((n * x - sums) ** 2).sum(axis=1), strict=True):
        for k in range(4):
            r = table[i, k + 1]
            assert abs(r.whitened * signs[k] - row[k]) < 1e-9
            assert (r.n, r.deviation) == (n, deviation)
            assert abs(r.explained - values[k] / np.trace(centred.T @ centred / n)) < 1e-12 and r.identity_error < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None, "", 0)], [(1, [1.0, 2.0], "", 0), (2, [1.0, 2.0], "", 0)]):
        result = whiten(spark.createDataFrame(rows, SCHEMA))
        assert result.count() == 0
        assert result.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def test_exact_deviations_of_large_entries():
    x, sums = np.array([[10**6 + 3, 10**6], [10**12, 5]]), [10**15 + 7, 10**15]
    exact = [sum((10**9 * a - s) ** 2 for a, s in zip(row, sums, strict=True)) for row in x.tolist()]
    assert _deviations(x, 10**9, sums) == [d if d < 2**63 else None for d in exact]
    near = np.array([[10**6 + 3, 10**6]])
    assert _deviations(near, 10**9, [10**15, 10**15]) == [9 * 10**18]
