"""Groups of linked ids, and how often the links are passed over."""

from __future__ import annotations

import random

from tidemark.llm.components import components
from tidemark.llm.storage import Workspace


def smallest_reachable(links):
    low = {i: i for link in links for i in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return {(i, least) for i, least in low.items() if i != least}


def test_chains_rings_and_repeated_links(spark):
    rng = random.Random(5)
    ids = rng.sample(range(-500, 500), 300)
    links = [*zip(ids[:60], ids[1:61]), *zip(ids[70:80], [*ids[71:80], ids[70]]), (ids[80], ids[80])]
    links += [(rng.choice(ids[100:]), rng.choice(ids[100:])) for _ in range(120)]
    links += [(b, a) for a, b in links[::3]]
    found = components(spark.createDataFrame(links, "a long, b long"), Workspace(spark, "test"))
    assert sorted(map(tuple, found.collect())) == sorted(smallest_reachable(links))
    assert components(spark.createDataFrame([], "a long, b long"), Workspace(spark, "test")).count() == 0


def test_finished_groups_are_not_passed_over_again(spark, monkeypatch):
    stored, store = [], Workspace.store
    monkeypatch.setattr(Workspace, "store", lambda work, df: stored.append(store(work, df)) or stored[-1])
    links = [(10 * group, 10 * group + k) for group in range(20) for k in range(1, 5)]
    found = components(spark.createDataFrame(links, "a long, b long"), Workspace(spark, "test"))
    assert sorted(map(tuple, found.collect())) == sorted((b, a) for a, b in links)
    assert len(stored) == 1
