"""Mix overlapping sources to target sizes by a min-cost flow, then pick whole documents.

Documents are summed by membership pattern (the set of sources they belong to).
A small flow network routes each pattern's words to the sources' quotas; taking a
document again costs more each time, so repeats are spread before anything is
repeated twice.  The flow says how many words to take of each pattern; documents
are then picked in a seeded order, the same on every run.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import Workspace
from tidemark.sources.tables import read_table

WORD = r"'[^\\x20\\x09-\\x0D]+'"
#: Patterns are the one thing gathered on Spark's driver; more than this many is an error.
MOST_PATTERNS = 100_000
SLOTS = 1 << 16


def quotas(sizes: list[int], weights: list[float], total: float, most_repeats: int) -> list[float]:
    """Split ``total`` by weight; no quota exceeds ``most_repeats`` times its size, the excess is shared again."""
    quota, free, left = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s], float(total)
    while free:
        weight = sum(weights[i] for i in free)
        full = [i for i in free if left * weights[i] / weight > most_repeats * sizes[i]]
        for i in full or free:
            quota[i] = float(most_repeats * sizes[i]) if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(quota[i] for i in full)
        free = [i for i in free if i not in full]
    return quota


def route(patterns: list[tuple[frozenset, int]], quota: dict, most_repeats: int) -> list[int]:
    """Words to take of each pattern: a maximum flow to the quotas at the least repetition cost.

    Every pattern offers its words once per repeat, the r-th at cost r; each step
    augments along the cheapest path of the residual network.
    """
    edges: list[list[int]] = []  # to, capacity, cost; the reverse edge follows at odd places
    out: list[list[int]] = [[] for _ in range(2 + len(patterns) + len(quota))]

    def edge(a: int, b: int, capacity: int, cost: int) -> None:
        for start, end, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out[start].append(len(edges))
            edges.append([end, room, price])

    source_node = {s: 2 + len(patterns) + k for k, s in enumerate(quota)}
    for p, (members, words) in enumerate(patterns):
        for repeat in range(1, most_repeats + 1):
            edge(0, 2 + p, words, repeat)
        for s in members:
            edge(2 + p, source_node[s], most_repeats * words, 0)
    for s, node in source_node.items():
        edge(node, 1, round(quota[s]), 0)
    while True:
        cost, via, queue, waiting = {0: 0}, {}, deque([0]), {0}
        while queue:
            node = queue.popleft()
            waiting.discard(node)
            for e in out[node]:
                end, room, price = edges[e]
                if room > 0 and cost[node] + price < cost.get(end, float("inf")):
                    cost[end], via[end] = cost[node] + price, e
                    if end not in waiting:
                        queue.append(end)
                        waiting.add(end)
        if 1 not in cost:
            break
        path, node = [], 1
        while node:
            path.append(via[node])
            node = edges[via[node] ^ 1][0]
        amount = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= amount
            edges[e ^ 1][1] += amount
    return [sum(edges[e ^ 1][1] for e in out[0] if edges[e][0] == 2 + p) for p in range(len(patterns))]


def _pick(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies``: the pattern's full repeats, one more for documents picked for its remainder.

    Documents are picked in the order of ``turn`` while they fit the remainder.  Sums
    per slot of turns find the slot where it runs out; only that slot is gone through
    document by document.  What is left then goes to the largest document that fits.

    Everything joined to the documents has one row per pattern, ``MOST_PATTERNS`` at
    most, and is broadcast: a source that holds most documents never meets in one task.
    """
    plan = F.broadcast(plan)
    rows = sized.join(plan, "pattern")
    by_slot = Window.partitionBy("pattern").orderBy("slot")
    slots = (
        sized.groupBy("pattern", "slot").agg(F.sum("size").alias("sum")).withColumn("until", F.sum("sum").over(by_slot))
        .join(plan, "pattern")
    )
    edge = slots.where("until > rest").groupBy("pattern").agg(F.min("slot").alias("edge"), F.min_by(F.expr("until - sum"), "slot").alias("before"))
    rows = rows.join(F.broadcast(edge), "pattern", "left")
    in_turn = Window.partitionBy("pattern").orderBy("turn", "id", "size")
    last = (
        rows.where("slot = edge")
        .withColumn("until", F.col("before") + F.sum("size").over(in_turn.rowsBetween(Window.unboundedPreceding, 0)))
        .selectExpr("pattern", "turn", "id", "size", "until", "rest")
    )
    # The last turn taken in the edge slot, and the words still missing after it.
    cut = rows.select("pattern", "edge", "before", "rest").where("edge IS NOT NULL").distinct().join(
        last.where("until <= rest").groupBy("pattern").agg(F.max(F.struct("turn", "id", "size")).alias("upto"), F.max("until").alias("sum")),
        "pattern", "left",
    ).selectExpr("pattern", "upto", "rest - coalesce(sum, before) AS missing")
    rows = rows.join(F.broadcast(cut), "pattern", "left").withColumn(
        "picked",
        F.expr("edge IS NULL OR slot < edge OR (slot = edge AND coalesce(struct(turn, id, size) <= upto, false))"),
    )
    filler = (
        rows.where("NOT picked AND size <= missing AND size > 0")
        .groupBy("pattern")
        .agg(F.max(F.struct("size", "turn", "id")).alias("filler"))
    )
    return rows.join(F.broadcast(filler), "pattern", "left").withColumn(
        "copies",
        F.expr("full + int(rest > 0 AND (picked OR coalesce(struct(size, turn, id) = filler, false)))"),
    )


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: int = 2,
    seed: int = 1,
) -> DataFrame:
    """How many copies of each document a mix takes so that sources reach their target sizes.

    Sizes are words.  ``source_column`` holds one source or an array of them.
    Sources, in code-point order with null last, weigh ``weights``, repeating, and
    share ``share`` times all words; a target stops at ``most_repeats`` times its
    source's size and the excess is shared again.  Returns one row per input row:
    id, ``size``, ``source_size`` and ``target`` (of its source; summed over several),
    ``taken`` (size times copies) and ``copies``.

    Null, empty and blank texts have size 0 and are taken 0 times, or more where
    their pattern is taken whole.  An empty array of sources counts as null.
    Repeated rows of one id, size and source are taken alike.  An empty table gives
    no rows.  More than ``MOST_PATTERNS`` different sets of sources, as with one source
    per web host, raise a ``ValueError``: rare sources must be grouped first.
    """
    work = Workspace(docs.sparkSession, "mix")
    many = docs.schema[source_column].dataType.typeName() == "array"
    source = F.col(source_column)
    pattern = F.when(F.size(source) > 0, F.array_sort(F.array_distinct(source))) if many else F.array(source)
    sized = work.store(
        docs.select(
            F.col(id_column).alias("id"),
            F.coalesce(pattern, F.array(F.lit(None))).cast("array<string>").alias("pattern"),
            F.expr(f"bigint(coalesce(regexp_count(`{text_column}`, {WORD}), 0))").alias("size"),
            F.xxhash64(F.lit(seed), id_column).alias("turn"),
        ).withColumn("slot", F.expr(f"pmod(shiftrightunsigned(turn, 40), {SLOTS})")).withColumn(
            "turn", F.expr("struct(slot, turn)")
        )
    )
    groups = sized.groupBy("pattern").agg(F.sum("size").alias("size")).limit(MOST_PATTERNS + 1).collect()
    if len(groups) > MOST_PATTERNS:
        raise ValueError(f"over {MOST_PATTERNS} different sets of sources; group rare sources first")
    groups.sort(key=lambda g: [(s is None, s or "") for s in g.pattern])
    sources = sorted({s for g in groups for s in g.pattern}, key=lambda s: (s is None, s or ""))
    sizes = [sum(g.size for g in groups if s in g.pattern) for s in sources]
    weight = [weights[i % len(weights)] for i in range(len(sources))]
    quota = dict(zip(sources, quotas(sizes, weight, share * sum(g.size for g in groups), most_repeats), strict=True))
    taken = route([(frozenset(g.pattern), g.size) for g in groups], quota, most_repeats)
    size_of = dict(zip(sources, sizes, strict=True))
    plan = docs.sparkSession.createDataFrame(
        [
            (
                g.pattern, words // g.size if g.size else 0, words % g.size if g.size else 0,
                sum(size_of[s] for s in g.pattern), float(sum(quota[s] for s in g.pattern)),
            )
            for g, words in zip(groups, taken, strict=True)
        ],
        "pattern array<string>, full long, rest long, source_size long, target double",
    )
    return _pick(sized, plan).selectExpr(
        f"id AS `{id_column}`", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def document_mix(spark, data_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table."""
    return mix_sources(read_table(spark, data_dir, "documents"))
