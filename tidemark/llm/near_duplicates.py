"""Near-duplicate documents: b-bit MinHash signatures in a multi-index Hamming join.

Every distinct shingle set gets a signature of 60 symbols of 12 bits, in 12
chunks of 5.  Two signatures that differ in at most 23 symbols must have a chunk
with at most one difference (otherwise they would differ in 2 * 12 symbols).  So
each chunk is indexed once per symbol it may get wrong, with that symbol left
out, and every pair within the distance shares at least one key.  Pairs beyond
it mostly do as well: of those with similarity 0.8, which differ in 12 symbols on
average, about one in nine million shares no key.

Copies never meet one another: equal sets are folded into one row first, rows
that are linked already are not compared again, and a pair that shares several
keys is looked at under the first of them only.  A large group of copies that all
fall just short of the limit has to be compared pair by pair: it is cut into tiles
of bounded size, and a tile gets each row once, not once per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.storage import Workspace
from tidemark.llm.text import Words, in_slices, mix, runs, text_buffer
from tidemark.sources.tables import read_table

CHUNKS, LANES, LANE_BITS = 12, 5, 12
SHINGLE = 5
_SEEDS = np.random.default_rng(7).integers(1, 2**63, (2, CHUNKS * LANES), dtype=np.uint64)
#: The lowest similarity, in percent, that the keys are sized for.
LEAST_PERCENT = 80
#: Rows that share a key are compared by a longer signature of one bit per hash, kept in
#: 16 longs.  At most ``MISSED`` of the pairs with the wanted similarity are lost by that.
LONGS, MISSED = 16, 2e-6
#: Rows of a key that are compared with as many others at once.
TILE = 1024
_NEAR_COLUMNS = [f"bits{i}" for i in range(LONGS)] + [f"chunk{i}" for i in range(CHUNKS)]
_BIT_SEEDS = np.random.default_rng(8).integers(1, 2**63, (2, 64 * LONGS), dtype=np.uint64)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its shingles; letters A-Z count as a-z."""
    data, bounds = text_buffer(column)
    upper = (data >= 65) & (data <= 90)
    words = Words(np.where(upper, data + 32, data).astype(np.uint8), bounds)
    hashes = words.hashes()
    grams = runs(hashes, SHINGLE)
    for i, j in zip(words.of[:-1], words.of[1:], strict=True):
        if j - i >= SHINGLE:
            yield np.unique(grams[i : j - SHINGLE + 1])
        elif j > i:  # fewer words than a shingle: the whole sequence counts as one
            yield mix(runs(hashes[i:j], j - i) + np.uint64(j - i))
        else:
            yield np.empty(0, np.uint64)


def _lowest_hashes(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The MinHash of a set under each seed."""
    low = np.full(seeds.shape[1], 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 1024):
        part = (shingles[i : i + 1024, None] ^ seeds[0]) * (seeds[1] | np.uint64(1))
        np.minimum(low, part.min(axis=0), out=low)
    return mix(low)


def _chunks(sets: list[np.ndarray]) -> np.ndarray:
    """Signatures of several sets: one long per chunk, its symbols side by side."""
    symbols = np.array([_lowest_hashes(s, _SEEDS) for s in sets]).reshape(-1, CHUNKS, LANES) >> np.uint64(64 - LANE_BITS)
    return (symbols << np.arange(0, LANES * LANE_BITS, LANE_BITS, dtype=np.uint64)).sum(axis=2, dtype=np.uint64).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, "text"):
        sets = list(shingle_sets(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array(list(_chunks(sets)), pa.list_(pa.int64())),
            ],
            ["id", "n_shingles", "same", "chunks"],
        )


def _index(distinct: DataFrame) -> DataFrame:
    """One ``key`` per symbol: its chunk without it.  The key's low six bits tell which symbol."""
    return (
        distinct.selectExpr("id", "posexplode(chunks) AS (i, chunk)")
        .selectExpr("id", "i", "chunk", f"explode(sequence(0, {LANES - 1})) AS lane")
        .selectExpr(
            f"xxhash64(chunk & ~shiftleft({2**LANE_BITS - 1}L, {LANE_BITS} * lane)) & -64L | ({LANES} * i + lane) AS key", "id"
        )
    )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, "text"):
        sets = list(shingle_sets(batch.column("text")))
        bits = np.array([_lowest_hashes(s, _BIT_SEEDS) for s in sets]).astype(np.uint8) & 1
        longs = np.hstack([np.packbits(bits, axis=1).view(np.int64), _chunks(sets)])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), *(pa.array(x) for x in longs.T.copy()),
                pa.array([s.tobytes() for s in sets], pa.binary()),
            ],
            ["id", "n", *_NEAR_COLUMNS, "shingles"],
        )


def _confirm(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                shared = np.intersect1d(x, y, assume_unique=True).size
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return compare


def _distance(a: str, b: str) -> str:
    """SQL: in how many bits two rows' longer signatures differ."""
    return " + ".join(f"bit_count({a}.{name} ^ {b}.{name})" for name in _NEAR_COLUMNS[:LONGS])


def _bits_apart(percent: int) -> int:
    """In how many bits of the longer signature sets of this similarity may differ."""
    bits, chance, apart = 64 * LONGS, (100 - percent) / 200, 0
    share = within = (1 - chance) ** bits
    while within < 1 - MISSED:
        share *= (bits - apart) / (apart + 1) * chance / (1 - chance)
        apart, within = apart + 1, within + share
    return apart


def _close(a: str, b: str, percent: int) -> str:
    """SQL condition: sizes and signatures of two rows allow the wanted similarity."""
    return f"100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n) AND {_distance(a, b)} <= {_bits_apart(percent)}"


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted batches cut so that no tile is spread over two of them."""
    held = []
    for batch in batches:
        tiles = batch.column("tile").to_numpy()
        last = int(np.searchsorted(tiles, tiles[-1])) if len(tiles) else 0
        if held and len(tiles) and held[-1].column("tile")[-1].as_py() != tiles[-1]:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _pairs(rows: pa.Table, percent: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per tile, its range of rows and the pairs in it that may be similar enough, each under the first key in common."""
    tops = np.uint64(sum(1 << (LANE_BITS * (lane + 1) - 1) for lane in range(LANES)))
    below = np.uint64(sum((2 ** (LANE_BITS - 1) - 1) << (LANE_BITS * lane) for lane in range(LANES)))
    apart = _bits_apart(percent)

    def symbols_apart(x: np.ndarray) -> np.ndarray:
        """The top bit of every symbol in which two chunks differ: adding carries any lower bit into it."""
        return ((x & below) + below | x) & tops

    def in_tile(key: int, slot: np.ndarray, ids: np.ndarray, component: np.ndarray, n: np.ndarray, near: np.ndarray):
        chunk, lane = divmod(key & 63, LANES)
        left, right = np.flatnonzero(slot == slot.min()), np.flatnonzero(slot == slot.max())
        unlinked = component[left, None] != component[right]
        if slot.min() == slot.max():
            unlinked &= ids[left, None] < ids[right]
        x, y = np.nonzero(unlinked)
        x, y = left[x], right[y]
        fits = 100 * np.minimum(n[x], n[y]) >= percent * np.maximum(n[x], n[y])
        x, y = x[fits], y[fits]
        for i in range(LONGS, LONGS + chunk):
            other = np.bitwise_count(symbols_apart(near[x, i] ^ near[y, i])) > 1
            x, y = x[other], y[other]
        marks = symbols_apart(near[x, LONGS + chunk] ^ near[y, LONGS + chunk])
        # Equal chunks share the keys of all symbols; the first one stands for them.
        first = np.where(marks == 0, np.uint64(_TOP), marks) == np.uint64(_TOP << (LANE_BITS * lane))
        x, y = x[first], y[first]
        distance = sum(np.bitwise_count(near[x, i] ^ near[y, i]).astype(np.int32) for i in range(LONGS))
        close = distance <= apart
        return x[close], y[close]

    tile, key, slot, ids, component, n = (rows.column(c).to_numpy() for c in ("tile", "key", "slot", "id", "component", "n"))
    near = np.column_stack([rows.column(c).to_numpy().view(np.uint64) for c in _NEAR_COLUMNS])
    cuts = [0, *(np.flatnonzero(np.diff(tile)) + 1), len(tile)]
    for i, j in zip(cuts[:-1], cuts[1:], strict=True):
        if j - i > 1:
            x, y = in_tile(int(key[i]), slot[i:j], ids[i:j], component[i:j], n[i:j], near[i:j])
            if len(x):
                yield i, j, x, y


def _in_doubt(percent: int):
    """Rows of each tile that its signatures pair with another one: once each, however many pairs they make."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_tiles(batches):
            ids = rows.column("id").to_numpy()
            for i, _, x, y in _pairs(rows, percent):
                paired = i + np.union1d(x, y)
                paired = paired[np.unique(ids[paired], return_index=True)[1]]
                yield from rows.select(["tile", "key", "slot", "component", "id"]).take(pa.array(paired)).combine_chunks().to_batches()

    return choose


def _links(percent: int):
    """Links between groups of a tile's rows, by their components, found on full sets; what is in one group by then is not compared."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_tiles(batches):
            n, component = (rows.column(c).to_numpy() for c in ("n", "component"))
            for i, j, x, y in _pairs(rows, percent):
                sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows.column("shingles").slice(i, j - i)]
                values, places = np.unique(np.concatenate(sets), return_inverse=True)
                sets = np.split(places, np.cumsum(n[i:j])[:-1])
                group, held, found = np.unique(component[i:j], return_inverse=True)[1], np.zeros(len(values), bool), []
                order = np.argsort(x, kind="stable")
                x, y = x[order], y[order]
                for one, others in zip(np.unique(x), np.split(y, np.flatnonzero(np.diff(x)) + 1), strict=True):
                    others = others[group[others] != group[one]]
                    held[sets[one]] = True
                    shared = np.array([np.count_nonzero(held[sets[other]]) for other in others], np.int64)
                    held[sets[one]] = False
                    linked = others[100 * shared >= percent * (n[i + one] + n[i + others] - shared)]
                    joined, first = np.unique(group[linked], return_index=True)
                    found += [(component[i + one], component[i + other]) for other in linked[first]]
                    group[np.isin(group, joined)] = group[one]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found, strict=True)], ["a", "b"])

    return compare


_TOP = 2 ** (LANE_BITS - 1)


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 85
) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (true for that smallest one).
    ``percent`` must be at least ``LEAST_PERCENT``, the similarity that the signatures
    are sized for.

    Null, empty and blank texts have no shingles and link with nothing.  Rows that
    repeat an id count as one document with several texts.  A row without an id is
    dropped as a copy if its shingles equal those of a row with one, else kept
    with a null component.  Other columns are ignored.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"percent must be at least {LEAST_PERCENT}")
    work = Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = work.store(
        texts.mapInArrow(_signatures, "id long, n_shingles long, same binary, chunks array<long>")
    )
    # One row for each distinct set; copies follow it.
    distinct = work.store(
        rows.where("same IS NOT NULL AND id IS NOT NULL")
        .groupBy("same")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("chunks").alias("chunks"))
    )
    # Two chance rows stand for each key: the ids nearest to and farthest from its bits.
    keys = _index(distinct)
    chance = keys.groupBy("key").agg(F.expr("min(id ^ key)").alias("one"), F.expr("max(id ^ key)").alias("other"))
    shared = work.store(
        keys.join(chance.where("one != other").hint("merge"), "key").selectExpr("key", "id", "one ^ key AS one", "other ^ key AS other")
    )
    sets = work.store(
        texts.join(shared.select("id").distinct().hint("merge"), "id").mapInArrow(
            _sets, "id long, n long, " + ", ".join(f"{name} long" for name in _NEAR_COLUMNS) + ", shingles binary"
        )
    )
    # Tables that grow with the documents are merged, never gathered on the driver to be broadcast.
    near = sets.drop("shingles").hint("merge")

    def confirmed(pairs: DataFrame) -> DataFrame:
        x, y = (sets.select("id", "shingles").toDF(key, value) for key, value in (("a", "x"), ("b", "y")))
        return work.store(pairs.join(x.hint("merge"), "a").join(y.hint("merge"), "b").mapInArrow(_confirm(percent), "a long, b long"))

    # Most groups hold together by links to the chance rows of their keys, near ones and those of low id ...
    first = (
        shared.selectExpr("id AS u", "explode(array(one, other)) AS v").where("u != v").distinct().alias("s")
        .join(near.alias("x"), F.expr("s.u = x.id"))
        .join(near.alias("y"), F.expr("s.v = y.id"))
        .where(_close("x", "y", percent))
        .selectExpr(
            "u", "v", f"row_number() OVER (PARTITION BY u ORDER BY {_distance('x', 'y')}, v) AS nearest",
            "row_number() OVER (PARTITION BY u ORDER BY v) AS lowest",
        )
        .where("least(nearest, lowest) <= 2")
        .selectExpr("least(u, v) AS a", "greatest(u, v) AS b")
        .distinct()
    )
    links = confirmed(first)
    groups = components(links, work)
    # ... then every remaining pair under a common key that is not yet in one group.
    members = work.store(
        shared.select("key", "id")
        .join(groups.hint("merge"), "id", "left")
        .selectExpr("key", "id", "coalesce(component, id) AS component")
    )
    mixed = (
        members.groupBy("key")
        .agg(F.expr("min(component) != max(component) AS mixed"), F.expr(f"count(*) div {TILE} + 1 AS slots"))
        .where("mixed").drop("mixed")
    )
    # The rows of a key are dealt to slots, and each pair of slots is a tile of its own.
    tiles = (
        members.join(mixed.hint("merge"), "key").join(near, "id")
        .withColumn("slot", F.expr("pmod(hash(id), slots)"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1)))
        .withColumn("tile", F.expr("xxhash64(key, least(slot, other), greatest(slot, other))"))
        .drop("other")
    )
    doubtful = work.store(
        tiles.repartition("tile").sortWithinPartitions("tile")
        .mapInArrow(_in_doubt(percent), "tile long, key long, slot long, component long, id long")
    )
    # Many edited copies that fall short of the limit make many pairs, but each tile of them gets every set only once.
    further = work.store(
        doubtful.join(sets.hint("merge"), "id").repartition("tile").sortWithinPartitions("tile")
        .mapInArrow(_links(percent), "a long, b long")
    )
    groups = components(groups.union(further).toDF("a", "b"), work)
    classes = distinct.select("same", F.col("id").alias("of")).join(
        groups.select(F.col("id").alias("of"), "component").hint("merge"), "of", "left"
    )
    return rows.join(classes.hint("merge"), "same", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.coalesce("component", "of", "id").alias("component_id"),
        F.coalesce("component", "of", "id").eqNullSafe(F.col("id")).alias("kept"),
    )


def document_copies(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)
