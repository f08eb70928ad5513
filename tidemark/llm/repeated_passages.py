"""Remove passages that an earlier document already has, by suffix trees split over the cluster.

Every word starts a suffix; two documents share a passage where suffixes agree for
``WINDOW`` words, that is, meet in a tree node at that depth.  The suffixes are split
by prefixes into groups that fit in memory:

* Each suffix is filed under the lowest-hashed ``PREFIX`` words inside its first
  ``WINDOW`` words, so suffixes that agree that far share a file, and neighbours in a
  text mostly do too and travel as one piece.
* Prefixes found in one document only have no shared node and are dropped, and where
  all pieces of a prefix are equal the answer needs no tree.
* Of a prefix with more than ``MOST_PIECES`` pieces, equal pieces are settled first: all but those
  of the lowest document are repeated from end to end, and only these few stand for the rest.
* If more than ``MOST_PIECES`` are left even so, the prefix is extended to the full depth: each of its
  suffixes then is a node of its own and is reduced to its lowest document by a plain
  aggregate, which no hot passage can overload.
* The other prefixes are bundled into groups, and each group's suffixes are sorted to
  the full depth by doubling.  Runs of shared suffixes are the repeated passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import Words, spans_hash, in_slices, runs, text_buffer
from tidemark.sources.tables import read_table

WINDOW, PREFIX = 50, 10
MOST_PIECES = 2_000
#: Bundles of prefixes; with the bound above, a bundle's words fit in a task many times over.
BUNDLES_PER_PARTITION = 8


def _lowest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of suffixes with the same prefix: prefix, hash of the run's words, where it starts, how many."""
    for batch in in_slices(batches, "text"):
        words = Words(*text_buffer(batch.column("text")))
        hashes = words.hashes()
        if len(hashes) < WINDOW:
            continue
        prefixes = _lowest_in_window(runs(hashes, PREFIX), WINDOW - PREFIX + 1)
        of = np.searchsorted(words.of, np.arange(len(prefixes)), side="right") - 1
        inside = np.arange(len(prefixes)) + WINDOW <= words.of[of + 1]
        new = np.ones(len(prefixes), bool)
        new[1:] = (prefixes[1:] != prefixes[:-1]) | (of[1:] != of[:-1]) | ~inside[:-1]
        first = np.flatnonzero(new & inside)
        if not len(first):
            continue
        last = np.append(np.flatnonzero(new | ~inside), len(prefixes))
        n = last[np.searchsorted(last, first, side="right")] - first
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(prefixes[first].view(np.int64)), pa.array(spans_hash(hashes, first, first + n + WINDOW - 1).view(np.int64)),
                batch.column("id").take(pa.array(of[first])), batch.column("row").take(pa.array(of[first])),
                pa.array((first - words.of[of[first]]).astype(np.int64)), pa.array(n.astype(np.int32)),
            ],
            ["prefix", "body", "id", "row", "start", "n"],
        )


_PIECE = "prefix long, body long, id long, row long, start long, n int"


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of the pieces chosen in each text; pieces of hot prefixes as one row per suffix."""
    for batch in in_slices(batches, "text"):
        words = Words(*text_buffer(batch.column("text")))
        hashes, out = words.hashes(), []
        for d, pieces in enumerate(batch.column("pieces").to_pylist()):
            for piece in pieces:
                at = int(words.of[d]) + piece["start"]
                if piece["hot"]:
                    first = np.arange(at, at + piece["n"])
                    found = spans_hash(hashes[at : at + piece["n"] + WINDOW - 1], first - at, first - at + WINDOW)
                    out.extend((int(key), d, piece["start"] + k, None) for k, key in enumerate(found.view(np.int64)))
                else:
                    out.append((piece["prefix"], d, piece["start"], hashes[at : at + piece["n"] + WINDOW - 1].tobytes()))
        if out:
            keys, docs, starts, bodies = zip(*out, strict=True)
            docs = pa.array(docs)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys, pa.int64()), batch.column("id").take(docs), batch.column("row").take(docs),
                    pa.array(starts, pa.int64()), pa.array(bodies, pa.binary()),
                ],
                ["prefix", "id", "row", "start", "words"],
            )


def _ranks(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Equal numbers for suffixes that agree for ``depth`` symbols: the nodes of the tree at that depth."""
    ranks, reach = np.unique(symbols, return_inverse=True)[1], 1
    while reach < depth:
        step = min(reach, depth - reach)
        later = np.append(ranks[step:], np.full(step, -1))
        ranks = np.unique(ranks * (len(ranks) + 1) + later + 1, return_inverse=True)[1]
        reach += step
    return ranks


def _shared_nodes(table: pa.Table) -> pa.Table:
    """Spans of suffixes that meet a smaller document at depth ``WINDOW`` of their group's tree."""
    bodies = [np.frombuffer(b.as_buffer(), np.uint64) for b in table.column("words")]
    lengths = np.array([len(b) for b in bodies])
    begins = np.cumsum(lengths) - lengths
    piece, ids = np.repeat(np.arange(len(bodies)), lengths), table.column("id").to_numpy()
    place = np.arange(len(piece)) - begins[piece]
    nodes = _ranks(np.concatenate(bodies), WINDOW)
    whole = place + WINDOW <= lengths[piece]
    nodes, piece, place = nodes[whole], piece[whole], place[whole]
    lowest = np.full(int(nodes.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(lowest, nodes, ids[piece])
    shared = lowest[nodes] < ids[piece]
    piece, place = piece[shared], place[shared]
    first = np.ones(len(piece), bool)
    first[1:] = (piece[1:] != piece[:-1]) | (place[1:] != place[:-1] + 1)
    begin = np.flatnonzero(first)
    end = np.append(begin, len(piece))[1:] - 1
    starts = table.column("start").to_numpy()[piece]
    return pa.table(
        {
            "row": table.column("row").take(pa.array(piece[begin])),
            "start": (starts + place)[begin],
            "end": (starts + place)[end] + WINDOW,
        }
    )


def _equal_pieces(crowded: DataFrame) -> DataFrame:
    """For each ``prefix`` and ``body`` the ``first`` document with it; ``hot`` if too many first pieces share the prefix."""
    in_documents = crowded.groupBy("prefix", "body", "id").agg(F.count("*").alias("times"))
    bodies = in_documents.groupBy("prefix", "body").agg(F.min("id").alias("first"), F.min_by("times", "id").alias("times"))
    sizes = bodies.groupBy("prefix").agg((F.sum("times") > MOST_PIECES).alias("hot"))
    return bodies.drop("times").join(sizes, "prefix")


def repeated_passages(rows: DataFrame) -> DataFrame:
    """Word spans (``row``, ``start``, ``end``) whose every ``WINDOW`` words also start in a smaller id.

    ``rows`` has ``id`` (long), ``row`` (a hash that names the row) and ``text``.
    """
    pieces = rows.where("id IS NOT NULL").mapInArrow(_pieces, _PIECE)
    stats = (
        pieces.groupBy("prefix")
        .agg(
            F.min("id").alias("lowest"), F.max("id").alias("highest"), F.count("*").alias("pieces"),
            (F.min("body") == F.max("body")).alias("equal"),
        )
        .where("lowest < highest")
        .selectExpr("prefix", "lowest", "equal", f"pieces > {MOST_PIECES} AS crowded")
    )
    shared = pieces.join(stats, "prefix")
    shared = shared.join(_equal_pieces(shared.where("crowded AND NOT equal")), ["prefix", "body"], "left").selectExpr(
        "* EXCEPT (lowest, first, hot)", "IF(equal, lowest, first) AS first", "coalesce(hot, false) AS hot"
    )
    copies = shared.where("id > first").selectExpr("row", "start", f"start + n + {WINDOW - 1} AS end")
    chosen = (
        shared.where("NOT equal AND coalesce(id = first, true)")
        .groupBy("row").agg(F.collect_set(F.struct("prefix", "start", "n", "hot")).alias("pieces"))
    )
    # The same join side as in ``drop_repeated_passages``: Spark shuffles the texts once for both.
    suffixes = rows.join(chosen, "row").mapInArrow(
        _suffixes, "prefix long, id long, row long, start long, words binary"
    )
    bundles = BUNDLES_PER_PARTITION * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = (
        suffixes.where("words IS NOT NULL")
        .withColumn("bundle", F.expr(f"pmod(xxhash64(prefix), {bundles})"))
        .groupBy("bundle")
        .applyInArrow(_shared_nodes, "row long, start long, end long")
    )
    single = suffixes.where("words IS NULL").select("prefix", "id", "row", "start")
    lowest = single.groupBy("prefix").agg(F.min("id").alias("lowest"))
    extended = single.join(lowest, "prefix").where("id > lowest").selectExpr("row", "start", f"start + {WINDOW} AS end")
    return copies.union(grouped).union(extended)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, "text"):
        words = Words(*text_buffer(batch.column("text")))
        spaced = words.data.tobytes()
        out = []
        for d, spans in enumerate(batch.column("spans").to_pylist()):
            i, j = int(words.of[d]), int(words.of[d + 1])
            change = np.zeros(j - i + 1, np.int64)
            for span in spans or ():
                change[span["start"]] += 1
                change[span["end"]] -= 1
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0) + i
            text = b" ".join([spaced[a:b] for a, b in zip(words.starts[kept].tolist(), words.ends[kept].tolist(), strict=True)])
            out.append((j - i, j - i - len(kept), text.decode(), hashlib.sha256(text).hexdigest()))
        n, removed, texts, digests = zip(*out, strict=True)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.large_string()), pa.array(digests)],
            ["id", "n_words", "n_removed", "kept", "kept_sha256"],
        )


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every word inside 50 consecutive words that also start in a document with a smaller id.

    All windows are judged on the input.  Returns one row per input row: id, ``n_words``,
    ``n_removed``, ``kept`` (the remaining words joined by one space) and ``kept_sha256``.

    Null, empty and short texts lose nothing.  Rows that repeat an id do not take words
    from each other.  A row without an id neither loses nor takes words.
    """
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"), F.xxhash64(id_column, text_column).alias("row"), F.col(text_column).alias("text")
    )
    spans = repeated_passages(rows).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return (
        rows.join(spans, "row", "left")
        .select("id", "text", "spans")
        .mapInArrow(_cut, "id long, n_words long, n_removed long, kept string, kept_sha256 string")
        .withColumnRenamed("id", id_column)
    )


def document_passages(spark, data_dir: str) -> DataFrame:
    """What passage deduplication leaves of every document of the whole ``documents`` table."""
    return drop_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept")
