"""Find benchmark items in training texts, also edited copies of them.

The words of the items are counted over the whole corpus first, which tells how
likely each of their three-word sequences is by chance.  The rarer three quarters
of every item's sequences are its seeds.  Where a text holds a seed, the words
around it are aligned with the item (Smith-Waterman, by words), so changed, added
and dropped words lower the score but do not hide the copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import Workspace
from tidemark.llm.text import Words, in_slices, runs, text_buffer
from tidemark.sources.tables import read_table

SEED_WORDS, SEED_SHARE, PAD = 3, 0.75, 8
MATCH, MISMATCH, GAP = 2, -1, -1
#: Benchmark text compared in one scan of the corpus; larger benchmarks take several.
BLOCK_BYTES = 8 << 20

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[[c for c in range(33, 127) if not chr(c).isalnum()]] = 32


def _folded_words(column: pa.Array) -> tuple[Words, np.ndarray]:
    """Words without ASCII punctuation, A-Z as a-z."""
    data, bounds = text_buffer(column)
    words = Words(_FOLDED[data], bounds)
    return words, words.hashes()


class Benchmark:
    """A block of items with its words, their chance, and the seeds that lead to places in items."""

    def __init__(self, ids: list, texts: list[str]):
        words, self.hashes = _folded_words(pa.array(texts, pa.string()))
        self.ids, self.of = ids, words.of
        self.vocabulary = np.unique(self.hashes)

    def choose_seeds(self, counts: np.ndarray) -> None:
        """``counts``: how often each word of ``vocabulary`` occurs in the corpus."""
        rarity = np.log(counts[np.searchsorted(self.vocabulary, self.hashes)] + 1.0)
        grams, places = runs(self.hashes, SEED_WORDS), []
        for i, j in zip(self.of[:-1], self.of[1:], strict=True):
            starts = np.arange(i, j - SEED_WORDS + 1)
            if len(starts):
                chance = sum(rarity[starts + k] for k in range(SEED_WORDS))
                places.append(starts[np.argsort(chance, kind="stable")[: int(np.ceil(SEED_SHARE * len(starts)))]])
        places = np.concatenate([np.empty(0, np.int64), *places]).astype(np.int64)
        places = places[np.argsort(grams[places], kind="stable")] if len(places) else places
        self.places, self.seeds = places, grams[places] if len(places) else grams[:0]
        self.sieve = np.zeros(1 << 20, bool)
        self.sieve[self.seeds & np.uint64((1 << 20) - 1)] = True


def local_scores(texts: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each row pair and the text position after its end; 0 pads."""
    columns = np.arange(items.shape[1] + 1, dtype=np.int32) * -GAP
    row = np.zeros((len(items), items.shape[1] + 1), np.int32)
    best, end = np.zeros(len(items), np.int32), np.zeros(len(items), np.int32)
    for i in range(texts.shape[1]):
        equal = (items == texts[:, i, None]) & (items != 0)
        new = np.zeros_like(row)
        np.maximum(row[:, :-1] + np.where(equal, MATCH, MISMATCH), row[:, 1:] + GAP, out=new[:, 1:])
        np.maximum(new, 0, out=new)
        row = np.maximum.accumulate(new + columns, axis=1) - columns
        top = row.max(axis=1)
        end[top > best] = i + 1
        np.maximum(best, top, out=best)
    return best, end


def _padded(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    width = int((stops - starts).max())
    places = starts[:, None] + np.arange(width)
    return np.where(places < stops[:, None], hashes[np.minimum(places, len(hashes) - 1)] | np.uint64(1), np.uint64(0))


def _passages(words: Words, hashes: np.ndarray, bench: Benchmark):
    """Text number, item number and word span of every stretch around a seed, once each."""
    grams = runs(hashes, SEED_WORDS)
    hits = np.flatnonzero(bench.sieve[grams & np.uint64((1 << 20) - 1)])
    text = np.searchsorted(words.of, hits, side="right") - 1
    inside = hits + SEED_WORDS <= words.of[text + 1]
    hits, text = hits[inside], text[inside]
    low, high = (np.searchsorted(bench.seeds, grams[hits], side=side) for side in ("left", "right"))
    times = high - low
    hits, text = np.repeat(hits, times), np.repeat(text, times)
    place = bench.places[np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)]
    item = np.searchsorted(bench.of, place, side="right") - 1
    # Seeds of one copy lie on nearly one diagonal: one stretch for each eight words of offset.
    offset = (hits - (place - bench.of[item])) // PAD
    found = np.unique(np.stack([text, item, offset], axis=1), axis=0)
    text, item, offset = found.T
    start = np.maximum(words.of[text], (offset - 1) * PAD)
    stop = np.minimum(words.of[text + 1], (offset + 2) * PAD + bench.of[item + 1] - bench.of[item])
    return text, item, start, stop


def _count_words(bench: Benchmark):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(bench.vocabulary) + 1, np.int64)
        for batch in in_slices(batches, "text"):
            _, hashes = _folded_words(batch.column("text"))
            if len(hashes) and len(bench.vocabulary):
                place = np.minimum(np.searchsorted(bench.vocabulary, hashes), len(bench.vocabulary) - 1)
                total += np.bincount(place[bench.vocabulary[place] == hashes], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "n"])

    return count


def _align(bench: Benchmark, least: float):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            words, hashes = _folded_words(batch.column("text"))
            found: dict[tuple[int, int], tuple[float, int, int]] = {}
            text, item, start, stop = _passages(words, hashes, bench)
            by_length = np.argsort(bench.of[item + 1] - bench.of[item], kind="stable")
            for k in range(0, len(text), 256):
                rows = by_length[k : k + 256]
                passages = _padded(hashes, start[rows], stop[rows])
                items = _padded(bench.hashes, bench.of[item[rows]], bench.of[item[rows] + 1])
                perfect = MATCH * (items != 0).sum(axis=1)
                score, end = local_scores(passages, items)
                for r in np.flatnonzero(score >= least * perfect):
                    key, share = (int(text[rows[r]]), int(item[rows[r]])), float(score[r] / perfect[r])
                    if share > found.get(key, (0,))[0]:
                        _, length = local_scores(passages[r : r + 1, : end[r]][:, ::-1], items[r : r + 1, ::-1])
                        last = int(start[rows[r]] + end[r] - words.of[key[0]])
                        found[key] = share, last - int(length[0]), last
            if found:
                keys = sorted(found)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array([t for t, _ in keys])),
                        pa.array([bench.ids[i] for _, i in keys], pa.string()),
                        *(pa.array([found[k][c] for k in keys], kind) for c, kind in enumerate((pa.float64(), pa.int64(), pa.int64()))),
                    ],
                    ["id", "item", "score", "first_word", "end_word"],
                )

    return align


def _blocks(items: DataFrame) -> Iterator[Benchmark]:
    ids, texts, size = [], [], 0
    for row in items.toLocalIterator():
        ids.append(row.item)
        texts.append(row.text)
        size += len(row.text)
        if size >= BLOCK_BYTES:
            yield Benchmark(ids, texts)
            ids, texts, size = [], [], 0
    yield Benchmark(ids, texts)


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    least_score: float = 0.5,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, whole or edited.

    ``score`` is the alignment score as a share of the item's score against itself,
    ``first_word`` and ``end_word`` the span (words without punctuation) of its best
    place.  Items are compared in blocks of ``BLOCK_BYTES``, each with a scan of all
    documents, so the benchmark may be of any size.

    Null, empty and wordless texts match nothing, nor do items of under three
    words.  Repeated rows give a result each; equal items match alike.  A document
    without an id is reported with a null id.
    """
    work = Workspace(docs.sparkSession, "benchmark-leaks")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
    found = []
    for block in _blocks(items.where("text IS NOT NULL")):
        counts = np.zeros(len(block.vocabulary), np.int64)
        for row in texts.select("text").mapInArrow(_count_words(block), "word long, n long").groupBy("word").sum("n").collect():
            counts[row[0]] = row[1]
        block.choose_seeds(counts)
        found.append(
            work.store(
                texts.mapInArrow(
                    _align(block, least_score),
                    f"id {id_type}, item string, score double, first_word long, end_word long",
                )
            )
        )
    item_type = benchmark.schema[item_column].dataType
    return reduce(DataFrame.union, found).select(
        F.col("id").alias(id_column), F.col("item").cast(item_type).alias(item_column), "score", "first_word", "end_word"
    )


def documents_with_benchmark_items(spark, data_dir: str) -> DataFrame:
    """Every (document, item) leak between the whole ``documents`` and ``benchmark`` tables."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
