"""The languages of a text and their shares, by expectation-maximisation over its words.

Every language has a model of byte trigrams, counted over all labelled texts.  A
text is taken as a mixture: each word comes from one language, and the shares are
those that make the text most likely.  A further language must raise the likelihood
by more than it costs (BIC).  Larger sets are fitted, up to all languages, as long as
an upper bound of the likelihood lets any of them win.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import IS_SPACE, Words, in_slices, text_buffer
from tidemark.sources.tables import read_table

BUCKETS, ROUNDS = 1 << 16, 12
_CHUNK = 1 << 20
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[IS_SPACE] = 32


def _trigrams(words: Words, i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
    """Trigram numbers around every byte of words ``i`` to ``j``, and where each word's begin."""
    low, high = int(words.starts[i]), int(words.ends[j - 1])
    letters = np.full(high - low + 2, 32, np.uint32)
    letters[1:-1] = _LOWER[words.data[low:high]]
    # A word next to another text's last byte still begins with a space.
    numbers = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(2654435761) >> np.uint32(16)
    lengths = words.ends[i:j] - words.starts[i:j]
    firsts = np.cumsum(lengths) - lengths
    inside = np.repeat(words.starts[i:j] - low - firsts, lengths) + np.arange(int(lengths.sum()))
    return numbers[inside], firsts


def _word_ranges(words: Words) -> Iterator[tuple[int, int]]:
    i = 0
    while i < len(words.starts):
        j = max(i + 1, int(np.searchsorted(words.starts, words.starts[i] + _CHUNK)))
        yield i, j
        i = j


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in in_slices(batches, "text"):
        words, languages = Words(*text_buffer(batch.column("text"))), np.array(batch.column("lang").to_pylist(), object)
        of_word = np.repeat(np.arange(len(batch)), words.counts)
        for i, j in _word_ranges(words):
            numbers, firsts = _trigrams(words, i, j)
            lengths = np.diff(np.append(firsts, len(numbers)))
            of_trigram = np.repeat(languages[of_word[i:j]], lengths)
            for language in set(languages[of_word[i:j]]):
                total = totals.setdefault(language, np.zeros(BUCKETS, np.int64))
                total += np.bincount(numbers[of_trigram == language], minlength=BUCKETS)
    for language, total in totals.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])], ["lang", "trigram", "n"])


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and log-probabilities (language x trigram) from columns ``text`` and ``lang``.

    What reaches Spark's driver is ``BUCKETS`` counts per language, whatever the corpus size.
    """
    counts = labelled.mapInArrow(_count, "lang string, trigram long, n long").groupBy("lang", "trigram").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    languages = sorted(found["lang"].unique())
    table = np.full((len(languages), BUCKETS), 0.1)
    table[np.searchsorted(languages, found["lang"]), found["trigram"]] += found["n"]
    return languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def _fit(likely: np.ndarray, shares: np.ndarray, firsts: np.ndarray, of_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares per text after ``ROUNDS`` steps, and the log-likelihood they give it."""
    counts = np.diff(np.append(firsts, len(likely)))[:, None]
    for _ in range(ROUNDS):
        parts = shares[of_word] * likely
        parts /= parts.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(parts, firsts) / counts
    return shares, np.add.reduceat(np.log((shares[of_word] * likely).sum(axis=1)), firsts)


def infer(words: Words, model: np.ndarray) -> np.ndarray:
    """Language shares of each text (rows of zeros for texts without words)."""
    shares = np.zeros((len(words.counts), len(model)))
    filled = np.flatnonzero(words.counts)
    if not len(filled) or not len(model):
        return shares
    likely = np.empty((len(words.starts), len(model)), np.float32)
    for i, j in _word_ranges(words):
        numbers, firsts = _trigrams(words, i, j)
        for k, row in enumerate(model):
            likely[i:j, k] = np.add.reduceat(row[numbers], firsts)
    best = likely.max(axis=1, keepdims=True)
    likely = np.exp(np.maximum(likely - best, -30))  # no single word rules a language out
    counts = words.counts[filled]
    firsts, of_word = words.of[:-1][filled], np.repeat(np.arange(len(filled)), counts)
    full, fit = _fit(likely, np.full((len(filled), len(model)), 1 / len(model)), firsts, of_word)
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1, kind="stable")
    # The likelihood is concave in the shares, so its slope bounds what any shares can reach.
    slope = np.add.reduceat(likely / (full[of_word] * likely).sum(axis=1, keepdims=True), firsts).max(axis=1) / counts
    bound, top = fit + counts * np.log(np.maximum(slope, 1)), np.full(len(filled), -np.inf)
    for size in range(1, len(model) + 1):
        cost = (size - 1) * (0.5 * np.log(counts + 1) + 2)
        going = bound - cost > top
        if not going.any():
            break
        if not going.all():  # go on with the texts that a larger set may still explain better
            likely, counts, filled = likely[going[of_word]], counts[going], filled[going]
            full, rank, bound, top, cost = full[going], rank[going], bound[going], top[going], cost[going]
            firsts, of_word = np.cumsum(counts) - counts, np.repeat(np.arange(len(counts)), counts)
        start = np.where(rank < size, np.maximum(full, 1e-6), 0)
        fitted, fit = _fit(likely, start / start.sum(axis=1, keepdims=True), firsts, of_word)
        better = fit - cost > top
        shares[filled[better]] = fitted[better]
        top = np.maximum(top, fit - cost)
    return shares


def _predict(languages: list[str], model: np.ndarray):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", max(1 << 16, (8 << 20) // max(1, len(languages)))):
            shares = infer(Words(*text_buffer(batch.column("text"))), model)
            known = np.array(batch.column("letters").to_pylist(), bool) & (shares.sum(axis=1) > 0)
            best = shares.argmax(axis=1) if len(languages) else np.zeros(len(batch), int)
            mixtures = [
                [(languages[k], float(row[k])) for k in np.flatnonzero(row > 0.01)] if ok else [] for row, ok in zip(shares, known, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), batch.column("held_out"),
                    pa.array([languages[b] if ok else "und" for b, ok in zip(best, known, strict=True)], pa.string()),
                    pa.array([min(1.0, float(row[b])) if ok else 0.0 for row, b, ok in zip(shares, best, known, strict=True)]),
                    pa.array(mixtures, pa.map_(pa.string(), pa.float64())),
                ],
                ["id", "held_out", "lang_pred", "score", "shares"],
            )

    return predict


def identify_languages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang", folds: int = 5
) -> DataFrame:
    """Predict every text's main language and its mixture, holding one fold out of training.

    A row is held out if the CRC-32 of its id as text is divisible by ``folds``.
    Returns id, ``held_out``, ``lang_pred`` (the language with the largest share),
    ``score`` (that share) and ``shares`` (languages above 1%).

    ``und`` with score 0 stands for null texts, texts without a letter, and every text
    if no row is labelled.  A row without an id is predicted but never trained on.
    Repeated rows count as often as they occur.
    """
    fold = F.crc32(F.col(id_column).cast("string").cast("binary")) % folds
    text = F.col(text_column)
    labelled = docs.where((fold != 0) & F.col(label_column).isNotNull()).select(text.alias("text"), F.col(label_column).alias("lang"))
    languages, model = train(labelled)
    rows = docs.select(
        F.col(id_column).alias("id"), F.coalesce(fold == 0, F.lit(False)).alias("held_out"), text.alias("text"),
        F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        _predict(languages, model), f"id {kind}, held_out boolean, lang_pred string, score double, shares map<string,double>"
    ).withColumnRenamed("id", id_column)


def document_languages(spark, data_dir: str) -> DataFrame:
    """Languages of the whole ``documents`` table."""
    return identify_languages(read_table(spark, data_dir, "documents"))
