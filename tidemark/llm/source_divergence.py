"""How far the sources of a language differ in their choice of words.

Terms are counted per source once.  What is compared then are bitmaps: 64 terms of a
language share a word of bits, and a source has one bitmap for each count that occurs
among them.  For two sources, the bits that two of their bitmaps have in common say how
many terms have this pair of counts, so a distance costs a few operations per 64 terms
instead of a look at every term.  Terms that a source lacks are the bits left over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import Workspace
from tidemark.llm.text import in_slices, text_buffer
from tidemark.sources.tables import read_table

#: Terms that one task numbers, at most about as many.
_NUMBERED = 4096
#: Terms are runs of ASCII letters and characters beyond ASCII, that is, of these bytes.
_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term of a slice of texts: occurrences, and documents that have it."""
    for batch in in_slices(batches, "text", 16 << 20):
        data, bounds = text_buffer(batch.column("text"))
        inside = _IN_TERM[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = bounds[:-1][bounds[1:] > bounds[:-1]]
        begins[edges] = inside[edges]
        starts = np.flatnonzero(begins)
        if not len(starts):
            continue
        # Without the bytes between them, the terms lie side by side: an Arrow column as it is.
        letters = _LOWER[data[inside]]
        offsets = np.append(np.cumsum(inside)[starts] - 1, len(letters)).astype(np.int64)
        column = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters))
        coded = column.dictionary_encode()
        terms, size = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)
        doc = np.searchsorted(bounds, starts, side="right") - 1
        group = _group_key(batch).dictionary_encode().indices.to_numpy().astype(np.int64)
        pairs, times = np.unique(doc * size + terms, return_counts=True)
        cells, place = np.unique(group[pairs // size] * size + pairs % size, return_inverse=True)
        any_row = np.zeros(group.max() + 1, np.int64)
        any_row[group] = np.arange(len(group))
        rows = pa.array(any_row[cells // size])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("lang").take(rows), batch.column("source").take(rows),
                coded.dictionary.take(pa.array(cells % size)).cast(pa.string()),
                pa.array(np.bincount(place, times).astype(np.int64)), pa.array(np.bincount(place).astype(np.int64)),
            ],
            ["lang", "source", "term", "times", "docs"],
        )


def _group_key(batch: pa.RecordBatch) -> pa.Array:
    """Language and source in one text; the length in front keeps different pairs apart."""
    lang = batch.column("lang").cast(pa.string())
    return pc.binary_join_element_wise(pc.binary_length(lang).cast(pa.string()), lang, batch.column("source").cast(pa.string()), ":")


def _joint_cells(key: tuple, table: pa.Table) -> pa.Table:
    """Distances between all sources over 64 terms: common bits times the difference in share.

    One source at a time meets the rest, so memory follows the number of bitmaps.
    """
    table = table.sort_by("source")
    source, share, bits = (table.column(c).combine_chunks() for c in ("source", "share", "bits"))
    share, bits = share.to_numpy(), bits.to_numpy().view(np.uint64)
    names = source.dictionary_encode()
    first = np.searchsorted(names.indices.to_numpy(), np.arange(len(names.dictionary)))
    values = []
    for i, j in zip(first, [*first[1:], len(bits)], strict=True):
        common = np.bitwise_count(bits[i:j, None] & bits[None, :]).astype(np.int64)
        values.append(np.add.reduceat((common * np.abs(share[i:j, None] - share[None, :])).sum(axis=0), first))
    count = len(first)
    return pa.table(
        {
            "lang": pa.array([key[0].as_py()] * count**2, pa.string()),
            "source": names.dictionary.take(pa.array(np.repeat(np.arange(count), count))),
            "item": names.dictionary.take(pa.array(np.tile(np.arange(count), count))),
            "value": pa.array(np.concatenate(values), pa.int64()),
        }
    )


def _share(times: str, total: str, terms: str) -> str:
    """SQL: a term's share of all occurrences in billionths, smoothed by five per term, in exact arithmetic."""
    return f"1 + CAST(1000000000 AS DECIMAL(10, 0)) * CAST({times} + 5 AS DECIMAL(20, 0)) div ({total} + 5 * {terms})"


def _numbered(terms: DataFrame) -> DataFrame:
    """A place for each term of a language: a ``word`` of 64 bits and the ``bit`` in it.

    Terms about as frequent share a word, since few different counts occur among them.
    """
    banded = terms.withColumn("band", F.length(F.bin("times")))
    sizes = banded.groupBy("lang", "band").agg(F.count("*").alias("size"))
    slots = banded.join(sizes, ["lang", "band"]).withColumn("slot", F.expr(f"pmod(xxhash64(term), size div {_NUMBERED} + 1)"))
    return slots.repartition("lang", "band", "slot").withColumn(
        "number", F.expr("row_number() OVER (PARTITION BY lang, band, slot ORDER BY times, term) - 1")
    ).selectExpr("lang", "term", "struct(band, slot, number div 64 AS part) AS word", "int(number % 64) AS bit")


def _bitmaps(kept: DataFrame, groups: DataFrame, places: DataFrame) -> DataFrame:
    """Per source and 64 terms, one bitmap for each count: ``share`` and ``bits``."""
    one = "shiftleft(1L, bit)"
    cells = kept.join(places, ["lang", "term"]).groupBy("lang", "source", "word", "times").agg(F.expr(f"bit_or({one}) AS bits"))
    used = cells.groupBy("lang", "source", "word").agg(F.expr("bit_or(bits) AS used"))
    full = places.groupBy("lang", "word").agg(F.expr(f"bit_or({one}) AS full"))
    absent = (
        full.join(groups.select("lang", "source"), "lang")
        .join(used, ["lang", "source", "word"], "left")
        .selectExpr("lang", "source", "word", "0L AS times", "full & ~coalesce(used, 0L) AS bits")
        .where("bits != 0")
    )
    return cells.unionByName(absent).join(groups, ["lang", "source"]).selectExpr(
        "lang", "source", "word", f"{_share('times', 'total', 'terms')} AS share", "bits"
    )


def source_divergence(
    docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
    least_docs: int = 30, most_terms: int = 50,
) -> DataFrame:
    """Distances between the sources of each language, and the terms that a source favours.

    A language keeps the terms found in at least ``least_docs`` of its documents.  A term's share in a
    source, in billionths, is smoothed by five occurrences.  Returns ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank``: part ``pair`` lists each other source of the language with the sum of
    all differences in share, part ``term`` the ``most_terms`` terms whose share exceeds the
    whole language's by most.  Larger values come first, equal ones by the item's bytes.

    Null texts, languages and sources count as empty.  Sources without kept terms are compared as well;
    a source that is alone in its language has no pairs.  Repeated rows count again and an empty
    table gives no rows.  Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "source-divergence")
    texts = docs.select(*(
        F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name)
        for column, name in ((lang_column, "lang"), (source_column, "source"), (text_column, "text"))
    ))
    counts = work.store(
        texts.mapInArrow(_occurrences, "lang string, source string, term string, times long, docs long")
        .groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs"))
    )
    terms = work.store(
        counts.groupBy("lang", "term").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= least_docs).drop("docs")
    )
    kept = counts.drop("docs").join(terms.select("lang", "term"), ["lang", "term"])
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("times").alias("lang_total"))
    groups = work.store(
        texts.select("lang", "source").distinct()
        .join(kept.groupBy("lang", "source").agg(F.sum("times").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left").na.fill(0)
    )
    distances = (
        _bitmaps(kept, groups, _numbered(terms)).groupBy("lang", "word")
        .applyInArrow(_joint_cells, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    names = groups.select("lang", "source")
    pairs = (
        names.join(names.withColumnRenamed("source", "item"), "lang").where("source != item")
        .join(distances, ["lang", "source", "item"], "left")
        .selectExpr("lang", "source", "'pair' AS part", "item", "coalesce(value, 0L) AS value")
    )
    favoured = (
        kept.join(terms.withColumnRenamed("times", "lang_times"), ["lang", "term"]).join(groups, ["lang", "source"])
        .selectExpr(
            "lang", "source", "'term' AS part", "term AS item",
            f"({_share('times', 'total', 'terms')}) - ({_share('lang_times', 'lang_total', 'terms')}) AS value",
        )
        .where("value > 0")
    )
    rank = F.expr("row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)")
    return pairs.withColumn("rank", rank).unionByName(favoured.withColumn("rank", rank).where(F.col("rank") <= most_terms))


def document_source_divergence(spark, data_dir: str) -> DataFrame:
    """Sources of the whole ``documents`` table, compared within each language."""
    return source_divergence(read_table(spark, data_dir, "documents"))


#: The same result in plain DuckDB SQL, term by term.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words
    FROM documents
), occurrences AS (SELECT doc_id, lang, source, unnest(words) AS term FROM docs
), kept AS (SELECT lang, term, count(*) AS lang_times FROM occurrences GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30
), counts AS (SELECT lang, source, term, count(*) AS times FROM occurrences GROUP BY ALL
), cells AS (
    SELECT g.lang, g.source, k.term, coalesce(c.times, 0) AS times, k.lang_times
    FROM (SELECT DISTINCT lang, source FROM docs) g JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)
), shares AS (
    SELECT lang, source, term, times,
        1 + (1000000000 * (times + 5)::HUGEINT) // (sum(times) OVER w + 5 * count(*) OVER w) AS p,
        1 + (1000000000 * (lang_times + 5)::HUGEINT) // (sum(lang_times) OVER w + 5 * count(*) OVER w) AS q
    FROM cells WINDOW w AS (PARTITION BY lang, source)
), distances AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source != b.source GROUP BY ALL
), parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
    FROM (SELECT DISTINCT lang, source FROM docs) a JOIN (SELECT DISTINCT lang, source FROM docs) b
    ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN distances d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE times > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50
"""
