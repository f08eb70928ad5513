"""Source distances against the same result in SQL, term by term."""

from __future__ import annotations

import os
import random

import duckdb
import pytest

from tidemark.llm.source_divergence import SOURCE_DIVERGENCE_SQL, document_source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, word int"


def compare(spark, folder, documents):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{documents}')")
    found = [tuple(r) for r in document_source_divergence(spark, folder).collect()]
    assert sorted(found) == sorted(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())
    return found


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_given_tables(spark, data_root, table):
    folder = os.path.join(data_root, table)
    assert compare(spark, folder, f"{folder}/documents.parquet")


def test_odd_rows(spark, tmp_path):
    rng = random.Random(4)
    words = ["Wort", "WORT", "straße", "ÉTÉ", "x1y", "don't", *(f"{a}{b}" for a in "abcdefghijkl" for b in "mnopqrstuvwx")]
    # Most sources use their own part of the words; one language has too few documents to keep any.
    rows = [
        (i, " ".join(rng.choice(words[i % 3 * 20 :]) for _ in range(rng.choice([0, 3, 80]))), rng.choice(["en", "", None]), rng.choice(["a", "é", "", None]))
        for i in range(400)
    ]
    rows += [(900, None, "en", "no text"), (901, "Wort 12 !", "de", "a"), (902, "", "de", "b"), (903, "Wort", "fr", "alone"), (904, "wort " * 100_000, "en", "a")]
    docs = spark.createDataFrame([(*r, "t", 1) for r in [*rows, *((i + 1000, *r) for i, *r in rows[:50])]], SCHEMA)
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = compare(spark, str(tmp_path), f"{tmp_path}/documents.parquet/*.parquet")
    assert ("de", "a", "pair", "b", 0, 1) in found and not [r for r in found if r[0] == "fr"]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert document_source_divergence(spark, str(tmp_path)).count() == 0
