"""Token counts equal the libraries' own, and stored counts are not computed again."""

from __future__ import annotations

import os

import pytest

from tidemark.llm import token_counts
from tidemark.session import run_folder

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, digest string, id int"
TEXTS = [None, "", " ", "Hello  World", "hello world", "a<|endoftext|>b <|ENDOFTEXT|>", "Ünï日本 🙂\r\n\x1c 12x", "x " * 3000, "long text, " * 50_000]


def library_counts(name):
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=os.path.join(FOLDER, name))
        return [len(model.encode(text or "")) for text in TEXTS]
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(FOLDER, name))
    return [len(model.encode(text or "", add_special_tokens=False).ids) for text in TEXTS]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, name):
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, *rows[3:5], (None, "Hello  World", "", 0), (None, "alone", "", 0)], SCHEMA)
    found = token_counts.count_tokens(docs, os.path.join(FOLDER, name)).collect()
    want = library_counts(name)
    assert len(found) == len(TEXTS) + 4
    for r in found:
        if r.doc_id is not None:
            assert (r.n_bytes, r.n_tokens) == (len((TEXTS[r.doc_id] or "").encode()), want[r.doc_id])
            assert r.over_limit == (r.n_tokens > 1024)


def test_a_second_run_encodes_new_texts_only(spark):
    cache, tokenizer = run_folder(spark, "test-counts"), os.path.join(FOLDER, "byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, "one", "", 0), (2, "one", "", 0), (3, "two words", "", 0)], SCHEMA)
    first = {tuple(r) for r in token_counts.count_tokens(docs, tokenizer, cache).collect()}
    assert spark.read.parquet(cache).count() == 2
    more = docs.union(spark.createDataFrame([(4, "three", "", 0), (5, "two words", "", 0)], SCHEMA))
    assert first < {tuple(r) for r in token_counts.count_tokens(more, tokenizer, cache).collect()}
    assert spark.read.parquet(cache).count() == 3
    # Another tokenizer has counts of its own; what two runs stored at once is read once.
    token_counts.count_tokens(docs, os.path.join(FOLDER, "word_bpe_49k.json"), cache)
    stored = spark.read.parquet(cache)
    assert stored.count() == 5
    stored.limit(5).write.partitionBy("tokenizer").mode("append").parquet(cache)
    assert {tuple(r) for r in token_counts.count_tokens(docs, tokenizer, cache).collect()} == first


def test_empty_table(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA), os.path.join(FOLDER, "byte_bpe_50k.json")).count() == 0
