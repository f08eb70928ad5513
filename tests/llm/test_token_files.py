"""Exact round trips of token files and the piecewise encoder."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa

from tidemark.llm.encoding import PieceEncoder
from tidemark.llm.token_files import BLOCK, TokenFile, TokenWriter, pack_block, read_token_files, unpack_block, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SPACES = [" ", "  ", "\n", "\n\n", " \n ", "\t", "\x1c", "\x1d ", "\x85", " ", " ", "\r\n", "\x0b", ""]


def texts():
    rng = random.Random(9)
    words = ["Don't", "it's", "Ünï", "日本語", "12", "x9", "!!", "###", "<|endoftext|>", "🙂", "the", "a'b", "́"]
    made = ["".join(rng.choice(SPACES) + rng.choice(words) for _ in range(rng.randrange(60))) + rng.choice(SPACES) for _ in range(300)]
    return [None, "", " ", *made, "long text, " * 200_000]


def reference():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(TOKENIZER)


def test_pieces_encode_like_the_whole_text():
    encoder, whole = PieceEncoder(open(TOKENIZER, encoding="utf-8").read()), reference()
    for text in texts():
        found = np.concatenate([np.empty(0, np.uint32), *encoder.encode(text or "")])
        assert found.tolist() == whole.encode(text or "", add_special_tokens=False).ids, repr(text[:200])


def test_blocks_and_files_give_back_their_ids():
    rng = np.random.default_rng(3)
    for ids in ([7], [7] * 9, [0, 2**32 - 1], rng.integers(0, 50_000, BLOCK), np.r_[rng.integers(90, 99, 500), 2**31]):
        ids = np.array(ids, np.uint32)
        assert (unpack_block(pack_block(ids)) == ids).all()
    docs = [(i, rng.integers(0, 60_000, n).astype(np.uint32)) for i, n in enumerate([0, 1, 5000, 300_000, 3])]
    stream = pa.BufferOutputStream()
    writer = TokenWriter(stream)
    for i, ids in docs:
        writer.add(i, ids[:2], ends=False)
        writer.add(i, ids[2:])
    writer.finish()
    file, everything = TokenFile(pa.BufferReader(stream.getvalue())), np.concatenate([d for _, d in docs])
    assert file.lengths.tolist() == [len(d) for _, d in docs]
    for first, end in ((0, 0), (0, 1), (4095, 4097), (70_000, 150_001), (0, len(everything))):
        assert (file.ids(first, end) == everything[first:end]).all()


def test_documents_read_back_from_files(spark):
    whole, rows = reference(), [(i * 7 % 311, text, "x") for i, text in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(3)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(write_token_files(docs, TOKENIZER)).collect()}
    start = 0
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert found[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert read_token_files(write_token_files(docs.limit(0), TOKENIZER)).count() == 0
    odd = spark.createDataFrame([(None, "a"), (3, "b"), (3, "b"), (None, None)], "doc_id long, text string")
    assert [r.n_tokens for r in read_token_files(write_token_files(odd, TOKENIZER)).orderBy("start").collect()] == [1, 2, 2, 2]
