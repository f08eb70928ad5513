"""Token counts from a cache: only texts that no earlier run has counted are encoded.

A stored count belongs to the digest of a text and to the version of the tokenizer,
so edited texts and new tokenizers are counted anew and nothing has to be expired.
Counting a corpus again after a small change costs a digest per document and the
encoding of what changed.
"""

from __future__ import annotations

import hashlib
import importlib.metadata
import json
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.llm.encoding import PieceEncoder
from tidemark.llm.storage import Workspace
from tidemark.llm.text import in_slices
from tidemark.sources.tables import read_table

COUNTS = StructType(
    [StructField("digest", StringType()), StructField("n_tokens", LongType()), StructField("tokenizer", StringType())]
)


def tokenizer_version(content: bytes, library: str) -> str:
    """Names a tokenizer by its file and the release of the library that reads it."""
    return hashlib.sha256(content + f"{library} {importlib.metadata.version(library)}".encode()).hexdigest()[:32]


def _splits_into_pieces(layout: dict) -> bool:
    """Whether this is the plain byte-level BPE whose texts may be encoded piece by piece."""
    split, model = layout.get("pre_tokenizer") or {}, layout["model"]
    return (
        not layout.get("normalizer")
        and split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
        and model.get("type") == "BPE" and not model.get("dropout") and not model.get("ignore_merges")
        and not any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in layout["added_tokens"])
    )


def token_counter(content: bytes, library: str) -> Callable[[str], int]:
    """A function from a text to its number of tokens, without tokens added around it."""
    if library == "sentencepiece":
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        return lambda text: len(model.encode(text, num_threads=1))
    layout = json.loads(content) | {"truncation": None, "padding": None}
    if _splits_into_pieces(layout):
        pieces = PieceEncoder.shared(json.dumps(layout))
        return lambda text: sum(len(ids) for ids in pieces.encode(text))
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(json.dumps(layout))
    return lambda text: len(whole.encode(text, add_special_tokens=False).ids)


def _count(content: bytes, library: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(content, library)
        for batch in in_slices(batches, "text"):
            counts = [counter(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return count


def count_tokens(
    docs: DataFrame, tokenizer_file: str, cache: str | None = None, id_column: str = "doc_id", text_column: str = "text",
    limit: int = 1024,
) -> DataFrame:
    """Per document: id, ``n_bytes`` of UTF-8, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer_file`` is read where Spark's driver runs: ``.model`` by the ``sentencepiece``
    library, anything else by ``tokenizers``.  Texts are neither cut nor padded; strings of
    special tokens inside a text are handled as the library does by default.

    ``cache`` is a folder of stored counts, made on first use and shared by later runs, also
    by several at once: what two runs add twice is read once.  Without one, the counts of
    this run go to a fresh folder.

    A null text counts as empty, which is the only change that leaves every tokenizer's
    counts as they are.  Repeated rows and rows without an id are all returned; an empty
    table gives no rows.  Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "token-counts")
    cache = cache or work.folder("counts")
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    library = "sentencepiece" if tokenizer_file.endswith(".model") else "tokenizers"
    version = tokenizer_version(content, library)
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    ).withColumn("digest", F.sha2("text", 256))
    rows = work.store(texts.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes")))

    # The folder exists from here on, so that a first run reads an empty cache.
    docs.sparkSession.createDataFrame([], COUNTS).write.mode("append").partitionBy("tokenizer").parquet(cache)
    stored = docs.sparkSession.read.schema(COUNTS).parquet(cache).where(F.col("tokenizer") == version).drop("tokenizer")
    # One document stands for each text without a count; copies of it lie under other ids, so
    # looking up the texts by both spreads them evenly.
    missing = work.store(rows.groupBy("digest").agg(F.min("id").alias("id")).join(stored, "digest", "left_anti"))
    found = texts.alias("t").join(missing.alias("m"), F.expr("t.digest = m.digest AND t.id <=> m.id"), "left_semi")
    counted = found.select("digest", "text").mapInArrow(_count(content, library), "digest string, n_tokens long")
    counted.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)

    docs.sparkSession.catalog.refreshByPath(cache)
    stored = docs.sparkSession.read.schema(COUNTS).parquet(cache).where(F.col("tokenizer") == version)
    # Stored, so that the join below reads plain shuffles and Spark can split a text with many copies.
    counts = work.store(stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    return rows.join(counts, "digest").select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(spark, data_dir: str, tokenizer_file: str | None = None, cache: str | None = None) -> DataFrame:
    """Token counts of the whole ``documents`` table."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file, cache)
