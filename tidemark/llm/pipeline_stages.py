"""Corpus operators as filters and maps over whole documents.

Stages that drop documents join the ids of the dropped (few) or kept rows back to
their input, so every other column passes through unchanged.  Rows without an id
cannot be named by a decision and stay, unless the stage says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.decontamination import benchmark_leaks
from tidemark.llm.mixing import mix_sources
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.quality_rules import quality_verdicts
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base checks or a cutoff proven on the labelled ones."""
    return _without(docs, quality_verdicts(docs, read_table(spark, sf_dir, "labels")).where("NOT kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group linked by similarities of 0.8 or more."""
    return _without(docs, near_duplicates(docs, percent=80).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or edited."""
    return _without(docs, benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target sizes; those without an id stay once."""
    copies = mix_sources(docs).where("copies > 0 AND doc_id IS NOT NULL").groupBy("doc_id").agg({"copies": "max"})
    repeated = docs.join(copies.toDF("doc_id", "__copies"), "doc_id")
    repeated = repeated.selectExpr("*", "explode(sequence(1, int(__copies))) AS __copy").select(docs.columns)
    return repeated.union(docs.where("doc_id IS NULL"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the ids of all documents as token files; returns each document's place in them."""
    return read_token_files(write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
