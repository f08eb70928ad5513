"""The corpus pipeline: from raw documents to token ids, one operator per stage.

Each stage takes the session, the documents that the stage before it kept and the
folder with the side tables (``labels``, ``benchmark``), and returns documents.
The result of every stage is written and read back before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import pipeline_stages as stages
from tidemark.llm.storage import Workspace
from tidemark.sources.tables import read_table

STAGES = [
    ("quality rules", stages.drop_poor_quality),
    ("near-duplicates", stages.keep_one_of_each_group),
    ("benchmark decontamination", stages.drop_benchmark_leaks),
    ("source mix", stages.mix),
    ("token ids", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; returns the token file entries."""
    work, docs = Workspace(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = work.store(stage(spark, docs, sf_dir))
    return docs
