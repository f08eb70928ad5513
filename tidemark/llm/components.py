"""Connected components of links between rows, by repeated joins that stay on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import Workspace


def components(links: DataFrame, work: Workspace) -> DataFrame:
    """Columns ``id`` and ``component`` (the smallest reachable id) for every linked id but that smallest one.

    ``links`` has columns ``a`` and ``b`` and should be stored, since it is read more than once.
    Each pass points all neighbours of a row at the smallest of them, in both directions, until
    every component is a star around its smallest id; the passes needed grow with the logarithm
    of the longest chain.  No side of a join passes through the driver, however few passes or
    links there are.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    while True:
        both = edges.selectExpr("inline(array(struct(hi AS u, lo AS v), struct(lo AS u, hi AS v)))")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        upward = both.join(least.hint("merge"), "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = upward.groupBy("hi").agg(F.min("lo").alias("m"))
        edges = work.store(
            upward.join(least.hint("merge"), "hi")
            .selectExpr("inline(array(struct(hi, m AS lo), struct(lo AS hi, m AS lo)))")
            .where("hi != lo")
            .distinct()
        )
        # In a star every id but the smallest has one link only.
        ends = edges.selectExpr("inline(array(struct(hi AS id, 1 AS above), struct(lo AS id, 0 AS above)))")
        unsettled = ends.groupBy("id").agg(F.count("*").alias("links"), F.max("above").alias("above")).where("links > 1 AND above = 1")
        if unsettled.agg(F.count("*")).first()[0] == 0:
            return edges.toDF("id", "component")
