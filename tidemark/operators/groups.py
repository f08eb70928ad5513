"""Groups of rows that hang together by links, however long the chain."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_value_links(values: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` from every id to the least id with the same ``value``.

    ``values`` has columns ``id`` and ``value``.  A value that very many ids share gives one link
    for each of them, not one for each pair.
    """
    least = values.groupBy("value").agg(F.min("id").alias("b"))
    return values.join(least, "value").where("id != b").select(F.col("id").alias("a"), "b").distinct()


def linked_groups(links: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``id`` and ``root`` (the least id that can be reached over links) for every id in ``links``.

    In each round a row takes the least root among its neighbours, tells its old root about it, and
    then takes over the root of its new root, so that long chains fold up in few rounds.  ``store``
    writes a table under a name and reads it back: no round is computed twice, and a lost executor
    costs one round at most.
    """
    both = store(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = store(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).withColumnRenamed("a", "id"), "roots_0")
    total, rounds = None, 0
    while True:
        # Roots only ever get smaller: an equal sum means that none has changed.
        now = roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return roots
        total, rounds = now, rounds + 1
        offered = both.join(roots.toDF("b", "offer"), "b").groupBy("a").agg(F.min("offer").alias("offer"))
        heard = offered.withColumnRenamed("a", "id").join(roots, "id")
        told = heard.select("id", F.least("root", "offer").alias("root")).union(heard.select("root", "offer"))
        told = store(told.groupBy("id").agg(F.min("root").alias("root")), f"told_{rounds}")
        roots = store(told.join(told.toDF("root", "further"), "root").select("id", F.col("further").alias("root")), f"roots_{rounds}")
