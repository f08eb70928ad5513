"""Quote requests followed through their next links.

Each page has at most one next page, so a request is a path.  Paths are found by pointer
doubling: every round joins the pages reached so far with jumps twice as long, and a path of
a thousand pages takes ten rounds.  Only the number of new rows comes to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.plans import layers
from tidemark.sources.lake import Lake

NEXT_LINK = r'^<(.*)>; rel="next"\z'


def next_pages(pages: DataFrame) -> DataFrame:
    """Page and ``next``: of the pages with the linked URL, the first fetched at the page's own time or later.

    Links and the pages that may answer them are sorted together by URL and time, newest first, so
    that the last page seen before a link is the one it leads to.
    """
    links = pages.where(F.col("link_next").rlike(NEXT_LINK)).select(
        F.regexp_extract("link_next", NEXT_LINK, 1).alias("url"), "fetched_at", F.lit(None).cast("long").alias("target"), F.col("page_id").alias("page")
    )
    targets = pages.select("url", "fetched_at", F.col("page_id").alias("target"), F.lit(None).cast("long").alias("page"))
    newest = Window.partitionBy("url").orderBy(F.desc("fetched_at"), F.col("target").desc_nulls_last())
    found = F.last("target", ignorenulls=True).over(newest.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return links.unionByName(targets).withColumn("next", found).where("page IS NOT NULL AND next IS NOT NULL").select("page", "next")


def followed_pages(pages: DataFrame, lake: Lake) -> DataFrame:
    """Per request (its first ``page_id``), every page followed and its ``step``; a loop ends at its first repeat.

    Rounds are stored as tables of ``lake``, so none is computed twice.
    """

    def store(df: DataFrame, name: str) -> DataFrame:
        lake.overwrite(df, f"work.{name}")
        return lake.read(f"work.{name}")

    jumps = store(next_pages(pages), "jumps_0")
    paths = pages.where("page = 1").select(F.col("page_id").alias("request"), F.col("page_id").alias("page"), F.lit(0).cast("long").alias("step"))
    known, length = paths.count(), 1
    while True:
        further = paths.join(jumps, "page").select("request", F.col("next").alias("page"), (F.col("step") + length).alias("step"))
        paths = store(paths.unionByName(further).groupBy("request", "page").agg(F.min("step").alias("step")), f"paths_{length}")
        count = paths.count()
        if count == known:
            return paths
        known, length = count, 2 * length
        middle = jumps.withColumnRenamed("next", "middle")
        jumps = store(middle.join(jumps.withColumnRenamed("page", "middle"), "middle").select("page", "next"), f"jumps_{length}")


def request_gaps(pages: DataFrame, lake: Lake, now) -> DataFrame:
    """Requested symbols that no followed page answered, with the request's length and whether it ended in order."""
    paths = followed_pages(pages.select("page_id", "url", "page", "fetched_at", "link_next"), lake)
    ends = paths.join(pages.select(F.col("page_id").alias("page"), F.col("link_next").isNull().alias("last")), "page")
    requests = ends.groupBy("request").agg(F.count("*").alias("pages"), F.max_by("last", "step").alias("complete"))
    names = F.split(F.substring_index(F.substring_index("url", "?", 1), "/", -1), ",")
    asked = pages.where("page = 1").select(
        F.col("page_id").alias("request"), "fetched_at", F.explode(F.array_distinct(names)).alias("symbol")
    ).where("symbol != ''")
    quoted = layers.land_quote_pages(pages, now).select(F.col("page_id").alias("page"), "symbol").distinct()
    answered = paths.join(quoted, "page").select("request", "symbol")
    return asked.join(answered, ["request", "symbol"], "left_anti").join(requests, "request").select(
        F.col("request").alias("page_id"), "symbol", "fetched_at", "pages", "complete"
    )
