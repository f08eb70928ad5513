"""REST quote pages: flatten the ``results`` array of each fetched page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.messages import is_json_object


def flatten_collection(
    pages: DataFrame,
    body_col: str,
    collection: str,
    item_fields: Sequence[str],
    root_fields: Sequence[str],
    keep: Sequence[str] = (),
    position_col: str | None = None,
) -> DataFrame:
    """One text row per element of ``collection`` in each page's JSON body.

    The body is read as a VARIANT, which keeps numbers as decimals: a field
    reads back as its JSON text (``0.0009`` stays ``0.0009``; ``12.30`` reads
    ``12.3``), strings as they are, null or missing as NULL.  A body that is
    not a JSON object, or has no array, yields nothing.  ``position_col``
    names an optional column holding the element's 0-based position in its
    array (the same item can be listed twice in one page).

    A page beyond the size limit of a VARIANT is read as one VARIANT per element.
    """
    body = F.col(body_col)
    parts = ", ".join(f"`{name}` {kind}" for name, kind in [(collection, "array<variant>"), *((f, "string") for f in root_fields)])
    doc = pages.where(is_json_object(body)).select(*keep, F.try_parse_json(body).alias("_whole"), body.alias("_text")).select(
        *keep, "_whole", F.when(F.col("_whole").isNull(), F.from_json("_text", parts)).alias("_parts")
    )
    # Everything but the elements of an oversized page fits into a VARIANT again.
    root = F.try_parse_json(F.to_json(F.struct(*[F.col("_parts").getField(f).alias(f) for f in root_fields])))
    doc = doc.select(*keep, F.coalesce("_whole", root).alias("_doc"), "_parts")
    items = F.coalesce(
        F.try_variant_get("_doc", f"$.{collection}", "array<variant>"),
        F.col("_parts").getField(collection),
    )
    rows = doc.select(*keep, F.posexplode(items).alias("_pos", "_item"), "_doc")
    position = [F.col("_pos").alias(position_col)] if position_col else []
    return rows.select(
        *keep,
        *position,
        *[F.try_variant_get("_item", f"$.{_path(f)}", "string").alias(f) for f in item_fields],
        *[F.try_variant_get("_doc", f"$.{_path(f)}", "string").alias(f) for f in root_fields],
    )


def _path(field: str) -> str:
    """A JSON path step for a field name (bracketed when it is not a plain identifier)."""
    return field if field.replace("_", "a").isalnum() else f"['{field}']"
