"""Broker message bodies: UTF-8 JSON inside a binary envelope column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields of a position message body, all read as text.
POSITION_BODY_FIELDS = ("symbol", "clientId", "quantity", "timestamp")


def body_text(body: Column) -> Column:
    """The binary body as UTF-8 text."""
    return body.cast("string")


def is_json_object(text: Column) -> Column:
    """True when the text is a JSON object; false for NULL, empty or unparsable text."""
    return F.coalesce(F.json_object_keys(text).isNotNull(), F.lit(False))


def decode_json_body(df: DataFrame, body_col: str, fields: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Read ``fields`` of a JSON body as text columns beside the ``keep`` columns.

    A JSON string gives its value as is (spaces kept), a number its text,
    null or a missing field NULL; a body that is NULL, empty or not a JSON
    object gives NULL for every field.  Extra fields are ignored.
    """
    schema = ", ".join(f"`{f}` string" for f in fields)
    text = body_text(F.col(body_col))
    parsed = F.when(is_json_object(text), F.from_json(text, schema))
    decoded = df.select(*keep, parsed.alias("_body"))
    return decoded.select(*keep, *[F.col("_body").getField(f).alias(f) for f in fields])
