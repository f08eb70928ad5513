"""Bronze and silver layers of the broker's feeds.

Each function is a pure DataFrame transformation shared by the batch jobs and
the streaming runners, so a micro-batch and a whole-table run compute the
same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.casting import safe_decimal, safe_int, safe_timestamp
from tidemark.operators.dedup import latest_per_key, newest_first
from tidemark.operators.privacy import apply_policies, applicable_policies
from tidemark.operators.projection import transform_columns
from tidemark.operators.quality import PASSED, RuleSet, gate_flag
from tidemark.plans.feeds import (
    ENVELOPE_COLUMNS,
    INGESTION_TIME_FORMAT,
    INVESTOR_COLUMNS,
    POSTAL_COLUMNS,
    QUOTE_RESULT_FIELDS,
    QUOTE_ROOT_FIELDS,
    SilverSpec,
)
from tidemark.sources.messages import POSITION_BODY_FIELDS, decode_json_body
from tidemark.sources.rest import flatten_collection


# ---------------------------------------------------------------- bronze


def capture_folder(df: DataFrame) -> Column:
    """Archive folder of a captured message, used as lineage when no file path is known."""
    return F.concat(
        F.lit("raw/orders/event_hub="), F.col("event_hub"),
        F.lit("/topic="), F.col("topic"),
        F.lit("/dat_ref_carga="), F.col("dat_ref_carga").cast("string"),
    )


def bronze_positions(
    messages: DataFrame, now: Column, lineage: Column, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Envelope columns plus the body's four text fields, lineage and process time.

    ``ingestion_time`` is the body's own timestamp text: the message's event
    time.  ``carry`` names extra input columns to keep at the end.
    """
    keep = list(ENVELOPE_COLUMNS) + list(carry) + ["_lineage"]
    decoded = decode_json_body(messages.withColumn("_lineage", lineage), "Body", POSITION_BODY_FIELDS, keep)
    return decoded.select(
        *ENVELOPE_COLUMNS,
        *POSITION_BODY_FIELDS,
        F.col("_lineage").alias("raw_input_file_name"),
        F.col("timestamp").alias("ingestion_time"),
        now.cast("timestamp").alias("process_timestamp"),
        *carry,
    )


def bronze_text_feed(rows: DataFrame, columns: tuple[str, ...], now: Column, lineage: Column) -> DataFrame:
    """A landed text feed as bronze: columns unchanged, lineage and process time added."""
    return rows.select(
        *columns,
        "ingestion_time",
        lineage.alias("raw_input_file_name"),
        now.cast("timestamp").alias("process_timestamp"),
    )


def bronze_postal_codes(rows: DataFrame, now: Column) -> DataFrame:
    return bronze_text_feed(rows, POSTAL_COLUMNS, now, F.col("source_file"))


def bronze_investors(rows: DataFrame, now: Column) -> DataFrame:
    return bronze_text_feed(rows, INVESTOR_COLUMNS, now, F.col("source_file"))


def land_quote_pages(pages: DataFrame, now: Column, carry: tuple[str, ...] = ()) -> DataFrame:
    """One text row per quoted symbol of each successful page.

    ``page_id`` and ``result_index`` (position in the page's results) are
    kept for lineage and as the last tie-break between quotes of one fetch.
    """
    ok = pages.where(F.col("http_status") == 200)
    keep = ["page_id", *carry]
    rows = flatten_collection(
        ok, "body", "results", QUOTE_RESULT_FIELDS, QUOTE_ROOT_FIELDS, keep=keep, position_col="result_index"
    )
    return rows.select(
        "page_id",
        "result_index",
        *QUOTE_RESULT_FIELDS,
        *QUOTE_ROOT_FIELDS,
        now.cast("timestamp").alias("ingestion_time"),
        *carry,
    )


def bronze_quotes(landed: DataFrame, now: Column, lineage: Column) -> DataFrame:
    """Landed quote rows as bronze: all text, ``page_id`` dropped."""
    text = landed.withColumn("ingestion_time", F.date_format("ingestion_time", INGESTION_TIME_FORMAT))
    return bronze_text_feed(text, QUOTE_RESULT_FIELDS + QUOTE_ROOT_FIELDS, now, lineage)


# ---------------------------------------------------------------- silver


def typed(column: str, kind: str) -> Column:
    """Safe typing of one text column: 'int', 'timestamp' or 'decimal(p,s)'."""
    if kind == "int":
        return safe_int(column)
    if kind == "timestamp":
        return safe_timestamp(column)
    if kind.startswith("decimal("):
        p, s = kind[len("decimal("):-1].split(",")
        return safe_decimal(column, int(p), int(s))
    raise ValueError(f"unknown silver type {kind!r}")


def type_columns(df: DataFrame, spec: SilverSpec) -> DataFrame:
    """Apply the spec's typing in one projection, then its SQL transforms in order."""
    return transform_columns(df.withColumns({c: typed(c, kind) for c, kind in spec.types}), spec.transforms)


@dataclass(frozen=True)
class Refined:
    """One refined batch: rows kept per key, split by the gate, already masked."""

    gated: DataFrame  # kept rows with the boolean gate column ``_passed``
    passed: DataFrame
    rejected: DataFrame


def refine(
    bronze: DataFrame,
    spec: SilverSpec,
    rule_set: RuleSet | None,
    masks: dict[str, str],
    batch_col: str | None = None,
) -> Refined:
    """Type, keep the newest row per key, gate, then mask (in that order).

    The order is part of the result: a failing newest row hides an older good
    row of the same key in its batch.  With ``batch_col`` each batch value is
    deduplicated on its own (micro-batches applied together).
    """
    keys = ([batch_col] if batch_col else []) + list(spec.keys)
    kept = latest_per_key(type_columns(bronze, spec), keys, newest_first(*tie_break(spec)))
    out = list(spec.columns) + ([batch_col] if batch_col else [])
    gated = apply_policies(kept.withColumn(PASSED, gate_flag(rule_set)).select(*out, PASSED), masks)
    return Refined(
        gated=gated,
        passed=gated.where(F.col(PASSED)).drop(PASSED),
        rejected=gated.where(~F.col(PASSED)).drop(PASSED),
    )


def tie_break(spec: SilverSpec) -> list[str]:
    """Ordering that picks one row per key: the spec's newest-first columns, then
    the remaining silver columns (greatest first, NULLs last), so rows tied on
    time and lineage but differing elsewhere still resolve the same way every run."""
    return list(spec.newest_by) + [c for c in spec.columns if c not in spec.newest_by and c not in spec.keys]


def merge_batches(passed: DataFrame, spec: SilverSpec, batch_col: str, event_col: str) -> DataFrame:
    """Fold refined batches into the stored table, event time deciding.

    A batch's row replaces the stored row only if its event time is newer or
    equal (equal goes to the later batch), so the result is each key's row
    with the greatest (event time, batch).
    """
    return latest_per_key(passed, spec.keys, newest_first(event_col, batch_col))


def silver_masks(policies: DataFrame, spec: SilverSpec, bronze: DataFrame) -> dict[str, str]:
    """The masking policies that apply to ``spec``'s silver layout (none unless masked)."""
    if not spec.masked:
        return {}
    schema = type_columns(bronze, spec).select(*spec.columns).schema
    return applicable_policies(policies, spec.target_table, schema)
