"""Column functions: safe casts, masks and time helpers, on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.functions import (
    align_to_grid,
    hash_value,
    interval_cutoff,
    mask_email,
    mask_generic,
    mask_phone,
    parse_enqueued_time,
    redact,
    safe_decimal,
    safe_int,
    safe_timestamp,
)


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_safe_int_accepts_sign_and_digits_only(spark):
    values = [" 12", "012", "-7", "+3", "1.5", "3000000000", "x12", "", None, "12\n", "1e3"]
    got = [r[0] for r in one_column(spark, values).select(safe_int("v")).collect()]
    assert got == [12, 12, -7, 3, None, None, None, None, None, None, None]


def test_safe_decimal_rounds_half_up_and_rejects_junk(spark):
    values = ["1.2345", "-1.2345", "50000.00", "N/A", "1.234,07", "1e30", "1e3", "  2.5 ", ".5", None]
    got = [r[0] for r in one_column(spark, values).select(safe_decimal("v", 23, 3)).collect()]
    assert got == [
        Decimal("1.235"), Decimal("-1.235"), Decimal("50000.000"), None, None, None,
        Decimal("1000.000"), Decimal("2.500"), Decimal("0.500"), None,
    ]
    pct = [r[0] for r in one_column(spark, ["1000", "999.9994"]).select(safe_decimal("v", 6, 3)).collect()]
    assert pct == [None, Decimal("999.999")]


def test_safe_timestamp_iso_space_and_zone(spark):
    values = [
        "2024-03-01 00:03:28.672032",
        "2024-03-01T00:03:28Z",
        "2024-03-01T03:03:28+03:00",
        "2024-03-01 00:51:24.5143850",
        "n/a",
        "2024",
        "garbage",
        None,
    ]
    got = [r[0] for r in one_column(spark, values).select(safe_timestamp("v")).collect()]
    assert got == [
        dt.datetime(2024, 3, 1, 0, 3, 28, 672032),
        dt.datetime(2024, 3, 1, 0, 3, 28),
        dt.datetime(2024, 3, 1, 0, 3, 28),
        dt.datetime(2024, 3, 1, 0, 51, 24, 514385),
        None,
        None,
        None,
        None,
    ]


def test_enqueued_time_format(spark):
    got = one_column(spark, ["3/1/2024 12:03:31 AM", "12/11/2024 1:03:31 PM", "bad"]).select(
        parse_enqueued_time("v")
    ).collect()
    assert [r[0] for r in got] == [dt.datetime(2024, 3, 1, 0, 3, 31), dt.datetime(2024, 12, 11, 13, 3, 31), None]


def test_masks_match_the_documented_vectors(spark):
    # Made-up contact values for the test.
    emails = ["helena@example.org", "abc@x.io", "ab@x.io", "nobody", "a@b@c.io", None]
    got = [r[0] for r in one_column(spark, emails).select(mask_email(F.col("v"))).collect()]
    assert got == ["h****a@example.org", "a*c@x.io", "ab@x.io", "nobody", "a*b@c.io", None]
    phones = ["555-0142", "12", "123", None]
    assert [r[0] for r in one_column(spark, phones).select(mask_phone(F.col("v"))).collect()] == [
        "5******2", "12", "1*3", None,
    ]
    assert one_column(spark, ["abc"]).select(hash_value(F.col("v"))).first()[0] == "900150983cd24fb0d6963f7d28e17f72"
    assert one_column(spark, ["Ab-12 çÉ"]).select(mask_generic(F.col("v"))).first()[0] == "Xx-nn xX"
    assert [r[0] for r in one_column(spark, ["x", None]).select(redact(F.col("v"))).collect()] == [
        "[REDACTED]", "[REDACTED]",
    ]


def test_grid_alignment_vectors(spark):
    rows = [
        (dt.datetime(2024, 1, 1, 10, 0, 0), 2),
        (dt.datetime(2024, 1, 1, 10, 0, 30), 2),
        (dt.datetime(2024, 1, 1, 10, 1, 10), 2),
        (dt.datetime(2024, 1, 1, 10, 50, 0), 7),
        (dt.datetime(2024, 1, 1, 23, 59, 0), 2),
    ]
    df = spark.createDataFrame(rows, "ts timestamp, m int")
    got = [
        df.where(F.col("m") == m).select(align_to_grid(F.col("ts"), m)).collect()
        for m in (2, 7)
    ]
    assert [r[0] for r in got[0]] == [
        dt.datetime(2024, 1, 1, 10, 2),
        dt.datetime(2024, 1, 1, 10, 2),
        dt.datetime(2024, 1, 1, 10, 4),
        dt.datetime(2024, 1, 2, 0, 2),
    ]
    assert [r[0] for r in got[1]] == [dt.datetime(2024, 1, 1, 11, 3)]


def test_interval_cutoff_follows_the_calendar(spark):
    df = spark.createDataFrame(
        [(1, "months"), (10, "days"), (1, "seconds"), (15, "minutes"), (2, "hours")], "amount int, unit string"
    )
    now = F.lit("2024-03-31 00:00:00").cast("timestamp")
    got = [r[0] for r in df.select(interval_cutoff(now, F.col("amount"), F.col("unit"))).collect()]
    assert got == [
        dt.datetime(2024, 2, 29),
        dt.datetime(2024, 3, 21),
        dt.datetime(2024, 3, 30, 23, 59, 59),
        dt.datetime(2024, 3, 30, 23, 45),
        dt.datetime(2024, 3, 30, 22, 0),
    ]
