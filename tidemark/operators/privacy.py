"""Masking policies: validation and application to a table's text columns."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tidemark.functions.masking import MASK_OPERATIONS, mask_column

log = logging.getLogger(__name__)


def schema_columns(spark: SparkSession, schemas: dict[str, StructType]) -> DataFrame:
    """(table_name, column_name, is_text) for the given table schemas; table names upper-cased."""
    rows = [
        (table.upper(), field.name.upper(), isinstance(field.dataType, StringType))
        for table, schema in schemas.items()
        for field in schema.fields
    ]
    return spark.createDataFrame(rows, "table_key string, column_key string, is_text boolean")


def policy_status(policies: DataFrame) -> DataFrame:
    """Every policy row with ``stored``: its operation is exactly one of the five."""
    return policies.select(
        "table_name",
        "protect_column",
        "protect_operation",
        "active",
        F.col("protect_operation").isin(*MASK_OPERATIONS).alias("stored"),
    )


def policy_problems(policies: DataFrame, columns: DataFrame) -> DataFrame:
    """Active policies that cannot be applied, one row per (policy, problem).

    Problems: unknown_operation, missing_column, not_text, duplicate (another
    active policy for the same table and column, names compared without case).
    Policies on tables outside ``columns`` are checked for operation and
    duplicates only.
    """
    active = policies.where(F.col("active")).select(
        "table_name",
        "protect_column",
        "protect_operation",
        F.upper("table_name").alias("table_key"),
        F.upper("protect_column").alias("column_key"),
    )
    known_tables = columns.select("table_key").distinct().withColumn("_known", F.lit(True))
    dupes = active.groupBy("table_key", "column_key").agg(F.count("*").alias("_n"))
    checked = (
        active.join(columns, ["table_key", "column_key"], "left")
        .join(known_tables, "table_key", "left")
        .join(dupes, ["table_key", "column_key"], "left")
    )
    problems = F.array(
        F.when(~F.col("protect_operation").isin(*MASK_OPERATIONS), F.lit("unknown_operation")),
        F.when(F.col("_known") & F.col("is_text").isNull(), F.lit("missing_column")),
        F.when(F.col("is_text") == F.lit(False), F.lit("not_text")),
        F.when(F.col("_n") > 1, F.lit("duplicate")),
    )
    return checked.select(
        "table_name",
        "protect_column",
        "protect_operation",
        F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"),
    )


def applicable_policies(policies: DataFrame, table: str, schema: StructType) -> dict[str, str]:
    """Active, valid policies of ``table`` on its text columns: {column: operation}.

    Table and column names compare without case.  Policies naming an unknown
    operation, a missing or non-text column are skipped with a warning; two
    policies for one column are a configuration error.  The policy table is
    small configuration and is read on the driver.
    """
    rows = (
        policies.where(F.col("active") & (F.upper("table_name") == table.upper()))
        .select("protect_column", "protect_operation")
        .collect()
    )
    by_name = {f.name.upper(): f for f in schema.fields}
    chosen: dict[str, str] = {}
    for r in rows:
        field = by_name.get(r["protect_column"].upper())
        op = r["protect_operation"]
        if op not in MASK_OPERATIONS:
            log.warning("skipping policy %s on %s: unknown operation", op, r["protect_column"])
            continue
        if field is None or not isinstance(field.dataType, StringType):
            log.warning("skipping policy %s on %s: not a text column", op, r["protect_column"])
            continue
        if field.name in chosen:
            raise ValueError(f"two masking policies for {table}.{field.name}")
        chosen[field.name] = op
    return chosen


def apply_policies(df: DataFrame, chosen: dict[str, str]) -> DataFrame:
    """Mask the chosen columns in one projection; other columns pass through."""
    return df.select(
        *[mask_column(F.col(c), chosen[c]).alias(c) if c in chosen else F.col(c) for c in df.columns]
    )


def apply_pii_policy(df: DataFrame, policies: DataFrame, table: str) -> DataFrame:
    """Apply ``table``'s active masking policies to ``df``."""
    return apply_policies(df, applicable_policies(policies, table, df.schema))
