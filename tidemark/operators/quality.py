"""Rule-based quality gate.

Rules are SQL boolean expressions kept as data (rule, target and link tables).
Each active target gets one combined predicate; a row passes only when every
active rule is true, a NULL counting as failure.  Rejected rows are recorded
as JSON with the predicate that rejected them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSED = "_passed"
#: How rejected rows are written as JSON, and read back.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class RuleSet:
    """The compiled rules of one target table."""

    id_tbl_qlty: int
    target_name: str
    filter_stmt: str
    rules: tuple[tuple[int, str, str], ...]  # (id_stmt, nm_stmt, stmt) in id order


def qualified_name(schema: Column | str, table: Column | str) -> Column:
    """``schema.table`` upper-cased, so catalog names compare without case."""
    return F.upper(F.concat_ws(".", schema, table))


def resolve_rules(rules: DataFrame, targets: DataFrame, links: DataFrame) -> DataFrame:
    """Active rules of each active target, one row per distinct (target, rule)."""
    active_targets = targets.where(F.col("active")).select(
        "id_tbl_qlty", qualified_name("target_tbl_schm", "target_tbl_nm").alias("target_name")
    )
    active_rules = rules.where(F.col("active")).select("id_stmt", "nm_stmt", "stmt")
    return (
        links.select("id_tbl_qlty", "id_stmt")
        .distinct()
        .join(active_targets, "id_tbl_qlty")
        .join(active_rules, "id_stmt")
        .select("id_tbl_qlty", "target_name", "id_stmt", "nm_stmt", "stmt")
    )


def compile_rules(resolved: DataFrame) -> DataFrame:
    """One predicate per target: each rule parenthesised, in id order, joined by ' and '."""
    grouped = resolved.groupBy("id_tbl_qlty", "target_name").agg(
        F.array_sort(F.collect_list(F.struct("id_stmt", "stmt"))).alias("_rules")
    )
    wrapped = F.transform("_rules", lambda r: F.concat(F.lit("("), r["stmt"], F.lit(")")))
    return grouped.select(
        "id_tbl_qlty",
        "target_name",
        F.array_join(wrapped, " and ").alias("filter_stmt"),
        F.size("_rules").cast("int").alias("rule_count"),
    )


def rule_set_for(resolved: DataFrame, target: str) -> RuleSet | None:
    """The rule set of one target (``None`` when it has no active rule: all rows pass).

    Reads the small configuration tables on the driver; data never goes there.
    Two active rule sets for one table are a configuration error.
    """
    rows = (
        resolved.where(F.col("target_name") == target.upper())
        .select("id_tbl_qlty", "target_name", "id_stmt", "nm_stmt", "stmt")
        .collect()
    )
    if not rows:
        return None
    ids = {r["id_tbl_qlty"] for r in rows}
    if len(ids) > 1:
        raise ValueError(f"{target} has {len(ids)} active rule sets: {sorted(ids)}")
    rules = tuple(sorted((r["id_stmt"], r["nm_stmt"], r["stmt"]) for r in rows))
    stmt = " and ".join(f"({r[2]})" for r in rules)
    return RuleSet(rows[0]["id_tbl_qlty"], rows[0]["target_name"], stmt, rules)


def gate_flag(rule_set: RuleSet | None) -> Column:
    """True when every rule holds; NULL counts as failure; no rules pass everything."""
    if rule_set is None:
        return F.lit(True)
    return F.coalesce(F.expr(rule_set.filter_stmt), F.lit(False))


def quality_gate(df: DataFrame, rule_set: RuleSet | None) -> tuple[DataFrame, DataFrame]:
    """Split rows into (passed, rejected); together they are exactly the input."""
    flagged = df.withColumn(PASSED, gate_flag(rule_set))
    return (
        flagged.where(F.col(PASSED)).drop(PASSED),
        flagged.where(~F.col(PASSED)).drop(PASSED),
    )


def row_to_json(columns: Sequence[str]) -> Column:
    """The named columns as one JSON object, every null written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS)


def quarantine_records(
    rejected: DataFrame,
    origin_table: str,
    rule_set: RuleSet,
    columns: Sequence[str],
    now: Column,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Rejected rows with their source table, rule-set id and whole predicate.

    ``carry`` names bookkeeping columns (such as a batch id) to keep beside them.
    """
    return rejected.select(
        *carry,
        F.lit(origin_table).alias("origin_table"),
        F.lit(rule_set.id_tbl_qlty).cast("int").alias("id_tbl_qlty"),
        F.lit(rule_set.filter_stmt).alias("filter_stmt"),
        row_to_json(columns).alias("json_rejected_row"),
        now.cast("timestamp").alias("process_timestamp"),
    )


def failed_rule_counts(df: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Rows of ``df`` that fail each rule (false or NULL), beside the number of all rows, in one pass.

    Rules that no row fails are left out.
    """
    counts = df.agg(
        F.count("*").alias("total"),
        *(F.count_if(~F.coalesce(F.expr(stmt), F.lit(False))).alias(f"failed_{k}") for k, (_, _, stmt) in enumerate(rule_set.rules)),
    )
    per_rule = [
        F.struct(F.lit(i).alias("id_stmt"), F.lit(name).alias("nm_stmt"), F.col(f"failed_{k}").alias("rejected_rows"))
        for k, (i, name, _) in enumerate(rule_set.rules)
    ]
    return counts.select(F.inline(F.array(*per_rule)), F.col("total").alias("total_rejected")).where("rejected_rows > 0")
