"""Quality rules whose cutoffs are proven on labelled documents, in DataFrame and SQL functions only.

Each rule is a share of a text (symbols, repeated lines ...) where more is worse.
A cutoff is allowed in a stratum only if the good labelled documents show, by an
exact binomial test, that it rejects at most the permitted share of good text.
Cutoffs are tested from lenient to strict and stop at the first failure, so any
number of them can be tried per rule; the error level is divided by the number of
rules and strata (Bonferroni), so with probability ``confidence`` all chosen
cutoffs keep their promise together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import Workspace
from tidemark.sources.tables import read_table

WINDOW = 8
_SPACE = r"[\\x20\\x09-\\x0D]"

#: Rule name -> share of the text; NULL (nothing to measure) never rejects.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "exclamations": "try_divide(n_marks, n_words)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
}
#: Cutoffs tried for every rule, from lenient to strict.
CUTOFFS = [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.12, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03, 0.02, 0.01]


def text_measures(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by counts over the whole text.

    ``n_repeat_words`` counts the words inside eight-word windows that occur at
    least twice in the text.  Windows are compared by hash: sorted by (hash,
    position), equal ones are neighbours, and the kept positions give the covered
    words without comparing windows pairwise.
    """
    step = docs.withColumn("text", F.coalesce("text", F.lit("")))
    step = step.selectExpr(
        "* EXCEPT (text)",
        "text",
        r"split(trim(BOTH ' \t\n\u000B\u000C\r' FROM text), '" + _SPACE + "+') AS words",
        r"filter(split(text, '\n'), x -> x RLIKE '[^\\x20\\x09-\\x0D]') AS lines",
    ).selectExpr(
        "* EXCEPT (text, words, lines)",
        "IF(words[0] = '', 0L, bigint(size(words))) AS n_words",
        "bigint(length(array_join(words, ''))) AS word_chars",
        "bigint(regexp_count(text, '[#*$%&|<>]')) AS n_symbols",
        "bigint(regexp_count(text, '[!?]')) AS n_marks",
        r"bigint(regexp_count(text, '\\p{Lu}')) AS n_capitals",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        "transform(words, w -> xxhash64(w)) AS hashes",
    )
    window = ", ".join(f"hashes[i + {k}]" for k in range(WINDOW))
    step = step.selectExpr(
        "* EXCEPT (hashes)",
        f"IF(size(hashes) > {WINDOW}, transform(sequence(0, size(hashes) - {WINDOW}), i -> xxhash64({window})), "
        "array()) AS windows",
    ).selectExpr(
        "* EXCEPT (windows)",
        "IF(size(array_distinct(windows)) < size(windows), "
        "sort_array(transform(windows, (h, i) -> struct(h, i))), array()) AS ordered",
    ).selectExpr(
        "* EXCEPT (ordered)",
        "sort_array(transform(filter(ordered, (x, k) -> coalesce(x.h = get(ordered, k - 1).h, false) "
        "OR coalesce(x.h = get(ordered, k + 1).h, false)), x -> x.i)) AS places",
    )
    return step.selectExpr(
        "* EXCEPT (places)",
        f"aggregate(transform(places, (p, k) -> least({WINDOW}, coalesce(get(places, k + 1) - p, {WINDOW}))), "
        "0L, (total, x) -> total + x) AS n_repeat_words",
    )


def _log_factorial(x: str) -> str:
    """SQL for ln(x!): exact up to 20, then Stirling's series (error below 1e-12)."""
    y = f"double({x})"
    return (
        f"IF({x} <= 20, ln(factorial(int(least({x}, 20)))), {y} * ln(greatest({y}, 1)) - {y} + 0.5 * ln(2 * pi() * "
        f"greatest({y}, 1)) + 1 / (12 * {y}) - 1 / (360 * power({y}, 3)) + 1 / (1260 * power({y}, 5)))"
    )


def binomial_at_most(k: str, n: str, p: float) -> str:
    """SQL for P(X <= k) with X ~ Binomial(n, p); terms over 40 deviations below k add nothing."""
    term = (
        f"exp({_log_factorial(n)} - {_log_factorial('i')} - {_log_factorial(f'({n} - i)')} "
        f"+ i * ln(double({p})) + ({n} - i) * ln(1 - double({p})))"
    )
    first = f"greatest(0L, {k} - 40 * bigint(ceil(sqrt({n} * double({p})) + 1)))"
    return f"aggregate(sequence({first}, {k}), double(0), (total, i) -> total + {term})"


def choose_cutoffs(
    measured: DataFrame, labels: DataFrame, false_rejection: float, confidence: float
) -> DataFrame:
    """One row per ``stratum`` with a map from rule to cutoff; only proven cutoffs appear.

    ``measured`` has ``id``, ``stratum`` and the counts of ``text_measures``; ``labels``
    has ``id`` and ``good`` (boolean).  Among the proven cutoffs of a rule, the one
    with the best balance is used: a wrongly rejected document weighs as much as ten
    rightly rejected ones, and of equal cutoffs the most lenient wins.  ``false_rejection``
    is divided by the number of rules, so it holds for all rules together.
    """
    share = false_rejection / len(RULES)
    rules = ", ".join(f"struct('{name}' AS rule, {value} AS value)" for name, value in RULES.items())
    cuts = "array(" + ", ".join(f"{c}D" for c in CUTOFFS) + ")"
    scored = (
        measured.join(labels, "id")
        .selectExpr("stratum", "good", f"inline(array({rules}))")
        # The first cutoff, from lenient to strict, that rejects the document.
        .selectExpr("stratum", "good", "rule", f"size(filter({cuts}, c -> coalesce(value <= c, true))) AS place")
        .groupBy("stratum", "rule", "place")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    totals = scored.groupBy("stratum", "rule").agg(
        F.sum("good").alias("n"), F.collect_list(F.struct("place", "good", "bad")).alias("places")
    )
    sums = "aggregate(filter(places, x -> x.place <= j), 0L, (t, x) -> t + x.{})"
    tested = totals.selectExpr("*", "count(*) OVER () AS tests").selectExpr(
        "stratum", "rule", "n", f"explode(transform(sequence(0, {len(CUTOFFS) - 1}), j -> struct(j, "
        f"{sums.format('good')} AS good, {sums.format('bad')} AS bad))) AS t",
        "tests",
    ).selectExpr("stratum", "rule", "t.j", "t.good", "t.bad", f"{binomial_at_most('t.good', 'n', share)} * tests AS p")
    return (
        tested.selectExpr(
            "*", "max(p) OVER (PARTITION BY stratum, rule ORDER BY j) AS worst"
        )
        .where((F.col("worst") <= 1 - confidence) & (F.col("bad") > 10 * F.col("good")))
        .groupBy("stratum", "rule")
        .agg(F.expr(f"{cuts}[max_by(j, struct(bad - 10 * good, -j))]").alias("cutoff"))
        .groupBy("stratum")
        .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    )


def quality_verdicts(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    stratum_column: str = "lang",
    label_column: str = "quality",
    false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Measure every text and keep those that pass the base checks and all proven cutoffs.

    Returns one row per input row: the id, the counts, ``base_failed`` (under 20
    words, or over 30% of the words in repeated windows) and ``kept``.

    A null text counts as empty and fails the base checks.  Rows with a null
    stratum form one of their own; a stratum without enough labels, or an empty
    ``labels``, rejects nothing beyond the base checks.  Null labels are ignored.
    Repeated rows are measured and returned each.
    """
    work = Workspace(docs.sparkSession, "quality-rules")
    measured = work.store(
        text_measures(
            docs.select(
                F.col(id_column).alias("id"),
                F.coalesce(F.col(stratum_column).cast("string"), F.lit("")).alias("stratum"),
                F.col(text_column).alias("text"),
            )
        )
    )
    known = labels.select(F.col(id_column).alias("id"), (F.col(label_column) > 0).alias("good")).dropna()
    cutoffs = work.store(choose_cutoffs(measured, known, false_rejection, confidence))
    rejected = " OR ".join(f"coalesce({value} > cutoffs['{name}'], false)" for name, value in RULES.items())
    base_failed = "(n_words < 20 OR 100 * n_repeat_words > 30 * n_words)"
    return measured.join(cutoffs, "stratum", "left").selectExpr(
        f"id AS `{id_column}`", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        f"{base_failed} AS base_failed", f"NOT {base_failed} AND NOT ({rejected}) AS kept",
    )


def document_quality(spark, data_dir: str) -> DataFrame:
    """Verdicts on the whole ``documents`` table, with cutoffs proven on ``labels``."""
    return quality_verdicts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
