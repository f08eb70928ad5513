"""Find secrets by known forms and by how random a string looks, in SQL functions only.

Known forms are assignments to names like ``password``, access keys and long hex
strings.  Other long strings are judged by two Markov models of characters, one
trained on the secrets found by form and on random strings over the usual alphabets
of keys, and one on ordinary words and identifiers of the same texts: the sum of
log-likelihood ratios over a string's pairs of characters says which model explains it better.
"""

from __future__ import annotations

import json
import math
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import Workspace
from tidemark.sources.tables import read_table

#: Kind -> pattern, the group whose length counts, and its least length.
FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
#: Simpler patterns that texts with such secrets hold.
HINTS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]""",
    "access": r"AKIA[A-Z0-9]{16}",
    "hex": r"[0-9a-f]{24}",
}
#: Strings that the models judge.
_STRING, _SHORTEST = r"[A-Za-z0-9+/_=-]+", 20
KINDS = [*FORMS, "random"]
#: A string must be this much likelier under the model of secrets (natural logarithm).
MARGIN = 12.0
#: Weight of a character's overall frequency against the counts of its pairs.
BACKOFF = 20
#: Part of either model's probability that is spread evenly, so that a pair that one of them has
#: never seen says little by itself.
FLOOR = 0.05
_CHARACTERS = string.ascii_letters + string.digits + "+/_=-"
#: Random keys are written in these: hexadecimal, base 32, 36, 62 and both kinds of base 64.
ALPHABETS = [
    "0123456789abcdef", "0123456789ABCDEF", string.ascii_uppercase + "234567", string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase, string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/", string.digits + string.ascii_letters + "-_",
]
#: Pairs of characters that each alphabet adds to the model of secrets, if no more were found by form.
ALPHABET_PAIRS = 40_000
#: Ordinary words, and from how many texts they are taken at most (about).
_WORD, WORD_TEXTS = r"[A-Za-z0-9+/_=-]{6,}", 20_000
_BLOCK = 256


def _running_sum(items: str) -> str:
    """SQL: sums of the items up to each one, in blocks so that long arrays stay cheap."""
    block = (
        f"aggregate(slice(a, b * {_BLOCK} + 1, {_BLOCK}), struct(0L AS total, array(0L) AS sums), "
        "(t, x) -> struct(t.total + x AS total, concat(t.sums, array(t.total + x)) AS sums))"
    )
    return (
        f"transform(array({items}), a -> transform(array(transform(sequence(0, (size(a) - 1) div {_BLOCK}), b -> {block})), "
        "blocks -> flatten(aggregate(blocks, struct(0L AS total, array(array(0L)) AS sums), "
        "(t, x) -> struct(t.total + x.total AS total, concat(t.sums, array(transform(slice(x.sums, 2, size(x.sums)), "
        "s -> t.total + s))) AS sums), t -> slice(t.sums, 2, size(t.sums)))))[0])[0]"
    )


def _quoted(pattern: str) -> str:
    """A regular expression as a SQL string."""
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _matches(pattern: str, group: int, least: int, hint: str) -> str:
    """SQL: start, end and matched text of all matches of a pattern whose group is long enough.

    Starts follow from the lengths of the matches and of the pieces between them.
    ``hint`` is a cheaper pattern that every text with a long enough match has.
    """
    text = _quoted(pattern)
    found = f"regexp_extract_all(text, {text}, 0)"
    parts = (
        f"transform(array({found}), found -> transform(array(split(text, {text}, -1)), between -> "
        f"transform(array({_running_sum('transform(found, (x, i) -> bigint(length(x) + length(between[i])))')}), "
        f"ends -> transform(found, (x, i) -> struct(ends[i] - length(x) AS start, ends[i] AS end, "
        f"IF({group} = 0, x, regexp_extract(x, {text}, {group})) AS value)))[0])[0])[0]"
    )
    none = "CAST(array() AS array<struct<start: bigint, end: bigint, value: string>>)"
    return f"IF(text RLIKE {_quoted(hint)}, filter({parts}, x -> length(x.value) >= {least}), {none})"


def _spans(docs: DataFrame) -> DataFrame:
    """Spans found by form, other long strings, and from some of the texts the ordinary words."""
    known_forms = f"{FORMS['assign'][0]}|{HINTS['access']}[A-Z0-9]*|{HINTS['hex']}[0-9a-f]*"
    words = f"array_distinct(regexp_extract_all(regexp_replace(text, {_quoted(known_forms)}, ' '), {_quoted(_WORD)}, 0))"
    # Long strings with digits may be keys themselves, which the ordinary model must not learn.
    words = f"filter({words}, x -> length(x) < {_SHORTEST} OR NOT x RLIKE '[0-9]')"
    one_in = max(1, docs.count() // WORD_TEXTS)
    found = docs.selectExpr(
        "id",
        *(f"{_matches(*FORMS[kind], HINTS[kind])} AS {kind}" for kind in FORMS),
        f"{_matches(_STRING, 0, _SHORTEST, _STRING[:-1] + f'{{{_SHORTEST}}}')} AS strings",
        f"IF(pmod(xxhash64(id), {one_in}) = 0, {words}, CAST(array() AS array<string>)) AS words",
    )
    known = ", ".join(f"transform({kind}, x -> struct(x.start, {k} AS kind, x.end, x.value))" for k, kind in enumerate(FORMS))
    return found.selectExpr(
        "id", *(f"bigint(size({kind})) AS n_{kind}" for kind in FORMS), f"array_sort(concat({known})) AS known", "strings", "words"
    )


def _pairs(values: DataFrame) -> DataFrame:
    """In how many different strings of each label two characters are neighbours."""
    return (
        values.distinct()
        .selectExpr("secret", "transform(split(value, ''), c -> ascii(c)) AS codes")
        .selectExpr("secret", "explode(array_distinct(transform(slice(codes, 2, size(codes)), (c, i) -> codes[i] * 128 + c))) AS pair")
        .groupBy("pair")
        .agg(F.count_if("secret").alias("secret"), F.count_if(~F.col("secret")).alias("ordinary"))
    )


def _log_ratios(counts: list) -> list[float]:
    """For each pair of ASCII characters, how much likelier secrets go from one to the other."""

    def model(label: str) -> list[float]:
        pairs = [0.0] * 128 * 128
        for row in counts:
            # One string is taken off, so that no string vouches for itself.
            pairs[row.pair] = max(0, row[label] - 1)
        if label == "secret":
            weight = max(ALPHABET_PAIRS, sum(pairs))
            for letters in ALPHABETS:
                for before in letters:
                    for after in letters:
                        pairs[ord(before) * 128 + ord(after)] += weight / len(letters) ** 2
        befores = [sum(pairs[c * 128 : c * 128 + 128]) for c in range(128)]
        afters = [sum(pairs[c::128]) + 1 for c in range(128)]
        total = sum(afters)
        # Rare pairs lean on how often the second character occurs at all.
        return [
            math.log(
                (1 - FLOOR) * (n + BACKOFF * afters[pair % 128] / total) / (befores[pair // 128] + BACKOFF)
                + FLOOR / len(_CHARACTERS)
            )
            for pair, n in enumerate(pairs)
        ]

    return [round(x - y, 4) for x, y in zip(model("secret"), model("ordinary"), strict=True)]


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of secrets in every text, as code points with an exclusive end.

    Returns one row per input row: id, ``n_assign``, ``n_access``, ``n_hex``,
    ``base_sha256`` (of the spans found by form, ``kind:start:end`` joined by commas) and
    ``spans``, which also has those of kind ``random``.  A random string that touches a
    span found by form is part of it and not repeated.

    Null and empty texts have no spans.  Repeated rows are searched each.
    """
    work = Workspace(docs.sparkSession, "secrets")
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = work.store(_spans(rows)).withColumn(
        "open", F.expr("filter(strings, s -> NOT exists(known, k -> k.start < s.end AND s.start < k.end))")
    )
    labelled = found.selectExpr("true AS secret", "explode(known.value) AS value").union(
        found.selectExpr("false", "explode(words)")
    )
    counts = _pairs(labelled).collect()  # at most one row for each pair of ASCII characters
    ratios = f"from_json('{json.dumps(_log_ratios(counts))}', 'array<double>')"
    # A pair counts once, so that rows of dashes and the like do not add up.
    score = (
        "aggregate(transform(array(transform(split(s.value, ''), c -> ascii(c))), codes -> array_distinct("
        "transform(slice(codes, 2, size(codes)), (c, i) -> codes[i] * 128 + c)))[0], 0D, (t, x) -> t + ratios[x])"
    )
    random = f"filter(open, s -> {score} > {MARGIN})"
    names = "array(" + ", ".join(f"'{kind}'" for kind in KINDS) + ")"
    written = f"array_join(transform({{}}, x -> concat_ws(':', {names}[x.kind], x.start, x.end)), ',')"
    return (
        found.withColumn("ratios", F.expr(ratios))
        .withColumn("random", F.expr(random))
        .withColumn("every", F.expr(f"array_sort(concat(known, transform(random, s -> struct(s.start, {len(FORMS)} AS kind, s.end, s.value))))"))
        .selectExpr(
            f"id AS `{id_column}`", "n_assign", "n_access", "n_hex",
            f"sha2({written.format('known')}, 256) AS base_sha256", f"{written.format('every')} AS spans",
        )
    )


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets in the whole ``documents`` table."""
    return find_secrets(read_table(spark, data_dir, "documents"))
