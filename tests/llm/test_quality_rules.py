"""Text counts against plain Python, and the promise of the chosen cutoffs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tidemark.llm.pipeline_stages import drop_poor_quality
from tidemark.llm.quality_rules import binomial_at_most, quality_verdicts

SCHEMA = "doc_id long, text string, lang string, n_words string"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(repeated),
    )


def test_counts_and_verdicts(spark):
    rng = random.Random(5)
    texts = [None, "", " \n ", "a", "é ñ\x0bß x", "a\n\na\n b\na", "x " * 30, "long word " * 20_000]
    for _ in range(60):
        words = [rng.choice("abcdefghij") + rng.choice("xyz$#É") for _ in range(rng.randrange(10, 90))]
        texts.append(rng.choice([" ", "\n", "  "]).join(words + words[: rng.randrange(20)] + words[3 : rng.randrange(4, 20)]))
    # Labelled rows made up for the test: clean ones, and ones full of symbols.
    clean = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(1500)]
    noisy = [x.replace(" ", "### ") for x in clean[:150]]
    rows = [(i, t, None if i % 7 else "en", "x") for i, t in enumerate(texts)]
    rows += [(10_000 + i, t, "en", "x") for i, t in enumerate(clean + noisy)]
    labels = spark.createDataFrame(
        [(10_000 + i, int(i < len(clean))) for i in range(1650)] + [(1, None)], "doc_id long, quality int"
    )
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r for r in quality_verdicts(docs, labels).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text), text[:80]
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    assert all(found[10_000 + i].kept == (i < len(clean)) for i in range(1650))

    none = quality_verdicts(docs.limit(0), labels)
    assert none.count() == 0
    without = quality_verdicts(docs, labels.limit(0)).where("kept = base_failed").count()
    assert without == 0


def test_blank_texts_may_have_labels(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, " \n ", None), (4, "a b", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 5)], "doc_id long, quality int")
    found = {r.doc_id: (r.n_words, r.base_failed, r.kept) for r in quality_verdicts(docs, labels).collect()}
    assert found == {1: (0, True, False), 2: (0, True, False), 3: (0, True, False), 4: (2, True, False)}


def test_the_pipeline_drops_blank_texts_with_labels(spark, tmp_path):
    good = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, None, "en", "x"), (2, " ", "en", "x"), (3, good, "en", "x")], SCHEMA)
    spark.createDataFrame([(i, 1) for i in (1, 2, 3)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert [tuple(r) for r in drop_poor_quality(spark, docs, str(tmp_path)).collect()] == [(3, good, "en", "x")]


def test_binomial_tail_is_exact(spark):
    for k, n, p in ((0, 10, 0.2), (3, 40, 0.1), (25, 700, 0.05), (90, 2500, 0.04)):
        exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        found = spark.range(1).selectExpr(f"{binomial_at_most(f'{k}L', f'{n}L', p)} AS p").first().p
        assert math.isclose(found, exact, rel_tol=1e-9)
