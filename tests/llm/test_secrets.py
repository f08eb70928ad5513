"""Secret spans against Python's regular expressions; every credential here is made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string

from tidemark.llm.secrets import find_secrets

FORMS = (
    ("assign", re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)


def base_spans(text):
    found = [
        (m.start(), k, m.end()) for k, (_, form, group, least) in enumerate(FORMS)
        for m in form.finditer(text or "") if len(m[group]) >= least
    ]
    return [f"{FORMS[k][0]}:{start}:{end}" for start, k, end in sorted(found)]


def test_spans_by_form_and_by_randomness(spark):
    rng = random.Random(12)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    made_up = lambda n, of=letters: "".join(rng.choices(of, k=n))
    word = lambda: "".join(rng.choices(["the", "ation", "er", "ing", "con", "_", "é", "st"], k=rng.randrange(1, 9)))
    parts = [
        lambda: f"Password: '{made_up(rng.randrange(3, 30))}'", lambda: f'api_KEY="{made_up(40)}"', lambda: "secret:token:abcdefg",
        lambda: "AKIA" + made_up(rng.randrange(12, 20), letters[:26]), lambda: made_up(rng.randrange(20, 30), "0123456789abcdef"),
        lambda: "token = tokén", lambda: "🙂",
    ]
    rows = [(None, None), (1, ""), (2, "passwd=" + "a" * 70_000), (3, " ".join(["secret=" + "ab" * 4] * 700))]
    rows += [(i, " ".join(rng.choice(parts)() if rng.random() < 0.1 else word() for _ in range(rng.randrange(120)))) for i in range(10, 200)]
    hidden = made_up(40)
    rows.append((900, f"thecationeringconststation and é {hidden} theringstationconering_the"))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in find_secrets(docs).collect()}
    for i, text in rows:
        spans, r = base_spans(text), found[i]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), (i, r.spans[:300], spans[:9])
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(f[0]) for s in spans) for f in FORMS]
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == spans
    start = rows[-1][1].index(hidden)
    assert found[900].spans == f"random:{start}:{start + 40}"
    assert find_secrets(docs.limit(0)).count() == 0
    assert find_secrets(docs.where("doc_id = 1")).first().spans == ""


def test_finds_random_strings_over_all_key_alphabets_among_real_texts(spark, data_root):
    rng = random.Random(4)
    letters, digits = string.ascii_letters, string.digits
    alphabets = [letters + digits, string.ascii_lowercase + digits, string.ascii_uppercase + "234567", letters + digits + "+/", letters + digits + "-_"]
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text")
    # Made-up keys, one to a text, after an ordinary word.
    keys = [(-1 - i, "the " + "".join(rng.choices(alphabets[i % 5], k=(24, 40, 64)[i % 3])) + " end") for i in range(300)]
    found = find_secrets(docs.union(spark.createDataFrame(keys, docs.schema)))
    spans = {r.doc_id: r.spans for r in found.where("doc_id < 0").collect()}
    assert sum(spans[i] == f"random:4:{len(text) - 4}" for i, text in keys) >= 0.97 * len(keys)
    words = found.where("doc_id >= 0 AND spans LIKE '%random%'").join(docs, "doc_id").collect()
    flagged = [r.text[int(a) : int(b)] for r in words for a, b in re.findall(r"random:(\d+):(\d+)", r.spans)]
    assert not [x for x in flagged if x.isalpha() and x[1:].islower()]
