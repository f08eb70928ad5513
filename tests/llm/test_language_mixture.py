"""Held-out accuracy and mixtures of made-up languages."""

from __future__ import annotations

import random

from tidemark.llm.language_mixture import identify_languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ein", "ung", "ver", "ach"], "cc": ["é", "eau", "que", "oi", "ç"]}
MORE = {"dd": ["ğı", "şu", "yor", "lar"], "ee": ["szy", "prz", "ów", "nie"]}


def prose(rng, language, n):
    return " ".join("".join(rng.choices((SYLLABLES | MORE)[language], k=rng.randrange(1, 4))) for _ in range(n))


def test_finds_the_language_of_texts_it_has_not_seen(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, x := rng.choice("abc") * 2, rng.randrange(4, 200)), x, 1) for i in range(400)]
    mixed = prose(rng, "aa", 60) + " " + prose(rng, "bb", 30)
    rows += [(900, mixed, None, 1), (901, None, "aa", 1), (902, "", None, 1), (903, "12 !! 🙂", "bb", 1), (None, "kalomi tu", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    found = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert len(found) == len(rows)
    held_out = [(found[i].lang_pred, x) for i, _, x, _ in rows[:400] if found[i].held_out]
    assert 40 < len(held_out) < 130 and sum(a == b for a, b in held_out) >= 0.98 * len(held_out)
    assert found[900].lang_pred == "aa" and 0.55 < found[900].score < 0.8 and set(found[900].shares) == {"aa", "bb"}
    assert [(found[i].lang_pred, found[i].score) for i in (901, 902, 903)] == [("und", 0.0)] * 3
    assert found[None].lang_pred == "aa" and not found[None].held_out
    unlabelled = identify_languages(docs.where("lang IS NULL")).collect()
    assert {r.lang_pred for r in unlabelled} == {"und"}
    assert identify_languages(docs.limit(0)).count() == 0


def test_text_in_more_than_three_languages(spark):
    rng = random.Random(8)
    languages = [*SYLLABLES, *MORE]
    rows = [(i, prose(rng, x := languages[i % 5], 60), x) for i in range(200)]
    for i, n in ((900, 4), (901, 5)):
        rows.append((i, " ".join(prose(rng, x, 120 if x == "dd" else 60) for x in languages[-n:]), None))
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    for i, n in ((900, 4), (901, 5)):
        assert found[i].lang_pred == "dd" and set(found[i].shares) == set(languages[-n:])
        assert abs(found[i].score - 2 / (n + 1)) < 0.03
