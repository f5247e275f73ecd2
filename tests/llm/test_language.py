"""Held-out accuracy on made-up languages, and defined results for odd rows."""

import random

from cardsieve.llm import language

DOCS = "doc_id long, text string, lang string, score string"
SYLLABLES = {"aa": "ka ri to mu ne sol".split(), "bb": "sch ung eit ver ber tz".split(), "cc": "ção ña ll ué ió rr".split()}


def write(pick, lang, number):
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randrange(1, 4))) for _ in range(number))


def test_held_out_accuracy_and_odd_rows(spark):
    pick = random.Random(1)
    rows = [(i, write(pick, lang, pick.randrange(5, 80)).upper() if i % 7 == 0 else write(pick, lang, pick.randrange(5, 80)), lang, None)
            for i, lang in enumerate(pick.choices(["aa", "bb", "cc"], weights=[8, 2, 1], k=600))]
    docs = spark.createDataFrame(rows[:400] + [(1, None, "aa", None), (2, "ka ri", None, None), (3, "12 !", "aa", None)], DOCS)
    model = language.learn_centroids(docs, sample_per_language=100)
    odd = [(1000, None, None, None), (1001, "", None, None), (1002, "12 ?!", None, None), (1004, "½ ² ① Ⅷ", None, None), (None, "ka " * 500_000, None, None),
           (1003, "ξψω ξψω ωωψ", None, None)]
    got = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(rows[400:] + odd, DOCS), model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang, _ in rows[400:]) >= 198
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [(got[i].lang_pred, got[i].score) for i in (1000, 1001, 1002, 1004)] == [("und", 0.0)] * 4
    assert got[None].lang_pred == "aa" and got[1003].rejected


def test_nothing_to_learn_from(spark):
    model = language.learn_centroids(spark.createDataFrame([(1, None, "aa", None), (2, "text", None, None)], DOCS))
    got = language.identify_languages(spark.createDataFrame([(1, "text", "aa", None)], DOCS), model).first()
    assert (got.lang_pred, got.score, got.rejected) == ("und", 0.0, True)
