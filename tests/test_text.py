"""Text preparation: tokens, letters, stop words, lemmas and bigrams."""

import pytest
from pyspark.sql import functions as F

from claimflow.functions import text as tx
from claimflow.operators.text import rank_vocabulary, term_statistics, with_bigrams

# Dictionary entries the sample texts below need (form -> lemma).
LEMMAS = {
    "cells": "cell", "died": "die", "flying": "fly", "foods": "food", "higher": "high",
    "releasing": "release", "reported": "report",
}

# Widely debunked claims, used here only as sample text.
GOLDENS = [
    ("The Earth is flat.", "Earth flat"),
    ("CNN reported Donald Trump died on Nov. 1.", "CNN report, report Donald, Donald Trump, Trump die, die Nov"),
    (
        "Microwaved foods lead to a higher percentage of cancerous cells in the bloodstream.",
        "Microwaved food, food lead, lead high, high percentage, percentage cancerous, cancerous cell, cell bloodstream",
    ),
    (
        "Elon Musk is “finally releasing his first flying car today.”",
        "Elon Musk, Musk finally, finally release, release first, first fly, fly car, car today",
    ),
]


@pytest.fixture(scope="module")
def forms(spark):
    return spark.createDataFrame(list(LEMMAS.items()), "form string, lemma string")


def bigram_strings(spark, forms, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, content string")
    out = with_bigrams(df, forms).select("i", tx.join_terms(F.col("bigrams")).alias("b"))
    return [r["b"] for r in out.orderBy("i").collect()]


def test_goldens(spark, forms):
    assert bigram_strings(spark, forms, [t for t, _ in GOLDENS]) == [b for _, b in GOLDENS]


def test_edge_cases(spark, forms):
    texts = [
        None,                       # null content
        "the and of",               # only stop words
        "single",                   # one token
        "go go go",                 # repeated bigram kept
        "a b c",               # a no-break space belongs to the token
        "low-cost COVID-19 2026",   # inner punctuation and digits deleted
        "don't stop",               # contraction becomes 'dont', not a stop word
        "Åre ÆRØ o",                # accented and single letters stay
    ]
    got = bigram_strings(spark, forms, texts)
    assert got == ["", "", "", "go go, go go", "ab c", "lowcost COVID", "dont stop", "Åre ÆRØ, ÆRØ o"]


def test_tokens_keep_case_and_whitespace_rules(spark):
    df = spark.createDataFrame([("A\tb\nC\r\fd  e",), ("   ",)], "t string")
    rows = df.select(tx.tokenize(F.col("t")).alias("k")).collect()
    assert rows[0]["k"] == ["A", "b", "C", "d", "e"]
    assert rows[1]["k"] == []


def test_stop_words_ignore_case(spark):
    df = spark.createDataFrame([(["The", "THE", "Earth", "IS", "flat"],)], "k array<string>")
    assert df.select(tx.remove_stop_words(F.col("k")).alias("c")).first()["c"] == ["Earth", "flat"]
    assert len(tx.default_stop_words()) == 181


def test_lemmas_are_case_sensitive(spark):
    df = spark.createDataFrame([(["reported", "Reported", "cells"],)], "k array<string>")
    out = df.select(tx.lemmatize(F.col("k"), tx.lemma_map({"reported": "report", "cells": "cell"})).alias("l"))
    assert out.first()["l"] == ["report", "Reported", "cell"]


def test_lemmatize_by_join_matches_literal_map(spark, forms):
    from claimflow.operators.text import lemmatize_by_join

    docs = spark.createDataFrame(
        [("d1", ["reported", "x", "cells"]), ("d2", []), ("d3", ["higher", "higher"])], "k string, t array<string>"
    )
    joined = {r["k"]: r["l"] for r in lemmatize_by_join(docs, "k", "t", forms, "l").collect()}
    assert joined == {"d1": ["report", "x", "cell"], "d2": [], "d3": ["high", "high"]}


def test_vocabulary_order_counts_and_doc_freq(spark):
    rows = spark.createDataFrame(
        [(["b a", "b a", "c"],), (["c", "zz"],), (["b a"],), ([],)], "bigrams array<string>"
    )
    stats = {r["term"]: (r["count"], r["doc_freq"]) for r in term_statistics(rows).collect()}
    assert stats == {"b a": (3, 2), "c": (2, 2), "zz": (1, 1)}
    vocab = rank_vocabulary(term_statistics(rows), size=2).orderBy("rank").collect()
    assert [(r["term"], r["rank"]) for r in vocab] == [("b a", 0), ("c", 1)]
    ties = spark.createDataFrame([(["y", "x", "w"],)], "bigrams array<string>")
    assert [r["term"] for r in rank_vocabulary(term_statistics(ties), size=2).orderBy("rank").collect()] == ["w", "x"]
