"""Fact-check replies: good-reply rule, first rating, flattened claims and verdicts."""

import datetime as dt
import json

from pyspark.sql import functions as F

from claimflow.functions.verdicts import placeholder, verdict
from claimflow.operators import claims as cl

T0 = dt.datetime(2026, 2, 1)


def reply(rid, query, body, status=200, minutes=0):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (rid, query, T0 + dt.timedelta(minutes=minutes), status, text)


def frame(spark, rows):
    return spark.createDataFrame(
        rows, "response_id bigint, query string, fetched_at timestamp, http_status int, body string"
    )


def review(rating=None, url=None, publisher=None):
    r = {}
    if rating is not None:
        r["textualRating"] = rating
    if url is not None:
        r["url"] = url
    if publisher is not None:
        r["publisher"] = {"name": publisher}
    return r


def test_first_rating_rules(spark):
    rows = [
        reply(1, "timeout", None, status=0),
        reply(2, "server error", {"claims": [{"claimReview": [review("False")]}]}, status=500),
        reply(3, "empty object", {}),
        reply(4, "no claims", {"claims": []}),
        reply(5, "no reviews", {"claims": [{"text": "x"}, {"claimReview": [review("True")]}]}),
        reply(6, "empty reviews", {"claims": [{"claimReview": []}]}),
        reply(7, "blank rating", {"claims": [{"claimReview": [review("")]}]}),
        reply(8, "latest wins", {"claims": [{"claimReview": [review("Old")]}]}, minutes=1),
        reply(9, "latest wins", {"claims": [{"claimReview": [review("New")]}]}, minutes=2),
        reply(10, "latest wins", '{"claims": [', minutes=3),       # truncated reply is not good
        reply(11, "array body", "[1, 2]"),
        reply(12, None, {"claims": []}),
    ]
    got = {r["query"]: (r["status"], r["rating"]) for r in cl.first_rating(frame(spark, rows)).collect()}
    assert got == {
        "timeout": ("error", "Unknown"),
        "server error": ("error", "Unknown"),
        "empty object": ("ok", "Unknown"),
        "no claims": ("ok", "Unknown"),
        "no reviews": ("ok", "Unknown"),
        "empty reviews": ("ok", "Unknown"),
        "blank rating": ("ok", ""),
        "latest wins": ("ok", "New"),
        "array body": ("error", "Unknown"),
    }


def test_flatten_claims_defaults_and_order(spark):
    body = {"claims": [
        {"text": "first", "claimReview": [review("False", "u1", "P1"), review("True", "u2", "P2")]},
        {"claimReview": [review(url="u3")]},
        {"text": "third"},
    ]}
    rows = cl.flatten_claims(frame(spark, [reply(1, "q", body)])).orderBy("pos").collect()
    assert [tuple(r) for r in rows] == [
        ("q", 0, "first", "first", "False", "P1", "u1"),
        ("q", 1, "N/A", "N/A", "Unknown", "Unknown Source", "u3"),
        ("q", 2, "third", "third", "Unknown", "Unknown Source", "#"),
    ]


def test_rating_verdicts_count_every_review(spark):
    body = {"claims": [{"claimReview": [review("False"), review("False")]}, {"claimReview": [review("Half True")]}]}
    rows = [reply(1, "a", body), reply(2, "a", body), reply(3, "b", body, status=0)]
    got = {r["rating"]: (r["n"], r["verdict"]) for r in cl.rating_verdicts(frame(spark, rows)).collect()}
    assert got == {"False": (4, "false"), "Half True": (2, "true")}


def test_verdict_order_and_case(spark):
    cases = {
        "False": "false", "False.": "false", "True or false": "false", "FALSE": "false",
        "True": "true", "Half True": "true", "Untrue": "true", "Not true": "true",
        "Misleading": "unverifiable", "FALS": "unverifiable", "Falso": "unverifiable",
        "Pants on Fire": "unverifiable", "": "unverifiable", None: "unverifiable",
    }
    df = spark.createDataFrame([(k,) for k in cases], "r string")
    got = {r["r"]: r["v"] for r in df.select("r", verdict(F.col("r")).alias("v")).collect()}
    assert got == cases


def test_placeholder_keeps_title(spark):
    df = spark.createDataFrame([(" it's \"x\" ",)], "t string")
    assert df.select(placeholder(F.col("t"))).first()[0] == "⚠ Nessun contenuto disponibile per ' it's \"x\" '."


def test_only_what_is_needed_of_a_body_is_moved(spark, capsys):
    replies = frame(spark, [
        reply(1, "a", {"claims": [{"text": "old", "claimReview": [review("True")]}]}),
        reply(2, "a", {"claims": [{"claimReview": [review("False")]}]}, minutes=1),
        reply(3, "a", "not JSON", minutes=2),
        reply(4, "b", {"claims": [{"text": "old"}]}),
        reply(5, "b", {"claims": []}, minutes=1),
    ])
    ratings, texts = cl.first_rating(replies), cl.first_claim_text(replies)
    assert sorted(map(tuple, ratings.collect())) == [("a", "ok", "False"), ("b", "ok", "Unknown")]
    assert [tuple(r) for r in texts.collect()] == [("a", "N/A")]
    capsys.readouterr()
    ratings.explain()
    texts.explain()
    assert "max_by(body" not in capsys.readouterr().out
