"""Report tables against values worked out by hand. All rows are made up."""

import datetime as dt
import json
import tempfile

import pytest

from claimflow.functions.verdicts import FALSE, TRUE, UNVERIFIABLE
from claimflow.plans import exports
from claimflow.plans.ratings import share_of_total, verdict_counts
from claimflow.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 2, 1)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def mixtures(spark):
    data = [
        ("a", [0.5, 0.25, 0.25, 0.0, 0.0]), ("b", [0.0, 0.05, 0.05, 0.0, 0.9]), ("c", [0.25, 0.25, 0.0, 0.25, 0.25]),
        ("c", [0.0] * 5), ("short", [1.0]),
    ]
    return spark.createDataFrame(data, "title string, topicDistribution array<double>")


@pytest.fixture(scope="module")
def rated(spark):
    data = [("a", "text a", "Mostly False", 0), ("b", "text b", "TRUE", 1), ("c", None, "Unknown", 2), ("d", "text d", "false", 3)]
    return spark.createDataFrame(data, "title string, content string, fake_news_rating string, first_order int")


def test_shares_add_up_to_one(spark, rated):
    assert rows(verdict_counts(rated)) == [(FALSE, 2, 0.5), (TRUE, 1, 0.25), (UNVERIFIABLE, 1, 0.25)]
    assert share_of_total(spark.createDataFrame([], "rating string, n long")).count() == 0


def test_both_indexes_in_one_export(spark, tmp_path):
    hits = [
        {"_index": "rating-index", "_id": "a", "fields": {"title": ["a"], "content": ["x"], "fake_news_rating": ["False"]}},
        {"_index": "topic-index", "_id": "7", "fields": {"title": ["b"], "content": ["y"], "bigrams": ["p q"], "topicDistribution": [0.25, 0.75]}},
    ]
    bodies = [json.dumps({"response": {"hits": {"hits": [hit]}}}) for hit in hits]
    spark.createDataFrame([(i, h["_index"], T0, b) for i, (h, b) in enumerate(zip(hits, bodies, strict=True))], SCHEMAS["index_exports"]).write.parquet(f"{tmp_path}/index_exports.parquet")
    got = {r["_index"]: r for r in exports.combined_export_to_bulk(spark, str(tmp_path)).collect()}
    assert json.loads(got["rating-index"].doc_line) == {"title": "a", "content": "x", "bigrams": "", "topicDistribution": [0.0], "fake_news_rating": "False"}
    assert json.loads(got["topic-index"].doc_line) == {"title": "b", "content": "y", "bigrams": "p q", "topicDistribution": [0.25, 0.75]}
    assert (got["topic-index"]["_id"], got["topic-index"].fake_news_rating) == ("7", None)
