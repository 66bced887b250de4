"""Choosing the classifier's penalty, and verdicts of single messages. All texts are made up for the test."""

import json
import tempfile

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F

from claimflow.operators import classify as clf

MESSAGES = "partition int, offset bigint, timestamp timestamp, value binary"


def test_groups_are_dealt_evenly():
    assert clf.deal([(1, 10)], 5) == [(k, 2) for k in range(5)]
    for sizes in ([(40, 1), (1, 60)], [(3, 4), (2, 3), (1, 8)], [(7, 2)]):
        rows, order = [0] * 5, [s for s, n in sorted(sizes, reverse=True) for _ in range(n)]
        for fold, count in clf.deal(sizes, 5):
            rows[fold] += sum(order[:count])
            order = order[count:]
        assert not order and sum(rows) == sum(s * n for s, n in sizes)
        if sizes[-1][0] == 1:
            assert sorted(rows)[3] - min(rows) <= 1  # but for the one large group


def test_equal_contents_share_a_fold(spark):
    rows = [(f"text {k % 17}" if k < 60 else "copied", float(k % 2)) for k in range(90)]
    folds = clf.with_folds(spark.createDataFrame(rows, "content string, label double"))
    assert folds.count() == 90
    assert folds.groupBy("content").agg(F.countDistinct("fold").alias("n")).where("n > 1").isEmpty()
    assert sorted(r["count"] for r in folds.groupBy("fold").count().collect())[-1] == 30


def test_cross_validation_predicts_each_row_once(spark):
    rows = [(f"text {k}", float(k % 2), ["good news" if k % 2 else "bad news"]) for k in range(30)]
    train = spark.createDataFrame(rows, "content string, label double, bigrams array<string>")
    features = CountVectorizer(inputCol="bigrams", outputCol="features").fit(train).transform(train)
    got = clf.cross_validate(clf.with_folds(features), (0.0, 0.1)).collect()
    assert sorted(map(tuple, got)) == [(0.0, 30, 1.0), (0.1, 30, 1.0)]
