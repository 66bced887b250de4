"""Article decoding, per-title state and rating lookup."""

import datetime as dt

from pyspark.sql import functions as F

from claimflow.operators import articles as art
from claimflow.sources.tables import MESSAGE_SCHEMA

T0 = dt.datetime(2026, 2, 1)


def messages(spark, values):
    rows = [
        (i, i % 3, "t", T0 + dt.timedelta(minutes=i), 0, None, None if v is None else v.encode("utf-8"))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decode_edge_cases(spark):
    values = [
        '{"title": "a", "content": "b", "lang": "en"}',
        '{"title": 42, "content": null}',
        '{"Title": "x", "content": "c"}',
        '[{"title": "a"}]',
        '{"title": "a", "content": "b',
        "",
        None,
        " ",
        '{"title": "\\u00e6 esc", "content": "æ raw"}',
        '"just a string"',
    ]
    got = [
        (r["title"], r["content"], r["valid"])
        for r in art.decode_articles(messages(spark, values)).orderBy("offset").collect()
    ]
    assert got == [
        ("a", "b", True),
        ("42", None, True),
        (None, "c", True),
        (None, None, False),
        (None, None, False),
        (None, None, False),
        (None, None, False),
        (None, None, False),
        ("æ esc", "æ raw", True),
        (None, None, False),
    ]


def test_latest_by_title_orders_by_time_then_partition_then_offset(spark):
    rows = [
        (5, 0, "t", T0 + dt.timedelta(hours=2), 0, None, b'{"title": "k", "content": "late-offset"}'),
        (9, 0, "t", T0 + dt.timedelta(hours=1), 0, None, b'{"title": "k", "content": "late-row"}'),
        (1, 1, "t", T0 + dt.timedelta(hours=2), 0, None, b'{"title": "k", "content": "winner"}'),
        (1, 1, "t", T0 + dt.timedelta(hours=2), 0, None, b'{"title": "k", "content": "winner"}'),
        (2, 0, "t", T0, 0, None, b'{"title": " k", "content": "other key"}'),
    ]
    df = art.decode_articles(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    got = {r["title"]: r for r in art.latest_by_title(df).collect()}
    assert got["k"]["content"] == "winner" and got["k"]["version"] == 4
    assert got["k"]["first_timestamp"] == T0 + dt.timedelta(hours=1)
    assert got[" k"]["version"] == 1


def test_merge_states_equals_full_state(spark):
    values = [f'{{"title": "t{i % 4}", "content": "c{i}"}}' for i in range(40)]
    df = art.decode_articles(messages(spark, values))
    early = F.col("offset") < 17
    merged = art.merge_states(art.title_state(df.where(early)), art.title_state(df.where(~early)))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, art.title_state(df).collect()))


def test_attach_rating_keeps_every_row(spark):
    rows = [("often", i) for i in range(300)] + [("seldom", 1), (None, 2), ("unrated", 3), ("seldom", 1)]
    ratings = spark.createDataFrame([("often", "False"), ("seldom", "")], "query string, rating string")
    got = art.attach_rating(spark.createDataFrame(rows, "title string, offset int"), ratings)
    counts = {tuple(row) for row in got.groupBy("title", "fake_news_rating").count().collect()}
    assert counts == {("often", "False", 300), ("seldom", "", 2), (None, "Unknown", 1), ("unrated", "Unknown", 1)}


def test_long_numbers_keep_their_digits(spark):
    values = ['{"title": 15, "content": 123456789012345678901234567890123456789012}', '{"title": "1.50", "content": 7}']
    got = art.decode_articles(messages(spark, values)).select("title", "content").collect()
    assert {tuple(row) for row in got} == {("15", "123456789012345678901234567890123456789012"), ("1.50", "7")}
