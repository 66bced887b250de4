"""JSON keeps all its hits and digits. All values here are made up."""

import json

import pytest
from pyspark.sql import functions as F

from claimflow.functions.json import tag_numbers, untag_numbers
from claimflow.operators.articles import decode_articles
from claimflow.operators.exports import flatten_hits, parse_exports
from claimflow.operators.relay import clean_events

LONG = "123456789012345678901234567890123456789012"  # 42 digits


@pytest.mark.parametrize(
    "text",
    ['{"a": 1.50, "b": "x 1.5 \\" 2, 3", "c": [1, -2e5, {"d": ' + LONG + '}], "e": "1", "f": null}', "[]", "-0.10", '"7"', '{"a": "' + "\\\\\\\" 5" * 50_000 + '", "b": 10.0}'],
)
def test_tagged_numbers_come_back(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(tag_numbers(F.col("t")).alias("tagged")).select("tagged", untag_numbers(F.col("tagged")).alias("t")).first()
    assert row.t == text
    assert not any(isinstance(x, int | float) for x in json.loads(row.tagged, parse_int=int).values()) if text.startswith("{") else True


def message(spark, value):
    return spark.createDataFrame([(0, 1, None, bytearray(value.encode()))], "partition int, offset long, timestamp timestamp, value binary")


def test_events_keep_every_digit(spark):
    value = '{"id": ' + LONG + ', "score": 1.50, "host": 3, "meta": {"host": 2.0, "n": [1, "1", -5E+3]}, "note": "costs 1.50, 2"}'
    row = clean_events(message(spark, value)).first()
    assert (row.valid, row.n_keys) == (True, 4)
    for part in (LONG, '"score":1.50', '"host":2.0', '[1,"1",-5E+3]', '"costs 1.50, 2"'):
        assert part in row.event


@pytest.mark.parametrize("number", ["1.50", "3", "-0.10", LONG, "1e5"])
def test_a_number_as_title_keeps_its_text(spark, number):
    row = decode_articles(message(spark, '{"x": 7, "title": ' + number + ', "content": "2.50"}')).first()
    assert (row.title, row.content, row.valid) == (number, "2.50", True)


def test_an_export_larger_than_a_variant_gives_all_hits(spark):
    size, count = 1_000, 140_000
    hit = F.format_string('{"_index":"rating-index","_id":"t%d","fields":{"title":["%s"]}}', "id", F.lit("x" * size))
    hits = spark.range(count).select(F.concat_ws(",", F.collect_list(hit)).alias("hits"))
    body = F.concat(F.lit('{"response":{"took":4,"hits":{"hits":['), "hits", F.lit("]}}}"))
    exports = hits.select(F.lit(1).alias("export_id"), F.lit("rating-index").alias("index_name"), body.alias("body"))
    found = flatten_hits(parse_exports(exports)).agg(F.count("*"), F.countDistinct("_id"), F.max("pos")).first()
    assert tuple(found) == (count, count, count - 1)


@pytest.mark.parametrize(
    ("body", "wanted"),
    [
        ('{"response":{"took":3,"hits":{"hits":[{"_id":"a"}, null, 5]}}}', (True, True, 3, 3)),
        ('{"response":{"took":"3","hits":{"hits":[]}}}', (True, True, 0, None)),
        ('{"response":{"took":3.5,"hits":{"hits":{"_id":"a"}}}}', (True, False, None, None)),
        ('{"response":{"hits":{"hits":[1]}}} x', (False, False, None, None)),
        ('{"response":{"hits":{"hits":[1]}}', (False, False, None, None)),
        ('{"response":{"hits":{"hits":[1]}}}, {"response":1}', (False, False, None, None)),
        ("[1]", (True, False, None, None)),
        ("{'a': 1}", (False, False, None, None)),
        ("", (False, False, None, None)),
        (None, (False, False, None, None)),
    ],
)
def test_only_whole_documents_with_a_list_are_valid(spark, body, wanted):
    exports = spark.createDataFrame([(1, "rating-index", body)], "export_id long, index_name string, body string")
    row = parse_exports(exports).first()
    assert (row.parsed, row.valid, row.n_hits, row.took) == wanted
