"""Search exports, bulk pairing, bulk import and the bulk round trip."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from claimflow.operators import bulk as bk
from claimflow.operators import exports as ex


def exports_frame(spark, bodies):
    return spark.createDataFrame(
        [(i, name, b) for i, (name, b) in enumerate(bodies)], "export_id bigint, index_name string, body string"
    )


def export(hits, took=5):
    return json.dumps({"id": "x", "response": {"took": took, "hits": {"max_score": 1.0, "hits": hits}}}, indent=2)


def test_export_validation(spark):
    bodies = [
        ("rating-index", export([{"_id": "a"}])),
        ("rating-index", export({"not": "a list"})),
        ("rating-index", '{"response": {"took": 3'),
        ("rating-index", export([], took=2.5)),
        ("topic-index", json.dumps({"response": {}})),
    ]
    got = [tuple(r) for r in ex.parse_exports(exports_frame(spark, bodies)).drop("hits").orderBy("export_id").collect()]
    assert got == [
        (0, "rating-index", True, True, 1, 5),
        (1, "rating-index", True, False, None, 5),
        (2, "rating-index", False, False, None, None),
        (3, "rating-index", True, True, 0, None),
        (4, "topic-index", True, False, None, None),
    ]


def test_field_rules_and_defaults(spark):
    hits = [
        {"_index": "rating-index", "_id": "a", "_version": 2,
         "fields": {"title": [" T "], "title.keyword": ["ignored"], "content": "scalar", "fake_news_rating": []}},
        {"fields": {"title": None}},
        {"_id": "t", "fields": {"topicDistribution": [0.2, 0.8], "bigrams": ["x y"]}},
        {"_id": "u", "fields": {"topicDistribution": 0.4}},
        {"_id": "v", "fields": {"topicDistribution": []}},
    ]
    parsed = ex.parse_exports(exports_frame(spark, [("rating-index", export(hits))]))
    flat = ex.flatten_hits(parsed)
    recs = ex.rating_records(flat).orderBy("pos").collect()
    assert (recs[0]["_index"], recs[0]["_id"], recs[0]["title"], recs[0]["content"], recs[0]["fake_news_rating"]) == (
        "rating-index", "a", " T ", "scalar", "Unknown")
    assert (recs[1]["_index"], recs[1]["_id"], recs[1]["title"], recs[1]["content"]) == (
        "unknown_index", "unknown_id", "No Title", "No Content")
    topics = ex.topic_records(flat).orderBy("pos").collect()
    assert [r["topicDistribution"] for r in topics] == [[0.0], [0.0], [0.2, 0.8], [0.4], [0.0]]
    assert [r["topic0"] for r in topics] == [0.0, 0.0, 0.2, 0.4, 0.0]
    assert topics[2]["bigrams"] == "x y" and topics[0]["bigrams"] == ""
    fields = json.loads(flat.select(ex.fields_json(F.col("fields_v")).alias("f")).orderBy("f").first()["f"])
    assert isinstance(fields, dict)


def test_bulk_pairs_lines(spark):
    content = (
        '{"index": {"_index": "i", "_id": "1"}}\r\n{"a": 1}\r\n\n'
        '{"index": {"_index": "i"}}\n{"a": 2}\n'
        '{"index": {"_index": "i", "_id": "1"}}\n{"a": 3\n'
        '{"index": {"_index": "i", "_id": "2"}}'
    )
    files = spark.createDataFrame([(1, "f1", content)], "file_id bigint, path string, content string")
    rows = bk.check_pairs(bk.pair_lines(files)).orderBy("pair").collect()
    assert [(r["pair"], r["line"], r["_index"], r["_id"], r["doc"], r["valid"]) for r in rows] == [
        (0, 1, "i", "1", '{"a": 1}', True),
        (1, 4, "i", None, '{"a": 2}', True),
        (2, 6, "i", "1", '{"a": 3', False),
        (3, 8, "i", "2", None, False),
    ]


def test_bulk_import_last_document_wins(spark):
    f1 = '{"index": {"_index": "i", "_id": "1"}}\n{"v": 1}\n{"index": {"_index": "i", "_id": "1"}}\n{"v": 2}\n'
    f2 = '{"index": {"_index": "i", "_id": "1"}}\n{"v": 3}\n{"index": {"_index": "i"}}\n{"v": 4}\n'
    files = spark.createDataFrame([(1, "a", f1), (2, "b", f2)], "file_id bigint, path string, content string")
    got = sorted(
        ((r["_index"], r["_id"], json.loads(r["doc"])["v"]) for r in bk.import_pairs(bk.check_pairs(bk.pair_lines(files))).collect()),
        key=repr,
    )
    assert got == [("i", "1", 3), ("i", None, 4)]


def test_bulk_round_trip_keeps_awkward_titles(spark):
    # Awkward titles made up for the test: spaces, quotes, newlines, non-ASCII.
    titles = [" outer ", 'say "hi"', "line\nbreak", "Ærø — ünïcode", "back\\slash", "tab\tin"]
    table = spark.createDataFrame(
        [(t, None if i == 0 else f"c{i}", "False") for i, t in enumerate(titles)],
        "title string, content string, fake_news_rating string",
    )
    lines = table.select(
        "title",
        ex.action_line(F.lit("rating-index"), F.col("title")).alias("action_line"),
        ex.doc_line(F.col("title"), F.col("content"), F.col("fake_news_rating"), keep_nulls=True).alias("doc_line"),
    )
    path = os.path.join(tempfile.mkdtemp(prefix="bulk-test-"), "out")
    bk.write_bulk(lines, path, records_per_file=2)
    files = bk.read_bulk_files(spark, path)
    per_file = [r["content"].count("\n") for r in files.collect()]
    assert max(per_file) <= 4 and sum(per_file) == 12
    back = bk.import_pairs(bk.check_pairs(bk.pair_lines(files)))
    docs = sorted(((r["_id"], json.loads(r["doc"])["title"], json.loads(r["doc"])["content"]) for r in back.collect()), key=repr)
    assert docs == sorted(((t, t, None if i == 0 else f"c{i}") for i, t in enumerate(titles)), key=repr)


def test_export_files_read_whole(spark):
    from claimflow.sources.files import read_search_exports

    folder = os.path.join(tempfile.mkdtemp(prefix="exports-"), "rating-index")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w", encoding="utf-8") as f:
        f.write(export([{"_id": "x", "fields": {"title": ["t"]}}]))
    parsed = ex.parse_exports(read_search_exports(spark, folder)).collect()
    assert [(r["index_name"], r["valid"], r["n_hits"]) for r in parsed] == [("rating-index", True, 1)]
