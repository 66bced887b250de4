"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` is all that the
stage before kept, and returns a table. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm import contamination, language, packing, quality, similar
from claimflow.llm.queries import word_tokenizer
from claimflow.llm.tables import read, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter; ``lang`` becomes the language that most of the text is in."""
    found = language.identify_languages(docs, language.train_languages(docs), carry=["text", "source", "n_chars"])
    return found.where(F.col("lang_pred") != language.UNKNOWN).withColumnRenamed("lang_pred", "lang").select(COLUMNS)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train_quality(docs, read(spark, data_dir, "labels"))
    return quality.score_quality(docs, model, carry=["text", "lang", "source", "n_chars"]).where("predicted = 1").select(COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones: the one with the smallest id, or the smallest of its rows."""
    groups = similar.similar_documents(docs)
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(COLUMNS)
    repeated = docs.groupBy("doc_id").count().where("doc_id is not null and count > 1").select("doc_id")
    first = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(COLUMNS[1:])).alias("row"))
    return kept.join(repeated, "doc_id", "left_anti").unionByName(first.select("doc_id", "row.*")).select(COLUMNS)


def without_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item, edited or not."""
    found = contamination.contaminated_passages(docs, read(spark, data_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, in pieces that each have a place in a training sequence."""
    return packing.pack_documents(docs, word_tokenizer())


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("similar", one_of_each),
    ("benchmark", without_test_items),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, each written before the next reads it."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
