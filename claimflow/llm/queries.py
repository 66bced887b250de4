"""Named jobs over the text tables, each taking ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm import boilerplate, contamination, fluency, language, nearest, packing, phrases, quality, records, similar, toxicity
from claimflow.llm.tables import read


def word_tokenizer() -> str:
    """The tokenizer file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document."""
    docs = read(spark, data_dir, "documents")
    return quality.score_quality(docs, quality.train_quality(docs, read(spark, data_dir, "labels")))


def content_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, and whether enough of it is content to keep it."""
    docs = read(spark, data_dir, "documents")
    judged = boilerplate.judge_lines(docs, boilerplate.train_chain(docs, read(spark, data_dir, "labels")))
    return judged.drop("boilerplate")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = read(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, read(spark, data_dir, "labels")))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document."""
    docs = read(spark, data_dir, "documents")
    return language.identify_languages(docs, language.train_languages(docs)).drop("spans")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, read the files back, and sum up each document."""
    files = records.write_records(read(spark, data_dir, "documents"), word_tokenizer(), end_id=1)
    return records.read_records(files).drop("ids")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), word_tokenizer()).drop("ids")


def collocated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most keep together."""
    return phrases.top_phrases(read(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the component of documents it is alike to."""
    return similar.similar_documents(read(spark, data_dir, "documents"))


def contaminated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that copy or rephrase a benchmark item."""
    return contamination.contaminated_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """A language-model score for every document, from the n-gram counts of all others."""
    return fluency.score_fluency(read(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, with components as whole numbers."""
    table = read(spark, data_dir, "embeddings").where("not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf'))")
    vectors = table.select("vec_id", F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("vector"))
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
