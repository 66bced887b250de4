"""Jobs that turn article content into lemma bigrams, vocabularies and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions import text as tx
from claimflow.operators import text as tops
from claimflow.operators import topics as top
from claimflow.plans.ratings import decoded_articles
from claimflow.sources.tables import read_table


def lemma_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return tops.one_lemma_each(read_table(spark, data_dir, "lemma_forms"))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-empty content strings with their row counts."""
    return tops.content_documents(decoded_articles(spark, data_dir))


def tokenize_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space tokens of each distinct content."""
    return documents(spark, data_dir).select("content", tx.tokenize(F.col("content")).alias("tokens"))


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens with non-letters deleted, case kept."""
    return documents(spark, data_dir).select(
        "content", tx.normalize(tx.tokenize(F.col("content"))).alias("normalized")
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized tokens without English stop words."""
    return documents(spark, data_dir).select(
        "content", tx.clean_tokens(F.col("content")).alias("clean_tokens")
    )


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tokens mapped to dictionary lemmas (exact, case-sensitive)."""
    forms = lemma_forms(spark, data_dir)
    docs = documents(spark, data_dir).select("content", tx.clean_tokens(F.col("content")).alias("_clean"))
    lemmas = tops.lemma_column(forms)
    if lemmas is not None:
        return docs.select("content", tx.lemmatize(F.col("_clean"), lemmas).alias("lemmas"))
    return tops.lemmatize_by_join(docs, "content", "_clean", forms, "lemmas").select("content", "lemmas")


def content_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemma bigrams of each distinct content."""
    docs = documents(spark, data_dir).select("content")
    return tops.with_bigrams(docs, lemma_forms(spark, data_dir))


def bigram_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct content's bigrams as one ', '-joined string."""
    return content_bigrams(spark, data_dir).select("content", tx.join_terms(F.col("bigrams")).alias("bigrams"))


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article row with content (repeats kept) and its bigrams."""
    return tops.corpus_rows(decoded_articles(spark, data_dir), lemma_forms(spark, data_dir))


def vocabulary(spark: SparkSession, data_dir: str, size: int = tops.DEFAULT_VOCAB_SIZE) -> DataFrame:
    return tops.rank_vocabulary(tops.term_statistics(corpus(spark, data_dir)), size)


def bigram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked bigram vocabulary the topic model counts (up to 262,144 terms)."""
    return vocabulary(spark, data_dir)


def bigram_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct content as ascending vocabulary ranks and their counts."""
    model = top.vectorizer(vocabulary(spark, data_dir))
    docs = content_bigrams(spark, data_dir)
    return top.count_vectors(docs, model).select("content", "indices", "counts")


def top_bigrams(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The 50 most frequent lemma bigrams over all rows with content."""
    return vocabulary(spark, data_dir, size=n).select(
        (F.col("rank") + 1).alias("rank"), F.col("term").alias("bigram"), "count"
    )
