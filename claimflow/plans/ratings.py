"""Jobs over article messages and fact-check replies: ratings and verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.config import new_run_dir
from claimflow.functions.verdicts import verdict
from claimflow.operators import articles as art
from claimflow.operators import claims as cl
from claimflow.operators import corrections as co
from claimflow.sources.tables import read_table


def decoded_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return art.decode_articles(read_table(spark, data_dir, "article_messages"))


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claim_responses")


def parse_claim_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and typed claims of every fact-check reply."""
    return cl.parse_claim_responses(responses(spark, data_dir))


def first_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per queried title: 'ok' or 'error' and the first claim's first rating."""
    return cl.first_rating(responses(spark, data_dir))


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each title's rating changed over repeated fetches."""
    return cl.rating_history(responses(spark, data_dir))


def flatten_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per claim of each title's latest good reply."""
    return cl.flatten_claims(responses(spark, data_dir))


def claim_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flattened claim with its three-way verdict."""
    return cl.claim_verdicts(cl.flatten_claims(responses(spark, data_dir)))


def rating_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct rating text of good replies, with frequency and verdict."""
    return cl.rating_verdicts(responses(spark, data_dir)).select("rating", "n", "verdict")


def decode_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and content of every article message, flagging values that are not JSON objects.

    These values are also written apart, with their place in the topic.
    """
    root = new_run_dir(spark, "decoded-articles")
    decoded = art.decode_articles(read_table(spark, data_dir, "article_messages"), keep=("partition", "offset", "timestamp", "value"))
    decoded.withColumn("value", F.when(~F.col("valid"), F.col("value"))).write.parquet(f"{root}/decoded")
    stored = spark.read.parquet(f"{root}/decoded")
    stored.where("not valid").select("partition", "offset", "timestamp", "value").write.parquet(f"{root}/rejected")
    return stored.drop("value")


def articles_with_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded articles whose content is neither null nor ''."""
    return art.with_content(decoded_articles(spark, data_dir)).drop("valid")


def distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct decoded titles with their message counts."""
    return art.distinct_titles(decoded_articles(spark, data_dir))


def article_latest_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last message per exact title with its write count and first time."""
    return art.latest_by_title(decoded_articles(spark, data_dir)).select(
        "title", "content", "partition", "offset", "timestamp", "first_timestamp", "version"
    )


def attach_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article row with its title's rating, default Unknown."""
    rated = art.attach_rating(
        decoded_articles(spark, data_dir), cl.first_rating(responses(spark, data_dir))
    )
    return rated.select("partition", "offset", "title", "content", "fake_news_rating")


def lookup_pending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles that still need a fact-check call."""
    ok = cl.with_ok(responses(spark, data_dir)).where("ok")
    return art.pending_titles(decoded_articles(spark, data_dir), ok).select("title", "n_messages")


def rating_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed rating table: one row per exact title (batch computation).

    Carries ``first_order`` (the title's first message position) for search
    tie-breaking; the streaming job produces the same four public columns.
    """
    return art.rating_table(
        decoded_articles(spark, data_dir), cl.first_rating(responses(spark, data_dir))
    )


def outdated_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results requests whose reader was shown a verdict that fact-checkers have changed since."""
    asked = read_table(spark, data_dir, "headline_requests").where("kind = 'results' and title != ''")
    return co.outdated_answers(asked, cl.rating_history(responses(spark, data_dir)))


def merge_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating table with headlines merged that differ only in case, spacing or punctuation.

    Also writes which merged title each stored title went to.
    """
    replies = responses(spark, data_dir)
    state = art.title_state(decoded_articles(spark, data_dir))
    ratings = cl.first_rating(replies).join(cl.answer_order(replies), "query", "left").withColumnsRenamed({"query": "title", "rating": "fake_news_rating"})
    rated = state.join(ratings, "title", "left").withColumn("fake_news_rating", F.coalesce("fake_news_rating", F.lit(art.UNKNOWN)))
    root = new_run_dir(spark, "title-variants")
    co.name_variants(rated).write.parquet(f"{root}/titles")
    co.merge_variants(spark.read.parquet(f"{root}/titles")).write.parquet(f"{root}/merged")
    return spark.read.parquet(f"{root}/merged")


def verdict_counts(table: DataFrame) -> DataFrame:
    """Titles per verdict with their share of all titles."""
    counts = table.groupBy(verdict(F.col("fake_news_rating")).alias("verdict")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return share_of_total(counts)


def share_of_total(counts: DataFrame) -> DataFrame:
    """Add ``share = n / sum(n)`` over an already aggregated table.

    ``counts`` has one row per group (a verdict or a rating text), so a window
    over all of it is small; it also reads the upstream aggregation once,
    where a separate total would compute it twice.
    """
    from pyspark.sql import Window

    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def headline_verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rated headlines per verdict, with shares."""
    return verdict_counts(rating_table(spark, data_dir)).select("verdict", "n", "share")


def rating_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rated titles per exact rating text."""
    counts = (
        rating_table(spark, data_dir)
        .groupBy(F.col("fake_news_rating").alias("rating"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return share_of_total(counts).select("rating", "n", "share")
