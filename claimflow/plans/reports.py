"""Dashboard tables: submitted titles, topic weights, verdict-topic heatmap, histogram."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import corrections as co
from claimflow.operators import reports as rp
from claimflow.operators.text import with_bigrams
from claimflow.plans.exports import topic_record_rows
from claimflow.plans.ratings import rating_table
from claimflow.sources.tables import read_table, spread


def top_submitted_titles(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The twenty most often submitted headline titles (exact), ranked."""
    reqs = read_table(spark, data_dir, "headline_requests")
    titled = reqs.where(F.col("title").isNotNull() & (F.col("title") != ""))
    return rp.top_values(titled, "title", n).select("rank", "title", "n")


def mean_topic_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weight of each of the five topics over stored topic records."""
    return rp.mean_weights(topic_record_rows(spark, data_dir)).select("topic", "mean_weight", "n")


def dominant_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant topic and its weight for every stored topic record."""
    return rp.with_dominant_topic(topic_record_rows(spark, data_dir)).select(
        "export_id", "pos", "title", "dominant_topic", "max_weight"
    )


def rating_topic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored topic records per rating verdict and dominant topic."""
    dom = rp.with_dominant_topic(topic_record_rows(spark, data_dir))
    return rp.verdict_topic_matrix(dom, rating_table(spark, data_dir)).select("verdict", "dominant_topic", "n")


def topic_weight_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of all stored topic weights in buckets of width 0.1."""
    return rp.histogram(topic_record_rows(spark, data_dir), 0.1)


def false_story_bigrams(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The bigrams that most set articles rated false apart from other rated articles."""
    rated = rating_table(spark, data_dir).where("fake_news_rating != 'Unknown' and content != ''")
    marked = rated.select("content", F.lower("fake_news_rating").contains("false").alias("is_false"))
    documents = with_bigrams(spread(marked, ("content",)), read_table(spark, data_dir, "lemma_forms")).select("is_false", "bigrams").persist()
    best = co.telling_terms(documents, "bigrams", "is_false", n)
    return best.withColumnsRenamed({"term": "bigram", "n_marked": "n_false"})


def publisher_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per fact-check publisher and verdict, over all good replies.

    Every review of every claim counts; a review without a publisher name is
    counted under 'Unknown Source'.
    """
    from claimflow.functions.verdicts import verdict
    from claimflow.operators import claims as cl

    good = cl.with_ok(read_table(spark, data_dir, "claim_responses")).where("ok")
    reviews = good.select(F.explode(cl.claims_of(F.col("body"))).alias("c")).select(
        F.explode("c.claimReview").alias("r")
    )
    return (
        reviews.select(
            F.coalesce(F.col("r.publisher.name"), F.lit(cl.NO_SOURCE)).alias("publisher"),
            verdict(F.col("r.textualRating")).alias("verdict"),
        )
        .groupBy("publisher", "verdict")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def daily_verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article messages per UTC day and verdict of their title's rating.

    Messages with a null title count as unverifiable (their rating is
    Unknown); repeated deliveries count each time.
    """
    from claimflow.functions.verdicts import verdict
    from claimflow.operators import articles as art
    from claimflow.operators import claims as cl
    from claimflow.plans.ratings import decoded_articles

    rated = art.attach_rating(
        decoded_articles(spark, data_dir), cl.first_rating(read_table(spark, data_dir, "claim_responses"))
    )
    return rated.groupBy(
        F.to_date(F.date_format(F.to_utc_timestamp("timestamp", F.current_timezone()), "yyyy-MM-dd")).alias("day"), verdict(F.col("fake_news_rating")).alias("verdict")
    ).agg(F.count(F.lit(1)).alias("n"))
