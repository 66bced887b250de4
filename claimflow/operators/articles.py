"""Article messages: decoding, filtering, per-title state and rating lookup.

Message order is (timestamp, partition, offset): offsets are ordered only
within a partition, and late messages sort by their producer time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.json import is_json_object, is_number, number_text, parse_json

UNKNOWN = "Unknown"


def message_order() -> Column:
    """Sort key of a message: producer time, then partition, then offset."""
    return F.struct("timestamp", "partition", "offset")


def decode_articles(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Decode message values into ``title`` and ``content``.

    The value is UTF-8 JSON; only an object counts.  Keys are matched exactly
    (``Title`` is not ``title``), a non-string scalar becomes its JSON text
    with every digit, and malformed, non-object, null or empty values give null fields with
    ``valid`` false.  Text is kept byte for byte.
    """
    text = F.col("value").cast("string")
    staged = messages.select(*keep, text.alias("_text"), parse_json(text).alias("_v"))
    valid = is_json_object(F.col("_text"), F.col("_v"))

    def field(name: str) -> Column:
        number = is_number(F.try_variant_get("_v", f"$.{name}", "variant"))
        return F.when(number, number_text(F.col("_text"), name)).otherwise(F.try_variant_get("_v", f"$.{name}", "string"))

    return compute_once(
        staged,
        keep,
        title=F.when(valid, field("title")),
        content=F.when(valid, field("content")),
        valid=valid,
    )


def compute_once(df: DataFrame, keep, **columns: Column) -> DataFrame:
    """Select ``keep`` plus ``columns``, evaluating each expression once per row.

    The new columns come out of a one-element generator, so a later filter on
    them stays above it instead of being pushed down with the (costly) JSON
    parse copied into the predicate.
    """
    fields = [expr.alias(name) for name, expr in columns.items()]
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))


def with_content(articles: DataFrame) -> DataFrame:
    """Rows whose content is neither null nor ''; white space passes."""
    return articles.where(F.col("content").isNotNull() & (F.col("content") != ""))


def distinct_titles(articles: DataFrame) -> DataFrame:
    """Each distinct non-null title, compared exactly, with its row count."""
    return (
        articles.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def title_state(articles: DataFrame) -> DataFrame:
    """Mergeable per-title state: last content, last and first position, count.

    One aggregation with map-side partial results, so a title carrying a large
    share of the messages is pre-reduced in every task.  States of disjoint
    message sets combine with ``merge_states``.
    """
    order = message_order()
    return (
        articles.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(
            F.max_by("content", order).alias("content"),
            F.max(order).alias("last_order"),
            F.min(order).alias("first_order"),
            F.count(F.lit(1)).alias("version"),
        )
    )


def merge_states(*states: DataFrame) -> DataFrame:
    """Combine title states: the later last message wins, counts add up."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return union.groupBy("title").agg(
        F.max_by("content", "last_order").alias("content"),
        F.max("last_order").alias("last_order"),
        F.min("first_order").alias("first_order"),
        F.sum("version").alias("version"),
    )


_ORDER = "struct<timestamp:timestamp,partition:int,offset:bigint>"
STATE = f"title string, content string, last_order {_ORDER}, first_order {_ORDER}, version bigint"
RATED_STATE = f"{STATE}, fake_news_rating string, batch_id int"


def merge_rated_states(rows: DataFrame) -> DataFrame:
    """``merge_states`` for rows of ``RATED_STATE``: a title's rating is that of its last batch."""
    return rows.groupBy("title").agg(
        F.max_by("content", "last_order").alias("content"),
        F.max("last_order").alias("last_order"),
        F.min("first_order").alias("first_order"),
        F.sum("version").alias("version"),
        F.max_by("fake_news_rating", "batch_id").alias("fake_news_rating"),
        F.max("batch_id").alias("batch_id"),
    )


def new_ratings(ratings: DataFrame, batch_id: int) -> DataFrame:
    """Rows of ``RATED_STATE`` that change a title's rating and nothing else, from ``title, fake_news_rating``."""
    order = F.lit(None).cast(_ORDER)
    return ratings.select(
        "title", F.lit(None).cast("string").alias("content"), order.alias("last_order"), order.alias("first_order"),
        F.lit(0).cast("bigint").alias("version"), "fake_news_rating", F.lit(batch_id).alias("batch_id"),
    )


def latest_by_title(articles: DataFrame) -> DataFrame:
    """The last message per exact title, with its write count and first time."""
    return title_state(articles).select(
        "title",
        "content",
        F.col("last_order.partition").alias("partition"),
        F.col("last_order.offset").alias("offset"),
        F.col("last_order.timestamp").alias("timestamp"),
        F.col("first_order.timestamp").alias("first_timestamp"),
        "first_order",
        "version",
    )


def rate_state(state: DataFrame, ratings: DataFrame) -> DataFrame:
    """The rating table from title state: every title with its rating (default Unknown).

    ``ratings`` has one row per ``query`` with its ``rating``; both sides are
    unique per key, so the join is a plain equi-join.
    """
    joined = state.join(ratings.select(F.col("query").alias("title"), "rating"), "title", "left")
    return joined.select(
        "title",
        "content",
        F.coalesce("rating", F.lit(UNKNOWN)).alias("fake_news_rating"),
        F.col("version").cast("bigint").alias("version"),
        "first_order",
    )


def rating_table(articles: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per exact title: last content, write count and its rating."""
    return rate_state(title_state(articles), ratings)


def attach_rating(articles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every article row with the rating of its exact title, default Unknown."""
    lookup = ratings.select(F.col("query").alias("title"), F.col("rating").alias("fake_news_rating"))
    joined = articles.join(lookup, "title", "left")
    return joined.withColumn(
        "fake_news_rating", F.coalesce("fake_news_rating", F.lit(UNKNOWN))
    )


def pending_titles(articles: DataFrame, cached_ok_queries: DataFrame) -> DataFrame:
    """Distinct titles with no good cached response, and their message counts."""
    done = cached_ok_queries.select(F.col("query").alias("title")).distinct()
    return distinct_titles(articles).join(done, "title", "left_anti").withColumnRenamed(
        "n", "n_messages"
    )
