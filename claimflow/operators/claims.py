"""Fact-check search replies: status, typed claims, ratings and verdicts.

A reply is good ("ok") when its HTTP status is 200 and its body is a JSON
object.  A title's claim response is its latest good reply by
(fetched_at, response_id); titles are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.json import is_json_object, parse_json
from claimflow.functions.verdicts import verdict

CLAIM_TYPE = (
    "struct<text:string,claimReview:array<struct<textualRating:string,url:string,"
    "publisher:struct<name:string>>>>"
)
CLAIMS_TYPE = f"array<{CLAIM_TYPE}>"
UNKNOWN = "Unknown"
NO_TEXT = "N/A"
NO_SOURCE = "Unknown Source"
NO_URL = "#"


def with_ok(responses: DataFrame) -> DataFrame:
    """Add ``ok``: status 200 and a body that is a JSON object."""
    body = F.col("body")
    return responses.withColumn(
        "ok", (F.col("http_status") == 200) & is_json_object(body, parse_json(body))
    )


def claims_of(body) -> "F.Column":
    """The body's typed ``claims`` list; an object without it gives []."""
    parsed = F.from_json(body, f"claims {CLAIMS_TYPE}", {"allowSingleQuotes": "false"})
    return F.coalesce(parsed["claims"], F.array().cast(CLAIMS_TYPE))


def parse_claim_responses(responses: DataFrame) -> DataFrame:
    """One row per reply: ``ok``, ``claims`` and ``n_claims`` (null unless ok)."""
    staged = with_ok(responses)
    claims = F.when(F.col("ok"), claims_of(F.col("body")))
    return staged.select(
        "response_id", "query", "fetched_at", "http_status", "ok",
        F.size(claims).cast("int").alias("n_claims"), claims.alias("claims"),
    ).select(
        "response_id", "query", "fetched_at", "http_status", "ok",
        F.when(F.col("ok"), F.col("n_claims")).alias("n_claims"), "claims",
    )


def latest_responses(responses: DataFrame, **taken: Column) -> DataFrame:
    """One row per distinct query: ``has_ok`` and what is ``taken`` of its latest good reply, else its body.

    ``max_by`` aggregates partially in every task, so a query fetched very
    many times costs no more than any other. A job that needs little of the
    bodies takes it here, so that they aren't moved.
    """
    staged = with_ok(responses).where(F.col("query").isNotNull())
    order = F.when(F.col("ok"), F.struct("fetched_at", "response_id"))
    return staged.groupBy("query").agg(
        F.max(F.col("ok")).alias("has_ok"),
        *(F.max_by(part, order).alias(name) for name, part in (taken or {"body": F.col("body")}).items()),
    )


def first_rating(responses: DataFrame) -> DataFrame:
    """Per query: status and the first review's rating of the first claim.

    Later claims are never consulted; anything missing gives Unknown, while
    an empty rating stays ''.
    """
    first_claim = F.get(claims_of(F.col("body")), 0)
    first_review = F.get(first_claim["claimReview"], 0)
    return latest_responses(responses, rating=first_review["textualRating"]).select(
        "query",
        F.when(F.col("has_ok"), F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        F.coalesce(F.when(F.col("has_ok"), F.col("rating")), F.lit(UNKNOWN)).alias("rating"),
    )


def answer_order(responses: DataFrame) -> DataFrame:
    """When each query's claim response was fetched: ``query, answered`` (time, then response id)."""
    good = with_ok(responses).where("ok and query is not null")
    return good.groupBy("query").agg(F.max(F.struct("fetched_at", "response_id")).alias("answered"))


def rated_claims(responses: DataFrame) -> DataFrame:
    """Every claim of every good reply: ``claim, rating`` (of its first review), ``seen`` (its place in time)."""
    good = with_ok(responses).where("ok").select("fetched_at", "response_id", F.posexplode(claims_of(F.col("body"))).alias("pos", "c"))
    rating = F.get(F.col("c.claimReview"), 0)["textualRating"]
    return good.select(F.col("c.text").alias("claim"), rating.alias("rating"), F.struct("fetched_at", "response_id", "pos").alias("seen"))


def _runs(rows: DataFrame, *keys: str) -> DataFrame:
    """Join neighbours of equal rating, in order of ``first`` within ``keys``, and number the results."""
    order = Window.partitionBy(*keys).orderBy("first")
    starts = F.when(F.lag("rating").over(order) == F.col("rating"), 0).otherwise(1)
    numbered = rows.withColumn("starts", starts).withColumn("seq", F.sum("starts").over(order))
    return numbered.groupBy(*keys, "seq").agg(F.min("first").alias("first"), F.min("rating").alias("rating"), F.sum("n_responses").alias("n_responses"))


def rating_history(responses: DataFrame) -> DataFrame:
    """The periods in which a query's good replies kept giving the same rating.

    Returns ``query, seq, rating, valid_from, valid_to, n_responses``; the last
    period has no end. Each day's replies are shortened to runs first, so a
    query fetched all the time isn't sorted whole in one task.
    """
    good = with_ok(responses).where("ok and query is not null")
    review = F.get(F.get(claims_of(F.col("body")), 0)["claimReview"], 0)
    rated = good.select(
        "query", F.to_date("fetched_at").alias("day"), F.struct("fetched_at", "response_id").alias("first"),
        F.coalesce(review["textualRating"], F.lit(UNKNOWN)).alias("rating"), F.lit(1).cast("bigint").alias("n_responses"),
    )
    periods = _runs(_runs(rated, "query", "day").drop("day", "seq"), "query")
    until = F.lead("first.fetched_at").over(Window.partitionBy("query").orderBy("seq"))
    return periods.select("query", F.col("seq").cast("int").alias("seq"), "rating", F.col("first.fetched_at").alias("valid_from"), until.alias("valid_to"), "n_responses")


def claim_rows(latest: DataFrame) -> DataFrame:
    """One row per claim of each query's latest good reply, pos 0-based."""
    return latest.where(F.col("has_ok")).select(
        "query", F.posexplode(claims_of(F.col("body"))).alias("pos", "claim")
    )


def flatten_claims(responses: DataFrame) -> DataFrame:
    """Claims of each title's claim response, using only each claim's first review."""
    rows = claim_rows(latest_responses(responses))
    review = F.get(F.col("claim.claimReview"), 0)
    text = F.coalesce(F.col("claim.text"), F.lit(NO_TEXT))
    return rows.select(
        "query",
        F.col("pos").cast("int").alias("pos"),
        text.alias("title"),
        text.alias("content"),
        F.coalesce(review["textualRating"], F.lit(UNKNOWN)).alias("rating"),
        F.coalesce(review["publisher"]["name"], F.lit(NO_SOURCE)).alias("source"),
        F.coalesce(review["url"], F.lit(NO_URL)).alias("url"),
    )


def claim_verdicts(flat_claims: DataFrame) -> DataFrame:
    """Each flattened claim's rating with its three-way verdict."""
    return flat_claims.select("query", "pos", "rating", verdict(F.col("rating")).alias("verdict"))


def rating_verdicts(responses: DataFrame) -> DataFrame:
    """Every distinct rating text over all reviews of all good replies."""
    good = with_ok(responses).where("ok")
    reviews = good.select(F.explode(claims_of(F.col("body"))).alias("claim")).select(
        F.explode("claim.claimReview").alias("review")
    )
    return (
        reviews.select(F.col("review.textualRating").alias("rating"))
        .where(F.col("rating").isNotNull())
        .groupBy("rating")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("verdict", verdict(F.col("rating")))
    )


def first_claim_text(responses: DataFrame) -> DataFrame:
    """Per query with a good reply holding claims: the first claim's text."""
    claims = claims_of(F.col("body"))
    text = F.when(F.size(claims) > 0, F.coalesce(F.get(claims, 0)["text"], F.lit(NO_TEXT)))
    return latest_responses(responses, claim_text=text).where("has_ok and claim_text is not null").select("query", "claim_text")


def report_claims(responses: DataFrame) -> DataFrame:
    """Per query: every claim in order as {pos, text, rating, source, url, verdict}."""
    flat = flatten_claims(responses)
    item = F.struct(
        "pos",
        F.col("title").alias("text"),
        "rating",
        "source",
        "url",
        verdict(F.col("rating")).alias("verdict"),
    )
    return flat.groupBy("query").agg(F.array_sort(F.collect_list(item)).alias("claims"))
