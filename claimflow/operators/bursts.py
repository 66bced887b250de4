"""How headlines spread: messages of a title that follow each other closely form a burst.

Messages are first reduced to hours. Those of one clock hour always belong
together, so a title has no more rows than hours, however many messages it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BURSTS = "title string, started_at timestamp, ended_at timestamp, n_messages bigint"
SEEN = "topic string, partition int, block bigint, offsets binary"
_PLACE = ["topic", "partition", "offset"]
_BLOCK = ["topic", "partition", "block"]


def hourly_bursts(articles: DataFrame) -> DataFrame:
    """The messages of each title and clock hour as one burst. Null titles are left out."""
    return articles.where("title is not null").groupBy("title", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.count(F.lit(1)).alias("n_messages")
    ).drop("hour")


def join_bursts(bursts: DataFrame) -> DataFrame:
    """Join bursts of a title of which one starts less than an hour after an earlier one's end.

    Bursts may overlap. The result doesn't depend on the groups in which they are joined.
    """
    order = Window.partitionBy("title").orderBy("started_at")
    ended = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("started_at") >= ended + F.expr("interval 1 hour"), F.lit(True))
    numbered = bursts.withColumn("apart", apart.cast("int")).withColumn("burst", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("title", "burst").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_messages").alias("n_messages")
    ).drop("burst")


def seen_offsets(messages: DataFrame) -> DataFrame:
    """The offsets of messages as bitmaps, one for each block of 32,768: one bit for each message."""
    return messages.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("offsets")
    )


def merge_seen(seen: DataFrame) -> DataFrame:
    """One bitmap for each block."""
    return seen.groupBy(*_BLOCK).agg(F.bitmap_or_agg("offsets").alias("offsets"))


def unseen_messages(messages: DataFrame, seen: DataFrame) -> DataFrame:
    """Each message once, without those whose offsets are in ``seen``."""
    once = messages.dropDuplicates(_PLACE).withColumn("block", F.bitmap_bucket_number("offset"))
    bit = F.bitmap_bit_position("offset")
    byte = F.conv(F.hex(F.substring("offsets", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_new = F.col("offsets").isNull() | (F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 0)
    return once.join(seen, _BLOCK, "left").where(is_new).select(messages.columns)
