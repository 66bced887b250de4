"""Connected components of links between rows, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable id of every linked id: ``id, component``.

    ``links`` has the columns ``a, b``; direction doesn't matter. In turns, each
    id's larger neighbours and then its smaller ones are linked to the smallest
    of them, until every link leads straight to the smallest id. Links are
    written after each turn. Counts are compared, never rows.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    links, before = stored(links, "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
        large = both.join(least, "a").where("b > a").select(F.col("least").alias("a"), "b").where("a < b").distinct()
        smaller = large.groupBy("b").agg(F.min("a").alias("least"))
        small = large.join(smaller, "b").select("least", F.explode(F.array("a", "b")).alias("b")).where("least < b")
        links = stored(small.select(F.col("least").alias("a"), "b").distinct(), "links")
        state = tuple(links.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first())
        if state == before:
            return links.select(F.col("b").alias("id"), F.col("a").alias("component")).union(links.select("a", "a").distinct())
        before = state
