"""Jobs converting search exports and bulk NDJSON files, and round-tripping tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.config import new_run_dir
from claimflow.operators import bulk as bk
from claimflow.operators import exports as ex
from claimflow.plans.ratings import rating_table
from claimflow.sources.tables import read_table


def parsed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.parse_exports(read_table(spark, data_dir, "index_exports"))


def read_search_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structure check of every export: parsed, valid, hit count and took."""
    return parsed_exports(spark, data_dir).select("export_id", "index_name", "parsed", "valid", "n_hits", "took")


def hits(spark: SparkSession, data_dir: str, index_default="unknown_index", id_default="unknown_id") -> DataFrame:
    return ex.flatten_hits(parsed_exports(spark, data_dir), index_default, id_default)


def flatten_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hit of each valid export, with its raw fields as JSON."""
    return hits(spark, data_dir).select(
        "export_id", "pos", "_index", "_id", "version", ex.fields_json(F.col("fields_v")).alias("fields")
    )


def _of_index(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("index_name") == name)


def rating_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating-index hits as title, content and rating records."""
    recs = ex.rating_records(_of_index(hits(spark, data_dir), ex.RATING_INDEX))
    return recs.select("export_id", "pos", "_index", "_id", "title", "content", "fake_news_rating")


def topic_record_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.topic_records(_of_index(hits(spark, data_dir), ex.TOPIC_INDEX))


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic-index hits with their full topic mixture."""
    return topic_record_rows(spark, data_dir).select(
        "export_id", "pos", "_id", "title", "content", "bigrams", "topicDistribution"
    )


def topic_records_first_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic-index hits keeping only the weight of topic 0."""
    return topic_record_rows(spark, data_dir).select(
        "export_id", "pos", "_id", "title", "content", "bigrams", "topic0"
    )


def _report_invalid(spark: SparkSession, parsed: DataFrame, name: str) -> None:
    """Write the ids of exports that fail to parse or lack a hit list."""
    out = new_run_dir(spark, f"{name}-rejected")
    parsed.where(~F.col("valid")).select("export_id", "index_name", "parsed").write.mode("errorifexists").parquet(out)


def _written(spark: SparkSession, lines: DataFrame, name: str) -> DataFrame:
    """Store rows with their bulk lines once, write the bulk files from there, and return the stored rows."""
    root = new_run_dir(spark, name)
    lines.write.parquet(f"{root}/rows")
    stored = spark.read.parquet(f"{root}/rows")
    bk.write_bulk(stored, f"{root}/bulk")
    return stored


def rating_export_to_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating-index exports as bulk action and document lines, also written as files."""
    parsed = _of_index(parsed_exports(spark, data_dir), ex.RATING_INDEX)
    _report_invalid(spark, parsed, "rating-export")
    recs = ex.rating_records(ex.flatten_hits(parsed))
    lines = recs.select(
        "export_id", "pos", "_index", "_id",
        ex.action_line(F.col("_index"), F.col("_id")).alias("action_line"),
        ex.doc_line(F.col("title"), F.col("content"), F.col("fake_news_rating")).alias("doc_line"),
    )
    return _written(spark, lines, "rating-bulk")


def topic_export_to_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic-index exports as bulk lines keeping only the first topic weight."""
    parsed = _of_index(parsed_exports(spark, data_dir), ex.TOPIC_INDEX)
    _report_invalid(spark, parsed, "topic-export")
    recs = ex.topic_records(ex.flatten_hits(parsed))
    has_ids = F.col("raw_index").isNotNull() & F.col("raw_id").isNotNull()
    out = new_run_dir(spark, "topic-export-hits-rejected")
    recs.where(~has_ids).select("export_id", "pos", "raw_index", "raw_id").write.mode("errorifexists").parquet(out)
    lines = recs.where(has_ids).select(
        "export_id", "pos", "_index", "_id", "topic0",
        ex.action_line(F.col("_index"), F.col("_id")).alias("action_line"),
        ex.doc_line(
            F.col("title"), F.col("content"), F.col("bigrams"), F.col("topic0").alias("topicDistribution")
        ).alias("doc_line"),
    )
    return _written(spark, lines, "topic-bulk")


def combined_export_to_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating and topic hits in one record shape, tagged by index, as one bulk set."""
    parsed = parsed_exports(spark, data_dir)
    _report_invalid(spark, parsed, "combined-export")
    recs = ex.topic_records(ex.flatten_hits(parsed, "unknown-index", "unknown-id"))
    out = recs.select(
        "export_id", "pos", "_index", "_id", "title", "content", "bigrams", "topicDistribution", "fake_news_rating",
        ex.action_line(F.col("_index"), F.col("_id")).alias("action_line"),
        ex.doc_line(
            F.col("title"), F.col("content"), F.col("bigrams"), F.col("topicDistribution"), F.col("fake_news_rating")
        ).alias("doc_line"),
    )
    return _written(spark, out, "combined-bulk").drop("action_line")


def reconcile_rating_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rating index with the rating table, and write what the index lacks as bulk files.

    Importing the files leaves only current titles and those that the table doesn't have.
    """
    parsed = ex.parse_exports(_of_index(read_table(spark, data_dir, "index_exports"), ex.RATING_INDEX), keep=("exported_at",))
    _report_invalid(spark, parsed, "rating-index")
    found = ex.flatten_hits(parsed, keep=("exported_at",))
    root = new_run_dir(spark, "rating-index-repair")
    found.where("raw_id is null").select("export_id", "pos").write.parquet(f"{root}/rejected-hits")
    ex.compare_with_table(ex.latest_documents(found), rating_table(spark, data_dir)).write.parquet(f"{root}/compared")
    compared = spark.read.parquet(f"{root}/compared")
    repairs = compared.where("status in ('missing', 'stale')").withColumnRenamed("table_rating", "fake_news_rating")
    bk.write_bulk(rating_table_lines(repairs), f"{root}/bulk")
    return compared.drop("content")


def checked_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.check_pairs(bk.pair_lines(read_table(spark, data_dir, "bulk_files")))


def bulk_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action and document pairs of every bulk file, flagging broken pairs."""
    return checked_pairs(spark, data_dir).select("file_id", "pair", "_index", "_id", "doc", "valid")


def bulk_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents imported from bulk files, the last one per (_index, _id).

    Broken lines are quarantined and the import is written as one table per
    index (a folder for each).
    """
    checked = checked_pairs(spark, data_dir)
    root = new_run_dir(spark, "bulk-import")
    bk.rejected_pairs(checked).write.mode("errorifexists").parquet(f"{root}/rejected")
    imported = bk.import_pairs(checked)
    imported.withColumn("index", F.col("_index")).write.mode("errorifexists").partitionBy("index").parquet(f"{root}/tables")
    return spark.read.schema(imported.schema).parquet(f"{root}/tables").drop("index")  # the folder's name


def rating_table_lines(table: DataFrame) -> DataFrame:
    """Bulk lines of the keyed rating table; a null content is written as null."""
    return table.select(
        "title",
        ex.action_line(F.lit(ex.RATING_INDEX), F.col("title")).alias("action_line"),
        ex.doc_line(F.col("title"), F.col("content"), F.col("fake_news_rating"), keep_nulls=True).alias("doc_line"),
    )


def rating_table_to_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating table as bulk lines, also written as capped-size files."""
    lines = rating_table_lines(rating_table(spark, data_dir))
    return _written(spark, lines, "rating-table-bulk")


def bulk_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rating table as bulk files, import them again and parse the documents."""
    path = new_run_dir(spark, "round-trip")
    bk.write_bulk(rating_table_lines(rating_table(spark, data_dir)), path)
    files = bk.read_bulk_files(spark, path)
    imported = bk.import_pairs(bk.check_pairs(bk.pair_lines(files)))
    doc = F.from_json("doc", "title string, content string, fake_news_rating string")
    return imported.select("_id", doc.alias("d")).select("_id", "d.title", "d.content", "d.fake_news_rating")
