"""Readers of raw files: search-export documents and bulk NDJSON files.

Each file is read whole (one row per file), so a pretty-printed export or a
bulk file keeps its line pairs together.  Files must fit in one task's
memory; the bulk writer caps records per file for that reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``: ``path`` and its text ``content``."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def read_search_exports(spark: SparkSession, path: str, index_name: str | None = None) -> DataFrame:
    """Export documents under ``path`` in the shape of the exports table.

    ``export_id`` is a hash of the file path; ``index_name`` is given or
    taken from the parent folder's name.
    """
    files = read_whole_files(spark, path)
    index = F.lit(index_name) if index_name else F.element_at(F.split("path", "/"), -2)
    return files.select(
        F.xxhash64("path").alias("export_id"),
        index.alias("index_name"),
        F.current_timestamp().alias("exported_at"),
        F.col("content").alias("body"),
    )


def read_bulk(spark: SparkSession, path: str) -> DataFrame:
    """Bulk NDJSON files under ``path`` in the shape of the bulk files table."""
    files = read_whole_files(spark, path)
    return files.select(F.xxhash64("path").alias("file_id"), "path", "content")
