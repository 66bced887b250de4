"""Batch readers for the raw input tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder.  Schemas are declared, never inferred, so a drifted file fails fast
instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Broker metadata plus the raw key and value of one delivered message.
MESSAGE_SCHEMA = (
    "offset bigint, partition int, topic string, timestamp timestamp, "
    "timestampType int, key binary, value binary"
)

SCHEMAS = {
    "article_messages": MESSAGE_SCHEMA,
    "relay_messages": MESSAGE_SCHEMA,
    "headline_requests": "request_id bigint, kind string, title string, submitted_at timestamp",
    "claim_responses": (
        "response_id bigint, query string, fetched_at timestamp, http_status int, body string"
    ),
    "index_exports": "export_id bigint, index_name string, exported_at timestamp, body string",
    "bulk_files": "file_id bigint, path string, content string",
    "article_labels": (
        "label_id bigint, title string, label double, annotator string, labelled_at timestamp"
    ),
    "recorded_replies": (
        "reply_id bigint, query string, recorded_at timestamp, elapsed_ms int, http_status int, body string"
    ),
    "lemma_forms": "form string, lemma string",
}


def spread(df: DataFrame, keys: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Spread rows over all task slots when the input has fewer partitions.

    A small table stored as one or two row groups scans as one or two tasks;
    per-row text work would then use one or two cores.  Rows are
    hash-partitioned on their identity columns (no sort, same placement on
    a retry).  Large inputs already have many partitions and pass unchanged.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots, *keys)
    return df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
