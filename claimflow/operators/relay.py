"""Result events: schemaless JSON objects relayed into the rating store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.json import is_json_object, parse_json, tag_numbers, untag_numbers
from claimflow.operators.articles import compute_once

DROPPED_KEYS = ("@version", "host")


def clean_events(messages: DataFrame, drop: tuple[str, ...] = DROPPED_KEYS) -> DataFrame:
    """Decode each value and remove the top-level ``drop`` keys.

    Nested keys of the same names stay; every other value keeps its type and
    nesting, and numbers keep every digit.  ``valid`` is false for values that are not JSON objects.
    """
    text = F.col("value").cast("string")
    staged = messages.select("partition", "offset", text.alias("_text"), parse_json(tag_numbers(text)).alias("_v"))
    valid = is_json_object(F.col("_text"), F.col("_v"))
    obj = F.try_variant_get(F.col("_v"), "$", "map<string,variant>")
    kept = F.map_filter(obj, lambda k, v: ~k.isin(*drop))
    return compute_once(
        staged,
        ("partition", "offset"),
        valid=valid,
        event=F.when(valid, untag_numbers(F.to_json(kept))),
        n_keys=F.when(valid, F.size(kept)).cast("int"),
    )
