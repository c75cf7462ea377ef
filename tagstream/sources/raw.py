"""Decoding raw topic messages and checking them before enrichment.

A raw message is good when its value is a JSON object that has the key
``raw-data`` and whose ``id`` and ``content`` are JSON strings.  The JSON
types come from one ``from_json`` pass with VARIANT fields, so numbers,
booleans and nulls are told apart from strings without a Python UDF; the
text columns are the variants cast to text (a number gives its JSON text).
The parse runs once per message (see :func:`tagstream.sources.topics.decoded_once`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.sources.topics import POST_FIELDS, decoded_once, json_object, keep_repeated_keys

RAW_DATA_KEY = "raw-data"


def variant_text(v: Column) -> Column:
    """A JSON value as text: strings unquoted, null as null, others as JSON."""
    return F.when(~F.is_variant_null(v), v.cast("string"))


def json_kind(v: Column) -> Column:
    """``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID`` (JSON null) or null (absent)."""
    return F.schema_of_variant(v)


def raw_reject_reason(obj: Column, keys: Column, id_kind: Column, content_kind: Column) -> Column:
    """The first reason a raw message cannot be enriched, or null when it can."""
    return (F.when(~obj, F.lit("invalid_json"))
            .when(~F.array_contains(keys, F.lit(RAW_DATA_KEY)), F.lit("no_raw_data"))
            .when(F.coalesce(content_kind != "STRING", F.lit(True)), F.lit("bad_content"))
            .when(F.coalesce(id_kind != "STRING", F.lit(True)), F.lit("bad_id")))


def decode_raw(topic: DataFrame, fields: Sequence[str] = tuple(POST_FIELDS)) -> DataFrame:
    """Raw messages with key and value text, post fields as text and ``reason``.

    ``fields`` limits the text columns to those a job uses; ``id`` and
    ``content`` are always parsed, as the reason depends on them.
    """
    wanted = [f for f in POST_FIELDS if f in fields or f in ("id", "content")]
    keep_repeated_keys(topic.sparkSession)
    schema = ", ".join(f"`{name}` variant" for name in wanted)
    text = F.col("value").cast("string")
    parsed = topic.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"), text.alias("value"),
        decoded_once(F.map_keys(json_object(text)).alias("_keys"),
                     F.from_json(text, schema).alias("_v")))
    parsed = parsed.withColumn("_object", F.coalesce(
        F.col("_keys").isNotNull() & F.is_valid_utf8("value"), F.lit(False)))
    fields = [variant_text(F.col(f"_v.`{name}`")).alias(name)
              for name in POST_FIELDS if name in fields]
    reason = raw_reject_reason(F.col("_object"), F.col("_keys"),
                               json_kind(F.col("_v.id")), json_kind(F.col("_v.content")))
    return parsed.select("topic", "partition", "offset", "timestamp", "key", "value",
                         *fields, reason.alias("reason"))


def good_raw_records(topic: DataFrame, fields: Sequence[str] = tuple(POST_FIELDS)) -> DataFrame:
    """Raw messages the enrich job accepts, with their fields as text."""
    return decode_raw(topic, fields).filter(F.col("reason").isNull()).drop("reason")


def payload_field(value: Column, name: str) -> Column:
    """A field of the ``raw-data`` object in a message's text, as a VARIANT; null if there is none."""
    return F.from_json(value, f"struct<`{RAW_DATA_KEY}`: struct<`{name}`: variant>>")[RAW_DATA_KEY][name]


def payload_fields(value: Column, names: Sequence[str]) -> Column:
    """Fields of the ``raw-data`` object in a message's text, as a struct of VARIANTs, in one parse."""
    fields = ", ".join(f"`{name}`: variant" for name in names)
    return F.from_json(value, f"struct<`{RAW_DATA_KEY}`: struct<{fields}>>")[RAW_DATA_KEY]


# DuckDB statement prefix classifying raw-topic messages the same way, used
# as an independent check: one row per message with its reason (null when good).
RAW_MESSAGES_SQL = r"""
WITH msg AS (
  SELECT "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS value,
         CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS j
  FROM raw_topic
), checked AS (
  SELECT *,
    CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'invalid_json'
         WHEN NOT list_contains(json_keys(j), 'raw-data') THEN 'no_raw_data'
         WHEN json_type(j, '$.content') IS DISTINCT FROM 'VARCHAR' THEN 'bad_content'
         WHEN json_type(j, '$.id') IS DISTINCT FROM 'VARCHAR' THEN 'bad_id'
    END AS reason
  FROM msg
)
"""
