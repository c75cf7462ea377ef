"""Landed feed pages: one row per poll with HTTP status and response body.

A successful body is a JSON object ``{"items": [item, ...], ...}``.  Items
are open objects: the seven post fields, counters and an optional
``image``.  Items are parsed as VARIANT so that any element (object, string,
number) survives with its JSON type, and one page's bad item never stops
the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.sources.topics import POST_FIELDS, is_json_object, keep_repeated_keys

PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

ITEMS_SCHEMA = "struct<items: array<variant>>"
REQUIRED_KEYS = [f for f in POST_FIELDS if f != "content"]


def page_items_array(body: Column) -> Column:
    """The ``items`` array of a body that is a JSON object; null otherwise."""
    return F.when(is_json_object(body), F.from_json(body, ITEMS_SCHEMA)["items"])


def page_items(pages: DataFrame) -> DataFrame:
    """One row per element of ``items`` on status-200 pages, with its 0-based index."""
    keep_repeated_keys(pages.sparkSession)
    ok = pages.filter(F.col("status") == 200)
    return ok.select("page_id", "fetched_at",
                     F.posexplode(page_items_array(F.col("body"))).alias("item_index", "item"))


def field(item: Column, name: str) -> Column:
    """A field of a JSON item: null when absent, a variant null when JSON null."""
    return F.try_variant_get(item, f"$.{name}", "variant")


def is_truthy(v: Column) -> Column:
    """JSON truthiness: non-empty string, non-zero number, true, non-empty list or object."""
    kind = F.schema_of_variant(v)
    text = v.cast("string")
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(False))
            .when(kind == "STRING", F.length(text) > 0)
            .when(kind == "BOOLEAN", text == "true")
            .when(kind.startswith("ARRAY"), F.to_json(v) != "[]")
            .when(kind.startswith("OBJECT"), F.to_json(v) != "{}")
            .otherwise(F.coalesce(F.try_variant_get(v, "$", "double") != 0, F.lit(True))))


def item_reject_reason(item: Column) -> Column:
    """The first reason an item cannot become a raw record, or null."""
    is_object = F.coalesce(F.schema_of_variant(item).startswith("OBJECT"), F.lit(False))
    content = field(item, "content")
    empty = (content.isNull() | F.is_variant_null(content)
             | (F.coalesce(F.schema_of_variant(content) == "STRING", F.lit(False))
                & (content.cast("string") == "")))
    missing = F.lit(False)
    for name in REQUIRED_KEYS:
        missing = missing | field(item, name).isNull()
    bad_id = F.coalesce(F.schema_of_variant(field(item, "id")) != "STRING", F.lit(True))
    return (F.when(~is_object, F.lit("not_object"))
            .when(empty, F.lit("empty_content"))
            .when(missing, F.lit("missing_field"))
            .when(bad_id, F.lit("bad_id")))


def item_text(item: Column, name: str) -> Column:
    """A field of a JSON item as text: strings unquoted, others as JSON, null for null."""
    v = field(item, name)
    return F.when(~F.is_variant_null(v), v.cast("string"))


def raw_payload(item: Column) -> Column:
    """The item as JSON object text, without ``image`` when it is truthy."""
    entries = F.try_variant_get(item, "$", "map<string, variant>")
    kept = F.map_filter(entries, lambda k, v: ~((k == "image") & is_truthy(v)))
    return F.to_json(kept)


# DuckDB statement prefix expanding successful pages into their items, with
# 0-based positions, used as an independent check.
FEED_ITEMS_SQL = """
WITH pages AS (
  SELECT page_id, fetched_at,
         CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS b
  FROM feed_pages
), listed AS (
  SELECT page_id, fetched_at, b, CAST(json_array_length(b, '$.items') AS BIGINT) AS n FROM pages
  WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.items') = 'ARRAY'
), elems AS (
  SELECT page_id, fetched_at, idx, json_extract(b, '$.items[' || idx || ']') AS item
  FROM (SELECT page_id, fetched_at, b, unnest(range(n)) AS idx FROM listed)
)
"""
