"""Decoding topic messages.

Topics hold ``(key, value)`` byte pairs plus Kafka metadata.  The enriched
topic's value is a JSON post: seven text fields and a ``hashtags`` array.
The raw topic's value carries the same seven fields and ``raw-data``, the
whole feed item.  Values may be truncated, invalid, of another producer or
not objects at all; such messages are marked ``malformed`` instead of
failing the job.

Decoding is one strict JVM-side JSON pass per message, which tells a JSON
object from anything else and extracts the fields under one fixed schema.  A field holding a
number, boolean, list or object decodes to its JSON text; ``hashtags`` that
is not an array of strings decodes to null.  The optimizer prunes the
``from_json`` schema down to the fields a query uses.

The decoded record comes out of a one-row generator (``inline`` over a
one-element array).  Filters cannot be pushed below a generator, so the
JSON is parsed once per message; as a plain projection the optimizer would
copy the parsing into every pushed-down filter (about twice the CPU on a
million messages).  It also keeps the parsing above any exchange that
spreads a small input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.sources.tables import read_table


# The seven post fields, in record order.
POST_FIELDS = ["id", "content", "sendTime", "sendTimePersian", "senderName",
               "senderUsername", "type"]

POST_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in POST_FIELDS]
    + [T.StructField("hashtags", T.ArrayType(T.StringType()))]
)

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp"]


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _with_mark(text: Column, mark: Column) -> Column:
    """The text as first element of an array, and an object with the mark as second.

    A text that holds more or less than one JSON value does not leave the mark
    in second place of two.
    """
    return F.concat(F.lit("["), text, F.lit(',{"__mark":'), mark, F.lit("}]"))


def json_object(text: Column) -> Column:
    """The fields of a text that is exactly one JSON object, as a map of texts; null otherwise."""
    mark = F.xxhash64(text).cast("string")
    both = F.from_json(_with_mark(text, mark), "array<map<string,string>>", STRICT_JSON)
    return F.when(F.is_valid_utf8(text) & (F.size(both) == 2) & (both[1]["__mark"] == mark), both[0])


def is_json_object(text: Column) -> Column:
    """True when the text is valid UTF-8 holding one JSON object; false otherwise."""
    return json_object(text).isNotNull()


def keep_repeated_keys(spark: SparkSession) -> None:
    """Let the session's VARIANT parser take objects that repeat a key, with the last value.

    By default such an object makes the whole text around it null.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def decoded_once(*columns: Column) -> Column:
    """Evaluate columns once per row, as a generator the optimizer keeps in place."""
    return F.inline(F.array(F.struct(*columns)))


def post_schema(fields: Sequence[str] | None = None) -> T.StructType:
    """The post schema, or only the named fields of it (in record order)."""
    if fields is None:
        return POST_SCHEMA
    unknown = set(fields) - set(POST_SCHEMA.fieldNames())
    if unknown:
        raise ValueError(f"not post fields: {sorted(unknown)}")
    return T.StructType([f for f in POST_SCHEMA.fields if f.name in fields])


def decode_enriched(topic: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """One row per message: metadata, key text, the post fields and ``malformed``.

    Post columns are null when the value is not a JSON object.  ``fields``
    limits decoding to the fields a job uses; the parser then skips the
    others instead of converting them (the optimizer cannot prune a schema
    inside the generator).
    """
    schema = post_schema(fields)
    marked = T.ArrayType(T.StructType([*schema.fields, T.StructField("__mark", T.LongType())]))
    text = F.col("value").cast("string")
    mark = F.xxhash64(text)
    decoded = topic.select(
        *MESSAGE_COLUMNS,
        F.col("key").cast("string").alias("key"),
        decoded_once(F.when(F.is_valid_utf8(text), mark).alias("_mark"),
                     F.from_json(_with_mark(text, mark), marked, STRICT_JSON).alias("_both")),
    )
    is_post = F.coalesce((F.size("_both") == 2) & (F.get("_both", F.lit(1))["__mark"] == F.col("_mark"))
                         & F.get("_both", F.lit(0)).isNotNull(), F.lit(False))
    post_cols = [F.when(is_post, F.get("_both", F.lit(0))[f.name]).alias(f.name)
                 for f in schema.fields]
    return decoded.select(*MESSAGE_COLUMNS, "key", *post_cols, (~is_post).alias("malformed"))


def posts_table_setting(base_dir: str) -> str:
    """The session setting that names a folder's materialized posts table.

    When set, batch reports over the folder read the table instead of decoding the topic.
    """
    return f"tagstream.postsTable.{base_dir.rstrip('/')}"


def posts_source(spark: SparkSession, base_dir: str,
                 fields: Sequence[str] | None = None) -> DataFrame:
    """Decodable enriched posts for a batch report, decoding only ``fields``.

    Reads the folder's materialized posts table when the session names one
    (see :func:`posts_table_setting`), so many reports share one decoding
    pass; otherwise decodes the landed enriched topic.
    """
    table = spark.conf.get(posts_table_setting(base_dir), None)
    if table:
        names = [f.name for f in post_schema(fields).fields]
        return spark.read.parquet(table).select(*MESSAGE_COLUMNS, "key", *names)
    return enriched_posts(read_table(spark, base_dir, "enriched_topic"), fields)


def enriched_posts(topic: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """The decodable messages of the enriched topic, one row per message.

    Repeated messages stay: each copy counts again downstream.
    """
    return decode_enriched(topic, fields).filter(~F.col("malformed")).drop("malformed")



# DuckDB statement prefix decoding the enriched topic the same way, used as an
# independent check: one row per message whose value is a JSON object.
ENRICHED_POSTS_SQL = r"""
WITH msg AS (
  SELECT "partition", "offset", "timestamp", key,
         CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS j
  FROM enriched_topic
), posts AS (
  SELECT "partition", "offset", "timestamp",
    json_extract_string(j, '$.id') AS id,
    json_extract_string(j, '$.content') AS content,
    json_extract_string(j, '$.sendTime') AS sendTime,
    json_extract_string(j, '$.sendTimePersian') AS sendTimePersian,
    json_extract_string(j, '$.senderName') AS senderName,
    json_extract_string(j, '$.senderUsername') AS senderUsername,
    json_extract_string(j, '$.type') AS type,
    CASE WHEN json_type(j, '$.hashtags') = 'ARRAY'
         THEN json_extract_string(j, '$.hashtags[*]') END AS hashtags
  FROM msg
  WHERE json_type(j) = 'OBJECT'
), timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(sendTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})')
         THEN try_strptime(regexp_replace(sendTime, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
    END AS event_time
  FROM posts
)
"""


def to_topic_messages(records: DataFrame, fields: list[str]) -> DataFrame:
    """Records as keyed topic messages: key = UTF-8 id, value = JSON of ``fields``.

    Null fields are written as JSON null, so consumers see every key.
    """
    value = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    return records.select(F.col("id").cast("binary").alias("key"),
                          value.cast("binary").alias("value"))
