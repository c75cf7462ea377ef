"""Global shuffle of a corpus into shards of equal counts, in two passes.

The first pass scatters records uniformly into buckets that fit in memory, by
a seeded hash.  The second shuffles each bucket by Fisher-Yates.  Buckets laid
end to end are a random order of the whole corpus, which is cut into shards
whose counts differ by one at most.  Records move over the network once.

Both passes are built-in Spark.  The order within a bucket depends only on its
records and the seed, so a task that runs again gives the same places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.llm.columns import Carried
from tagstream.llm.scatter import scattered
from tagstream.session import ensure_checkpoint_dir

BUCKET_BYTES = 16 << 20
BUCKET_ROWS = 200_000
LAW = "rows"


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 17,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Add ``shard`` and ``slot``, a gapless position in the shard from 0, to every row.

    Buckets are sized by the bytes of ``text`` and by ``BUCKET_ROWS``.  Rows
    without text or id, and copies of a row, are dealt out like any other.  Columns must be of types
    that Spark can order.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    carried = Carried(docs)
    names = carried.rows.columns
    by = [names[docs.columns.index(name)] for name in ("doc_id", "text")]
    rows, held = carried.rows.agg(
        F.count("*"), F.coalesce(F.sum(F.octet_length(carried["text"])), F.lit(0))).first()
    buckets = max(held // bucket_bytes, rows // BUCKET_ROWS) + 1
    keyed = scattered(carried.rows, *by, seed=seed).withColumn(
        "bucket", F.pmod("key", F.lit(buckets)).cast("int"))

    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy("bucket").agg(F.count("*").alias("n")).select(
        F.col("bucket").alias("of"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    ).checkpoint()  # one row per bucket

    record = F.struct("key", *names)
    mixed = (keyed.repartitionById(buckets, F.col("bucket")).groupBy("bucket")
             .agg(F.sort_array(F.collect_list(record)).alias("records"))
             .select("bucket", F.posexplode(F.shuffle("records", seed)).alias("at", "record")))
    place = (F.col("first") + F.col("at")).alias("place")
    placed = mixed.join(F.broadcast(offsets), F.col("bucket") == F.col("of")).select(
        "record.*", place).withColumn("shard", F.expr(f"cast(place * {shards} div {rows} as int)"))
    return placed.select(*carried.columns(), "shard", F.expr(
        f"place - (shard * {rows}L + {shards - 1}) div {shards}").alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 17) -> None:
    """Write shuffled ``docs`` as Parquet, one folder per shard, each file in the order of slots."""
    shuffle_into_shards(docs, shards, seed).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document among 16 shards, with size and checksum of its text."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(docs, 16).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit(LAW).alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
