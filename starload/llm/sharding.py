"""A two-pass external shuffle into shards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import work_dir

#: Buckets that one task shuffles.
BUCKETS = 4

def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = 16 << 20,
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row with its shard and place: ``document, size, shard, slot, grown_shard``.

    The first pass scatters rows by seeded hashes of their id: to the shard with the highest of
    the id's hashes with each shard number, then to one of the shard's buckets.  Buckets
    hold about ``bucket_bytes``.  The second pass draws a Fisher-Yates permutation of each
    bucket; buckets follow each other in the shard, and ``slot`` counts its rows from 0.

    Only id, seed and number of shards decide on the shard.  ``grown_shard`` is the row's
    shard once there is one more: its own or the new one.  ``size`` is the UTF-8 length of the text
    (0 for null) plus 16.  The same rows get the same order in each run; only rows equal in id and text may
    swap places.  Rows with equal ids, null included, share a bucket, so ids should be close to unique.
    """
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 16
    total = docs.select(F.sum(size)).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    rows = (docs.select(F.struct("*").alias("document"), size.alias("size"), F.col(id_column).alias("id"))
            .withColumn("best", F.expr(f"array_max(transform(sequence(0, {shards - 1}), i -> "
                                       f"struct(xxhash64({seed}, i, id) as draw, i as shard)))"))
            .withColumn("shard", F.col("best.shard"))
            .withColumn("grown_shard", F.expr(f"if(xxhash64({seed}, {shards}, id) > best.draw, {shards}, shard)"))
            .withColumn("bucket", F.expr(f"pmod(xxhash64(id, {seed}), {buckets})")))
    before = (rows.groupBy("shard", "bucket").count()
              .selectExpr("shard", "bucket", "sum(count) over (partition by shard order by bucket "
                          "rows unbounded preceding) - count as before"))
    # `shuffle` draws from one generator per partition, so buckets and their rows come in a fixed order.
    rows = rows.withColumn("nth", F.xxhash64("id", F.col("document")[text_column]))
    filled = (rows.repartition(max(1, shards * buckets // BUCKETS), "shard", "bucket").groupBy("shard", "bucket")
              .agg(F.collect_list(F.struct("nth", "document", "size", "grown_shard")).alias("rows")))
    in_order = "array_sort(rows, (a, b) -> if(a.nth < b.nth, -1, if(a.nth > b.nth, 1, 0)))"
    return (filled.join(before, ["shard", "bucket"]).sortWithinPartitions("shard", "bucket")
            .select("shard", "before", F.shuffle(F.expr(in_order), seed).alias("rows"))
            .select("shard", "before", F.posexplode("rows").alias("nth", "row"))
            .select("row.document", "row.size", "shard", (F.col("before") + F.col("nth")).alias("slot"),
                    "row.grown_shard"))


def write_shards(shuffled: DataFrame, path: str) -> DataFrame:
    """Write one folder per shard, ``shard=N``, its rows in order of ``slot``; returns what the files hold."""
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return shuffled.sparkSession.read.parquet(path)


def sharded_documents(spark, root: str) -> DataFrame:
    """Write all documents to 40 shards; returns shard and place of each, with size and checksum of its text."""
    shuffled = shuffle_into_shards(spark.read.parquet(f"{root}/documents.parquet"), shards=40)
    return write_shards(shuffled, work_dir(spark, "shards")).select(
        "document.doc_id", "size", F.crc32(F.coalesce("document.text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", "grown_shard")
