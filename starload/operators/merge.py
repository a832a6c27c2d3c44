"""Keyed tables maintained by merging updates, without a MERGE-capable table format."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.sources.tables import read_or_empty


class MergeTable:
    """A keyed table updated by merging, split into hash buckets.

    ``merge`` lists aggregate expressions that combine rows of one key; they
    must be associative, commutative and idempotent (max, min, ...), so the
    table's content does not depend on how updates are batched, on their
    order, or on an update being applied twice after a failure.  An update
    rewrites only the buckets its keys fall in.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, ddl: str,
                 merge: Callable[[], list[Column]], buckets: int | None = None):
        self.spark, self.path, self.key, self.ddl = spark, path, key, ddl
        self.merge, self.buckets = merge, buckets

    def read(self) -> DataFrame:
        return self._stored().drop("buckets")

    def _stored(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, self.ddl + ", buckets int, bucket int")

    def _n_buckets(self, stored: DataFrame) -> int:
        """The count the table was first written with, which each row carries.

        A new table gets as many buckets as shuffle partitions, which a cluster
        sizes to its data, unless a count was given.
        """
        row = stored.select("buckets").first()
        return row["buckets"] if row else self.buckets or int(
            self.spark.conf.get("spark.sql.shuffle.partitions", "200"))

    def replace(self, rows: DataFrame) -> None:
        """Replace the whole table by ``rows``, merged by key."""
        n = self._n_buckets(self._stored())
        self._write(self._merged(self._in_buckets(rows, n), n), "static")

    def _in_buckets(self, rows: DataFrame, n: int) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64(F.col(self.key)), F.lit(n)).cast("int"))

    def _merged(self, rows: DataFrame, n: int) -> DataFrame:
        """One row per key.  A single shuffle, by bucket, serves the merge and the write."""
        return (rows.repartition("bucket").groupBy("bucket", self.key).agg(*self.merge())
                .withColumn("buckets", F.lit(n)))

    def _write(self, merged: DataFrame, mode: str) -> None:
        """Write merged rows; each bucket is in one task, which keeps its folder to one file."""
        (merged.write.mode("overwrite").option("partitionOverwriteMode", mode)
         .partitionBy("bucket").parquet(self.path))

    def upsert(self, updates: DataFrame) -> None:
        """Merge ``updates``, which may hold a key more than once."""
        stored = self._stored()
        n = self._n_buckets(stored)
        updates = self._in_buckets(updates, n)
        touched = [r["bucket"] for r in updates.select("bucket").distinct().collect()]
        if not touched:
            return
        # The buckets are read and rewritten by one job, so the merged rows are stored first.
        rows = stored.drop("buckets").where(F.col("bucket").isin(touched)).unionByName(updates)
        self._write(self._merged(rows, n).checkpoint(eager=True), "dynamic")
