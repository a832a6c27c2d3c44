"""Reading the lake extracts: daily feeds and dated dimension snapshots.

A lake root holds one Parquet dataset per table, named ``{table}.parquet``.
Feeds carry a ``batch_date`` column (the day of the drop) and snapshots a
``snapshot_date`` column; when either is the directory partition column, the
filters below prune whole folders at the scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starload import spec


def read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A stored Parquet table; one that has not been written yet reads as empty."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)


def as_date(value: str | dt.date | None) -> dt.date | None:
    """Accept ``yyyy-mm-dd`` text or a date; the batch date is never read from the clock."""
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass
class Sources:
    """The source tables of one lake, read lazily with their declared schemas.

    Either give ``root`` (a folder or any Hadoop URI) or pass DataFrames in
    ``frames``; tests use the latter to feed hand-made rows.  With ``dated_stores`` the store
    dimension is loaded from the dated store extracts, not from the current one.
    """

    spark: SparkSession
    root: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)
    dated_stores: bool = False

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.root is None:
                raise KeyError(f"no source for table {name}")
            path = f"{self.root.rstrip('/')}/{name}.parquet"
            ddl = spec.SOURCE_DDL.get(name)
            reader = self.spark.read.schema(ddl) if ddl else self.spark.read
            self.frames[name] = reader.parquet(path)
        return self.frames[name]

    def with_table(self, name: str, df: DataFrame) -> "Sources":
        """A copy of these sources with one table replaced (for corrected feeds)."""
        frames = dict(self.frames)
        frames[name] = df
        return Sources(self.spark, self.root, frames, self.dated_stores)

    # Named accessors keep call sites readable.
    def payment_feed(self) -> DataFrame:
        return self.table("payment_feed")

    def rental_feed(self) -> DataFrame:
        return self.table("rental_feed")

    def renter(self) -> DataFrame:
        return self.table("renter")

    def film(self) -> DataFrame:
        return self.table("film")

    def film_category(self) -> DataFrame:
        return self.table("film_category")

    def category(self) -> DataFrame:
        return self.table("category")

    def film_language(self) -> DataFrame:
        return self.table("film_language")

    def inventory(self) -> DataFrame:
        return self.table("inventory")

    def staff(self) -> DataFrame:
        return self.table("staff")

    def store(self) -> DataFrame:
        return self.table("store")

    def store_snapshot(self) -> DataFrame:
        return self.table("store_snapshot")

    def address(self) -> DataFrame:
        return self.table("address")

    def city(self) -> DataFrame:
        return self.table("city")


def batch_scan(feed: DataFrame, batch_date, column: str = "batch_date") -> DataFrame:
    """One day's drop of a feed; the equality filter reaches the Parquet scan."""
    return feed.where(F.col(column) == F.lit(as_date(batch_date)))


def batches_upto(feed: DataFrame, batch_date, column: str = "batch_date") -> DataFrame:
    """Every drop of a feed up to and including ``batch_date``."""
    if batch_date is None:
        return feed
    return feed.where(F.col(column) <= F.lit(as_date(batch_date)))


def batches_between(feed: DataFrame, first, last, column: str = "batch_date") -> DataFrame:
    """Drops with ``first <= batch_date <= last``; either bound may be open."""
    cond: Column = F.lit(True)
    if first is not None:
        cond = cond & (F.col(column) >= F.lit(as_date(first)))
    if last is not None:
        cond = cond & (F.col(column) <= F.lit(as_date(last)))
    return feed.where(cond)


def snapshot_in_force(snapshots: DataFrame, as_of, column: str = "snapshot_date") -> DataFrame:
    """Rows of the newest snapshot dated on or before ``as_of``.

    The newest date is found with a window over the pruned scan rather than a
    driver-side lookup, so the job stays one lazy plan.  Empty when ``as_of``
    precedes every snapshot.
    """
    upto = snapshots.where(F.col(column) <= F.lit(as_date(as_of)))
    newest = upto.agg(F.max(column).alias("_newest"))
    return upto.join(newest, F.col(column) == F.col("_newest"), "left_semi")
