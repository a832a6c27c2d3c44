"""File sources and sinks: headered CSV drops, staged copies and laid-out Parquet."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.relational import conform_types

log = logging.getLogger(__name__)


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV with types inferred (an extra pass over the file; for profiling)."""
    return spark.read.csv(path, header=True, inferSchema=True)


def csv_scan_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A headered CSV read as text and bound to ``columns`` by header name.

    Binding by name rather than position keeps a reordered export correct;
    every value stays text until ``conform_types`` converts it.
    """
    raw = spark.read.csv(path, header=True, inferSchema=False, enforceSchema=False)
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"{path}: header lacks {missing}")
    return raw.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns])


def csv_scan_typed(spark: SparkSession, path: str, ddl: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejected raw rows) of a headered CSV bound by header name.

    Values are read as text, then converted with ``conform_types``: a value
    that does not fit its declared type rejects the row instead of silently
    becoming NULL, and an integer key written ``1.0`` is accepted as 1.
    """
    schema = spark.createDataFrame([], ddl).schema
    text = csv_scan_text(spark, path, [f.name for f in schema.fields])
    return conform_types(text, schema)


def csv_stage_write(df: DataFrame, root: str, table: str, batch_date) -> str:
    """Write a headered staged copy ``{root}/{table}_cleaned/batch_date=B``.

    The staged copy replaces any earlier copy of that batch (a real overwrite),
    and the name comes from the table, never from the source file name.
    """
    path = f"{root.rstrip('/')}/{table}_cleaned/batch_date={batch_date}"
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def write_if_nonempty(df: DataFrame, write) -> bool:
    """Call ``write(df)`` unless ``df`` has no rows; says which happened.

    Emptiness is decided by reading at most one row.
    """
    if df.isEmpty():
        log.info("nothing to write")
        return False
    write(df)
    return True


def clustered_write(df: DataFrame, path: str, cluster_by: list[str],
                    partitions: int | None = None, partition_by: list[str] | None = None
                    ) -> None:
    """Write Parquet range-partitioned and sorted on ``cluster_by``.

    Files then cover narrow key ranges, so Parquet min/max statistics let a
    lookup on those columns skip most files and row groups (the role indexes
    play in a database).
    """
    laid = (df.repartitionByRange(partitions, *cluster_by) if partitions
            else df.repartitionByRange(*cluster_by))
    writer = laid.sortWithinPartitions(*cluster_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def preview(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in key order: a top-k, not a full sort."""
    return df.orderBy(*order_by).limit(n)
