"""Integrity checks that return the offending rows instead of raising.

Parquet tables enforce no constraints, so key, reference, domain and range
rules run as jobs whose output is the list of violations (empty when clean).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


def key_text(df: DataFrame, name: str) -> Column:
    """A key part as text: ids in decimal digits, ``yyyy-mm-dd`` dates,
    ``yyyy-mm-dd hh:mm:ss`` timestamps, ``NULL`` for NULL."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.DateType):
        text = F.date_format(col, "yyyy-MM-dd")
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit("NULL"))


def check_primary_key(df: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """Key values with a NULL part or held by several rows.

    ``n_distinct`` counts distinct whole rows with that key, so 1 means exact
    copies and more means a real clash.  Partial aggregation runs before the
    shuffle, so a hot key costs one row per partition.
    """
    whole = F.struct(*[F.col(c) for c in df.columns])
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"),
                                    F.count_distinct(whole).alias("n_distinct"))
    bad = grouped.where(any_null | (F.col("n_rows") > 1))
    return bad.select(F.lit(table_name).alias("table_name"),
                      F.concat_ws("|", *[key_text(bad, k) for k in keys]).alias("key_value"),
                      "n_rows", "n_distinct")


def check_unique(df: DataFrame, value: Column, within: list[str], entity: str,
                 value_name: str = "value") -> DataFrame:
    """Values used by two or more distinct entities within each ``within`` group.

    NULL and empty values are ignored; exact copies count once because
    entities are counted distinctly.
    """
    v = df.select(*within, value.alias(value_name), entity).where(
        F.col(value_name).isNotNull() & (F.col(value_name) != "")).distinct()
    grouped = v.groupBy(*within, value_name).agg(
        F.count(F.lit(1)).alias("n_entities"), F.min(entity).alias(f"min_{entity}"))
    return grouped.where(F.col("n_entities") >= 2)


def check_foreign_key(child: DataFrame, parent: DataFrame, child_col: Column,
                      parent_col: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row."""
    keyed = child.withColumn("_ref", child_col).where(F.col("_ref").isNotNull())
    parents = parent.select(F.col(parent_col).alias("_ref")).distinct()
    return keyed.join(parents, "_ref", "left_anti")


def check_partition_range(df: DataFrame, ts_col: str,
                          ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Rows whose timestamp lies in no ``[from, to)`` range."""
    inside = F.lit(False)
    ts = F.col(ts_col)
    for lo, hi in ranges:
        inside = inside | ((ts >= F.lit(lo).cast("timestamp_ntz"))
                           & (ts < F.lit(hi).cast("timestamp_ntz")))
    return df.where(~inside)


def check_nonempty(outputs: dict[str, DataFrame], fail: bool = False) -> DataFrame:
    """Row count per named transform output, with ``ok`` when it has rows.

    Warns about empty outputs by default and raises when ``fail`` is set.
    The counts are computed in one job over the union of the outputs.
    """
    spark = next(iter(outputs.values())).sparkSession
    parts = [df.select(F.lit(name).alias("transform")) for name, df in outputs.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = {r["transform"]: r["n"] for r in
              union.groupBy("transform").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [(name, int(counts.get(name, 0)), counts.get(name, 0) > 0) for name in outputs]
    empty = [name for name, n, _ in rows if n == 0]
    if empty:
        message = "empty transform output: " + ", ".join(empty)
        if fail:
            raise RuntimeError(message)
        log.warning(message)
    return spark.createDataFrame(rows, "transform string, n_rows bigint, ok boolean")
