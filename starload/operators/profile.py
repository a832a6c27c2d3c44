"""Profiles of incoming data: missing values and row counts per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.missing import is_missing


def missing_profile(df: DataFrame, group_cols: list[str], columns: list[str] | None = None,
                    rules: tuple[str, ...] = ("exact", "contains")) -> DataFrame:
    """Missing-value counts per group and column under each rule.

    One aggregation computes every count for every column (map-side partial
    aggregation, one shuffle on the group columns), then ``stack`` turns
    the wide row into one row per column.  Columns with no missing value
    still get a row.
    """
    columns = columns or [c for c in df.columns if c not in group_cols]
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(columns):
        for rule in rules:
            aggs.append(F.count_if(is_missing(c, types[c], rule)).alias(f"_m{i}_{rule}"))
    wide = df.groupBy(*group_cols).agg(*aggs)
    pieces = []
    for i, c in enumerate(columns):
        pieces.append(F.struct(F.lit(c).alias("column_name"),
                               *[F.col(f"_m{i}_{rule}").alias(rule) for rule in rules]))
    long = wide.select(*group_cols, "n_rows", F.explode(F.array(*pieces)).alias("m"))
    return long.select(*group_cols, "m.column_name", "n_rows",
                       *[F.col(f"m.{rule}").alias(rule) for rule in rules])


def feed_counts(df: DataFrame, batch_col: str, id_col: str) -> DataFrame:
    """Rows, distinct ids, NULL ids and exact copies per batch.

    Exact copies are counted by grouping whole rows first (partial
    aggregation on every column), then rolling the groups up per batch.
    """
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_k"))
    per_batch = whole.groupBy(batch_col).agg(
        F.sum("_k").alias("n_rows"),
        F.sum(F.col("_k") - 1).alias("n_copies"),
        F.sum(F.when(F.col(id_col).isNull(), F.col("_k")).otherwise(0)).alias("n_null_ids"))
    ids = df.where(F.col(id_col).isNotNull()).groupBy(batch_col).agg(
        F.count_distinct(id_col).alias("n_ids"))
    out = per_batch.join(ids, batch_col, "left")
    return out.select(batch_col, F.col("n_rows").cast("bigint"),
                      F.coalesce("n_ids", F.lit(0)).cast("bigint").alias("n_ids"),
                      F.col("n_null_ids").cast("bigint"), F.col("n_copies").cast("bigint"))
