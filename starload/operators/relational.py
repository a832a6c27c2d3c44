"""Small relational building blocks used across the plans."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_rename(df: DataFrame, mapping: dict[str, str | Column]) -> DataFrame:
    """Select and alias: ``{new_name: old_name or Column}``."""
    return df.select(*[(F.col(old) if isinstance(old, str) else old).alias(new)
                       for new, old in mapping.items()])


def filter_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def drop_incomplete(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Rows with no NULL (or NaN) in the required columns (all columns by default)."""
    return df.na.drop("any", subset=required)


def stamp_batch(df: DataFrame, batch_date, column: str = "insert_date") -> DataFrame:
    return df.withColumn(column, F.lit(batch_date).cast("date"))


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return df.select(*columns).distinct() if columns else df.distinct()


def lookup_join(base: DataFrame, lookups: list[tuple[DataFrame, str | list[str]]],
                how: str = "inner") -> DataFrame:
    """Chain of equi-joins (``[(table, key), ...]``); Spark picks each strategy by size."""
    out = base
    for table, key in lookups:
        out = out.join(table, key, how)
    return out


def anti_join_key(incoming: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows whose key is absent from the target (only key columns are read)."""
    return incoming.join(target.select(*keys).distinct(), keys, "left_anti")


def anti_join_row(incoming: DataFrame, target: DataFrame, columns: list[str],
                  null_safe: bool = True) -> DataFrame:
    """Incoming rows matching no target row on every listed column.

    ``null_safe`` treats NULL as equal to NULL; with plain equality a row
    with a NULL never matches, the original job's rule.
    """
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in columns])
    cond = None
    for c in columns:
        term = (F.col(c).eqNullSafe(F.col(f"_t_{c}")) if null_safe
                else F.col(c) == F.col(f"_t_{c}"))
        cond = term if cond is None else cond & term
    return incoming.join(t, cond, "left_anti")


def stack_columns(inputs: list[tuple[DataFrame, list[str]]], name: str) -> DataFrame:
    """One column holding every listed column of every input (UNION ALL).

    Each input is scanned once: its columns are stacked with ``explode``.
    """
    out = None
    for df, columns in inputs:
        part = df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias(name))
        out = part if out is None else out.unionByName(part)
    return out


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names."""
    for view, df in tables.items():
        df.createOrReplaceTempView(view)
    return spark.sql(sql)


def cache_shared(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Prune to the needed columns, then persist an input used by several jobs.

    Pruning first matters: a cached relation keeps every column it was given.
    Spilling to disk keeps large inputs from failing for lack of memory.
    """
    pruned = df.select(*columns) if columns else df
    return pruned.persist(StorageLevel.MEMORY_AND_DISK)


def with_types(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """``df`` with a column ``_c_{name}`` of the target type for each field of ``schema``.

    ``_bad`` marks rows with a non-NULL value that does not convert; ``try_cast`` keeps ANSI
    mode's strictness without failing the job.  Integer columns accept a whole-number decimal such
    as ``1.0`` and refuse a fraction such as ``1.5``, which a plain cast would truncate; decimal
    columns refuse values with more places than the column has.
    """
    if isinstance(schema, str):
        schema = df.sparkSession.createDataFrame([], schema).schema
    converted = []
    failed = F.lit(False)
    for field in schema.fields:
        raw = F.col(field.name)
        if isinstance(field.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            wide = F.trim(raw.cast("string")).try_cast("decimal(38,10)")
            value = F.when(wide == F.floor(wide), wide.try_cast(field.dataType))
        elif isinstance(field.dataType, T.DecimalType):
            wide = F.trim(raw.cast("string")).try_cast("decimal(38,10)")
            value = raw.try_cast(field.dataType)
            value = F.when(wide == value, value)
        else:
            value = raw.try_cast(field.dataType)
        failed = failed | (raw.isNotNull() & value.isNull())
        converted.append(value.alias(f"_c_{field.name}"))
    return df.select("*", *converted, failed.alias("_bad"))


def conform_types(df: DataFrame, schema: T.StructType | str) -> tuple[DataFrame, DataFrame]:
    """(conformed rows, rejected raw rows) after converting to the target types (see `with_types`)."""
    if isinstance(schema, str):
        schema = df.sparkSession.createDataFrame([], schema).schema
    marked = with_types(df, schema)
    good = marked.where(~F.col("_bad")).select(
        *[F.col(f"_c_{f.name}").alias(f.name) for f in schema.fields])
    bad = marked.where(F.col("_bad")).select(*df.columns)
    return good, bad
