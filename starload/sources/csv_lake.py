"""A lake of headered CSV files: daily drops of the feeds, and extracts of other tables.

Layout: ``{lake}/{feed}/batch_date=YYYY-MM-DD/*.csv`` for drops and ``{lake}/{table}/*.csv`` for
extracts.  A drop may come in any number of files, and every file may order its columns in its own way
or hold more of them: its own header line says where each column is.  Fields don't hold line breaks.

Staging reads the raw text once, converts it to the declared types and keeps the result as Parquet::

    {stage}/{table}/[batch_date=B/]kind=cleaned     rows that can be loaded
    {stage}/{table}/[batch_date=B/]kind=quarantine  all others, with their raw text and a reason

The raw files are only read.  Staging a drop again replaces its earlier copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import spec
from starload.operators.relational import with_types
from starload.plans.payments import quarantine_reason
from starload.sources.tables import Sources

FEEDS = ("payment_feed", "rental_feed")


def csv_rows(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The rows of all CSV files under ``path``: ``columns`` as text, bound by each file's own header.

    An empty field is NULL.  ``raw_text`` holds the line, and ``fits`` says whether it has as
    many fields as its file's header.  Folders named ``key=value`` give further columns.
    """
    lines = spark.read.text(path).withColumn("_file", F.col("_metadata.file_path"))
    names = F.array(*[F.lit(c) for c in columns])
    titles = F.transform(F.split(F.regexp_replace("value", "[\"\ufeff\r]", ""), ","), F.trim)
    is_header = F.col("value").contains(columns[0]) & (F.size(F.array_except(names, titles)) == 0)
    headers = lines.where(is_header).select("_file", titles.alias("_titles")).distinct()
    widest = headers.agg(F.max(F.size("_titles"))).first()[0]
    if widest is None:
        raise ValueError(f"{path}: no file has a header with {columns}")

    # There is one header per file, so the headers go to the lines, which stay where they were read.
    # Lines of narrower files get empty fields at the end, so that one schema parses them all.
    schema = ", ".join(f"_f{i} string" for i in range(widest)) + ", _corrupt string"
    padded = F.concat("value", F.expr(f"repeat(',', {widest} - size(_titles))"))
    parsed = F.from_csv(padded, schema, {"columnNameOfCorruptRecord": "_corrupt", "escape": '"'})
    rows = (lines.where(~is_header & (F.trim("value") != "")).join(F.broadcast(headers), "_file", "left")
            .withColumn("_row", parsed).withColumn("_fields", F.array(*[f"_row._f{i}" for i in range(widest)])))

    def field(name: str) -> Column:
        at = F.array_position("_titles", name).cast("int") - 1
        return F.nullif(F.get("_fields", at), F.lit("")).alias(name)

    more = [c for c in lines.columns if c not in ("value", "_file")]
    fits = F.col("_titles").isNotNull() & F.col("_row._corrupt").isNull()
    return rows.select(*[field(c) for c in columns], *more, F.col("value").alias("raw_text"), fits.alias("fits"))


def stage_csv(spark: SparkSession, lake: str, stage: str, table: str) -> DataFrame:
    """Stage every drop (or the extract) of a table and return its cleaned rows.

    Rows are quarantined if they have too few or too many fields, or a value that isn't of its
    column's type, and payments also if they can't be loaded.  Whole keys may be written ``459.0``.
    """
    ddl = spec.SOURCE_DDL[table]
    columns = [c.split(" ")[0] for c in ddl.split(", ")]
    parts = ["batch_date"] if table in FEEDS else []
    rows = csv_rows(spark, f"{lake.rstrip('/')}/{table}", [c for c in columns if c not in parts])
    typed = with_types(rows, ddl).select(
        *[F.col(f"_c_{c}").alias(c) for c in columns], "raw_text",
        F.when(~F.col("fits"), "wrong_number_of_fields").when(F.col("_bad"), "bad_type").alias("reason"))
    if table == "payment_feed":
        typed = typed.withColumn("reason", F.coalesce("reason", quarantine_reason()))
    bad = F.col("reason").isNotNull()
    staged = typed.withColumns({"raw_text": F.when(bad, F.col("raw_text")),
                                "kind": F.when(bad, "quarantine").otherwise("cleaned")})
    path = f"{stage.rstrip('/')}/{table}"
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts, "kind").parquet(path))
    return read_staged_csv(spark, stage, table).select(*columns)


def read_staged_csv(spark: SparkSession, stage: str, table: str, kind: str = "cleaned") -> DataFrame:
    """Staged rows of all drops; quarantined ones have ``raw_text`` and ``reason``."""
    ddl = f"{spec.SOURCE_DDL[table]}, raw_text string, reason string, kind string"
    return spark.read.schema(ddl).parquet(f"{stage.rstrip('/')}/{table}").where(F.col("kind") == kind)


def staged_sources(spark: SparkSession, lake: str, stage: str, tables: list[str]) -> Sources:
    """Stage the tables of a CSV lake and give their cleaned rows as sources for the loads."""
    return Sources(spark, frames={t: stage_csv(spark, lake, stage, t) for t in tables})
