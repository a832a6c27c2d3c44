"""The analysts' mart: published versions of the warehouse's facts and dimensions.

Layout under a mart root::

    {root}/publication={id}/table_name={t}/insert_date=D/   rows of one batch, never changed again
    {root}/_manifests/manifest={id}/                         where each table's batches lie
    {root}/_versions/                                        one row per version, naming its manifest

A publication copies only the batches that are new or were loaded again; its manifest lists these
and the folders of all others.  The version's row is written last and in one file, so readers see a whole
version or the one before, and earlier versions stay readable.

The sales summary gives each sale the customer, film and store version in force on its payment day.  A
sale is *settled* once the warehouse held all three when it was loaded: later batches can't change them.
Settled sales are summed once per batch.  The others are kept as rows, and each
publication looks their versions up anew.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import spec
from starload.plans.customers import SCD2_REBUILD_FROM_SNAPSHOTS_SQL
from starload.plans.facts import REBUILD_FACT_SALE_SQL
from starload.plans.films import FILM_VERSIONS_SQL
from starload.plans.star import attach_version, version_lookup_sql
from starload.plans.stores import DIM_STORE_HISTORY_SQL
from starload.plans.warehouse import LOG_TABLE, Warehouse, day_range, load_range
from starload.sources.tables import Sources, as_date, read_or_empty

VERSIONS_DDL = "number int, version date, manifest string"
MANIFEST_DDL = "table_name string, insert_date date, publication string"

SUMMARY_KEYS = ["year", "month", "store_country", "store_city", "customer_country", "category", "rating"]
_KEYS_DDL = ("year int, month int, store_country string, store_city string, customer_country string, "
             "category string, rating string, n_sales bigint, revenue decimal(20,2)")
#: Sums of settled sales, the sales that aren't, and the whole summary.
SETTLED, OPEN, SUMMARY = "settled_sales", "open_sales", "sales_summary"
MART_DDL = spec.WAREHOUSE_DDL | {
    SETTLED: f"{_KEYS_DDL}, insert_date date", SUMMARY: f"{_KEYS_DDL}, insert_date date",
    OPEN: spec.WAREHOUSE_DDL["fact_sale"]}


def sales_with_versions(facts: DataFrame, customers: DataFrame, films: DataFrame, stores: DataFrame) -> DataFrame:
    """Facts with the summary's attributes and ``settled``; NULL attributes where there is no version."""
    day = F.to_date("payment_date")
    settled = day <= F.col("insert_date")
    for prefix, versions, key, attrs in (("customer_", customers, "customer_id", ["country"]),
                                         ("film_", films, "film_id", ["category", "rating"]),
                                         ("store_", stores, "store_id", ["country", "city"])):
        dated = versions.withColumn("from", F.col("insert_date"))
        facts = attach_version(facts, dated, key, ["from", *attrs], day, prefix)
        settled = settled & F.coalesce(F.col(f"{prefix}from") <= F.col("insert_date"), F.lit(False))
    return (facts.withColumns({"year": F.year("payment_date"), "month": F.month("payment_date"),
                               "rating": F.upper(F.trim("film_rating")), "settled": settled})
            .withColumnRenamed("film_category", "category"))


def _sums(sales: DataFrame, *keys: str) -> DataFrame:
    return sales.groupBy(*keys, *SUMMARY_KEYS).agg(
        F.count("*").alias("n_sales"), F.sum("sale_amount").cast("decimal(20,2)").alias("revenue"))


@dataclass
class Mart:
    """Versions of the warehouse's star for analysts, under one root folder."""

    spark: SparkSession
    root: str

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _version(self, version=None):
        """The newest publication of a version, or of the latest one."""
        found = read_or_empty(self.spark, self._path("_versions"), VERSIONS_DDL)
        if version is not None:
            found = found.where(F.col("version") == F.lit(as_date(version)))
        return found.orderBy(F.desc("number")).first()

    def current_version(self) -> dt.date | None:
        current = self._version()
        return current["version"] if current else None

    def versions(self) -> DataFrame:
        """The newest publication of every version: ``version, manifest``."""
        found = read_or_empty(self.spark, self._path("_versions"), VERSIONS_DDL)
        return found.groupBy("version").agg(F.max_by("manifest", "number").alias("manifest"))

    def _folders(self, version) -> dict[tuple[str, dt.date], str]:
        """The publication that holds each table's batches; one entry per table and day."""
        if version is None:
            return {}
        rows = (self.spark.read.schema(MANIFEST_DDL)
                .parquet(self._path(f"_manifests/manifest={version['manifest']}"))
                .where(F.col("insert_date") <= F.lit(version["version"])))
        return {(r["table_name"], r["insert_date"]): r["publication"] for r in rows.collect()}

    def _read(self, table: str, folders: dict[tuple[str, dt.date], str]) -> DataFrame:
        ddl = MART_DDL[table]
        paths = [self._path(f"publication={p}/table_name={t}/insert_date={d}")
                 for (t, d), p in sorted(folders.items()) if t == table]
        if not paths:
            return self.spark.createDataFrame([], ddl)
        columns = [c.split(" ")[0] for c in ddl.split(", ")]
        return (self.spark.read.schema(ddl).option("basePath", self.root).parquet(*paths).select(*columns))

    def read(self, table: str = "fact_sale", version=None) -> DataFrame:
        """A table as a version shows it; empty before the first publication."""
        return self._read(table, self._folders(self._version(version)))

    def stored_paths(self, table: str) -> list[str]:
        """The folders in which any publication keeps batches of a table."""
        found = read_or_empty(self.spark, self._path("_manifests"), MANIFEST_DDL).where(F.col("table_name") == table)
        return [self._path(f"publication={r[0]}/table_name={table}")
                for r in found.select("publication").distinct().collect()]

    def sales_summary(self) -> DataFrame:
        """The stored summary of the current version."""
        return self.read(SUMMARY).drop("insert_date")

    def publish(self, wh: Warehouse, last, first=None) -> None:
        """Publish a version for each day from ``first`` (default: ``last`` alone) to ``last``.

        Batches from ``first`` on count as loaded again; of earlier ones only those that the mart lacks are
        copied.  Only batches in the warehouse's log are published.  The summary belongs to the last version.
        """
        last = as_date(last)
        first = as_date(first) or last
        folders = {k: p for k, p in self._folders(self._version()).items() if k[1] < first and k[0] != SUMMARY}
        log = (wh.read(LOG_TABLE).where(F.col("batch_date") <= F.lit(last)).where("rows_written > 0")
               .select("table_name", "batch_date").collect())
        new = uuid.uuid4().hex
        written: dict[str, list[dt.date]] = {t: [] for t in spec.WAREHOUSE_TABLES}
        for table, day in log:
            if (table, day) not in folders:
                written[table].append(day)
                folders[table, day] = new
        for table, days in written.items():
            if days:
                self._write(wh.read(table, upto=last).where(F.col("insert_date").isin(days)), new, table)
        self._summarise(folders, new, written["fact_sale"], last)

        manifest = self.spark.createDataFrame([(t, d, p) for (t, d), p in folders.items()], MANIFEST_DDL)
        manifest.coalesce(1).write.parquet(self._path(f"_manifests/manifest={new}"))
        current = self._version()
        number = current["number"] + 1 if current else 1
        rows = [(number + i, day, new) for i, day in enumerate(day_range(first, last))]
        self.spark.createDataFrame(rows, VERSIONS_DDL).coalesce(1).write.mode("append").parquet(
            self._path("_versions"))

    def _write(self, rows: DataFrame, publication: str, table: str) -> None:
        """Write batches of a table; small ones get one file, large ones several."""
        (rows.hint("rebalance", "insert_date").write.partitionBy("insert_date")
         .parquet(self._path(f"publication={publication}/table_name={table}")))

    def _summarise(self, folders: dict, new: str, days: list[dt.date], last: dt.date) -> None:
        """Sum the settled sales of the given batches, keep their open ones, and store the whole summary."""
        dims = [self._read(t, folders) for t in ("dim_customer", "dim_film", "dim_store")]
        if days:
            copied = {k: p for k, p in folders.items() if k[0] == "fact_sale" and k[1] in days}
            sales = sales_with_versions(self._read("fact_sale", copied), *dims)
            self._write(_sums(sales.where("settled"), "insert_date"), new, SETTLED)
            self._write(sales.where("not settled").select(*spec.FACT_COLUMNS), new, OPEN)
            for table in (SETTLED, OPEN):
                found = (self.spark.read.schema(MART_DDL[table])
                         .parquet(self._path(f"publication={new}/table_name={table}")))
                folders |= {(table, r[0]): new for r in found.select("insert_date").distinct().collect()}
        looked_up = _sums(sales_with_versions(self._read(OPEN, folders), *dims))
        whole = self._read(SETTLED, folders).drop("insert_date").unionByName(looked_up).groupBy(*SUMMARY_KEYS).agg(
            F.sum("n_sales").alias("n_sales"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
        self._write(whole.withColumn("insert_date", F.lit(last)), new, SUMMARY)
        folders[SUMMARY, last] = new


def run_and_publish(wh: Warehouse, mart: Mart, src: Sources, first, last) -> None:
    """Load batches ``first..last`` and publish a version for each once they all succeeded.

    If any write fails the exception propagates before publication, so the
    mart keeps its previous version.
    """
    load_range(wh, src, first, last)
    mart.publish(wh, last, first)


def sales_as_published(mart: Mart) -> DataFrame:
    """Sales by customer country and month as every version shows them.

    A sale counts from the version that first holds it.  Its country is NULL until a version
    holds the customer.  Versions of one publication share their stored batches, so they are computed
    together: sales are summed by the days on which they appear or get their country, and each such sum
    counts in all later versions.
    """
    reports = []
    by_manifest: dict[str, list[dt.date]] = {}
    for row in mart.versions().collect():
        by_manifest.setdefault(row["manifest"], []).append(row["version"])
    for days in by_manifest.values():
        facts, customers = (mart.read(t, max(days)) for t in ("fact_sale", "dim_customer"))
        sales = attach_version(facts, customers.withColumn("from", F.col("insert_date")), "customer_id",
                               ["from", "country"], F.to_date("payment_date"))
        steps = F.expr("""if(from <= insert_date, array(struct(insert_date as day, country, 1 as sign)),
            if(from is null, array(struct(insert_date as day, cast(null as string) as country, 1 as sign)),
               array(struct(insert_date as day, cast(null as string) as country, 1 as sign),
                     struct(from as day, cast(null as string) as country, -1 as sign),
                     struct(from as day, country, 1 as sign))))""")
        changes = (sales.select(F.year("payment_date").alias("year"), F.month("payment_date").alias("month"),
                                "sale_amount", F.explode(steps).alias("s"))
                   .groupBy("s.day", "s.country", "year", "month")
                   .agg(F.sum(F.col("s.sign")).alias("n_sales"),
                        F.sum(F.col("s.sign") * F.col("sale_amount")).alias("revenue")))
        versions = F.array(*[F.lit(d) for d in sorted(days)])
        later = F.filter(versions, lambda v: v >= F.col("day"))
        reports.append(changes.withColumn("version_date", F.explode(later))
                       .groupBy("version_date", "country", "year", "month")
                       .agg(F.sum("n_sales").alias("n_sales"),
                            F.sum("revenue").cast("decimal(20,2)").alias("revenue")).where("n_sales > 0"))
    if not reports:
        return mart.spark.createDataFrame([], "version_date date, country string, year int, month int, "
                                              "n_sales bigint, revenue decimal(20,2)")
    out = reports[0]
    for more in reports[1:]:
        out = out.unionByName(more)
    return out


# Reference SQL (DuckDB dialect): every sale with the versions in force on its payment day.

_STORE_VERSIONS_SQL = f"SELECT *, valid_from AS insert_date FROM ({DIM_STORE_HISTORY_SQL}) h"

MART_SALES_SUMMARY_SQL = f"""
WITH f AS ({REBUILD_FACT_SALE_SQL})
SELECT CAST(year(f.payment_date) AS INTEGER) AS year, CAST(month(f.payment_date) AS INTEGER) AS month,
       sv.country AS store_country, sv.city AS store_city, cv.country AS customer_country, fv.category,
       upper(trim(fv.rating)) AS rating, count(*) AS n_sales,
       CAST(sum(f.sale_amount) AS DECIMAL(20,2)) AS revenue
FROM f
{version_lookup_sql("sv", _STORE_VERSIONS_SQL, "store_id", "country, city")}
{version_lookup_sql("cv", SCD2_REBUILD_FROM_SNAPSHOTS_SQL, "customer_id", "country")}
{version_lookup_sql("fv", FILM_VERSIONS_SQL, "film_id", "category, rating")}
GROUP BY ALL
"""

SALES_AS_PUBLISHED_SQL = f"""
WITH f AS ({REBUILD_FACT_SALE_SQL}), c AS ({SCD2_REBUILD_FROM_SNAPSHOTS_SQL}),
b AS (SELECT CAST(unnest(generate_series(DATE '2026-03-01', DATE '2026-04-11', INTERVAL 1 DAY)) AS DATE)
      AS version_date),
v AS (SELECT f.*, x.insert_date AS version_from, x.country FROM f LEFT JOIN LATERAL (
    SELECT insert_date, country FROM c WHERE c.customer_id = f.customer_id
    ORDER BY (insert_date <= CAST(f.payment_date AS DATE)) DESC,
             CASE WHEN insert_date <= CAST(f.payment_date AS DATE) THEN insert_date END DESC,
             insert_date LIMIT 1) x ON TRUE)
SELECT version_date, CASE WHEN version_from <= version_date THEN country END AS country,
       CAST(year(payment_date) AS INTEGER) AS year, CAST(month(payment_date) AS INTEGER) AS month,
       count(*) AS n_sales, CAST(sum(sale_amount) AS DECIMAL(20,2)) AS revenue
FROM b JOIN v ON v.insert_date <= version_date
GROUP BY ALL
"""
