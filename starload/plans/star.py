"""Ad hoc star queries: facts summed by attributes of the version in force."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.asof import interval_join, version_intervals
from starload.plans.customers import SCD2_REBUILD_FROM_SNAPSHOTS_SQL
from starload.plans.facts import REBUILD_FACT_SALE_SQL
from starload.plans.films import FILM_VERSIONS_SQL


def attach_version(facts: DataFrame, versions: DataFrame, key: str, attrs: list[str],
                   at: Column, prefix: str = "") -> DataFrame:
    """Join each fact to the version of ``key`` in force at ``at``.

    A fact earlier than the key's first version takes that version, and no
    fact is repeated however many versions its key has.
    """
    iv = version_intervals(versions.select(key, *attrs, "insert_date"), [key], "insert_date",
                           open_past=True)
    iv = iv.select(key, "_from", "_to", *[F.col(a).alias(f"{prefix}{a}") for a in attrs])
    return interval_join(facts, iv, [key], at, "left")


def facts_with_film_version(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Each sale with the film's rating, rate and category in force on the payment day.

    A sale of a film that the dimension never held stays, without a version.
    """
    dated = versions.withColumn("version_from", F.col("insert_date"))
    attrs = ["version_from", "rating", "rental_rate", "category"]
    return attach_version(facts.select("payment_id", "film_id", "payment_date", "sale_amount"),
                          dated, "film_id", attrs, F.to_date(F.col("payment_date")))


def star_query(facts: DataFrame, dims: dict[str, tuple[DataFrame, str, list[str]]],
               by: list[str], measures: list[Column]) -> DataFrame:
    """Sum facts by dimension attributes.

    ``dims`` maps a prefix to ``(versions, key, attrs)``; each dimension is
    attached as of the payment day, and the result is grouped by ``by``
    (prefixed attribute names or fact columns).
    """
    day = F.to_date(F.col("payment_date"))
    out = facts
    for prefix, (versions, key, attrs) in dims.items():
        out = attach_version(out, versions, key, attrs, day, prefix)
    return out.groupBy(*by).agg(*measures)


def version_lookup_sql(alias: str, versions_sql: str, key: str, attr: str) -> str:
    return f"""LEFT JOIN LATERAL (
    SELECT {attr} FROM ({versions_sql}) v WHERE v.{key} = f.{key}
    ORDER BY (insert_date <= CAST(f.payment_date AS DATE)) DESC,
             CASE WHEN insert_date <= CAST(f.payment_date AS DATE) THEN insert_date END DESC,
             insert_date
    LIMIT 1) {alias} ON TRUE"""


FACT_WITH_FILM_VERSION_SQL = f"""
WITH f AS ({REBUILD_FACT_SALE_SQL})
SELECT f.payment_id, f.film_id, f.payment_date, f.sale_amount, fv.version_from, fv.rating,
       fv.rental_rate, fv.category
FROM f
{version_lookup_sql("fv", FILM_VERSIONS_SQL, "film_id",
                     "insert_date AS version_from, rating, rental_rate, category")}
"""

# Reference SQL (DuckDB dialect): each fact with the film's category and the
# customer's country in force on the payment day, summed per month.
SALES_BY_CATEGORY_COUNTRY_MONTH_SQL = f"""
WITH f AS ({REBUILD_FACT_SALE_SQL})
SELECT fv.category, cv.country, CAST(year(f.payment_date) AS INTEGER) AS year,
       CAST(month(f.payment_date) AS INTEGER) AS month, count(*) AS n_sales,
       count(DISTINCT f.customer_id) AS n_customers,
       CAST(sum(f.sale_amount) AS DECIMAL(20,2)) AS revenue
FROM f
{version_lookup_sql("fv", FILM_VERSIONS_SQL, "film_id", "category")}
{version_lookup_sql("cv", SCD2_REBUILD_FROM_SNAPSHOTS_SQL, "customer_id", "country")}
GROUP BY ALL
"""
