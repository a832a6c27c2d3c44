"""Calendar dimension: one row per day seen in the feeds (gaps stay gaps)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.calendar import calendar_columns
from starload.sources.tables import as_date


def candidate_dates(payments: DataFrame, rentals: DataFrame) -> DataFrame:
    """Distinct (date, batch_date) of every non-null rental, return and payment time.

    Each input is scanned once; the rental's two times are stacked with
    ``explode`` instead of a second scan.
    """
    r = rentals.select("batch_date", F.explode(F.array(
        F.to_date("rental_date"), F.to_date("return_date"))).alias("date"))
    p = payments.select("batch_date", F.to_date("payment_date").alias("date"))
    return r.unionByName(p).where(F.col("date").isNotNull()).distinct()


def first_seen_dates(payments: DataFrame, rentals: DataFrame,
                     stored: DataFrame | None = None) -> DataFrame:
    """Each candidate date with the batch that first saw it, minus dates already stored."""
    firsts = candidate_dates(payments, rentals).groupBy("date").agg(
        F.min("batch_date").alias("insert_date"))
    if stored is not None:
        firsts = firsts.join(stored.select("date"), "date", "left_anti")
    return firsts


def build_dim_date(payments: DataFrame, rentals: DataFrame) -> DataFrame:
    """The whole calendar dimension from every date seen in either feed."""
    firsts = first_seen_dates(payments, rentals)
    return firsts.select(*calendar_columns("date"))


def load_dim_date(payments: DataFrame, rentals: DataFrame, batch_date) -> DataFrame:
    """Dates batch ``batch_date`` adds: seen in its drops and in no earlier drop."""
    b = as_date(batch_date)
    upto_p = payments.where(F.col("batch_date") <= F.lit(b))
    upto_r = rentals.where(F.col("batch_date") <= F.lit(b))
    firsts = first_seen_dates(upto_p, upto_r)
    return firsts.where(F.col("insert_date") == F.lit(b)).select(*calendar_columns("date"))


# Reference SQL (DuckDB dialect); DuckDB numbers weekdays from 0 = Sunday.

CANDIDATE_DATES_SQL = """
SELECT DISTINCT d AS date, batch_date FROM (
  SELECT CAST(rental_date AS DATE) AS d, batch_date FROM rental_feed
  UNION ALL SELECT CAST(return_date AS DATE), batch_date FROM rental_feed
  UNION ALL SELECT CAST(payment_date AS DATE), batch_date FROM payment_feed) x
WHERE d IS NOT NULL
"""

_CALENDAR_COLUMNS_SQL = """date, CAST(date - DATE '1970-01-01' AS BIGINT) * 86400 AS datekey,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(dayofweek(date) + 1 AS INTEGER) AS dayofweek"""

BUILD_DIM_DATE_SQL = f"""
SELECT {_CALENDAR_COLUMNS_SQL} FROM (SELECT DISTINCT date FROM ({CANDIDATE_DATES_SQL}) c) d
"""

LOAD_DIM_DATE_SQL = f"""
SELECT {_CALENDAR_COLUMNS_SQL}
FROM (SELECT date FROM ({CANDIDATE_DATES_SQL}) c GROUP BY date
      HAVING min(batch_date) = DATE '2026-03-20') d
"""
