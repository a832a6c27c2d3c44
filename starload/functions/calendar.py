"""Calendar attributes of a date, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def datekey(day: Column) -> Column:
    """Epoch seconds of the date's midnight as a 64-bit integer.

    Computed from the day number, so it never depends on the session zone and
    does not overflow in 2038.
    """
    return F.unix_date(day).cast("bigint") * F.lit(SECONDS_PER_DAY)


def calendar_columns(day_col: str = "date") -> list[Column]:
    """``date, datekey, year, month, day, quarter, dayofweek`` (1 = Sunday)."""
    d = F.col(day_col)
    return [
        d.alias("date"),
        datekey(d).alias("datekey"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.dayofweek(d).alias("dayofweek"),
    ]


def half_year(ts: Column) -> Column:
    """``yyyy-H1`` for January to June, ``yyyy-H2`` for July to December."""
    return F.concat(F.year(ts).cast("string"), F.lit("-H"),
                    F.when(F.month(ts) <= 6, F.lit("1")).otherwise(F.lit("2")))
