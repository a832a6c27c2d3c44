from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.calendar import calendar_columns, half_year
from starload.functions.hashing import row_hash
from starload.functions.missing import is_missing
from starload.functions.money import parse_amount


def test_missing_markers_exact_and_contains(spark):
    df = spark.createDataFrame([("NULL",), ("None",), ("",), (None,), ("Nonesuch",), ("ok",),
                                (" NULL",)], "v string")
    exact = df.where(is_missing("v", T.StringType(), "exact")).count()
    loose = df.where(is_missing("v", T.StringType(), "contains")).count()
    assert exact == 4
    assert loose == 6


def test_missing_on_doubles_and_timestamps_counts_nan_and_null(spark):
    df = spark.createDataFrame([(float("nan"), None), (None, dt.datetime(2026, 3, 1)),
                                (1.0, None)], "x double, t timestamp_ntz")
    assert df.where(is_missing("x", T.DoubleType())).count() == 2
    assert df.where(is_missing("t", T.TimestampNTZType())).count() == 2


def test_amount_parsing_is_exact(spark):
    df = spark.createDataFrame([("-4.99",), ("5",), (" 2.9",), ("1.999",), ("4,99",), ("NaN",),
                                ("99999999.99",), ("100000000",), ("",)], "a string")
    got = [r[0] for r in df.select(parse_amount(F.col("a"))).collect()]
    assert [str(v) if v is not None else None for v in got] == [
        "-4.99", "5.00", "2.90", None, None, None, "99999999.99", None, None]


def test_calendar_is_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.date(2007, 4, 30),), (dt.date(2038, 1, 20),)], "date date")
        rows = df.select(*calendar_columns("date")).orderBy("date").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0]["datekey"] == 1177891200
    assert rows[0]["quarter"] == 2 and rows[0]["dayofweek"] == 2
    assert rows[1]["datekey"] == 2147558400


def test_half_year_periods(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 6, 30, 23, 59),), (dt.datetime(2026, 7, 1),)],
                               "ts timestamp_ntz")
    assert [r[0] for r in df.select(half_year(F.col("ts"))).collect()] == ["2026-H1", "2026-H2"]


def test_row_hash_separates_null_positions_and_empty_text(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("", None), (None, None), ("a", None)],
                               "x string, y string")
    hashes = [r[0] for r in df.select(row_hash(["x", "y"])).collect()]
    assert len(set(hashes[:4])) == 4
    assert hashes[0] == hashes[4]
