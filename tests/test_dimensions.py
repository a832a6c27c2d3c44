from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starload import jobs
from starload.operators.scd2 import scd2_changes
from starload.plans import customers, films
from starload.sources.tables import Sources
from starload.spec import CUSTOMER_ATTRS
from tests.brute_force import customer_versions_day_by_day

D1, D2, D3 = dt.date(2026, 3, 1), dt.date(2026, 3, 8), dt.date(2026, 3, 15)


def _changes(spark, rows, **kw):
    df = spark.createDataFrame(rows, "id bigint, city string, d date")
    out = scd2_changes(df, ["id"], ["city"], "d", **kw)
    return sorted((r["id"], r["city"], r["d"]) for r in out.collect())


def test_move_and_move_back_gives_three_versions(spark):
    rows = [(1, "A", D1), (1, "B", D2), (1, "A", D3)]
    assert len(_changes(spark, rows)) == 3
    assert len(_changes(spark, rows, against="any")) == 2


def test_null_attribute_is_unchanged_only_under_null_safe_rule(spark):
    rows = [(1, None, D1), (1, None, D2)]
    assert len(_changes(spark, rows)) == 1
    assert len(_changes(spark, rows, null_safe=False)) == 2


def test_seed_versions_are_compared_but_not_returned(spark):
    seed = spark.createDataFrame([(1, "A", D1)], "id bigint, city string, d date")
    rows = [(1, "A", D2), (1, "B", D3), (2, "C", D2)]
    df = spark.createDataFrame(rows, "id bigint, city string, d date")
    out = scd2_changes(df, ["id"], ["city"], "d", seed=seed)
    assert sorted((r["id"], r["city"]) for r in out.collect()) == [(1, "B"), (2, "C")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customer_history_matches_snapshot_by_snapshot_load(spark, data_dir, folder):
    src = Sources(spark, os.path.join(data_dir, folder))
    built = customers.built_customers(src.renter(), src.address(), src.city())
    got = customers.customer_versions(built).toPandas()
    want = customer_versions_day_by_day(built.toPandas(), CUSTOMER_ATTRS)
    key = ["customer_id", "insert_date"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    pd.testing.assert_frame_equal(got[key + CUSTOMER_ATTRS].astype(str),
                                  want[key + CUSTOMER_ATTRS].astype(str))


def test_history_intervals_tile_without_gaps(spark, small_root):
    hist = jobs.dim_customer_history(spark, small_root).toPandas()
    assert (hist.groupby("customer_id")["is_current"].sum() == 1).all()
    for _, g in hist.sort_values("valid_from").groupby("customer_id"):
        assert list(g["valid_to"])[:-1] == list(g["valid_from"])[1:]


def test_changed_only_equals_full_comparison_on_every_snapshot(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    src = Sources(spark, root)
    days = [r[0] for r in src.renter().select("snapshot_date").distinct().collect()]
    for day in sorted(days):
        full = jobs.load_dim_customer(spark, root, day)
        fast = jobs.dim_customer_changed_only(spark, root, day)
        assert full.exceptAll(fast).count() == 0 and fast.exceptAll(full).count() == 0


def test_hash_delta_equals_attribute_delta(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    for day in (D1, D2, D3, dt.date(2026, 3, 22)):
        a = jobs.load_dim_film(spark, root, day)
        b = jobs.film_change_hash_delta(spark, root, day).drop("row_hash")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_film_with_two_categories_is_rejected(spark):
    film = spark.createDataFrame(
        [(1, "T", "d", 2000, 1, 3, 4.99, 90, 9.99, "PG", D1),
         (2, "U", "d", 2000, 1, 3, 4.99, 90, 9.99, "PG", D1)],
        "film_id bigint, title string, description string, release_year int, "
        "language_id bigint, rental_duration int, rental_rate float, length int, "
        "replacement_cost float, rating string, snapshot_date date")
    lang = spark.createDataFrame([(1, "English   ")], "language_id bigint, name string")
    fc = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "film_id bigint, category_id bigint")
    cat = spark.createDataFrame([(1, "Drama"), (2, "Comedy")], "category_id bigint, name string")
    built = films.built_films(film, lang, fc, cat)
    rows = built.collect()
    assert [r["film_id"] for r in rows] == [2]
    assert str(rows[0]["rental_rate"]) == "4.99" and rows[0]["language"] == "English"


def test_store_versions_only_on_first_load(spark, small_root):
    first = jobs.load_dim_store(spark, small_root, D1).count()
    later = jobs.load_dim_store(spark, small_root, dt.date(2026, 3, 2)).count()
    assert first > 0 and later == 0


def test_dim_date_union_of_daily_loads(spark, small_root):
    whole = jobs.build_dim_date(spark, small_root)
    days = sorted(r[0] for r in Sources(spark, small_root).payment_feed()
                  .select("batch_date").distinct().collect())
    parts = None
    for d in days:
        part = jobs.load_dim_date(spark, small_root, d)
        parts = part if parts is None else parts.unionByName(part)
    assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0
    assert whole.select("datekey").distinct().count() == whole.count()
    assert whole.where(F.col("dayofweek").between(1, 7)).count() == whole.count()
