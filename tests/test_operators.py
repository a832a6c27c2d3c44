from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starload.operators import checks, relational
from starload.operators.asof import asof_running_max, interval_join, version_intervals
from starload.operators.profile import feed_counts, missing_profile
from starload.sources import files


def test_csv_stage_round_trip_replaces_copy(spark, scratch):
    df = spark.createDataFrame([(1, "00501", None), (2, "x", "y")],
                               "id bigint, pc string, z string")
    path = files.csv_stage_write(df, scratch, "address", "2026-03-01")
    files.csv_stage_write(df, scratch, "address", "2026-03-01")
    back = files.csv_scan_text(spark, path, ["id", "pc"])
    assert sorted(tuple(r) for r in back.collect()) == [("1", "00501"), ("2", "x")]
    assert path.endswith("address_cleaned/batch_date=2026-03-01")


def test_conform_types_keys_and_fractions(spark):
    raw = spark.createDataFrame([("1",), ("1.0",), ("1.5",), ("x",), (None,), ("16777217",)],
                                "k string")
    good, bad = relational.conform_types(raw, "k bigint")
    assert sorted(r[0] for r in good.collect() if r[0] is not None) == [1, 1, 16777217]
    assert good.where(F.col("k").isNull()).count() == 1
    assert sorted(r[0] for r in bad.collect()) == ["1.5", "x"]


def test_anti_join_row_null_rules(spark):
    inc = spark.createDataFrame([(1, None), (2, "a")], "id bigint, d string")
    tgt = spark.createDataFrame([(1, None), (2, "a")], "id bigint, d string")
    assert relational.anti_join_row(inc, tgt, ["id", "d"]).count() == 0
    assert relational.anti_join_row(inc, tgt, ["id", "d"], null_safe=False).count() == 1


def test_stack_columns_scans_each_input_once(spark):
    a = spark.createDataFrame([(1, 2)], "x int, y int")
    b = spark.createDataFrame([(3,)], "z int")
    out = relational.stack_columns([(a, ["x", "y"]), (b, ["z"])], "v")
    assert sorted(r[0] for r in out.collect()) == [1, 2, 3]


def test_asof_running_max_takes_latest_state_at_or_before(spark):
    probes = spark.createDataFrame([(1, 2), (1, 5), (2, 1)], "k int, t int")
    states = spark.createDataFrame([(1, 1, 10), (1, 2, 20), (1, 6, 60), (2, 3, 30)],
                                   "k int, t int, v int")
    out = asof_running_max(probes, states, ["k"], "t", "v", "s")
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2, 20), (1, 5, 20), (2, 1, None)]


def test_interval_join_matches_one_version_and_open_past(spark):
    d = dt.date
    versions = spark.createDataFrame([(1, "A", d(2026, 3, 8)), (1, "B", d(2026, 3, 15))],
                                     "k bigint, city string, insert_date date")
    iv = version_intervals(versions, ["k"], "insert_date", open_past=True)
    facts = spark.createDataFrame([(1, d(2026, 3, 1)), (1, d(2026, 3, 14)), (1, d(2026, 3, 15)),
                                   (2, d(2026, 3, 1))], "k bigint, day date")
    out = interval_join(facts, iv, ["k"], F.col("day"))
    got = sorted((r["k"], r["day"], r["city"]) for r in out.collect())
    assert got == [(1, d(2026, 3, 1), "A"), (1, d(2026, 3, 14), "A"), (1, d(2026, 3, 15), "B"),
                   (2, d(2026, 3, 1), None)]


def test_primary_key_check_reports_copies_and_clashes(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, "b"), (None, "c"), (3, "d")],
                               "id bigint, v string")
    got = {r["key_value"]: (r["n_rows"], r["n_distinct"])
           for r in checks.check_primary_key(df, ["id"], "t").collect()}
    assert got == {"1": (2, 1), "2": (2, 2), "NULL": (1, 1)}


def test_foreign_key_and_range_checks(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 30)], "id bigint, ref bigint")
    parent = spark.createDataFrame([(10,)], "pk bigint")
    orphans = checks.check_foreign_key(child, parent, F.col("ref"), "pk")
    assert [r["id"] for r in orphans.collect()] == [3]
    facts = spark.createDataFrame([(1, dt.datetime(2026, 3, 31, 0, 0)),
                                   (2, dt.datetime(2026, 3, 30, 23, 0)),
                                   (3, dt.datetime(2026, 6, 30, 0, 0))],
                                  "payment_id bigint, payment_date timestamp_ntz")
    outside = checks.check_partition_range(
        facts, "payment_date", [(dt.date(2026, 1, 1), dt.date(2026, 3, 31)),
                                (dt.date(2026, 4, 1), dt.date(2026, 6, 30))])
    assert sorted(r["payment_id"] for r in outside.collect()) == [1, 3]


def test_nonempty_flags_the_right_output(spark):
    stores = spark.createDataFrame([(1,)], "x int")
    customers = spark.createDataFrame([], "x int")
    out = {r["transform"]: r["ok"] for r in
           checks.check_nonempty({"dim_store": stores, "dim_customer": customers}).collect()}
    assert out == {"dim_store": True, "dim_customer": False}
    try:
        checks.check_nonempty({"dim_customer": customers}, fail=True)
        raised = False
    except RuntimeError:
        raised = True
    assert raised


def test_profiles_count_every_column_and_copies(spark):
    df = spark.createDataFrame([(1, "NULL", dt.date(2026, 3, 1)), (1, "NULL", dt.date(2026, 3, 1)),
                                (None, "xNonex", dt.date(2026, 3, 1))],
                               "id bigint, a string, batch_date date")
    prof = {r["column_name"]: (r["exact"], r["contains"])
            for r in missing_profile(df, ["batch_date"]).collect()}
    assert prof == {"id": (1, 1), "a": (2, 3)}
    counts = feed_counts(df, "batch_date", "id").first()
    assert (counts["n_rows"], counts["n_ids"], counts["n_null_ids"], counts["n_copies"]) == \
        (3, 1, 1, 1)


def test_csv_scan_typed_rejects_values_that_do_not_fit(spark, scratch):
    # Made-up export rows for the test, written as text.
    rows = [("1", "00501", "4.99"), ("1.0", "00502", "2.00"), ("1.5", "x", "1"),
            ("x", "y", "2")]
    spark.createDataFrame(rows, "id string, postal string, rate string").write.option(
        "header", True).csv(f"{scratch}/in")
    good, bad = files.csv_scan_typed(spark, f"{scratch}/in",
                                     "id bigint, postal string, rate decimal(10,2)")
    assert sorted((r["id"], r["postal"]) for r in good.collect()) == [(1, "00501"),
                                                                      (1, "00502")]
    assert sorted(r["id"] for r in bad.collect()) == ["1.5", "x"]


def test_small_relational_helpers(spark, scratch):
    df = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, None, 3.0)],
                               "id bigint, v string, x double")
    assert relational.project_rename(df, {"key": "id"}).columns == ["key"]
    assert relational.filter_not_null(df, ["v"]).count() == 2
    assert relational.drop_incomplete(df).count() == 0
    assert relational.drop_incomplete(df, ["v"]).count() == 2
    assert relational.distinct_rows(df).count() == 2
    assert relational.row_count(df).first()["n"] == 3
    stamped = relational.stamp_batch(df, "2026-03-01")
    assert stamped.select("insert_date").distinct().first()[0] == dt.date(2026, 3, 1)
    names = spark.createDataFrame([(1, "one")], "id bigint, name string")
    assert relational.lookup_join(df, [(names, "id")]).count() == 2
    assert relational.anti_join_key(df, names, ["id"]).count() == 1
    out = relational.sql_over_views(spark, "SELECT count(*) AS n FROM t WHERE id = 1", t=df)
    assert out.first()["n"] == 2
    shared = relational.cache_shared(df, ["id"])
    assert shared.columns == ["id"] and shared.count() == 3
    shared.unpersist()
    assert [r["id"] for r in files.preview(df, ["id"], 1).collect()] == [1]
    written = []
    assert files.write_if_nonempty(df.limit(0), written.append) is False
    assert files.write_if_nonempty(df, written.append) is True and len(written) == 1
    files.clustered_write(df, f"{scratch}/clustered", ["id"], partitions=2)
    assert spark.read.parquet(f"{scratch}/clustered").count() == 3
    df.write.option("header", True).csv(f"{scratch}/csv")
    inferred = files.csv_scan_inferred(spark, f"{scratch}/csv")
    assert dict(inferred.dtypes)["id"] == "int"
