from __future__ import annotations

import math

from pyspark.sql import functions as F

from starload import jobs
from starload.plans import rentals
from starload.sources.tables import Sources


def test_approx_distinct_within_five_percent_of_exact(spark, medium_root):
    exact = jobs.active_customers_by_month(spark, medium_root)
    approx = jobs.approx_distinct_customers_by_month(spark, medium_root)
    both = exact.join(approx, ["store_id", "year", "month"], "full_outer").collect()
    assert both
    for r in both:
        assert r["n_customers"] is not None and r["approx_customers"] is not None
        assert abs(r["approx_customers"] - r["n_customers"]) <= 0.05 * r["n_customers"]
        assert r["n_sales"] is not None


def test_quantiles_hit_a_duration_of_allowed_rank(spark, medium_root):
    src = Sources(spark, medium_root)
    state = rentals.rental_latest_state(src.rental_feed())
    got = {r["store_id"]: r for r in jobs.approx_rental_duration_quantiles(
        spark, medium_root).collect()}
    hours = (state.where(F.col("status") == "returned")
             .join(src.inventory().select("inventory_id", "store_id"), "inventory_id")
             .select("store_id", (F.timestamp_diff("SECOND", "rental_date", "return_date")
                                  .cast("double") / 3600.0).alias("h")).toPandas())
    assert set(got) == set(hours["store_id"])
    for store, g in hours.groupby("store_id"):
        values = sorted(g["h"])
        n = len(values)
        assert got[store]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[store][col]
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v)]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks), (store, col)


def test_revenue_laws(spark, medium_root):
    facts = jobs.rebuild_fact_sale(spark, medium_root)
    total = facts.agg(F.sum("sale_amount")).first()[0]
    clv = jobs.customer_lifetime_value(spark, medium_root)
    assert clv.agg(F.sum("revenue")).first()[0] == total
    rollup = jobs.sales_rollup_country_city(spark, medium_root)
    assert rollup.where(F.col("level") == "total").first()["revenue"] == total
    by_day = jobs.revenue_by_store_day(spark, medium_root)
    counts = by_day.agg(F.sum(F.col("n_sales") + F.col("n_refunds"))).first()[0]
    assert counts == facts.count()
