"""Job entry points: each takes a session and a lake root and returns a DataFrame.

These are the units a team schedules or runs ad hoc.  Every job reads the
source tables under ``root`` (``{root}/{table}.parquet``) and builds one lazy
plan; only jobs that maintain a warehouse write anything, and they write under
the session's shared checkpoint folder unless given a warehouse root.

Batch dates are explicit arguments.  Defaults name sample days of the bundled
extracts so each job can be run as is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import spec
from starload.plans import calendar, customers, facts, films, payments, quality, rentals, reports
from starload.plans import compaction, erasure, mart, stores, warehouse
from starload.plans.star import facts_with_film_version, star_query
from starload.session import work_dir
from starload.operators.checks import check_nonempty as nonempty
from starload.sources.csv_lake import staged_sources
from starload.sources.tables import Sources, as_date, snapshot_in_force


# ---------------------------------------------------------------- helpers

def sources(spark: SparkSession, root: str) -> Sources:
    return Sources(spark, root)


def feed_span(src: Sources) -> tuple[dt.date, dt.date]:
    """First and last feed day (one tiny aggregate over the batch columns)."""
    p = src.payment_feed().agg(F.min("batch_date").alias("lo"), F.max("batch_date").alias("hi"))
    r = src.rental_feed().agg(F.min("batch_date").alias("lo"), F.max("batch_date").alias("hi"))
    row = p.unionByName(r).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
    return row["lo"], row["hi"]


def all_facts(src: Sources) -> DataFrame:
    """The fact table as loading every feed day in date order leaves it."""
    return facts.build_facts(src.payment_feed(), src.rental_feed(), src.inventory(), src.staff())


def all_attempts(src: Sources) -> DataFrame:
    return facts.fact_attempts(src.payment_feed(), src.rental_feed(), src.inventory(),
                               src.staff())


def built_customer_rows(src: Sources) -> DataFrame:
    return customers.built_customers(src.renter(), src.address(), src.city())


def customer_versions_all(src: Sources) -> DataFrame:
    return customers.customer_versions(built_customer_rows(src))


def built_film_rows(src: Sources) -> DataFrame:
    return films.built_films(src.film(), src.film_language(), src.film_category(),
                             src.category())


def film_versions_all(src: Sources) -> DataFrame:
    return films.film_versions(built_film_rows(src))


def store_versions_all(src: Sources, first_day) -> DataFrame:
    built = stores.built_stores(src.store(), src.address(), src.city())
    return stores.load_dim_store(built, first_day)


def facts_with_versions(src: Sources) -> DataFrame:
    history = customers.customer_history(customer_versions_all(src))
    return customers.facts_with_customer_version(all_facts(src), history)


# ---------------------------------------------------------------- payments

def conform_payment_types(spark: SparkSession, root: str) -> DataFrame:
    """Loadable payment rows in warehouse types, money as exact decimal(10,2)."""
    return payments.conform_payment_types(sources(spark, root).payment_feed())


def quarantine_bad_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows that cannot be loaded, with the first reason that applies."""
    return payments.quarantine_bad_payments(sources(spark, root).payment_feed())


def dedup_payment_feed(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per payment id over all batches: single, copies or conflict."""
    src = sources(spark, root)
    return payments.dedup_payment_feed(payments.conform_payment_types(src.payment_feed()))


# ---------------------------------------------------------------- rentals

def rental_latest_state(spark: SparkSession, root: str, batch_date=None) -> DataFrame:
    """Current row per rental from drops up to ``batch_date`` (default: all)."""
    return rentals.rental_latest_state(sources(spark, root).rental_feed(), batch_date)


def idle_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Copies in stock that no rental ever used."""
    src = sources(spark, root)
    return rentals.idle_inventory(src.inventory(), src.rental_feed())


def unpaid_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Returned rentals without any clean payment."""
    src = sources(spark, root)
    state = rentals.rental_latest_state(src.rental_feed())
    return rentals.unpaid_rentals(state, payments.conform_payment_types(src.payment_feed()))


def overdue_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Rentals kept, or still out after the last feed day, beyond what their film allows."""
    src = sources(spark, root)
    _, last = feed_span(src)
    state = rentals.rental_latest_state(src.rental_feed())
    return rentals.overdue_rentals(state, src.inventory(), src.film(),
                                   last + dt.timedelta(days=1))


def rentals_out_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Open rentals at the end of each feed day and rentals started that day, per store."""
    src = sources(spark, root)
    first, last = feed_span(src)
    state = rentals.rental_latest_state(src.rental_feed())
    return rentals.rentals_out_by_day(state, src.inventory(), src.store(), first, last)


def peak_copies_out(spark: SparkSession, root: str) -> DataFrame:
    """Copies held and the most rentals out at one moment, per store and film."""
    src = sources(spark, root)
    _, last = feed_span(src)
    return rentals.peak_copies_out(rentals.rental_latest_state(src.rental_feed()),
                                   src.inventory(), last + dt.timedelta(days=1))


def approx_rental_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 hours kept per store."""
    src = sources(spark, root)
    state = rentals.rental_latest_state(src.rental_feed())
    return rentals.rental_duration_quantiles(state, src.inventory())


# ---------------------------------------------------------------- facts

def load_fact_sale(spark: SparkSession, root: str, batch_date=spec.SAMPLE_BATCH) -> DataFrame:
    """Facts appended by one day's load."""
    src = sources(spark, root)
    return facts.load_fact_sale(src.payment_feed(), src.rental_feed(), src.inventory(),
                                src.staff(), batch_date)


def load_fact_sale_same_day_rentals(spark: SparkSession, root: str,
                                    batch_date=spec.SAMPLE_BATCH) -> DataFrame:
    """One day's facts under the original join rule (rentals of the same drop only)."""
    src = sources(spark, root)
    return facts.load_fact_sale(src.payment_feed(), src.rental_feed(), src.inventory(),
                                src.staff(), batch_date, same_day_rentals=True)


def rebuild_fact_sale(spark: SparkSession, root: str) -> DataFrame:
    """The whole fact table, as loading every feed day in order from empty leaves it."""
    return all_facts(sources(spark, root))


def unmatched_payments(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, clean payments that failed the rental, copy or staff join."""
    return facts.unmatched_payments(all_attempts(sources(spark, root)))


def staff_store_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Facts taken by staff of one store for a copy held by another."""
    return facts.staff_store_mismatch(all_attempts(sources(spark, root)))


def daily_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Fate of every payment feed row, counted per batch."""
    src = sources(spark, root)
    return facts.daily_reconciliation(src.payment_feed(), all_attempts(src))


# ---------------------------------------------------------------- dimensions

def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The whole calendar dimension from every date in the feeds."""
    src = sources(spark, root)
    return calendar.build_dim_date(src.payment_feed(), src.rental_feed())


def load_dim_date(spark: SparkSession, root: str, batch_date=spec.SAMPLE_BATCH) -> DataFrame:
    """Dates one day's load adds to the calendar."""
    src = sources(spark, root)
    return calendar.load_dim_date(src.payment_feed(), src.rental_feed(), batch_date)


def load_dim_customer(spark: SparkSession, root: str,
                      batch_date=spec.SAMPLE_SNAPSHOT_BATCH) -> DataFrame:
    """Customer versions one day's load appends."""
    return customers.load_dim_customer(built_customer_rows(sources(spark, root)), batch_date)


def load_dim_customer_legacy_rules(spark: SparkSession, root: str,
                                   batch_date=spec.SAMPLE_SNAPSHOT_BATCH) -> DataFrame:
    """Customer delta under the original job's rules (any past version, plain equality)."""
    return customers.load_dim_customer(built_customer_rows(sources(spark, root)), batch_date,
                                       null_safe=False, against="any")


def dim_customer_changed_only(spark: SparkSession, root: str,
                              batch_date=spec.SAMPLE_SNAPSHOT_BATCH) -> DataFrame:
    """The customer delta, rebuilding only customers whose source rows changed."""
    src = sources(spark, root)
    return customers.dim_customer_changed_only(src.renter(), src.address(), src.city(),
                                               batch_date)


def scd2_rebuild_from_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Whole customer history, as loading every day in order from empty leaves it."""
    return customer_versions_all(sources(spark, root))


def dim_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Customer versions as validity intervals with a current flag."""
    return customers.customer_history(customer_versions_all(sources(spark, root)))


def snapshot_as_of(spark: SparkSession, root: str, as_of=spec.SAMPLE_BATCH) -> DataFrame:
    """The customer extract in force on a day, copies once."""
    return snapshot_in_force(sources(spark, root).renter(), as_of).distinct()


def renter_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Column-level customer changes between consecutive snapshots."""
    return customers.renter_snapshot_diff(sources(spark, root).renter())


def fact_with_customer_version(spark: SparkSession, root: str) -> DataFrame:
    """Each fact with the customer version in force on its payment day."""
    return facts_with_versions(sources(spark, root))


def fact_with_film_version(spark: SparkSession, root: str) -> DataFrame:
    """Each sale with the film's rating, rate and category in force on its payment day."""
    src = sources(spark, root)
    return facts_with_film_version(all_facts(src), film_versions_all(src))


def load_dim_film(spark: SparkSession, root: str,
                  batch_date=spec.SAMPLE_SNAPSHOT_BATCH) -> DataFrame:
    """Film versions one day's load appends."""
    out = films.load_dim_film(built_film_rows(sources(spark, root)), batch_date)
    return out.select(*films.FILM_COLUMNS)


def film_change_hash_delta(spark: SparkSession, root: str,
                           batch_date=spec.SAMPLE_SNAPSHOT_BATCH) -> DataFrame:
    """The film delta found by comparing one stored row hash per version."""
    out = films.load_dim_film(built_film_rows(sources(spark, root)), batch_date, by_hash=True)
    return out.select(*films.FILM_COLUMNS, "row_hash")


def dim_film_current(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of every film ever loaded."""
    return films.current_films(film_versions_all(sources(spark, root)))


def dim_film_history(spark: SparkSession, root: str) -> DataFrame:
    """Film versions as validity intervals with a current flag."""
    return films.film_history(film_versions_all(sources(spark, root)))


def film_category_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Films with several, no, or unknown categories."""
    src = sources(spark, root)
    return films.film_category_conflicts(src.film(), src.film_category(), src.category())


def film_rate_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Rental-rate changes between consecutive film snapshots."""
    return films.film_rate_change_log(sources(spark, root).film())


def dim_store_history(spark: SparkSession, root: str) -> DataFrame:
    """Store versions from the dated store extracts, as validity intervals with a current flag."""
    src = sources(spark, root)
    return stores.store_history(stores.built_stores(src.store_snapshot(), src.address(), src.city()))


def load_dim_store(spark: SparkSession, root: str, batch_date=spec.FIRST_FEED_DAY) -> DataFrame:
    """Store versions one day's load appends (all stores on the first day)."""
    src = sources(spark, root)
    first, _ = feed_span(src)
    b = as_date(batch_date)
    built = stores.built_stores(src.store(), src.address(), src.city())
    stored = stores.load_dim_store(built, first) if b > first else None
    return stores.load_dim_store(built, b, stored)


# ---------------------------------------------------------------- reports

def active_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct paying customers and facts per store and month."""
    return reports.active_customers_by_month(all_facts(sources(spark, root)))


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct paying customers per store and month."""
    return reports.approx_distinct_customers_by_month(all_facts(sources(spark, root)))


def revenue_by_store_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales, refunds and revenue per store."""
    return reports.revenue_by_store_day(all_facts(sources(spark, root)))


def top_films_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Five top-earning films per category."""
    src = sources(spark, root)
    return reports.top_films_by_category(all_facts(src), src.film_category(), src.category())


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Spend, sales, films and first/last payment per customer."""
    return reports.customer_lifetime_value(all_facts(sources(spark, root)))


def sales_by_rating_month(spark: SparkSession, root: str) -> DataFrame:
    """Sales by film rating and month."""
    src = sources(spark, root)
    return reports.sales_by_rating_month(all_facts(src), src.film())


def sales_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    """Sales by the customer's country at payment time, per month."""
    return reports.sales_by_country_month(facts_with_versions(sources(spark, root)))


def sales_rollup_country_city(spark: SparkSession, root: str) -> DataFrame:
    """Sales by city, by country and overall, by address at payment time."""
    return reports.sales_rollup_country_city(facts_with_versions(sources(spark, root)))


# ---------------------------------------------------------------- quality

def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing-value counts per feed, batch and column under both rules."""
    return quality.missing_profile_of_feeds(sources(spark, root))


def feed_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, ids, NULL ids and exact copies per feed and batch."""
    return quality.feed_row_counts(sources(spark, root))


def late_arriving_rows(spark: SparkSession, root: str) -> DataFrame:
    """Late and early rows per feed and batch."""
    return quality.late_arriving_rows(sources(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated declared keys of the source tables."""
    return quality.source_key_violations(sources(spark, root))


def check_unique_per_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """E-mails shared by several customers within a snapshot."""
    return quality.shared_emails(sources(spark, root).renter())


def check_column_domain(spark: SparkSession, root: str) -> DataFrame:
    """Over-long text and malformed postal codes."""
    return quality.column_domain_violations(sources(spark, root))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Facts referencing a customer, film, store or day missing from its dimension."""
    src = sources(spark, root)
    first, _ = feed_span(src)
    return quality.fact_reference_violations(
        all_facts(src), customer_versions_all(src), film_versions_all(src),
        store_versions_all(src, first),
        calendar.build_dim_date(src.payment_feed(), src.rental_feed()))


def check_partition_range(spark: SparkSession, root: str, ranges=None) -> DataFrame:
    """Facts outside every declared payment-date range."""
    return quality.facts_outside_ranges(all_facts(sources(spark, root)), ranges)


def check_nonempty(spark: SparkSession, root: str, batch_date=spec.SAMPLE_BATCH,
                   fail: bool = False) -> DataFrame:
    """Row counts of each transform of one batch, flagging empty ones."""
    return nonempty(warehouse.batch_inputs(sources(spark, root), batch_date), fail=fail)


# ---------------------------------------------------------------- warehouse

def _warehouse(spark: SparkSession, warehouse_root: str | None) -> warehouse.Warehouse:
    return warehouse.Warehouse(spark, warehouse_root or work_dir(spark, "warehouse"))


def run_daily_batch(spark: SparkSession, root: str, batch_date=spec.SAMPLE_SNAPSHOT_BATCH,
                    warehouse_root: str | None = None) -> DataFrame:
    """Load one day end to end after every earlier feed day, and report per table.

    Earlier days are loaded first as one range (the state the daily run
    expects), then batch B runs through validation, staging, checks and the
    loads.
    """
    src = sources(spark, root)
    wh = _warehouse(spark, warehouse_root)
    b = as_date(batch_date)
    first, _ = feed_span(src)
    if b > first:
        warehouse.backfill(wh, src, first, b - dt.timedelta(days=1))
    return warehouse.run_daily_batch(wh, src, b, f"{wh.root}/_staging")


def backfill_warehouse(spark: SparkSession, root: str, warehouse_root: str | None = None
                       ) -> DataFrame:
    """Load every feed day in date order and report rows written per day and table."""
    src = sources(spark, root)
    first, last = feed_span(src)
    return warehouse.backfill(_warehouse(spark, warehouse_root), src, first, last)


def compact_warehouse(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Merge the small files of all daily loads, laid out for analysts' lookups, and report rows and ids per table."""
    wh = _warehouse(spark, warehouse_root)
    backfill_warehouse(spark, root, wh.root)
    compaction.compact(wh)
    return compaction.table_sizes(wh)


def erase_departed_customers(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """The customer dimension, loaded up to the last feed day and then without the names and street
    addresses of customers who are missing from the newest extract."""
    src, wh = sources(spark, root), _warehouse(spark, warehouse_root)
    first, last = feed_span(src)
    done = set(wh.completed_days(["dim_customer"]))
    todo = [d for d in warehouse.day_range(first, last) if d not in done]
    if todo:
        warehouse.load_range(wh, src, todo[0], last, tables=["dim_customer"])
    erasure.erase_customers(wh, erasure.departed_customers(src.renter()))
    return wh.read("dim_customer")


def _published_mart(spark: SparkSession, root: str, mart_root: str | None = None,
                    warehouse_root: str | None = None) -> mart.Mart:
    """Bring a mart up to the last feed day: load the days it lacks and publish a version for each."""
    src = Sources(spark, root, dated_stores=True)
    shown = mart.Mart(spark, mart_root or work_dir(spark, "mart"))
    first, last = feed_span(src)
    current = shown.current_version()
    if current is not None:
        first = current + dt.timedelta(days=1)
    if first <= last:
        mart.run_and_publish(_warehouse(spark, warehouse_root), shown, src, first, last)
    return shown


def published_mart(spark: SparkSession, root: str, mart_root: str | None = None,
                   warehouse_root: str | None = None) -> DataFrame:
    """Bring a mart up to the last feed day and list its versions."""
    return _published_mart(spark, root, mart_root, warehouse_root).versions()


def mart_sales_summary(spark: SparkSession, root: str, mart_root: str | None = None,
                       warehouse_root: str | None = None) -> DataFrame:
    """Sales by month, store, customer country, category and rating as of the payment, as the mart stores them."""
    return _published_mart(spark, root, mart_root, warehouse_root).sales_summary()


def sales_as_published(spark: SparkSession, root: str, mart_root: str | None = None,
                       warehouse_root: str | None = None) -> DataFrame:
    """Sales by customer country and month as each day's version of the mart shows them."""
    return mart.sales_as_published(_published_mart(spark, root, mart_root, warehouse_root))


def load_sales_from_csv(spark: SparkSession, lake: str, warehouse_root: str | None = None) -> DataFrame:
    """The fact table, loaded from a lake of headered CSV files (layout: ``sources.csv_lake``).

    Stages a cleaned copy of every drop, quarantines rows that can't be loaded with their raw text,
    and appends each batch's facts under its ``insert_date``.
    """
    wh = _warehouse(spark, warehouse_root)
    src = staged_sources(spark, lake, f"{wh.root}/_staging",
                         ["payment_feed", "rental_feed", "inventory", "staff"])
    warehouse.load_range(wh, src, *feed_span(src), tables=["fact_sale"])
    return wh.read("fact_sale")


def fact_half_year_partitions(spark: SparkSession, root: str, path: str | None = None
                              ) -> DataFrame:
    """Write the facts partitioned by payment half-year and read the table back."""
    path = path or work_dir(spark, "fact_sale_by_period")
    warehouse.write_fact_periods(all_facts(sources(spark, root)), path)
    return warehouse.read_fact_periods(spark, path)


def validate_payment_feed(spark: SparkSession, root: str, batch_date=spec.SAMPLE_BATCH,
                          stage_root: str | None = None) -> DataFrame:
    """Stage one day's payment drop without rows missing a required value."""
    return _validate(spark, root, "payment_feed", batch_date, stage_root)


def validate_rental_feed(spark: SparkSession, root: str, batch_date=spec.SAMPLE_BATCH,
                         stage_root: str | None = None) -> DataFrame:
    """Stage one day's rental drop; open rentals without a return date are valid."""
    return _validate(spark, root, "rental_feed", batch_date, stage_root)


def _validate(spark, root, feed, batch_date, stage_root):
    src = sources(spark, root)
    stage_root = stage_root or work_dir(spark, "staging")
    b = as_date(batch_date)
    warehouse.validate_and_stage(src, b, stage_root, feeds=(feed,))
    return warehouse.read_staged(spark, stage_root, feed, b)


def sales_by_category_country_month(spark: SparkSession, root: str) -> DataFrame:
    """Sales by the film's category and the customer's country in force on the payment
    day, per month: both dimensions attached as of the payment, as an analyst's star
    query would."""
    src = sources(spark, root)
    measures = [F.count(F.lit(1)).alias("n_sales"),
                F.count_distinct("customer_id").alias("n_customers"),
                F.sum("sale_amount").cast(reports.REVENUE).alias("revenue")]
    out = star_query(all_facts(src),
                     {"film_": (film_versions_all(src), "film_id", ["category"]),
                      "customer_": (customer_versions_all(src), "customer_id", ["country"])},
                     ["film_category", "customer_country", F.year("payment_date").alias("year"),
                      F.month("payment_date").alias("month")], measures)
    return out.withColumnRenamed("film_category", "category").withColumnRenamed(
        "customer_country", "country")
