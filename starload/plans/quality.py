"""Validation, profiles and integrity checks of the retail sources and star."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload import spec
from starload.functions.missing import any_missing
from starload.operators import checks
from starload.operators.profile import feed_counts, missing_profile
from starload.plans.calendar import BUILD_DIM_DATE_SQL
from starload.plans.customers import SCD2_REBUILD_FROM_SNAPSHOTS_SQL
from starload.plans.facts import REBUILD_FACT_SALE_SQL
from starload.plans.films import FILM_VERSIONS_SQL
from starload.plans.stores import LOAD_DIM_STORE_SQL
from starload.sources.tables import Sources, as_date, batch_scan

# Payment-date ranges of the fact table's declared partitions, [from, to).
DEFAULT_FACT_RANGES = [(dt.date(2026, 1, 1), dt.date(2026, 3, 31)),
                       (dt.date(2026, 4, 1), dt.date(2026, 6, 30))]


def validate_feed(feed: DataFrame, required: list[str], batch_date
                  ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(clean, quarantine, profile) of one day's drop.

    A row is quarantined when a required column is missing (NULL, or text
    exactly ``''``, ``NULL`` or ``None``); the rest pass unchanged, repeats
    kept, so clean plus quarantine is the drop as a multiset.
    """
    drop = batch_scan(feed, batch_date)
    bad = any_missing(drop.schema, required)
    clean = drop.where(~bad)
    quarantine = drop.where(bad)
    profile = missing_profile(drop, ["batch_date"])
    return clean, quarantine, profile


def missing_profile_of_feeds(src: Sources) -> DataFrame:
    """Missing counts per feed, batch and column under the exact and substring rules."""
    parts = []
    for name in ("payment_feed", "rental_feed"):
        prof = missing_profile(src.table(name), ["batch_date"])
        parts.append(prof.select(F.lit(name).alias("feed"), "batch_date", "column_name",
                                 "n_rows", F.col("exact").alias("n_missing"),
                                 F.col("contains").alias("n_missing_contains")))
    return parts[0].unionByName(parts[1])


def feed_row_counts(src: Sources) -> DataFrame:
    """Rows, distinct ids, NULL ids and exact copies per feed and batch."""
    p = feed_counts(src.payment_feed(), "batch_date", "payment_id")
    r = feed_counts(src.rental_feed(), "batch_date", "rental_id")
    return (p.select(F.lit("payment_feed").alias("feed"), "*")
            .unionByName(r.select(F.lit("rental_feed").alias("feed"), "*")))


def late_arriving_rows(src: Sources) -> DataFrame:
    """Rows that arrived after (or before) the day they describe, per feed and batch."""
    def summarise(df: DataFrame, name: str, event_ts: str) -> DataFrame:
        lag_days = F.datediff(F.col("batch_date"), F.to_date(event_ts))
        return df.groupBy("batch_date").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(lag_days > 0).alias("n_late"),
            F.greatest(F.max(lag_days), F.lit(0)).cast("int").alias("max_days_late"),
            F.count_if(lag_days < 0).alias("n_early")).select(
                F.lit(name).alias("feed"), "batch_date", "n_rows", "n_late", "max_days_late",
                "n_early")
    return (summarise(src.payment_feed(), "payment_feed", "payment_date")
            .unionByName(summarise(src.rental_feed(), "rental_feed", "last_update")))


def source_key_violations(src: Sources) -> DataFrame:
    """NULL or repeated declared keys of every source table."""
    out = None
    for name, keys in spec.SOURCE_KEYS.items():
        res = checks.check_primary_key(src.table(name), keys, name)
        out = res if out is None else out.unionByName(res)
    return out


def shared_emails(renter: DataFrame) -> DataFrame:
    """E-mails (trimmed, lower case) used by several customers within one snapshot."""
    res = checks.check_unique(renter, F.lower(F.trim(F.col("email"))), ["snapshot_date"],
                              "customer_id", "email")
    return res.select("snapshot_date", "email",
                      F.col("n_entities").alias("n_customers"), "min_customer_id")


def column_domain_violations(src: Sources) -> DataFrame:
    """Text too long for its warehouse column, and malformed postal codes."""
    keyed = {
        "renter": F.concat_ws("|", F.col("customer_id").cast("string"),
                              F.date_format("snapshot_date", "yyyy-MM-dd")),
        "film": F.concat_ws("|", F.col("film_id").cast("string"),
                            F.date_format("snapshot_date", "yyyy-MM-dd")),
        "address": F.col("address_id").cast("string"),
        "city": F.col("city_id").cast("string"),
    }
    out = None
    for table, limits in spec.TEXT_LIMITS.items():
        df = src.table(table)
        cols = list(limits)
        if table == "address":
            cols.append("postal_code")
        base = df.select(keyed[table].alias("row_key"), *cols).distinct()
        entries = []
        for c, limit in limits.items():
            n = F.char_length(F.trim(F.col(c)))
            entries.append(F.when(n > limit, F.struct(
                F.lit(c).alias("column_name"), F.lit("too_long").alias("reason"),
                n.cast("int").alias("length"))))
        if table == "address":
            pc = F.trim(F.col("postal_code"))
            entries.append(F.when(F.col("postal_code").isNotNull() & ~pc.rlike(r"^[0-9]{5}\z"),
                                  F.struct(F.lit("postal_code").alias("column_name"),
                                           F.lit("bad_format").alias("reason"),
                                           F.char_length(pc).cast("int").alias("length"))))
        found = base.select("row_key", F.explode(F.filter(
            F.array(*entries), lambda e: e.isNotNull())).alias("v"))
        res = found.select(F.lit(table).alias("table_name"), "row_key", "v.column_name",
                           "v.reason", "v.length").distinct()
        out = res if out is None else out.unionByName(res)
    return out


def fact_reference_violations(facts: DataFrame, customers: DataFrame, films: DataFrame,
                              stores: DataFrame, dates: DataFrame) -> DataFrame:
    """Facts whose customer, film, store or calendar days have no dimension row.

    The facts are scanned once and looked up in each dimension on its own key; only
    references that were not found become rows.
    """
    day_keys = dates.select(F.to_date("date").alias("key"))
    lookups = [("customer", F.col("customer_id"), customers.select(F.col("customer_id").alias("key"))),
               ("film", F.col("film_id"), films.select(F.col("film_id").alias("key"))),
               ("store", F.col("store_id"), stores.select(F.col("store_id").alias("key"))),
               *((c, F.to_date(c), day_keys) for c in ("payment_date", "rental_date", "return_date"))]
    found = facts.select("payment_id", *(value.alias(name) for name, value, _ in lookups))
    for name, _, keys in lookups:
        known = keys.distinct().select(F.col("key").alias(f"{name}_key"))
        found = found.join(known, F.col(name) == F.col(f"{name}_key"), "left")
    missing = F.array(*(F.when(F.col(name).isNotNull() & F.col(f"{name}_key").isNull(), F.struct(
        F.lit(name).alias("reference"), F.col(name).cast("string").alias("value")))
        for name, _, _ in lookups))
    return (found.select("payment_id", F.explode(F.array_compact(missing)).alias("r"))
            .select("payment_id", "r.reference", "r.value"))


def facts_outside_ranges(facts: DataFrame, ranges=None) -> DataFrame:
    """Facts whose payment date lies in no declared partition range."""
    ranges = [(as_date(a), as_date(b)) for a, b in (ranges or DEFAULT_FACT_RANGES)]
    return checks.check_partition_range(facts, "payment_date", ranges).select(
        "payment_id", "payment_date")


# Reference SQL (DuckDB dialect) for the profiles and source checks.

def _feed_counts_sql(feed: str, id_col: str) -> str:
    return f"""
SELECT '{feed}' AS feed, batch_date, sum(k) AS n_rows,
       (SELECT count(DISTINCT {id_col}) FROM {feed} x WHERE x.batch_date = g.batch_date) AS n_ids,
       sum(CASE WHEN {id_col} IS NULL THEN k ELSE 0 END) AS n_null_ids,
       sum(k - 1) AS n_copies
FROM (SELECT *, count(*) AS k FROM {feed} GROUP BY ALL) g GROUP BY batch_date"""


FEED_ROW_COUNTS_SQL = (_feed_counts_sql("payment_feed", "payment_id") + "\nUNION ALL\n"
                       + _feed_counts_sql("rental_feed", "rental_id"))


def _late_sql(feed: str, ts: str) -> str:
    return f"""
SELECT '{feed}' AS feed, batch_date, count(*) AS n_rows,
       count(*) FILTER (WHERE batch_date > CAST({ts} AS DATE)) AS n_late,
       CAST(greatest(max(batch_date - CAST({ts} AS DATE)), 0) AS INTEGER) AS max_days_late,
       count(*) FILTER (WHERE batch_date < CAST({ts} AS DATE)) AS n_early
FROM {feed} GROUP BY batch_date"""


LATE_ARRIVING_ROWS_SQL = (_late_sql("payment_feed", "payment_date") + "\nUNION ALL\n"
                          + _late_sql("rental_feed", "last_update"))


def _missing_sql(feed: str, columns: dict[str, bool]) -> str:
    parts = []
    for name, is_text in columns.items():
        exact = f"{name} IS NULL" + (f" OR {name} IN ('', 'NULL', 'None')" if is_text else "")
        loose = f"{name} IS NULL" + (
            f" OR {name} = '' OR contains({name}, 'NULL') OR contains({name}, 'None')"
            if is_text else "")
        parts.append(f"""
SELECT '{feed}' AS feed, batch_date, '{name}' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE {exact}) AS n_missing,
       count(*) FILTER (WHERE {loose}) AS n_missing_contains
FROM {feed} GROUP BY batch_date""")
    return "\nUNION ALL\n".join(parts)


MISSING_PROFILE_SQL = (
    _missing_sql("payment_feed", {"payment_id": False, "customer_id": False, "staff_id": False,
                                  "rental_id": False, "amount": True, "payment_date": False})
    + "\nUNION ALL\n"
    + _missing_sql("rental_feed", {"rental_id": False, "rental_date": False,
                                   "inventory_id": False, "customer_id": False,
                                   "return_date": False, "staff_id": False,
                                   "last_update": False}))

CHECK_UNIQUE_PER_SNAPSHOT_SQL = """
SELECT snapshot_date, lower(trim(email)) AS email, count(DISTINCT customer_id) AS n_customers,
       min(customer_id) AS min_customer_id
FROM renter WHERE email IS NOT NULL AND lower(trim(email)) <> ''
GROUP BY ALL HAVING count(DISTINCT customer_id) >= 2
"""


def _key_sql(table: str, keys: list[tuple[str, str]]) -> str:
    fmt = {"id": "CAST({c} AS VARCHAR)", "date": "strftime({c}, '%Y-%m-%d')",
           "ts": "strftime({c}, '%Y-%m-%d %H:%M:%S')"}
    parts = " || '|' || ".join(f"coalesce({fmt[kind].format(c=c)}, 'NULL')" for c, kind in keys)
    any_null = " OR ".join(f"{c} IS NULL" for c, _ in keys)
    cols = ", ".join(c for c, _ in keys)
    return f"""
SELECT '{table}' AS table_name, {parts} AS key_value, count(*) AS n_rows,
       count(DISTINCT t) AS n_distinct
FROM {table} t GROUP BY {cols} HAVING count(*) > 1 OR bool_or({any_null})"""


CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join([
    _key_sql("payment_feed", [("payment_id", "id"), ("batch_date", "date")]),
    _key_sql("rental_feed", [("rental_id", "id"), ("last_update", "ts"), ("batch_date", "date")]),
    _key_sql("renter", [("customer_id", "id"), ("snapshot_date", "date")]),
    _key_sql("film", [("film_id", "id"), ("snapshot_date", "date")]),
    _key_sql("film_category", [("film_id", "id"), ("category_id", "id")]),
    _key_sql("inventory", [("inventory_id", "id")]),
    _key_sql("staff", [("staff_id", "id")]),
    _key_sql("store", [("store_id", "id")]),
    _key_sql("address", [("address_id", "id")]),
])


def _validate_sql(feed: str, required: dict[str, bool]) -> str:
    terms = [f"{c} IS NOT NULL" + (f" AND {c} NOT IN ('', 'NULL', 'None')" if text else "")
             for c, text in required.items()]
    return (f"SELECT * FROM {feed} WHERE batch_date = DATE '2026-03-20' AND "
            + " AND ".join(terms))


VALIDATE_PAYMENT_FEED_SQL = _validate_sql("payment_feed", {
    "payment_id": False, "customer_id": False, "staff_id": False, "rental_id": False,
    "amount": True, "payment_date": False})

VALIDATE_RENTAL_FEED_SQL = _validate_sql("rental_feed", {
    "rental_id": False, "rental_date": False, "inventory_id": False, "customer_id": False,
    "staff_id": False, "last_update": False})


def _width_sql(table: str, key: str, column: str, limit: int) -> str:
    return f"""
SELECT DISTINCT '{table}' AS table_name, {key} AS row_key, '{column}' AS column_name,
       'too_long' AS reason, CAST(length(trim({column})) AS INTEGER) AS length
FROM {table} WHERE length(trim({column})) > {limit}"""


_ROW_KEYS = {
    "renter": "CAST(customer_id AS VARCHAR) || '|' || strftime(snapshot_date, '%Y-%m-%d')",
    "film": "CAST(film_id AS VARCHAR) || '|' || strftime(snapshot_date, '%Y-%m-%d')",
    "address": "CAST(address_id AS VARCHAR)",
    "city": "CAST(city_id AS VARCHAR)",
}

CHECK_COLUMN_DOMAIN_SQL = "\nUNION ALL\n".join(
    [_width_sql(t, _ROW_KEYS[t], c, n) for t, limits in spec.TEXT_LIMITS.items()
     for c, n in limits.items()]
    + [f"""
SELECT DISTINCT 'address', {_ROW_KEYS["address"]}, 'postal_code', 'bad_format',
       CAST(length(trim(postal_code)) AS INTEGER)
FROM address WHERE postal_code IS NOT NULL
  AND NOT regexp_full_match(trim(postal_code), '[0-9]{{5}}')"""])


def _fk_sql() -> str:
    dates = f"SELECT date FROM ({BUILD_DIM_DATE_SQL}) d"
    parts = [
        f"SELECT payment_id, 'customer' AS reference, CAST(customer_id AS VARCHAR) AS value "
        f"FROM f WHERE customer_id NOT IN (SELECT customer_id FROM "
        f"({SCD2_REBUILD_FROM_SNAPSHOTS_SQL}) c)",
        f"SELECT payment_id, 'film', CAST(film_id AS VARCHAR) FROM f "
        f"WHERE film_id NOT IN (SELECT film_id FROM ({FILM_VERSIONS_SQL}) v)",
        f"SELECT payment_id, 'store', CAST(store_id AS VARCHAR) FROM f "
        f"WHERE store_id NOT IN (SELECT store_id FROM ({LOAD_DIM_STORE_SQL}) s)",
    ] + [f"SELECT payment_id, '{ts}', strftime(CAST({ts} AS DATE), '%Y-%m-%d') FROM f "
         f"WHERE {ts} IS NOT NULL AND CAST({ts} AS DATE) NOT IN ({dates})"
         for ts in ("payment_date", "rental_date", "return_date")]
    return f"WITH f AS ({REBUILD_FACT_SALE_SQL}) " + "\nUNION ALL\n".join(parts)


CHECK_FOREIGN_KEY_SQL = _fk_sql()
