"""Rental change feed: current state per rental and the reports built on it.

A rental arrives when rented and again when returned; rows may be late or
repeated.  The current row of a rental is the one with the greatest
``last_update``; among ties a row with a return date wins, then one with a
copy.  Arrival order never decides, so the state is a running maximum and
can be merged in any order (batch, range or stream).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.operators.merge import MergeTable
from starload.plans.payments import CLEAN_PAYMENTS_SQL
from starload.sources.tables import as_date, batches_upto

RENTAL_FIELDS = ["rental_date", "inventory_id", "customer_id", "return_date", "staff_id",
                 "last_update"]


def rental_version() -> Column:
    """Struct whose maximum is the winning row of a rental.

    Ordering fields come first; the remaining fields only break exact ties
    deterministically.
    """
    return F.expr(
        "named_struct('last_update', last_update, "
        "'has_return', return_date IS NOT NULL, 'has_inventory', inventory_id IS NOT NULL, "
        "'return_date', return_date, 'inventory_id', inventory_id, "
        "'rental_date', rental_date, 'customer_id', customer_id, 'staff_id', staff_id)")


RENTAL_STATE_DDL = (
    "rental_id bigint, v struct<last_update: timestamp_ntz, has_return: boolean, "
    "has_inventory: boolean, return_date: timestamp_ntz, inventory_id: bigint, "
    "rental_date: timestamp_ntz, customer_id: bigint, staff_id: bigint>, last_batch_date date")


def rental_state_table(spark: SparkSession, path: str, buckets: int | None = None
                       ) -> MergeTable:
    """State table keyed by rental_id, updated by merging batches of rental rows.

    The winning row is a running maximum, so a late row never overwrites a
    newer change, a repeated drop changes nothing, and the order in which
    batches are merged does not matter.
    """
    return MergeTable(spark, path, "rental_id", RENTAL_STATE_DDL,
                      lambda: [F.max("v").alias("v"),
                               F.max("last_batch_date").alias("last_batch_date")],
                      buckets)


def state_updates(rentals: DataFrame) -> DataFrame:
    """A merge row for each rental row of a batch; the state table merges those of one rental."""
    return rentals.select("rental_id", rental_version().alias("v"), F.col("batch_date").alias("last_batch_date"))


def read_state_table(table: MergeTable) -> DataFrame:
    """The state table in the columns of ``rental_latest_state``."""
    return table.read().select(
        "rental_id", "v.rental_date", "v.inventory_id", "v.customer_id", "v.return_date",
        "v.staff_id", "v.last_update",
        F.when(F.col("v.return_date").isNotNull(), F.lit("returned")).otherwise(F.lit("out"))
        .alias("status"), "last_batch_date")


def rental_latest_state(rentals: DataFrame, batch_date=None) -> DataFrame:
    """One current row per rental from the drops up to ``batch_date`` (all when None)."""
    upto = batches_upto(rentals, batch_date)
    state = upto.groupBy("rental_id").agg(
        F.max(rental_version()).alias("v"), F.max("batch_date").alias("last_batch_date"))
    return state.select(
        "rental_id", "v.rental_date", "v.inventory_id", "v.customer_id", "v.return_date",
        "v.staff_id", "v.last_update",
        F.when(F.col("v.return_date").isNotNull(), F.lit("returned"))
        .otherwise(F.lit("out")).alias("status"),
        "last_batch_date")


def idle_inventory(inventory: DataFrame, rentals: DataFrame) -> DataFrame:
    """Copies that no rental row ever used (a NULL copy id matches nothing)."""
    used = rentals.where(F.col("inventory_id").isNotNull()).select("inventory_id")
    return inventory.join(used, "inventory_id", "left_anti").select(
        "inventory_id", "film_id", "store_id")


def unpaid_rentals(state: DataFrame, conformed_payments: DataFrame) -> DataFrame:
    """Returned rentals for which no clean payment arrived in any batch."""
    paid = conformed_payments.select("rental_id")
    return (state.where(F.col("status") == "returned")
            .join(paid, "rental_id", "left_anti")
            .select("rental_id", "customer_id", "rental_date", "return_date"))


def _seconds_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end)


def latest_film_rows(film: DataFrame, columns: list[str]) -> DataFrame:
    """Each film's values in the newest snapshot that contains it."""
    latest = film.groupBy("film_id").agg(
        F.max(F.struct("snapshot_date", *columns)).alias("_v"))
    return latest.select("film_id", *[F.col(f"_v.{c}").alias(c) for c in columns])


def overdue_rentals(state: DataFrame, inventory: DataFrame, film: DataFrame,
                    still_out_until) -> DataFrame:
    """Rentals kept, or still out at ``still_out_until``, longer than their film allows."""
    allowed = latest_film_rows(film, ["rental_duration"])
    end = F.coalesce(F.col("return_date"),
                     F.lit(still_out_until).cast("timestamp_ntz"))
    days_kept = F.floor(_seconds_between(F.col("rental_date"), end) / F.lit(86400)).cast("int")
    joined = (state.join(inventory.select("inventory_id", "film_id"), "inventory_id")
              .join(allowed, "film_id")
              .withColumn("days_kept", days_kept))
    return (joined.where(F.col("days_kept") > F.col("rental_duration"))
            .select("rental_id", "customer_id", "film_id", "status", "days_kept",
                    (F.col("days_kept") - F.col("rental_duration")).cast("int")
                    .alias("days_overdue")))


def rentals_out_by_day(state: DataFrame, inventory: DataFrame, store: DataFrame,
                       first_day, last_day) -> DataFrame:
    """Rentals still out at the end of each day, and rentals started that day, per store.

    Each rental adds +1 on its rental day and -1 on its return day; a running
    sum per store over pre-aggregated daily deltas gives the open count, so
    the work is one aggregation and a window over at most one row per store
    and day, never a rentals-by-days expansion.
    """
    first_day, last_day = as_date(first_day), as_date(last_day)
    located = state.join(inventory.select("inventory_id", "store_id"), "inventory_id")
    r0 = F.to_date("rental_date")
    r1 = F.to_date("return_date")
    counted = F.col("return_date").isNull() | (r1 > r0)
    events = located.select(
        "store_id",
        F.explode(F.array(
            F.struct(r0.alias("day"), F.when(counted, 1).otherwise(0).alias("delta"),
                     F.lit(1).alias("started")),
            F.struct(r1.alias("day"), F.when(counted & r1.isNotNull(), -1).otherwise(0)
                     .alias("delta"), F.lit(0).alias("started")))).alias("e"))
    daily = (events.where(F.col("e.day").isNotNull())
             .groupBy("store_id", F.col("e.day").alias("day"))
             .agg(F.sum("e.delta").alias("delta"), F.sum("e.started").alias("started")))
    grid = store.select("store_id").distinct().select(
        "store_id", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    # Days before the reported span still move the open count, so they are
    # kept in the running sum and dropped afterwards.
    merged = daily.join(grid, ["store_id", "day"], "full_outer").select(
        "store_id", "day", F.coalesce("delta", F.lit(0)).alias("delta"),
        F.coalesce("started", F.lit(0)).alias("started"))
    w = (Window.partitionBy("store_id").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = merged.withColumn("n_out", F.sum("delta").over(w))
    kept = running.join(grid, ["store_id", "day"], "left_semi")
    return kept.select("day", "store_id", F.col("n_out").cast("bigint").alias("n_out"),
                       F.col("started").cast("bigint").alias("n_started"))


def peak_copies_out(state: DataFrame, inventory: DataFrame, still_out_until) -> DataFrame:
    """Copies held and the most rentals out at one moment, per store and film.

    A rental is out from ``rental_date`` up to, not including, its return, or
    ``still_out_until`` without one.  Starts and ends are summed per moment before
    one running sum per store and film, so rentals are never paired with each other.
    ``peak_at`` is the earliest moment of the peak, NULL where nothing was ever out.
    """
    until = F.lit(still_out_until).cast("timestamp_ntz")
    spans = (state.join(inventory.select("inventory_id", "store_id", "film_id"), "inventory_id")
             .withColumn("end", F.coalesce("return_date", until))
             .where(F.col("end") > F.col("rental_date")))
    moves = (spans.select("store_id", "film_id", F.explode(F.array(
                F.struct(F.col("rental_date").alias("moment"), F.lit(1).alias("delta")),
                F.struct(F.col("end").alias("moment"), F.lit(-1).alias("delta")))).alias("m"))
             .groupBy("store_id", "film_id", F.col("m.moment").alias("moment"))
             .agg(F.sum("m.delta").alias("delta")))
    w = (Window.partitionBy("store_id", "film_id").orderBy("moment")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = moves.withColumn("n_out", F.sum("delta").over(w))
    earliest = F.timestamp_diff("MICROSECOND", F.col("moment"), until).alias("time_left")
    peaks = (out.where(F.col("n_out") > 0).groupBy("store_id", "film_id")
             .agg(F.max(F.struct("n_out", earliest, "moment")).alias("peak")))
    copies = inventory.groupBy("store_id", "film_id").agg(F.count("*").alias("n_copies"))
    return copies.join(peaks, ["store_id", "film_id"], "left").select(
        "store_id", "film_id", "n_copies", F.coalesce("peak.n_out", F.lit(0)).alias("peak_out"),
        F.col("peak.moment").alias("peak_at"))


def rental_duration_quantiles(state: DataFrame, inventory: DataFrame,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile hours kept, per store.

    ``percentile_approx`` keeps a mergeable sketch per store, so a busy store
    costs no more memory than a quiet one; relative rank error is
    ``1/accuracy``.
    """
    hours = _seconds_between(F.col("rental_date"), F.col("return_date")).cast("double") / 3600.0
    located = (state.where(F.col("status") == "returned")
               .join(inventory.select("inventory_id", "store_id"), "inventory_id")
               .select("store_id", hours.alias("hours")))
    agg = located.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("store_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


# Reference SQL (DuckDB dialect) stating what the rental jobs return.

RENTAL_LATEST_STATE_SQL = """
SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update,
       CASE WHEN return_date IS NOT NULL THEN 'returned' ELSE 'out' END AS status,
       last_batch_date
FROM (
  SELECT *,
    row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC,
      (return_date IS NOT NULL) DESC, (inventory_id IS NOT NULL) DESC,
      return_date DESC NULLS LAST, inventory_id DESC NULLS LAST, rental_date DESC NULLS LAST,
      customer_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn,
    max(batch_date) OVER (PARTITION BY rental_id) AS last_batch_date
  FROM rental_feed) r
WHERE rn = 1
"""

IDLE_INVENTORY_SQL = """
SELECT inventory_id, film_id, store_id FROM inventory i
WHERE NOT EXISTS (SELECT 1 FROM rental_feed r WHERE r.inventory_id = i.inventory_id)
"""

FEED_SPAN_SQL = """
SELECT min(batch_date) AS lo, max(batch_date) AS hi
FROM (SELECT batch_date FROM payment_feed UNION ALL SELECT batch_date FROM rental_feed) f
"""

UNPAID_RENTALS_SQL = f"""
WITH s AS ({RENTAL_LATEST_STATE_SQL}), c AS ({CLEAN_PAYMENTS_SQL})
SELECT rental_id, customer_id, rental_date, return_date FROM s
WHERE status = 'returned' AND NOT EXISTS (SELECT 1 FROM c WHERE c.rental_id = s.rental_id)
"""

OVERDUE_RENTALS_SQL = f"""
WITH s AS ({RENTAL_LATEST_STATE_SQL}),
allowed AS (SELECT film_id, rental_duration FROM (
              SELECT film_id, rental_duration,
                     row_number() OVER (PARTITION BY film_id ORDER BY snapshot_date DESC) AS rn
              FROM film) x WHERE rn = 1),
kept AS (
  SELECT s.rental_id, s.customer_id, i.film_id, s.status, a.rental_duration,
         CAST(floor(date_diff('second', s.rental_date,
              coalesce(s.return_date, CAST((SELECT hi FROM ({FEED_SPAN_SQL}) x) + 1 AS TIMESTAMP)))
              / 86400) AS INTEGER) AS days_kept
  FROM s JOIN inventory i ON i.inventory_id = s.inventory_id
         JOIN allowed a ON a.film_id = i.film_id)
SELECT rental_id, customer_id, film_id, status, days_kept,
       days_kept - rental_duration AS days_overdue
FROM kept WHERE days_kept > rental_duration
"""

RENTALS_OUT_BY_DAY_SQL = f"""
WITH s AS ({RENTAL_LATEST_STATE_SQL}),
located AS (SELECT s.rental_date, s.return_date, i.store_id
            FROM s JOIN inventory i ON i.inventory_id = s.inventory_id),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
         FROM ({FEED_SPAN_SQL}) x),
grid AS (SELECT day, store_id FROM days CROSS JOIN (SELECT DISTINCT store_id FROM store) st)
SELECT g.day, g.store_id,
  (SELECT count(*) FROM located l WHERE l.store_id = g.store_id
     AND l.rental_date < CAST(g.day + 1 AS TIMESTAMP)
     AND (l.return_date IS NULL OR l.return_date >= CAST(g.day + 1 AS TIMESTAMP))) AS n_out,
  (SELECT count(*) FROM located l WHERE l.store_id = g.store_id
     AND CAST(l.rental_date AS DATE) = g.day) AS n_started
FROM grid g
"""

# Counts, at each rental's start, the rentals of the same store and film that are out.
PEAK_COPIES_OUT_SQL = f"""
WITH o AS (
  SELECT i.store_id, i.film_id, r.rental_date AS since,
         coalesce(r.return_date, TIMESTAMP '2026-04-12') AS until
  FROM ({RENTAL_LATEST_STATE_SQL}) r JOIN inventory i ON i.inventory_id = r.inventory_id
  WHERE coalesce(r.return_date, TIMESTAMP '2026-04-12') > r.rental_date),
n AS (
  SELECT a.store_id, a.film_id, a.since, count(*) AS n_out
  FROM (SELECT DISTINCT store_id, film_id, since FROM o) a
  JOIN o b ON b.store_id = a.store_id AND b.film_id = a.film_id
          AND b.since <= a.since AND b.until > a.since
  GROUP BY ALL),
p AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, film_id ORDER BY n_out DESC, since) AS place
  FROM n)
SELECT c.store_id, c.film_id, c.n_copies, coalesce(p.n_out, 0) AS peak_out, p.since AS peak_at
FROM (SELECT store_id, film_id, count(*) AS n_copies FROM inventory GROUP BY ALL) c
LEFT JOIN p ON p.store_id = c.store_id AND p.film_id = c.film_id AND p.place = 1
"""
