"""The warehouse: append-only Parquet tables loaded batch by batch.

Layout under a warehouse root::

    {root}/{table}/insert_date=YYYY-MM-DD/part-*.parquet   one folder per batch
    {root}/_batch_log/batch_date=YYYY-MM-DD/               rows written, per table
    {root}/_compacted/{table}/copy=ID/                     merged copies for lookups (see `compaction`)
    {root}/_layout/                                        which copy readers use

A load of days ``first..last`` reads only what earlier batches stored
(partitions before ``first``), computes every table's rows for the whole
range in one set-based pass, and replaces exactly the range's partitions.
Because each batch owns its partition, a rerun or a replay of a batch
replaces its rows instead of adding to them, and nothing outside the range
is touched.  The batch log is written last, so a batch counts as complete
only after all of its tables are in place; a stopped backfill resumes at the
first day without a log entry.

The set-based range load gives the same tables as running the daily rule
once per day in date order (each table's module explains why), at the cost
of one job per table instead of one per table and day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starload import spec
from starload.functions.calendar import calendar_columns
from starload.functions.missing import any_missing
from starload.operators.checks import check_nonempty
from starload.operators.profile import missing_profile
from starload.plans import calendar, customers, facts, films, rentals, stores
from starload.plans.payments import batch_candidates, conform_payment_types, quarantine_reason
from starload.plans.reports import with_period
from starload.sources.tables import Sources, as_date, read_or_empty, snapshot_in_force

LOG_TABLE = "_batch_log"
LOG_DDL = "table_name string, rows_written bigint, batch_date date"

#: Customers whose personal data was erased, with the day up to which extracts must not bring it back.
ERASED_TABLE = "_erased_customers"
ERASED_DDL = "customer_id bigint, erased_on date"
PERSONAL = ["first_name", "last_name", "address"]

#: Compacted copies of tables, ``{COPIES}/{table}/copy=ID``, and the log of which one holds batches up to which day.
COPIES = "_compacted"
LAYOUT_TABLE = "_layout"
LAYOUT_DDL = "change bigint, table_name string, copy string, upto date"


def day_range(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


@dataclass
class Warehouse:
    """Warehouse tables under one root folder (any Hadoop URI)."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def _empty(self, ddl: str) -> DataFrame:
        return self.spark.createDataFrame([], ddl)

    def read(self, table: str, before=None, upto=None) -> DataFrame:
        """A stored table, optionally only batches before ``before`` or up to ``upto``.

        The filters are on the partition column, so only those folders are listed
        and read.  A table not written yet reads as empty.  Batches in a compacted copy are read from there.
        """
        ddl = LOG_DDL if table == LOG_TABLE else spec.WAREHOUSE_DDL[table]
        part = "batch_date" if table == LOG_TABLE else "insert_date"
        df = read_or_empty(self.spark, self.path(table), ddl)
        copy, last = (None, None) if table == LOG_TABLE else self.layout().get(table, (None, None))
        if last is not None:
            compacted = self.read_path(table, f"{self.path(COPIES)}/{table}/copy={copy}")
            df = (compacted.where(F.col(part) <= F.lit(last))
                  .unionByName(df.where(F.col(part) > F.lit(last))))
        if before is not None:
            df = df.where(F.col(part) < F.lit(as_date(before)))
        if upto is not None:
            df = df.where(F.col(part) <= F.lit(as_date(upto)))
        return df

    def read_path(self, table: str, path: str) -> DataFrame:
        """Rows of a table's layout under another folder."""
        return read_or_empty(self.spark, path, spec.WAREHOUSE_DDL[table])

    def layout(self) -> dict[str, tuple[str, dt.date | None]]:
        """The compacted copy of each table, and the last batch that readers take from it."""
        changes = read_or_empty(self.spark, self.path(LAYOUT_TABLE), LAYOUT_DDL).collect()
        return {r["table_name"]: (r["copy"], r["upto"]) for r in sorted(changes, key=lambda r: r["change"])}

    def use_copies(self, copies: dict[str, tuple[str, dt.date | None]]) -> None:
        """Change the layout of some tables at once: a single file names all their copies."""
        if copies:
            log = read_or_empty(self.spark, self.path(LAYOUT_TABLE), LAYOUT_DDL)
            change = (log.agg(F.max("change")).first()[0] or 0) + 1
            rows = [(change, table, copy, upto) for table, (copy, upto) in copies.items()]
            (self.spark.createDataFrame(rows, LAYOUT_DDL).coalesce(1)
             .write.mode("append").parquet(self.path(LAYOUT_TABLE)))

    def use_daily_batches(self, tables: list[str], first: dt.date) -> None:
        """Let readers take batches from ``first`` on from the daily folders, where loads write."""
        self.use_copies({t: (copy, first - dt.timedelta(days=1)) for t, (copy, upto) in self.layout().items()
                         if t in tables and upto is not None and upto >= first})

    def erased(self) -> DataFrame:
        return read_or_empty(self.spark, self.path(ERASED_TABLE), ERASED_DDL)

    def write_batches(self, table: str, rows: DataFrame) -> set[dt.date]:
        """Overwrite the batches present in ``rows`` (dynamic partition overwrite).

        Returns the days written, observed during the write itself, so no second
        pass over the rows is needed.
        """
        ddl_cols = [c.split(" ")[0] for c in spec.WAREHOUSE_DDL[table].split(", ")]
        seen = Observation(f"written_{table}")
        (rows.select(*ddl_cols).observe(seen, F.collect_set("insert_date").alias("days"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("insert_date").parquet(self.path(table)))
        return set(seen.get.get("days") or [])

    def stored_counts(self, tables: list[str], first: dt.date, last: dt.date
                      ) -> dict[str, dict[dt.date, int]]:
        """Rows now stored per table and batch, counted in one job that reads only
        the partition folders' row counts (no data columns)."""
        union = None
        for table in tables:
            part = (self.read(table).where(F.col("insert_date").between(first, last))
                    .select(F.lit(table).alias("table_name"), "insert_date"))
            union = part if union is None else union.unionByName(part)
        out: dict[str, dict[dt.date, int]] = {t: {} for t in tables}
        for r in union.groupBy("table_name", "insert_date").count().collect():
            out[r["table_name"]][r["insert_date"]] = r["count"]
        return out

    def clear_batches(self, table: str, days: list[dt.date]) -> None:
        """Empty the given batches of ``table`` (a corrected batch with no rows)."""
        empty = self._empty(spec.WAREHOUSE_DDL[table]).drop("insert_date")
        for d in days:
            empty.write.mode("overwrite").parquet(f"{self.path(table)}/insert_date={d}")

    def mark_complete(self, report: dict[str, dict[dt.date, int]], first: dt.date,
                      last: dt.date) -> None:
        """Record rows written per table and batch; written after every table."""
        rows = [(table, int(per_day.get(d, 0)), d) for table, per_day in report.items()
                for d in day_range(first, last)]
        df = self.spark.createDataFrame(rows, LOG_DDL)
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_date", "table_name").parquet(self.path(LOG_TABLE)))

    def create_tables(self, reset: bool = False) -> None:
        """Create the typed, empty star tables; with ``reset`` empty existing ones too.

        Each table is a Parquet folder partitioned by ``insert_date``; writing an
        empty frame with the declared schema lays it down without rows.
        """
        for table in [*spec.WAREHOUSE_TABLES, LOG_TABLE]:
            ddl = LOG_DDL if table == LOG_TABLE else spec.WAREHOUSE_DDL[table]
            part = ["batch_date", "table_name"] if table == LOG_TABLE else ["insert_date"]
            (self._empty(ddl).write.mode("overwrite" if reset else "append")
             .option("partitionOverwriteMode", "static").partitionBy(*part)
             .parquet(self.path(table)))
        if reset:
            self.use_copies({t: (copy, None) for t, (copy, upto) in self.layout().items() if upto is not None})

    def register_views(self, prefix: str = "") -> None:
        """Expose every star table as a temporary view for SQL users."""
        for table in spec.WAREHOUSE_TABLES:
            self.read(table).createOrReplaceTempView(f"{prefix}{table}")

    def completed_days(self, tables: list[str] | None = None) -> list[dt.date]:
        """Days on which every one of ``tables`` (default: all) was loaded."""
        tables = tables or spec.WAREHOUSE_TABLES
        days = (self.read(LOG_TABLE).where(F.col("table_name").isin(tables)).groupBy("batch_date")
                .agg(F.count_distinct("table_name").alias("n")).where(F.col("n") == len(tables)))
        return sorted(r["batch_date"] for r in days.collect())


# ------------------------------------------------------------------ range loads

def table_deltas(wh: Warehouse, src: Sources, first, last,
                 tables: list[str] | None = None,
                 attempts: DataFrame | None = None) -> dict[str, DataFrame]:
    """Rows each table receives from batches ``first..last``, given what is stored before.

    Only the requested tables are planned, so a fact-only load needs no
    dimension sources.
    """
    first, last = as_date(first), as_date(last)
    tables = tables or spec.WAREHOUSE_TABLES
    out: dict[str, DataFrame] = {}
    if "dim_date" in tables:
        pay = src.payment_feed().where(F.col("batch_date").between(first, last))
        ren = src.rental_feed().where(F.col("batch_date").between(first, last))
        new_dates = calendar.first_seen_dates(pay, ren, stored=wh.read("dim_date", before=first))
        out["dim_date"] = new_dates.select(*calendar_columns("date"), "insert_date")
    if "dim_film" in tables:
        built = films.built_films(src.film(), src.film_language(), src.film_category(),
                                  src.category())
        in_range = built.where(F.col("snapshot_date").between(first, last))
        out["dim_film"] = films.film_versions(in_range, seed=wh.read("dim_film", before=first),
                                              by_hash=True)
    if "dim_store" in tables:
        stored = wh.read("dim_store", before=first)
        if src.dated_stores:
            built = stores.built_stores(src.store_snapshot(), src.address(), src.city())
            in_range = built.where(F.col("snapshot_date").between(first, last))
            out["dim_store"] = stores.store_versions(in_range, seed=stored)
        else:
            built = stores.built_stores(src.store(), src.address(), src.city())
            out["dim_store"] = stores.load_dim_store(built, first, stored=stored)
    if "dim_customer" in tables:
        built = customers.built_customers(src.renter(), src.address(), src.city())
        out["dim_customer"] = customer_deltas(wh, built, first, last)
    if "fact_sale" in tables:
        if attempts is None:
            attempts = range_attempts(wh, src, first, last)
        out["fact_sale"] = facts.facts_from_attempts(attempts)
    return out


def without_personal_data(versions: DataFrame, erased: DataFrame) -> DataFrame:
    """Customer versions with NULL personal data where their day is covered by an erasure."""
    last = erased.groupBy("customer_id").agg(F.max("erased_on").alias("_erased_on"))
    covered = F.coalesce(F.col("insert_date") <= F.col("_erased_on"), F.lit(False))
    return (versions.join(last, "customer_id", "left")
            .withColumns({c: F.when(~covered, F.col(c)) for c in PERSONAL}).select(*versions.columns))


def customer_deltas(wh: Warehouse, built: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Customer versions of batches ``first..last``.

    Stored versions of erased customers lack the data that extracts are compared by.  Their
    history is therefore found among the extracts alone and erased again.
    """
    erased = wh.erased()
    ids = erased.select("customer_id")
    in_range = built.where(F.col("snapshot_date").between(first, last))
    others = customers.customer_versions(in_range.join(ids, "customer_id", "left_anti"),
                                         seed=wh.read("dim_customer", before=first))
    upto = built.where(F.col("snapshot_date") <= F.lit(last)).join(ids, "customer_id", "left_semi")
    again = customers.customer_versions(upto).where(F.col("insert_date") >= F.lit(first))
    return others.unionByName(without_personal_data(again, erased))


def range_attempts(wh: Warehouse, src: Sources, first, last) -> DataFrame:
    """Fact attempts of batches ``first..last`` against the facts stored before them."""
    loaded = wh.read("fact_sale", before=first).select("payment_id")
    return facts.fact_attempts(src.payment_feed(), src.rental_feed(), src.inventory(),
                               src.staff(), first, last, loaded_before=loaded)


def load_range(wh: Warehouse, src: Sources, first, last,
               tables: list[str] | None = None,
               attempts: DataFrame | None = None) -> dict[str, dict[dt.date, int]]:
    """Load batches ``first..last`` (dimensions before the fact) and log them complete.

    Each table's rows for the range are written with one dynamic-partition
    overwrite.  Batches that held rows before but now have none (a corrected
    batch) are emptied explicitly, since a dynamic overwrite leaves
    partitions it does not write.  Any write error propagates: the batch log
    is then not written and the range does not count as loaded.
    """
    first, last = as_date(first), as_date(last)
    tables = tables or spec.WAREHOUSE_TABLES
    if "fact_sale" in tables:
        upsert_rental_state(wh, src, first, last)
    previous = wh.stored_counts(tables, first, last)
    deltas = table_deltas(wh, src, first, last, tables, attempts)
    for table in tables:
        written = wh.write_batches(table, deltas[table])
        wh.clear_batches(table, [d for d in previous[table] if d not in written])
    wh.use_daily_batches(tables, first)
    stored = wh.stored_counts(tables, first, last)
    report = {t: {d: int(stored[t].get(d, 0)) for d in day_range(first, last)}
              for t in tables}
    wh.mark_complete(report, first, last)
    return report


def replay(wh: Warehouse, src: Sources, first, last) -> dict[str, dict[dt.date, int]]:
    """Replace batch ``first`` after its feed was corrected, then redo every later
    batch up to ``last``, and on to the latest day loaded, so the warehouse matches the
    corrected history.

    Every table's partitions ``first..last`` are replaced, even when a
    corrected batch now writes nothing; batches before ``first`` are only
    read.  Snapshots are picked by their own dates, so a replayed day sees
    the extract dated for it, not today's.
    """
    latest = max([as_date(last), *(r[0] for r in wh.read(LOG_TABLE).agg(F.max("batch_date")).collect()
                                   if r[0])])
    written = load_range(wh, src, first, latest)
    # A merge only moves a rental forward, so withdrawn rows need the state built anew.
    rentals.rental_state_table(wh.spark, wh.path("rental_state")).replace(
        rentals.state_updates(src.rental_feed().where(F.col("batch_date") <= F.lit(latest))))
    return written


def backfill(wh: Warehouse, src: Sources, first, last, chunk_days: int | None = None
             ) -> DataFrame:
    """Load every day from ``first`` to ``last`` in date order, resuming after a stop.

    Days already in the batch log are skipped; the rest are loaded in
    consecutive chunks (the whole remainder by default), each chunk logged
    complete only after all of its tables are written.  The report covers
    every day of the span from the batch log.
    """
    first, last = as_date(first), as_date(last)
    done = set(wh.completed_days())
    todo = [d for d in day_range(first, last) if d not in done]
    if todo:
        start = todo[0]
        step = chunk_days or len(day_range(start, last))
        while start <= last:
            end = min(last, start + dt.timedelta(days=step - 1))
            load_range(wh, src, start, end)
            start = end + dt.timedelta(days=1)
    logged = wh.read(LOG_TABLE).where(F.col("batch_date").between(first, last))
    return logged.select("batch_date", "table_name", "rows_written")


# ------------------------------------------------------------------ one day

def validate_and_stage(src: Sources, batch_date, stage_root: str,
                       feeds: tuple[str, ...] = ("payment_feed", "rental_feed")
                       ) -> dict[str, DataFrame]:
    """Profile the feeds' drops, stage the clean rows and keep the quarantine.

    Clean and quarantined rows of batch B are written in one job, as
    ``{stage_root}/{feed}/batch_date=B/kind=cleaned|quarantine``, replacing any
    earlier copy of B; the profile goes to ``{feed}_profile/batch_date=B``.  The
    raw feed is only read.
    """
    b = as_date(batch_date)
    profiles = {}
    for feed, required in (("payment_feed", spec.PAYMENT_REQUIRED),
                           ("rental_feed", spec.RENTAL_REQUIRED)):
        if feed not in feeds:
            continue
        drop = src.table(feed).where(F.col("batch_date") == F.lit(b))
        bad = any_missing(drop.schema, required)
        staged = drop.drop("batch_date").withColumn(
            "kind", F.when(bad, F.lit("quarantine")).otherwise(F.lit("cleaned")))
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("kind").parquet(f"{stage_root.rstrip('/')}/{feed}/batch_date={b}"))
        profile = missing_profile(drop, ["batch_date"]).drop("batch_date")
        profile.write.mode("overwrite").parquet(
            f"{stage_root.rstrip('/')}/{feed}_profile/batch_date={b}")
        profiles[feed] = profile
    return profiles


def read_staged(spark: SparkSession, stage_root: str, feed: str, batch_date,
                kind: str = "cleaned") -> DataFrame:
    """The staged clean (or quarantined) rows of one batch, with ``batch_date``."""
    b = as_date(batch_date)
    ddl = ", ".join(p for p in spec.SOURCE_DDL[feed].split(", ")
                    if not p.startswith("batch_date"))
    rows = read_or_empty(spark, f"{stage_root.rstrip('/')}/{feed}/batch_date={b}/kind={kind}", ddl)
    return rows.withColumn("batch_date", F.lit(b))


def batch_inputs(src: Sources, batch_date, attempts: DataFrame | None = None
                 ) -> dict[str, DataFrame]:
    """Each table's transform output for one batch, before comparison with the warehouse."""
    b = as_date(batch_date)
    pay, ren = src.payment_feed(), src.rental_feed()
    drop_p = pay.where(F.col("batch_date") == F.lit(b))
    drop_r = ren.where(F.col("batch_date") == F.lit(b))
    film_rows = films.built_film_rows(src.film(), src.film_language(), src.film_category(),
                                      src.category())
    if attempts is None:
        attempts = facts.fact_attempts(pay, ren, src.inventory(), src.staff(), b, b)
    return {
        "dim_date": calendar.candidate_dates(drop_p, drop_r).select("date").distinct(),
        "dim_film": snapshot_in_force(film_rows, b),
        "dim_store": stores.built_stores(src.store(), src.address(), src.city()),
        "dim_customer": snapshot_in_force(
            customers.built_customers(src.renter(), src.address(), src.city()), b),
        "fact_sale": attempts.where(F.col("reason").isNull()),
    }


def batch_rejects(src: Sources, batch_date) -> dict[str, int]:
    """Rows refused for the batch: ambiguous film rows, quarantined or conflicting payments."""
    b = as_date(batch_date)
    film_rows = snapshot_in_force(films.built_film_rows(
        src.film(), src.film_language(), src.film_category(), src.category()), b)
    _, ambiguous = films.split_ambiguous(film_rows)
    drop = src.payment_feed().where(F.col("batch_date") == F.lit(b))
    quarantined = drop.where(quarantine_reason().isNotNull())
    conflicts = batch_candidates(conform_payment_types(drop)).where(F.col("conflict"))
    counts = (ambiguous.select(F.lit("dim_film").alias("t"), F.lit(1).alias("n"))
              .unionByName(quarantined.select(F.lit("fact_sale").alias("t"), F.lit(1).alias("n")))
              .unionByName(conflicts.select(F.lit("fact_sale").alias("t"),
                                            F.col("n_clean").cast("int").alias("n")))
              .groupBy("t").agg(F.sum("n").alias("n")).collect())
    return {r["t"]: int(r["n"]) for r in counts}


REPORT_DDL = "report string, id bigint, ref_id bigint, reason string"


def batch_exceptions(src: Sources, batch_date, attempts: DataFrame) -> DataFrame:
    """Everything batch B could not load, in one long table for inspection.

    ``report`` is one of ``lost_customer`` (renter dropped by the address or
    city join; ``ref_id`` the address), ``lost_film`` (no language or
    category), ``ambiguous_film`` (several built rows), ``quarantined_payment``
    and ``conflicting_payment`` (``ref_id`` the rental), and
    ``unmatched_payment`` (clean, not yet loaded, but no rental, copy or staff).
    """
    b = as_date(batch_date)
    lost_c = snapshot_in_force(customers.lost_customers(
        src.renter(), src.address(), src.city()), b)
    lost_f = snapshot_in_force(films.lost_films(
        src.film(), src.film_language(), src.film_category(), src.category()), b)
    _, ambiguous = films.split_ambiguous(snapshot_in_force(films.built_film_rows(
        src.film(), src.film_language(), src.film_category(), src.category()), b))
    drop = src.payment_feed().where(F.col("batch_date") == F.lit(b))
    conflicts = batch_candidates(conform_payment_types(drop)).where(F.col("conflict"))
    unmatched = facts.unmatched_payments(attempts).where(F.col("batch_date") == F.lit(b))
    parts = [
        lost_c.select(F.lit("lost_customer").alias("report"), F.col("customer_id").alias("id"),
                      F.col("address_id").alias("ref_id"), "reason"),
        lost_f.select(F.lit("lost_film").alias("report"), F.col("film_id").alias("id"),
                      F.lit(None).cast("bigint").alias("ref_id"), "reason"),
        ambiguous.select(F.lit("ambiguous_film").alias("report"), F.col("film_id").alias("id"),
                         F.lit(None).cast("bigint").alias("ref_id"),
                         F.col("category").alias("reason")),
        drop.where(quarantine_reason().isNotNull()).select(
            F.lit("quarantined_payment").alias("report"), F.col("payment_id").alias("id"),
            F.col("rental_id").alias("ref_id"), quarantine_reason().alias("reason")),
        conflicts.select(F.lit("conflicting_payment").alias("report"),
                         F.col("payment_id").alias("id"), F.lit(None).cast("bigint")
                         .alias("ref_id"), F.lit("conflict").alias("reason")),
        unmatched.select(F.lit("unmatched_payment").alias("report"),
                         F.col("payment_id").alias("id"), F.col("rental_id").alias("ref_id"),
                         "reason"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_batch_exceptions(wh: Warehouse, src: Sources, batch_date, attempts: DataFrame
                           ) -> None:
    """Replace batch B's exceptions under ``{root}/_exceptions/batch_date=B``."""
    b = as_date(batch_date)
    batch_exceptions(src, b, attempts).write.mode("overwrite").parquet(
        f"{wh.path('_exceptions')}/batch_date={b}")


def read_exceptions(wh: Warehouse) -> DataFrame:
    return read_or_empty(wh.spark, wh.path("_exceptions"), REPORT_DDL + ", batch_date date")


def upsert_rental_state(wh: Warehouse, src: Sources, first, last=None) -> None:
    """Merge the rental rows of batches ``first..last`` into the state table.

    A rerun changes nothing.  The merge only ever moves a rental forward, so a
    correction that withdraws rental rows needs the state rebuilt, as ``replay`` does.
    """
    first = as_date(first)
    last = as_date(last) if last is not None else first
    drop = src.rental_feed().where(F.col("batch_date").between(first, last))
    rentals.rental_state_table(wh.spark, wh.path("rental_state")).upsert(
        rentals.state_updates(drop))


def run_daily_batch(wh: Warehouse, src: Sources, batch_date, stage_root: str,
                    fail_on_empty: bool = False) -> DataFrame:
    """Load one day end to end and report what each table received.

    Validates and stages both feeds, checks every transform's output (warning
    on an empty one, or failing when asked), loads the dimensions and then
    the fact for B, and logs the batch complete.  A rerun replaces B's rows,
    so it reports the same counts and leaves every table unchanged.
    """
    b = as_date(batch_date)
    validate_and_stage(src, b, stage_root)
    # The batch's fact attempts feed the checks, the load and the exception
    # report; they are one day's rows, kept for the length of the run.
    attempts = range_attempts(wh, src, b, b).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        inputs = check_nonempty(batch_inputs(src, b, attempts), fail=fail_on_empty)
        rows_in = {r["transform"]: r["n_rows"] for r in inputs.collect()}
        rejected = batch_rejects(src, b)
        written = load_range(wh, src, b, b, attempts=attempts)
        write_batch_exceptions(wh, src, b, attempts)
    finally:
        attempts.unpersist()
    rows = [(t, int(rows_in.get(t, 0)), int(written[t].get(b, 0)), int(rejected.get(t, 0)))
            for t in spec.WAREHOUSE_TABLES]
    return wh.spark.createDataFrame(
        rows, "table_name string, rows_in bigint, rows_written bigint, rows_rejected bigint")


# ------------------------------------------------------------------ period layout

def write_fact_periods(facts_df: DataFrame, path: str) -> None:
    """Write facts partitioned by payment half-year and batch; a rerun of some batches
    rewrites only their own rows of the periods they touch (dynamic partition overwrite)."""
    (with_period(facts_df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period", "insert_date").parquet(path))


def read_fact_periods(spark: SparkSession, path: str, period: str | None = None) -> DataFrame:
    ddl = spec.WAREHOUSE_DDL["fact_sale"] + ", period string"
    df = spark.read.schema(ddl).parquet(path)
    if period is not None:
        df = df.where(F.col("period") == period)
    return df
