"""Keep the fact table current from the payment and rental feeds read as streams.

Both feeds' drops are read as one stream of arrivals.  Each micro-batch
records which (feed, day) drops arrived, then loads every payment day whose
drop is new, once the rental feed has reached that day, with the same range
load as the daily batch (reading the landed drops with partition pruning).
If a file arrives for a day already loaded, or for one before it, the load replays
from that day on, so the fact table never depends on arrival order or on
micro-batch boundaries.

Every write replaces whole batches and the arrival bookkeeping is keyed by
the micro-batch id, so a micro-batch re-run after a failure rewrites the same
rows: nothing is lost and nothing is loaded twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.plans import facts
from starload.plans.payments import batch_candidates, conform_payment_types, quarantine_reason
from starload.plans.warehouse import Warehouse, load_range, range_attempts
from starload.session import stored
from starload.sources.tables import Sources, read_or_empty
from starload.streaming.drops import read_drops, read_drops_stream

ARRIVALS = "_arrivals"
INGESTED = "_ingested"
UNMATCHED = "_unmatched"
REJECTED = "_rejected"
REJECTED_DDL = "payment_id bigint, reason string, batch_date date"
UNMATCHED_DDL = "payment_id bigint, rental_id bigint, reason string, batch_date date"


def rejected_payments(payments: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Payment rows of the drops ``first..last`` refused before any join: quarantined
    rows with their reason, and rows of ids sent with differing values in one drop."""
    drops = payments.where(F.col("batch_date").between(first, last))
    quarantined = drops.where(quarantine_reason().isNotNull()).select(
        "batch_date", "payment_id", quarantine_reason().alias("reason"))
    conflicting = (batch_candidates(conform_payment_types(drops)).where(F.col("conflict"))
                   .select("batch_date", "payment_id", F.lit("conflict").alias("reason")))
    return quarantined.unionByName(conflicting)


def plan_days(arrived: list[tuple[str, dt.date]], ingested: set[dt.date],
              new: tuple[dt.date, ...] | list[dt.date] = ()
              ) -> tuple[list[dt.date], dt.date | None, dt.date | None]:
    """(new payment days ready to load, first and last day of the range to (re)load).

    ``new`` lists the days of the files that just arrived.  A file of either feed that arrives after
    payments of its day or later were loaded has those days loaded again.
    """
    pay_days = sorted({d for f, d in arrived if f == "payment_feed"})
    rental_days = [d for f, d in arrived if f == "rental_feed"]
    if not rental_days:
        return [], None, None
    reached = max(rental_days)
    ready = [d for d in pay_days if d not in ingested and d <= reached]
    late = [d for d in new if any(done >= d for done in ingested)]
    if not ready and not late:
        return [], None, None
    first = min([*ready, *late])
    last = max([*ready, *[d for d in ingested if d >= first]])
    return ready, first, last


def start_fact_ingest(spark: SparkSession, landing: str, warehouse_root: str, checkpoint: str,
                      inventory: DataFrame, staff: DataFrame, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    wh = Warehouse(spark, warehouse_root)
    arrivals_path = wh.path(ARRIVALS)
    ingested_path = wh.path(INGESTED)

    def process(batch: DataFrame, epoch_id: int) -> None:
        marks = batch.select("feed", "batch_date").distinct()
        marks.write.mode("overwrite").parquet(f"{arrivals_path}/epoch={epoch_id}")
        arrived = [(r["feed"], r["batch_date"]) for r in read_or_empty(
            spark, arrivals_path, "feed string, batch_date date")
            .select("feed", "batch_date").distinct().collect()]
        done = {r["batch_date"] for r in read_or_empty(
            spark, ingested_path, "batch_date date").distinct().collect()}
        new = [r["batch_date"] for r in marks.select("batch_date").distinct().collect()]
        ready, first, last = plan_days(arrived, done, new)
        if first is None:
            return
        src = Sources(spark, frames={
            "payment_feed": read_drops(spark, landing, "payment_feed"),
            "rental_feed": read_drops(spark, landing, "rental_feed"),
            "inventory": inventory, "staff": staff})
        attempts = stored(range_attempts(wh, src, first, last), "attempts")
        load_range(wh, src, first, last, tables=["fact_sale"], attempts=attempts)
        for path, ddl, rows in (
                (UNMATCHED, UNMATCHED_DDL, facts.unmatched_payments(attempts)),
                (REJECTED, REJECTED_DDL, rejected_payments(src.payment_feed(), first, last))):
            rows = stored(rows, "report")
            held = read_or_empty(spark, wh.path(path), ddl).where(
                F.col("batch_date").between(first, last)).select("batch_date")
            cleared = held.distinct().join(rows, "batch_date", "left_anti").collect()
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_date").parquet(wh.path(path)))
            for r in cleared:
                rows.limit(0).drop("batch_date").write.mode("overwrite").parquet(
                    f"{wh.path(path)}/batch_date={r['batch_date']}")
        spark.createDataFrame([(d,) for d in ready], "batch_date date").write.mode(
            "overwrite").parquet(f"{ingested_path}/epoch={epoch_id}")

    pay = read_drops_stream(spark, landing, "payment_feed", max_files_per_trigger).select(
        F.lit("payment_feed").alias("feed"), "batch_date")
    ren = read_drops_stream(spark, landing, "rental_feed", max_files_per_trigger).select(
        F.lit("rental_feed").alias("feed"), "batch_date")
    writer = (pay.unionByName(ren).writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_facts(spark: SparkSession, warehouse_root: str) -> DataFrame:
    return Warehouse(spark, warehouse_root).read("fact_sale")


def read_rejected(spark: SparkSession, warehouse_root: str) -> DataFrame:
    return read_or_empty(spark, Warehouse(spark, warehouse_root).path(REJECTED),
                         REJECTED_DDL)


def read_unmatched(spark: SparkSession, warehouse_root: str) -> DataFrame:
    return read_or_empty(spark, Warehouse(spark, warehouse_root).path(UNMATCHED),
                         UNMATCHED_DDL)
