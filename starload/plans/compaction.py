"""Compacted copies of the warehouse tables, laid out for lookups by several columns.

Daily loads leave small files that each hold all customers, films and stores of their day.  A
compacted copy merges them, sorted by interleaved keys: each of a table's lookup columns is cut into
ranges of about equally many rows, and the bits of the range numbers take turns in the sort key.
So a file covers a narrow range of every column, and Parquet's statistics let a lookup by any of them
skip most files.

The copy is written beside the daily folders.  Readers change over when the warehouse's layout names it,
which is one file for all tables: they see the old tables or the new ones, and a stopped run changes nothing.
Loads go on writing daily folders.  Replaying a compacted batch turns readers back to these from that day on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload import spec
from starload.plans.warehouse import COPIES, Warehouse

#: Columns that analysts look rows up by.
LOOKUPS = {
    "dim_date": ["datekey", "year", "month"],
    "dim_film": ["film_id", "rating"],
    "dim_store": ["store_id", "city", "country"],
    "dim_customer": ["customer_id", "city", "country"],
    "fact_sale": ["payment_date", "customer_id", "film_id", "store_id"],
}
IDS = {"dim_date": "date", "dim_film": "film_id", "dim_store": "store_id", "dim_customer": "customer_id",
       "fact_sale": "payment_id"}

#: Each column is cut into 2**BITS ranges.
BITS = 6


def _as_number(name: str, kind: str) -> str:
    """A number in the order of the column: of text its first six bytes, of times the day."""
    if kind == "string":
        return f"cast(conv(rpad(left(hex(left({name}, 6)), 12), 12, '0'), 16, 10) as double)"
    if kind.startswith(("date", "timestamp")):
        return f"cast(unix_date(cast({name} as date)) as double)"
    return f"cast({name} as double)"


def interleaved(rows: DataFrame, columns: list[str], rows_per_file: int) -> DataFrame:
    """``rows`` in partitions of about ``rows_per_file``, each covering narrow ranges of all ``columns``."""
    kinds = dict(rows.dtypes)
    numbers = {c: _as_number(c, kinds[c]) for c in columns}
    steps = ", ".join(str(i / 2 ** BITS) for i in range(1, 2 ** BITS))
    cuts = rows.agg(F.count("*").alias("n"), *(
        F.expr(f"percentile_approx({number}, array({steps}), 1000)").alias(c) for c, number in numbers.items())).first()
    # A one-element array holds the number, so that it isn't computed anew for each cut.
    ranges = {f"_range_{c}": F.expr(
        f"transform(array({number}), v -> size(filter(cast(array({', '.join(f'{float(x)}D' for x in cuts[c] or [])}) "
        "as array<double>), cut -> coalesce(cut < v, false))))[0]") for c, number in numbers.items()}
    turns = [f"shiftleft(cast(shiftright(_range_{c}, {bit}) & 1 as long), {bit * len(columns) + i})"
             for bit in range(BITS) for i, c in enumerate(reversed(columns))]
    keyed = rows.withColumns(ranges).withColumn("_key", F.expr(" + ".join(turns)))
    return (keyed.repartitionByRange(-(-cuts["n"] // rows_per_file) or 1, "_key", *columns)
            .sortWithinPartitions("_key", *columns).select(*rows.columns))


def compact(wh: Warehouse, rows_per_file: int = 2_000_000) -> None:
    """Give readers a compacted copy of every table, up to its last complete batch.

    Tables without new batches since their last compaction are left alone.  Copies that the layout no
    longer names stay for readers that still use them.
    """
    layout, new = wh.layout(), {}
    for table in spec.WAREHOUSE_TABLES:
        days = wh.completed_days([table])
        if not days or (table in layout and layout[table][1] == days[-1]):
            continue
        copy = uuid.uuid4().hex
        (interleaved(wh.read(table, upto=days[-1]), LOOKUPS[table], rows_per_file)
         .write.parquet(f"{wh.path(COPIES)}/{table}/copy={copy}"))
        new[table] = copy, days[-1]
    wh.use_copies(new)


def table_sizes(wh: Warehouse) -> DataFrame:
    """Rows and distinct ids of every table: ``table_name, n_rows, n_ids``."""
    sizes = [wh.read(table).agg(F.lit(table).alias("table_name"), F.count("*").alias("n_rows"),
                                F.count_distinct(column).alias("n_ids")) for table, column in IDS.items()]
    whole = sizes[0]
    for one in sizes[1:]:
        whole = whole.unionByName(one)
    return whole
