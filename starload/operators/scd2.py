"""Type 2 slowly changing dimensions on append-only version tables.

A version table holds one row per key and change, dated by ``insert_date``;
nothing is ever updated in place.  Change detection runs over the ordered
sequence of built rows per key, which is equivalent to comparing each batch
with the table as loaded by every earlier batch, so a whole history or a
range of days is computed in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SEED = "_scd2_seed"


def _all_equal(cols: list[str], prev: dict[str, Column], null_safe: bool) -> Column:
    result = F.lit(True)
    for c in cols:
        if null_safe:
            term = F.col(c).eqNullSafe(prev[c])
        else:
            term = F.coalesce(F.col(c) == prev[c], F.lit(False))
        result = result & term
    return result


def scd2_changes(rows: DataFrame, keys: list[str], attrs: list[str], order_col: str,
                 seed: DataFrame | None = None, null_safe: bool = True,
                 against: str = "latest", payload: list[str] | None = None) -> DataFrame:
    """Rows of ``rows`` that become new versions.

    ``rows`` holds at most one built row per key and ``order_col`` value (a
    snapshot or batch date).  ``seed`` holds versions already stored, dated
    before every row of ``rows``; they are compared with but never returned.

    ``against='latest'``: a row is written when the key is new or any
    attribute differs from the key's previous row, so A -> B -> A gives three
    versions.  ``against='any'``: a row is written unless some earlier row of
    the key has equal attributes, the original job's rule.  ``null_safe=False``
    compares with plain equality, under which a NULL attribute never matches.
    ``payload`` columns travel with the rows without being compared (for
    example the attributes behind a row hash).
    """
    cols = keys + attrs + [c for c in (payload or []) if c not in attrs] + [order_col]
    data = rows.select(*cols).withColumn(_SEED, F.lit(False))
    if seed is not None:
        data = seed.select(*cols).withColumn(_SEED, F.lit(True)).unionByName(data)
    if against == "latest":
        w = Window.partitionBy(*keys).orderBy(F.col(order_col))
        prev = {c: F.lag(c).over(w) for c in attrs}
        first = F.lag(F.lit(1)).over(w).isNull()
        changed = first | ~_all_equal(attrs, prev, null_safe)
    elif against == "any":
        w = Window.partitionBy(*keys, *attrs).orderBy(F.col(order_col))
        changed = F.row_number().over(w) == 1
        if not null_safe:
            has_null = F.lit(False)
            for c in attrs:
                has_null = has_null | F.col(c).isNull()
            changed = changed | has_null
    else:
        raise ValueError(f"unknown comparison {against!r}")
    out = data.withColumn("_changed", changed)
    return out.where(F.col("_changed") & ~F.col(_SEED)).select(*cols)


def latest_versions(versions: DataFrame, keys: list[str], order_col: str = "insert_date",
                    before=None) -> DataFrame:
    """The newest version per key, optionally among versions dated before ``before``."""
    if before is not None:
        versions = versions.where(F.col(order_col) < F.lit(before))
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return (versions.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def version_history(versions: DataFrame, keys: list[str], order_col: str = "insert_date"
                    ) -> DataFrame:
    """Versions as ``[valid_from, valid_to)`` intervals with ``is_current``.

    ``valid_to`` is the next version's date, NULL for the last one, so the
    intervals of a key join end to start and exactly one is current.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col))
    out = (versions.withColumn("valid_from", F.col(order_col))
           .withColumn("valid_to", F.lead(order_col).over(w)))
    return out.withColumn("is_current", F.col("valid_to").isNull()).drop(order_col)
