"""As-of joins: attach to each probe row the newest matching state at its time.

Spark has no native as-of join.  Both forms here are compositions of built-in
operators and never pair every probe with every state row of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KIND = "_asof_kind"


def asof_running_max(probes: DataFrame, states: DataFrame, keys: list[str], time_col: str,
                     state_col: str, out_col: str) -> DataFrame:
    """For each probe, the greatest ``state_col`` among state rows of the same keys
    whose ``time_col`` is at or before the probe's.

    ``state_col`` is usually a struct whose first fields order the states (for
    example ``last_update`` then tie-breakers), so the maximum is "the latest
    state as of the probe".  Both inputs are unioned and one window per key
    carries the running maximum forward: a single shuffle on ``keys`` and a
    sort, with memory per key bounded by the window's streaming frame.
    States at the same time as a probe count (they sort first).
    """
    probe_cols = [c for c in probes.columns]
    p = probes.withColumn(_KIND, F.lit(1)).withColumn(state_col, F.lit(None).cast(
        states.schema[state_col].dataType))
    s = states.select(*keys, time_col, state_col).withColumn(_KIND, F.lit(0))
    unioned = p.unionByName(s, allowMissingColumns=True)
    w = (Window.partitionBy(*keys).orderBy(F.col(time_col), F.col(_KIND))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = unioned.withColumn(out_col, F.max(state_col).over(w))
    return carried.where(F.col(_KIND) == 1).select(*probe_cols, out_col)


def version_intervals(versions: DataFrame, keys: list[str], from_col: str,
                      open_past: bool = False) -> DataFrame:
    """Turn versions into ``[_from, _to)`` intervals per key.

    With ``open_past`` the first version of each key also covers everything
    before it, so a probe earlier than the first load still finds a version.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(from_col))
    out = versions.withColumn("_to", F.lead(from_col).over(w))
    start = F.col(from_col)
    if open_past:
        start = F.when(F.row_number().over(w) == 1, F.lit(None).cast(
            versions.schema[from_col].dataType)).otherwise(start)
    return out.withColumn("_from", start)


def interval_join(facts: DataFrame, intervals: DataFrame, keys: list[str], at: Column,
                  how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` restricted to the interval containing ``at``.

    Each probe matches at most one interval, so the output never repeats a
    probe.  The equi-join lets adaptive execution split a hot key's partition
    (skew join) instead of sending one busy key to a single task.
    """
    iv = intervals
    renamed = {k: f"_iv_{k}" for k in keys}
    for k, r in renamed.items():
        iv = iv.withColumnRenamed(k, r)
    cond = None
    for k, r in renamed.items():
        term = facts[k] == iv[r]
        cond = term if cond is None else cond & term
    cond = cond & (iv["_from"].isNull() | (at >= iv["_from"])) & (
        iv["_to"].isNull() | (at < iv["_to"]))
    joined = facts.join(iv, cond, how)
    return joined.drop(*renamed.values(), "_from", "_to")
