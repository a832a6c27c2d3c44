"""Parsing money written as text into an exact two-place decimal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus, digits, and optionally a point with one or two digits.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# Amounts must stay below this in absolute value to fit decimal(10,2).
AMOUNT_LIMIT = 10 ** 8
# The pattern as a Spark SQL string literal (backslashes escaped).
AMOUNT_PATTERN_SQL = "'" + AMOUNT_PATTERN.replace("\\", "\\\\") + "'"


def trimmed(col: Column) -> Column:
    return F.trim(col)


def amount_is_wellformed(col: Column) -> Column:
    return trimmed(col).rlike(AMOUNT_PATTERN)


def amount_wide(col: Column) -> Column:
    """The trimmed text as a wide decimal; NULL when it does not parse."""
    return trimmed(col).try_cast("decimal(38,2)")


def amount_fits(col: Column) -> Column:
    wide = amount_wide(col)
    return wide.isNotNull() & (F.abs(wide) < F.lit(AMOUNT_LIMIT))


def parse_amount_sql(name: str) -> str:
    """SQL text of ``parse_amount`` for a column name (one expression, parsed in the JVM)."""
    wide = f"try_cast(trim({name}) AS decimal(38,2))"
    return (f"CASE WHEN trim({name}) RLIKE {AMOUNT_PATTERN_SQL} AND {wide} IS NOT NULL "
            f"AND abs({wide}) < {AMOUNT_LIMIT} THEN CAST({wide} AS decimal(10,2)) END")


def parse_amount(col: Column | str) -> Column:
    """decimal(10,2) holding exactly the written value, or NULL when unusable."""
    if isinstance(col, str):
        return F.expr(parse_amount_sql(col))
    ok = amount_is_wellformed(col) & amount_fits(col)
    return F.when(ok, amount_wide(col).cast("decimal(10,2)"))


def to_cents(col: Column) -> Column:
    """Round a float measure (a 32-bit export of a cents value) to decimal(10,2)."""
    return F.round(col.cast("double"), 2).cast("decimal(10,2)")
