"""Missing-value tests, chosen by column type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text markers that count as a missing value in the exported feeds.
MISSING_MARKERS = ["", "NULL", "None"]


def is_missing(name: str, dtype: T.DataType, match: str = "exact") -> Column:
    """True when the value is missing under the given rule.

    ``match='exact'``: NULL, or text exactly equal to a marker (no trimming,
    case counts).  ``match='contains'``: NULL, ``''``, or text containing
    ``NULL`` or ``None`` anywhere, the looser rule of the original job.
    Floating-point columns also count NaN.  Other types count NULL only,
    which avoids comparing numbers or timestamps with text.
    """
    col = F.col(name)
    test = col.isNull()
    if isinstance(dtype, T.StringType):
        if match == "exact":
            test = test | col.isin(*MISSING_MARKERS)
        elif match == "contains":
            test = test | (col == "") | col.contains("NULL") | col.contains("None")
        else:
            raise ValueError(f"unknown match rule {match!r}")
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        test = test | F.isnan(col)
    return test


def any_missing(schema: T.StructType, columns: list[str], match: str = "exact") -> Column:
    """True when any of ``columns`` is missing."""
    types = {f.name: f.dataType for f in schema.fields}
    test = F.lit(False)
    for name in columns:
        test = test | is_missing(name, types[name], match)
    return test
