"""Text normalisation used when building dimension rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(col: Column) -> Column:
    """Trim blanks at both ends; case and Unicode form are kept as exported."""
    return F.trim(col)
