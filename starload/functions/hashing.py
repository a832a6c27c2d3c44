"""Row digests for change detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: list[str]) -> Column:
    """SHA-256 of the JSON form of the tuple, NULL fields written out.

    Unlike concatenation or xxhash64 over the columns, the JSON form keeps
    ``(a, NULL)`` apart from ``(NULL, a)`` and ``''`` apart from NULL.
    """
    payload = F.to_json(F.struct(*[F.col(c) for c in columns]),
                        {"ignoreNullFields": "false"})
    return F.sha2(payload, 256)
