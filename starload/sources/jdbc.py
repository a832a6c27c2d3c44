"""Relational warehouse over JDBC: parallel range reads and serializable appends.

Credentials and URLs come from the caller.  Appends commit per partition, so
a failed append is retried by recomputing its delta against the target.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class JdbcTarget:
    url: str
    properties: dict[str, str] = field(default_factory=dict)


def jdbc_scan(spark: SparkSession, target: JdbcTarget, table: str,
              partition_column: str | None = None, num_partitions: int = 8) -> DataFrame:
    """Read a whole table, split into ``num_partitions`` ranges of a numeric key.

    The key's bounds come from one ``min``/``max`` query, so each task reads a
    disjoint range instead of one task reading the table.
    """
    reader = spark.read.options(**target.properties)
    if not partition_column:
        return reader.jdbc(target.url, table)
    bounds = (reader.jdbc(target.url, table)
              .agg(F.min(partition_column).alias("lo"), F.max(partition_column).alias("hi"))
              .first())
    if bounds["lo"] is None:
        return reader.jdbc(target.url, table)
    return reader.jdbc(target.url, table, column=partition_column,
                       lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                       numPartitions=num_partitions)


def jdbc_append(df: DataFrame, target: JdbcTarget, table: str,
                isolation: str = "SERIALIZABLE") -> None:
    """Append rows at the given isolation level; write errors propagate to the caller."""
    (df.write.mode("append").option("isolationLevel", isolation)
     .options(**target.properties).jdbc(target.url, table))
