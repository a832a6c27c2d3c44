"""starload: build and maintain a retail star schema from daily file drops with Spark.

The package turns raw lake extracts of a rental business (two daily transaction
feeds and dated dimension snapshots) into a warehouse of four dimensions and a
sales fact.  Every operator is a ``DataFrame -> DataFrame`` function, so the
plans stay lazy and Catalyst sees the whole job.

Layout:

* ``sources``    reading feeds and snapshots, staging, partitioned and JDBC sinks
* ``functions``  column expressions (missing values, money, calendar, hashing)
* ``operators``  table-agnostic operators (as-of join, SCD2, checks, profiles)
* ``plans``      the retail star expressed with those operators
* ``streaming``  the same loads driven by Structured Streaming
* ``jobs``       ``(spark, root)`` entry points, one per job a team runs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
