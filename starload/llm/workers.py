"""Functions that run in Python workers."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

import starload

ROOT = str(Path(starload.__file__).resolve().parent.parent)


def find_package() -> None:
    """Let workers import this package from the folder the driver imported it from.

    That is all a local session needs; a cluster gets the package installed or by ``--py-files``.
    Each worker computes matrix products in one thread, since Spark runs a task per core.
    """
    environment = SparkSession.active().sparkContext.environment
    environment.setdefault("OMP_NUM_THREADS", "1")
    paths = environment.get("PYTHONPATH", "").split(":")
    if ROOT not in paths:
        environment["PYTHONPATH"] = ":".join(filter(None, [*paths, ROOT]))


def vectorized(function: Callable, returns: str) -> Callable:
    """A column function that gets and returns Arrow arrays."""
    find_package()
    return F.arrow_udf(function, returns)


def vectorizes(returns: str) -> Callable[[Callable], Callable]:
    """`vectorized` as a decorator."""
    return lambda function: vectorized(function, returns)
