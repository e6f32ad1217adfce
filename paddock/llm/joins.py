"""Joins of large tables with small ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64_000_000


def small(df: DataFrame, size: str = "0") -> DataFrame:
    """``df``, marked for broadcasting if it has been measured to be small; otherwise Spark chooses the join.

    ``size`` is an expression for the bytes of a row's arrays, strings and binary values.
    """
    total = df.agg(F.sum(F.expr(size)) + 64 * F.count("*")).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_BYTES else df
