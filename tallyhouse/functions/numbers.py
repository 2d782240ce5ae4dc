"""Arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_sum(value: Column) -> Column:
    """Sum doubles as decimals with eight places so that, unlike a float sum, the result is independent of row order."""
    return F.coalesce(F.sum(value.cast("decimal(28,8)")).cast("double"), F.lit(0.0))
