"""Exact percentiles per group, without collecting a group's values in memory."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import running_sums


def cumulative_counts(histogram_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the cumulative counts for the percentile aggregates, given one ``count`` per group and ``value``."""
    return running_sums(histogram_df, group_cols, ["value"], upto=F.col("count"))


def lower_percentile(fraction: float) -> Column:
    """Return an aggregate expression for the value at zero-based rank ``floor(fraction * (n - 1))``.

    A value in the group exceeds the interpolated percentile if and only if it exceeds this value,
    so such comparisons need no floating-point arithmetic.
    """
    return _value_at(_position(fraction)[0])


def interpolated_percentile(fraction: float) -> Column:
    """Return an aggregate expression for the linearly interpolated percentile, as a double."""
    position, remainder = _position(fraction)
    lower = _value_at(position).cast("double")
    upper = _value_at(position + 1).cast("double")
    return lower + (F.coalesce(upper, lower) - lower) * F.max(remainder)


def _position(fraction: float) -> tuple[Column, Column]:
    """Split ``fraction * (n - 1)`` into its integer and fractional parts using integer arithmetic."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A percentile lies between 0 and 1, not at {fraction}.")
    numerator, denominator = map(F.lit, Fraction(str(fraction)).as_integer_ratio())
    scaled = (F.col("upto_total") - 1).cast("decimal(19,0)") * numerator
    return (
        F.call_function("div", scaled, denominator),
        (scaled % denominator).cast("double") / denominator,
    )


def _value_at(position: Column) -> Column:
    return F.min(F.when(F.col("upto") > position, F.col("value")))
