"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def round_half_even(col: Column | str, digits: int = 2) -> Column:
    """Round the binary double ``x`` as ``rint(x * 10**digits) / 10**digits``.

    Spark's ``round`` rounds halves up and ``bround`` rounds the decimal
    expansion; multiplying first and rounding to the nearest integer with ties
    to even matches NumPy/pandas (0.125 -> 0.12, 1.015 -> 1.01, 0.545 -> 0.55).
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def integer_mean(total: Column, count: Column) -> Column:
    """``total div count`` as a double: the mean of integers with the fraction dropped
    toward zero, as SQL integer division gives it; NULL when ``count`` is 0 or NULL."""
    n = F.when(count > 0, count.cast("long"))
    t = total.cast("long")
    return ((t - t % n) / n).cast("long").cast("double")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return numerator.cast("double") / F.when(denominator != 0, denominator.cast("double"))
