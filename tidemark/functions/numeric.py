"""Arithmetic on prices and labels for measured values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_change(price: Column, past: Column, scale: int = 2) -> Column:
    """(price - past) / past * 100, rounded half away from zero to ``scale``
    places on the shortest decimal form of the double; null when either side
    is null or the base is zero."""
    raw = F.try_divide(price - past, past) * F.lit(100)
    return F.when(past != 0, F.round(raw, scale))


def valid_number(value: Column) -> Column:
    """True for a value that is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def finite(value: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    return F.coalesce(F.abs(value) < F.lit(float("inf")), F.lit(False))


def threshold_band(value: Column, steps: Sequence[tuple[float, str]]) -> Column:
    """Label a value with the highest step it reaches.

    ``steps`` are ascending ``(lower_bound, label)`` pairs; a value below the
    first bound, or null, gets a null label.
    """
    band = F.lit(None).cast("string")
    for bound, label in steps:
        band = F.when(value >= F.lit(bound), F.lit(label)).otherwise(band)
    return band
