"""Numeric helpers: the log label, distances, rounding, equal-width bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_label(duration: Column) -> Column:
    """``ln(1 + duration)``; null when duration is null or at most -1."""
    return F.log1p(duration.cast("double"))


def inverse_label(label: Column) -> Column:
    """Back from the log scale to seconds: ``e^x - 1``."""
    return F.expm1(label)


def planar_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Straight-line distance in degrees (not great-circle); null if any is null."""
    dlat = lat1 - lat2
    dlon = lon1 - lon2
    return F.sqrt(dlat * dlat + dlon * dlon)


def round_half_even(x: Column, places: int = 2) -> Column:
    """Round like Python's ``round``: ties to even."""
    return F.bround(x, places)


def equal_width_bin(x: Column, lo: Column, hi: Column, n_bins: int) -> Column:
    """Bin index 0..n-1 of ``x`` over ``[lo, hi]`` in equal widths.

    Bin ``i`` covers ``[lo + i*w, lo + (i+1)*w)``; the last bin also holds
    ``hi``.  ``lo`` and ``hi`` must already be widened when equal.
    """
    w = (hi - lo) / F.lit(float(n_bins))
    idx = F.floor((x - lo) / w).cast("int")
    return F.least(F.greatest(idx, F.lit(0)), F.lit(n_bins - 1))


def widened_range(lo: Column, hi: Column) -> tuple[Column, Column]:
    """Widen a degenerate range by 0.5 each way, as NumPy histograms do."""
    same = lo == hi
    return (
        F.when(same, lo - F.lit(0.5)).otherwise(lo),
        F.when(same, hi + F.lit(0.5)).otherwise(hi),
    )
