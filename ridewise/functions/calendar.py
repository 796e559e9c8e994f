"""Calendar features of a ride's start time, all as JVM-side expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridewise.schema import TIMESTAMP_PATTERN


def parse_wallclock(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to a zone-less timestamp.

    Any other layout (``M/d/yyyy``, a ``T`` separator, impossible dates such as
    ``0000-00-00``, empty text) gives null instead of an error.  The result is
    ``timestamp_ntz``, so wall-clock times inside a daylight-saving gap stay
    intact whatever the session time zone.
    """
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Day of week in both conventions, ISO week, month, minute and hour.

    ``day_of_week`` runs Sunday 1 to Saturday 7; ``weekday`` Monday 0 to
    Sunday 6.  ``week_of_year`` is the ISO-8601 week.
    """
    return {
        "day_of_week": F.dayofweek(ts),
        "weekday": F.weekday(ts),
        "week_of_year": F.weekofyear(ts),
        "month": F.month(ts),
        "minute": F.minute(ts),
        "hour": F.hour(ts),
    }


# Each cyclical feature: (name, period); month is shifted to start at 0.
CYCLES = (
    ("day_of_week", 7),
    ("week_of_year", 53),
    ("month", 12),
    ("minute", 60),
    ("hour", 24),
)

CYCLICAL_COLUMNS = [f"{fn}_{name}" for name, _ in CYCLES for fn in ("sin", "cos")]


def cyclical_pair(value: Column, period: int) -> tuple[Column, Column]:
    """``sin`` and ``cos`` of ``2*pi*value/period`` so that cycle ends meet."""
    angle = value * F.lit(2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def cyclical_features(ts: Column) -> dict[str, Column]:
    """Ten cyclical columns (sin and cos of five calendar parts) of ``ts``."""
    parts = calendar_parts(ts)
    out: dict[str, Column] = {}
    for name, period in CYCLES:
        value = parts[name] - F.lit(1) if name == "month" else parts[name]
        s, c = cyclical_pair(value, period)
        out[f"sin_{name}"] = s
        out[f"cos_{name}"] = c
    return out


def cross(*parts: Column) -> Column:
    """Join parts as text with ``_``; null when any part is null."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("_"))
        pieces.append(p.cast("string"))
    return F.concat(*pieces)
