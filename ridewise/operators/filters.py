"""Row filters of the preparation stage.

All comparisons follow SQL semantics: a null in a tested column drops the
row, and text is compared exactly (case and spaces matter).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.schema import MAX_DURATION_S, MIN_DURATION_S, RETIRED_STATIONS, UNKNOWN_MEMBER


def duration_in_range(col: str = "duration_s", lo: int = MIN_DURATION_S, hi: int = MAX_DURATION_S) -> Column:
    """``lo <= duration <= hi``, both bounds inclusive; null is false."""
    return F.col(col).between(lo, hi)


def member_type_not(col: str = "member_type", excluded: Iterable[str] = (UNKNOWN_MEMBER,)) -> Column:
    """Member type is non-null and not one of ``excluded`` (exact text)."""
    return F.col(col).isNotNull() & ~F.col(col).isin(list(excluded))


def station_not_retired(col: str, retired: Iterable[int] = RETIRED_STATIONS) -> Column:
    """Station number is non-null and not on the retired list."""
    return F.col(col).isNotNull() & ~F.col(col).isin(list(retired))


def filter_duration_range(rides: DataFrame, lo: int = MIN_DURATION_S, hi: int = MAX_DURATION_S) -> DataFrame:
    """Rides with ``lo <= duration_s <= hi``."""
    return rides.filter(duration_in_range("duration_s", lo, hi))


def exclude_unknown_members(rides: DataFrame, excluded: Iterable[str] = (UNKNOWN_MEMBER,)) -> DataFrame:
    """Rides with a member type that is present and not excluded."""
    return rides.filter(member_type_not("member_type", excluded))


def exclude_retired_start(rides: DataFrame, retired: Iterable[int] = RETIRED_STATIONS) -> DataFrame:
    """The batch job's rule: only the start station is checked."""
    return rides.filter(station_not_retired("start_station_id", retired))


def exclude_retired_both_ends(rides: DataFrame, retired: Iterable[int] = RETIRED_STATIONS) -> DataFrame:
    """The notebooks' rule: start and end stations are both checked."""
    return rides.filter(
        station_not_retired("start_station_id", retired) & station_not_retired("end_station_id", retired)
    )


def clean_rides_predicate(
    lo: int = MIN_DURATION_S,
    hi: int = MAX_DURATION_S,
    excluded_members: Iterable[str] = (UNKNOWN_MEMBER,),
    retired: Iterable[int] = RETIRED_STATIONS,
) -> Column:
    """Duration bounds, known member type and non-retired start station."""
    return (
        duration_in_range("duration_s", lo, hi)
        & member_type_not("member_type", excluded_members)
        & station_not_retired("start_station_id", retired)
    )


def clean_rides(
    rides: DataFrame,
    lo: int = MIN_DURATION_S,
    hi: int = MAX_DURATION_S,
    excluded_members: Iterable[str] = (UNKNOWN_MEMBER,),
    retired: Iterable[int] = RETIRED_STATIONS,
) -> DataFrame:
    """The batch job's three ride filters in one predicate (pushed to the scan)."""
    return rides.filter(clean_rides_predicate(lo, hi, excluded_members, retired))


def eda_rides(rides: DataFrame, retired: Iterable[int] = RETIRED_STATIONS) -> DataFrame:
    """Rides the exploration works on: both stations known and not retired.

    No duration or member-type filter is applied here.
    """
    return exclude_retired_both_ends(rides, retired)
