"""Station joins.  Stations are a small dimension, broadcast after a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.session import bounded_broadcast


def station_capacity(stations: DataFrame) -> DataFrame:
    """Bikes present plus empty docks per station; null if either is null."""
    return stations.select(
        "station_id", (F.col("bikes") + F.col("empty_docks")).cast("int").alias("total_bikes")
    )


def attach_start_station(rides: DataFrame, stations: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``start_station_lat`` and ``start_station_long``.

    Rides from unknown stations vanish, or get nulls with ``how="left"``.
    """
    dim = bounded_broadcast(
        stations.select(
            F.col("station_id").alias("start_station_id"),
            F.col("lat").alias("start_station_lat"),
            F.col("lon").alias("start_station_long"),
        )
    )
    return rides.join(dim, "start_station_id", how)


def attach_both_stations(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Left joins on both ends; no ride is dropped.

    Adds ``station_total_bikes``, ``start_station_lat``/``long`` from the start
    station and ``end_station_lat``/``long`` from the end station.  Unknown or
    null station numbers give nulls.
    """
    start = bounded_broadcast(
        stations.select(
            F.col("station_id").alias("_s_id"),
            (F.col("bikes") + F.col("empty_docks")).cast("int").alias("station_total_bikes"),
            F.col("lat").alias("start_station_lat"),
            F.col("lon").alias("start_station_long"),
        )
    )
    end = bounded_broadcast(
        stations.select(
            F.col("station_id").alias("_e_id"),
            F.col("lat").alias("end_station_lat"),
            F.col("lon").alias("end_station_long"),
        )
    )
    return (
        rides.join(start, rides["start_station_id"] == start["_s_id"], "left")
        .join(end, F.col("end_station_id") == end["_e_id"], "left")
        .drop("_s_id", "_e_id")
    )
