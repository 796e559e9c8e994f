"""Jobs on the station network and the bikes that move in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.jobs.explore import eda_rides, eda_where, rides, stations
from ridewise.operators import filters, joins
from ridewise.plans import network

_ENDS = ["ride_id", "start_station_id", "end_station_id"]


def station_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean distance and median duration of usual rides, per start station."""
    usual = rides(spark, tables_dir, [*_ENDS, "duration_s"], filters.clean_rides_predicate() & eda_where())
    return network.station_metrics(joins.attach_both_stations(usual, stations(spark, tables_dir)))


def station_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination table: rides, share of departures and median duration per station pair."""
    return network.pair_flows(eda_rides(spark, tables_dir, [*_ENDS, "duration_s"]))


def station_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The area of every station, formed by its strongest link, and how closed the area is."""
    return network.station_areas(eda_rides(spark, tables_dir, _ENDS))


def bike_area_loyalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How faithful each bike is to the area where most of its rides start."""
    return network.bike_loyalty(
        eda_rides(spark, tables_dir, ["ride_id", "start_station_id", "bike_id"]), station_areas(spark, tables_dir)
    )


def station_rebalancing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes that staff carried from and to each station."""
    return network.rebalancing(rides(spark, tables_dir, [*_ENDS, "bike_id", "start_ts"]))


def find_missing_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations that rides use but the station table lacks: candidates for the list of retired stations."""
    ends = ["start_station_id", "start_station_name", "end_station_id", "end_station_name"]
    return network.missing_stations(rides(spark, tables_dir, ["ride_id", *ends, "start_ts"]), stations(spark, tables_dir))


def peak_bikes_in_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most bikes on the road at once on each day, to size the fleet."""
    return network.peak_in_use(rides(spark, tables_dir, ["ride_id", "start_ts", "end_ts"], F.col("end_ts") > F.col("start_ts")))
