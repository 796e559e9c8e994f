"""Typed readers for the ride and station tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.functions.calendar import parse_wallclock


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def distinct_rides(trips: DataFrame) -> DataFrame:
    """One row per ``ride_id``; repeated export lines are identical copies."""
    return trips.dropDuplicates(["ride_id"])


def typed_rides(trips: DataFrame, dedupe: bool = True) -> DataFrame:
    """Raw export rows to the canonical typed ride table.

    Times parse only in the exact ``yyyy-MM-dd HH:mm:ss`` form (else null);
    names, bike labels, member types and source files keep their exact text.
    """
    rows = distinct_rides(trips) if dedupe else trips
    return rows.select(
        F.col("ride_id").cast("bigint").alias("ride_id"),
        F.col("duration").cast("bigint").alias("duration_s"),
        parse_wallclock(F.col("start_date")).alias("start_ts"),
        parse_wallclock(F.col("end_date")).alias("end_ts"),
        F.col("start_station_number").cast("int").alias("start_station_id"),
        F.col("start_station").alias("start_station_name"),
        F.col("end_station_number").cast("int").alias("end_station_id"),
        F.col("end_station").alias("end_station_name"),
        F.col("bike_number").alias("bike_id"),
        F.col("member_type"),
        F.col("source_file"),
    )


def unparsed_time_counts(rides: DataFrame) -> dict[str, int]:
    """Count typed rides whose start or end time did not parse (one pass)."""
    row = rides.agg(
        F.count_if(F.col("start_ts").isNull()).alias("start"),
        F.count_if(F.col("end_ts").isNull()).alias("end"),
    ).first()
    return {"start_ts": int(row["start"]), "end_ts": int(row["end"])}


class DuplicateStationError(ValueError):
    """Two station rows share a terminal number; joins would multiply rides."""


def typed_stations(stations: DataFrame, check_unique: bool = True) -> DataFrame:
    """The five station columns the jobs use, under canonical names.

    With ``check_unique`` the station key is verified to be unique, because a
    repeated key would silently duplicate every ride joined to it.
    """
    out = stations.select(
        F.col("terminal_number").cast("int").alias("station_id"),
        F.col("latitude").cast("double").alias("lat"),
        F.col("longitude").cast("double").alias("lon"),
        F.col("number_of_bikes").cast("int").alias("bikes"),
        F.col("number_of_empty_docks").cast("int").alias("empty_docks"),
    )
    if check_unique:
        dup = out.groupBy("station_id").count().filter(F.col("count") > 1).limit(1).collect()
        if dup:
            raise DuplicateStationError(f"station_id {dup[0]['station_id']} appears more than once")
    return out
