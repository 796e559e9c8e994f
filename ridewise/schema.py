"""Canonical names, types and constants shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Stations that appear in rides but were retired from the scheme.
RETIRED_STATIONS = (31008, 32051, 32034)

# Default duration bounds of the batch job, in seconds (3 minutes to 1.5 hours).
MIN_DURATION_S = 180
MAX_DURATION_S = 5400

# Member type removed by the batch job; compared exactly.
UNKNOWN_MEMBER = "Unknown"

# The only accepted timestamp text form; anything else parses to null.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

RIDE_SCHEMA = T.StructType(
    [
        T.StructField("ride_id", T.LongType()),
        T.StructField("duration_s", T.LongType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("end_ts", T.TimestampNTZType()),
        T.StructField("start_station_id", T.IntegerType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("end_station_id", T.IntegerType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("bike_id", T.StringType()),
        T.StructField("member_type", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

RIDE_COLUMNS = [f.name for f in RIDE_SCHEMA.fields]

STATION_COLUMNS = ["station_id", "lat", "lon", "bikes", "empty_docks"]

# Archive CSV headers and the canonical column each one maps to.
ARCHIVE_HEADER_MAP = {
    "Duration": "duration_s",
    "Start date": "start_ts",
    "End date": "end_ts",
    "Start station number": "start_station_id",
    "Start station": "start_station_name",
    "End station number": "end_station_id",
    "End station": "end_station_name",
    "Bike number": "bike_id",
    "Member type": "member_type",
}

ARCHIVE_RIDE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("duration_s", T.LongType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("end_ts", T.TimestampNTZType()),
        T.StructField("start_station_id", T.IntegerType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("end_station_id", T.IntegerType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("bike_id", T.StringType()),
        T.StructField("member_type", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
)
