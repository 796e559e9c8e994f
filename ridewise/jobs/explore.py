"""Jobs over the ride and station tables: typing, cleaning, enrichment and summaries."""

from __future__ import annotations

import logging

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.functions.calendar import calendar_parts, cross, cyclical_features
from ridewise.functions.numeric import log_label
from ridewise.operators import filters, joins
from ridewise.operators.ordering import first_n_per_group, preview
from ridewise.operators.sampling import sample_rides as keyed_sample
from ridewise.plans import prepare, summaries
from ridewise.schema import RIDE_COLUMNS
from ridewise.sources.tables import read_table, typed_rides, typed_stations, unparsed_time_counts

log = logging.getLogger(__name__)


def rides(
    spark: SparkSession,
    tables_dir: str,
    cols: Sequence[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Typed rides, one row per ride.

    ``where`` filters ride lines before de-duplication and ``cols`` keeps
    only the columns a job needs (``ride_id`` included), so the filter
    reaches the Parquet scan and the de-duplicating hash aggregate shuffles
    only those columns.  Both are exact because repeated lines of a ride are
    identical copies.
    """
    lines = typed_rides(read_table(spark, tables_dir, "trips"), dedupe=False)
    if where is not None:
        lines = lines.filter(where)
    return lines.select(*(cols or RIDE_COLUMNS)).distinct()


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed station table; fails on a repeated station key."""
    return typed_stations(read_table(spark, tables_dir, "stations"))


def eda_where() -> Column:
    """Both station numbers present and neither retired."""
    return filters.station_not_retired("start_station_id") & filters.station_not_retired("end_station_id")


def eda_rides(spark: SparkSession, tables_dir: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Rides with both stations known and not retired; nothing else filtered."""
    return rides(spark, tables_dir, cols, eda_where())


def eda_lines(spark: SparkSession, tables_dir: str, cols: Sequence[str]) -> DataFrame:
    """Like ``eda_rides`` with repeated lines kept, for results that copies cannot change."""
    return typed_rides(read_table(spark, tables_dir, "trips"), dedupe=False).filter(eda_where()).select(*cols)


def enriched_eda_rides(
    spark: SparkSession, tables_dir: str, cols: Sequence[str] = ("ride_id", "duration_s")
) -> DataFrame:
    """EDA rides with start capacity and both stations' coordinates."""
    keep = list(dict.fromkeys([*cols, "start_station_id", "end_station_id"]))
    return joins.attach_both_stations(eda_rides(spark, tables_dir, keep), stations(spark, tables_dir))


CLEAN_COLS = ["ride_id", "duration_s", "start_ts", "start_station_id", "member_type"]
_ROUND_COLS = ["ride_id", "member_type", "start_station_id", "end_station_id"]
_HOURLY_COLS = ["ride_id", "member_type", "start_ts", "duration_s"]


def clean_ride_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch job's clean rides, filtered before de-duplication."""
    return rides(spark, tables_dir, CLEAN_COLS, filters.clean_rides_predicate())


# --------------------------------------------------------------------------- reading

def read_rides_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rides; the count of unparseable times is logged as a data-quality check."""
    out = rides(spark, tables_dir)
    log.info("rides whose start or end time does not parse: %s", unparsed_time_counts(out))
    return out


def read_stations_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five station columns the jobs use, under canonical names."""
    return stations(spark, tables_dir)


# --------------------------------------------------------------------------- filters and joins

def filter_duration_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides lasting 3 minutes to 1.5 hours, both bounds inclusive."""
    return rides(spark, tables_dir, ["ride_id", "duration_s"], filters.duration_in_range("duration_s"))


def exclude_unknown_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides whose member type is present and not exactly 'Unknown'."""
    return rides(spark, tables_dir, ["ride_id", "member_type"], filters.member_type_not("member_type"))


def exclude_retired_start_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides that do not start at a retired station (the batch job's rule)."""
    return rides(spark, tables_dir, ["ride_id", "start_station_id"], filters.station_not_retired("start_station_id"))


def exclude_retired_both_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides with neither end at a retired station (the exploration rule)."""
    return eda_rides(spark, tables_dir, ["ride_id", "start_station_id", "end_station_id"])


def clean_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch job's clean rides: duration bounds, known member type, live start station."""
    return clean_ride_rows(spark, tables_dir)


def station_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total docks per station: bikes present plus empty docks."""
    return joins.station_capacity(stations(spark, tables_dir))


def attach_start_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rides with start-station coordinates; rides from unknown stations drop out."""
    return joins.attach_start_station(clean_ride_rows(spark, tables_dir), stations(spark, tables_dir)).select(
        "ride_id", "start_station_id", "start_station_lat", "start_station_long"
    )


def attach_both_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ride with start capacity and both stations' coordinates (nulls when unknown)."""
    both = rides(spark, tables_dir, ["ride_id", "start_station_id", "end_station_id"])
    return joins.attach_both_stations(both, stations(spark, tables_dir)).select(
        "ride_id", "station_total_bikes", "start_station_lat", "start_station_long",
        "end_station_lat", "end_station_long",
    )


# --------------------------------------------------------------------------- features

def calendar_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day of week in both conventions, ISO week, month, minute and hour of each start."""
    parts = calendar_parts(F.col("start_ts"))
    return rides(spark, tables_dir, ["ride_id", "start_ts"]).select("ride_id", *[c.alias(n) for n, c in parts.items()])


def cyclical_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sine and cosine pairs of the calendar parts, so that cycle ends meet."""
    feats = cyclical_features(F.col("start_ts"))
    return rides(spark, tables_dir, ["ride_id", "start_ts"]).select("ride_id", *[c.alias(n) for n, c in feats.items()])


def log_duration_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model target ln(1 + seconds) for every ride."""
    return rides(spark, tables_dir, ["ride_id", "duration_s"]).select(
        "ride_id", log_label(F.col("duration_s")).alias("label")
    )


def category_crosses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour x weekday and member type x weekday as text categories."""
    wd = F.weekday("start_ts")
    return rides(spark, tables_dir, ["ride_id", "start_ts", "member_type"]).select(
        "ride_id",
        cross(F.hour("start_ts"), wd).alias("hour_and_weekday"),
        cross(F.col("member_type"), wd).alias("member_type_and_weekday"),
    )


def trip_planar_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Straight-line distance in degrees between each ride's stations."""
    both = rides(spark, tables_dir, ["ride_id", "start_station_id", "end_station_id"])
    enriched = joins.attach_both_stations(both, stations(spark, tables_dir))
    return summaries.with_planar_distance(enriched).select("ride_id", "distance_deg")


def stack_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end coordinates of each ride as one point table (two rows per ride)."""
    both = rides(spark, tables_dir, ["ride_id", "start_station_id", "end_station_id"])
    enriched = joins.attach_both_stations(both, stations(spark, tables_dir))
    points = enriched.select(
        "ride_id",
        F.inline(
            F.array(
                F.struct(F.lit("start").alias("role"), F.col("start_station_lat").alias("lat"),
                         F.col("start_station_long").alias("lon")),
                F.struct(F.lit("end").alias("role"), F.col("end_station_lat").alias("lat"),
                         F.col("end_station_long").alias("lon")),
            )
        ),
    )
    return points.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())


# --------------------------------------------------------------------------- monitoring

def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides left after each preparation stage, plus the station count, for monitoring loss."""
    cols = ["ride_id", "duration_s", "member_type", "start_station_id"]
    return prepare.stage_counts(rides(spark, tables_dir, cols), stations(spark, tables_dir))


def missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and NaN counts per column of the typed ride table."""
    return summaries.missing_counts(rides(spark, tables_dir))


# --------------------------------------------------------------------------- counts and shares

def ride_counts_by_member_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rides from known start stations per member type and weekday."""
    joined = joins.attach_start_station(clean_ride_rows(spark, tables_dir), stations(spark, tables_dir))
    return summaries.ride_counts_by_member_weekday(joined)


def longest_ride(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest EDA ride in seconds, minutes and hours."""
    return summaries.longest_ride(eda_lines(spark, tables_dir, ["duration_s"]))


def ride_counts_by_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EDA rides per exact member-type text."""
    return summaries.ride_counts_by_member(eda_rides(spark, tables_dir, ["ride_id", "member_type"]))


def ride_counts_by_member_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EDA rides per member type and calendar month, years pooled."""
    return summaries.ride_counts_by_member_month(eda_rides(spark, tables_dir, ["ride_id", "member_type", "start_ts"]))


def round_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EDA rides, and those returning to their start, per member type."""
    return summaries.round_trip_counts(eda_rides(spark, tables_dir, _ROUND_COLS))


def casual_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Casual EDA rides that return to their start station."""
    return summaries.round_trip_segment(eda_rides(spark, tables_dir, [*_ROUND_COLS, "duration_s"]), "Casual")


def member_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, share, duration, weekend and round-trip shares per member type."""
    cols = [*_ROUND_COLS, "duration_s", "start_ts"]
    return summaries.member_type_profile(eda_rides(spark, tables_dir, cols))


# --------------------------------------------------------------------------- distributions

def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EDA ride durations in 50 equal-width bins, empty bins included."""
    return summaries.histogram(eda_rides(spark, tables_dir, ["ride_id", "duration_s"]), "duration_s", 50)


def log_duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log durations in 50 equal-width bins, empty bins included."""
    logged = eda_rides(spark, tables_dir, ["ride_id", "duration_s"]).select(log_label(F.col("duration_s")).alias("y"))
    return summaries.histogram(logged, "y", 50)


def duration_histogram_by_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log durations of casual and member rides, 50 bins over each group's own range."""
    logged = (
        eda_rides(spark, tables_dir, ["ride_id", "member_type", "duration_s"])
        .filter(F.col("member_type").isin("Casual", "Member"))
        .select("member_type", log_label(F.col("duration_s")).alias("y"))
    )
    return summaries.histogram(logged, "y", 50, ["member_type"])


def hourly_log_duration_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact box statistics of log duration per start hour."""
    hy = summaries.hourly_log_duration(eda_rides(spark, tables_dir, _HOURLY_COLS))
    return summaries.box_stats(hy, "y", ["hour"])


def hourly_member_log_duration_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact box statistics of log duration per start hour and member type."""
    hy = summaries.hourly_log_duration(eda_rides(spark, tables_dir, _HOURLY_COLS)).filter(
        F.col("member_type").isNotNull()
    )
    return summaries.box_stats(hy, "y", ["hour", "member_type"])


def approx_hourly_log_duration_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch quartiles of log duration per start hour, in bounded memory."""
    hy = summaries.hourly_log_duration(eda_rides(spark, tables_dir, _HOURLY_COLS))
    return summaries.approx_quartiles(hy, "y", ["hour"])


def distance_duration_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2-D histogram of distance against duration, the table behind the scatter plot."""
    e = summaries.with_planar_distance(enriched_eda_rides(spark, tables_dir))
    e = e.select(F.col("distance_deg"), F.col("duration_s").cast("double").alias("y"))
    return summaries.density_grid(e, "distance_deg", "y", 50)


def distance_log_duration_density_by_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2-D histogram of distance against log duration per member type, shared edges."""
    e = summaries.with_planar_distance(
        enriched_eda_rides(spark, tables_dir, ["ride_id", "duration_s", "member_type"])
    ).filter(
        F.col("member_type").isNotNull()
    )
    e = e.select("member_type", "distance_deg", log_label(F.col("duration_s")).alias("y"))
    return summaries.density_grid(e, "distance_deg", "y", 50, ["member_type"])


# --------------------------------------------------------------------------- stations and map framing

def station_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of every start station used by EDA rides, for mapping."""
    used = eda_lines(spark, tables_dir, ["start_station_id"])
    return summaries.station_coordinates(used, stations(spark, tables_dir))


def station_bounding_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding box of the used start stations, to frame a map."""
    return summaries.station_bounding_box(station_coordinates(spark, tables_dir))


def cluster_feature_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation of the five typical-ride features."""
    data = summaries.cluster_input(enriched_eda_rides(spark, tables_dir))
    return summaries.feature_moments(data, [n for n, _ in summaries.CLUSTER_FEATURES])


# --------------------------------------------------------------------------- ordering and sampling

def preview_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten rides with the smallest ride ids, for a quick look."""
    return preview(
        rides(spark, tables_dir, ["ride_id", "duration_s", "start_ts", "start_station_id", "member_type"]),
        ["ride_id"],
        10,
    )


def cap_rows_per_file(spark: SparkSession, tables_dir: str, n: int = 300_000) -> DataFrame:
    """At most ``n`` earliest rides per source file (start time, nulls last, then ride id)."""
    base = rides(spark, tables_dir, ["ride_id", "source_file", "start_ts"])
    kept = first_n_per_group(base, ["source_file"], ["start_ts", "ride_id"], n, out="pos")
    return kept.select("ride_id", "source_file", F.col("pos").cast("bigint"))


def sample_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible keyed 50% sample of rides (seed 333) with each ride's draw."""
    return keyed_sample(rides(spark, tables_dir, ["ride_id"]), 0.5, 333).select("ride_id", "u")


# --------------------------------------------------------------------------- activity patterns

def station_usage_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures and arrivals per station and hour, for a station activity map."""
    cols = ["ride_id", "start_ts", "start_station_id", "end_station_id"]
    return summaries.station_usage_by_hour(eda_rides(spark, tables_dir, cols))


def member_weekday_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commute and leisure patterns: rides per member type, weekday and hour."""
    return summaries.member_weekday_hour_counts(eda_rides(spark, tables_dir, _HOURLY_COLS))
