"""Exploration and preparation jobs against independent DuckDB statements."""

from __future__ import annotations

import pytest

from ridewise.jobs import explore, network, training
from ridewise.jobs import reference_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    (explore.ride_counts_by_member_weekday, sql.RIDE_COUNTS_BY_MEMBER_WEEKDAY_SQL),
    (explore.read_rides_typed, sql.READ_RIDES_TYPED_SQL),
    (explore.read_stations_typed, sql.READ_STATIONS_TYPED_SQL),
    (explore.filter_duration_range, sql.FILTER_DURATION_RANGE_SQL),
    (explore.exclude_unknown_members, sql.EXCLUDE_UNKNOWN_MEMBERS_SQL),
    (explore.exclude_retired_start_stations, sql.EXCLUDE_RETIRED_START_STATIONS_SQL),
    (explore.exclude_retired_both_ends, sql.EXCLUDE_RETIRED_BOTH_ENDS_SQL),
    (explore.clean_rides, sql.CLEAN_RIDES_SQL),
    (explore.station_capacity, sql.STATION_CAPACITY_SQL),
    (explore.attach_start_station, sql.ATTACH_START_STATION_SQL),
    (explore.attach_both_stations, sql.ATTACH_BOTH_STATIONS_SQL),
    (explore.calendar_parts_job, sql.CALENDAR_PARTS_SQL),
    (explore.cyclical_time_features, sql.CYCLICAL_TIME_FEATURES_SQL),
    (explore.log_duration_label, sql.LOG_DURATION_LABEL_SQL),
    (explore.category_crosses, sql.CATEGORY_CROSSES_SQL),
    (explore.trip_planar_distance, sql.TRIP_PLANAR_DISTANCE_SQL),
    (explore.stack_endpoints, sql.STACK_ENDPOINTS_SQL),
    (explore.stage_counts, sql.STAGE_COUNTS_SQL),
    (explore.missing_counts, sql.MISSING_COUNTS_SQL),
    (explore.longest_ride, sql.LONGEST_RIDE_SQL),
    (explore.ride_counts_by_member, sql.RIDE_COUNTS_BY_MEMBER_SQL),
    (explore.ride_counts_by_member_month, sql.RIDE_COUNTS_BY_MEMBER_MONTH_SQL),
    (explore.round_trip_counts, sql.ROUND_TRIP_COUNTS_SQL),
    (explore.casual_round_trips, sql.CASUAL_ROUND_TRIPS_SQL),
    (explore.member_type_profile, sql.MEMBER_TYPE_PROFILE_SQL),
    (explore.duration_histogram, sql.DURATION_HISTOGRAM_SQL),
    (explore.log_duration_histogram, sql.LOG_DURATION_HISTOGRAM_SQL),
    (explore.duration_histogram_by_member, sql.DURATION_HISTOGRAM_BY_MEMBER_SQL),
    (explore.hourly_log_duration_box_stats, sql.HOURLY_LOG_DURATION_BOX_STATS_SQL),
    (explore.hourly_member_log_duration_box_stats, sql.HOURLY_MEMBER_LOG_DURATION_BOX_STATS_SQL),
    (explore.distance_duration_density, sql.DISTANCE_DURATION_DENSITY_SQL),
    (explore.distance_log_duration_density_by_member, sql.DISTANCE_LOG_DURATION_DENSITY_BY_MEMBER_SQL),
    (explore.station_coordinates, sql.STATION_COORDINATES_SQL),
    (explore.station_bounding_box, sql.STATION_BOUNDING_BOX_SQL),
    (explore.cluster_feature_moments, sql.CLUSTER_FEATURE_MOMENTS_SQL),
    (explore.preview_rides, sql.PREVIEW_RIDES_SQL),
    (explore.cap_rows_per_file, sql.CAP_ROWS_PER_FILE_SQL),
    (explore.sample_rides, sql.SAMPLE_RIDES_SQL),
    (explore.station_usage_by_hour, sql.STATION_USAGE_BY_HOUR_SQL),
    (explore.member_weekday_hour_counts, sql.MEMBER_WEEKDAY_HOUR_COUNTS_SQL),
    (network.station_metrics, sql.STATION_METRICS_SQL),
    (network.station_pair_flows, sql.STATION_PAIR_FLOWS_SQL),
    (network.station_areas, sql.STATION_AREAS_SQL),
    (network.bike_area_loyalty, sql.BIKE_AREA_LOYALTY_SQL),
    (network.station_rebalancing, sql.STATION_REBALANCING_SQL),
    (network.find_missing_stations, sql.FIND_MISSING_STATIONS_SQL),
    (network.peak_bikes_in_use, sql.PEAK_BIKES_IN_USE_SQL),
    (training.quarantine_rejected_rides, sql.QUARANTINE_REJECTED_RIDES_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, statement, folder, sf001, odd_dir):
    tables = sf001 if folder == "sf0.01" else odd_dir
    assert_same_rows(job(spark, tables), tables, statement)
