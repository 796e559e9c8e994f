"""The training table of the duration model, and stage counts that monitor it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.functions.calendar import calendar_parts, cross, cyclical_features
from ridewise.functions.numeric import log_label
from ridewise.operators import filters
from ridewise.operators.joins import attach_start_station
from ridewise.session import bounded_broadcast
from ridewise.schema import MAX_DURATION_S, MIN_DURATION_S, RETIRED_STATIONS, UNKNOWN_MEMBER

TRAINING_COLUMNS = [
    "ride_id",
    "label",
    "member_type",
    "start_station_lat",
    "start_station_long",
    "sin_day_of_week",
    "cos_day_of_week",
    "sin_week_of_year",
    "cos_week_of_year",
    "sin_month",
    "cos_month",
    "sin_minute",
    "cos_minute",
    "sin_hour",
    "cos_hour",
    "hour_and_day_of_week",
    "member_type_and_day_of_week",
]


def trainable_rides(
    rides: DataFrame,
    stations: DataFrame,
    lo: int = MIN_DURATION_S,
    hi: int = MAX_DURATION_S,
) -> DataFrame:
    """Rides a duration model can learn from, with start-station coordinates.

    Keeps rides within the duration bounds, with a known member type, a
    non-retired start station and a parseable start time; inner-joins the
    start station and drops rows without coordinates.
    """
    kept = filters.clean_rides(rides, lo, hi).filter(F.col("start_ts").isNotNull())
    return attach_start_station(kept, stations).filter(
        F.col("start_station_lat").isNotNull() & F.col("start_station_long").isNotNull()
    )


def prepare_training_table(
    rides: DataFrame,
    stations: DataFrame,
    lo: int = MIN_DURATION_S,
    hi: int = MAX_DURATION_S,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Trainable rides with the log label, ten cyclical calendar values and
    two crossed categories (day of week Sunday 1 to Saturday 7).

    ``keep`` names ride columns to carry along."""
    joined = trainable_rides(rides, stations, lo, hi)
    parts = calendar_parts(F.col("start_ts"))
    dow = parts["day_of_week"]
    feats = {"label": log_label(F.col("duration_s"))}
    feats.update(cyclical_features(F.col("start_ts")))
    feats["hour_and_day_of_week"] = cross(parts["hour"], dow)
    feats["member_type_and_day_of_week"] = cross(F.col("member_type"), dow)
    return joined.withColumns(feats).select(*TRAINING_COLUMNS, *keep)


def rejected_rides(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Rides that the training table leaves out, with every reason in alphabetical order.

    Returns ``ride_id``, ``source_file`` and ``reasons``.  Together with the
    training table these are all rides, each once.
    """
    located = stations.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(F.col("station_id").alias("_sid"))
    failed = {
        "coordinates": F.col("_sid").isNull(),
        "duration": ~F.coalesce(filters.duration_in_range(), F.lit(False)),
        "member_type": ~filters.member_type_not(),
        "retired_station": F.col("start_station_id").isin(list(RETIRED_STATIONS)),
        "start_date": F.col("start_ts").isNull(),
    }
    reasons = F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in failed.items())))
    return (
        rides.join(bounded_broadcast(located), F.col("start_station_id") == F.col("_sid"), "left")
        .select("ride_id", "source_file", reasons.alias("reasons"))
        .filter(F.size("reasons") > 0)
    )


def preparation_counts(rides: DataFrame, stations: DataFrame) -> dict[str, int]:
    """Rows left after each filter and after the join, in one scan.

    Also counts joined rows that lack coordinates (dropped before training).
    """
    st = stations.select(
        F.col("station_id").alias("_sid"),
        F.col("lat").isNotNull() & F.col("lon").isNotNull(),
    ).toDF("_sid", "_has_coords")
    d = filters.duration_in_range("duration_s", MIN_DURATION_S, MAX_DURATION_S)
    m = d & filters.member_type_not("member_type")
    s = m & filters.station_not_retired("start_station_id")
    t = s & F.col("start_ts").isNotNull()
    joined = rides.join(bounded_broadcast(st), rides["start_station_id"] == st["_sid"], "left")
    j = t & F.col("_sid").isNotNull()
    row = joined.agg(
        F.count("*").alias("read"),
        F.count_if(d).alias("duration"),
        F.count_if(m).alias("member"),
        F.count_if(s).alias("station"),
        F.count_if(t).alias("start_time"),
        F.count_if(j).alias("joined"),
        F.count_if(j & ~F.col("_has_coords")).alias("no_coordinates"),
    ).first()
    return {k: int(row[k]) for k in row.asDict()}


def stage_counts(rides: DataFrame, stations: DataFrame, retired=RETIRED_STATIONS) -> DataFrame:
    """Rides left after each batch-job stage, plus the station row count.

    Stages, in order: ``read``, ``duration``, ``member``, ``station`` (start
    station non-retired) and ``joined`` (start station present in stations).
    All ride counts come from one aggregation over the rides.
    """
    keys = bounded_broadcast(stations.select(F.col("station_id").alias("_sid")).distinct())
    d = filters.duration_in_range("duration_s")
    m = d & filters.member_type_not("member_type", (UNKNOWN_MEMBER,))
    s = m & filters.station_not_retired("start_station_id", retired)
    joined = rides.join(keys, rides["start_station_id"] == keys["_sid"], "left")
    j = s & F.col("_sid").isNotNull()
    ride_counts = joined.agg(
        F.count("*").alias("read"),
        F.count_if(d).alias("duration"),
        F.count_if(m).alias("member"),
        F.count_if(s).alias("station"),
        F.count_if(j).alias("joined"),
    ).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("stage"), F.col(name).cast("bigint").alias("n_rows"))
                    for name in ("read", "duration", "member", "station", "joined")
                ]
            )
        )
    )
    station_count = stations.agg(F.count("*").cast("bigint").alias("n_rows")).select(
        F.lit("stations").alias("stage"), "n_rows"
    )
    return ride_counts.unionByName(station_count)
