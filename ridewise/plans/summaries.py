"""Descriptive summaries of rides: the tables behind the exploration charts.

Every summary is an aggregation that Spark combines map-side before any
shuffle, so its cost grows with the input but its result stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.functions.calendar import calendar_parts
from ridewise.functions.numeric import equal_width_bin, log_label, planar_distance, round_half_even, widened_range
from ridewise.operators.ordering import running_position
from ridewise.session import bounded_broadcast, checkpointed


# --------------------------------------------------------------------------- counts

def ride_counts_by_member_weekday(rides: DataFrame) -> DataFrame:
    """Rides and their durations per member type and weekday (Monday 0)."""
    return (
        rides.filter(F.col("start_ts").isNotNull())
        .groupBy("member_type", F.weekday("start_ts").alias("weekday"))
        .agg(F.count("*").alias("n_rides"), F.sum("duration_s").cast("bigint").alias("total_duration_s"))
        .withColumn("mean_duration_s", F.col("total_duration_s") / F.col("n_rides"))
    )


def ride_counts_by_member(rides: DataFrame) -> DataFrame:
    """Rides per exact member-type text; null is its own group."""
    return rides.groupBy("member_type").agg(F.count("*").alias("n_rides"))


def ride_counts_by_member_month(rides: DataFrame) -> DataFrame:
    """Rides per member type and calendar month, years pooled."""
    return (
        rides.filter(F.col("start_ts").isNotNull())
        .groupBy("member_type", F.month("start_ts").alias("month"))
        .agg(F.count("*").alias("n_rides"))
    )


def round_trip_counts(rides: DataFrame) -> DataFrame:
    """Rides, and rides ending where they began, per member type."""
    return rides.groupBy("member_type").agg(
        F.count("*").alias("n_rides"),
        F.count_if(F.col("start_station_id") == F.col("end_station_id")).alias("n_round_trips"),
    )


def round_trip_segment(rides: DataFrame, member: str = "Casual") -> DataFrame:
    """Rides of one member type (exact text) that return to their start."""
    return rides.filter(
        (F.col("member_type") == member) & (F.col("start_station_id") == F.col("end_station_id"))
    ).select("ride_id", F.col("start_station_id").alias("station_id"), "duration_s")


def member_type_profile(rides: DataFrame) -> DataFrame:
    """Volume, share, mean duration, weekend share and round-trip share per member type."""
    wd = F.weekday("start_ts")
    per = rides.groupBy("member_type").agg(
        F.count("*").alias("n_rides"),
        F.avg("duration_s").alias("mean_duration_s"),
        F.count_if(F.col("start_ts").isNotNull()).alias("_n_parsed"),
        F.count_if(wd >= 5).alias("_n_weekend"),
        F.count_if(F.col("start_station_id") == F.col("end_station_id")).alias("_n_round"),
    )
    # ``per`` holds one row per member type; the total is a window over those few rows.
    total = F.sum("n_rides").over(Window.partitionBy())
    return per.withColumn("_total", total).select(
        "member_type",
        "n_rides",
        (F.col("n_rides") / F.col("_total")).alias("share_of_rides"),
        "mean_duration_s",
        F.when(F.col("_n_parsed") > 0, F.col("_n_weekend") / F.col("_n_parsed")).alias("weekend_share"),
        (F.col("_n_round") / F.col("n_rides")).alias("round_trip_share"),
    )


def longest_ride(rides: DataFrame) -> DataFrame:
    """The longest duration in seconds, minutes and hours (half-even, 2 places)."""
    m = F.max("duration_s")
    return rides.agg(
        m.alias("max_duration_s"),
        round_half_even(m / 60.0).alias("max_minutes"),
        round_half_even(m / 3600.0).alias("max_hours"),
    )


# --------------------------------------------------------------------------- missing values

def missing_counts(df: DataFrame) -> DataFrame:
    """Null and NaN counts per column, in one scan; NaN only for floating columns."""
    aggs = []
    for f in df.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_null__{f.name}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(f.name)).alias(f"n_nan__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"n_nan__{f.name}"))
    wide = df.agg(*aggs)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.col(f"n_null__{f.name}").cast("bigint").alias("n_null"),
                        F.col(f"n_nan__{f.name}").cast("bigint").alias("n_nan"),
                    )
                    for f in df.schema.fields
                ]
            )
        )
    )


# --------------------------------------------------------------------------- histograms

def _attach_stats(data: DataFrame, stats: DataFrame, group: Sequence[str]) -> DataFrame:
    """Attach per-group statistics to every row.

    With groups, ``stats`` holds one row per group and is joined on the group
    keys.  It is checkpointed, so the size check before its broadcast costs no
    further scan of the data.
    Without groups it is a single row, whose values are read once and
    attached as literals.
    """
    if group:
        return data.join(bounded_broadcast(checkpointed(stats)), list(group), "inner")
    row = stats.first()
    if row is None:
        return data.limit(0).withColumns({c: F.lit(None).cast("double") for c in stats.columns})
    return data.withColumns({c: F.lit(row[c]).cast("double") for c in stats.columns})


def histogram(
    df: DataFrame, value: str, n_bins: int, group: Sequence[str] = ()
) -> DataFrame:
    """Equal-width histogram of ``value`` from its minimum to its maximum.

    One row per (group, bin), empty bins included: ``bin``, ``bin_lo``,
    ``bin_hi``, ``n``.  Bin ``i`` covers ``[lo + i*w, lo + (i+1)*w)`` and the
    last bin also holds the maximum.  A constant column is widened by 0.5
    each way.  Each group gets its own range.  Null values are ignored.
    """
    data = df.filter(F.col(value).isNotNull())
    for g in group:
        data = data.filter(F.col(g).isNotNull())
    raw = data.groupBy(*group).agg(
        F.min(value).cast("double").alias("_mn"), F.max(value).cast("double").alias("_mx")
    )
    lo, hi = widened_range(F.col("_mn"), F.col("_mx"))
    stats = raw.select(*group, lo.alias("_lo"), hi.alias("_hi"))
    if not group:
        # A single row of two numbers: read it once, keep the plan a plain scan.
        row = stats.first()
        if row is None or row["_lo"] is None:
            return data.sparkSession.createDataFrame(
                [], "bin int, bin_lo double, bin_hi double, n bigint"
            )
        stats = data.sparkSession.createDataFrame([(row["_lo"], row["_hi"])], "_lo double, _hi double")
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(n_bins))
    bins = stats.select(
        *group, F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"), "_lo", "_hi"
    ).select(
        *group,
        "bin",
        (F.col("_lo") + F.col("bin") * width).alias("bin_lo"),
        (F.col("_lo") + (F.col("bin") + 1) * width).alias("bin_hi"),
    )
    counts = (
        _attach_stats(data, stats, group)
        .groupBy(
            *group,
            equal_width_bin(F.col(value).cast("double"), F.col("_lo"), F.col("_hi"), n_bins).alias("bin"),
        )
        .agg(F.count("*").alias("n"))
    )
    return bins.join(counts, [*group, "bin"], "left").select(
        *group,
        F.col("bin").cast("int"),
        "bin_lo",
        "bin_hi",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def density_grid(
    df: DataFrame, x: str, y: str, n_bins: int = 50, group: Sequence[str] = ()
) -> DataFrame:
    """Two-dimensional histogram with shared edges; one row per non-empty cell.

    Edges come from all rows together (not per group); rows with a null
    ``x`` or ``y`` are ignored.
    """
    data = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    raw = data.agg(
        F.min(x).cast("double").alias("_xmn"), F.max(x).cast("double").alias("_xmx"),
        F.min(y).cast("double").alias("_ymn"), F.max(y).cast("double").alias("_ymx"),
    )
    xlo, xhi = widened_range(F.col("_xmn"), F.col("_xmx"))
    ylo, yhi = widened_range(F.col("_ymn"), F.col("_ymx"))
    stats = raw.select(xlo.alias("_xlo"), xhi.alias("_xhi"), ylo.alias("_ylo"), yhi.alias("_yhi"))
    cells = _attach_stats(data, stats, ()).groupBy(
        *group,
        equal_width_bin(F.col(x).cast("double"), F.col("_xlo"), F.col("_xhi"), n_bins).alias("x_bin"),
        equal_width_bin(F.col(y).cast("double"), F.col("_ylo"), F.col("_yhi"), n_bins).alias("y_bin"),
    )
    return cells.agg(F.count("*").alias("n"))


# --------------------------------------------------------------------------- box statistics

_QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))


def value_counts(df: DataFrame, value: str, group: Sequence[str]) -> DataFrame:
    """(group, value, count) with a map-side combine, materialised once.

    The table is much smaller than the rides and is read several times by
    the box statistics, so it is checkpointed rather than recomputed.
    """
    return checkpointed(df.groupBy(*group, value).agg(F.count("*").alias("_cnt")))


def exact_quartiles(
    df: DataFrame, value: str, group: Sequence[str], freq: DataFrame | None = None
) -> DataFrame:
    """Exact quartiles per group, linear interpolation at position ``p*(n-1)``.

    Values are first collapsed to a frequency table (group, value, count)
    with a map-side combine; cumulative counts then come from
    ``running_position``, so no group is ever held by one task.  The order
    statistics needed (six per group) are picked by a range condition
    against a small target table.
    """
    if freq is None:
        freq = df.groupBy(*group, value).agg(F.count("*").alias("_cnt"))
    cum = running_position(freq, [value], group, weight="_cnt", out="_before")
    sizes = freq.groupBy(*group).agg(F.sum("_cnt").alias("n"))
    targets = []
    for name, p in _QUARTILES:
        h = F.lit(p) * (F.col("n") - 1)
        targets.append(F.struct(F.lit(f"{name}_lo").alias("_which"), F.floor(h).cast("bigint").alias("_j")))
        targets.append(F.struct(F.lit(f"{name}_hi").alias("_which"), F.ceil(h).cast("bigint").alias("_j")))
    tgt = sizes.select(*group, "n", F.inline(F.array(*targets)))
    tgt_r = tgt.withColumnsRenamed({g: f"_t_{g}" for g in group})
    cond = [F.col(g).eqNullSafe(F.col(f"_t_{g}")) for g in group] + [
        F.col("_before") <= F.col("_j"),
        F.col("_j") < F.col("_before") + F.col("_cnt"),
    ]
    # Six target rows per group: adaptive execution broadcasts them.
    picked = cum.join(tgt_r, cond).select(*group, "n", "_which", F.col(value).cast("double").alias("_v"))
    wide = picked.groupBy(*group, "n").pivot("_which", [f"{q}_{s}" for q, _ in _QUARTILES for s in ("lo", "hi")]).agg(
        F.first("_v")
    )
    cols = []
    for name, p in _QUARTILES:
        h = F.lit(p) * (F.col("n") - 1)
        frac = h - F.floor(h)
        cols.append((F.col(f"{name}_lo") + frac * (F.col(f"{name}_hi") - F.col(f"{name}_lo"))).alias(name))
    return wide.select(*group, "n", *cols)


def box_stats(df: DataFrame, value: str, group: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers at the most extreme values within 1.5 IQR, and outliers."""
    freq = value_counts(df, value, group)
    q = exact_quartiles(df, value, group, freq).withColumn("_iqr", F.col("q3") - F.col("q1"))
    fences = q.select(
        *group,
        (F.col("q1") - 1.5 * F.col("_iqr")).alias("_lf"),
        (F.col("q3") + 1.5 * F.col("_iqr")).alias("_uf"),
    )
    v = F.col(value).cast("double")
    whisk = (
        freq.join(fences, list(group))
        .groupBy(*group)
        .agg(
            F.min(F.when(v >= F.col("_lf"), v)).alias("lower_whisker"),
            F.max(F.when(v <= F.col("_uf"), v)).alias("upper_whisker"),
        )
    )
    out_counts = (
        freq.join(whisk, list(group))
        .groupBy(*group)
        .agg(
            F.sum(
                F.when((v < F.col("lower_whisker")) | (v > F.col("upper_whisker")), F.col("_cnt")).otherwise(0)
            ).cast("bigint").alias("n_outliers")
        )
    )
    return (
        q.join(whisk, list(group))
        .join(out_counts, list(group))
        .select(*group, F.col("n").cast("bigint"), "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")
    )


def approx_quartiles(df: DataFrame, value: str, group: Sequence[str], accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles per group from a mergeable sketch (bounded memory).

    The rank error is at most ``n / accuracy``; the default keeps it at 0.1%.
    """
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return df.groupBy(*group).agg(F.count("*").alias("n"), q.alias("_q")).select(
        *group,
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


def hourly_log_duration(rides: DataFrame) -> DataFrame:
    """Rides with a parsed start and duration above -1: ``hour``, ``y = ln(1+s)``."""
    return rides.filter(F.col("start_ts").isNotNull() & (F.col("duration_s") > -1)).select(
        "ride_id", "member_type", F.hour("start_ts").alias("hour"), log_label(F.col("duration_s")).alias("y")
    )


# --------------------------------------------------------------------------- stations

def station_coordinates(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Coordinates of every start station used by rides (null when unknown).

    Distinct stations are found first (a tiny map-side aggregate), then
    joined to the station table, so the join never touches ride rows.
    """
    used = rides.select(F.col("start_station_id").alias("station_id")).distinct()
    dim = bounded_broadcast(stations.select("station_id", "lat", "lon"))
    return used.join(dim, "station_id", "left")


def station_bounding_box(coords: DataFrame) -> DataFrame:
    """Bounding box of station coordinates, over non-null values."""
    return coords.agg(
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
    )


# --------------------------------------------------------------------------- features of typical rides

CLUSTER_FEATURES = (
    ("start_lat", "start_station_lat"),
    ("start_long", "start_station_long"),
    ("end_lat", "end_station_lat"),
    ("end_long", "end_station_long"),
    ("duration_s", "duration_s"),
)


def cluster_input(enriched: DataFrame) -> DataFrame:
    """Rides with all four coordinates and duration present, five feature columns."""
    cols = [F.col(src).cast("double").alias(name) for name, src in CLUSTER_FEATURES]
    cond = None
    for _, src in CLUSTER_FEATURES:
        c = F.col(src).isNotNull()
        cond = c if cond is None else cond & c
    return enriched.filter(cond).select("ride_id", *cols)


def feature_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Mean and population standard deviation per feature, one scan."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m__{f}"), F.stddev_pop(f).alias(f"s__{f}")]
    wide = df.agg(*aggs)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(f).alias("feature"), F.col(f"m__{f}").alias("mean"), F.col(f"s__{f}").alias("sd"))
                    for f in features
                ]
            )
        )
    )


def with_planar_distance(enriched: DataFrame) -> DataFrame:
    """Add ``distance_deg`` between the start and end station coordinates."""
    return enriched.withColumn(
        "distance_deg",
        planar_distance(
            F.col("start_station_lat"), F.col("start_station_long"),
            F.col("end_station_lat"), F.col("end_station_long"),
        ),
    )


def with_calendar_parts(rides: DataFrame) -> DataFrame:
    """Add the six calendar parts of ``start_ts``."""
    return rides.withColumns(calendar_parts(F.col("start_ts")))


# --------------------------------------------------------------------------- activity patterns

def station_usage_by_hour(rides: DataFrame) -> DataFrame:
    """Departures and arrivals per station and start hour (years pooled).

    Each ride counts once at its start station (departure) and once at its
    end station (arrival), both in the hour the ride started.
    """
    hour = F.hour("start_ts")
    ends = rides.filter(F.col("start_ts").isNotNull()).select(
        hour.alias("hour"),
        F.inline(
            F.array(
                F.struct(F.col("start_station_id").alias("station_id"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("end_station_id").alias("station_id"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ),
    )
    return ends.groupBy("station_id", "hour").agg(
        F.sum("dep").cast("bigint").alias("n_departures"), F.sum("arr").cast("bigint").alias("n_arrivals")
    )


def member_weekday_hour_counts(rides: DataFrame) -> DataFrame:
    """Rides and mean duration per member type, weekday (Monday 0) and start hour."""
    return (
        rides.filter(F.col("start_ts").isNotNull())
        .groupBy("member_type", F.weekday("start_ts").alias("weekday"), F.hour("start_ts").alias("hour"))
        .agg(F.count("*").alias("n_rides"), F.avg("duration_s").alias("mean_duration_s"))
    )
