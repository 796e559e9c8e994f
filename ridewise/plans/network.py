"""The station network: flows between stations, areas they form, bikes carried by staff, and bikes in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewise.operators.ordering import running_position
from ridewise.plans.summaries import with_planar_distance
from ridewise.session import bounded_broadcast, checkpointed


def median_duration(rides: DataFrame, *group: str) -> DataFrame:
    """``n_rides`` and the exact ``median_duration_s`` per group; null durations count as rides only.

    Rides collapse into counts per distinct duration before groups meet, so a
    busy group costs as much as it has different whole seconds.
    """
    counts = rides.groupBy(*group, "duration_s").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(*group).agg(
        F.sum("_n").alias("n_rides"),
        F.percentile("duration_s", F.lit(0.5), F.col("_n")).alias("median_duration_s"),
    )


def station_metrics(enriched: DataFrame) -> DataFrame:
    """Rides, mean planar distance and median duration of every start station.

    ``enriched`` has both stations' coordinates.  Rides without a distance
    count everywhere but in its mean.
    """
    rides = with_planar_distance(enriched)
    distance = rides.groupBy("start_station_id").agg(F.avg("distance_deg").alias("mean_distance_deg"))
    return median_duration(rides, "start_station_id").join(distance, "start_station_id").select(
        F.col("start_station_id").alias("station_id"), "n_rides", "mean_distance_deg", "median_duration_s"
    )


def pair_flows(rides: DataFrame) -> DataFrame:
    """Rides from each station to each other, their share of departures, and their median duration."""
    pairs = median_duration(rides, "start_station_id", "end_station_id")
    departures = F.sum("n_rides").over(Window.partitionBy("start_station_id"))
    return pairs.select(
        "start_station_id", "end_station_id", "n_rides",
        (F.col("n_rides") / departures).alias("share_of_start"), "median_duration_s",
    )


def _strongest_links(pairs: DataFrame) -> DataFrame:
    """Each station with the other one that most of its rides go to (ties to the lower number)."""
    stations = pairs.select(F.explode(F.array("start_station_id", "end_station_id")).alias("station_id")).distinct()
    links = (
        pairs.filter(F.col("start_station_id") != F.col("end_station_id"))
        .groupBy(F.col("start_station_id").alias("station_id"))
        .agg(F.max_by("end_station_id", F.struct("n_rides", -F.col("end_station_id"))).alias("linked_station_id"))
    )
    return stations.join(links, "station_id", "left")


def _areas(links: DataFrame) -> DataFrame:
    """``station_id`` and ``area_id`` of stations that links connect, in either direction.

    Every station has one link at most (without one it points to itself), so
    following links from anywhere in an area ends in the same ring.  Each pass
    doubles the steps taken, and the lowest number on the ring names it.
    """
    hops = checkpointed(links.select(
        "station_id", F.coalesce("linked_station_id", "station_id").alias("ahead"), F.col("station_id").alias("lowest")
    ))

    def onward() -> DataFrame:
        then = hops.select(
            F.col("station_id").alias("_at"), F.col("ahead").alias("_ahead"), F.col("lowest").alias("_lowest")
        )
        return hops.join(then, F.col("ahead") == F.col("_at"))

    steps, n = 1, hops.count()
    while steps < n:
        hops = checkpointed(onward().select(
            "station_id", F.col("_ahead").alias("ahead"), F.least("lowest", "_lowest").alias("lowest")
        ))
        steps *= 2
    rings = onward().select("station_id", F.col("_lowest").alias("ring"))
    return rings.select("station_id", F.min("station_id").over(Window.partitionBy("ring")).alias("area_id"))


def station_areas(rides: DataFrame) -> DataFrame:
    """Stations grouped by where most of their rides go, and the share of rides that stay in the area.

    After one aggregation over the rides, everything works on station pairs.
    """
    pairs = checkpointed(rides.groupBy("start_station_id", "end_station_id").agg(F.count(F.lit(1)).alias("n_rides")))
    links = checkpointed(_strongest_links(pairs))
    areas = checkpointed(_areas(links))
    start = bounded_broadcast(areas.select(F.col("station_id").alias("start_station_id"), "area_id"))
    end = bounded_broadcast(areas.select(F.col("station_id").alias("end_station_id"), F.col("area_id").alias("_end_area")))
    inside = F.when(F.col("area_id") == F.col("_end_area"), F.col("n_rides")).otherwise(0)
    shares = (
        pairs.join(start, "start_station_id")
        .join(end, "end_station_id")
        .groupBy("area_id")
        .agg((F.sum(inside) / F.sum("n_rides")).alias("inside_share"))
    )
    return links.join(areas, "station_id").join(shares, "area_id", "left").select(
        "station_id", "area_id", "linked_station_id", "inside_share"
    )


def bike_loyalty(rides: DataFrame, areas: DataFrame) -> DataFrame:
    """Each bike's home area, where most of its rides start (ties to the lower area), and their share."""
    starts = rides.filter(F.col("bike_id").isNotNull()).groupBy("bike_id", "start_station_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    area_of = bounded_broadcast(areas.select(F.col("station_id").alias("start_station_id"), "area_id"))
    by_area = starts.join(area_of, "start_station_id").groupBy("bike_id", "area_id").agg(F.sum("n").alias("n"))
    return by_area.groupBy("bike_id").agg(
        F.sum("n").alias("n_rides"),
        F.count(F.lit(1)).alias("n_areas"),
        F.max_by("area_id", F.struct("n", -F.col("area_id"))).alias("home_area_id"),
        (F.max("n") / F.sum("n")).alias("home_share"),
    )


def rebalancing(rides: DataFrame) -> DataFrame:
    """Bikes taken from and brought to each station between rides.

    A bike that starts elsewhere than it last ended was carried there.  Rides
    are put in order within each bike's month, and months are then linked by
    their first start and last end, so no task sorts the whole life of a label
    that many rides share.
    """
    rides = rides.filter(F.col("bike_id").isNotNull() & F.col("start_ts").isNotNull()).withColumn(
        "month", F.date_trunc("month", "start_ts")
    )
    order = F.struct("start_ts", "ride_id")
    in_month = Window.partitionBy("bike_id", "month").orderBy("start_ts", "ride_id")
    within = rides.select(F.lag("end_station_id").over(in_month).alias("taken"), F.col("start_station_id").alias("brought"))
    months = rides.groupBy("bike_id", "month").agg(
        F.min_by("start_station_id", order).alias("first_start"), F.max_by("end_station_id", order).alias("last_end")
    )
    by_month = Window.partitionBy("bike_id").orderBy("month")
    between = months.select(F.lag("last_end").over(by_month).alias("taken"), F.col("first_start").alias("brought"))
    moves = within.union(between).filter(F.col("taken") != F.col("brought"))
    sides = F.array(
        F.struct(F.col("taken").alias("station_id"), F.lit(1).alias("t"), F.lit(0).alias("b")),
        F.struct(F.col("brought").alias("station_id"), F.lit(0).alias("t"), F.lit(1).alias("b")),
    )
    return moves.select(F.inline(sides)).groupBy("station_id").agg(
        F.sum("t").alias("n_taken"), F.sum("b").alias("n_brought"), (F.sum("b") - F.sum("t")).alias("net")
    )


def missing_stations(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations that rides name but ``stations`` lacks, with their usual name, rides and period of use.

    The name is the one written most often, at either end of a ride; ties go to
    the first by code point.  A round trip counts as a start and as an end.
    """
    known = stations.select("station_id").distinct()
    ends = rides.select(
        "start_ts",
        F.inline(F.array(*(
            F.struct(F.col(f"{end}_station_id").alias("station_id"), F.col(f"{end}_station_name").alias("name"), F.lit(end).alias("end"))
            for end in ("start", "end")
        ))),
    )
    unknown = ends.filter(F.col("station_id").isNotNull()).join(bounded_broadcast(known), "station_id", "left_anti")
    named = unknown.groupBy("station_id", "name").agg(
        F.count_if(F.col("end") == "start").alias("n_starts"),
        F.count_if(F.col("end") == "end").alias("n_ends"),
        F.min("start_ts").alias("first_ts"),
        F.max("start_ts").alias("last_ts"),
    )
    usual = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("n_starts") - F.col("n_ends")).alias("less"), "name")))
    return named.groupBy("station_id").agg(
        usual["name"].alias("station_name"),
        F.sum("n_starts").alias("n_starts"),
        F.sum("n_ends").alias("n_ends"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def peak_in_use(rides: DataFrame) -> DataFrame:
    """For each day on which a ride starts: its rides, the most bikes on the road at once, and when that was first so.

    ``rides`` have ``start_ts`` and a later ``end_ts``.  A bike is on the road
    from its start, included, to its end, excluded.  Starts and ends collapse
    into one change per second before they are ordered and added up.
    """
    days = rides.groupBy(F.to_date("start_ts").alias("day")).agg(F.count(F.lit(1)).alias("n_rides"))
    changes = rides.select(F.inline(F.array(
        F.struct(F.col("start_ts").alias("ts"), F.lit(1).alias("change")), F.struct(F.col("end_ts").alias("ts"), F.lit(-1).alias("change"))
    )))
    # Midnight shows how many bikes a day begins with.
    midnights = days.select(F.col("day").cast("timestamp_ntz").alias("ts"), F.lit(0).alias("change"))
    moments = changes.union(midnights).groupBy("ts").agg(F.sum("change").alias("change"))
    in_use = running_position(moments, ["ts"], weight="change", out="before").select(
        F.to_date("ts").alias("day"), "ts", (F.col("before") + F.col("change")).alias("bikes")
    )
    peaks = in_use.groupBy("day").agg(F.min(F.struct((-F.col("bikes")).alias("less"), "ts")).alias("peak"))
    return days.join(peaks, "day").select("day", "n_rides", (-F.col("peak.less")).alias("peak_bikes"), F.col("peak.ts").alias("peak_ts"))
