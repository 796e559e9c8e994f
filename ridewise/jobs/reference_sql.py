"""DuckDB statements that state, independently of Spark, what jobs return.

They run over views named after the tables (``trips``, ``stations``,
``trip_scores``) and serve as test oracles.  Shared building blocks come
first; each job's statement is named for what it computes.
"""

# Text of a timestamp accepted by the parser: exactly yyyy-MM-dd HH:mm:ss.
_TS = "[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"


def _parse(col: str) -> str:
    pattern = _TS.replace("{{", "{").replace("}}", "}")
    return f"CASE WHEN regexp_full_match({col}, '{pattern}') THEN try_cast({col} AS TIMESTAMP) END"


# Typed rides, one row per ride_id (repeated export lines are identical copies).
TYPED_RIDES_CTE = f"""
rides AS (
  SELECT CAST(ride_id AS BIGINT) AS ride_id, CAST(duration AS BIGINT) AS duration_s,
         {_parse('start_date')} AS start_ts, {_parse('end_date')} AS end_ts,
         CAST(start_station_number AS INTEGER) AS start_station_id, start_station AS start_station_name,
         CAST(end_station_number AS INTEGER) AS end_station_id, end_station AS end_station_name,
         bike_number AS bike_id, member_type, source_file
  FROM (SELECT DISTINCT * FROM trips)
)"""

STATIONS_CTE = """
st AS (
  SELECT terminal_number AS station_id, latitude AS lat, longitude AS lon,
         number_of_bikes AS bikes, number_of_empty_docks AS empty_docks
  FROM stations
)"""

EDA_CTE = """
eda AS (
  SELECT * FROM rides
  WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
    AND start_station_id NOT IN (31008, 32051, 32034) AND end_station_id NOT IN (31008, 32051, 32034)
)"""

CLEAN_CTE = """
clean AS (
  SELECT ride_id, duration_s, start_ts, start_station_id, member_type FROM rides
  WHERE duration_s BETWEEN 180 AND 5400 AND member_type IS NOT NULL AND member_type <> 'Unknown'
    AND start_station_id IS NOT NULL AND start_station_id NOT IN (31008, 32051, 32034)
)"""

ENRICHED_CTE = """
enriched AS (
  SELECT e.*, CAST(s.bikes + s.empty_docks AS INTEGER) AS station_total_bikes,
         s.lat AS start_station_lat, s.lon AS start_station_long,
         t.lat AS end_station_lat, t.lon AS end_station_long
  FROM eda e LEFT JOIN st s ON s.station_id = e.start_station_id
             LEFT JOIN st t ON t.station_id = e.end_station_id
)"""


def with_ctes(*ctes: str, body: str) -> str:
    """Join named subqueries and a final SELECT into one statement."""
    return "WITH " + ",".join(ctes) + "\n" + body


RIDE_COUNTS_BY_MEMBER_WEEKDAY_SQL = with_ctes(
    TYPED_RIDES_CTE, STATIONS_CTE, CLEAN_CTE,
    body="""
SELECT member_type, CAST(isodow(start_ts) - 1 AS INTEGER) AS weekday, COUNT(*) AS n_rides,
       CAST(SUM(duration_s) AS BIGINT) AS total_duration_s, SUM(duration_s) / COUNT(*) AS mean_duration_s
FROM clean JOIN st ON st.station_id = clean.start_station_id
WHERE start_ts IS NOT NULL
GROUP BY 1, 2""",
)

READ_RIDES_TYPED_SQL = with_ctes(TYPED_RIDES_CTE, body="SELECT * FROM rides")

READ_STATIONS_TYPED_SQL = with_ctes(STATIONS_CTE, body="SELECT * FROM st")

FILTER_DURATION_RANGE_SQL = with_ctes(
    TYPED_RIDES_CTE, body="SELECT ride_id, duration_s FROM rides WHERE duration_s BETWEEN 180 AND 5400"
)

EXCLUDE_UNKNOWN_MEMBERS_SQL = with_ctes(
    TYPED_RIDES_CTE,
    body="SELECT ride_id, member_type FROM rides WHERE member_type IS NOT NULL AND member_type <> 'Unknown'",
)

EXCLUDE_RETIRED_START_STATIONS_SQL = with_ctes(
    TYPED_RIDES_CTE,
    body="""SELECT ride_id, start_station_id FROM rides
WHERE start_station_id IS NOT NULL AND start_station_id NOT IN (31008, 32051, 32034)""",
)

EXCLUDE_RETIRED_BOTH_ENDS_SQL = with_ctes(
    TYPED_RIDES_CTE, EDA_CTE, body="SELECT ride_id, start_station_id, end_station_id FROM eda"
)

CLEAN_RIDES_SQL = with_ctes(TYPED_RIDES_CTE, CLEAN_CTE, body="SELECT * FROM clean")

STATION_CAPACITY_SQL = with_ctes(
    STATIONS_CTE, body="SELECT station_id, CAST(bikes + empty_docks AS INTEGER) AS total_bikes FROM st"
)

ATTACH_START_STATION_SQL = with_ctes(
    TYPED_RIDES_CTE, STATIONS_CTE, CLEAN_CTE,
    body="""SELECT ride_id, start_station_id, lat AS start_station_lat, lon AS start_station_long
FROM clean JOIN st ON st.station_id = clean.start_station_id""",
)

ATTACH_BOTH_STATIONS_SQL = with_ctes(
    TYPED_RIDES_CTE, STATIONS_CTE,
    body="""SELECT r.ride_id, CAST(s.bikes + s.empty_docks AS INTEGER) AS station_total_bikes,
       s.lat AS start_station_lat, s.lon AS start_station_long, t.lat AS end_station_lat, t.lon AS end_station_long
FROM rides r LEFT JOIN st s ON s.station_id = r.start_station_id LEFT JOIN st t ON t.station_id = r.end_station_id""",
)

CALENDAR_PARTS_SQL = with_ctes(
    TYPED_RIDES_CTE,
    body="""SELECT ride_id, CAST(dayofweek(start_ts) + 1 AS INTEGER) AS day_of_week,
       CAST(isodow(start_ts) - 1 AS INTEGER) AS weekday, CAST(weekofyear(start_ts) AS INTEGER) AS week_of_year,
       CAST(month(start_ts) AS INTEGER) AS month, CAST(minute(start_ts) AS INTEGER) AS minute,
       CAST(hour(start_ts) AS INTEGER) AS hour
FROM rides""",
)

CYCLICAL_TIME_FEATURES_SQL = with_ctes(
    TYPED_RIDES_CTE,
    body="""SELECT ride_id,
  sin(2*pi()*(dayofweek(start_ts)+1)/7) AS sin_day_of_week, cos(2*pi()*(dayofweek(start_ts)+1)/7) AS cos_day_of_week,
  sin(2*pi()*weekofyear(start_ts)/53) AS sin_week_of_year, cos(2*pi()*weekofyear(start_ts)/53) AS cos_week_of_year,
  sin(2*pi()*(month(start_ts)-1)/12) AS sin_month, cos(2*pi()*(month(start_ts)-1)/12) AS cos_month,
  sin(2*pi()*minute(start_ts)/60) AS sin_minute, cos(2*pi()*minute(start_ts)/60) AS cos_minute,
  sin(2*pi()*hour(start_ts)/24) AS sin_hour, cos(2*pi()*hour(start_ts)/24) AS cos_hour
FROM rides""",
)

LOG_DURATION_LABEL_SQL = with_ctes(
    TYPED_RIDES_CTE,
    body="SELECT ride_id, CASE WHEN duration_s > -1 THEN ln(1 + duration_s) END AS label FROM rides",
)

CATEGORY_CROSSES_SQL = with_ctes(
    TYPED_RIDES_CTE,
    body="""SELECT ride_id, CAST(hour(start_ts) AS VARCHAR) || '_' || CAST(isodow(start_ts) - 1 AS VARCHAR) AS hour_and_weekday,
       member_type || '_' || CAST(isodow(start_ts) - 1 AS VARCHAR) AS member_type_and_weekday
FROM rides""",
)

TRIP_PLANAR_DISTANCE_SQL = with_ctes(
    TYPED_RIDES_CTE, STATIONS_CTE,
    body="""SELECT r.ride_id, sqrt((s.lat - t.lat)*(s.lat - t.lat) + (s.lon - t.lon)*(s.lon - t.lon)) AS distance_deg
FROM rides r LEFT JOIN st s ON s.station_id = r.start_station_id LEFT JOIN st t ON t.station_id = r.end_station_id""",
)

STACK_ENDPOINTS_SQL = with_ctes(
    TYPED_RIDES_CTE, STATIONS_CTE,
    body="""SELECT r.ride_id, 'start' AS role, s.lat, s.lon FROM rides r JOIN st s ON s.station_id = r.start_station_id
WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
UNION ALL
SELECT r.ride_id, 'end' AS role, t.lat, t.lon FROM rides r JOIN st t ON t.station_id = r.end_station_id
WHERE t.lat IS NOT NULL AND t.lon IS NOT NULL""",
)

STAGE_COUNTS_SQL = with_ctes(
    TYPED_RIDES_CTE, STATIONS_CTE,
    body="""SELECT 'read' AS stage, COUNT(*) AS n_rows FROM rides
UNION ALL SELECT 'duration', COUNT(*) FROM rides WHERE duration_s BETWEEN 180 AND 5400
UNION ALL SELECT 'member', COUNT(*) FROM rides WHERE duration_s BETWEEN 180 AND 5400 AND member_type <> 'Unknown'
UNION ALL SELECT 'station', COUNT(*) FROM rides WHERE duration_s BETWEEN 180 AND 5400 AND member_type <> 'Unknown'
  AND start_station_id NOT IN (31008, 32051, 32034)
UNION ALL SELECT 'joined', COUNT(*) FROM rides JOIN st ON st.station_id = rides.start_station_id
  WHERE duration_s BETWEEN 180 AND 5400 AND member_type <> 'Unknown' AND start_station_id NOT IN (31008, 32051, 32034)
UNION ALL SELECT 'stations', COUNT(*) FROM st""",
)

MISSING_COUNTS_SQL = with_ctes(
    TYPED_RIDES_CTE,
    body="""SELECT column_name, n_null, CAST(0 AS BIGINT) AS n_nan FROM (
  UNPIVOT (SELECT COUNT(*) - COUNT(ride_id) AS ride_id, COUNT(*) - COUNT(duration_s) AS duration_s,
                  COUNT(*) - COUNT(start_ts) AS start_ts, COUNT(*) - COUNT(end_ts) AS end_ts,
                  COUNT(*) - COUNT(start_station_id) AS start_station_id, COUNT(*) - COUNT(start_station_name) AS start_station_name,
                  COUNT(*) - COUNT(end_station_id) AS end_station_id, COUNT(*) - COUNT(end_station_name) AS end_station_name,
                  COUNT(*) - COUNT(bike_id) AS bike_id, COUNT(*) - COUNT(member_type) AS member_type,
                  COUNT(*) - COUNT(source_file) AS source_file FROM rides)
  ON COLUMNS(*) INTO NAME column_name VALUE n_null)""",
)

LONGEST_RIDE_SQL = with_ctes(
    TYPED_RIDES_CTE, EDA_CTE,
    body="""SELECT MAX(duration_s) AS max_duration_s, round_even(MAX(duration_s) / 60.0, 2) AS max_minutes,
       round_even(MAX(duration_s) / 3600.0, 2) AS max_hours FROM eda""",
)

RIDE_COUNTS_BY_MEMBER_SQL = with_ctes(
    TYPED_RIDES_CTE, EDA_CTE, body="SELECT member_type, COUNT(*) AS n_rides FROM eda GROUP BY 1"
)

RIDE_COUNTS_BY_MEMBER_MONTH_SQL = with_ctes(
    TYPED_RIDES_CTE, EDA_CTE,
    body="""SELECT member_type, CAST(month(start_ts) AS INTEGER) AS month, COUNT(*) AS n_rides
FROM eda WHERE start_ts IS NOT NULL GROUP BY 1, 2""",
)

ROUND_TRIP_COUNTS_SQL = with_ctes(
    TYPED_RIDES_CTE, EDA_CTE,
    body="""SELECT member_type, COUNT(*) AS n_rides, COUNT(*) FILTER (WHERE start_station_id = end_station_id) AS n_round_trips
FROM eda GROUP BY 1""",
)

CASUAL_ROUND_TRIPS_SQL = with_ctes(
    TYPED_RIDES_CTE, EDA_CTE,
    body="""SELECT ride_id, start_station_id AS station_id, duration_s FROM eda
WHERE member_type = 'Casual' AND start_station_id = end_station_id""",
)


def _histogram(source: str, value: str, n_bins: int, group: str | None = None) -> tuple[list[str], str]:
    """CTEs and final SELECT of an equal-width histogram, empty bins included."""
    g = f"{group}, " if group else ""
    on = f"USING ({group})" if group else "ON TRUE"
    by = f"GROUP BY {group}" if group else ""
    ctes = [
        f"""
hx AS (SELECT {g}CAST({value} AS DOUBLE) AS x FROM {source} WHERE {value} IS NOT NULL)""",
        f"""
hs AS (SELECT {g}CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS lo,
              CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS hi FROM hx {by})""",
        f"""
hb AS (SELECT {g}CAST(LEAST(GREATEST(floor((x - lo) / ((hi - lo) / {n_bins})), 0), {n_bins - 1}) AS INTEGER) AS bin,
              COUNT(*) AS n FROM hx JOIN hs {on} GROUP BY ALL)""",
    ]
    body = f"""
SELECT {g}CAST(b.bin AS INTEGER) AS bin, lo + b.bin * ((hi - lo) / {n_bins}) AS bin_lo,
       lo + (b.bin + 1) * ((hi - lo) / {n_bins}) AS bin_hi, COALESCE(n, 0) AS n
FROM hs CROSS JOIN (SELECT range AS bin FROM range({n_bins})) b LEFT JOIN hb USING ({g}bin)"""
    return ctes, body


_h = _histogram("eda", "duration_s", 50)
DURATION_HISTOGRAM_SQL = with_ctes(TYPED_RIDES_CTE, EDA_CTE, *_h[0], body=_h[1])

_h = _histogram("(SELECT ln(1 + duration_s) AS y FROM eda WHERE duration_s > -1)", "y", 50)
LOG_DURATION_HISTOGRAM_SQL = with_ctes(TYPED_RIDES_CTE, EDA_CTE, *_h[0], body=_h[1])

_h = _histogram(
    "(SELECT member_type, ln(1 + duration_s) AS y FROM eda WHERE duration_s > -1 AND member_type IN ('Casual', 'Member'))",
    "y", 50, "member_type",
)
DURATION_HISTOGRAM_BY_MEMBER_SQL = with_ctes(TYPED_RIDES_CTE, EDA_CTE, *_h[0], body=_h[1])

MEMBER_TYPE_PROFILE_SQL = with_ctes(
    TYPED_RIDES_CTE, EDA_CTE,
    body="""SELECT member_type, COUNT(*) AS n_rides, COUNT(*) / SUM(COUNT(*)) OVER () AS share_of_rides,
       AVG(duration_s) AS mean_duration_s,
       CASE WHEN COUNT(start_ts) > 0 THEN (COUNT(*) FILTER (WHERE isodow(start_ts) >= 6)) / COUNT(start_ts) END AS weekend_share,
       (COUNT(*) FILTER (WHERE start_station_id = end_station_id)) / COUNT(*) AS round_trip_share
FROM eda GROUP BY 1""",
)

_HOURLY = """
hy AS (SELECT CAST(hour(start_ts) AS INTEGER) AS hour, member_type, ln(1 + duration_s) AS y FROM eda
       WHERE start_ts IS NOT NULL AND duration_s > -1)"""


def _box(group: str, where: str) -> tuple[list[str], str]:
    """CTEs and SELECT of exact box statistics of ``hy.y`` per ``group``."""
    ctes = [
        f"""
q AS (SELECT {group}, COUNT(*) AS n, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median,
             quantile_cont(y, 0.75) AS q3 FROM hy WHERE {where} GROUP BY ALL)""",
        f"""
w AS (SELECT {group}, MIN(y) FILTER (WHERE y >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             MAX(y) FILTER (WHERE y <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM hy JOIN q USING ({group}) GROUP BY ALL)""",
        f"""
o AS (SELECT {group}, COUNT(*) FILTER (WHERE y < lower_whisker OR y > upper_whisker) AS n_outliers
      FROM hy JOIN w USING ({group}) GROUP BY ALL)""",
    ]
    body = f"""
SELECT {group}, n, q1, median, q3, lower_whisker, upper_whisker, n_outliers
FROM q JOIN w USING ({group}) JOIN o USING ({group})"""
    return ctes, body


_b = _box("hour", "TRUE")
HOURLY_LOG_DURATION_BOX_STATS_SQL = with_ctes(TYPED_RIDES_CTE, EDA_CTE, _HOURLY, *_b[0], body=_b[1])

_b = _box("hour, member_type", "member_type IS NOT NULL")
HOURLY_MEMBER_LOG_DURATION_BOX_STATS_SQL = with_ctes(
    TYPED_RIDES_CTE, EDA_CTE, _HOURLY.replace("duration_s > -1)", "duration_s > -1 AND member_type IS NOT NULL)"),
    *_b[0], body=_b[1],
)


def _density(y_expr: str, group: str | None, log_scale: bool) -> tuple[list[str], str]:
    g = f"{group}, " if group else ""
    y_where = " AND duration_s > -1" if log_scale else ""
    extra = f" AND {group} IS NOT NULL" if group else ""
    ctes = [
        f"""
dx AS (SELECT {g}sqrt((start_station_lat - end_station_lat)*(start_station_lat - end_station_lat)
              + (start_station_long - end_station_long)*(start_station_long - end_station_long)) AS x,
              {y_expr} AS y FROM enriched WHERE duration_s IS NOT NULL{y_where}{extra})""",
        """
dv AS (SELECT * FROM dx WHERE x IS NOT NULL AND y IS NOT NULL)""",
        """
ds AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS xlo,
              CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS xhi,
              CASE WHEN MIN(y) = MAX(y) THEN MIN(y) - 0.5 ELSE MIN(y) END AS ylo,
              CASE WHEN MIN(y) = MAX(y) THEN MAX(y) + 0.5 ELSE MAX(y) END AS yhi FROM dv)""",
    ]
    body = f"""
SELECT {g}CAST(LEAST(GREATEST(floor((x - xlo) / ((xhi - xlo) / 50)), 0), 49) AS INTEGER) AS x_bin,
       CAST(LEAST(GREATEST(floor((y - ylo) / ((yhi - ylo) / 50)), 0), 49) AS INTEGER) AS y_bin, COUNT(*) AS n
FROM dv CROSS JOIN ds GROUP BY ALL"""
    return ctes, body


_d = _density("CAST(duration_s AS DOUBLE)", None, log_scale=False)
DISTANCE_DURATION_DENSITY_SQL = with_ctes(
    TYPED_RIDES_CTE, STATIONS_CTE, EDA_CTE, ENRICHED_CTE, *_d[0], body=_d[1]
)
_d = _density("ln(1 + duration_s)", "member_type", log_scale=True)
DISTANCE_LOG_DURATION_DENSITY_BY_MEMBER_SQL = with_ctes(
    TYPED_RIDES_CTE, STATIONS_CTE, EDA_CTE, ENRICHED_CTE, *_d[0], body=_d[1]
)

STATION_COORDINATES_SQL = with_ctes(
    TYPED_RIDES_CTE, STATIONS_CTE, EDA_CTE,
    body="""SELECT u.station_id, st.lat, st.lon
FROM (SELECT DISTINCT start_station_id AS station_id FROM eda) u LEFT JOIN st USING (station_id)""",
)

STATION_BOUNDING_BOX_SQL = with_ctes(
    TYPED_RIDES_CTE, STATIONS_CTE, EDA_CTE,
    body="""SELECT MIN(lat) AS min_lat, MAX(lat) AS max_lat, MIN(lon) AS min_lon, MAX(lon) AS max_lon
FROM (SELECT DISTINCT start_station_id AS station_id FROM eda) u LEFT JOIN st USING (station_id)""",
)

CLUSTER_FEATURE_MOMENTS_SQL = with_ctes(
    TYPED_RIDES_CTE, STATIONS_CTE, EDA_CTE, ENRICHED_CTE,
    """
cf AS (SELECT start_station_lat AS start_lat, start_station_long AS start_long, end_station_lat AS end_lat,
              end_station_long AS end_long, CAST(duration_s AS DOUBLE) AS duration_s FROM enriched
       WHERE start_station_lat IS NOT NULL AND start_station_long IS NOT NULL AND end_station_lat IS NOT NULL
         AND end_station_long IS NOT NULL AND duration_s IS NOT NULL)""",
    body="""SELECT 'start_lat' AS feature, AVG(start_lat) AS mean, stddev_pop(start_lat) AS sd FROM cf
UNION ALL SELECT 'start_long', AVG(start_long), stddev_pop(start_long) FROM cf
UNION ALL SELECT 'end_lat', AVG(end_lat), stddev_pop(end_lat) FROM cf
UNION ALL SELECT 'end_long', AVG(end_long), stddev_pop(end_long) FROM cf
UNION ALL SELECT 'duration_s', AVG(duration_s), stddev_pop(duration_s) FROM cf""",
)

PREVIEW_RIDES_SQL = with_ctes(
    TYPED_RIDES_CTE,
    body="SELECT ride_id, duration_s, start_ts, start_station_id, member_type FROM rides ORDER BY ride_id LIMIT 10",
)

CAP_ROWS_PER_FILE_SQL = with_ctes(
    TYPED_RIDES_CTE,
    body="""SELECT ride_id, source_file, pos FROM (
  SELECT ride_id, source_file,
         row_number() OVER (PARTITION BY source_file ORDER BY start_ts ASC NULLS LAST, ride_id) AS pos FROM rides)
WHERE pos <= 300000""",
)

_U = "CAST(('0x' || substr(md5('{seed}:' || CAST(ride_id AS VARCHAR)), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0"

SAMPLE_RIDES_SQL = with_ctes(
    TYPED_RIDES_CTE,
    body=f"SELECT ride_id, u FROM (SELECT ride_id, {_U.format(seed=333)} AS u FROM rides) WHERE u < 0.5",
)

PREPARED_CTE = """
prep AS (
  SELECT c.ride_id, ln(1 + c.duration_s) AS label, c.member_type,
         st.lat AS start_station_lat, st.lon AS start_station_long,
         sin(2*pi()*(dayofweek(start_ts)+1)/7) AS sin_day_of_week, cos(2*pi()*(dayofweek(start_ts)+1)/7) AS cos_day_of_week,
         sin(2*pi()*weekofyear(start_ts)/53) AS sin_week_of_year, cos(2*pi()*weekofyear(start_ts)/53) AS cos_week_of_year,
         sin(2*pi()*(month(start_ts)-1)/12) AS sin_month, cos(2*pi()*(month(start_ts)-1)/12) AS cos_month,
         sin(2*pi()*minute(start_ts)/60) AS sin_minute, cos(2*pi()*minute(start_ts)/60) AS cos_minute,
         sin(2*pi()*hour(start_ts)/24) AS sin_hour, cos(2*pi()*hour(start_ts)/24) AS cos_hour,
         CAST(hour(start_ts) AS VARCHAR) || '_' || CAST(dayofweek(start_ts) + 1 AS VARCHAR) AS hour_and_day_of_week,
         c.member_type || '_' || CAST(dayofweek(start_ts) + 1 AS VARCHAR) AS member_type_and_day_of_week
  FROM clean c JOIN st ON st.station_id = c.start_station_id
  WHERE c.start_ts IS NOT NULL AND st.lat IS NOT NULL AND st.lon IS NOT NULL
)"""

PREPARE_TRAINING_TABLE_SQL = with_ctes(
    TYPED_RIDES_CTE, STATIONS_CTE, CLEAN_CTE, PREPARED_CTE, body="SELECT * FROM prep"
)

SPLIT_TRAIN_TEST_SQL = with_ctes(
    TYPED_RIDES_CTE, STATIONS_CTE, CLEAN_CTE, PREPARED_CTE,
    body=f"SELECT ride_id, CASE WHEN {_U.format(seed=33)} < 0.7 THEN 'train' ELSE 'test' END AS split FROM prep",
)

EXACT_HOLDOUT_SQL = with_ctes(
    TYPED_RIDES_CTE, STATIONS_CTE, CLEAN_CTE, PREPARED_CTE,
    body=f"""SELECT ride_id FROM (
  SELECT ride_id, row_number() OVER (ORDER BY {_U.format(seed=33)}, ride_id) AS rn FROM prep)
WHERE rn <= (SELECT round_even(0.33 * COUNT(*), 0) FROM prep)""",
)

TRAINING_COMPLEMENT_SQL = with_ctes(
    TYPED_RIDES_CTE, STATIONS_CTE, CLEAN_CTE, PREPARED_CTE,
    body=f"""SELECT ride_id FROM (
  SELECT ride_id, row_number() OVER (ORDER BY {_U.format(seed=33)}, ride_id) AS rn FROM prep)
WHERE rn > (SELECT round_even(0.33 * COUNT(*), 0) FROM prep)""",
)

SCORED_CTE = """
scored AS (
  SELECT s.model, s.ride_id, s.prediction, r.duration_s, r.start_ts, r.member_type,
         ln(1 + r.duration_s) AS label, ln(1 + r.duration_s) - s.prediction AS residual
  FROM trip_scores s JOIN rides r USING (ride_id)
  WHERE r.duration_s > -1 AND lower(CAST(s.prediction AS VARCHAR)) NOT IN ('nan', '-nan')
)"""

_ALL_SCORES = """
allsc AS (
  SELECT s.model, r.duration_s, s.prediction,
         (r.ride_id IS NOT NULL AND r.duration_s > -1
          AND lower(CAST(s.prediction AS VARCHAR)) NOT IN ('nan', '-nan')) AS counted
  FROM trip_scores s LEFT JOIN rides r USING (ride_id)
)"""

HOLDOUT_RMSE_SQL = with_ctes(
    TYPED_RIDES_CTE, _ALL_SCORES,
    body="""SELECT model, COUNT(*) FILTER (WHERE counted) AS n,
       sqrt(AVG(CASE WHEN counted THEN (ln(1 + duration_s) - prediction) * (ln(1 + duration_s) - prediction) END)) AS rmse
FROM allsc GROUP BY 1""",
)

RMSE_ORIGINAL_UNITS_SQL = with_ctes(
    TYPED_RIDES_CTE, _ALL_SCORES,
    """
se AS (SELECT model, sqrt(AVG(CASE WHEN counted THEN (duration_s - (exp(prediction) - 1)) * (duration_s - (exp(prediction) - 1)) END)) AS rmse_seconds
       FROM allsc GROUP BY 1)""",
    body="SELECT model, rmse_seconds, round_even(rmse_seconds / 60, 2) AS rmse_minutes FROM se",
)

RMSE_BY_MEMBER_TYPE_SQL = with_ctes(
    TYPED_RIDES_CTE, SCORED_CTE,
    body="""SELECT model, member_type, COUNT(*) AS n, sqrt(AVG(residual * residual)) AS rmse,
       AVG(residual) AS mean_residual FROM scored GROUP BY 1, 2""",
)

_h = _histogram("scored", "residual", 10, "model")
RESIDUAL_HISTOGRAM_SQL = with_ctes(TYPED_RIDES_CTE, SCORED_CTE, *_h[0], body=_h[1])

_POSITIONS = """
ps AS (SELECT model, CAST(row_number() OVER (PARTITION BY model ORDER BY start_ts ASC NULLS LAST, ride_id) - 1 AS BIGINT) AS pos,
              residual FROM scored)"""

RESIDUAL_LAG_PAIRS_SQL = with_ctes(
    TYPED_RIDES_CTE, SCORED_CTE, _POSITIONS,
    body="""SELECT a.model, a.pos, a.residual, b.residual AS previous_residual
FROM ps a JOIN ps b ON a.model = b.model AND b.pos = a.pos - 1""",
)

RESIDUAL_RUN_SEQUENCE_SQL = with_ctes(
    TYPED_RIDES_CTE, SCORED_CTE, _POSITIONS,
    body="""SELECT model, pos, residual,
       CASE WHEN COUNT(*) OVER (PARTITION BY model) >= 2 THEN regr_slope(residual, pos) OVER (PARTITION BY model) END AS slope,
       CASE WHEN COUNT(*) OVER (PARTITION BY model) >= 2 THEN regr_intercept(residual, pos) OVER (PARTITION BY model) END AS intercept
FROM ps""",
)

SCORE_COVERAGE_SQL = with_ctes(
    TYPED_RIDES_CTE,
    body="""SELECT model, COUNT(*) AS n_scores,
       COUNT(*) FILTER (WHERE r.ride_id IS NULL) AS n_no_ride,
       COUNT(*) FILTER (WHERE r.ride_id IS NOT NULL AND (r.duration_s IS NULL OR r.duration_s <= -1)) AS n_no_duration,
       COUNT(*) FILTER (WHERE r.ride_id IS NOT NULL AND r.duration_s > -1 AND lower(CAST(s.prediction AS VARCHAR)) IN ('nan', '-nan')) AS n_nan,
       COUNT(*) FILTER (WHERE r.ride_id IS NOT NULL AND r.duration_s > -1 AND lower(CAST(s.prediction AS VARCHAR)) NOT IN ('nan', '-nan')) AS n_counted
FROM trip_scores s LEFT JOIN rides r USING (ride_id) GROUP BY 1""",
)

INDEX_MEMBER_TYPE_SQL = with_ctes(
    TYPED_RIDES_CTE, STATIONS_CTE, CLEAN_CTE, PREPARED_CTE,
    f"""
tr AS (SELECT * FROM prep WHERE {_U.format(seed=33)} < 0.7)""",
    body="""SELECT member_type, CAST(row_number() OVER (ORDER BY COUNT(*) DESC, member_type) - 1 AS INTEGER) AS idx,
       COUNT(*) AS n FROM tr GROUP BY 1""",
)

ZSCORE_CLUSTER_FEATURES_SQL = with_ctes(
    TYPED_RIDES_CTE, STATIONS_CTE, EDA_CTE, ENRICHED_CTE,
    """
cf AS (SELECT ride_id, start_station_lat AS a, start_station_long AS b, end_station_lat AS c,
              end_station_long AS d, CAST(duration_s AS DOUBLE) AS e FROM enriched
       WHERE start_station_lat IS NOT NULL AND start_station_long IS NOT NULL AND end_station_lat IS NOT NULL
         AND end_station_long IS NOT NULL AND duration_s IS NOT NULL)""",
    """
m AS (SELECT AVG(a) AS ma, stddev_pop(a) AS sa, AVG(b) AS mb, stddev_pop(b) AS sb, AVG(c) AS mc,
             stddev_pop(c) AS sc, AVG(d) AS md, stddev_pop(d) AS sd, AVG(e) AS me, stddev_pop(e) AS se FROM cf)""",
    body="""SELECT ride_id,
       CASE WHEN sa = 0 THEN 0.0 ELSE (a - ma) / sa END AS z_start_lat,
       CASE WHEN sb = 0 THEN 0.0 ELSE (b - mb) / sb END AS z_start_long,
       CASE WHEN sc = 0 THEN 0.0 ELSE (c - mc) / sc END AS z_end_lat,
       CASE WHEN sd = 0 THEN 0.0 ELSE (d - md) / sd END AS z_end_long,
       CASE WHEN se = 0 THEN 0.0 ELSE (e - me) / se END AS z_duration
FROM cf CROSS JOIN m""",
)

STATION_USAGE_BY_HOUR_SQL = with_ctes(
    TYPED_RIDES_CTE, EDA_CTE,
    body="""SELECT station_id, hour, CAST(SUM(dep) AS BIGINT) AS n_departures, CAST(SUM(arr) AS BIGINT) AS n_arrivals FROM (
  SELECT start_station_id AS station_id, CAST(hour(start_ts) AS INTEGER) AS hour, 1 AS dep, 0 AS arr FROM eda WHERE start_ts IS NOT NULL
  UNION ALL
  SELECT end_station_id, CAST(hour(start_ts) AS INTEGER), 0, 1 FROM eda WHERE start_ts IS NOT NULL)
GROUP BY 1, 2""",
)

MEMBER_WEEKDAY_HOUR_COUNTS_SQL = with_ctes(
    TYPED_RIDES_CTE, EDA_CTE,
    body="""SELECT member_type, CAST(isodow(start_ts) - 1 AS INTEGER) AS weekday, CAST(hour(start_ts) AS INTEGER) AS hour,
       COUNT(*) AS n_rides, AVG(duration_s) AS mean_duration_s
FROM eda WHERE start_ts IS NOT NULL GROUP BY 1, 2, 3""",
)

STATION_METRICS_SQL = with_ctes(
    TYPED_RIDES_CTE, STATIONS_CTE, EDA_CTE, ENRICHED_CTE,
    body="""SELECT start_station_id AS station_id, COUNT(*) AS n_rides,
       AVG(sqrt(pow(start_station_lat - end_station_lat, 2) + pow(start_station_long - end_station_long, 2))) AS mean_distance_deg,
       median(duration_s) AS median_duration_s
FROM enriched WHERE duration_s BETWEEN 180 AND 5400 AND member_type <> 'Unknown' GROUP BY 1""",
)

STATION_PAIR_FLOWS_SQL = with_ctes(
    TYPED_RIDES_CTE, EDA_CTE,
    body="""SELECT start_station_id, end_station_id, COUNT(*) AS n_rides,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY start_station_id) AS share_of_start,
       median(duration_s) AS median_duration_s
FROM eda GROUP BY 1, 2""",
)

# Areas by plain reachability: every station that a walk over links, in either direction, can visit.
AREAS_CTE = """
pairs AS (SELECT start_station_id AS a, end_station_id AS b, COUNT(*) AS n FROM eda GROUP BY 1, 2),
links AS (SELECT a, b FROM (SELECT a, b, row_number() OVER (PARTITION BY a ORDER BY n DESC, b) AS r
                            FROM pairs WHERE a <> b) WHERE r = 1),
steps AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
nodes AS (SELECT a AS s FROM pairs UNION SELECT b FROM pairs),
reach AS (SELECT s, s AS t FROM nodes UNION SELECT reach.s, steps.b FROM reach JOIN steps ON steps.a = reach.t),
areas AS (SELECT s AS station_id, MIN(t) AS area_id FROM reach GROUP BY 1)"""

STATION_AREAS_SQL = with_ctes(
    TYPED_RIDES_CTE, EDA_CTE, AREAS_CTE, """
shares AS (SELECT x.area_id, SUM(CASE WHEN x.area_id = y.area_id THEN n ELSE 0 END) / SUM(n) AS inside_share
           FROM pairs JOIN areas x ON x.station_id = a JOIN areas y ON y.station_id = b GROUP BY 1)""",
    body="""SELECT station_id, area_id, links.b AS linked_station_id, inside_share
FROM areas LEFT JOIN links ON links.a = station_id LEFT JOIN shares USING (area_id)""",
).replace("WITH", "WITH RECURSIVE", 1)

BIKE_AREA_LOYALTY_SQL = with_ctes(
    TYPED_RIDES_CTE, EDA_CTE, AREAS_CTE, """
homes AS (SELECT bike_id, area_id, COUNT(*) AS n FROM eda JOIN areas ON station_id = start_station_id
          WHERE bike_id IS NOT NULL GROUP BY 1, 2)""",
    body="""SELECT bike_id, CAST(SUM(n) AS BIGINT) AS n_rides, COUNT(*) AS n_areas,
       FIRST(area_id ORDER BY n DESC, area_id) AS home_area_id, MAX(n) / SUM(n) AS home_share
FROM homes GROUP BY 1""",
).replace("WITH", "WITH RECURSIVE", 1)

STATION_REBALANCING_SQL = with_ctes(
    TYPED_RIDES_CTE, """
moves AS (SELECT lag(end_station_id) OVER (PARTITION BY bike_id ORDER BY start_ts, ride_id) AS taken,
                 start_station_id AS brought
          FROM rides WHERE bike_id IS NOT NULL AND start_ts IS NOT NULL)""",
    """
ends AS (SELECT taken AS station_id, 1 AS t, 0 AS b FROM moves WHERE taken <> brought
         UNION ALL SELECT brought, 0, 1 FROM moves WHERE taken <> brought)""",
    body="""SELECT station_id, CAST(SUM(t) AS BIGINT) AS n_taken, CAST(SUM(b) AS BIGINT) AS n_brought,
       CAST(SUM(b) - SUM(t) AS BIGINT) AS net FROM ends GROUP BY 1""",
)

QUARANTINE_REJECTED_RIDES_SQL = with_ctes(
    TYPED_RIDES_CTE, STATIONS_CTE, """
judged AS (SELECT ride_id, source_file, list_filter([
    CASE WHEN lat IS NULL OR lon IS NULL THEN 'coordinates' END,
    CASE WHEN duration_s IS NULL OR duration_s NOT BETWEEN 180 AND 5400 THEN 'duration' END,
    CASE WHEN member_type IS NULL OR member_type = 'Unknown' THEN 'member_type' END,
    CASE WHEN start_station_id IN (31008, 32051, 32034) THEN 'retired_station' END,
    CASE WHEN start_ts IS NULL THEN 'start_date' END], lambda x: x IS NOT NULL) AS reasons
  FROM rides LEFT JOIN st ON station_id = start_station_id)""",
    body="SELECT ride_id, source_file, reasons FROM judged WHERE len(reasons) > 0",
)

FIND_MISSING_STATIONS_SQL = with_ctes(
    TYPED_RIDES_CTE, """
ends AS (SELECT start_station_id AS s, start_station_name AS name, 1 AS a, 0 AS b, start_ts FROM rides
         UNION ALL SELECT end_station_id, end_station_name, 0, 1, start_ts FROM rides),
unknown AS (SELECT * FROM ends WHERE s NOT IN (SELECT terminal_number FROM stations)),
names AS (SELECT s, name, row_number() OVER (PARTITION BY s ORDER BY COUNT(*) DESC, name) AS r
          FROM unknown WHERE name IS NOT NULL GROUP BY s, name)""",
    body="""SELECT unknown.s AS station_id, MIN(names.name) AS station_name, SUM(a) AS n_starts, SUM(b) AS n_ends,
       MIN(start_ts) AS first_ts, MAX(start_ts) AS last_ts
FROM unknown LEFT JOIN names ON names.s = unknown.s AND r = 1 GROUP BY 1""",
)

PEAK_BIKES_IN_USE_SQL = with_ctes(
    TYPED_RIDES_CTE, """
used AS (SELECT start_ts, end_ts FROM rides WHERE end_ts > start_ts),
days AS (SELECT CAST(start_ts AS DATE) AS day, COUNT(*) AS n_rides FROM used GROUP BY 1),
changes AS (SELECT start_ts AS ts, 1 AS x FROM used UNION ALL SELECT end_ts, -1 FROM used
            UNION ALL SELECT CAST(day AS TIMESTAMP), 0 FROM days),
levels AS (SELECT ts, SUM(SUM(x)) OVER (ORDER BY ts) AS bikes FROM changes GROUP BY ts),
ranked AS (SELECT *, row_number() OVER (PARTITION BY CAST(ts AS DATE) ORDER BY bikes DESC, ts) AS r FROM levels)""",
    body="""SELECT day, n_rides, bikes AS peak_bikes, ts AS peak_ts
FROM days JOIN ranked ON CAST(ts AS DATE) = day AND r = 1""",
)
