"""Track-level jobs over ``track_samples``: points, distances, speeds, per-recording facts.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewise.functions.calendar import iso_week, iso_year, week_label
from pacewise.functions.labels import format_total_duration
from pacewise.functions.metrics import bpm_band, hr_zone, pace_min_per_km, speed_kmh
from pacewise.functions.weather import weather_key
from pacewise.operators import activities as act
from pacewise.operators import pacing
from pacewise.operators import points as pts
from pacewise.operators.duplicates import duplicate_recordings as duplicates_of
from pacewise.operators.kpis import global_totals as totals_of
from pacewise.operators.ordering import global_prefix_sum
from pacewise.operators.training import hr_histogram as histogram_of
from pacewise.operators.weather import with_weather_cell
from pacewise.plans.inputs import Inputs


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return pts.valid_points(Inputs(spark, data_dir).samples())


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.summarize(_valid(spark, data_dir))


def valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable points (position and time present), repeated rows once, renumbered per file."""
    return _valid(spark, data_dir).select(
        "source_file", "valid_seq", "point_seq", "athlete_id", "lat", "lon",
        "elevation", "recorded_at", "heart_rate", "cadence",
    )


def cumulative_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running great-circle distance along each recording in file order, whatever a recording's size."""
    return pts.cumulative_distance_in_ranges(Inputs(spark, data_dir).samples()).select(
        "source_file", "point_seq", "cumulative_distance_m"
    )


def point_step_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from each valid point to the previous one of its file (0 for the first)."""
    return pts.with_steps(_valid(spark, data_dir)).select("source_file", "point_seq", "step_m")


def kilometre_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time and mean heart rate of every kilometre of every recording."""
    return pacing.kilometre_splits(pts.with_cumulative_distance(_valid(spark, data_dir)))


def recording_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values, clock faults and GPS jumps of every recording: which distances and KPIs can be trusted."""
    inputs = Inputs(spark, data_dir)
    return pacing.recording_quality(inputs.samples(), inputs.headers())


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start time and position, duration, distance and point count per recording."""
    return _summary(spark, data_dir).select(
        "source_file", "athlete_id", "start_time", "start_lat", "start_lon",
        "duration_s", "total_distance_m", "point_count",
    )


def heart_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample mean and maximum heart rate, and the number of samples, per recording."""
    return _summary(spark, data_dir).select(
        "source_file", "avg_heart_rate", "max_heart_rate", F.col("hr_samples").alias("samples")
    )


def activity_pace_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pace (min/km) and speed (km/h) per activity; NULL unless distance and time > 0."""
    s = _summary(spark, data_dir)
    return s.select(
        "source_file",
        pace_min_per_km("total_distance_m", "duration_s").alias("pace_min_per_km"),
        speed_kmh("total_distance_m", "duration_s").alias("speed_kmh"),
    )


def activity_hr_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-rate zone of each activity's mean heart rate against a fixed maximum."""
    s = _summary(spark, data_dir)
    return s.select("source_file", "avg_heart_rate", hr_zone("avg_heart_rate").alias("hr_zone"))


def activity_iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO year, week and week label of each activity's start."""
    s = _summary(spark, data_dir).select(
        "source_file",
        iso_year("start_time").alias("iso_year"),
        iso_week("start_time").alias("iso_week"),
    )
    return s.withColumn("week_label", week_label("iso_year", "iso_week"))


def weather_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather cache cell, hour and key text of each activity's start."""
    s = with_weather_cell(_summary(spark, data_dir))
    return s.select(
        "source_file", "lat_e2", "lon_e2", "hour",
        weather_key("start_lat", "start_lon", "start_time").alias("cache_key"),
    )


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total km, activity count and total duration over all activities."""
    return totals_of(_summary(spark, data_dir))


def totals_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overall totals as an overview prints them: '12,346 km', '815' and '100h00'."""
    totals = global_totals(spark, data_dir)
    return totals.select(
        F.concat(F.format_number(F.bround("total_km"), 0), F.lit(" km")).alias("distance_label"),
        F.col("activity_count").cast("string").alias("activities_label"),
        format_total_duration("total_duration_s").alias("duration_label"),
    )


def route_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where people train: points, activities and athletes per map cell of a thousandth of a degree."""
    return pts.points_per_cell(pts.distinct_valid_points(Inputs(spark, data_dir).samples()))


def athlete_global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total km, activity count and total duration per athlete."""
    return totals_of(_summary(spark, data_dir), by=["athlete_id"])


DEFAULT_PERIOD = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def period_filter(start: dt.date | None, end: dt.date | None) -> F.Column:
    """start <= start_time <= end + 1 day (dates at 00:00 UTC); a missing bound does not filter."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("start_time") >= F.lit(dt.datetime.combine(start, dt.time(), dt.UTC)))
    if end is not None:
        upper = dt.datetime.combine(end + dt.timedelta(days=1), dt.time(), dt.UTC)
        cond = cond & (F.col("start_time") <= F.lit(upper))
    return cond


def filter_period(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = DEFAULT_PERIOD[0],
    end: dt.date | None = DEFAULT_PERIOD[1],
) -> DataFrame:
    """Activities starting inside a date period, the end day included up to the next midnight."""
    s = _summary(spark, data_dir)
    return s.filter(period_filter(start, end)).select("source_file", "start_time")


def mean_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean recorded elevation per recording."""
    return act.mean_elevation(_valid(spark, data_dir))


def elevation_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total climb per recording: positive elevation steps in time order."""
    return act.elevation_gain(_valid(spark, data_dir))


def route_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map centre, start, finish and time-ordered route of each recording."""
    return act.route_geometry(_valid(spark, data_dir))


def duplicate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recordings uploaded again under another name with identical valid points, and their original."""
    inputs = Inputs(spark, data_dir)
    uploads = inputs.headers().select("source_file", "uploaded_at")
    return duplicates_of(pts.distinct_valid_points(inputs.samples()), uploads)


def channel_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each recording has any elevation and any heart rate."""
    return act.channel_availability(Inputs(spark, data_dir).samples().filter(pts.is_valid_point()))


def _speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return pts.with_instant_speed(pts.with_cumulative_distance(_valid(spark, data_dir)))


def instant_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-to-point speed in time order, clamped to a plausible range."""
    return _speeds(spark, data_dir).select("source_file", "point_seq", "speed_kmh")


def performance_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed, elevation and heart rate against elapsed minutes and kilometres."""
    curves = pts.with_elapsed_minutes(_speeds(spark, data_dir))
    return curves.select(
        "source_file", "point_seq", "elapsed_min",
        (F.col("cumulative_distance_m") / 1000.0).alias("km"),
        "speed_kmh", "elevation", "heart_rate",
    )


def activity_track(
    spark: SparkSession, data_dir: str, source_files: Iterable[str] | None = None
) -> DataFrame:
    """All valid points of the chosen recordings (default all), numbered in time order."""
    samples = pts.only_recordings(Inputs(spark, data_dir).samples(), source_files)
    track = pts.with_time_rank(pts.with_cumulative_distance(pts.valid_points(samples)))
    return track.select(
        "source_file", "time_rank", "point_seq", "lat", "lon", "elevation",
        "recorded_at", "heart_rate", "cadence", "cumulative_distance_m",
    )


def heart_rate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recorded heart-rate value of valid points across all recordings."""
    v = pts.distinct_valid_points(Inputs(spark, data_dir).samples())
    return v.filter(F.col("heart_rate").isNotNull()).select("source_file", "point_seq", "heart_rate")


def sample_bpm_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour band of every heart-rate sample on the fixed bpm scale."""
    return heart_rate_samples(spark, data_dir).withColumn("band", bpm_band("heart_rate"))


def hr_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time per 5 bpm bin over 80-205 bpm across all samples."""
    v = pts.distinct_valid_points(Inputs(spark, data_dir).samples())
    return histogram_of(v)


def athlete_hr_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-rate time histogram per athlete (25 rows per athlete with any heart rate)."""
    v = pts.distinct_valid_points(Inputs(spark, data_dir).samples())
    return histogram_of(v, by=("athlete_id",))


# Keep every fifth point of the whole sequence.
DOWNSAMPLE_STEP = 5


def downsample_points(
    spark: SparkSession, data_dir: str, step: int = DOWNSAMPLE_STEP, within_recording: bool = False
) -> DataFrame:
    """Every ``step``-th valid point of the whole table ordered by (source_file, point_seq).

    A point's global position is the number of valid points in recordings
    that sort before its own plus its ``valid_seq``. The per-recording counts
    get their running offsets from ``global_prefix_sum`` (no single-partition
    window), then join back to the points on ``source_file``.

    With ``within_recording`` the stride restarts at the first point of each
    recording instead, so every recording keeps its start; this needs no
    global order at all and is the cheaper choice on very large tables.
    """
    samples = Inputs(spark, data_dir).samples()
    points = pts.valid_points(samples)
    if within_recording:
        return points.filter(F.col("valid_seq") % step == 0).select("source_file", "point_seq", "lat", "lon")
    counts = (
        pts.distinct_valid_points(samples.select("source_file", "point_seq", "lat", "lon", "recorded_at"))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    offsets = global_prefix_sum(counts, ["source_file"], weight="n", name="offset")
    placed = points.join(offsets.select("source_file", "offset"), "source_file")
    kept = placed.filter(((F.col("offset") + F.col("valid_seq")) % step) == 0)
    return kept.select("source_file", "point_seq", "lat", "lon")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables registered as views under their
# own names). Tests compare the jobs above with these plain statements.

VALID_POINTS_CTE = """
v0 AS (
  SELECT DISTINCT source_file, athlete_id, point_seq, lat, lon, elevation,
         timezone('UTC', recorded_at) AS recorded_at, heart_rate, cadence
  FROM track_samples
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND recorded_at IS NOT NULL
),
v AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY source_file ORDER BY point_seq) - 1 AS INTEGER) AS valid_seq
  FROM v0
),
vl AS (
  SELECT *, lag(lat) OVER (PARTITION BY source_file ORDER BY point_seq) AS plat,
            lag(lon) OVER (PARTITION BY source_file ORDER BY point_seq) AS plon
  FROM v
),
va AS (
  SELECT *, pow(sin(radians(lat - plat) / 2), 2)
            + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2) AS a
  FROM vl
),
steps AS (
  SELECT * EXCLUDE (plat, plon, a),
         CASE WHEN plat IS NULL THEN 0.0
              ELSE 2 * 6371000.0 * atan2(sqrt(least(a, 1.0)), sqrt(1 - least(a, 1.0))) END AS step_m
  FROM va
),
cum AS (
  SELECT *, sum(step_m) OVER (PARTITION BY source_file ORDER BY point_seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_distance_m
  FROM steps
),
summary AS (
  SELECT source_file, min(athlete_id) AS athlete_id,
         arg_min(recorded_at, point_seq) AS start_time,
         arg_min(lat, point_seq) AS start_lat, arg_min(lon, point_seq) AS start_lon,
         (epoch_us(arg_max(recorded_at, point_seq)) - epoch_us(arg_min(recorded_at, point_seq))) / 1e6 AS duration_s,
         sum(step_m) AS total_distance_m, CAST(count(*) AS BIGINT) AS point_count,
         avg(heart_rate) AS avg_heart_rate, CAST(max(heart_rate) AS DOUBLE) AS max_heart_rate,
         CAST(count(heart_rate) AS BIGINT) AS hr_samples
  FROM steps GROUP BY source_file
)"""

VALID_POINTS_SQL = f"""WITH {VALID_POINTS_CTE}
SELECT source_file, valid_seq, point_seq, athlete_id, lat, lon, elevation, recorded_at, heart_rate, cadence FROM v"""

CUMULATIVE_DISTANCE_SQL = f"""WITH {VALID_POINTS_CTE}
SELECT source_file, point_seq, cumulative_distance_m FROM cum"""

KILOMETRE_SPLITS_SQL = f"""WITH {VALID_POINTS_CTE},
p AS (
  SELECT *, epoch_us(recorded_at) / 1e6 AS s, lag(cumulative_distance_m) OVER f AS d0, lag(epoch_us(recorded_at) / 1e6) OVER f AS s0
  FROM cum WINDOW f AS (PARTITION BY source_file ORDER BY point_seq)
),
r AS (
  SELECT source_file, max(cumulative_distance_m) AS total, arg_min(s, point_seq) AS first_s, arg_max(s, point_seq) AS last_s
  FROM p GROUP BY source_file
),
k AS (SELECT source_file, total, first_s, last_s, unnest(range(1, CAST(ceil(total / 1000) AS BIGINT) + 1)) AS km FROM r),
e AS (
  SELECT k.source_file, k.km, least(1000.0, total - 1000 * (k.km - 1)) AS distance_m, first_s,
         CASE WHEN total < 1000 * k.km THEN last_s
              ELSE s0 + (1000 * k.km - d0) / (cumulative_distance_m - d0) * (s - s0) END AS end_s
  FROM k LEFT JOIN p ON p.source_file = k.source_file AND p.d0 < 1000 * k.km AND p.cumulative_distance_m >= 1000 * k.km
),
h AS (
  SELECT source_file, CAST(floor(cumulative_distance_m / 1000) AS BIGINT) + 1 AS km, avg(heart_rate) AS avg_heart_rate
  FROM cum GROUP BY ALL
)
SELECT e.source_file, CAST(e.km AS INTEGER) AS km, distance_m,
       end_s - coalesce(lag(end_s) OVER (PARTITION BY e.source_file ORDER BY e.km), first_s) AS seconds, avg_heart_rate
FROM e LEFT JOIN h USING (source_file, km)"""

RECORDING_QUALITY_SQL = f"""WITH {VALID_POINTS_CTE},
n AS (
  SELECT source_file, count(*) AS points, count(*) FILTER (lat IS NULL OR lon IS NULL) AS no_position,
         count(*) FILTER (recorded_at IS NULL) AS no_time, count(*) FILTER (heart_rate IS NULL) AS no_heart_rate
  FROM (SELECT DISTINCT * FROM track_samples) GROUP BY source_file
),
t AS (
  SELECT source_file, step_m,
         (epoch_us(recorded_at) - lag(epoch_us(recorded_at)) OVER (PARTITION BY source_file ORDER BY point_seq)) / 1e6 AS s
  FROM steps
),
q AS (
  SELECT source_file, count(*) FILTER (s < 0) AS clock_back, greatest(max(s), 0) AS longest_gap_s,
         count(*) FILTER (s >= 0 AND step_m / greatest(s, 1) * 3.6 > 80) AS jumps,
         sum(step_m) FILTER (s >= 0 AND step_m / greatest(s, 1) * 3.6 > 80) AS jump_m
  FROM t GROUP BY source_file
)
SELECT n.source_file, points, (SELECT count(*) FROM track_samples s WHERE s.source_file = n.source_file) - points AS repeated_rows,
       no_position, no_time, no_heart_rate, coalesce(clock_back, 0) AS clock_back, coalesce(longest_gap_s, 0.0) AS longest_gap_s,
       coalesce(jumps, 0) AS jumps, coalesce(jump_m, 0.0) AS jump_m,
       n.source_file IN (SELECT source_file FROM activity_headers) AS has_header
FROM n LEFT JOIN q USING (source_file)"""

POINT_STEP_DISTANCE_SQL = f"""WITH {VALID_POINTS_CTE}
SELECT source_file, point_seq, step_m FROM steps"""

ACTIVITY_SUMMARY_SQL = f"""WITH {VALID_POINTS_CTE}
SELECT source_file, athlete_id, start_time, start_lat, start_lon, duration_s, total_distance_m, point_count
FROM summary"""

HEART_RATE_STATS_SQL = f"""WITH {VALID_POINTS_CTE}
SELECT source_file, avg_heart_rate, max_heart_rate, hr_samples AS samples FROM summary"""

ACTIVITY_PACE_SPEED_SQL = f"""WITH {VALID_POINTS_CTE}
SELECT source_file,
  CASE WHEN total_distance_m > 0 AND duration_s > 0 THEN (duration_s / 60) / (total_distance_m / 1000) END AS pace_min_per_km,
  CASE WHEN total_distance_m > 0 AND duration_s > 0 THEN (total_distance_m / 1000) / (duration_s / 3600) END AS speed_kmh
FROM summary"""

ACTIVITY_HR_ZONE_SQL = f"""WITH {VALID_POINTS_CTE}
SELECT source_file, avg_heart_rate,
  CAST(CASE WHEN avg_heart_rate IS NULL THEN NULL
       WHEN avg_heart_rate / 190.0 < 0.6 THEN 1 WHEN avg_heart_rate / 190.0 < 0.7 THEN 2
       WHEN avg_heart_rate / 190.0 < 0.8 THEN 3 WHEN avg_heart_rate / 190.0 < 0.9 THEN 4 ELSE 5 END AS INTEGER) AS hr_zone
FROM summary"""

ACTIVITY_ISO_WEEK_SQL = f"""WITH {VALID_POINTS_CTE}
SELECT source_file, CAST(isoyear(start_time) AS INTEGER) AS iso_year, CAST(week(start_time) AS INTEGER) AS iso_week,
  CAST(isoyear(start_time) AS VARCHAR) || '-S' || lpad(CAST(week(start_time) AS VARCHAR), 2, '0') AS week_label
FROM summary"""

WEATHER_KEYS_SQL = f"""WITH {VALID_POINTS_CTE}
SELECT source_file,
  CAST(CAST(printf('%.2f', start_lat) AS DECIMAL(9,2)) * 100 AS INTEGER) AS lat_e2,
  CAST(CAST(printf('%.2f', start_lon) AS DECIMAL(9,2)) * 100 AS INTEGER) AS lon_e2,
  date_trunc('hour', start_time) AS hour,
  regexp_replace(printf('%.2f', start_lat), '0$', '') || '_' || regexp_replace(printf('%.2f', start_lon), '0$', '')
    || '_' || strftime(date_trunc('hour', start_time), '%Y-%m-%dT%H:00') AS cache_key
FROM summary"""

GLOBAL_TOTALS_SQL = f"""WITH {VALID_POINTS_CTE}
SELECT coalesce(sum(total_distance_m / 1000), 0.0) AS total_km, CAST(count(*) AS BIGINT) AS activity_count,
       coalesce(sum(duration_s), 0.0) AS total_duration_s
FROM summary"""

ATHLETE_GLOBAL_TOTALS_SQL = f"""WITH {VALID_POINTS_CTE}
SELECT athlete_id, coalesce(sum(total_distance_m / 1000), 0.0) AS total_km,
       CAST(count(*) AS BIGINT) AS activity_count, coalesce(sum(duration_s), 0.0) AS total_duration_s
FROM summary GROUP BY athlete_id"""

TOTALS_LABELS_SQL = f"""WITH t AS ({GLOBAL_TOTALS_SQL})
SELECT format('{{:,}} km', CAST(round_even(total_km, 0) AS BIGINT)) AS distance_label,
       CAST(activity_count AS VARCHAR) AS activities_label,
       format('{{}}h{{:02d}}', CAST(floor(total_duration_s / 3600) AS BIGINT),
              CAST(floor((total_duration_s % 3600) / 60) AS BIGINT)) AS duration_label
FROM t"""

ROUTE_HEATMAP_SQL = f"""WITH {VALID_POINTS_CTE}
SELECT CAST(floor(lat * CAST(1000 AS DOUBLE)) AS BIGINT) AS lat_e3,
       CAST(floor(lon * CAST(1000 AS DOUBLE)) AS BIGINT) AS lon_e3, count(*) AS points,
       count(DISTINCT source_file) AS activities, count(DISTINCT athlete_id) AS athletes
FROM v WHERE isfinite(lat) AND isfinite(lon) GROUP BY ALL"""

FILTER_PERIOD_SQL = f"""WITH {VALID_POINTS_CTE}
SELECT source_file, start_time FROM summary
WHERE start_time >= TIMESTAMP '2024-01-01 00:00:00' AND start_time <= TIMESTAMP '2025-01-01 00:00:00'"""

MEAN_ELEVATION_SQL = f"""WITH {VALID_POINTS_CTE}
SELECT source_file, avg(elevation) AS mean_elevation_m FROM v GROUP BY source_file"""

ELEVATION_GAIN_SQL = f"""WITH {VALID_POINTS_CTE},
e AS (
  SELECT source_file, elevation - lag(elevation) OVER (PARTITION BY source_file ORDER BY recorded_at, point_seq) AS d
  FROM v WHERE elevation IS NOT NULL
),
g AS (SELECT source_file, sum(greatest(coalesce(d, 0), 0)) AS gain, count(*) AS n FROM e GROUP BY source_file)
SELECT f.source_file, CASE WHEN g.n >= 2 AND g.gain > 1 THEN g.gain END AS gain_m
FROM (SELECT DISTINCT source_file FROM v) f LEFT JOIN g USING (source_file)"""

CHANNEL_AVAILABILITY_SQL = f"""WITH {VALID_POINTS_CTE}
SELECT source_file, bool_or(elevation IS NOT NULL) AS has_elevation, bool_or(heart_rate IS NOT NULL) AS has_heart_rate
FROM v GROUP BY source_file"""

SPEED_CTE = """
sp AS (
  SELECT *, lag(cumulative_distance_m) OVER wt AS pc, lag(recorded_at) OVER wt AS pt,
         min(recorded_at) OVER (PARTITION BY source_file) AS t0
  FROM cum WINDOW wt AS (PARTITION BY source_file ORDER BY recorded_at, point_seq)
),
sp2 AS (
  SELECT *, least(greatest(
      CASE WHEN pt IS NULL THEN 0.0 ELSE cumulative_distance_m - pc END
      / CASE WHEN pt IS NULL THEN 1.0 ELSE greatest((epoch_us(recorded_at) - epoch_us(pt)) / 1e6, 0.1) END * 3.6,
      0.0), 80.0) AS speed_kmh
  FROM sp
)"""

INSTANT_SPEED_SQL = f"""WITH {VALID_POINTS_CTE}, {SPEED_CTE}
SELECT source_file, point_seq, speed_kmh FROM sp2"""

PERFORMANCE_CURVES_SQL = f"""WITH {VALID_POINTS_CTE}, {SPEED_CTE}
SELECT source_file, point_seq, (epoch_us(recorded_at) - epoch_us(t0)) / 1e6 / 60 AS elapsed_min,
       cumulative_distance_m / 1000 AS km, speed_kmh, elevation, heart_rate FROM sp2"""

ACTIVITY_TRACK_SQL = f"""WITH {VALID_POINTS_CTE}
SELECT source_file,
  CAST(row_number() OVER (PARTITION BY source_file ORDER BY recorded_at, point_seq) - 1 AS INTEGER) AS time_rank,
  point_seq, lat, lon, elevation, recorded_at, heart_rate, cadence, cumulative_distance_m
FROM cum"""

HEART_RATE_SAMPLES_SQL = f"""WITH {VALID_POINTS_CTE}
SELECT source_file, point_seq, heart_rate FROM v WHERE heart_rate IS NOT NULL"""

SAMPLE_BPM_BAND_SQL = f"""WITH {VALID_POINTS_CTE}
SELECT source_file, point_seq, heart_rate,
  CAST(CASE WHEN heart_rate < 115 THEN 1 WHEN heart_rate < 135 THEN 2 WHEN heart_rate < 155 THEN 3
            WHEN heart_rate < 170 THEN 4 ELSE 5 END AS INTEGER) AS band
FROM v WHERE heart_rate IS NOT NULL"""

HR_HISTOGRAM_CTE = """
hb AS (
  SELECT *, CASE WHEN heart_rate BETWEEN 80 AND 205 THEN least(floor((heart_rate - 80) / 5), 24) END AS bin
  FROM v WHERE heart_rate IS NOT NULL
),
bins AS (SELECT CAST(range AS INTEGER) AS k FROM range(25))"""

HR_HISTOGRAM_SQL = f"""WITH {VALID_POINTS_CTE}, {HR_HISTOGRAM_CTE}
SELECT CAST(80 + 5 * k AS INTEGER) AS bin_lo, CAST(85 + 5 * k AS INTEGER) AS bin_hi,
  CAST(count(hb.bin) AS BIGINT) AS samples, count(hb.bin) / 60.0 AS minutes,
  CAST(CASE WHEN 82.5 + 5 * k < 115 THEN 1 WHEN 82.5 + 5 * k < 135 THEN 2 WHEN 82.5 + 5 * k < 155 THEN 3
            WHEN 82.5 + 5 * k < 170 THEN 4 ELSE 5 END AS INTEGER) AS band
FROM bins LEFT JOIN hb ON hb.bin = bins.k
WHERE (SELECT count(*) FROM hb) > 0
GROUP BY k"""

ATHLETE_HR_HISTOGRAM_SQL = f"""WITH {VALID_POINTS_CTE}, {HR_HISTOGRAM_CTE},
ath AS (SELECT DISTINCT athlete_id FROM hb),
grid AS (SELECT athlete_id, k FROM ath, bins)
SELECT grid.athlete_id, CAST(80 + 5 * k AS INTEGER) AS bin_lo, CAST(85 + 5 * k AS INTEGER) AS bin_hi,
  CAST(count(hb.bin) AS BIGINT) AS samples, count(hb.bin) / 60.0 AS minutes,
  CAST(CASE WHEN 82.5 + 5 * k < 115 THEN 1 WHEN 82.5 + 5 * k < 135 THEN 2 WHEN 82.5 + 5 * k < 155 THEN 3
            WHEN 82.5 + 5 * k < 170 THEN 4 ELSE 5 END AS INTEGER) AS band
FROM grid LEFT JOIN hb ON hb.bin = grid.k AND hb.athlete_id = grid.athlete_id
GROUP BY grid.athlete_id, k"""

DOWNSAMPLE_POINTS_SQL = f"""WITH {VALID_POINTS_CTE}
SELECT source_file, point_seq, lat, lon FROM (
  SELECT *, row_number() OVER (ORDER BY source_file, point_seq) - 1 AS pos FROM v
) WHERE pos % 5 = 0"""

ROUTE_GEOMETRY_SQL = f"""WITH {VALID_POINTS_CTE}
SELECT source_file, avg(lat) AS center_lat, avg(lon) AS center_lon,
       first(lat ORDER BY recorded_at, point_seq) AS start_lat, first(lon ORDER BY recorded_at, point_seq) AS start_lon,
       last(lat ORDER BY recorded_at, point_seq) AS finish_lat, last(lon ORDER BY recorded_at, point_seq) AS finish_lon,
       list({{'lat': lat, 'lon': lon}} ORDER BY recorded_at, point_seq) AS route
FROM v GROUP BY source_file"""

DUPLICATE_RECORDINGS_SQL = f"""WITH {VALID_POINTS_CTE},
content AS (
  SELECT source_file, min(athlete_id) AS athlete_id, CAST(count(*) AS BIGINT) AS point_count,
         string_agg(concat_ws('|', point_seq, lat, lon, coalesce(CAST(elevation AS VARCHAR), 'none'),
                              epoch_us(recorded_at), coalesce(CAST(heart_rate AS VARCHAR), 'none'),
                              coalesce(CAST(cadence AS VARCHAR), 'none')), ';' ORDER BY point_seq) AS body
  FROM v GROUP BY source_file
),
ups AS (SELECT source_file, min(timezone('UTC', uploaded_at)) AS uploaded_at FROM activity_headers GROUP BY source_file),
cu AS (SELECT c.*, u.uploaded_at FROM content c LEFT JOIN ups u USING (source_file)),
groups AS (
  SELECT body, first(source_file ORDER BY uploaded_at NULLS LAST, source_file) AS canonical_file,
         CAST(count(*) AS BIGINT) AS copies
  FROM cu GROUP BY body HAVING count(*) > 1
)
SELECT c.source_file, c.athlete_id, c.point_count, c.uploaded_at, g.canonical_file, g.copies,
       c.source_file <> g.canonical_file AS is_copy
FROM cu c JOIN groups g USING (body)"""
