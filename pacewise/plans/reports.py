"""Report jobs over the clean activity table (``(spark, data_dir)`` each).

Jobs whose result does not depend on weather build the clean rows without
the weather join, so they never read the cache.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewise.functions.weather import WEATHER_MEASURES
from pacewise.operators import kpis, reports, training
from pacewise.operators import points as pts
from pacewise.operators.records import RECORD_SPORTS, best_efforts
from pacewise.operators.records import personal_records as records_of
from pacewise.operators.weather import attach_weather as attach
from pacewise.plans.enrich import activity_rows, header_fields
from pacewise.plans.inputs import Inputs
from pacewise.plans.recordings import new_store
from pacewise.plans.tracks import DEFAULT_PERIOD, SPEED_CTE, VALID_POINTS_CTE, period_filter

CLEAN_OUTPUT = (
    "source_file", "athlete_id", "name", "sport_type", "start_time", "duration_s",
    "total_distance_m", "pace_min_per_km", "speed_kmh", "avg_heart_rate",
    "max_heart_rate", "hr_zone", *WEATHER_MEASURES,
)


def enrich_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean activity table: metrics, heart-rate statistics, zone and start weather.

    The table is written as a new version of its own store and returned as
    read back from it.
    """
    store = new_store(spark, "enrich")
    clean = store.stage("clean", Inputs(spark, data_dir).clean())
    store.commit()
    return clean.select(*CLEAN_OUTPUT)


def attach_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather of each activity's start cell and hour (exact match, else NULLs)."""
    inputs = Inputs(spark, data_dir)
    from pacewise.operators.activities import summarize

    starts = summarize(pts.valid_points(inputs.samples()))
    return attach(starts, inputs.weather()).select(
        "source_file", "lat_e2", "lon_e2", "hour", *WEATHER_MEASURES
    )


def _kpi_columns(period: str, by=()) -> list[str]:
    return [
        *by, "year", period, "sport_type", "activity_count", "total_distance_m",
        "total_duration_s", "avg_pace_min_per_km", "avg_speed_kmh", "avg_temperature_c",
    ]


def weekly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per ISO year, ISO week and sport."""
    out = kpis.period_kpis(Inputs(spark, data_dir).clean(), "week")
    return out.select(*_kpi_columns("week"))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per calendar year, month and sport."""
    out = kpis.period_kpis(Inputs(spark, data_dir).clean(), "month")
    return out.select(*_kpi_columns("month"))


def athlete_weekly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly KPIs per athlete, ISO week and sport."""
    out = kpis.period_kpis(Inputs(spark, data_dir).clean(), "week", by=("athlete_id",))
    return out.select(*_kpi_columns("week", ("athlete_id",)))


def weekly_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly kilometres per sport with a readable week label."""
    weekly = kpis.period_kpis(Inputs(spark, data_dir).activities(), "week", with_temperature=False)
    return reports.weekly_distance(weekly)


def sport_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, km and hours per sport, ranked by hours."""
    return kpis.sport_stats(Inputs(spark, data_dir).activities()).select(
        "sport_type", "activity_count", "total_km", "total_hours", "rank"
    )


def sport_duration_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per sport and their share of all training time."""
    return kpis.sport_duration_share(Inputs(spark, data_dir).activities()).select(
        "sport_type", "hours", "total_hours", "pct"
    )


def period_sport_stats(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = DEFAULT_PERIOD[0],
    end: dt.date | None = DEFAULT_PERIOD[1],
) -> DataFrame:
    """Sport statistics and duration shares of the activities inside a date period."""
    acts = Inputs(spark, data_dir).activities().filter(period_filter(start, end))
    stats = kpis.sport_stats(acts)
    share = stats.withColumn("_total", F.sum("total_hours").over(kpis.Window.partitionBy()))
    pct = F.when(F.col("_total") != 0, F.lit(100.0) * F.col("total_hours") / F.col("_total"))
    return share.select(
        "sport_type", "activity_count", "total_km", "total_hours", pct.alias("pct"), "rank"
    )


def trimp_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-weighted training minutes of each activity."""
    return training.trimp_scores(Inputs(spark, data_dir).activities()).select(
        "source_file", "hr_zone", "score"
    )


def weekly_trimp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training load per ISO week over all sports."""
    return training.weekly_trimp(Inputs(spark, data_dir).activities()).select(
        "week_label", "trimp", "activities"
    )


def trimp_load_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's load banded against the peak week."""
    weekly = training.weekly_trimp(Inputs(spark, data_dir).activities())
    return training.load_bands(weekly).select("week_label", "trimp", "band")


def athlete_training_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly load per athlete, banded against that athlete's own peak week."""
    by = ("athlete_id",)
    weekly = training.weekly_trimp(Inputs(spark, data_dir).activities(), by=by)
    return training.load_bands(weekly, by=by).select("athlete_id", "week_label", "trimp", "band")


def personal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastest run for 5 km, 10 km, half marathon and marathon distances."""
    return records_of(Inputs(spark, data_dir).activities())


def athlete_personal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each athlete's fastest runs over the four record distances."""
    out = records_of(Inputs(spark, data_dir).activities(), by=("athlete_id",))
    return out.select(
        "athlete_id", "record", "source_file", "pace_min_per_km", "distance_km", "start_time"
    )


def athlete_best_efforts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each athlete's fastest 1 km, 5 km, 10 km, half marathon and marathon inside any running recording."""
    inputs = Inputs(spark, data_dir)
    runs = header_fields(inputs.headers()).filter(F.lower("_h_sport").isin(*RECORD_SPORTS))
    samples = inputs.samples()
    return best_efforts(pts.valid_points(samples.join(runs, "source_file", "left_semi"), rows=samples.count()))


def athlete_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitness, fatigue and form of each athlete on every training day."""
    return training.athlete_form(Inputs(spark, data_dir).activities())


def activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All activities newest first with their headline numbers."""
    return reports.activity_feed(Inputs(spark, data_dir).activities())


def activity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable pace, duration, sport and date labels per activity."""
    return reports.activity_labels(Inputs(spark, data_dir).activities())


def activity_detail(spark: SparkSession, data_dir: str, source_files=None) -> DataFrame:
    """Detail rows (distance, climb, elevation, weather and its class) of chosen activities."""
    inputs = Inputs(spark, data_dir)
    samples = pts.only_recordings(inputs.samples(), source_files)
    acts = activity_rows(samples, inputs.headers(), elevation=True)
    return reports.activity_detail(attach(acts, inputs.weather()))


def activity_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heading, distance, climb, elevation and weather of each activity's detail page, as printed."""
    inputs = Inputs(spark, data_dir)
    return reports.activity_page_text(attach(inputs.activities(elevation=True), inputs.weather()))


def metric_pairs(spark: SparkSession, data_dir: str, x: str = "temperature", y: str = "pace") -> DataFrame:
    """Two chosen activity metrics per activity for scatter analysis."""
    return reports.metric_pairs(Inputs(spark, data_dir).clean(), x, y)


def weather_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start-weather class of each activity: difficult, optimal or favourable."""
    classed = reports.weather_classes(Inputs(spark, data_dir).clean())
    return classed.select("source_file", "condition")


def weather_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent wind, heat and humidity warning flags per activity."""
    classed = reports.weather_classes(Inputs(spark, data_dir).clean())
    return classed.select("source_file", "wind_alert", "heat_alert", "humidity_alert")


def weather_effect_on_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pace and temperature per sport and start-weather condition."""
    return reports.weather_effect_on_pace(Inputs(spark, data_dir).clean())


# Account whose first and last recordings are compared when none are given.
DEFAULT_COMPARE_ATHLETE = 1000


def compare_activities(
    spark: SparkSession,
    data_dir: str,
    first: str | None = None,
    second: str | None = None,
) -> DataFrame:
    """Two recordings side by side: speed and heart rate against distance, labelled.

    Without arguments the smallest and largest recording name of the default
    account are compared. A name without a valid point adds no rows.
    """
    inputs = Inputs(spark, data_dir)
    samples = inputs.samples()
    if first is None and second is None:
        ends = (
            samples.filter(F.col("athlete_id") == DEFAULT_COMPARE_ATHLETE)
            .agg(F.min("source_file"), F.max("source_file"))
            .first()
        )
        first, second = ends[0], ends[1]
    chosen = [(slot, f) for slot, f in ((1, first), (2, second)) if f is not None]
    slots = spark.createDataFrame(chosen, "slot int, source_file string")
    wanted = sorted({f for _, f in chosen})
    mine = pts.only_recordings(samples, wanted)
    curves = pts.with_instant_speed(pts.with_cumulative_distance(pts.valid_points(mine)))
    names = activity_rows(mine, inputs.headers()).select("source_file", "name")
    return reports.compare_activities(curves, slots, names)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over the input tables). Tests compare the jobs above
# with these plain statements.


WEATHER_CACHE_CTE = """
wk AS (SELECT DISTINCT cache_key, entry FROM weather_cache),
wrows AS (
  SELECT cache_key,
    CAST(TRY_CAST(split_part(cache_key, '_', 1) AS DECIMAL(9,2)) * 100 AS INTEGER) AS lat_e2,
    CAST(TRY_CAST(split_part(cache_key, '_', 2) AS DECIMAL(9,2)) * 100 AS INTEGER) AS lon_e2,
    try_strptime(split_part(cache_key, '_', 3), '%Y-%m-%dT%H:%M') AS hour,
    TRY_CAST(json_extract_string(entry, '$.temperature_c') AS DOUBLE) AS temperature_c,
    TRY_CAST(json_extract_string(entry, '$.wind_speed_kmh') AS DOUBLE) AS wind_speed_kmh,
    TRY_CAST(json_extract_string(entry, '$.precipitation_mm') AS DOUBLE) AS precipitation_mm,
    TRY_CAST(json_extract_string(entry, '$.humidity_pct') AS DOUBLE) AS humidity_pct,
    CAST(trunc(TRY_CAST(json_extract_string(entry, '$.weather_code') AS DOUBLE)) AS INTEGER) AS weather_code
  FROM wk
),
hourly AS (
  SELECT DISTINCT ON (lat_e2, lon_e2, hour) lat_e2, lon_e2, hour, temperature_c, wind_speed_kmh,
         precipitation_mm, humidity_pct, weather_code
  FROM wrows ORDER BY lat_e2, lon_e2, hour, cache_key DESC
)"""

CLEAN_CTE = f"""{VALID_POINTS_CTE}, {WEATHER_CACHE_CTE},
heads AS (SELECT DISTINCT ON (source_file) source_file, name, sport_type FROM activity_headers ORDER BY source_file),
acts AS (
  SELECT s.*,
    coalesce(nullif(h.name, ''), regexp_replace(regexp_extract(s.source_file, '([^/]*)$', 1), '^(.+)\\.[^.]*$', '\\1')) AS name,
    coalesce(h.sport_type, 'Unknown') AS sport_type,
    CASE WHEN total_distance_m > 0 AND duration_s > 0 THEN (duration_s / 60) / (total_distance_m / 1000) END AS pace_min_per_km,
    CASE WHEN total_distance_m > 0 AND duration_s > 0 THEN (total_distance_m / 1000) / (duration_s / 3600) END AS speed_kmh,
    CAST(CASE WHEN avg_heart_rate IS NULL THEN NULL
       WHEN avg_heart_rate / 190.0 < 0.6 THEN 1 WHEN avg_heart_rate / 190.0 < 0.7 THEN 2
       WHEN avg_heart_rate / 190.0 < 0.8 THEN 3 WHEN avg_heart_rate / 190.0 < 0.9 THEN 4 ELSE 5 END AS INTEGER) AS hr_zone,
    CAST(CAST(printf('%.2f', start_lat) AS DECIMAL(9,2)) * 100 AS INTEGER) AS lat_e2,
    CAST(CAST(printf('%.2f', start_lon) AS DECIMAL(9,2)) * 100 AS INTEGER) AS lon_e2,
    date_trunc('hour', start_time) AS hour
  FROM summary s LEFT JOIN heads h USING (source_file)
),
clean AS (
  SELECT a.*, w.temperature_c, w.wind_speed_kmh, w.precipitation_mm, w.humidity_pct, w.weather_code
  FROM acts a LEFT JOIN hourly w USING (lat_e2, lon_e2, hour)
),
classed AS (
  SELECT *,
    CASE WHEN temperature_c IS NULL OR wind_speed_kmh IS NULL OR humidity_pct IS NULL THEN NULL
         WHEN wind_speed_kmh > 30 OR temperature_c > 32 OR humidity_pct > 85 THEN 'difficult'
         WHEN temperature_c > 20 AND wind_speed_kmh < 15 AND humidity_pct < 70 THEN 'optimal'
         ELSE 'favourable' END AS condition,
    coalesce(wind_speed_kmh > 30, false) AS wind_alert,
    coalesce(temperature_c > 30, false) AS heat_alert,
    coalesce(humidity_pct > 80, false) AS humidity_alert,
    duration_s / 60 * CASE hr_zone WHEN 1 THEN 1.0 WHEN 2 THEN 1.5 WHEN 3 THEN 2.0 WHEN 4 THEN 3.0
                                   WHEN 5 THEN 4.5 ELSE 1.0 END AS score,
    CAST(isoyear(start_time) AS VARCHAR) || '-S' || lpad(CAST(week(start_time) AS VARCHAR), 2, '0') AS week_label
  FROM clean
)"""

ENRICH_ACTIVITIES_SQL = f"""WITH {CLEAN_CTE}
SELECT source_file, athlete_id, name, sport_type, start_time, duration_s, total_distance_m, pace_min_per_km,
       speed_kmh, avg_heart_rate, max_heart_rate, hr_zone, temperature_c, wind_speed_kmh, precipitation_mm,
       humidity_pct, weather_code
FROM clean"""

ATTACH_WEATHER_SQL = f"""WITH {CLEAN_CTE}
SELECT source_file, lat_e2, lon_e2, hour, temperature_c, wind_speed_kmh, precipitation_mm, humidity_pct, weather_code
FROM clean"""


def _kpi_sql(year: str, period: str, period_name: str, by: str = "") -> str:
    keys = f"{by}{year}, {period}, sport_type"
    return f"""WITH {CLEAN_CTE},
k AS (
  SELECT {by}CAST({year} AS INTEGER) AS year, CAST({period} AS INTEGER) AS {period_name},
    CASE WHEN sport_type IS NULL OR sport_type = '' THEN 'unknown' ELSE sport_type END AS sport_type,
    total_distance_m, duration_s, pace_min_per_km, speed_kmh, temperature_c
  FROM clean WHERE start_time IS NOT NULL
)
SELECT {by}year, {period_name}, sport_type, CAST(count(*) AS BIGINT) AS activity_count,
  sum(coalesce(total_distance_m, 0)) AS total_distance_m, sum(coalesce(duration_s, 0)) AS total_duration_s,
  avg(pace_min_per_km) AS avg_pace_min_per_km, avg(speed_kmh) AS avg_speed_kmh, avg(temperature_c) AS avg_temperature_c
FROM k GROUP BY {by}year, {period_name}, sport_type""".replace(keys, keys)


WEEKLY_KPIS_SQL = _kpi_sql("isoyear(start_time)", "week(start_time)", "week")
MONTHLY_KPIS_SQL = _kpi_sql("year(start_time)", "month(start_time)", "month")
ATHLETE_WEEKLY_KPIS_SQL = _kpi_sql("isoyear(start_time)", "week(start_time)", "week", by="athlete_id, ")

WEEKLY_DISTANCE_SQL = f"""WITH wk_rows AS ({WEEKLY_KPIS_SQL})
SELECT CAST(year AS VARCHAR) || '-S' || lpad(CAST(week AS VARCHAR), 2, '0') AS week_label, sport_type,
       total_distance_m / 1000 AS km
FROM wk_rows"""

SPORT_TOTALS_CTE = """
st AS (
  SELECT sport_type, CAST(count(*) AS BIGINT) AS activity_count,
         coalesce(sum(total_distance_m / 1000), 0.0) AS total_km, coalesce(sum(duration_s / 3600), 0.0) AS total_hours
  FROM {source} WHERE sport_type IS NOT NULL GROUP BY sport_type
)"""

SPORT_STATS_SQL = f"""WITH {CLEAN_CTE}, {SPORT_TOTALS_CTE.format(source="clean")}
SELECT sport_type, activity_count, total_km, total_hours,
  CAST(row_number() OVER (ORDER BY total_hours DESC, sport_type) AS INTEGER) AS rank
FROM st"""

SPORT_DURATION_SHARE_SQL = f"""WITH {CLEAN_CTE}, {SPORT_TOTALS_CTE.format(source="clean")}
SELECT sport_type, total_hours AS hours, sum(total_hours) OVER () AS total_hours,
  CASE WHEN sum(total_hours) OVER () <> 0 THEN 100 * total_hours / sum(total_hours) OVER () END AS pct
FROM st"""

PERIOD_SPORT_STATS_SQL = f"""WITH {CLEAN_CTE},
period AS (SELECT * FROM clean WHERE start_time >= TIMESTAMP '2024-01-01 00:00:00'
                                AND start_time <= TIMESTAMP '2025-01-01 00:00:00'),
{SPORT_TOTALS_CTE.format(source="period")}
SELECT sport_type, activity_count, total_km, total_hours,
  CASE WHEN sum(total_hours) OVER () <> 0 THEN 100 * total_hours / sum(total_hours) OVER () END AS pct,
  CAST(row_number() OVER (ORDER BY total_hours DESC, sport_type) AS INTEGER) AS rank
FROM st"""

TRIMP_SCORES_SQL = f"""WITH {CLEAN_CTE}
SELECT source_file, hr_zone, score FROM classed"""

WEEKLY_TRIMP_CTE = """
wt AS (
  SELECT {by}week_label, sum(score) AS trimp, CAST(count(*) AS BIGINT) AS activities
  FROM classed WHERE start_time IS NOT NULL AND duration_s IS NOT NULL GROUP BY {by}week_label
),
wb AS (
  SELECT *, CASE WHEN max(trimp) OVER ({part}) = 0 THEN 1.0 ELSE max(trimp) OVER ({part}) END AS peak FROM wt
)"""

WEEKLY_TRIMP_SQL = f"""WITH {CLEAN_CTE}, {WEEKLY_TRIMP_CTE.format(by="", part="")}
SELECT week_label, trimp, activities FROM wt"""

TRIMP_LOAD_BANDS_SQL = f"""WITH {CLEAN_CTE}, {WEEKLY_TRIMP_CTE.format(by="", part="")}
SELECT week_label, trimp,
  CASE WHEN trimp < 0.4 * peak THEN 'low' WHEN trimp < 0.7 * peak THEN 'medium' ELSE 'high' END AS band
FROM wb"""

ATHLETE_TRAINING_LOAD_SQL = f"""WITH {CLEAN_CTE}, {WEEKLY_TRIMP_CTE.format(by="athlete_id, ", part="PARTITION BY athlete_id")}
SELECT athlete_id, week_label, trimp,
  CASE WHEN trimp < 0.4 * peak THEN 'low' WHEN trimp < 0.7 * peak THEN 'medium' ELSE 'high' END AS band
FROM wb"""

RECORDS_CTE = """
bands AS (
  SELECT * FROM (VALUES ('5 km', 4500.0, 5500.0, 1), ('10 km', 9000.0, 11000.0, 2),
                        ('Semi-marathon', 19000.0, 22500.0, 3), ('Marathon', 40000.0, 44000.0, 4))
           AS t(record, min_m, max_m, ord)
),
cand AS (
  SELECT c.*, b.record,
         row_number() OVER (PARTITION BY {by}b.record ORDER BY pace_min_per_km, source_file) AS rk
  FROM clean c JOIN bands b ON c.total_distance_m BETWEEN b.min_m AND b.max_m
  WHERE lower(sport_type) IN ('running', 'trail running') AND pace_min_per_km IS NOT NULL
)"""

PERSONAL_RECORDS_SQL = f"""WITH {CLEAN_CTE}, {RECORDS_CTE.format(by="")}
SELECT b.record, CAST(b.min_m AS DOUBLE) AS min_m, CAST(b.max_m AS DOUBLE) AS max_m, c.source_file,
       c.pace_min_per_km, c.total_distance_m / 1000 AS distance_km, c.start_time
FROM bands b LEFT JOIN cand c ON c.record = b.record AND c.rk = 1"""

ATHLETE_PERSONAL_RECORDS_SQL = f"""WITH {CLEAN_CTE}, {RECORDS_CTE.format(by="c.athlete_id, ")},
ath AS (SELECT DISTINCT athlete_id FROM clean)
SELECT a.athlete_id, b.record, c.source_file, c.pace_min_per_km, c.total_distance_m / 1000 AS distance_km, c.start_time
FROM ath a CROSS JOIN bands b
LEFT JOIN cand c ON c.athlete_id = a.athlete_id AND c.record = b.record AND c.rk = 1"""

ATHLETE_BEST_EFFORTS_SQL = f"""WITH {CLEAN_CTE},
moves AS (
  SELECT s.source_file, s.athlete_id, s.point_seq, s.recorded_at, s.step_m,
         greatest(coalesce(epoch_us(s.recorded_at) - lag(epoch_us(s.recorded_at))
           OVER (PARTITION BY s.source_file ORDER BY s.point_seq), 0), 0) AS us
  FROM steps s JOIN clean c USING (source_file) WHERE lower(c.sport_type) IN ('running', 'trail running')
),
along AS (
  SELECT source_file, athlete_id, recorded_at,
         sum(CASE WHEN step_m / 1000 > 80 * (us / 3.6e9) THEN 0 ELSE step_m END) OVER w AS m, sum(us) OVER w AS t
  FROM moves WINDOW w AS (PARTITION BY source_file ORDER BY point_seq)
),
marks AS (SELECT source_file, m, min(t) AS t FROM along GROUP BY source_file, m),
wanted AS (
  SELECT a.*, CAST(d AS DOUBLE) AS distance_m, m + d AS goal
  FROM along a, (VALUES (1000.0), (5000.0), (10000.0), (21097.5), (42195.0)) AS v(d)
),
stretches AS (
  SELECT w.athlete_id, w.distance_m, CAST(k.t - w.t AS BIGINT) AS us, w.source_file, w.recorded_at
  FROM wanted w ASOF JOIN marks k ON w.source_file = k.source_file AND w.goal <= k.m
)
SELECT DISTINCT ON (athlete_id, distance_m) athlete_id, distance_m, us / 1e6 AS seconds, source_file,
       recorded_at AS started_at
FROM stretches ORDER BY athlete_id, distance_m, us, source_file, recorded_at"""

ATHLETE_FORM_SQL = f"""WITH {CLEAN_CTE},
daily AS (
  SELECT athlete_id, CAST(start_time AS DATE) AS day, sum(score) AS load
  FROM classed WHERE start_time IS NOT NULL AND duration_s IS NOT NULL GROUP BY ALL
),
levels AS (
  SELECT d.athlete_id, d.day, d.load, sum(e.load / 42 * pow(41 / 42, d.day - e.day)) AS fitness,
         sum(e.load / 7 * pow(6 / 7, d.day - e.day)) AS fatigue
  FROM daily d JOIN daily e ON d.athlete_id = e.athlete_id AND e.day <= d.day GROUP BY ALL
)
SELECT *, fitness - fatigue AS form FROM levels"""

ACTIVITY_FEED_SQL = f"""WITH {CLEAN_CTE}
SELECT CAST(row_number() OVER (ORDER BY start_time DESC, source_file) AS INTEGER) AS position, source_file, name,
       sport_type, start_time, total_distance_m / 1000 AS km, duration_s, pace_min_per_km,
       CAST(trunc(avg_heart_rate) AS INTEGER) AS hr
FROM clean"""

ACTIVITY_LABELS_SQL = f"""WITH {CLEAN_CTE}
SELECT source_file,
  CASE WHEN pace_min_per_km IS NULL THEN '—'
       ELSE printf('%d''%02d"/km', CAST(floor(pace_min_per_km) AS BIGINT),
                   CAST(floor((pace_min_per_km - floor(pace_min_per_km)) * 60) AS BIGINT)) END AS pace_label,
  CASE WHEN floor(duration_s / 3600) > 0
       THEN printf('%dh%02d', CAST(floor(duration_s / 3600) AS BIGINT),
                   CAST(floor((duration_s - 3600 * floor(duration_s / 3600)) / 60) AS BIGINT))
       ELSE printf('%dmin', CAST(floor((duration_s - 3600 * floor(duration_s / 3600)) / 60) AS BIGINT)) END
    AS duration_label,
  upper(substr(sport_type, 1, 1)) || lower(substr(sport_type, 2)) AS sport_label,
  strftime(start_time, '%d/%m/%Y') AS date_label
FROM clean"""

CLIMB_CTE = """
e AS (
  SELECT source_file, elevation - lag(elevation) OVER (PARTITION BY source_file ORDER BY recorded_at, point_seq) AS d
  FROM v WHERE elevation IS NOT NULL
),
g AS (SELECT source_file, sum(greatest(coalesce(d, 0), 0)) AS gain, count(*) AS n FROM e GROUP BY source_file),
me AS (SELECT source_file, avg(elevation) AS mean_elevation_m FROM v GROUP BY source_file)"""

ACTIVITY_PAGE_TEXT_SQL = f"""WITH {CLEAN_CTE}, {CLIMB_CTE}
SELECT c.source_file, c.name AS title,
  upper(substr(sport_type, 1, 1)) || lower(substr(sport_type, 2)) || ' · ' || strftime(start_time, '%d %B %Y') AS subtitle,
  printf('%.1f km', total_distance_m / 1000) AS distance_label,
  CASE WHEN g.n >= 2 AND g.gain > 1 THEN printf('+%.0f m', g.gain) ELSE '—' END AS gain_label,
  coalesce(printf('%.0f m', mean_elevation_m), '—') AS elevation_label,
  coalesce(printf('%.0f°C', temperature_c), '—') AS temperature_label,
  coalesce(printf('%.0f km/h', wind_speed_kmh), '—') AS wind_label,
  coalesce(printf('%.0f%%', humidity_pct), '—') AS humidity_label
FROM clean c LEFT JOIN g USING (source_file) LEFT JOIN me USING (source_file)"""

ACTIVITY_DETAIL_SQL = f"""WITH {CLEAN_CTE}, {CLIMB_CTE}
SELECT c.source_file, c.name, c.total_distance_m / 1000 AS km, c.duration_s, c.pace_min_per_km,
  CASE WHEN g.n >= 2 AND g.gain > 1 THEN g.gain END AS gain_m, me.mean_elevation_m,
  c.temperature_c, c.wind_speed_kmh, c.precipitation_mm, c.humidity_pct, c.weather_code,
  c.condition, c.wind_alert, c.heat_alert, c.humidity_alert
FROM classed c LEFT JOIN g USING (source_file) LEFT JOIN me USING (source_file)"""

METRIC_PAIRS_SQL = f"""WITH {CLEAN_CTE}
SELECT source_file, name, sport_type, temperature_c AS x, pace_min_per_km AS y
FROM clean WHERE temperature_c IS NOT NULL AND pace_min_per_km IS NOT NULL"""

WEATHER_CONDITIONS_SQL = f"""WITH {CLEAN_CTE}
SELECT source_file, condition FROM classed"""

WEATHER_ALERTS_SQL = f"""WITH {CLEAN_CTE}
SELECT source_file, wind_alert, heat_alert, humidity_alert FROM classed"""

WEATHER_EFFECT_ON_PACE_SQL = f"""WITH {CLEAN_CTE}
SELECT sport_type, condition, CAST(count(*) AS BIGINT) AS activities, avg(pace_min_per_km) AS avg_pace_min_per_km,
       avg(temperature_c) AS avg_temperature_c
FROM classed GROUP BY sport_type, condition"""

COMPARE_ACTIVITIES_SQL = f"""WITH {CLEAN_CTE}, {SPEED_CTE},
ends AS (SELECT min(source_file) AS first_file, max(source_file) AS second_file
         FROM track_samples WHERE athlete_id = 1000),
slots AS (SELECT 1 AS slot, first_file AS source_file FROM ends UNION ALL SELECT 2, second_file FROM ends)
SELECT CAST(s.slot AS INTEGER) AS slot, p.source_file, p.point_seq, c.name AS label,
       p.cumulative_distance_m / 1000 AS km, p.speed_kmh, p.heart_rate
FROM sp2 p JOIN slots s USING (source_file) LEFT JOIN clean c USING (source_file)"""
