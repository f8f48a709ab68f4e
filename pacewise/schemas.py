"""Schemas (Spark DDL) of the input tables and of the tables the jobs write."""

from __future__ import annotations

TRACK_SAMPLES = (
    "source_file string, athlete_id long, point_seq int, lat double, lon double, "
    "elevation double, recorded_at timestamp, heart_rate int, cadence int"
)
ACTIVITY_HEADERS = (
    "source_file string, athlete_id long, name string, sport_type string, "
    "device string, uploaded_at timestamp"
)
FIT_MESSAGES = (
    "source_file string, msg_seq int, msg_type string, timestamp timestamp, "
    "position_lat long, position_long long, altitude double, heart_rate int, "
    "cadence int, sport string, time_created timestamp, start_time timestamp"
)
RECORDING_FILES = (
    "path string, modification_time timestamp, length long, content binary"
)
WEATHER_CACHE = ("cache_key string, entry string")
WEATHER_RESPONSES = (
    "lat double, lon double, requested_at timestamp, hourly struct<"
    "time: array<string>, temperature_2m: array<double>, windspeed_10m: array<double>, "
    "weathercode: array<double>, precipitation: array<double>, "
    "relativehumidity_2m: array<double>>"
)

UPLOAD_SCANS = "path string, run_at timestamp, modification_time timestamp, length long, content binary"

INPUT_TABLES = {
    "track_samples": TRACK_SAMPLES,
    "activity_headers": ACTIVITY_HEADERS,
    "fit_messages": FIT_MESSAGES,
    "recording_files": RECORDING_FILES,
    "upload_scans": UPLOAD_SCANS,
    "weather_cache": WEATHER_CACHE,
    "weather_responses": WEATHER_RESPONSES,
}

# Typed hourly weather, keyed by cell (hundredths of a degree) and UTC hour.
WEATHER_HOURLY = (
    "lat_e2 int, lon_e2 int, hour timestamp, temperature_c double, "
    "wind_speed_kmh double, precipitation_mm double, humidity_pct double, weather_code int"
)

# Raw layer written by ingestion.
ACTIVITIES = (
    "activity_id long, source_file string, athlete_id long, format string, name string, "
    "sport_type string, start_time timestamp, duration_s double, total_distance_m double, "
    "start_lat double, start_lon double, point_count long, start_month string"
)
TRACK_POINTS = (
    "activity_id long, source_file string, athlete_id long, point_seq int, lat double, "
    "lon double, elevation double, recorded_at timestamp, heart_rate int, cadence int, "
    "cumulative_distance_m double"
)
REJECTS = ("source_file string, reason string")

# Clean layer.
ACTIVITIES_CLEAN = (
    "source_file string, athlete_id long, name string, sport_type string, "
    "start_time timestamp, duration_s double, total_distance_m double, "
    "start_lat double, start_lon double, point_count long, "
    "pace_min_per_km double, speed_kmh double, avg_heart_rate double, "
    "max_heart_rate double, hr_zone int, temperature_c double, wind_speed_kmh double, "
    "precipitation_mm double, humidity_pct double, weather_code int"
)
KPIS = (
    "grain string, year int, period int, sport_type string, activity_count long, "
    "total_distance_m double, total_duration_s double, avg_pace_min_per_km double, "
    "avg_speed_kmh double, avg_temperature_c double"
)
