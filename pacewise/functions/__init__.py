"""Column expressions: geometry, metrics, calendar, weather keys and labels."""

from pacewise.functions.calendar import iso_week, iso_year, week_label
from pacewise.functions.geo import haversine_m, semicircles_to_degrees
from pacewise.functions.metrics import (
    bpm_band,
    hr_zone,
    pace_min_per_km,
    speed_kmh,
    trimp_weight,
)
from pacewise.functions.weather import (
    cell_e2,
    cell_text,
    weather_alerts,
    weather_condition,
    weather_key,
)

__all__ = [
    "bpm_band",
    "cell_e2",
    "cell_text",
    "haversine_m",
    "hr_zone",
    "iso_week",
    "iso_year",
    "pace_min_per_km",
    "semicircles_to_degrees",
    "speed_kmh",
    "trimp_weight",
    "weather_alerts",
    "weather_condition",
    "weather_key",
    "week_label",
]
