"""Weather cache keys and start-weather classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pacewise.functions._cols import ColumnOrName, col

# Start weather is "difficult" above any of these (wind km/h, temperature C, humidity %).
DIFFICULT_WIND_KMH = 30.0
DIFFICULT_TEMP_C = 32.0
DIFFICULT_HUMIDITY_PCT = 85.0
# "Optimal" needs temperature above, wind below and humidity below these.
OPTIMAL_MIN_TEMP_C = 20.0
OPTIMAL_MAX_WIND_KMH = 15.0
OPTIMAL_MAX_HUMIDITY_PCT = 70.0
# Independent warning flags (wind km/h, temperature C, humidity %).
ALERT_WIND_KMH = 30.0
ALERT_TEMP_C = 30.0
ALERT_HUMIDITY_PCT = 80.0

WEATHER_MEASURES = (
    "temperature_c",
    "wind_speed_kmh",
    "precipitation_mm",
    "humidity_pct",
    "weather_code",
)


def _two_decimals(degrees: ColumnOrName) -> Column:
    # format_number rounds the exact binary value half-even, which is how the
    # cache producer rounds (2.675 -> "2.67", 0.125 -> "0.12"); it also keeps
    # the sign of a value that rounds to zero ("-0.00").
    return F.format_number(col(degrees), 2)


def cell_e2(degrees: ColumnOrName) -> Column:
    """Coordinate rounded to two decimals, in integer hundredths of a degree."""
    return (_two_decimals(degrees).cast("decimal(9,2)") * 100).cast("int")


def cell_text(degrees: ColumnOrName) -> Column:
    """Coordinate rounded to two decimals as its shortest decimal text (48.9, -0.0)."""
    return F.regexp_replace(_two_decimals(degrees), "0$", "")


def weather_key(lat: ColumnOrName, lon: ColumnOrName, ts: ColumnOrName) -> Column:
    """Cache key text LAT_LON_YYYY-MM-DDTHH:00 of a position and time (UTC hour)."""
    hour = F.date_format(F.date_trunc("hour", col(ts)), "yyyy-MM-dd'T'HH:00")
    return F.concat_ws("_", cell_text(lat), cell_text(lon), hour)


def weather_condition(
    temperature_c: ColumnOrName = "temperature_c",
    wind_speed_kmh: ColumnOrName = "wind_speed_kmh",
    humidity_pct: ColumnOrName = "humidity_pct",
) -> Column:
    """'difficult', 'optimal' or 'favourable'; NULL unless all three measures exist."""
    t, w, h = col(temperature_c), col(wind_speed_kmh), col(humidity_pct)
    return (
        F.when(t.isNull() | w.isNull() | h.isNull(), F.lit(None).cast("string"))
        .when(
            (w > DIFFICULT_WIND_KMH) | (t > DIFFICULT_TEMP_C) | (h > DIFFICULT_HUMIDITY_PCT),
            F.lit("difficult"),
        )
        .when(
            (t > OPTIMAL_MIN_TEMP_C) & (w < OPTIMAL_MAX_WIND_KMH) & (h < OPTIMAL_MAX_HUMIDITY_PCT),
            F.lit("optimal"),
        )
        .otherwise(F.lit("favourable"))
    )


def weather_alerts(
    temperature_c: ColumnOrName = "temperature_c",
    wind_speed_kmh: ColumnOrName = "wind_speed_kmh",
    humidity_pct: ColumnOrName = "humidity_pct",
) -> dict[str, Column]:
    """Independent wind, heat and humidity flags; a missing measure gives false."""
    return {
        "wind_alert": F.coalesce(col(wind_speed_kmh) > ALERT_WIND_KMH, F.lit(False)),
        "heat_alert": F.coalesce(col(temperature_c) > ALERT_TEMP_C, F.lit(False)),
        "humidity_alert": F.coalesce(col(humidity_pct) > ALERT_HUMIDITY_PCT, F.lit(False)),
    }
