"""Weather features derived from the ``temp_c``, ``windspeed_kmh`` and ``precip_mm`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

# Base temperatures for heating and cooling degree days.
HEATING_BELOW_C = 18
COOLING_ABOVE_C = 22

# Missing weather in model inputs is imputed with the values of a mild, dry day.
WEATHER_DEFAULTS = {"temp_c": 10.0, "windspeed_kmh": 15.0, "precip_mm": 0.0}
WEATHER_MEASURES = tuple(WEATHER_DEFAULTS)


def observed_weather_features() -> dict[str, Column]:
    """Return the heating and cooling flags and the wind chill proxy. All are null if the temperature is null."""
    temperature = col("temp_c")
    return {
        "hdd_flag": temperature < HEATING_BELOW_C,
        "cdd_flag": temperature > COOLING_ABOVE_C,
        "windchill": temperature * coalesce("windspeed_kmh", lit(1.0)),
    }


def impute_weather() -> dict[str, Column]:
    return {
        name: coalesce(name, lit(default)) for name, default in WEATHER_DEFAULTS.items()
    }


def imputed_weather_features() -> dict[str, Column]:
    """Return non-null weather features. The flags use the observed temperature, never the imputed one."""
    imputed = impute_weather()
    observed = observed_weather_features()
    return {
        **imputed,
        "hdd_flag": coalesce(observed["hdd_flag"], lit(False)),
        "cdd_flag": coalesce(observed["cdd_flag"], lit(False)),
        "temp_squared": imputed["temp_c"] * imputed["temp_c"],
        "windchill": imputed["temp_c"] * imputed["windspeed_kmh"],
    }
