"""Weather expressions: condition labels, extreme flags, wind sectors and sea-level pressure."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourcast.functions.numeric import as_column, finite_or_null

# WMO weather interpretation codes mapped to their report labels.
CONDITION_LABELS = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Depositing rime fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    71: "Slight snow fall",
    73: "Moderate snow fall",
    75: "Heavy snow fall",
}

COMPASS_SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]

# Source measure column for each kind of extreme weather.
EXTREME_MEASURES = {
    "hot": "temperature_2m",
    "cold": "temperature_2m",
    "windy": "wind_speed_10m",
    "wet": "precipitation",
}


@dataclass(frozen=True)
class ExtremeThresholds:
    """Inclusive thresholds for classifying an hour as hot, cold, windy or wet."""

    hot_c: float = 28.0
    cold_c: float = 0.0
    windy_kmh: float = 40.0
    wet_mm: float = 3.0

    def flags(self) -> dict[str, Column]:
        """Return a boolean column per kind of extreme, false for null or non-finite measures."""
        values = {
            kind: finite_or_null(measure) for kind, measure in EXTREME_MEASURES.items()
        }
        conditions = {
            "hot": values["hot"] >= self.hot_c,
            "cold": values["cold"] <= self.cold_c,
            "windy": values["windy"] >= self.windy_kmh,
            "wet": values["wet"] >= self.wet_mm,
        }
        return {kind: flag.eqNullSafe(True) for kind, flag in conditions.items()}


DEFAULT_EXTREME_THRESHOLDS = ExtremeThresholds()


def condition_label(code: Column | str) -> Column:
    """Map a weather code to its label, or 'Other' if the code is unknown or null."""
    labels = F.create_map(
        *(F.lit(item) for pair in CONDITION_LABELS.items() for item in pair)
    )
    return F.coalesce(F.try_element_at(labels, as_column(code)), F.lit("Other"))


def compass_sector(direction: Column) -> Column:
    """Map a direction (0-360 degrees) to its compass sector. Lower bounds are inclusive."""
    sector_width = 360 / len(COMPASS_SECTORS)
    boundaries = [sector_width * (index + 0.5) for index in range(len(COMPASS_SECTORS))]
    sector_index = sum((direction >= boundary).cast("int") for boundary in boundaries)
    return F.get(F.lit(COMPASS_SECTORS + COMPASS_SECTORS[:1]), sector_index)


def sea_level_pressure(surface_hpa: Column, elevation_m: Column) -> Column:
    """Reduce surface pressure to sea level using the International Standard Atmosphere."""
    return F.try_divide(surface_hpa, F.pow(1 - 2.25577e-5 * elevation_m, 5.25588))
