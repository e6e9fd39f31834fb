"""The data model: column lists, feature definitions and input table schemas.

A *panel* has one row per station (``location``) and ``date``. Days may be missing and measures
may be null; nothing is imputed. Dates and times are wall-clock values with no time zone conversion.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PANEL_KEY = ["location", "date"]
LABEL = "rain_tomorrow"
RUN_KEY = ["model", "stage", "split"]

# Weather service variables. Names and order match the service's responses.
DAILY_MEASURES = [
    "weather_code",
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "rain_sum",
    "precipitation_hours",
    "sunshine_duration",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
    "wind_direction_10m_dominant",
]
HOURLY_MEASURES = ["relative_humidity_2m", "pressure_msl"]
HOURLY_SUMMARIES = [
    "relative_humidity_2m_mean",
    "relative_humidity_2m_max",
    "relative_humidity_2m_min",
    "pressure_msl_mean",
]
LIVE_MEASURES = [name for name in DAILY_MEASURES if name != "precipitation_sum"]
MEASURES = [*DAILY_MEASURES, *HOURLY_SUMMARIES]
STATION_ATTRIBUTES = ["region", "latitude", "longitude"]
PANEL_COLUMNS = ["date", *MEASURES, "location", *STATION_ATTRIBUTES]

# Measures included in descriptive statistics and correlations.
MAIN_MEASURES = [
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "rain_sum",
    "precipitation_hours",
    "sunshine_duration",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
    "relative_humidity_2m_mean",
    "pressure_msl_mean",
]


class LagFeature(NamedTuple):
    """The value of ``source`` exactly ``days`` days earlier."""

    name: str
    source: str
    days: int


class TrailingFeature(NamedTuple):
    """The sum or mean of ``source`` over the preceding ``days`` days."""

    name: str
    source: str
    days: int
    mean: bool = False


LAG_FEATURES = [
    LagFeature("rain_sum_lag_1", "rain_sum", 1),
    LagFeature("rain_sum_lag_3", "rain_sum", 3),
    LagFeature("rain_sum_lag_7", "rain_sum", 7),
    LagFeature("temperature_max_lag_1", "temperature_2m_max", 1),
    LagFeature("temperature_min_lag_1", "temperature_2m_min", 1),
    LagFeature("humidity_mean_lag_1", "relative_humidity_2m_mean", 1),
    LagFeature("pressure_mean_lag_1", "pressure_msl_mean", 1),
    LagFeature("wind_speed_max_lag_1", "wind_speed_10m_max", 1),
]
TRAILING_FEATURES = [
    TrailingFeature("rain_sum_3d_total", "rain_sum", 3),
    TrailingFeature("rain_sum_7d_total", "rain_sum", 7),
    TrailingFeature("temperature_max_3d_mean", "temperature_2m_max", 3, mean=True),
    TrailingFeature("temperature_min_3d_mean", "temperature_2m_min", 3, mean=True),
    TrailingFeature("humidity_3d_mean", "relative_humidity_2m_mean", 3, mean=True),
    TrailingFeature("pressure_3d_mean", "pressure_msl_mean", 3, mean=True),
]
HISTORY_FEATURES = [*LAG_FEATURES, *TRAILING_FEATURES]
HISTORY_COLUMNS = [feature.name for feature in HISTORY_FEATURES]
HISTORY_SOURCES = list(dict.fromkeys(feature.source for feature in HISTORY_FEATURES))
HISTORY_DAYS = max(feature.days for feature in HISTORY_FEATURES)

CYCLICAL_COLUMNS = ["month_sin", "month_cos", "day_of_year_sin", "day_of_year_cos"]
MATRIX_COLUMNS = [
    *(name for name in PANEL_COLUMNS if name != "precipitation_sum"),
    LABEL,
    "month",
    "day_of_year",
    "year",
    *CYCLICAL_COLUMNS,
    "season",
    *HISTORY_COLUMNS,
]
MODEL_INPUTS = [
    "location",
    *LIVE_MEASURES,
    *HOURLY_SUMMARIES,
    "latitude",
    "longitude",
    *CYCLICAL_COLUMNS,
    "season",
    *HISTORY_COLUMNS,
]
CATEGORICAL_INPUTS = ["location", "weather_code", "season"]
NUMERIC_INPUTS = [name for name in MODEL_INPUTS if name not in CATEGORICAL_INPUTS]


def _build_struct_type(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def _measure_types(measures: Iterable[str]) -> dict[str, DataType]:
    return {
        name: LongType() if name == "weather_code" else DoubleType()
        for name in measures
    }


def payload_block_type(measure_types: dict[str, DataType]) -> StructType:
    """Return a payload block's schema: a ``time`` array and one parallel array per measure."""
    array_types = {
        name: ArrayType(data_type) for name, data_type in measure_types.items()
    }
    return _build_struct_type(time=ArrayType(StringType()), **array_types)


_STATION_TYPES = {
    "location": StringType(),
    "region": StringType(),
    "latitude": DoubleType(),
    "longitude": DoubleType(),
}
_PANEL_TYPES = {"date": DateType(), **_measure_types(MEASURES), **_STATION_TYPES}

PANEL_SCHEMA = _build_struct_type(**_PANEL_TYPES)

TABLE_SCHEMAS = {
    "stations": _build_struct_type(**_STATION_TYPES),
    "weather_codes": _build_struct_type(
        weather_code=LongType(), description=StringType()
    ),
    "scenarios": _build_struct_type(
        scenario=StringType(),
        **_measure_types(
            ["temp_max", "temp_min", "humidity", "pressure", "rain", "rain_3d"]
        ),
        season=StringType(),
        weather_code=LongType(),
        **_measure_types(["rain_yesterday", "wind"]),
    ),
    "archive_responses": _build_struct_type(
        response_id=LongType(),
        location=StringType(),
        request_year=IntegerType(),
        attempt=IntegerType(),
        fetched_at=TimestampNTZType(),
        http_status=IntegerType(),
        body=StringType(),
    ),
    "live_polls": _build_struct_type(
        poll_id=LongType(),
        location=StringType(),
        fetched_at=TimestampNTZType(),
        http_status=IntegerType(),
        daily=payload_block_type(_measure_types(LIVE_MEASURES)),
        hourly=payload_block_type(_measure_types(HOURLY_MEASURES)),
    ),
    "hourly_readings": _build_struct_type(
        reading_id=LongType(),
        location=StringType(),
        observed_at=TimestampNTZType(),
        **_measure_types(HOURLY_MEASURES),
        received_at=TimestampNTZType(),
    ),
    "daily_weather": PANEL_SCHEMA,
    "daily_deliveries": _build_struct_type(
        delivery_id=LongType(), received_at=TimestampNTZType(), **_PANEL_TYPES
    ),
    "daily_csv_lines": _build_struct_type(
        file_name=StringType(), line_no=LongType(), line_text=StringType()
    ),
    "scored_days": _build_struct_type(
        model=StringType(),
        stage=StringType(),
        split=StringType(),
        location=StringType(),
        date=DateType(),
        y_true=IntegerType(),
        prob=DoubleType(),
    ),
}
