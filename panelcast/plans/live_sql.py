"""DuckDB SQL equivalents of the plans in :mod:`panelcast.plans.live` that need no model."""

from panelcast.plans.common_sql import (
    CALENDAR_COLUMNS,
    HOURLY_AGGREGATES,
    cyclical_features_sql,
    format_each,
    history_sql,
)
from panelcast.schema import LIVE_MEASURES, MODEL_INPUTS

POLL_DAYS = f"""
    WITH usable AS (
        SELECT DISTINCT ON (poll_id) * FROM live_polls
        WHERE http_status = 200 AND len(daily.time) > 0 AND len(hourly.time) > 0
    ),
    days AS (
        SELECT location, unnest(daily.time)::DATE AS date, poll_id, fetched_at,
            {format_each("unnest(daily.{0}) AS {0}", LIVE_MEASURES)}
        FROM usable
    ),
    hours AS (
        SELECT poll_id, left(unnest(hourly.time), 10)::DATE AS date,
            unnest(hourly.relative_humidity_2m) AS relative_humidity_2m,
            unnest(hourly.pressure_msl) AS pressure_msl
        FROM usable
    )
    SELECT * FROM days
    LEFT JOIN (SELECT poll_id, date, {HOURLY_AGGREGATES} FROM hours GROUP BY ALL)
        USING (poll_id, date)
    WHERE date IS NOT NULL
"""

_LATEST_POLL_DAYS = f"""
    SELECT * FROM ({POLL_DAYS})
    QUALIFY rank() OVER (PARTITION BY location ORDER BY fetched_at DESC, poll_id DESC) = 1
"""


def _current_day_features_sql(order_col: str) -> str:
    return f"""
        WITH entries AS (
            SELECT *, row_number() OVER (PARTITION BY location ORDER BY date) AS entry_no
            FROM ({_LATEST_POLL_DAYS})
        )
        SELECT *, {CALENDAR_COLUMNS} FROM ({history_sql("entries", order_col)})
        QUALIFY date = max(date) OVER (PARTITION BY location)
    """


_INPUT_SELECT_LIST = f"location, poll_id, date, {', '.join(MODEL_INPUTS[1:])}"

LIVE_FEATURE_ROWS = f"""
    SELECT {_INPUT_SELECT_LIST} FROM ({_current_day_features_sql("entry_no")}) LEFT JOIN stations USING (location)
"""

LIVE_CALENDAR_FEATURE_ROWS = f"""
    SELECT {_INPUT_SELECT_LIST} FROM ({_current_day_features_sql("date")}) LEFT JOIN stations USING (location)
"""

LIVE_CONDITIONS = f"""
    SELECT location, poll_id, strftime(date, '%d %B %Y') AS date_text, weather_code,
        coalesce(description, 'Unknown Weather') AS description,
        temperature_2m_max AS temp_max, temperature_2m_min AS temp_min,
        relative_humidity_2m_mean AS humidity_mean, pressure_msl_mean AS pressure_mean,
        rain_sum AS rain_today, rain_sum_lag_1 AS rain_before, rain_sum_3d_total AS rain_3d
    FROM ({_current_day_features_sql("entry_no")}) LEFT JOIN weather_codes USING (weather_code)
"""

RECENT_TRAJECTORY = f"""
    SELECT location, date, strftime(date, '%d %b') AS date_label,
        temperature_2m_max, temperature_2m_min, relative_humidity_2m_mean, rain_sum
    FROM ({_LATEST_POLL_DAYS})
    WHERE temperature_2m_max + temperature_2m_min + relative_humidity_2m_mean + rain_sum IS NOT NULL
"""

SCENARIO_GRID = f"""
    WITH presets AS (
        SELECT *, CASE season WHEN 'Winter' THEN 1 WHEN 'Summer_PreMonsoon' THEN 4
            WHEN 'Southwest_Monsoon' THEN 7 WHEN 'Post_Monsoon' THEN 10 END AS m
        FROM scenarios
    ),
    spelled_out AS (
        SELECT *, {cyclical_features_sql("m", "30 * m")},
            temp_max AS temperature_2m_max, temp_max AS temperature_max_lag_1,
            temp_max AS temperature_max_3d_mean,
            temp_min AS temperature_2m_min, temp_min AS temperature_min_lag_1,
            temp_min AS temperature_min_3d_mean,
            humidity AS relative_humidity_2m_mean, humidity AS humidity_mean_lag_1,
            humidity AS humidity_3d_mean,
            if(humidity > 90, 100, humidity + 10) AS relative_humidity_2m_max,
            if(humidity < 25, 10, humidity - 15) AS relative_humidity_2m_min,
            pressure AS pressure_msl_mean, pressure AS pressure_mean_lag_1,
            pressure AS pressure_3d_mean,
            rain AS rain_sum, rain * 0.8 AS rain_sum_lag_1, rain * 0.5 AS rain_sum_lag_3,
            rain * 0.3 AS rain_sum_lag_7,
            rain_3d AS rain_sum_3d_total, rain_3d * 1.8 AS rain_sum_7d_total,
            if(rain > 0, 6, 0)::DOUBLE AS precipitation_hours,
            if(rain = 0, 14000, 4000)::DOUBLE AS sunshine_duration,
            18::DOUBLE AS wind_speed_10m_max, 18::DOUBLE AS wind_speed_max_lag_1,
            24.3::DOUBLE AS wind_gusts_10m_max,
            if(season = 'Southwest_Monsoon', 240, 70)::DOUBLE AS wind_direction_10m_dominant
        FROM (
            SELECT *, unnest((SELECT list(presets) FROM presets), recursive := true) FROM stations
        )
    )
    SELECT scenario, {", ".join(MODEL_INPUTS)} FROM spelled_out
"""
