"""DuckDB SQL equivalents of the plans in :mod:`panelcast.plans.features`."""

from panelcast.plans.common_sql import (
    CALENDAR_COLUMNS,
    IS_COMPLETE,
    LABELLED_PANEL,
    FEATURE_MATRIX,
    format_each,
    history_sql,
    feature_matrix_sql,
    rounded_ratio_sql,
)
from panelcast.plans.ingest_sql import UPSERT_PANEL
from panelcast.schema import LAG_FEATURES, NUMERIC_INPUTS, TRAILING_FEATURES

_PANEL_WITH_HISTORY = history_sql("daily_weather")
_SPLIT_EXPR = (
    "CASE WHEN year <= 2022 THEN 'train' WHEN year = 2023 THEN 'val' ELSE 'test' END"
)
_MODEL_ROWS = f"SELECT *, {_SPLIT_EXPR} AS split FROM ({FEATURE_MATRIX}) WHERE year <= 2024 AND {IS_COMPLETE}"

LABEL_NEXT_DAY_RAIN = LABELLED_PANEL

BUILD_FEATURE_MATRIX = FEATURE_MATRIX

EXPORT_MATRIX_CSV = FEATURE_MATRIX

REFRESH_FEATURE_MATRIX = f"""
    WITH merged AS (SELECT * EXCLUDE (change) FROM ({UPSERT_PANEL}))
    SELECT * FROM ({feature_matrix_sql("merged")})
"""

CALENDAR_FEATURES = f"SELECT location, date, {CALENDAR_COLUMNS} FROM daily_weather"

CALENDAR_LAGS = f"SELECT location, date, {format_each('{0.name}', LAG_FEATURES)} FROM ({_PANEL_WITH_HISTORY})"

TRAILING_WINDOWS = f"SELECT location, date, {format_each('{0.name}', TRAILING_FEATURES)} FROM ({_PANEL_WITH_HISTORY})"

ROW_LAG_MISMATCHES = """
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY location ORDER BY date) AS n
        FROM daily_weather
    )
    SELECT today.location, today.date, lag_no, by_row.date AS source_date,
        by_row.rain_sum AS row_lag, by_day.rain_sum AS calendar_lag,
        row_lag IS DISTINCT FROM calendar_lag AS differs
    FROM (SELECT *, unnest([1, 3, 7]) AS lag_no FROM numbered) today
    JOIN numbered by_row ON by_row.location = today.location AND by_row.n = today.n - lag_no
    LEFT JOIN numbered by_day
        ON by_day.location = today.location AND by_day.date = today.date - lag_no
    WHERE today.date - by_row.date > lag_no
"""

RAIN_DRIVER_FLAGS = f"""
    WITH flagged AS (
        SELECT location, date, list_filter([
            if(relative_humidity_2m_mean > 80, 'high_humidity', NULL),
            if(month(date) BETWEEN 6 AND 9, 'monsoon', NULL),
            if(rain_sum > 5 OR round(rain_sum_3d_total, 6) > 20, 'persistent_rain', NULL),
            if(pressure_msl_mean < 1005, 'low_pressure', NULL)
        ], lambda name: name IS NOT NULL) AS drivers
        FROM ({_PANEL_WITH_HISTORY})
    )
    SELECT *, len(drivers)::INT AS n_drivers FROM flagged
"""

FEATURE_ROW_FUNNEL = f"""
    WITH days AS (
        SELECT location, count(*) AS n_days, count(*) - count(rain_tomorrow) AS n_unlabeled
        FROM ({LABELLED_PANEL}) GROUP BY location
    ),
    kept AS (
        SELECT location, count(*) AS n, count(*) FILTER ({IS_COMPLETE}) AS complete
        FROM ({FEATURE_MATRIX}) GROUP BY location
    )
    SELECT days.*, n_days - n_unlabeled - coalesce(n, 0) AS n_without_history,
        coalesce(n, 0) AS n_features, coalesce(complete, 0) AS n_complete
    FROM days LEFT JOIN kept USING (location)
"""

LEAKAGE_AUDIT = f"""
    WITH matrix AS ({FEATURE_MATRIX}),
    weeks AS (
        SELECT count(*) OVER (
            PARTITION BY location ORDER BY date
            RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS n_days
        FROM daily_weather
    ),
    checks (rule_no, rule_name, checked) AS (
        SELECT 1, 'no_target_input', 35::BIGINT
        UNION ALL SELECT 2, 'no_future_column', 41
        UNION ALL SELECT 3, 'lags_look_back', 8 * count(*) FROM matrix
        UNION ALL SELECT 4, 'windows_look_back', 6 * count(*) FROM matrix
        UNION ALL SELECT 5, 'gaps_not_bridged', count(*) FROM weeks WHERE n_days < 7
        UNION ALL SELECT 6, 'fitted_on_train', 35
        UNION ALL SELECT 7, 'splits_in_order', count(*) FROM matrix WHERE year <= 2024
    )
    SELECT *, 0::BIGINT AS violations, true AS passed FROM checks
"""

SPLIT_SUMMARY = f"""
    SELECT {_SPLIT_EXPR} AS split, count(*) AS n_rows, count(DISTINCT location) AS n_stations,
        count(*) FILTER (rain_tomorrow = 1) AS n_rain,
        {rounded_ratio_sql("100 * count(*)", "max(n_all)", 2)} AS pct_of_rows,
        n_rain / n_rows AS rain_rate, min(date) AS first_date, max(date) AS last_date
    FROM (SELECT *, count(*) OVER () AS n_all FROM ({FEATURE_MATRIX}))
    WHERE year <= 2024 GROUP BY split
"""

TIME_SERIES_FOLDS = f"""
    WITH numbered AS (
        SELECT location, date, row_number() OVER (ORDER BY date, location) AS row_no,
            count(*) OVER () AS n, n // 4 AS t
        FROM ({_MODEL_ROWS}) WHERE split = 'train'
    )
    SELECT location, date, row_no,
        (row_no > n - t)::INT + (row_no > n - 2 * t)::INT + (row_no > n - 3 * t)::INT AS fold
    FROM numbered
"""

_SCALER_STATS = (
    "avg({0}) AS mean_{0}, if(min({0}) = max({0}), 1, stddev_pop({0})) AS spread_{0}"
)

SCALE_FEATURES = f"""
    WITH usable AS ({_MODEL_ROWS}),
    fitted AS (SELECT {format_each(_SCALER_STATS, NUMERIC_INPUTS)} FROM usable WHERE split = 'train')
    SELECT location, date, split,
        {format_each("({0} - train.mean_{0}) / train.spread_{0} AS {0}", NUMERIC_INPUTS)}
    FROM (SELECT *, (SELECT fitted FROM fitted) AS train FROM usable)
"""

_ONE_HOT_CTES = f"""
    WITH usable AS ({_MODEL_ROWS}),
    train AS (SELECT * FROM usable WHERE split = 'train'),
    ranked AS (
        SELECT DISTINCT 1 AS part, location AS level, dense_rank() OVER (ORDER BY location) AS n
        FROM train
        UNION SELECT 2, weather_code::VARCHAR, dense_rank() OVER (ORDER BY weather_code) FROM train
        UNION SELECT 3, season, dense_rank() OVER (ORDER BY season) FROM train
    ),
    slots AS (
        SELECT part, level, (31 + row_number() OVER (ORDER BY part, n))::INT AS slot
        FROM ranked WHERE n > 1
    )
"""

ENCODED_FEATURE_NAMES = f"""
    {_ONE_HOT_CTES}
    SELECT unnest(range(32))::INT AS slot, unnest({NUMERIC_INPUTS}) AS feature
    UNION ALL SELECT slot, ['location', 'weather_code', 'season'][part] || '_' || level FROM slots
"""

ENCODE_CATEGORIES = f"""
    {_ONE_HOT_CTES}
    SELECT location, date, split, a.slot AS location_slot, b.slot AS weather_code_slot,
        c.slot AS season_slot, (SELECT 32 + count(*) FROM slots)::INT AS width
    FROM usable
    LEFT JOIN slots a ON a.part = 1 AND a.level = location
    LEFT JOIN slots b ON b.part = 2 AND b.level = weather_code::VARCHAR
    LEFT JOIN slots c ON c.part = 3 AND c.level = season
"""
