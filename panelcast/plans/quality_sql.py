"""DuckDB SQL equivalents of the plans in :mod:`panelcast.plans.quality`."""

from panelcast.plans.common_sql import LABELLED_PANEL, format_each, rounded_ratio_sql
from panelcast.schema import MEASURES, PANEL_COLUMNS

_NULL_COUNT = """
    SELECT '{0}' AS name, count(*) - count({0}) AS n, count(*) AS total FROM daily_weather
"""

VALIDATE_PANEL_REPORT = f"""
    WITH extents AS (
        SELECT if(grouping(location) = 1, 'panel', 'station') AS section,
            coalesce(location, 'all') AS subject, count(*) AS n, min(date) AS lo, max(date) AS hi
        FROM daily_weather GROUP BY ROLLUP (location)
    ),
    null_counts AS (SELECT * FROM ({format_each(_NULL_COUNT, PANEL_COLUMNS, " UNION ALL ")}) WHERE n > 0),
    rain AS (
        SELECT count(rain_sum) AS count, avg(rain_sum) AS mean, stddev_samp(rain_sum) AS std,
            min(rain_sum) AS min, quantile_cont(rain_sum, 0.25) AS p25,
            quantile_cont(rain_sum, 0.5) AS p50, quantile_cont(rain_sum, 0.75) AS p75,
            max(rain_sum) AS max,
            count(*) FILTER (rain_sum > 0) AS wet_days, count(*) FILTER (rain_sum = 0) AS dry_days,
            count(*) - count(rain_sum) AS null_days,
            {rounded_ratio_sql("100 * wet_days", "wet_days + dry_days", 1)} AS wet_pct,
            {rounded_ratio_sql("100 * dry_days", "wet_days + dry_days", 1)} AS dry_pct
        FROM daily_weather
    )
    SELECT section, subject, 'rows' AS metric, n::DOUBLE AS num_value, NULL::DATE AS date_value
    FROM extents
    UNION ALL SELECT section, subject, 'first_date', NULL, lo FROM extents
    UNION ALL SELECT section, subject, 'last_date', NULL, hi FROM extents
    UNION ALL SELECT 'panel', 'all', 'repeated_keys', count(*) - count(DISTINCT (location, date)),
        NULL FROM daily_weather
    UNION ALL SELECT 'region', region, 'rows', count(*), NULL FROM daily_weather GROUP BY region
    UNION ALL SELECT 'region', region, 'stations', count(DISTINCT location), NULL
        FROM daily_weather GROUP BY region
    UNION ALL SELECT 'nulls', name, 'nulls', n, NULL FROM null_counts
    UNION ALL SELECT 'nulls', name, 'null_pct', {rounded_ratio_sql("100 * n", "total", 2)}, NULL
        FROM null_counts
    UNION ALL SELECT 'rain', 'all', metric, value, NULL
        FROM (SELECT COLUMNS(*)::DOUBLE FROM rain)
        UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
"""

COVERAGE_BY_STATION = """
    SELECT location, arg_min(region, date) AS region, count(*) AS n_days,
        min(date) AS first_date, max(date) AS last_date,
        last_date - first_date + 1 AS expected_days, expected_days - n_days AS missing_days,
        100 * n_days / expected_days AS coverage_pct,
        (max(max(date)) OVER () - last_date)::INT AS days_behind
    FROM daily_weather GROUP BY location
"""

MISSING_STATION_YEARS = """
    SELECT location, year::INT AS year, region,
        location IN (SELECT location FROM daily_weather) AS has_history
    FROM (SELECT *, unnest(range(2000, 2025)) AS year FROM stations)
    ANTI JOIN (SELECT location, year(date) AS year FROM daily_weather) USING (location, year)
"""

CALENDAR_SPINE = f"""
    WITH spine AS (
        SELECT location,
            unnest(range(DATE '2000-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS date
        FROM (SELECT DISTINCT location FROM daily_weather)
    )
    SELECT location, date, daily_weather.date IS NOT NULL AS observed, {", ".join(MEASURES)}
    FROM spine LEFT JOIN daily_weather USING (location, date)
"""

_WITH_NEXT_ROW = """
    SELECT *, lead(date) OVER station AS next_date, lead(rain_sum) OVER station AS next_rain_sum,
        (next_date - date)::INT AS date_diff_days
    FROM daily_weather WINDOW station AS (PARTITION BY location ORDER BY date)
"""

GAP_REPORT = f"""
    SELECT location, region, date, next_date, date_diff_days, date_diff_days - 1 AS missing_days,
        rain_sum, next_rain_sum
    FROM ({_WITH_NEXT_ROW}) WHERE date_diff_days > 1
"""

UNLABELED_DAYS = f"""
    SELECT location, region, date, rain_sum, if(next_date IS NULL, 'horizon', 'gap') AS reason,
        next_date, date_diff_days
    FROM ({_WITH_NEXT_ROW}) WHERE date_diff_days IS DISTINCT FROM 1
"""

GAP_NEIGHBORS = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER station AS row_no, lead(date) OVER station AS next_date
        FROM ({LABELLED_PANEL}) WINDOW station AS (PARTITION BY location ORDER BY date)
    ),
    wanted AS (
        SELECT location, date + 1 AS gap_start, unnest([-2, -1, 1, 2]) AS step,
            row_no + unnest([-1, 0, 1, 2]) AS row_no
        FROM numbered WHERE next_date > date + 1
    )
    SELECT location, gap_start, step, date, rain_sum, rain_tomorrow
    FROM wanted JOIN numbered USING (location, row_no)
"""

LATEST_DAY_PER_STATION = """
    SELECT * FROM daily_weather QUALIFY date = max(date) OVER (PARTITION BY location)
"""
