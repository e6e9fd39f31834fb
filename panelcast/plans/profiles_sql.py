"""DuckDB SQL equivalents of the plans in :mod:`panelcast.plans.profiles`."""

from panelcast.functions.calendar import MONTH_NAMES
from panelcast.plans.common_sql import LABELLED_PANEL, FEATURE_MATRIX, rounded_ratio_sql
from panelcast.schema import MAIN_MEASURES

_RAINY_PCT = "100 * count(*) FILTER (rain_sum > 0) / count(*) AS rainy_pct"
_QUARTILES = """quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75"""
_UNPIVOTED_MEASURES = f"""
    SELECT location, date, rain_tomorrow, unnest({MAIN_MEASURES}) AS measure,
        unnest(range({len(MAIN_MEASURES)})) AS measure_no,
        unnest([{", ".join(MAIN_MEASURES)}]) AS value
    FROM ({LABELLED_PANEL})
"""

CLASS_BALANCE = f"""
    WITH classes AS (
        SELECT rain_tomorrow, count(*) AS n_days, sum(count(rain_tomorrow)) OVER () AS n_labeled
        FROM ({LABELLED_PANEL}) GROUP BY rain_tomorrow
    )
    SELECT CASE rain_tomorrow WHEN 0 THEN '0: No Rain Tomorrow' WHEN 1 THEN '1: Rain Tomorrow'
            ELSE 'Unlabeled' END AS class_name,
        rain_tomorrow, n_days,
        if(rain_tomorrow IS NULL, NULL, {rounded_ratio_sql("100 * n_days", "n_labeled", 2)})
            AS pct_of_labeled
    FROM classes
"""

TARGET_BY_STATION = f"""
    SELECT location, arg_min(region, date) AS region, count(rain_tomorrow) AS n_labeled,
        count(*) FILTER (rain_tomorrow = 0) AS n_dry, count(*) FILTER (rain_tomorrow = 1) AS n_rain,
        {rounded_ratio_sql("100 * n_dry", "n_labeled", 2)} AS dry_pct,
        {rounded_ratio_sql("100 * n_rain", "n_labeled", 2)} AS rain_pct
    FROM ({LABELLED_PANEL}) GROUP BY location
"""

RAIN_ROLLUP = f"""
    SELECT grain, subject, count(*) AS n_days, avg(rain_sum) AS mean_rain, {_RAINY_PCT}
    FROM (
        SELECT unnest(['station', 'region', 'total']) AS grain,
            unnest([location, region, 'all']) AS subject, rain_sum
        FROM daily_weather
    )
    GROUP BY grain, subject
"""

MONTHLY_PROFILE = f"""
    SELECT month(date)::INT AS month, strftime(date, '%b') AS month_name, count(*) AS n_days,
        avg(rain_sum) AS mean_rain, {_RAINY_PCT},
        100 * count(*) FILTER (rain_tomorrow = 1) / count(*) AS rain_tomorrow_pct,
        avg(temperature_2m_max) AS mean_temp_max, avg(temperature_2m_min) AS mean_temp_min,
        mean_temp_max - mean_temp_min AS diurnal_range
    FROM ({LABELLED_PANEL}) GROUP BY month, month_name
"""

ANNUAL_TREND = f"""
    SELECT year(date)::INT AS year, count(*) AS n_days, avg(rain_sum) AS mean_rain, {_RAINY_PCT},
        avg(temperature_2m_max) AS mean_temp_max, avg(avg(rain_sum)) OVER () AS long_term_mean_rain
    FROM daily_weather GROUP BY year
"""

_MONTHLY_RAIN_PCTS = ", ".join(
    f"100 * avg(rain_tomorrow) FILTER (strftime(date, '%b') = '{name}') AS pct_{name.lower()}"
    for name in MONTH_NAMES
)

STATION_MONTH_RAIN_CHANCE = f"""
    SELECT location, {_MONTHLY_RAIN_PCTS}
    FROM ({LABELLED_PANEL}) WHERE rain_tomorrow IS NOT NULL GROUP BY location
"""

TOP_WEATHER_CODES = f"""
    SELECT weather_code, (row_number() OVER (ORDER BY count(*) DESC, weather_code))::INT AS rank_no,
        coalesce(any_value(description), 'Unknown Weather') AS description, count(*) AS n_days,
        count(rain_tomorrow) AS n_labeled, 100 * avg(rain_tomorrow) AS rain_tomorrow_pct
    FROM ({LABELLED_PANEL}) LEFT JOIN weather_codes USING (weather_code)
    WHERE weather_code IS NOT NULL GROUP BY weather_code QUALIFY rank_no <= 8
"""

STATION_SUMMARY = f"""
    SELECT location, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
        {rounded_ratio_sql("100 * sum(rain_tomorrow)", "count(*)", 1)} AS rain_tomorrow_pct,
        printf('%.1f%%', rain_tomorrow_pct) AS rain_tomorrow_text,
        avg(rain_sum) AS mean_rain, max(rain_sum) AS max_rain,
        arg_min(latitude, date) AS latitude, arg_min(longitude, date) AS longitude
    FROM ({FEATURE_MATRIX}) GROUP BY location
"""

CLASS_MEAN_DELTAS = f"""
    SELECT measure, count(value) FILTER (rain_tomorrow = 0) AS n_dry,
        count(value) FILTER (rain_tomorrow = 1) AS n_rain,
        avg(value) FILTER (rain_tomorrow = 0) AS mean_dry,
        avg(value) FILTER (rain_tomorrow = 1) AS mean_rain, mean_rain - mean_dry AS delta
    FROM ({_UNPIVOTED_MEASURES}) GROUP BY measure
"""

WET_DAY_STATS = """
    SELECT count(*) AS n_days, avg(rain_sum) AS mean_rain, median(rain_sum) AS median_rain,
        max(rain_sum) AS max_rain
    FROM daily_weather WHERE rain_sum > 0
"""

DESCRIBE_MEASURES = f"""
    SELECT measure, count(value) AS n_values, count(*) - n_values AS n_nulls, avg(value) AS mean,
        stddev_samp(value) AS std, min(value) AS min_value, {_QUARTILES}, max(value) AS max_value
    FROM ({_UNPIVOTED_MEASURES}) GROUP BY measure
"""

RAIN_HISTOGRAM = """
    WITH wet AS (SELECT rain_sum FROM daily_weather WHERE rain_sum > 0),
    extent AS (
        SELECT if(min(rain_sum) = max(rain_sum), 0.5, 0) AS pad,
            min(rain_sum) - pad AS lo, max(rain_sum) + pad AS hi
        FROM wet HAVING count(*) > 0
    ),
    bins AS (
        SELECT k::INT AS bin_no, lo + k * ((hi - lo) / 50) AS lower_edge,
            if(k = 49, hi, lo + (k + 1) * ((hi - lo) / 50)) AS upper_edge
        FROM (SELECT *, unnest(range(50)) AS k FROM extent)
    )
    SELECT bins.*, count(rain_sum) AS n_days
    FROM bins LEFT JOIN wet ON rain_sum >= lower_edge AND (rain_sum < upper_edge OR bin_no = 49)
    GROUP BY ALL
"""

BOXPLOT_SUMMARY = f"""
    WITH grouped AS (
        SELECT measure, value, CASE
            WHEN measure = 'rain_sum' THEN 'all'
            WHEN measure IN ('relative_humidity_2m_mean', 'pressure_msl_mean', 'wind_gusts_10m_max')
                THEN ['dry', 'rain'][rain_tomorrow + 1]
        END AS day_group
        FROM ({_UNPIVOTED_MEASURES}) WHERE value IS NOT NULL
    ),
    boxes AS (
        SELECT measure, day_group, count(*) AS n_values, {_QUARTILES} FROM grouped GROUP BY ALL
    ),
    fenced AS (
        SELECT *, value BETWEEN p25 - 1.5 * (p75 - p25) - 1e-9 AND p75 + 1.5 * (p75 - p25) + 1e-9
            AS inside
        FROM grouped JOIN boxes USING (measure, day_group)
    )
    SELECT measure, day_group, n_values, p25, p50, p75,
        least(min(value) FILTER (inside), p25) AS whisker_low,
        greatest(max(value) FILTER (inside), p75) AS whisker_high,
        count(*) FILTER (NOT inside) AS n_outliers
    FROM fenced GROUP BY measure, day_group, n_values, p25, p50, p75
"""

_PEARSON = "if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation"
_PAIRWISE_CORRELATIONS = f"""
    WITH measured AS ({_UNPIVOTED_MEASURES}),
    paired AS (
        SELECT a.measure AS measure_a, b.measure AS measure_b,
            a.measure_no < b.measure_no AS ordered,
            if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
        FROM measured a JOIN measured b USING (location, date)
    )
    SELECT measure_a, measure_b, ordered, count(x) AS n_rows, count(*) FILTER (x <> y) AS n_unequal,
        {_PEARSON}
    FROM paired GROUP BY ALL
"""

CORRELATION_MATRIX = (
    f"SELECT measure_a, measure_b, n_rows, correlation FROM ({_PAIRWISE_CORRELATIONS})"
)

REDUNDANT_PAIRS = f"""
    SELECT measure_a, measure_b, n_rows, n_unequal, correlation, measure_a AS drop_measure
    FROM ({_PAIRWISE_CORRELATIONS}) WHERE ordered AND abs(correlation) >= 0.995
"""

TARGET_CORRELATION = f"""
    WITH paired AS (
        SELECT measure, if(rain_tomorrow IS NULL, NULL, value) AS x,
            if(value IS NULL, NULL, rain_tomorrow) AS y
        FROM ({_UNPIVOTED_MEASURES})
    )
    SELECT *, (row_number() OVER (ORDER BY correlation NULLS LAST, measure))::INT AS rank_no
    FROM (SELECT measure, count(x) AS n_rows, {_PEARSON} FROM paired GROUP BY measure)
"""

RAIN_SPELLS = """
WITH known AS (
    SELECT location, date, rain_sum, if(rain_sum > 0, 'wet', 'dry') AS kind
    FROM daily_weather WHERE rain_sum IS NOT NULL
), numbered AS (
    SELECT *, date - row_number() OVER (PARTITION BY location, kind ORDER BY date)::INT AS spell
    FROM known
), spells AS (
    SELECT location, min(date) AS start_date, max(date) AS end_date, kind, count(*) AS n_days,
           sum(rain_sum) AS total_rain, max(rain_sum) AS max_rain
    FROM numbered GROUP BY location, kind, spell
)
SELECT spells.*, earlier.date IS NOT NULL AND later.date IS NOT NULL AS complete
FROM spells
LEFT JOIN known earlier ON earlier.location = spells.location AND earlier.date = start_date - 1
LEFT JOIN known later ON later.location = spells.location AND later.date = end_date + 1
"""
