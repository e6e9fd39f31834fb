"""DuckDB SQL fragments shared by the reference queries. They are intentionally unoptimized."""

from collections.abc import Iterable

from panelcast.schema import (
    HISTORY_COLUMNS,
    HISTORY_DAYS,
    LAG_FEATURES,
    MATRIX_COLUMNS,
    TRAILING_FEATURES,
)


def format_each(template: str, items: Iterable[object], separator: str = ", ") -> str:
    """Format ``template`` with each item as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(item) for item in items)


def rounded_ratio_sql(numerator: str, denominator: str, decimals: int) -> str:
    """Return SQL for an exact, half-even rounded integer ratio; null if ``denominator`` is 0."""
    dividend = f"(({numerator})::HUGEINT * {10**decimals})"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    quotient = f"({dividend} // {divisor})"
    twice_remainder = f"2 * ({dividend} % {divisor})"
    round_up = f"({twice_remainder} > {divisor} OR ({twice_remainder} = {divisor} AND {quotient} % 2 = 1))::INT"
    return f"(({quotient} + {round_up})::DOUBLE / {10**decimals})"


def season_sql(month: str) -> str:
    """Return SQL that maps a month number to its season."""
    return f"""CASE WHEN {month} <= 2 THEN 'Winter' WHEN {month} <= 5 THEN 'Summer_PreMonsoon'
        WHEN {month} <= 9 THEN 'Southwest_Monsoon' ELSE 'Post_Monsoon' END"""


def cyclical_features_sql(month: str, day_of_year: str) -> str:
    """Return SQL for the sine and cosine encodings of month and day of year."""
    return f"""sin(2 * pi() * {month} / 12) AS month_sin, cos(2 * pi() * {month} / 12) AS month_cos,
        sin(2 * pi() * {day_of_year} / 365.25) AS day_of_year_sin,
        cos(2 * pi() * {day_of_year} / 365.25) AS day_of_year_cos"""


def history_sql(relation: str, order_col: str = "date") -> str:
    """Return SQL that adds all history columns, with one self-join per lag of ``order_col``."""
    lag_exprs = [f"back{n}.{source} AS {name}" for name, source, n in LAG_FEATURES]
    trailing_exprs = [
        f"({format_each('back{0}.' + source, range(n, 0, -1), ' + ')}) / {n if is_mean else 1} AS {name}"
        for name, source, n, is_mean in TRAILING_FEATURES
    ]
    joins = [
        f"LEFT JOIN {relation} back{n}"
        f" ON back{n}.location = today.location AND back{n}.{order_col} = today.{order_col} - {n}"
        for n in range(1, HISTORY_DAYS + 1)
    ]
    return f"SELECT today.*, {', '.join(lag_exprs + trailing_exprs)} FROM {relation} today {' '.join(joins)}"


HOURLY_AGGREGATES = """
    avg(relative_humidity_2m) AS relative_humidity_2m_mean,
    max(relative_humidity_2m) AS relative_humidity_2m_max,
    min(relative_humidity_2m) AS relative_humidity_2m_min,
    avg(pressure_msl) AS pressure_msl_mean
"""

CALENDAR_COLUMNS = f"""
    year(date)::INT AS year, month(date)::INT AS month, dayofyear(date)::INT AS day_of_year,
    {cyclical_features_sql("month(date)", "dayofyear(date)")}, {season_sql("month(date)")} AS season
"""

LATEST_DELIVERIES = """
    SELECT * FROM daily_deliveries
    QUALIFY row_number() OVER (
        PARTITION BY location, date ORDER BY received_at DESC, delivery_id DESC) = 1
"""


def labels_sql(panel: str) -> str:
    """Return SQL that adds the next-day rain label to the relation ``panel``."""
    return f"""
        SELECT today.*,
            CASE WHEN tomorrow.rain_sum > 0 THEN 1 WHEN tomorrow.date IS NOT NULL THEN 0 END
                AS rain_tomorrow
        FROM {panel} today
        LEFT JOIN {panel} tomorrow
            ON tomorrow.location = today.location AND tomorrow.date = today.date + 1
    """


def feature_matrix_sql(panel: str) -> str:
    """Return SQL that builds the feature matrix from the relation ``panel``."""
    return f"""
        WITH known AS (SELECT * FROM ({labels_sql(panel)}) WHERE rain_tomorrow IS NOT NULL),
        widened AS (SELECT *, {CALENDAR_COLUMNS} FROM ({history_sql("known")}))
        SELECT {", ".join(MATRIX_COLUMNS)} FROM widened
        WHERE {format_each("{0} IS NOT NULL", HISTORY_COLUMNS, " AND ")}
    """


LABELLED_PANEL = labels_sql("daily_weather")
FEATURE_MATRIX = feature_matrix_sql("daily_weather")
IS_COMPLETE = format_each("{0} IS NOT NULL", MATRIX_COLUMNS, " AND ")
