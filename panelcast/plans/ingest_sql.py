"""DuckDB SQL equivalents of the plans in :mod:`panelcast.plans.ingest`."""

from panelcast.plans.common_sql import HOURLY_AGGREGATES, LATEST_DELIVERIES, format_each
from panelcast.schema import (
    DAILY_MEASURES,
    PANEL_KEY,
    PANEL_COLUMNS,
    STATION_ATTRIBUTES,
)

_PANEL_SELECT_LIST = ", ".join(PANEL_COLUMNS)
_VALUE_COLUMNS = [name for name in PANEL_COLUMNS if name not in PANEL_KEY]

_VALIDATED_RESPONSES = """
    SELECT *, CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN list_contains(json_keys(doc), 'error') THEN 'api_error'
        WHEN json_type(doc, '$.daily.time') IS DISTINCT FROM 'ARRAY' THEN 'no_daily'
    END AS reason
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM archive_responses)
"""

QUARANTINE_RESPONSES = f"""
    SELECT response_id, location, request_year, attempt, http_status, reason,
        CASE WHEN reason = 'api_error' THEN json_extract_string(doc, '$.reason') END AS message
    FROM ({_VALIDATED_RESPONSES}) WHERE reason IS NOT NULL
"""

FAILED_REQUESTS = f"""
    SELECT location, request_year, count(*) AS n_attempts, max(fetched_at) AS last_fetched_at,
        last(http_status ORDER BY fetched_at, response_id) AS last_status
    FROM ({_VALIDATED_RESPONSES}) GROUP BY ALL HAVING count(reason) = count(*)
"""

FLATTEN_HOURLY_PAYLOADS = f"""
    WITH hours AS (
        SELECT response_id,
            unnest(range(json_array_length(doc, '$.hourly.time')::BIGINT))::INT AS entry_no,
            location,
            unnest(json_extract_string(doc, '$.hourly.time[*]')) AS observed_at,
            unnest(json_extract_string(doc, '$.hourly.relative_humidity_2m[*]'))::DOUBLE
                AS relative_humidity_2m,
            unnest(json_extract_string(doc, '$.hourly.pressure_msl[*]'))::DOUBLE AS pressure_msl
        FROM ({_VALIDATED_RESPONSES}) WHERE reason IS NULL
    )
    SELECT * REPLACE (strptime(observed_at, '%Y-%m-%dT%H:%M') AS observed_at)
    FROM hours WHERE entry_no IS NOT NULL
"""

_UNNEST_DAILY = "unnest(json_extract_string(doc, '$.daily.{0}[*]'))::DOUBLE AS {0}"

COLLECTED_DAYS_WITH_RESPONSE = f"""
    WITH days AS (
        SELECT response_id, location, fetched_at,
            unnest(json_extract_string(doc, '$.daily.time[*]'))::DATE AS date,
            {format_each(_UNNEST_DAILY, DAILY_MEASURES)}
        FROM ({_VALIDATED_RESPONSES}) WHERE reason IS NULL
    ),
    summaries AS (
        SELECT response_id, observed_at::DATE AS date, {HOURLY_AGGREGATES}
        FROM ({FLATTEN_HOURLY_PAYLOADS}) GROUP BY ALL
    )
    SELECT {_PANEL_SELECT_LIST}, response_id
    FROM (SELECT * REPLACE (weather_code::BIGINT AS weather_code) FROM days WHERE date IS NOT NULL)
    LEFT JOIN summaries USING (response_id, date)
    LEFT JOIN stations USING (location)
    QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY fetched_at, response_id) = 1
"""

COLLECT_DAILY_PANEL = (
    f"SELECT {_PANEL_SELECT_LIST} FROM ({COLLECTED_DAYS_WITH_RESPONSE})"
)

EXTEND_PANEL = f"""
    SELECT {_PANEL_SELECT_LIST} FROM daily_weather
    UNION ALL
    SELECT {_PANEL_SELECT_LIST} FROM ({COLLECT_DAILY_PANEL}) ANTI JOIN daily_weather USING (location, date)
"""


def daily_summary_sql(relation: str) -> str:
    """Build SQL that aggregates ``relation`` by station-day, using each hour's first reading."""
    return f"""
        SELECT location, observed_at::DATE AS date, count(*) AS n_hours, {HOURLY_AGGREGATES}
        FROM (
            SELECT * FROM {relation}
            QUALIFY row_number() OVER (
                PARTITION BY location, observed_at ORDER BY received_at, reading_id) = 1
        )
        GROUP BY ALL
    """


HOURLY_TO_DAILY = daily_summary_sql("hourly_readings")

APPROX_FEED_COVERAGE = """
    SELECT coalesce(region, 'Unknown') AS region, observed_at::DATE AS date, count(*) AS n_rows,
        count(DISTINCT location) AS approx_stations,
        count(DISTINCT (location, observed_at)) AS approx_station_hours
    FROM hourly_readings LEFT JOIN stations USING (location)
    GROUP BY ALL
"""

_CSV_NUMERIC_COLUMNS = [name for name in _VALUE_COLUMNS if name != "region"]
_CSV_FIELDS = ", ".join(
    f"fields[{i}] AS {name}" for i, name in enumerate(PANEL_COLUMNS, start=1)
)
_CSV_IS_NUMBER = r"""({0} IN ('', 'NaN') OR (
    regexp_full_match({0}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND coalesce(isfinite(TRY_CAST({0} AS DOUBLE)), false)))"""
_CSV_CAST_EXPRS = {
    **{
        name: f"TRY_CAST(nullif({name}, 'NaN') AS DOUBLE)"
        for name in _CSV_NUMERIC_COLUMNS
    },
    "weather_code": "TRY_CAST(TRY_CAST(weather_code AS DOUBLE) AS BIGINT)",
    "date": "TRY_CAST(date AS DATE)",
    "location": "location",
    "region": "nullif(region, '')",
}
_CSV_TYPED_COLUMNS = ", ".join(
    f"if(outcome = 'ok', {_CSV_CAST_EXPRS[c]}, NULL) AS {c}" for c in PANEL_COLUMNS
)

IMPORT_PANEL_CSV = rf"""
    WITH split AS (
        SELECT *, [
            if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '((?:[^,"]|"[^"]*")*),', 1)
        ] AS fields
        FROM daily_csv_lines WHERE line_text NOT IN ('', '{",".join(PANEL_COLUMNS)}')
    ),
    judged AS (
        SELECT *, CASE
            WHEN len(fields) <> 19 OR len(string_split(line_text, '"')) % 2 = 0 THEN 'bad_shape'
            WHEN NOT regexp_full_match(date, '\d\d\d\d-\d\d-\d\d') OR date LIKE '0000%'
                OR TRY_CAST(date AS DATE) IS NULL THEN 'bad_date'
            WHEN location = '' THEN 'no_location'
            WHEN NOT ({format_each(_CSV_IS_NUMBER, _CSV_NUMERIC_COLUMNS, " AND ")})
                OR TRY_CAST(nullif(weather_code, 'NaN') AS DOUBLE) % 1 <> 0 THEN 'bad_number'
            ELSE 'ok'
        END AS outcome
        FROM (SELECT *, {_CSV_FIELDS} FROM split)
    )
    SELECT file_name, line_no, outcome, {_CSV_TYPED_COLUMNS} FROM judged
"""

EXPORT_PANEL_CSV = f"SELECT {_PANEL_SELECT_LIST} FROM daily_weather"

DEDUP_DELIVERIES = """
    SELECT *, count(*) OVER (PARTITION BY location, date) - 1 AS n_dropped
    FROM daily_deliveries
    QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY received_at, delivery_id) = 1
"""

_CHANGED_COLUMNS = f"""list_filter(
    [{format_each("if(stored.{0} IS DISTINCT FROM latest.{0}, '{0}', NULL)", _VALUE_COLUMNS)}],
    lambda name: name IS NOT NULL)"""

UPSERT_PANEL = f"""
    WITH latest AS ({LATEST_DELIVERIES})
    SELECT {format_each("latest.{0}", PANEL_COLUMNS)}, CASE
        WHEN stored.date IS NULL THEN 'inserted'
        WHEN len({_CHANGED_COLUMNS}) > 0 THEN 'updated'
        ELSE 'unchanged'
    END AS change
    FROM latest LEFT JOIN daily_weather stored USING (location, date)
    UNION ALL
    SELECT {_PANEL_SELECT_LIST}, 'unchanged' FROM daily_weather ANTI JOIN latest USING (location, date)
"""

PANEL_VERSION_DIFF = f"""
    WITH compared AS (
        SELECT location, date, {_CHANGED_COLUMNS} AS names, CASE
            WHEN latest.date IS NULL THEN 'only_old'
            WHEN stored.date IS NULL THEN 'only_new'
            ELSE 'changed'
        END AS difference
        FROM daily_weather stored FULL JOIN ({LATEST_DELIVERIES}) latest USING (location, date)
    )
    SELECT location, date, difference,
        if(difference = 'changed', array_to_string(names, ','), NULL) AS changed_columns,
        if(difference = 'changed', len(names), NULL)::INT AS n_changed
    FROM compared WHERE difference <> 'changed' OR len(names) > 0
"""

_FIRST_NON_NULL = (
    "first(sent.{0} ORDER BY date, delivery_id) FILTER (sent.{0} IS NOT NULL) AS {0}"
)

STATION_METADATA_CHECK = f"""
    SELECT location, {format_each(_FIRST_NON_NULL, STATION_ATTRIBUTES)},
        count(DISTINCT sent.region) AS n_regions,
        count(DISTINCT (sent.latitude, sent.longitude))
            FILTER (sent.latitude IS NOT NULL AND sent.longitude IS NOT NULL) AS n_positions,
        n_regions <= 1 AND n_positions <= 1 AS consistent,
        CASE WHEN count(listed.location) > 0 THEN
            count(*) FILTER ({format_each("sent.{0} <> listed.{0}", STATION_ATTRIBUTES, " OR ")})
        END AS n_mismatches
    FROM (SELECT DISTINCT * FROM daily_deliveries) sent LEFT JOIN stations listed USING (location)
    GROUP BY location
"""

DUPLICATE_AUDIT = f"""
    WITH days AS (
        SELECT location, date, count(*) AS copies, count(DISTINCT ({_PANEL_SELECT_LIST})) AS versions
        FROM daily_deliveries GROUP BY location, date
    )
    SELECT location, sum(copies)::BIGINT AS n_rows, count(*) AS n_days,
        n_rows - n_days AS repeated_keys, (n_rows - sum(versions))::BIGINT AS repeated_rows,
        count(*) FILTER (versions > 1) AS conflicting_days, repeated_keys = 0 AS passed
    FROM days GROUP BY location
"""
