"""DuckDB SQL equivalents of the final output tables of :mod:`panelcast.plans.streams`."""

from panelcast.plans.common_sql import LATEST_DELIVERIES, history_sql
from panelcast.plans.ingest_sql import (
    COLLECTED_DAYS_WITH_RESPONSE,
    DEDUP_DELIVERIES,
    HOURLY_TO_DAILY,
    daily_summary_sql,
)
from panelcast.plans.live_sql import POLL_DAYS
from panelcast.schema import HISTORY_COLUMNS

STREAM_COLLECT_PANEL = COLLECTED_DAYS_WITH_RESPONSE

STREAM_HOURLY_TO_DAILY = HOURLY_TO_DAILY

STREAM_CLOSED_DAYS = f"""
    WITH on_time_and_closed AS (
        SELECT * FROM hourly_readings
        WHERE received_at < observed_at::DATE + 2
            AND observed_at::DATE + 2 <= (SELECT max(received_at) FROM hourly_readings)
    )
    {daily_summary_sql("on_time_and_closed")}
"""

STREAM_DEDUP_DELIVERIES = f"SELECT * EXCLUDE (n_dropped) FROM ({DEDUP_DELIVERIES})"

STREAM_NEXT_DAY_LABELS = f"""
    WITH latest AS ({LATEST_DELIVERIES})
    SELECT today.location, today.date, today.rain_sum,
        CASE WHEN tomorrow.rain_sum > 0 THEN 1 WHEN tomorrow.date IS NOT NULL THEN 0 END
            AS rain_tomorrow,
        tomorrow.delivery_id AS label_delivery_id
    FROM latest today
    LEFT JOIN latest tomorrow
        ON tomorrow.location = today.location AND tomorrow.date = today.date + 1
"""

STREAM_TRAILING_FEATURES = f"""
    WITH latest AS ({LATEST_DELIVERIES})
    SELECT location, date, {", ".join(HISTORY_COLUMNS)} FROM ({history_sql("latest")})
"""

STREAM_LIVE_PANEL_UPSERT = f"""
    SELECT * FROM ({POLL_DAYS})
    QUALIFY row_number() OVER (
        PARTITION BY location, date ORDER BY fetched_at DESC, poll_id DESC) = 1
"""
