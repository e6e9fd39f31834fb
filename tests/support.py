"""Helpers for building test data and comparing query results."""

import datetime as dt
import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from panelcast.schema import LIVE_MEASURES, MEASURES, TABLE_SCHEMAS

START_DATE = dt.date(2020, 1, 1)
BASE_TIMESTAMP = dt.datetime(2025, 3, 8, 12)

# Disable partition coalescing and auto-broadcast so small test data is planned like large data.
NO_COALESCE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def day(offset):
    return START_DATE + dt.timedelta(days=offset)


def make_panel_row(location, date, **values):
    """Build a fully populated panel row; ``date`` may be a day offset from ``START_DATE``."""
    return {
        **dict.fromkeys(MEASURES, 1.0),
        "weather_code": 3,
        "date": day(date) if isinstance(date, int) else date,
        "location": location,
        "region": "North",
        "latitude": 10.0,
        "longitude": 60.0,
        **values,
    }


def make_delivery_row(delivery_id, location, date, hours_later=0, **values):
    received_at = BASE_TIMESTAMP + dt.timedelta(hours=hours_later)
    return make_panel_row(
        location, date, delivery_id=delivery_id, received_at=received_at, **values
    )


def make_response_row(
    response_id, body, status=200, location="Alder", hours_later=0, year=2020
):
    return {
        "response_id": response_id,
        "location": location,
        "request_year": year,
        "attempt": 1,
        "fetched_at": BASE_TIMESTAMP + dt.timedelta(hours=hours_later),
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def make_poll_row(poll_id, location, days, hours_later=0, **overrides):
    """Build a valid poll row for the given day offsets, with ``rain_sum`` set to each offset."""
    daily = {name: [1.0] * len(days) for name in LIVE_MEASURES}
    daily |= {"weather_code": [3] * len(days), "rain_sum": [float(n) for n in days]}
    return {
        "poll_id": poll_id,
        "location": location,
        "fetched_at": BASE_TIMESTAMP + dt.timedelta(hours=hours_later),
        "http_status": 200,
        "daily": {"time": [day(n).isoformat() for n in days], **daily},
        "hourly": {
            "time": [f"{day(n)}T12:00" for n in days],
            "relative_humidity_2m": [70.0] * len(days),
            "pressure_msl": [1008.0] * len(days),
        },
        **overrides,
    }


def make_scored_rows(
    pairs, model="logistic", stage="tuned", split="val", location="Alder"
):
    """Build one prediction log row per (label, probability) pair."""
    run_fields = {"model": model, "stage": stage, "split": split, "location": location}
    return [
        {**run_fields, "date": day(n), "y_true": label, "prob": prob}
        for n, (label, prob) in enumerate(pairs)
    ]


def _to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_table_df(spark, table_name, rows):
    """Create a DataFrame from ``rows`` using the schema of the named input table."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir, **tables):
    """Append the given rows to each named table as one Parquet file and return the data directory."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts, preserving wall-clock timestamps."""
    return df.toArrow().to_pylist()


def index_by_key(df, *key_cols):
    rows = collect_dicts(df)
    rows_by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def run_sql(sql, data_dir):
    """Run a DuckDB query against the input tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row, strict=True)) for row in cursor.fetchall()]


def assert_same_rows(actual, expected):
    """Assert rows are equal, ignoring row order but not column order, with a 1e-9 float tolerance."""

    def sort_key(row):
        non_float_values = [
            str(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_float_values, [
            value for value in row.values() if isinstance(value, float)
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert list(actual_row) == list(expected_row)
        for name, value in actual_row.items():
            if isinstance(value, float) and isinstance(expected_row[name], float):
                is_equal = math.isclose(
                    value, expected_row[name], rel_tol=1e-9, abs_tol=1e-9
                )
            else:
                is_equal = value == expected_row[name]
            assert is_equal, f"{name} differs:\n{actual_row}\n{expected_row}"


def pairwise_auc(labels, scores):
    """Compute ROC AUC from NumPy arrays by comparing every positive-negative pair."""
    positive_scores = scores[labels == 1][:, None]
    negative_scores = scores[labels == 0][None, :]
    return (positive_scores > negative_scores).mean() + (
        positive_scores == negative_scores
    ).mean() / 2
