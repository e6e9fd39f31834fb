import datetime as dt
import json

import pytest
from panelcast.plans import streams
from tests.support import make_response_row, write_tables

STATIONS = [
    {"location": "Alder", "region": "North", "latitude": 10.0, "longitude": 60.0}
]
VALID_PAYLOAD = {
    "latitude": 99.0,
    "daily": {
        "time": ["2020-01-02", "2020-01-01"],
        "rain_sum": [2, None],
        "weather_code": [61.0],
    },
    "hourly": {
        "time": [
            "2020-01-01T00:00",
            "2020-01-03T00:00",
            "2020-01-01T23:00",
            "2020-01-01T05:00",
        ],
        "relative_humidity_2m": [40, 99, 80, None],
        "pressure_msl": [1000.5],
    },
}
OTHER_PAYLOAD = {"daily": {"time": ["2020-01-02", "2020-01-05"], "rain_sum": [9, 9]}}

# Synthetic (body, HTTP status, expected quarantine reason) cases; most are intentionally invalid.
VALIDATION_CASES = [
    (VALID_PAYLOAD, 200, None),
    (f"\n {json.dumps(VALID_PAYLOAD)} \n", 200, None),
    (
        {
            **VALID_PAYLOAD,
            "hourly": "unavailable",
            "note": 'the word "error" in a text',
        },
        200,
        None,
    ),
    (VALID_PAYLOAD, None, "no_answer"),
    ({"error": True}, 429, "http_error"),
    (None, 200, "bad_json"),
    ("", 200, "bad_json"),
    (json.dumps(VALID_PAYLOAD)[:-1], 200, "bad_json"),
    (json.dumps(VALID_PAYLOAD) * 2, 200, "bad_json"),
    (json.dumps(VALID_PAYLOAD).replace('"', "'"), 200, "bad_json"),
    (json.dumps(VALID_PAYLOAD).replace("40, 99", "40,, 99"), 200, "bad_json"),
    (json.dumps(VALID_PAYLOAD).replace("40", "NaN"), 200, "bad_json"),
    (json.dumps(VALID_PAYLOAD) + '],"x":[1', 200, "bad_json"),
    (json.dumps(VALID_PAYLOAD) + '],"ended":true} junk', 200, "bad_json"),
    (json.dumps(VALID_PAYLOAD) + ',{"reason":"end"}]} junk', 200, "bad_json"),
    (f"{json.dumps(VALID_PAYLOAD)},{json.dumps(VALID_PAYLOAD)}", 200, "bad_json"),
    (json.dumps([VALID_PAYLOAD]), 200, "bad_json"),
    ({**VALID_PAYLOAD, "error": False}, 200, "api_error"),
    ({**VALID_PAYLOAD, "error": None}, 200, "api_error"),
    ('{"\\u0065rror": true}', 200, "api_error"),
    ({}, 200, "no_daily"),
    ({"daily": {"time": None}}, 200, "no_daily"),
    ({"daily": {"time": "2020-01-01"}}, 200, "no_daily"),
]


def test_stream_quarantines_invalid_responses(spark, tmp_path, workspace):
    responses = [
        make_response_row(response_id, body, status)
        for response_id, (body, status, _) in enumerate(VALIDATION_CASES)
    ]
    data_dir = write_tables(tmp_path, archive_responses=responses, stations=STATIONS)
    streams.stream_collect_panel(spark, data_dir, workspace.root)
    quarantine_df = (
        workspace.table("streamed_quarantine").read().select("response_id", "reason")
    )
    assert dict(quarantine_df.collect()) == {
        response_id: reason
        for response_id, (*_, reason) in enumerate(VALIDATION_CASES)
        if reason
    }
