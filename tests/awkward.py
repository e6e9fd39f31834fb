"""Small edge-case input tables. All data is synthetic, including the malformed text."""

import datetime as dt
import json
import random

from panelcast.operators.windows import BLOCK_DAYS
from panelcast.schema import DAILY_MEASURES, HOURLY_MEASURES, LIVE_MEASURES, MEASURES
from panelcast.sources.panel_csv import HEADER
from tests.support import (
    BASE_TIMESTAMP,
    make_delivery_row,
    make_panel_row,
    make_poll_row,
    make_response_row,
)

SKEWED_STATION = "Alder"
LISTED_STATIONS = [
    SKEWED_STATION,
    "alder",
    ' Birch, "Upper" ',
    "Écluse",
    "～ Cove",
    "\U0001f327 Point",
]
UNLISTED_STATION = "Nowhere"
WEATHER_CODES = [0, 3, 9, 61, 100]

# The first day of a window block, in the summer of 2020.
BLOCK_START = dt.date(1970, 1, 1) + dt.timedelta(days=18 * BLOCK_DAYS)


def generate_tables(seed=7):
    rng = random.Random(seed)
    panel = _random_panel_rows(rng)
    return {
        "stations": [_make_station(name) for name in [*LISTED_STATIONS, "Idle"]],
        "weather_codes": [
            {"weather_code": c, "description": f"Sky {c}"} for c in WEATHER_CODES[:-1]
        ],
        "scenarios": _make_scenarios(),
        "daily_weather": panel,
        "daily_deliveries": _add_duplicates(rng, _random_deliveries(rng, panel)),
        "hourly_readings": _add_duplicates(rng, _random_readings(rng)),
        "archive_responses": _add_duplicates(rng, _random_responses(rng)),
        "live_polls": _add_duplicates(rng, _random_polls(rng)),
        "scored_days": _add_duplicates(rng, _random_scored_rows(rng)),
        "daily_csv_lines": _csv_lines(),
    }


def _add_duplicates(rng, rows):
    """Duplicate 10% of the rows, and add skew by repeating one row to about a third of the output."""
    with_duplicates = (
        rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    )
    rng.shuffle(with_duplicates)
    return with_duplicates


def _make_station(name):
    offset = len(name) + ord(name[0]) % 7
    region = "all" if name == "Écluse" else ["North", "South, Outer"][offset % 2]
    return {
        "location": name,
        "region": region,
        "latitude": 0.5 + offset,
        "longitude": 60.0 + offset,
    }


def _make_scenarios():
    columns = ["scenario", "humidity", "rain", "rain_3d", "season", "weather_code"]
    presets = [
        ("Downpour", 97.0, 80.0, 200.0, "Southwest_Monsoon", 61),
        ("Furnace", 12.0, 0.0, 0.0, "Summer_PreMonsoon", 0),
        ("On every limit", 80.0, 5.0, 20.0, "Post_Monsoon", 77),
        ("No such season", 50.0, -1.0, 0.0, "Spring", 3),
    ]
    shared_values = {"temp_max": 30.0, "temp_min": 20.0, "pressure": 1005.0}
    return [
        dict(zip(columns, preset, strict=True)) | shared_values for preset in presets
    ]


def _random_value(rng, name, null_rate):
    if rng.random() < null_rate:
        return None
    if name == "weather_code":
        return rng.choice(WEATHER_CODES)
    if name in ("rain_sum", "precipitation_sum"):
        return rng.choice(
            [0.0, 0.0, 0.0, 0.1, 5.0, 7.5, round(rng.expovariate(0.1), 1)]
        )
    if name == "precipitation_hours":
        return 0.1
    return round(rng.gauss(1005 if "pressure" in name else 75, 8), 1)


def _make_day_row(rng, location, date):
    values = {name: _random_value(rng, name, 0.005) for name in MEASURES}
    if values["rain_sum"] is not None:
        values["precipitation_sum"] = values["rain_sum"] + (
            0.1 if rng.random() < 0.05 else 0
        )
    return make_panel_row(date=date, **_make_station(location), **values)


def _date_range(start_date, n_days):
    return [start_date + dt.timedelta(days=n) for n in range(n_days)]


def _random_panel_rows(rng):
    around_block_start = _date_range(BLOCK_START - dt.timedelta(days=20), 40)
    dates_by_station = {
        SKEWED_STATION: [
            date
            for date in _date_range(dt.date(2020, 1, 1), 1850)
            if rng.random() > 0.02
        ],
        "alder": around_block_start[:19] + around_block_start[21:],
        LISTED_STATIONS[2]: _date_range(dt.date(1969, 12, 10), 40)
        + _date_range(dt.date(2022, 12, 1), 60),
        "Écluse": [dt.date(2000 + 3 * n, 2, 28) for n in range(9)],
        LISTED_STATIONS[4]: around_block_start,
        LISTED_STATIONS[5]: around_block_start[:20]
        + _date_range(dt.date(2024, 2, 15), 30),
        UNLISTED_STATION: _date_range(dt.date(2024, 12, 10), 22),
    }
    rows = [
        _make_day_row(rng, location, date)
        for location, dates in dates_by_station.items()
        for date in dates
    ]
    rows[100] |= dict.fromkeys(MEASURES)
    rng.shuffle(rows)
    return rows


def _random_deliveries(rng, panel):
    rows = rng.sample(panel, 30)
    for start_date in (BLOCK_START - dt.timedelta(days=12), dt.date(2024, 12, 20)):
        for _ in range(250):
            location = rng.choice(
                [SKEWED_STATION, SKEWED_STATION, "alder", UNLISTED_STATION]
            )
            row = _make_day_row(rng, location, rng.choice(_date_range(start_date, 25)))
            anomalies = [
                {"region": None},
                {"latitude": None},
                {"region": "X"},
                {"longitude": 1.0},
            ]
            rows.append(row | (rng.choice(anomalies) if rng.random() < 0.05 else {}))
    rows.append(make_panel_row("Idle", 0, region=None, latitude=None, longitude=None))
    ids = rng.sample(range(10_000), len(rows))
    return [
        make_delivery_row(delivery_id, hours_later=rng.randrange(18), **row)
        for delivery_id, row in zip(ids, rows)
    ]


def _random_readings(rng):
    """Generate readings around a DST transition, including late, early and off-the-hour ones."""
    rows = []
    for reading_id in rng.sample(range(10_000), 900):
        minutes = rng.choice([0] * 9 + [30])
        observed_at = BASE_TIMESTAMP + dt.timedelta(
            hours=rng.randrange(-40, 60), minutes=minutes
        )
        cutoff = dt.datetime.combine(
            observed_at.date() + dt.timedelta(days=2), dt.time()
        )
        arrival_times = [
            observed_at + dt.timedelta(hours=hours) for hours in (-30, 1, 1, 1, 20)
        ]
        if observed_at < BASE_TIMESTAMP:
            arrival_times += [cutoff, cutoff - dt.timedelta(microseconds=1)]
        rows.append(
            {
                "reading_id": reading_id,
                "location": rng.choice(
                    [
                        SKEWED_STATION,
                        SKEWED_STATION,
                        "alder",
                        "Écluse",
                        UNLISTED_STATION,
                    ]
                ),
                "observed_at": observed_at,
                "received_at": rng.choice(arrival_times),
                **{name: _random_value(rng, name, 0.2) for name in HOURLY_MEASURES},
            }
        )
    return rows


def _random_measure_block(rng, times, measures):
    """Generate a block with shuffled times and arrays that may be too short, too long or missing."""
    block = {"time": rng.sample(times, len(times))}
    for name in measures:
        length = len(times) + rng.choice([0] * 12 + [-2, 3])
        if rng.random() > 0.03:
            block[name] = [_random_value(rng, name, 0.02) for _ in range(length)]
    return block


def _random_payload(rng, measures):
    dates = _date_range(
        BASE_TIMESTAMP.date() - dt.timedelta(days=rng.randrange(12)), rng.randint(1, 12)
    )
    days = [str(date) for date in dates if rng.random() > 0.1]
    hours = [f"{date}T{hour:02d}:00" for date in dates[1:] for hour in (0, 2, 23)]
    daily = _random_measure_block(rng, days, measures)
    return {
        "daily": daily,
        "hourly": _random_measure_block(rng, hours, HOURLY_MEASURES),
    }


def _random_responses(rng):
    valid_payload = _random_payload(rng, DAILY_MEASURES)
    successes = [(_random_payload(rng, DAILY_MEASURES), 200) for _ in range(25)] + [
        ({"daily": valid_payload["daily"]}, 200),
        ({"daily": valid_payload["daily"], "hourly": {"pressure_msl": [1.0]}}, 200),
        (
            {
                "daily": valid_payload["daily"],
                "hourly": 5,
                "notes": {"error": "only nested"},
            },
            200,
        ),
        (
            {
                "daily": {
                    "time": ["2019-01-01"],
                    "weather_code": [61.0],
                    "rain_sum": [2],
                }
            },
            200,
        ),
        ({"daily": {"time": []}}, 200),
    ]
    failures = [
        (valid_payload, None),
        (valid_payload, 503),
        ({**valid_payload, "error": None}, 200),
        ({"error": True, "reason": "No such cell"}, 200),
        ({"error": True, "reason": "Slow down"}, 429),
        ({"hourly": valid_payload["hourly"]}, 200),
        ({"daily": {"time": "2020-01-01"}}, 200),
        ({"daily": 5}, 200),
        *[
            (text, 200)
            for text in (None, "", "<html></html>", "null", json.dumps([valid_payload]))
        ],
        *[(json.dumps(valid_payload)[:end], 200) for end in (-1, -2, 40)],
        *[
            (json.dumps(valid_payload) + suffix, 200)
            for suffix in (" x", "}", ",{}", "]}")
        ],
    ]
    ids = rng.sample(range(1000), len(successes) + len(failures))
    locations = [SKEWED_STATION, "alder", UNLISTED_STATION]
    return [
        make_response_row(
            ids.pop(), body, status, rng.choice(locations), rng.randrange(3), year
        )
        for responses, years in ((successes, [2020]), (failures, [2020, 2021, 2022]))
        for body, status in responses
        for year in [rng.choice(years)]
    ]


def _random_polls(rng):
    faults = [{"http_status": None}, {"http_status": 500}]
    faults += [{"daily": None}, {"hourly": {"time": []}}]
    rows = []
    for poll_id in rng.sample(range(1000), 60):
        location = rng.choice(
            [
                SKEWED_STATION,
                SKEWED_STATION,
                SKEWED_STATION,
                *LISTED_STATIONS,
                UNLISTED_STATION,
            ]
        )
        row = make_poll_row(
            poll_id,
            location,
            [],
            rng.randrange(4),
            **_random_payload(rng, LIVE_MEASURES),
        )
        rows.append(row | (rng.choice(faults) if rows and rng.random() < 0.25 else {}))
    return [*rows, make_poll_row(1000, "Idle", [0], hourly={"time": None})]


def _random_scored_rows(rng):
    prob_samplers = {
        "logistic": rng.random,
        "forest": lambda: rng.choice([0] * 8 + list(range(21))) / 20,
        "boosting": lambda: 0.5 + rng.uniform(-1e-7, 1e-7),
    }
    rows = []
    for model, sample_prob in prob_samplers.items():
        for stage in ("baseline", "tuned", "trial"):
            for split, year in (("val", 2023), ("test", 2024)):
                single_class = (
                    {"forest": [0], "boosting": [1]}.get(model)
                    if split == "test"
                    else None
                )
                if (model, stage, split) == ("logistic", "tuned", "test"):
                    continue
                rows += [
                    {
                        "model": model,
                        "stage": stage,
                        "split": split,
                        "location": rng.choice([SKEWED_STATION, "alder"]),
                        "date": date,
                        "y_true": rng.choice(single_class or [0, 1] * 10 + [None, 2]),
                        "prob": rng.choice([sample_prob()] * 20 + [None, -0.1, 1.5]),
                    }
                    for date in rng.sample(_date_range(dt.date(year, 1, 1), 290), 80)
                ]
    return rows


def _csv_lines():
    valid_fields = [
        "2020-02-29",
        "61.0",
        *["1.5"] * 13,
        "Alder",
        "North",
        "10.0",
        "60.0",
    ]
    variants = {
        0: [
            "2021-02-29",
            "29/02/2020",
            "2020-2-9",
            " 2020-02-29",
            "2020-02-29T00:00",
            "",
        ],
        1: ["61", "61.5", "6.1e1", "NaN", "", "-3", "rain"],
        2: ["", "NaN", "-1.5E-3", "+.5", "5.", '"2.5"'],
        3: ["nan", "Infinity", "1e999", "1d", " 1", "."],
        15: [
            "",
            '""',
            "NaN",
            '"Birch, ""Upper"""',
            " padded ",
            '"open',
            "x" * 5000,
            "a,b",
        ],
        16: ["", '"South, Outer"'],
    }
    lines = [
        HEADER,
        "",
        ",".join(valid_fields),
        ",".join(valid_fields),
        ",".join(valid_fields[1:]),
        HEADER,
        " ",
        "," * 18,
    ]
    for position, values in variants.items():
        lines += [
            ",".join([*valid_fields[:position], value, *valid_fields[position + 1 :]])
            for value in values
        ]
    return [
        {"file_name": "a.csv", "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]
