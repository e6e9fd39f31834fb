"""Small test cases with hand-computed expected results."""

import datetime as dt

import pytest
from panelcast.operators.windows import BLOCK_DAYS
from panelcast.plans import evaluation, features, ingest, profiles, quality
from tests.support import (
    START_DATE,
    day,
    make_delivery_row,
    make_panel_row,
    make_scored_rows,
    write_tables,
)

RAIN_BY_DAY = {0: 0.0, 1: 2.0, 2: 3.0, 5: None, 6: 4.0}
LABEL_PROB_PAIRS = [
    (1, 0.9),
    (0, 0.6),
    (1, 0.6),
    (1, 0.2),
    (0, 0.1),
    (None, 0.5),
    (1, 1.5),
    (0, None),
]


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("by_hand"),
        daily_weather=[
            make_panel_row("Alder", n, rain_sum=rain) for n, rain in RAIN_BY_DAY.items()
        ],
        stations=[
            {
                "location": "Alder",
                "region": "North",
                "latitude": 10.0,
                "longitude": 60.0,
            }
        ],
        daily_deliveries=[
            *[make_delivery_row(1, "Alder", 0, rain_sum=0.0)] * 2,
            make_delivery_row(2, "Alder", 1, rain_sum=2.0),
            make_delivery_row(3, "Alder", 1, rain_sum=None, region="South"),
            make_delivery_row(4, "Alder", 3),
        ],
        scored_days=make_scored_rows(LABEL_PROB_PAIRS)
        + make_scored_rows(LABEL_PROB_PAIRS[:1]),
    )

    def collect_sorted(query, *columns):
        return sorted(query(spark, data_dir).select(*columns).collect())

    return collect_sorted


def test_reports_date_gap_and_neighbouring_rows(result):
    gaps = result(
        quality.gap_report, "date", "missing_days", "rain_sum", "next_rain_sum"
    )
    assert gaps == [(day(2), 2, 3.0, None)]
    assert result(
        quality.gap_neighbors, "step", "gap_start", "date", "rain_tomorrow"
    ) == [
        (-2, day(3), day(1), 1),
        (-1, day(3), day(2), None),
        (1, day(3), day(5), 1),
        (2, day(3), day(6), None),
    ]


def test_calendar_spine_flags_observed_days(result):
    spine = result(quality.calendar_spine, "date", "observed", "rain_sum")
    assert len(spine) == 9132
    assert [row for row in spine if row.observed] == [
        (day(n), True, v) for n, v in RAIN_BY_DAY.items()
    ]


def test_row_lags_differ_from_calendar_lags_after_gap(result):
    assert result(
        features.row_lag_mismatches, "date", "lag_no", "row_lag", "calendar_lag"
    ) == [
        (day(5), 1, 3.0, None),
        (day(5), 3, 0.0, 3.0),
        (day(6), 3, 2.0, None),
    ]


def test_delivery_diff_metadata_check_and_duplicate_audit(result):
    assert result(
        ingest.panel_version_diff, "date", "difference", "changed_columns"
    ) == [
        (day(1), "changed", "rain_sum,region"),
        (day(2), "only_old", None),
        (day(3), "only_new", None),
        (day(5), "only_old", None),
        (day(6), "only_old", None),
    ]
    check_columns = ["region", "n_regions", "n_positions", "consistent", "n_mismatches"]
    assert result(ingest.station_metadata_check, *check_columns) == [
        ("North", 2, 1, False, 1)
    ]
    assert result(ingest.duplicate_audit, "*") == [("Alder", 5, 3, 2, 1, 1, False)]


def test_score_sanity_counts_invalid_predictions(result):
    columns = [
        "n_rows",
        "n_repeats",
        "n_null_prob",
        "n_bad_prob",
        "n_unknown_label",
        "passed",
    ]
    assert result(evaluation.score_sanity, *columns) == [(8, 1, 1, 1, 1, False)]


def test_roc_points_and_threshold_sweep_handle_tied_scores(result):
    assert result(evaluation.roc_points, "point_no", "threshold", "tp", "fpr") == [
        (0, None, 0, 0.0),
        (1, 0.9, 1, 0.0),
        (2, 0.6, 2, 0.5),
        (3, 0.2, 3, 0.5),
        (4, 0.1, 3, 1.0),
    ]
    sweep = result(evaluation.threshold_sweep, "threshold_pct", "tp", "fp", "f1")
    assert [sweep[0], *sweep[10:12]] == [
        (10, 3, 2, 0.75),
        (60, 2, 1, 0.6667),
        (65, 1, 0, 0.5),
    ]


def test_errors_by_station_month_and_season(result):
    metric_columns = ["fp_pct", "mean_fp_prob", "mean_fn_prob"]
    assert result(evaluation.errors_by_station, "n_rows", *metric_columns) == [
        (5, 20.0, 0.6, 0.2)
    ]
    months = result(evaluation.errors_by_month, "month", "n_rows", "fp", "fn")
    assert months == [(1, 5, 1, 1), *[(month, 0, 0, 0) for month in range(2, 13)]]
    seasons = result(evaluation.errors_by_season, "season", "fn_pct", "missed_rain_pct")
    assert seasons == [("Winter", 20.0, 33.3)]


def test_catalog_lists_inputs_and_columns_missing_from_matrix(result):
    catalog = result(features.feature_catalog, "column_name", "is_input", "in_matrix")
    assert (len(catalog), sum(row.is_input for row in catalog)) == (44, 35)
    missing_columns = [row.column_name for row in catalog if not row.in_matrix]
    assert missing_columns == ["next_date", "next_day_rain_sum", "precipitation_sum"]


def test_rain_spells_span_blocks_and_break_on_null_rain(spark, tmp_path):
    block_start = -(START_DATE - dt.date(1970, 1, 1)).days % BLOCK_DAYS
    last_dry = block_start + 2 * BLOCK_DAYS - 1
    rain = [1.0, *[0.0] * last_dry, 2.0, 5.0, None, 3.0]
    rows = [make_panel_row("Alder", n, rain_sum=value) for n, value in enumerate(rain)]
    spells_df = profiles.rain_spells(spark, write_tables(tmp_path, daily_weather=rows))
    assert sorted(spells_df.drop("location").collect()) == [
        (day(0), day(0), "wet", 1, 1.0, 1.0, False),
        (day(1), day(last_dry), "dry", last_dry, 0.0, 0.0, True),
        (day(last_dry + 1), day(last_dry + 2), "wet", 2, 7.0, 5.0, False),
        (day(last_dry + 4), day(last_dry + 4), "wet", 1, 3.0, 3.0, False),
    ]
