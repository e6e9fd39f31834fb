import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.errors import DataError
from panelcast.operators import catalog, splits, windows
from panelcast.operators.features import compute_feature_matrix, with_history_features
from panelcast.operators.labels import with_label
from panelcast.schema import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from tests.support import index_by_key, day, make_table_df, make_panel_row

RAIN_VALUES = st.sampled_from([None, 0.0, 0.5, 2.0, 8.0])
RAIN_SERIES = st.dictionaries(
    st.integers(0, 30) | st.integers(0, 300), RAIN_VALUES, min_size=12, max_size=40
)


def _make_panel_df(spark, rain_by_day):
    rows = [
        make_panel_row("Alder", offset, rain_sum=rain)
        for offset, rain in rain_by_day.items()
    ]
    return make_table_df(spark, "daily_weather", rows)


def _collect_day_offsets(df):
    return sorted((row.date - day(0)).days for row in df.select("date").collect())


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(rain=RAIN_SERIES, block_days=st.integers(1, 12))
def test_window_features_are_independent_of_block_size(spark, rain, block_days):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(windows, "BLOCK_DAYS", block_days)
        features_df = with_history_features(with_label(_make_panel_df(spark, rain)))
        rows = index_by_key(
            windows.with_neighbour_rows(features_df, {"before": -2, "after": 1}), "date"
        )

    padded_dates = [None, None, *map(day, sorted(rain)), None]
    assert len(rows) == len(rain)
    for n in rain:
        row = rows[day(n)]
        trailing_rain = [rain.get(n - lag) for lag in (1, 2, 3)]
        assert row["rain_tomorrow"] == (bool(rain[n + 1]) if n + 1 in rain else None)
        assert row["rain_sum_lag_7"] == rain.get(n - 7)
        assert row["rain_sum_3d_total"] == (
            None if None in trailing_rain else sum(trailing_rain)
        )
        for name, step in (("before", -2), ("after", 1)):
            assert (row[name] or {}).get("date") == padded_dates[
                padded_dates.index(day(n)) + step
            ]


def test_feature_matrix_requires_label_and_seven_days_of_history(spark):
    rain = {n: 1.0 for n in range(32) if n != 10} | {21: None}
    assert _collect_day_offsets(
        compute_feature_matrix(_make_panel_df(spark, rain))
    ) == [7, 8, 18, 19, 20, 21, 29, 30]


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    ("names", "folds"), [("abc", [0, 0, 0]), ("BCabé", [0, 0, 1, 2, 3])]
)
def test_fold_boundaries_can_split_a_single_date(spark, names, folds):
    single_day_df = make_table_df(
        spark, "daily_weather", [make_panel_row(name, 0) for name in reversed(names)]
    )
    rows = splits.with_folds(single_day_df).orderBy("row_no").collect()
    assert [(row.location, row.fold) for row in rows] == list(
        zip(names, folds, strict=True)
    )


def test_overlapping_splits_raise_data_error(spark):
    panel_df = _make_panel_df(spark, {0: 0.0, 1: 1.0, 2: 0.0})
    overlapping_df = panel_df.withColumn(
        "split", F.when(F.col("rain_sum") > 0, "test").otherwise("train")
    )
    with pytest.raises(DataError, match="train ends on 2020-01-03, but test begins"):
        splits.require_ordered_splits(overlapping_df)


def test_catalog_matches_feature_matrix(spark):
    matrix_df = compute_feature_matrix(
        _make_panel_df(spark, dict.fromkeys(range(12), 1.0) | {9: None})
    )
    rows = index_by_key(catalog.build_catalog_report(matrix_df), "column_name")

    def names_where(column, value):
        return {name for name, row in rows.items() if row[column] == value}

    assert len(rows) == 44
    assert names_where("column_role", "numeric") == {
        name for name, dtype in matrix_df.dtypes if dtype == "double"
    }
    assert names_where("is_input", True) == {*NUMERIC_INPUTS, *CATEGORICAL_INPUTS}
    assert (
        names_where("in_matrix", False)
        == names_where("column_role", "dropped")
        == names_where("n_nulls", None)
    )
    assert names_where("n_nulls", 1) == {"rain_sum"}


def test_catalog_reports_schema_drift(spark, caplog):
    matrix_df = compute_feature_matrix(
        _make_panel_df(spark, {0: 1.0})
    ).withColumnRenamed("season", "time_of_year")
    assert catalog.detect_schema_drift(matrix_df) == {
        "uncatalogued": ["time_of_year"],
        "missing_inputs": ["season"],
    }
    rows = index_by_key(catalog.build_catalog_report(matrix_df), "column_name")
    assert rows["time_of_year"]["column_role"] == "uncatalogued"
    assert not rows["season"]["in_matrix"]
    assert "drifted" in caplog.text
