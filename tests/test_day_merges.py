import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from panelcast.operators.keys import filter_by_station_days
from panelcast.schema import PANEL_KEY
from panelcast.session import create_local_dataframe
from panelcast.sources.workspace import partition_by_year


def _make_daily_df(spark, stations, epoch_days, rain_sum=0.0):
    dates = [
        None if n is None else dt.date(1970, 1, 1) + dt.timedelta(n) for n in epoch_days
    ]
    rows = [(station, date, rain_sum) for station in stations for date in dates]
    return create_local_dataframe(
        spark, rows, "location string, date date, rain_sum double"
    )


@pytest.mark.parametrize(
    ("listed", "join"), [(True, "left_semi"), (False, "left_anti")]
)
def test_station_day_bitmap_filter_matches_semi_and_anti_join(spark, listed, join):
    daily_df = _make_daily_df(
        spark, ["Alder", "Alder", "Birch", None], [*range(-1100, 1100), None]
    )
    keys_df = _make_daily_df(
        spark,
        ["Alder", None],
        [-1025, -1024, -64, -1, 0, 5, 5, 63, 64, 1023, 1024, None],
    )
    expected = daily_df.join(keys_df, PANEL_KEY, join).collect()
    assert Counter(
        filter_by_station_days(daily_df, keys_df, listed).collect()
    ) == Counter(expected)


def test_large_merge_does_not_shuffle_existing_rows(spark, workspace, monkeypatch):
    table = workspace.table("days", partition_by_year()).unshuffled()
    table.replace(_make_daily_df(spark, ["Alder"], [0, 1, 400]))
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    keys_df = _make_daily_df(spark, ["Alder"], [1, 2]).select(PANEL_KEY)
    table.replace_keys(keys_df, _make_daily_df(spark, ["Alder"], [2], 5.0))
    (plan,) = plans
    plan_above_scan, scan, _ = plan.partition("FileScan")
    assert scan and "Exchange" not in plan_above_scan
    merged_rows = table.read().selectExpr("unix_date(date)", "rain_sum").collect()
    assert sorted(merged_rows) == [(0, 0.0), (2, 5.0), (400, 0.0)]
