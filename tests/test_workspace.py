from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from panelcast.errors import DataError
from panelcast.operators.keys import first_per_key
from panelcast.schema import PANEL_KEY
from panelcast.session import get_shared_folder
from panelcast.sources.scratch import Scratch, checkpointed, materialize
from panelcast.sources.workspace import Workspace, by_month
from tests.support import day, make_table_df, make_panel_row


def _rows(spark, rain_by_day):
    rows = [
        make_panel_row("Alder", offset, rain_sum=rain)
        for offset, rain in rain_by_day.items()
    ]
    return make_table_df(spark, "daily_weather", rows)


def _collect_rain_by_day(df):
    return sorted(((row.date - day(0)).days, row.rain_sum) for row in df.collect())


@pytest.fixture(params=["whole", "by_month", "by_month_and_station"])
def table(request, workspace):
    buckets = 8 if request.param == "by_month_and_station" else 1
    return workspace.table(
        "days", None if request.param == "whole" else by_month(), buckets
    )


def test_replace_keeps_previous_version_readable(spark, table):
    previous_df = table.replace(_rows(spark, {0: 1.0, 40: 1.0}))
    table.replace(_rows(spark, {1: 2.0}))
    assert _collect_rain_by_day(table.read()) == [(1, 2.0)]
    assert _collect_rain_by_day(previous_df) == [(0, 1.0), (40, 1.0)]
    (superseded,) = table.superseded()
    assert all(superseded in file for file in previous_df.inputFiles())


def test_replace_does_not_commit_when_validation_fails(spark, table):
    def failing_check(written_df):
        raise DataError(f"refused {written_df.count()}")

    with pytest.raises(DataError, match="refused 1"):
        table.replace(_rows(spark, {0: 1.0}), failing_check)
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_empty_table_preserves_schema(spark, table):
    empty_df = _rows(spark, {})
    assert (
        table.replace(empty_df, check=lambda df: df.count()).dtypes == empty_df.dtypes
    )
    table.upsert(_rows(spark, {0: 1.0}), PANEL_KEY)
    table.upsert(empty_df, PANEL_KEY)
    assert _collect_rain_by_day(table.read()) == [(0, 1.0)]


def test_merges_are_idempotent(spark, table):
    table.replace(_rows(spark, {0: 1.0, 1: 1.0, 40: 1.0}))
    for _ in range(2):
        table.upsert(_rows(spark, {1: 2.0, 70: 2.0}), PANEL_KEY)
        table.append_new(_rows(spark, {0: 3.0, 2: 3.0}), PANEL_KEY)
        table.replace_keys(_rows(spark, {40: 0.0}).select(PANEL_KEY), _rows(spark, {}))
    assert _collect_rain_by_day(table.read()) == [
        (0, 1.0),
        (1, 2.0),
        (2, 3.0),
        (70, 2.0),
    ]


def test_upsert_rewrites_only_partitions_with_updated_rows(spark, workspace):
    table = workspace.table("days", by_month())
    files_before = set(
        table.replace(_rows(spark, {0: 1.0, 40: 1.0, 41: 1.0})).inputFiles()
    )
    workspace.table("days").upsert(
        _rows(spark, {0: 1.0, 1: 2.0, 41: None, 42: 2.0}), PANEL_KEY
    )
    (retained_file,) = files_before & set(table.read().inputFiles())
    assert "period=2020-01" in retained_file
    assert _collect_rain_by_day(table.read()) == [
        (0, 1.0),
        (1, 2.0),
        (40, 1.0),
        (41, None),
        (42, 2.0),
    ]


def test_upsert_skips_duplicates_and_inserts_without_rewriting_files(spark, table):
    files_before = set(table.replace(_rows(spark, {0: 1.0, 1: None})).inputFiles())
    table.upsert(_rows(spark, {0: 1.0, 1: None}), PANEL_KEY)
    table.upsert(
        _rows(spark, {0: 9.0}),
        PANEL_KEY,
        lambda df: first_per_key(df, PANEL_KEY, ["rain_sum"]),
    )
    assert len(table.folder.versions()) == 1
    table.upsert(_rows(spark, {0: 1.0, 2: 2.0}), PANEL_KEY)
    assert files_before < set(table.read().inputFiles())
    assert _collect_rain_by_day(table.read()) == [(0, 1.0), (1, None), (2, 2.0)]


def test_updating_one_row_rewrites_one_bucket(spark, workspace):
    rows = [make_panel_row(f"Station {i}", 0) for i in range(40)]
    table = workspace.table("days", by_month(), buckets=8)
    files_before = set(
        table.replace(make_table_df(spark, "daily_weather", rows)).inputFiles()
    )
    table.upsert(
        make_table_df(spark, "daily_weather", [rows[0] | {"rain_sum": 2.0}]), PANEL_KEY
    )
    assert len(files_before) > 4
    assert len(files_before - set(table.read().inputFiles())) == 1
    assert table.read().count() == 40


def test_read_report_returns_latest_version(workspace):
    for number in range(20):
        workspace.report("count", number=number)
        assert workspace.read_report("count") == {"number": number}


def test_scratch_exit_deletes_temp_tables_and_keeps_materialized_tables(spark):
    with Scratch(spark) as scratch:
        temp_df = scratch.store(spark.range(3))
        materialized_df = materialize(temp_df)
    assert not Path(urlparse(temp_df.inputFiles()[0]).path).exists()
    assert materialized_df.count() == 3


def test_checkpoint_is_deleted_on_context_exit(spark):
    def list_checkpoints():
        return set(
            Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*")
        )

    get_shared_folder(spark)
    checkpoints_before = list_checkpoints()
    with checkpointed(spark.range(3)) as df:
        assert df.count() == 3 and len(list_checkpoints() - checkpoints_before) == 1
    assert not list_checkpoints() - checkpoints_before


def test_append_compacts_partition_only_at_append_limit(spark, workspace, monkeypatch):
    monkeypatch.setattr("panelcast.sources.workspace.APPENDS_PER_PERIOD", 2)
    table = workspace.table("days", by_month())
    files_before = set(table.replace(_rows(spark, {0: 1.0, 40: 1.0})).inputFiles())
    table.append(_rows(spark, {0: 1.0}), lambda df: df.distinct())
    assert files_before < set(table.read().inputFiles())
    table.append(_rows(spark, {1: 2.0}), lambda df: df.distinct())
    assert len(table.read().inputFiles()) == 2
    assert _collect_rain_by_day(table.read()) == [(0, 1.0), (1, 2.0), (40, 1.0)]


def test_replace_preserves_unrelated_files_in_output_folder(spark, table):
    unrelated_file = Path(table.folder.path, "keep.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("not ours")
    table.replace(_rows(spark, {0: 1.0}))
    assert unrelated_file.read_text() == "not ours"


def test_default_workspace_root_is_unique_and_under_shared_folder(spark):
    first, second = Workspace(spark), Workspace(spark)
    assert first.root != second.root
    assert first.root.startswith(get_shared_folder(spark))


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
