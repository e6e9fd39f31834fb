import pytest
from panelcast.operators.features import compute_feature_matrix
from panelcast.plans import features, ingest, profiles, quality
from tests.support import (
    assert_same_rows,
    index_by_key,
    make_delivery_row,
    make_table_df,
    make_panel_row,
    collect_dicts,
    write_tables,
)


def _make_panel_df(spark, offsets):
    return make_table_df(
        spark, "daily_weather", [make_panel_row("Alder", offset) for offset in offsets]
    )


def test_feature_matrix_refresh_is_idempotent(spark, awkward_tables, workspace):
    first_run = collect_dicts(
        features.refresh_feature_matrix(spark, awkward_tables, workspace.root)
    )
    second_run = collect_dicts(
        features.refresh_feature_matrix(spark, awkward_tables, workspace.root)
    )
    assert_same_rows(second_run, first_run)


@pytest.mark.parametrize("first_job", ["refresh", "stopped refresh", "upsert"])
def test_incremental_refresh_of_disjoint_batches_matches_full_rebuild(
    spark, tmp_path, workspace, first_job
):
    def write_batch(name, offsets):
        deliveries = [
            make_delivery_row(n, "Alder", n, rain_sum=n % 3 / 2) for n in offsets
        ]
        return write_tables(
            tmp_path / name, daily_weather=initial_rows, daily_deliveries=deliveries
        )

    def simulate_failure(*_):
        raise RuntimeError("stopped on purpose")

    all_rows = [make_panel_row("Alder", n, rain_sum=n % 3 / 2) for n in range(335, 375)]
    initial_rows = all_rows[:20]
    features.refresh_feature_matrix(spark, write_batch("none", []), workspace.root)
    first_dir = write_batch("first", range(355, 365))
    second_dir = write_batch("second", range(365, 375))
    if first_job == "stopped refresh":
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            RuntimeError, match="on purpose"
        ):
            patch.setattr(
                "panelcast.sources.workspace.Table.replace_keys", simulate_failure
            )
            features.refresh_feature_matrix(spark, first_dir, workspace.root)
    else:
        job = (
            ingest.upsert_panel
            if first_job == "upsert"
            else features.refresh_feature_matrix
        )
        job(spark, first_dir, workspace.root)
    refreshed = collect_dicts(
        features.refresh_feature_matrix(spark, second_dir, workspace.root)
    )
    assert len(refreshed) == 32
    assert_same_rows(
        refreshed,
        collect_dicts(
            compute_feature_matrix(make_table_df(spark, "daily_weather", all_rows))
        ),
    )


def test_exploration_tables_match_individual_queries(spark, tiny_tables, workspace):
    report = index_by_key(
        profiles.explore_panel_report(spark, tiny_tables, workspace.root), "dataset"
    )
    assert len(report) == 15
    for name, stats in report.items():
        query = getattr(profiles, name, None) or getattr(quality, name)
        expected_df = query(spark, tiny_tables)
        stored_rows = collect_dicts(workspace.table(f"exploration/{name}").read())
        assert_same_rows(stored_rows, collect_dicts(expected_df))
        assert (stats["n_rows"], stats["n_columns"]) == (
            len(stored_rows),
            len(expected_df.columns),
        )
