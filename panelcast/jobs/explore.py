"""Build the datasets for the exploratory analysis tables and figures. No plots are rendered."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from panelcast.operators import climate, correlation, exploration
from panelcast.operators.labels import days_without_label, with_label
from panelcast.schema import PANEL_KEY, LABEL, MAIN_MEASURES
from panelcast.session import cached, run_concurrently, create_local_dataframe
from panelcast.sources.workspace import Workspace


def _dataset_builders(
    weather_codes: DataFrame,
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    return {
        "describe_measures": exploration.measure_statistics,
        "boxplot_summary": exploration.weather_box_plots,
        "density_curves": exploration.weather_densities,
        "wet_day_stats": exploration.wet_day_statistics,
        "rain_histogram": exploration.wet_day_histogram,
        "correlation_matrix": partial(
            correlation.correlation_table, measures=MAIN_MEASURES
        ),
        "target_correlation": partial(
            correlation.ranked_by_target, measures=MAIN_MEASURES, target=LABEL
        ),
        "unlabeled_days": days_without_label,
        "class_balance": climate.class_counts,
        "class_mean_deltas": partial(climate.class_means, measures=MAIN_MEASURES),
        "rain_rollup": climate.rain_by_grain,
        "monthly_profile": climate.by_month,
        "annual_trend": climate.by_year,
        "station_month_rain_chance": climate.station_by_month,
        "top_weather_codes": partial(
            climate.commonest_codes, weather_codes=weather_codes
        ),
    }


def explore_panel(
    panel: DataFrame, weather_codes: DataFrame, workspace: Workspace
) -> DataFrame:
    """Store each dataset under ``exploration/`` and list them with their sizes as written.

    The panel is read and labelled once, so all datasets describe the same state of it.
    """
    projected_df = panel.select(*PANEL_KEY, "region", "weather_code", *MAIN_MEASURES)
    with cached(with_label(projected_df)) as labelled_df:

        def write_dataset(
            name: str, builder: Callable[[DataFrame], DataFrame]
        ) -> tuple[str, int, int]:
            written_df = workspace.table(f"exploration/{name}").replace(
                builder(labelled_df)
            )
            return name, written_df.count(), len(written_df.columns)

        write_tasks = [
            partial(write_dataset, name, builder)
            for name, builder in _dataset_builders(weather_codes).items()
        ]
        sizes = run_concurrently(workspace.spark, write_tasks)
    return create_local_dataframe(
        workspace.spark, sizes, "dataset string, n_rows bigint, n_columns int"
    )
