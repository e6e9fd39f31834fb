"""Exploratory analysis plans for the panel: the full report and individual profiles."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.jobs.explore import explore_panel
from panelcast.operators import climate, correlation, distributions, exploration, spells
from panelcast.operators.features import compute_feature_matrix
from panelcast.operators.labels import with_label
from panelcast.schema import LABEL, MAIN_MEASURES
from panelcast.sources.tables import read_table
from panelcast.sources.workspace import Workspace


def _read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_weather")


def _read_labelled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(_read_panel(spark, data_dir))


def explore_panel_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all fifteen exploratory analysis datasets and return their sizes."""
    weather_codes = read_table(spark, data_dir, "weather_codes")
    return explore_panel(
        _read_panel(spark, data_dir), weather_codes, Workspace(spark, output_dir)
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days by next-day label: rain, no rain or unlabelled."""
    return climate.class_counts(_read_labelled_panel(spark, data_dir))


def target_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance of the next-day rain label for each station."""
    return climate.station_class_counts(_read_labelled_panel(spark, data_dir))


def rain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean rainfall and the percentage of rainy days by station, by region and overall."""
    return climate.rain_by_grain(_read_panel(spark, data_dir))


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rainfall, next-day rain and temperature by calendar month."""
    return climate.by_month(_read_labelled_panel(spark, data_dir))


def annual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rainfall and temperature by year, alongside the long-term mean rainfall."""
    return climate.by_year(_read_panel(spark, data_dir))


def station_month_rain_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-day rain rate for each station, pivoted by calendar month."""
    return climate.station_by_month(_read_labelled_panel(spark, data_dir))


def top_weather_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most frequent weather codes with their next-day rain rates."""
    weather_codes = read_table(spark, data_dir, "weather_codes")
    return climate.commonest_codes(_read_labelled_panel(spark, data_dir), weather_codes)


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feature matrix by station."""
    return climate.summarize_stations(
        compute_feature_matrix(_read_panel(spark, data_dir))
    )


def class_mean_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean of each main measure between the next-day rain and no-rain classes."""
    return climate.class_means(_read_labelled_panel(spark, data_dir), MAIN_MEASURES)


def wet_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of rainfall on wet days (``rain_sum > 0``)."""
    return exploration.wet_day_statistics(_read_panel(spark, data_dir))


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each station's history into wet and dry spells that never span a date gap."""
    return spells.find_spells(_read_panel(spark, data_dir))


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, exact quartiles and range of the main measures."""
    return exploration.measure_statistics(_read_panel(spark, data_dir))


def approx_quartiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the main measures per region in a single pass."""
    return distributions.sketched_quartiles(
        _read_panel(spark, data_dir), ["region"], MAIN_MEASURES
    )


def rain_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of wet-day rainfall with 50 equal-width bins."""
    return exploration.wet_day_histogram(_read_panel(spark, data_dir))


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves for temperature, wet-day rainfall and humidity by class."""
    return exploration.weather_densities(_read_labelled_panel(spark, data_dir))


def boxplot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for rainfall overall and humidity, pressure and gusts by class."""
    return exploration.weather_box_plots(_read_labelled_panel(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between the main measures."""
    return correlation.correlation_table(_read_panel(spark, data_dir), MAIN_MEASURES)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the main measures by their correlation with next-day rain."""
    return correlation.ranked_by_target(
        _read_labelled_panel(spark, data_dir), MAIN_MEASURES, LABEL
    )


def redundant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated pairs of measures and suggest which one to drop."""
    return correlation.near_duplicates(_read_panel(spark, data_dir), MAIN_MEASURES)
