"""Distribution summaries for exploratory data analysis, shaped for plotting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators import distributions
from panelcast.schema import LABEL, MAIN_MEASURES

RAIN_BINS = 50
CLASS_GROUPS = {"dry": 0, "rain": 1}
MEASURES_BY_CLASS = [
    "relative_humidity_2m_mean",
    "pressure_msl_mean",
    "wind_gusts_10m_max",
]


def _positive_rain_sum() -> Column:
    return F.when(F.col("rain_sum") > 0, F.col("rain_sum"))


def _measure_for_class(class_name: str, measure: str) -> Column:
    return F.when(F.col(LABEL) == CLASS_GROUPS[class_name], F.col(measure))


def measure_statistics(panel: DataFrame) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for the main measures."""
    stats = distributions.describe(panel, distributions.as_series(MAIN_MEASURES))
    return stats.withColumnRenamed("series", "measure")


def wet_day_statistics(panel: DataFrame) -> DataFrame:
    """Return a single row of rainfall statistics for days with ``rain_sum > 0``."""
    wet_days = panel.filter(F.col("rain_sum") > 0)
    return distributions.describe(
        wet_days, distributions.as_series(["rain_sum"])
    ).select(
        F.col("n_values").alias("n_days"),
        F.col("mean").alias("mean_rain"),
        F.col("p50").alias("median_rain"),
        F.col("max_value").alias("max_rain"),
    )


def wet_day_histogram(panel: DataFrame) -> DataFrame:
    """Count wet days per rainfall bin."""
    return distributions.histogram(
        panel, _positive_rain_sum(), RAIN_BINS
    ).withColumnRenamed("n", "n_days")


def weather_densities(labelled: DataFrame) -> DataFrame:
    """Compute kernel densities of temperature, wet-day rain, and humidity by next-day class."""
    series = {
        "temp_max": F.col("temperature_2m_max"),
        "temp_min": F.col("temperature_2m_min"),
        "wet_rain": _positive_rain_sum(),
        "humidity_dry": _measure_for_class("dry", "relative_humidity_2m_mean"),
        "humidity_rain": _measure_for_class("rain", "relative_humidity_2m_mean"),
    }
    return distributions.kernel_densities(labelled, series, unpadded=["wet_rain"])


def weather_box_plots(labelled: DataFrame) -> DataFrame:
    """Compute box plots of daily rain, and of humidity, pressure and gusts by next-day class."""
    series = {"rain_sum:all": F.col("rain_sum")} | {
        f"{measure}:{class_name}": _measure_for_class(class_name, measure)
        for measure in MEASURES_BY_CLASS
        for class_name in CLASS_GROUPS
    }
    box_stats = distributions.box_plots(labelled, series)
    name_parts = F.split("series", ":")
    return box_stats.select(
        name_parts[0].alias("measure"),
        name_parts[1].alias("day_group"),
        *box_stats.columns[1:],
    )
