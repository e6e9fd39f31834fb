"""Rain and temperature aggregates by class, station, region, month, year and weather code.

Rainy-day percentages include days with null rain in the denominator; means exclude them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import MONTH_NAMES, month_name
from panelcast.functions.ratios import percent
from panelcast.schema import LABEL

CLASS_NAMES = ["0: No Rain Tomorrow", "1: Rain Tomorrow"]
UNKNOWN_WEATHER = "Unknown Weather"


def _count_wet_days() -> Column:
    return F.count_if(F.col("rain_sum") > 0)


def _count_label(label: int) -> Column:
    return F.count_if(F.col(LABEL) == label)


def with_weather_description(df: DataFrame, weather_codes: DataFrame) -> DataFrame:
    """Add each weather code's ``description``, with a default for null and unmatched codes."""
    return df.join(weather_codes, "weather_code", "left").fillna(
        UNKNOWN_WEATHER, "description"
    )


def class_counts(labelled: DataFrame) -> DataFrame:
    """Count days per label, including null, and compute each class's share of labelled days."""
    labelled_days = F.when(F.col(LABEL).isNotNull(), F.col("n_days"))
    all_classes_window = Window.partitionBy()
    total_labelled_days = F.sum(labelled_days).over(all_classes_window)
    return (
        labelled.groupBy(LABEL)
        .agg(F.count("*").alias("n_days"))
        .select(
            F.coalesce(F.get(F.lit(CLASS_NAMES), LABEL), F.lit("Unlabeled")).alias(
                "class_name"
            ),
            LABEL,
            "n_days",
            percent(labelled_days, total_labelled_days, 2).alias("pct_of_labeled"),
        )
    )


def station_class_counts(labelled: DataFrame) -> DataFrame:
    """Return the counts and percentages of dry and rain labels per station."""
    station_region_counts = labelled.groupBy("location", "region").agg(
        F.min("date").alias("first_date"),
        _count_label(0).alias("n_dry"),
        _count_label(1).alias("n_rain"),
    )
    station_counts = station_region_counts.groupBy("location").agg(
        F.min_by("region", "first_date").alias("region"),
        F.sum(F.col("n_dry") + F.col("n_rain")).alias("n_labeled"),
        F.sum("n_dry").alias("n_dry"),
        F.sum("n_rain").alias("n_rain"),
    )
    return station_counts.withColumns(
        {
            "dry_pct": percent("n_dry", "n_labeled", 2),
            "rain_pct": percent("n_rain", "n_labeled", 2),
        }
    )


def rain_by_grain(panel: DataFrame) -> DataFrame:
    """Compute mean rain and rainy-day percentage by station, by region and overall in one scan."""
    station_totals = panel.groupBy("location", "region").agg(
        F.count("*").alias("n_days"),
        F.count("rain_sum").alias("n_measured"),
        F.sum("rain_sum").alias("rain"),
        _count_wet_days().alias("n_wet"),
    )
    grain = (
        F.when(F.grouping("location") == 0, "station")
        .when(F.grouping("region") == 0, "region")
        .otherwise("total")
    )
    return (
        station_totals.groupingSets(
            [["location"], ["region"], []], "location", "region"
        )
        .agg(
            grain.alias("grain"),
            F.coalesce("location", "region", F.lit("all")).alias("subject"),
            F.sum("n_days").alias("n_days"),
            F.try_divide(F.sum("rain"), F.sum("n_measured")).alias("mean_rain"),
            percent(F.sum("n_wet"), F.sum("n_days")).alias("rainy_pct"),
        )
        .drop("location", "region")
    )


def by_month(labelled: DataFrame) -> DataFrame:
    """Aggregate rain, next-day rain and temperature by calendar month."""
    grouped_by_month = labelled.withColumn("month", F.month("date")).groupBy("month")
    return grouped_by_month.agg(
        month_name(F.col("month")).alias("month_name"),
        F.count("*").alias("n_days"),
        F.avg("rain_sum").alias("mean_rain"),
        percent(_count_wet_days(), F.count("*")).alias("rainy_pct"),
        percent(_count_label(1), F.count("*")).alias("rain_tomorrow_pct"),
        F.avg("temperature_2m_max").alias("mean_temp_max"),
        F.avg("temperature_2m_min").alias("mean_temp_min"),
        (F.avg("temperature_2m_max") - F.avg("temperature_2m_min")).alias(
            "diurnal_range"
        ),
    )


def by_year(panel: DataFrame) -> DataFrame:
    """Aggregate rain and temperature by year and add the unweighted mean of yearly mean rain."""
    yearly_stats = panel.groupBy(F.year("date").alias("year")).agg(
        F.count("*").alias("n_days"),
        F.avg("rain_sum").alias("mean_rain"),
        percent(_count_wet_days(), F.count("*")).alias("rainy_pct"),
        F.avg("temperature_2m_max").alias("mean_temp_max"),
    )
    all_years_window = Window.partitionBy()
    return yearly_stats.withColumn(
        "long_term_mean_rain", F.avg("mean_rain").over(all_years_window)
    )


def station_by_month(labelled: DataFrame) -> DataFrame:
    """Return the next-day rain percentage per station, pivoted by calendar month."""
    monthly_pct_aggs = [
        F.expr(f"100 * avg({LABEL}) FILTER (WHERE month = {month})").alias(
            f"pct_{name.lower()}"
        )
        for month, name in enumerate(MONTH_NAMES, start=1)
    ]
    valid_df = labelled.filter(F.col(LABEL).isNotNull()).withColumn(
        "month", F.month("date")
    )
    return valid_df.groupBy("location").agg(*monthly_pct_aggs)


def commonest_codes(
    labelled: DataFrame, weather_codes: DataFrame, top: int = 8
) -> DataFrame:
    """Return the ``top`` most frequent weather codes with their next-day rain percentage.

    Ties are broken by ascending weather code.
    """
    sort_order = [F.desc("n_days"), F.asc("weather_code")]
    top_codes = (
        labelled.filter(F.col("weather_code").isNotNull())
        .groupBy("weather_code")
        .agg(
            F.count("*").alias("n_days"),
            F.count(LABEL).alias("n_labeled"),
            percent(_count_label(1), F.count(LABEL)).alias("rain_tomorrow_pct"),
        )
        .orderBy(sort_order)
        .limit(top)
        .withColumn("rank_no", F.row_number().over(Window.orderBy(sort_order)))
    )
    return with_weather_description(top_codes, weather_codes).select(
        "weather_code",
        "rank_no",
        "description",
        "n_days",
        "n_labeled",
        "rain_tomorrow_pct",
    )


def summarize_stations(feature_matrix: DataFrame) -> DataFrame:
    """Return each station's row count, date range, rain statistics and coordinates."""
    rain_pct = percent(_count_label(1), F.count("*"), 1)
    return feature_matrix.groupBy("location").agg(
        F.count("*").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        rain_pct.alias("rain_tomorrow_pct"),
        F.format_string("%.1f%%", rain_pct).alias("rain_tomorrow_text"),
        F.avg("rain_sum").alias("mean_rain"),
        F.max("rain_sum").alias("max_rain"),
        F.min_by("latitude", "date").alias("latitude"),
        F.min_by("longitude", "date").alias("longitude"),
    )


def class_means(labelled: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute each measure's mean for the dry and rain classes, and their difference."""
    dry_filter = f"FILTER (WHERE {LABEL} = 0)"
    rain_filter = f"FILTER (WHERE {LABEL} = 1)"
    summaries = [
        F.expr(
            f"struct('{name}' AS measure,"
            f" count({name}) {dry_filter} AS n_dry, count({name}) {rain_filter} AS n_rain,"
            f" avg({name}) {dry_filter} AS mean_dry, avg({name}) {rain_filter} AS mean_rain)"
        )
        for name in measures
    ]
    means = labelled.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )
    return means.withColumn("delta", F.col("mean_rain") - F.col("mean_dry"))
