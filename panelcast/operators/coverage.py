"""Date coverage and completeness of the panel."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.ratios import percent
from panelcast.operators.keys import last_per_key
from panelcast.schema import PANEL_KEY, MEASURES
from panelcast.session import get_shuffle_parallelism, union_all

# Collection period of the archive.
FIRST_DAY = dt.date(2000, 1, 1)
LAST_DAY = dt.date(2024, 12, 31)


def compute_station_coverage(panel: DataFrame) -> DataFrame:
    """Compute each station's observed and expected days, and its lag behind the latest date."""
    station_region_stats = panel.groupBy("location", "region").agg(
        F.count("*").alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    station_stats = station_region_stats.groupBy("location").agg(
        F.min_by("region", "first_date").alias("region"),
        F.sum("n_days").alias("n_days"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    expected_days = F.datediff("last_date", "first_date").cast("long") + 1
    return station_stats.withColumns(
        {
            "expected_days": expected_days,
            "missing_days": expected_days - F.col("n_days"),
            "coverage_pct": percent("n_days", expected_days),
            "days_behind": F.datediff(panel.agg(F.max("date")).scalar(), "last_date"),
        }
    )


def find_missing_years(
    panel: DataFrame,
    stations: DataFrame,
    first_year: int = FIRST_DAY.year,
    last_year: int = LAST_DAY.year,
) -> DataFrame:
    """Return the years in the range for which a station in ``stations`` has no panel rows."""
    station_years = panel.select("location", F.year("date").alias("year")).distinct()
    observed_years = station_years.groupBy("location").agg(
        F.collect_list("year").alias("years")
    )
    expected_years = F.sequence(F.lit(first_year), F.lit(last_year))
    return stations.join(observed_years, "location", "left").select(
        "location",
        F.explode(F.array_except(expected_years, F.coalesce("years", F.array()))).alias(
            "year"
        ),
        "region",
        F.col("years").isNotNull().alias("has_history"),
    )


def fill_missing_dates(
    panel: DataFrame, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY
) -> DataFrame:
    """Return a row for every station and date in the range; ``observed`` is false on filled rows.

    Observed rows pass through without a shuffle. Missing dates are computed per station and year
    from the dates alone, and are exploded into rows only after the last shuffle.
    """
    in_period = panel.filter(F.col("date").between(first_day, last_day))
    n_partitions = get_shuffle_parallelism(panel.sparkSession)
    observed_days = (
        in_period.select(
            "location", F.year("date").alias("year"), F.unix_date("date").alias("day")
        )
        .repartition(n_partitions, "location", "year")
        .groupBy("location", "year")
        .agg(F.collect_list("day").alias("days"))
    )
    years = F.sequence(F.lit(first_day.year), F.lit(last_day.year))
    station_years = (
        panel.select("location").distinct().withColumn("year", F.explode(years))
    )
    expected_days = F.sequence(
        F.unix_date(F.greatest(F.expr("make_date(year, 1, 1)"), F.lit(first_day))),
        F.unix_date(F.least(F.expr("make_date(year, 12, 31)"), F.lit(last_day))),
    )
    missing_days = F.array_except(expected_days, F.coalesce("days", F.array()))
    missing_df = (
        station_years.repartition(n_partitions, "location", "year")
        .join(observed_days, ["location", "year"], "left")
        .select("location", F.explode(missing_days).alias("day"))
        .select("location", F.date_from_unix_date("day").alias("date"))
    )
    observed_df = in_period.select(*PANEL_KEY, F.lit(True).alias("observed"), *MEASURES)
    return union_all([observed_df, missing_df.withColumn("observed", F.lit(False))])


def get_latest_per_station(panel: DataFrame) -> DataFrame:
    """Return the latest row for each station."""
    return last_per_key(panel, ["location"], ["date"])
