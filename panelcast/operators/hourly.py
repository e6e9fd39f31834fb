"""Transforms for the hourly humidity and pressure feed, which may have late or duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.keys import first_per_key

HOUR_KEY = ["location", "observed_at"]
ARRIVAL_ORDER = ["received_at", "reading_id"]


def daily_summary_aggs() -> list[Column]:
    """Return the aggregates that roll hourly readings up to four daily measures, ignoring nulls."""
    return [
        F.avg("relative_humidity_2m").alias("relative_humidity_2m_mean"),
        F.max("relative_humidity_2m").alias("relative_humidity_2m_max"),
        F.min("relative_humidity_2m").alias("relative_humidity_2m_min"),
        F.avg("pressure_msl").alias("pressure_msl_mean"),
    ]


def with_date(readings: DataFrame) -> DataFrame:
    """Add the wall-clock ``date`` on which each reading was observed."""
    return readings.withColumn("date", F.col("observed_at").cast("date"))


def first_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate by station hour, keeping the earliest arrival even if its values are null."""
    return first_per_key(readings, HOUR_KEY, ARRIVAL_ORDER)


def aggregate_to_daily(hourly_df: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate hourly readings to one row per station day, keeping incomplete days.

    ``hourly_df`` must have a ``date`` column and one row per station hour.
    """
    grouped_by_day = hourly_df.groupBy("location", "date", *extra_group_cols)
    return grouped_by_day.agg(F.count("*").alias("n_hours"), *daily_summary_aggs())


def compute_feed_coverage(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Count rows, distinct stations and distinct station hours per region and day.

    Distinct hours are counted with a 24-bit mask per station day, which is exact as well as smaller
    and faster than a cardinality sketch. Readings that are not on the hour get one mask per offset.
    ``stations`` is joined after this aggregation, so a high-volume station cannot skew the join.
    """
    since_midnight = F.col("observed_at") - F.col("date").cast("timestamp_ntz")
    offset_in_hour = since_midnight - F.hour("observed_at") * F.expr("INTERVAL 1 HOUR")
    dated_readings = with_date(readings)
    station_day_counts = dated_readings.groupBy("location", "date", offset_in_hour).agg(
        F.count("*").alias("n_rows"),
        F.expr("bit_count(bit_or(shiftleft(1, hour(observed_at))))").alias("n_hours"),
    )
    return (
        station_day_counts.join(
            stations.select("location", "region"), "location", "left"
        )
        .groupBy(F.coalesce("region", F.lit("Unknown")).alias("region"), "date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("location").alias("n_stations"),
            F.sum("n_hours").alias("n_station_hours"),
        )
    )
