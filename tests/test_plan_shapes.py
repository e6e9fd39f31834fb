"""Check the physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql import functions as F

from panelcast.operators import ordering, windows
from panelcast.operators.features import compute_feature_matrix
from panelcast.plans import evaluation, ingest, profiles, quality
from panelcast.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_feature_matrix_uses_one_shuffle_and_one_sort(spark, tiny_tables, plan_of):
    plan = plan_of(
        compute_feature_matrix(read_table(spark, tiny_tables, "daily_weather"))
    )
    assert (plan.count("Exchange"), plan.count("- Sort "), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_labelling_prunes_unused_columns(spark, tiny_tables, plan_of):
    read_schemas = re.findall(
        r"ReadSchema: (\S+)", plan_of(profiles.class_balance(spark, tiny_tables))
    )
    assert read_schemas == ["struct<date:date,rain_sum:double,location:string>"]


@pytest.mark.parametrize(
    "query",
    [
        ingest.hourly_to_daily,
        ingest.approx_feed_coverage,
        ingest.station_metadata_check,
        quality.calendar_spine,
        quality.gap_neighbors,
        quality.missing_station_years,
        evaluation.metrics_table,
        evaluation.roc_points,
    ],
)
def test_plan_has_no_broadcast_single_partition_cross_join_or_python_udf(
    spark, tiny_tables, plan_of, query
):
    plan = plan_of(query(spark, tiny_tables))
    assert not re.findall("Broadcast|SinglePartition|Cartesian|Python", plan)


def test_long_history_is_split_into_bounded_window_partitions(spark):
    history_df = spark.range(50_000).selectExpr(
        "'Alder' location", "date_from_unix_date(id) date"
    )
    row_number = F.row_number().over(windows.block_window())
    blocks_df = windows.assign_overlapping_blocks(history_df, back=7, ahead=1)
    max_size_df = blocks_df.select(row_number.alias("n")).agg(F.max("n"))
    assert max_size_df.first()[0] == windows.BLOCK_DAYS + 8


def test_range_bucketizer_avoids_skew_on_clustered_scores(spark):
    scores_df = spark.range(20_000).select((0.5 + F.col("id") * 1e-12).alias("prob"))
    sizes_df = (
        ordering.fit_range_bucketizer(scores_df, "prob")
        .transform(scores_df)
        .groupBy(ordering.RANGE_COLUMN)
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 20_000 / 8
