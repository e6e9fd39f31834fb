"""Chronological splits and expanding-window folds that keep evaluation data out of training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.errors import DataError
from panelcast.functions.ratios import percent
from panelcast.operators.features import all_not_null
from panelcast.operators.ordering import with_row_numbers
from panelcast.schema import LABEL

LAST_TRAIN_YEAR = 2022
VAL_YEAR = 2023
TEST_YEAR = 2024
SPLITS = ["train", "val", "test"]
N_FOLDS = 3


def split_for_year(year: Column) -> Column:
    """Map a year to train, val or test, or to null if it is after ``TEST_YEAR``."""
    return (
        F.when(year <= LAST_TRAIN_YEAR, "train")
        .when(year <= VAL_YEAR, "val")
        .when(year <= TEST_YEAR, "test")
    )


def with_split(matrix: DataFrame) -> DataFrame:
    """Add a ``split`` column derived from ``year``."""
    return matrix.withColumn("split", split_for_year(F.col("year")))


def get_model_rows(matrix: DataFrame) -> DataFrame:
    """Return the null-free matrix rows up to ``TEST_YEAR``, with a ``split`` column."""
    return with_split(
        matrix.filter(all_not_null(matrix.columns) & (F.col("year") <= TEST_YEAR))
    )


def filter_train_rows(df: DataFrame) -> DataFrame:
    """Keep the training rows, the only rows that may be used for fitting."""
    return df.filter(F.col("year") <= LAST_TRAIN_YEAR)


def filter_holdout_rows(df: DataFrame) -> DataFrame:
    """Keep the validation and test rows."""
    return df.filter(F.col("year").between(LAST_TRAIN_YEAR + 1, TEST_YEAR))


def summarize_splits(matrix: DataFrame) -> DataFrame:
    """Return the row count, station count, rain rate and date range of each non-empty split."""
    split_stats = (
        with_split(matrix)
        .groupBy("split")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("location").alias("n_stations"),
            F.count_if(F.col(LABEL) == 1).alias("n_rain"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    global_window = Window.partitionBy()
    return split_stats.select(
        "split",
        "n_rows",
        "n_stations",
        "n_rain",
        percent("n_rows", F.sum("n_rows").over(global_window), 2).alias("pct_of_rows"),
        (F.col("n_rain") / F.col("n_rows")).alias("rain_rate"),
        "first_date",
        "last_date",
    ).filter(F.col("split").isNotNull())


def require_ordered_splits(df: DataFrame) -> None:
    """Raise ``DataError`` unless each ``split`` ends, by ``date``, before the next one starts."""
    split_bounds = df.groupBy("split").agg(F.min("date"), F.max("date")).collect()
    date_ranges = {
        split: (min_date, max_date) for split, min_date, max_date in split_bounds
    }
    present_splits = [split for split in SPLITS if split in date_ranges]
    for prev_split, next_split in zip(present_splits, present_splits[1:]):
        prev_end = date_ranges[prev_split][1]
        next_start = date_ranges[next_split][0]
        if prev_end >= next_start:
            raise DataError(
                f"{prev_split} ends on {prev_end}, but {next_split} begins on {next_start}"
            )


def with_folds(train_df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add ``row_no``, ordered by date and then station, and ``fold``.

    The last ``n_folds`` equal-sized chunks are folds 1 and up; the remaining rows are fold 0.
    Fold k validates on its own rows and trains on all earlier folds.
    """
    fold_size = F.expr(f"n_rows DIV {n_folds + 1}")
    numbered_df = with_row_numbers(train_df, ["date", "location"]).withColumn(
        "_size", fold_size
    )
    folds_from_end = F.expr("(n_rows - row_no) DIV nullif(_size, 0)")
    fold = F.greatest(n_folds - folds_from_end, F.lit(0)).cast("int")
    return numbered_df.withColumn("fold", fold).drop("n_rows", "_size")


def build_fold_column(train_df: DataFrame, n_folds: int = N_FOLDS) -> Column:
    """Express the ``fold`` of :func:`with_folds` as a comparison with each fold's first key.

    Only the keys are ranked, which avoids shuffling or checkpointing the wide rows.
    """
    sort_key = F.struct("date", "location")
    fold_keys = with_folds(train_df.select("date", "location"), n_folds).filter(
        F.col("fold") > 0
    )
    fold = F.lit(0)
    for fold_id, first_key in sorted(
        fold_keys.groupBy("fold").agg(F.min(sort_key)).collect()
    ):
        fold_start = F.struct(
            F.lit(first_key.date).alias("date"),
            F.lit(first_key.location).alias("location"),
        )
        fold = F.when(sort_key >= fold_start, fold_id).otherwise(fold)
    return fold
