"""Helpers that load training data and saved models for the named queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelcast.jobs.train import get_model_store
from panelcast.ml.model import RainModel
from panelcast.ml.store import ModelStore
from panelcast.operators.features import compute_feature_matrix
from panelcast.operators.splits import get_model_rows
from panelcast.session import get_application_folder, run_concurrently
from panelcast.sources.scratch import materialize
from panelcast.sources.tables import read_table, get_table_fingerprint
from panelcast.sources.workspace import Workspace


def load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the null-free rows of the panel's feature matrix, with their split."""
    return materialize(
        get_model_rows(
            compute_feature_matrix(read_table(spark, data_dir, "daily_weather"))
        )
    )


def model_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> ModelStore:
    """Return the model store under ``output_dir``, or one scoped to this application and panel."""
    if output_dir:
        return get_model_store(Workspace(spark, output_dir))
    panel_fingerprint = get_table_fingerprint(spark, data_dir, "daily_weather")
    return ModelStore(
        spark, get_application_folder(spark, f"models-{panel_fingerprint}")
    )


def get_serving_model(
    spark: SparkSession, data_dir: str, output_dir: str | None, model_name: str
) -> RainModel:
    """Load the requested saved model; see :meth:`ModelStore.serving`."""
    store = model_store(spark, data_dir, output_dir)
    return store.serving(model_name, lambda: load_training_rows(spark, data_dir))


def get_model_per_kind(
    spark: SparkSession, data_dir: str, output_dir: str | None, use_grid_winners: bool
) -> list[RainModel]:
    """Load one saved model of each kind; see :meth:`ModelStore.one_of_each_kind`."""
    store = model_store(spark, data_dir, output_dir)
    model_names = store.one_of_each_kind(
        lambda: load_training_rows(spark, data_dir), use_grid_winners
    )
    return run_concurrently(spark, [partial(store.load, name) for name in model_names])
