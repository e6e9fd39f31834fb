"""Baseline training, hyperparameter tuning, model selection and evaluation of saved models.

Each job takes the null-free feature matrix with its ``split`` column; see
:func:`panelcast.operators.splits.get_model_rows`. The input is scanned many times, so it should
come from a stored table or a checkpoint.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.errors import DataError
from panelcast.ml.learners import (
    BASELINES,
    FOREST_GRID,
    LOGISTIC_GRID,
    Boosting,
    Learner,
)
from panelcast.ml.model import (
    RainModel,
    in_scoring_tasks,
    score_with_models,
    top_features,
)
from panelcast.ml.store import (
    INPUTS_HASH,
    PRODUCTION,
    SCORE_TOLERANCE,
    ModelStore,
    inputs_hash,
    tuned_name,
)
from panelcast.ml.tuning import Trial, best_trial, cross_validate
from panelcast.operators import curves, metrics, mistakes
from panelcast.operators.metrics import CONFUSION, METRICS
from panelcast.operators.splits import (
    filter_holdout_rows,
    require_ordered_splits,
    filter_train_rows,
)
from panelcast.schema import PANEL_KEY, LABEL, RUN_KEY
from panelcast.session import (
    run_concurrently,
    truncate_lineage,
    create_local_dataframe,
    union_all,
)
from panelcast.sources.workspace import Workspace


def get_model_store(workspace: Workspace) -> ModelStore:
    """Return the model store for the workspace."""
    return ModelStore(workspace.spark, workspace.path("models"))


def train_baselines(
    df: DataFrame, workspace: Workspace, store: ModelStore
) -> DataFrame:
    """Train and save the three baselines, and return their metrics on the val and test splits."""
    models = store.train({learner.name: learner for learner in BASELINES}, df)
    workspace.report(
        "fit_seconds",
        **{m.learner.kind: round(m.fit_seconds, 2) for m in models.values()},
    )
    predictions = union_all(store.prediction_log(name, "baseline") for name in models)
    tables = _write_tables(
        workspace,
        {
            "baseline/metrics": lambda: metrics.run_metrics(predictions),
            "baseline/val_roc_points": lambda: curves.compute_roc_curves(
                predictions.filter("split = 'val'")
            ),
        },
    )
    return tables["baseline/metrics"].drop("stage", "brier")


def tune(
    df: DataFrame, learners: Sequence[Learner], workspace: Workspace, store: ModelStore
) -> list[Trial]:
    """Cross-validate on the training years, then refit and save the best learner of each kind."""
    trials = cross_validate(filter_train_rows(df), learners)
    best_learners = []
    for kind in dict.fromkeys(learner.kind for learner in learners):
        kind_trials = [trial for trial in trials if trial.learner.kind == kind]
        best_learners.append(best_trial(kind_trials).learner)
        workspace.report(
            f"tuning_{kind}",
            best=best_learners[-1].describe(),
            mean_auc={
                trial.learner.describe(): trial.mean_auc for trial in kind_trials
            },
        )
    store.train({tuned_name(learner): learner for learner in best_learners}, df)
    return trials


def tune_and_select(
    df: DataFrame, workspace: Workspace, store: ModelStore
) -> DataFrame:
    """Tune models, compare them with the baselines, and save the best by validation ROC AUC.

    Boosting is not tuned; its baseline is compared as is. Previously saved baselines are rescored
    because the panel may have grown. Returns the metrics for every model, stage and split.
    """
    spark = workspace.spark
    tuned_names = [tuned_name(learner) for learner in BASELINES]
    require_ordered_splits(df)
    holdout_df = filter_holdout_rows(df)
    baseline_names, _ = run_concurrently(
        spark,
        [
            lambda: store.ensure(BASELINES, lambda: df),
            lambda: tune(df, [*FOREST_GRID, *LOGISTIC_GRID], workspace, store),
        ],
    )
    baseline_models, baseline_predictions = _reload_and_score(
        store, baseline_names, holdout_df
    )
    store.save(
        tuned_name(Boosting()), baseline_models[BASELINES.index(Boosting())], holdout_df
    )
    tuned_models = _reload_and_verify(store, tuned_names, holdout_df, "val")

    predictions = union_all(
        [baseline_predictions.withColumn("stage", F.lit("baseline"))]
        + [store.prediction_log(name, "tuned") for name in tuned_names]
    )
    metrics_df = workspace.table("selection/metrics").replace(
        metrics.run_metrics(predictions)
    )
    decision_df = workspace.table("selection/decision").replace(
        metrics.decision_table(metrics_df)
    )
    selected_row = decision_df.filter("selected").first()
    if selected_row is None:
        raise DataError("a model cannot be chosen without validation rows")
    best_model = next(
        model for model in tuned_models if model.learner.kind == selected_row.model
    )

    def promote_model() -> None:
        store.save(PRODUCTION, best_model, holdout_df)
        _reload_and_verify(store, [PRODUCTION], holdout_df, "test")

    run_concurrently(
        spark,
        [
            promote_model,
            lambda: _write_analysis_tables(
                predictions, metrics_df, tuned_models, best_model, workspace
            ),
        ],
    )
    return workspace.table("selection/summary").replace(
        _build_summary(metrics_df, tuned_models, best_model)
    )


def evaluate_saved_models(
    df: DataFrame, workspace: Workspace, store: ModelStore, grid_winners: bool = False
) -> DataFrame:
    """Load and evaluate three saved models, counting scores changed by the save/load round trip.

    Metrics are computed on the current ``df``. Scores are compared on the inputs saved with each
    model, so days added or revised since then do not count as changes.
    """
    names = store.one_of_each_kind(lambda: df, grid_winners)
    models, predictions = _reload_and_score(store, names, filter_holdout_rows(df))
    boosting_model = next(
        model for model in models if model.learner.kind == Boosting.kind
    )
    comparison_tasks = [
        partial(
            store.changed_scores,
            name,
            model,
            predictions.filter(F.col("model") == model.learner.kind),
        )
        for name, model in zip(names, models, strict=True)
    ]

    def compute_metrics() -> DataFrame:
        tasks = [partial(metrics.run_metrics, predictions), *comparison_tasks]
        run_metrics_df, *change_counts = run_concurrently(workspace.spark, tasks)
        joined_df = run_metrics_df.join(
            union_all(change_counts), ["model", "split"], "left"
        )
        return joined_df.fillna(0, "changed_scores")

    tables = _write_tables(
        workspace,
        {
            "saved_models/metrics": compute_metrics,
            "saved_models/test_roc_points": lambda: curves.compute_roc_curves(
                predictions.filter("split = 'test'")
            ),
            "saved_models/top_features": lambda: boosting_model.top_features(15),
        },
    )
    metrics_df = tables["saved_models/metrics"]
    test_confusion = metrics_df.filter("split = 'test'").select("model", *CONFUSION)
    workspace.table("saved_models/test_confusion").replace(test_confusion)
    return metrics_df.select(
        "model", "split", "n_rows", "n_rain", "changed_scores", *METRICS
    )


def _write_tables(
    workspace: Workspace, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    def write_table(name: str) -> DataFrame:
        return workspace.table(name).replace(builders[name]())

    written_dfs = run_concurrently(
        workspace.spark, [partial(write_table, name) for name in builders]
    )
    return dict(zip(builders, written_dfs, strict=True))


def _build_summary(
    metrics_df: DataFrame, tuned_models: Sequence[RainModel], best_model: RainModel
) -> DataFrame:
    stage_learners = [("baseline", learner) for learner in BASELINES] + [
        ("tuned", m.learner) for m in tuned_models
    ]
    params_df = create_local_dataframe(
        metrics_df.sparkSession,
        [
            (learner.kind, stage, learner.describe())
            for stage, learner in stage_learners
        ],
        "model string, stage string, params string",
    )
    is_selected = (F.col("stage") == "tuned") & (
        F.col("model") == best_model.learner.kind
    )
    return metrics_df.join(params_df, ["model", "stage"]).select(
        *RUN_KEY,
        "params",
        "n_rows",
        "n_rain",
        *METRICS,
        "brier",
        is_selected.alias("selected"),
    )


def _write_analysis_tables(
    predictions: DataFrame,
    metrics_df: DataFrame,
    tuned_models: Sequence[RainModel],
    best_model: RainModel,
    workspace: Workspace,
) -> None:
    tuned_predictions = predictions.filter("stage = 'tuned'")
    best_val_predictions = tuned_predictions.filter(
        (F.col("model") == best_model.learner.kind) & (F.col("split") == "val")
    )
    _write_tables(
        workspace,
        {
            "selection/stage_comparison": lambda: metrics.compare_stages(metrics_df),
            "selection/precision_recall_points": lambda: curves.compute_precision_recall_curves(
                tuned_predictions
            ),
            "selection/calibration_bins": lambda: metrics.calibration(
                tuned_predictions
            ),
            "selection/top_features": lambda: top_features(tuned_models),
            "selection/errors_by_station": lambda: mistakes.by_station(
                best_val_predictions
            ),
            "selection/errors_by_month": lambda: mistakes.by_month(
                best_val_predictions
            ),
            "selection/errors_by_season": lambda: mistakes.by_season(
                best_val_predictions
            ),
        },
    )


def _reload_and_score(
    store: ModelStore, names: Sequence[str], df: DataFrame
) -> tuple[list[RainModel], DataFrame]:
    """Load the models and score ``df`` in one pass, tagging predictions with stage ``loaded``."""
    load_tasks = [partial(store.load, name) for name in names]
    df, *models = run_concurrently(
        store.spark, [partial(in_scoring_tasks, df), *load_tasks]
    )
    models_by_kind = {model.learner.kind: model for model in models}
    scored_df = score_with_models(df, models_by_kind).withColumnRenamed(LABEL, "y_true")
    id_cols = [*PANEL_KEY, "split", "y_true"]
    checkpointed_df = truncate_lineage(
        scored_df.select(*id_cols, inputs_hash(), *models_by_kind)
    )
    predictions = checkpointed_df.unpivot(
        [*id_cols, INPUTS_HASH], list(models_by_kind), "model", "prob"
    )
    return models, predictions.withColumn("stage", F.lit("loaded"))


def _reload_and_verify(
    store: ModelStore, names: Sequence[str], holdout_df: DataFrame, split: str
) -> list[RainModel]:
    """Load the models, raising ``DataError`` if reloading changed any ROC AUC on ``split``."""
    in_split = F.col("split") == split
    models, loaded_predictions = _reload_and_score(
        store, names, holdout_df.filter(in_split)
    )
    saved_predictions = [
        store.prediction_log(name, "saved").filter(in_split) for name in names
    ]
    auc_df = curves.compute_roc_auc(union_all([loaded_predictions, *saved_predictions]))
    drift_df = auc_df.groupBy("model").agg(
        (F.max("roc_auc") - F.min("roc_auc")).alias("drift")
    )
    changed_models = [
        row.model for row in drift_df.filter(F.col("drift") > SCORE_TOLERANCE).collect()
    ]
    if changed_models:
        raise DataError(f"reloading changed the {split} ROC area of {changed_models}")
    return models
