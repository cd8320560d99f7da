"""Jobs that prepare the default features and fit, evaluate and apply single thickness models."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from platewear.features.columns import LABEL
from platewear.features.tables import build_point_in_time_table
from platewear.functions.sql import double, to_select_exprs
from platewear.learning import evaluation, models
from platewear.learning.models import Experiment
from platewear.learning.preprocessing import MISSING_TEXT, filled
from platewear.learning.settings import RunSettings
from platewear.operators.frames import union_all
from platewear.operators.sampling import with_fold, with_split
from platewear.plans.selection import (
    DEFAULT_FEATURES,
    KEYS,
    columns_behind,
    build_final_table,
)
from platewear.sources.csv_files import write_csv
from platewear.sources.tables import RawTables
from platewear.workspace import materialize, output_path

log = logging.getLogger(__name__)

DEFAULT_FAMILY = "ridge"
LINEAR_FAMILIES = ("linear", "ridge", "lasso")


def with_holdout(rows: DataFrame, settings: RunSettings = RunSettings()) -> DataFrame:
    """Add the ``split`` and ``fold`` columns shared by all model jobs.

    ``rows`` must be materialized and have unique ids.
    """
    split_df = with_split(
        rows, "id", LABEL, settings.exact_validation_share, settings.seed
    )
    return with_fold(split_df, "id", LABEL, settings.folds, settings.seed)


def default_experiment(
    spark: SparkSession,
    data_dir: str,
    *extra: str,
    settings: RunSettings = RunSettings(),
) -> Experiment:
    """Build a thickness experiment on the default features, imputing from all labelled rows."""
    df = materialize(
        build_final_table(RawTables.read(spark, data_dir), DEFAULT_FEATURES, *extra)
    )
    return Experiment(
        with_holdout(df, settings),
        "id",
        LABEL,
        columns_behind(DEFAULT_FEATURES),
        fill_from=["train", "validation"],
        seed=settings.seed,
        learners=settings.learners,
    )


def load_or_fit_model(
    spark: SparkSession, data_dir: str, model_dir: str | None, default_dir: str
) -> PipelineModel:
    """Load the model in ``model_dir`` if given, otherwise the one in ``default_dir``.

    If the default model is needed but missing, a ridge model is fitted and saved first.
    """
    if model_dir is None and not models.is_saved(spark, default_dir):
        models.save_model(
            default_experiment(spark, data_dir).fit(DEFAULT_FAMILY), default_dir
        )
    return models.load_model(model_dir or default_dir)


def holdout_split(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Assign each clean measurement a train, validation or predict split, and a fold if labelled."""
    df = materialize(
        build_point_in_time_table(RawTables.read(spark, data_dir), ["id", LABEL])
    )
    return with_holdout(df, settings)


def impute_from_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing features in all rows with values computed from the labelled rows."""
    experiment = default_experiment(spark, data_dir)
    return experiment.rows.selectExpr(
        "id", "split", LABEL, *to_select_exprs(filled(experiment.fills))
    )


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale and encode the features of all rows with a preprocessor fitted on the train split.

    Returns an empty DataFrame if the train split is empty.
    """
    experiment = default_experiment(spark, data_dir)
    feature_exprs = to_select_exprs(experiment.preprocessor.encoded())
    df = experiment.rows.selectExpr("id", "split", LABEL, *feature_exprs)
    return df.limit(0) if experiment.split("train").isEmpty() else df


def _fit_and_score(experiment: Experiment, family: str) -> DataFrame:
    """Fit a model and score the labelled rows, or return no rows if there is no training data."""
    if not experiment.training.size:
        return experiment.rows.limit(0).selectExpr("*", "double(NULL) AS prediction")
    return experiment.score_labelled(experiment.fit(family))


def _run_fit_job(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    scored_df = _fit_and_score(default_experiment(spark, data_dir), family)
    return scored_df.select("id", "split", LABEL, "prediction")


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the labelled rows with ordinary least squares."""
    return _run_fit_job(spark, data_dir, "linear")


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the labelled rows with ridge regression."""
    return _run_fit_job(spark, data_dir, "ridge")


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the labelled rows with lasso regression."""
    return _run_fit_job(spark, data_dir, "lasso")


def fit_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the labelled rows with a single regression tree."""
    return _run_fit_job(spark, data_dir, "tree")


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the labelled rows with a random forest."""
    return _run_fit_job(spark, data_dir, "forest")


def fit_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the labelled rows with gradient-boosted trees."""
    return _run_fit_job(spark, data_dir, "boosting")


def fit_attention_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the labelled rows with the gated neural network."""
    return _run_fit_job(spark, data_dir, "attention_mlp")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation metrics for the three linear models."""
    experiment = default_experiment(spark, data_dir)
    return union_all(
        evaluation.compute_split_metrics(
            _fit_and_score(experiment, family), LABEL
        ).selectExpr(f"'{family}' AS model", "*")
        for family in LINEAR_FAMILIES
    ).filter("train_rows > 0")


def validation_error_by_year(
    spark: SparkSession, data_dir: str, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Compute a model's validation error by measurement year and tank part."""
    scored_df = _fit_and_score(
        default_experiment(spark, data_dir, "measurement_year"), family
    )
    validation_df = scored_df.filter("split = 'validation'").fillna(
        MISSING_TEXT, ["r_part"]
    )
    return evaluation.compute_errors_by_group(
        validation_df, LABEL, ["measurement_year", "r_part"]
    )


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Rank the seven untuned models by validation error and save the best to ``model_dir``."""
    leaderboard_df, best_model = default_experiment(
        spark, data_dir, settings=settings
    ).compare()
    models.save_model(best_model, model_dir or output_path(spark, None, "model"))
    return leaderboard_df


def model_save_load(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    family: str = "tree",
) -> DataFrame:
    """Fit a model and return its predictions for all rows before and after a save/load round trip."""
    experiment = default_experiment(spark, data_dir)
    model_dir = model_dir or output_path(spark, None, "model")
    fitted_model = experiment.fit(family)
    models.save_model(fitted_model, model_dir)
    loaded_model = models.load_model(model_dir)
    before_df = models.score(fitted_model, experiment.rows).withColumnRenamed(
        "prediction", "before"
    )
    return models.score(loaded_model, before_df).selectExpr(
        "id",
        "split",
        f"'{models.get_model_family(loaded_model)}' AS model",
        "before AS prediction_before",
        "prediction AS prediction_after",
    )


def predict_missing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict every missing thickness with the model saved in ``model_dir``.

    If no model is given, a ridge model is fitted and saved first. The scored rows are written to
    ``output``.
    """
    if model_dir is None:
        model_dir = output_path(spark, None, "model")
        experiment = default_experiment(spark, data_dir)
        models.save_model(experiment.fit(DEFAULT_FAMILY), model_dir)
        model = models.load_model(model_dir)
        df = experiment.rows
    else:
        model = models.load_model(model_dir)
        df = build_final_table(
            RawTables.read(spark, data_dir), models.get_model_features(model)
        )
    scored_df = materialize(models.score(model, df.filter(f"{LABEL} IS NULL")))
    summary = write_predictions(
        scored_df,
        models.get_model_features(model),
        output_path(spark, output, "predictions_csv"),
    )
    summary_exprs = to_select_exprs(
        {name: double(value) for name, value in summary.items()}
    )
    return scored_df.selectExpr(*KEYS, "prediction", *summary_exprs)


def write_predictions(scored_df: DataFrame, features: list[str], output: str) -> dict:
    """Write keys, raw features and predicted thickness as CSV; log and return summary statistics."""
    write_csv(scored_df.selectExpr(*KEYS, f"prediction AS {LABEL}", *features), output)
    summary = evaluation.summarize_predictions(scored_df)
    log.info("Wrote predictions to %s: %s", output, summary)
    return summary
