"""Fitting, comparing, saving and loading models together with their preprocessing."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession

from platewear.functions.randomness import DEFAULT_SEED
from platewear.functions.sql import double, quote
from platewear.learning import boosting, forest, linear, network, trees
from platewear.learning.attempts import run_steps_concurrently
from platewear.learning.evaluation import METRICS, compute_split_metrics
from platewear.learning.preprocessing import (
    FillValues,
    Preprocessor,
    compute_fill_values,
)
from platewear.learning.stored_model import FEATURES_COL, INPUTS_COL
from platewear.learning.training import TrainingSet
from platewear.operators.frames import create_small_df
from platewear.sources.stages import Stages

log = logging.getLogger(__name__)

# Model families in tie-breaking order. Each fit function's default hyperparameters are untuned.
MODEL_FAMILIES: Mapping[str, Callable[..., Transformer]] = {
    "linear": linear.fit_least_squares,
    "ridge": linear.fit_ridge,
    "lasso": linear.fit_lasso,
    "tree": trees.fit_tree,
    "forest": forest.fit_forest,
    "boosting": boosting.fit_boosting,
    "attention_mlp": network.fit_network,
}
SEEDED_FAMILIES = ("tree", "forest", "boosting", "attention_mlp")

_PIPELINE_DIR = "pipeline_model"
_LEADERBOARD_SCHEMA = f"""model STRING, {", ".join(f"{name} DOUBLE" for name in METRICS)},
    baseline_mae DOUBLE, place INT, best BOOLEAN, status STRING, error STRING"""


class Experiment:
    """Fits and compares models on a labelled DataFrame with ``split`` and ``fold`` columns.

    Scaling, category levels and models are fitted on the train split. Imputation values are computed
    from the splits in ``fill_from``. The DataFrame is read several times, so it should be
    materialized. ``learners`` is the number of partitions on which the network trains in parallel.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        label: str,
        features: Sequence[str],
        fill_from: Sequence[str] = ("train",),
        seed: int = DEFAULT_SEED,
        learners: int | None = None,
    ):
        self.rows = rows
        self.key = key
        self.label = label
        self.features = list(features)
        self.fill_from = list(fill_from)
        self.seed = seed
        self.learners = learners

    def split(self, *split_names: str) -> DataFrame:
        """Return the rows in the given splits."""
        return self.rows.filter(self.rows["split"].isin(*split_names))

    @cached_property
    def fills(self) -> FillValues:
        """The value used to impute nulls in each feature."""
        return compute_fill_values(
            self.split(*self.fill_from).select(*map(quote, self.features))
        )

    @cached_property
    def preprocessor(self) -> Preprocessor:
        """The fitted preprocessor, used as the first stage of every pipeline in this experiment."""
        return Preprocessor.learn(self.split("train"), self.fills)

    @cached_property
    def training(self) -> TrainingSet:
        """The encoded train split."""
        column_exprs = (quote(self.key), quote(self.label), self.preprocessor.inputs())
        return TrainingSet(
            self.split("train"), *column_exprs, self.preprocessor.layout, self.learners
        )

    def fit(self, family: str, **settings) -> PipelineModel:
        """Fit one of the ``MODEL_FAMILIES`` and return a pipeline that scores raw features."""
        settings = with_seed(family, settings, self.seed)
        return PipelineModel(
            [self.preprocessor, MODEL_FAMILIES[family](self.training, **settings)]
        )

    def score_labelled(self, model: PipelineModel) -> DataFrame:
        """Return the train and validation rows with the model's ``prediction`` column."""
        return score(model, self.split("train", "validation"))

    def compare(
        self, settings: Mapping[str, Mapping] | None = None
    ) -> tuple[DataFrame, PipelineModel]:
        """Fit every family, with its ``settings`` if given, and return the leaderboard and best model.

        Models are ranked by lowest validation RMSE. Failures are recorded in the leaderboard, and
        ``RuntimeError`` is raised if every family fails.
        """
        abs_error_expr = (
            f"abs({quote(self.label)} - {double(self.training.mean_label())})"
        )
        baseline_mae = (
            self.split("validation").selectExpr(f"avg({abs_error_expr})").first()[0]
        )

        def evaluate(family: str) -> tuple[PipelineModel, Row]:
            model = self.fit(family, **(settings or {}).get(family, {}))
            return (
                model,
                compute_split_metrics(self.score_labelled(model), self.label).first(),
            )

        spark = self.rows.sparkSession
        outcomes = run_steps_concurrently(
            spark, {family: partial(evaluate, family) for family in MODEL_FAMILIES}
        )
        metrics = {
            name: outcome.result[1]
            for name, outcome in outcomes.items()
            if outcome.error is None
        }
        if not metrics:
            reasons = "; ".join(
                f"{name}: {outcome.error}" for name, outcome in outcomes.items()
            )
            raise RuntimeError(f"Every model failed. {reasons}")
        ranking = sorted(metrics, key=lambda family: metrics[family].rmse_val)
        records = [
            (
                family,
                *(
                    metrics[family][name] if family in metrics else None
                    for name in METRICS
                ),
                baseline_mae,
                ranking.index(family) + 1 if family in metrics else None,
                family == ranking[0],
                outcome.status,
                outcome.error,
            )
            for family, outcome in outcomes.items()
        ]
        return (
            create_small_df(spark, records, _LEADERBOARD_SCHEMA),
            outcomes[ranking[0]].result[0],
        )


def with_seed(family: str, settings: Mapping, seed: int) -> Mapping:
    """Return the settings, adding ``seed`` if the family is stochastic and no seed is set."""
    return {"seed": seed, **settings} if family in SEEDED_FAMILIES else settings


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add the model's ``prediction`` column to a DataFrame of raw features."""
    return model.transform(rows).drop(INPUTS_COL, FEATURES_COL)


def save_model(model: PipelineModel, model_dir: str, origin: str | None = None) -> None:
    """Save the preprocessor and regressor as one pipeline, overwriting any model in ``model_dir``."""
    model.write().overwrite().save(f"{model_dir}/{_PIPELINE_DIR}")
    Stages(SparkSession.active(), model_dir, origin).mark_finished(_PIPELINE_DIR)
    log.info("Saved the %s model in %s", get_model_family(model), model_dir)


def is_saved(spark: SparkSession, model_dir: str, origin: str | None = None) -> bool:
    """Return whether ``model_dir`` holds a fully written model, matching ``origin`` if given."""
    return Stages(spark, model_dir, origin).is_finished(_PIPELINE_DIR)


def load_model(model_dir: str) -> PipelineModel:
    """Load a saved model. The training data is not required."""
    return PipelineModel.load(f"{model_dir}/{_PIPELINE_DIR}")


def get_model_family(model: PipelineModel) -> str:
    """Return the name of the model's family."""
    regressor = model.stages[-1]
    if isinstance(regressor, DecisionTreeRegressionModel):
        return "tree"
    return getattr(regressor, "family", type(regressor).__name__)


def get_model_features(model: PipelineModel) -> list[str]:
    """Return the raw feature columns that the model reads."""
    return model.stages[0].features
