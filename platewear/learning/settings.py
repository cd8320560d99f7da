"""User-configurable settings for a training run."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from platewear.functions.randomness import DEFAULT_SEED
from platewear.operators.augmentation import SMALL_TABLE_ROWS
from platewear.operators.sampling import DEFAULT_FOLDS

# Number of forest hyperparameter combinations sampled in each tuning mode.
FOREST_SEARCH_ITERATIONS = {"off": 0, "quick": 10, "full": 20}


@dataclass(frozen=True)
class RunSettings:
    """Settings for feature selection, data splitting, hyperparameter tuning and model fitting.

    * ``feature_count`` features are selected from the candidates whose variance is above
      ``variance_threshold`` and whose correlation with earlier candidates is at most
      ``correlation_threshold``.
    * If fewer than ``fewest_candidates`` pass the variance filter, the top ``most_varied`` by
      variance are used instead. If too few remain after filtering, all are selected. Feature
      elimination runs on at most ``most_for_elimination`` candidates.
    * ``validation_share`` is the fraction of labelled rows held out for validation. The rest are
      split into ``folds`` cross-validation folds.
    * The augmentation stage is saved for tables with fewer than ``small_table_rows`` rows.
    * ``tuning`` is ``off``, ``quick`` or ``full``, and applies above ``tuning_above_rows`` rows.
    * The network trains on ``learners`` partitions in parallel; the default depends on row count.
    * ``hindsight`` lets history features use each row's own and later readings. This data leakage
      inflates the validation scores.
    * ``seed`` controls all randomness.
    """

    feature_count: int = 10
    variance_threshold: float = 0.05
    correlation_threshold: float = 0.75
    fewest_candidates: int = 5
    most_varied: int = 20
    most_for_elimination: int = 50
    validation_share: float = 0.2
    folds: int = DEFAULT_FOLDS
    small_table_rows: int = SMALL_TABLE_ROWS
    tuning: str = "quick"
    tuning_above_rows: int = 500
    learners: int | None = None
    hindsight: bool = False
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if self.tuning not in FOREST_SEARCH_ITERATIONS:
            raise ValueError(
                f"tuning must be one of {', '.join(FOREST_SEARCH_ITERATIONS)}"
            )
        if not 0 < self.validation_share < 1:
            raise ValueError("validation_share must lie between 0 and 1")
        if self.feature_count < 1 or self.folds < 2 or self.seed < 0:
            raise ValueError(
                "A run needs at least one feature, two folds and a seed of 0 or more"
            )

    @property
    def exact_validation_share(self) -> Fraction:
        """The share as an exact fraction, so 0.2 of 15 rows is 3 rather than rounding up to 4."""
        return Fraction(str(self.validation_share))
