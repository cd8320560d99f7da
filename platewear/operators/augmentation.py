"""Synthetic data augmentation for datasets with a low-variance label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from platewear.functions.randomness import DEFAULT_SEED, random_normal
from platewear.functions.sql import to_agg_columns, double, to_select_exprs, quote
from platewear.operators.frames import numeric_columns, with_expressions
from platewear.operators.sampling import DEFAULT_SAMPLE_FRACTION, bootstrap
from platewear.operators.skew import find_hot_keys, salted_join
from platewear.workspace import materialize

# The stage runs when the row count or the label's standard deviation is below its threshold.
SMALL_TABLE_ROWS = 100
LOW_VARIANCE_LABEL_STD = 0.01

# A synthetic label is the mean label times a Gaussian factor with mean 1, clipped to these bounds.
LABEL_NOISE = 0.15
LABEL_BOUNDS = (0.5, 2.0)

# Feature noise scales with the standard deviation, falling back to the mean, then to a constant.
STD_NOISE_FACTOR = 0.05
MEAN_NOISE_FACTOR = 0.02
FALLBACK_NOISE_SCALE = 0.1


def plan_augmentation(
    df: DataFrame,
    label: str,
    group_columns: Sequence[str] = (),
    small_table_rows: int = SMALL_TABLE_ROWS,
) -> DataFrame:
    """Decide whether to augment the table, or each group, and how many rows to add.

    ``stage_runs`` is true for small or low-variance data; ``adds_rows`` only for low-variance data.
    """
    agg_exprs = {
        "row_count": "count(*)",
        "labelled_count": f"count({quote(label)})",
        f"{label}_mean": f"avg({quote(label)})",
        f"{label}_std": f"stddev_samp({quote(label)})",
    }
    is_low_variance = (
        f"coalesce({quote(f'{label}_std')} < {double(LOW_VARIANCE_LABEL_STD)}, false)"
    )
    plan_exprs = {
        "stage_runs": f"{is_low_variance} OR row_count < {small_table_rows}",
        "adds_rows": is_low_variance,
        "synthetic_count": f"IF({is_low_variance}, labelled_count div {DEFAULT_SAMPLE_FRACTION.denominator}, 0)",
    }
    return (
        df.groupBy(*group_columns)
        .agg(*to_agg_columns(agg_exprs))
        .selectExpr("*", *to_select_exprs(plan_exprs))
    )


def generate_synthetic_rows(
    df: DataFrame,
    key: str,
    label: str,
    features: Sequence[str],
    group: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Bootstrap 20% of the labelled rows, then perturb the label and jitter the numeric features.

    With a non-null ``group`` column, samples, mean labels and noise scales are computed per group.
    ``df`` is scanned more than once.
    """
    group_columns = [group] if group else []
    labelled = df.filter(f"{quote(label)} IS NOT NULL")
    sample = materialize(bootstrap(labelled, key, group_columns, seed=seed))
    numeric_features = [name for name in numeric_columns(df) if name in features]
    scale_exprs = {
        f"_scale{i}": _noise_scale_sql(quote(name))
        for i, name in enumerate(numeric_features)
    }

    with_stats = _join_source_stats(
        sample, labelled, {"_mean": f"avg({quote(label)})"}, group
    )
    if scale_exprs:
        with_stats = _join_source_stats(with_stats, sample, scale_exprs, group)

    def build_noise_sql(column: str) -> str:
        return random_normal(
            [*map(quote, group_columns), "draw_no"], f"noise/{column}", seed
        )

    low, high = map(double, LABEL_BOUNDS)
    factor = f"least(greatest(1 + {double(LABEL_NOISE)} * {build_noise_sql(label)}, {low}), {high})"
    perturbed_exprs = {label: f"_mean * {factor}"}
    for name, scale in zip(numeric_features, scale_exprs):
        perturbed_exprs[name] = f"{quote(name)} + {scale} * {build_noise_sql(name)}"
    return with_expressions(with_stats, perturbed_exprs).selectExpr(
        *map(quote, sample.columns)
    )


def augmented(
    df: DataFrame,
    key: str,
    label: str,
    features: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Union the input rows (``draw_no`` 0) with the output of :func:`generate_synthetic_rows`.

    Integer features are widened to double.
    """
    originals = df.selectExpr("0L AS draw_no", "*")
    return originals.unionByName(
        generate_synthetic_rows(df, key, label, features, seed=seed)
    )


def _noise_scale_sql(column: str) -> str:
    return f"""CASE
        WHEN min({column}) < max({column}) THEN {double(STD_NOISE_FACTOR)} * stddev_samp({column})
        WHEN max({column}) != 0 THEN {double(MEAN_NOISE_FACTOR)} * abs(double(max({column})))
        ELSE {double(FALLBACK_NOISE_SCALE)}
    END"""


def _join_source_stats(
    sample: DataFrame, source: DataFrame, agg_exprs: dict[str, str], group: str | None
) -> DataFrame:
    """Add aggregates of ``source`` to each sampled row, per group if ``group`` is set."""
    if group is None:
        stats = source.selectExpr(*to_select_exprs(agg_exprs)).first()
        return sample.selectExpr(
            "*", *to_select_exprs({name: double(stats[name]) for name in agg_exprs})
        )
    group_stats = source.groupBy(group).agg(*to_agg_columns(agg_exprs))
    return salted_join(
        sample, group_stats, group, find_hot_keys(source, group), spread_by="draw_no"
    )
