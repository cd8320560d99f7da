"""Regression evaluation metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from platewear.functions.sql import to_agg_columns, double, to_select_exprs, quote

METRICS = ("rmse_val", "mae_val", "r2_val", "rmse_train", "r2_train", "overfit_ratio")

# Absolute errors below this tolerance are treated as zero.
ERROR_TOLERANCE = 1e-9


def compute_split_metrics(scored_df: DataFrame, label: str) -> DataFrame:
    """Return one row with the train and validation row counts and the ``METRICS``.

    R-squared uses each split's own mean. For a constant label it is 1 if every prediction is exact
    and 0 otherwise. ``overfit_ratio`` is the validation RMSE divided by the training RMSE.
    """
    target = quote(label)
    raw_error = f"(prediction - {quote(label)})"
    error = f"IF(abs({raw_error}) < {double(ERROR_TOLERANCE)}, 0, {raw_error}) AS error"
    train_filter, validation_filter = (
        f"FILTER (WHERE split = '{name}')" for name in ("train", "validation")
    )

    def build_rmse_expr(split_filter: str) -> str:
        return f"sqrt(avg(error * error) {split_filter})"

    def build_r2_expr(split_filter: str) -> str:
        return f"""IF(min({target}) {split_filter} = max({target}) {split_filter},
            double({build_rmse_expr(split_filter)} = 0),
            1 - try_divide(avg(error * error) {split_filter}, var_pop({target}) {split_filter}))"""

    agg_exprs = {
        "train_rows": f"count(*) {train_filter}",
        "validation_rows": f"count(*) {validation_filter}",
        "rmse_val": build_rmse_expr(validation_filter),
        "mae_val": f"avg(abs(error)) {validation_filter}",
        "r2_val": build_r2_expr(validation_filter),
        "rmse_train": build_rmse_expr(train_filter),
        "r2_train": build_r2_expr(train_filter),
    }
    ratio_expr = (
        "IF(rmse_train = 0, double('Infinity'), rmse_val / rmse_train) AS overfit_ratio"
    )
    errors_df = scored_df.selectExpr("split", target, error)
    return errors_df.selectExpr(*to_select_exprs(agg_exprs)).selectExpr("*", ratio_expr)


def compute_errors_by_group(
    scored_df: DataFrame, label: str, group_columns: Sequence[str]
) -> DataFrame:
    """Return the row count, mean label, bias, MAE and RMSE for each group."""
    error = f"(prediction - {quote(label)})"
    agg_exprs = {
        "row_count": "count(*)",
        f"{label}_mean": f"avg({quote(label)})",
        "bias": f"avg({error})",
        "mae": f"avg(abs({error}))",
        "rmse": f"sqrt(avg({error} * {error}))",
    }
    return scored_df.groupBy(*group_columns).agg(*to_agg_columns(agg_exprs))


def summarize_predictions(scored_df: DataFrame) -> dict[str, float | None]:
    """Return the minimum, maximum and mean prediction."""
    agg_exprs = {
        "prediction_min": "min(prediction)",
        "prediction_max": "max(prediction)",
        "prediction_mean": "avg(prediction)",
    }
    return scored_df.selectExpr(*to_select_exprs(agg_exprs)).first().asDict()
