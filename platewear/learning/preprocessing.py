"""Convert raw feature columns to model inputs: imputation, scaling and one-hot encoding."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from platewear.functions.arrays import double_array, category_index
from platewear.functions.sql import double, to_select_exprs, quote, text
from platewear.learning.layout import FeatureLayout
from platewear.learning.training import with_inputs
from platewear.operators import frames
from platewear.operators.distribution import describe_columns
from platewear.session import run_concurrently

MISSING_TEXT = "missing"

FillValues = Mapping[str, float | str | bool]


def compute_fill_values(rows: DataFrame) -> FillValues:
    """Return the value used to impute nulls in each column.

    Numeric columns use the exact median (0 if there is none), string columns use ``MISSING_TEXT``
    and boolean columns use false.
    """
    medians_df = describe_columns(rows, frames.numeric_columns(rows)).select(
        "column_name", "q50"
    )
    fill_values = {
        **{name: median or 0.0 for name, median in medians_df.collect()},
        **dict.fromkeys(frames.text_columns(rows), MISSING_TEXT),
        **dict.fromkeys(frames.boolean_columns(rows), False),
    }
    unsupported_cols = [name for name in rows.columns if name not in fill_values]
    if unsupported_cols:
        raise TypeError(
            f"Features have to be numeric, text or boolean, unlike {unsupported_cols}"
        )
    return {name: fill_values[name] for name in rows.columns}


def filled(fill_values: FillValues) -> dict[str, str]:
    """Return a SQL expression per column that imputes nulls. Numeric columns become doubles."""

    def to_literal(value: float | str | bool) -> str:
        if isinstance(value, bool):
            return str(value)
        return text(value) if isinstance(value, str) else double(value)

    return {
        name: f"coalesce({quote(name)}, {to_literal(value)})"
        for name, value in fill_values.items()
    }


class Preprocessor(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the model inputs: scaled numerics, then booleans as 0 or 1, then one-hot indicators."""

    fills = Param(Params._dummy(), "fills", "what stands in for a null, per feature")
    scales = Param(
        Params._dummy(), "scales", "the mean and divisor of each numeric feature"
    )
    levels = Param(
        Params._dummy(), "levels", "the known values of each text feature, in order"
    )

    @classmethod
    def learn(cls, train_df: DataFrame, fill_values: FillValues) -> Preprocessor:
        """Fit means, population standard deviations and category levels on imputed ``train_df``."""
        imputed_df = train_df.selectExpr(*to_select_exprs(filled(fill_values)))
        jobs = {
            "scales": partial(_compute_scaling_stats, imputed_df),
            "levels": partial(_collect_category_levels, imputed_df),
        }
        return cls()._set(
            fills=dict(fill_values), **run_concurrently(train_df.sparkSession, jobs)
        )

    @property
    def features(self) -> list[str]:
        """The raw columns that the preprocessor reads."""
        return list(self.getOrDefault(self.fills))

    def encoded(self) -> dict[str, str]:
        """Return SQL expressions for the encoded features as separate, readable columns.

        String features become ``<name>_index``, which is null for an unseen category.
        """
        imputed_exprs = filled(self.getOrDefault(self.fills))
        index_exprs = {
            f"{name}_index": f"nullif({category_index(imputed_exprs[name], levels)}, 0) - 1"
            for name, levels in self.getOrDefault(self.levels).items()
        }
        return {**self._numbers(), **index_exprs}

    def inputs(self) -> str:
        """Return the SQL expression for the model input array. Unseen categories set no indicator."""
        imputed_exprs = filled(self.getOrDefault(self.fills))
        levels = self.getOrDefault(self.levels)
        index_exprs = [
            category_index(imputed_exprs[name], levels[name]) for name in levels
        ]
        return double_array([*self._numbers().values(), *index_exprs])

    @property
    def layout(self) -> FeatureLayout:
        """The feature layout of the array built by :meth:`inputs`."""
        levels = self.getOrDefault(self.levels)
        return FeatureLayout(len(self._numbers()), tuple(map(len, levels.values())))

    def _numbers(self) -> dict[str, str]:
        fill_values = self.getOrDefault(self.fills)
        imputed_exprs = filled(fill_values)
        scaled_exprs = {
            name: f"({imputed_exprs[name]} - {double(mean)}) / {double(divisor)}"
            for name, (mean, divisor) in self.getOrDefault(self.scales).items()
        }
        boolean_exprs = {
            name: f"int({imputed_exprs[name]})"
            for name in fill_values
            if isinstance(fill_values[name], bool)
        }
        return {**scaled_exprs, **boolean_exprs}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_inputs(dataset, self.inputs(), self.layout)


def _compute_scaling_stats(rows: DataFrame) -> dict[str, list[float]]:
    columns = frames.numeric_columns(rows)
    agg_exprs = [
        f"IF(min({c}) < max({c}), array(avg({c}), stddev_pop({c})), array(nvl(min({c}), 0), 1))"
        for c in map(quote, columns)
    ]
    return dict(zip(columns, rows.selectExpr(*agg_exprs).first())) if columns else {}


def _collect_category_levels(rows: DataFrame) -> dict[str, list[str]]:
    columns = frames.text_columns(rows)
    distinct_df = frames.unpivot_columns(rows, columns, "STRING").distinct()
    levels = {name: [] for name in columns}
    for column_idx, value in sorted(distinct_df.collect()):
        levels[columns[column_idx]].append(value)
    return levels
