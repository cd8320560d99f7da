"""Encoded candidate features and the variance and correlation filters for feature selection."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row

from platewear.functions.arrays import double_array, category_index
from platewear.functions.sql import double, to_select_exprs, quote
from platewear.learning.layout import FeatureLayout
from platewear.learning.settings import RunSettings
from platewear.learning.training import TrainingSet
from platewear.operators import frames
from platewear.operators.distribution import describe_columns
from platewear.operators.indicators import indicator_dictionary
from platewear.session import run_concurrently

CANDIDATE_COLUMNS = ("position", "feature", "source_column")

_CANDIDATE_SCHEMA = """position INT, feature STRING, source_column STRING, null_count BIGINT,
    fill_value DOUBLE, mean_value DOUBLE, std_value DOUBLE, is_indicator BOOLEAN, level STRING"""


def is_identifier(name: str) -> bool:
    """Return whether ``id`` is a whole word in a snake or camel case name (not ``tankFluid``)."""
    return "id" in (
        word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)
    )


def get_feature_columns(columns: Sequence[str], excluded: Collection[str]) -> list[str]:
    """Return the columns that are neither identifiers nor ``excluded``."""
    return [
        name for name in columns if name not in excluded and not is_identifier(name)
    ]


def get_source_columns(
    features: Sequence[str], columns: Sequence[str], string_columns: Sequence[str]
) -> list[str]:
    """Return the distinct source columns of the encoded features, in table order.

    An indicator ``<column>_<value>`` maps to the longest matching name in ``string_columns``.
    """
    sources = set()
    for feature in features:
        matches = [name for name in string_columns if feature.startswith(f"{name}_")]
        if feature not in columns and not matches:
            raise ValueError(f"The feature {feature!r} comes from no column")
        sources.add(feature if feature in columns else max(matches, key=len))
    return [name for name in columns if name in sources]


class CandidateFeatures:
    """Candidate features of labelled rows: numeric and boolean columns, then one-hot indicators.

    ``rows`` is scanned several times, so it should be persisted.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        label: str,
        features: Sequence[str],
        settings: RunSettings = RunSettings(),
    ):
        self.settings = settings
        self.rows = rows
        self.key = key
        self.label = label
        string_columns = set(frames.text_columns(rows))
        self._texts = [name for name in features if name in string_columns]
        self._numbers = [name for name in features if name not in string_columns]

    @cached_property
    def size(self) -> int:
        """The number of rows."""
        return self.rows.count()

    @cached_property
    def table(self) -> DataFrame:
        """One row per candidate with its median and post-imputation mean and standard deviation."""
        jobs = {"numbers": self._numeric_candidates}
        if self._texts:
            jobs["indicators"] = self._indicator_candidates
        return frames.union_all(run_concurrently(self.rows.sparkSession, jobs).values())

    def _numeric_candidates(self) -> DataFrame:
        records = []
        for column in sorted(describe_columns(self.rows, self._numbers).collect()):
            name = column.column_name
            value_count = column.value_count
            null_count = column.null_count
            mean = stddev = None
            if value_count:
                delta = column.q50 - column.mean
                null_fraction = null_count / (value_count + null_count)
                mean = column.mean + null_fraction * delta
                sum_squares = (column.variance or 0.0) * (
                    value_count - 1
                ) + value_count * null_fraction * delta * delta
                stddev = (sum_squares / (value_count + null_count)) ** 0.5
            stats = (null_count, column.q50, mean, stddev)
            records.append((column.column_no + 1, name, name, *stats, False, None))
        return frames.create_small_df(
            self.rows.sparkSession, records, _CANDIDATE_SCHEMA
        )

    def _indicator_candidates(self) -> DataFrame:
        fraction = f"try_divide(count, {self.size}L)"
        exprs = {
            "position": f"int(indicator + {len(self._numbers) + 1})",
            "feature": "name",
            "source_column": "source_column",
            "null_count": "0L",
            "fill_value": f"(1 + sign({fraction} - 0.5D)) / 2",
            "mean_value": fraction,
            "std_value": f"sqrt({fraction} * (1 - {fraction}))",
            "is_indicator": "true",
            "level": "value",
        }
        return indicator_dictionary(self.rows, self._texts).selectExpr(
            *to_select_exprs(exprs)
        )

    def variance_verdicts(self) -> DataFrame:
        """Return each candidate's ``sample_variance`` (imputed, unscaled) and ``kept`` flag."""
        correction = double(self.size / (self.size - 1) if self.size > 1 else None)
        variances_df = self.table.selectExpr(
            *CANDIDATE_COLUMNS,
            f"std_value * std_value * {correction} AS sample_variance",
        )
        keep_condition = f"sample_variance > {double(self.settings.variance_threshold)}"
        if (
            variances_df.filter(keep_condition).count()
            < self.settings.fewest_candidates
        ):
            non_null_df = variances_df.filter("sample_variance IS NOT NULL")
            ranked_df = non_null_df.orderBy(
                non_null_df.sample_variance.desc(), "position"
            )
            ranked_df = ranked_df.limit(self.settings.most_varied)
            keep_condition = f"position IN ({', '.join(['0', *(str(row[0]) for row in ranked_df.collect())])})"
        return variances_df.selectExpr(
            "*", f"coalesce({keep_condition}, false) AS kept"
        )

    @cached_property
    def listed(self) -> list[Row]:
        """The rows of :attr:`table`, collected and sorted by position."""
        return sorted(self.table.collect())

    @cached_property
    def varying(self) -> list[Row]:
        """The candidates that pass the variance filter after standardization.

        All that are neither all-null nor constant then have the same variance, slightly above 1.
        """
        non_constant = [candidate for candidate in self.listed if candidate.std_value]
        if (
            non_constant
            and self.settings.variance_threshold * (self.size - 1) >= self.size
        ):
            return non_constant[: self.settings.most_varied]
        return non_constant

    @cached_property
    def training(self) -> TrainingSet:
        """The training set built from the :attr:`varying` candidates, imputed but unscaled.

        Trees and correlations are scale-invariant, and the lasso standardizes the moments instead.
        """
        numeric_exprs = [
            _build_imputed_expr(candidate)
            for candidate in self.varying
            if not candidate.is_indicator
        ]
        levels = {
            column: [
                candidate.level
                for candidate in self.varying
                if candidate.source_column == column
            ]
            for column in self._texts
        }
        features_expr = double_array(
            [
                *numeric_exprs,
                *(category_index(quote(name), levels[name]) for name in levels),
            ]
        )
        layout = FeatureLayout(len(numeric_exprs), tuple(map(len, levels.values())))
        return TrainingSet(
            self.rows, quote(self.key), quote(self.label), features_expr, layout
        )

    @cached_property
    def closeness(self) -> list[float | None]:
        """Each varying candidate's maximum absolute correlation with any preceding candidate."""
        if not self.varying:
            return []
        return [None, *self.training.moments().closeness()[1:].tolist()]

    def uncorrelated(self) -> list[int]:
        """Return the indices in :attr:`varying` of candidates that pass the correlation filter.

        Each candidate is compared with all preceding ones, including those that were dropped.
        """
        threshold = self.settings.correlation_threshold
        return [
            idx for idx, r in enumerate(self.closeness) if r is None or r <= threshold
        ]

    def report(
        self, feature_indices: Sequence[int], **columns: tuple[str, Sequence]
    ) -> DataFrame:
        """Return one row per feature index, with extra columns given as (SQL type, values)."""
        ddl = ", ".join(f"{name} {sql_type}" for name, (sql_type, _) in columns.items())
        records = [
            (*self.varying[idx][: len(CANDIDATE_COLUMNS)], *extra_values)
            for idx, *extra_values in zip(
                feature_indices, *(values for _, values in columns.values())
            )
        ]
        return frames.create_small_df(
            self.rows.sparkSession,
            records,
            f"position INT, feature STRING, source_column STRING, {ddl}",
        )


def _build_imputed_expr(candidate: Row) -> str:
    return f"coalesce(double({quote(candidate.source_column)}), {double(candidate.fill_value)})"


def build_standardized_expr(candidate: Row) -> str:
    """Build SQL to impute and standardize a numeric candidate: 0 if constant, null if all-null."""
    if not candidate.std_value:
        return double(candidate.std_value)
    centred = f"{_build_imputed_expr(candidate)} - {double(candidate.mean_value)}"
    return f"({centred}) / {double(candidate.std_value)}"
