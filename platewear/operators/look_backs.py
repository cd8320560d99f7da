"""Window calculations over a timeline that may be split into slices (range partitions).

On an unsliced timeline, each calculation is a single window function. On a sliced one, every slice
is reduced to a small *partial aggregate*. The partial aggregates of the other slices are combined
into the slice's *carry*, which is then merged with the slice's local window result.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from platewear.functions.sql import array, to_select_exprs
from platewear.operators.ordering import SEQUENCE_COLUMN

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class LookBack(ABC):
    """SQL builder for one window calculation. Window specs are passed without a frame clause."""

    @abstractmethod
    def within(self, window: str) -> str:
        """Return SQL for the local result, using only the rows in ``window``."""

    @abstractmethod
    def own(self) -> str:
        """Return SQL for a slice's partial aggregate: all the state that other slices need."""

    def aligned(self, partial: str, slice_window: str) -> str:
        """Extend the partial aggregate with any values that must be the same in all slices."""
        return partial

    @abstractmethod
    def carry(self, partial: str, slice_window: str) -> str:
        """Return SQL for a slice's carry, combining the aligned partials in ``slice_window``."""

    @abstractmethod
    def completed(self, local_result: str, carry: str, row_number: str) -> str:
        """Return SQL for a row's final result, given its 1-based ``row_number`` in the slice."""


@dataclass(frozen=True)
class LastNonNull(LookBack):
    """The last non-null ``value`` in the preceding rows."""

    value: str

    def within(self, window: str) -> str:
        return f"last({self.value}, true) OVER ({window} {_PRECEDING_FRAME})"

    def own(self) -> str:
        return f"max_by({self.value}, {SEQUENCE_COLUMN}) FILTER (WHERE {self.value} IS NOT NULL)"

    def carry(self, partial: str, slice_window: str) -> str:
        return f"last({partial}, true) OVER ({slice_window} {_PRECEDING_FRAME})"

    def completed(self, local_result: str, carry: str, row_number: str) -> str:
        return f"coalesce({local_result}, {carry})"


@dataclass(frozen=True)
class Lag(LookBack):
    """The ``value`` from ``steps`` rows before the current row, or null if there is no such row."""

    value: str
    steps: int = 1

    def within(self, window: str) -> str:
        return f"lag({self.value}, {self.steps}) OVER ({window})"

    def own(self) -> str:
        """Return SQL that collects the last ``steps`` rows of a slice.

        Sequence numbers are consecutive, so these are the latest rows for each remainder modulo
        ``steps``.
        """
        latest = f"max_by(struct({SEQUENCE_COLUMN}, {self.value} AS value), {SEQUENCE_COLUMN})"
        last_rows = array(
            f"{latest} FILTER (WHERE {SEQUENCE_COLUMN} % {self.steps} = {remainder})"
            for remainder in range(self.steps)
        )
        return f"sort_array(array_compact({last_rows}))"

    def carry(self, partial: str, slice_window: str) -> str:
        preceding = array(
            f"lag({partial}, {i}) OVER ({slice_window})"
            for i in range(self.steps, 0, -1)
        )
        return f"flatten(array_compact({preceding}))"

    def completed(self, local_result: str, carry: str, row_number: str) -> str:
        carry_value = f"try_element_at({carry}, {row_number} - {self.steps + 1}).value"
        return f"IF({row_number} > {self.steps}, {local_result}, {carry_value})"


@dataclass(frozen=True)
class Summary(LookBack):
    """The :func:`summary` statistics over all rows in the timeline."""

    value: str
    time: str

    _frame = _UNBOUNDED_FRAME

    def within(self, window: str) -> str:
        return summary(self.value, self.time, f"{window} {self._frame}")

    def own(self) -> str:
        return summary(self.value, self.time)

    def aligned(self, partial: str, slice_window: str) -> str:
        """Add the first non-null mean as a shared origin to avoid precision loss on large means."""
        return f"struct({partial}.*, first({partial}.mean, true) OVER ({slice_window} {_UNBOUNDED_FRAME}) AS origin)"

    def carry(self, partial: str, slice_window: str) -> str:
        over = f"OVER ({slice_window} {self._frame})"

        def weighted_mean(expr: str) -> str:
            return f"try_divide(sum({partial}.count * ({expr})) {over}, sum({partial}.count) {over})"

        mean_offset = weighted_mean(f"{partial}.mean - {partial}.origin")
        second_moment = weighted_mean(
            f"{partial}.variance + pow({partial}.mean - {partial}.origin, 2)"
        )
        return _struct_sql(
            {
                "count": f"coalesce(sum({partial}.count) {over}, 0)",
                "mean": f"{partial}.origin + {mean_offset}",
                "variance": f"abs({second_moment} - pow({mean_offset}, 2))",
                "least": f"min({partial}.least) {over}",
                "greatest": f"max({partial}.greatest) {over}",
                "first": f"min({partial}.first) {over}",
                "last": f"max({partial}.last) {over}",
            }
        )

    def completed(self, local_result: str, carry: str, row_number: str) -> str:
        return carry


class PrecedingSummary(Summary):
    """The :func:`summary` statistics over the preceding rows, excluding the current row."""

    _frame = _PRECEDING_FRAME

    def completed(self, local_result: str, carry: str, row_number: str) -> str:
        return _merge_summaries(carry, local_result)


def summary(value: str, time: str, window: str | None = None) -> str:
    """Return SQL for summary statistics of ``value`` over a group or, if given, a window.

    The struct has ``count``, ``mean``, ``variance`` (population), ``least`` and ``greatest`` of the
    non-null values, and the ``first`` and ``last`` of ``time`` over all rows.
    """
    over = f" OVER ({window})" if window else ""
    aggs = {
        "count": f"count({value})",
        "mean": f"avg({value})",
        "variance": f"var_pop({value})",
        "least": f"min({value})",
        "greatest": f"max({value})",
        "first": f"min({time})",
        "last": f"max({time})",
    }
    return _struct_sql({name: expr + over for name, expr in aggs.items()})


def _struct_sql(fields: dict[str, str]) -> str:
    return f"struct({', '.join(to_select_exprs(fields))})"


def _merge_summaries(a: str, b: str) -> str:
    """Return SQL that merges two summary structs (Chan, Golub and LeVeque, 1979)."""
    weight = f"({b}.count / ({a}.count + {b}.count))"
    delta = f"({b}.mean - {a}.mean)"

    def merge_field(field: str, merged_expr: str) -> str:
        return f"""CASE WHEN {a}.count = 0 THEN {b}.{field} WHEN {b}.count = 0 THEN {a}.{field}
            ELSE {merged_expr} END"""

    variance = f"(1 - {weight}) * ({a}.variance + {weight} * {delta} * {delta}) + {weight} * {b}.variance"
    return _struct_sql(
        {
            "count": f"{a}.count + {b}.count",
            "mean": merge_field("mean", f"{a}.mean + {weight} * {delta}"),
            "variance": merge_field("variance", variance),
            "least": f"least({a}.least, {b}.least)",
            "greatest": f"greatest({a}.greatest, {b}.greatest)",
            "first": f"least({a}.first, {b}.first)",
            "last": f"greatest({a}.last, {b}.last)",
        }
    )
