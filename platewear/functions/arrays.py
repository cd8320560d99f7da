"""SQL expressions for building and aggregating array columns."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from platewear.functions.sql import array, text

_MAX_LINEAR_SEARCH_LEVELS = 128


def array_mean(values: str) -> str:
    """Return the mean of an array of non-null doubles, or null if the array is empty or null."""
    return f"try_divide(aggregate({values}, 0D, (total, item) -> total + item), size({values}))"


def array_sum(values: str) -> str:
    """Sum an array of non-null integers. Return null for an empty or null array, or on overflow."""
    sum_expr = f"aggregate({values}, 0L, (total, item) -> try_add(total, item))"
    return f"CASE WHEN size({values}) > 0 THEN {sum_expr} END"


def double_array(values: Iterable[str]) -> str:
    """Build an array of the given expressions, typed as ``ARRAY<DOUBLE>`` even when empty."""
    return f"CAST({array(f'double({value})' for value in values)} AS ARRAY<DOUBLE>)"


def category_index(value: str, levels: Sequence[str | None]) -> str:
    """Return the 1-based index of a string in ``levels``, which may include null, or 0 if absent.

    Uses binary search for long lists that are sorted by code point with null last.
    """
    null_index = levels.index(None) + 1 if None in levels else 0
    sorted_levels = sorted(level for level in levels if level is not None)
    if len(sorted_levels) <= _MAX_LINEAR_SEARCH_LEVELS or sorted_levels != list(
        levels[: len(sorted_levels)]
    ):
        levels_expr = f"CAST({array(map(text, levels))} AS ARRAY<STRING>)"
        return f"coalesce(int(array_position({levels_expr}, {value})), {null_index})"
    levels_expr = f"from_json({text(json.dumps(sorted_levels))}, 'ARRAY<STRING>')"
    step_sizes = array(
        str(1 << power) for power in reversed(range(len(sorted_levels).bit_length()))
    )
    return f"""aggregate({step_sizes}, 0,
        (_place, _step) -> IF(get({levels_expr}, _place + _step - 1) <= {value}, _place + _step, _place),
        _place -> IF(get({levels_expr}, _place - 1) = {value}, _place, nvl2({value}, 0, {null_index})))"""


def one_hot(index: str, size: int) -> str:
    """One-hot encode a 1-based ``index`` as an array of length ``size``. Index 0 gives all zeros.

    The result is sliced from a constant array of zeros around a single 1, which keeps the
    generated code small enough to compile for any number of levels.
    """
    zeros = f"array_repeat(0D, {size})"
    return f"slice(concat({zeros}, array(1D), {zeros}), {size + 2} - {index}, {size})"
