"""Skew-aware look-back windows over each entity's time-ordered rows.

Most entities have few rows and use a regular window. A hot entity's entire history would land in
one task, so its rows are split into slices. Windows then run within each slice, and the state from
earlier slices is carried over as a single summary row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from platewear.functions.sql import to_agg_columns, to_select_exprs, quote
from platewear.operators.frames import with_expressions
from platewear.operators.look_backs import LookBack
from platewear.operators.ordering import SEQUENCE_COLUMN, SLICE_COLUMN, sort_into_slices
from platewear.operators.skew import HotKeys, null_safe_isin, salted_join
from platewear.session import get_shuffle_partitions
from platewear.workspace import materialize

_POSITIONED_COLUMN = "_seated"
_MOST_BROADCAST_BYTES = 8 << 20


class Timeline:
    """Look-back operators for entities whose rows fit in a single task."""

    def __init__(
        self, entity_key: str, order_by: Sequence[str], within: Sequence[str] = ()
    ):
        self._entity = entity_key
        self._window = (
            f"PARTITION BY {', '.join(map(quote, [entity_key, *within]))}"
            f" ORDER BY {', '.join(f'{quote(name)} NULLS LAST' for name in order_by)}"
        )

    def with_details(self, rows: DataFrame, details_df: DataFrame) -> DataFrame:
        """Left-join entity attributes. The join shares its shuffle with the windows."""
        return rows.join(details_df, self._entity, "left")

    def look_back(self, rows: DataFrame, **look_backs: LookBack) -> DataFrame:
        """Add a column per look-back. Look-backs in the same call share all passes over the data."""
        window_exprs = {
            name: spec.within(self._window) for name, spec in look_backs.items()
        }
        return rows.selectExpr("*", *to_select_exprs(window_exprs))


class SlicedTimeline(Timeline):
    """Look-back operators for hot entities, over rows from :func:`ordering.sort_into_slices`."""

    def __init__(self, entity_key: str, hot_keys: HotKeys):
        super().__init__(entity_key, [SEQUENCE_COLUMN], within=[SLICE_COLUMN])
        self._hot = hot_keys
        self._slices = f"PARTITION BY {quote(entity_key)} ORDER BY {SLICE_COLUMN}"

    def with_details(self, rows: DataFrame, details_df: DataFrame) -> DataFrame:
        hot_details_df = materialize(
            details_df.filter(null_safe_isin(self._entity, self._hot))
        )
        size_bytes = hot_details_df.selectExpr(
            "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
        ).first()[0]
        if size_bytes <= _MOST_BROADCAST_BYTES:
            return rows.join(broadcast(hot_details_df), self._entity, "left")
        return salted_join(
            rows, hot_details_df, self._entity, self._hot, SEQUENCE_COLUMN, "left"
        )

    def look_back(self, rows: DataFrame, **look_backs: LookBack) -> DataFrame:
        slice_key = f"struct({quote(self._entity)}, {SLICE_COLUMN})"
        carry_df = self._carries(rows, look_backs).selectExpr(
            f"{slice_key} AS _piece", "_carry"
        )
        numbered_df = self._seated(rows).selectExpr(
            "*", f"row_number() OVER ({self._window}) AS _place"
        )
        partial_df = super().look_back(numbered_df, **look_backs)
        joined_df = partial_df.join(
            broadcast(carry_df), expr(f"{slice_key} = _piece"), "left"
        )
        final_exprs = {
            name: spec.completed(name, f"_carry.{name}", "_place")
            for name, spec in look_backs.items()
        }
        return with_expressions(joined_df, final_exprs).drop(
            "_piece", "_carry", "_place"
        )

    def _seated(self, rows: DataFrame) -> DataFrame:
        """Repartition to one slice per partition, unless already done.

        Hash partitioning would put several slices in some partitions.
        """
        if _POSITIONED_COLUMN in rows.columns:
            return rows
        repartitioned_df = rows.repartitionById(
            get_shuffle_partitions(rows.sparkSession), SLICE_COLUMN
        )
        return repartitioned_df.selectExpr("*", f"true AS {_POSITIONED_COLUMN}")

    def _carries(
        self, rows: DataFrame, look_backs: Mapping[str, LookBack]
    ) -> DataFrame:
        """Compute the carry-over state for all look-backs in a single aggregation.

        The result has at most one row per hot entity plus one per slice.
        """
        agg_exprs = {name: spec.own() for name, spec in look_backs.items()}
        aligned_exprs = {
            name: spec.aligned(name, self._slices) for name, spec in look_backs.items()
        }
        carry_exprs = {
            name: spec.carry(name, self._slices) for name, spec in look_backs.items()
        }
        return (
            rows.groupBy(self._entity, SLICE_COLUMN)
            .agg(*to_agg_columns(agg_exprs))
            .selectExpr(
                quote(self._entity), SLICE_COLUMN, *to_select_exprs(aligned_exprs)
            )
            .selectExpr(
                "*", f"struct({', '.join(to_select_exprs(carry_exprs))}) AS _carry"
            )
        )


def apply_over_timelines(
    rows: DataFrame,
    entity_key: str,
    order_by: Sequence[str],
    hot_keys: HotKeys,
    transform: Callable[[DataFrame, Timeline], DataFrame],
    preprocess: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Apply ``transform`` to add look-back columns to ``rows``, ordered per entity with nulls last.

    Rows with a null entity key form one timeline. Hot and non-hot rows are split at the scan, and
    ``preprocess`` is applied to each subset before sorting.
    """
    if not hot_keys:
        return transform(preprocess(rows), Timeline(entity_key, order_by))
    is_hot = null_safe_isin(entity_key, hot_keys)
    sliced_df = sort_into_slices(
        preprocess(rows.filter(is_hot)), [entity_key, *order_by]
    )
    return transform(
        preprocess(rows.filter(~is_hot)), Timeline(entity_key, order_by)
    ).unionByName(
        transform(sliced_df, SlicedTimeline(entity_key, hot_keys)).drop(
            SLICE_COLUMN, SEQUENCE_COLUMN, _POSITIONED_COLUMN
        )
    )
