"""Tank condition analytics based on thickness history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from platewear.features import columns, history
from platewear.features.context import (
    ROW_FEATURES,
    join_elements_with_tanks,
    with_row_features,
)
from platewear.features.parsing import parse_thickness_limits
from platewear.functions.sql import to_agg_columns, double, pushdown_barrier
from platewear.operators.distribution import describe, outlier_side, value_counts
from platewear.operators.look_backs import LastNonNull
from platewear.operators.skew import find_hot_keys, salted_join
from platewear.operators.timelines import Timeline
from platewear.sources.schemas import ELEMENTS, TANKS
from platewear.sources.tables import RawTables
from platewear.workspace import materialize

DAYS_PER_YEAR = 365.25

# A thickness increase above this many mm between consecutive readings marks a plate replacement.
REPLACEMENT_RISE_THRESHOLD = 1.0

_READING_STRUCT = "struct(created_at, id, delta)"


def find_history_mismatches(raw: RawTables) -> DataFrame:
    """Return measurements whose full and compact wear histories differ, with the mismatch type."""
    deduped = raw.distinct()

    def select_wear_struct(df: DataFrame, alias: str) -> DataFrame:
        wear_fields = (
            "days_since_prev_measurement AS days, prev_delta, corrosion_rate AS rate"
        )
        return df.selectExpr("id", f"struct(element_id, {wear_fields}) AS {alias}")

    difference_expr = """CASE
        WHEN compact IS NULL THEN 'full_only'
        WHEN whole IS NULL THEN 'compact_only'
        WHEN NOT whole.days <=> compact.days THEN 'days'
        WHEN NOT whole.prev_delta <=> compact.prev_delta THEN 'previous'
    END"""
    return (
        select_wear_struct(history.build_wear_history(deduped), "whole")
        .join(
            select_wear_struct(history.build_compact_wear_history(deduped), "compact"),
            "id",
            "full",
        )
        .selectExpr(
            "id",
            "coalesce(whole.element_id, compact.element_id) AS element_id",
            f"{difference_expr} AS difference",
            "whole.days AS days_full",
            "compact.days AS days_compact",
            "whole.rate AS rate_full",
            "compact.rate AS rate_compact",
        )
        .filter("difference IS NOT NULL")
    )


def rank_fastest_thinning(raw: RawTables, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` elements per tank with the most negative latest wear rate."""
    deduped = raw.distinct()
    wear_df = history.build_wear_history(deduped)
    thinning_df = history.get_latest_per_element(
        wear_df.filter("corrosion_rate IS NOT NULL"), "delta", "corrosion_rate"
    ).filter("corrosion_rate < 0")
    joined_df = thinning_df.join(
        join_elements_with_tanks(deduped).filter("tank_id IS NOT NULL"), "element_id"
    )
    # Spark applies the rank limit before and after the shuffle, so large tanks shuffle few rows.
    rank_expr = (
        "row_number() OVER (PARTITION BY tank_id ORDER BY corrosion_rate, element_id)"
    )
    return (
        with_row_features(joined_df, ["tank_age"])
        .selectExpr(
            "tank_id",
            f"{rank_expr} AS place",
            "element_id",
            "id",
            "created_at",
            "delta",
            "corrosion_rate",
            "tank_age",
        )
        .filter(f"place <= {top_n}")
    )


def summarize_yearly_condition(processed_df: DataFrame) -> DataFrame:
    """Aggregate thickness, defects, repairs and the worst wear rate by tank and year."""
    agg_exprs = {
        "tank_age": "min(tank_age)",
        "row_count": "count(*)",
        "labelled_count": "count(delta)",
        "element_count": "count(DISTINCT element_id)",
        "delta_min": "min(delta)",
        "delta_mean": "avg(delta)",
        "rate_min": "min(corrosion_rate)",
        "defect_count": "sum(has_defect)",
        "repair_count": "count_if(repair)",
    }
    return (
        processed_df.filter("tank_id IS NOT NULL")
        .groupBy("tank_id", "measurement_year")
        .agg(*to_agg_columns(agg_exprs))
    )


def find_outliers_by_tank(readings: DataFrame) -> DataFrame:
    """Return the distinct readings outside their tank's IQR fences."""
    valid_df = materialize(
        readings.filter("tank_id IS NOT NULL AND delta IS NOT NULL").select(
            "id", "tank_id", "element_id", "delta"
        )
    )
    fences_df = describe(value_counts(valid_df, "tank_id", "delta"), "tank_id").select(
        "tank_id", "fence_low", "fence_high"
    )
    side_expr = outlier_side("delta", "fence_low", "fence_high")
    return (
        salted_join(
            valid_df,
            fences_df,
            "tank_id",
            find_hot_keys(valid_df, "tank_id"),
            spread_by="id",
        )
        .selectExpr(
            *valid_df.columns, "fence_low", "fence_high", f"{side_expr} AS side"
        )
        .filter("side IS NOT NULL")
        .distinct()
    )


def estimate_remaining_life(
    raw: RawTables, replacement_threshold: float = REPLACEMENT_RISE_THRESHOLD
) -> DataFrame:
    """Estimate the years until each wall and bottom plate reaches its minimum allowed thickness.

    Only in-range readings since the plate's last replacement are used. Thickness is extrapolated
    from the latest reading using their least-squares slope, which is null if they all fall on one
    day. ``years_left`` is 0 at or below the limit, and otherwise null without a thinning trend.
    """
    deduped = raw.distinct()
    day_expr = ROW_FEATURES["days_since_epoch"]
    agg_exprs = {
        "reading_count": "count(*)",
        "latest": f"max({_READING_STRUCT})",
        "yearly_change": f"""CASE WHEN min({day_expr}) = max({day_expr}) THEN NULL
            WHEN min(delta) = max(delta) THEN 0
            ELSE round(regr_slope(delta, {day_expr}) * {DAYS_PER_YEAR}D, 12) END""",
    }

    def add_plate_id(df: DataFrame, timeline: Timeline) -> DataFrame:
        replacement_expr = f"IF(round(delta - previous, 9) > {double(replacement_threshold)}, struct(id), NULL)"
        df = timeline.look_back(df, previous=LastNonNull("delta"))
        df = timeline.look_back(df, last_replaced=LastNonNull(replacement_expr))
        return df.selectExpr(
            "*", f"coalesce({replacement_expr}, last_replaced) AS plate"
        )

    valid_condition = (
        f"element_id IS NOT NULL AND delta < {history.VALID_THICKNESS_RANGE[1]}"
    )
    readings = (
        history.clean_readings(deduped)
        .filter(valid_condition)
        .select(*columns.THICKNESS_SERIES_COLUMNS)
    )
    trends_df = (
        history.apply_per_element(readings, deduped.hot(ELEMENTS), add_plate_id)
        .groupBy("element_id", "plate")
        .agg(*to_agg_columns(agg_exprs))
        .groupBy("element_id")
        .agg(
            *to_agg_columns(
                {"current": f"max_by(struct({', '.join(agg_exprs)}), latest)"}
            )
        )
        .select("element_id", "current.*")
    )
    belt_number_expr = (
        r"try_cast(regexp_extract(r_subpart, r'\Abelt_([0-9]+)\z') AS INT)"
    )
    limit_expr = f"""CASE r_part WHEN 'wall' THEN get(wall_limits, {belt_number_expr} - 1)
        WHEN 'bottom' THEN bottom_limit END"""
    limits_df = (
        join_elements_with_tanks(deduped, deduped.parsed(TANKS, parse_thickness_limits))
        .selectExpr(
            "element_id",
            "tank_id",
            "r_part",
            pushdown_barrier({"least_allowed": limit_expr}),
        )
        .filter("least_allowed IS NOT NULL")
    )
    years_left_expr = """CASE WHEN latest.delta <= least_allowed THEN 0
        WHEN yearly_change < 0 THEN (least_allowed - latest.delta) / yearly_change END"""
    return limits_df.join(trends_df, "element_id").selectExpr(
        *limits_df.columns,
        "reading_count",
        "latest.created_at",
        "latest.delta",
        "yearly_change",
        f"{years_left_expr} AS years_left",
    )
