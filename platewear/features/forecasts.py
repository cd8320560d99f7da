"""Tank similarity search and element thickness forecasting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from platewear.features import columns, history
from platewear.features.context import join_elements_with_tanks, with_row_features
from platewear.features.parsing import parse_tanks
from platewear.functions.arrays import double_array
from platewear.functions.sql import to_agg_columns, double, to_select_exprs
from platewear.functions.values import elapsed_days
from platewear.operators.distribution import describe_columns
from platewear.operators.frames import empty_text_as_null, with_expressions
from platewear.operators.look_backs import LastNonNull
from platewear.operators.nearest import find_nearest_within_groups
from platewear.operators.skew import find_hot_keys, salted_join
from platewear.operators.timelines import Timeline
from platewear.sources.schemas import ELEMENTS, TANKS
from platewear.sources.tables import RawTables
from platewear.workspace import materialize

# Elements sharing these attributes form a peer group and are expected to wear at similar rates.
PEER_ATTRIBUTES = ("tankType", "tankFluid", "r_part")

# Features used to compute the distance between tanks of the same type and fluid.
TANK_NUMERIC_FEATURES = (
    "diameter",
    "yearStart",
    "beltQuantity",
    "maxWallT",
    "minWallT",
)

_READING_STRUCT = "struct(created_at, id, delta)"


def find_similar_tanks(raw: RawTables, k: int) -> DataFrame:
    """Find each tank's ``k`` nearest neighbours with the same type and fluid (null-safe match).

    Each feature in ``TANK_NUMERIC_FEATURES`` is median-imputed and scaled to unit variance across
    all tanks. Constant features do not contribute to the distance.
    """
    tanks = raw.distinct().parsed(TANKS, parse_tanks)
    group_expr = "to_json(array(tankType, tankFluid)) AS group"
    tanks = materialize(
        tanks.selectExpr("tank_id AS key", group_expr, *TANK_NUMERIC_FEATURES)
    )
    medians = (
        describe_columns(tanks, TANK_NUMERIC_FEATURES)
        .select("column_name", "q50")
        .collect()
    )
    centred_exprs = [
        f"nvl({name} - {double(median)}, 0)" for name, median in sorted(medians)
    ]
    stddevs = tanks.selectExpr(
        *(f"stddev_pop({expr})" for expr in centred_exprs)
    ).first()
    vector_expr = double_array(
        f"{expr} / {double(stddev or 1)}"
        for expr, stddev in zip(centred_exprs, stddevs)
    )
    vectors_df = tanks.selectExpr("key", "group", f"{vector_expr} AS point")
    neighbours_df = find_nearest_within_groups(
        vectors_df, len(TANK_NUMERIC_FEATURES), k
    )
    return neighbours_df.toDF("tank_id", "place", "similar_tank_id", "distance")


def forecast_from_peers(raw: RawTables) -> DataFrame:
    """Forecast each missing thickness from the element's last known value and its peer wear rate.

    The peer rate is the group's total first-to-last thickness change divided by total elapsed days.
    """
    deduped = raw.distinct()
    return _forecast_from_peers(deduped, _get_matched_readings(deduped))


def backtest(raw: RawTables) -> DataFrame:
    """Backtest the peer forecast by holding out every element's latest thickness at once.

    Report per-row errors and overall MAE and RMSE for the forecast and a forward-fill baseline.
    """
    deduped = raw.distinct()
    readings = _get_matched_readings(deduped)
    latest_df = history.get_latest_per_element(
        readings.filter("delta IS NOT NULL"), "delta"
    )
    holdout_df = materialize(latest_df.selectExpr("id", "delta AS hidden"))
    joined_df = readings.join(holdout_df, "id", "left")
    masked_df = with_expressions(
        joined_df, {"delta": "IF(hidden IS NULL, delta, NULL)"}
    )
    forecasts_df = materialize(
        _forecast_from_peers(deduped, materialize(masked_df.drop("hidden")))
        .filter("last_delta IS NOT NULL")
        .join(holdout_df, "id")
        .selectExpr(
            "element_id",
            "id",
            "hidden AS delta",
            "last_delta",
            "days_ahead",
            "peer_rate",
            "forecast",
            "forecast - hidden AS forecast_error",
            "last_delta - hidden AS carry_error",
        )
    )
    metric_exprs = {
        **{
            f"{method}_mae": f"avg(abs({method}_error))"
            for method in ("forecast", "carry")
        },
        **{
            f"{method}_rmse": f"sqrt(avg(pow({method}_error, 2)))"
            for method in ("forecast", "carry")
        },
    }
    eval_df = forecasts_df.filter("forecast IS NOT NULL")
    compared_count, *metric_values = eval_df.selectExpr(
        "count(*)", *to_select_exprs(metric_exprs)
    ).first()
    summary_exprs = to_select_exprs(dict(zip(metric_exprs, map(double, metric_values))))
    return forecasts_df.selectExpr(
        "*", f"{compared_count}L AS compared_count", *summary_exprs
    )


def build_fleet_features(
    raw: RawTables, as_of: datetime, feature_cols: Sequence[str]
) -> DataFrame:
    """Build ``feature_cols`` for a hypothetical defect-free reading per element at ``as_of`` (UTC).

    History features use the element's labelled readings before that time. Features that require an
    actual inspection are null, as is the previous wear rate.
    """
    deduped = raw.distinct()
    as_of_expr = f"TIMESTAMP_NTZ '{as_of.isoformat()}'"
    history_df = _get_matched_readings(deduped).filter(
        f"delta IS NOT NULL AND created_at < {as_of_expr}"
    )
    previous_df = history.get_latest_per_element(history_df, "delta").selectExpr(
        "element_id",
        "delta AS prev_delta",
        f"{elapsed_days('created_at', as_of_expr)} AS days_since_prev_measurement",
    )
    default_exprs = {
        "created_at": as_of_expr,
        "repair": "false",
        "measurement_count": "nvl(measurement_count, 0)",
        **dict.fromkeys(
            [*columns.DEFECT_SIZE_COLUMNS, "corrosion_rate"], "double(NULL)"
        ),
        **dict.fromkeys(
            [*columns.DEFECT_STRING_COLUMNS, *columns.ACTIVITY_STRING_COLUMNS],
            "string(NULL)",
        ),
    }
    joined_df = (
        empty_text_as_null(join_elements_with_tanks(deduped))
        .join(previous_df, "element_id", "left")
        .join(history.element_statistics(history_df), "element_id", "left")
    )
    return with_row_features(
        with_expressions(joined_df, default_exprs), feature_cols
    ).select(*feature_cols)


def _get_matched_readings(deduped: RawTables) -> DataFrame:
    matched_df = history.clean_readings(deduped).filter("element_id IS NOT NULL")
    return materialize(matched_df.select(*columns.THICKNESS_SERIES_COLUMNS))


def _forecast_from_peers(deduped: RawTables, readings: DataFrame) -> DataFrame:
    attributes_df = materialize(
        empty_text_as_null(
            join_elements_with_tanks(deduped).select("element_id", *PEER_ATTRIBUTES)
        )
    )

    def add_peer_key(df: DataFrame) -> DataFrame:
        return df.join(attributes_df, "element_id", "left").selectExpr(
            *df.columns, f"to_json(array({', '.join(PEER_ATTRIBUTES)})) AS peers"
        )

    def add_last_labelled(df: DataFrame, timeline: Timeline) -> DataFrame:
        labelled_expr = "IF(delta IS NULL, NULL, struct(created_at, delta))"
        return timeline.look_back(df, known=LastNonNull(labelled_expr))

    endpoint_exprs = {
        "oldest": f"min({_READING_STRUCT})",
        "newest": f"max({_READING_STRUCT})",
    }
    wear_exprs = {
        "change": "newest.delta - oldest.delta",
        "span": elapsed_days("oldest.created_at", "newest.created_at"),
    }
    element_wear_df = (
        readings.filter("delta IS NOT NULL")
        .groupBy("element_id")
        .agg(*to_agg_columns(endpoint_exprs))
        .selectExpr("element_id", *to_select_exprs(wear_exprs))
        .filter("span > 0")
    )
    peer_rates_df = (
        add_peer_key(element_wear_df)
        .groupBy("peers")
        .agg(*to_agg_columns({"peer_rate": "sum(change) / sum(span)"}))
    )
    unlabelled_df = (
        history.apply_per_element(readings, deduped.hot(ELEMENTS), add_last_labelled)
        .filter("delta IS NULL")
        .selectExpr(
            "id",
            "element_id",
            "known.delta AS last_delta",
            f"{elapsed_days('known.created_at', 'created_at')} AS days_ahead",
        )
    )
    targets_df = materialize(add_peer_key(unlabelled_df))
    joined_df = salted_join(
        targets_df,
        peer_rates_df,
        "peers",
        find_hot_keys(targets_df, "peers"),
        "id",
        "left",
    )
    return joined_df.selectExpr(
        *unlabelled_df.columns,
        "peer_rate",
        "last_delta + peer_rate * days_ahead AS forecast",
    )
