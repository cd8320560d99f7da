"""Jobs for thickness forecasting, tank similarity search and backtesting."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from platewear.features import forecasts
from platewear.learning import models
from platewear.plans.modelling import load_or_fit_model
from platewear.sources.csv_files import write_csv
from platewear.sources.tables import RawTables
from platewear.workspace import materialize, output_path

_FLEET_FORECAST_COLUMNS = (
    "element_id",
    "tank_id",
    "tank_age",
    "prev_delta",
    "days_since_prev_measurement",
    "delta_mean_elem",
)


def similar_tanks(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each tank's nearest neighbours of the same type and fluid by size, age and temperature."""
    return forecasts.find_similar_tanks(RawTables.read(spark, data_dir), count)


def similar_tank_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each missing thickness from the element's last reading and peer-group wear rate."""
    return forecasts.forecast_from_peers(RawTables.read(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the peer-group forecast against each element's latest thickness reading."""
    return forecasts.backtest(RawTables.read(spark, data_dir))


def forecast_fleet_thickness(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
    time: str = "2027-01-01",
) -> DataFrame:
    """Forecast each element's thickness at ``time`` (ISO 8601) with the model in ``model_dir``.

    If no model is given, the default ridge model is used, and is fitted and saved first if needed.
    The forecasts are written to ``output``.
    """
    forecast_time = datetime.fromisoformat(time)
    if forecast_time.tzinfo:
        forecast_time = forecast_time.astimezone(UTC).replace(tzinfo=None)
    model = load_or_fit_model(
        spark, data_dir, model_dir, output_path(spark, None, "model")
    )
    columns = list(
        dict.fromkeys([*_FLEET_FORECAST_COLUMNS, *models.get_model_features(model)])
    )
    features_df = forecasts.build_fleet_features(
        RawTables.read(spark, data_dir), forecast_time, columns
    )
    forecast_df = materialize(
        models.score(model, features_df).select(*_FLEET_FORECAST_COLUMNS, "prediction")
    )
    write_csv(forecast_df, output_path(spark, output, "forecasts_csv"))
    return forecast_df
