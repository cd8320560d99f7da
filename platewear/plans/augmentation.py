"""Jobs that add synthetic measurements where thickness variance is too low for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewear.features.columns import LABEL
from platewear.features.tables import build_point_in_time_table
from platewear.operators import augmentation
from platewear.operators.sampling import bootstrap
from platewear.operators.skew import semi_join
from platewear.plans.selection import (
    DEFAULT_FEATURES,
    columns_behind,
    build_final_table,
)
from platewear.sources.csv_files import write_csv
from platewear.sources.tables import RawTables
from platewear.workspace import materialize, output_path


def augment_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the table and each tank qualify for augmentation (few rows or low variance)."""
    df = materialize(
        build_point_in_time_table(RawTables.read(spark, data_dir), ["tank_id", LABEL])
    )
    table_plan_df = augmentation.plan_augmentation(df, LABEL)
    tank_plan_df = augmentation.plan_augmentation(
        df.filter("tank_id IS NOT NULL"), LABEL, ["tank_id"]
    )
    return table_plan_df.selectExpr(
        "'table' AS scope", "bigint(NULL) AS tank_id", "*"
    ).unionByName(tank_plan_df.selectExpr("'tank' AS scope", "*"))


def bootstrap_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20% of the final table's labelled rows, with replacement."""
    df = build_final_table(RawTables.read(spark, data_dir))
    return bootstrap(materialize(df.filter(f"{LABEL} IS NOT NULL")), "id")


def augment_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the final table plus synthetic rows, regardless of :func:`augment_gate`."""
    df = materialize(build_final_table(RawTables.read(spark, data_dir)))
    augmented_df = augmentation.augmented(
        df, "id", LABEL, columns_behind(DEFAULT_FEATURES)
    )
    write_csv(augmented_df, output_path(spark, output, "augmented_csv"))
    return augmented_df


def augment_flat_tanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic rows for each tank whose readings have low variance."""
    df = build_final_table(RawTables.read(spark, data_dir), DEFAULT_FEATURES, "tank_id")
    df = materialize(df.filter(f"tank_id IS NOT NULL AND {LABEL} IS NOT NULL"))
    eligible_tanks_df = augmentation.plan_augmentation(df, LABEL, ["tank_id"]).filter(
        "synthetic_count > 0"
    )
    low_variance_df = materialize(
        semi_join(df, eligible_tanks_df, "tank_id", spread_by="id")
    )
    feature_columns = columns_behind(DEFAULT_FEATURES)
    return augmentation.generate_synthetic_rows(
        low_variance_df, "id", LABEL, feature_columns, group="tank_id"
    )
