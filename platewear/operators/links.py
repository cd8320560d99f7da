"""Referential integrity checks to run before joining on a foreign key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from platewear.functions.sql import to_agg_columns, to_select_exprs, quote


def audit_foreign_key(
    source_df: DataFrame,
    primary_key: str,
    foreign_key: str,
    target_df: DataFrame,
    target_key: str,
) -> DataFrame:
    """Return one row counting duplicates, null foreign keys, orphans and left join fan-out.

    Both sides are only counted per join key, so the audited join is never executed.
    """
    source_keys_df = source_df.selectExpr(
        f"{quote(foreign_key)} AS link", "1L AS uses", "0L AS matches"
    )
    target_keys_df = target_df.filter(f"{quote(target_key)} IS NOT NULL").selectExpr(
        f"{quote(target_key)} AS link", "0L AS uses", "1L AS matches"
    )
    key_counts_df = (
        source_keys_df.unionByName(target_keys_df)
        .groupBy("link")
        .agg(*to_agg_columns({"uses": "sum(uses)", "matches": "sum(matches)"}))
    )
    distinct_count_df = source_df.selectExpr(
        f"count(DISTINCT {quote(primary_key)}) AS distinct_keys"
    )
    orphan_filter = "FILTER (WHERE link IS NOT NULL AND matches = 0)"
    metrics = {
        "row_count": "sum(uses)",
        "repeated_rows": "sum(uses) - sum(distinct_keys)",
        "null_rows": "sum(uses) FILTER (WHERE link IS NULL)",
        "orphan_rows": f"sum(uses) {orphan_filter}",
        "orphan_keys": f"count(*) {orphan_filter}",
        "multiplied_rows": "sum(uses) FILTER (WHERE matches > 1)",
        "joined_rows": "sum(uses * greatest(matches, 1))",
    }
    return key_counts_df.unionByName(
        distinct_count_df, allowMissingColumns=True
    ).selectExpr(
        *to_select_exprs(
            {name: f"coalesce({expr}, 0)" for name, expr in metrics.items()}
        )
    )
