"""Lookup tables for stream-static joins with incoming measurements."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platewear.features import parsing
from platewear.session import run_concurrently
from platewear.sources.buckets import MaterializedLookup
from platewear.sources.schemas import (
    ACTIVITIES,
    ELEMENTS,
    JOINS,
    MEASUREMENTS,
    TANKS,
    DocumentTable,
)
from platewear.sources.tables import ParsedTables, RawTables

_PARSERS = {
    TANKS: parsing.parse_tanks,
    ELEMENTS: parsing.parse_elements,
    ACTIVITIES: parsing.parse_activities,
    MEASUREMENTS: parsing.parse_clean_measurements,
}


class StaticTables:
    """Selected raw tables, parsed once at stream startup and materialized by join key."""

    def __init__(
        self,
        spark: SparkSession,
        raw_tables: RawTables,
        tables: Collection[DocumentTable],
    ):
        def build_lookup(table: DocumentTable) -> MaterializedLookup:
            join_key = "element_id" if table is MEASUREMENTS else table.key
            return MaterializedLookup(
                raw_tables.parsed(table, _PARSERS[table]), join_key
            )

        self._lookups = run_concurrently(
            spark, {table: partial(build_lookup, table) for table in tables}
        )

    def history_of(self, readings: DataFrame) -> DataFrame:
        """Return the stored clean measurements for the elements in ``readings``."""
        return self._lookups[MEASUREMENTS].matching(readings.select("element_id"))

    def around(self, readings: DataFrame) -> ParsedTables:
        """Return parsed ``readings`` with only their referenced elements, tanks and inspections."""

        def load_table(table: DocumentTable) -> DataFrame:
            if table is MEASUREMENTS:
                return readings
            referencing_table, foreign_key = JOINS[table]
            return self._lookups[table].matching(
                tables.stored(referencing_table).select(foreign_key)
            )

        tables = ParsedTables(load_table)
        return tables
