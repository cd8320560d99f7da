"""Schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name and its columns with their SQL types."""

    name: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


@dataclass(frozen=True, eq=False)
class DocumentTable(Table):
    """A raw table whose first column is its key and whose last column is a JSON document.

    It can also be loaded from the CSV file ``<export_name>.csv``. ``export_spelling`` maps column
    names to CSV header names where they differ.
    """

    export_name: str
    join_keys: tuple[str, ...]
    export_spelling: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return next(iter(self.columns))

    @property
    def document(self) -> str:
        """The name of the JSON document column."""
        return list(self.columns)[-1]

    @property
    def file_name(self) -> str:
        """The table's file name in a CSV export."""
        return f"{self.export_name}.csv"

    def header_name(self, column: str) -> str:
        """Return the CSV header name for ``column``."""
        return self.export_spelling.get(column, column)


TANKS = DocumentTable(
    "tanks",
    {"tank_id": "BIGINT", "org_id": "BIGINT", "obj": "STRING"},
    export_name="tank",
    join_keys=("tank_id",),
)
ELEMENTS = DocumentTable(
    "tank_elements",
    {"element_id": "BIGINT", "tank_id": "BIGINT", "tag": "STRING", "obj": "STRING"},
    export_name="element",
    join_keys=("element_id", "tank_id"),
)
ACTIVITIES = DocumentTable(
    "activities",
    {"id": "BIGINT", "tank_id": "BIGINT", "obj_new": "STRING"},
    export_name="Activity",
    join_keys=("id", "tank_id"),
)
MEASUREMENTS = DocumentTable(
    "element_data",
    {"id": "BIGINT", "element_id": "BIGINT", "activity_id": "BIGINT", "obj": "STRING"},
    export_name="ElementData",
    join_keys=("element_id", "activity_id"),
    export_spelling={"activity_id": "Activity_id"},
)
RAW_TABLES = (TANKS, ELEMENTS, ACTIVITIES, MEASUREMENTS)

# Maps each dimension table in the feature joins to its referencing table and foreign key.
JOINS = {
    ELEMENTS: (MEASUREMENTS, "element_id"),
    ACTIVITIES: (MEASUREMENTS, "activity_id"),
    TANKS: (ELEMENTS, "tank_id"),
}

MEASUREMENT_UPDATES = Table(
    "element_data_updates", {**MEASUREMENTS.columns, "exported_at": "TIMESTAMP_NTZ"}
)
EXPORT_LINES = Table(
    "export_lines",
    {
        "export_id": "BIGINT",
        "file_name": "STRING",
        "line_no": "INT",
        "line_text": "STRING",
    },
)
