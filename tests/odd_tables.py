"""Small edge-case inspection tables. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from platewear.sources.schemas import EXPORT_LINES, MEASUREMENT_UPDATES, RAW_TABLES

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
_COLUMNS = {
    **{table.name: table.columns for table in (*RAW_TABLES, MEASUREMENT_UPDATES)},
    EXPORT_LINES.name: {"line_id": "BIGINT", **EXPORT_LINES.columns},
}

INVALID_DOCUMENTS = [
    None,
    "",
    " \t",
    '""',
    "null",
    '{"d": 3, "delta": 3, "loadBlocks": [{"H_max_j": 1}, {"H_',
    "{'d': 3, 'delta': 3}",
    '{"d": 3, "delta": three}',
    '[{"d": 3, "delta": 3, "createdAt": "2020-01-01"}]',
    json.dumps('{"d": 3, "delta": 3, "createdAt": "2020-01-01"}'),
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "nan",
    "Wall",
    "wall ",
    'a,"b"',
    '""',
    "x\\",
    "é",
    "é",
    "🛢",
    "${x}'",
]


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows using the named table's schema."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in _COLUMNS[name].items()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all tables as Parquet and return the directory path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in _COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def document(**fields) -> str:
    """Serialize the fields as a JSON object."""
    return json.dumps(fields, ensure_ascii=False)


def make_reading(
    reading_id: int, element_id: int | None, created_at: str | None, delta, **fields
) -> tuple:
    """Build a row for the measurement table."""
    return (
        reading_id,
        element_id,
        None,
        document(createdAt=created_at, delta=delta, **fields),
    )


def _make_tanks() -> list[tuple]:
    detailed_doc = document(
        name="Tank «one»",
        d=" 12.5 ",
        yearStart=1987.0,
        beltQuantity="8",
        tankType="vertical",
        tankFluid="brine",
        fluidCorr="high",
        maxWallT=4e1,
        tank_id="old-7",
        loadBlocks=[
            {"H_max_j": "9", "load_cycle_quantity": 2},
            5,
            None,
            {},
            {"H_min_j": 1.5},
        ],
        soilLayers=[
            {"soilType": "peat", "baseSoilT": -2, "d": 1, "lab": {"ph": 6.5}},
            "peat",
            {},
        ],
        installData={"rejDintK": "0.5", "rejFound": "1,5"},
        diagnosticData={
            "minDeltaWall1": 7,
            "minDeltaWall13": 1,
            "minDeltaBottom": "9.5",
        },
        site={
            "grid": {"x": 1, "X": "upper", "deep": {"er": [[1, [2]], {"z": None}]}},
            "none": {},
        },
    )
    wrong_types_doc = document(
        d="7,5",
        yearStart=1987.5,
        beltQuantity=3e9,
        tankType=12,
        tankFluid=True,
        fluidCorr="",
        maxWallT="NaN",
        loadBlocks={"H_max_j": 3},
        soilLayers='[{"soilType": "peat"}]',
        installData=[1, 2],
        diagnosticData="lost",
    )
    minimal_doc = document(
        d=30,
        yearStart=2030,
        tankType="vertical",
        tankFluid="brine",
        soilLayers=[],
        loadBlocks=[],
    )
    rows = [
        (1, 10, detailed_doc),
        (1, 10, detailed_doc),
        (2, None, wrong_types_doc),
        (3, 10, minimal_doc),
    ]
    return rows + [(10 + n, 11, text) for n, text in enumerate(INVALID_DOCUMENTS)]


def _make_elements() -> list[tuple]:
    rows = [
        (1, 1, "gauge", document(rPart="wall", rSubpart="belt_1", tag="inner")),
        (2, 1, None, document(rPart="bottom", rSubpart=4, weldType=None)),
        (3, 2, "", document(rPart="roof", controlType="eddy")),
        (4, None, "nan", document(rPart="wall")),
        (5, 99, "lost tank", document(rPart="wall")),
        (7, 98, "flat", document(rPart="roof")),
        (6, 3, "twin", document(rPart="wall", rSubpart="belt_13")),
    ]
    rows += [
        (10 + n, 1 + n % 3, text, document(rPart=text))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(30 + n, 10 + n, "t", text) for n, text in enumerate(INVALID_DOCUMENTS)]
    return rows + [rows[1], rows[1]]


def _make_activities() -> list[tuple]:
    texts = [*EDGE_CASE_TEXTS, "two\nlines\tand a tab", 'long "quoted", ' * 2000]
    rows = [
        (
            n,
            [1, 2, None][n % 3],
            document(description=text, activityType=f"type{n % 2}", id="a"),
        )
        for n, text in enumerate(texts)
    ]
    rows.append(
        (20, 1, json.dumps({"description": "indented", "sheets": []}, indent=1))
    )
    rows += [(30 + n, 1, text) for n, text in enumerate(INVALID_DOCUMENTS)]
    return rows + [rows[2]]


def _make_measurements() -> list[tuple]:
    rng = random.Random(7)
    formats = [
        "%Y-%m-%dT%H:%M:%SZ",
        "%Y-%m-%dT%H:%M:%S.%f789+03:00",
        "%Y-%m-%dT%H:%M:%S-0430",
    ]
    formats += ["%Y-%m-%d %H:%M:%S+00:00", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d", "%d.%m.%Y"]
    element_ids = (
        [1] * 14 + [None] * 3 + [2, 2, 2, 3, 4, 5, 6, 6, 77, *range(10, 22), 30, 35]
    )
    rows = []
    for reading_id in range(1, 241):
        time = datetime(1999, 12, 1) + timedelta(hours=rng.randrange(60) * 271)
        element_id = rng.choice(element_ids)
        thickness = (
            5.0
            if element_id in (4, 5)
            else round(12 - time.year % 1999 + rng.random(), 2)
        )
        delta = rng.choice(
            [thickness] * 14 + [str(thickness), None, None, "n/a", 0, -1.5, 150]
        )
        defect = rng.choice(
            [{}, {}, {}, {"H": 0, "L": 2}, {"H": "0.5", "L": 2, "W": 3}, {"L": 1}]
        )
        payload = document(
            delta=delta,
            createdAt=time.strftime(rng.choice(formats)),
            repair=rng.choice([True, False, "true", "yes", None]),
            defectKind=rng.choice(["pit", "", None]),
            calibration={"delta": 1},
            **defect,
        )
        rows.append(
            (
                reading_id,
                element_id,
                rng.choice([None, 0, 1, 2, 5, 12, 13, 30, 88]),
                payload,
            )
        )
    rows += [make_reading(300 + n, 5, f"200{n}-03-04", 5.0) for n in range(7)]
    rows += [make_reading(320 + n, 7, f"{2000 + n}-03-04", 6.0) for n in range(11)]
    rows += [
        make_reading(-1, 2, "2020-03-08T02:30:00", 9.0),
        make_reading(-2, 2, "2020-03-09T02:00:00", 8.0),
    ]
    rows += [(400 + n, 1, 1, text) for n, text in enumerate(INVALID_DOCUMENTS)]
    return rows + rows[:6] + [make_reading(500, 1, "2000-06-01T00:00:00Z", 11.0)] * 40


def _make_updates() -> list[tuple]:
    def week_start(offset: int) -> datetime:
        return datetime(2026, 1, 5) + timedelta(weeks=offset)

    rows = [
        (*make_reading(300, 6, "2001-01-01", 4.0), week_start(2)),
        (*make_reading(300, 2, "2001-01-01", 4.5), week_start(1)),
        (*make_reading(301, 5, "2001-03-04", -1), week_start(1)),
        (302, 5, None, '{"delta": 4', week_start(3)),
        (*make_reading(-1, None, "2020-01-01", 3.0), week_start(3)),
        (*make_reading(400, 1, "1999-01-01", 13.0), week_start(4)),
        (*make_reading(900, 3, "2026-01-01", None), week_start(4)),
        (*make_reading(900, 3, "2026-01-01", 2.0), week_start(5)),
        (901, None, None, None, week_start(5)),
    ]
    return rows + rows[:2]


def format_csv_line(cells: tuple) -> str:
    """Format a CSV record, quoting all strings and replacing newlines with spaces."""

    def format_cell(cell) -> str:
        if isinstance(cell, str):
            return '"' + cell.replace('"', '""').replace("\n", " ") + '"'
        return "" if cell is None else str(cell)

    return ",".join(map(format_cell, cells))


def _make_export_lines(tables: dict[str, list[tuple]]) -> list[tuple]:
    payload = format_csv_line([document(delta=6, createdAt="2030-01-01T00:00:00Z")])
    keys = [
        "1.0",
        " 001 ",
        "+1",
        "0.1e1",
        '"1"',
        "1.5",
        "n/a",
        "9223372036854775808",
        "1e-400",
        "",
    ]
    malformed = [
        "",
        "-- page 2 --",
        '1,2,"cut',
        '1,2,a"b',
        '1,2,"a"b',
        "1,2",
        "1,2,3,4,5",
        '1, "2",3',
    ]
    files = {
        (2, "notes.csv"): ["n,﻿x,", "1,1e999,", " 2 ,2,", "3"],
        (3, "bad.csv"): ['"', "1"],
    }
    for table in RAW_TABLES:
        header = ",".join(map(table.header_name, table.columns))
        lines = [format_csv_line(row) for row in tables[table.name]]
        files[1, table.file_name] = [header, *lines[::2], *malformed]
        files[2, table.file_name] = ["﻿" + header, *lines[1::2]]
        files[3, table.file_name] = [header]
    files[2, "ElementData.csv"] += [
        f"{700 + n},{key},{key},{payload}" for n, key in enumerate(keys)
    ]
    files[2, "ElementData.csv"].append(f"junk,1,1,{payload}")
    rows = [
        (*file_key, line_number, line)
        for file_key, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def make_all_tables() -> dict[str, list[tuple]]:
    """Return the rows of every table, keyed by table name."""
    tables = {
        "tanks": _make_tanks(),
        "tank_elements": _make_elements(),
        "activities": _make_activities(),
        "element_data": _make_measurements(),
    }
    return {
        **tables,
        "element_data_updates": _make_updates(),
        "export_lines": _make_export_lines(tables),
    }
