"""Tests for file I/O: CSV, export folders, cached stages and the shared folder."""

import csv
import logging
from pathlib import Path
from types import SimpleNamespace

import pytest

from platewear import workspace
from platewear.features import columns
from platewear.features.tables import full_table
from platewear.plans import documents, exports, feature_tables, wear
from platewear.session import session_settings
from platewear.sources.csv_files import read_csv, write_csv
from platewear.sources.exports import read_export_lines
from platewear.sources.schemas import MEASUREMENTS, RAW_TABLES, TANKS
from platewear.sources.stages import Stages
from platewear.sources.tables import (
    MULTI_LINE_SETTING,
    REJECTS_SETTING,
    RawTables,
    compute_raw_fingerprint,
    read_table,
)
from tests import odd_tables
from tests.building import table
from tests.comparing import assert_same_rows, records


def read_csv_records(folder: Path) -> list[dict]:
    """Read the records of a CSV folder without Spark, in file name order."""
    rows = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_write_csv_preserves_strings_and_overwrites_previous_output(spark, tmp_path):
    texts = ['"', '"""', '\\"', " a\n\n b ", "\t", "#", "null", "\\N", 'a\\",']
    texts += odd_tables.EDGE_CASE_TEXTS
    df = table(
        spark, "t STRING, n INT, u STRING", [(t, n, t) for n, t in enumerate(texts)]
    )
    write_csv(df, str(tmp_path))
    write_csv(df, str(tmp_path))
    assert sorted((int(row["n"]), row["u"]) for row in read_csv_records(tmp_path)) == [
        *enumerate(texts)
    ]
    reloaded_df = read_csv(spark, str(tmp_path), df.schema).select("n", "t", "u")
    assert records(reloaded_df) == [
        (n, t or None, t or None) for n, t in enumerate(texts)
    ]


def test_csv_types_can_be_inferred(spark, tmp_path):
    (tmp_path / "any.csv").write_text('n,x,doc\n1,2,"{""a"": 1}"\n2,2.5,\n')
    df = read_csv(spark, str(tmp_path), infer_types=True)
    assert df.dtypes == [("n", "int"), ("x", "double"), ("doc", "string")]
    assert records(df) == [(1, 2, '{"a": 1}'), (2, 2.5, None)]


def test_raw_tables_from_csv_match_parquet(spark, odd_dir, tmp_path):
    for source in RAW_TABLES:
        with (tmp_path / source.file_name).open(
            "w", newline="", encoding="utf-8"
        ) as file:
            header = map(source.header_name, source.columns)
            csv.writer(file).writerows(
                [header, *odd_tables.make_all_tables()[source.name]]
            )
    output_cols = ["id", "delta", "diameter", "r_part", "activity_description"]
    from_csv, from_parquet = (
        RawTables.read(spark, folder) for folder in (str(tmp_path), odd_dir)
    )
    with session_settings(spark, {MULTI_LINE_SETTING: "true"}):
        assert_same_rows(
            full_table(from_csv, output_cols), full_table(from_parquet, output_cols)
        )


def test_csv_is_read_in_parallel_and_only_malformed_lines_are_skipped(spark, tmp_path):
    valid = [f'"{{""delta"": {n}}}",{n},7,,extra' for n in range(2000)]
    # These lines are intentionally malformed.
    malformed = ['"{""delta"": 1', "", "a,1,2,3,4,5"]
    lines = [
        "\ufeffobj,id,element_id,Activity_id,note",
        *valid[:2],
        *malformed,
        *valid[2:],
    ]
    (tmp_path / "ElementData.csv").write_text("\r\n".join(lines), encoding="utf-8")
    settings = {
        "spark.sql.files.maxPartitionBytes": "8192",
        REJECTS_SETTING: str(tmp_path),
    }
    with session_settings(spark, settings):
        df = read_table(spark, str(tmp_path), MEASUREMENTS)
    assert len(df.inputFiles()) > 5
    assert records(df) == [(n, 7, None, f'{{"delta": {n}}}') for n in range(2000)]
    skipped = spark.read.parquet(f"{tmp_path}/skipped_lines/ElementData")
    assert records(skipped) == sorted(zip(malformed))


def test_missing_column_raises_error(spark, tmp_path):
    table(spark, "tank_id INT, obj STRING", [(1, "{}")]).write.parquet(
        f"{tmp_path}/tanks.parquet"
    )
    with pytest.raises(ValueError, match="org_id"):
        read_table(spark, str(tmp_path), TANKS)


@pytest.fixture(scope="module")
def export_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("all exports")
    for _, export_id, file_name, _, line in odd_tables.make_all_tables()[
        "export_lines"
    ]:
        (folder / str(export_id)).mkdir(exist_ok=True)
        with (folder / str(export_id) / file_name).open("a", encoding="utf-8") as file:
            file.write(line + "\n")
    return str(folder)


def test_line_numbers_continue_across_file_splits(spark, odd_dir, export_folder):
    def read_numbered_lines(folder: str) -> list[tuple]:
        lines = read_export_lines(spark, folder).filter("line_no > 1")
        export_id_expr = "substring_index(string(export_id), '/', -1)"
        return records(
            lines.selectExpr(export_id_expr, "file_name", "line_no", "line_text")
        )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert read_numbered_lines(export_folder) == read_numbered_lines(odd_dir)


def test_features_from_export_folders_match_archived_lines(
    spark, odd_dir, export_folder
):
    assert_same_rows(
        exports.csv_exports_to_features(spark, export_folder),
        exports.csv_exports_to_features(spark, odd_dir),
    )


def test_each_table_reads_only_its_own_export_files(spark, export_folder, tmp_path):
    input_files = read_export_lines(spark, export_folder, "tank.csv").inputFiles()
    assert [Path(path).name for path in input_files] == ["tank.csv"] * 3
    count = exports.csv_exports_to_compact(
        spark, f"{export_folder}/1", str(tmp_path)
    ).count()
    assert len(read_csv_records(tmp_path / "compact_csv")) == count > 0
    skipped = (
        spark.read.parquet(f"{tmp_path}/skipped_lines/*").groupBy("file_name").count()
    )
    assert records(skipped) == sorted((source.file_name, 8) for source in RAW_TABLES)


def test_every_line_is_accepted_or_rejected(spark, odd_dir, tmp_path):
    accepted_count = exports.csv_scan_tolerant(spark, odd_dir, str(tmp_path)).count()
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_lines")
    known_files = {source.file_name for source in RAW_TABLES}
    lines = odd_tables.make_all_tables()["export_lines"]
    total = sum(
        file_name in known_files and line_no > 1
        for _, _, file_name, line_no, _ in lines
    )
    assert accepted_count + rejected_df.count() == total
    assert rejected_df.filter("line_text = '' AND export_id = 1").count() == 4


def test_processed_table_output_is_complete_and_sorted(
    spark, odd_dir, tmp_path, many_slices, caplog
):
    with caplog.at_level(logging.INFO, "platewear"):
        count = feature_tables.feature_table_full(spark, odd_dir, str(tmp_path)).count()
    rows = read_csv_records(tmp_path / "processed_csv")
    sort_keys = [
        (float(row["element_id"] or "inf"), int(row["days_since_epoch"]))
        for row in rows
    ]
    assert (len(rows), tuple(rows[0])) == (count, columns.FULL_TABLE_COLUMNS)
    assert sort_keys == sorted(sort_keys)
    assert f"{count} rows and 67 columns" in caplog.text
    assert "'tanks': 14" in caplog.text


def test_history_is_globally_sorted_across_part_files(
    spark, odd_dir, tmp_path, many_slices
):
    count = wear.sort_history(spark, odd_dir, str(tmp_path)).count()
    folder = tmp_path / "history_csv"
    assert len(list(folder.glob("*.csv"))) > 1
    assert [int(row["row_no"]) for row in read_csv_records(folder)] == list(
        range(1, count + 1)
    )


def test_job_preserves_unrelated_files_in_output_folder(spark, odd_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    exports.csv_round_trip(spark, odd_dir, str(tmp_path))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "activities_csv",
        "notes.txt",
    ]


def test_flattened_tables_keep_values_aligned_with_source_rows(
    spark, odd_dir, tmp_path
):
    documents.normalize_tables(spark, odd_dir, str(tmp_path))
    tanks = {
        row["tank_id"]: row
        for row in read_csv_records(tmp_path / "normalized" / "tank_flat")
    }
    assert [tanks[key]["d"] for key in ("1", "2", "3", "10")] == [
        " 12.5 ",
        "7,5",
        "30",
        "",
    ]
    assert tanks["1"]["tank_id_json"] == "old-7"
    assert (tanks["1"]["site.grid.x"], tanks["1"]["site.grid.X"]) == ("1", "upper")
    assert (tanks["3"]["loadBlocks"], "soilLayers" in tanks["1"]) == ("[]", False)
    layer = read_csv_records(tmp_path / "normalized" / "tank_soilLayers")[0]
    assert (layer["d"], layer["d_json"], layer["lab.ph"]) == ("12.5", "1", "6.5")
    assert len(read_csv_records(tmp_path / "normalized" / "malformed_documents")) == 12

    no_layers_dir = odd_tables.write_tables(
        tmp_path / "data", tanks=[(1, 1, '{"a.b": 1, "a": {"b": 2}}')]
    )
    assert "tank_soilLayers" not in str(
        documents.normalize_tables(spark, no_layers_dir, str(tmp_path)).collect()
    )
    assert read_csv_records(tmp_path / "normalized" / "tank_soilLayers") == []
    assert read_csv_records(tmp_path / "normalized" / "tank_flat")[0]["a.b"] == "1"


def test_stage_is_rebuilt_when_input_or_settings_change(spark, tmp_path):
    def run_stage(row_count: int, folder: Path, *settings) -> int:
        stages = Stages(
            spark, str(tmp_path), compute_raw_fingerprint(spark, str(folder), *settings)
        )
        return stages.load_or_build("stage", lambda: spark.range(row_count)).count()

    first, second = (
        Path(odd_tables.write_tables(tmp_path / name)) for name in ("first", "second")
    )
    assert [
        run_stage(1, first),
        run_stage(2, first),
        run_stage(3, second),
        run_stage(4, second, True),
    ] == [1, 1, 3, 4]
    odd_tables.write_tables(second, tanks=[(1, 1, "{}")])
    assert run_stage(5, second, True) == 5


def test_only_completed_stages_are_reused(spark, tmp_path):
    stages = Stages(spark, str(tmp_path))
    spark.range(3).write.parquet(stages.path("half"))
    with pytest.raises(FileNotFoundError):
        stages.load("half")
    assert stages.load_or_build("half", lambda: spark.range(5)).count() == 5
    assert stages.load_or_build("half", lambda: pytest.fail("built again")).count() == 5


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    stub = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert workspace.output_path(stub, None, "out").startswith(
        "hdfs:///shared/platewear/"
    )
