"""Test that streams resume after an interruption without losing or duplicating input."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from platewear.features.parsing import parse_clean_measurements
from platewear.learning import models
from platewear.plans import (
    feature_tables_sql,
    modelling,
    streams,
    streams_sql,
    wear_sql,
)
from platewear.sources import files
from platewear.sources.keyed_table import AppendTable
from platewear.sources.schemas import ELEMENTS, JOINS, MEASUREMENTS, RAW_TABLES, TANKS
from platewear.sources.tables import RawTables
from platewear.streaming import enrichment
from platewear.streaming.arrivals import backfill, deduplicate_stream
from platewear.streaming.static import StaticTables
from tests import odd_tables
from tests.building import table
from tests.comparing import assert_same_rows, records, run_sql
from tests.odd_tables import make_reading


def write_stream_input(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        odd_tables.make_arrow_table(table_name, rows),
        table_dir / f"{file_index}.parquet",
    )


@pytest.mark.parametrize(
    ("job", "definition", "written_before_the_stop"),
    [
        (streams.stream_element_stats, wear_sql.ELEMENT_STATS, True),
        (streams.stream_monthly_thickness, streams_sql.MONTHLY_THICKNESS, True),
        (streams.stream_ingest_measurements, streams_sql.INGESTED_MEASUREMENTS, False),
    ],
    ids=["statistics", "months", "ingestion"],
)
def test_batch_replay_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch, job, definition, written_before_the_stop
):
    tables = odd_tables.make_all_tables()
    data_dir = tmp_path / "data"
    output = str(tmp_path / "output")
    write_stream_input(data_dir, "tank_elements", tables["tank_elements"])
    write_stream_input(data_dir, "element_data", tables["element_data"][1::2])
    job(spark, str(data_dir), output)

    mark_finished = files.mark_finished

    def interrupt_commit(session, folder):
        if written_before_the_stop:
            mark_finished(session, folder)
        raise InterruptedError

    write_stream_input(data_dir, "element_data", tables["element_data"][::2])
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(files, "mark_finished", interrupt_commit)
        job(spark, str(data_dir), output)
    assert_same_rows(job(spark, str(data_dir), output), run_sql(definition, odd_dir))


def test_late_reading_updates_only_next_reading(spark, tmp_path):
    data_dir = tmp_path / "data"
    output = str(tmp_path / "output")
    on_time_rows = [
        make_reading(day, 1, f"2020-01-{day}", 50.0 - day) for day in (10, 12, 20, 22)
    ]
    write_stream_input(data_dir, "element_data", on_time_rows)
    streams.stream_corrosion_history(spark, str(data_dir), output)
    write_stream_input(
        data_dir,
        "element_data",
        [make_reading(99, 1, "2020-01-16", 36.0), on_time_rows[3]],
    )
    wear_df = streams.stream_corrosion_history(spark, str(data_dir), output)
    expected_rates = {10: None, 12: -1.0, 99: -0.5, 20: -1.5, 22: -1.0}
    assert records(wear_df.select("id", "corrosion_rate")) == sorted(
        expected_rates.items()
    )
    changes_df = spark.read.parquet(f"{output}/wear/table/changes/version=1")
    assert records(changes_df.select("id")) == [(20,), (99,)]


def test_single_element_batch_reads_only_its_bucket(spark, tmp_path):
    data_dir = tmp_path / "data"
    output = str(tmp_path / "output")
    write_stream_input(
        data_dir,
        "element_data",
        [make_reading(n, n, "2020-01-01", 9.0) for n in range(40)],
    )
    streams.stream_corrosion_history(spark, str(data_dir), output)
    bucket_files = list(Path(output, "wear", "table").rglob("*.parquet"))
    other_files = [
        path
        for path in bucket_files
        if 7 not in pq.read_table(path)["element_id"].to_pylist()
    ]
    for path in other_files:
        path.write_text("spoiled on purpose, so that reading it fails")
    write_stream_input(
        data_dir, "element_data", [make_reading(99, 7, "2020-01-11", 8.0)]
    )
    input_stream = backfill(spark, str(data_dir), MEASUREMENTS, f"{output}/wear")
    enrichment.track_wear(input_stream, f"{output}/wear").start(
        availableNow=True
    ).awaitTermination()
    changes_df = spark.read.parquet(f"{output}/wear/table/changes/version=1")
    assert len(other_files) == len(bucket_files) - 1 > 10
    assert records(changes_df.select("id", "corrosion_rate")) == [(99, -0.1)]


def test_static_tables_are_parsed_once_and_filtered_per_batch(spark, tmp_path):
    data_dir = odd_tables.write_tables(tmp_path, **odd_tables.make_all_tables())
    static_tables = StaticTables(spark, RawTables.read(spark, data_dir), JOINS)
    odd_tables.write_tables(tmp_path)
    batch_df = table(spark, MEASUREMENTS.ddl, [make_reading(1, 3, "2020-01-01", 5.0)])
    filtered_tables = static_tables.around(parse_clean_measurements(batch_df))
    assert records(filtered_tables.stored(ELEMENTS).select("element_id", "r_part")) == [
        (3, "roof")
    ]
    assert records(filtered_tables.stored(TANKS).select("tank_id", "tankType")) == [
        (2, "12")
    ]


def test_partitions_are_deduplicated_before_shuffle(spark, monkeypatch):
    df = spark.range(9000, numPartitions=3).selectExpr(
        "IF(id % 3000 = 0, id, -1) AS id"
    )
    monkeypatch.setattr(type(df), "dropDuplicates", lambda self, key: self)
    assert records(deduplicate_stream(df, "id")) == [(-1,)] * 3 + [
        (0,),
        (3000,),
        (6000,),
    ]


def test_rows_appended_to_single_file_are_ingested_on_next_run(spark, tmp_path):
    readings = [make_reading(1, 9, "2020-01-01", 9.0)] * 2 + [
        make_reading(2, 9, "2021-01-01", 6.0)
    ]
    for count in (1, 3, 3):
        data_dir = odd_tables.write_tables(
            tmp_path / "data", element_data=readings[:count]
        )
        stats_df = streams.stream_element_stats(spark, data_dir, str(tmp_path))
        assert stats_df.first().measurement_count == count


def test_each_id_is_accepted_or_quarantined_exactly_once(spark, odd_dir, tmp_path):
    accepted_df = streams.stream_ingest_measurements(spark, odd_dir, str(tmp_path))
    quarantine_df = AppendTable(spark, f"{tmp_path}/ingested/quarantine").read()
    expected_ids = sorted(
        {row[:1] for row in odd_tables.make_all_tables()["element_data"]}
    )
    assert (
        records(accepted_df.select("id").union(quarantine_df.select("id")))
        == expected_ids
    )
    assert records(quarantine_df.select("reason").distinct()) == [
        ("bad_time",),
        ("not_positive",),
    ]


def test_load_log_matches_loaded_tables(spark, odd_dir, tmp_path):
    load_log = streams.stream_csv_exports(spark, odd_dir, str(tmp_path)).toPandas()
    for source in RAW_TABLES:
        loaded_df = AppendTable(
            spark, f"{tmp_path}/loaded_exports/{source.name}"
        ).read()
        assert loaded_df.dtypes == [
            (name, dtype.lower()) for name, dtype in source.columns.items()
        ]
        assert (
            loaded_df.count()
            == load_log.accepted_count[load_log.file_name == source.file_name].sum()
        )
    rejected_df = AppendTable(spark, f"{tmp_path}/loaded_exports/rejected_lines").read()
    assert rejected_df.count() == load_log.rejected_count.sum()


def test_streaming_predictions_match_batch_job(spark, odd_dir, tmp_path):
    model_dir = f"{tmp_path}/streamed_predictions/model"
    streamed_df = streams.stream_predict_missing(spark, odd_dir, str(tmp_path))
    batch_df = modelling.predict_missing(spark, odd_dir, model_dir=model_dir)
    assert streamed_df.where("prediction IS NOT NULL").count() > 20
    assert_same_rows(
        streamed_df.drop("created_at"),
        batch_df.select("id", "element_id", "prediction"),
    )


def test_each_measurement_version_is_scored_as_independent_upsert(
    spark, tmp_path, many_slices
):
    tables = odd_tables.make_all_tables()
    late_export = datetime(2026, 6, 1)
    new_dates = [
        (320, "2000-03-05"),
        (321, "2007-01-01"),
        (325, "2005-03-04"),
        (329, "2001-01-01"),
    ]
    tables["element_data_updates"] += [
        (*make_reading(n, 7, time, 5.5), late_export) for n, time in new_dates
    ]
    data_dir = odd_tables.write_tables(tmp_path / "data", **tables)
    model_dir = f"{tmp_path}/model"
    model = modelling.load_or_fit_model(spark, data_dir, None, model_dir)
    metrics = streams.stream_prediction_monitor(
        spark, data_dir, model_dir=model_dir
    ).collect()

    def build_features_sql(measurement_id: int, exported_at: datetime) -> str:
        upserted_sql = f"""SELECT * FROM element_data WHERE id <> {measurement_id} UNION ALL
            SELECT * EXCLUDE (exported_at) FROM element_data_updates
            WHERE id = {measurement_id} AND exported_at = '{exported_at}'"""
        prior_sql = feature_tables_sql.override_tables(
            feature_tables_sql.PRIOR_TABLE, element_data=upserted_sql
        )
        return f"""SELECT *, '{exported_at}' AS export FROM ({prior_sql})
            WHERE id = {measurement_id} AND delta > 0"""

    versions = {(row[0], row[-1]) for row in tables["element_data_updates"]}
    features = pa.concat_tables(
        run_sql(build_features_sql(*version), data_dir) for version in versions
    )
    scored = models.score(model, spark.createDataFrame(features)).toPandas()
    assert sum(row.version_count for row in metrics) == len(versions)
    for row in metrics:
        errors = (scored.prediction - scored.delta)[
            scored.export == str(row.exported_at)
        ]
        expected = [errors.mean(), errors.abs().mean(), np.sqrt((errors**2).mean())]
        assert row.scored_count == len(errors)
        assert row[3:6] == (
            pytest.approx(tuple(expected)) if len(errors) else (None,) * 3
        )
