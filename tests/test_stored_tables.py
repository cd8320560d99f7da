"""Tests for upserts and incremental updates to stored tables, including failure recovery."""

from datetime import datetime

import pytest

from platewear.features import updates
from platewear.plans import updates as jobs
from platewear.plans import updates_sql
from platewear.sources import files, keyed_table
from platewear.sources.keyed_table import KeyedTable
from platewear.sources.schemas import MEASUREMENT_UPDATES, MEASUREMENTS
from platewear.sources.tables import read_table
from tests.building import table
from tests.comparing import assert_same_rows, records, run_sql
from tests.odd_tables import make_reading, write_tables


def test_upserts_and_deletes_persist_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "UPSERTS_PER_SNAPSHOT", 3)

    def make_df(*pairs):
        return table(spark, "k INT, v STRING", pairs)

    target = KeyedTable(spark, str(tmp_path), ["k"], make_df().schema)
    assert records(target.read()) == []
    target.create(make_df((1, "a"), (2, "b"), (3, "c")))
    target.upsert(make_df((1, None), (4, "d")), removed_keys=make_df((2, None)))
    target.upsert(make_df((4, "e")), removed_keys=make_df((1, None)))
    assert records(target.read()) == [(3, "c"), (4, "e")]
    target.upsert(make_df((2, "back")))
    assert (tmp_path / "snapshots" / "version=3").exists()
    target.upsert(make_df((3, "f")), version=3)
    target.upsert(make_df((3, "a replay")), version=3)
    assert records(target.read()) == [(2, "back"), (3, "f"), (4, "e")]
    with pytest.raises(FileExistsError):
        target.create(make_df())


def test_merge_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    target = KeyedTable(spark, str(tmp_path), ["id"])
    target.create(
        updates.build_initial_measurements(read_table(spark, odd_dir, MEASUREMENTS))
    )
    updates_df = read_table(spark, odd_dir, MEASUREMENT_UPDATES)
    for predicate in (
        "exported_at > '2026-02-05'",
        "exported_at > '2026-01-15'",
        "true",
        "true",
    ):
        updates.merge_updates(target, updates_df.filter(predicate))
    assert_same_rows(target.read(), run_sql(updates_sql.MERGED_MEASUREMENTS, odd_dir))


def test_interrupted_refresh_leaves_table_unchanged_and_completes_on_rerun(
    spark, odd_dir, tmp_path, monkeypatch
):
    mark_finished = files.mark_finished

    def fail_before_commit(session, folder):
        if "/changes/" in folder:
            raise InterruptedError
        mark_finished(session, folder)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(files, "mark_finished", fail_before_commit)
        jobs.refresh_feature_table(spark, odd_dir, str(tmp_path))
    original_df = KeyedTable(spark, f"{tmp_path}/features", ["id"]).read()
    assert len(original_df.columns) == 68
    assert records(original_df.filter("id IN (301, 900)").select("id")) == [(301,)]

    expected = run_sql(updates_sql.REFRESHED_FEATURE_TABLE, odd_dir)
    for _ in range(2):
        assert_same_rows(
            jobs.refresh_feature_table(spark, odd_dir, str(tmp_path)), expected
        )
    rewritten = (
        spark.read.parquet(f"{tmp_path}/features/changes")
        .select("element_id")
        .distinct()
    )
    assert records(rewritten) == [(1,), (2,), (3,), (5,), (6,), (None,)]


@pytest.mark.parametrize(("order", "is_stopped"), [((1, 2), False), ((2, 1), True)])
def test_incremental_feature_refresh_is_independent_of_export_order(
    spark, tmp_path, monkeypatch, order, is_stopped
):
    initial_rows = [
        make_reading(1, 9, "2020-01-01", 10.0),
        make_reading(2, 9, "2020-01-11", 9.0),
    ]
    exports = {
        1: [
            make_reading(2, 9, "2020-01-11", 8.5),
            make_reading(3, 9, "2020-01-21", 1.0),
        ],
        2: [
            make_reading(3, 9, "2020-01-21", 8.0),
            make_reading(4, 9, "2020-01-31", 7.0),
        ],
    }

    def refresh(week: int):
        update_rows = [(*row, datetime(2026, 1, 7 * week)) for row in exports[week]]
        folder = write_tables(
            tmp_path / str(week),
            element_data=initial_rows,
            element_data_updates=update_rows,
        )
        return jobs.refresh_feature_table(spark, folder, str(tmp_path))

    if is_stopped:
        with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
            patched.setattr(updates, "refresh_features", lambda *_: 1 / 0)
            refresh(order[0])
    else:
        refresh(order[0])
    assert records(
        refresh(order[1]).select("id", "delta", "prev_delta", "measurement_count")
    ) == [
        (1, 10, None, 0),
        (2, 8.5, 10, 1),
        (3, 8, 8.5, 2),
        (4, 7, 8, 3),
    ]
