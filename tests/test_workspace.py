"""Test that disk space used by intermediate results is released."""

import math
import time
from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse

from platewear.learning import training
from platewear.learning.layout import FeatureLayout
from platewear.workspace import (
    RollingCheckpoint,
    materialize,
    materialize_by_column,
    get_shared_folder,
)


def test_rolling_checkpoint_retains_only_latest_version(spark):
    initial_df = materialize(spark.range(100))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    initial_paths = set(checkpoint_dir.iterdir())
    state_df = initial_df
    with RollingCheckpoint() as checkpoint:
        for _ in range(3):
            state_df = checkpoint.advance(
                state_df.selectExpr("id div 2 AS id").distinct()
            )
            assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
        assert state_df.count() == 13
    assert not set(checkpoint_dir.iterdir()) - initial_paths
    assert initial_df.count() == 100


def test_columnar_materialization_is_compact_and_leaves_no_shuffle_files(spark):
    disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    storage_dirs = [
        urlparse(get_shared_folder(spark)).path,
        *disk_manager.localDirsString(),
    ]

    def list_files() -> set[Path]:
        return {
            path
            for root in storage_dirs
            for path in Path(root).rglob("*")
            if path.is_file()
        }

    def get_added_bytes() -> float:
        with suppress(FileNotFoundError):
            return sum(path.stat().st_size for path in list_files() - initial_files)
        return math.inf

    columns = [f"double(pmod(hash(id, {n}), 4)) AS c{n}" for n in range(40)]
    df = spark.range(50_000).selectExpr(*columns).repartition(4)
    initial_files = list_files()
    materialized_df = materialize_by_column(df)
    deadline = time.monotonic() + 10
    while get_added_bytes() > 1_000_000 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert get_added_bytes() <= 1_000_000
    assert materialized_df.groupBy().sum().first() == df.groupBy().sum().first()


def test_large_training_set_is_stored_compactly_and_preserves_partitioning(
    spark, monkeypatch
):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    df = spark.range(30_000).selectExpr("id", "int(id % 5) AS fold", "id % 7 AS y")
    features_expr = (
        f"array({', '.join(f'pmod(hash(id, {n}), 9) / 7' for n in range(30))})"
    )

    def materialize_training_set() -> tuple[list, int]:
        initial_files = set(shared_dir.rglob("part-*"))
        training_set = training.TrainingSet(
            df, "id", "y", features_expr, FeatureLayout(30), partitions=7
        )
        size = sum(
            path.stat().st_size
            for path in set(shared_dir.rglob("part-*")) - initial_files
        )
        return training_set.rows.selectExpr("spark_partition_id()", "*").collect(), size

    baseline_rows, baseline_size = materialize_training_set()
    monkeypatch.setattr(training, "_WAVE_BYTES_PER_CORE", 1)
    batched_rows, batched_size = materialize_training_set()
    assert batched_rows == baseline_rows
    assert batched_size < baseline_size / 3
