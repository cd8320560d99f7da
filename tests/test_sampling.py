"""Tests for holdout splits, bootstrap sampling and synthetic row generation."""

import hashlib
import math

import numpy as np
import pytest

from platewear.operators import augmentation, sampling
from platewear.plans import augmentation as jobs
from platewear.sources.csv_files import read_csv
from tests.building import table
from tests.comparing import assert_same_rows, records

FEATURES = ["varied", "constant", "zero", "sparse", "kind"]


@pytest.fixture(scope="module")
def flat(spark):
    return spark.range(11_000).selectExpr(
        "id",
        "least(id div 10 % 10, 2) AS part",
        "IF(id % 11 = 0, NULL, 4D * (1 + least(id div 10 % 10, 2))) AS y",
        "int(id % 100) AS varied",
        "-50D AS constant",
        "0D AS zero",
        "IF(id % 2 = 0, NULL, 1D) AS sparse",
        "string(id % 3) AS kind",
    )


@pytest.mark.parametrize("labelled", [0, 1, 200, 201])
def test_holds_out_exactly_20_percent_by_lowest_hash(spark, labelled, monkeypatch):
    monkeypatch.setattr(sampling, "_PREFIX_STEP", 1)
    monkeypatch.setattr(sampling, "_MOST_COLLECTED", 3)
    df = spark.range(-5, labelled).selectExpr("id", "IF(id < 0, NULL, 1D) AS y")
    splits = dict(sampling.with_split(df, "id", "y").select("id", "split").collect())
    shuffled = sorted(
        range(labelled), key=lambda n: hashlib.md5(f"42:{n}".encode()).hexdigest()
    )
    assert splits == {
        **dict.fromkeys(range(-5, 0), "predict"),
        **dict.fromkeys(shuffled, "train"),
        **dict.fromkeys(shuffled[: math.ceil(labelled / 5)], "validation"),
    }


def test_bootstrap_samples_uniformly_with_replacement_regardless_of_partitioning(
    flat, many_slices
):
    sample_df = sampling.bootstrap(flat, "id")
    assert_same_rows(sample_df, sampling.bootstrap(flat.repartition(3, "kind"), "id"))
    pdf = sample_df.toPandas()
    assert sorted(pdf.draw_no) == list(range(1, 2201))
    assert (pdf.varied == pdf.id % 100).all()
    assert pdf.id.nunique() == pytest.approx(11_000 * (1 - math.exp(-0.2)), abs=60)
    assert np.bincount(pdf.id // 1100) == pytest.approx([220] * 10, abs=70)


def test_bootstrap_is_empty_for_fewer_than_five_rows(flat):
    assert records(sampling.bootstrap(flat.where("id < 4"), "id")) == []


@pytest.mark.parametrize(
    ("labels", "decision"),
    [
        ([float(n) for n in range(50)], (True, False, 0)),
        ([float(n) for n in range(100)], (False, False, 0)),
        ([2.0] * 54 + [None] * 60, (True, True, 10)),
        ([2.0], (True, False, 0)),
        ([], (True, False, 0)),
    ],
)
def test_augmentation_adds_rows_only_for_low_variance_labels(spark, labels, decision):
    plan = augmentation.plan_augmentation(
        table(spark, "y DOUBLE", zip(labels)), "y"
    ).first()
    assert (plan.stage_runs, plan.adds_rows, plan.synthetic_count) == decision


def test_synthetic_rows_have_expected_noise_scale(flat):
    result = augmentation.augmented(flat, "id", "y", FEATURES)
    original_df = result.where("draw_no = 0").drop("draw_no")
    assert records(original_df) == records(flat)
    synthetic = result.where("draw_no > 0").toPandas()
    mean = flat.selectExpr("avg(y)").first()[0]
    assert len(synthetic) == 2000
    assert (synthetic.id % 11 != 0).all()
    assert (synthetic.kind == (synthetic.id % 3).astype(str)).all()
    assert (synthetic["sparse"].isna() == (synthetic.id % 2 == 0)).all()
    assert synthetic.y.between(0.5 * mean, 2 * mean).all()
    noise = np.array(
        [
            (synthetic.y - mean) / (0.15 * mean),
            (synthetic.varied - synthetic.id % 100)
            / (0.05 * (synthetic.id % 100).std()),
            (synthetic.constant + 50) / (0.02 * 50),
            synthetic.zero / 0.1,
        ]
    )
    assert noise.mean(axis=1) == pytest.approx([0] * 4, abs=0.11)
    assert np.cov(noise) == pytest.approx(np.eye(4), abs=0.13)


def test_each_group_is_augmented_around_its_own_mean(flat, many_slices):
    pdf = augmentation.generate_synthetic_rows(
        flat, "id", "y", FEATURES, group="part"
    ).toPandas()
    for part, sample_size in {0: 200, 1: 200, 2: 1600}.items():
        group_pdf = pdf[pdf.part == part]
        assert sorted(group_pdf.draw_no) == list(range(1, sample_size + 1))
        assert ((group_pdf.id // 10 % 10).clip(upper=2) == part).all()
        assert group_pdf.y.mean() == pytest.approx(4 * (1 + part), rel=0.05)


def test_low_variance_tanks_get_planned_synthetic_row_count(spark, odd_dir):
    plan_df = jobs.augment_gate(spark, odd_dir).where("synthetic_count > 0")
    expected = records(plan_df.select("tank_id", "synthetic_count"))
    assert (
        records(jobs.augment_flat_tanks(spark, odd_dir).groupBy("tank_id").count())
        == expected
    )
    assert expected


def test_augmented_table_contains_bootstrap_sample_and_is_written_to_csv(
    spark, odd_dir, tmp_path
):
    augmented = jobs.augment_table(spark, odd_dir, str(tmp_path))
    columns = ["draw_no", "id", "element_id", "repair", "r_part"]
    sample_df = jobs.bootstrap_sample(spark, odd_dir)
    assert_same_rows(
        augmented.where("draw_no > 0").select(columns), sample_df.select(columns)
    )
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/augmented_csv", augmented.schema), augmented
    )
