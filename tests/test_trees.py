"""Test random forests and gradient boosting against a naive decision tree implementation."""

import gc
from dataclasses import replace
from functools import cache, partial, reduce
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from platewear.learning import (
    boosting,
    crowns,
    forest,
    partials,
    splits,
    subtrees,
    training,
    trees,
)
from platewear.learning.bins import NO_SPLIT, PADDING_CELL, WHOLE_CELL
from platewear.learning.joint_bins import JointBins
from platewear.learning.large_forest import LargeForestModel
from platewear.learning.layout import FeatureLayout
from tests.building import predictions, make_training_set

RANDOM = np.random.default_rng(2)
INPUTS = np.column_stack(
    [*RANDOM.integers(0, 12, (4, 1500)), RANDOM.random(1500) < 0.2, np.ones(1500)]
).astype(float)
SIGNAL = 3 * (INPUTS[:, 0] > 5) + 0.05 * INPUTS[:, 1] ** 2 + 2 * INPUTS[:, 4]
LABELS = SIGNAL + RANDOM.normal(0, 0.3, 1500)
FOLDS = np.arange(1500) % 5


@pytest.fixture(scope="module")
def rows(spark):
    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(training, "_MOST_ROWS_PER_PARTITION", 500)
        return make_training_set(spark, INPUTS, LABELS)


def predict_naive_tree(targets, weights, depth, min_split=2, min_leaf=1):
    """Return per-row predictions from a tree that evaluates every threshold of every feature."""
    result = np.zeros(len(targets))

    def squared_error(mask):
        mean = np.average(targets[mask], weights=weights[mask])
        return weights[mask] @ (targets[mask] - mean) ** 2

    def grow(mask, remaining_depth):
        result[mask] = np.average(targets[mask], weights=weights[mask])
        if not remaining_depth or weights[mask].sum() < min_split:
            return
        candidates = [
            (mask & (x <= threshold), mask & (x > threshold))
            for x in INPUTS.T
            for threshold in set(x)
        ]
        valid_splits = [
            pair
            for pair in candidates
            if min(weights[child].sum() for child in pair) >= min_leaf
        ]
        for child in min(
            valid_splits, key=lambda pair: sum(map(squared_error, pair)), default=()
        ):
            grow(child, remaining_depth - 1)

    grow(np.ones(len(targets), dtype=bool), depth)
    return result


def predict_naive_forest(config: crowns.ForestConfig):
    samples = crowns.draw_bootstrap_counts(
        np.arange(1500), np.arange(config.trees), config.seed
    )
    limits = (config.max_depth, config.min_split, config.min_leaf)
    train_mask = (FOLDS != config.held_out).astype(float)
    return np.mean(
        [
            predict_naive_tree(LABELS, counts * train_mask, *limits)
            for counts in samples
        ],
        axis=0,
    )


def test_bootstrap_counts_are_poisson_and_independent_across_trees():
    counts = crowns.draw_bootstrap_counts(np.arange(50_000), np.arange(4), seed=42)
    assert counts.mean(axis=1) == pytest.approx([1] * 4, abs=0.02)
    assert np.cov(counts) == pytest.approx(np.eye(4), abs=0.03)


@pytest.mark.parametrize("subtree_rows", [1, 300, 5000])
def test_forest_is_independent_of_subtree_row_threshold(
    rows, monkeypatch, subtree_rows
):
    monkeypatch.setattr(trees, "SUBTREE_ROWS", (subtree_rows, subtree_rows))
    params = {"trees": 3, "max_depth": 4, "min_split": 150, "min_leaf": 60}
    expected = predict_naive_forest(crowns.ForestConfig(**params))
    model = forest.fit_forest(rows, **params)
    assert predictions(model, rows) == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("subtree_rows", [500, 5000])
def test_held_out_rows_are_scored_without_leakage(rows, monkeypatch, subtree_rows):
    monkeypatch.setattr(trees, "SUBTREE_ROWS", (subtree_rows, subtree_rows))
    monkeypatch.setattr(crowns, "_MOST_NODES_PER_BATCH", 40)
    monkeypatch.setattr(crowns, "_MOST_CELLS_PER_TASK", 10)
    monkeypatch.setattr(subtrees, "_USES_GROWN_TOGETHER", 50)
    configs = [crowns.ForestConfig(3, 3, min_leaf=60, held_out=fold) for fold in (0, 3)]
    expected = [
        np.mean((predict_naive_forest(config) - LABELS)[FOLDS == config.held_out] ** 2)
        for config in configs
    ]
    assert forest.held_out_errors(rows, configs) == pytest.approx(expected, abs=1e-5)


def test_shallower_forests_reuse_deeper_trees_for_scoring(rows, monkeypatch):
    monkeypatch.setattr(trees, "SUBTREE_ROWS", (300, 300))
    configs = [
        crowns.ForestConfig(4, 1, 2, max_features="sqrt", held_out=1),
        crowns.ForestConfig(2, None, 20, max_features="log2", held_out=1),
        crowns.ForestConfig(3, 7, 2, max_features="sqrt", held_out=1),
        crowns.ForestConfig(2, 7, 5000, max_features="sqrt", held_out=1),
        crowns.ForestConfig(2, 7, 2, min_leaf=4, max_features="sqrt", held_out=1),
    ]
    standalone_preds = [
        predictions(forest.fit_forest(rows, **vars(config)), rows) for config in configs
    ]
    expected = [
        np.mean((preds - LABELS)[FOLDS == 1] ** 2) for preds in standalone_preds
    ]
    tree_counts = []

    def growth_below_spy(batch):
        tree_counts.extend(upper_trees.roots for upper_trees in batch.crowns)
        return subtrees.growth_below(batch)

    monkeypatch.setattr(forest, "growth_below", growth_below_spy)
    assert forest.held_out_errors(rows, configs) == pytest.approx(expected, rel=1e-7)
    assert sum(tree_counts) == 4 + 2
    monkeypatch.setattr(trees, "WAVE_BYTES_PER_CORE", 1)
    assert forest.held_out_errors(rows, configs) == pytest.approx(expected, rel=1e-7)


def test_deep_random_trees_are_independent_of_partitioning(spark, rows, monkeypatch):
    params = {"trees": 5, "max_depth": None, "min_split": 2, "max_features": "sqrt"}
    expected = predictions(
        forest.fit_forest(make_training_set(spark, INPUTS, LABELS), **params), rows
    )
    monkeypatch.setattr(trees, "SUBTREE_ROWS", (400, 400))
    assert (
        predictions(forest.fit_forest(rows, **params), rows).tolist()
        == expected.tolist()
    )
    assert LABELS.min() <= expected.min() <= expected.max() <= LABELS.max()
    assert np.std(expected - SIGNAL) < 0.4


def test_splits_consider_only_sampled_features(rows):
    def get_root_features(max_features):
        model = forest.fit_forest(
            rows, trees=40, max_depth=1, max_features=max_features
        ).arrays
        return set(
            rows.bins().input_of_cell[model["nodes"]["cell"][model["roots"]]].tolist()
        )

    assert get_root_features("all") <= {0, 1}
    assert {0, 1, 4} < get_root_features("sqrt") <= {0, 1, 2, 3, 4}


def test_forest_accuracy_is_comparable_to_mllib(rows):
    regressor = RandomForestRegressor(
        numTrees=10, maxDepth=6, featureSubsetStrategy="all", seed=1
    )
    mllib_preds = predictions(regressor.fit(rows.for_models()), rows)
    forest_preds = predictions(forest.fit_forest(rows, trees=10, max_depth=6), rows)
    assert np.std(forest_preds - SIGNAL) < 1.15 * np.std(mllib_preds - SIGNAL)


@pytest.mark.parametrize("subtree_rows", [400, 5000])
def test_forest_over_broadcast_limit_is_saved_and_scored_as_table(
    rows, monkeypatch, tmp_path, subtree_rows
):
    expected = predictions(forest.fit_forest(rows, trees=4), rows)
    monkeypatch.setattr(trees, "SUBTREE_ROWS", (subtree_rows, subtree_rows))
    monkeypatch.setattr(forest, "MOST_BROADCAST_BYTES", 100)
    forest.fit_forest(rows, trees=4).save(f"{tmp_path}/forest")
    loaded_model = LargeForestModel.load(f"{tmp_path}/forest")
    assert len(loaded_model.arrays["nodes"]) < 100
    assert predictions(loaded_model, rows) == pytest.approx(expected, abs=1e-12)


def test_shallow_trees_on_large_input_do_not_shuffle_rows(rows, monkeypatch):
    monkeypatch.setattr(trees, "SUBTREE_ROWS", (1400, 1400))
    (batch,) = crowns.grow_upper_trees(
        rows, rows.bins(), [crowns.ForestConfig(trees=20, max_depth=2)]
    )
    assert subtrees.growth_below(batch).source.count() == 0


@pytest.mark.parametrize("fit", [forest.fit_forest, boosting.fit_boosting])
def test_root_splits_use_all_partitions_even_for_small_input(rows, monkeypatch, fit):
    reduce_by_key = partials.reduce_by_key
    partition_counts = []

    def reduce_by_key_spy(histograms_df, **kwargs):
        partition_counts.append(
            histograms_df.selectExpr("spark_partition_id()").distinct().count()
        )
        return reduce_by_key(histograms_df, **kwargs)

    monkeypatch.setattr(partials, "reduce_by_key", reduce_by_key_spy)
    fit(rows, trees=1, max_depth=1)
    assert partition_counts == [rows.partitions] == [3]


@pytest.fixture
def shuffles_on_disk(spark, monkeypatch):
    """Return a function that forces one tree per batch and counts new on-disk shuffles as each starts."""
    disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    shuffle_counts = []
    local_dirs = [Path(name) for name in disk_manager.localDirsString()]

    def get_shuffle_ids() -> set[str]:
        return {
            path.name.split("_")[1]
            for root in local_dirs
            for path in root.glob("*/shuffle_*")
        }

    def growth_below_spy(batch):
        shuffle_counts.append(len(get_shuffle_ids() - get_initial_shuffle_ids()))
        return subtrees.growth_below(batch)

    def start_tracking() -> list[int]:
        monkeypatch.setattr(trees, "WAVE_BYTES_PER_CORE", 1)
        monkeypatch.setattr(forest, "growth_below", growth_below_spy)
        return shuffle_counts

    get_initial_shuffle_ids = cache(get_shuffle_ids)
    return start_tracking


def test_held_out_errors_are_summed_in_batches_without_leaking_shuffle_files(
    rows, shuffles_on_disk
):
    configs = [crowns.ForestConfig(trees=2, held_out=fold) for fold in (0, 3)]
    expected = forest.held_out_errors(rows, configs)
    shuffle_counts = shuffles_on_disk()
    assert forest.held_out_errors(rows, configs) == pytest.approx(expected, rel=1e-12)
    assert shuffle_counts == [0, 0, 0, 0]


def test_forest_is_trained_and_scored_in_batches(rows, monkeypatch, shuffles_on_disk):
    monkeypatch.setattr(trees, "SUBTREE_ROWS", (400, 400))
    expected = predictions(forest.fit_forest(rows, trees=3), rows)
    shuffle_counts = shuffles_on_disk()
    monkeypatch.setattr(forest, "MOST_BROADCAST_BYTES", 100)
    assert predictions(forest.fit_forest(rows, trees=3), rows) == pytest.approx(
        expected, abs=1e-12
    )
    assert shuffle_counts == [0, 0, 0]


def test_outlier_label_does_not_degrade_other_predictions(spark):
    features, labels = INPUTS.copy(), SIGNAL + 4
    features[0, 5], labels[0] = 2, 2e9
    outlier_set = make_training_set(spark, features, labels)
    boosted_model = boosting.fit_boosting(
        outlier_set, trees=2, learning_rate=1, max_depth=8
    )
    for model in (forest.fit_forest(outlier_set, trees=10), boosted_model):
        assert np.median(np.abs(predictions(model, outlier_set) - labels)[1:]) < 1e-6


def test_splits_are_independent_of_histogram_merge_order_for_billions_of_rows(rows):
    bins = rows.bins()
    scale = splits.LabelScale.of(-2.0, 2e9, typical=4.0, rows=3 * 10**9)
    cells = bins.cells(bins.encode(INPUTS))
    scaled_labels = scale.to_units(np.append(2e9, LABELS[1:]))
    node_ids = np.arange(1500) % 16
    weights = RANDOM.integers(1, 4_000_000, 1500)
    histograms = [
        splits.histogram(
            node_ids[idx],
            cells[idx],
            scale.amounts(scaled_labels[idx], weights[idx]),
            bins,
        )
        for idx in np.array_split(np.arange(1500), 20)
    ]
    find_splits = partial(
        splits.best_splits,
        bins=bins,
        scale=scale,
        rule=splits.SplitRule(inputs_per_split=2),
        seeds=splits.splitmix64(np.arange(16)),
    )
    forward, backward = (
        find_splits(reduce(splits.merge_histograms, histograms[::step]))
        for step in (1, -1)
    )
    assert (forward == backward).all()
    node_samples = [
        (int(label), int(weight))
        for label, weight in zip(scaled_labels[1::16], weights[1::16])
    ]
    exact_mean = sum(label * weight for label, weight in node_samples) / sum(
        weight for _, weight in node_samples
    )
    assert forward["mean"][1] == pytest.approx(exact_mean, rel=1e-15)


@pytest.mark.parametrize("parents", [3, 400])
def test_next_level_histogram_matches_direct_computation(rows, parents):
    bins = rows.bins()
    scale = trees.get_label_scale(rows)
    rng = np.random.default_rng(0)
    cells = bins.cells(bins.encode(INPUTS))
    stats = scale.amounts(scale.to_units(LABELS))
    parent_ids = np.arange(1500) % parents
    is_larger = np.arange(1500) >= 500
    is_open = rng.random((2, parents)) < 0.7
    child_ids = parent_ids + parents * is_larger
    active_idx = np.flatnonzero(is_open.take(child_ids))
    histogram = splits.LevelHistogram.of(parent_ids, cells, stats, bins).below(
        is_larger, stats, is_open, active_idx
    )
    keys, sums = splits.histogram(
        child_ids[active_idx], cells[active_idx], stats[:, active_idx], bins
    )
    assert histogram.cells.tolist() == (keys % bins.cell_count).tolist()
    assert histogram.sums.tolist() == sums.tolist()
    assert histogram.cells[histogram.places.T].tolist() == cells[active_idx].tolist()


def test_splitting_level_in_bounded_chunks_produces_same_tree(rows, monkeypatch):
    bins = rows.bins()
    scale = trees.get_label_scale(rows)
    keys = np.arange(1500)
    binned = bins.encode(INPUTS)
    weights = (FOLDS > 0).astype(np.uint8)
    bucket = subtrees._RowBucket(
        keys, scale.to_units(LABELS), binned, bins.cells(binned), bins, scale
    )
    upper_trees = crowns.UpperTrees(
        0, crowns.ForestConfig(1, None, 2), 1, crowns._create_open_leaves(np.arange(1))
    )
    splits_in_order = splits.splits_in_order
    sizes = []

    def splits_in_order_spy(cells, *args):
        sizes.append(len(cells))
        return splits_in_order(cells, *args)

    def grow_tree():
        sizes.clear()
        nodes = subtrees._grow_bucket_subtrees(
            upper_trees, bucket, 0 * keys, keys, weights
        )[1]
        return sorted(nodes[["seed", "depth", "cell", "value"]].tolist()), max(sizes)

    monkeypatch.setattr(splits, "splits_in_order", splits_in_order_spy)
    expected_nodes, max_level_size = grow_tree()
    monkeypatch.setattr(subtrees, "_CELLS_SPLIT_TOGETHER", 300)
    chunked_nodes, max_chunk_size = grow_tree()
    assert chunked_nodes == expected_nodes
    assert max_chunk_size <= 300 < max_level_size


@pytest.mark.parametrize(
    ("nodes", "high"), [(1, 20.0), (4, 2e6), (4, 2e12), (1500, 20.0)]
)
def test_joint_bins_histogram_matches_per_column_histogram(rows, nodes, high):
    bins = rows.bins()
    scale = splits.LabelScale.of(-high, high, typical=4.0, rows=1500)
    binned = bins.encode(INPUTS)
    train_idx = np.flatnonzero(FOLDS != 2)
    node_ids = 3 + train_idx % nodes
    scaled_labels = scale.to_units((LABELS[train_idx] - 4) * high / 20)
    stats = scale.amounts(scaled_labels, 1 + train_idx % 3)
    joint_bins = JointBins(bins, binned.T.copy())
    keys, sums = splits.histogram(node_ids, bins.cells(binned[train_idx]), stats, bins)
    non_padding = keys % bins.cell_count != PADDING_CELL
    actual = joint_bins.histogram(train_idx, node_ids, stats)
    assert [array.tolist() for array in actual] == [
        keys[non_padding].tolist(),
        sums[:, non_padding].tolist(),
    ]
    assert len(joint_bins.codes) < len(bins.columns)


def test_indexed_and_one_hot_categories_produce_same_trees(spark):
    layout = FeatureLayout(2, (11, 300))
    features = INPUTS[:, [2, 3, 0, 1]]
    indexed_set = make_training_set(spark, features, LABELS, layout)
    one_hot_set = make_training_set(spark, layout.expanded(features), LABELS)
    for fit in (
        partial(forest.fit_forest, trees=3),
        partial(boosting.fit_boosting, trees=3),
    ):
        assert (
            predictions(fit(indexed_set), indexed_set).tolist()
            == predictions(fit(one_hot_set), one_hot_set).tolist()
        )


@pytest.mark.parametrize("subtree_rows", [1, 5000])
def test_boosting_matches_naive_implementation(rows, monkeypatch, subtree_rows):
    monkeypatch.setattr(trees, "SUBTREE_ROWS", (subtree_rows, subtree_rows))
    monkeypatch.setattr(boosting, "_PASSES_PER_CHECKPOINT", 3)
    expected = np.full(1500, LABELS.mean())
    for _ in range(4):
        expected += 0.5 * predict_naive_tree(LABELS - expected, np.ones(1500), depth=2)
    model = boosting.fit_boosting(rows, trees=4, learning_rate=0.5, max_depth=2)
    assert predictions(model, rows) == pytest.approx(expected, abs=1e-5)


def test_shared_passes_match_single_task_training(spark, rows, monkeypatch):
    configs = [
        boosting.BoostingConfig(trees=4, max_depth=3, subsample=0.8, held_out=1),
        boosting.BoostingConfig(trees=3, max_depth=1, learning_rate=0.7, held_out=2),
    ]
    single_partition_set = make_training_set(spark, INPUTS, LABELS)
    assert single_partition_set.partitions == 1
    single_task_errors = [
        boosting.compute_held_out_errors(single_partition_set, [config])[0]
        for config in configs
    ]
    monkeypatch.setattr(boosting, "_PASSES_PER_CHECKPOINT", 5)
    for actual, expected in zip(
        boosting.compute_held_out_errors(rows, configs), single_task_errors
    ):
        assert actual == pytest.approx(expected, rel=1e-12)


def test_leaves_are_fitted_to_exact_residuals(rows):
    model = boosting.fit_boosting(rows, trees=14, learning_rate=0.3, max_depth=3).arrays
    binned = rows.bins().encode(INPUTS)
    residuals = LABELS - model["offset"]
    for root in model["roots"]:
        leaves = trees.find_tree_leaves(model["nodes"], root, rows.bins(), binned)
        step = model["factor"] * model["nodes"]["value"][leaves]
        for leaf in set(leaves):
            leaf_mask = leaves == leaf
            assert step[leaf_mask] == pytest.approx(
                0.3 * residuals[leaf_mask].mean(), abs=1e-5
            )
        residuals -= step
    assert residuals.std() < 0.4


def test_boosting_aggregates_only_smaller_child_of_each_split(rows, monkeypatch):
    reduce_by_key = partials.reduce_by_key
    cell_count = rows.bins().cell_count
    row_counts = []

    def reduce_by_key_spy(histograms_df, **kwargs):
        ((keys, sums),) = (merged := reduce_by_key(histograms_df, **kwargs)).values()
        row_counts.append(sums[0, keys % cell_count == WHOLE_CELL].sum())
        return merged

    monkeypatch.setattr(partials, "reduce_by_key", reduce_by_key_spy)
    boosting.fit_boosting(rows, trees=1, max_depth=3)
    assert row_counts[0] == 1500
    assert [0 < count <= 750 for count in row_counts[1:]] == [True, True]


def test_boosting_stores_four_bytes_per_model_per_training_row(spark, monkeypatch):
    # Residuals fit in four bytes when they are no larger than the typical label.
    training_set = make_training_set(spark, INPUTS, LABELS + 20)
    compute_histograms = boosting._histograms
    state_sizes = []

    def histograms_spy(state_df, *args):
        state_sizes.append(state_df.selectExpr("sum(length(payload))").first()[0])
        return compute_histograms(state_df, *args)

    monkeypatch.setattr(boosting, "_histograms", histograms_spy)
    monkeypatch.setattr(training, "_MOST_LANES", 1)
    boosting.compute_held_out_errors(
        training_set, [boosting.BoostingConfig(1, max_depth=1, held_out=2)] * 20
    )
    assert state_sizes[0] < 5 * 20 * np.count_nonzero(FOLDS != 2)


def test_residual_downcasting_is_lossless_at_any_magnitude():
    residuals = np.array([0, -7, 2**31 - 2, 2**31 - 1, -(2**31), 2.0**80, 5])
    idx = np.array([1, 2, 3, 5, 6])
    assert (
        boosting._widened(boosting._downcast_residuals(residuals), idx).tolist()
        == residuals[idx].tolist()
    )


def test_boosting_is_independent_of_model_count_per_pass(rows, monkeypatch):
    configs = [
        boosting.BoostingConfig(2, max_depth=1 + fold % 2, held_out=fold)
        for fold in range(3)
    ]
    expected = boosting.compute_held_out_errors(rows, configs)
    monkeypatch.setattr(boosting, "_MOST_CELLS_PER_PASS", 3 * rows.bins().cell_count)
    monkeypatch.setattr(boosting, "_MODELS_PER_RECORD", 1)
    monkeypatch.setattr(training, "_MOST_LANES", 1)
    actual = np.array(boosting.compute_held_out_errors(rows, configs))
    assert actual == pytest.approx(np.array(expected), rel=1e-12)


@pytest.mark.parametrize("size", [0, 1499])
def test_bitwise_traversal_matches_per_row_traversal(rows, size):
    bins, rng = rows.bins(), np.random.default_rng(0)
    binned = bins.encode(INPUTS[:size])
    levels = []
    expected = np.zeros(size, int)
    for level in range(10):
        levels.append(rng.choice([NO_SPLIT, *range(2, bins.cell_count)], 1 << level))
        expected = 2 * expected + bins.go_right(
            levels[-1][expected], binned, np.arange(size)
        )
        assert (
            trees.TreeTraverser(bins, binned).paths(levels).tolist()
            == expected.tolist()
        )


def test_stacked_trees_with_swapped_splits_match_per_row_traversal(rows):
    bins, rng = rows.bins(), np.random.default_rng(0)
    binned = bins.encode(INPUTS)
    levels = []
    expected = np.zeros((3, 1500), int)
    for level in range(10):
        cells = rng.choice([NO_SPLIT, *range(2, bins.cell_count)], (3, 1 << level))
        is_swapped = rng.random(cells.shape) < 0.5
        levels.append(np.where(is_swapped, ~cells, cells))
        for paths, tree_cells, swapped in zip(expected, cells, is_swapped):
            paths[:] = 2 * paths + (
                bins.go_right(tree_cells[paths], binned, np.arange(1500))
                != swapped[paths]
            )
        assert (
            trees.TreeTraverser(bins, binned).paths(levels).tolist()
            == expected.tolist()
        )


def test_same_shape_boosted_models_share_split_search_and_match_standalone_fits(
    rows, monkeypatch
):
    configs = [
        boosting.BoostingConfig(
            2, rate, max_depth=2, subsample=fraction, seed=seed, held_out=fold
        )
        for rate, fraction, seed, fold in [
            (0.1, 1, 1, 3),
            (0.5, 0.8, 2, 0),
            (0.9, 0.6, 3, 3),
        ]
    ]
    expected = np.array(
        [boosting.compute_held_out_errors(rows, [config])[0] for config in configs]
    )
    best_splits, split_counts = splits.best_splits, []

    def best_splits_spy(*args):
        split_counts.append(len(result := best_splits(*args)))
        return result

    monkeypatch.setattr(splits, "best_splits", best_splits_spy)
    monkeypatch.setattr(training, "_MOST_LANES", 1)
    assert np.array(boosting.compute_held_out_errors(rows, configs)) == pytest.approx(
        expected, rel=1e-12
    )
    assert split_counts == [3, 6, 3, 6]
    monkeypatch.setattr(boosting, "_BLOCK_ROWS", 200)
    monkeypatch.setattr(boosting, "_CELLS_SPLIT_TOGETHER", 50)
    monkeypatch.setattr(boosting, "_PASSES_PER_CHECKPOINT", 3)
    assert np.array(boosting.compute_held_out_errors(rows, configs)) == pytest.approx(
        expected, rel=1e-12
    )


def test_short_task_has_few_gc_tracked_objects(spark):
    def count_tracked_objects(batches):
        yield sum(map(len, batches)), len(gc.get_objects())

    counts_df = partials.to_partials(
        spark.range(1, numPartitions=1), count_tracked_objects
    )
    assert partials.reduce_by_key(counts_df, keys=1, sources=1, merge=max)[1] < 40_000


def test_subsampling_has_little_effect_on_accuracy(rows):
    config = boosting.BoostingConfig(trees=10, max_depth=3, held_out=1)
    full_errors, subsampled_errors = boosting.compute_held_out_errors(
        rows, [config, replace(config, subsample=0.8)]
    )
    assert (np.diff(full_errors) < 0).all()
    assert subsampled_errors == pytest.approx(full_errors, rel=0.05)
    assert subsampled_errors.tolist() != full_errors.tolist()
