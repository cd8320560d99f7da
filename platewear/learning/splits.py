"""Build label histograms per tree node and feature bin, and find each node's best split.

Labels are quantized to fixed point and summed as multi-precision integers, using as many 64-bit
*limbs* as their range requires. Sums are therefore exact for any row count, and trees are
independent of partitioning and task completion order.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from platewear.learning.bins import NO_SPLIT, PADDING_CELL, WHOLE_CELL, Bins

# Sorted keys ``node * cell_count + cell``, and a column of sums per key: row count, then limbs.
Histogram = tuple[np.ndarray, np.ndarray]

# A node's mean label and best split, with the size and mean of its left and right children.
SPLIT_DTYPE = np.dtype(
    [
        ("node", "i8"),
        ("mean", "f8"),
        ("sizes", "f8", (2,)),
        ("means", "f8", (2,)),
        ("gain", "f8"),
        ("cell", "i4"),
    ],
    align=True,
)

_PRECISION_BITS = 30
# Bits available for a limb's sum, leaving headroom for sign, sample weights and residual overshoot.
_SUM_BITS = 58
# Squared differences between labels of this many bits still fit in a double.
_MAX_LABEL_BITS = 440
_MAX_EMPTY_CELLS_PER_ENTRY = 6
_FEATURE_DRAWS_PER_CHUNK = 1 << 22
# Gains within this relative tolerance count as ties and may be ranked at random.
_TIE_TOLERANCE = 1e-9


class LabelScale(NamedTuple):
    """Encodes labels as multiples of ``unit`` from ``origin``, in limbs of ``limb_bits`` bits."""

    origin: float
    unit: float
    limbs: int
    limb_bits: int

    @classmethod
    def of(cls, low: float, high: float, typical: float, rows: int) -> LabelScale:
        """Create a scale that resolves 1e-9 of the ``typical`` label, or of the range if smaller.

        Outliers add limbs instead of reducing the precision of other labels.
        """
        range_bits = math.frexp(high - low)[1]
        unit_bits = min(range_bits, math.frexp(typical)[1]) - _PRECISION_BITS
        unit_bits = max(unit_bits, range_bits - _MAX_LABEL_BITS)
        limb_bits = _SUM_BITS - rows.bit_length()
        limbs = math.ceil((range_bits - unit_bits) / limb_bits)
        return cls(
            min(max(low, 0.0), high), math.ldexp(1.0, unit_bits), limbs, limb_bits
        )

    def to_units(self, labels: np.ndarray) -> np.ndarray:
        """Quantize labels to a whole number of units."""
        return np.trunc((labels - self.origin) / self.unit)

    def amounts(self, units: np.ndarray, weights: np.ndarray | int = 1) -> np.ndarray:
        """Return the weighted histogram statistics (count, then limbs) of each quantized label."""
        stats = np.ones((1 + self.limbs, len(units)), dtype=np.int64)
        for limb in range(self.limbs - 1, 0, -1):
            stats[1 + limb] = np.ldexp(units, -limb * self.limb_bits)
            units = units - np.ldexp(stats[1 + limb], limb * self.limb_bits)
        stats[1] = units
        stats *= weights
        return stats

    def means(self, sums: np.ndarray) -> np.ndarray:
        """Return the mean label, in units, for each column of histogram sums."""
        total = sums[-1].astype(float)
        for limb in sums[-2:0:-1]:
            total = np.ldexp(total, self.limb_bits) + limb
        return total / sums[0]


class SplitRule(NamedTuple):
    """Minimum size constraints for a split, and the number of features sampled per split."""

    min_split: int = 2
    min_leaf: int = 1
    inputs_per_split: int | None = None

    def draws_inputs(self, bins: Bins) -> bool:
        """Return whether each split considers only a random subset of the features."""
        return self.inputs_per_split is not None and self.inputs_per_split < len(
            bins.inputs
        )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom 64-bit values with the SplitMix64 mixing function."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def draw_uniform_uint16(
    row_hashes: np.ndarray, trees: np.ndarray, seed: int
) -> np.ndarray:
    """Return a uniform 16-bit value per tree and row, given :func:`splitmix64` row key hashes."""
    multipliers = splitmix64(splitmix64(trees) ^ np.uint64(seed)) | np.uint64(1)
    return (multipliers[:, None] * row_hashes >> 48).astype(np.uint16)


def histogram(
    nodes: np.ndarray, cells: np.ndarray, stats: np.ndarray, bins: Bins
) -> Histogram:
    """Add each row's ``stats`` (see :meth:`LabelScale.amounts`) to all its ``cells`` in its node."""
    if not len(nodes):
        return np.zeros(0, dtype=np.int64), stats
    offsets = nodes.astype(np.int64) * bins.cell_count
    min_offset = offsets.min()
    span = offsets.max() - min_offset + bins.cell_count
    if span > _MAX_EMPTY_CELLS_PER_ENTRY * cells.size:
        return _sum_by_key(offsets + cells.T, stats)
    offsets -= min_offset
    sums = scatter_add((offsets + column for column in cells.T), stats, span)
    nonempty = np.flatnonzero(sums[0] > 0)
    return nonempty + min_offset, sums.take(nonempty, axis=1)


def merge_histograms(*parts: Histogram) -> Histogram:
    """Merge partial histograms by summing their entries by key."""
    keys, sums = zip(*parts)
    keys, sums = np.concatenate(keys), np.hstack(sums)
    span = keys.max(initial=0) + 1
    if span > _MAX_EMPTY_CELLS_PER_ENTRY * len(keys):
        # Use the stable sort because it merges runs that are already sorted.
        return _sum_by_key(keys, sums, kind="stable")
    sums = scatter_add([keys], sums, span)
    nonempty = np.flatnonzero(sums[0] > 0)
    return nonempty, sums.take(nonempty, axis=1)


def derive_child_histograms(
    whole: Histogram, part: Histogram, child_ids: np.ndarray, bins: Bins
) -> list[Histogram]:
    """Return the child histograms ``part`` and ``whole - part``, where ``whole`` is the parents'.

    With histogram subtraction, only the smaller child has to be aggregated. Node ``n`` is remapped
    to ``child_ids[0, n]`` in the first and ``child_ids[1, n]`` in the second; an ID of -1 drops it.
    """
    sibling_sums = whole[1].copy()
    indices = np.searchsorted(whole[0], part[0])
    for totals, part_sums in zip(sibling_sums, part[1]):
        totals[indices] -= part_sums
    histograms = []
    for (keys, sums), new_ids in zip([part, (whole[0], sibling_sums)], child_ids):
        nodes = keys // bins.cell_count
        keys = keys + ((new_ids - np.arange(len(new_ids))) * bins.cell_count).take(
            nodes
        )
        valid_idx = np.flatnonzero((keys >= 0) & (sums[0] > 0))
        histograms.append((keys.take(valid_idx), sums.take(valid_idx, axis=1)))
    return histograms


def _sum_by_key(
    keys: np.ndarray, stats: np.ndarray, kind: str | None = None
) -> Histogram:
    """Sum ``stats`` by key. ``keys`` has a column of one or more keys per column of ``stats``."""
    if not keys.size:
        return keys, stats
    # Sorting keys with their indices packed into the low bits is several times faster than argsort.
    index_bits = stats.shape[1].bit_length()
    packed = np.sort(
        keys << index_bits | np.arange(stats.shape[1]), axis=None, kind=kind
    )
    keys = packed >> index_bits
    ends = _find_run_ends(keys)
    # Prefix sums may overflow and wrap around, but their differences are still exact.
    prefix_sums = np.cumsum(stats.take(packed & (1 << index_bits) - 1, axis=1), axis=1)
    sums = np.diff(prefix_sums.take(ends, axis=1), prepend=0)
    nonempty = np.flatnonzero(sums[0] > 0)
    return keys[ends[nonempty]], sums.take(nonempty, axis=1)


def _find_run_ends(values: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(values[1:] != values[:-1]), len(values) - 1)


class LevelHistogram(NamedTuple):
    """The histogram of one tree level, with nodes numbered from 0.

    ``members`` indexes the level's rows in ``row_cells``. The next level is derived without
    sorting, however small its nodes are, and without scanning the cells of the rows in the larger
    child of each split.
    """

    cells: np.ndarray
    sums: np.ndarray
    lengths: np.ndarray
    nodes: np.ndarray
    members: np.ndarray
    row_cells: np.ndarray
    cell_count: int

    @classmethod
    def of(
        cls, nodes: np.ndarray, cells: np.ndarray, stats: np.ndarray, bins: Bins
    ) -> LevelHistogram:
        """Build a level histogram from the same arguments as :func:`histogram`."""
        keys, sums = histogram(nodes, cells, stats, bins)
        nonempty_cells = (keys % bins.cell_count).astype(bins.cell_type)
        members = np.arange(len(nodes))
        return cls(
            nonempty_cells,
            sums,
            _count_cells_per_node(nonempty_cells),
            nodes,
            members,
            cells,
            bins.cell_count,
        )

    @property
    def places(self) -> np.ndarray:
        """The histogram entry index of each member row, for each column of ``row_cells``."""
        span = len(self.lengths) * self.cell_count
        columns = self.row_cells.take(self.members, 0).T
        keys = np.repeat(np.arange(0, span, self.cell_count), self.lengths)
        keys += self.cells
        lookup = keys.searchsorted
        if span <= _MAX_EMPTY_CELLS_PER_ENTRY * self.row_cells.size:
            index_by_key = np.empty(span, dtype=np.min_scalar_type(len(keys)))
            index_by_key[keys] = np.arange(len(keys), dtype=index_by_key.dtype)
            lookup = index_by_key.take
        offsets = self.nodes * self.cell_count
        indices = np.empty(columns.shape, dtype=np.int64)
        for entry_idx, column in zip(indices, np.ascontiguousarray(columns)):
            entry_idx[:] = lookup(offsets + column)
        return indices

    def below(
        self,
        is_larger: np.ndarray,
        stats: np.ndarray,
        is_active: np.ndarray,
        rows: np.ndarray,
    ) -> LevelHistogram:
        """Return the histogram of the active child nodes, which contain ``rows``.

        Smaller children come first, then larger ones. ``is_larger`` marks the rows that go to the
        larger child. ``is_active`` has one row per side and one column per node.
        """
        smaller_rows = np.flatnonzero(~is_larger)
        smaller = self._replace(
            nodes=self.nodes.take(smaller_rows), members=self.members.take(smaller_rows)
        )
        smaller_sums = scatter_add(
            smaller.places, stats.take(smaller_rows, axis=1), len(self.cells)
        )
        cells, sums = [], []
        for side_sums, active_mask in zip(
            [smaller_sums, self.sums - smaller_sums], is_active
        ):
            valid_idx = np.flatnonzero(
                np.repeat(active_mask, self.lengths) & (side_sums[0] > 0)
            )
            cells.append(self.cells.take(valid_idx))
            sums.append(side_sums.take(valid_idx, axis=1))
        cells = np.concatenate(cells)
        child_ids = self.nodes + len(self.lengths) * is_larger
        return self._replace(
            cells=cells,
            sums=np.hstack(sums),
            lengths=_count_cells_per_node(cells),
            nodes=(np.cumsum(is_active) - 1).take(child_ids.take(rows)),
            members=self.members.take(rows),
        )

    def parts(
        self, cells_per_chunk: int
    ) -> Iterator[tuple[slice, slice, LevelHistogram]]:
        """Split the histogram at node boundaries into chunks of about ``cells_per_chunk`` cells.

        Yields each chunk's node slice, row slice and histogram. Rows must be sorted by node.
        """
        starts = np.append(0, np.cumsum(self.lengths))
        node_bounds = np.append(0, _find_run_ends(starts[:-1] // cells_per_chunk) + 1)
        bounds = zip(
            node_bounds, starts[node_bounds], np.searchsorted(self.nodes, node_bounds)
        )
        for start, stop in pairwise(bounds):
            node_slice, cell_slice, row_slice = map(slice, start, stop)
            chunk = self._replace(
                cells=self.cells[cell_slice],
                sums=self.sums[:, cell_slice].copy(),
                lengths=self.lengths[node_slice],
                nodes=self.nodes[row_slice] - node_slice.start,
                members=self.members[row_slice],
            )
            yield node_slice, row_slice, chunk


def _count_cells_per_node(cells: np.ndarray) -> np.ndarray:
    return _get_run_lengths(np.flatnonzero(cells == WHOLE_CELL), len(cells))


def _get_run_lengths(starts: np.ndarray, end: int) -> np.ndarray:
    bounds = np.concatenate([starts, [end]])
    return bounds[1:] - bounds[:-1]


def scatter_add(
    index_arrays: Iterable[np.ndarray], stats: np.ndarray, size: int
) -> np.ndarray:
    sums = np.zeros((len(stats), size), dtype=np.int64)
    for indices in index_arrays:
        for totals, values in zip(sums, stats):
            np.add.at(totals, indices, values)
    return sums


def best_splits(
    found: Histogram,
    bins: Bins,
    scale: LabelScale,
    rule: SplitRule = SplitRule(),
    seeds: np.ndarray | None = None,
) -> np.ndarray:
    """Return a ``SPLIT_DTYPE`` record per node for the split that most reduces squared error.

    Nodes without such a split get ``NO_SPLIT``. Passing ``seeds``, indexed by node, enables feature
    subsampling and random tie-breaking.
    """
    keys, sums = found
    nodes = keys // bins.cell_count
    cells = keys - nodes * bins.cell_count
    nodes = nodes[cells == WHOLE_CELL]
    node_seeds = None if seeds is None else seeds[nodes]
    splits = splits_in_order(cells, sums, bins, scale, rule, node_seeds)
    splits["node"] = nodes
    return splits


def splits_in_order(
    cells: np.ndarray,
    sums: np.ndarray,
    bins: Bins,
    scale: LabelScale,
    rule: SplitRule,
    seeds: np.ndarray | None,
) -> np.ndarray:
    """Compute :func:`best_splits` from ``cells`` ordered by node, leaving ``node`` unset."""
    starts = np.flatnonzero(cells == WHOLE_CELL)
    node_totals = sums.take(starts, axis=1)
    splits = np.zeros(len(starts), dtype=SPLIT_DTYPE)
    splits["mean"], splits["cell"] = scale.means(node_totals), NO_SPLIT
    splits["sizes"][:, 0], splits["means"][:, 0] = node_totals[0], splits["mean"]
    if not len(cells):
        return splits

    # A split sends its cell and all later cells of the same node and feature to the right child.
    inputs = bins.input_of_cell.take(cells)
    lengths = _get_run_lengths(starts, len(cells))
    right = _compute_run_suffix_sums(sums, inputs)
    left = np.repeat(node_totals, lengths, axis=1)
    node_sizes = left[0].astype(float)
    left -= right
    is_candidate = (
        (cells > PADDING_CELL)
        & (left[0] >= rule.min_leaf)
        & (right[0] >= rule.min_leaf)
    )
    is_candidate &= node_sizes >= rule.min_split
    with np.errstate(all="ignore"):
        gains = scale.means(right)
        gains -= scale.means(left)
        for factor in (gains, left[0], right[0], is_candidate):
            gains *= factor
        gains /= node_sizes
    if not rule.draws_inputs(bins):
        is_candidate = gains > np.repeat(
            np.fmax.reduceat(gains, starts) * (1 - 2 * _TIE_TOLERANCE), lengths
        )
    candidates = np.flatnonzero(is_candidate)
    candidates_per_node = _get_run_lengths(
        np.searchsorted(candidates, starts), len(candidates)
    )
    node_idx = np.repeat(np.arange(len(starts)), candidates_per_node)
    gains = gains[candidates]
    inputs = inputs[candidates]

    scores = gains
    if seeds is not None:
        scores = _subsample_features(gains, node_idx, inputs, seeds, bins, rule)
    best_scores = np.zeros(len(starts))
    np.maximum.at(best_scores, node_idx, scores)
    best_idx = np.flatnonzero((scores == best_scores[node_idx]) & (scores > 0))
    best_idx = best_idx[np.diff(node_idx[best_idx], prepend=-1) > 0]
    split_nodes = node_idx[best_idx]
    splits["cell"][split_nodes], splits["gain"][split_nodes] = (
        cells[candidates[best_idx]],
        gains[best_idx],
    )
    for side, side_sums in enumerate(
        [left[:, candidates[best_idx]], right[:, candidates[best_idx]]]
    ):
        splits["sizes"][split_nodes, side] = side_sums[0]
        splits["means"][split_nodes, side] = scale.means(side_sums)
    return splits


def _compute_run_suffix_sums(sums: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    """Return inclusive suffix sums over the columns of ``sums``, per run of equal ``run_ids``."""
    ends = _find_run_ends(run_ids)
    prefix_sums = np.cumsum(sums, axis=1)
    run_end_idx = np.repeat(
        ends, _get_run_lengths(np.append(0, ends[:-1] + 1), len(run_ids))
    )
    suffix_sums = prefix_sums.take(run_end_idx, axis=1)
    suffix_sums -= prefix_sums
    suffix_sums += sums
    return suffix_sums


def _subsample_features(
    gains: np.ndarray,
    slots: np.ndarray,
    inputs: np.ndarray,
    seeds: np.ndarray,
    bins: Bins,
    rule: SplitRule,
) -> np.ndarray:
    """Rank the features randomly per node and score only the first ``rule.inputs_per_split``.

    If none of those can split the node, fall back to the next feature that can. The same ranking
    breaks ties between equal gains.
    """
    multipliers = splitmix64(bins.inputs) | np.uint64(1)
    sort_keys = (seeds[slots] * multipliers[inputs] >> 11).astype(float)
    scores = gains * (1 + sort_keys * (_TIE_TOLERANCE / 2**53))
    if not rule.draws_inputs(bins):
        return scores
    cutoffs = [
        np.sort(seed_chunk[:, None] * multipliers >> 11, axis=1)[
            :, rule.inputs_per_split - 1
        ].copy()
        for seed_chunk in np.array_split(
            seeds, 1 + len(seeds) * len(multipliers) // _FEATURE_DRAWS_PER_CHUNK
        )
    ]
    min_valid_keys = np.full(len(seeds), np.inf)
    np.minimum.at(min_valid_keys, slots, sort_keys)
    return scores * (
        sort_keys <= np.maximum(np.concatenate(cutoffs), min_valid_keys)[slots]
    )
