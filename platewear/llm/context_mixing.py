"""Vectorised logistic context mixing (Mahoney, 2005).

Bytes are predicted bit by bit. Each *order* maps that many preceding bytes, plus the bits seen so
far in the current byte, to a dedicated cell that counts the 0s and 1s that followed. A mixer takes
a weighted sum of the cells' log-odds, using a weight set selected by a gate. An adaptive
probability map (APM) then refines the result.

A byte and its context are packed into a *window*: an integer whose least significant byte is the
prediction target and whose higher bytes are the preceding context.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A slot stores a nibble's cells contiguously: the 15 internal nodes of its binary tree.
SLOT_CELLS = 16
SLOT_DTYPE = np.dtype([("key", "<i8"), ("states", "<u2", (SLOT_CELLS,))])
# The number of occurrences of a nibble value in a slot's context.
EVENT_DTYPE = np.dtype([("key", "<i8"), ("value", "u1"), ("count", "<f8")])

# Counts are quantised to one byte: exact up to this limit, then in steps of 15%.
_EXACT_COUNT_LIMIT = 32
_COUNT_LEVELS = np.concatenate(
    [
        np.arange(_EXACT_COUNT_LIMIT),
        _EXACT_COUNT_LIMIT * 1.15 ** np.arange(256 - _EXACT_COUNT_LIMIT),
    ]
)
# A cell's state packs its quantised counts as 256 * ones level + zeros level.
_ONES = _COUNT_LEVELS[:, None]
_ZEROS = _COUNT_LEVELS[None, :]
_PRIOR_COUNT = 0.1
_LOG_ODDS = (
    np.log((_ONES + _PRIOR_COUNT) / (_ZEROS + _PRIOR_COUNT)).astype(np.float32).ravel()
)
_CONFIDENCE_THRESHOLDS = [1, 3, 8, 32, 256]
_CONFIDENCE_BY_STATE = (
    np.digitize(_ONES + _ZEROS, _CONFIDENCE_THRESHOLDS).astype(np.uint8).ravel()
)
_NUM_CONFIDENCE_LEVELS = len(_CONFIDENCE_THRESHOLDS) + 1
_NUM_GATES = _NUM_CONFIDENCE_LEVELS**2 * 8

# Lookup tables by bit position (row) and byte value (column): the bit and its predicting nodes.
_PLACES = np.arange(8)[:, None]
_BYTES = np.arange(256)[None, :]
_BYTE_BITS = (_BYTES >> (7 - _PLACES) & 1).astype(np.uint8)
_BYTE_NODE = (256 + _BYTES) >> (8 - _PLACES)
_SLOT_NODE = (16 + np.where(_PLACES < 4, _BYTES >> 4, _BYTES & 15)) >> (4 - _PLACES % 4)

_NUM_APM_KNOTS = 25
_MAX_LOG_ODDS = 24.0
_LEARNING_RATE = 0.05
_WINDOWS_PER_STEP = 512


def compute_slot_keys(windows: np.ndarray, order: int) -> np.ndarray:
    """Return the slot keys for the high (row 0) and low (row 1) nibble of each byte.

    Every step of the hash is invertible, so distinct contexts never collide.
    """
    context = windows.view(np.uint64) & np.uint64((1 << 8 * (order + 1)) - 1)
    keys = np.stack([context >> np.uint64(8), context >> np.uint64(4)]) << np.uint64(4)
    keys |= np.array([[2 * order], [2 * order + 1]], np.uint64)
    # The multipliers of the SplitMix64 finalizer.
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(29)
    keys *= np.uint64(0x94D049BB133111EB)
    return keys.view(np.int64)


def build_nibble_events(
    windows: np.ndarray, counts: np.ndarray, order: int
) -> np.ndarray:
    """Count the target bytes' nibbles for one order, as distinct ``EVENT_DTYPE`` records."""
    keys, slot_indices = np.unique(
        compute_slot_keys(windows, order).ravel(), return_inverse=True
    )
    nibbles = np.concatenate([windows >> 4 & 15, windows & 15])
    event_codes, event_indices = np.unique(
        slot_indices * 16 + nibbles, return_inverse=True
    )
    events = np.empty(len(event_codes), EVENT_DTYPE)
    events["key"], events["value"] = keys[event_codes // 16], event_codes % 16
    events["count"] = np.bincount(event_indices, np.tile(counts, 2))
    return events


def aggregate_slots(events: np.ndarray) -> np.ndarray:
    """Aggregate :func:`build_nibble_events` output into one ``SLOT_DTYPE`` record per key."""
    keys, slot_indices = np.unique(events["key"], return_inverse=True)
    bit_counts = np.zeros((len(keys) * SLOT_CELLS, 2))
    nibbles = events["value"]
    for bit_pos in range(4, 8):
        cells = slot_indices * SLOT_CELLS + _SLOT_NODE[bit_pos][nibbles]
        np.add.at(
            bit_counts.ravel(),
            2 * cells + _BYTE_BITS[bit_pos][nibbles],
            events["count"],
        )
    slots = np.empty(len(keys), SLOT_DTYPE)
    slots["key"], slots["states"] = keys, to_states(bit_counts).reshape(-1, SLOT_CELLS)
    return slots


def to_states(bit_counts: np.ndarray) -> np.ndarray:
    """Quantise each row of (zeros, ones) counts into a two-byte state."""
    levels = np.searchsorted((_COUNT_LEVELS[:-1] + _COUNT_LEVELS[1:]) / 2, bit_counts)
    return levels.astype(np.uint8).view("<u2").ravel()


def find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(targets.shape, -1)
    indices = np.searchsorted(sorted_values, targets)
    return np.where(sorted_values.take(indices, mode="clip") == targets, indices, -1)


@dataclass(frozen=True)
class BitPredictors:
    """Bit predictors for ascending ``orders``, with one row of states per key in sorted ``keys``.

    A final all-zero row is the fallback for unknown contexts.
    """

    orders: Sequence[int]
    keys: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, orders: Sequence[int], slots: np.ndarray) -> BitPredictors:
        """Build predictors from ``SLOT_DTYPE`` records."""
        sort_indices = np.argsort(slots["key"])
        table = np.zeros((len(slots) + 1, SLOT_CELLS), "<u2")
        table[:-1] = slots["states"][sort_indices]
        return cls(orders, slots["key"][sort_indices], table)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the ``SLOT_DTYPE`` records for ``keys``, skipping missing keys."""
        rows = find_sorted_indices(self.keys, keys)
        rows = rows[rows >= 0]
        slots = np.empty(len(rows), SLOT_DTYPE)
        slots["key"], slots["states"] = self.keys[rows], self.table[rows]
        return slots

    def states(self, windows: np.ndarray) -> np.ndarray:
        """Look up the state for each order, bit position and window."""
        nodes = _SLOT_NODE.take(windows & 255, axis=1).reshape(2, 4, -1)
        rows = (
            find_sorted_indices(self.keys, compute_slot_keys(windows, order))
            for order in self.orders
        )
        states_by_order = [
            self.table.take(row[:, None] * SLOT_CELLS + nodes) for row in rows
        ]
        return np.stack(states_by_order).reshape(len(self.orders), 8, -1)

    def states_before(self, windows: np.ndarray) -> np.ndarray:
        """Return leave-one-out states for training windows, excluding one occurrence of each."""
        states = self.states(windows)
        shift = 8 * _BYTE_BITS.take(windows & 255, axis=1)
        level = states >> shift & 255
        return states - (
            ((level > 0) & (level <= _EXACT_COUNT_LIMIT)).astype(np.uint16) << shift
        )


@dataclass(frozen=True)
class Mixer:
    """A logistic mixer whose parameters are the gated weight sets followed by APM corrections."""

    parameters: np.ndarray

    @classmethod
    def untrained(cls, num_inputs: int) -> Mixer:
        """Create a mixer with uniform weights and zero APM corrections."""
        parts = [
            np.full(num_inputs * _NUM_GATES, 1 / num_inputs),
            np.zeros(256 * _NUM_APM_KNOTS),
        ]
        return cls(np.concatenate(parts, dtype=np.float32))

    def bits(self, predictors: BitPredictors, windows: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each window's target byte."""
        log_odds = self._predict(predictors.states(windows), windows)[-1]
        log_odds_against = np.where(
            _BYTE_BITS.take(windows & 255, axis=1), -log_odds, log_odds
        )
        return np.log1p(np.exp(log_odds_against)).sum(
            axis=0, dtype=np.float64
        ) / np.log(2)

    def learn(
        self, predictors: BitPredictors, windows: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Update the parameters in place with one pass of mini-batch AdaGrad over the windows.

        Returns each parameter's sum of squared gradients, a measure of how much it was trained.
        """
        num_params = len(self.parameters)
        grad_sq_sum = np.zeros(num_params)
        for start in range(0, len(windows), _WINDOWS_PER_STEP):
            batch, sample_weight = (
                array[start : start + _WINDOWS_PER_STEP] for array in (windows, counts)
            )
            inputs, weight_indices, mixed, knot, fraction, refined = self._predict(
                predictors.states_before(batch), batch
            )
            target_bits = _BYTE_BITS.take(batch & 255, axis=1)
            mixer_error, apm_error = (
                (target_bits - _sigmoid(x)) * sample_weight for x in (mixed, refined)
            )
            gradient = (
                np.bincount(
                    weight_indices.ravel(), (inputs * mixer_error).ravel(), num_params
                )
                + np.bincount(
                    knot.ravel(), (apm_error * (1 - fraction)).ravel(), num_params
                )
                + np.bincount(
                    knot.ravel() + 1, (apm_error * fraction).ravel(), num_params
                )
            )
            grad_sq_sum += gradient**2
            self.parameters[:] += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum + 1)
        return grad_sq_sum

    def _predict(
        self, states: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the forward pass, returning intermediate values followed by the refined log-odds.

        The gate combines the bit position with the confidence of the two highest orders. The APM
        interpolates between two knots, selected by the bits seen so far and the mixed log-odds.
        """
        confidence = _CONFIDENCE_BY_STATE.take(
            states[-1]
        ) * _NUM_CONFIDENCE_LEVELS + _CONFIDENCE_BY_STATE.take(states[-2])
        weight_offsets = (
            _NUM_GATES * np.arange(len(states))[:, None, None]
            + _NUM_CONFIDENCE_LEVELS**2 * _PLACES
        )
        inputs = _LOG_ODDS.take(states)
        weight_indices = weight_offsets + confidence
        mixed = (inputs * self.parameters.take(weight_indices)).sum(axis=0)
        mixed = mixed.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        position = (mixed + _NUM_APM_KNOTS // 2).clip(0, _NUM_APM_KNOTS - 1.001)
        lower = np.floor(position)
        knot_offsets = len(states) * _NUM_GATES + _BYTE_NODE * _NUM_APM_KNOTS
        knot = knot_offsets.take(windows & 255, axis=1) + lower.astype(int)
        fraction = position - lower
        left = self.parameters.take(knot)
        right = self.parameters[1:].take(knot)
        return (
            inputs,
            weight_indices,
            mixed,
            knot,
            fraction,
            mixed + left + (right - left) * fraction,
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
