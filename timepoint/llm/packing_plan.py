"""Sequence packing plans, fitted to a length histogram by non-negative least squares (NNLS).

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Time and
memory depend only on the window size, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np

# Number of windows for each combination of lengths.
CombinationCounts = Counter[tuple[int, ...]]

# Convergence tolerance: stop once every combination's gain is below this fraction of a piece.
_TOLERANCE = 0.05


class Slot(NamedTuple):
    """Placement of ``pieces`` equal-length pieces from rank ``first``, ``stride`` tokens apart."""

    length: int
    first: int
    pieces: int
    position: int
    stride: int


def plan_slots(histogram: np.ndarray, max_gap: int) -> tuple[list[Slot], int]:
    """Return slots that place every piece in contiguous windows, and the number of windows used.

    ``histogram[n]`` is the number of pieces with n tokens; the window size is ``len(histogram)``.
    Pieces that would leave more than ``max_gap`` tokens of a window unused are concatenated at the
    end without padding. Only those pieces may cross a window boundary.
    """
    window = len(histogram)
    combinations = enumerate_combinations(window)
    repeats = np.rint(fit_repeat_counts(combinations, histogram)).astype(np.int64)
    combination_counts = _pack_best_fit_decreasing(
        *_allocate_pieces(combinations, repeats, histogram)
    )

    slots, placed_counts, position = [], Counter(), 0
    for lengths, count in sorted(combination_counts.items()):
        if lengths and window - sum(lengths) <= max_gap:
            offset = position
            for length in lengths:
                slots.append(Slot(length, placed_counts[length], count, offset, window))
                placed_counts[length] += count
                offset += length
            position += count * window
    for length in range(window - 1, 0, -1):
        if count := int(histogram[length]) - placed_counts[length]:
            slots.append(Slot(length, placed_counts[length], count, position, length))
            position += count * length
    return slots, -(-position // window)


def enumerate_combinations(window: int) -> np.ndarray:
    """Return all combinations of two or three lengths that fill a window, as zero-padded columns."""
    shortest, middle = np.mgrid[: window // 3 + 1, 1 : window // 2 + 1].reshape(2, -1)
    longest = window - shortest - middle
    is_sorted = (shortest <= middle) & (middle <= longest)
    return np.stack([longest[is_sorted], middle[is_sorted], shortest[is_sorted]])


def fit_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit a non-negative repeat count for each combination to best match the histogram.

    Each length's squared error is weighted by that length, the padding cost of a missing piece.
    Uses the Lawson-Hanson active-set method, whose solutions have at most one combination per
    length and are therefore robust to rounding. ``factor @ factor.T`` is the inverse Gram matrix
    of the active combinations, updated as they enter and leave the active set.
    """
    window = len(histogram)
    weight = np.arange(window) / window
    factor_buffer = np.zeros((window, window))
    active = np.empty(0, np.int64)
    repeats = np.empty(0)
    for _ in range(8 * window):
        active_lengths = combinations[:, active]
        size = len(active)
        fitted_counts = np.bincount(active_lengths.ravel(), np.tile(repeats, 3), window)
        gains = sum(map((weight * (histogram - fitted_counts)).take, combinations))
        entering = int(gains.argmax())
        if gains[entering] < _TOLERANCE + 1e-7 * histogram.max():
            break
        column = weight * np.bincount(combinations[:, entering], minlength=window)
        inner_products = column[active_lengths].sum(axis=0)
        nonzero = np.flatnonzero(inner_products)
        projection = inner_products[nonzero] @ factor_buffer[nonzero, :size]
        orthogonal_norm = np.sqrt(
            column[combinations[:, entering]].sum() - projection @ projection
        )
        direction = (
            np.append(factor_buffer[:size, :size] @ -projection, 1) / orthogonal_norm
        )
        factor_buffer[size, :size], factor_buffer[: size + 1, size] = 0, direction
        active = np.append(active, entering)
        repeats = np.append(repeats, 0)
        target = repeats + direction * gains[entering] / orthogonal_norm

        while (infeasible := np.flatnonzero(target < 0)).size:
            step_sizes = repeats[infeasible] / (
                repeats[infeasible] - target[infeasible]
            )
            repeats = np.maximum(repeats + step_sizes.min() * (target - repeats), 0)
            leaving = infeasible[step_sizes.argmin()]
            factor = factor_buffer[: len(active), : len(active)]
            _apply_householder_reflection(factor, leaving)
            target -= factor[:, -1] * (target[leaving] / factor[leaving, -1])
            for values in (factor, active, repeats, target):
                values[leaving] = values[-1]
            active = active[:-1]
            repeats = repeats[:-1]
            target = target[:-1]
        repeats = target
    return np.bincount(active, repeats, combinations.shape[1])


def _apply_householder_reflection(factor: np.ndarray, row: int) -> None:
    """Reflect the columns in place so that only the last one is non-zero in ``row``."""
    normal = factor[row].copy()
    normal[-1] += np.copysign(np.linalg.norm(normal), normal[-1])
    factor -= np.outer(factor @ normal, normal * (2 / (normal @ normal)))


def _allocate_pieces(
    combinations: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[CombinationCounts, list[int]]:
    """Allocate available pieces to combinations; also return the unallocated counts by length."""
    combination_counts = Counter()
    remaining = histogram.tolist()
    for idx in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        pending, required = int(repeats[idx]), Counter(
            filter(None, combinations[:, idx].tolist())
        )
        while pending and (
            required := required
            & Counter({length: remaining[length] for length in required})
        ):
            count = min(
                pending,
                *(
                    remaining[length] // per_window
                    for length, per_window in required.items()
                ),
            )
            combination_counts[tuple(required.elements())] += count
            pending -= count
            for length in required.elements():
                remaining[length] -= count
    return combination_counts, remaining


def _pack_best_fit_decreasing(
    combination_counts: CombinationCounts, remaining: list[int]
) -> CombinationCounts:
    """Pack the remaining pieces, longest first, into the smallest gap that fits each."""
    window = len(remaining)
    by_gap: list[CombinationCounts] = [Counter() for _ in range(window + 1)]
    for lengths, count in [*combination_counts.items(), ((), sum(remaining))]:
        by_gap[window - sum(lengths)][lengths] = count
    for length in range(window - 1, 0, -1):
        pending = remaining[length]
        while pending:
            gap = next(gap for gap in range(length, window + 1) if by_gap[gap])
            lengths, count = by_gap[gap].popitem()
            per_window = min(gap // length, pending)
            num_filled = min(count, pending // per_window)
            by_gap[gap - per_window * length][
                lengths + (length,) * per_window
            ] += num_filled
            if num_filled < count:
                by_gap[gap][lengths] = count - num_filled
            pending -= num_filled * per_window
    return Counter(
        {lengths: count for bucket in by_gap for lengths, count in bucket.items()}
    )
