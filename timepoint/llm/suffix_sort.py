"""Split texts into runs of suffixes that share an anchor, and radix-sort suffixes to a fixed depth."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from timepoint.llm.arrays import run_start_mask

_DIGIT_BYTES = 8
# Fibonacci hashing constant (the golden ratio's fractional part), which mixes the high bits well.
_MULTIPLIER = 0x9E3779B97F4A7C15
_POSITION_BITS = 20
_POSITION_MASK = 2**_POSITION_BITS - 1
_SUFFIXES_PER_BATCH = 2**15


def group_by_prefix(
    data: np.ndarray, starts: np.ndarray, group_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split groups of suffixes of ``data`` into subgroups that share a ``depth``-byte prefix.

    Each MSD radix sort pass reads the next digit, sorts only the groups that differ in it, and
    drops singleton groups. Returns the remaining suffixes' indices into ``starts``, ordered by
    group and stable within each group, and a mask marking the start of each group.
    """
    read_digits = _make_digit_reader(data, depth)
    order = np.argsort(group_ids, kind="stable")
    order, is_group_start = _drop_singleton_groups(
        order, run_start_mask(group_ids[order])
    )
    for offset in _digit_offsets(depth):
        digits = read_digits(starts[order] + offset).byteswap()
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(len(group_ids) + 1, bool)
        needs_sort[group_ids[run_start_mask(digits) & ~is_group_start]] = True
        unsorted_idx = np.flatnonzero(needs_sort[group_ids])
        sorted_idx = unsorted_idx[
            np.lexsort((digits[unsorted_idx], group_ids[unsorted_idx]))
        ]
        order[unsorted_idx], digits[unsorted_idx] = (
            order[sorted_idx],
            digits[sorted_idx],
        )
        order, is_group_start = _drop_singleton_groups(
            order, is_group_start | run_start_mask(digits)
        )
    return order, is_group_start


def _drop_singleton_groups(
    order: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keep_mask = ~(is_group_start & np.roll(is_group_start, -1))
    return order[keep_mask], is_group_start[keep_mask]


def hash_kgrams(data: np.ndarray, gram_size: int) -> np.ndarray:
    """Hash the ``gram_size`` bytes at each offset, leaving the top bit and low position bits zero."""
    read_digits = _make_digit_reader(data, gram_size)
    num_grams = max(len(data) - gram_size + 1, 0)
    hashes = np.zeros(num_grams, np.uint64)
    for offset in _digit_offsets(gram_size):
        hashes += read_digits(slice(offset, offset + num_grams))
        hashes *= _MULTIPLIER
    hashes >>= _POSITION_BITS + 1
    hashes <<= _POSITION_BITS
    return hashes


def build_hash_filter(hashes: np.ndarray) -> np.ndarray:
    """Build a membership filter for hashes from ``hash_kgrams``, with few false positives."""
    table = np.zeros(2 ** (16 * len(hashes) + 1).bit_length(), bool)
    table[_hash_filter_indices(table, hashes)] = True
    return table


def _hash_filter_indices(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) >> (64 - len(table).bit_length())


def find_anchor_runs(
    data: np.ndarray, depth: int, gram_size: int, hot_filter: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, anchor offset and anchor hash of each run of suffixes sharing an anchor.

    A suffix's anchor (minimizer) is the leftmost k-gram with the minimum hash in its first
    ``depth`` bytes. K-grams in ``hot_filter`` are chosen only if there is no alternative.
    Suffixes with the same ``depth``-byte prefix have the same anchor.
    """
    parts = [np.empty((3, 0), np.int64)]
    for batch_start in range(0, len(data) - depth + 1, _SUFFIXES_PER_BATCH):
        keys = hash_kgrams(
            data[batch_start : batch_start + _SUFFIXES_PER_BATCH + depth - 1], gram_size
        )
        keys[
            np.flatnonzero(hot_filter.take(_hash_filter_indices(hot_filter, keys)))
        ] |= (2**63)
        keys |= np.arange(len(keys), dtype=np.uint64)
        grams_covered = 1
        grams_per_window = depth - gram_size + 1
        while step := min(grams_covered, grams_per_window - grams_covered):
            keys = np.minimum(keys[:-step], keys[step:])
            grams_covered += step
        starts = np.flatnonzero(run_start_mask(keys))
        min_keys = keys[starts].view(np.int64)
        anchors = batch_start + (min_keys & _POSITION_MASK)
        parts.append(
            np.array([batch_start + starts, anchors, min_keys >> _POSITION_BITS])
        )
    return tuple(np.hstack(parts))


def _make_digit_reader(
    data: np.ndarray, depth: int
) -> Callable[[np.ndarray | slice], np.ndarray]:
    """Return a function that reads radix digits of ``min(8, depth)`` bytes at the given offsets."""
    padded = np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)])
    words = np.ndarray(len(data), "<u8", padded, strides=(1,))
    if depth >= _DIGIT_BYTES:
        return lambda offsets: words[offsets]
    return lambda offsets: words[offsets] & (2 ** (8 * depth) - 1)


def _digit_offsets(depth: int) -> list[int]:
    """Return each digit's offset. The last digit may overlap the previous one to end at ``depth``."""
    last_offset = max(depth - _DIGIT_BYTES, 0)
    return [*range(0, last_offset, _DIGIT_BYTES), last_offset]
