"""Build sets of 64-bit word shingle hashes and compute their intersection sizes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from timepoint.llm.arrays import (
    from_byte_buffer,
    lengths_to_offsets,
    run_start_mask,
    splitmix64,
    to_byte_buffer,
    explode_counts,
)

_CELLS_PER_BATCH = 2**22


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, concatenated in input order, and the count per text.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than ``width`` words yields one shingle of all its words. A text with no words yields none.
    """
    word_hashes, word_counts = _hash_words(texts)
    text_idx, word_idx = explode_counts(word_counts)
    remaining_words = word_counts[text_idx] - word_idx - 1
    shingles = word_hashes.copy()
    for shift in range(1, width):
        extended = splitmix64(shingles[:-shift]) + word_hashes[shift:]
        np.copyto(shingles[:-shift], extended, where=remaining_words[:-shift] >= shift)
    is_complete = (remaining_words >= width - 1) | (word_idx == 0)
    shingles = shingles[is_complete]
    text_idx = text_idx[is_complete]
    for start, end in pairwise(lengths_to_offsets(np.bincount(text_idx)).tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(text_idx, shingles)
    return shingles[is_first], np.bincount(text_idx[is_first], minlength=len(texts))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    # Rebuild the array, because Arrow lowercases the wrong bytes of an array cast from a slice.
    texts = from_byte_buffer(*to_byte_buffer(texts)).view(pa.large_string())
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.values.view(pa.large_binary()).dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    # Leading or trailing whitespace produces empty strings in the split.
    is_word = pc.binary_length(word_lists.values).to_numpy() > 0
    word_counts = np.diff(lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()])
    return hashes[words.indices.to_numpy()[is_word]], word_counts


def count_overlaps(left_sets: pa.Array, right_sets: pa.Array) -> np.ndarray:
    """Return the pairwise intersection sizes of two arrays of binary-encoded shingle sets.

    Computed as a product of incidence matrices, restricted to shingles present on both sides.
    """
    data, offsets = to_byte_buffer(pa.concat_arrays([left_sets, right_sets]))
    row_idx = explode_counts(np.diff(offsets) // 8)[0]
    distinct_shingles, col_idx = np.unique(data.view(np.uint64), return_inverse=True)
    present_by_side = np.zeros((2, len(distinct_shingles)), bool)
    present_by_side[(row_idx >= len(left_sets)).view(np.uint8), col_idx] = True
    is_common = present_by_side.all(axis=0)
    entry_mask = is_common[col_idx]
    row_idx = row_idx[entry_mask]
    col_idx = lengths_to_offsets(is_common)[col_idx[entry_mask]]

    overlaps = np.zeros((len(left_sets), len(right_sets)), np.int64)
    num_rows = len(left_sets) + len(right_sets)
    num_cols = int(is_common.sum())
    cols_per_batch = max(1, min(num_cols, _CELLS_PER_BATCH // num_rows))
    for start in range(0, num_cols, cols_per_batch):
        in_batch = (col_idx >= start) & (col_idx < start + cols_per_batch)
        incidence = np.zeros((num_rows, cols_per_batch), np.float32)
        incidence[row_idx[in_batch], col_idx[in_batch] - start] = 1
        overlaps += (
            incidence[: len(left_sets)] @ incidence[len(left_sets) :].T
        ).astype(np.int64)
    return overlaps
