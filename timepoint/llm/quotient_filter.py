"""A counting quotient filter, built and read in bulk.

Based on Pandey et al., "A General-Purpose Counting Filter" (2017). A fingerprint's high bits (the
quotient) select its home slot, and only the remainder is stored. Remainders with the same quotient
form a sorted run at or after their home slot. The n-th set bits of ``occupied`` and ``run_ends``
refer to the same run, so all fingerprints can be recovered in ascending order. Filters of any size
can therefore be merged losslessly.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from timepoint.llm.arrays import run_start_mask

FINGERPRINT_BITS = 36
_MAX_LOAD = 0.95


class QuotientFilter(NamedTuple):
    """A filter with its slot arrays serialized as bytes. A slot with count 0 is empty."""

    slots: int
    remainder_bits: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    counts: bytes

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray) -> QuotientFilter:
        """Build a filter from one or more distinct, ascending fingerprints and their counts."""
        quotient_bits = int(len(fingerprints) / _MAX_LOAD).bit_length()
        remainder_bits = FINGERPRINT_BITS - quotient_bits
        quotients, remainders = np.divmod(fingerprints, 2**remainder_bits)
        ranks = np.arange(len(quotients))
        slot_indices = ranks + np.maximum.accumulate(quotients - ranks)
        num_slots = int(slot_indices[-1]) + 1

        def scatter(indices: np.ndarray, values: np.ndarray | int) -> np.ndarray:
            table = np.zeros(
                num_slots, np.min_scalar_type(np.max(values)).newbyteorder("<")
            )
            table[indices] = values
            return table

        return cls(
            num_slots,
            remainder_bits,
            np.packbits(scatter(quotients, 1)).tobytes(),
            np.packbits(
                scatter(slot_indices[np.roll(run_start_mask(quotients), -1)], 1)
            ).tobytes(),
            scatter(slot_indices, remainders).tobytes(),
            scatter(slot_indices, counts).tobytes(),
        )

    @classmethod
    def merge(cls, filters: Iterable[QuotientFilter]) -> QuotientFilter:
        """Merge filters into one, summing the counts of matching fingerprints."""
        fingerprints, counts = np.hstack([qf.entries() for qf in filters])
        # Stable sort takes advantage of the already sorted runs by merging them.
        order = np.argsort(fingerprints, kind="stable")
        run_starts = np.flatnonzero(run_start_mask(fingerprints[order]))
        return cls.build(
            fingerprints[order][run_starts], np.add.reduceat(counts[order], run_starts)
        )

    def entries(self) -> np.ndarray:
        """Return a two-row array: the fingerprints in ascending order, and their counts."""
        remainders, counts = (
            np.frombuffer(table, f"<u{len(table) // self.slots}").astype(np.int64)
            for table in (self.remainders, self.counts)
        )
        home_slots, run_end_slots = (
            np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
            for bitmap in (self.occupied, self.run_ends)
        )
        used_slots = np.flatnonzero(counts)
        quotients = home_slots[np.searchsorted(run_end_slots, used_slots)]
        return np.array(
            [
                quotients << self.remainder_bits | remainders[used_slots],
                counts[used_slots],
            ]
        )
