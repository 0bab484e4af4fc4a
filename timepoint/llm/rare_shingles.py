"""Select each document's rarest shingles by corpus-wide document frequency (prefix filtering).

Under a global shingle ordering, two similar sets must overlap in their prefixes. Ordering by
ascending frequency minimizes the number of candidate pairs, and shingles unique to one document
can be dropped. One shuffle counts the shingles, and a second regroups the shared ones by document.
Hot shingles bypass the count to avoid bucket skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from timepoint.llm.arrays import (
    bounded_batches,
    lengths_to_offsets,
    records,
    run_start_mask,
    splitmix64,
    explode_counts,
)
from timepoint.llm.blocks import (
    BLOCK_SCHEMA,
    BucketPlan,
    pack_blocks,
    plan_buckets,
    unpack_blocks,
)
from timepoint.llm.shingles import shingle_sets

# Maximum number of shared shingles used to match a candidate pair.
_SUBSET_SIZE = 2

_BUCKET_BYTES = 2**23

_SET_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("size", "<i4"), ("sum", "<i8"), ("other_sum", "<i8")]
)
_UNCOUNTED_DTYPE = np.dtype([("doc_id", "<i8"), ("hash", "<u4")])
# A token combines a shingle's bucket with 32 bits of its hash. Collisions only inflate frequencies
# and produce false-positive candidates, which the exact comparison rejects.
_SHARED_DTYPE = np.dtype([("doc_id", "<i8"), ("token", "<i8"), ("log_count", "u1")])

_RESULT_SCHEMA = (
    "doc_id BIGINT, size BIGINT, digest STRUCT<sum: BIGINT, other_sum: BIGINT>, "
    "shared BIGINT, tokens ARRAY<BIGINT>"
)


def find_rarest_shingles(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Summarize the shingle set of each document. ``doc_id`` must be unique.

    Returns the set ``size``, a 128-bit ``digest``, the number of shingles ``shared`` with other
    documents, and ``tokens`` for the rarest shared shingles. The token prefix is long enough to
    match every set whose similarity is at least ``threshold``.
    """
    bucket_plan = plan_buckets(
        docs, _BUCKET_BYTES, lambda texts: shingle_sets(texts, width)[0]
    )

    def partition_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            shingles, sizes = shingle_sets(batch["text"], width)
            yield from _partition_shingles(
                batch["doc_id"].to_numpy(), shingles, sizes, bucket_plan
            )

    return (
        docs.mapInArrow(partition_batches, BLOCK_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(lambda blocks: _count_shingles(blocks, bucket_plan), BLOCK_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(lambda blocks: _select_rarest(blocks, threshold), _RESULT_SCHEMA)
    )


def _partition_shingles(
    ids: np.ndarray, shingles: np.ndarray, sizes: np.ndarray, bucket_plan: BucketPlan
) -> Iterator[pa.RecordBatch]:
    """Partition cold shingles by hash for counting, and set summaries and hot shingles by document."""

    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        return np.diff(
            lengths_to_offsets(values.view(np.int64))[lengths_to_offsets(sizes)]
        )

    mixed = splitmix64(shingles)
    sets = records(
        _SET_DTYPE,
        doc_id=ids,
        size=sizes,
        sum=sum_per_doc(mixed),
        other_sum=sum_per_doc(splitmix64(mixed)),
    )
    yield pack_blocks("set", sets, bucket_plan.of(ids))

    ids = np.repeat(ids, sizes)
    bucket = bucket_plan.of(shingles)
    hashes = shingles.astype(np.uint32)
    hot_idx = (
        pc.index_in(shingles, pa.array(bucket_plan.hot_keys)).fill_null(-1).to_numpy()
    )
    is_hot, is_cold = hot_idx >= 0, hot_idx < 0
    tokens = bucket[is_hot] << 32 | hashes[is_hot]
    yield _pack_shared_by_document(
        ids[is_hot], tokens, bucket_plan.hot_counts[hot_idx[is_hot]], bucket_plan
    )
    uncounted = records(_UNCOUNTED_DTYPE, doc_id=ids[is_cold], hash=hashes[is_cold])
    yield pack_blocks("uncounted", uncounted, bucket[is_cold])


def _count_shingles(blocks: pa.Table, bucket_plan: BucketPlan) -> pa.Table:
    """Count a bucket's shingles and repartition the shared ones by document.

    Blocks of other kinds pass through unchanged.
    """
    entries = unpack_blocks("uncounted", _UNCOUNTED_DTYPE, blocks)
    # Sorting hashes with their indices packed into the low bits is much faster than an argsort.
    keys = np.sort(entries["hash"].astype(np.int64) << 31 | np.arange(len(entries)))
    run_lengths = np.diff(np.flatnonzero(run_start_mask(keys >> 31)), append=len(keys))
    counts = np.empty(len(keys), np.int64)
    counts[keys & (2**31 - 1)] = np.repeat(run_lengths, run_lengths)
    is_shared = counts > 1
    tokens = np.int64(blocks["bucket"][0].as_py() << 32) | entries["hash"][is_shared]
    shared = _pack_shared_by_document(
        entries["doc_id"][is_shared], tokens, counts[is_shared], bucket_plan
    )
    passthrough = blocks.filter(pc.not_equal(blocks["kind"], "uncounted"))
    return pa.concat_tables([passthrough.cast(shared.schema), pa.table(shared)])


def _pack_shared_by_document(
    ids: np.ndarray, tokens: np.ndarray, counts: np.ndarray, bucket_plan: BucketPlan
) -> pa.RecordBatch:
    shared = records(
        _SHARED_DTYPE, doc_id=ids, token=tokens, log_count=np.rint(np.log2(counts))
    )
    return pack_blocks("shared", shared, bucket_plan.of(ids))


def _select_rarest(blocks: pa.Table, threshold: Fraction) -> pa.Table:
    """For each document in a bucket, sort its shared shingles by frequency and keep the prefix."""
    sets, entries = unpack_blocks("set", _SET_DTYPE, blocks), unpack_blocks(
        "shared", _SHARED_DTYPE, blocks
    )
    sets = {
        name: np.ascontiguousarray(sets[name], np.int64) for name in _SET_DTYPE.names
    }
    doc_idx = pc.index_in(entries["doc_id"].copy(), pa.array(sets["doc_id"])).to_numpy()
    shared_counts = np.bincount(doc_idx, minlength=len(sets["doc_id"]))
    # A similar set can be missing at most ``max_missing`` of the shared shingles.
    max_missing = (
        shared_counts + (-sets["size"] * threshold.numerator) // threshold.denominator
    )
    prefix_lengths = np.where(
        max_missing >= 0, np.minimum(max_missing + _SUBSET_SIZE, shared_counts), 0
    )

    candidate_idx = np.flatnonzero(prefix_lengths[doc_idx] > 0)
    entries = entries.take(candidate_idx)
    doc_idx = doc_idx[candidate_idx]
    order = np.lexsort((entries["token"], entries["log_count"], doc_idx))
    doc_idx, rank = explode_counts(prefix_lengths)
    rarest_idx = order[
        lengths_to_offsets(shared_counts * (prefix_lengths > 0))[doc_idx] + rank
    ]
    digest_fields = ["sum", "other_sum"]
    return pa.table(
        {
            "doc_id": sets["doc_id"],
            "size": sets["size"],
            "digest": pa.StructArray.from_arrays(
                [sets[name] for name in digest_fields], digest_fields
            ),
            "shared": shared_counts,
            "tokens": pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_lengths), entries["token"][rarest_idx]
            ),
        }
    )
