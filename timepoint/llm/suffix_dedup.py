"""Deduplicate exact substrings using a suffix array sorted only to the window length.

Suffixes that share their first ``window`` bytes are exactly the occurrences of one window, so the
radix sort can stop at that depth. Its most significant digit is an anchor (minimizer): a k-gram
determined by the window's content. Adjacent suffixes usually share an anchor, so they are shuffled
to its bucket as one text segment instead of individually. The remaining digits are sorted within
each bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    octet_length,
    struct,
)

from timepoint.execution import materialize
from timepoint.llm.arrays import (
    Batches,
    bounded_batches,
    from_byte_buffer,
    records,
    run_start_mask,
    to_byte_buffer,
    explode_counts,
)
from timepoint.llm.blocks import BLOCK_SCHEMA, pack_blocks, plan_buckets, unpack_blocks
from timepoint.llm.frames import (
    get_unique_texts_by_id,
    prefiltered_join,
    merge_spans,
    extract_outside_spans,
)
from timepoint.llm.suffix_sort import (
    find_anchor_runs,
    build_hash_filter,
    group_by_prefix,
    hash_kgrams,
)

MAX_WINDOW_BYTES = 2**15

_MAX_ANCHOR_BYTES = 24
_BUCKET_BYTES = 2**22
_SEGMENT_BYTES_AT_ONCE = 24 * 2**20
_SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")])


def remove_duplicate_substrings(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs earlier.

    An occurrence is earlier if it has a lower document id, or a lower offset in the same document,
    even if the two overlap. Windows are taken from the UTF-8 bytes of each full, unmodified
    ``text`` and never cross document boundaries.

    Returns one row per ``doc_id`` with ``n_bytes``, ``spans`` (the maximal removed ranges, as
    ``start`` and exclusive ``end``) and ``kept`` (the remaining bytes). A span boundary may split
    a multi-byte character.

    Null texts are treated as empty. Rows with a null id are dropped, and rows sharing an id are
    deduplicated to the maximum text. Other columns are ignored. Empty input gives empty output.
    """
    if not 1 <= window <= MAX_WINDOW_BYTES:
        raise ValueError(f"A window holds from 1 to {MAX_WINDOW_BYTES} bytes")
    docs = get_unique_texts_by_id(docs)
    spans = merge_spans(collect_list(struct("start", "end"))).alias("spans")
    duplicates = materialize(
        _find_duplicate_spans(docs, window).groupBy("doc_id").agg(spans)
    )
    spans = coalesce("spans", array())
    retained_parts = extract_outside_spans(col("text").cast("binary"), spans).cast(
        "ARRAY<STRING>"
    )
    return prefiltered_join(docs, duplicates, "doc_id", "left").select(
        *(
            "doc_id",
            octet_length("text").cast("bigint").alias("n_bytes"),
            spans.alias("spans"),
        ),
        concat_ws("", retained_parts).cast("binary").alias("kept"),
    )


def _find_duplicate_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return possibly overlapping spans covering all but the first occurrence of each window.

    A hot k-gram is used as an anchor only if the window has no alternative, which happens deep
    inside a frequent passage. Those segments are identical, so each batch shuffles only the first.
    """
    gram_size = max(1, min(window // 4, _MAX_ANCHOR_BYTES))
    segment_dtype = _segment_dtype(2 * window - gram_size)
    bucket_plan = plan_buckets(
        docs,
        _BUCKET_BYTES,
        lambda texts: hash_kgrams(to_byte_buffer(texts)[0], gram_size),
    )

    def partition_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hot_filter = build_hash_filter(bucket_plan.hot_keys)
        for batch in bounded_batches(batches):
            for segments, hashes in _extract_segments(
                batch, window, gram_size, hot_filter
            ):
                unique_idx, duplicate_spans = _deduplicate_segments(segments)
                yield pack_blocks(
                    "segment",
                    segments.take(unique_idx),
                    bucket_plan.of(hashes[unique_idx]),
                )
                yield pack_blocks(
                    "span", duplicate_spans, bucket_plan.of(duplicate_spans["doc_id"])
                )

    def find_bucket_duplicates(batches: Batches) -> Batches:
        segments = np.empty(0, segment_dtype)
        for blocks in batches:
            segments = np.concatenate(
                [segments, unpack_blocks("segment", segment_dtype, blocks)]
            )
            segments = segments.take(
                np.lexsort((segments["start"], segments["doc_id"]))
            )
            unique_idx, duplicate_spans = _deduplicate_segments(segments)
            segments = segments.take(unique_idx)
            yield _to_record_batch(
                np.concatenate(
                    [duplicate_spans, unpack_blocks("span", _SPAN_DTYPE, blocks)]
                )
            )
        yield _to_record_batch(_find_duplicate_windows(segments, window, gram_size))

    # Sort for determinism, so that a retried task builds the same batches and emits the same blocks.
    blocks = (
        docs.sortWithinPartitions("doc_id")
        .mapInArrow(partition_batches, BLOCK_SCHEMA)
        .groupBy("bucket")
    )
    return blocks.applyInArrow(
        find_bucket_duplicates, "doc_id BIGINT, start INT, end INT"
    )


def _segment_dtype(width: int) -> np.dtype:
    """Return the dtype for a segment's document position, anchor offset and zero-padded bytes."""
    header_fields = [
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("length", "<u2"),
        ("anchor", "<u2"),
    ]
    return np.dtype([*header_fields, ("bytes", "u1", (width,))])


def _extract_segments(
    batch: pa.RecordBatch, window: int, gram_size: int, hot_filter: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield segments and their anchor hashes. Each window belongs to exactly one segment."""
    data, offsets = to_byte_buffer(batch["text"])
    run_starts, anchors, hashes = find_anchor_runs(data, window, gram_size, hot_filter)
    # Runs were computed over the concatenated texts, so split them at document boundaries.
    boundaries = np.sort(
        np.concatenate([run_starts, offsets, np.maximum(offsets - window + 1, 0)])
    )
    boundaries = boundaries[run_start_mask(boundaries)]
    rows = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    valid_idx = np.flatnonzero(boundaries[:-1] + window <= offsets[rows + 1])

    width = 2 * window - gram_size
    segment_views = sliding_window_view(np.pad(data, (0, width)), width)
    for chunk in np.array_split(
        valid_idx, len(valid_idx) * width // _SEGMENT_BYTES_AT_ONCE + 1
    ):
        start, row = boundaries[chunk], rows[chunk]
        length = (boundaries[chunk + 1] - start + window - 1).astype(np.uint16)
        run_idx = np.searchsorted(run_starts, start, side="right") - 1
        segments = records(
            _segment_dtype(width),
            doc_id=batch["doc_id"].to_numpy()[row],
            start=start - offsets[row],
            length=length,
            anchor=anchors[run_idx] - start,
            bytes=segment_views[start]
            * (np.arange(width, dtype=np.uint16) < length[:, None]),
        )
        yield segments, hashes[run_idx]


def _deduplicate_segments(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each segment's first occurrence, and the spans of the duplicates.

    ``segments`` must be in corpus order.
    """
    data = segments["bytes"].ravel()
    width = segments["bytes"].shape[1]
    encoded = from_byte_buffer(
        data, np.arange(len(segments) + 1) * width
    ).dictionary_encode()
    dedup_keys = encoded.indices.to_numpy().astype(np.int64) << 16 | segments["length"]
    unique_idx = np.sort(np.unique(dedup_keys, return_index=True)[1])
    span_columns = (
        np.delete(segments[name], unique_idx) for name in ("doc_id", "start", "length")
    )
    return unique_idx, _merge_sorted_spans(*span_columns)


def _find_duplicate_windows(
    segments: np.ndarray, window: int, gram_size: int
) -> np.ndarray:
    """Return spans covering all but the first occurrence of each window.

    ``segments`` must be in corpus order.
    """
    data = segments["bytes"].ravel()
    width = segments["bytes"].shape[1]
    segment_starts = np.arange(len(segments)) * width
    anchors = segments["anchor"].astype(np.int64)
    matched_idx, is_group_start = group_by_prefix(
        data, segment_starts + anchors, np.zeros_like(segment_starts), gram_size
    )

    parent_idx, offset = explode_counts(segments["length"][matched_idx] - (window - 1))
    segment_idx = matched_idx[parent_idx]
    # Identical windows have the same anchor at the same relative offset.
    group_ids = (
        np.cumsum(is_group_start)[parent_idx] * window + anchors[segment_idx] - offset
    )
    starts = segment_starts[segment_idx] + offset
    repeated_idx, is_group_start = group_by_prefix(data, starts, group_ids, window)
    segment_idx, offset = np.divmod(
        np.sort(starts[repeated_idx[~is_group_start]]), width
    )
    return _merge_sorted_spans(
        segments["doc_id"][segment_idx], segments["start"][segment_idx] + offset, window
    )


def _merge_sorted_spans(
    ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Merge overlapping or adjacent spans. Starts and ends must both ascend within a document."""
    ends = starts + lengths
    is_start = run_start_mask(ids) | (starts > np.roll(ends, 1))
    return records(
        _SPAN_DTYPE,
        doc_id=ids[is_start],
        start=starts[is_start],
        end=ends[np.roll(is_start, -1)],
    )


def _to_record_batch(spans: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({name: spans[name] for name in _SPAN_DTYPE.names})
