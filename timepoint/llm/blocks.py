"""Pack many small records into a few compressed blocks for shuffling.

Spark's per-row overhead outweighs a shingle hash or a short text span. Operators that emit a
record for every few bytes of text therefore pack the records for each bucket into a single row,
and let Spark group those rows by bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from timepoint.execution import shuffle_partitions
from timepoint.llm.arrays import run_start_mask, splitmix64

BLOCK_SCHEMA = "bucket BIGINT, kind STRING, block BINARY"

_EXCERPT_BYTES = 2048
_MIN_SAMPLE_BYTES = 2**20
_MIN_SAMPLE_RATE = 2**-14
_HOT_SAMPLE_COUNT = 8
_MAX_HOT_KEYS = 2**20


def pack_blocks(kind: str, rows: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Compress the structured array ``rows`` into one block per bucket, preserving row order."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    rows, bucket_ids = rows.take(order), bucket_ids[order]
    starts = np.flatnonzero(run_start_mask(bucket_ids))
    row_bytes = rows.view(np.uint8).reshape(len(rows), rows.itemsize)
    fields = [
        (row_bytes[:, byte_range], layout) for byte_range, layout in _fields(rows.dtype)
    ]
    compress = zstandard.ZstdCompressor().compress
    blocks = [
        compress(b"".join(field[start:end].ravel(layout) for field, layout in fields))
        for start, end in pairwise([*starts, len(rows)])
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[starts].astype(np.int64),
            "kind": pa.repeat(kind, len(blocks)),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def unpack_blocks(
    kind: str, dtype: np.dtype, blocks: pa.Table | pa.RecordBatch
) -> np.ndarray:
    """Decompress the blocks of the given ``kind`` into a structured array."""
    decompress = zstandard.ZstdDecompressor().decompress
    fields = _fields(dtype)
    chunks = [np.empty((0, dtype.itemsize), np.uint8)]
    for block_kind, block in zip(
        blocks["kind"].to_pylist(), blocks["block"], strict=True
    ):
        if block_kind == kind:
            data = np.frombuffer(decompress(block.as_buffer()), np.uint8)
            num_rows = len(data) // dtype.itemsize
            chunks.append(np.empty((num_rows, dtype.itemsize), np.uint8))
            for byte_range, layout in fields:
                field = data[num_rows * byte_range.start : num_rows * byte_range.stop]
                chunks[-1][:, byte_range] = field.reshape((num_rows, -1), order=layout)
    return np.concatenate(chunks).reshape(-1).view(dtype)


def _fields(dtype: np.dtype) -> list[tuple[slice, str]]:
    """Return each field's byte range and memory layout. Numbers compress best byte-shuffled."""
    return [
        (slice(offset, offset + field.itemsize), "C" if field.shape else "F")
        for field, offset in dtype.fields.values()
    ]


@dataclass(frozen=True)
class BucketPlan:
    """The bucket count for a corpus, and the hot keys that would skew a bucket.

    Hot keys and their counts are estimated from a sample, as in a range partitioner. The sample
    only affects load balancing, never the result.
    """

    count: int
    hot_keys: np.ndarray
    hot_counts: np.ndarray

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the bucket id for each 64-bit key."""
        return ((splitmix64(keys) >> 32) * self.count) >> 32


def plan_buckets(
    docs: DataFrame, bucket_bytes: int, extract_keys: Callable[[pa.Array], np.ndarray]
) -> BucketPlan:
    """Plan a bucket per ``bucket_bytes`` of text. ``extract_keys`` maps texts to 64-bit keys."""

    def count_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = np.unique(extract_keys(batch["excerpt"]), return_counts=True)
            yield pa.record_batch({"key": keys.view(np.int64), "seen": counts})

    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    fraction = min(1.0, max(_MIN_SAMPLE_RATE, _MIN_SAMPLE_BYTES / total_bytes))
    hot_keys = (
        _sample_excerpts(docs, fraction)
        .mapInArrow(count_keys, "key BIGINT, seen BIGINT")
        .groupBy("key")
        .agg(F.sum("seen").alias("seen"))
        .filter(col("seen") >= _HOT_SAMPLE_COUNT)
        .orderBy(desc("seen"), "key")
        .limit(_MAX_HOT_KEYS)
        .toArrow()
    )
    num_buckets = max(
        2 * shuffle_partitions(docs.sparkSession), math.ceil(total_bytes / bucket_bytes)
    )
    return BucketPlan(
        num_buckets,
        hot_keys["key"].to_numpy().view(np.uint64),
        hot_keys["seen"].to_numpy() / fraction,
    )


def _sample_excerpts(docs: DataFrame, fraction: float) -> DataFrame:
    """Sample byte excerpts uniformly across all documents and offsets."""

    def is_sampled(start: Column) -> Column:
        return pmod(xxhash64("doc_id", start), lit(2**32)) < fraction * 2**32

    starts = sequence(lit(0), octet_length("text"), lit(_EXCERPT_BYTES))
    sampled_start = explode(F.filter(starts, is_sampled)).alias("start")
    excerpt = substring("data", col("start") + 1, _EXCERPT_BYTES).alias("excerpt")
    return (
        docs.withColumn("data", expr("BINARY(text)"))
        .select("data", sampled_start)
        .select(excerpt)
    )
