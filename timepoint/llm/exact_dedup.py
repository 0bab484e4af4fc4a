"""Exact deduplication with counting quotient filters.

Each partition counts its text fingerprints in one filter per fingerprint range, and the filters
are then merged by range. A text whose fingerprint occurs once is unique. Only the remaining
duplicate candidates are shuffled and compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    min_by,
    pmod,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from timepoint.execution import materialize, shuffle_partitions
from timepoint.llm.arrays import run_start_mask
from timepoint.llm.frames import prefiltered_join, row_hash, with_group_min_id
from timepoint.llm.quotient_filter import FINGERPRINT_BITS, QuotientFilter

_ROWS_PER_RANGE = 2**21
_FILTERS_PER_BATCH = 2**12
_FILTER_SCHEMA = (
    "range BIGINT, slots BIGINT, remainder_bits BIGINT, "
    "occupied BINARY, run_ends BINARY, remainders BINARY, counts BINARY"
)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group rows whose full ``text`` is identical after collapsing whitespace runs to one space.

    Returns per row: ``doc_id``; ``keep_id``, the smallest id in its group; ``group_size``; a
    ``kept`` flag; and ``digest``, the SHA-256 of the normalised text.

    Null text is treated as empty. Identical rows each count towards the group size and each appear
    in the output. A row with a null id is kept only if its group has no non-null id. Other columns
    are ignored, and empty input produces empty output.
    """
    keyed_docs = docs.select("doc_id", _row_key(), "text")
    digests = materialize(
        keyed_docs.select("doc_id", "row_key", _sha256(_normalise_whitespace()))
    )
    candidate_keys = _find_duplicate_candidates(digests)

    candidates = prefiltered_join(keyed_docs, candidate_keys, "row_key", "left_semi")
    candidates = materialize(
        candidates.select("doc_id", _normalise_whitespace().alias("text"))
    )
    verified = with_group_min_id(candidates, ["text"]).select(
        "doc_id", col("head_id").alias("keep_id"), "group_size", _sha256(col("text"))
    )
    unique_docs = prefiltered_join(
        digests, candidate_keys, "row_key", "left_anti"
    ).selectExpr("doc_id", "doc_id AS keep_id", "1L AS group_size", "digest")
    return unique_docs.unionByName(verified).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one full ``kept`` row per ``find_exact_duplicates`` group, even if it is repeated."""
    digests = docs.select(_row_key(), xxhash64(_normalise_whitespace()).alias("digest"))
    candidate_keys = _find_duplicate_candidates(materialize(digests))
    keyed_docs = docs.select(_row_key(), struct("*").alias("row"))
    sort_key = struct(isnull("doc_id"), "doc_id", row_hash())
    deduped = (
        prefiltered_join(keyed_docs, candidate_keys, "row_key", "left_semi")
        .select("row.*")
        .groupBy(_normalise_whitespace())
        .agg(min_by(struct("*"), sort_key).alias("row"))
    )
    unique_docs = prefiltered_join(keyed_docs, candidate_keys, "row_key", "left_anti")
    return unique_docs.select("row.*").unionByName(deduped.select("row.*"))


def _normalise_whitespace() -> Column:
    """Collapse whitespace runs. The pattern skips single spaces, the most common case and a no-op."""
    return regexp_replace(
        coalesce("text", lit("")), r"[\t-\r ](?:[\t-\r ]+|(?<! ))", " "
    )


def _sha256(text: Column) -> Column:
    return unhex(sha2(text, 256)).alias("digest")


def _row_key() -> Column:
    """Return a join key that is stable across scans. Rows that share it are verified together."""
    return xxhash64("doc_id", when(isnull("doc_id"), col("text"))).alias("row_key")


def _find_duplicate_candidates(digests: DataFrame) -> DataFrame:
    """Materialize the ``row_key`` of each row whose ``digest`` fingerprint is not unique."""
    num_ranges = max(
        shuffle_partitions(digests.sparkSession), digests.count() // _ROWS_PER_RANGE
    )
    fingerprints = digests.select(
        "row_key", _fingerprint(num_ranges).alias("fingerprint")
    )
    duplicates = (
        fingerprints.select("fingerprint")
        .mapInArrow(_build_filters, _FILTER_SCHEMA)
        .groupBy("range")
        .applyInArrow(_find_duplicate_fingerprints, "fingerprint BIGINT")
    )
    candidates = prefiltered_join(
        fingerprints, materialize(duplicates), "fingerprint", "left_semi"
    )
    return materialize(candidates.select("row_key"))


def _fingerprint(num_ranges: int) -> Column:
    return pmod(xxhash64("digest"), lit(num_ranges << FINGERPRINT_BITS))


def _build_filters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    all_fingerprints = pa.chunked_array(
        [batch["fingerprint"] for batch in batches], pa.int64()
    )
    fingerprints, counts = np.unique(all_fingerprints.to_numpy(), return_counts=True)
    range_ids, fingerprints = np.divmod(fingerprints, 2**FINGERPRINT_BITS)
    filters = [
        {"range": range_ids[start]}
        | QuotientFilter.build(fingerprints[start:end], counts[start:end])._asdict()
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(range_ids)), len(range_ids)]
        )
    ]
    if filters:
        yield pa.RecordBatch.from_pylist(filters)


def _find_duplicate_fingerprints(filters: pa.Table) -> pa.Table:
    fingerprints, counts = QuotientFilter.merge(
        QuotientFilter.merge(QuotientFilter(**row) for row in batch.to_pylist())
        for batch in filters.drop_columns("range").to_batches(_FILTERS_PER_BATCH)
    ).entries()
    range_start = filters["range"][0].as_py() << FINGERPRINT_BITS
    return pa.table({"fingerprint": range_start + fingerprints[counts > 1]})
