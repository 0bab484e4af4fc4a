"""Test substring deduplication against a brute-force reference that tracks every window."""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_rows
from tests.llm import made_up
from timepoint.llm import queries, suffix_dedup
from timepoint.llm.suffix_sort import group_by_prefix


def brute_force_dedup(rows, window):
    """Yield each document's id, size in bytes, removed spans and retained bytes."""
    seen = set()
    for doc_id, text in made_up.max_text_by_id(rows).items():
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        retained = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(data), spans, retained


@pytest.mark.parametrize("depth", [1, 7, 8, 11, 20])
def test_radix_sort_orders_duplicate_windows(depth):
    data = bytes(random.Random(depth).choices(b"\0\xff", k=4000))
    starts = np.arange(len(data) - depth + 1)
    order, is_group_start = group_by_prefix(
        np.frombuffer(data, np.uint8), starts, 0 * starts, depth
    )
    starts_by_prefix = {}
    for start in starts.tolist():
        starts_by_prefix.setdefault(data[start : start + depth], []).append(start)
    assert [
        group.tolist() for group in np.split(order, np.flatnonzero(is_group_start)[1:])
    ] == [group for _, group in sorted(starts_by_prefix.items()) if len(group) > 1]


@pytest.mark.parametrize("window", [5, 37, 100])
def test_removes_only_later_occurrences_of_each_window(
    spark, configure, monkeypatch, window
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 25})
    monkeypatch.setattr(suffix_dedup, "_SEGMENT_BYTES_AT_ONCE", 100_000)
    rows = made_up.with_duplicate_and_null_ids(made_up.awkward_corpus(seed=window))
    result_df = suffix_dedup.remove_duplicate_substrings(
        made_up.make_documents(spark, rows), window
    )
    assert sorted(collect_rows(result_df)) == list(brute_force_dedup(rows, window))


def test_match_requires_full_window_within_one_document(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=100))
    rows = enumerate(
        [text[:50], text[50:], text, text[:99] + "!", f"é{text}è", f"ʩ{text}é"]
    )
    result_df = suffix_dedup.remove_duplicate_substrings(
        made_up.make_documents(spark, rows).coalesce(1)
    )
    retained = [data for *_, data in sorted(collect_rows(result_df))]
    assert list(map(len, retained[:4])) == [50, 50, 100, 100]
    assert retained[4:] == ["éè".encode(), b"\xca\xa9"]


@pytest.mark.parametrize("folder", ["tiny", "empty_corpus"])
def test_query_hashes_retained_bytes(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = brute_force_dedup(zip(docs["doc_id"], docs["text"], strict=True), 100)
    assert sorted(collect_rows(queries.suffix_dedup(spark, data_dir))) == [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in expected
    ]
