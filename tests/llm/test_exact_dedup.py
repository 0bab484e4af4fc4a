"""Tests for lossless quotient filter merging and byte-exact deduplication of normalised text."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, pmod, xxhash64

from tests.compare import row_multiset, collect_rows
from tests.llm import made_up
from timepoint.llm import exact_dedup
from timepoint.llm.quotient_filter import FINGERPRINT_BITS, QuotientFilter

MAX_FINGERPRINT = 2**FINGERPRINT_BITS - 1
FINGERPRINTS = (
    st.integers(0, MAX_FINGERPRINT)
    | st.integers(0, 5)
    | st.integers(MAX_FINGERPRINT - 5, MAX_FINGERPRINT)
)


def normalise_whitespace(text):
    return re.sub(r"[\t-\r ]+", " ", text or "")


def group_ids_by_text(rows):
    """Group ids by normalised text, in ascending order with nulls last."""
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        groups[normalise_whitespace(text)].append(doc_id)
    return groups


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.dictionaries(FINGERPRINTS, st.integers(1, 2**40), min_size=1), min_size=1
    )
)
def test_merge_preserves_fingerprints_and_sums_counts(partial_counts):
    filters = [
        QuotientFilter.build(*np.array(sorted(counts.items())).T)
        for counts in partial_counts
    ]
    totals = sum(map(Counter, partial_counts), Counter())
    assert QuotientFilter.merge(filters).entries().T.tolist() == sorted(
        map(list, totals.items())
    )


def test_filter_uses_under_six_bytes_per_fingerprint():
    fingerprints = np.unique(
        np.random.default_rng(1).integers(MAX_FINGERPRINT, size=60_000)
    )
    _, _, *tables = QuotientFilter.build(fingerprints, np.ones_like(fingerprints))
    assert sum(map(len, tables)) < 6 * len(fingerprints)


@pytest.mark.parametrize("colliding", [False, True])
def test_assigns_duplicate_groups_despite_fingerprint_collisions(
    spark, monkeypatch, colliding
):
    if colliding:
        weak_fingerprint = pmod(xxhash64("digest"), lit(200))
        monkeypatch.setattr(
            exact_dedup, "_fingerprint", lambda ranges: weak_fingerprint
        )
    rows = made_up.with_duplicate_and_null_ids(made_up.awkward_corpus())
    result_df = exact_dedup.find_exact_duplicates(made_up.make_documents(spark, rows))
    assert row_multiset(result_df.drop("digest")) == Counter(
        (doc_id, ids[0], len(ids), doc_id == ids[0])
        for ids in group_ids_by_text(rows).values()
        for doc_id in ids
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    rows = made_up.with_duplicate_and_null_ids(made_up.awkward_corpus())
    docs = made_up.make_documents(spark, rows)
    deduplicated = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    deduplicated = collect_rows(deduplicated, "doc_id", "text")
    assert set(deduplicated) <= set(rows)
    assert sorted(
        (normalise_whitespace(text), doc_id) for doc_id, text in deduplicated
    ) == sorted((text, ids[0]) for text, ids in group_ids_by_text(rows).items())
