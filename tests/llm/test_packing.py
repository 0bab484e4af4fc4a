"""Tests for sequence packing: token preservation, padding overhead and the least-squares solver."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_rows
from tests.llm import made_up
from timepoint.llm import packing_plan, queries
from timepoint.llm.packing import assemble_sequences, pack_documents
from timepoint.llm.tokens import BatchEncoder


def load_tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_to_bytes(texts):
    encodings = load_tokenizer().encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 0], "<u4").tobytes() for encoding in encodings]


def checked_sequence_lengths(segments_df):
    """Assert that sequence ids and offsets are contiguous, and return sorted sequence lengths."""
    token_counts = Counter()
    for sequence_id, offset, length in sorted(
        collect_rows(segments_df, "sequence_id", "offset", "length")
    ):
        assert offset == token_counts[sequence_id]
        assert length > 0
        token_counts[sequence_id] += length
    assert list(token_counts) == list(range(len(token_counts)))
    return sorted(token_counts.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(name):
    tokenizer = load_tokenizer(name)
    encoder = BatchEncoder(tokenizer.to_str())
    fragments = [
        *" \n\t\u00a0\u2003\x85\x1c'aAé1.,!à😀",
        "  ",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(fragments)).map("".join), min_size=1
        )
    )
    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]

    assert_token_ids_match()


@pytest.mark.parametrize("seed", range(5))
def test_repeat_counts_solve_non_negative_least_squares(seed):
    window, rng = 48, np.random.default_rng(seed)
    histogram = rng.integers(10**5, size=window) * rng.integers(2, size=window)
    histogram[0] = 0
    combinations = packing_plan.enumerate_combinations(window)
    assert set(combinations.sum(axis=0)) == {window}
    matrix = np.array(
        [np.bincount(column, minlength=window) for column in combinations.T]
    )

    repeat_counts = packing_plan.fit_repeat_counts(combinations, histogram)

    negative_gradient = matrix @ (
        (histogram - repeat_counts @ matrix) * np.arange(window) / window
    )
    assert repeat_counts.min() >= 0
    assert negative_gradient.max() < 0.1
    assert np.abs(negative_gradient[repeat_counts > 0]).max() < 1e-3
    assert np.count_nonzero(repeat_counts) < window


@pytest.mark.parametrize("scale", [300, 10**9])
def test_typical_histogram_packs_with_little_padding_and_few_splits(scale):
    lengths = np.arange(256)
    histogram = (scale * lengths / 60 * np.exp(-lengths / 60)).astype(np.int64)
    slots, num_windows = packing_plan.plan_slots(histogram, max_gap=4)
    assert histogram @ lengths > 0.999 * num_windows * 256
    assert sum(slot.pieces for slot in slots) == histogram.sum()
    assert (
        sum(slot.pieces for slot in slots if slot.stride != 256)
        < 0.01 * histogram.sum()
    )


def test_segments_reconstruct_every_document(spark):
    rows = made_up.awkward_corpus()
    segments_df = pack_documents(
        made_up.make_documents(spark, rows), window=64, max_gap=2
    )
    reconstructed, byte_sizes = defaultdict(bytes), {}
    for doc_id, start, length, ids, doc_tokens, *_ in sorted(collect_rows(segments_df)):
        assert (4 * start, 4 * length) == (len(reconstructed[doc_id]), len(ids))
        reconstructed[doc_id] += ids
        assert byte_sizes.setdefault(doc_id, 4 * doc_tokens) == 4 * doc_tokens
    ids, texts = zip(*rows, strict=True)
    assert reconstructed == dict(zip(ids, encode_to_bytes(texts), strict=True))
    assert byte_sizes == {doc_id: len(data) for doc_id, data in reconstructed.items()}
    assert set(checked_sequence_lengths(segments_df)[1:]) <= {62, 63, 64}


def test_splits_documents_that_do_not_fit_and_keeps_duplicate_and_null_ids(spark):
    rows = [(None, " a" * 9), *[(7, " a" * 9)] * 8]
    segments_df = pack_documents(
        made_up.make_documents(spark, rows), window=16, max_gap=2
    )
    assert checked_sequence_lengths(segments_df) == [10] + [16] * 5

    sequences = collect_rows(
        assemble_sequences(segments_df, 16, padding_id=1).orderBy("sequence_id")
    )
    assert (
        b"".join(ids for _, ids, _ in sequences)
        == encode_to_bytes([" a" * 9])[0] * 9 + b"\1\0\0\0" * 6
    )
    assert [lengths for *_, lengths in sequences[:2]] == [[10, 6], [4, 10, 2]]


def test_empty_input_produces_no_segments(spark):
    assert pack_documents(made_up.make_documents(spark, [])).count() == 0


def test_query_returns_correct_checksum_for_each_segment(spark, tiny):
    docs = pq.read_table(f"{tiny}/documents.parquet").to_pydict()
    encoded_docs = dict(zip(docs["doc_id"], encode_to_bytes(docs["text"]), strict=True))
    segments_df = queries.sequence_packing(spark, tiny)
    for doc_id, start, length, checksum, *_ in collect_rows(segments_df):
        assert checksum == zlib.crc32(
            encoded_docs[doc_id][4 * start : 4 * (start + length)]
        )
    sequence_lengths = checked_sequence_lengths(segments_df)
    assert 4 * sum(sequence_lengths) == sum(map(len, encoded_docs.values()))
    assert 1008 <= sequence_lengths[1] <= sequence_lengths[-1] <= 1024
