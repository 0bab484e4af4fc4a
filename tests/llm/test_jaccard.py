"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from tests.compare import collect_column, collect_rows
from tests.llm import made_up
from timepoint.llm import jaccard
from timepoint.llm.shingles import shingle_sets


def shingles(text, width):
    words = text.encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similarity_join(rows, width, threshold):
    """Return each id's (shingle count, class id) and the similarity of each matching class pair.

    Documents with identical non-empty shingle sets share an equivalence class.
    """
    members, classes = {}, {}
    for doc_id, text in made_up.max_text_by_id(rows).items():
        shingle_set = shingles(text, width)
        members[doc_id] = len(shingle_set), (
            classes.setdefault(shingle_set, doc_id) if shingle_set else doc_id
        )
    edges = {}
    for (src_set, src), (dst_set, dst) in combinations(classes.items(), 2):
        overlap = len(src_set & dst_set)
        if (
            similarity := Fraction(overlap, len(src_set) + len(dst_set) - overlap)
        ) >= Fraction(threshold):
            edges[src, dst] = float(similarity)
    return members, edges


def test_shingles_are_independent_of_batch_offset():
    texts = pa.array(made_up.EDGE_CASE_TEXTS)
    for i, text in enumerate(made_up.EDGE_CASE_TEXTS):
        hashes, (size,) = shingle_sets(texts[i : i + 1], 2)
        assert size == len(shingles(text or "", 2))
        assert (
            hashes.tolist()
            == shingle_sets(pa.array([text], pa.string()), 2)[0].tolist()
        )


@pytest.mark.parametrize(
    ("width", "threshold", "boundary"),
    [(5, "0.8", None), (3, "0.9", 1000), (1, "0.6", 0)],
    ids=["by cost", "subsets", "lists"],
)
def test_finds_each_similar_pair_once_for_any_size_boundary(
    spark, monkeypatch, width, threshold, boundary
):
    monkeypatch.setattr(jaccard, "_TILE_SHINGLES", 4000)
    if boundary is not None:
        monkeypatch.setattr(jaccard, "_size_boundary", lambda *tables: boundary)
    rows = made_up.awkward_corpus(seed=width)
    members, edges = brute_force_similarity_join(rows, width, threshold)

    result = jaccard.find_similar_documents(
        made_up.make_documents(spark, rows), width, float(threshold)
    )

    assert sorted(collect_rows(result.members)) == [
        (doc_id, *rest) for doc_id, rest in members.items()
    ]
    pairs = [
        ((min(ids), max(ids)), similarity)
        for *ids, similarity in collect_rows(result.links)
    ]
    assert sorted(pairs) == sorted(edges.items())


def test_size_boundary_enumerates_small_sets_with_frequent_shingles_and_scans_large_sets(
    spark,
):
    postings = [
        (size, size, i, i) for size in (10, 40, 4000) for i in range(size // 10 + 2)
    ]
    postings_df = spark.createDataFrame(
        postings, "size INT, band INT, nth INT, signature INT"
    )
    inverted_lists_df = postings_df.selectExpr(
        "signature", "band", "explode(sequence(1, 20)) AS family"
    )
    assert jaccard._size_boundary(postings_df, inverted_lists_df) == 40


def test_keeps_one_row_per_cluster_including_large_cluster_near_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "_TILE_SHINGLES", 50_000)
    rng = random.Random(7)
    original = made_up.generate_words(rng, 150)
    variants = (
        " ".join(made_up.apply_random_edits(rng, original, rng.randint(1, 8)))
        for _ in range(500)
    )
    rows = made_up.with_duplicate_and_null_ids(made_up.awkward_corpus()) + list(
        enumerate(variants, 10_000)
    )
    members, edges = brute_force_similarity_join(rows, 5, "0.8")
    clusters = {class_id: {class_id} for _, class_id in members.values()}
    for src, dst in edges:
        if clusters[src] is not clusters[dst]:
            clusters |= dict.fromkeys(merged := clusters[src] | clusters[dst], merged)
    docs = made_up.make_documents(spark, rows)

    deduplicated_df = jaccard.drop_near_duplicates(docs)

    assert deduplicated_df.columns == docs.columns
    assert sorted(collect_column(deduplicated_df, "doc_id")) == sorted(
        {min(cluster) for cluster in clusters.values()}
    )


@pytest.mark.parametrize("threshold", [0.5, 1.1])
def test_rejects_out_of_range_threshold(spark, threshold):
    with pytest.raises(ValueError, match="threshold"):
        jaccard.find_near_duplicate_groups(
            made_up.make_documents(spark, []), threshold=threshold
        )
