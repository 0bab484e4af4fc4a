"""Exact Jaccard self-join of shingle sets, using a size-aware heavy-light join.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018),
applied to the rarest shingles of each set. Small sets are joined on enumerated shingle pairs,
which are highly selective. Large sets would generate too many pairs, so they probe an inverted
index of single shingles instead. The size boundary between the two is chosen to minimize cost.

Posting lists are never expanded into document pairs. Identical sets are deduplicated to one
representative, and sets on a long posting list are grouped into a cluster (``family``) that appears
only once per list. Each set probes whole clusters and is compared with their members in tiles of
bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from timepoint.execution import materialize
from timepoint.llm.arrays import bounded_slices, from_byte_buffer, lengths_to_offsets
from timepoint.llm.frames import (
    get_unique_texts_by_id,
    prefiltered_join,
    with_group_min_id,
    exclude_documents,
)
from timepoint.llm.rare_shingles import find_rarest_shingles
from timepoint.llm.shingles import count_overlaps, shingle_sets
from timepoint.operators.graph import connected_components

# Approximate shingle budget for one side of a tile, and the fixed overhead charged per set.
_TILE_SHINGLES = 2**19
_SHINGLES_PER_SET = 2**9
# A subset is shuffled twice, for indexing and for probing; a posting list entry is only read.
_SUBSET_COST = 2


class SimilarityJoinResult(NamedTuple):
    """The result of ``find_similar_documents``."""

    members: DataFrame
    links: DataFrame


class _Candidates(NamedTuple):
    """Materialized tables describing all sets, the candidate sets and the comparisons to run."""

    sizes: DataFrame
    classes: DataFrame
    families: DataFrame
    visits: DataFrame
    shingles: DataFrame


def find_similar_documents(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> SimilarityJoinResult:
    """Find all document pairs whose shingle sets have a Jaccard similarity >= ``threshold``.

    A set contains the distinct ``width``-word n-grams of the full ``text``; a shorter text yields
    a single shingle. Words are split on ASCII whitespace, and only A-Z are lowercased. Shingles are
    compared by 64-bit hash. The threshold must exceed 0.5 and is evaluated as an exact fraction.

    ``members`` contains ``doc_id``, ``n_shingles`` and ``class_id``, the minimum id with an
    identical set. ``links`` has one ``src``, ``dst``, ``jaccard`` row per similar pair of classes.

    A text that is null or has no words yields an empty set, with its own class and no links. Rows
    with a null id are dropped, and duplicate ids are resolved by keeping the maximum text.
    Other columns are ignored. Empty input produces empty output.
    """
    ratio = _as_fraction(threshold)
    candidates = _generate_candidates(get_unique_texts_by_id(docs), width, ratio)
    links = _verify_candidates(
        candidates.visits,
        candidates.families,
        candidates.shingles,
        ["family"],
        ratio,
        _select_unique_pairs,
    )
    members = candidates.sizes.join(candidates.classes, "doc_id", "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(head_id, doc_id) AS class_id"
    )
    return SimilarityJoinResult(members, links)


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the connected component's minimum id.

    Similarity and edge cases follow ``find_similar_documents``, but redundant edges are skipped.
    Each cluster is first compared with its representative only. Members that match it are already
    connected, so a group of near duplicates of any size is processed in linear time.
    """
    ratio = _as_fraction(threshold)
    candidates = _generate_candidates(get_unique_texts_by_id(docs), width, ratio)
    representatives = candidates.families.selectExpr(
        "family", "family AS doc_id"
    ).distinct()
    core_edges = materialize(
        _verify_candidates(
            candidates.families, representatives, candidates.shingles, ["family"], ratio
        )
    )

    core_members = core_edges.selectExpr(
        "src AS doc_id", "dst AS family", "true AS is_core"
    )
    members = candidates.families.join(
        core_members, ["doc_id", "family"], "left"
    ).fillna({"is_core": False})
    probes = candidates.visits.join(
        core_members, ["doc_id", "family"], "left"
    ).withColumn(
        "is_core", expr("explode(if(is_core, array(false), array(false, true)))")
    )
    other_edges = _verify_candidates(
        probes,
        members,
        candidates.shingles,
        ["family", "is_core"],
        ratio,
        _select_spanning_pairs,
    )

    edges = core_edges.unionByName(other_edges).selectExpr("src", "dst", "dst AS place")
    nodes = candidates.shingles.selectExpr("doc_id AS node")
    components = materialize(connected_components(nodes, edges))
    doc_components = candidates.classes.join(components, expr("head_id = node"), "left")
    return candidates.sizes.join(doc_components, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, head_id, doc_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one full row, the one with the minimum id, per ``find_near_duplicate_groups`` group."""
    groups = find_near_duplicate_groups(docs, width, threshold)
    return exclude_documents(docs, groups.filter("doc_id != component_id"))


def _as_fraction(threshold: float) -> Fraction:
    ratio = Fraction(threshold).limit_denominator(10**6)
    if not Fraction(1, 2) < ratio <= 1:
        raise ValueError("The threshold must be over 0.5 and at most 1")
    return ratio


def _generate_candidates(docs: DataFrame, width: int, ratio: Fraction) -> _Candidates:
    """For each set, find the clusters covering all similar sets that precede it by (size, id)."""
    if width < 1:
        raise ValueError("A shingle holds at least one word")
    sets = materialize(find_rarest_shingles(docs, width, ratio))
    classes = materialize(
        with_group_min_id(sets.filter(F.size("tokens") > 0), ["digest"])
    )
    clusters, probes = _heavy_light_join(classes.filter("doc_id = head_id"), ratio)
    clusters = materialize(clusters.join(probes, "family", "left_semi"))

    @arrow_udf("BINARY")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        chunks = (shingle_sets(texts[rows], width) for rows in bounded_slices(texts))
        chunks = [
            from_byte_buffer(hashes, lengths_to_offsets(sizes))
            for hashes, sizes in chunks
        ]
        return pa.concat_arrays(chunks).cast(pa.binary())

    candidate_ids = probes.unionByName(clusters).selectExpr(
        "explode(array(doc_id, family)) AS doc_id"
    )
    texts = prefiltered_join(
        docs, materialize(candidate_ids.distinct()), "doc_id", "left_semi"
    )
    full_sets = texts.select("doc_id", compute_shingles("text").alias("shingles"))
    return _Candidates(
        sets.selectExpr("doc_id", "size AS n_shingles"),
        classes.select("doc_id", "head_id"),
        clusters,
        probes,
        materialize(full_sets.withColumn("size", expr("octet_length(shingles) DIV 8"))),
    )


def _heavy_light_join(sets: DataFrame, ratio: Fraction) -> tuple[DataFrame, DataFrame]:
    """Return the materialized cluster assignments and the candidate clusters for each set.

    A ``signature`` is a token or a token pair. Its ``reach`` is an upper bound on the set's overlap
    with any set that shares none of its rarer signatures. Similar sets always fall in the same
    size ``band`` or in adjacent bands.
    """
    band = floor(log("size") / math.log(1.01 / ratio)).alias("band")
    tokens = sets.select("*", band, posexplode("tokens").alias("nth", "token"))
    base_cols = ("doc_id", "size", "band", "nth")
    singles = tokens.selectExpr(
        *base_cols, "token AS signature", "shared - nth AS reach"
    )
    clusters = _assign_clusters(_select_index_signatures(singles, ratio))
    index = materialize(
        _build_inverted_index(_select_index_signatures(singles, ratio), clusters)
    )

    is_light = col("size") <= _size_boundary(singles, index)
    pairs = tokens.filter(is_light).withColumn(
        "rarer", expr("explode(slice(tokens, 1, nth))")
    )
    pairs = pairs.selectExpr(
        *base_cols, "xxhash64(rarer, token) AS signature", "shared - nth + 1 AS reach"
    )
    index = index.unionByName(
        _build_inverted_index(_select_index_signatures(pairs, ratio), clusters)
    )
    return clusters, _probe_inverted_index(
        singles.filter(~is_light).unionByName(pairs), index, ratio
    )


def _select_index_signatures(signatures: DataFrame, ratio: Fraction) -> DataFrame:
    """Keep signatures that can be a set's first match with a similar set at least as large."""
    return signatures.filter(
        _meets_threshold(col("reach"), col("size"), col("size"), ratio)
    )


def _build_inverted_index(signatures: DataFrame, clusters: DataFrame) -> DataFrame:
    """Index clusters by signature and probe band, with their smallest set and maximum ``reach``."""
    return (
        signatures.join(clusters, "doc_id")
        .groupBy("signature", "band", "family")
        .agg(
            F.min(struct("size", "doc_id")).alias("least"),
            F.max("reach").alias("their_reach"),
        )
        .withColumn("band", expr("explode(array(band, band + 1))"))
    )


def _size_boundary(singles: DataFrame, index: DataFrame) -> int:
    """Return the size cutoff that maximizes the savings of subset enumeration over index scans.

    Each token is either looked up and its posting list scanned, or paired with the ``nth`` tokens
    that are rarer than it.
    """
    keys = ["signature", "band"]
    probes = singles.groupBy(keys).agg(
        count("*").alias("sets"),
        F.sum("nth").alias("subsets"),
        F.max("size").alias("size"),
    )
    saving = expr(f"sets * (1 + nvl(count, 0)) - {_SUBSET_COST} * subsets")
    by_band = probes.join(index.groupBy(keys).count(), keys, "left").groupBy("band")
    band_stats = sorted(
        row[1:] for row in by_band.agg(F.max("size"), F.sum(saving)).collect()
    )
    sizes, savings = zip((0, 0), *band_stats, strict=True)
    return sizes[np.argmax(np.cumsum(savings))]


def _assign_clusters(signatures: DataFrame) -> DataFrame:
    """Assign each ``doc_id`` a ``family``: the representative of its longest posting list.

    The representative is the set with the fewest shingles rarer than the list's signature.
    """
    representative = min_by("doc_id", struct(expr("size - reach"), "doc_id"))
    posting_lists = signatures.groupBy("signature", "band").agg(
        representative.alias("family"), count("*").alias("length")
    )
    cluster_id = max_by("family", struct("length", "family")).alias("family")
    postings = signatures.join(materialize(posting_lists), ["signature", "band"])
    return materialize(postings.groupBy("doc_id").agg(cluster_id))


def _probe_inverted_index(
    probes: DataFrame, index: DataFrame, ratio: Fraction
) -> DataFrame:
    """Match each ``doc_id`` to clusters that may contain a similar set with a lower (size, id)."""
    max_overlap = least("reach", "their_reach")
    return materialize(
        probes.join(index, ["signature", "band"])
        .filter(struct("size", "doc_id") > col("least"))
        .filter(_meets_threshold(max_overlap, col("size"), col("least.size"), ratio))
        .select("doc_id", "family")
        .distinct()
    )


def _meets_threshold[Count: (Column, np.ndarray)](
    overlap: Count, size: Count, other_size: Count, ratio: Fraction
) -> Count:
    """Check whether sets with the given sizes and overlap meet the Jaccard threshold."""
    return ratio.denominator * overlap >= ratio.numerator * (
        size + other_size - overlap
    )


def _verify_candidates(
    probes: DataFrame,
    members: DataFrame,
    shingles: DataFrame,
    join_keys: list[str],
    ratio: Fraction,
    select_pairs: Callable[
        [np.ndarray, np.ndarray], np.ndarray
    ] = lambda similar, _: similar,
) -> DataFrame:
    """Return edges from probes (``src``) to similar members (``dst``) with the same join keys.

    Both sides of a large group are hashed into buckets, and each pair of buckets forms one tile.
    ``select_pairs`` picks a tile's edges from two masks: which pairs are similar, and where the
    probe has the greater (size, id).
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        sides = tile.filter(tile["is_visitor"]), tile.filter(
            pc.invert(tile["is_visitor"])
        )
        probe_ids, member_ids = (side["doc_id"].to_numpy() for side in sides)
        probe_sizes, member_sizes = (side["size"].to_numpy() for side in sides)
        overlap = count_overlaps(*(side["shingles"].combine_chunks() for side in sides))
        is_greater = (
            2 * (probe_sizes[:, None] - member_sizes)
            + (probe_ids[:, None] > member_ids)
            > 0
        )
        similar = _meets_threshold(overlap, probe_sizes[:, None], member_sizes, ratio)
        row, column = np.nonzero(select_pairs(similar, is_greater))
        overlap = overlap[row, column]
        jaccard = overlap / (probe_sizes[row] + member_sizes[column] - overlap)
        return pa.table(
            {"src": probe_ids[row], "dst": member_ids[column], "jaccard": jaccard}
        )

    def count_buckets(is_side: Column) -> Column:
        return ceil(
            F.sum(when(is_side, col("size") + _SHINGLES_PER_SET)) / _TILE_SHINGLES
        )

    def hash_or_replicate(is_side: Column, count_col: str) -> Column:
        bucket = array(pmod(xxhash64("doc_id"), col(count_col)))
        return explode(
            when(is_side, bucket).otherwise(sequence(lit(0), col(count_col) - 1))
        )

    is_probe = col("is_visitor")
    rows = materialize(
        probes.withColumn("is_visitor", lit(True))
        .unionByName(members.withColumn("is_visitor", lit(False)))
        .join(shingles.select("doc_id", "size"), "doc_id")
    )
    grid_sizes = rows.groupBy(*join_keys).agg(
        count_buckets(is_probe).alias("rows"), count_buckets(~is_probe).alias("columns")
    )
    return (
        rows.join(materialize(grid_sizes.dropna()), join_keys)
        .join(shingles.drop("size"), "doc_id")
        .withColumn("row", hash_or_replicate(is_probe, "rows"))
        .withColumn("column", hash_or_replicate(~is_probe, "columns"))
        .groupBy(*join_keys, "row", "column")
        .applyInArrow(compare_tile, "src BIGINT, dst BIGINT, jaccard DOUBLE")
    )


def _select_unique_pairs(similar: np.ndarray, is_greater: np.ndarray) -> np.ndarray:
    """Keep each pair once. The greater set always probes the other; the reverse may also occur."""
    return similar & is_greater


def _select_spanning_pairs(similar: np.ndarray, _: np.ndarray) -> np.ndarray:
    """Select a spanning forest of the similar pairs, preserving their connected components."""
    selected = np.zeros_like(similar)
    component = np.arange(similar.shape[1])
    for row in np.flatnonzero(similar.any(axis=1)):
        columns = np.flatnonzero(similar[row])
        adjacent_components, first_indices = np.unique(
            component[columns], return_index=True
        )
        selected[row, columns[first_indices]] = True
        if len(adjacent_components) > 1:
            component[np.isin(component, adjacent_components)] = adjacent_components[0]
    return selected
