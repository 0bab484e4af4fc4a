"""Build evenly sized shards that co-locate linked documents, using balanced label propagation.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013).
Each pass uses a join to count every document's neighbours per shard, proposes moving it to the
shard with the most neighbours, and approves as many moves as the shard size constraints allow.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from timepoint.execution import materialize, release
from timepoint.llm.frames import with_group_min_id, with_preceding_weight

# Moves are approved in buckets: at most this many, or one per shard pair if that is more.
_MOVE_BUCKETS = 2**15
MAX_SHARDS = 1024


def assign_shards(
    docs: DataFrame, links: DataFrame, shards: int, slack: float = 0.01, passes: int = 8
) -> DataFrame:
    """Return each ``doc_id`` with its ``size``, zero-based ``shard`` and consecutive in-shard ``slot``.

    ``links`` holds undirected edges between ``src`` and ``dst`` ids. Linked documents start evenly
    distributed and are reassigned for up to ``passes`` iterations. Unlinked documents do not affect
    the edge cut, so they are assigned last to balance the load. Each shard ends up within ``slack``
    of the mean size, plus or minus one document. Components too large for one shard are split.

    Sizes that are null or below 1 count as 1. Rows with a null id are dropped, and rows sharing an
    id are deduplicated to the maximum size. Duplicate links, self-loops, links with a null or
    unknown id, and extra columns are ignored. Ties go to the lower shard number.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be from 1 to {MAX_SHARDS}")
    size = F.max(greatest(col("size").cast("bigint"), lit(1))).alias("size")
    nodes = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(size)
    edges = _build_edges(docs.select("doc_id"), links)
    degrees = edges.groupBy("doc_id").agg(count("*").alias("degree"))
    nodes = materialize(nodes.join(degrees, "doc_id", "left"))
    is_linked = col("degree").isNotNull()
    totals = dict(nodes.groupBy(is_linked).agg(F.sum("size")).collect())
    linked_size = totals.get(True, 0)
    unlinked_size = totals.get(False, 0)
    mean_load = (linked_size + unlinked_size) / shards

    loads = np.zeros(shards, np.int64)
    materialized = labels = materialize(
        _assign_to_least_loaded(nodes.filter(is_linked), loads, linked_size)
    )
    for shard, load in labels.groupBy("shard").agg(F.sum("size")).collect():
        loads[shard] = load
    for iteration in range(passes):
        proposals = materialize(_propose_moves(labels, edges, shards, iteration))
        release(materialized)
        move_buckets = proposals.filter("parcel IS NOT NULL").groupBy(
            "parcel", "shard", "target"
        )
        move_buckets = move_buckets.agg(
            F.sum("size").alias("size"), F.sum("gain").alias("gain")
        ).toArrow()
        approved_ids, loads = _approve_moves(
            move_buckets,
            loads,
            mean_load * (1 - slack),
            mean_load * (1 + slack),
            unlinked_size,
        )
        materialized = proposals
        labels = _apply_moves(proposals, approved_ids)
        if not len(approved_ids):
            break

    assignments = labels.unionByName(
        _assign_to_least_loaded(nodes.filter(~is_linked), loads, unlinked_size)
    ).drop("degree")
    with_slots = with_preceding_weight(
        materialize(assignments), "slot", ["shard"], lit(1), ["doc_id"]
    )
    return with_slots.select("doc_id", "size", "shard", "slot")


def links_within_groups(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link each ``doc_id`` to the minimum id with the same keys, skipping rows with null keys."""
    grouped = with_group_min_id(docs.select("doc_id", *keys).dropna(), keys)
    return grouped.filter("doc_id != head_id").selectExpr(
        "doc_id AS src", "head_id AS dst"
    )


def _build_edges(ids: DataFrame, links: DataFrame) -> DataFrame:
    """Materialize the distinct, valid ``(doc_id, neighbour)`` edges in both directions."""
    valid_edges = (
        links.filter("src != dst")
        .selectExpr("least(src, dst) AS doc_id", "greatest(src, dst) AS neighbour")
        .distinct()
        .join(ids, "doc_id", "left_semi")
        .join(ids.selectExpr("doc_id AS neighbour"), "neighbour", "left_semi")
    )
    symmetrize_expr = (
        "stack(2, doc_id, neighbour, neighbour, doc_id) AS (doc_id, neighbour)"
    )
    return materialize(valid_edges.selectExpr(symmetrize_expr))


def _assign_to_least_loaded(
    nodes: DataFrame, loads: np.ndarray, total_size: int
) -> DataFrame:
    """Assign each node a ``shard``, filling the least-loaded shards to a common target load."""
    target_load = (
        (np.cumsum(np.sort(loads)) + total_size) / np.arange(1, len(loads) + 1)
    ).min()
    bounds = lit(np.cumsum(np.maximum(target_load - loads, 0))[:-1].tolist()).cast(
        "ARRAY<DOUBLE>"
    )
    midpoint = col("ahead") + col("size") / 2
    shard = F.size(F.filter(bounds, lambda bound: bound <= midpoint))
    with_offsets = with_preceding_weight(nodes, "ahead", [], col("size"), ["doc_id"])
    return with_offsets.select("doc_id", "size", "degree", shard.alias("shard"))


def _propose_moves(
    labels: DataFrame, edges: DataFrame, shards: int, seed: int
) -> DataFrame:
    """Add each proposed move's ``target``, link ``gain`` and move bucket (``parcel``) to the labels.

    A document can only move to a shard with a higher-ranked neighbour, ranking by higher degree
    and then lower id. Otherwise two neighbours would swap shards on every pass.
    """
    rank = struct("degree", bitwise_not("doc_id").alias("seniority"))
    votes = (
        edges.join(labels, "doc_id")
        .groupBy(expr("neighbour AS voter"), expr("shard AS target"))
        .agg(count("*").alias("votes"), F.max(rank).alias("leader"))
    )
    current_shard_votes = F.sum(when(expr("target = shard"), col("votes")).otherwise(0))
    best_move = F.min(
        when(col("leader") > rank, struct(expr("-votes AS lack"), "target"))
    )
    buckets_per_pair = max(1, _MOVE_BUCKETS // shards**2)
    salt = pmod(xxhash64("doc_id", lit(seed)), lit(buckets_per_pair))
    move_bucket = (col("shard") * shards + col("target")) * buckets_per_pair + salt
    return (
        labels.join(votes, expr("doc_id = voter"))
        .groupBy(*labels.columns)
        .agg(
            best_move["target"].alias("target"),
            (-best_move["lack"] - current_shard_votes).alias("gain"),
        )
        .withColumn("parcel", when(col("gain") > 0, move_bucket))
    )


def _approve_moves(
    move_buckets: pa.Table,
    loads: np.ndarray,
    min_load: float,
    max_load: float,
    unlinked_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the approved move bucket ids and the resulting shard loads.

    All buckets start out approved so that opposing moves cancel. Those with the lowest gain per
    unit size are then revoked while any shard exceeds ``max_load``, or while unlinked documents
    cannot fill every shard to ``min_load``. Shards that were already out of bounds may remain so.
    """
    move_buckets = move_buckets.sort_by("parcel")
    bucket_ids, source, target, size, gain = (
        column.to_numpy() for column in move_buckets.columns
    )
    capacities = np.maximum(loads, max_load)
    max_deficit = max(unlinked_size, np.maximum(min_load - loads, 0).sum())
    inbound = [[] for _ in loads]
    outbound = [[] for _ in loads]
    for idx in np.argsort(-gain / size, kind="stable"):
        inbound[target[idx]].append(idx)
        outbound[source[idx]].append(idx)
    is_approved = np.ones(len(bucket_ids), bool)
    new_loads = loads.copy()
    np.add.at(new_loads, target, size)
    np.subtract.at(new_loads, source, size)
    while True:
        if (new_loads > capacities).any():
            idx = inbound[np.argmax(new_loads - capacities)].pop()
        elif np.maximum(min_load - new_loads, 0).sum() > max_deficit:
            idx = outbound[np.argmax(np.minimum(loads, min_load) - new_loads)].pop()
        else:
            return bucket_ids[is_approved], new_loads
        if is_approved[idx]:
            is_approved[idx] = False
            new_loads[target[idx]] -= size[idx]
            new_loads[source[idx]] += size[idx]


def _apply_moves(proposals: DataFrame, approved_ids: np.ndarray) -> DataFrame:
    """Return the labels after the approved moves. The move bucket count bounds the broadcast size."""
    approved_buckets = proposals.sparkSession.createDataFrame(
        pa.table({"granted": approved_ids})
    )
    joined = proposals.join(
        broadcast(approved_buckets), expr("parcel = granted"), "left"
    )
    return joined.selectExpr(
        "doc_id", "size", "degree", "nvl2(granted, target, shard) AS shard"
    )
