"""Connected components, shortest paths and PageRank over edges with ``src`` and ``dst`` columns.

A bus network has a diameter of hundreds of hops, so one Spark job per hop would be far too slow.
Edges are instead sorted by ``place``, a numeric locality key that is similar for nearby edges, and
partitioned into blocks: at least one per core, each with a bounded edge count. A task traverses a
whole block locally, and Spark shuffles only the messages between blocks. A high-degree node's edges
may span many blocks. ``place`` affects performance only.

Functions that run in tasks are nested, so executors do not need this package installed.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    expr,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructType

from timepoint.execution import materialize, materialize_result, release, scratch_folder
from timepoint.sources import files
from timepoint.sources.parquet import write_parquet

BLOCK_EDGES_SETTING = "spark.timepoint.blockEdges"
DEFAULT_BLOCK_EDGES = 250_000
# Number of blocks whose results merge into one block at the next level, subject to the size limit.
_FAN_IN = 16
_STEPS_PER_JOB = 5


class Blocks(NamedTuple):
    """A Parquet dataset partitioned by ``block``, so each block can be read independently."""

    spark: SparkSession
    folder: str
    schema: StructType

    @classmethod
    def write(cls, df: DataFrame) -> Blocks:
        """Write ``df`` to scratch storage, partitioned by block."""
        folder = scratch_folder(df.sparkSession, "blocks")
        write_parquet(df.withColumn("part", F.col("block")), f"{folder}/rows", "part")
        return cls(df.sparkSession, folder, df.schema)

    def path(self, block: int) -> str:
        """Return the partition path of a block."""
        return f"{self.folder}/rows/part={block}"

    def read(self, paths: Iterable[str] = ()) -> DataFrame:
        """Read the given paths, or all blocks if none are given."""
        df = self.spark.read.schema(self.schema).parquet(
            *[*paths] or [f"{self.folder}/rows"]
        )
        return df.drop("part")


def _assign_blocks(
    edges: DataFrame, num_edges: int, min_partitions: int, sort_cols: Sequence[str] = ()
) -> DataFrame:
    """Sort materialized edges into at least ``min_partitions`` partitions, and add ``block``."""
    max_block_edges = int(
        edges.sparkSession.conf.get(BLOCK_EDGES_SETTING, str(DEFAULT_BLOCK_EDGES))
    )
    sort_cols = ["place", "src", "dst", *sort_cols]
    # Spark's row ids hold the partition id in the upper bits and the row index in the lower 33.
    row_index = F.col("block") % 2**33
    return (
        edges.repartitionByRange(
            max(min_partitions, math.ceil(1.25 * num_edges / max_block_edges), 1),
            *sort_cols,
        )
        .sortWithinPartitions(*sort_cols)
        .withColumn("block", monotonically_increasing_id())
        .withColumn(
            "block", F.col("block") - row_index + floor(row_index / max_block_edges)
        )
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's minimum node, ``component_id``, and size."""
    spark = edges.sparkSession
    edges = edges.where("src != dst").select("src", "dst", "place")

    def assign_roots() -> DataFrame:
        roots = _contract_graph(edges, spark.sparkContext.defaultParallelism, level=0)
        return nodes.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )

    members = materialize_result(spark, assign_roots)
    components = members.groupBy("root").agg(
        F.min("node").alias("component_id"), count("*").alias("component_size")
    )
    return members.join(materialize(components), "root").drop("root")


def _contract_graph(edges: DataFrame, min_partitions: int, level: int) -> DataFrame:
    """Map each non-isolated ``node`` to the ``root`` of its connected component.

    Each block contracts its local components to their roots. Nodes shared between blocks link
    those roots, forming a smaller graph that is contracted recursively. Roots are chosen by a hash
    seeded with the level, so long chains shrink by a constant factor at each level.
    """

    def contract_block(block: pd.DataFrame) -> pd.DataFrame:
        endpoints, nodes = pd.factorize(
            np.concatenate([block["src"], block["dst"]]), sort=True
        )
        keys = nodes.astype(object)
        rank = pd.util.hash_array(
            keys, hash_key=f"{level:016d}", categorize=False
        ).view(np.int64)
        by_rank = np.argsort(rank, kind="stable")
        src, dst = np.argsort(by_rank)[endpoints].reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        nodes, rank = nodes[by_rank], rank[by_rank]
        return pd.DataFrame(
            {
                "node": nodes,
                "root": nodes[root],
                "rank": rank[root],
                "place": block["place"].min(),
            }
        )

    def contract_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunks = (chunk for batch in batches for chunk in batch.groupby("block"))
        for _, block_chunks in itertools.groupby(chunks, key=lambda chunk: chunk[0]):
            yield contract_block(pd.concat([pdf for _, pdf in block_chunks]))

    edges = materialize(edges)
    template = edges.selectExpr(
        "src AS node", "dst AS root", "0L AS rank", "BIGINT(place) AS place"
    )
    if not (num_edges := edges.count()):
        return template.select("node", "root").limit(0)
    local_roots = materialize(
        _assign_blocks(edges, num_edges, min_partitions).mapInPandas(
            contract_partition, template.schema
        )
    )
    min_roots = local_roots.groupBy("node").agg(
        F.min(struct("rank", "root"))["root"].alias("chosen")
    )
    contracted_edges = (
        local_roots.join(min_roots, "node")
        .where("root != chosen")
        .groupBy(expr("root AS src"), expr("chosen AS dst"))
        .agg(F.min("place").alias("place"))
    )
    global_roots = _contract_graph(
        contracted_edges, min_partitions // _FAN_IN, level + 1
    ).toDF("chosen", "root")
    return min_roots.join(global_roots, "chosen", "left").selectExpr(
        "node", "coalesce(root, chosen) AS root"
    )


def partition_into_blocks(edges: DataFrame, tie_breakers: Sequence[str] = ()) -> Blocks:
    """Write edges partitioned by block. They must be unique on ``src``, ``dst`` and tie breakers.

    Each block also gets a boundary row with a null ``src`` for every ``dst`` that has outgoing
    edges in another block, identified by ``next_block``.
    """
    edges = materialize(edges)
    min_partitions = edges.sparkSession.sparkContext.defaultParallelism
    partitioned = materialize(
        _assign_blocks(edges, edges.count(), min_partitions, tie_breakers)
    )
    next_blocks = partitioned.selectExpr("src AS dst", "block AS next_block").distinct()
    boundary = (
        partitioned.select("block", "dst")
        .distinct()
        .join(next_blocks, "dst")
        .where("next_block != block")
    )
    blocks = Blocks.write(
        partitioned.unionByName(boundary.repartition("block"), allowMissingColumns=True)
    )
    release(edges)
    release(partitioned)
    return blocks


def shortest_paths(
    blocks: Blocks, origins: DataFrame, cost: str, leaves_at: str | None = None
) -> DataFrame:
    """Return each reachable ``node`` with its minimum integer distance as ``label``.

    ``blocks`` comes from ``partition_into_blocks``, and ``origins`` holds the source nodes and
    their initial labels. Each edge adds its ``cost``, which must be non-negative. With
    ``leaves_at``, labels are arrival times: an edge is usable only if its source is reached by
    that departure time, and it arrives at ``leaves_at`` plus ``cost``.

    Each block stores its own labels and sends improved ones as messages to downstream blocks. A
    superstep reads and writes only the blocks that received messages.
    """

    def relax_block(block: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        edges = block[block["src"].notna()]
        boundary = block[block["src"].isna()]
        node_cols = [edges["src"], edges["dst"], boundary["dst"], state["node"]]
        ids, nodes = pd.factorize(np.concatenate(node_cols))
        src, dst, boundary_ids, state_ids, _ = np.split(
            ids, np.cumsum([len(col) for col in node_cols])
        )
        costs = edges[cost].to_numpy()
        departures = edges[leaves_at].to_numpy() if leaves_at else None
        unreached = np.iinfo(np.int64).max
        stored_labels, initial_labels = np.full((2, len(nodes)), unreached)
        is_stored = ~state["is_offer"].to_numpy()
        stored_labels[state_ids[is_stored]] = state["label"][is_stored]
        np.minimum.at(initial_labels, state_ids, state["label"].to_numpy())
        labels = initial_labels.copy()
        improved = initial_labels < stored_labels
        while improved.any():
            active_edges = np.flatnonzero(improved[src])
            if leaves_at:
                active_edges = active_edges[
                    labels[src[active_edges]] <= departures[active_edges]
                ]
            start = departures[active_edges] if leaves_at else labels[src[active_edges]]
            previous_labels = labels.copy()
            np.minimum.at(labels, dst[active_edges], start + costs[active_edges])
            improved = labels < previous_labels
        new_state = {
            "block": state["block"][0],
            "node": nodes,
            "label": labels,
            "is_offer": False,
        }
        messages = {
            "block": boundary["next_block"],
            "node": boundary["dst"],
            "label": labels[boundary_ids],
        }
        messages = pd.DataFrame(messages | {"is_offer": True})[
            labels[boundary_ids] < initial_labels[boundary_ids]
        ]
        return pd.concat([pd.DataFrame(new_state)[labels < unreached], messages])

    origins = origins.select("node", "label")
    seeds = (
        blocks.read()
        .selectExpr("block", "src AS node")
        .join(origins, "node")
        .distinct()
    )
    superstep = Blocks.write(
        seeds.selectExpr("block", "node", "label", "true AS is_offer")
    )
    latest_snapshots: dict[int, Blocks] = {}
    while (
        active_blocks := superstep.read()
        .where("is_offer")
        .agg(collect_set("block"))
        .first()[0]
    ):
        previous_folders = [
            superstep.folder,
            *(snapshot.folder for snapshot in latest_snapshots.values()),
        ]
        paths = {
            snapshot.path(block)
            for block in active_blocks
            for snapshot in (superstep, latest_snapshots.get(block, superstep))
        }
        superstep = Blocks.write(
            blocks.read(map(blocks.path, active_blocks))
            .select(
                "block", "src", "dst", "next_block", cost, *filter(None, [leaves_at])
            )
            .fillna(0, ["next_block", cost, *filter(None, [leaves_at])])
            .repartition(len(active_blocks), "block")
            .groupBy("block")
            .cogroup(
                superstep.read(paths)
                .repartition(len(active_blocks), "block")
                .groupBy("block")
            )
            .applyInPandas(relax_block, superstep.schema)
        )
        latest_snapshots |= dict.fromkeys(active_blocks, superstep)
        for folder in set(previous_folders).difference(
            snapshot.folder for snapshot in latest_snapshots.values()
        ):
            files.remove_temporary_folder(blocks.spark, folder)
    final_labels = superstep.read(
        snapshot.path(block) for block, snapshot in latest_snapshots.items()
    )
    reached = final_labels.select("node", "label").unionByName(origins)
    return reached.groupBy("node").agg(F.min("label").alias("label"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score`` after exactly ``iterations`` iterations.

    Edges are weighted by ``weight``. Rank mass that does not propagate along an edge, including
    that of dangling nodes, is redistributed uniformly. The result is therefore a weighted series
    whose terms are a uniform vector propagated over 0, 1, 2... hops. The terms need no global
    aggregation between steps, so several are computed per job. Their coefficients are derived
    afterwards from the constraint that scores always sum to 1.
    """
    out_weights = materialize(
        edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    )
    share = (damping * F.col("weight") / F.col("outgoing")).alias("share")
    transitions = materialize(
        edges.join(out_weights, "src").select(expr("src AS node"), "dst", share)
    )

    term_batches = [nodes.selectExpr("node", "0 AS step", "1D AS height")]
    for start_step in range(0, iterations, _STEPS_PER_JOB):
        terms = [term_batches[-1].where(F.col("step") == start_step)]
        for _ in range(min(_STEPS_PER_JOB, iterations - start_step)):
            terms.append(
                terms[-1]
                .join(transitions, "node")
                .groupBy(expr("dst AS node"), expr("step + 1 AS step"))
                .agg(expr("sum(height * share) AS height"))
            )
        term_batches.append(materialize(reduce(DataFrame.unionByName, terms[1:])))

    all_terms = reduce(DataFrame.unionByName, term_batches)
    mass_by_step = dict(all_terms.groupBy("step").sum("height").collect())
    coeffs: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            coeff * mass_by_step.get(step, 0)
            for step, coeff in enumerate(coeffs, start=1)
        )
        coeffs.insert(0, (1 - propagated_mass) / mass_by_step.get(0, 1))
    score = F.sum(F.col("height") * get(lit(coeffs), F.col("step")))
    return all_terms.groupBy("node").agg(score.alias("score"))
