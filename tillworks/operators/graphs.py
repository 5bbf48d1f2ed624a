"""Connected components and PageRank on edge tables with the columns ``left`` and ``right``."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import Dimension, lookup
from tillworks.session import checkpoint, checkpoint_as_table, checkpoint_observed

# Number of Arrow batches of edges a task processes at a time, regardless of partition size.
_BATCHES_PER_BLOCK = 50


def symmetrize_edges(edges: DataFrame, *suffixes: str) -> DataFrame:
    """Return each edge and its reverse, with ``left`` and ``right`` swapped.

    For each name in ``suffixes``, columns ``left_<name>`` and ``right_<name>`` are also swapped.
    """
    left_columns, right_columns = (
        [side, *(f"{side}_{name}" for name in suffixes)] for side in ("left", "right")
    )
    names = left_columns + right_columns
    swapped = F.struct(
        *(
            F.col(old).alias(new)
            for old, new in zip(right_columns + left_columns, names)
        )
    )
    other_columns = [name for name in edges.columns if name not in names]
    return edges.select(*other_columns, F.inline(F.array(F.struct(*names), swapped)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another with its ``component``, a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration maps every node to
    the lowest-hash node reachable within a block of edges, shrinking the graph by at least a
    constant factor. The number of iterations is logarithmic in component size, even for a chain.
    """
    mappings: list[Dimension] = []
    edges = _simplify_edges(edges)
    for seed in count():
        representative = F.min_by("near", F.xxhash64("near", F.lit(seed))).alias(
            "component"
        )
        mapping = Dimension.of(
            _min_hash_nodes_per_block(edges, seed).groupBy("node").agg(representative)
        )
        mappings.append(mapping)
        for side in ("left", "right"):
            mapped_edges = mapping.select("component", **{side: "node"}).join_onto(
                edges, side
            )
            edges = mapped_edges.drop(side).withColumnRenamed("component", side)
        edges = _simplify_edges(edges)
        if edges.isEmpty():
            break

    labels = mappings.pop().rows
    for mapping in reversed(mappings):
        final_labels = labels.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        resolved = lookup(mapping.rows, final_labels, "component", "left")
        labels = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _min_hash_nodes_per_block(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to ``near``, the lowest-hash node reachable within each block of edges."""

    def union_find(block_pdf: pd.DataFrame) -> pd.DataFrame:
        endpoints = pd.concat([block_pdf["left"], block_pdf["right"]])
        hashes = np.concatenate([block_pdf["left_hash"], block_pdf["right_hash"]])
        nodes = pd.Index(endpoints.iloc[hashes.argsort()].unique())
        indices = nodes.get_indexer(endpoints).reshape(2, -1)
        roots = np.arange(len(nodes))
        while (roots[indices[0]] != roots[indices[1]]).any():
            np.minimum.at(roots, roots[indices].max(axis=0), roots[indices].min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
        return pd.DataFrame({"node": nodes, "near": nodes[roots]})

    def process_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while block := list(islice(batches, _BATCHES_PER_BLOCK)):
            yield union_find(pd.concat(block))

    node_type = edges.schema["left"].dataType.simpleString()
    hash_columns = {
        f"{side}_hash": F.xxhash64(side, F.lit(seed)) for side in ("left", "right")
    }
    return edges.withColumns(hash_columns).mapInPandas(
        process_blocks, f"node {node_type}, near {node_type}"
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    ]
    non_loop_edges = edges.where(F.col("left") != F.col("right"))
    return checkpoint_as_table(non_loop_edges.select(*endpoints).distinct())


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_row: int = 10_000,
) -> DataFrame:
    """Run PageRank and return each ``node`` with its ``in_links``, ``out_links`` and ``score``.

    Edges run from ``left`` to ``right`` and must be distinct. Dangling nodes distribute their score
    evenly over all nodes. Adjacency lists of high-degree nodes are split into rows of about
    ``links_per_row`` edges. The lists are partitioned once, so iterations shuffle only the scores.
    """
    edges = checkpoint(edges)
    node_index = _index_nodes(nodes, edges)
    num_nodes = max(node_index.count, 1)
    num_parts = F.ceil(F.col("out_links") / links_per_row)
    dangling_mass = F.zeroifnull(F.sum(F.when(F.col("out_links") == 0, F.col("score"))))

    scores = node_index.rows.select(
        "id", "out_links", F.lit(1 / num_nodes).alias("score")
    )
    adjacency = _adjacency_lists(node_index, edges, num_parts).persist()
    try:
        for _ in range(iterations):
            scores, metrics = checkpoint_observed(scores, in_dead_ends=dangling_mass)
            base_score = (1 - damping + damping * metrics["in_dead_ends"]) / num_nodes
            score = (base_score + damping * F.sum("share")).alias("score")
            contributions = _rank_contributions(scores, adjacency, num_parts).groupBy(
                "id"
            )
            scores = contributions.agg(F.max("out_links").alias("out_links"), score)
        scores = checkpoint(scores.select("id", "score"))
    finally:
        adjacency.unpersist()
    return node_index.join_onto(scores, "id").select(
        "node", "in_links", "out_links", "score"
    )


def _index_nodes(nodes: DataFrame, edges: DataFrame) -> Dimension:
    """Assign each ``node`` a compact ``id`` and count its ``in_links`` and ``out_links``."""
    return Dimension.of(
        edges.select(F.posexplode(F.array("left", "right")).alias("end", "node"))
        .unionByName(nodes.select("node"), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.count_if(F.col("end") == 1).alias("in_links"),
            F.count_if(F.col("end") == 0).alias("out_links"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )


def _adjacency_lists(
    node_index: Dimension, edges: DataFrame, num_parts: Column
) -> DataFrame:
    """Collect ``targets`` per ``id`` and ``part``, pre-partitioned on those join keys."""
    indexed_edges = node_index.select("id", "out_links", left="node").join_onto(
        edges, "left"
    )
    adjacency = checkpoint(
        node_index.select(target="id", right="node")
        .join_onto(indexed_edges, "right")
        .groupBy("id", F.pmod(F.xxhash64("target"), num_parts).alias("part"))
        .agg(F.collect_list("target").alias("targets"))
    )
    return adjacency.repartition(max(adjacency.rdd.getNumPartitions(), 2), "id", "part")


def _rank_contributions(
    scores: DataFrame, adjacency: DataFrame, num_parts: Column
) -> DataFrame:
    """Return the ``share`` each edge contributes to its target, plus a zero row to keep each node."""
    outgoing = scores.where(F.col("out_links") > 0).select(
        "id",
        F.explode(F.sequence(F.lit(0), num_parts - 1)).alias("part"),
        (F.col("score") / F.col("out_links")).alias("share"),
    )
    joined = adjacency.join(outgoing.hint("shuffle_hash"), ["id", "part"])
    incoming = joined.select(
        F.explode("targets").alias("id"), F.lit(0).alias("out_links"), "share"
    )
    return incoming.union(scores.select("id", "out_links", F.lit(0.0)))
