"""Substitute products: those that co-occur with the same products but rarely with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.cooccurrence import cooccurrence, overlap_at_least
from tillworks.operators.graphs import symmetrize_edges
from tillworks.operators.joins import lookup
from tillworks.operators.ordering import top_per_group
from tillworks.operators.parts import tiled_pairs
from tillworks.session import checkpoint


def find_product_substitutes(
    basket_items: DataFrame,
    limit: int = 10,
    min_similarity: float = 0.3,
    min_shared_neighbours: int = 2,
    min_overlap: float = 0.02,
    min_z_score: float = 4.0,
) -> DataFrame:
    """Find each product's top substitutes by cosine ``similarity`` of co-occurrence neighbours.

    Two products are neighbours if they share at least ``min_overlap`` of their baskets and co-occur
    at least ``min_z_score`` standard deviations more than expected; the z-score is the edge weight.
    The overlap condition caps a product's neighbours at (its mean basket size / ``min_overlap``),
    so the join on neighbours scales linearly with the catalogue. Pairs that co-occur in three or
    more baskets, and more often than expected, are complements and are excluded. So are pairs with
    fewer than ``min_shared_neighbours`` in common, since a single one is often a coincidence.
    """
    matrix = cooccurrence(basket_items)
    expected_count = (
        F.col("left_baskets") / matrix.total_baskets * F.col("right_baskets")
    )
    complements = checkpoint(matrix.pairs.filter(F.col("together") > expected_count))
    # Variance-stabilising transform: a Poisson count has about unit variance even at a low mean.
    z_score = 2 * (F.sqrt("together") - F.sqrt(expected_count))
    neighbours = symmetrize_edges(
        complements.filter(overlap_at_least(min_overlap))
        .filter(z_score >= min_z_score)
        .select("left", "right", z_score.alias("weight"))
    )
    norms = neighbours.groupBy("left").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    )
    normalized_weight = F.col("weight") / F.col("length")
    unit_vectors = checkpoint(
        lookup(neighbours, norms, "left").select("left", "right", normalized_weight)
    )
    similar_pairs = (
        tiled_pairs(
            unit_vectors.toDF("product", "companion", "weight"), "companion", "product"
        )
        .groupBy("left", "right")
        .agg(
            F.round(F.sum(F.col("left_weight") * F.col("right_weight")), 9).alias(
                "similarity"
            ),
            F.count("*").alias("shared_companions"),
        )
        .filter(F.col("similarity") >= min_similarity)
        .filter(F.col("shared_companions") >= min_shared_neighbours)
        .join(complements, ["left", "right"], "left_anti")
    )
    top_pairs = top_per_group(
        symmetrize_edges(similar_pairs),
        ["left"],
        [F.desc("similarity"), "right"],
        limit,
    )
    named_pairs = matrix.named(
        checkpoint(top_pairs), product="left", substitute="right"
    )
    return named_pairs.select(
        "product", "position", "substitute", "similarity", "shared_companions"
    )
