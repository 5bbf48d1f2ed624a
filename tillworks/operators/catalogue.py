"""Graph analysis of the product catalogue: product families, entity resolution and centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import money_sum
from tillworks.operators.columns import drop_nulls
from tillworks.operators.cooccurrence import cooccurrence, overlap_at_least
from tillworks.operators.graphs import symmetrize_edges, connected_components, page_rank
from tillworks.operators.joins import lookup
from tillworks.operators.rules import SIDES
from tillworks.session import checkpoint


def product_families(
    basket_items: DataFrame, min_pair_count: int = 3, min_jaccard: float = 0.1
) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph.

    Two products share an edge if at least ``min_pair_count`` baskets contain both and their Jaccard
    similarity is at least ``min_jaccard``. Each family is named after the product that sorts first.
    Products with no edges are omitted.
    """
    matrix = cooccurrence(basket_items, min_pair_count)
    edges = checkpoint(
        matrix.pairs.filter(overlap_at_least(min_jaccard)).select("left", "right")
    )
    degrees = (
        symmetrize_edges(edges)
        .groupBy(F.col("left").alias("node"))
        .agg(F.count("*").alias("links"))
    )
    members = checkpoint(connected_components(edges).join(degrees, "node"))
    families = members.groupBy("component").agg(
        F.min("node").alias("first"), F.count("*").alias("family_size")
    )
    named_members = matrix.named(
        lookup(members, families, "component"), product="node", family="first"
    )
    return named_members.select("product", "family", "family_size", "links")


def resolve_product_identity(lines: DataFrame) -> DataFrame:
    """Resolve stock codes that share a name, directly or transitively, to a single product.

    Names are trimmed before comparison. Each stock code is returned with its product's smallest
    code, number of codes and total revenue.
    """
    name = F.nullif(F.trim("description"), F.lit("")).alias("name")
    code_names = checkpoint(
        lines.filter(F.col("stockcode").isNotNull())
        .groupBy("stockcode", name)
        .agg(money_sum().alias("revenue"))
    )
    # Linking each code to one representative per name gives the same components as all pairs.
    named_codes = drop_nulls(code_names, "name").select(
        "name", F.col("stockcode").alias("left")
    )
    edges = lookup(
        named_codes,
        named_codes.groupBy("name").agg(F.min("left").alias("right")),
        "name",
    )
    labels = connected_components(edges).withColumnRenamed("node", "stockcode")
    codes = checkpoint(
        code_names.groupBy("stockcode")
        .agg(money_sum("revenue").alias("revenue"))
        .join(labels, "stockcode", "left")
        .withColumn("component", F.coalesce("component", "stockcode"))
    )
    products = codes.groupBy("component").agg(
        F.min("stockcode").alias("product_code"),
        F.count("*").alias("codes"),
        money_sum("revenue").alias("product_revenue"),
    )
    return lookup(codes.drop("revenue"), products, "component").drop("component")


def product_centrality(
    rules: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute product PageRank, with an edge from each antecedent of a rule to each consequent."""
    rule_items = checkpoint(rules.select(*SIDES))
    nodes = rule_items.select(F.explode(F.array_union(*SIDES)).alias("node"))
    edges = (
        rule_items.select(
            F.explode("antecedent_items").alias("left"), "consequent_items"
        )
        .select("left", F.explode("consequent_items").alias("right"))
        .filter(F.col("left") != F.col("right"))
        .distinct()
    )
    return page_rank(nodes, edges, iterations, damping).withColumnRenamed(
        "node", "product"
    )
