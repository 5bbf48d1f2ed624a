"""Near-duplicate clustering using an exact Jaccard self-join with multiple prefix filters.

Two similar sets share a prefix token under every global token ordering, so a pair must pass the
prefix filter for each ordering (Rong et al., 2013). The join has four stages:

1. Identical sets are deduplicated. Counting prefix tokens under a hash ordering then prunes sets
   that share too few of them with other sets, which eliminates most of a corpus.
2. Prefixes in ascending frequency order form the inverted index that generates candidate pairs.
   Boilerplate tokens are frequent, so they stay out of that index.
3. Each candidate pair must also share a prefix token under each of several random orderings.
4. The remaining candidates are verified by comparing their full sets.

A rare token occurs in few sets, so it generates few pairs. A large cluster of near duplicates, whose
prefixes contain frequent tokens, is never expanded into all pairs: each member is compared with one
pivot, and only members that do not match the pivot are compared with the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.itemsets import items_after
from tillworks.llm.corpus import doc_id_sort_key, to_keyed_texts, exclude_rows
from tillworks.llm.shingles import Similarity, summarise_sets, build_sets_with_prefixes
from tillworks.llm.staging import (
    broadcast_if_small,
    stage_with_stats,
    skew_join,
    store,
    stores_result,
)
from tillworks.operators.graphs import connected_components
from tillworks.operators.joins import salted_join

# A token is rare if it occurs in at most this many sets. Affects performance, not results.
_RARE_TOKEN_THRESHOLD = 8


@stores_result
def similar_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), random_orders: int = 2
) -> DataFrame:
    """Assign each row to a cluster of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``row_key`` and ``is_first``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``is_first`` flags
    that document. Text that is null or has no words matches nothing, including other such texts.
    Duplicate rows get the same result. ``component_id`` is null only if every id in the cluster is
    null. Ties on ``doc_id`` are broken by the lowest ``row_key``.
    """
    texts = to_keyed_texts(docs)
    rows = store(summarise_sets(texts, similarity))
    candidate_keys = broadcast_if_small(_prefilter_sets(rows))
    distinct_texts = texts.groupBy("row_key").agg(F.first("text").alias("text"))
    sets = store(
        build_sets_with_prefixes(
            distinct_texts.join(candidate_keys, "row_key", "semi"),
            similarity,
            random_orders,
        )
    )
    components = connected_components(_spanning_edges(sets, similarity)).toDF(
        "set_id", "component"
    )

    clustered = skew_join(rows.drop("screen"), components, "set_id", "left")
    clustered = clustered.withColumn("group", F.coalesce("component", "set_id"))
    first_doc = F.min(F.struct(doc_id_sort_key().alias("order"), "row_key", "doc_id"))
    representatives = (
        clustered.groupBy("group")
        .agg(first_doc.alias("first"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
        .select("group", "first.row_key", "first.doc_id")
        .toDF("group", "leader", "leader_id")
    )
    is_first = F.coalesce(F.col("leader") == F.col("row_key"), F.lit(True))
    return skew_join(clustered, representatives, "group", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(is_first, F.col("doc_id"))
        .otherwise(F.col("leader_id"))
        .alias("component_id"),
        "row_key",
        is_first.alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the row with the smallest ``doc_id`` in each cluster, keeping all columns."""
    duplicates = similar_groups(docs, similarity).filter(~F.col("is_first"))
    return exclude_rows(docs, duplicates).dropDuplicates(["doc_id", "text"])


def _prefilter_sets(rows: DataFrame) -> DataFrame:
    """Return one ``row_key`` per distinct set sharing enough ``screen`` tokens to allow a match."""
    unshared_tokens = (
        rows.select("set_id", F.explode("screen").alias("token"))
        .groupBy("token")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
        .filter(F.col("set_id") == F.col("last"))
        .select("set_id", "token")
    )
    passes_filter = F.count("token") <= F.min("spare")
    return (
        rows.select("set_id", "row_key", "spare")
        .unionByName(unshared_tokens, allowMissingColumns=True)
        .groupBy("set_id")
        .agg(F.min("row_key").alias("row_key"), passes_filter.alias("passes"))
        .filter("passes")
        .select("row_key")
    )


def _spanning_edges(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return edges (``left``, ``right``) that span each component of the similarity graph."""
    postings = _rarest_first_postings(sets, similarity)
    is_rare = F.col("position") < F.col("rare")
    frequent_postings = postings.filter(~is_rare)
    pivot_pairs = store(_pivot_pairs(frequent_postings))
    rare_pairs = _rare_token_pairs(postings.filter(is_rare), similarity)
    edges = _verified(rare_pairs.unionByName(pivot_pairs), sets, similarity)
    pivot_edges = pivot_pairs.join(edges, ["left", "right"], "left_semi")
    residual_pairs = _residual_pairs(frequent_postings, pivot_edges, similarity)
    return edges.unionByName(_verified(residual_pairs, sets, similarity))


def _rarest_first_postings(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each prefix ``token`` and ``position``, with its set's ``size`` and ``rare`` count."""
    tokens = sets.select("set_id", F.explode("tokens").alias("token"))
    frequent_tokens = (
        tokens.groupBy("token").count().filter(F.col("count") > _RARE_TOKEN_THRESHOLD)
    )
    frequent_suffixes = (
        skew_join(tokens, frequent_tokens, "token")
        .groupBy("set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "token")))["token"].alias(
                "tail"
            )
        )
    )
    suffix = F.coalesce("tail", F.array())
    ordered_tokens = F.concat(F.array_except("tokens", suffix), suffix)
    prefixes = sets.join(frequent_suffixes, "set_id", "left").select(
        "set_id",
        F.size("tokens").alias("size"),
        (F.size("tokens") - F.size(suffix)).alias("rare"),
        F.slice(ordered_tokens, 1, similarity.prefix_size(F.size("tokens"))).alias(
            "prefix"
        ),
    )
    exploded_prefix = F.posexplode("prefix").alias("position", "token")
    return store(prefixes).select("set_id", "size", "rare", exploded_prefix)


def _rare_token_pairs(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Return pairs sharing enough rare prefix tokens to match if their unindexed tokens overlap."""
    num_unindexed = F.col("size") - F.least(
        "rare", similarity.prefix_size(F.col("size"))
    )
    posting_list = F.sort_array(
        F.collect_list(F.struct("set_id", "size", num_unindexed))
    )
    pair_columns = [
        "left",
        "left_size",
        "left_unlisted",
        "right",
        "right_size",
        "right_unlisted",
    ]
    overlap_bound = F.col("count") + F.greatest("left_unlisted", "right_unlisted")
    max_overlap = F.least(overlap_bound, "left_size", "right_size")
    return (
        postings.repartition("token")
        .groupBy("token")
        .agg(posting_list.alias("holders"))
        .select("holders", F.posexplode("holders").alias("place", "one"))
        .select("one.*", F.inline(items_after("holders", "place")))
        .toDF(*pair_columns)
        .groupBy(*pair_columns)
        .count()
        .filter(
            similarity.is_reached(max_overlap, F.col("left_size") + F.col("right_size"))
        )
        .select("left", "right")
    )


def _pivot_pairs(postings: DataFrame) -> DataFrame:
    """Pair each set (``left``) with its pivot (``right``).

    Among the sets it shares a token with, the pivot is the one with the fewest rare tokens. In a
    cluster of near duplicates, that is the set closest to the original document.
    """
    best_pivot = F.min(F.struct("rare", F.col("set_id").alias("right"))).alias("best")
    pivots = postings.groupBy("token").agg(best_pivot).select("token", "best.*")
    return (
        skew_join(
            postings.select("token", F.col("set_id").alias("left")), pivots, "token"
        )
        .groupBy("left")
        .agg(F.min(F.struct("rare", "right")).right.alias("right"))
        .filter(F.col("left") != F.col("right"))
    )


def _residual_pairs(
    postings: DataFrame, pivot_edges: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return pairs that pass the positional filter and are not already connected by a pivot.

    A pivot and its matching sets form a star graph. Only sets outside a token's largest star probe
    for candidates, which avoids pairwise comparisons within a large cluster.
    """
    stars = broadcast_if_small(pivot_edges.toDF("set_id", "star"))
    labelled = postings.join(stars, "set_id", "left").select(
        "token",
        "set_id",
        "size",
        (F.col("size") - F.col("position")).alias("remaining"),
        F.coalesce("star", "set_id").alias("star"),
    )
    multi_star_tokens = (
        labelled.groupBy("token", "star")
        .count()
        .groupBy("token")
        .agg(F.max_by("star", "count").alias("largest"), F.count("*").alias("stars"))
        .filter(F.col("stars") > 1)
    )
    multi_star_postings = stage_with_stats(
        skew_join(labelled, multi_star_tokens.drop("stars"), "token")
    )
    probe_postings = multi_star_postings.rows.filter(
        F.col("star") != F.col("largest")
    ).select(
        "token", *(F.col(name).alias(f"stray_{name}") for name in labelled.columns[1:])
    )
    max_overlap = F.least("remaining", "stray_remaining")
    id_columns = ("set_id", "stray_set_id")
    return (
        salted_join(
            multi_star_postings.rows,
            multi_star_postings.count,
            probe_postings,
            ["token"],
        )
        .filter(F.col("star") != F.col("stray_star"))
        .filter(similarity.is_reached(max_overlap, F.col("size") + F.col("stray_size")))
        .select(
            F.least(*id_columns).alias("left"), F.greatest(*id_columns).alias("right")
        )
    )


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the pairs that pass every random-order prefix filter and the exact Jaccard check."""
    candidates = stage_with_stats(pairs.distinct())
    if not candidates.count:
        return candidates.rows
    endpoints = candidates.rows.withColumn(
        "set_id", F.explode(F.array("left", "right"))
    )
    if candidates.is_small:
        with_sets = sets.join(F.broadcast(endpoints), "set_id")
    else:
        with_sets = salted_join(endpoints, 2 * candidates.count, sets, ["set_id"])
    return store(
        with_sets.groupBy("left", "right")
        .agg(F.collect_list(F.struct("prefixes", "tokens")).alias("both"))
        .filter(_is_similar(F.col("both")[0], F.col("both")[1], similarity))
        .drop("both")
    )


def _is_similar(one: Column, other: Column, similarity: Similarity) -> Column:
    prefix_overlaps = F.zip_with(
        one.prefixes, other.prefixes, lambda a, b: F.arrays_overlap(a, b)
    )
    overlap = F.size(F.array_intersect(one.tokens, other.tokens))
    total_size = F.size(one.tokens) + F.size(other.tokens)
    return F.when(
        F.array_min(prefix_overlaps), similarity.is_reached(overlap, total_size)
    )
