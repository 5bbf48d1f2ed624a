"""Select conversations from reply trees using only built-in Spark functions.

A message has a ``conv_id`` identifying its tree, a ``message_id`` within it, the ``parent_id`` it
replies to, a ``role``, a ``text`` and a ``score``. Paths are found by pointer-doubling self-joins,
so a tree of depth ``d`` takes about ``2 log d`` joins. Message text is excluded from those joins
and shuffled once at the end, after unselected branches have been pruned from large trees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.staging import stage_with_stats, store, stores_result
from tillworks.operators.joins import Dimension, salted_join
from tillworks.operators.ordering import with_rank, top_per_group

# Trees with more rows than this are pruned before the final shuffle. Affects performance only.
_CROWDED = 1000


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert conversations (``conv_id``, ``turn``, ``role``, ``text``) to single-branch trees.

    Each row becomes a reply to the previous one, so no rows are dropped. Null turns sort last, and
    ties on turn are broken by role and then by text.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    rows = turns.select(
        "conv_id", "turn", role, text, F.xxhash64("conv_id").alias("tree")
    )
    numbered = rows
    nonconsecutive_trees = stage_with_stats(_find_nonconsecutive_trees(rows))
    if nonconsecutive_trees.count:
        order = [F.asc_nulls_last("turn"), "role", "text"]
        nonconsecutive_rows = nonconsecutive_trees.join_onto(
            rows, "tree", "left_semi", stored=True
        )
        renumbered = with_rank(nonconsecutive_rows, order, ["conv_id"]).withColumn(
            "turn", F.col("rank")
        )
        consecutive_rows = nonconsecutive_trees.join_onto(
            rows, "tree", "left_anti", stored=True
        )
        numbered = consecutive_rows.unionByName(renumbered.select(*rows.columns))
    turn_number = F.col("turn").cast("long")
    return numbered.select(
        "conv_id",
        turn_number.alias("message_id"),
        F.try_subtract(turn_number, F.lit(1)).alias("parent_id"),
        "role",
        "text",
        F.lit(None).cast("double").alias("score"),
    )


def _find_nonconsecutive_trees(rows: DataFrame) -> DataFrame:
    """Return the ``tree`` key of each conversation whose turns have gaps, duplicates or nulls."""
    turn_range = F.try_subtract(F.max("turn"), F.min("turn"))
    is_consecutive = (F.count("turn") == F.sum("count")) & turn_range.eqNullSafe(
        F.count("turn") - 1
    )
    turn_counts = rows.groupBy("tree", "conv_id", "turn").count()
    tree_flags = turn_counts.groupBy("tree", "conv_id").agg(
        is_consecutive.alias("is_regular")
    )
    return tree_flags.filter(~F.col("is_regular")).select("tree")


def select_best_branches(messages: DataFrame, branches_per_tree: int = 1) -> DataFrame:
    """Select the messages on each tree's top-ranked root-to-leaf paths.

    Returns ``conv_id``, ``branch`` (1 is best), ``depth`` (0 is the root), ``role`` and ``text``.
    Paths are ranked by highest mean message score (ignoring nulls), then by greatest length, then
    by lowest leaf id.

    A message whose parent is null or missing is a root. Messages in or below a cycle have no root
    and are dropped. Duplicate ids keep the highest-scoring row. Null ``conv_id`` values form one
    tree. Null roles and texts become empty strings. Empty input returns no rows.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    score = F.nanvl(F.col("score").cast("double"), F.lit(None)).alias("score")
    message = F.struct(score, "parent_id", role, text).alias("message")
    nodes = store(
        messages.groupBy(_node_key("message_id").alias("node"))
        .agg(
            F.max(F.struct(score, "parent_id")).alias("best"),
            F.count("*").alias("rows"),
        )
        .select("node", "node.conv_id", "best.*", "rows")
    )
    tree_sizes = nodes.groupBy(F.xxhash64("conv_id").alias("tree")).agg(
        F.sum("rows").alias("rows")
    )
    large_trees = Dimension.of(
        tree_sizes.filter(F.col("rows") > _CROWDED), largest=F.max("rows")
    )
    path_nodes = _build_leaf_paths(
        nodes, deepest=large_trees.figures["largest"] or _CROWDED
    )

    paths = (
        salted_join(
            path_nodes, path_nodes.count(), nodes.select("node", "score"), ["node"]
        )
        .groupBy("leaf")
        .agg(F.avg("score").alias("score"), F.max("height").alias("top"))
        .withColumn("conv_id", F.col("leaf.conv_id"))
    )
    # Round the mean so that floating-point summation order cannot decide a tie.
    order = [F.round("score", 9).desc(), F.desc("top"), "leaf"]
    best_paths = Dimension.of(
        top_per_group(paths, ["conv_id"], order, branches_per_tree)
    )
    branch_position = F.struct(
        "branch", (F.col("top") - F.col("height")).alias("depth")
    ).alias("place")
    selected_nodes = (
        best_paths.select("leaf", "top", branch="position")
        .join_onto(path_nodes, "leaf", stored=True)
        .select("node", branch_position)
    )
    texts = _prune_large_trees(
        messages.select(_node_key("message_id").alias("node"), message),
        selected_nodes,
        large_trees,
    )
    # Partition by conversation so the result can be formatted without another shuffle.
    return (
        texts.unionByName(selected_nodes, allowMissingColumns=True)
        .select("node.*", "message", "place")
        .repartition("conv_id")
        .groupBy("conv_id", "id")
        .agg(F.max("message").alias("message"), F.collect_list("place").alias("places"))
        .select("conv_id", F.inline("places"), "message.role", "message.text")
    )


def _prune_large_trees(
    texts: DataFrame, selected_nodes: DataFrame, large_trees: Dimension
) -> DataFrame:
    """Keep only one message per selected node in ``large_trees``; other trees are unchanged."""
    if not large_trees.count:
        return texts
    keyed_texts = texts.withColumn("tree", F.xxhash64("node.conv_id"))
    tree_keys = large_trees.select("tree")
    selected_texts = (
        tree_keys.join_onto(keyed_texts, "tree", "left_semi", stored=True)
        .groupBy("node")
        .agg(F.max("message").alias("message"))
        .join(selected_nodes, "node", "left_semi")
    )
    return (
        tree_keys.join_onto(keyed_texts, "tree", "left_anti", stored=True)
        .drop("tree")
        .unionByName(selected_texts)
    )


def _node_key(id_column: str) -> Column:
    return F.struct("conv_id", F.col(id_column).alias("id"))


@stores_result
def _build_leaf_paths(nodes: DataFrame, deepest: int) -> DataFrame:
    """Return every ``node`` on each root-to-``leaf`` path, with its ``height`` above the leaf."""
    edges = nodes.filter(F.col("parent_id").isNotNull())
    edges = edges.select("node", _node_key("parent_id").alias("above"))
    existing_nodes = Dimension.of(nodes.select(F.col("node").alias("above")))

    # Binary lifting: jump_tables[k] maps each node to its 2^k-th ancestor.
    jump_tables = [Dimension.of(existing_nodes.join_onto(edges, "above", "left_semi"))]
    while jump_tables[-1].count and 2 ** (len(jump_tables) - 1) < deepest:
        two_hops = (
            jump_tables[-1]
            .select(above="node", beyond="above")
            .join_onto(jump_tables[-1].rows, "above")
        )
        jump_tables.append(
            Dimension.of(two_hops.select("node", F.col("beyond").alias("above")))
        )
    rootless_nodes = jump_tables.pop().rows.select("node")

    excluded_nodes = (
        edges.select(F.col("above").alias("node")).union(rootless_nodes).distinct()
    )
    leaves = nodes.join(excluded_nodes, "node", "left_anti")
    path_nodes = leaves.select(
        F.col("node").alias("leaf"), "node", F.lit(0).alias("height")
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        ancestor_columns = F.col("above").alias("node"), (
            F.col("height") + 2**level
        ).alias("height")
        path_nodes = (
            jump_table.join_onto(path_nodes, "node", "left")
            .select(
                "leaf",
                F.inline(
                    F.array(F.struct("node", "height"), F.struct(*ancestor_columns))
                ),
            )
            .filter(F.col("node").isNotNull())
        )
    return path_nodes
