"""Tests comparing co-occurrence, graph, set similarity and sketch results with brute force."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import make_basket_sales_df, make_df, rows, run_sql
from tillworks.operators import cooccurrence, graphs, parts, similarity
from tillworks.operators.baskets import basket_lines
from tillworks.queries import customers, inputs, rule_files, sales, statements

EDGES_SCHEMA = "left int, right int"


@pytest.mark.parametrize("long_baskets", [0, 1, 7])
def test_pair_counts_are_exact_with_tiled_and_unexpanded_baskets(spark, long_baskets):
    rng = random.Random(long_baskets)
    items = [f"item {i:02d}" for i in range(30)]
    transactions = [rng.sample(items, size) for size in [4] * 90 + [25] * long_baskets]
    matrix = cooccurrence.cooccurrence(
        basket_lines(make_basket_sales_df(spark, transactions)), tile=4
    )
    counts = Counter(
        pair for basket in transactions for pair in combinations(sorted(basket), 2)
    )
    pairs_df = matrix.named(matrix.pairs, one="left", other="right")
    assert rows(pairs_df, "one", "other", "together") == sorted(
        (*pair, count) for pair, count in counts.items() if count >= 3
    )


def test_full_catalogue_invoice_is_not_exploded_into_pairs(spark):
    items_df = spark.range(200_000).select(F.col("id").alias("item"))
    pair_id = (F.col("item") / 2).cast("int").cast("string")
    invoices = F.array(F.lit("everything"), pair_id, F.concat(pair_id, F.lit(" again")))
    matrix = cooccurrence.cooccurrence(
        items_df.withColumn("invoice", F.explode(invoices))
    )
    assert rows(matrix.pairs.groupBy("together").count()) == [(3, 100_000)]


def test_large_baskets_with_low_overlap_avoid_quadratic_pair_generation(
    spark, monkeypatch
):
    generated_pair_totals = []
    original_pair_counts = cooccurrence._pair_counts

    def spy_pair_counts(parts, **kwargs):
        generated_pair_totals.append(
            original_pair_counts(parts, **kwargs).agg(F.sum("together")).first()[0]
        )
        return original_pair_counts(parts, **kwargs)

    monkeypatch.setattr(cooccurrence, "_pair_counts", spy_pair_counts)
    # Five 2,000-item baskets share 20 items. Single-item baskets keep any item from being pruned.
    position = F.col("id") % 2000
    item = F.when(position < 20, position).otherwise(F.col("id")).alias("item")
    invoice = F.expr(
        "explode(array(string(id div 2000), id || ' alone', id || ' again'))"
    )
    matrix = cooccurrence.cooccurrence(
        spark.range(5 * 2000).select(invoice.alias("invoice"), item)
    )
    assert rows(matrix.pairs.groupBy("together").count()) == [(5, 190)]
    assert generated_pair_totals == [3 * 190]


def test_skewed_group_emits_each_pair_once_across_partitions(spark, as_if_large):
    members_df = spark.range(40).withColumns(
        {"group": F.lit("hot"), "double": 2 * F.col("id")}
    )
    pairs_df = parts.tiled_pairs(members_df, "group", "id", tile=8)
    expected = [(left, right, 2 * right) for left, right in combinations(range(40), 2)]
    assert rows(pairs_df, "left", "right", "right_double") == expected
    assert len(set(rows(pairs_df.select(F.spark_partition_id())))) > 2


def test_connected_components_on_chain_star_and_cycle(spark, as_if_large):
    chain = [(node, node + 1) for node in range(200)]
    star = [(1000, node) for node in range(1001, 1300)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    components = {}
    for node, label in rows(
        graphs.connected_components(make_df(spark, chain + star + cycle, EDGES_SCHEMA))
    ):
        components.setdefault(label, []).append(node)
    expected = [list(range(201)), list(range(1000, 1300)), [2000, 2001, 2002]]
    assert sorted(components.values()) == expected
    assert all(label in nodes for label, nodes in components.items())


def brute_force_page_rank(nodes, edges, iterations):
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [
        (
            node,
            in_degree[node],
            out_degree[node],
            pytest.approx(scores[node], rel=1e-10),
        )
        for node in sorted(nodes)
    ]


def test_page_rank_handles_split_hub_and_dangling_and_isolated_nodes(
    spark, as_if_large
):
    edges = [(0, node) for node in range(1, 20)] + [(1, 0), (2, 0), (2, 3)]
    nodes_df = make_df(spark, [(node,) for node in range(21)], "node int")
    ranks_df = graphs.page_rank(
        nodes_df, make_df(spark, edges, EDGES_SCHEMA), iterations=3, links_per_row=4
    )
    assert rows(ranks_df) == brute_force_page_rank(range(21), edges, 3)


def test_product_centrality_matches_brute_force(spark, small_data):
    rule_rows = rows(
        inputs.imported_rules(spark, small_data), "antecedent_items", "consequent_items"
    )
    nodes = {item for lhs, rhs in rule_rows for item in lhs + rhs}
    edges = {
        (src, dst) for lhs, rhs in rule_rows for src in lhs for dst in rhs if src != dst
    }
    expected = brute_force_page_rank(nodes, edges, 20)
    assert rows(rule_files.product_centrality(spark, small_data)) == expected


@pytest.mark.parametrize("part_size", [4096, 4], ids=["whole", "in parts"])
def test_similar_sets_handles_duplicates_near_duplicates_and_large_set(
    spark, as_if_large, part_size
):
    rng = random.Random(3)
    sets = {f"random {n}": set(rng.sample(range(300), 12)) for n in range(40)}
    sets |= {f"copy {n}": set(range(10)) for n in range(12)}
    sets |= {f"near {n}": set(range(9)) | {100 + n} for n in range(12)}
    sets |= {"edge": set(range(6)), "small": set(range(4)), "giant": set(range(300))}
    members = [
        (owner, element)
        for owner, elements in sets.items()
        for element in [*elements, *elements, None]
    ]
    members_df = make_df(spark, members, "owner string, element int")
    pairs_df = similarity.similar_sets(members_df, 0.6, 5, 1e-6, part_size)
    assert rows(pairs_df) == [
        (left, right, len(a & b), len(a & b) / len(a | b))
        for (left, a), (right, b) in combinations(sorted(sets.items()), 2)
        if min(len(a), len(b)) >= 5 and 5 * len(a & b) >= 3 * len(a | b)
    ]


def test_similar_customers_has_perfect_precision_and_high_recall(spark, medium_data):
    exact_pairs = run_sql(statements.sql("all_similar_customers"), medium_data)
    expected = set(zip(*exact_pairs.to_pydict().values()))
    actual = rows(customers.similar_customers(spark, medium_data))
    assert (
        set(actual) <= expected
        and len(set(actual)) == len(actual) >= 0.9 * len(expected) > 0
    )


def test_approximate_rollups_are_within_tolerance(spark, large_data):
    exact_rollups = run_sql(statements.sql("exact_rollups"), large_data).to_pydict()
    expected = {row[:2]: row[2:] for row in zip(*exact_rollups.values())}
    estimates = {
        row[:2]: row[2:] for row in rows(sales.approx_sales_kpis(spark, large_data))
    }
    assert estimates.keys() == expected.keys()
    for key, (revenue, *counts) in expected.items():
        assert estimates[key][0] == pytest.approx(revenue)
        assert list(estimates[key][1:]) == pytest.approx(counts, rel=0.05, abs=2)
