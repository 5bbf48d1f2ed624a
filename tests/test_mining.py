"""Tests for frequent itemsets, association rules and recommendations."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from tests.support import make_basket_sales_df, make_df, rows
from tillworks.operators import baskets, itemsets, recommend, rules
from tillworks.queries import inputs


def subsets(items):
    return [
        subset
        for size in range(1, len(items) + 1)
        for subset in combinations(items, size)
    ]


def brute_force_counts(transactions, min_support):
    counts = Counter(
        subset for basket in transactions for subset in subsets(sorted(set(basket)))
    )
    return {
        items: n
        for items, n in counts.items()
        if Fraction(n, len(transactions)) >= min_support
    }


def random_baskets(seed):
    rng = random.Random(seed)
    return [
        rng.choices("abcdefgh", range(1, 9), k=rng.randint(1, 12)) for _ in range(60)
    ]


@pytest.mark.parametrize(
    "few_extensions", [0, 4, 10], ids=["size by size", "mixed", "at once"]
)
def test_itemsets_match_brute_force(spark, monkeypatch, few_extensions):
    monkeypatch.setattr(itemsets, "_FEW_EXTENSIONS", few_extensions)
    transactions = random_baskets(few_extensions)
    itemsets_df = itemsets.frequent_itemsets(
        baskets.basket_lines(make_basket_sales_df(spark, transactions)), 0.1
    )
    expected = brute_force_counts(transactions, Fraction(1, 10))
    assert max(map(len, expected)) >= 5
    assert rows(itemsets_df, "items", "baskets") == sorted(
        (list(s), n) for s, n in expected.items()
    )


def test_itemsets_match_mllib_fpgrowth(spark, medium_data):
    sales_df = inputs.sales(spark, medium_data)
    model = FPGrowth(minSupport=0.005).fit(
        baskets.build_baskets(sales_df, item="stockcode")
    )
    itemsets_df = itemsets.frequent_itemsets(
        baskets.basket_lines(sales_df, item="stockcode"), 0.005
    )
    expected_df = model.freqItemsets.select(F.sort_array("items"), "freq")
    assert rows(itemsets_df, "items", "baskets") == rows(expected_df)


def test_rules_match_brute_force(spark, as_if_large):
    transactions = random_baskets(99)
    counts = brute_force_counts(transactions, Fraction(1, 5))
    candidate_rules = [
        (lhs, tuple(item for item in items if item not in lhs), joint_count)
        for items, joint_count in counts.items()
        for lhs in subsets(items)[:-1]
    ]
    expected = [
        (list(lhs), list(rhs), joint_count / 60, joint_count / counts[lhs], lift)
        for lhs, rhs, joint_count in candidate_rules
        if (lift := joint_count * 60 / (counts[lhs] * counts[rhs])) >= 1
        and 2 * joint_count > counts[lhs]
    ]
    rules_df = rules.basket_rules(
        make_basket_sales_df(spark, transactions), min_support=0.2
    )
    assert rows(rules_df, *rules.RULE_COLUMNS) == sorted(expected)


def test_min_support_is_inclusive(spark):
    basket_items_df = baskets.basket_lines(
        make_basket_sales_df(spark, ["a"] * 7 + ["b"] * 6 + ["c"] * 87)
    )
    assert rows(itemsets.frequent_itemsets(basket_items_df, 0.07), "items") == [
        (["a"],),
        (["c"],),
    ]


@pytest.mark.parametrize(
    ("bought", "expected"),
    [
        pytest.param(
            ["xy", "x", "z", "z"], ["yx"], id="confidence of exactly a half fails"
        ),
        pytest.param(["pq", "pq"], ["pq", "qp"], id="lift of exactly one passes"),
        pytest.param(["a", "b", "c", "d", "e"], [], id="nothing is frequent"),
    ],
)
def test_rule_threshold_boundaries(spark, bought, expected):
    rules_df = rules.basket_rules(make_basket_sales_df(spark, bought), min_support=0.25)
    assert rows(rules_df, *rules.SIDES) == [([lhs], [rhs]) for lhs, rhs in expected]


def test_default_thresholds_at_realistic_scale(spark):
    total = 36_969
    pair_counts = [
        (1056, 933, 743),
        (1485, 1831, 786),
        (1631, 4888, 1153),
        (1171, 1818, 817),
    ]
    pair_counts.append((1773, 1658, 993))
    transactions, expected = [], []
    for i, (n_x, n_y, n_xy) in enumerate(pair_counts):
        item_x, item_y = f"X{i}", f"Y{i}"
        transactions += (
            [[item_x, item_y]] * n_xy
            + [[item_x]] * (n_x - n_xy)
            + [[item_y]] * (n_y - n_xy)
        )
        for lhs, rhs, n_lhs, n_rhs in [
            (item_x, item_y, n_x, n_y),
            (item_y, item_x, n_y, n_x),
        ]:
            if n_xy / n_lhs > 0.5:
                expected.append(
                    (
                        [lhs],
                        [rhs],
                        n_xy / total,
                        n_xy / n_lhs,
                        n_xy * total / (n_lhs * n_rhs),
                    )
                )
    transactions += [[f"filler {i}"] for i in range(total - len(transactions))]
    assert len(expected) == 7
    rules_df = rules.basket_rules(make_basket_sales_df(spark, transactions))
    assert rows(rules_df, *rules.RULE_COLUMNS) == sorted(expected)


def test_rules_allow_multiple_consequents_and_match_by_membership(spark):
    rules_df = rules.basket_rules(
        make_basket_sales_df(spark, ["abc"] * 3 + ["a", "d", "d"]), min_support=0.3
    )
    assert (
        rules_df.count() == 12
        and rules_df.filter(F.size("consequent_items") == 2).count() == 3
    )
    assert recommend.rules_for_product(rules_df, "a").count() == 5
    recommendations = rows(recommend.recommend(rules_df, "a"))
    assert recommendations == [
        ("a", 1, "b", 0.5, 1.0, 2.0),
        ("a", 2, "c", 0.5, 1.0, 2.0),
    ]
    assert (
        rows(recommend.recommend(rules_df).filter("product = 'a'")) == recommendations
    )
    assert recommend.recommend(rules_df, "d").isEmpty()


def test_large_itemset_generates_all_split_masks_across_partitions(spark):
    itemset_df = make_df(
        spark, [(list("abcdefghijklmnopqrstu"),)], "items array<string>"
    ).coalesce(1)
    masks_df = itemsets.with_split_masks(itemset_df, "items").withColumn(
        "task", F.spark_partition_id()
    )
    agg_exprs = (
        F.count("*"),
        F.min("mask"),
        F.max("mask"),
        F.sum("mask"),
        F.count_distinct("task"),
    )
    max_mask = 2_097_150
    assert rows(masks_df.agg(*agg_exprs)) == [
        (max_mask, 1, max_mask, max_mask * (max_mask + 1) // 2, 4)
    ]


def test_dense_country_is_fully_mined_without_affecting_others(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(itemsets, "_SUSPICIOUSLY_MANY", 10)
    monkeypatch.setattr(itemsets, "_MASKS_PER_ROW", 100)
    dense_df = make_basket_sales_df(spark, ["abcdefghi"] * 10).withColumn(
        "country", F.lit("Dense")
    )
    rules_df = rules.basket_rules(
        dense_df.union(make_basket_sales_df(spark, ["xy", "xy"])), by=["country"]
    )
    assert rows(rules_df.groupBy("country").count()) == [
        ("Dense", 3**9 - 2**10 + 1),
        ("UK", 2),
    ]
    assert "itemsets of 2 items are frequent" in caplog.text


def test_sampled_itemsets_are_within_error_bound_and_deterministic(spark, large_data):
    basket_items_df = inputs.basket_items(spark, large_data)
    exact_support = {
        tuple(s): x
        for s, x in rows(
            itemsets.frequent_itemsets(basket_items_df), "items", "support"
        )
    }
    sampled_rows = rows(
        itemsets.sampled_itemsets(basket_items_df, min_support=0.04, error=0.02)
    )
    estimated_support = {tuple(items): support for items, support in sampled_rows}
    assert {
        items for items, support in exact_support.items() if support >= 0.06
    } <= estimated_support.keys()
    assert (
        0
        < max(
            abs(support - exact_support[items])
            for items, support in estimated_support.items()
        )
        <= 0.02
    )
    assert (
        rows(
            itemsets.sampled_itemsets(basket_items_df.repartition(3), 0.04, error=0.02)
        )
        == sampled_rows
    )


def test_basket_encoding_round_trips(spark, small_data, as_if_large):
    basket_items_df = inputs.basket_items(spark, small_data)
    vocabulary_df = baskets.vocabulary(basket_items_df)
    item_names = [item for _, item in rows(vocabulary_df, "item_index", "item")]
    encoded = rows(baskets.encode_baskets(basket_items_df, vocabulary_df))
    decoded = [
        (invoice, [item_names[index] for index in indexes])
        for invoice, indexes, _ in encoded
    ]
    assert decoded == rows(
        baskets.build_baskets(basket_items_df, item="item"), "invoice", "items"
    )
