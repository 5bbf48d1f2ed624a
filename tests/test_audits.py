"""Tests for outlier detection, premium bundles and rule audits on synthetic invoice lines."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_DATA_CONF,
    make_basket_sales_df,
    make_clean_df,
    make_df,
    line,
    rows,
    settings,
)
from tillworks.operators import premium, rule_audit
from tillworks.operators.baskets import basket_lines
from tillworks.operators.outliers import outlier_lines
from tillworks.operators.premium import premium_bundles
from tillworks.operators.rule_audit import audit_rules
from tillworks.sources import exports, schemas


def test_value_at_threshold_is_not_an_outlier(spark):
    prices = [0.0179, 0.018, 0.17, 0.19, 1.8, 1.81]
    lines = [line(stockcode="P", price=price) for price in prices]
    lines += [
        line(stockcode="Q", quantity=quantity)
        for quantity in (1, 1, 1, 1, 2, 150, 151, 151)
    ]
    lines += [
        line(stockcode="ALONE", quantity=2**62, price=1e30),
        line(stockcode=None, price=1e6),
    ]
    outliers_df = outlier_lines(make_clean_df(spark, lines))
    assert rows(
        outliers_df, "quantity", "price", "usual_quantity", "odd_quantity", "odd_price"
    ) == [
        (1, 0.0179, 1.0, False, True),
        (1, 1.81, 1.0, False, True),
        (151, 1.0, 1.5, True, False),
        (151, 1.0, 1.5, True, False),
    ]


@pytest.mark.parametrize(
    "options", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_premium_bundles_match_brute_force(spark, options):
    rng = random.Random(3)
    prices = dict(zip("ABCDEFG", (1, 1, 2, 3, 8, 20, 50)))
    baskets = [sorted(rng.sample(list(prices), rng.randint(1, 5))) for _ in range(70)]
    itemset_counts = Counter(
        c for basket in baskets for n in range(2, 6) for c in combinations(basket, n)
    )
    revenue = {
        items: count * sum(map(prices.get, items))
        for items, count in itemset_counts.items()
    }
    lines = [
        line(invoice=str(invoice_no), description=item, price=float(prices[item]))
        for invoice_no, basket in enumerate(baskets)
        for item in basket
    ]
    total = sum(sale["price"] for sale in lines)
    expected = [
        (list(s), n, revenue[s])
        for s, n in itemset_counts.items()
        if n > 2 and 10 * revenue[s] >= total
    ]
    with settings(spark, options):
        bundles_df = premium_bundles(
            make_clean_df(spark, lines), min_share=0.1, min_baskets=3
        )
        assert rows(bundles_df, "items", "baskets", "bundle_revenue") == sorted(
            expected
        )
    assert max(len(items) for items, *_ in expected) > 3


def test_bundle_at_threshold_qualifies_even_if_no_subset_does(spark):
    lines = [
        line(invoice=n, description=item, price=0.1) for n in "12" for item in "ABC"
    ]
    lines += [
        line(invoice="3", price=119.4),
        line(invoice=None),
        line(description=None),
    ]
    bundles_df = premium_bundles(make_clean_df(spark, lines), min_baskets=2)
    assert rows(bundles_df) == [(["A", "B", "C"], 2, 2 / 3, 0.6, pytest.approx(0.005))]


def test_bundle_plan_avoids_invoice_item_shuffle_and_invoice_join(
    spark, monkeypatch, capsys
):
    sales_df = make_basket_sales_df(spark, ["ABC", "AB", "BC"])
    original_checkpoint = type(sales_df).checkpoint
    monkeypatch.setattr(
        type(sales_df), "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    premium_bundles(sales_df, min_baskets=2)
    plans = capsys.readouterr().out
    assert len(re.findall(r"Exchange hashpartitioning\(invoice#", plans)) <= 2
    assert not re.search(r"hashpartitioning\(invoice#\d+, (description|item)#", plans)
    assert not re.search(r"Join \[invoice#", plans)


def test_unpromising_prefixes_are_pruned_before_pair_aggregation(spark, monkeypatch):
    # LAMP inflates the revenue upper bound of the rare item A, but is itself below min_baskets.
    lines = [line(invoice=n, description=item) for n in "12" for item in "AB"]
    lines += [line(invoice="1", description="LAMP", price=100.0)]
    lines += [
        line(invoice=n, description=item, price=25.0) for n in "345" for item in "BC"
    ]
    prefix_counts = []
    original_extensions = premium._extensions

    def spy_extensions(bases, is_promising):
        prefix_counts.append(
            bases.filter(F.size("rest") > 0).select("prefix").distinct().count()
        )
        return original_extensions(bases, is_promising)

    monkeypatch.setattr(premium, "_extensions", spy_extensions)
    bundles_df = premium_bundles(
        make_clean_df(spark, lines), min_share=0.25, min_baskets=2
    )
    assert rows(bundles_df, "items", "baskets", "bundle_revenue") == [
        (["B", "C"], 3, 150.0)
    ]
    assert prefix_counts == [1]


def test_hash_collisions_do_not_merge_bundle_items(spark):
    item_a, item_b = "MUG 128767", "MUG 238285"
    sales_df = make_basket_sales_df(
        spark, [[item_a, item_b]] * 2 + [[item_a, "TRAY"], [item_b, "TRAY"]]
    )
    assert sales_df.select(F.hash("description")).distinct().count() == 2
    bundles_df = premium_bundles(sales_df, min_baskets=2)
    assert rows(bundles_df) == [([item_a, item_b], 2, 0.5, 4.0, 0.5)]


@pytest.mark.parametrize("lines_per_task", [9, 1000], ids=["long invoice", "usual"])
def test_bundles_include_duplicate_and_edge_case_lines(
    spark, monkeypatch, lines_per_task
):
    monkeypatch.setattr(premium, "_LINES_PER_TASK", lines_per_task, raising=False)
    pair = ["", "MUG"]
    lines = [line(invoice="", description=item, price=0.1) for item in pair] * 20
    lines += [
        line(invoice=n, description=item, invoicedate=None)
        for n in "12"
        for item in pair
    ]
    lines += [
        line(invoice="2"),
        line(invoice="3"),
        line(invoice=None),
        line(description=None),
    ]
    bundles_df = premium_bundles(make_clean_df(spark, lines), min_baskets=3)
    assert rows(bundles_df) == [(pair, 3, 0.75, 9.0, 0.9)]


def test_rule_audit_splits_product_names_on_commas(spark):
    sales_df = make_basket_sales_df(
        spark, [["A, B ", "C"], ["A", "B"], ["A"], ["A", "C"], [","]]
    )
    rules = [
        ("A", "B"),
        ("B", "A"),
        ("B, B", " A"),
        ("C, B", "A, B"),
        ("X", "A"),
        (",", "A"),
    ]
    raw_rules_df = make_df(
        spark, [(*rule, None, "0.9", None) for rule in rules], schemas.RULE_TEXT
    )
    audit_df = audit_rules(exports.parse_rules(raw_rules_df), basket_lines(sales_df))
    assert rows(audit_df.drop("stated_confidence")) == [
        (["A"], ["B"], 1, 4, 2, 0.4, 0.5, 1.25, False),
        (["B"], ["A"], 2, 2, 2, 0.4, 1.0, 1.25, True),
        (["B", "C"], ["A", "B"], 1, 1, 1, 0.2, 1.0, 2.5, True),
        (["X"], ["A"], 1, 0, 0, 0.0, None, None, False),
    ]


def test_itemsets_sharing_rarest_items_are_counted_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(rule_audit, "_SETS_PER_SHARD", 60)
    monkeypatch.setattr(rule_audit, "_MOST_ITEMS_PER_TILE", 150)
    monkeypatch.setattr(rule_audit.prefix_counts, "_STEPS_AT_ONCE", 20)
    rng = random.Random(4)
    baskets = [set(rng.sample("ABCDEFGH", rng.randint(1, 7))) for _ in range(80)]
    itemsets = [
        list(items) for size in range(1, 5) for items in combinations("ABCDEFGHX", size)
    ]
    expected_counts = [
        (items, sum(basket >= set(items) for basket in baskets)) for items in itemsets
    ]
    counts_df = rule_audit.count_containing_baskets(
        basket_lines(make_basket_sales_df(spark, baskets)),
        make_df(spark, zip(itemsets), "items array<string>"),
    )
    assert rows(counts_df) == sorted(
        (items, count) for items, count in expected_counts if count
    )
