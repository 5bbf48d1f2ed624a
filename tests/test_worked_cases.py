"""Boundary-condition tests with small inputs and hand-computed expected results."""

from datetime import datetime, timedelta

from tests.support import (
    make_basket_sales_df,
    make_clean_df,
    make_df,
    line,
    make_raw_df,
    rows,
)
from tillworks.operators import (
    baskets,
    bundles,
    cooccurrence,
    itemsets,
    lifecycle,
    quality,
    recommend,
    reports,
    rules,
    segmentation,
)

SEGMENTS_SCHEMA = (
    "customer_id string, segment string, recency_days long, monetary double"
)


def order(customer_id, invoice, items, days_ago=0.0, **overrides):
    """Build one invoice line per item, dated ``days_ago`` days before a fixed reference time."""
    sold_at = datetime(2011, 6, 30, 12) - timedelta(days=days_ago)
    order_fields = {
        "customer_id": float(customer_id),
        "invoice": str(invoice),
        "invoicedate": str(sold_at),
    }
    return [
        line(description=item, stockcode=item, **order_fields, **overrides)
        for item in items
    ]


def make_sales_df(spark, *orders):
    return make_clean_df(spark, [row for lines in orders for row in lines])


def mine_basket_itemsets(spark, basket_items):
    return itemsets.frequent_itemsets(
        baskets.basket_lines(make_basket_sales_df(spark, basket_items))
    )


def test_only_sales_kpis_are_rounded(spark):
    lines_df = make_clean_df(spark, [line(price=1.00004)])
    report_df = reports.country_report(lines_df, segmentation.rfm_segments(lines_df))
    for metrics_df in (reports.monthly_kpis(lines_df), report_df):
        assert set(rows(metrics_df, "total_revenue", "avg_order_value")) == {
            (1.00004, 1.00004)
        }
    assert rows(reports.sales_kpis(lines_df), "total_revenue") == [(1.0,)]


def test_rfm_segments_handle_large_ids_and_infinite_amounts(spark):
    lines_df = make_clean_df(spark, [line(customer_id=1e20), line(price=float("inf"))])
    actual = rows(
        segmentation.rfm_segments(lines_df), "customer_id", "monetary", "m_score"
    )
    assert actual == [("1", float("inf"), 5), ("1" + "0" * 20, 1.0, 1)]


def test_customer_with_sale_exactly_at_cutoff_is_not_new(spark):
    lines_df = make_sales_df(
        spark, order(1, 1, "a", 90), order(2, 2, "ab", 89.5), order(3, 3, "abc")
    )
    assert rows(lifecycle.segment_migration(lines_df)) == [
        ("Loyal", "Hibernating", 1, 1.0, 1.0),
        ("New", "Champions", 1, 3.0, 0.5),
        ("New", "Hibernating", 1, 2.0, 0.5),
    ]


def test_backtest_assigns_basket_to_period_by_earliest_line(spark):
    cross_cutoff_order = order(1, 1, "a", 365) + order(1, 1, "b", 10)
    lines_df = make_sales_df(
        spark, cross_cutoff_order, order(1, 2, "ab", 364.5), order(1, 3, "a")
    )
    backtest_df = rules.backtest(lines_df, min_baskets=1)
    assert rows(
        backtest_df, "antecedent_items", "support", "later_confidence", "still_holds"
    ) == [
        (["a"], 1.0, 0.5, False),
        (["b"], 1.0, 1.0, True),
    ]


def test_pruning_keeps_rule_with_exactly_minimum_confidence_gain(spark):
    schema = (
        "antecedent_items array<string>, consequent_items array<string>, support double,"
        " confidence double, lift double, baskets long, antecedent_baskets long"
    )
    basket_counts = {"a": 60, "ab": 65, "ac": 64, "abc": 69, "de": 51}
    rule_rows = [
        (list(items), ["z"], 0.1, n / 100, 1.0, n, 100)
        for items, n in basket_counts.items()
    ]
    retained_df = rules.prune_redundant(make_df(spark, rule_rows, schema))
    assert rows(retained_df, "antecedent_items", "simpler_confidence") == [
        (["a"], None),
        (["a", "b"], 0.6),
        (["d", "e"], None),
    ]


def test_next_order_rules_break_timestamp_ties_by_invoice(spark):
    first_customer_orders = order(1, 2, "b", 5), order(1, 1, "a", 5), order(1, 3, "c")
    lines_df = make_sales_df(
        spark,
        *first_customer_orders,
        order(2, 9, "a", 3),
        order(2, 4, "b", 1),
        order(3, 5, "a")
    )
    rules_df = cooccurrence.next_order_rules(lines_df, min_transitions=2)
    assert rows(rules_df) == [("a", "b", 2, 2 / 3, 1.0, 1.5)]


def test_customer_buying_bundle_across_invoices_remains_a_prospect(spark):
    lines_df = make_sales_df(
        spark, order(1, 1, "ab"), order(2, 2, "a"), order(2, 3, "b"), order(3, 4, "ab")
    )
    segment_rows = [
        ("1", "Champions", 0, 10.0),
        ("2", "Champions", 0, 20.0),
        ("3", "Loyal", 0, 40.0),
    ]
    segments_df = make_df(spark, segment_rows, SEGMENTS_SCHEMA)
    audience_df = bundles.bundle_audience(
        lines_df, mine_basket_itemsets(spark, ["ab"]), segments_df
    )
    assert rows(audience_df) == [(["a", "b"], 1, 1, 20.0)]


def test_bundle_completion_requires_exactly_one_missing_item(spark):
    lines_df = make_sales_df(
        spark, order(1, 1, "abc"), order(2, 2, "a"), order(2, 3, "c"), order(3, 4, "a")
    )
    offers_df = bundles.bundle_completion_candidates(
        lines_df, mine_basket_itemsets(spark, ["abc", "ac", "d", "d"])
    )
    assert rows(offers_df) == [("2", ["a", "b", "c"], "b", 0.5, 2.0)]


def test_winback_offers_unpurchased_products_to_hibernating_customers(spark):
    lines_df = make_sales_df(
        spark, order(10, 1, "a"), order(9, 2, "ba"), order(3, 3, "a")
    )
    segment_rows = [
        ("10", "Hibernating", 7, 5.0),
        ("9", "Hibernating", 8, 5.0),
        ("3", "Loyal", 0, 9.0),
    ]
    rules_df = rules.basket_rules(make_basket_sales_df(spark, ["ab", "c"]))
    assert rows(
        recommend.winback_offers(
            lines_df, make_df(spark, segment_rows, SEGMENTS_SCHEMA), rules_df
        )
    ) == [
        ("10", 1, 7, 5.0, "a", "b", 2.0),
        ("9", 2, 8, 5.0, "a", None, None),
    ]


def test_reminder_is_due_after_one_and_up_to_three_reorder_intervals(spark):
    recurring_orders = [
        order(n, n, "a", n + gap) for n in (10, 11, 30, 31) for gap in (0, 10, 20)
    ]
    orders_on_two_days = (
        order(5, 5, "a", 20) + order(5, 6, "a", 30) + order(5, 7, "a", 30.25)
    )
    reminders_df = lifecycle.reorder_reminders(
        make_sales_df(spark, *recurring_orders, orders_on_two_days, order(1, 1, "b"))
    )
    assert rows(reminders_df, "customer_id", "silent_days", "usual_gap_days") == [
        ("11", 11, 10.0),
        ("30", 30, 10.0),
    ]


def test_returns_are_negative_quantities_on_cancellations(spark):
    counted_lines = [line(quantity=4), line(invoice="C1", quantity=-1, price=2.0)]
    ignored_lines = [
        line(quantity=-9),
        line(invoice="C2", quantity=9),
        line(customer_id=None),
    ]
    unmatched_return = line(invoice="C3", stockcode="B2", quantity=-2)
    assert rows(
        quality.product_returns(
            make_raw_df(spark, [*counted_lines, *ignored_lines, unmatched_return])
        )
    ) == [
        ("A1", 4, 1, 4.0, 2.0, 0.25),
        ("B2", 0, 2, 0.0, -2.0, None),
    ]
