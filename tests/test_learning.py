"""Tests for the ML models: feature cutoffs, holdout leakage and product substitutes."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import make_clean_df, line, rows
from tillworks.learning import churn, substitutes, value
from tillworks.learning.features import customer_features
from tillworks.operators.baskets import basket_lines
from tillworks.operators.segmentation import MEASURES
from tillworks.queries import inputs


@pytest.fixture
def model(tmp_path):
    return str(tmp_path / "model")


def test_features_exclude_sales_after_cutoff(spark):
    lines = [
        line(
            customer_id=5.0, invoice="1", invoicedate="2011-01-01 12:00:00", price=2.0
        ),
        line(
            customer_id=5.0, invoice="1", invoicedate="2011-04-01 12:00:00", price=7.0
        ),
        line(customer_id=6.0, invoice=None, invoicedate="2010-12-31 00:00:00"),
        line(customer_id=7.0, invoice="3", invoicedate="2011-01-01 12:00:00.000001"),
    ]
    features_df = customer_features(make_clean_df(spark, lines), 90)
    columns = [
        "customer_id",
        "silent_days",
        "spend",
        "actual_revenue",
        "churned",
        "held_out",
    ]
    assert rows(features_df, *columns) == [
        ("5", 0.0, 2.0, 7.0, False, True),
        ("6", 1.5, 1.0, 0.0, True, False),
    ]


@pytest.mark.parametrize("fit", [churn.fit_churn, value.fit_value])
def test_holdout_labels_do_not_leak_into_training(spark, small_data, fit):
    features_df = customer_features(inputs.sales(spark, small_data), 90)
    corrupted_labels = {
        "churned": ~F.col("churned"),
        "later_orders": 1000,
        "actual_revenue": 1e6,
    }
    corrupted_df = features_df.withColumns(
        {
            name: F.when(features_df.held_out, label).otherwise(F.col(name))
            for name, label in corrupted_labels.items()
        }
    )
    assert fit(corrupted_df) == pytest.approx(fit(features_df))


def test_alternate_stockcode_of_same_product_ranks_among_top_substitutes(
    spark, large_data
):
    basket_items_df = basket_lines(inputs.sales(spark, large_data), item="stockcode")
    best_sellers = (
        basket_items_df.groupBy("item")
        .count()
        .orderBy(F.desc("count"), "item")
        .take(120)
    )
    split_items = [row.item for row in best_sellers[1::6]]
    should_relabel = F.col("item").isin(split_items) & (
        F.xxhash64("invoice", "item") % 2 == 0
    )
    item_col = F.when(should_relabel, F.concat("item", F.lit(" twin"))).otherwise(
        F.col("item")
    )
    substitutes_df = substitutes.find_product_substitutes(
        basket_items_df.withColumn("item", item_col), limit=3
    )
    pairs = set(rows(substitutes_df, "product", "substitute"))
    assert sum((item, f"{item} twin") in pairs for item in split_items) >= 0.7 * len(
        split_items
    )
