"""Tests for RFM scoring, segmentation and customer activity sessionization."""

import math
import random
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import make_clean_df, make_df, line, rows
from tillworks.operators import lifecycle, segmentation
from tillworks.plans import segments
from tillworks.queries import inputs
from tillworks.sources.tables import read_table

METRICS_SCHEMA = (
    "customer_id string, recency_days bigint, frequency bigint, monetary double"
)

# These results change if scoring uses ntile, breaks ties by numeric ID, or uses spend in the label.
SCORED_CUSTOMERS = [
    ("1", 0, 9, 10.0, 5, 5, 1, "Champions"),
    ("10", 5, 3, 700.0, 4, 3, 5, "Loyal"),
    ("2", 5, 3, 300.0, 3, 4, 3, "At Risk"),
    ("3", 1, 1, 50.0, 5, 1, 2, "Loyal"),
    ("4", 30, 8, 400.0, 2, 5, 4, "At Risk"),
    ("5", 60, 1, 900.0, 1, 1, 5, "Hibernating"),
    ("6", 90, 1, 20.0, 1, 2, 1, "Hibernating"),
]


def test_scores_labels_and_export_order(spark):
    scored_df = segmentation.score_customers(
        make_df(spark, [row[:4] for row in SCORED_CUSTOMERS], METRICS_SCHEMA)
    )
    assert rows(scored_df) == SCORED_CUSTOMERS
    ordered_ids = [
        row.customer_id for row in segmentation.order_segments(scored_df).collect()
    ]
    assert ordered_ids == ["2", "4", "1", "6", "5", "3", "10"]


@pytest.mark.parametrize("q", [4, 5])
def test_buckets_match_pandas_qcut_of_ranks_for_each_group_size(spark, as_if_large, q):
    rng = random.Random(q)
    customers = [
        (str(customer_id), 0, rng.randrange(4), 1.0, size)
        for size in range(2, 40)
        for customer_id in range(size)
    ]
    metrics_df = make_df(spark, customers, f"{METRICS_SCHEMA}, size int")
    scored_pdf = (
        segmentation.score_customers(metrics_df, q, by=["size"]).toArrow().to_pandas()
    )
    for _, group in scored_pdf.sort_values("customer_id").groupby("size"):
        expected = pd.qcut(group["frequency"].rank(method="first"), q, labels=False) + 1
        assert group["f_score"].tolist() == expected.tolist()


def test_single_customer_is_loyal_and_undated_sales_yield_no_rows(spark):
    single_customer_df = segmentation.rfm_segments(make_clean_df(spark, [line()]))
    assert rows(single_customer_df) == [("1", 0, 1, 1.0, 5, 1, 1, "Loyal")]
    assert segmentation.rfm_segments(
        make_clean_df(spark, [line(invoicedate=None)])
    ).isEmpty()


def test_monetary_ties_are_unaffected_by_floating_point_error(spark):
    lines = [line(customer_id=1.0, price=0.1), line(customer_id=1.0, price=0.2)]
    lines.append(line(customer_id=2.0, price=0.3))
    scored_df = segmentation.rfm_segments(make_clean_df(spark, lines))
    assert rows(scored_df, "customer_id", "monetary", "m_score") == [
        ("1", 0.3, 1),
        ("2", 0.3, 5),
    ]


def test_segments_do_not_depend_on_partitioning(spark, small_data):
    sales_df = inputs.sales(spark, small_data)
    repartitioned_df = sales_df.repartition(7, "description").sortWithinPartitions(
        F.desc("price")
    )
    assert rows(segmentation.rfm_segments(repartitioned_df)) == rows(
        segmentation.rfm_segments(sales_df)
    )


def test_approximate_boundaries_are_near_quintiles_and_determine_scores(
    spark, medium_data, tmp_path
):
    path = str(tmp_path / "limits")
    scored_df = segments.score_approximately(
        spark, inputs.sales(spark, medium_data), path
    ).result
    scored_pdf = scored_df.toArrow().to_pandas()
    boundaries_row = read_table(spark, path).first()
    buckets = (6 - scored_pdf["r_score"], scored_pdf["f_score"], scored_pdf["m_score"])
    n = len(scored_pdf)
    for measure, bucket in zip(segmentation.MEASURES, buckets):
        values, boundaries = (
            sorted(scored_pdf[measure]),
            boundaries_row[f"{measure}_limits"],
        )
        for k, boundary in enumerate(boundaries, 1):
            assert (
                boundary in values[math.floor(k * n / 5) - 2 : math.ceil(k * n / 5) + 1]
            )
        assert (
            bucket == 1 + sum(scored_pdf[measure] > boundary for boundary in boundaries)
        ).all()


def test_session_ends_only_when_inactivity_exceeds_threshold(spark):
    start = datetime(2010, 1, 1)
    at_threshold = start + timedelta(days=90)
    past_threshold = at_threshold + timedelta(days=90, seconds=1)
    lines = [line(invoicedate=str(ts)) for ts in (start, at_threshold, past_threshold)]
    activity_df = lifecycle.purchase_activity(make_clean_df(spark, lines))
    assert rows(lifecycle.with_lapsed(lifecycle.sessionize_activity(activity_df))) == [
        ("1", start, at_threshold, 1, 2.0, True),
        ("1", past_threshold, past_threshold, 1, 1.0, False),
    ]
