"""Tests for column expressions. All malformed values are synthetic."""

import math
import random
import re
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import make_df, settings
from tillworks.functions import dates, itemsets, money, numbers, ratios

NAN, INFINITY = float("nan"), float("inf")


def evaluate(spark, expression, data_type, values):
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return df.select(expression.alias("y")).toArrow()["y"].to_pylist()


def assert_maps(spark, expression, data_type, expected):
    assert (
        dict(zip(expected, evaluate(spark, expression, data_type, expected)))
        == expected
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_iso_requires_full_match(spark, any_mode):
    valid = {
        "2011-12-09 12:50:00": datetime(2011, 12, 9, 12, 50),
        "2011-12-09T12:50:00.25": datetime(2011, 12, 9, 12, 50, 0, 250000),
        "2012-02-29 23:59:59.999999": datetime(2012, 2, 29, 23, 59, 59, 999999),
    }
    invalid = [
        *(None, "", "pending", "2011-12-09", "2011-12-09 12:50", "2011-1-9 12:50:00"),
        *(" 2011-12-09 12:50:00", "2011-12-09 12:50:00\n", "2011-12-09 12:50:00Z"),
        *("2011-12-09 12:50:00.", "2011-12-09 12:50:00.1234567", "0000-01-01 00:00:00"),
        *("2011-02-29 10:00:00", "2011-12-09 24:00:00", "2011-12-09 12:50:60"),
    ]
    assert_maps(spark, dates.parse_iso("x"), "string", valid | dict.fromkeys(invalid))


def reference_parse_iso(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d", text, re.ASCII
    ):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def test_parse_iso_is_strict_for_standard_length_strings(spark):
    valid = "2011-12-09 12:50:07"
    mutations = [
        valid[:i] + char + valid[i + 1 :] for i in range(19) for char in "09 \tTZ+-:.é"
    ]
    prefixes = [
        "2011-1-9 1:5:7",
        "2011-12-09 12:50",
        "2011-12-09",
        "02011-1-9 1:5:7",
        "1:05",
    ]
    suffixes = [
        "",
        "Z",
        " UTC",
        "+1:00",
        "-0100",
        "+01",
        "GMT+1",
        ".1234",
        ".",
        ".5Z",
        "-01:00",
    ]
    unpadded = [prefix + suffix for prefix in prefixes for suffix in suffixes]
    texts = mutations + [
        pad(text, 19) for text in unpadded for pad in (str.ljust, str.rjust)
    ]
    expected = {text: reference_parse_iso(text) for text in texts}
    assert_maps(spark, dates.parse_iso("x"), "string", expected)


@pytest.mark.parametrize("zone", ["UTC", "Europe/London", "America/New_York"])
def test_timestamps_in_dst_gap_are_not_shifted(spark, zone):
    expected = {
        "2010-03-28 01:30:00": datetime(2010, 3, 28, 1, 30),
        "28/03/2010 01:30": datetime(2010, 3, 28, 1, 30),
        "14/03/2010 02:30": datetime(2010, 3, 14, 2, 30),
        **dict.fromkeys(["1/03/2010 02:30", "31/02/2010 02:30", "14/03/2010 02:30 "]),
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_maps(
            spark, dates.parse_timestamp("x", ["dd/MM/yyyy HH:mm"]), "string", expected
        )


def test_elapsed_days_counts_full_24_hour_periods(spark):
    end = F.lit("2010-03-29 01:30:00").cast("timestamp_ntz")
    expected = {
        datetime(2010, 3, 28, 2, 30): 0,
        datetime(2010, 3, 28, 1, 30): 1,
        datetime(2010, 3, 27, 1, 30, 0, 1): 1,
        datetime(2009, 3, 29, 1, 30): 365,
        None: None,
    }
    assert_maps(spark, dates.elapsed_days("x", end), "timestamp_ntz", expected)


def test_to_number_parses_only_decimal_strings(spark, any_mode):
    valid = {"1": 1.0, " -0.5 ": -0.5, "+.5": 0.5, "2.": 2.0, "1E-3": 0.001}
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "1,5",
        "1d",
        "0x1p3",
        "1 2",
        "1e",
        "1\n",
    ]
    assert_maps(spark, numbers.to_number("x"), "string", valid | dict.fromkeys(invalid))


def test_normalize_id_truncates_and_avoids_scientific_notation(spark, any_mode):
    expected = {
        13085.0: "13085",
        7.9: "7",
        5e9: "5000000000",
        NAN: None,
        INFINITY: None,
        None: None,
    }
    assert_maps(
        spark, numbers.normalize_id("x"), "double", expected | {1e20: "1" + "0" * 20}
    )
    assert_maps(
        spark, numbers.normalize_id("x"), "string", {"123.0": "123", "guest": None}
    )


def test_safe_ratio_returns_zero_for_zero_or_null_denominator(spark, any_mode):
    assert_maps(
        spark, numbers.safe_ratio(F.lit(3), "x"), "bigint", {2: 1.5, 0: 0.0, None: 0.0}
    )


def test_money_sum_is_exact_and_skips_only_null_and_nan(spark, any_mode):
    amounts = [0.1] * 10 + [3 * 0.001, 2e11, NAN, None]
    assert evaluate(spark, money.money_sum("x"), "double", amounts) == [
        200000000001.003
    ]
    assert evaluate(spark, money.money_sum("x"), "double", [*amounts, INFINITY]) == [
        INFINITY
    ]
    assert evaluate(spark, money.money_sum("x"), "double", []) == [0]


def test_money_sum_is_independent_of_summation_order(spark):
    rng = random.Random(2)
    pence = [rng.randrange(1, 10**6) for _ in range(2000)]
    cases = {"at once": [sum(pence)], "rising": sorted(pence), "mixed": pence}
    lines = [
        (name, amount / 100) for name, amounts in cases.items() for amount in amounts
    ]
    df = make_df(spark, lines, "name string, total_revenue double").repartition(7)
    totals = {total for _, total in df.groupBy("name").agg(money.money_sum()).collect()}
    assert totals == {sum(pence) / 100}


def test_format_money_rounds_half_to_even(spark):
    ties = {"0.125": "£0.12", "0.135": "£0.14", "2.675": "£2.68"}
    cases = {"1234.5": "£1,234.50", "0": "£0.00", **ties}
    expected = {Decimal(amount): formatted for amount, formatted in cases.items()}
    assert_maps(spark, money.format_money("x"), money.MONEY_DECIMAL_TYPE, expected)


@examples(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(alphabet="aB ,\t\n  ", max_size=12), min_size=40, max_size=40))
def test_parse_itemset_splits_and_trims_items(spark, texts):
    expected = [
        [part.strip() for part in text.split(",") if part.strip()] for text in texts
    ]
    assert evaluate(spark, itemsets.parse_itemset("x"), "string", [*texts, None]) == [
        *expected,
        [],
    ]


def test_format_itemset_sorts_items_without_trimming(spark):
    item_lists = [["B", "A "], [], None]
    formatted = evaluate(
        spark, itemsets.format_itemset("x"), "array<string>", item_lists
    )
    assert formatted == ["A , B", "", ""]


@pytest.mark.parametrize("share", ["0.07", "0.02", "0.002", "1"])
def test_required_count_is_exact_for_small_and_large_totals(spark, share):
    totals = [1, 99, 100, 101, 10**12, 10**12 + 1]
    expected = {total: math.ceil(Fraction(share) * total) for total in totals}
    assert_maps(
        spark, ratios.required_count_column("x", float(share)), "bigint", expected
    )


@pytest.mark.parametrize("total", [10**6 + 3, 10**8, 10**12 - 11])
def test_lift_is_identical_for_equivalent_fractions(spark, total):
    factor = F.col("x") * (total // 10**4)
    lift = ratios.lift(3 * factor, 7 * factor, F.lit(total // 3), F.lit(total))
    (value,) = set(evaluate(spark, lift, "bigint", range(1, 200)))
    assert value == 3 * total / (7 * (total // 3))


def test_lift_distinguishes_close_fractions_at_large_basket_counts(spark):
    step, total = F.col("x"), 10**8
    lift = ratios.lift(
        5_000_000 + step, F.lit(20_000_000), 20_000_001 + 4 * step, F.lit(total)
    )
    expected = [
        (5_000_000 + n) * total / (20_000_000 * (20_000_001 + 4 * n)) for n in (0, 1)
    ]
    assert (
        evaluate(spark, lift, "bigint", [0, 1]) == expected
        and expected[0] != expected[1]
    )
