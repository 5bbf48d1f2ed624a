"""Tests that duplicate detection avoids materializing or shuffling the full input."""

import pytest

from tests.support import make_clean_df, line, rows
from tillworks.operators import joins, quality


@pytest.mark.parametrize("words", [1, 2**20], ids=["full screen", "sparse screen"])
def test_many_duplicate_candidates_do_not_trigger_full_shuffle(
    spark, as_if_large, monkeypatch, words
):
    monkeypatch.setattr(quality, "_SCREEN_WORDS", words, raising=False)
    monkeypatch.setattr(
        joins, "salted_join", lambda *_: pytest.fail("all lines were shuffled")
    )
    lines = [line(quantity=quantity) for quantity in [*range(1, 601), *range(1, 201)]]
    duplicates_df = quality.duplicate_lines(make_clean_df(spark, lines))
    expected = [(quantity, 2, 1, float(quantity)) for quantity in range(1, 201)]
    assert (
        rows(duplicates_df, "quantity", "copies", "loads", "surplus_revenue")
        == expected
    )
