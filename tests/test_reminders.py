"""Tests that reorder reminders scale the partition count to limit rows per task."""

from tests.support import make_clean_df, line, rows
from tillworks.operators import lifecycle


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(lifecycle, "_LINES_PER_TASK", 10, raising=False)
    lines = [
        line(customer_id=float(customer_id), invoicedate=f"2011-01-0{day} 12:00:00")
        for customer_id in range(20)
        for day in (1, 3, 3, 5)
    ]
    lines.append(line(stockcode="B2", invoicedate="2011-01-09 12:00:00"))
    reminders_df = lifecycle.reorder_reminders(make_clean_df(spark, lines))
    assert (
        rows(reminders_df, "purchase_days", "usual_gap_days", "silent_days")
        == [(3, 2.0, 4)] * 20
    )
    assert reminders_df.rdd.getNumPartitions() == 9
