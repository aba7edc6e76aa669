"""A snapshot can hold its clean lines, so that its jobs share the work of finding copies."""

from clientele.plans import common, lifetime_value, segmentation
from clientele.sources.snapshots import take_snapshot
from tests.lines import plan, write_lines


def test_jobs_share_clean_lines(spark, tmp_path):
    rows = [(i, f"c{i % 7}", f"o{i % 20}", f"2024-01-{i % 28 + 1:02d}", "2024-02-01", i - 3.0) for i in range(60)]
    data = write_lines(spark, tmp_path / "data", rows + rows[:30])
    taken = take_snapshot(spark, data, ["order_lines"], str(tmp_path / "taken"))
    common.hold_clean_lines(spark, taken, "customer_id", "order_id", "order_date", "sales")
    held = common.clean(spark, taken, "customer_id", "sales")
    assert held.count() == 56 and "Exchange" not in plan(held)
    assert sorted(held.collect()) == sorted(common.clean(spark, data, "customer_id", "sales").collect())
    for job in (segmentation.rfm_table, lifetime_value.purchase_summary):
        assert sorted(job(spark, taken).collect()) == sorted(job(spark, data).collect())
        assert "Exchange" not in plan(job(spark, taken))
    assert common.clean(spark, taken, "region").count() == 56
