"""The clean table is written by as many tasks as it needs."""

from clientele.plans import data_quality
from tests.lines import write_lines


def test_tasks_grow_with_the_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(data_quality, "LINES_PER_TASK", 50, raising=False)
    rows = [(i, f"c{i % 9}", None, "2024-01-05", "2024-02-01", 1.0) for i in range(1000)]
    table = data_quality.clean_transactions(spark, write_lines(spark, tmp_path, rows + rows))
    assert table.count() == 1000
    assert len(table.inputFiles()) >= 35
