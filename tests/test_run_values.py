"""What each run knew of a customer, from purchase days that all runs share."""

import datetime as dt

from clientele.plans import run_history
from clientele.sources.model_store import SavedRun
from tests.lines import plan, write_lines


def test_late_lines_count_from_the_next_run_on(spark, tmp_path):
    lines = [(1, "A", "o1", "2024-01-10", "2024-01-11", 10.0), (2, "A", "o2", "2024-01-20", "2024-01-21", 20.0),
             (2, "A", "o2", "2024-01-20", "2024-01-21", 20.0),  # a copy
             (3, "A", "o2", "2024-01-20", "2024-02-10", 5.0),  # a late line of an order that the first run knows
             (4, "A", "o0", "2024-01-05", "2024-02-11", 7.0),  # a late first order
             (5, "A", "o9", "2024-03-20", "2024-03-21", 9.0)]
    runs = [SavedRun(i, dt.datetime(2024, i + 1, 1), None) for i in (1, 2)]
    activity = run_history._activity(spark, write_lines(spark, tmp_path, lines), runs)
    first, second = (run_history._customers(activity, runs, run) for run in runs)
    columns = ["recency", "frequency", "monetary", "x", "t_x", "T", "m"]
    assert [tuple(r) for r in first.select(columns).collect()] == [(1, 2, 30.0, 1, 10, 10, 20.0)]
    assert [tuple(r) for r in second.select(columns).collect()] == [(1, 3, 42.0, 2, 15, 15, 17.5)]
    assert "hashpartitioning" not in plan(second)
