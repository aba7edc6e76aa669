"""Jobs see the current files, and a feed may come in any parts."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientele.functions.lifetime import expected_purchases_np
from clientele.plans import model_jobs, sales_reports, segmentation
from clientele.plans.common import order_lines
from clientele.session import new_output_dir
from clientele.streaming.order_streams import CustomerState, DailyRevenue


@pytest.mark.parametrize("job", [segmentation.rfm_describe, sales_reports.export_kpi_summary,
                                 model_jobs.export_customer_master])
def test_a_replaced_file_gives_the_new_answer(spark, small_dir, job):
    folder = new_output_dir(spark, "replaced")
    lines = order_lines(spark, small_dir)
    spark.read.parquet(f"{small_dir}/model_store.parquet").write.parquet(f"{folder}/model_store.parquet")
    lines.where("row_id % 4 = 0").write.parquet(f"{folder}/order_lines.parquet")
    before = job(spark, folder).collect()
    lines.write.mode("overwrite").parquet(f"{folder}/order_lines.parquet")
    after = sorted(map(str, job(spark, folder).collect()))
    assert after == sorted(map(str, job(spark, small_dir).collect())) != sorted(map(str, before))


def test_stream_state_does_not_depend_on_grouping(spark, small_dir):
    lines = order_lines(spark, small_dir).where("row_id < 400")
    for kind in (DailyRevenue, CustomerState):
        whole, parts = (kind(new_output_dir(spark, "state")) for _ in range(2))
        whole(lines, 0)
        for i in range(3):  # copies of a line and lines of one export meet in different micro-batches
            parts(lines.where(F.col("row_id") % 3 != i), i)
        a, b = ([[round(v, 6) if isinstance(v, float) else v for v in r] for r in
                 s.result(spark).orderBy(F.col(s.result(spark).columns[0])).collect()] for s in (whole, parts))
        assert a == b and a


def test_expected_purchases_are_smooth_where_a_is_one():
    x, t_x, age = np.array([1.0, 5.0, 40.0]), np.array([30.0, 200.0, 900.0]), np.array([400.0, 400.0, 1000.0])
    values = [expected_purchases_np(90, x, t_x, age, 0.8, 60.0, a, 2.5) for a in (1 - 1e-3, 1 - 1e-13, 1.0, 1 + 1e-3)]
    assert np.isfinite(values).all()
    assert np.allclose(values[1], values[2], rtol=1e-9)
    assert np.allclose(values[2], (values[0] + values[3]) / 2, rtol=1e-5)
