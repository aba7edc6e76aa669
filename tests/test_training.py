"""Whole training runs: what they save, that scores come from the saved run alone, and what a refresh writes."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from clientele.plans import model_jobs
from clientele.plans.common import clean, latest_run
from clientele.session import find_paths, output_root
from clientele.sources.model_store import read_model_store


def test_scheduled_refresh(spark, small_dir):
    def written():
        return {name: len(find_paths(spark, f"{output_root(spark)}/{name}/*")) for name in (
            "customer_master", "sales_facts", "kpi_summary", "cohort_retention", "model_report")}

    before = written()
    report = model_jobs.scheduled_refresh(spark, small_dir).first()
    lines = clean(spark, small_dir, "customer_id", "sales").agg(F.count_distinct("customer_id")).first()[0]
    assert report.unique_customers == lines and report.optimal_k in range(2, 8)
    assert written() == {name: count + 1 for name, count in before.items()}
    saved = read_model_store(spark, model_jobs.store_dir(spark)).where("model = 'meta' and param = 'avg_ltv'")
    assert report.avg_ltv_12m == pytest.approx(saved.orderBy(F.desc("run_id")).first()["value"])
