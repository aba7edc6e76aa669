"""Segment rule edge cases and saved runs that lack models."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from clientele.plans import model_jobs
from clientele.plans.common import latest_run
from clientele.sources.model_store import MODEL_STORE_SCHEMA, MissingModelError


@pytest.fixture(scope="module")
def partial_store(spark, small_dir):
    """A data folder with the small order lines and a newest run that has no BG/NBD or K-Means rows."""
    folder = tempfile.mkdtemp(prefix="clientele-runs-")
    shutil.copy(os.path.join(small_dir, "order_lines.parquet"), os.path.join(folder, "order_lines.parquet"))
    base = spark.read.parquet(os.path.join(small_dir, "model_store.parquet"))
    newest = base.agg(F.max("run_id")).first()[0]
    run = (base.filter(F.col("run_id") == newest)
           .filter(F.col("model").isin("scaler", "kmeans", "gamma_gamma", "meta"))
           .withColumn("run_id", F.lit(newest + 1).cast("long"))
           .withColumn("trained_at", F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz")))
    no_kmeans = run.filter(F.col("model") != "kmeans").withColumn("run_id", F.lit(newest + 2).cast("long"))
    with_bg_gap = os.path.join(folder, "gap")
    os.makedirs(with_bg_gap)
    shutil.copy(os.path.join(small_dir, "order_lines.parquet"), os.path.join(with_bg_gap, "order_lines.parquet"))
    base.unionByName(run).select([f.name for f in MODEL_STORE_SCHEMA.fields]).coalesce(1).write.parquet(
        os.path.join(folder, "model_store.parquet"))
    base.unionByName(run).unionByName(no_kmeans).coalesce(1).write.parquet(
        os.path.join(with_bg_gap, "model_store.parquet"))
    return folder, with_bg_gap


def test_run_without_bgnbd(spark, partial_store):
    folder, _ = partial_store
    run = latest_run(spark, folder)
    assert run.bgnbd is None and run.gamma_gamma is not None
    master = model_jobs.customer_master(spark, folder, run)
    ltv_cols = ["ltv_12m", "prob_alive", "pred_purchases_90d", "pred_purchases_180d", "pred_purchases_365d"]
    assert master.filter(F.coalesce(*[F.col(c) for c in ltv_cols]).isNotNull()).count() == 0
    assert master.count() > 0
    checks = {r["check_name"]: r["passed"] for r in model_jobs.sanity_checks(spark, folder).collect()}
    assert checks["bgnbd_exists"] is False and checks["all_checks_passed"] is False


def test_run_without_kmeans_fails_clearly(spark, partial_store):
    _, folder = partial_store
    with pytest.raises(MissingModelError):
        model_jobs.load_latest_models(spark, folder)
