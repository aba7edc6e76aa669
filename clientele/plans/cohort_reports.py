"""Cohort retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators import cohorts
from clientele.plans.common import clean
from clientele.session import new_output_dir, stored
from clientele.sources.sinks import write_csv


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_counts(clean(spark, data_dir, "customer_id", "order_date"))


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counts(spark, data_dir).select("cohort_month", "month_index", F.col("customers").cast("long"))


def cohort_count_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_count_arrays(_counts(spark, data_dir))


def retention_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_window(_counts(spark, data_dir), months=13, digits=3)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_curve(_counts(spark, data_dir), digits=3)


def export_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form retention percentages (4-digit rounding); the wide matrix goes to a CSV folder."""
    ret = stored(cohorts.retention(_counts(spark, data_dir), digits=4).select(
        "cohort_month", "month_index", "retention_pct"), "retention")
    write_csv(cohorts.retention_matrix(ret), new_output_dir(spark, "cohort_retention"), single_file=True)
    return ret
