"""Monthly first-purchase cohorts and retention.

Lines are first reduced to distinct (customer, month) pairs with partial
aggregation; a customer contributes at most one row per month however many
lines they have, so the per-customer window that finds the cohort month is
small and skew-free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions.dates import month_index, month_label, month_start


def customer_months(tx: DataFrame) -> DataFrame:
    """(customer_id, order_month, cohort_month, month_index): one row per active customer-month."""
    cm = tx.select("customer_id", month_start(F.col("order_date")).alias("order_month")).distinct()
    return with_cohort(cm)


def with_cohort(cm: DataFrame) -> DataFrame:
    """Adds cohort_month and month_index to distinct (customer_id, order_month) pairs."""
    cohort = F.min("order_month").over(Window.partitionBy("customer_id"))
    return (cm.withColumn("cohort_month", cohort)
            .withColumn("month_index", month_index(F.col("order_month"), F.col("cohort_month"))))


def cohort_counts(tx: DataFrame) -> DataFrame:
    """(cohort_month, month_index, customers): distinct active customers per cell."""
    return (customer_months(tx).groupBy("cohort_month", "month_index")
            .agg(F.count("*").alias("customers")))


def cohort_counts_from_pairs(pairs: DataFrame) -> DataFrame:
    """cohort_counts from distinct (customer_id, order_month) pairs."""
    return with_cohort(pairs).groupBy("cohort_month", "month_index").agg(F.count("*").alias("customers"))


def cohort_count_arrays(counts: DataFrame) -> DataFrame:
    """One row per cohort: counts[i] = active customers at month i, null when none, i = 0 … K.

    K is the largest month index observed anywhere.
    """
    k = counts.select(F.max("month_index")).scalar()
    per = counts.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month_index", "customers"))).alias("m"))
    return per.withColumn("k", k).select(
        "cohort_month", F.transform(F.sequence(F.lit(0), F.col("k")), lambda i: F.try_element_at("m", i)).alias("counts"))


def round_half_even(x, digits: int):
    """Round half-to-even at ``digits`` decimals on the binary value (NumPy's rule)."""
    scale = float(10 ** digits)
    return F.rint(x * scale) / scale


def retention(counts: DataFrame, digits: int = 4) -> DataFrame:
    """(cohort_month, month_index, customers, retention_pct) for non-empty cells.

    pct = round_half_even(cell / month-0 size, digits) × 100; empty cells have no row.
    """
    size = F.max(F.when(F.col("month_index") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn(
        "retention_pct", round_half_even(F.col("customers") / F.col("cohort_size"), digits) * 100)


def retention_window(counts: DataFrame, months: int = 13, digits: int = 3) -> DataFrame:
    """Leading ``months`` offsets of the retention matrix with 'Jan 2019' labels."""
    return (retention(counts, digits).filter(F.col("month_index") < months)
            .select("cohort_month", month_label(F.col("cohort_month")).alias("cohort_label"),
                    "month_index", "retention_pct"))


def retention_curve(counts: DataFrame, digits: int = 3) -> DataFrame:
    """Unweighted mean retention per month index over cohorts with a non-empty cell."""
    return (retention(counts, digits).groupBy("month_index")
            .agg(F.avg("retention_pct").alias("avg_pct"), F.count("*").alias("cohorts"))
            .orderBy("month_index"))


def retention_matrix(ret: DataFrame) -> DataFrame:
    """Wide form for export: cohort as 'yyyy-MM', one column per observed month index."""
    idx = [r[0] for r in ret.select("month_index").distinct().orderBy("month_index").collect()]
    return (ret.select(F.date_format("cohort_month", "yyyy-MM").alias("CohortMonth"), "month_index", "retention_pct")
            .groupBy("CohortMonth").pivot("month_index", idx).agg(F.first("retention_pct"))
            .orderBy("CohortMonth"))
