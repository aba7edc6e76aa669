"""Sales reports over the clean transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions.dates import month_start
from clientele.operators import sales
from clientele.plans.common import clean
from clientele.session import new_output_dir, stored
from clientele.sources.sinks import write_csv


def sales_by_month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_by_month_name(clean(spark, data_dir, "order_date", "sales")).select(
        F.col("month_num").cast("int"), "month_name", "sales")


def peak_sales_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.peak_month(clean(spark, data_dir, "order_date", "sales")).select(F.col("month_num").cast("int"), "month_name", "sales")


def sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_by_year(clean(spark, data_dir, "order_date", "sales")).select(F.col("year").cast("int"), "sales")


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.yoy_growth(clean(spark, data_dir, "order_date", "sales")).select(
        F.col("prev_year").cast("int"), F.col("year").cast("int"), "sales", "prev_sales", "growth_pct")


def monthly_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_sales(clean(spark, data_dir, "order_date", "sales")).select(
        F.col("year").cast("int"), F.col("month_num").cast("int"), "sales")


def sales_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_by_dimension(clean(spark, data_dir, "category", "segment", "region", "sales"))


def seasonality_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    out = sales.seasonality_pivot(clean(spark, data_dir, "order_date", "sales"))
    return out.withColumn("year", F.col("year").cast("int"))


def top_category_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_values(clean(spark, data_dir, "category", "region", "sales"), ("category", "region"))


def avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.avg_order_value(clean(spark, data_dir, "order_id", "sales"))


def export_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four headline KPIs, also written as a headed CSV folder."""
    kpis = stored(sales.kpi_summary(clean(spark, data_dir, "customer_id", "order_id", "sales")), "kpis")
    write_csv(kpis, new_output_dir(spark, "kpi_summary"), single_file=True)
    return kpis


def export_sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales facts by category, region and segment, written as a headed CSV folder."""
    facts = stored(sales.sales_facts(clean(spark, data_dir, "order_date", "category", "region", "segment", "order_id",
                                    "customer_id", "sales", "profit")).select(
        F.col("year").cast("int"), F.col("month_num").cast("int"), "month_name", "category", "region", "segment",
        "total_sales", F.col("total_orders").cast("long"), F.col("total_customers").cast("long"),
        "avg_line_sales", "total_profit"), "sales-facts")
    write_csv(facts, new_output_dir(spark, "sales_facts"))
    return facts


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active customers per month by HyperLogLog++ (about 0.5% standard error).

    The sketch merges map-side, so the cost does not depend on how many
    customers a month has; the line count stays exact.
    """
    tx = clean(spark, data_dir, "order_date", "customer_id")
    return (tx.groupBy(month_start(F.col("order_date")).alias("month_start"))
            .agg(F.approx_count_distinct("customer_id", 0.005).cast("long").alias("customers"),
                 F.count("*").alias("lines"))
            .orderBy("month_start"))
