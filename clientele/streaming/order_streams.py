"""Incremental order-line jobs fed by a stream of export files.

Each sink keeps what it needs of micro-batch N in its own folder ``.../batch=N`` with overwrite, so a micro-batch
replayed after a restart replaces its earlier attempt.  Copies of a line and lines of one export may arrive in any
micro-batch: results are computed over the distinct lines of all folders, so they don't depend on how files were
grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.functions.dates import month_start
from clientele.operators.cleaning import clean_lines
from clientele.operators.cohorts import cohort_counts_from_pairs
from clientele.session import find_paths
from clientele.sources.order_lines import COPY_KEY


class _DistinctRows:
    """Rows of all micro-batches so far, each once."""

    schema = ""

    def __init__(self, state_dir: str):
        self.state_dir = state_dir.rstrip("/")

    def needed(self, lines: DataFrame) -> DataFrame:
        """What the result needs of some clean lines."""
        return lines.select(*(c.split()[0] for c in self.schema.split(", ")))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.needed(clean_lines(batch, copy_key=COPY_KEY)).distinct()
        rows.write.mode("overwrite").parquet(f"{self.state_dir}/batch={batch_id}")

    def rows(self, spark: SparkSession) -> DataFrame:
        folders = find_paths(spark, f"{self.state_dir}/batch=*")
        return (spark.read.schema(self.schema).parquet(*folders).distinct() if folders
                else spark.createDataFrame([], self.schema))


class DailyRevenue(_DistinctRows):
    """Daily revenue of on-time lines; late lines are counted, not added.

    The watermark of an export (batch_ts) is the latest order_date of all earlier exports minus ``delay_days``; a line
    whose order_date precedes it is late.
    """

    schema = "row_id long, order_date timestamp_ntz, sales double, batch_ts timestamp_ntz"

    def __init__(self, state_dir: str, delay_days: int = 7):
        super().__init__(state_dir)
        self.delay_days = delay_days

    def result(self, spark: SparkSession) -> DataFrame:
        lines = self.rows(spark)
        # one row for each export, so the window and the broadcast stay small
        exports = lines.groupBy("batch_ts").agg(F.max("order_date").alias("latest"))
        earlier = F.max("latest").over(Window.orderBy("batch_ts").rowsBetween(Window.unboundedPreceding, -1))
        marks = exports.select("batch_ts", (earlier - F.expr(f"INTERVAL {self.delay_days} DAYS")).alias("watermark"))
        late = F.coalesce(F.col("order_date") < F.col("watermark"), F.lit(False))
        return (lines.join(F.broadcast(marks), "batch_ts").withColumn("late", late)
                .groupBy(F.to_date("order_date").alias("order_day"))
                .agg(F.coalesce(F.sum(F.when(~F.col("late"), F.col("sales"))), F.lit(0.0)).alias("revenue"),
                     F.count_if(~F.col("late")).alias("lines"), F.count_if(F.col("late")).alias("late_lines"))
                .orderBy("order_day"))


class CustomerState(_DistinctRows):
    """Per-customer purchase state: last order date, distinct orders, sales and distinct lines."""

    schema = "row_id long, customer_id string, order_id string, order_date timestamp_ntz, sales double"

    def result(self, spark: SparkSession) -> DataFrame:
        return self.rows(spark).groupBy("customer_id").agg(
            F.max("order_date").alias("last_order_date"), F.count_distinct("order_id").alias("frequency"),
            F.sum("sales").alias("monetary"), F.count("*").alias("lines"))


class CohortActivity(_DistinctRows):
    """Distinct active (customer, month) pairs; cohorts are derived from all pairs, so a late
    line that predates a customer's first month moves them to the earlier cohort."""

    schema = "customer_id string, order_month date"

    def needed(self, lines: DataFrame) -> DataFrame:
        return lines.select("customer_id", month_start(F.col("order_date")).alias("order_month"))

    def result(self, spark: SparkSession) -> DataFrame:
        return cohort_counts_from_pairs(self.rows(spark)).select(
            "cohort_month", "month_index", F.col("customers").cast("long"))
