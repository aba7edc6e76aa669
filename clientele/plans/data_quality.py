"""Jobs that clean and profile the order-line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators import profiling
from clientele.operators.cleaning import clean_lines
from clientele.operators.sales import with_calendar
from clientele.plans.common import clean, lines_with_repeats, order_lines
from clientele.session import new_output_dir
from clientele.sources.order_lines import COPY_KEY, ORDER_LINE_COLUMNS
from clientele.sources.sinks import write_table

#: Whole lines from which one task removes copies: about 250 MB.
LINES_PER_TASK = 200_000


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the clean transaction table (Parquet) and returns it, read back.

    Every later analysis can start from this table instead of the raw export.  Whole lines are dealt out by their copy key
    to as many tasks as the table needs, so a task's memory doesn't grow with the table.
    """
    out = new_output_dir(spark, "clean_transactions")
    lines = order_lines(spark, data_dir)
    tasks = max(spark.sparkContext.defaultParallelism, -(-lines.count() // LINES_PER_TASK))
    write_table(clean_lines(lines.repartition(tasks, COPY_KEY), copy_key=COPY_KEY), out)
    return spark.read.parquet(out).select(*ORDER_LINE_COLUMNS)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw table, repeats included."""
    return profiling.null_counts(order_lines(spark, data_dir))


def duplicate_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that repeat an earlier row exactly, and the number of distinct rows."""
    return profiling.duplicate_count(order_lines(spark, data_dir), copy_key=COPY_KEY)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.dataset_profile(clean(spark, data_dir, "order_date", "customer_id", "order_id", "sales"),
                                     n_columns=len(ORDER_LINE_COLUMNS))


def line_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten clean lines with the smallest row_id."""
    cols = ["row_id", "order_id", "order_date", "customer_id", "category", "sales"]
    return profiling.preview(lines_with_repeats(spark, data_dir).select(*cols), cols)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of every clean line, keyed by row_id."""
    return with_calendar(clean(spark, data_dir, "order_date")).select(
        "row_id", F.col("year").cast("int"), F.col("month_num").cast("int"), "month_name", "month_short",
        "month_start", "weekday_name")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of one customer or dimension value that differ in case or outer spaces only, with their sales."""
    return profiling.spelling_variants(clean(spark, data_dir, "customer_id", "segment", "region", "category", "sales"),
                                       ["customer_id", "segment", "region", "category"])
