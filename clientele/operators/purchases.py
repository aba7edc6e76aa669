"""Time between purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def purchase_gaps(tx: DataFrame) -> DataFrame:
    """(customer_id, gap): whole days between consecutive purchase days of each customer."""
    days = tx.select("customer_id", F.to_date("order_date").alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    return days.select("customer_id", F.datediff("day", before).cast("long").alias("gap")).where("gap is not null")


def gap_distribution(gaps: DataFrame, group: str) -> DataFrame:
    """Count, moments, range and exact quartiles of the gaps in each group.

    Gaps are first counted by length, and a group has no more lengths than the data has days, so ranks come from a
    small window however many customers there are.
    """
    counts = gaps.groupBy(group, "gap").agg(F.count("*").alias("n"))
    rows = Window.partitionBy(group)
    upto = F.sum("n").over(rows.orderBy("gap"))
    ranked = counts.withColumns({"upto": upto, "gaps": F.sum("n").over(rows)})

    def quantile(q: float):
        rank = (F.col("gaps") - 1) * q
        low, high = (F.min(F.when(F.col("upto") > f(rank), F.col("gap"))) for f in (F.floor, F.ceil))
        return (low + (high - low) * F.max(rank - F.floor(rank))).cast("double")

    mean = F.sum(F.col("gap") * F.col("n")) / F.sum("n")
    centred = ranked.withColumn("mean", F.sum(F.col("gap") * F.col("n")).over(rows) / F.col("gaps"))
    spread = F.sum(F.col("n") * (F.col("gap") - F.col("mean")) ** 2)
    return centred.groupBy(group).agg(
        F.sum("n").alias("gaps"), mean.alias("mean"),
        F.sqrt(F.try_divide(spread, (F.sum("n") - 1).cast("double"))).alias("std"), F.min("gap").alias("min"),
        quantile(0.25).alias("p25"), quantile(0.5).alias("p50"), quantile(0.75).alias("p75"), F.max("gap").alias("max"))
