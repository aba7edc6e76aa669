"""Recency, frequency and monetary value per customer, and their standardisation.

All per-customer tables come from one ``groupBy(customer_id)`` with partial
(map-side) aggregation, so a customer holding a large share of the lines costs
one partial row per input partition, not a hot task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("recency", "log_frequency", "log_monetary")


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (zone-less timestamps), rounded down.

    The difference of two zone-less timestamps is a day-time interval, so no
    session time zone or daylight-saving shift enters the count.
    """
    return F.extract(F.lit("DAY"), end - start).cast("long")


def customer_activity(tx: DataFrame) -> DataFrame:
    """Last order date, distinct orders and total sales of every customer."""
    return tx.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.countDistinct("order_id").alias("frequency"),
        F.sum("sales").alias("monetary"),
    )


def rfm_table(tx: DataFrame, as_of: Column | None = None) -> DataFrame:
    """customer_id, recency, frequency, monetary.

    recency counts whole days from the customer's last order to the day after
    the latest order in the data, so it is at least 1.  frequency counts
    distinct non-null order ids; monetary is the sales sum.  ``as_of`` is the
    latest order date when the caller has it cheaper than from ``tx``.
    """
    return rfm_values(customer_activity(tx), as_of)


def rfm_values(act: DataFrame, as_of: Column | None = None) -> DataFrame:
    """``rfm_table`` from the customers' activity; further columns are kept."""
    latest = as_of if as_of is not None else act.select(F.max("last_order_date")).scalar()
    reference = latest + F.expr("INTERVAL 1 DAY")
    return act.select(
        "customer_id",
        whole_days_between(F.col("last_order_date"), reference).alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
        *(c for c in act.columns if c not in ("customer_id", "last_order_date", "frequency", "monetary")),
    )


def first_value_by(value: str, order: str) -> Column:
    """The non-null ``value`` of the row with the smallest ``order``; null if none."""
    return F.min(F.when(F.col(value).isNotNull(), F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))["v"]


def rfm_attributes(tx: DataFrame, cols: tuple[str, ...] = ("segment", "region"),
                   order_col: str = "row_id") -> DataFrame:
    """Each customer's first recorded value of ``cols`` in file order, chosen per column."""
    return tx.groupBy("customer_id").agg(*[first_value_by(c, order_col).alias(c) for c in cols])


def log_features(rfm: DataFrame) -> DataFrame:
    """Adds log_frequency = ln(1 + frequency) and log_monetary = ln(1 + monetary)."""
    return rfm.withColumn("log_frequency", F.log1p(F.col("frequency").cast("double"))) \
              .withColumn("log_monetary", F.log1p(F.col("monetary")))


@dataclass(frozen=True)
class Scaler:
    """Mean and population standard deviation of each feature (0 is stored as 1)."""

    mean: dict[str, float]
    std: dict[str, float]

    def apply(self, df: DataFrame, prefix: str = "z_") -> DataFrame:
        """Adds z-scores ``z_<feature>`` from the stored statistics."""
        out = df
        for f in FEATURES:
            out = out.withColumn(prefix + f, (F.col(f).cast("double") - F.lit(self.mean[f])) / F.lit(self.std[f]))
        return out


def scaler_stats(features: DataFrame) -> DataFrame:
    """One row per feature: mean and population std over customers, a zero std as 1."""
    aggs = []
    for f in FEATURES:
        aggs.append(F.avg(F.col(f).cast("double")).alias(f"mean_{f}"))
        aggs.append(F.stddev_pop(F.col(f).cast("double")).alias(f"std_{f}"))
    wide = features.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"mean_{f}").alias("mean"),
                 F.when(F.col(f"std_{f}") == 0, F.lit(1.0)).otherwise(F.col(f"std_{f}")).alias("std"))
        for f in FEATURES]))
    return wide.select(stack.alias("s")).select("s.*")


def fit_scaler(features: DataFrame) -> Scaler:
    """Fits the scaler; only three means and three deviations reach the driver."""
    rows = scaler_stats(features).collect()
    return Scaler(mean={r["feature"]: r["mean"] for r in rows},
                  std={r["feature"]: r["std"] for r in rows})
