"""Purchase summaries and lifetime-value scoring.

Lines collapse to (customer, day) spend first; a customer contributes at
most one row per calendar day, so the per-customer steps that follow see a
bounded number of rows even for the largest account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions import lifetime as fx

HORIZONS = (90, 180, 365)


def purchase_summary(tx: DataFrame, as_of: Column | None = None) -> DataFrame:
    """customer_id, x, t_x, T, m for every clean customer.

    Purchase days are distinct calendar dates; x = days − 1; t_x = first to
    last purchase day; T = first purchase day to the latest day in the data;
    m = mean daily spend over the days after the first (0 when x = 0).
    """
    days = tx.groupBy("customer_id", F.to_date("order_date").alias("day")).agg(F.sum("sales").alias("day_sales"))
    last_day = F.to_date(as_of) if as_of is not None else days.select(F.max("day")).scalar()
    first = F.min("day").over(Window.partitionBy("customer_id"))
    per = (days.withColumn("first_day", first)
           .groupBy("customer_id")
           .agg(F.count("*").alias("n_days"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                F.sum(F.when(F.col("day") > F.col("first_day"), F.col("day_sales"))).alias("repeat_sales")))
    return summary_of_days(per, last_day)


def summary_of_days(per: DataFrame, last_day: Column) -> DataFrame:
    """``purchase_summary`` from the customers' n_days, first_day, last_day and repeat_sales; further columns are kept."""
    x = (F.col("n_days") - 1).cast("long")
    return per.select(
        *(c for c in per.columns if c not in ("n_days", "first_day", "last_day", "repeat_sales")),
        x.alias("x"),
        F.datediff("last_day", "first_day").cast("long").alias("t_x"),
        F.datediff(last_day, F.col("first_day")).cast("long").alias("T"),
        F.when(x > 0, F.col("repeat_sales") / x.cast("double")).otherwise(F.lit(0.0)).alias("m"),
    )


def repeat_purchasers(summary: DataFrame) -> DataFrame:
    return summary.filter(F.col("x") > 0)


def _xs():
    return F.col("x"), F.col("t_x").cast("double"), F.col("T").cast("double")


def with_prob_alive(summary: DataFrame, bg: dict | None) -> DataFrame:
    x, t_x, T = _xs()
    v = fx.prob_alive(x, t_x, T, bg["r"], bg["alpha"], bg["a"], bg["b"]) if bg else F.lit(None).cast("double")
    return summary.withColumn("prob_alive", v)


def with_expected_purchases(summary: DataFrame, bg: dict | None, horizons=HORIZONS) -> DataFrame:
    """Adds pred_purchases_<h>d for each horizon; one vectorised UDF call computes all of them."""
    if not bg:
        return summary.select("*", *[F.lit(None).cast("double").alias(f"pred_purchases_{h}d") for h in horizons])
    x, t_x, T = _xs()
    out = summary.withColumn("_ey", fx.expected_purchases_array(horizons, bg)(x.cast("double"), t_x, T))
    return out.select(*summary.columns, *[F.col("_ey")[i].alias(f"pred_purchases_{h}d")
                                          for i, h in enumerate(horizons)])


def with_expected_spend(summary: DataFrame, gg: dict | None) -> DataFrame:
    v = fx.expected_spend(F.col("x"), F.col("m"), gg["p"], gg["q"], gg["v"]) if gg else F.lit(None).cast("double")
    return summary.withColumn("expected_value", v)


def with_ltv(summary: DataFrame, bg: dict | None, gg: dict | None, months: int = 12,
             monthly_rate: float = 0.01) -> DataFrame:
    """Adds ltv_12m (discounted spend over twelve 30-day steps); null without both models."""
    if not bg or not gg:
        return summary.withColumn("ltv_12m", F.lit(None).cast("double"))
    x, t_x, T = _xs()
    return summary.withColumn("ltv_12m", fx.discounted_value(x, t_x, T, F.col("m"), bg, gg, months, monthly_rate))


def correlation_gate(summary: DataFrame, limit: float = 0.3) -> DataFrame:
    """Pearson correlation of x and m over repeat buyers; null (gate closed) when undefined."""
    rep = repeat_purchasers(summary).select(F.col("x").cast("double").alias("x"), "m")
    corr = F.try_divide(F.covar_pop("x", "m"), F.stddev_pop("x") * F.stddev_pop("m"))
    return rep.agg(F.when(F.count("*") >= 2, corr).alias("corr")).select(
        "corr", F.coalesce(F.abs("corr") < limit, F.lit(False)).alias("passes"), F.lit(float(limit)).alias("limit"))
