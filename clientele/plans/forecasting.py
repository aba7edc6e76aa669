"""How well the purchase and spend models forecast: fitted to earlier orders, compared with what customers did next."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators import fitting, lifetime
from clientele.plans.common import clean
from clientele.session import stored

_RESULT = ("horizon_days int, x bigint, customers bigint, predicted_purchases double, actual_purchases bigint, "
           "predicted_spend double, actual_spend double")


def _backtest(days: DataFrame, cut: dt.date, horizon: int) -> DataFrame | None:
    """Forecasts from the days up to ``cut`` against the days after it, by repeat count; None without repeat buyers."""
    known = days.where(F.col("order_date") <= F.lit(cut))
    summary = stored(lifetime.purchase_summary(known, as_of=F.lit(cut)), "backtest-summary")
    repeat = lifetime.repeat_purchasers(summary)
    if repeat.isEmpty():
        return None
    purchases = fitting.require_converged(fitting.fit_bgnbd(summary)).params
    spend = None
    if lifetime.correlation_gate(summary).first()["passes"]:
        spend = fitting.require_converged(fitting.fit_gamma_gamma(summary)).params
    forecast = lifetime.with_expected_spend(lifetime.with_expected_purchases(repeat, purchases, (horizon,)), spend)
    actual = days.where(F.col("order_date") > F.lit(cut)).groupBy("customer_id").agg(
        F.count("*").alias("days"), F.sum("sales").alias("spent"))
    expected = F.col(f"pred_purchases_{horizon}d")
    return forecast.join(actual, "customer_id", "left").groupBy("x").agg(
        F.count("*").alias("customers"), F.sum(expected).alias("predicted_purchases"),
        F.coalesce(F.sum("days"), F.lit(0)).alias("actual_purchases"),
        F.sum(expected * F.col("expected_value")).alias("predicted_spend"),
        F.coalesce(F.sum("spent"), F.lit(0.0)).alias("actual_spend")).select(
        F.lit(horizon).alias("horizon_days"), "*")


def forecast_backtest(spark: SparkSession, data_dir: str, horizons: tuple[int, ...] = lifetime.HORIZONS) -> DataFrame:
    """Forecast and actual purchase days and spend of repeat buyers, for each horizon before the latest order.

    Both models are fitted anew to the lines before the horizon; a fit that does not converge is an error.  Spend is not
    discounted.  Its forecast is null where spend depends on the number of purchases or has no finite mean.
    """
    days = stored(clean(spark, data_dir, "customer_id", "order_date", "sales").groupBy(
        "customer_id", F.to_date("order_date").alias("order_date")).agg(F.sum("sales").alias("sales")), "purchase-days")
    last = days.agg(F.max("order_date")).first()[0]
    tests = [_backtest(days, last - dt.timedelta(h), h) for h in horizons] if last else []
    return reduce(DataFrame.union, [t for t in tests if t is not None], spark.createDataFrame([], _RESULT))
