"""Lifetime-value jobs: purchase summaries and scores under the saved BG/NBD and Gamma-Gamma models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions import lifetime as fx
from clientele.operators import lifetime, profiling
from clientele.operators.quantiles import exact_summary
from clientele.plans.common import clean, derived, latest_order_date, latest_run
from clientele.plans.segmentation import labelled_customers
from clientele.session import stored
from clientele.sources.model_store import SavedRun


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived(spark, data_dir, "purchases", lambda: lifetime.purchase_summary(
        clean(spark, data_dir, "customer_id", "order_date", "sales"), as_of=latest_order_date(spark, data_dir)))


def purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary(spark, data_dir)


def purchase_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of the repeat buyers' purchase summary (x, t_x, T, m), the inputs of the fits."""
    rep = stored(lifetime.repeat_purchasers(_summary(spark, data_dir)), "repeat-buyers")
    return profiling.describe(rep, ["x", "t_x", "T", "m"])


def _repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetime.repeat_purchasers(_summary(spark, data_dir))


def with_forecasts(repeat: DataFrame, run: SavedRun) -> DataFrame:
    """Repeat customers' purchase summaries with all scores of a run's purchase and spend models."""
    s = lifetime.with_prob_alive(repeat, run.bgnbd)
    s = lifetime.with_expected_purchases(s, run.bgnbd)
    s = lifetime.with_expected_spend(s, run.gamma_gamma)
    return lifetime.with_ltv(s, run.bgnbd, run.gamma_gamma)


def scored_repeat_customers(spark: SparkSession, data_dir: str, run: SavedRun | None = None) -> DataFrame:
    """Repeat customers with prob_alive, 90/180/365-day forecasts, expected spend and ltv_12m."""
    return with_forecasts(_repeat(spark, data_dir), run or latest_run(spark, data_dir))


def prob_alive(spark: SparkSession, data_dir: str) -> DataFrame:
    run = latest_run(spark, data_dir)
    return lifetime.with_prob_alive(_repeat(spark, data_dir), run.bgnbd).select("customer_id", "prob_alive")


def expected_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    run = latest_run(spark, data_dir)
    return lifetime.with_expected_purchases(_repeat(spark, data_dir), run.bgnbd).select(
        "customer_id", "pred_purchases_90d", "pred_purchases_180d", "pred_purchases_365d")


def expected_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    run = latest_run(spark, data_dir)
    return lifetime.with_expected_spend(_repeat(spark, data_dir), run.gamma_gamma).select(
        "customer_id", "expected_value")


def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    run = latest_run(spark, data_dir)
    return lifetime.with_ltv(_repeat(spark, data_dir), run.bgnbd, run.gamma_gamma).select("customer_id", "ltv_12m")


def correlation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetime.correlation_gate(_summary(spark, data_dir))


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored_repeat_customers(spark, data_dir)
    return s.agg(F.count("*").alias("customers"),
                 F.avg("pred_purchases_90d").alias("mean_pred_90d"),
                 F.avg("pred_purchases_180d").alias("mean_pred_180d"),
                 F.avg("pred_purchases_365d").alias("mean_pred_365d"),
                 F.avg("prob_alive").alias("mean_prob_alive"))


def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer x in 0 … max x and t_x in 0 … max T over repeat customers, with T = max T."""
    rep = _repeat(spark, data_dir)
    bounds = rep.agg(F.max("x").alias("X"), F.max("T").alias("Tm"))
    return (bounds.select(F.explode(F.sequence(F.lit(0), F.col("X"))).alias("x"), "Tm").repartition("x")
            .select("x", F.explode(F.sequence(F.lit(0), F.col("Tm"))).alias("t_x"), "Tm")
            .select(F.col("x").cast("long"), F.col("t_x").cast("long"), F.col("Tm").cast("double").alias("T")))


def frequency_recency_grid(spark: SparkSession, data_dir: str, horizon: float = 90.0) -> DataFrame:
    """E[Y(90)] over the (x, t_x) grid, for the frequency-recency matrix."""
    bg = latest_run(spark, data_dir).bgnbd
    g = _grid(spark, data_dir)
    val = (fx.expected_purchases(horizon, F.col("x"), F.col("t_x"), F.col("T"), bg)
           if bg else F.lit(None).cast("double"))
    return g.select("x", "t_x", val.alias("value"))


def prob_alive_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    bg = latest_run(spark, data_dir).bgnbd
    g = _grid(spark, data_dir)
    val = (fx.prob_alive(F.col("x"), F.col("t_x").cast("double"), F.col("T"), bg["r"], bg["alpha"], bg["a"], bg["b"])
           if bg else F.lit(None).cast("double"))
    return g.select("x", "t_x", val.alias("value"))


def _ltv_values(spark: SparkSession, data_dir: str) -> DataFrame:
    run = latest_run(spark, data_dir)
    return lifetime.with_ltv(_repeat(spark, data_dir), run.bgnbd, run.gamma_gamma).select("customer_id", "ltv_12m")


def ltv_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, exact median / p90 / p99 of non-null ltv_12m."""
    vals = _ltv_values(spark, data_dir).filter(F.col("ltv_12m").isNotNull())
    n, mean, q = exact_summary(vals, "ltv_12m", (0.5, 0.9, 0.99))
    return spark.createDataFrame([(n, mean, q[0.5], q[0.9], q[0.99])],
                                 "customers bigint, mean double, median double, p90 double, p99 double")


def ltv_quantiles_approx(spark: SparkSession, data_dir: str,
                         qs=(0.1, 0.25, 0.5, 0.75, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles (rank error ≤ n/accuracy) in one pass; the count stays exact."""
    vals = _ltv_values(spark, data_dir).filter(F.col("ltv_12m").isNotNull())
    agg = vals.agg(F.percentile_approx("ltv_12m", list(qs), accuracy).alias("v"), F.count("*").alias("n"))
    return agg.select(F.posexplode(F.array(*[F.lit(float(q)) for q in qs])).alias("i", "q"), "v", "n").select(
        "q", F.get("v", F.col("i")).alias("value"), F.col("n").alias("customers"))


def ltv_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.equal_width_histogram(_ltv_values(spark, data_dir), "ltv_12m", 50)


def prob_alive_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    run = latest_run(spark, data_dir)
    pa = lifetime.with_prob_alive(_repeat(spark, data_dir), run.bgnbd)
    return profiling.equal_width_histogram(pa, "prob_alive", 30)


def _customer_scores(spark: SparkSession, data_dir: str, run: SavedRun | None = None) -> DataFrame:
    """Every clean customer: RFM, cluster, segment, and LTV scores (null for one-day customers)."""
    run = run or latest_run(spark, data_dir)
    seg = labelled_customers(spark, data_dir, run)
    scores = scored_repeat_customers(spark, data_dir, run).select(
        "customer_id", "ltv_12m", "prob_alive", "pred_purchases_90d", "pred_purchases_180d", "pred_purchases_365d")
    return seg.join(scores, "customer_id", "left")


def ltv_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _customer_scores(spark, data_dir)
    return (c.groupBy("rfm_segment")
            .agg(F.count("*").alias("customers"),
                 F.round(F.avg("ltv_12m"), 2).alias("mean_ltv"),
                 F.round(F.coalesce(F.sum("ltv_12m"), F.lit(0.0)), 2).alias("total_ltv"),
                 F.round(F.avg("prob_alive"), 2).alias("mean_prob_alive"),
                 F.round(F.avg("pred_purchases_365d"), 2).alias("mean_pred_365d"))
            .orderBy(F.desc("mean_ltv")))


def top_ltv_customers(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest ltv_12m (ties by customer_id), as a top-n."""
    c = _customer_scores(spark, data_dir).filter(F.col("ltv_12m").isNotNull())
    top = c.orderBy(F.desc("ltv_12m"), "customer_id").limit(n)
    from pyspark.sql import Window
    return top.select(F.row_number().over(Window.orderBy(F.desc("ltv_12m"), "customer_id")).cast("int").alias("rank"),
                      "customer_id", "ltv_12m", "prob_alive", "rfm_segment", "monetary")


def cohort_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per acquisition cohort: customers, repeat customers, revenue and mean predicted ltv_12m."""
    from clientele.functions.dates import month_start
    from clientele.operators.rfm import rfm_table
    run = latest_run(spark, data_dir)
    tx = clean(spark, data_dir, "customer_id", "order_id", "order_date", "sales")
    first = tx.groupBy("customer_id").agg(month_start(F.min("order_date")).alias("cohort_month"))
    money = rfm_table(tx).select("customer_id", "monetary")
    summ = lifetime.purchase_summary(tx)
    ltv = lifetime.with_ltv(lifetime.repeat_purchasers(summ), run.bgnbd, run.gamma_gamma).select("customer_id", "ltv_12m")
    per = (first.join(money, "customer_id").join(summ.select("customer_id", "x"), "customer_id")
           .join(ltv, "customer_id", "left"))
    return (per.groupBy("cohort_month")
            .agg(F.count("*").alias("customers"), F.count_if(F.col("x") > 0).alias("repeat_customers"),
                 F.sum("monetary").alias("revenue"), F.avg("ltv_12m").alias("mean_ltv"))
            .orderBy("cohort_month"))
