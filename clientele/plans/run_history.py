"""How customers looked under each saved model run, on the order lines known when the run was trained."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.operators import clustering, lifetime, rfm
from clientele.operators.cleaning import clean_lines
from clientele.plans.common import model_store, order_lines
from clientele.plans.lifetime_value import with_forecasts
from clientele.session import stored
from clientele.sources.model_store import SavedRun, complete_runs
from clientele.sources.order_lines import COPY_KEY

FORECASTS = ["ltv_12m", "prob_alive", "pred_purchases_90d", "pred_purchases_180d", "pred_purchases_365d"]
_HISTORY = ("run_id bigint, trained_at timestamp_ntz, customer_id string, recency bigint, frequency bigint, "
            "monetary double, cluster int, rfm_segment string, "
            + ", ".join(f"{c} double" for c in FORECASTS) + ", place int")


def _activity(spark: SparkSession, data_dir: str, runs: list[SavedRun]) -> DataFrame:
    """Every customer's purchase days, each with the first run time that knows them, written once for all runs.

    A day counts the orders that no earlier run time knows, so sums over the days known to a run are the run's own values.
    Lines are dealt out by order once, which brings copies together too.  A customer has at most one entry for each day
    and run time.
    """
    late = [(F.col("batch_ts") > _time(t)).cast("int") for t in _times(runs)]
    lines = clean_lines(order_lines(spark, data_dir).repartition("customer_id", "order_id"), copy_key=COPY_KEY,
                        cols=["customer_id", "order_id", "order_date", "sales", "batch_ts"])
    known = lines.withColumn("since", sum(late, F.lit(0))).where(F.col("since") < len(late))
    orders = known.groupBy("customer_id", "order_id", "since", F.to_date("order_date").alias("day")).agg(
        F.sum("sales").alias("sales"), F.max("order_date").alias("last"))
    first = F.row_number().over(Window.partitionBy("customer_id", "order_id").orderBy("since")) == 1
    days = orders.withColumn("new", (first & F.col("order_id").isNotNull()).cast("long")).groupBy(
        "customer_id", "since", "day").agg(F.sum("sales").alias("sales"), F.max("last").alias("last"), F.sum("new").alias("orders"))
    entry = F.struct("since", "day", "sales", "last", "orders")
    return stored(days.groupBy("customer_id").agg(F.sort_array(F.collect_list(entry)).alias("days")), "history-days")


def _times(runs: list[SavedRun]) -> list[datetime]:
    return sorted({run.trained_at for run in runs})


def _time(t: datetime) -> Column:
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def _customers(activity: DataFrame, runs: list[SavedRun], run: SavedRun) -> DataFrame:
    """RFM values and purchase summaries from what was known when ``run`` was trained; no rows are moved for it."""
    place = _times(runs).index(run.trained_at)
    days = activity.select("customer_id", F.filter("days", lambda d: d["since"] <= place).alias("days")).where(F.size("days") > 0)

    def total(rows: Column, name: str, start: Column) -> Column:
        return F.aggregate(rows, start, lambda so_far, d: so_far + d[name])

    first_day = F.col("first_day")
    customers = days.withColumn("first_day", F.array_min("days.day")).select(
        "customer_id", F.array_max("days.last").alias("last_order_date"), total(F.col("days"), "orders", F.lit(0).cast(
            "long")).alias("frequency"), total(F.col("days"), "sales", F.lit(0.0)).alias("monetary"),
        F.size(F.array_distinct("days.day")).alias("n_days"), "first_day",
        F.array_max("days.day").alias("last_day"),
        total(F.filter("days", lambda d: d["day"] > first_day), "sales", F.lit(0.0)).alias("repeat_sales"))
    latest = customers.select(F.max("last_order_date")).scalar()
    return lifetime.summary_of_days(rfm.rfm_values(customers, latest), F.to_date(latest))


def _segments(spark: SparkSession, data_dir: str, runs: list[SavedRun]) -> list[DataFrame]:
    """For each run its customers with their values, cluster and segment.  The values are written once."""
    if not runs:
        return []
    activity = _activity(spark, data_dir, runs)
    every = stored(reduce(DataFrame.union, [_customers(activity, runs, run).withColumn("place", F.lit(place))
                                            for place, run in enumerate(runs)]), "history-customers")
    return [clustering.label_customers(clustering.assign_clusters(run.scaler.apply(rfm.log_features(
        every.where(F.col("place") == place).drop("place"))), run.centroids)) for place, run in enumerate(runs)]


def _master(customers: DataFrame, run: SavedRun) -> DataFrame:
    columns = ["customer_id", "recency", "frequency", "monetary", "cluster", "rfm_segment"]
    none = [F.lit(None).cast("double").alias(c) for c in FORECASTS]
    if not (run.bgnbd and run.gamma_gamma):
        return customers.select(*columns, *none)
    forecasts = with_forecasts(lifetime.repeat_purchasers(customers), run).select(*columns, *FORECASTS)
    return forecasts.union(customers.where("x = 0").select(*columns, *none))


def customer_master_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer master of every run that has a scaler and centroids, with each customer's segment one run before.

    A run sees only lines exported by the time it was trained, so later runs and exports leave its rows as they are.
    Forecasts are null for everyone when the run lacks a purchase or spend model.
    """
    runs = complete_runs(model_store(spark, data_dir))
    columns = ["customer_id", "recency", "frequency", "monetary", "cluster", "rfm_segment", *FORECASTS]
    masters = [_master(customers, run).select(
        F.lit(run.run_id).cast("long").alias("run_id"),
        F.lit(run.trained_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("trained_at"), *columns,
        F.lit(place).alias("place")) for place, (run, customers) in enumerate(zip(runs, _segments(spark, data_dir, runs)))]
    history = reduce(DataFrame.union, masters, spark.createDataFrame([], _HISTORY))
    last = F.lag(F.struct("place", "rfm_segment")).over(Window.partitionBy("customer_id").orderBy("place"))
    return history.withColumn("last", last).select("run_id", "trained_at", *columns, F.when(
        F.col("last.place") == F.col("place") - 1, F.col("last.rfm_segment")).alias("previous_segment"))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by their segments in two consecutive runs, and their share of the earlier segment.

    A customer whom only one of the two runs knows has a null segment in the other.
    """
    runs = complete_runs(model_store(spark, data_dir))
    segment, none = F.col("rfm_segment"), F.lit(None).cast("string")
    seen = [spark.createDataFrame([], "from_run_id bigint, to_run_id bigint, customer_id string, a string, b string")]
    segments = [rows.select("customer_id", "rfm_segment") for rows in _segments(spark, data_dir, runs if len(runs) > 1 else [])]
    for i, (before, after) in enumerate(zip(runs, runs[1:])):
        pair = [F.lit(r.run_id).cast("long") for r in (before, after)]
        seen += [segments[i].select(*pair, "customer_id", segment, none),
                 segments[i + 1].select(*pair, "customer_id", none, segment)]
    moves = reduce(DataFrame.union, seen).groupBy("from_run_id", "to_run_id", "customer_id").agg(
        F.max("a").alias("from_segment"), F.max("b").alias("to_segment"))
    counts = moves.groupBy("from_run_id", "to_run_id", "from_segment", "to_segment").agg(
        F.count("*").alias("customers"))
    # at most one row for each pair of segments
    all_of = F.sum("customers").over(Window.partitionBy("from_run_id", "to_run_id", "from_segment"))
    return counts.withColumn("share", F.col("customers") / all_of)
