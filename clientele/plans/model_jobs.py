"""Model runs: fitting and saving models, loading the latest run, evaluation, export and the full refresh."""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators import clustering, fitting, kmeans, lifetime, rfm, sales, silhouettes
from clientele.operators.quantiles import exact_summary
from clientele.plans import cohort_reports, sales_reports
from clientele.plans.common import hold_clean_lines, latest_run, lines_with_repeats, model_store, order_lines
from clientele.plans.feed_jobs import FeedIngest
from clientele.plans.lifetime_value import _customer_scores, _summary
from clientele.plans.segmentation import _rfm
from clientele.session import find_paths, new_output_dir, output_root, stored
from clientele.sources.line_feed import read_line_feed
from clientele.sources.model_store import (MODEL_STORE_SCHEMA, SavedRun, latest_run_rows, load_latest_run, load_run,
                                           next_run_id, read_model_store, run_to_rows, save_run)
from clientele.sources.sinks import write_csv, write_json
from clientele.sources.snapshots import list_files, take_snapshot

BGNBD_PENALIZERS = (0.01, 0.1, 0.5, 1.0, 2.0)
GAMMA_GAMMA_PENALIZERS = (0.001, 0.01, 0.1, 0.5)
#: What the models learn from.
TRAINED_ON = ("customer_id", "order_id", "order_date", "sales")


def store_dir(spark: SparkSession) -> str:
    """The writable model store: runs trained here are appended to it."""
    return output_root(spark) + "/model_store"


def _new_run_id(spark: SparkSession, data_dir: str) -> int:
    stores = [model_store(spark, data_dir)]
    if find_paths(spark, store_dir(spark)):
        stores.append(spark.read.schema(MODEL_STORE_SCHEMA).parquet(store_dir(spark)))
    return next_run_id(stores)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _save(spark: SparkSession, data_dir: str, **models) -> SavedRun:
    run = SavedRun(run_id=_new_run_id(spark, data_dir), trained_at=_now(), scaler=models.get("scaler"),
                   centroids=models.get("centroids") or {}, bgnbd=models.get("bgnbd"),
                   gamma_gamma=models.get("gamma_gamma"), meta=models.get("meta") or {})
    save_run(spark, run, store_dir(spark))
    return run


# --------------------------------------------------------------------- fits

def bgnbd_fit(spark: SparkSession, data_dir: str, penalizer: float = 0.01) -> DataFrame:
    """Fits BG/NBD on repeat buyers, saves it as a new run, returns the parameters and objective."""
    res = fitting.require_converged(fitting.fit_bgnbd(_summary(spark, data_dir), penalizer))
    _save(spark, data_dir, bgnbd={**res.params, "penalizer": penalizer})
    p = res.params
    return spark.createDataFrame([(p["r"], p["alpha"], p["a"], p["b"], res.objective, res.customers)],
                                 "r double, alpha double, a double, b double, objective double, customers bigint")


def gamma_gamma_fit(spark: SparkSession, data_dir: str, penalizer: float = 0.001) -> DataFrame:
    res = fitting.require_converged(fitting.fit_gamma_gamma(_summary(spark, data_dir), penalizer))
    _save(spark, data_dir, gamma_gamma={**res.params, "penalizer": penalizer})
    p = res.params
    return spark.createDataFrame([(p["p"], p["q"], p["v"], res.objective, res.customers)],
                                 "p double, q double, v double, objective double, customers bigint")


def ltv_model_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tries each penalizer in turn for both models and keeps the first that converges.

    One row per attempt: model, penalizer, converged, objective, chosen, parameters.
    """
    summary = stored(_summary(spark, data_dir), "purchase-summary")
    bg_data = fitting.bgnbd_input(summary)
    gg_data = fitting.gamma_gamma_input(summary)
    rows = []
    for name, pens, fit in (("bgnbd", BGNBD_PENALIZERS, lambda p: fitting.fit_bgnbd(summary, p, bg_data)),
                            ("gamma_gamma", GAMMA_GAMMA_PENALIZERS,
                             lambda p: fitting.fit_gamma_gamma(summary, p, gg_data))):
        for pen in pens:
            res = fit(pen)
            rows.append((name, float(pen), res.converged, res.objective, res.converged, res.params))
            if res.converged:
                break
    return spark.createDataFrame(rows, "model string, penalizer double, converged boolean, objective double, "
                                       "chosen boolean, params map<string,double>")


def fit_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard errors and 95% bounds of the saved run's BG/NBD and Gamma-Gamma parameters on current data."""
    run = latest_run(spark, data_dir)
    summary = stored(_summary(spark, data_dir), "purchase-summary")
    rows = []
    if run.bgnbd:
        data, s = fitting.bgnbd_input(summary)
        params = {k: run.bgnbd[k] for k in fitting.BGNBD.params}
        for k, coef, se in fitting.standard_errors(data, fitting.BGNBD, params, run.bgnbd.get("penalizer") or 0.0, s):
            rows.append(("bgnbd", k, coef, se))
    if run.gamma_gamma:
        data = fitting.gamma_gamma_input(summary)
        params = {k: run.gamma_gamma[k] for k in fitting.GAMMA_GAMMA.params}
        pen = run.gamma_gamma.get("penalizer") or 0.0
        for k, coef, se in fitting.standard_errors(data, fitting.GAMMA_GAMMA, params, pen):
            rows.append(("gamma_gamma", k, coef, se))
    df = spark.createDataFrame(rows, "model string, param string, coef double, se double")
    return df.select("*", (F.col("coef") - 1.96 * F.col("se")).alias("lower"),
                     (F.col("coef") + 1.96 * F.col("se")).alias("upper"))


def _features(spark: SparkSession, data_dir: str) -> tuple[rfm.Scaler, DataFrame]:
    feats = stored(rfm.log_features(_rfm(spark, data_dir)), "rfm-features")
    scaler = rfm.fit_scaler(feats)
    return scaler, scaler.apply(feats)


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 3, n_init: int = 10) -> DataFrame:
    """Fits K-Means with ``k`` clusters, saves scaler and centroids as a new run."""
    scaler, z = _features(spark, data_dir)
    fit = kmeans.fit_kmeans(z, k, n_init=n_init)
    _save(spark, data_dir, scaler=scaler, centroids=fit.centroids, meta={"best_k": float(k)})
    per = (clustering.assign_clusters(z, fit.centroids).groupBy("cluster")
           .agg(F.count("*").alias("customers"), F.sum("dist2").alias("inertia")))
    cents = spark.createDataFrame([(c, *v) for c, v in fit.centroids.items()],
                                  "cluster int, c_recency double, c_log_frequency double, c_log_monetary double")
    return cents.join(per, "cluster", "left").select(
        "cluster", "c_recency", "c_log_frequency", "c_log_monetary",
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.coalesce("inertia", F.lit(0.0)).alias("inertia")).orderBy("cluster")


def kmeans_elbow(spark: SparkSession, data_dir: str, ks=range(2, 9), n_init: int = 10) -> DataFrame:
    """Inertia of the best fit for each k, the elbow curve."""
    _, z = _features(spark, data_dir)
    fits = kmeans.fit_models(z, ks, n_init)
    return spark.createDataFrame([(k, fit.inertia) for k, fit in sorted(fits.items())], "k int, inertia double")


def _curve(z: DataFrame, ks, n_init: int, tolerance: float) -> list[tuple[int, float, bool, kmeans.KMeansFit]]:
    """(k, silhouette, is_best, fit) for each cluster count; the highest silhouette wins, the smallest k on ties."""
    fits = kmeans.fit_models(z, ks, n_init)
    found = silhouettes.mean_silhouettes(z.select(F.col("customer_id").alias("aid"), *clustering.Z),
                                         {k: list(fit.centroids.values()) for k, fit in fits.items()}, tolerance)
    best = max(fits, key=lambda k: (found[k].value, -k), default=None)
    return [(k, found[k].value, k == best, fits[k]) for k in sorted(fits)]


def _select_k(z: DataFrame, n_init: int):
    """The curve over the candidates for the customers' number, each silhouette within 0.005, so that the chosen k is
    within 0.01 of the best."""
    n = z.count()
    curve = _curve(z, kmeans.k_candidates(n), n_init, tolerance=0.005)
    if not curve:
        raise ValueError(f"{n} customers are too few or too alike to choose a cluster count (need at least 20)")
    return curve


def select_k(spark: SparkSession, data_dir: str, n_init: int = 10) -> DataFrame:
    """Silhouette of the best fit for each candidate k; the highest wins, the smallest k on ties."""
    _, z = _features(spark, data_dir)
    return spark.createDataFrame([(k, s, best, fit.inertia) for k, s, best, fit in _select_k(z, n_init)],
                                 "k int, silhouette double, is_best boolean, inertia double")


def cluster_count_curve(spark: SparkSession, data_dir: str, ks=range(2, 9), n_init: int = 10) -> DataFrame:
    """Inertia, silhouette and centroids for every cluster count, to choose the number of segments.

    Counts above the number of distinct customers' features are left out.
    """
    _, z = _features(spark, data_dir)
    rows = [(k, fit.inertia, s, best, [list(c) for c in fit.centroids.values()])
            for k, s, best, fit in _curve(z, ks, n_init, tolerance=0.01)]
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double, is_best boolean, "
                                       "centroids array<array<double>>")


# ----------------------------------------------------------- saved-run jobs

def load_latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the newest run; fails when it lacks scaler or kmeans rows."""
    rows = latest_run_rows(model_store(spark, data_dir))
    run = load_latest_run(model_store(spark, data_dir))
    run.require_segmentation()
    return rows.select("run_id", "trained_at", "model", "param", "cluster", "value")


def _ltv_summary(spark: SparkSession, data_dir: str, run: SavedRun) -> tuple[int, dict]:
    """(repeat customers, {mean, median, p90} of ltv_12m) under ``run``; figures None without both models."""
    summary = lifetime.repeat_purchasers(_summary(spark, data_dir))
    if not run.bgnbd or not run.gamma_gamma:
        return summary.count(), {"mean": None, "median": None, "p90": None}
    scored = stored(lifetime.with_ltv(summary, run.bgnbd, run.gamma_gamma).select("ltv_12m"), "ltv")
    customers = scored.count()
    vals = scored.filter(F.col("ltv_12m").isNotNull())
    n, mean, q = exact_summary(vals, "ltv_12m", (0.5, 0.9))
    return customers, {"mean": mean, "median": q[0.5], "p90": q[0.9]}


def _r2(v):
    return None if v is None else round(v, 2)


def train_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds the saved run's metadata on current data."""
    run = latest_run(spark, data_dir)
    customers, s = _ltv_summary(spark, data_dir, run)
    return spark.createDataFrame(
        [(run.run_id, run.trained_at, run.k, customers, _r2(s["mean"]), _r2(s["median"]), _r2(s["p90"]))],
        "run_id bigint, trained_at timestamp_ntz, best_k int, customers_ltv bigint, avg_ltv double, "
        "median_ltv double, top10_ltv double")


def _checks(lines: DataFrame, run: SavedRun, min_ltv: float = 100.0, max_ltv: float = 50_000.0,
            min_customers: int = 10) -> DataFrame:
    """One row of check columns: ltv_in_range (null when the saved mean LTV is null or 0),
    revenue_positive, min_customers, bgnbd_exists, all_checks_passed (all non-null checks)."""
    avg_ltv = run.meta.get("avg_ltv")
    in_range = None if not avg_ltv else (min_ltv < avg_ltv < max_ltv)
    base = lines.agg(F.sum("sales").alias("revenue"), F.countDistinct("customer_id").alias("customers"))
    checks = base.select(
        F.lit(in_range).cast("boolean").alias("ltv_in_range"),
        F.coalesce(F.col("revenue") > 0, F.lit(False)).alias("revenue_positive"),
        (F.col("customers") >= min_customers).alias("min_customers"),
        F.lit(bool(run.bgnbd)).alias("bgnbd_exists"))
    all_ok = (F.coalesce("ltv_in_range", F.lit(True)) & F.col("revenue_positive") & F.col("min_customers")
              & F.col("bgnbd_exists"))
    return checks.withColumn("all_checks_passed", all_ok)


def sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checks as (check_name, passed) rows; a failed check is data, not an error."""
    run = latest_run(spark, data_dir)
    c = _checks(lines_with_repeats(spark, data_dir), run)
    names = ["ltv_in_range", "revenue_positive", "min_customers", "bgnbd_exists", "all_checks_passed"]
    stack = F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("passed")) for n in names]))
    return c.select(stack.alias("s")).select("s.*").filter(F.col("passed").isNotNull())


def _report(spark: SparkSession, lines: DataFrame, run: SavedRun) -> DataFrame:
    eda = sales.headline_figures(lines)
    top = sales.top_values(lines, ("category", "region"))
    dates = lines.agg(F.date_format(F.min("order_date"), "yyyy-MM-dd").alias("date_start"),
                      F.date_format(F.max("order_date"), "yyyy-MM-dd").alias("date_end"))
    checks = _checks(lines, run)
    meta = run.meta
    best_k = meta.get("best_k")
    cm = meta.get("customers_ltv")
    one = (eda.crossJoin(dates).crossJoin(top).crossJoin(checks))
    return one.select(
        (F.to_timestamp_ntz(F.lit(run.trained_at.isoformat(sep=" "))) if run.trained_at is not None
         else F.lit(None).cast("timestamp_ntz")).alias("trained_at"),
        F.round("total_revenue", 2).alias("total_revenue"),
        F.col("unique_customers").cast("long"), F.col("total_orders").cast("long"),
        F.round("avg_order_value", 2).alias("avg_order_value"),
        "date_start", "date_end", "top_category", "top_region",
        F.lit(None if cm is None else int(cm)).cast("long").alias("customers_modelled"),
        F.lit(meta.get("avg_ltv")).cast("double").alias("avg_ltv_12m"),
        F.lit(meta.get("median_ltv")).cast("double").alias("median_ltv_12m"),
        F.lit(meta.get("top10_ltv")).cast("double").alias("top10_ltv_12m"),
        F.lit(None if best_k is None else int(best_k)).cast("int").alias("optimal_k"),
        F.lit(bool(run.gamma_gamma)).alias("has_gamma_gamma"),
        "ltv_in_range", "revenue_positive", "min_customers", "bgnbd_exists", "all_checks_passed")


def nested_report(report: DataFrame, run: SavedRun) -> DataFrame:
    """The report in its published layout: eda, ltv and rfm sections, model artifacts, checks."""
    artifacts = {"scaler": run.scaler is not None, "kmeans": bool(run.centroids),
                 "bgnbd": bool(run.bgnbd), "gamma_gamma": bool(run.gamma_gamma)}
    checks = ["ltv_in_range", "revenue_positive", "min_customers", "bgnbd_exists"]
    return report.select(
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss").alias("generated_at"),
        F.date_format("trained_at", "yyyy-MM-dd'T'HH:mm:ss").alias("trained_at"),
        F.struct("total_revenue", "unique_customers", "total_orders", "avg_order_value",
                 F.struct(F.col("date_start").alias("start"), F.col("date_end").alias("end")).alias("date_range"),
                 "top_category", "top_region").alias("eda"),
        F.struct(F.col("customers_modelled"), "avg_ltv_12m", "median_ltv_12m", "top10_ltv_12m").alias("ltv"),
        F.struct("optimal_k").alias("rfm"),
        F.create_map(*[x for name, ok in artifacts.items()
                       for x in (F.lit(name), F.struct(F.lit(ok).alias("exists")))]).alias("model_artifacts"),
        F.map_from_arrays(F.array(*[F.lit(c) for c in checks]), F.array(*[F.col(c) for c in checks])).alias(
            "sanity_checks"),
        "all_checks_passed")


def evaluate_models(spark: SparkSession, data_dir: str, run: SavedRun | None = None) -> DataFrame:
    """One-row model report of the data and the latest run; the nested report is written as JSON
    with nulls kept.  A failed check is reported, never raised.

    The crossJoins only combine one-row aggregates.
    """
    run = run or latest_run(spark, data_dir)
    report = stored(_report(spark, lines_with_repeats(spark, data_dir), run), "model-report")
    write_json(nested_report(report, run), new_output_dir(spark, "model_report"))
    return report


def customer_master(spark: SparkSession, data_dir: str, run: SavedRun) -> DataFrame:
    """Every clean customer scored with ``run``; LTV columns null for all when a model is missing."""
    c = _customer_scores(spark, data_dir, run)
    ltv_cols = ["ltv_12m", "prob_alive", "pred_purchases_90d", "pred_purchases_180d", "pred_purchases_365d"]
    both = bool(run.bgnbd) and bool(run.gamma_gamma)
    return c.select("customer_id", "recency", "frequency", "monetary", "cluster", "rfm_segment",
                    *[(F.col(x) if both else F.lit(None).cast("double")).alias(x) for x in ltv_cols])


def export_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every clean customer with the latest run and writes the customer master CSV."""
    run = latest_run(spark, data_dir)
    run.require_segmentation()
    master = stored(customer_master(spark, data_dir, run), "customer-master")
    write_csv(master, new_output_dir(spark, "customer_master"))
    return master


def update_customer_master(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Merges the delivered export files into the order lines and rescores every customer, with their values before.

    Both tables are scored with the latest saved run.  The invalid lines with their reasons, the merged table and the new
    customer master are written.  After a stop, call it again with the same ``work_dir``: a delivery that was merged
    already changes nothing.
    """
    run = latest_run(spark, data_dir)
    run.require_segmentation()
    given = snapshot(spark, data_dir)
    ingest = FeedIngest(spark, work_dir or new_output_dir(spark, "customer_update"))
    ingest.apply(read_line_feed(spark, data_dir), order_lines(spark, given))
    merged = list_files(spark, "order_lines", ingest.table_path(), new_output_dir(spark, "snapshot"))
    before = customer_master(spark, given, run).select("customer_id", F.col("monetary").alias("previous_monetary"), F.col(
        "rfm_segment").alias("previous_segment"), F.col("ltv_12m").alias("previous_ltv_12m"))
    master = stored(customer_master(spark, merged, run).join(before, "customer_id", "left"), "customer-master")
    write_csv(master, new_output_dir(spark, "customer_master"))
    return master


# ----------------------------------------------------------------- training

def train(spark: SparkSession, data_dir: str, n_init: int = 10) -> SavedRun:
    """Fits scaler, K-Means (k by silhouette), BG/NBD and, if the correlation gate passes, Gamma-Gamma.

    Saves everything with metadata as one new run and returns it.  A purchase or spend model that no penalizer makes
    converge is missing from the run; its metadata says so (bgnbd_converged, gamma_gamma_converged), and so does a warning.
    """
    scaler, z = _features(spark, data_dir)
    best_k, km = next((k, fit) for k, _, best, fit in _select_k(z, n_init) if best)
    summary = stored(_summary(spark, data_dir), "purchase-summary")
    bg_data = fitting.bgnbd_input(summary)
    bg = fitting.fit_with_fallback(lambda p: fitting.fit_bgnbd(summary, p, bg_data), BGNBD_PENALIZERS)
    gg, fitted = None, {"bgnbd_converged": float(bg is not None)}
    if bg is not None:
        gate = lifetime.correlation_gate(summary).first()
        if gate["passes"]:
            gg_data = fitting.gamma_gamma_input(summary)
            gg = fitting.fit_with_fallback(lambda p: fitting.fit_gamma_gamma(summary, p, gg_data),
                                           GAMMA_GAMMA_PENALIZERS)
            fitted["gamma_gamma_converged"] = float(gg is not None)
    for name, converged in fitted.items():
        if not converged:
            warnings.warn(f"{name.removesuffix('_converged')} did not converge with any penalizer; the run is saved without it")
    bg_params = {**bg.params, "penalizer": bg.penalizer} if bg else None
    gg_params = {**gg.params, "penalizer": gg.penalizer} if gg else None
    probe = SavedRun(run_id=0, trained_at=None, scaler=scaler, centroids=km.centroids, bgnbd=bg_params,
                     gamma_gamma=gg_params)
    customers, s = _ltv_summary(spark, data_dir, probe)
    meta = {"best_k": float(best_k), "customers_ltv": float(customers), "avg_ltv": _r2(s["mean"]),
            "median_ltv": _r2(s["median"]), "top10_ltv": _r2(s["p90"]), **fitted}
    return _save(spark, data_dir, scaler=scaler, centroids=km.centroids, bgnbd=bg_params,
                 gamma_gamma=gg_params, meta=meta)


def _run_frame(spark: SparkSession, run: SavedRun) -> DataFrame:
    return spark.createDataFrame(run_to_rows(run), MODEL_STORE_SCHEMA)


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains all models on the clean lines and returns the saved run's rows."""
    return _run_frame(spark, train(spark, data_dir))


def snapshot(spark: SparkSession, data_dir: str) -> str:
    """The order lines and model runs as they are now, for all steps of one job: a delivery meanwhile can't mix two states."""
    return take_snapshot(spark, data_dir, ["order_lines", "model_store"], new_output_dir(spark, "snapshot"))


def score_with_new_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains and saves a new run, reads it back and scores every clean customer with it."""
    data_dir = hold_clean_lines(spark, snapshot(spark, data_dir), *TRAINED_ON)
    run_id = train(spark, data_dir).run_id
    run = load_run(read_model_store(spark, store_dir(spark)), run_id)
    return customer_master(spark, data_dir, run).select(F.lit(run_id).cast("long").alias("run_id"), "*")


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains, evaluates and exports from one snapshot: a new run, the report and four output folders.

    Returns the report row of the new run.
    """
    data_dir = hold_clean_lines(spark, snapshot(spark, data_dir), *TRAINED_ON, "category", "region", "segment", "profit")
    run = train(spark, data_dir)
    report = evaluate_models(spark, data_dir, run)
    master = customer_master(spark, data_dir, run)
    write_csv(master, new_output_dir(spark, "customer_master"))
    sales_reports.export_sales_facts(spark, data_dir)
    sales_reports.export_kpi_summary(spark, data_dir)
    cohort_reports.export_cohort_retention(spark, data_dir)
    return report

