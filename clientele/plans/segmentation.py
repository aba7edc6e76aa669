"""RFM segmentation jobs: RFM values, scaling, K-Means scoring and segment labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators import clustering, profiling, purchases, rfm, silhouettes
from clientele.plans.common import clean, derived, latest_order_date, latest_run
from clientele.session import stored
from clientele.sources.model_store import MissingModelError, SavedRun


def _rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived(spark, data_dir, "rfm", lambda: rfm.rfm_table(
        clean(spark, data_dir, "customer_id", "order_id", "order_date", "sales"), as_of=latest_order_date(spark, data_dir)))


def rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per clean customer."""
    return _rfm(spark, data_dir)


def rfm_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's first recorded market segment and region."""
    return rfm.rfm_attributes(clean(spark, data_dir, "customer_id", "segment", "region"))


def rfm_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    t = stored(_rfm(spark, data_dir), "rfm")
    return profiling.describe(t, ["recency", "frequency", "monetary"])


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.scaler_stats(rfm.log_features(_rfm(spark, data_dir)))


# ------------------------------------------------------------ saved-model scoring

def scored_customers(spark: SparkSession, data_dir: str, run: SavedRun | None = None) -> DataFrame:
    """RFM, z-features, cluster and dist2 of every clean customer under a saved run."""
    run = run or latest_run(spark, data_dir)
    run.require_segmentation()
    z = run.scaler.apply(rfm.log_features(_rfm(spark, data_dir)))
    return clustering.assign_clusters(z, run.centroids)


def rfm_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    run = latest_run(spark, data_dir)
    if run.scaler is None:
        raise MissingModelError(f"run {run.run_id} has no scaler rows")
    z = run.scaler.apply(rfm.log_features(_rfm(spark, data_dir)))
    return z.select("customer_id", "z_recency", "z_log_frequency", "z_log_monetary")


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest saved centroid of every customer, with the squared distance."""
    return scored_customers(spark, data_dir).select("customer_id", "cluster", "dist2")


def kmeans_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    run = latest_run(spark, data_dir)
    return scored_customers(spark, data_dir, run).agg(F.sum("dist2").alias("inertia")).select(
        F.lit(run.run_id).cast("long").alias("run_id"), F.lit(run.k).cast("int").alias("k"), "inertia")


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.cluster_profiles(scored_customers(spark, data_dir)).select(
        "cluster", F.col("customers").cast("long"), "mean_recency", "mean_frequency", "mean_monetary")


def cluster_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = clustering.cluster_profiles(scored_customers(spark, data_dir))
    return clustering.cluster_ranks(prof).select("cluster", "mr", "fr", "rr")


def segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = clustering.cluster_profiles(scored_customers(spark, data_dir))
    return clustering.segment_labels(clustering.cluster_ranks(prof)).select("cluster", "rfm_segment")


def labelled_customers(spark: SparkSession, data_dir: str, run: SavedRun | None = None) -> DataFrame:
    """Scored customers with their segment label; reused by every segment report."""
    return clustering.label_customers(scored_customers(spark, data_dir, run))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_customers(spark, data_dir).select("customer_id", "cluster", "rfm_segment")


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (labelled_customers(spark, data_dir).groupBy("rfm_segment").agg(F.count("*").alias("customers"))
            .orderBy(F.desc("customers"), "rfm_segment"))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return (labelled_customers(spark, data_dir).groupBy("rfm_segment")
            .agg(F.count("*").alias("customers"), F.avg("monetary").alias("mean_monetary"),
                 F.avg(F.col("frequency").cast("double")).alias("mean_frequency"),
                 F.avg(F.col("recency").cast("double")).alias("mean_recency"))
            .orderBy(F.desc("mean_monetary")))


def segment_region_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and revenue per (segment, first recorded region); a null region is its own group."""
    attrs = rfm.rfm_attributes(clean(spark, data_dir, "customer_id", "region"), ("region",))
    seg = labelled_customers(spark, data_dir).select("customer_id", "rfm_segment", "monetary")
    return (seg.join(attrs, "customer_id")
            .groupBy("rfm_segment", "region")
            .agg(F.count("*").alias("customers"), F.sum("monetary").alias("monetary")))


def repeat_purchase_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between consecutive purchase days per segment, to size the time scale of the purchase model."""
    segments = labelled_customers(spark, data_dir).select("customer_id", "rfm_segment")
    gaps = stored(purchases.purchase_gaps(clean(spark, data_dir, "customer_id", "order_date")).join(
        segments, "customer_id"), "purchase-gaps")
    customers = gaps.groupBy("rfm_segment").agg(F.count_distinct("customer_id").alias("customers"))
    return customers.join(purchases.gap_distribution(gaps, "rfm_segment"), "rfm_segment")


def _silhouette_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_customers(spark, data_dir).select(F.col("customer_id").alias("aid"), "cluster",
                                                    *clustering.Z)


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean silhouette under the saved clustering: every customer is an anchor."""
    pts = stored(_silhouette_points(spark, data_dir), "silhouette-points")
    return clustering.silhouette(pts).select("silhouette", "clusters")


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette within 0.01 (99% of the time) from hash-chosen customers, each scored against all of them."""
    run = latest_run(spark, data_dir)
    pts = stored(_silhouette_points(spark, data_dir), "silhouette-points")
    found = silhouettes.mean_silhouettes(pts, {0: [c for _, c in sorted(run.centroids.items())]})
    return spark.createDataFrame([(s.value, s.anchors) for s in found.values()], "silhouette double, anchors bigint")
