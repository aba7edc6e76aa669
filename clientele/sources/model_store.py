"""The model store: saved parameters of training runs, in long form.

Columns: run_id, trained_at, model, param, cluster, value.  Models are
``scaler``, ``kmeans``, ``bgnbd``, ``gamma_gamma`` and ``meta``.  A run is a
few dozen rows, so a loaded run is held as a small Python object and its
numbers enter plans as literals (constant-folded, no join).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.operators.rfm import FEATURES, Scaler

MODEL_STORE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("trained_at", T.TimestampNTZType()),
    T.StructField("model", T.StringType()),
    T.StructField("param", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])


class MissingModelError(RuntimeError):
    """The saved run lacks a model the job cannot do without."""


def typed_store(df: DataFrame) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in MODEL_STORE_SCHEMA.fields])


def read_model_store(spark: SparkSession, path: str) -> DataFrame:
    return typed_store(spark.read.parquet(path))


def latest_run_rows(store: DataFrame) -> DataFrame:
    """Rows of the highest run_id, each distinct row once."""
    latest = store.select(F.max("run_id")).scalar()
    return store.filter(F.col("run_id") == latest).dropDuplicates()


@dataclass(frozen=True)
class SavedRun:
    run_id: int
    trained_at: datetime | None
    scaler: Scaler | None
    centroids: dict[int, tuple[float, float, float]] = field(default_factory=dict)
    bgnbd: dict[str, float] | None = None
    gamma_gamma: dict[str, float] | None = None
    meta: dict[str, float | None] = field(default_factory=dict)

    @property
    def k(self) -> int:
        return len(self.centroids)

    def require_segmentation(self) -> None:
        if self.scaler is None:
            raise MissingModelError(f"run {self.run_id} has no scaler rows")
        if not self.centroids:
            raise MissingModelError(f"run {self.run_id} has no kmeans rows")


def _num(v):
    return None if v is None or v != v else float(v)


def run_from_rows(rows) -> SavedRun:
    """Builds a run from its collected rows (already one run, de-duplicated)."""
    if not rows:
        raise MissingModelError("the model store is empty")
    by_model: dict[str, list] = {}
    for r in rows:
        by_model.setdefault(r["model"], []).append(r)
    scaler = None
    if "scaler" in by_model:
        p = {r["param"]: _num(r["value"]) for r in by_model["scaler"]}
        mean = {f: p.get(f"mean_{f}") for f in FEATURES}
        std = {f: p.get(f"std_{f}") for f in FEATURES}
        if any(v is None for v in mean.values()) or any(v is None for v in std.values()):
            raise MissingModelError("scaler rows are incomplete")
        scaler = Scaler(mean=mean, std={f: (1.0 if s == 0 else s) for f, s in std.items()})
    centroids: dict[int, dict[str, float]] = {}
    for r in by_model.get("kmeans", []):
        centroids.setdefault(int(r["cluster"]), {})[r["param"]] = _num(r["value"])
    cents = {c: tuple(v[f"centroid_{f}"] for f in FEATURES) for c, v in sorted(centroids.items())}

    def params(model):
        if model not in by_model:
            return None
        return {r["param"]: _num(r["value"]) for r in by_model[model]}

    first = rows[0]
    return SavedRun(run_id=int(first["run_id"]), trained_at=first["trained_at"], scaler=scaler,
                    centroids=cents, bgnbd=params("bgnbd"), gamma_gamma=params("gamma_gamma"),
                    meta=params("meta") or {})


def load_latest_run(store: DataFrame) -> SavedRun:
    """The newest run: a handful of parameters for each model and three for each cluster."""
    return run_from_rows(latest_run_rows(store).collect())


def load_run(store: DataFrame, run_id: int) -> SavedRun:
    """One given run."""
    return load_latest_run(store.filter(F.col("run_id") == run_id))


def complete_runs(store: DataFrame) -> list[SavedRun]:
    """All runs that can segment customers, by run_id, with the latest time each was saved at.

    A model counts only if every parameter that scoring needs is there once: neither null nor with two values.
    """
    by_run: dict[int, list] = {}
    for r in store.where("model != 'kmeans' or cluster is not null").distinct().collect():
        by_run.setdefault(r["run_id"], []).append(r)
    runs = []
    for _, rows in sorted(by_run.items()):
        values: dict[tuple, set] = {}
        for r in rows:
            cluster = r["cluster"] if r["model"] == "kmeans" else None
            values.setdefault((r["model"], cluster, r["param"]), set()).add(_num(r["value"]))
        clusters = {c for model, c, _ in values if model == "kmeans"}
        needed = {"scaler": [(None, f"{s}_{f}") for s in ("mean", "std") for f in FEATURES],
                  "kmeans": [(c, f"centroid_{f}") for c in clusters for f in FEATURES],
                  "bgnbd": [(None, p) for p in ("r", "alpha", "a", "b")],
                  "gamma_gamma": [(None, p) for p in ("p", "q", "v")]}
        found = {model: [values.get((model, *key), {None}) for key in keys] for model, keys in needed.items()}
        usable = {m for m, sets in found.items() if sets and all(len(v) == 1 and None not in v for v in sets)}
        if {"scaler", "kmeans"} <= usable:
            run = run_from_rows([r for r in rows if r["model"] in usable])
            runs.append(replace(run, trained_at=max(r["trained_at"] for r in rows)))
    return runs


def run_to_rows(run: SavedRun) -> list[tuple]:
    """Long-form rows of a run, in the store's column order."""
    out: list[tuple] = []

    def add(model, param, value, cluster=None):
        out.append((run.run_id, run.trained_at, model, param, cluster, value))

    if run.scaler is not None:
        for f in FEATURES:
            add("scaler", f"mean_{f}", float(run.scaler.mean[f]))
            add("scaler", f"std_{f}", float(run.scaler.std[f]))
    for c, vec in run.centroids.items():
        for f, v in zip(FEATURES, vec):
            add("kmeans", f"centroid_{f}", float(v), int(c))
    for model, params in (("bgnbd", run.bgnbd), ("gamma_gamma", run.gamma_gamma)):
        for p, v in (params or {}).items():
            add(model, p, None if v is None else float(v))
    for p, v in run.meta.items():
        add("meta", p, None if v is None else float(v))
    return out


def save_run(spark: SparkSession, run: SavedRun, store_dir: str) -> DataFrame:
    """Appends a run to the store folder (Parquet) and returns its rows."""
    df = spark.createDataFrame(run_to_rows(run), MODEL_STORE_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(store_dir)
    return df


def next_run_id(stores: list[DataFrame]) -> int:
    """One more than the highest run id in any of the given stores (1 if all are empty)."""
    best = 0
    for s in stores:
        v = s.select(F.max("run_id")).first()[0]
        if v is not None:
            best = max(best, int(v))
    return best + 1
