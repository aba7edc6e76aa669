"""K-Means fitting on standardised RFM features, for several cluster counts at once.

1. The customers are summarised in a bounded number of grid cells (``cells``).
2. Every start of every cluster count is solved on the cells by itself: k-means++ centres, then Lloyd's steps.  The
   starts are rows of one Spark job.
3. The best start of each count is corrected on all customers.  A pass gives the true means of all clusters; the
   difference from the cells' means is then added to further steps on the cells, so a few passes replace many.

Each kept centre is the mean of the customers nearest to it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.operators.cells import Cells, finest_width, summarise
from clientele.operators.clustering import Z

CELLS = 20_000
#: Centres may differ from the means of their customers by so much: where corrections still help, and at the latest.
EXACT, CLOSE = 1e-12, 1e-7


@dataclass(frozen=True)
class KMeansFit:
    centroids: dict[int, tuple[float, float, float]]
    inertia: float
    passes: int = 0


def distances2(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    return sum((x[:, None] - c) ** 2 for x, c in zip(points.T, centers.T))


def _step(points: np.ndarray, counts: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, float]:
    """One of Lloyd's steps on weighted points, and the inertia before it.  Empty clusters move to the farthest points."""
    d2 = distances2(points, centers)
    near = d2.argmin(axis=1)  # ties go to the smaller cluster id
    d2 = d2[np.arange(len(points)), near]
    size = np.bincount(near, counts, len(centers))
    sums = np.stack([np.bincount(near, counts * x, len(centers)) for x in points.T], axis=1)
    empty = np.flatnonzero(size == 0)
    if len(empty):
        sums[empty], size[empty] = points[np.argsort(-d2, kind="stable")[: len(empty)]], 1
    return sums / size[:, None], float(counts @ d2)


def _first_centers(cells: Cells, k: int, random: np.random.Generator) -> np.ndarray:
    """k-means++: each further centre is drawn by squared distance, the best of a few draws."""
    centers = cells.means[random.choice(len(cells.counts), 1, p=cells.counts / cells.counts.sum())]
    d2 = distances2(cells.means, centers)[:, 0]
    while len(centers) < k:
        share = cells.counts * d2
        drawn = random.choice(len(share), 2 + int(np.log(k)), p=share / share.sum())
        nearer = np.minimum(d2[:, None], distances2(cells.means, cells.means[drawn]))
        best = int((cells.counts @ nearer).argmin())
        centers, d2 = np.r_[centers, cells.means[drawn[best]][None]], nearer[:, best]
    return centers


def _solve(cells: Cells, ks: list[int], seed: int):
    """Lloyd's steps on the cells from one start to the end, for each row's number of a start."""
    def run(batches):
        for batch in batches:
            rows = []
            for number in batch["id"].tolist():
                k = ks[number % len(ks)]
                centers = _first_centers(cells, k, np.random.default_rng([seed, k, number // len(ks)]))
                while True:
                    moved, inertia = _step(cells.means, cells.counts, centers)
                    if np.abs(moved - centers).max() <= EXACT:
                        break
                    centers = moved
                rows.append((k, inertia, centers.ravel().tolist()))
            yield pd.DataFrame(rows, columns=["k", "inertia", "centers"])
    return run


def _true_means(z: DataFrame, models: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, float]]:
    """For each model the means of the points nearest to its centres, and its inertia, in one pass over all points."""
    def sums(batches):
        total: dict[tuple[int, int], np.ndarray] = {}
        far: dict[tuple[int, int], tuple] = {}
        for batch in batches:
            points = batch[list(Z)].to_numpy(float)
            for k, centers in models.items():
                if not len(points):
                    continue
                d2 = distances2(points, centers)
                near = d2.argmin(axis=1)
                d2 = d2[np.arange(len(points)), near]
                parts = np.stack([np.bincount(near, w, k) for w in (None, d2, *points.T)], axis=1)
                worst = int(d2.argmax())
                for c in range(k):
                    total[k, c] = total.get((k, c), 0) + parts[c]
                far[k, 0] = max(far.get((k, 0), (-1.0,)), (float(d2[worst]), *points[worst].tolist()))
        yield pd.DataFrame([(*key, *row.tolist(), list(far.get(key, []))) for key, row in total.items()],
                           columns=["k", "cluster", "n", "d2", *Z, "far"])

    schema = f"k int, cluster int, n double, d2 double, {', '.join(f'{c} double' for c in Z)}, far array<double>"
    found = z.select(*Z).mapInPandas(sums, schema).groupBy("k", "cluster").agg(
        *(F.sum(c).alias(c) for c in ("n", "d2", *Z)), F.max("far").alias("far")).collect()
    out = {}
    for k, centers in models.items():
        rows = sorted((r for r in found if r["k"] == k), key=lambda r: r["cluster"])
        size = np.array([r["n"] for r in rows])
        means = np.array([[r[c] for c in Z] for r in rows]) / np.maximum(size, 1)[:, None]
        means[size == 0] = centers[size == 0]
        if (size == 0).any():  # the farthest point of all starts the first empty cluster anew
            means[np.flatnonzero(size == 0)[0]] = rows[0]["far"][1:]
        out[k] = means, sum(r["d2"] for r in rows)
    return out


def _corrected(cells: Cells, centers: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Where the steps would end if the cells' means were always off by as much as they are now."""
    off = means - _step(cells.means, cells.counts, centers)[0]
    for _ in range(200):
        moved = _step(cells.means, cells.counts, means)[0] + off
        if np.abs(moved - means).max() <= EXACT:
            break
        means = moved
    return means


def fit_models(z: DataFrame, ks: Iterable[int], n_init: int = 10, seed: int = 42) -> dict[int, KMeansFit]:
    """The best of ``n_init`` starts for each cluster count, clusters numbered by descending log-monetary centre.

    ``z`` holds the z_* feature columns and is read once for each pass, so it should be a stored table.  Counts above the
    number of distinct points are left out: they would leave clusters empty.
    """
    cells = summarise(z, finest_width(z, CELLS))
    ks = [k for k in ks if k <= len(cells.counts)]
    if not ks:
        return {}
    spark = z.sparkSession
    starts = spark.range(0, len(ks) * n_init, 1, min(len(ks) * n_init, spark.sparkContext.defaultParallelism)).mapInPandas(
        _solve(cells, ks, seed), "k int, inertia double, centers array<double>")
    best = starts.groupBy("k").agg(F.min_by("centers", "inertia").alias("centers")).collect()
    models = {r["k"]: np.array(r["centers"]).reshape(-1, len(Z)) for r in best}
    shifts, plain, fits, passes = dict.fromkeys(models, np.inf), set(), {}, 0
    while models:
        passes += 1
        for k, (means, inertia) in _true_means(z, models).items():
            shift = float(np.abs(means - models[k]).max())
            if shift <= (CLOSE if k in plain else EXACT):
                order = np.argsort(-models[k][:, 2], kind="stable")
                fits[k] = KMeansFit({i: tuple(models[k][c].tolist()) for i, c in enumerate(order)}, float(inertia), passes)
                del models[k]
                continue
            if shift > shifts[k] / 2:  # corrections no longer help, but Lloyd's own steps always come to an end
                plain.add(k)
            shifts[k] = shift
            models[k] = means if k in plain else _corrected(cells, models[k], means)
    return fits


def fit_kmeans(z: DataFrame, k: int, n_init: int = 10, seed: int = 42) -> KMeansFit:
    """``fit_models`` for one cluster count; an error if there are fewer distinct points."""
    fits = fit_models(z, [k], n_init, seed)
    if k not in fits:
        raise ValueError(f"fewer than {k} distinct points cannot form {k} clusters")
    return fits[k]


def k_candidates(n_customers: int, upper: int = 7, per_cluster: int = 20) -> list[int]:
    """k = 2 … min(upper, n // per_cluster + 1); empty when there are too few customers."""
    return list(range(2, min(upper, n_customers // per_cluster + 1) + 1))
