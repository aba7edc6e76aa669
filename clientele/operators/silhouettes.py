"""Mean silhouettes of several clusterings at once, from some customers measured against a summary of all.

By the summary (``cells``), the mean distance of a customer to a cluster is known within bounds: a cell's points are on
average at least as far away as their mean, and at most the root of that distance's square plus the cell's spread.  So
every silhouette has bounds too.  The grid is refined until they are narrow enough.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.operators.cells import Cells, finest_width, summarise
from clientele.operators.clustering import Z
from clientele.operators.kmeans import distances2

CELLS, BLOCK = 5_000, 128
#: All customers are measured where there are no more than these.
ALL_UP_TO = 2_000
#: Draws of the deviation of silhouettes, and how much the deviation found is raised to be safe.
PILOT, SAFETY = 500, 1.1
#: Half the normal distribution's range that holds 99 %.
WITHIN_99 = 2.576


@dataclass(frozen=True)
class Silhouette:
    value: float
    anchors: int


def _mean(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    most = np.maximum(own, other)
    return np.divide(other - own, most, out=np.zeros_like(most), where=most > 0)


def _bounds(points: np.ndarray, cells: Cells, centers: np.ndarray,
            spreads: tuple[float, ...] = (0.0, 1.0)) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest silhouette that each point can have; ``cells.groups`` are clusters, in order.

    With one share of the cells' spreads in place of both ends, both results are the silhouette at that share.
    """
    clusters, starts = np.unique(cells.groups, return_index=True)
    size = np.add.reduceat(cells.counts, starts)
    own = np.searchsorted(clusters, distances2(points, centers).argmin(axis=1))
    if len(clusters) < 2:
        return np.zeros(len(points)), np.zeros(len(points))
    low, high = [], []
    for begin in range(0, len(points), BLOCK):
        some, mine = points[begin : begin + BLOCK], own[begin : begin + BLOCK]
        row = np.arange(len(some))
        d2 = distances2(some, cells.means)
        bounds = []
        for share in spreads[:1] if cells.exact else spreads:
            far = np.sqrt(d2 + share * cells.spread)
            sums = np.add.reduceat(np.multiply(far, cells.counts, out=far), starts, axis=1)
            inside = sums[row, mine] / np.maximum(size[mine] - 1, 1)
            sums /= size
            sums[row, mine] = np.inf
            bounds.append((inside, sums.min(axis=1)))
        (near_in, near_out), (far_in, far_out) = bounds[0], bounds[-1]
        alone = size[mine] <= 1
        low.append(np.where(alone, 0.0, _mean(far_in, near_out)))
        high.append(np.where(alone, 0.0, _mean(near_in, far_out)))
    return np.concatenate(low), np.concatenate(high)


def _assigned(points: DataFrame, models: Mapping[int, np.ndarray]) -> DataFrame:
    """The points with their cluster in every model, one column for each."""
    def nearest(batches):
        for batch in batches:
            some = batch.to_numpy(float)
            yield batch.assign(**{f"of{m}": distances2(some, centers).argmin(axis=1) for m, centers in models.items()})

    columns = [*(f"{z} double" for z in Z), *(f"of{m} int" for m in models)]
    return points.select(*Z).mapInPandas(nearest, ", ".join(columns))


def _by_cluster(cells: Cells, key: int) -> Cells:
    """The cells in the order of their clusters in one model."""
    order = np.argsort(cells.groups[:, key], kind="stable")
    return Cells(cells.means[order], cells.counts[order], cells.spread[order], cells.groups[order, key])


def mean_silhouettes(points: DataFrame, centroids: Mapping[int, Sequence[Sequence[float]]],
                     tolerance: float = 0.01) -> dict[int, Silhouette]:
    """The mean silhouette of the points under each set of centroids (plain Euclidean distance, 0 for lone points).

    ``points`` has a unique ``aid`` and the z_* features; each belongs to its nearest centroid.  Up to ``ALL_UP_TO``
    points the values are exact.  Above that they are within ``tolerance`` in 99 % of cases: a fifth of it is allowed to
    the bounds and the rest to the draw of the customers measured.
    """
    models = {m: np.array(centers, float) for m, centers in centroids.items()}
    n, cells_wanted = points.count(), CELLS
    if not n or not models:
        return {}
    while True:
        width = finest_width(points, cells_wanted)
        every = summarise(_assigned(points, models), width, *(f"of{m}" for m in models))
        cells = {m: _by_cluster(every, i) for i, m in enumerate(models)}
        random, wanted, vague = np.random.default_rng(0), 0.0, 0.0
        for m, some in cells.items():
            drawn = random.choice(len(some.counts), min(PILOT, len(some.counts)), p=some.counts / some.counts.sum())
            low, high = _bounds(some.means[drawn], some, models[m])
            wanted = max(wanted, (SAFETY * WITHIN_99 * float(np.std((low + high) / 2)) / (0.8 * tolerance)) ** 2)
            vague = max(vague, float(np.mean(high - low)) / 2)
        if vague <= 0.2 * tolerance / SAFETY or every.exact:
            break
        cells_wanted *= 4
    share = max(wanted, ALL_UP_TO) / (max(wanted, ALL_UP_TO) + n)
    anchors = points if share >= 0.8 else points.where(F.pmod(F.xxhash64("aid"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)

    def score(batches):
        sums = np.zeros((len(models), 2))
        for batch in batches:
            some = batch[list(Z)].to_numpy(float)
            for i, (m, centers) in enumerate(models.items()):
                if len(some):
                    sums[i] += len(some), _bounds(some, cells[m], centers, (0.5,))[0].sum()
        yield pd.DataFrame({"model": list(models), "n": sums[:, 0].astype(int), "s": sums[:, 1]})

    tasks = points.sparkSession.sparkContext.defaultParallelism
    rows = anchors.select(*Z).repartition(tasks).mapInPandas(score, "model int, n long, s double").groupBy("model").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s")).collect()
    return {r["model"]: Silhouette(r["s"] / r["n"], r["n"]) for r in rows}
