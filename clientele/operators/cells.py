"""A bounded summary of customers' standardised features: grid cells with exact counts, means and spreads.

The grid is as fine as a limit on the number of cells allows; if there are few enough distinct points, each is a cell of
its own.  Whatever the number of customers, the summary fits in memory, and what is computed from it can be bounded or
corrected exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.operators.clustering import Z

#: Cell widths in standard deviations, finest first; 0 keeps distinct points apart.
WIDTHS = (0.0, *(2.0 ** -i for i in range(14, -4, -1)))


@dataclass(frozen=True)
class Cells:
    """``spread`` is the mean squared distance of a cell's points from their mean; ``groups`` has the extra keys."""

    means: np.ndarray
    counts: np.ndarray
    spread: np.ndarray
    groups: np.ndarray

    @property
    def exact(self) -> bool:
        return not self.spread.any()


def _cell(width: float) -> list[Column]:
    return [F.col(z) if width == 0 else F.floor(F.col(z) / width) for z in Z]


def finest_width(z: DataFrame, limit: int) -> float:
    """The smallest width that puts the points into about ``limit`` cells at most."""
    cells = F.posexplode(F.array(*(F.xxhash64(*_cell(w)) for w in WIDTHS))).alias("width", "cell")
    found = dict(map(tuple, z.select(cells).groupBy("width").agg(F.approx_count_distinct("cell", 0.03)).collect()))
    return next((w for i, w in enumerate(WIDTHS) if found.get(i, 0) <= limit), WIDTHS[-1])


def summarise(z: DataFrame, width: float, *keys: str) -> Cells:
    """The cells of the z_* columns, apart for each value of the integer columns ``keys``."""
    cell = [c.alias(f"cell{i}") for i, c in enumerate(_cell(width))]
    square = sum((F.col(c) * F.col(c) for c in Z), F.lit(0.0))
    rows = z.groupBy(*keys, *cell).agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in Z), F.sum(square).alias("square"))
    table = rows.orderBy(*keys, *(f"cell{i}" for i in range(len(Z)))).toPandas()
    counts = table["n"].to_numpy(float)
    if width == 0:
        means, spread = table[[f"cell{i}" for i in range(len(Z))]].to_numpy(float), np.zeros(len(table))
    else:
        means = table[list(Z)].to_numpy(float) / counts[:, None]
        spread = np.maximum(table["square"].to_numpy(float) / counts - (means ** 2).sum(axis=1), 0.0)
    return Cells(means, counts, spread, table[list(keys)].to_numpy(int))
