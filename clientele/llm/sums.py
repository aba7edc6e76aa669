"""Adding up one array from each task without gathering the tasks' arrays on the driver."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICES = 16
PARTS = "slice int, data binary"


def part(array: np.ndarray) -> pa.RecordBatch:
    """One task's array as rows of slices, for a ``mapInArrow`` step with the schema ``PARTS``."""
    slices = [s.astype(np.float64).tobytes() for s in np.array_split(array, SLICES)]
    return pa.record_batch([pa.array(range(SLICES), pa.int32()), pa.array(slices, pa.binary())], ["slice", "data"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, data in zip(*(c.to_pylist() for c in batch.columns)):
            sums[number] = sums.get(number, 0) + np.frombuffer(data)
    yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()],
                                                                     pa.binary())], ["slice", "data"])


def total(parts: DataFrame) -> np.ndarray:
    """The sum of all tasks' arrays; only its slices reach the driver.  Empty if no task returned any."""
    rows = parts.repartition(SLICES, "slice").mapInArrow(_add_up, PARTS).collect()
    return np.concatenate([np.zeros(0), *(np.frombuffer(r["data"]) for r in sorted(rows, key=lambda r: r["slice"]))])
