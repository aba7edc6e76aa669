"""Classes of words that stand in like surroundings, for words too rare to be learned one by one.

The most frequent tokens have places of their own.  How often each of these follows each other one gives a square
matrix; its singular vectors (a correspondence analysis) describe a place by the company it keeps.  A rarer word is then
described by the mean of these vectors over all its neighbours, in every text.  The descriptions of the ``SAMPLE`` most
frequent of these words are clustered by direction, and each word joins the nearest centre.

All steps run over all texts.  Only the square matrix, the sample's descriptions and the classes reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clientele.llm import hashing, sums
from clientele.llm.scratch import Scratch

#: Singular vectors used for each side of a word.
SIDE = 8
SAMPLE = 1 << 14
#: Words met less often have no class.
LEAST = 2
STEPS = 10
_CHUNK = 1 << 14


def _follow(neighbours: Callable, places: int):
    """How often each place comes after each other one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, total = hashing.Powers(), np.zeros(places * places)
        for batch in batches:
            for texts in hashing.split_texts(batch.column(0)):
                _, place, last, _ = neighbours(texts, powers)
                total += np.bincount(last.astype(np.int64) * places + place, minlength=len(total))
        yield sums.part(total)
    return run


def company(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of each place as a left and as a right neighbour, 1 long at most, from the counts of pairs."""
    before, after = (np.maximum(pairs.sum(axis=k), 1) for k in (1, 0))
    left, _, right = np.linalg.svd(pairs / np.sqrt(np.outer(before, after)))
    # the first pair of singular vectors only holds the frequencies
    sides = [left[:, 1 : SIDE + 1] / np.sqrt(before)[:, None], right[1 : SIDE + 1].T / np.sqrt(after)[:, None]]
    return tuple((s / np.maximum(np.sqrt((s * s).sum(axis=1, keepdims=True)).max(), 1e-30)).astype(np.float32)
                 for s in sides)


def _describe(neighbours: Callable, wanted: np.ndarray, left: np.ndarray, right: np.ndarray, cuts: np.ndarray):
    """Each wanted word's sum of neighbour vectors over all texts of a task, in slices of the word table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = hashing.Powers()
        total = np.zeros((len(wanted), 2 * SIDE), np.float32)
        for batch in batches:
            for texts in hashing.split_texts(batch.column(0)):
                at, _, last, following = neighbours(texts, powers)
                rows = np.flatnonzero((at >= 0) & wanted[at])
                order, new = hashing.grouped(at[rows], len(wanted))
                if len(new):
                    rows = rows[order]
                    total[at[rows[new]]] += np.add.reduceat(np.c_[left[last[rows]], right[following[rows]]], new, axis=0)
        for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
            met = np.flatnonzero(total[a:b].any(axis=1)).astype(np.int32)
            # half precision: directions matter, not the last digits
            vectors = np.clip(total[a:b][met], -6e4, 6e4).astype(np.float16)
            yield pa.record_batch([pa.array([number], pa.int32()), pa.array([met.tobytes()], pa.binary()),
                                   pa.array([vectors.tobytes()], pa.binary())], ["slice", "at", "data"])
    return run


def _directions(cuts: np.ndarray):
    """Add up the tasks' sums of each slice, and scale them to length 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, at, data in zip(*(c.to_pylist() for c in batch.columns)):
                total = found.setdefault(number, np.zeros((cuts[number + 1] - cuts[number], 2 * SIDE), np.float32))
                total[np.frombuffer(at, np.int32)] += np.frombuffer(data, np.float16).reshape(-1, 2 * SIDE)
        for number, total in found.items():
            total /= np.maximum(np.sqrt((total * total).sum(axis=1, keepdims=True)), 1e-30)
            yield pa.record_batch([pa.array([number], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["slice", "data"])
    return run


def _rows(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.float32).reshape(-1, 2 * SIDE)


def _pick(chosen: np.ndarray, cuts: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(*(c.to_pylist() for c in batch.columns)):
                rows = _rows(data)[chosen[cuts[number] : cuts[number + 1]]]
                yield pa.record_batch([pa.array([number], pa.int32()), pa.array([rows.tobytes()], pa.binary())],
                                      ["slice", "data"])
    return run


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The centre closest in direction to each row; -1 for rows without any."""
    best = [np.zeros(0, np.int64), *((rows[i : i + _CHUNK] @ centres.T).argmax(axis=1) for i in range(0, len(rows), _CHUNK))]
    return np.where(rows.any(axis=1), np.concatenate(best), -1).astype(np.int32)


def centres_of(rows: np.ndarray, classes: int) -> np.ndarray:
    """Centres of clusters of directions, by spherical k-means from evenly drawn rows."""
    rows = rows[rows.any(axis=1)]
    start = np.unique(rows, axis=0)
    centres = np.random.default_rng(3).permutation(start)[:classes]
    for _ in range(STEPS if len(start) > classes else 0):
        nearest = _nearest(rows, centres)
        order, new = hashing.grouped(nearest, len(centres))
        means = np.add.reduceat(rows[order], new, axis=0)
        centres[nearest[order[new]]] = means / np.maximum(np.sqrt((means * means).sum(axis=1, keepdims=True)), 1e-30)
    return centres


def _assign(centres: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.record_batch([pa.array([number], pa.int32()), pa.array(
                    [_nearest(_rows(data), centres).tobytes()], pa.binary())], ["slice", "data"])
    return run


def word_classes(texts: DataFrame, neighbours: Callable, counts: np.ndarray, places: int, classes: int,
                 scratch: Scratch) -> np.ndarray:
    """The class of each word of a table, 0 to ``classes`` - 1; -1 for words without one.

    ``neighbours`` maps some texts to four arrays: where each token stands in the table (-1: nowhere), its place among the
    ``places`` frequent ones, and the places before and after it.  ``counts`` says how often each word of the table was met,
    0 for words that want no class.  Words met less than ``LEAST`` times, or never beside a frequent one, have none.
    """
    wanted = counts >= LEAST
    found = np.full(len(counts), -1, np.int32)
    if not wanted.any():
        return found
    left, right = company(sums.total(texts.mapInArrow(_follow(neighbours, places), sums.PARTS)).reshape(places, places))
    cuts = np.linspace(0, len(counts), sums.SLICES + 1).astype(int)
    described = texts.mapInArrow(_describe(neighbours, wanted, left, right, cuts), "slice int, at binary, data binary")
    words = scratch.keep("surroundings", described.repartition(sums.SLICES, "slice").mapInArrow(_directions(cuts), sums.PARTS))
    chosen = np.zeros(len(counts), bool)
    chosen[np.argsort(-counts, kind="stable")[:SAMPLE]] = True
    sample = words.mapInArrow(_pick(chosen & wanted, cuts), sums.PARTS).collect()
    centres = centres_of(np.concatenate([_rows(r["data"]) for r in sorted(sample, key=lambda r: r["slice"])]), classes)
    if len(centres):
        for row in words.mapInArrow(_assign(centres), sums.PARTS).collect():
            found[cuts[row["slice"]] : cuts[row["slice"] + 1]] = np.frombuffer(row["data"], np.int32)
    return found
