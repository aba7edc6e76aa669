"""Near-duplicate vectors by cosine, found by a pigeonhole join over low-dimensional blocks.

For unit vectors, cosine >= c means a squared distance of at most 2 - 2c.  A fixed random rotation spreads each vector
evenly over its coordinates, which are then split into ``BLOCKS`` blocks.  If two vectors are close, then in at least
one block their squared distance is within that block's share of the budget (the pigeonhole).  So each block is joined
by itself as a range join: its first coordinate cuts the vectors into strips as wide as the share allows, and only
vectors of the same or the next strip meet.  Pairs within the share are candidates; each is verified once, by the
cosine of the original vectors in double precision, in the first block that finds it.

Vectors of different lengths have no cosine, so each length is joined by itself, with its own rotation and blocks.
Equal vectors are one row with a weight.  A strip with more than ``TILE`` vectors is cut into tiles that meet pairwise
in different tasks, so a task holds two tiles at most.  Tasks return a count for each vector and one tie to the
smallest linked one, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.components import connected_components
from clientele.llm.scratch import Scratch

BLOCKS = 4
TILE = 2048
#: Room for rounding when candidates are chosen; the cosine decides.
SLACK = 1e-9
_GROUP = ["size", "label", "block", "strip", "i", "j"]


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(7).normal(size=(size, size)))[0]


def _units(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _shares(size: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Where each block begins, and its part of the squared distance, in proportion to its coordinates."""
    cuts = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)
    return cuts, (2 - 2 * cosine) * np.diff(cuts) / size + SLACK


def _strips(cosine: float):
    """Each vector once at home and once as a guest of the next strip, in every block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = np.zeros((0, 0))
        for mixed in batches:
            sizes = mixed.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                batch = mixed.filter(pa.array(sizes == size))
                rotation = rotation if len(rotation) == size else _rotation(size)
                cuts, shares = _shares(size, cosine)
                turned = _units(batch.column("embedding")) @ rotation
                for block, (begin, share) in enumerate(zip(cuts, shares)):
                    strip = np.floor(turned[:, begin] / np.sqrt(share)).astype(np.int32)
                    for guest in (False, True):
                        yield pa.record_batch(
                            [batch.column("size"), batch.column("label"), pa.array(np.full(len(strip), block, np.int32)),
                             pa.array(strip + np.int32(guest)), pa.array(np.full(len(strip), guest)),
                             *(batch.column(c) for c in ("node", "weight", "embedding"))],
                            ["size", "label", "block", "strip", "guest", "node", "weight", "embedding"])
    return run


def _links(cosine: float):
    """For each vector with links found in a group: how many, and the smallest vector that these links lead to."""
    def compare(rows: pa.RecordBatch, rotation: np.ndarray) -> pa.RecordBatch:
        cuts, shares = _shares(len(rotation), cosine)
        here = rows.column("block")[0].as_py()
        units = _units(rows.column("embedding"))
        turned = units @ rotation
        own, i, j, guest, node, weight = (rows.column(c).to_numpy(zero_copy_only=False)
                                          for c in ("own", "i", "j", "guest", "node", "weight"))
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        part = turned[:, cuts[here] : cuts[here + 1]]
        length = (part * part).sum(axis=1)
        apart = length[left][:, None] + length[right][None] - 2 * part[left] @ part[right].T
        near = (apart <= shares[here] + SLACK) & ~(guest[left][:, None] & guest[right][None])
        if i[0] == j[0]:
            near &= left[:, None] < right[None]
        a, b = np.nonzero(near)
        a, b = left[a], right[b]
        first = np.full(len(a), -1)
        for block in range(here, -1, -1):  # summed column by column, so that every task rounds alike
            distance = sum((turned[a, k] - turned[b, k]) ** 2 for k in range(cuts[block], cuts[block + 1]))
            first[distance <= shares[block]] = block
        a, b = a[first == here], b[first == here]
        close = (units[a] * units[b]).sum(axis=1) >= cosine
        a, b = a[close], b[close]
        count = np.bincount(a, weight[b], len(node)) + np.bincount(b, weight[a], len(node))
        root, before = node.copy(), None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
        found = np.flatnonzero(count)
        return pa.record_batch([pa.array(node[found]), pa.array(count[found].astype(np.int64)), pa.array(root[found])],
                               ["node", "links", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = np.zeros((0, 0))
        for group in groups(batches):
            size = group.column("size")[0].as_py()
            rotation = rotation if len(rotation) == size else _rotation(size)
            yield compare(group, rotation)

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pa.concat_batches([rest, batch])
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in _GROUP])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
            for a, b in zip(cuts, cuts[1:]):
                yield batch.slice(a, b - a)
            rest = batch.slice(cuts[-1])
        if rest is not None:
            yield rest
    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links between vectors of one label: vec_id, n_links, component_id, kept.

    Two rows of (vec_id, embedding, label) link if their labels are equal and not null, their embeddings are equally
    long and their cosine is at least ``cosine``.  n_links counts the other rows linked directly, component_id is the
    smallest vec_id that links reach, kept says whether it is the row's own.

    Vectors that are null, empty, zero, or hold null or non-finite components link with nothing.  Repeated rows are
    linked copies.  Rows without a vec_id link with nothing and have no component.  An empty table gives no rows; other
    columns are ignored.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "near-vectors")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull()
              & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    distinct = scratch.keep("distinct", rows.where("usable").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("weight")))
    sized = distinct.withColumn("size", F.size("embedding")).repartition("node").sortWithinPartitions("size")
    strips = scratch.keep("strips", sized.mapInArrow(
        _strips(cosine), "size int, label long, block int, strip int, guest boolean, node long, weight long, "
                         "embedding array<double>"))
    tiles = strips.groupBy("size", "label", "block", "strip").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    placed = (strips.join(tiles, ["size", "label", "block", "strip"])
              .withColumn("own", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
              .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")))
    links = scratch.keep("links", placed.drop("other", "tiles").repartition(*_GROUP).sortWithinPartitions(*_GROUP)
                         .mapInArrow(_links(cosine), "node long, links long, root long"))
    scratch.drop("strips")
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")), scratch)
    found = distinct.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(
        roots, "node", "left").select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1)
                                      .alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    linked = rows.where("usable").join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.expr("vec_id = component_id"))
