"""The trie of all conversations: which openings they share, and how many tokens reusing these would save.

Equal conversations are merged first.  Spark then deals out the distinct ones by ranges of their order, so that those
with a common opening are neighbours and even an opening that most of them share is spread over many tasks.  A task packs
its conversations into tries, one for each shard that fits in memory.  Only the nodes on a shard's first and last
conversation can lie in other shards too.  They are summed up over all shards; all others are final at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.llm.hashing import Powers, Stretches
from clientele.llm.scratch import Scratch

#: Turns in a shard; only memory depends on it.
SHARD_TURNS = 500_000
#: Conversations with equal turns are listed in groups of 2 ** GROUP_BITS neighbouring ids.
GROUP_BITS = 10
PLACES_TRIED = 32

_TURNS = "array<struct<turn: long, words: int>>"
_NODES = (f"key long, parent_key long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
          f"n_leaves long, saved_tokens long, ends_sha256 string, task int, first {_TURNS}, last {_TURNS}")


class DoubleArray:
    """A trie in two arrays: the child of node s by turn t is node base[s] + t if check[base[s] + t] is s.

    Turns are dense numbers from 0.  Node 0 is the root.
    """

    def __init__(self):
        self.base = np.zeros(1024, np.int64)
        self.check = np.full(1024, -1)
        self.check[0] = 0
        self._low = 1

    def _reach(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.r_[self.base, np.zeros(more, np.int64)]
            self.check = np.r_[self.check, np.full(more, -1)]

    def _free(self, count: int) -> np.ndarray:
        """The first free places, ``count`` of them."""
        end = self._low + 2 * count + 1024
        while True:
            self._reach(end)
            free = self._low + np.flatnonzero(self.check[self._low : end] < 0)
            if len(free) >= count:
                self._low = int(free[0])
                return free[:count]
            end += 2 * (count - len(free)) + 1024

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Give nodes without children their children; equal parents are neighbours, with ascending turns."""
        starts = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
        sizes = np.diff(np.r_[starts, len(parents)])
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            parent, steps = parents[start], turns[start : start + size] - turns[start]
            for place in self._free(PLACES_TRIED).tolist():
                self._reach(place + int(steps[-1]) + 1)
                if (self.check[place + steps] < 0).all():
                    break
            else:
                place = int(np.flatnonzero(self.check >= 0)[-1]) + 1
                self._reach(place + int(steps[-1]) + 1)
            self.check[place + steps] = parent
            self.base[parent] = place - turns[start]
        single = starts[sizes == 1]
        if len(single):
            places = self._free(len(single))
            self.check[places] = parents[single]
            self.base[parents[single]] = places - turns[single]

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each node by its turn, or -1."""
        at = self.base[nodes] + turns
        inside = (at > 0) & (at < len(self.check))
        return np.where(inside & (self.check[np.where(inside, at, 0)] == nodes), at, -1)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many turns two conversations have in common at their start."""
    size = min(len(a), len(b))
    differ = np.flatnonzero(a[:size] != b[:size])
    return int(differ[0]) if len(differ) else size


def _keys(turns: np.ndarray, depth: int, powers: Powers) -> np.ndarray:
    """A hash of the first 0, 1, ... depth turns."""
    ends = np.arange(depth + 1)
    return Stretches(turns.view(np.uint64), powers).hash(np.zeros_like(ends), ends).view(np.int64)


def _seam(before: tuple, after: tuple, powers: Powers) -> dict[str, np.ndarray]:
    """What the sums over two neighbouring shards count wrongly, for each node that both have.

    Each of them but the deepest has its next node on this path as a child in both shards.  The earlier one takes the
    deepest for a leaf if its last conversation ends there.  And both leave out one conversation for each node's words.
    """
    depth = _common(before[0], after[0])
    words = np.r_[0, before[1][:depth]].astype(np.int64)
    return {"key": _keys(before[0], depth, powers), "depth": np.arange(depth + 1),
            "n_children": np.where(np.arange(depth + 1) < depth, -1, 0),
            "n_leaves": np.full(depth + 1, -1 if len(before[0]) == depth else 0),
            "saved_tokens": np.cumsum(words[::-1])[::-1], "n_convs": np.zeros(depth + 1, np.int64)}


def _shard(paths: list[tuple], powers: Powers) -> tuple[dict[str, np.ndarray], dict[int, str]]:
    """All nodes of a shard by place in its double array, and the hashes of conversations that end at nodes.

    ``paths`` has (turns, words, conversations, smallest id, hash of ids) for distinct conversations in order.  Nodes
    on the first and last of them get a key, and their children the key of their parent.
    """
    turns, words = (np.concatenate([p[i] for p in paths]) for i in (0, 1))
    sizes = np.array([len(p[0]) for p in paths])
    begins = np.cumsum(sizes) - sizes
    convs, least = (np.array([p[i] for p in paths], np.int64) for i in (2, 3))
    dense = np.unique(turns, return_inverse=True)[1]
    trie, at, rows, levels = DoubleArray(), np.zeros(len(paths), np.int64), np.arange(len(paths)), []
    while len(rows := rows[sizes[rows] > len(levels)]):
        place = begins[rows] + len(levels)
        parent, turn = at[rows], dense[place]
        new = np.flatnonzero(np.r_[True, (parent[1:] != parent[:-1]) | (turn[1:] != turn[:-1])])
        trie.add(parent[new], turn[new])
        at[rows] = trie.step(parent, turn)
        levels.append((at[rows[new]], parent[new], np.add.reduceat(convs[rows], new),
                       np.minimum.reduceat(least[rows], new), words[place[new]]))
    size = len(trie.check)
    out = {name: np.zeros(size, np.int64) for name in ("n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens",
                                                       "depth", "key", "parent_key", "parent_conv_id")}
    out["n_convs"][0], out["conv_id"][0] = convs.sum(), least.min()
    for depth in range(len(levels), 0, -1):
        nodes, parents, count, smallest, length = levels[depth - 1]
        out["depth"][nodes], out["n_convs"][nodes], out["conv_id"][nodes] = depth, count, smallest
        out["n_leaves"][nodes] += out["n_children"][nodes] == 0
        out["saved_tokens"][nodes] += (count - 1) * length
        for name, values in (("n_children", 1), ("n_leaves", out["n_leaves"][nodes]),
                             ("saved_tokens", out["saved_tokens"][nodes])):
            np.add.at(out[name], parents, values)
    out["n_leaves"][0] += out["n_children"][0] == 0
    shared = np.zeros(size, bool)
    for row in (0, len(paths) - 1):
        way = [0]
        for turn in dense[begins[row] : begins[row] + sizes[row]]:
            way.append(int(trie.step(np.array(way[-1:]), turn)[0]))
        shared[way], out["key"][way] = True, _keys(paths[row][0], len(way) - 1, powers)
    used = np.flatnonzero(trie.check >= 0)
    parents = trie.check[used]
    out["parent_key"], out["parent_conv_id"] = out["key"][parents], out["conv_id"][parents]
    below = shared[parents] & (used > 0)
    out = {name: values if len(values) == len(used) else values[used] for name, values in out.items()}
    out["shared"], out["below"] = shared[used], below
    ends = dict(zip(np.searchsorted(used, at).tolist(), (p[4] for p in paths)))
    return out, ends


def _column(paths: list, rows: int) -> pa.Array:
    """Conversations as Spark holds them; null where there are none."""
    return pa.array([p and [{"turn": t, "words": w} for t, w in zip(p[0].tolist(), p[1].tolist())] for p in paths]
                    + [None] * (rows - len(paths)), pa.list_(pa.struct([("turn", pa.int64()), ("words", pa.int32())])))


def _rows(nodes: dict[str, np.ndarray], ends: dict[int, str] | None = None, edge: tuple = ()) -> pa.RecordBatch:
    count = len(nodes["depth"])
    nothing = np.ones(count, bool)
    root = nodes["depth"] == 0
    hidden = {"key": ~nodes["shared"] if "shared" in nodes else ~nothing,
              "parent_key": ~nodes["below"] if "below" in nodes else nothing,
              "parent_conv_id": nodes["below"] | root if "below" in nodes else nothing}
    columns = {n: pa.array(nodes[n], pa.int64(), mask=hidden.get(n)) if n in nodes else pa.nulls(count, pa.int64())
               for n in ("key", "parent_key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                         "saved_tokens")}
    columns["ends_sha256"] = pa.array([(ends or {}).get(i) for i in range(count)], pa.string())
    columns["task"] = pa.nulls(count, pa.int32())
    columns["first"] = columns["last"] = _column([], count)
    return pa.record_batch(list(columns.values()), list(columns))


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the tries of one task's conversations, then a row with its first and last conversation."""
    powers = Powers()
    first = before = None
    paths: list[list] = []
    held, open_key = 0, None

    def finish() -> Iterator[pa.RecordBatch]:
        nonlocal first, before
        for path in paths:
            path[4] = path[4].hexdigest()
        yield _rows(*_shard(paths, powers))
        if before:
            yield _rows(_seam(before, paths[0], powers))
        first, before = first or paths[0], paths[-1]
        paths.clear()

    for batch in batches:
        column = batch.column("path")
        begins = column.offsets.to_numpy()
        turns, words = (column.values.field(i).to_numpy() for i in (0, 1))
        for i, (key, convs, least, ids) in enumerate(zip(*(batch.column(n).to_pylist() for n in (
                "path_key", "n_convs", "conv_id", "ids")))):
            if paths and key == open_key:
                path = paths[-1]
                path[2], path[3] = path[2] + convs, min(path[3], least)
                path[4].update(b"," + ids.encode())
                continue
            if held > SHARD_TURNS:
                yield from finish()
                held = 0
            a, b = begins[i], begins[i + 1]
            paths.append([turns[a:b].copy(), words[a:b].copy(), convs, least, hashlib.sha256(ids.encode())])
            held, open_key = held + b - a + 1, key
    if paths:
        yield from finish()
        edge = _rows({"depth": np.zeros(1, np.int64)})
        for name, values in (("task", pa.array([TaskContext.get().partitionId()], pa.int32())),
                             ("first", _column([first], 1)), ("last", _column([before], 1))):
            edge = edge.set_column(edge.schema.get_field_index(name), name, values)
        yield edge


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    powers = Powers()
    for batch in batches:
        for sides in zip(*(batch.column(n).to_pylist() for n in ("before", "first"))):
            yield _rows(_seam(*((np.array([t["turn"] for t in side], np.int64), np.array([t["words"] for t in side], np.int64))
                                for side in sides), powers))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of conversations, from the empty one on.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further ones (conv_id) that have no turns.
    Turns are ordered by turn, null first, and equal ones by content.  A null role or text counts as empty, repeated
    rows as repeated turns.  Rows without a conv_id are left out; other columns are ignored.

    Columns: conv_id (the smallest that opens so), depth (turns), parent_conv_id (that of the opening one turn shorter),
    n_convs (conversations that open so), n_children, n_leaves (openings that go no further, among this and all longer
    ones), saved_tokens (words that need no second reading when each opening is read once, summed likewise), ends_sha256
    (of the ids of conversations that end here, ascending, with commas).
    """
    scratch = Scratch(turns.sparkSession, "conversations")
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.struct(
        F.col("turn").isNotNull().alias("known"), "turn", F.xxhash64(role, text).alias("key"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("int").alias("words")).alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None)))
    paths = rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.transform(
        F.array_sort(F.collect_list("turn")), lambda t: F.struct(t["key"].alias("turn"), t["words"].alias("words"))).alias("path"))
    ids = F.array_sort(F.collect_list("conv_id"))
    groups = scratch.keep("paths", paths.groupBy("path", F.shiftright("conv_id", GROUP_BITS).alias("ids_from")).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.concat_ws(",", ids.cast("array<string>")).alias("ids")))
    nodes = scratch.keep("nodes", groups.withColumn("path_key", F.xxhash64("path")).repartitionByRange("path")
                         .sortWithinPartitions("path", "ids_from").mapInArrow(_tries, _NODES))
    edges = nodes.where("task is not null").withColumn("before", F.lag("last").over(Window.orderBy("task")))
    seams = edges.where("before is not null").select("before", "first").mapInArrow(_seams, _NODES)
    shared = nodes.where("key is not null").union(seams).groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.max("ends_sha256").alias("ends_sha256"))
    shared = scratch.keep("shared", shared)
    final = nodes.where("key is null and task is null")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    under = final.where("parent_key is not null").drop("parent_conv_id").unionByName(shared, allowMissingColumns=True).join(
        parents, "parent_key", "left")
    return final.where("parent_key is null").select(columns).union(under.select(columns)).fillna(
        hashlib.sha256().hexdigest(), "ends_sha256")
