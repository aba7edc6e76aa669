"""Near-duplicate documents by exact Jaccard similarity of their word shingles, skipping what set relations decide.

Documents with one shingle set are one set from the start.  Any two sets that are similar enough share a shingle among
the first quarter of each, in an order that puts frequent shingles last (prefix filter).  The index lists of those
shingles are not paired up:

* Relation by list: the member of a list that most other lists know as well leads it.  Lists with one leader are
  handled together, so a pair that meets in forty lists is looked at once for a leader, not forty times.
* Relation by position: shingles after the prefix can add only so much overlap.  Members whose common prefix shingles
  leave no partner within reach are skipped before any whole set is read.
* Relation by answer: a set's overlap with its leader is computed once.  Two members' overlap follows from it and from
  the few shingles in which they differ from the leader, and where a group has several blocks, only these are passed on.
  Overlaps are matrix products.  A set that its group already ties to another is passed on as one tie, not as all its
  pairs.

Most texts have no similar one.  A small bitmap of the wanted hashes keeps nearly all of these where they are, so they are
never dealt out for a join.

Groups larger than ``BLOCK`` are cut into blocks that meet pairwise in different tasks, so no task holds more than two
blocks, and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.llm import hashing
from clientele.llm.components import connected_components
from clientele.llm.documents import KEY, keyed
from clientele.llm.scratch import Scratch

#: Members of a group that one task compares with as many others.
BLOCK = 1024
#: So many of the most frequent shingles come last in the order; it changes how much is compared, not what is found.
FREQUENT = 100_000
FREQUENT_IN_BATCH = 4
_SETS = "doc_id long, text_key long, set_id long, size int, prefix array<long>"


def prefix_size(size, percent: int):
    """So many first shingles of a set hold one of any similar set's first ones."""
    return size - -(-size * percent // 100) + 1


def _shingles(batch: pa.RecordBatch, words: int, powers: hashing.Powers) -> Iterator[tuple[int, np.ndarray]]:
    """(row, distinct shingles) of each text; a text with fewer words is one shingle, one without words has none."""
    for texts in hashing.split_texts(batch.column("text")):
        found = hashing.Words(texts, powers, hashing.LOWER)
        runs = hashing.Stretches(found.hash, powers)
        grams = runs.every(words)
        for i in range(len(texts)):
            a, b = found.of_text[i], found.of_text[i + 1]
            if b - a >= words:
                yield texts.first_row + i, np.unique(grams[a : b - words + 1])
            else:
                yield texts.first_row + i, runs.hash(np.array([a]), np.array([b]))[: b - a]


def _frequent(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = hashing.Powers()
        for batch in batches:
            met = np.sort(np.concatenate([np.zeros(0, np.uint64), *(s for _, s in _shingles(batch, words, powers))]))
            new = np.flatnonzero(np.r_[True, met[1:] != met[:-1]]) if len(met) else np.zeros(0, np.int64)
            count = np.diff(np.r_[new, len(met)])
            often = count >= FREQUENT_IN_BATCH
            yield pa.record_batch([hashing.signed(met[new[often]]), pa.array(count[often])], ["shingle", "n"])
    return run


def _prefixes(words: int, percent: int, frequent: np.ndarray):
    """One row for each document: its set's identity, size and first shingles in the common order."""
    by_value = np.argsort(frequent)
    values, place = frequent[by_value], by_value + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = hashing.Powers()
        for batch in batches:
            rows, ids, sizes, prefixes = [], [], [], [np.zeros(0, np.uint64)]
            for row, shingles in _shingles(batch, words, powers):
                size = len(shingles)
                first = shingles
                if len(values):
                    at = np.minimum(np.searchsorted(values, shingles), len(values) - 1)
                    late = np.where(values[at] == shingles, place[at], 0)
                    first = shingles[np.argsort(late, kind="stable")]
                rows.append(row)
                ids.append(hashing.mix(hashing.mix(shingles).sum(keepdims=True, dtype=np.uint64))[0])
                sizes.append(size)
                prefixes.append(first[: prefix_size(size, percent)] if size else shingles)
            offsets = np.cumsum([len(p) for p in prefixes]).astype(np.int32)
            rows = pa.array(rows, pa.int64())
            yield pa.record_batch(
                [batch.column("doc_id").take(rows), batch.column("text_key").take(rows),
                 hashing.signed(np.array(ids, np.uint64)), pa.array(sizes, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(offsets), hashing.signed(np.concatenate(prefixes)))],
                ["doc_id", "text_key", "set_id", "size", "prefix"])
    return run


_MEMBER = ["leader", "i", "j", "own", "set_id", "size"]
_PLACE = "struct<leader:long,own:int,blocks:array<struct<i:int,j:int>>>"
_WHOLE = "leader long, own int, blocks array<struct<i:int,j:int>>, set_id long, size int, shingles array<long>"
_APART = ("leader long, own int, blocks array<struct<i:int,j:int>>, set_id long, size int, lead int, missing int, "
          "shingles array<long>")


def _lists(batch: pa.RecordBatch, words: int, powers: hashing.Powers) -> pa.ListArray:
    """The full shingle set of each text."""
    sets = [shingles for _, shingles in _shingles(batch, words, powers)]
    offsets = np.r_[0, np.cumsum([len(s) for s in sets])].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), hashing.signed(np.concatenate([np.zeros(0, np.uint64), *sets])))


def _read_sets(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of groups with their texts as members with their full sets, which differ from no leader's."""
    powers = hashing.Powers()
    for batch in batches:
        none = pa.array(np.zeros(batch.num_rows, np.int32))
        yield pa.record_batch([*(batch.column(c) for c in _MEMBER), none, none, _lists(batch, words, powers)],
                              [*_MEMBER, "lead", "missing", "shingles"])


def _whole_sets(words: int):
    """The full shingle sets of some documents, once for each place in a group that needs them."""
    names = ["leader", "own", "blocks", "set_id", "size", "shingles"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = hashing.Powers()
        for batch in batches:
            lists = _lists(batch, words, powers)
            places = batch.column("places")
            owner = pc.list_parent_indices(places)
            place = places.flatten()
            for at in range(0, len(owner), 1000):
                some = owner[at : at + 1000]
                yield pa.record_batch([*(place.field(i)[at : at + 1000] for i in range(3)),
                                       batch.column("set_id").take(some), batch.column("size").take(some),
                                       lists.take(some)], names)
    return run


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set as the shingles in which it differs from its leader; the leader's row comes first in its block."""
    lead = np.zeros(0, np.int64)
    for batch in batches:
        lists, heads = batch.column("shingles"), batch.column("blocks").is_null().to_numpy(zero_copy_only=False)
        flat, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
        apart, missing, leads = [np.zeros(0, np.int64)], [], []
        for head, a, b in zip(heads.tolist(), offsets, offsets[1:]):
            if head:
                lead = np.sort(flat[a:b])
                continue
            own = np.sort(flat[a:b])
            at = np.minimum(np.searchsorted(lead, own), len(lead) - 1)
            shared = lead[at] == own
            lost = np.ones(len(lead), bool)
            lost[at[shared]] = False
            apart.append(np.r_[own[~shared], lead[lost]])
            missing.append(int(lost.sum()))
            leads.append(len(lead))
        rows = batch.filter(pa.array(~heads))
        ends = np.cumsum([len(x) for x in apart]).astype(np.int32)
        yield pa.record_batch([*(rows.column(c) for c in ("leader", "own", "blocks", "set_id", "size")),
                               pa.array(leads, pa.int32()), pa.array(missing, pa.int32()),
                               pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(apart)))],
                              ["leader", "own", "blocks", "set_id", "size", "lead", "missing", "shingles"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one (leader, i, j) together, from rows sorted by these."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.concat_batches([rest, batch])
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in ("leader", "i", "j")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        cuts = [0, *cuts.tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
        rest = batch.slice(cuts[-1])
    if rest is not None:
        yield rest


def _overlaps(group: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Members of block i, members of block j, and the size of each intersection of their shingles."""
    lists = group.column("shingles")
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    _, token, count = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    common = count > 1
    number = np.cumsum(common) - 1
    keep = common[token]
    owner, token = owner[keep], number[token[keep]]
    own, i, j = (group.column(c).to_numpy() for c in ("own", "i", "j"))
    rows, columns = np.flatnonzero(own == i), np.flatnonzero(own == j)
    place = np.zeros((2, len(lists)), np.int64) - 1
    place[0, rows], place[1, columns] = np.arange(len(rows)), np.arange(len(columns))
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    total = np.zeros((len(rows), len(columns)), np.float32)
    for low in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(token, [low, low + 4096])
        sides = []
        for side, size in enumerate(total.shape):
            at = place[side, owner[a:b]]
            block = np.zeros((size, 4096), np.float32)
            block[at[at >= 0], token[a:b][at >= 0] - low] = 1
            sides.append(block)
        total += sides[0] @ sides[1].T
    return rows, columns, total


def _within_reach(percent: int):
    """Members that may have a similar partner, judged by the shingles that their prefixes share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            rows, columns, common = _overlaps(group)
            size = group.column("size").to_numpy().astype(np.int64)
            left = size - prefix_size(size, percent)
            a, b = size[rows][:, None], size[columns][None]
            most = common + np.maximum(left[rows][:, None], left[columns][None])
            near = (most * (100 + percent) >= percent * (a + b)) & (rows[:, None] != columns[None]) & (common > 0)
            near &= np.minimum(a, b) * 100 >= percent * np.maximum(a, b)
            found = np.unique(np.r_[rows[near.any(axis=1)], columns[near.any(axis=0)]])
            yield group.select(["leader", "i", "j", "own", "set_id", "large"]).take(pa.array(found))
    return run


def _ties(percent: int, words: int | None = None):
    """For each member with a similar one in the group: the smallest member that links of this group lead to.

    With ``words``, members come with their texts and not with shingles.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(_read_sets(words, batches) if words else batches):
            rows, columns, common = _overlaps(group)
            size, missing = (group.column(c).to_numpy().astype(np.int64) for c in ("size", "missing"))
            # both lack or both add what their differences share; the rest of the leader is in both but for what one lacks
            common = group.column("lead")[0].as_py() - missing[rows][:, None] - missing[columns][None] + common
            union = size[rows][:, None] + size[columns][None] - common
            linked = common.astype(np.int64) * 100 >= percent * union
            root, before = np.arange(len(size)), None
            while before is None or (root != before).any():
                before = root.copy()
                least = np.where(linked, root[columns][None], len(size)).min(axis=1, initial=len(size))
                root[rows] = np.minimum(root[rows], least)
                least = np.where(linked, root[rows][:, None], len(size)).min(axis=0, initial=len(size))
                root[columns] = np.minimum(root[columns], least)
            tied = np.flatnonzero(root != np.arange(len(size)))
            ids = group.column("set_id")
            yield pa.record_batch([ids.take(pa.array(tied)), ids.take(pa.array(root[tied]))], ["a", "b"])
    return run


def _perhaps_in(rows: DataFrame, key: str, wanted: DataFrame, bits: int = 20) -> DataFrame:
    """Rows whose hash ``key`` is among the wanted ones, and a few others; no row is dealt out for it.

    The wanted hashes are marked in a bitmap of at most 2**bits rows of 64 bits.
    """
    word, bit = F.shiftrightunsigned(key, 64 - bits), F.shiftrightunsigned(key, 58 - bits).bitwiseAND(63).cast("int")
    marks = wanted.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    return rows.join(F.broadcast(marks), (word == F.col("word")) & (F.getbit("bits", bit) == 1), "leftsemi")


def _dealt(rows: DataFrame) -> DataFrame:
    return rows.repartition("leader", "i", "j").sortWithinPartitions("leader", "i", "j")


def near_duplicate_classes(documents: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """The near-duplicate class of each document: doc_id, text_key, n_shingles, component_id.

    A document's set holds its distinct runs of ``words`` words, A-Z in lower case; a shorter text is one run.  Two
    documents link if their sets' intersection is at least ``percent`` percent of their union; a class is all that
    links reach, and component_id the smallest doc_id in it.  No link is missed at any group size.

    Texts that are null, empty or without words have no shingles and link with nothing.  Repeated rows are in one
    class.  A row without a doc_id gets its class's component_id, null if no member has an id.  An empty table gives
    no rows; other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    texts = keyed(documents)
    counts = texts.select("text").mapInArrow(_frequent(words), "shingle long, n long").groupBy("shingle").agg(
        F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas()
    frequent = top["shingle"].to_numpy(np.int64)[::-1].copy().view(np.uint64)
    sets = scratch.keep("sets", texts.mapInArrow(_prefixes(words, percent, frequent), _SETS))

    # windows find the shingles of several sets where they are dealt out once, so nothing about them passes the driver
    met = Window.partitionBy("shingle")
    shared = sets.where("size > 0").select("set_id", F.explode("prefix").alias("shingle")).select(
        "*", F.min("set_id").over(met).alias("a"), F.max("set_id").over(met).alias("b")).where("a < b")
    sizes = sets.groupBy("set_id").agg(F.first("size").alias("size"))
    entries = shared.groupBy("set_id").agg(F.collect_set("shingle").alias("prefix")).join(sizes, "set_id")
    entries = scratch.keep("entries", entries).select(
        "set_id", "size", F.size("prefix").alias("known"), F.explode("prefix").alias("shingle"))
    leaders = entries.groupBy("shingle").agg(F.max(F.struct("known", "set_id")).getField("set_id").alias("leader"),
                                             F.count("*").alias("n")).where("n > 1").drop("n")
    members = scratch.keep("members", entries.drop("known").join(leaders, "shingle").groupBy("set_id", "size").agg(
        F.collect_set("leader").alias("leaders"), F.collect_list("shingle").alias("shingles")))
    scratch.drop("entries")

    groups = members.select("*", F.explode("leaders").alias("leader")).drop("leaders")
    # a row for each group of more than one block, so there are few
    blocks = groups.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    groups = groups.join(F.broadcast(blocks), "leader", "left").fillna(1, "blocks")
    own = F.pmod(F.xxhash64("set_id"), "blocks").cast("int")
    placed = groups.withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "leader", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "set_id", "size",
        (F.col("blocks") > 1).alias("large"), "shingles")
    near = _dealt(placed).mapInArrow(_within_reach(percent),
                                     "leader long, i int, j int, own int, set_id long, large boolean")
    near = scratch.keep("near", near.groupBy("set_id", "leader", "own", "large").agg(
        F.collect_list(F.struct("i", "j")).alias("blocks")))
    one = sets.groupBy("set_id").agg(F.min(F.struct(*KEY)).alias("one"), F.first("size").alias("size"))

    def with_texts(name: str, places: DataFrame) -> DataFrame:
        wanted = scratch.keep(name, places.groupBy("set_id").agg(F.collect_list("place").alias("places")).join(
            one, "set_id").select("set_id", "size", "places", F.col("one.doc_id").alias("source"),
                                  F.col("one.text_key").alias("source_key")))
        return _perhaps_in(texts, "text_key", wanted.select(F.col("source_key").alias("text_key"))).join(
            wanted, F.col("doc_id").eqNullSafe(F.col("source")) & (F.col("text_key") == F.col("source_key")))

    place = F.struct("leader", "own", "blocks").cast(_PLACE).alias("place")
    large = near.where("large")
    heads = large.select("leader", "own").distinct().select(
        F.col("leader").alias("set_id"), F.struct("leader", "own", F.lit(None).alias("blocks")).cast(_PLACE).alias("place"))
    # a set that goes to one block only is passed on as its text, which takes less room than its shingles
    small = with_texts("wanted", near.where("not large").select("set_id", place)).select(
        "set_id", "size", "text", F.inline("places")).select("*", F.inline("blocks")).select(*_MEMBER, "text")
    apart = with_texts("wanted-apart", large.select("set_id", place).union(heads)).mapInArrow(
        _whole_sets(words), _WHOLE).repartition("leader", "own").sortWithinPartitions(
        "leader", "own", F.col("blocks").isNotNull()).mapInArrow(_differences, _APART)
    ties = _dealt(small).mapInArrow(_ties(percent, words), "a long, b long").union(
        _dealt(apart.select("*", F.inline("blocks")).drop("blocks")).mapInArrow(_ties(percent), "a long, b long"))
    roots = connected_components(ties, scratch)

    classes = sets.select(*KEY, "set_id", "size").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    classes = scratch.keep("classes", classes.select(*KEY, F.col("size").cast("long").alias("n_shingles"),
                                                     F.coalesce("root", "set_id").alias("root")))
    # written first, so that the join can split a class that holds many documents
    least = scratch.keep("least", classes.groupBy("root").agg(F.min("doc_id").alias("component_id")))
    linked = classes.where("n_shingles > 0").join(least, "root").drop("root")
    alone = classes.where("n_shingles = 0").select(*KEY, "n_shingles", F.col("doc_id").alias("component_id"))
    scratch.drop("sets", "members", "near", "wanted", "wanted-apart")
    return linked.unionByName(alone)
