"""Documents that contain benchmark items, also reworded ones.

Documents are read as overlapping passages of ``2 * STEP`` words.  Words of the benchmark weigh more the rarer they are
in the documents, and every one weighs something, so an item is found however often it leaked.  The weight that a
passage shares with each item is added up in full; where it is enough, the words are checked one by one:

* The longest common subsequence must cover ``COPIED`` of the item's words within a stretch about as long as the item.
* A paraphrase may keep less, ``REWORDED`` of them, if it also has the item's answer: its last words.

Statistics cover all passages of all documents.  A benchmark is matched in blocks of ``ITEMS`` items, so the
table of weights that a task holds stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm import hashing, sums

STEP = 16
#: Passages compared with all items at once.
STRETCH = 4096
#: A block of the benchmark has about so many items and characters at most.
ITEMS = 500
CHARACTERS = 1 << 17
#: A passage needs so much of the weight of the item's words, as far as the item fits into it.
SHARED = 0.4
COPIED = 0.8
REWORDED = 0.6
ANSWER = 5
_HITS = "doc_id long, text_key long, item_id long, similarity double, answer boolean, start int, end int"


@dataclass
class Space:
    """Sorted word hashes of a benchmark and their weights."""

    words: np.ndarray
    weights: np.ndarray
    lookup: hashing.Lookup


def _words(texts: hashing.Texts, powers: hashing.Powers) -> hashing.Words:
    return hashing.Words(texts, powers, hashing.LOWER, hashing.PUNCTUATION)


def _steps(words: hashing.Words) -> tuple[np.ndarray, np.ndarray]:
    """The step that each word is in, and whether the next step belongs to the same text."""
    sizes = np.diff(words.of_text)
    steps = np.maximum(1, -(-sizes // STEP))
    first = np.cumsum(steps) - steps
    at = np.repeat(first, sizes) + (np.arange(len(words.hash)) - np.repeat(words.of_text[:-1], sizes)) // STEP
    goes_on = np.ones(steps.sum(), bool)
    goes_on[first + steps - 1] = False
    return at, goes_on


def _known(words: hashing.Words, space: Space, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Step and number of each word that the benchmark has."""
    same, number = space.lookup.find(words.hash)
    return at[same], number[same].astype(np.int64)


def _pairs(steps: np.ndarray, goes_on: np.ndarray) -> np.ndarray:
    """Sums over passages from sums over steps."""
    both = steps.copy()
    both[:-1][goes_on[:-1]] += steps[1:][goes_on[:-1]]
    return both


def _frequencies(space: Space):
    """How often each word stands in all texts, and last how many passages they would make without overlap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, found = hashing.Powers(), np.zeros(len(space.words) + 1)
        for batch in batches:
            for texts in hashing.split_texts(batch.column("text")):
                words = _words(texts, powers)
                at, goes_on = _steps(words)
                _, number = _known(words, space, at)
                found += np.r_[np.bincount(number, minlength=len(space.words)), len(goes_on) / 2]
        yield sums.part(found)
    return run


def common_subsequence(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Length of the longest common subsequence, and the stretch of ``text`` from its first to its last gain.

    The dynamic program's rows are bits of one integer, so a row costs a few operations.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row, size, first, last = full, 0, 0, 0
    for i, word in enumerate(text.tolist()):
        if met := places.get(word):
            row = (row + (row & met) | row & ~met) & full
            if (now := len(item) - row.bit_count()) > size:
                first, last, size = i if not size else first, i + 1, now
    return size, first, last


def _search(space: Space, items: list[np.ndarray], ids: list[int]):
    """Passages that share enough with an item, checked word by word."""
    def shares() -> tuple[np.ndarray, np.ndarray]:
        """The weight of each word in each item, and how much of it a passage needs."""
        table = np.zeros((len(space.words), len(items)), np.float32)
        for i, item in enumerate(items):
            number = np.searchsorted(space.words, item)
            table[number, i] = space.weights[number]
        fits = np.array([min(1, 2 * STEP / len(item)) for item in items])
        return table, (SHARED * fits * table.sum(axis=0)).astype(np.float32)

    def candidates(words: hashing.Words, table: np.ndarray, least: np.ndarray):
        """Pairs of a passage and an item to be checked, and whether each passage has a next step."""
        at, goes_on = _steps(words)
        step, number = _known(words, space, at)
        near, item = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for begin in range(0, len(goes_on), STRETCH):
            # one step more than passages, for the last passage's second half
            end = min(begin + STRETCH + 1, len(goes_on))
            a, b = np.searchsorted(step, [begin, end])
            shared = np.zeros((end - begin, len(items)), np.float32)
            if a < b:
                new = np.flatnonzero(np.r_[True, step[a + 1 : b] != step[a : b - 1]])
                shared[step[a:b][new] - begin] = np.add.reduceat(table[number[a:b]], new)
            some, which = np.nonzero(_pairs(shared, goes_on[begin:end])[:STRETCH] >= least)
            near.append(some + begin)
            item.append(which)
        return np.concatenate(near), np.concatenate(item), goes_on

    def check(item: np.ndarray, text: np.ndarray, middle: int) -> tuple[float, bool, int, int] | None:
        """The best stretch for an item that lies in the passage at least in part, from wherever it can start."""
        best, width, origin = None, len(item) + len(item) // 4 + 2, max(0, middle - len(item))
        around = text[origin : middle + 2 * STEP + width]
        if common_subsequence(item, around)[0] < REWORDED * len(item):
            return None
        met = np.isin(around, item)
        before = np.r_[0, np.cumsum(met)]
        starts = np.flatnonzero(met)
        count = before[np.minimum(starts + width, len(around))] - before[starts]
        end = item[-ANSWER:]
        for begin in starts[count >= REWORDED * len(item)].tolist():
            part = around[begin : begin + width]
            size, first, last = common_subsequence(item, part)
            share = size / len(item)
            if share < REWORDED or best and share < best[0][0]:
                continue
            answer = common_subsequence(end, part)[0] >= len(end) - len(end) // 4
            rank = share, answer, first - last
            if (share >= COPIED or answer) and (best is None or rank > best[0]):
                best = rank, (share, answer, origin + begin + first, origin + begin + last)
        return best and best[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, (table, least) = hashing.Powers(), shares()
        for batch in batches:
            found: dict[tuple[int, int], tuple] = {}
            for texts in hashing.split_texts(batch.column("text")):
                words = _words(texts, powers)
                near, item_near, goes_on = candidates(words, table, least)
                step_text = np.r_[0, np.cumsum(~goes_on)][: len(goes_on)]
                text_step = np.searchsorted(step_text, np.arange(len(texts)))
                for step, item in zip(near.tolist(), item_near.tolist()):
                    row = int(step_text[step])
                    key = (texts.first_row + row, item)
                    if key in found and found[key][0] >= COPIED:
                        continue
                    text = words.hash[words.of_text[row] : words.of_text[row + 1]]
                    hit = check(items[item], text, (step - text_step[row]) * STEP)
                    if hit and (key not in found or hit > found[key]):
                        found[key] = hit
            rows = pa.array([r for r, _ in found], pa.int64())
            parts = list(zip(*found.values())) or [()] * 4
            yield pa.record_batch(
                [batch.column("doc_id").take(rows), batch.column("text_key").take(rows),
                 pa.array([ids[i] for _, i in found], pa.int64()),
                 *(pa.array(p, t) for p, t in zip(parts, (pa.float64(), pa.bool_(), pa.int32(), pa.int32())))],
                ["doc_id", "text_key", "item_id", "similarity", "answer", "start", "end"])
    return run


def contaminated_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents contain benchmark items: one row for each document and item.

    Columns: doc_id, text_key, item_id, similarity (share of the item's words found in order), answer (whether its last
    words are there), start and end (the words that hold it, end exclusive; words are runs of letters and digits).

    ``documents`` has doc_id, text_key and text, ``benchmark`` item_id and text.  Null and empty texts match nothing,
    nor do items of fewer than ``ANSWER`` words.  Repeated rows are reported each; other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select("text")
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    count, characters = rows.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, -(-count // ITEMS), -(-characters // CHARACTERS))
    hits = spark.createDataFrame([], _HITS)
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        column = pa.concat_arrays([pa.array([], pa.string()), *part.column("text").chunks])
        ids, items, powers = part.column("item_id").to_pylist(), [], hashing.Powers()
        for chunk in hashing.split_texts(column):
            words = _words(chunk, powers)
            items += [words.hash[a:b] for a, b in zip(words.of_text, words.of_text[1:])]
        kept = [i for i, item in enumerate(items) if len(item) >= ANSWER]
        ids, items = [ids[i] for i in kept], [items[i] for i in kept]
        if not items:
            continue
        vocabulary = np.unique(np.concatenate(items))
        space = Space(vocabulary, np.ones(len(vocabulary), np.float32), hashing.Lookup(vocabulary))
        found = sums.total(texts.mapInArrow(_frequencies(space), sums.PARTS))
        count = max(1.0, found[-1]) if len(found) else 1.0
        share = found[:-1] / count if len(found) else np.zeros(len(vocabulary))
        space.weights = np.log1p(1 / np.maximum(share, 0.5 / count)).astype(np.float32)
        hits = hits.union(documents.select("doc_id", "text_key", "text").mapInArrow(
            _search(space, items, ids), _HITS))
    return hits
