"""The best documents for each of many queries, ranked by their words.

A first pass over the texts counts how many documents hold each query word; a second one searches.  Each task indexes
its documents in segments that fit in memory and answers all queries on a segment term at a time, the rarest first.
A document gets an accumulator when a term finds it, until the terms that are left could not lift a new document to the
k-th best score; from then on only the documents met before are updated, so their scores are exact.  The k-th best score
of earlier segments counts from the start.  Tasks return their k best documents for each query, and Spark merges these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.llm import hashing, sums

#: Characters of queries that one pair of passes answers, and entries of a segment; both bound memory only.
CHARACTERS, ENTRIES = 5_000_000, 2_000_000
#: Part of the score: a document of average length counts 100, of which 75 depend on its length.
LENGTH_SHARE = 75


@dataclass
class Query:
    """A query's words, the rarest first, as places in the vocabulary, with weight times occurrences."""

    terms: np.ndarray
    weights: np.ndarray


@dataclass
class Corpus:
    """What the first pass finds: the vocabulary of all queries and the size of the documents."""

    lookup: hashing.Lookup
    documents: int
    words: int


def _words(texts: hashing.Texts, powers: hashing.Powers) -> hashing.Words:
    return hashing.Words(texts, powers, hashing.LOWER, hashing.PUNCTUATION)


def _entries(words: hashing.Words, lookup: hashing.Lookup) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's query words: the word's place in the vocabulary, the text, and how often it stands there."""
    known, at = lookup.find(words.hash)
    hits = np.flatnonzero(known)
    text = np.searchsorted(words.of_text, hits, "right") - 1
    pairs, times = np.unique(at[hits].astype(np.int64) << 32 | text, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, times


def _holders(lookup: hashing.Lookup, size: int):
    """How many texts hold each word of the vocabulary, how many have words at all, and how many words there are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, counts = hashing.Powers(), np.zeros(size + 2)
        for batch in batches:
            for texts in hashing.split_texts(batch.column("text")):
                words = _words(texts, powers)
                counts[:size] += np.bincount(_entries(words, lookup)[0], minlength=size)
                counts[size:] += np.count_nonzero(np.diff(words.of_text)), len(words.hash)
        yield sums.part(counts)
    return run


class Segment:
    """An inverted index of some documents: for each term its documents and what they gain from it, before its weight."""

    def __init__(self, corpus: Corpus, ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, docs: np.ndarray,
                 times: np.ndarray):
        self.ids = ids
        length = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * corpus.documents // corpus.words
        order, starts = hashing.grouped(terms, len(corpus.lookup.hashes))
        self.docs = docs[order]
        self.gains = (1_000_000_000 * times // (1000 * times + 8 * length[docs]))[order]
        most = np.maximum.reduceat(self.gains, starts) if len(starts) else starts
        self.lists = {t: (a, b, m) for t, a, b, m in zip(
            terms[order][starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(order)], most.tolist())}
        self.scores = np.zeros(len(ids), np.int64)

    def search(self, query: Query, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of documents that may be among the k best; ``least`` is the k-th best score elsewhere."""
        lists = [(*self.lists[t], w) for t, w in zip(query.terms.tolist(), query.weights.tolist()) if t in self.lists]
        bounds = [most * weight for *_, most, weight in lists]
        rest, scores, creating = sum(bounds), self.scores, True
        scores[:] = 0
        for (a, b, _, weight), bound in zip(lists, bounds):
            docs, gains = self.docs[a:b], self.gains[a:b]
            if creating and 2 * rest <= sum(bounds) and len(scores) > k:
                # what is left is less than what was added, so the k-th partial score may be out of its reach
                least = max(least, int(np.partition(scores, -k)[-k]))
            if creating := creating and rest >= least:
                scores[docs] += weight * gains
            else:
                met = scores[docs] > 0
                scores[docs[met]] += weight * gains[met]
            rest -= bound
        found = np.flatnonzero(scores >= max(1, least))
        return scores[found], self.ids[found]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, equal ones by ascending id."""
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _search(corpus: Corpus, queries: list[Query], numbers: list[int], k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, none = hashing.Powers(), np.zeros(0, np.int64)
        best = [(none, none)] * len(queries)
        parts: list[tuple[np.ndarray, ...]] = []

        def answer() -> None:
            segment = Segment(corpus, *map(np.concatenate, zip(*parts)))
            for i, query in enumerate(queries):
                before, ids = best[i]
                scores, found = segment.search(query, k, int(before[-1]) if len(before) == k else 0)
                if len(found):
                    best[i] = _best(np.r_[before, scores], np.r_[ids, found], k)
            parts.clear()

        held = documents = 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for texts in hashing.split_texts(batch.column("text")):
                words = _words(texts, powers)
                terms, docs, times = _entries(words, corpus.lookup)
                parts.append((ids[texts.first_row : texts.first_row + len(texts)], np.diff(words.of_text), terms,
                              docs + documents, times))
                held, documents = held + len(terms) + len(texts), documents + len(texts)
                if held > ENTRIES:
                    answer()
                    held = documents = 0
        if parts:
            answer()
        counts = [len(scores) for scores, _ in best]
        yield pa.record_batch([pa.array(np.repeat(np.array(numbers, np.int64), counts)),
                               pa.array(np.concatenate([none, *(ids for _, ids in best)])),
                               pa.array(np.concatenate([none, *(scores for scores, _ in best)]))],
                              ["query", "doc_id", "score"])
    return run


def _parse(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The distinct words of each query, as hashes, and how often they stand there."""
    powers, out = hashing.Powers(), []
    for chunk in hashing.split_texts(texts):
        words = _words(chunk, powers)
        out += [np.unique(words.hash[a:b], return_counts=True) for a, b in zip(words.of_text, words.of_text[1:])]
    return out


def _weigh(words: np.ndarray, times: np.ndarray, vocabulary: np.ndarray, holders: np.ndarray, documents: int) -> Query:
    terms = np.searchsorted(vocabulary, words)
    terms, times = terms[holders[terms] > 0], times[holders[terms] > 0]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holders[terms]], np.int64)
    order = np.lexsort((terms, holders[terms]))
    order = order[weights[order] > 0]
    return Query(terms[order], (weights * times)[order])


def best_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k documents with the highest score above 0 for each query, equal scores by ascending doc_id.

    Columns: item_id, rank (from 1), doc_id, score.  ``documents`` has doc_id and text, ``queries`` item_id and text.
    Words are runs of letters, digits and all characters beyond ASCII; only A-Z are lower-cased.  With N documents that
    have words, df of them holding a word, and a document's length relative to the average, each query word adds
    floor(1000 ln((2N + 2) / (2df + 1))) * 10^9 tf / (1000 tf + 8 (25 + 75 length)), in whole numbers.

    Null and empty texts match nothing.  Documents without a doc_id are left out, also from the counts; repeated ones
    are ranked each.  Repeated queries count once; different texts under one item_id are ranked each for themselves.
    """
    spark = documents.sparkSession
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = queries.select("item_id", F.col("text").cast("string")).where("text is not null").distinct()
    blocks = 1 + rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // CHARACTERS
    found = spark.createDataFrame([], rows.select("item_id").schema.add("query", "long").add("doc_id", "long").add(
        "score", "long"))
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        parsed = _parse(pa.concat_arrays([pa.array([], pa.string()), *part.column("text").chunks]))
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(words for words, _ in parsed)]))
        lookup = hashing.Lookup(vocabulary)
        counts = sums.total(documents.select("text").mapInArrow(_holders(lookup, len(vocabulary)), sums.PARTS))
        if not len(vocabulary) or not len(counts) or not counts[-1]:
            continue
        corpus = Corpus(lookup, int(counts[-2]), int(counts[-1]))
        weighed = [_weigh(*query, vocabulary, counts[:-2].astype(np.int64), corpus.documents) for query in parsed]
        hits = documents.mapInArrow(_search(corpus, weighed, list(range(len(weighed))), k),
                                    "query long, doc_id long, score long")
        names = part.select(["item_id"]).append_column("query", pa.array(range(len(part)), pa.int64()))
        found = found.unionByName(hits.join(spark.createDataFrame(names), "query").withColumn(
            "query", F.col("query") * blocks + block))
    best = [F.desc("score"), "doc_id"]
    # many tasks may answer the same query, so their answers are merged in two steps
    for group in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best))).where(
            F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")
