"""Passages copied from earlier documents, found by relative Lempel-Ziv parsing.

Every document is a reference block for the documents with larger ids.  Relative Lempel-Ziv parsing writes a text as
factors, each the longest stretch that can be copied from a block; factors of ``window`` words and more are duplicate
spans.  The index that says where copying is possible holds no positions of every word but one phrase for each run of
windows (the phrase with the smallest hash in them), which is the same phrase wherever the same windows stand:

1. Phrases that stand in two documents or more are looked up.  Where the words around a phrase, as far as its windows
   reach, equal those of an earlier block, the factor runs through all of them at once.
2. At factor boundaries the surroundings differ.  There each window is looked up on its own, once for each different
   surrounding, not for each copy.
3. The spans found in a document are merged into factors; overlapping ones continue each other.

A phrase or passage in a third of all documents costs one row for each document: groups are only counted and
minimised, never gathered, and Spark splits the joins that hit them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm import hashing
from clientele.llm.documents import KEY, keyed, with_findings
from clientele.llm.scratch import Scratch

PHRASE = 16
_PHRASES = "phrase long, surrounding long, doc_id long, text_key long, first int, last int"
_WINDOWS = "phrase long, words long, doc_id long, text_key long, first int, last int"
_KEPT = "doc_id long, n_words long, n_removed long, kept_sha256 string, spans array<struct<start:int,end:int>>"


def _phrases(window: int, phrase: int):
    """Index entries: each phrase, a hash of all words its windows cover, and those windows' first and last start."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = hashing.Powers()
        for batch in batches:
            ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for texts in hashing.split_texts(batch.column(2)):
                words = hashing.Words(texts, powers)
                runs = hashing.Stretches(words.hash, powers)
                grams = runs.every(phrase)
                at, first, last = hashing.anchored_ranges(grams, words.of_text, window, phrase)
                text = np.searchsorted(words.of_text, first, "right") - 1
                around = hashing.mix(runs.hash(first, last + window) + (at - first).astype(np.uint64))
                row, origin = text + texts.first_row, words.of_text[text]
                yield pa.record_batch([hashing.signed(grams[at]), hashing.signed(around), pa.array(ids[row]),
                                       pa.array(keys[row]), pa.array((first - origin).astype(np.int32)),
                                       pa.array((last - origin).astype(np.int32))],
                                      ["phrase", "surrounding", "doc_id", "text_key", "first", "last"])
    return run


def _single_windows(window: int):
    """Every window of the ranges at factor boundaries, hashed on its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = hashing.Powers()
        for batch in batches:
            found = batch.column(3)
            owner = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
            ranges = found.flatten()
            phrase, first, last = (ranges.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            for texts in hashing.split_texts(batch.column(2)):
                here = np.flatnonzero((owner >= texts.first_row) & (owner < texts.first_row + len(texts)))
                words = hashing.Words(texts, powers)
                runs = hashing.Stretches(words.hash, powers)
                sizes = (last[here] - first[here] + 1).astype(np.int64)
                which = np.repeat(here, sizes)
                start = first[which] + np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                at = words.of_text[owner[which] - texts.first_row] + start
                yield pa.record_batch([pa.array(phrase[which]), hashing.signed(runs.hash(at, at + window)),
                                       batch.column(0).take(pa.array(owner[which])),
                                       batch.column(1).take(pa.array(owner[which])),
                                       pa.array(start.astype(np.int32)), pa.array(start.astype(np.int32))],
                                      ["phrase", "words", "doc_id", "text_key", "first", "last"])
    return run


def _keep_rest(window: int):
    """Merge the ranges of each document into factors and take their words out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
                words = (text.as_py() or "").encode().split()
                kept, spans, at = words, [], 0
                if found.is_valid:
                    ranges = found.values
                    starts, ends = hashing.merge_spans(ranges.field(0).to_numpy(), ranges.field(1).to_numpy() + window)
                    kept, spans = [], [{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist())]
                    for span in spans:
                        kept += words[at : span["start"]]
                        at = span["end"]
                    kept += words[at:]
                rows.append((doc_id, len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest(),
                             spans))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _KEPT_TYPES)], _KEPT_NAMES)
    return run


_KEPT_NAMES = ["doc_id", "n_words", "n_removed", "kept_sha256", "spans"]
_KEPT_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.string(),
               pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]


def copied_spans(documents: DataFrame, window: int = 50, phrase: int = PHRASE) -> DataFrame:
    """Ranges of windows copied from an earlier document: doc_id, text_key, first, last (word starts).

    A window is ``window`` consecutive words of one text; it is copied if its words also start in a document with a
    smaller doc_id.
    """
    scratch = Scratch(documents.sparkSession, "copied-spans")
    texts = keyed(documents).where("doc_id is not null")
    entries = scratch.keep("phrases", texts.mapInArrow(_phrases(window, phrase), _PHRASES))
    shared = (entries.groupBy("phrase").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
              .where("a < b").select("phrase"))
    hits = scratch.keep("hits", entries.join(shared, "phrase"))
    scratch.drop("phrases")

    # one block, the earliest, stands for all that have the same words around a phrase
    blocks = scratch.keep("blocks", hits.groupBy("phrase", "surrounding").agg(F.min("doc_id").alias("block")))
    through = hits.join(blocks, ["phrase", "surrounding"]).where("doc_id > block").select(*KEY, "first", "last")
    unlike = blocks.groupBy("phrase").count().where("count > 1").select("phrase")
    # a block may hold the same words more than once, and each place can be a copy
    places = blocks.join(unlike, "phrase").withColumnRenamed("block", "doc_id")
    boundaries = hits.join(places, ["phrase", "surrounding", "doc_id"]).select(*KEY, "phrase", "first", "last").distinct()
    windows = scratch.keep("windows", with_findings(texts, boundaries, "inner").mapInArrow(
        _single_windows(window), _WINDOWS))
    earliest = (windows.groupBy("phrase", "words").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("b"))
                .where("source < b").drop("b"))
    single = windows.join(earliest, ["phrase", "words"]).where("doc_id > source").select(*KEY, "first", "last")
    spans = scratch.keep("spans", through.union(single))
    scratch.drop("hits", "blocks", "windows")
    return spans


def remove_copied_passages(documents: DataFrame, window: int = 50, phrase: int = PHRASE) -> DataFrame:
    """Each document without the words that windows copied from earlier documents cover.

    Columns: doc_id, n_words, n_removed, kept_sha256 (of the kept words joined by one space), spans (the removed word
    ranges, end exclusive).  Words are runs of characters other than space and control characters 9-13.

    A null text has no words.  Rows without a doc_id have no place in the order: they come back whole and are no
    source.  Repeated rows share an id, so they are not copies of each other.  An empty table gives no rows; other
    columns are ignored.
    """
    found = copied_spans(documents, window, phrase)
    return with_findings(keyed(documents), found).mapInArrow(_keep_rest(window), _KEPT)
