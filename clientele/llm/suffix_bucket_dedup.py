"""Byte strings that occur twice, found by refining buckets of suffixes.

Sorting all suffixes of a corpus far enough to see which share their first ``length`` bytes is done by bucket-pointer
refinement: suffixes are first put in buckets by their first ``GRAM`` bytes; a bucket is then refined by the bucket
identifiers at later offsets, since two suffixes agree on 2d bytes if they share the depth-d buckets at offsets 0 and
d.  Identifiers of one depth are reused for the next, so few steps reach any length.

Identifiers are hashes, so each task names the buckets of its own texts.  Across tasks only suffixes that may still be
equal are compared, in three rounds, coarse to fine:

1. Runs of neighbouring suffixes that share an anchor (the gram with the smallest hash in their first ``length``
   bytes) are one row, in the bucket of that gram.  Buckets of one row are finished.  Rows with equal identifiers at
   their first and last suffix are equal throughout and finished too; one of them stays to be compared with the rest.
2. What is left is cut into steps of ``STEP`` suffixes, in the bucket of the bytes that these have in common.  Again
   single rows are unique and rows with equal ends are repeats.
3. Only steps in which an agreement begins or ends reach the last round, which compares suffixes one by one.

Rounds count and join rows by bucket and gather none, so a string in a third of all documents is no bottleneck.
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

GRAM = 50
STEP = 16
_RUNS = "bucket long, ends long, doc_id long, text_key long, anchor int, first int, last int"
_STEPS = "bucket long, ends long, doc_id long, text_key long, first int, last int, repeated boolean"
_SUFFIXES = "suffix long, doc_id long, text_key long, first int, repeated boolean"
_KEPT = ("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
         "spans array<struct<start:int,end:int>>")
_KEPT_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(),
               pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return hashing.mix(a * np.uint64(hashing.BASE) + b)


def deepen(ids: np.ndarray, depth: int, target: int) -> np.ndarray:
    """Bucket identifiers at ``target`` bytes from those at ``depth``: each step pairs an offset with a later one."""
    while depth < target:
        later = min(depth, target - depth)
        ids = _pair(ids[:-later], ids[later:]) if len(ids) > later else ids[:0]
        depth += later
    return ids


def _runs(length: int, gram: int):
    """Round 1: runs of suffixes with a common anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = hashing.Powers()
        for batch in batches:
            ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for texts in hashing.split_texts(batch.column(2)):
                grams = hashing.Stretches(hashing.BYTES[texts.data], powers).every(gram)
                at, first, last = hashing.anchored_ranges(grams, texts.starts, length, gram)
                deep = deepen(grams, gram, length)
                ends = _pair(_pair(deep[first], deep[last]), ((at - first) * length + last - first).astype(np.uint64))
                text = np.searchsorted(texts.starts, first, "right") - 1
                row, origin = text + texts.first_row, texts.starts[text]
                yield pa.record_batch(
                    [hashing.signed(grams[at]), hashing.signed(ends), pa.array(ids[row]), pa.array(keys[row]),
                     *(pa.array((x - origin).astype(np.int32)) for x in (at, first, last))],
                    ["bucket", "ends", "doc_id", "text_key", "anchor", "first", "last"])
    return run


def _steps(length: int, gram: int, step: int):
    """Round 2: the same runs cut into steps whose borders lie at fixed distances from the anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = hashing.Powers()
        for batch in batches:
            found = batch.column(3)
            owner = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
            anchor, first, last, repeated = (found.flatten().field(i).to_numpy(zero_copy_only=False)
                                             for i in range(4))
            for texts in hashing.split_texts(batch.column(2)):
                here = np.flatnonzero((owner >= texts.first_row) & (owner < texts.first_row + len(texts)))
                if not len(here):
                    continue
                grams = hashing.Stretches(hashing.BYTES[texts.data], powers).every(gram)
                common, deep = deepen(grams, gram, length - step + 1), deepen(grams, gram, length)
                low, high = (anchor[here] - last[here]) // step, (anchor[here] - first[here]) // step
                count = high - low + 1
                which = np.repeat(here, count)
                number = np.repeat(low, count) + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
                nearest = anchor[which] - number * step
                a = np.maximum(nearest - step + 1, first[which]).astype(np.int64)
                b = np.minimum(nearest, last[which]).astype(np.int64)
                origin = texts.starts[owner[which] - texts.first_row]
                sizes = b - a + 1
                yield pa.record_batch(
                    [hashing.signed(common[nearest + origin]),
                     hashing.signed(_pair(_pair(deep[a + origin], deep[b + origin]), sizes.astype(np.uint64))),
                     batch.column(0).take(pa.array(owner[which])), batch.column(1).take(pa.array(owner[which])),
                     pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(repeated[which])],
                    ["bucket", "ends", "doc_id", "text_key", "first", "last", "repeated"])
    return run


def _suffixes(length: int, gram: int):
    """Round 3: each suffix of the steps that are left."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = hashing.Powers()
        for batch in batches:
            found = batch.column(3)
            owner = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
            first, last, repeated = (found.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
            for texts in hashing.split_texts(batch.column(2)):
                here = np.flatnonzero((owner >= texts.first_row) & (owner < texts.first_row + len(texts)))
                if not len(here):
                    continue
                deep = deepen(hashing.Stretches(hashing.BYTES[texts.data], powers).every(gram), gram, length)
                count = last[here] - first[here] + 1
                which = np.repeat(here, count)
                place = first[which] + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
                row = pa.array(owner[which])
                yield pa.record_batch(
                    [hashing.signed(deep[place + texts.starts[owner[which] - texts.first_row]]), batch.column(0).take(row),
                     batch.column(1).take(row), pa.array(place.astype(np.int32)), pa.array(repeated[which])],
                    ["suffix", "doc_id", "text_key", "first", "repeated"])
    return run


def _keep_rest(length: int):
    """Take the bytes of each document's repeated strings out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
                data = text.as_buffer() if text.is_valid else b""
                size, removed, spans, at = len(memoryview(data)), 0, [], 0
                rest, digest = memoryview(data), hashlib.sha256()
                if found.is_valid:
                    ranges = found.values
                    a, b = hashing.merge_spans(ranges.field(0).to_numpy(), ranges.field(1).to_numpy() + length)
                    spans = [{"start": x, "end": y} for x, y in zip(a.tolist(), b.tolist())]
                for span in spans:
                    digest.update(rest[at : span["start"]])
                    at = span["end"]
                    removed += at - span["start"]
                digest.update(rest[at:])
                rows.append((doc_id, size, removed, len(spans), digest.hexdigest(), spans))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _KEPT_TYPES)],
                                  ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])
    return run


def repeated_strings(documents: DataFrame, length: int = 400, gram: int = GRAM, step: int = STEP) -> DataFrame:
    """Ranges of places where a string of ``length`` bytes starts that also starts elsewhere.

    Columns: doc_id, text_key, first, last.  Strings never cross documents; the other place may lie in the same one.
    """
    scratch = Scratch(documents.sparkSession, "repeated-strings")
    texts = keyed(documents).where("doc_id is not null")
    runs = scratch.keep("runs", texts.mapInArrow(_runs(length, gram), _RUNS))
    # keys to join with are written first, so that the join can split a bucket that holds many rows
    shared = scratch.keep("shared", runs.groupBy("bucket").count().where("count > 1").select("bucket"))
    hits = scratch.keep("hits", runs.join(shared, "bucket"))
    scratch.drop("runs")
    kinds = scratch.keep("kinds", hits.groupBy("bucket", "ends").agg(
        F.min(F.struct(*KEY, "anchor", "first", "last")).alias("one"), (F.count("*") > 1).alias("repeated")))
    equal = hits.join(kinds.where("repeated").select("bucket", "ends"), ["bucket", "ends"]).select(
        *KEY, "first", "last")
    mixed = scratch.keep("mixed", kinds.groupBy("bucket").count().where("count > 1").select("bucket"))
    left = kinds.join(mixed, "bucket").select("one.doc_id", "one.text_key", "one.anchor", "one.first", "one.last",
                                              "repeated")

    steps = scratch.keep("steps", with_findings(texts, left, "inner").mapInArrow(
        _steps(length, gram, step), _STEPS))
    buckets = scratch.keep("buckets", steps.groupBy("bucket").agg(F.count("*").alias("n"), (
        F.min("ends") != F.max("ends")).alias("mixed")).where("n > 1").drop("n"))
    open_steps = scratch.keep("open-steps", steps.join(buckets, "bucket"))
    scratch.drop("steps")
    repeats = open_steps.groupBy("bucket", "ends").count().where("count > 1").select("bucket", "ends")
    equal_steps = open_steps.where("not repeated").join(repeats, ["bucket", "ends"]).select(*KEY, "first", "last")

    single = scratch.keep("suffixes", with_findings(texts, open_steps.where("mixed").select(
        *KEY, "first", "last", "repeated"), "inner").mapInArrow(_suffixes(length, gram), _SUFFIXES))
    twice = scratch.keep("twice", single.groupBy("suffix").count().where("count > 1").select("suffix"))
    last = single.where("not repeated").join(twice, "suffix").select(*KEY, "first", F.col("first").alias("last"))
    spans = scratch.keep("spans", equal.union(equal_steps).union(last))
    scratch.drop("hits", "kinds", "open-steps", "suffixes")
    return spans


def remove_repeated_strings(documents: DataFrame, length: int = 400, gram: int = GRAM, step: int = STEP) -> DataFrame:
    """Each document without the bytes that a repeated string of ``length`` bytes covers.

    Columns: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 (of the remaining bytes), spans
    (the removed byte ranges, end exclusive).  Texts are taken as UTF-8.

    Every copy goes, the first too.  Repeated rows are copies of each other, so their shared strings go.  A null text
    is empty.  Rows without a doc_id come back whole and are not compared.  An empty table gives no rows; other
    columns are ignored.
    """
    found = repeated_strings(documents, length, gram, step)
    return with_findings(keyed(documents), found).mapInArrow(_keep_rest(length), _KEPT)
