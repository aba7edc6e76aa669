"""Byte-pair encoding and decoding in numpy, many words at a time.

A text is cut into words as byte-level tokenizers do.  The symbols of all words that a task has not met before lie in
one flat array; each round finds every word's lowest-ranked pair by binary search over the sorted pair keys and merges
it in all words at once, so the rounds are as many as the longest word needs, not as there are words.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clientele.llm.hashing import split_texts

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A task forgets its words when it knows so many; only speed depends on it.
KNOWN_WORDS = 200_000
TOKENS_AT_ONCE = 1 << 18


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else the next one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class BytePairs:
    """The vocabulary of a byte-level BPE tokenizer file (``tokenizer.json``)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        before = spec.get("pre_tokenizer") or {}
        if spec["model"]["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space"):
            raise ValueError(f"{path} is no byte-level BPE tokenizer without a prefix space")
        added = spec["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError(f"{path} has added tokens that depend on their surroundings")
        vocab = spec["model"]["vocab"]
        byte_of = {c: b for b, c in enumerate(_byte_characters())}
        self.first_ids = np.array([vocab[c] for c in byte_of], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order, made[order]
        self.special = {t["content"]: t["id"] for t in added}
        pieces = {i: bytes(byte_of[c] for c in t) for t, i in vocab.items()}
        pieces.update({i: t.encode() for t, i in self.special.items()})
        sizes = np.array([len(pieces.get(i, b"")) for i in range(max(pieces) + 1)], np.int64)
        self.offsets = np.r_[0, np.cumsum(sizes)]
        self.bytes = np.frombuffer(b"".join(pieces.get(i, b"") for i in range(len(sizes))), np.uint8)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words, one word after another, and how many each word has."""
        data = [w.encode() for w in words]
        symbols = self.first_ids[np.frombuffer(b"".join(data), np.uint8)]
        word = np.repeat(np.arange(len(data)), [len(d) for d in data])
        done = []
        while len(symbols):
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = (self.keys[at] == pair) & (word[:-1] == word[1:])
            rank = np.where(known, self.ranks[at], len(self.keys))
            rank = np.r_[rank, len(self.keys)]
            begins = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            least = np.minimum.reduceat(rank, begins)
            sizes = np.diff(np.r_[begins, len(word)])
            ready = np.repeat(least == len(self.keys), sizes)
            done.append((word[ready], symbols[ready]))
            chosen = ~ready & (rank == np.repeat(least, sizes))
            hits = np.flatnonzero(chosen)
            # in a run of overlapping pairs (aaaa), every other one merges, from the left
            run = np.maximum.accumulate(np.where(np.r_[True, hits[1:] != hits[:-1] + 1], np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - run) % 2 == 0]
            symbols[hits] = self.made[at[hits]]
            keep = ~ready
            keep[hits + 1] = False
            symbols, word = symbols[keep], word[keep]
        owner = np.concatenate([np.zeros(0, np.int64), *(w for w, _ in done)])
        ids = np.concatenate([np.zeros(0, np.int64), *(i for _, i in done)])[np.argsort(owner, kind="stable")]
        return ids.astype(np.int32), np.bincount(owner, minlength=len(words))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """One string for each stretch of ids; bytes that are no UTF-8 become replacement characters."""
        begin, size = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.r_[0, np.cumsum(size)]
        data = self.bytes[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
        cuts = ends[offsets]
        texts = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                      [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)])
        try:
            texts.validate(full=True)
            return texts
        except pa.ArrowInvalid:
            raw = data.tobytes()
            return pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])], pa.large_string())


def _encode(pairs: BytePairs, column: str, out: str, verified: str | None = None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(WORDS).findall
        special = regex.compile("(" + "|".join(map(regex.escape, sorted(pairs.special, key=len, reverse=True))) + ")")
        known: dict[str, int] = {}
        pool, ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

        def cut(text: str) -> list[str]:
            if pairs.special and special.search(text):
                return [w for part in special.split(text) for w in ([part] if part in pairs.special else find(part))]
            return find(text)

        for batch in batches:
            for some in split_texts(batch.column(column)):
                part = batch.slice(some.first_row, len(some))
                texts = [cut(t.as_py() or "") for t in part.column(column)]
                met = set(chain.from_iterable(texts))
                if not known or len(known) + len(met) > KNOWN_WORDS:
                    known = {t: i for i, t in enumerate(pairs.special)}
                    pool = np.array([*pairs.special.values()], np.int32)
                    ends = np.arange(len(pool) + 1)
                new = [w for w in met if w not in known]
                more, size = pairs.encode_words(new)
                known.update(zip(new, range(len(ends) - 1, len(ends) - 1 + len(new))))
                pool, ends = np.concatenate([pool, more]), np.r_[ends, ends[-1] + np.cumsum(size)]
                counts = [len(words) for words in texts]
                word = np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.int64, sum(counts))
                size = ends[word + 1] - ends[word]
                last = np.r_[0, np.cumsum(size)]
                ids = pool[np.repeat(ends[word] - last[:-1], size) + np.arange(last[-1])]
                offsets = last[np.r_[0, np.cumsum(counts)]]
                columns = {n: part.column(n) for n in part.schema.names if n not in (out, verified)}
                columns[out] = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
                if verified:
                    columns[verified] = pc.equal(pairs.decode(ids, offsets), part.column(column).cast(
                        pa.large_string()).fill_null(""))
                yield pa.record_batch(list(columns.values()), list(columns))
    return run


def _decode(pairs: BytePairs, column: str, out: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array(batch.column(column).value_lengths().fill_null(0), np.int64)
            ends, row = np.r_[0, np.cumsum(sizes)], 0
            while row < len(sizes):
                end = max(row + 1, int(np.searchsorted(ends, ends[row] + TOKENS_AT_ONCE, "right")) - 1)
                part = batch.slice(row, end - row)
                flat = part.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                texts = pairs.decode(flat, ends[row : end + 1] - ends[row]).cast(pa.string())
                names = [n for n in batch.schema.names if n != out]
                yield pa.record_batch([*(part.column(n) for n in names), texts], [*names, out])
                row = end
    return run


def _with_column(rows: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*(f for f in rows.schema if f.name != name), T.StructField(name, kind)])


def encode(documents: DataFrame, tokenizer: str, column: str = "text", out: str = "token_ids",
           verified: str | None = None) -> DataFrame:
    """The rows with the token ids of a text column, and on request a column saying whether they decode to the text.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json``, read once by the driver.  Added tokens written in
    a text become their ids; none are added around it.  A null or empty text has no tokens.  A column that already has
    the name ``out`` is replaced; all other columns stay, rows are neither merged nor reordered.
    """
    schema = _with_column(documents, out, T.ArrayType(T.IntegerType()))
    if verified:
        schema = T.StructType([*(f for f in schema if f.name != verified), T.StructField(verified, T.BooleanType())])
    return documents.mapInArrow(_encode(BytePairs(tokenizer), column, out, verified), schema)


def decode(rows: DataFrame, tokenizer: str, column: str = "token_ids", out: str = "decoded") -> DataFrame:
    """The rows with the text that a column of token ids stands for; null ids give an empty text."""
    return rows.mapInArrow(_decode(BytePairs(tokenizer), column, out), _with_column(rows, out, T.StringType()))
