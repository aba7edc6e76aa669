"""Hashes of any stretch of a text, for many texts at once.

Texts of an Arrow batch lie one after another in one byte array.  A polynomial
over all of it is summed once; the hash of any stretch is then a difference of
two sums, scaled back to the stretch's start.  All arithmetic is modulo 2**64
on numpy arrays, so the cost per byte is a few array passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 20
#: A random number for each byte value; LOWER gives A-Z the numbers of a-z.
BYTES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = BYTES.copy()
LOWER[65:91] = BYTES[97:123]
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
#: Everything in ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signed(x: np.ndarray) -> pa.Array:
    """64-bit hashes as Spark's long."""
    return pa.array(x.view(np.int64))


class Powers:
    """Powers of BASE and of its inverse, grown when a longer array comes."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            for name, factor in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))


class Stretches:
    """Hashes of stretches [start, end) of a sequence of 64-bit numbers."""

    def __init__(self, values: np.ndarray, powers: Powers):
        powers.reach(len(values) + 1)
        self._down = powers.down
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers.up[: len(values)], out=self._sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = (end - start).astype(np.uint64)
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + length * np.uint64(0xD6E8FEB86659FD93))

    def every(self, length: int) -> np.ndarray:
        """The hash of each stretch of one length, by its start."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length : length + n] - self._sums[:n]) * self._down[:n]
                   + np.uint64(length * 0xD6E8FEB86659FD93 % 2**64))


class Texts:
    """Whole texts laid out one after another: bytes, and where each text starts."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, first_row: int):
        self.data, self.starts, self.first_row = data, starts, first_row

    def __len__(self) -> int:
        return len(self.starts) - 1


class Words:
    """Words of some texts: maximal runs of bytes other than gaps, by default space and 9-13.

    ``of_text[i]`` is the index of text i's first word, with one more entry at the end.
    """

    def __init__(self, texts: Texts, powers: Powers, numbers: np.ndarray = BYTES, gaps: np.ndarray = SPACE):
        solid = ~gaps[texts.data]
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        edges = texts.starts[1:-1]
        edges = edges[(edges > 0) & (edges < len(solid))]
        begins[edges] = solid[edges]
        ends[edges - 1] = solid[edges - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.of_text = np.searchsorted(self.start, texts.starts)
        self.hash = Stretches(numbers[texts.data], powers).hash(self.start, self.end)


def split_texts(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Whole texts in chunks of about ``chunk_bytes``; a longer text is a chunk of its own.  Null counts as empty."""
    if not len(column):
        return
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        yield Texts(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], row)
        row = end


def grouped(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal ids (below ``size``) together, and where each group starts in it."""
    order = np.argsort(ids.astype(np.uint16) if size <= 1 << 16 else ids, kind="stable")
    ids = ids[order]
    return order, np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]][: len(ids)])


class Lookup:
    """Places of hashes in a sorted array of distinct ones, by way of a table over their first 18 bits."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.r_[hashes, np.uint64(0)]
        self.first = np.searchsorted(hashes, np.arange(1 << 18, dtype=np.uint64) << np.uint64(46)).astype(np.int32)
        sizes = np.diff(np.r_[self.first, len(hashes)])
        self.most = int(sizes.max())

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are known, and their places."""
        at = self.first[hashes >> np.uint64(46)]
        met = self.hashes[at] == hashes
        for _ in range(1, self.most):
            rest = np.flatnonzero(~met & (self.hashes[at] < hashes) & (at < len(self.hashes) - 1))
            at[rest] += 1
            met[rest] = self.hashes[at[rest]] == hashes[rest]
        met &= at < len(self.hashes) - 1
        return met, at


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each ``width`` neighbouring values is, the first of equals, by the window's start.

    Values lose their low bits to the position, so hashes count as equal if their high 40 bits are.
    """
    n = len(values)
    if n < width:
        return np.zeros(0, np.int64)
    bits = np.uint64(max(24, int(n).bit_length()))
    keys = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    keys[:n] = (values >> bits << bits) | np.arange(n, dtype=np.uint64)
    blocks = keys.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(right[: n - width + 1], left[width - 1 : n])
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def anchored_ranges(hashes: np.ndarray, starts: np.ndarray, window: int, phrase: int):
    """Cut the windows of each text into ranges that share an anchor.

    A window's anchor is the phrase in it with the smallest hash, so equal windows have equal anchors at equal
    places.  Returns for each range the anchor's place and the starts of its first and last window.
    """
    anchor = window_minimum(hashes, window - phrase + 1)
    room = np.repeat(starts[1:], np.diff(starts))[: len(anchor)]
    whole = np.flatnonzero(np.arange(len(anchor)) + window <= room)
    if not len(whole):
        return whole, whole, whole
    at = anchor[whole]
    new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (whole[1:] != whole[:-1] + 1)])
    return at[new], whole[new], whole[np.r_[new[1:], len(whole)] - 1]


def merge_spans(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching [first, end) ranges as maximal ones."""
    order = np.argsort(first, kind="stable")
    first, end = first[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.r_[True, first[1:] > end[:-1]])
    return first[new], end[np.r_[new[1:], len(first)] - 1]
