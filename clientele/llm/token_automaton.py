"""Counting the tokens of texts by finite-state machines compiled from a byte-level BPE vocabulary, without encoding.

Two machines run one after the other:

* The splitter cuts a text into words.  It has nine states, so a stretch of text is a map from the state before it to
  the state after it.  The maps of all stretches are computed side by side and composed by a parallel prefix scan;
  then every stretch knows its first state and all of them are cut at once.
* The word counter reads bytes, and each of its transitions carries how many tokens it adds (or takes back, when tokens
  merge).  A sequence of tokens is what BPE produces exactly if each two neighbours are, so the last token of a prefix
  follows from the last tokens at the few places where a token may still be open.  Those places are the state.  Only
  transitions that texts need are compiled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clientele.llm.byte_pair import BytePairs
from clientele.llm.hashing import Texts, split_texts

STRETCH = 64
#: A task forgets its compiled transitions and counted words when it has so many; only speed depends on it.
KNOWN_MOVES, KNOWN_WORDS = 2_000_000, 500_000

# What the splitter reads.  The last white space before a word joins it if it is a blank, and else stands alone.
LETTER, NUMBER, OTHER, JOINS, ALONE, BLANK, SHORT_SUFFIX, LONG_SUFFIX, SPECIAL, IN_SPECIAL, SYMBOLS = range(11)
# Its states: inside a run of one kind, after a joining blank, at a word's end, or one or two letters before it.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, JOINING, IN_BLANKS, ENDED, ONE_LEFT, TWO_LEFT, OPEN_SPECIAL, STATES = range(10)


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """The next state, and whether a word begins, by state + symbol.  A state is written as the place of its first symbol.

    The second half of the symbols are those at the start of a text: a word begins there in any state.
    """
    begin = [IN_LETTERS, IN_NUMBERS, IN_OTHERS, JOINING, ENDED, IN_BLANKS, ONE_LEFT, TWO_LEFT, OPEN_SPECIAL, OPEN_SPECIAL]
    after = np.tile(np.array(begin + begin, np.uint8), (STATES, 1))
    begins = np.ones_like(after, bool)
    others = [(s, IN_OTHERS) for s in (OTHER, SHORT_SUFFIX, LONG_SUFFIX)]
    goes_on = {IN_LETTERS: [(LETTER, IN_LETTERS)], IN_NUMBERS: [(NUMBER, IN_NUMBERS)], IN_OTHERS: others,
               JOINING: [(LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), *others], IN_BLANKS: [(BLANK, IN_BLANKS)],
               ONE_LEFT: [(LETTER, ENDED)], TWO_LEFT: [(LETTER, ONE_LEFT)], OPEN_SPECIAL: [(IN_SPECIAL, OPEN_SPECIAL)]}
    for state, moves in goes_on.items():
        for symbol, following in moves:
            after[state, symbol], begins[state, symbol] = following, False
    return after.ravel() * np.int64(2 * SYMBOLS), begins.ravel()


def _kinds() -> np.ndarray:
    """LETTER, NUMBER, BLANK or OTHER for each code point."""
    points = np.r_[0:0xD800, 0xE000:0x110000]
    every = points.astype("<u4").tobytes().decode("utf-32-le")
    kinds = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\s+")):
        for run in regex.finditer(pattern, every):
            kinds[points[run.start() : run.end()]] = kind
    return kinds


class Splitter:
    """Cuts texts into the words that byte-level BPE merges within."""

    def __init__(self, special: list[str]):
        self.after, self.begins = _splitter()
        self.kinds = _kinds()
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def _symbols(self, text: str, starts: np.ndarray) -> np.ndarray:
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        symbols = self.kinds[points]
        first = np.zeros(len(points) + 4, bool)
        first[starts] = True
        marked = np.zeros(len(points), np.uint8)
        if self.special and self.special.search(text):
            for a, b in zip(starts, starts[1:]):
                for found in self.special.finditer(text[a:b]):
                    marked[a + found.start() : a + found.end()] = IN_SPECIAL
                    marked[a + found.start()] = SPECIAL
        ends = first[1 : len(points) + 1].copy()
        ends[:-1] |= marked[1:] == SPECIAL
        ends[-1:] = True
        blank = symbols == BLANK
        last = blank & ~ends
        last[:-1] &= ~blank[1:]
        symbols[last] = np.where(points[last] == 32, JOINS, ALONE)
        at = np.flatnonzero((points == ord("'")) & ~ends)
        following = np.r_[points, np.zeros(2, np.uint32)]
        one, two = following[at + 1], following[at + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = (np.isin(one, [ord("r"), ord("v")]) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
        long &= ~np.r_[ends, True][at + 1]
        symbols[at[short]], symbols[at[long]] = SHORT_SUFFIX, LONG_SUFFIX
        symbols = np.where(marked > 0, marked, symbols)
        symbols[first[: len(points)]] += SYMBOLS
        return symbols

    def word_starts(self, texts: Texts) -> np.ndarray:
        """The byte at which each word begins."""
        if not len(texts.data):
            return np.zeros(0, np.int64)
        at = np.flatnonzero((texts.data & 0xC0) != 0x80)
        symbols = self._symbols(texts.data.tobytes().decode(), np.searchsorted(at, texts.starts))
        columns = np.zeros(-(-len(symbols) // STRETCH) * STRETCH, np.uint8)
        columns[: len(symbols)] = symbols
        columns = np.ascontiguousarray(columns.reshape(-1, STRETCH).T)
        maps = np.tile(np.arange(STATES)[:, None] * (2 * SYMBOLS), (1, columns.shape[1]))
        for column in columns:
            maps = self.after.take(maps + column)
        maps, reach = maps.T // (2 * SYMBOLS), 1
        while reach < len(maps):
            maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], 1)
            reach *= 2
        state = np.r_[0, maps[:-1, 0]] * (2 * SYMBOLS)
        begins = np.zeros(columns.shape, bool)
        for column, begin in zip(columns, begins):
            move = state + column
            self.begins.take(move, out=begin)
            state = self.after.take(move)
        return at[begins.T.ravel()[: len(symbols)]]


class WordCounter:
    """Numbers of tokens of words; its transitions are compiled when a word first needs them."""

    def __init__(self, pairs: BytePairs):
        left, right = (pairs.keys >> 32).tolist(), (pairs.keys & 0xFFFFFFFF).tolist()
        self.rank = dict(zip(pairs.keys.tolist(), pairs.ranks.tolist()))
        self.parts = {made: (a, b, r) for made, a, b, r in zip(pairs.made.tolist(), left, right, pairs.ranks.tolist())}
        if len(self.parts) < len(pairs.made) or any(
                self.parts.get(p, (0, 0, -1))[2] > r for a, b, r in self.parts.values() for p in (a, b)):
            raise ValueError("the vocabulary makes a token in two ways, or before its parts")
        self.special = {s.encode(): 1 for s in pairs.special}
        self.trie: dict[int, int] = {}
        self.token = [-1]
        self.open = [False]
        for token in [*pairs.first_ids.tolist(), *self.parts]:
            node = 0
            for byte in pairs.bytes[pairs.offsets[token] : pairs.offsets[token + 1]].tolist():
                self.open[node] = True
                node = self.trie.setdefault(node << 8 | byte, len(self.token))
                if node == len(self.token):
                    self.token.append(-1)
                    self.open.append(False)
            self.token[node] = token
        self._forget()

    def _forget(self) -> None:
        self.states = [((0, -1, 0),)]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, int]] = {}
        self.words = dict(self.special)
        self.neighbours: dict[tuple[int, int], bool] = {}

    def _stay_apart(self, a: int, b: int) -> bool:
        """Whether BPE leaves tokens a and b as they are where their bytes meet.

        Goes back in time from the finished tokens: the symbols at the border merge with each other if that comes
        before either of them merges into its own token.  Of equal merges, the left one comes first.
        """
        never = len(self.rank)
        a_ends = b_ends = never
        while True:
            crossing = self.rank.get(a << 32 | b, never)
            if crossing < a_ends and crossing <= b_ends and crossing < never:
                return False
            of_a, of_b = self.parts.get(a), self.parts.get(b)
            if of_a is None and of_b is None:
                return True
            if of_b is None or (of_a is not None and of_a[2] > of_b[2]):
                a, a_ends = of_a[1], of_a[2]
            else:
                b, b_ends = of_b[0], of_b[2]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition from a state by a byte: the next state and the tokens it adds.

        A state lists the places where a token may still be open: the bytes since then (as a trie node), the token that
        ends there, and how many tokens there were, counted from now.
        """
        going_on, last, added = [], -1, 0
        for node, before, count in self.states[state]:
            node = self.trie.get(node << 8 | byte)
            if node is None:
                continue
            token = self.token[node]
            if last < 0 and token >= 0:
                if before >= 0 and (apart := self.neighbours.get((before, token))) is None:
                    apart = self.neighbours[before, token] = self._stay_apart(before, token)
                if before < 0 or apart:
                    last, added = token, count + 1
            if self.open[node]:
                going_on.append((node, before, count))
        following = (*((node, before, count - added) for node, before, count in going_on), (0, last, 0))
        number = self.numbers.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
        move = self.moves[state << 8 | byte] = number, added
        return move

    def count(self, word: bytes) -> int:
        if (tokens := self.words.get(word)) is not None:
            return tokens
        if len(self.moves) > KNOWN_MOVES or len(self.words) > KNOWN_WORDS:
            self._forget()
        moves, state, tokens = self.moves, 0, 0
        for byte in word:
            state, added = moves.get(state << 8 | byte) or self._compile(state, byte)
            tokens += added
        self.words[word] = tokens
        return tokens


def _count(splitter: Splitter, counter: WordCounter, column: str, out: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.zeros(0, np.int64)]
            for texts in split_texts(batch.column(column)):
                starts = splitter.word_starts(texts)
                words = pa.Array.from_buffers(pa.large_binary(), len(starts), [
                    None, pa.py_buffer(np.r_[starts, len(texts.data)].astype(np.int64)), pa.py_buffer(texts.data)])
                words = words.dictionary_encode()
                each = np.array([counter.count(w) for w in words.dictionary.to_pylist()], np.int64)
                sums = np.r_[0, np.cumsum(each[words.indices.to_numpy()])]
                counts.append(np.diff(sums[np.searchsorted(starts, texts.starts)]))
            columns = {n: batch.column(n) for n in batch.schema.names if n not in (column, out)}
            columns[out] = pa.array(np.concatenate(counts))
            yield pa.record_batch(list(columns.values()), list(columns))
    return run


def count_tokens(documents: DataFrame, tokenizer: str, column: str = "text", out: str = "n_tokens") -> DataFrame:
    """The rows with the number of tokens of a text column, in place of that column.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json``, read once by the driver.  Added tokens written in
    a text count as one; none are added around it.  A null or empty text has none.  Any other column named ``out`` is
    replaced; all other columns stay, and so do repeated rows.
    """
    pairs = BytePairs(tokenizer)
    schema = T.StructType([*(f for f in documents.schema if f.name not in (column, out)), T.StructField(out, T.LongType())])
    return documents.mapInArrow(_count(Splitter(list(pairs.special)), WordCounter(pairs), column, out), schema)
