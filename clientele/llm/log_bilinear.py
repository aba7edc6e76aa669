"""Scores of texts under a log-bilinear neural language model.

The model predicts a word's vector from those of the two words before it: the context vectors, each turned by a matrix
for its position, are added, and a word's score is the product of that sum with the word's own vector, plus a bias.
It is trained by noise-contrastive estimation: telling the words of the corpus from words drawn by frequency, so no
sum over the vocabulary is needed while it learns.  Each task trains on all texts that it holds, from one start; the
parameters are averaged by the number of tokens.

For scoring, the sums over the vocabulary are computed after all, once for every pair of context words, as batched
matrix products.  A token's normalised log-probability is then three table look-ups.

The network has ``VOCABULARY`` places.  The most frequent words have one each; the other words that were met twice or
more share ``CLASSES`` places with words that stand in like surroundings (see ``word_classes``), and are told apart
within their place by their counts.  So the words that the network knows grow with the corpus, its tables do not.

Counts cover every token of every training text.  The ``COMMON`` most frequent ones are sent to all tasks; the others,
none of which is frequent, are looked up by a join and share the place of new words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm import hashing, sums
from clientele.llm.scratch import Scratch
from clientele.llm.word_classes import word_classes

OWN = 1024
CLASSES = 512
VOCABULARY = OWN + CLASSES
COMMON = 1 << 20
DIMENSIONS = 24
NOISE = 32
MINIBATCH = 16384
RATE = 0.1
#: Added to every count, as if one unseen word had been met a tenth of a time.
SMOOTHING = 0.1
RARE, END = 0, 1
END_TOKEN = np.uint64(0x5851F42D4C957F2D)
_SHAPES = [(VOCABULARY, DIMENSIONS), (DIMENSIONS, DIMENSIONS), (DIMENSIONS, DIMENSIONS), (VOCABULARY, DIMENSIONS),
           (VOCABULARY, 1)]


@dataclass
class TokenTable:
    """The most frequent tokens: sorted hashes, their counts, and their places in the network's vocabulary."""

    tokens: np.ndarray
    counts: np.ndarray
    places: np.ndarray

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and place of each token; count -1 if it is not in the table."""
        if not len(self.tokens):
            return np.full(len(tokens), -1), np.where(tokens == END_TOKEN, END, RARE)
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        met = self.tokens[at] == tokens
        return np.where(met, self.counts[at], -1), np.where(met, self.places[at], np.where(tokens == END_TOKEN, END,
                                                                                           RARE))


@dataclass
class LanguageModel:
    """A fitted model: token counts (a table on shared storage) and the network's look-up tables."""

    counts: DataFrame
    table: TokenTable
    tokens: int
    distinct: int
    mass: np.ndarray
    first: np.ndarray
    second: np.ndarray
    norm: np.ndarray


def _tokens(texts: hashing.Texts, powers: hashing.Powers) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of some texts, each text followed by an end, and where each text starts."""
    words = hashing.Words(texts, powers, hashing.LOWER)
    starts = words.of_text + np.arange(len(texts) + 1)
    tokens = np.full(starts[-1], END_TOKEN)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.of_text))
    tokens[np.arange(len(owner)) + owner] = words.hash
    return tokens, starts


def _before(places: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the two tokens before each one; before a text stand ends."""
    last, second = np.r_[END, places[:-1]], np.r_[END, END, places[:-2]][: len(places)]
    last[starts[:-1]] = END
    second[starts[:-1]] = END
    second[np.minimum(starts[:-1] + 1, len(places) - 1)] = END
    return last, second


def _neighbours(table: TokenTable):
    """For some texts: where their tokens stand in the table (-1: nowhere), and the places before and after each."""
    def run(texts: hashing.Texts, powers: hashing.Powers) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        tokens, starts = _tokens(texts, powers)
        at = np.minimum(np.searchsorted(table.tokens, tokens), len(table.tokens) - 1)
        at = np.where(table.tokens[at] == tokens, at, -1)
        places = np.where(at >= 0, table.places[at], RARE)
        return at, places, _before(places, starts)[0], np.r_[places[1:], END]
    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    powers = hashing.Powers()
    for batch in batches:
        met = np.sort(np.concatenate([np.zeros(0, np.uint64),
                                      *(_tokens(t, powers)[0] for t in hashing.split_texts(batch.column(0)))]))
        new = np.flatnonzero(np.r_[True, met[1:] != met[:-1]]) if len(met) else np.zeros(0, np.int64)
        yield pa.record_batch([hashing.signed(met[new]), pa.array(np.diff(np.r_[new, len(met)]))], ["token", "n"])


def _start(share: np.ndarray) -> list[np.ndarray]:
    """Parameters before training: the biases alone already give each token its share."""
    random = np.random.default_rng(11)
    context, turn_last, turn_second, word, bias = (random.normal(0, 0.1, s).astype(np.float32) for s in _SHAPES)
    return [context, turn_last + np.eye(DIMENSIONS, dtype=np.float32), turn_second, word,
            np.log(share)[:, None].astype(np.float32)]


def _scatter(size: int, at: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sums of the rows that belong to one place."""
    return np.stack([np.bincount(at, column, size) for column in np.ascontiguousarray(rows.T)], axis=1).astype(np.float32)


def _learn(parameters: list[np.ndarray], seen: list[np.ndarray], share: np.ndarray, tokens, noise: np.ndarray) -> None:
    """One step of noise-contrastive estimation with adaptive rates; the noise words serve the whole minibatch.

    Rows are summed for each place before they are multiplied: there are far fewer places than tokens.
    """
    context, turn_last, turn_second, word, bias = parameters
    target, last, second = tokens
    wanted = (context @ turn_last)[last] + (context @ turn_second)[second]
    expected = np.log(len(noise) * share).astype(np.float32)
    meant = word[target]
    true = 1 / (1 + np.exp(np.einsum("ij,ij->i", wanted, meant) + (bias[:, 0] - expected)[target]))
    false = -1 / (1 + np.exp((expected - bias[:, 0])[noise] - wanted @ word[noise].T))
    meant *= true[:, None]
    back = meant + false @ word[noise]
    by_last, by_second = _scatter(VOCABULARY, last, back), _scatter(VOCABULARY, second, back)
    wanted_false = false.T @ wanted
    wanted *= true[:, None]
    by_word, by_bias = _scatter(VOCABULARY, target, wanted), _scatter(VOCABULARY, target, true[:, None])
    np.add.at(by_word, noise, wanted_false)
    np.add.at(by_bias, noise, false.sum(axis=0)[:, None])
    steps = [by_last @ turn_last.T + by_second @ turn_second.T, context.T @ by_last, context.T @ by_second, by_word, by_bias]
    for value, total, step in zip(parameters, seen, steps):
        step = step / len(target)
        total += step * step
        value += (RATE * step / np.sqrt(total + 1e-8)).astype(np.float32)


def _train(table: TokenTable, share: np.ndarray):
    """Train on all texts of a task; the parameters come back weighted by the task's tokens, and their number last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, random = hashing.Powers(), np.random.default_rng(5)
        parameters = _start(share)
        seen = [np.zeros(s) for s in _SHAPES]
        total = 0
        for batch in batches:
            for texts in hashing.split_texts(batch.column(0)):
                tokens, starts = _tokens(texts, powers)
                places = table.find(tokens)[1]
                rows = np.stack([places, *_before(places, starts)])
                noise = random.choice(VOCABULARY, (-(-len(tokens) // MINIBATCH), NOISE), p=share)
                for i, words in enumerate(noise):
                    _learn(parameters, seen, share, rows[:, i * MINIBATCH : (i + 1) * MINIBATCH], words)
                total += len(tokens)
        if total:
            yield sums.part(np.r_[np.concatenate([p.ravel() for p in parameters]) * float(total), total])
    return run


def _norms(first: np.ndarray, second: np.ndarray):
    """For some last words: the log of the sum over the vocabulary, for every word before them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last = batch.column(0).to_numpy()
            rows = [r.tobytes() for r in np.log(np.exp(first[last]) @ np.exp(second).T).astype(np.float32)]
            yield pa.record_batch([pa.array(last), pa.array(rows, pa.binary())], ["last", "norm"])
    return run


def fit(texts: DataFrame, scratch: Scratch) -> LanguageModel:
    """Fit the model to all texts (one string column); null counts as empty."""
    spark = texts.sparkSession
    counts = scratch.keep("token-counts", texts.mapInArrow(_count, "token long, n long").groupBy("token").agg(
        F.sum("n").alias("n")))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "token").limit(COMMON).toArrow()
    token, n = (np.array(top.column(i).to_numpy()) for i in (0, 1))
    token = token.view(np.uint64)
    place = np.zeros(len(token), np.int32)
    words = np.flatnonzero(token != END_TOKEN)[: OWN - 2]
    place[words], place[token == END_TOKEN] = np.arange(len(words)) + 2, END
    order = np.argsort(token)
    table = TokenTable(token[order], n[order], place[order])
    classes = word_classes(texts, _neighbours(table), np.where(table.places == RARE, table.counts, 0), OWN, CLASSES, scratch)
    table.places = np.where(classes >= 0, OWN + classes, table.places).astype(np.int32)
    share, words = np.bincount(table.places, table.counts, VOCABULARY), np.bincount(table.places, minlength=VOCABULARY)
    share[RARE] = total - share[END:].sum()
    words[RARE] = distinct - words[END:].sum() + 1
    mass = share + SMOOTHING * words
    share = (share + SMOOTHING) / (share + SMOOTHING).sum()

    flat = sums.total(texts.mapInArrow(_train(table, share), sums.PARTS))
    parameters = _start(share)
    if len(flat):
        cuts = np.cumsum([a * b for a, b in _SHAPES])[:-1]
        parameters = [p.reshape(s) for p, s in zip(np.split(flat[:-1] / flat[-1], cuts), _SHAPES)]
    context, turn_last, turn_second, word, bias = parameters
    first = (context @ turn_last @ word.T).astype(np.float32)
    second = (context @ turn_second @ word.T + bias.T).astype(np.float32)
    norms = spark.range(0, VOCABULARY, 1, 16).mapInArrow(_norms(first, second), "last long, norm binary").collect()
    norm = np.stack([np.frombuffer(r["norm"], np.float32) for r in sorted(norms, key=lambda r: r["last"])])
    return LanguageModel(counts, table, total, distinct, mass, first, second, norm)


def _score(model_table: TokenTable, mass: np.ndarray, first: np.ndarray, second: np.ndarray, norm: np.ndarray):
    """Each text's tokens, the log10 of their counts as far as the table has them, the log10 probability of their places
    for each count there, and the tokens that the table lacks."""
    within = np.log10(np.maximum(mass, SMOOTHING))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, row = hashing.Powers(), TaskContext.get().partitionId() << 33
        for batch in batches:
            parts = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),) * 2]
            missing = [np.zeros(0, np.uint64)]
            for texts in hashing.split_texts(batch.column("text")):
                tokens, starts = _tokens(texts, powers)
                count, place = model_table.find(tokens)
                last, before = _before(place, starts)
                logs = np.where(count >= 0, np.log10(np.maximum(count, 0) + SMOOTHING), 0)
                network = (first[last, place] + second[before, place] - norm[last, before]) / np.log(10) - within[place]
                absent = count < 0
                totals = [np.add.reduceat(x, starts[:-1]) for x in (absent.astype(np.int64), logs, network)]
                parts.append((np.diff(starts), *totals))
                missing.append(tokens[absent])
            size, absent, logs, network = map(np.concatenate, zip(*parts))
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(absent)].astype(np.int32)),
                                             hashing.signed(np.concatenate(missing)))
            yield pa.record_batch([pa.array(row + np.arange(len(size))), batch.column("doc_id"),
                                   *map(pa.array, (size, logs, network)), lists],
                                  ["row", "doc_id", "n_tokens", "logs", "network", "absent"])
            row += len(size)
    return run


def score(documents: DataFrame, model: LanguageModel, scratch: Scratch) -> DataFrame:
    """Log10 probabilities of all texts: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are words, A-Z in lower case, and an end after each text.  base_score is the text's probability by smoothed
    token counts alone, score that under the model, n_known how many tokens the training texts have.

    A null or empty text is its end token.  Each row is scored by itself, so repeated rows and rows without a doc_id
    get the same scores as others.  An empty table gives no rows; other columns are ignored.
    """
    rows = scratch.keep("scored", documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _score(model.table, model.mass, model.first, model.second, model.norm),
        "row long, doc_id long, n_tokens long, logs double, network double, absent array<long>"))
    absent = rows.select("row", F.explode("absent").alias("token")).join(model.counts, "token", "left")
    absent = absent.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more"),
                                       F.count("*").alias("absent"), F.count("n").alias("known"))
    mass = float(np.log10(model.tokens + SMOOTHING * (model.distinct + 1)))
    more = F.coalesce("more", F.lit(0.0))
    return rows.drop("absent").join(absent, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_tokens") - F.coalesce("absent", F.lit(0)) + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * mass).alias("base_score"),
        (F.col("network") + F.col("logs") + more).alias("score"))
