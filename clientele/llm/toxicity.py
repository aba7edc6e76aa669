"""Toxicity scores learned with weak supervision.

1. Lexicon: words and word beginnings that stand in toxic documents more often than chance, counted over the labelled
   documents, so that each language's own terms and their inflections are found.
2. Voters: the lexicon is dealt to ``LEXICON_VOTERS`` voters, each of which calls a document toxic, clean, or neither;
   pattern voters judge how often and how densely terms occur.  The given label is one more voter: it may be wrong.
3. Label model: a generative model of the votes, fitted by expectation-maximisation over the distinct vote patterns of
   all documents.  It estimates how each voter votes on toxic and on clean documents, and how far voters agree beyond
   that; the more a voter repeats others, the less it counts.
4. Classifier: logistic regression on the lexicon's terms, trained on the label model's posteriors.

Scores depend on the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm import hashing

LEXICON = 512
LEXICON_VOTERS = 8
VOTERS = LEXICON_VOTERS + 2
#: Lengths in bytes at which a word's beginning is a term, besides the whole word.
BEGINNINGS = (4, 5, 6, 7, 8)
#: A term needs so much evidence: toxic documents that have it, times the log of how much likelier they are to.
LEAST_EVIDENCE = 20
#: At most so many labels are used, chosen by a hash of their ids; being few, they are sent to the texts.
LABELS = 200_000
#: The classifier is fitted to at most so many of them.
TRAINING_ROWS = 30_000
#: A task passes its term counts on when it holds so many; only memory depends on it.
TERMS_AT_ONCE = 1 << 19
#: How often a given label is right.
LABEL_TRUST = 0.98
ABSTAIN, CLEAN, TOXIC = 0, 1, 2


@dataclass
class ToxicityModel:
    terms: np.ndarray
    weights: np.ndarray
    bias: float


def _terms(texts: hashing.Texts, powers: hashing.Powers) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All terms of some texts, the text of each, and the number of words of each text."""
    words = hashing.Words(texts, powers, hashing.LOWER)
    sizes = np.diff(words.of_text)
    owner = np.repeat(np.arange(len(texts)), sizes)
    spans = hashing.Stretches(hashing.LOWER[texts.data], powers)
    terms, owners = [words.hash], [owner]
    for length in BEGINNINGS:
        longer = np.flatnonzero(words.end - words.start > length)
        terms.append(spans.hash(words.start[longer], words.start[longer] + length))
        owners.append(owner[longer])
    return np.concatenate(terms), np.concatenate(owners), sizes


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean documents have each term, in parts."""
    powers = hashing.Powers()

    def added(parts: list[np.ndarray]) -> np.ndarray:
        """(term, toxic, clean) columns with each term once."""
        rows = np.concatenate(parts, axis=1)
        rows = rows[:, np.argsort(rows[0], kind="stable")]
        new = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1]][: rows.shape[1]])
        return np.stack([rows[0, new], *(np.add.reduceat(r, new) if len(new) else r for r in rows[1:])])

    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        total = np.zeros((3, 0), np.int64)
        for texts in hashing.split_texts(batch.column("text")):
            terms, owner, _ = _terms(texts, powers)
            order = np.lexsort((owner, terms))
            terms, owner = terms[order], owner[order]
            new = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])][: len(terms)])
            label = toxic[texts.first_row + owner[new]].astype(np.int64)
            total = added([total, added([np.stack([terms[new].view(np.int64), label, 1 - label])])])
            if total.shape[1] > TERMS_AT_ONCE:
                yield pa.record_batch([pa.array(c) for c in total], ["term", "toxic", "clean"])
                total = total[:, :0]
        yield pa.record_batch([pa.array(c) for c in total], ["term", "toxic", "clean"])


def _features(texts: hashing.Texts, powers: hashing.Powers, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each text has each lexicon term, and its number of words."""
    found, owner, sizes = _terms(texts, powers)
    counts = np.zeros((len(texts), LEXICON), np.float32)
    if len(terms):
        order = np.argsort(terms)
        at = np.minimum(np.searchsorted(terms, found, sorter=order), len(terms) - 1)
        met = np.flatnonzero(terms[order[at]] == found)
        flat = np.bincount(owner[met] * LEXICON + order[at[met]], minlength=counts.size)
        counts = flat.reshape(counts.shape).astype(np.float32)
    return counts, sizes


def _scaled(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Classifier inputs: how often a term occurs, for the text's length; long texts meet any term by chance."""
    return np.log1p(counts) / np.log(10 + sizes[:, None]) * np.float32(4)


def _vote(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each voter's vote on each text; on texts of a few words an absent term says nothing."""
    by_voter = counts.reshape(len(counts), -1, LEXICON_VOTERS).sum(axis=1)
    silent = np.where(sizes < 8, ABSTAIN, CLEAN)[:, None]
    votes = np.where(by_voter > 0, TOXIC, silent)
    total = counts.sum(axis=1)
    often = np.where(total >= 6, TOXIC, np.where(total <= 1, CLEAN, ABSTAIN))
    dense = np.where(total >= 0.03 * sizes, np.where(total > 0, TOXIC, ABSTAIN), CLEAN)
    return np.c_[votes, often, dense]


def _votes(terms: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = hashing.Powers()
        places = 3 ** np.arange(VOTERS)
        for batch in batches:
            patterns = [np.zeros(0, np.int64)]
            for texts in hashing.split_texts(batch.column("text")):
                patterns.append(_vote(*_features(texts, powers, terms)) @ places)
            names = [n for n in batch.schema.names if n != "text"]
            yield pa.record_batch([*(batch.column(n) for n in names), pa.array(np.concatenate(patterns))],
                                  [*names, "pattern"])
    return run


def label_model(votes: np.ndarray, given: np.ndarray, counts: np.ndarray, rounds: int = 25) -> np.ndarray:
    """The probability of toxicity for each vote pattern (rows of ``votes``), from how often each occurs.

    ``given`` holds the labels as votes (ABSTAIN: none), right with the probability ``LABEL_TRUST``; they tell which
    side is which.  Votes are modelled as independent given the truth; what voters agree on beyond that is measured as
    correlation and divides their say.
    """
    anchor = np.array([0, -1, 1])[given] * np.log(LABEL_TRUST / (1 - LABEL_TRUST))
    truth = np.where(given == ABSTAIN, (votes == TOXIC).mean(axis=1) ** 2, 1 / (1 + np.exp(-anchor)))
    cast = [votes == kind for kind in (ABSTAIN, CLEAN, TOXIC)]
    for _ in range(rounds):
        sides = [counts * (1 - truth), counts * truth]
        clean, toxic = (np.log((share := np.stack([w @ c for c in cast]) + 0.5) / share.sum(axis=0)) for w in sides)
        gain = sum(c * (toxic[k] - clean[k]) for k, c in enumerate(cast))
        apart = sum((far := gain - w @ gain / max(w.sum(), 1e-9)).T @ (far * w[:, None]) for w in sides)
        spread = np.sqrt(np.maximum(np.diag(apart), 1e-9))
        correlation = np.maximum(apart / spread[:, None] / spread, 0)
        np.fill_diagonal(correlation, 1)
        prior = np.log((sides[1].sum() + 1) / (sides[0].sum() + 1))
        odds = prior + gain @ (1 / correlation.sum(axis=1)) + anchor
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return truth


def _training_rows(terms: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = hashing.Powers()
        for batch in batches:
            for texts in hashing.split_texts(batch.column("text")):
                rows = _scaled(*_features(texts, powers, terms))
                row, column = np.nonzero(rows)
                offsets = np.searchsorted(row, np.arange(len(rows) + 1)).astype(np.int32)
                yield pa.record_batch(
                    [batch.column("target")[texts.first_row : texts.first_row + len(texts)],
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(column.astype(np.int16))),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows[row, column], pa.float32()))],
                    ["target", "terms", "values"])
    return run


def _regression(rows: np.ndarray, target: np.ndarray, penalty: float = 1e-4, steps: int = 400):
    """Logistic regression on probabilities, by full-batch steps with adaptive rates."""
    weights, bias = np.zeros(rows.shape[1], np.float32), 0.0
    mean, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        miss = 1 / (1 + np.exp(-(rows @ weights + bias))) - target
        slope = np.r_[miss @ rows / len(rows) + penalty * weights, miss.mean()]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = 0.05 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1].astype(np.float32), bias - move[-1]
    return weights, bias


def fit(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from all documents (doc_id, text) and the labels (doc_id, toxic 0/1) of some.

    Labels without a doc_id or a value, and documents without an id, are not used as labelled rows.  Without labels
    every text scores one half.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").groupBy(
        F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id")
    some, fewer = (F.broadcast(labels.limit(n)) for n in (LABELS, TRAINING_ROWS))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labelled = texts.join(some, "doc_id")
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if not sizes:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(LEXICON, np.float32), 0.0)
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    rate, other = (F.col("toxic") + 0.1) / (toxic + 0.2), (F.col("clean") + 0.1) / (clean + 0.2)
    terms = labelled.select("text", "toxic").mapInArrow(_count_terms, "term long, toxic long, clean long").groupBy(
        "term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(
        F.col("toxic") > 0).withColumn("evidence", F.col("toxic") * F.log(rate / other)).where(
        (rate > 3 * other) & (F.col("evidence") >= LEAST_EVIDENCE)).orderBy(F.desc("evidence"), "term").limit(LEXICON).toPandas()
    terms = terms["term"].to_numpy(np.int64).view(np.uint64)

    votes = texts.join(some, "doc_id", "left").select("text", "toxic").mapInArrow(
        _votes(terms), "toxic int, pattern long").groupBy("toxic", "pattern").count().toPandas()
    pattern = votes["pattern"].to_numpy(np.int64)[:, None] // 3 ** np.arange(VOTERS) % 3
    given = votes["toxic"].fillna(-1).to_numpy(np.int64) + 1
    truth = label_model(pattern, given, votes["count"].to_numpy(float))
    posterior = dict(zip(zip(given.tolist(), votes["pattern"].tolist()), truth.tolist()))

    vote, prepare = _posteriors(terms, posterior), _training_rows(terms)
    rows = texts.join(fewer, "doc_id").select("text", "toxic", F.col("text").alias("copy")).mapInArrow(
        lambda batches: prepare(vote(batches)), "target double, terms array<short>, values array<float>").toArrow()
    dense = np.zeros((rows.num_rows, LEXICON), np.float32)
    at = 0
    for places, values in zip(rows.column("terms").chunks, rows.column("values").chunks):
        owner = np.repeat(np.arange(at, at + len(places)), places.value_lengths().to_numpy())
        dense[owner, places.flatten().to_numpy()] = values.flatten().to_numpy()
        at += len(places)
    weights, bias = _regression(dense, rows.column("target").to_numpy())
    return ToxicityModel(terms, weights, float(bias))


def _posteriors(terms: np.ndarray, posterior: dict[tuple[int, int], float]):
    """Each labelled text with the label model's probability of toxicity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _votes(terms)(batches):
            given, pattern = (batch.column(c).to_pylist() for c in ("toxic", "pattern"))
            yield pa.record_batch([batch.column("copy"), pa.array([posterior[g + 1, p] for g, p in zip(given, pattern)])],
                                  ["text", "target"])
    return run


def score(documents: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """The rows with a column of scores from 0 to 1; the higher, the likelier toxic.

    A null or empty text is scored like one without any lexicon term.  A column that has the name already is replaced;
    all other columns and all rows stay as they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = hashing.Powers()
        for batch in batches:
            scores = [np.zeros(0)]
            for texts in hashing.split_texts(batch.column("text")):
                odds = _scaled(*_features(texts, powers, model.terms)) @ model.weights + model.bias
                scores.append(1 / (1 + np.exp(-odds.astype(np.float64))))
            names = [n for n in batch.schema.names if n != column]
            yield pa.record_batch([*(batch.column(n) for n in names), pa.array(np.concatenate(scores))],
                                  [*names, column])
    schema = documents.drop(column).withColumn(column, F.lit(0.0)).schema
    return documents.mapInArrow(run, schema)
