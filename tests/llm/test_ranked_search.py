"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from clientele.llm import jobs, ranked_search
from tests.llm.texts import corpus, words


def terms(text):
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def brute_force(documents, queries, k):
    texts = [(i, Counter(terms(t))) for i, t in documents if i is not None]
    n, total = sum(bool(t) for _, t in texts), sum(sum(t.values()) for _, t in texts)
    holders = Counter(w for _, t in texts for w in t)
    ranked = []
    for item, text in set(queries):
        scores = []
        for doc, count in texts:
            length = 25 + 75 * sum(count.values()) * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1)))
                        * (10**9 * count[w] // (1000 * count[w] + 8 * length)) for w in terms(text) if w in count)
            scores += [(-score, doc)] * (score > 0)
        ranked += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(ranked, key=str)


@pytest.mark.parametrize("entries, characters", [(2_000_000, 5_000_000), (300, 700)])
def test_ranks_equal_full_scoring(spark, monkeypatch, entries, characters):
    monkeypatch.setattr(ranked_search, "ENTRIES", entries)
    monkeypatch.setattr(ranked_search, "CHARACTERS", characters)
    draw = random.Random(4)
    # equal texts under many ids tie, also at the last rank; every word of some queries stands in most documents
    documents = corpus(draw) + [(100 + i, "zeta Delta the") for i in range(40)] + [
        (200 + i, " ".join(words(draw, 30)) + " rare%d" % (i % 9)) for i in range(300)]
    queries = [(i, " ".join(words(draw, draw.choice([1, 3, 12, 40])) + ["RARE%d" % i] * (i % 3))) for i in range(30)]
    queries += [(30, None), (31, ""), (32, "unmet"), (33, "zeta zeta"), (33, "zeta zeta"), (33, "delta"), (None, "gamma")]
    got = ranked_search.best_documents(
        spark.createDataFrame([(i, t, 0) for i, t in documents], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame([(i, t, 0) for i, t in queries], "item_id long, text string, rank int"), k=10)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(documents, queries, 10)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    blank = spark.createDataFrame([(2, None), (3, " ")], "doc_id long, text string")
    for docs, asked in [(documents.limit(0), queries), (documents, queries.limit(0)), (blank, queries)]:
        assert ranked_search.best_documents(docs, asked).collect() == []


def test_report(spark, small_dir):
    tables = [[tuple(r) for r in spark.read.parquet(f"{small_dir}/{name}.parquet").select(key, "text").collect()]
              for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))]
    assert sorted(map(tuple, jobs.benchmark_neighbours(spark, small_dir).collect()), key=str) == brute_force(*tables, 10)
