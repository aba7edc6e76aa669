"""Copied passages, repeated strings and near-duplicate documents against brute force on small made-up texts."""

import hashlib
import random
from collections import Counter

import pytest

from clientele.llm import jaccard_join
from clientele.llm.jaccard_join import near_duplicate_classes
from clientele.llm.lempel_ziv_dedup import remove_copied_passages
from clientele.llm.suffix_bucket_dedup import remove_repeated_strings
from tests.llm.texts import classes, corpus


@pytest.fixture(scope="module")
def rows():
    return corpus(random.Random(4))


@pytest.fixture(scope="module")
def documents(spark, rows):
    # columns named like the operators' own must do no harm
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, text_key int, first string")


def test_copied_passages(documents, rows):
    first = {}
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in sorted(((i, w) for i, w in texts if i is not None)):
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at : at + 50]), i)
    want = Counter()
    for i, words in texts:
        gone = set()
        for at in range(len(words) - 49):
            if i is not None and first[tuple(words[at : at + 50])] < i:
                gone.update(range(at, at + 50))
        kept = b" ".join(w for at, w in enumerate(words) if at not in gone)
        want[i, len(words), len(gone), hashlib.sha256(kept).hexdigest()] += 1
    got = remove_copied_passages(documents).drop("spans").collect()
    assert Counter(map(tuple, got)) == want
    assert any(r.n_removed for r in got)


def test_passage_copied_twice_with_the_same_neighbours(spark):
    passage = [f"p{i}" for i in range(60)]
    section = [f"a{i}" for i in range(90)] + passage + [f"b{i}" for i in range(90)]
    earlier = [f"c{i}" for i in range(90)] + passage + [f"d{i}" for i in range(90)]
    rows = [(1, " ".join(earlier)), (2, " ".join(section + [f"e{i}" for i in range(20)] + section))]
    got = remove_copied_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: [(s.start, s.end) for s in r.spans] for r in got} == {1: [], 2: [(90, 150), (350, 410)]}


def test_repeated_strings(documents, rows):
    texts = [(i, (t or "").encode()) for i, t in rows]
    count = Counter(t[at : at + 400] for i, t in texts if i is not None for at in range(len(t) - 399))
    want = Counter()
    for i, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - 399):
            if i is not None and count[text[at : at + 400]] > 1:
                gone[at : at + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        want[i, len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()] += 1
    got = remove_repeated_strings(documents).drop("spans").collect()
    assert Counter(map(tuple, got)) == want
    assert any(r.n_spans > 1 for r in got)


@pytest.mark.parametrize("block", [1024, 4])
def test_near_duplicates(documents, rows, monkeypatch, block):
    monkeypatch.setattr("clientele.llm.jaccard_join.BLOCK", block)
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        sets.append({tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set())
    links = [(a, b) for b in range(len(sets)) for a in range(b)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = Counter()
    for members in classes(len(sets), links):
        ids = [rows[m][0] for m in members if rows[m][0] is not None]
        want.update((rows[m][0], len(sets[m]), min(ids, default=None)) for m in members)
    got = near_duplicate_classes(documents).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, got)) == want
    assert len(links) > 20


def test_empty_table(documents):
    none = documents.limit(0)
    for job in (remove_copied_passages, remove_repeated_strings, near_duplicate_classes):
        assert job(none).count() == 0


def test_texts_without_a_partner_are_not_dealt_out(spark):
    rows = spark.range(20_000).selectExpr("id", "xxhash64(id) AS h").cache()
    wanted = rows.where("id % 100 = 0")
    kept = {r.id for r in jaccard_join._perhaps_in(rows, "h", wanted.select("h")).collect()}
    assert kept >= set(range(0, 20_000, 100)) and len(kept) < 300
    plan = jaccard_join._perhaps_in(rows, "h", wanted.select("h"))._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan


def test_driver_gets_frequent_shingles_only(documents, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FREQUENT", 10)
    received, to_pandas = [], type(documents).toPandas

    def counted(rows):
        received.append(to_pandas(rows))
        return received[-1]

    monkeypatch.setattr(type(documents), "toPandas", counted)
    assert near_duplicate_classes(documents).count() == documents.count()
    assert received and all(len(rows) <= 10 for rows in received)
