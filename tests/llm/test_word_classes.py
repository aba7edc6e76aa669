"""Rare words share places of the language model with words of like surroundings; texts are made up for the tests."""

import random
from collections import Counter

import numpy as np

from clientele.llm import log_bilinear, word_classes
from clientele.llm.scratch import Scratch


def _two_languages(draw: random.Random, texts: int) -> list[str]:
    """Frequent and rare words take turns, and no text mixes the languages."""
    rows = []
    for i in range(texts):
        here = "ab"[i % 2]
        rows.append(" ".join(f"{here}{draw.randrange(6)} {here}rare{draw.randrange(400)}" for _ in range(40)))
    return rows


def test_rare_words_are_told_apart_by_their_surroundings(spark, monkeypatch):
    monkeypatch.setattr(log_bilinear, "OWN", 14)
    monkeypatch.setattr(log_bilinear, "CLASSES", 6)
    monkeypatch.setattr(log_bilinear, "VOCABULARY", 20)
    monkeypatch.setattr(log_bilinear, "MINIBATCH", 512)
    monkeypatch.setattr(log_bilinear, "_SHAPES", [(20, 24), (24, 24), (24, 24), (20, 24), (20, 1)])
    texts = _two_languages(random.Random(4), 500)
    table = spark.createDataFrame([*enumerate(texts), (900, None)], "doc_id long, text string")
    scratch = Scratch(spark, "test")
    model = log_bilinear.fit(table.where("doc_id < 400").select("text"), scratch)
    count = Counter(w for t in texts[:400] for w in t.split())
    table_counts = sorted(model.table.counts[model.table.places >= 14].tolist())
    assert table_counts == sorted(n for w, n in count.items() if "rare" in w and n > 1)
    held = log_bilinear.score(table.where("doc_id between 400 and 499"), model, scratch).collect()
    # half of all words are impossible in a text's language, so each word gets about log10(2) = 0.3 likelier
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert gain > 0.25
    chances = np.exp(model.first[:, None] + model.second[None] - model.norm[:, :, None]).sum(axis=2)
    assert np.allclose(chances, 1, atol=1e-3)


def test_centres_are_rows_while_these_are_few():
    rows = np.zeros((5, 2 * word_classes.SIDE), np.float32)
    rows[1, 0] = rows[2, 0] = rows[3, 1] = 1
    centres = word_classes.centres_of(rows, 4)
    assert len(centres) == 2 and len(word_classes.centres_of(rows[:1], 4)) == 0
    nearest = word_classes._nearest(rows, centres)
    assert nearest[0] == nearest[4] == -1 and nearest[1] == nearest[2] != nearest[3]
