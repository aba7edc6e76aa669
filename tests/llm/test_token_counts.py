"""Token counts against the tokenizers library."""

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clientele.llm import jobs, token_automaton
from tests.llm.texts import corpus

PIECES = [" ", "  ", "\n", "\t ", "'", "'s", "'re", "'ve", "'ll", "'r", "a", "aa", "the", "ing", "THE", "st", "1", "22", "½", "!",
          "=====", "--", "<|endoftext|>", "<|endof", "é", "日本", "\x85", "\xa0", " ", "\U0001F600", "’"]


def test_counts_equal_the_library(spark):
    draw = random.Random(8)
    texts = ["".join(draw.choice(PIECES) for _ in range(draw.randrange(30))) for _ in range(3000)]
    texts += ["".join(draw.choice(letters) for _ in range(draw.randrange(60))) for letters in ["ab ", "ainorst", "-=_*"] * 400]
    # one very long word, one very long text, and a long run of blanks
    texts += ["a" * 20000, "word " * 50000, " \n" * 5000, *(t for _, t in corpus(draw)), None, ""]
    rows = [(i, t, i % 7) for i, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[5], (None, "no id", None)], "doc_id long, text string, n_tokens int")
    path = jobs.tokenizer_path()
    got = token_automaton.count_tokens(table, path)
    assert got.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint")]
    library = Tokenizer.from_file(path)
    want = [(i, len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in table.collect()]
    assert [tuple(r) for r in got.collect()] == want
    assert token_automaton.count_tokens(table.limit(0), path).count() == 0


def test_forgetting_changes_no_count(spark, monkeypatch):
    table = spark.createDataFrame([(i, t) for i, t in corpus(random.Random(3))], "doc_id long, text string")
    full = token_automaton.count_tokens(table, jobs.tokenizer_path()).collect()
    monkeypatch.setattr(token_automaton, "KNOWN_WORDS", 10)
    assert token_automaton.count_tokens(table, jobs.tokenizer_path()).collect() == full


def test_report(spark, small_dir):
    rows = jobs.token_counts(spark, small_dir)
    library = Tokenizer.from_file(jobs.tokenizer_path())
    texts = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit(""))).collect()
    want = {i: (len(t.encode()), n := len(library.encode(t, add_special_tokens=False).ids), n > 1024) for i, t in texts}
    assert {r.doc_id: tuple(r)[1:] for r in rows.collect()} == want
    assert rows.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
