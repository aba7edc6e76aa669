"""The corpus operators applied to a folder of tables, one function per report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm import (byte_pair, credentials, decontamination, embedding_join, jaccard_join, lempel_ziv_dedup,
                           log_bilinear, ranked_search, suffix_bucket_dedup, token_automaton, toxicity)
from clientele.llm.documents import keyed
from clientele.llm.scratch import Scratch


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(folds: int):
    """One of ``folds`` parts of the documents by a checksum of their ids; rows without an id are held out too."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(True))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels."""
    documents = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(~_held_out(5))
    model = toxicity.fit(documents, labels)
    return toxicity.score(documents.select("doc_id", _held_out(5).alias("held_out"), "text"), model, "score").select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once passages of 50 words copied from earlier documents are out."""
    return lempel_ziv_dedup.remove_copied_passages(_table(spark, data_dir, "documents"), window=50)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: how many of each strong kind, and where all of them stand."""
    found = credentials.secret_spans(_table(spark, data_dir, "documents"))
    strong = F.filter("spans", lambda s: s["kind"] < 3)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(credentials.KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(credentials.span_text(strong).cast("binary"), 256).alias(
        "base_sha256"), credentials.span_text(F.col("spans")).alias("spans"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once strings of 400 bytes that occur twice in the corpus are out."""
    return suffix_bucket_dedup.remove_repeated_strings(_table(spark, data_dir, "documents"), length=400)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of each document: five-word shingles, similarity 0.75 or more."""
    return jaccard_join.near_duplicate_classes(_table(spark, data_dir, "documents"), words=5, percent=75).select(
        "doc_id", "n_shingles", "component_id")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's tokens and the text they decode to, as digests."""
    path = tokenizer_path()
    tokens = byte_pair.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), path).drop("text")
    return byte_pair.decode(tokens, path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a context of 1,024 tokens."""
    documents = _table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return token_automaton.count_tokens(documents, tokenizer_path()).withColumn("over_limit", F.col("n_tokens") > 1024)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document under a model trained on nine tenths of them."""
    documents = _table(spark, data_dir, "documents")
    scratch = Scratch(spark, "language-model")
    model = log_bilinear.fit(documents.where(~_held_out(10)).select("text"), scratch)
    return log_bilinear.score(documents, model, scratch).select(
        "doc_id", _held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and classes of embeddings of one label with a cosine of 0.93 or more."""
    return embedding_join.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), cosine=0.93)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items and where they stand."""
    return decontamination.contaminated_passages(
        keyed(_table(spark, data_dir, "documents")), _table(spark, data_dir, "benchmark")).drop("text_key")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest in words to each benchmark item."""
    return ranked_search.best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=10)
