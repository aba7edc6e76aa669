"""What the operators on whole texts share: keys of rows, and bringing findings back to their texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["doc_id", "text_key"]


def unused(rows: DataFrame, *names: str) -> list[str]:
    """The names with as many underscores before them as it takes to clash with no column of the rows."""
    taken, before = {c.lower() for c in rows.columns}, "_"
    while any(before + n in taken for n in names):
        before += "_"
    return [before + n for n in names]


def keyed(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, text): two rows with one id but different texts stay apart."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                            F.col("text").cast("string").alias("text"))


def with_findings(documents: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Each keyed document with the list ``found`` of its findings (null: none).

    A document's list is bounded by the length of its text: repeated rows have equal findings, which count once.
    """
    rest = [c for c in findings.columns if c not in KEY]
    lists = findings.groupBy(*KEY).agg(F.collect_set(F.struct(*rest)).alias("found"))
    return documents.join(lists, KEY, how)
