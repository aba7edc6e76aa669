"""Cleaning: from raw order lines to the transaction table every analysis uses.

A clean line has a customer, an order date and a positive, non-NaN amount.
Returns, zero lines, missing and NaN amounts are dropped; a missing order id
survives (its amount still counts as revenue).  Exact copies of a row count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED = ("customer_id", "order_date", "sales")


def positive_amount(col: Column) -> Column:
    """True for a positive amount; NaN (which Spark orders above every number) is not."""
    return col.isNotNull() & ~F.isnan(col) & (col > 0)


def positive_sales(df: DataFrame, col: str = "sales") -> DataFrame:
    return df.filter(positive_amount(F.col(col)))


def drop_incomplete(df: DataFrame, cols: Sequence[str] = REQUIRED) -> DataFrame:
    return df.dropna(subset=list(cols))


def drop_copies(df: DataFrame, copy_key: str | None = None) -> DataFrame:
    """Keep one row of each group of exact copies.

    Without ``copy_key`` rows must agree in every column.  With it, rows that
    share the key are known to be copies, so any projection that keeps the key
    can be de-duplicated on its own columns: the scan reads only what later
    steps need and the distinct is a hash aggregation.
    """
    if copy_key is not None and copy_key not in df.columns:
        raise ValueError(f"the copy key {copy_key!r} must be kept in the projection")
    return df.distinct()


def clean_lines(raw: DataFrame, dedup: bool = True, copy_key: str | None = None,
                cols: list[str] | None = None) -> DataFrame:
    """Valid, positive, de-duplicated order lines with the input's columns unchanged.

    Nothing is trimmed, case-folded or repaired.  Idempotent: cleaning a clean
    table returns it unchanged.  ``dedup=False`` keeps repeats (the model
    evaluation counts them).  ``cols`` projects the result; with a
    ``copy_key`` the projection happens before the de-duplication.
    """
    out = positive_sales(drop_incomplete(raw))
    if cols is not None:
        keep = list(dict.fromkeys(([copy_key] if copy_key else []) + list(cols)))
        out = out.select(*keep)
    return drop_copies(out, copy_key) if dedup else out


class UnparseableDates(ValueError):
    """Some non-null date text matched none of the accepted layouts."""


def parse_date_columns(df: DataFrame, cols: Sequence[str], strict: bool = True) -> DataFrame:
    """Text columns to zone-less timestamps (M/d/yyyy, yyyy-MM-dd, yyyy-MM-dd HH:mm:ss).

    With ``strict`` a single aggregation counts text that parses to nothing and
    raises with the count per column; otherwise such values become null.
    """
    from clientele.functions.parsing import cleaned_text, parse_timestamp
    out = df
    for c in cols:
        out = out.withColumn(c, parse_timestamp(cleaned_text(F.col(c).cast("string"))))
    if strict and cols:
        bad = df.agg(*[F.count_if(cleaned_text(F.col(c).cast("string")).isNotNull()
                                  & parse_timestamp(cleaned_text(F.col(c).cast("string"))).isNull()).alias(c)
                       for c in cols]).first()
        failing = {c: bad[c] for c in cols if bad[c]}
        if failing:
            raise UnparseableDates(f"unparseable date text per column: {failing}")
    return out


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Text or numbers to double; anything that is not a plain decimal becomes null (never NaN)."""
    from clientele.functions.parsing import cleaned_text, parse_decimal
    out = df
    for c in cols:
        out = out.withColumn(c, parse_decimal(cleaned_text(F.col(c).cast("string"))))
    return out
