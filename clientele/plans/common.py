"""Shared inputs of the jobs: order lines, the clean table and the saved models."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clientele.operators.cleaning import clean_lines
from clientele.session import find_paths
from clientele.sources.model_store import SavedRun, load_latest_run, typed_store
from clientele.sources.order_lines import COPY_KEY, read_order_lines
from clientele.sources.snapshots import read_table


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_order_lines(spark, data_dir)


def clean(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Clean, de-duplicated order lines, optionally only ``cols`` (plus row_id).

    Copies share a row_id, so the projection runs before the de-duplication
    and the scan reads only the named columns.  A snapshot may hold the lines
    clean already (``hold_clean_lines``).
    """
    held = _held_lines(spark, data_dir)
    if held is not None and cols and set(cols) <= set(held.columns):
        return held.select(*dict.fromkeys((COPY_KEY, *cols)))
    return clean_lines(order_lines(spark, data_dir), copy_key=COPY_KEY, cols=list(cols) if cols else None)


def _held(snapshot: str, name: str) -> str:
    return f"{snapshot.rstrip('/')}/order_lines.{name}"


def _held_lines(spark: SparkSession, data_dir: str) -> DataFrame | None:
    path = _held(data_dir, "clean")
    return spark.read.parquet(path) if find_paths(spark, f"{path}/_SUCCESS") else None


def hold_clean_lines(spark: SparkSession, snapshot: str, *cols: str) -> str:
    """Writes the clean lines into a snapshot's folder, so that its jobs needn't each find the copies again."""
    clean(spark, snapshot, *cols).write.parquet(_held(snapshot, "clean"))
    return snapshot


def derived(spark: SparkSession, data_dir: str, name: str, rows: Callable[[], DataFrame]) -> DataFrame:
    """``rows()``, which follow from the clean lines.  A snapshot that holds these never changes, so there the rows are
    written the first time and read back from then on."""
    if _held_lines(spark, data_dir) is None:
        return rows()
    path = _held(data_dir, name)
    if not find_paths(spark, f"{path}/_SUCCESS"):
        rows().write.parquet(path)
    return spark.read.parquet(path)


def latest_order_date(spark: SparkSession, data_dir: str):
    """The latest clean order date as a scalar subquery; copies do not change a maximum,
    so it needs no de-duplication shuffle."""
    from pyspark.sql import functions as F
    held = _held_lines(spark, data_dir)
    lines = held if held is not None else clean_lines(order_lines(spark, data_dir), dedup=False)
    return lines.select(F.max("order_date")).scalar()


def lines_with_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines with repeats kept, as the model evaluation counts them."""
    return clean_lines(order_lines(spark, data_dir), dedup=False)


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_store(read_table(spark, data_dir, "model_store"))


def latest_run(spark: SparkSession, data_dir: str) -> SavedRun:
    return load_latest_run(model_store(spark, data_dir))
