"""Snapshots keep a table as it was while deliveries arrive, without copying it."""

import os

import pytest

from clientele.plans import common
from clientele.sources import snapshots


def test_delivery_after_a_snapshot(spark, small_dir, tmp_path):
    data, lines = str(tmp_path / "my data"), spark.read.parquet(f"{small_dir}/order_lines.parquet")
    lines.repartition(3).write.parquet(f"{data}/order_lines.parquet")
    taken = snapshots.take_snapshot(spark, data, ["order_lines"], str(tmp_path / "taken"))
    before = common.order_lines(spark, taken).count()
    lines.limit(50).write.mode("append").parquet(f"{data}/order_lines.parquet")
    assert common.order_lines(spark, data).count() == before + 50
    assert common.order_lines(spark, taken).count() == before == lines.count()
    assert sorted(common.order_lines(spark, taken).select("row_id").collect()) == sorted(lines.select("row_id").collect())
    assert snapshots.changed_files(spark, taken, "order_lines").count() == 0
    copied = sum(f.stat().st_size for f in (tmp_path / "taken").rglob("*.parquet"))
    assert copied < 10_000
    lines.limit(10).write.mode("overwrite").parquet(f"{data}/order_lines.parquet")
    assert snapshots.changed_files(spark, taken, "order_lines").count() == 3
    with pytest.raises(Exception):
        common.order_lines(spark, taken).count()


def test_single_file_tables_and_empty_ones(spark, small_dir, tmp_path):
    taken = snapshots.take_snapshot(spark, small_dir, ["order_lines", "model_store"], str(tmp_path / "taken"))
    assert common.latest_run(spark, taken) == common.latest_run(spark, small_dir)
    assert common.order_lines(spark, taken).count() == common.order_lines(spark, small_dir).count()
    empty = str(tmp_path / "empty")
    spark.read.parquet(os.path.join(small_dir, "order_lines.parquet")).limit(0).write.parquet(f"{empty}/order_lines.parquet")
    snapshots.take_snapshot(spark, empty, ["order_lines"], str(tmp_path / "none"))
    with pytest.raises(ValueError, match="empty"):
        common.order_lines(spark, str(tmp_path / "none"))
