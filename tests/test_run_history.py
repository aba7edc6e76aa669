"""Scores of all saved runs side by side, against the customer master of a folder as it was at one run."""

import math
from collections import Counter

from pyspark.sql import functions as F

from clientele.plans import model_jobs, run_history
from clientele.plans.common import latest_run
from clientele.sources.model_store import complete_runs


def test_history_and_moves(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/order_lines.parquet")
    store = spark.read.parquet(f"{small_dir}/model_store.parquet")
    ids = [r.run_id for r in complete_runs(store)]
    assert len(ids) > 3
    spoilt = F.when((F.col("run_id") == ids[1]) & (F.col("param") == "std_recency"), None).when(
        (F.col("run_id") == ids[2]) & (F.col("param") == "alpha"), None).otherwise(F.col("value"))
    store = store.where(F.col("run_id").isin(ids[:4])).withColumn("value", spoilt)
    now, then = str(tmp_path / "now"), str(tmp_path / "then")
    lines.write.parquet(f"{now}/order_lines.parquet")
    store.write.parquet(f"{now}/model_store.parquet")
    history = run_history.customer_master_history(spark, now).collect()
    assert {r.run_id for r in history} == {ids[0], ids[2], ids[3]}
    assert all(r.ltv_12m is None and r.prob_alive is None for r in history if r.run_id == ids[2])

    trained = store.where(F.col("run_id") == ids[3]).agg(F.max("trained_at")).first()[0]
    lines.where(F.col("batch_ts") <= F.lit(str(trained)).cast("timestamp_ntz")).write.parquet(
        f"{then}/order_lines.parquet")
    store.write.parquet(f"{then}/model_store.parquet")
    master = {r.customer_id: r for r in model_jobs.customer_master(spark, then, latest_run(spark, then)).collect()}
    rows = {r.customer_id: r for r in history if r.run_id == ids[3]}
    assert rows.keys() == master.keys() and len(rows) > 50
    for customer, row in rows.items():
        for name, value in master[customer].asDict().items():
            same = math.isclose(row[name], value, rel_tol=1e-9) if isinstance(value, float) else row[name] == value
            assert same, (customer, name)

    segment = {(r.run_id, r.customer_id): r.rfm_segment for r in history}
    assert all(r.previous_segment == segment.get(({ids[2]: ids[0], ids[3]: ids[2]}.get(r.run_id), r.customer_id))
               for r in history)
    moves = Counter()
    for a, b in ((ids[0], ids[2]), (ids[2], ids[3])):
        for customer in {c for run, c in segment if run in (a, b)}:
            moves[a, b, segment.get((a, customer)), segment.get((b, customer))] += 1
    starts = Counter()
    for (a, b, before, _), n in moves.items():
        starts[a, b, before] += n
    got = {tuple(r)[:5]: r.share for r in run_history.segment_migration(spark, now).collect()}
    assert got.keys() == {(*k, n) for k, n in moves.items()}
    assert all(math.isclose(share, k[4] / starts[k[:3]]) for k, share in got.items())
