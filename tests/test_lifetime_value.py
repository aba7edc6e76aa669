"""Lifetime-value scoring against independent formulas and its laws."""

import math
import os

import pytest
from pyspark.sql import functions as F

from clientele.operators import lifetime
from clientele.plans import lifetime_value

BG = {"r": 1.55, "alpha": 233.0, "a": 0.59, "b": 3.03}
GG = {"p": 5.0, "q": 3.5, "v": 519.6}
# Invented customers: (x, t_x, T, m).
CUSTOMERS = [(1, 10.0, 300.0, 50.0), (3, 200.0, 400.0, 120.0), (12, 1500.0, 1600.0, 80.0), (40, 2000.0, 2100.0, 30.0)]


def _hyp2f1_direct(a, b, c, z, terms=4000):
    total, term = 1.0, 1.0
    for j in range(terms):
        term *= (a + j) * (b + j) / ((c + j) * (j + 1)) * z
        total += term
        if abs(term) < 1e-18 * abs(total):
            break
    return total


def _expected_direct(t, x, t_x, T, r, alpha, a, b):
    """Equation 10 with the untransformed series 2F1(r+x, b+x; a+b+x−1; z)."""
    z = t / (alpha + T + t)
    c = a + b + x - 1
    head = c / (a - 1) * (1 - ((alpha + T) / (alpha + T + t)) ** (r + x) * _hyp2f1_direct(r + x, b + x, c, z))
    den = 1 + (a / (b + x - 1)) * ((alpha + T) / (alpha + t_x)) ** (r + x) if x > 0 else 1.0
    return head / den


def _ltv_direct(x, t_x, T, m, rate=0.01):
    em = GG["p"] * (GG["v"] + x * m) / (GG["p"] * x + GG["q"] - 1)
    ey = [0.0] + [_expected_direct(30 * i, x, t_x, T, **BG) for i in range(1, 13)]
    return sum(em * (ey[i] - ey[i - 1]) / (1 + rate) ** i for i in range(1, 13))


@pytest.fixture(scope="module")
def summary(spark):
    return spark.createDataFrame([(f"c{i}", *row) for i, row in enumerate(CUSTOMERS)],
                                 "customer_id string, x long, t_x double, T double, m double")


def test_expected_purchases_match_direct_series(summary):
    got = {r["customer_id"]: r for r in lifetime.with_expected_purchases(summary, BG).collect()}
    for i, (x, t_x, T, _) in enumerate(CUSTOMERS):
        for h in (90, 180, 365):
            assert got[f"c{i}"][f"pred_purchases_{h}d"] == pytest.approx(_expected_direct(h, x, t_x, T, **BG),
                                                                         rel=1e-9)


def test_ltv_matches_direct_sum(summary):
    got = {r["customer_id"]: r["ltv_12m"] for r in lifetime.with_ltv(summary, BG, GG).collect()}
    for i, (x, t_x, T, m) in enumerate(CUSTOMERS):
        assert got[f"c{i}"] == pytest.approx(_ltv_direct(x, t_x, T, m), rel=1e-9)


def test_undiscounted_ltv_equals_spend_times_purchases(summary):
    plain = {r["customer_id"]: r["ltv_12m"] for r in lifetime.with_ltv(summary, BG, GG, monthly_rate=0.0).collect()}
    ey = {r["customer_id"]: r["pred_purchases_360d"]
          for r in lifetime.with_expected_purchases(summary, BG, horizons=(360,)).collect()}
    em = {r["customer_id"]: r["expected_value"] for r in lifetime.with_expected_spend(summary, GG).collect()}
    for c in plain:
        assert plain[c] == pytest.approx(em[c] * ey[c], rel=1e-10)


def test_expected_spend_null_when_undefined(spark):
    df = spark.createDataFrame([("c", 1, 0.0, 10.0, 5.0)], "customer_id string, x long, t_x double, T double, m double")
    row = lifetime.with_expected_spend(df, {"p": 0.1, "q": 0.5, "v": 1.0}).first()
    assert row["expected_value"] is None


def test_scores_on_real_lines(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    pa = lifetime_value.prob_alive(spark, data_dir)
    bad = pa.filter((F.col("prob_alive") < 0) | (F.col("prob_alive") > 1) | F.col("prob_alive").isNull()).count()
    assert bad == 0
    ep = lifetime_value.expected_purchases(spark, data_dir)
    rising = ep.filter((F.col("pred_purchases_90d") <= F.col("pred_purchases_180d"))
                       & (F.col("pred_purchases_180d") <= F.col("pred_purchases_365d"))).count()
    assert rising == ep.count() > 0
    hist = lifetime_value.ltv_histogram(spark, data_dir).collect()
    ltv = lifetime_value.customer_ltv(spark, data_dir).filter(F.col("ltv_12m").isNotNull())
    assert len(hist) == 50 and sum(r["customers"] for r in hist) == ltv.count()
    top = lifetime_value.top_ltv_customers(spark, data_dir).collect()
    values = [r["ltv_12m"] for r in top]
    assert values == sorted(values, reverse=True) and [r["rank"] for r in top] == list(range(1, len(top) + 1))
    stats = lifetime_value.ltv_stats(spark, data_dir).first()
    assert stats["customers"] == ltv.count()
    assert stats["mean"] == pytest.approx(ltv.agg(F.avg("ltv_12m")).first()[0])
    assert math.isfinite(stats["p99"])
