"""Approximate jobs stay within their stated error bounds."""

import os

import pytest
from clientele.plans import lifetime_value
from clientele.plans.common import clean


def test_ltv_quantiles_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    values = sorted(r["ltv_12m"] for r in lifetime_value.customer_ltv(spark, data_dir).collect()
                    if r["ltv_12m"] is not None)
    n = len(values)
    rows = lifetime_value.ltv_quantiles_approx(spark, data_dir).collect()
    assert [r["q"] for r in rows] == [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    for r in rows:
        assert r["customers"] == n
        ranks = [i for i, v in enumerate(values, start=1) if v == r["value"]]
        assert ranks and min(abs(k - r["q"] * n) for k in ranks) <= max(1.0, 0.001 * n)
