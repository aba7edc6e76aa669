"""Operators on a small hand-checkable table and on known numeric vectors."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientele.functions.lifetime import expected_purchases_np, prob_alive_np
from clientele.operators import cohorts, lifetime, rfm
from clientele.operators.cleaning import clean_lines

# Invented order lines: one exact copy (row 6), a return, a missing amount,
# a missing customer and a missing region.
ROWS = [
    (1, "A", "o1", "2020-01-31", 100.0, "Tech", "West", "Consumer", 10.0),
    (2, "A", "o1", "2020-01-31", 50.0, "Office", "West", "Consumer", 5.0),
    (3, "A", "o2", "2020-02-01", 30.0, "Tech", "West", "Consumer", 3.0),
    (4, "A", "o3", "2020-02-01", 10.0, "Tech", "East", "Consumer", 1.0),
    (5, "A", "o4", "2020-04-10", 80.0, "Office", "West", "Consumer", -8.0),
    (6, "B", "o5", "2020-01-15", 200.0, "Tech", "East", "Corporate", 20.0),
    (6, "B", "o5", "2020-01-15", 200.0, "Tech", "East", "Corporate", 20.0),
    (7, "C", "o6", "2020-02-20", 40.0, "Office", "East", "Consumer", 4.0),
    (8, "C", "o7", "2020-04-30", 60.0, "Office", None, "Consumer", 6.0),
    (9, "C", "o8", "2020-05-05", -5.0, "Tech", "East", "Consumer", -1.0),
    (10, "D", "o9", "2020-03-01", None, "Tech", "West", "Consumer", 0.0),
    (11, None, "o10", "2020-03-02", 70.0, "Tech", "West", "Consumer", 7.0),
]
SCHEMA = ("row_id long, customer_id string, order_id string, order_date string, sales double, "
          "category string, region string, segment string, profit double")


@pytest.fixture(scope="module")
def raw(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    return df.withColumn("order_date", F.to_timestamp_ntz("order_date"))


@pytest.fixture(scope="module")
def tx(raw):
    return clean_lines(raw).persist()


def test_rfm_table(tx):
    got = {r["customer_id"]: (r["recency"], r["frequency"], r["monetary"]) for r in rfm.rfm_table(tx).collect()}
    assert got == {"A": (21, 4, 270.0), "B": (107, 1, 200.0), "C": (1, 2, 100.0)}


def test_recency_floors_partial_days(spark):
    df = spark.createDataFrame([("A", "o1", "2020-01-01 20:00:00", 1.0), ("B", "o2", "2020-01-02 22:00:00", 1.0)],
                               "customer_id string, order_id string, order_date string, sales double")
    df = df.withColumn("order_date", F.to_timestamp_ntz("order_date"))
    got = {r["customer_id"]: r["recency"] for r in rfm.rfm_table(df).collect()}
    assert got == {"A": 2, "B": 1}


def test_purchase_summary(tx):
    got = {r["customer_id"]: (r["x"], r["t_x"], r["T"], r["m"]) for r in lifetime.purchase_summary(tx).collect()}
    assert got == {"A": (2, 70, 90, 60.0), "B": (0, 0, 106, 0.0), "C": (1, 70, 70, 60.0)}


def test_correlation_gate_closed_when_constant(tx):
    row = lifetime.correlation_gate(lifetime.purchase_summary(tx)).first()
    assert row["corr"] is None and row["passes"] is False


def test_retention(tx):
    ret = cohorts.retention(cohorts.cohort_counts(tx), digits=4).collect()
    cells = {(r["cohort_month"], r["month_index"]): r["retention_pct"] for r in ret}
    jan, feb = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    assert cells == {(jan, 0): 100.0, (jan, 1): 50.0, (jan, 3): 50.0, (feb, 0): 100.0, (feb, 2): 100.0}
    curve = [r["avg_pct"] for r in cohorts.retention_curve(cohorts.cohort_counts(tx)).collect()]
    assert curve == [100.0, 50.0, 100.0, 50.0]


def test_half_even_rounding_of_retention(spark):
    counts = spark.createDataFrame([(dt.date(2020, 1, 1), 0, 32), (dt.date(2020, 1, 1), 1, 1),
                                    (dt.date(2020, 1, 1), 2, 5), (dt.date(2020, 1, 1), 3, 11)],
                                   "cohort_month date, month_index int, customers long")
    got = sorted((r["month_index"], r["retention_pct"]) for r in cohorts.retention(counts).collect())
    assert [round(v, 2) for _, v in got] == [100.0, 3.12, 15.62, 34.38]


def test_bgnbd_vectors():
    r, alpha, a, b, T = 0.243, 4.414, 0.793, 2.426, 38.86
    x = np.array([0, 1, 2, 7.0])
    t_x = np.array([0, 1.71, 30.43, 29.43])
    Ts = np.full(4, T)
    np.testing.assert_allclose(prob_alive_np(x, t_x, Ts, r, alpha, a, b), [1, 0.2121009854, 0.7265785701,
                                                                          0.6417563459], rtol=1e-8)
    np.testing.assert_allclose(expected_purchases_np(39, x, t_x, Ts, r, alpha, a, b),
                               [0.1950980520, 0.2031869871, 1.2260281748, 3.3370532749], rtol=1e-8)


def test_expected_purchases_rise_with_horizon():
    x, t_x, T = np.array([1.0, 5.0]), np.array([10.0, 200.0]), np.array([300.0, 400.0])
    vals = [expected_purchases_np(h, x, t_x, T, 1.5, 230.0, 0.6, 3.0) for h in (30, 90, 365)]
    assert np.all(vals[0] < vals[1]) and np.all(vals[1] < vals[2])


def test_population_std_scaler(spark):
    df = spark.createDataFrame([(float(v), 0.0, 1.0) for v in (0, 1, 4, 6)], "recency double, log_frequency double, log_monetary double")
    s = rfm.fit_scaler(df)
    assert s.std["recency"] == pytest.approx(2.384848, abs=1e-6)
    assert s.std["log_frequency"] == 1.0


def _brute_silhouette(points, labels):
    points, labels = np.asarray(points, float), np.asarray(labels)
    d = np.sqrt(((points[:, None, :] - points[None, :, :]) ** 2).sum(-1))
    out = []
    for i in range(len(points)):
        own = labels == labels[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out.append((b - a) / max(a, b))
    return float(np.mean(out))
