"""BG/NBD and Gamma-Gamma formulas as Spark column expressions.

Notation (Fader, Hardie and Lee 2005): x repeat purchase days, t_x the time
of the last one, T the customer's age, all in days; r, alpha, a, b the BG/NBD
parameters; p, q, v the Gamma-Gamma parameters; m the mean spend of the
repeat days.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T_


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def prob_alive(x: Column, t_x: Column, T: Column, r, alpha, a, b) -> Column:
    """P(alive | x, t_x, T) = 1 / (1 + 1{x>0}·a/(b+x−1)·((α+T)/(α+t_x))^(r+x)).

    Evaluated in log space; ``b + (x − 1)`` keeps a tiny b from cancelling.
    """
    r, alpha, a, b = map(_lit, (r, alpha, a, b))
    xd = x.cast("double")
    log_odds = (F.log(a) - F.log(b + (xd - 1.0))
                + (r + xd) * (F.log(alpha + T) - F.log(alpha + t_x)))
    return F.when(xd > 0, 1.0 / (1.0 + F.exp(log_odds))).otherwise(F.lit(1.0))


def hyp2f1_series(a_: np.ndarray, b_: np.ndarray, c_: np.ndarray, z: np.ndarray) -> np.ndarray:
    """2F1(a_, b_; c_; z) for 0 ≤ z < 1 by its power series, vectorised over rows.

    Terms are added until every row's term is below 1e-17 of its sum and past
    the point where the term ratio falls under one, so slowly converging rows
    get more terms instead of a silent truncation.
    """
    u = np.ones_like(z)
    s = np.ones_like(z)
    growth_end = np.max(np.abs(a_) + np.abs(b_)) if len(z) else 0.0
    j = 0
    while True:
        u = u * (a_ + j) * (b_ + j) / ((c_ + j) * (j + 1.0)) * z
        s = s + u
        j += 1
        if j > growth_end and np.all(np.abs(u) <= 1e-17 * np.abs(s)):
            return s
        if j > 10_000_000:
            raise ArithmeticError("hypergeometric series did not converge")


#: How near to 1 the parameter a makes the closed form lose digits.
NEAR_ONE = 1e-3


def prob_alive_np(x, t_x, T, r, alpha, a, b) -> np.ndarray:
    x = np.asarray(x, dtype=float)
    with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
        log_odds = (np.log(a) - np.log(b + (x - 1.0))
                    + (r + x) * (np.log(alpha + T) - np.log(alpha + t_x)))
        p = 1.0 / (1.0 + np.exp(log_odds))
    return np.where(x > 0, p, 1.0)


def expected_purchases_np(t: float, x, t_x, T, r, alpha, a, b) -> np.ndarray:
    """E[Y(t) | x, t_x, T], the paper's equation 10, for arrays of customers.

    Uses Euler's transformation (1−z)^(r+x)·2F1(r+x, b+x; c; z) =
    (1−z)^(a−1)·2F1(a+b−1−r, a−1; c; z) with c = a+b+x−1, z = t/(α+T+t), whose
    terms do not grow with x.
    """
    x = np.asarray(x, dtype=float)
    T = np.asarray(T, dtype=float)
    t_x = np.asarray(t_x, dtype=float)
    if t <= 0:
        return np.zeros_like(x)
    if abs(a - 1.0) < 0.5 * NEAR_ONE:
        # 0/0 at a = 1: interpolate between four values around it
        nodes = 1.0 + NEAR_ONE * np.array([-2.0, -1.0, 1.0, 2.0])
        weights = [np.prod([(a - u) / (v - u) for u in nodes if u != v]) for v in nodes]
        return sum(w * expected_purchases_np(t, x, t_x, T, r, alpha, v, b) for w, v in zip(weights, nodes))
    z = t / (alpha + T + t)
    c = a + b + (x - 1.0)
    hyp = hyp2f1_series(np.full_like(x, a + b - 1.0 - r), np.full_like(x, a - 1.0), c, z)
    bracket = 1.0 - np.power(1.0 - z, a - 1.0) * hyp
    return c / (a - 1.0) * bracket * prob_alive_np(x, t_x, T, r, alpha, a, b)


def expected_purchases_array(horizons, bg: dict) -> Callable[..., Column]:
    """A vectorised UDF (x, t_x, T) -> array of E[Y(t)] for each horizon in ``horizons``.

    The series runs in numpy over Arrow batches of customers; the parameters
    are bound when the UDF is built.
    """
    hs = [float(h) for h in horizons]
    r, alpha, a, b = (float(bg[k]) for k in ("r", "alpha", "a", "b"))

    @F.pandas_udf(T_.ArrayType(T_.DoubleType()))
    def ey(x: pd.Series, t_x: pd.Series, T: pd.Series) -> pd.Series:
        xs, txs, Ts = x.to_numpy(float), t_x.to_numpy(float), T.to_numpy(float)
        cols = [expected_purchases_np(h, xs, txs, Ts, r, alpha, a, b) for h in hs]
        return pd.Series(list(np.column_stack(cols))) if len(xs) else pd.Series([], dtype=object)

    return ey


def expected_purchases(t, x: Column, t_x: Column, T: Column, bg: dict) -> Column:
    """E[Y(t)] of one horizon as a column."""
    return expected_purchases_array([t], bg)(x.cast("double"), t_x.cast("double"), T.cast("double"))[0]


def expected_spend(x: Column, m: Column, p, q, v) -> Column:
    """Gamma-Gamma posterior mean spend E[M] = p(v + x·m)/(p·x + q − 1); null when p·x + q ≤ 1."""
    p, q, v = map(_lit, (p, q, v))
    xd = x.cast("double")
    den = p * xd + q - 1.0
    return F.when(den > 0, p * (v + xd * m) / den)


def ltv_horizons(months: int = 12, days_per_month: int = 30) -> list[int]:
    """Horizons 0, 30, …, 30·months at which E[Y(t)] enters the discounted sum."""
    return [i * days_per_month for i in range(months + 1)]


def discounted_value_np(x, t_x, T, m, bg: dict, gg: dict, months: int = 12, monthly_rate: float = 0.01,
                        days_per_month: int = 30) -> np.ndarray:
    """Σ_{i=1..months} E[M]·(E[Y(30i)] − E[Y(30(i−1))]) / (1 + rate)^i, E[Y(0)] = 0; NaN where E[M] is undefined."""
    x = np.asarray(x, dtype=float)
    p, q, v = (float(gg[k]) for k in ("p", "q", "v"))
    den = p * x + q - 1.0
    with np.errstate(divide="ignore", invalid="ignore"):
        em = np.where(den > 0, p * (v + x * np.asarray(m, dtype=float)) / den, np.nan)
    r, alpha, a, b = (float(bg[k]) for k in ("r", "alpha", "a", "b"))
    ey = [expected_purchases_np(h, x, t_x, T, r, alpha, a, b) for h in ltv_horizons(months, days_per_month)]
    total = np.zeros_like(x)
    for i in range(1, months + 1):
        total += (ey[i] - ey[i - 1]) / (1.0 + monthly_rate) ** i
    return em * total


def discounted_value(x: Column, t_x: Column, T: Column, m: Column, bg: dict, gg: dict, months: int = 12,
                     monthly_rate: float = 0.01) -> Column:
    """ltv over ``months`` 30-day steps as a vectorised UDF; null where E[M] is undefined."""
    bgf = {k: float(bg[k]) for k in ("r", "alpha", "a", "b")}
    ggf = {k: float(gg[k]) for k in ("p", "q", "v")}

    @F.pandas_udf(T_.DoubleType())
    def ltv(x: pd.Series, t_x: pd.Series, T: pd.Series, m: pd.Series) -> pd.Series:
        out = discounted_value_np(x.to_numpy(float), t_x.to_numpy(float), T.to_numpy(float),
                                  m.to_numpy(float), bgf, ggf, months, monthly_rate)
        return pd.Series(out).where(~np.isnan(out), None)

    return ltv(x.cast("double"), t_x.cast("double"), T.cast("double"), m.cast("double"))
