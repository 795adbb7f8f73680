"""Severity rates of categories, rare ones drawn towards the general rate by a fitted beta-binomial model."""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.schemas import LABEL

_lgamma = np.vectorize(lgamma, otypes=[float])


def _polygamma(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The digamma and trigamma function, by their recurrences and asymptotic series."""
    x = np.asarray(x, float).copy()
    first, second = np.zeros_like(x), np.zeros_like(x)
    for _ in range(10):
        small = x < 10
        first, second = first - np.where(small, 1 / x, 0), second + np.where(small, 1 / x**2, 0)
        x = np.where(small, x + 1, x)
    y = 1 / x**2
    first += np.log(x) - 0.5 / x - y * (1 / 12 - y * (1 / 120 - y * (1 / 252 - y / 240)))
    second += 1 / x + y / 2 + y / x * (1 / 6 - y * (1 / 30 - y * (1 / 42 - y / 30)))
    return first, second


def fit_beta(severe: np.ndarray, cases: np.ndarray, times: np.ndarray) -> tuple[float, float] | None:
    """The a and b that make the given counts likeliest, each pair of counts occurring ``times``; None without a finite maximum."""
    mild = cases - severe

    def likelihood(a: float, b: float) -> float:
        return float(times @ (_lgamma(severe + a) + _lgamma(mild + b) - _lgamma(cases + a + b)) - times.sum() * (lgamma(a) + lgamma(b) - lgamma(a + b)))

    if severe.sum() == 0 or mild.sum() == 0 or cases.max() < 2:
        return None
    rate = float(times @ severe / (times @ cases))
    at = np.log([rate * 10, (1 - rate) * 10])
    value = likelihood(*np.exp(at))
    for _ in range(500):
        a, b = np.exp(at)
        both, both2 = _polygamma(np.append(cases + a + b, a + b))
        slopes, curves = [], []
        for part, start in ((severe, a), (mild, b)):
            own, own2 = _polygamma(np.append(part + start, start))
            slopes.append(times @ (own[:-1] - own[-1] - both[:-1] + both[-1]))
            curves.append(times @ (own2[:-1] - own2[-1]))
        cross = -(times @ (both2[:-1] - both2[-1]))
        scale = np.array([a, b])
        slope = np.array(slopes) * scale
        curve = (np.diag(curves) + cross) * np.outer(scale, scale) + np.diag(slope)
        if np.abs(slope).max() < 1e-7 * max(1.0, times.sum()):
            break
        values, vectors = np.linalg.eigh(-curve)
        step = vectors @ ((vectors.T @ slope) / np.maximum(np.abs(values), 1e-9))  # uphill even where the surface is not concave
        step *= min(1.0, 2 / np.abs(step).max())
        while np.abs(step).max() > 1e-12 and not likelihood(*np.exp(at + step)) >= value:
            step /= 2
        at, value = at + step, likelihood(*np.exp(at + step))
        if np.abs(at).max() > 20 or np.abs(step).max() <= 1e-12:
            break
    return None if np.abs(at).max() > 16 else tuple(np.exp(at).tolist())


def _below(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of a beta distribution below x, by its continued fraction."""
    swap = x > (a + 1) / (a + b + 2)
    x, a, b = np.where(swap, 1 - x, x), np.where(swap, b, a), np.where(swap, a, b)
    front = np.exp(_lgamma(a + b) - _lgamma(a) - _lgamma(b) + a * np.log(np.maximum(x, 1e-300)) + b * np.log1p(-x)) / a
    tiny = 1e-300
    c, d = np.ones_like(x), 1 / np.where(np.abs(1 - (a + b) * x / (a + 1)) < tiny, tiny, 1 - (a + b) * x / (a + 1))
    value = d.copy()
    for m in range(1, 20_000):
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d, c = 1 / np.where(np.abs(1 + term * d) < tiny, tiny, 1 + term * d), np.where(np.abs(1 + term / c) < tiny, tiny, 1 + term / c)
            change = c * d
            value = value * change
        if np.abs(change - 1).max() < 1e-10:
            break
    return np.where(swap, 1 - front * value, front * value)


def beta_quantile(share: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The point below which ``share`` of each beta distribution lies, by bisection of its log-odds."""
    low, high = np.full(len(a), -600.0), np.full(len(a), 600.0)
    for _ in range(60):
        middle = (low + high) / 2
        under = _below(1 / (1 + np.exp(-middle)), a, b) < share
        low, high = np.where(under, middle, low), np.where(under, high, middle)
    return 1 / (1 + np.exp(-(low + high) / 2))


def shrunken_rates(cases: DataFrame, columns: list[str]) -> DataFrame:
    """Each category's severity rate with a 95 % interval, in percent.

    Per column, the categories' rates are taken to come from one beta
    distribution, fitted to the counts of all categories; a category's own cases
    then update it. Where the counts fit no such distribution, each category gets
    the column's overall rate. The fit reads distinct pairs of counts, of which
    there are far fewer than categories.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("category_column"), F.col(c).alias("category")) for c in columns])
    counts = (cases.select(LABEL, F.inline(pairs)).where("category IS NOT NULL").groupBy("category_column", "category")
              .agg(F.count("*").alias("total_cases"), F.sum(LABEL).cast("long").alias("high_severity_cases"))).persist()
    try:
        shapes = counts.groupBy("category_column", "total_cases", "high_severity_cases").agg(F.count("*").alias("times")).toPandas()
        fits = {}
        for column, group in shapes.groupby("category_column"):
            n, k, times = (group[c].to_numpy(float) for c in ("total_cases", "high_severity_cases", "times"))
            fits[column] = fit_beta(k, n, times), 100 * float(times @ k / (times @ n))

        def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for column, part in batch.groupby("category_column"):
                    fitted, overall = fits[column]
                    if fitted:
                        a = part["high_severity_cases"].to_numpy(float) + fitted[0]
                        b = (part["total_cases"] - part["high_severity_cases"]).to_numpy(float) + fitted[1]
                        values = [100 * a / (a + b), *(100 * beta_quantile(share, a, b) for share in (0.025, 0.975))]
                    else:
                        values = [overall] * 3
                    yield part.assign(**dict(zip(("high_severity_rate", "low", "high"), values)))

        rows = counts.mapInPandas(rate, "category_column string, category string, total_cases long, high_severity_cases long, "
                                        "high_severity_rate double, low double, high double")
        return rows
    finally:
        counts.unpersist()
