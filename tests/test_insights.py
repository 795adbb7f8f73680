"""Waiting times, code combinations, shrunken rates, recoding dates and metric intervals against plain versions."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest

from casework.operators import intervals, recoding, shrinkage
from casework.plans import insights as I
from tests.conftest import assert_same


@pytest.mark.parametrize("query,sql", [(I.time_to_next_severe_injury, I.TIME_TO_NEXT_SEVERE_INJURY_SQL),
                                       (I.severity_code_combinations, I.SEVERITY_CODE_COMBINATIONS_SQL)])
def test_matches_sql(spark, sf_mid, odd_dir, query, sql):
    for folder in (sf_mid, odd_dir):
        assert_same(query(spark, folder), folder, sql, approx=1e-9)


def test_shares_below_beta_quantiles():
    """A beta distribution with whole parameters is below x as often as a binomial one reaches a."""
    for a, b in ((1, 1), (2, 5), (40, 3), (300, 700)):
        for share in (0.025, 0.5, 0.975):
            x, = shrinkage.beta_quantile(share, np.array([float(a)]), np.array([float(b)]))
            n = a + b - 1
            exact = math.fsum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(x) + (n - i) * math.log(1 - x))
                              for i in range(a, n + 1))
            assert exact == pytest.approx(share, rel=1e-6)


def test_beta_fit_is_the_likeliest():
    rng = np.random.default_rng(2)
    cases = rng.integers(1, 200, 400).astype(float)
    severe = rng.binomial(cases.astype(int), rng.beta(2, 6, 400)).astype(float)
    value = lambda a, b: sum(math.lgamma(k + a) + math.lgamma(n - k + b) - math.lgamma(n + a + b) - math.lgamma(a) - math.lgamma(b) + math.lgamma(a + b)
                             for k, n in zip(severe, cases))
    a, b = shrinkage.fit_beta(severe, cases, np.ones(400))
    assert 1.3 < a < 3 and 4 < b < 9
    assert all(value(a, b) >= value(a * f, b * g) for f, g in itertools.product((0.99, 1, 1.01), repeat=2))
    assert shrinkage.fit_beta(np.array([0.0, 0]), np.array([5.0, 9]), np.ones(2)) is None
    assert shrinkage.fit_beta(np.array([50.0, 100]), np.array([100.0, 200]), np.ones(2)) is None  # more alike than by chance


def test_every_category_has_a_rate(spark, sf_mid):
    rows = I.shrunken_severity_rates(spark, sf_mid).collect()
    assert {r["category_column"] for r in rows} == set(I.RATE_COLUMNS)
    assert any(r["total_cases"] == 1 for r in rows)
    assert all(0 <= r["low"] <= r["high_severity_rate"] <= r["high"] <= 100 for r in rows)


def test_cuts_are_the_cheapest_of_all():
    rng = random.Random(6)
    for _ in range(30):
        rows = np.array([rng.randint(1, 30) for _ in range(8)])
        hits = np.array([rng.randint(0, n) if i < 4 else n * rng.randint(0, 1) for i, n in enumerate(rows)])

        def cost(cuts):
            total = 20 * len(cuts)
            for a, b in itertools.pairwise([0, *cuts, 8]):
                n, k = rows[a:b].sum(), hits[a:b].sum()
                total -= 2 * sum(x * math.log(x / n) for x in (k, n - k) if x)
            return total

        every = [c for size in range(8) for c in itertools.combinations(range(1, 8), size)]
        assert cost(recoding.cheapest_cuts(rows, hits)) == pytest.approx(min(map(cost, every)))


def test_recoding_of_2024_is_found(spark, sf_mid):
    rows = I.title_recoding_dates(spark, sf_mid).collect()
    assert rows and sum(r["break_month"].year in (2023, 2024) for r in rows) > 0.8 * len(rows)


def test_scores_that_draw_together_keep_the_spread(spark):
    rng = np.random.default_rng(4)
    labels = (rng.random(6000) < 0.3).astype(int)
    scores = rng.normal(labels, 1)
    scored = spark.createDataFrame(pd.DataFrame({"model": "m", "label": labels, "prediction": (scores > 0.5).astype(int), "score": scores}))
    ranges = intervals.score_ranges(scored, 64).toPandas()
    assert len(ranges) < 64 * (1 + np.log(6000 / 64)) + 1 and ranges[["n0", "n1", "n2", "n3"]].to_numpy().sum() == 6000
    sums = lambda table: np.reshape(intervals._replicate_sums(400)(("m",), table)["sums"][0], (6, -1))
    together, alone = sums(ranges), sums(intervals.score_ranges(scored, 6000).toPandas())
    for row, pairs in ((4, lambda s: (s[0] + s[1]) * (s[2] + s[3])), (5, lambda s: s[2] + s[3])):
        coarse, fine = together[row] / pairs(together), alone[row] / pairs(alone)
        assert coarse.mean() == pytest.approx(fine.mean(), abs=4 * fine.std() / 20) and coarse.std() == pytest.approx(fine.std(), rel=0.2)
