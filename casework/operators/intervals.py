"""Confidence intervals of classification metrics, from a Poisson bootstrap.

Each replicate gives every row a Poisson-distributed number of copies, which is
drawing all rows with replacement. Rows that draw together are counted first. The
draws are seeded by what is drawn, so a rerun, or another partitioning, repeats
them.

Ranking metrics depend on the order of the scores. The highest scores each draw on
their own; further down, neighbouring scores that hold at most a small share of the
rows above them draw together, and keep their mean order among themselves. All
rows count, but the number of draws grows only with the logarithm of the rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.operators import metrics

METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc"]
REPLICATES = 2000
#: Scores with fewer rows above them draw alone, others in ranges of at most one part in so many of the rows above.
FINENESS = 4096
#: Ranges that draw at once.
_CHUNK = 250

#: Label and prediction of the rows that are counted apart.
_CELLS = [(0, 0), (0, 1), (1, 0), (1, 1)]


def score_ranges(scored: DataFrame, fineness: int = FINENESS) -> DataFrame:
    """Per model and range of scores: rows ``n0`` to ``n3`` by label and prediction, their seeds, and the order inside.

    ``wins`` is the share of the range's pairs in which the positive row scores higher,
    ties counting one half. ``ahead1`` and ``ahead0`` are the shares of its positive
    and negative rows that score at least as high as a positive one, on average.
    """
    kind = dict(scored.dtypes)
    seed = lambda y, p: F.xxhash64("model", F.lit(y).cast(kind["label"]), F.lit(p).cast(kind["prediction"]), F.col("score").cast("double"))
    found = [(F.col("label") == y) & (F.col("prediction") == p) for y, p in _CELLS]
    counts = [F.count_if(cell).alias(f"n{i}") for i, cell in enumerate(found)]
    seeds = [F.min(F.when(cell, seed(y, p))).alias(f"seed{i}") for i, (cell, (y, p)) in enumerate(zip(found, _CELLS))]
    above = F.col("tp") + F.col("fp") - F.col("p") - F.col("n")
    level = F.when(above < fineness, above).otherwise(fineness + F.floor(fineness * F.log(above / fineness)))
    whole = Window.partitionBy("model", "range")
    tp, fp = (F.col(c) - F.min(F.col(c) - F.col(own)).over(whole) for c, own in (("tp", "p"), ("fp", "n")))
    inside = (metrics.running_counts(scored, ["model"], also=[*counts, *seeds]).withColumn("range", level.cast("long"))
              .withColumns({"tp": tp.cast("double"), "fp": fp.cast("double")}))
    positives, negatives = F.sum("p"), F.sum("n")
    return inside.groupBy("model", "range").agg(
        *[F.sum(f"n{i}").alias(f"n{i}") for i in range(4)], *[F.coalesce(F.min(f"seed{i}"), F.lit(0).cast("long")).alias(f"seed{i}") for i in range(4)],
        F.coalesce(F.try_divide(F.sum(F.col("n") * (F.col("tp") - F.col("p") / 2)), positives * negatives), F.lit(0.5)).alias("wins"),
        F.coalesce(F.try_divide(F.sum(F.col("p") * F.col("tp")), positives * positives), F.lit(1.0)).alias("ahead1"),
        F.coalesce(F.try_divide(F.sum(F.col("p") * F.col("fp")), positives * negatives), F.lit(1.0)).alias("ahead0"))


def _replicate_sums(replicates: int):
    """For every replicate of a model: its rows by label and prediction, and the sums behind both ranking metrics."""
    def copies(part: pd.DataFrame, cell: int) -> np.ndarray:
        drawn = np.zeros((len(part), replicates))
        for i, (n, seed) in enumerate(zip(part[f"n{cell}"], part[f"seed{cell}"])):
            if n:
                drawn[i] = np.random.Generator(np.random.Philox(key=int(seed) & (2**64 - 1))).poisson(n, replicates)
        return drawn

    def run(key: tuple, ranges: pd.DataFrame) -> pd.DataFrame:
        ranges = ranges.sort_values("range")
        totals, above, auc, precision = np.zeros((4, replicates)), np.zeros((2, replicates)), np.zeros(replicates), np.zeros(replicates)
        for start in range(0, len(ranges), _CHUNK):
            part = ranges.iloc[start:start + _CHUNK]
            drawn = [copies(part, cell) for cell in range(4)]
            totals += [d.sum(axis=0) for d in drawn]
            negative, positive = drawn[0] + drawn[1], drawn[2] + drawn[3]
            wins, ahead1, ahead0 = (part[c].to_numpy()[:, None] for c in ("wins", "ahead1", "ahead0"))
            higher0, higher1 = (a + np.cumsum(d, axis=0) - d for a, d in zip(above, (negative, positive)))
            auc += (negative * (higher1 + positive * wins)).sum(axis=0)
            hits = higher1 + positive * ahead1
            chosen = hits + higher0 + negative * ahead0
            precision += (positive * np.divide(hits, chosen, out=np.zeros_like(hits), where=positive > 0)).sum(axis=0)
            above += [negative.sum(axis=0), positive.sum(axis=0)]
        return pd.DataFrame({"model": [key[0]], "sums": [np.concatenate([totals.ravel(), auc, precision])]})
    return run


def replicate_metrics(scored: DataFrame, replicates: int = REPLICATES) -> dict[str, dict[str, np.ndarray]]:
    """Per model, every metric in every replicate; NaN where a replicate leaves it undefined.

    ``scored`` has model, label, prediction (0 or 1) and score.
    """
    drawn = score_ranges(scored).groupBy("model").applyInPandas(_replicate_sums(replicates), "model string, sums array<double>")
    found = {}
    for r in drawn.collect():
        tn, fp, fn, tp, auc, precision = np.array(r["sums"]).reshape(6, -1)
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = lambda a, b: np.where(b > 0, a / b, 0.0)
            n, positives, negatives = tn + fp + fn + tp, fn + tp, tn + fp
            found[r["model"]] = {
                "accuracy": np.where(n > 0, (tp + tn) / n, np.nan), "precision": ratio(tp, tp + fp), "recall": ratio(tp, positives),
                "f1": ratio(2 * tp, 2 * tp + fp + fn),
                "roc_auc": np.where((positives > 0) & (negatives > 0), auc / (positives * negatives), np.nan),
                "pr_auc": np.where(positives > 0, precision / positives, np.nan)}
    return found


def metric_intervals(scored: DataFrame, estimates: DataFrame, replicates: int = REPLICATES) -> DataFrame:
    """Each model's metrics with the middle 95 % of their replicates: model, metric, estimate, low and high.

    ``estimates`` has a row per model with a column per metric; a NULL estimate has no interval.
    """
    drawn, rows = replicate_metrics(scored, replicates), []
    for r in estimates.collect():
        for metric in METRICS:
            values = drawn.get(r["model"], {}).get(metric, np.array([]))
            values = values[~np.isnan(values)]
            if r[metric] is None or not len(values):
                rows.append((r["model"], metric, r[metric], None, None))
            else:
                low, high = np.quantile(values, [0.025, 0.975], method="nearest")
                rows.append((r["model"], metric, r[metric], float(low), float(high)))
    return scored.sparkSession.createDataFrame(rows, "model string, metric string, estimate double, low double, high double")
