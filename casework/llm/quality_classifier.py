"""Document quality scores from a kernel model on text statistics.

Random Fourier features approximate a Gaussian kernel over a text's statistics.
Each partition sums its share of the normal equations, Spark adds the shares,
and the driver solves a ridge regression whose size depends on the number of
features alone. Scores of labelled rows kept out of that fit calibrate it by
isotonic regression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.session import ensure_checkpoint_dir

STATISTICS = 12
FOURIER_FEATURES = 160
#: Width of the kernel in standard deviations of the statistics.
KERNEL_WIDTH = 4.0
RIDGE = 1e-3

_SYMBOLS = re.compile(r"[#*$%&|<>=_~^{}\\]")


def text_statistics(text: str | None) -> np.ndarray:
    """Statistics of a text's words, characters and lines; all zero for a null or empty text."""
    words = (text or "").split()
    if not words:
        return np.zeros(STATISTICS)
    n, chars = len(words), len(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    lines = [line for line in text.split("\n") if line]
    raw = text.encode("utf-8")
    upper = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return np.array([
        np.log1p(n), sum(map(len, words)) / n, len(set(words)) / n ** 0.9,
        len(set(trigrams)) / max(len(trigrams), 1), sum(a == b for a, b in zip(words, words[1:])) / n,
        min(len(_SYMBOLS.findall(text)) / n, 3), min(text.count("!") / n, 3), upper / chars,
        (len(raw) - len(raw.translate(None, b"0123456789"))) / chars,
        len(set(lines)) / max(len(lines), 1), min((text.count(".") + text.count(",")) / n, 3),
        min(max(map(len, words)), 100) / 100])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stats = np.array([text_statistics(t.as_py()) for t in batch.column(1)]).reshape(-1)
        values = pa.ListArray.from_arrays(pa.array(range(0, len(stats) + 1, STATISTICS), pa.int32()), pa.array(stats))
        yield pa.RecordBatch.from_arrays([batch.column(0), values], ["doc", "stats"])


@dataclass(frozen=True)
class QualityModel:
    """Standardisation, Fourier features, ridge weights and calibration."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    levels: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        """A constant and the Fourier features of each row of statistics."""
        waves = np.cos((stats - self.mean) / self.scale @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([np.ones((len(stats), 1)), waves])

    def score(self, stats: np.ndarray) -> np.ndarray:
        """The ridge score, or its calibrated value between 0 and 1 once there are levels."""
        raw = self.features(stats) @ self.weights
        return raw if self.levels is None else np.interp(raw, *self.levels)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, STATISTICS)


def _sum_equations(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    """This partition's share of the normal equations, one row per cell of the upper triangle."""
    size = FOURIER_FEATURES + 2
    total = np.zeros((size, size))
    for batch in batches:
        rows = np.hstack([model.features(_matrix(batch.column(0))), batch.column(1).to_numpy()[:, None]])
        total += rows.T @ rows
    upper = np.triu_indices(size)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["cell", "value"])


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(_matrix(batch.column(1))))], [batch.schema.names[0], "score"])


def isotonic_levels(scores: np.ndarray, positives: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing rates closest to the observed ones: mean score and rate of each pooled group."""
    groups: list[list[float]] = []
    for score, positive, count in zip(scores, positives, counts):
        groups.append([score * count, positive, count])
        while len(groups) > 1 and groups[-2][1] * groups[-1][2] >= groups[-1][1] * groups[-2][2]:
            last = groups.pop()
            groups[-1] = [a + b for a, b in zip(groups[-1], last)]
    return np.array([g[0] / g[2] for g in groups]), np.array([g[1] / g[2] for g in groups])


def fit(rows: DataFrame, seed: int = 11) -> QualityModel:
    """Learn from rows with doc, stats and label (0 or 1); a quarter of them calibrates the scores."""
    moments = rows.select(F.posexplode("stats").alias("i", "x")).groupBy("i").agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s")).collect()
    if not moments:
        raise ValueError("no labelled documents to learn from")
    mean, scale = np.zeros(STATISTICS), np.ones(STATISTICS)
    for r in moments:
        mean[r["i"]], scale[r["i"]] = r["m"], r["s"] or 1.0
    rng = np.random.default_rng(seed)
    model = QualityModel(mean, scale, rng.normal(size=(STATISTICS, FOURIER_FEATURES)) / KERNEL_WIDTH, rng.uniform(0, 2 * np.pi, FOURIER_FEATURES))
    aside = F.pmod(F.xxhash64("doc"), F.lit(4)) == 0
    cells = (rows.where(~aside).select("stats", F.col("label").cast("double"))
             .mapInArrow(partial(_sum_equations, model=model), "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).collect())
    size = FOURIER_FEATURES + 2
    equations, upper = np.zeros((size, size)), np.triu_indices(size)
    for r in cells:
        i, j = upper[0][r["cell"]], upper[1][r["cell"]]
        equations[i, j] = equations[j, i] = r["value"]
    inner = equations[:-1, :-1] + RIDGE * max(equations[0, 0], 1.0) * np.diag([0.0] + [1.0 / FOURIER_FEATURES] * FOURIER_FEATURES)
    weights = np.linalg.lstsq(inner, equations[:-1, -1], rcond=None)[0]
    model = QualityModel(model.mean, model.scale, model.directions, model.phases, weights)
    kept = rows.where(aside).select("label", "stats").mapInArrow(partial(_score, model=model), "label int, score double")
    levels = (kept.groupBy(F.round("score", 3).alias("score"))  # a few thousand levels at most
              .agg(F.sum("label").alias("positive"), F.count("*").alias("n")).orderBy("score").collect())
    if not levels:
        return QualityModel(model.mean, model.scale, model.directions, model.phases, weights, (np.array([0.0, 1.0]), np.array([0.0, 1.0])))
    pooled = isotonic_levels(*(np.array([r[c] for r in levels], float) for c in ("score", "positive", "n")))
    return QualityModel(model.mean, model.scale, model.directions, model.phases, weights, pooled)


def quality_scores(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """``id_col`` and score (0 to 1, higher: label 1 likelier) of every document.

    Labels are learned from the rows of ``labels`` for which ``learn`` holds;
    null labels and labels without a document are ignored. Only the text enters a
    score: null and empty texts share one, and repeated rows score alike. Without
    any usable label the function raises ValueError, unless there are no documents
    at all, which give no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = docs.schema[id_col].dataType.simpleString()
    described = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).mapInArrow(
        _describe, f"doc {key}, stats array<double>").checkpoint()
    if described.isEmpty():
        return described.select(F.col("doc").alias(id_col), F.lit(0.0).alias("score"))
    known = labels.where(learn).select(F.col(id_col).alias("doc"), F.col(label_col).cast("int").alias("label")).where("label IS NOT NULL")
    model = fit(described.join(known, "doc").select("doc", "stats", "label"))
    return described.mapInArrow(partial(_score, model=model), f"doc {key}, score double").withColumnRenamed("doc", id_col)
