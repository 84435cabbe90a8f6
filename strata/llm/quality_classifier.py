"""Quality classifier: a linear support vector machine over naive-Bayes-scaled n-gram indicators.

Each text is the set of its n-grams (single words, word pairs and three-byte
runs, hashed). An indicator is scaled by the log ratio of how often the two
classes hold it, and a hinge-loss model is fitted on the scaled indicators by
dual coordinate descent. A logistic curve over held-back margins turns a margin
into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.hashing import byte_grams, word_runs, words_of
from strata.llm.training import training_sample

BITS = 18
#: A word pair of one word twice also sets the first buckets, by how often such pairs occur.
DOUBLED = np.array([2, 8, 32])


def indicators(text: str | None, seen: np.ndarray) -> np.ndarray:
    """Sorted distinct n-gram buckets of a text. `seen` is a cleared buffer of 2**BITS flags, and is left cleared."""
    words = words_of(text)
    single = word_runs(words, 1)
    for runs in (single, word_runs(words, 2)):
        seen[(runs >> np.uint64(64 - BITS)).astype(np.int64)] = True
    doubled = int((single[1:] == single[:-1]).sum())
    seen[:3] |= doubled >= DOUBLED
    for part in byte_grams(text, 3, BITS) if words else ():
        seen[part] = True
    found = np.flatnonzero(seen)
    seen[found] = False
    return found


@dataclass(frozen=True)
class QualityModel:
    """Per bucket the weight times the log-count ratio, and the squared ratio; then bias and logistic curve."""

    weight: np.ndarray
    square: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weight[found].sum() / np.sqrt(self.square[found].sum() + 1e-9)) + self.bias

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve of y over x, by Newton's method with smoothed targets."""
    n1, n0 = y.sum(), len(y) - y.sum()
    target = np.where(y == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    design, beta = np.stack([x, np.ones_like(x)], 1), np.array([1.0, 0.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        curve = design.T @ (design * (p * (1 - p) + 1e-6)[:, None]) + 1e-3 * np.eye(2)
        beta = beta - np.linalg.solve(curve, design.T @ (p - target) + 1e-3 * beta)
    return float(beta[0]), float(beta[1])


def fit(rows: list[np.ndarray], label: np.ndarray, cost: float = 1.0, epochs: int = 15, smooth: float = 1.0) -> QualityModel:
    """Fit on indicator sets with labels 0 and 1; one row in five only sets the logistic curve."""
    size, rng = 1 << BITS, np.random.default_rng(11)
    if not len(rows) or label.min() == label.max():
        share = float(label.mean()) if len(rows) else 0.5
        return QualityModel(np.zeros(size, np.float32), np.ones(size, np.float32), 0.0, 0.0,
                            30.0 * np.sign(share - 0.5))
    order = rng.permutation(len(rows))
    back, used = order[: len(rows) // 5], order[len(rows) // 5:]
    counts = [np.bincount(np.concatenate([rows[i] for i in used if label[i] == c] or [np.empty(0, np.int64)]),
                          minlength=size) + smooth for c in (0, 1)]
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    square, sign = ratio**2, np.where(label == 1, 1.0, -1.0)
    scale = {i: ratio[rows[i]] / np.sqrt(square[rows[i]].sum() + 1e-9) for i in used}
    weight, bias, alpha = np.zeros(size), 0.0, np.zeros(len(rows))
    for _ in range(epochs):
        for i in rng.permutation(used):
            gap = sign[i] * (weight[rows[i]] @ scale[i] + bias) - 1
            new = min(max(alpha[i] - gap / 2.0, 0.0), cost)  # rows have length 1, and the bias adds 1
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weight[rows[i]] += step * scale[i]
                bias, alpha[i] = bias + step, new
    model = QualityModel((weight * ratio).astype(np.float32), square.astype(np.float32), bias, 1.0, 0.0)
    check = back if len(set(label[back])) == 2 else order
    return QualityModel(model.weight, model.square, bias,
                        *fit_logistic(np.array([model.margin(rows[i]) for i in check]), label[check]))


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 6000) -> QualityModel:
    """Fit on at most max_rows labelled documents (doc_id, quality); without any, every text scores alike."""
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(1 << BITS, bool)
        for part in batches:
            yield pd.DataFrame({"found": [indicators(t, seen).astype(np.int32).tobytes() for t in part["text"]],
                                "label": part["label"]})

    rows = (training_sample(docs, labels, "quality", max_rows).withColumn("label", F.col("label").cast("int"))
            .mapInPandas(extract, "found binary, label int").toPandas())
    rows = rows.sort_values(["found", "label"])  # partitions may arrive in any order
    return fit([np.frombuffer(x, np.int32) for x in rows["found"]], rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """docs with a column `quality_score`, the probability of label 1 (replaced if there is one).

    Every row gets a score, null and empty texts too: that of a text without any n-gram.
    """
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen = np.zeros(1 << BITS, bool)
        for texts in batches:
            margins = np.array([model.margin(indicators(t, seen)) for t in texts], float)
            yield pd.Series(model.probability(margins))

    scored = F.pandas_udf(score, "double").asNondeterministic()  # never evaluated twice in one plan
    return docs.withColumn("quality_score", scored(F.col(text)))
