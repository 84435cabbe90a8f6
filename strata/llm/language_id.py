"""Language identification by averaged subword embeddings with a linear softmax.

A text is the average of the embeddings of its hashed runs of three and four
bytes; a softmax over a linear map of that average gives the language. Both are
trained together by stochastic gradient descent. As averaging and mapping are
linear, each bucket's share in the outcome is tabled once before scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.hashing import byte_grams
from strata.llm.training import training_sample

BITS, WIDTH = 16, 16
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


def subword_buckets(text: str | None) -> Iterator[np.ndarray]:
    for n in (3, 4):
        yield from byte_grams(text, n, BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Logits per bucket and language, the bias, the temperature and the least score of an accepted answer."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float
    least: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, its probability, whether that is high enough); `und` without letters."""
        if not self.languages or text is None or not LETTER.search(text):
            return UNKNOWN, 0.0, False
        total, count = np.zeros(len(self.languages)), 0
        for part in subword_buckets(text):
            total += self.logits[part].sum(0, dtype=np.float64)
            count += len(part)
        p = softmax((total / max(count, 1) + self.bias) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] >= self.least)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(rows: list[tuple[np.ndarray, np.ndarray]], label: np.ndarray, languages: list[str], epochs: int = 8,
        rate: float = 2.0, precision: float = 0.99) -> LanguageModel:
    """Fit on (buckets, shares) rows; one row in five sets the temperature and the rejection bound.

    The bound is the smallest score above which the held-back answers reach `precision`.
    """
    rng = np.random.default_rng(5)
    table, head = rng.normal(0, 0.1, (1 << BITS, WIDTH)), rng.normal(0, 0.1, (WIDTH, len(languages)))
    bias, order = np.zeros(len(languages)), rng.permutation(len(rows))
    back, used = order[: len(rows) // 5], order[len(rows) // 5:]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(used):
            buckets, share = rows[i]
            mean = share @ table[buckets]
            slope = softmax(mean @ head + bias)
            slope[label[i]] -= 1
            pull = head @ slope
            head -= 0.1 * step * np.outer(mean, slope)
            bias -= 0.01 * step * slope
            table[buckets] -= 10 * step * share[:, None] * pull
    logits = table @ head
    check = back if len(back) else order
    out = np.array([rows[i][1] @ logits[rows[i][0]] + bias for i in check])
    loss = lambda t: -np.log(softmax(out / t)[np.arange(len(check)), label[check]] + 1e-12).mean()
    temperature = min(np.geomspace(0.2, 5, 30), key=loss)
    p = softmax(out / temperature)
    score, right = p.max(1), p.argmax(1) == label[check]
    falling = np.argsort(-score, kind="stable")
    good = np.flatnonzero(np.cumsum(right[falling]) >= precision * np.arange(1, len(check) + 1))
    least = float(score[falling][good[-1]]) if len(good) else 1.0
    return LanguageModel(languages, logits.astype(np.float32), bias, float(temperature), least)


def train_language(docs: DataFrame, max_rows: int = 3000) -> LanguageModel:
    """Fit on at most max_rows documents with text and a known `lang`."""
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            counts = [np.bincount(np.concatenate([np.empty(0, np.uint32), *subword_buckets(t)]), minlength=1 << BITS)
                      for t in part["text"]]
            found = [np.flatnonzero(c) for c in counts]
            yield pd.DataFrame({"found": [f.astype(np.int32).tobytes() for f in found],
                                "counts": [c[f].astype(np.int32).tobytes() for f, c in zip(found, counts, strict=True)],
                                "label": part["label"]})

    sample = training_sample(docs, docs.where("text IS NOT NULL"), "lang", max_rows)
    rows = sample.mapInPandas(extract, "found binary, counts binary, label string").toPandas()
    rows = rows[rows["found"].map(len) > 0].sort_values(["found", "label"])
    languages = sorted(set(rows["label"]))
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0), 1.0, 1.0)
    counts = [np.frombuffer(x, np.int32) for x in rows["counts"]]
    shares = [(np.frombuffer(f, np.int32), c / c.sum()) for f, c in zip(rows["found"], counts, strict=True)]
    return fit(shares, rows["label"].map(languages.index).to_numpy(), languages)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """docs with a struct column `language`: lang, score, accepted (false where the score is too low to trust).

    Every row gets an answer; a null text or one without letters is `und` with
    score 0. A column called `language` is replaced.
    """
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "accepted"])

    answer = F.pandas_udf(predict, "lang string, score double, accepted boolean").asNondeterministic()
    return docs.withColumn("language", answer(F.col(text)))
