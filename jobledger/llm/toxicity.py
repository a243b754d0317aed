"""Toxicity scores from logistic regression, trained with FTRL-proximal steps.

Features are hashed words, pairs of neighbouring words and pairs with one word between.
Each feature learns at its own rate, and the L1 penalty keeps only those that matter, so the
weights are small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.llm.storage import small_batches
from jobledger.llm.words import mix, word_hashes

BITS = 20


@dataclass(frozen=True)
class Training:
    """``sample`` bounds the labelled texts used and ``features`` their features (4 bytes each) altogether.

    The other numbers are FTRL's own.
    """

    sample: int = 16_000
    features: int = 100_000_000
    passes: int = 3
    rate: float = 1.0
    smoothing: float = 1.0
    l1: float = 8.0
    l2: float = 1.0


@dataclass(frozen=True)
class Model:
    bias: float
    features: np.ndarray  # sorted
    weights: np.ndarray

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; null and empty texts get the bias alone."""
        found = features(text)
        if len(self.features):
            at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
            total = self.bias + self.weights[at][self.features[at] == found].sum()
        else:
            total = self.bias
        return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def features(text: str | None) -> np.ndarray:
    """The distinct feature numbers of a text."""
    words = word_hashes(text)
    near = mix(words[:-1] * np.uint64(3) + words[1:])
    skip = mix(words[:-2] * np.uint64(5) + words[2:])
    return np.unique(np.concatenate([words, near, skip]) >> np.uint64(64 - BITS)).astype(np.int64)


def _fit(rows: list[tuple[np.ndarray, int]], how: Training) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and weights; the last number is the bias."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    bias = 1 << BITS

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == bias, 0, how.l1), 0)
        return -shrunk / ((how.smoothing + np.sqrt(n[at])) / how.rate + how.l2)

    for _ in range(how.passes):
        for found, label in rows:
            at = np.append(found.astype(np.int64), bias)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            grown = n[at] + error * error
            z[at] += error - (np.sqrt(grown) - np.sqrt(n[at])) / how.rate * w
            n[at] = grown
    every = np.arange(len(z))
    w = weights(every)
    kept = np.flatnonzero((w != 0) | (every == bias))
    return kept, w[kept]


def train(docs: DataFrame, labels: DataFrame, how: Training = Training(), id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic") -> Model:
    """Fit on at most about ``how.sample`` labelled texts, drawn by a hash of their id.

    ``labels`` has ``id_col`` and ``label_col`` (0 or 1); null labels and ids without a text are
    left out.  Without any labelled text the model scores everything 0.5.
    """
    small_batches(docs.sparkSession)
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    share = min(1.0, how.sample / max(1, marked.count()))
    chosen = marked.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [features(text).astype(np.int32).tobytes() for text in rows["text"]]
            yield pd.DataFrame({"id": rows["id"], "label": rows["label"], "found": found})

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, room = [], how.features
        for batch in batches:  # in hashed order, so those that still fit are a fair sample
            for found, label in zip(batch["found"], batch["label"]):
                room -= len(found) // 4
                if room >= 0:
                    rows.append((np.frombuffer(found, np.int32), label))
        found, weights = _fit(rows, how)
        yield pd.DataFrame({"feature": found, "weight": weights})

    prepared = texts.mapInPandas(prepare, "id bigint, label int, found binary")
    # One task sees the sample, which is bounded, in an order that does not follow the ids.
    fitted = (prepared.repartition(1).sortWithinPartitions(F.xxhash64("id", F.lit(1)))
              .mapInPandas(fit, "feature bigint, weight double").toPandas().sort_values("feature"))
    if fitted.empty:
        return Model(0.0, np.empty(0, np.int64), np.empty(0))
    return Model(float(fitted["weight"].iloc[-1]), fitted["feature"].to_numpy()[:-1], fitted["weight"].to_numpy()[:-1])


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability in ``score_col`` that the whole text is toxic."""
    small_batches(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score, na_action=None).astype(float)

    return docs.withColumn(score_col, score(F.col(text_col)))
