"""A quality classifier that learns from trusted and unlabelled texts only.

Positive-unlabelled learning: the risk on the unknown poor texts is the risk on
all texts minus the share that good ones have in it, which is kept from falling
below zero (the non-negative unbiased risk).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.vectors import summed
from tipoff.llm.words import split_words

# Labelled rows to learn from: trusted texts, and texts whose labels are not
# read. More rows leave the training as it is.
TRUSTED = 4000
UNLABELLED = 12000

_MARKS = np.array([b for b in range(33, 127) if not chr(b).isalnum()])
N_FEATURES = len(_MARKS) + 12


def text_features(text: bytes | None) -> np.ndarray:
    """Shares of characters, words and lines that tell prose from junk; no word identities."""
    text = text or b""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size = max(len(text), 1)
    words = split_words(text)
    n, distinct = max(len(words), 1), len(set(words))
    lines = text.split(b"\n")
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    own = [np.log1p(len(words)), np.log1p(len(text)) - np.log1p(len(words)), distinct / n,
           np.log1p(distinct) / np.log1p(n), repeats / n, upper / max(upper + lower, 1),
           counts[48:58].sum() / size, counts[10] / size, counts[32] / size, counts[128:].sum() / size,
           len(set(lines)) / len(lines), float(not words)]
    return np.concatenate([np.sqrt(counts[_MARKS] / size), own]).astype(np.float32)


def _standard(features: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return np.clip((features - mean) / spread, -8, 8)


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        x = _standard(features, self.mean, self.spread)
        w1, b1, w2, b2 = self.weights
        return 1 / (1 + np.exp(-(np.maximum(x @ w1 + b1, 0) @ w2 + b2)))


def fit_positive_unlabelled(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, mean: np.ndarray,
                            spread: np.ndarray, hidden: int = 24, steps: int = 1500, rate: float = 0.01,
                            decay: float = 1e-4, seed: int = 7) -> QualityModel:
    """Minimises the non-negative risk of a small network with the logistic loss.

    ``prior`` is the share of good texts among the unlabelled; ``mean`` and
    ``spread`` put the features on one scale. When the estimated
    risk on poor texts is below zero, the step reduces the overfitting that
    caused it instead of the risk.
    """
    rng = np.random.default_rng(seed)
    p, u = (_standard(x, mean, spread) for x in (trusted, unlabelled))
    w = [rng.normal(0, p.shape[1] ** -0.5, (p.shape[1], hidden)), np.zeros(hidden),
         rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in w]
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -40, 40)))
    for step in range(1, steps + 1):
        hp, hu = (np.maximum(x @ w[0] + w[1], 0) for x in (p, u))
        zp, zu = hp @ w[2] + w[3], hu @ w[2] + w[3]
        poor_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        # gradients of the losses with respect to the outputs
        good = -prior * sigmoid(-zp) / len(p)
        poor_p, poor_u = -prior * sigmoid(zp) / len(p), sigmoid(zu) / len(u)
        gp, gu = (good + poor_p, poor_u) if poor_risk >= 0 else (-poor_p, -poor_u)
        dp, du = (np.outer(g, w[2]) * (h > 0) for g, h in ((gp, hp), (gu, hu)))
        grads = [p.T @ dp + u.T @ du + decay * w[0], dp.sum(0) + du.sum(0),
                 hp.T @ gp + hu.T @ gu + decay * w[2], np.array([gp.sum() + gu.sum()])]
        for x, g, (m, v) in zip(w, grads, moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            x -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, spread, w)


def good_share(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled, from the scores of both.

    Above any score lie at least as many unlabelled texts as good ones among them,
    and these are spread like the trusted. The score at which that leaves least
    room decides; half of the trusted texts lie above it at least, for a steady count.
    """
    levels = np.quantile(trusted, np.linspace(0, 0.5, 51))
    shares = [(unlabelled >= x).mean() / (trusted >= x).mean() for x in levels]
    return float(np.clip(min(shares), 0.01, 0.99))


def _features(rows: DataFrame) -> np.ndarray:
    """Features of a bounded set of texts, computed on the executors."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(t.as_py()).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())], names=["id", "x"])

    found = sorted((r["id"], bytes(r["x"])) for r in rows.mapInArrow(compute, "id long, x binary").collect())
    return np.frombuffer(b"".join(x for _, x in found), np.float32).reshape(-1, N_FEATURES).astype(float)


def _mean_and_spread(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of each feature over all texts."""
    def moments(column: pa.Array) -> np.ndarray:
        x = np.stack([text_features(t.as_py()) for t in column]).astype(float)
        return np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)])

    found = summed(texts.select("text"), moments, "double")
    mean, square = found[1:].reshape(2, -1) / found[0]
    return mean, np.sqrt(np.maximum(square - mean * mean, 0)) + 1e-3


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                text_col: str = "text", trusted: int = TRUSTED, unlabelled: int = UNLABELLED) -> QualityModel | None:
    """Learns from documents labelled 1 and from documents whose labels are not read.

    Up to ``trusted`` and ``unlabelled`` rows of ``labels``, by a hash of the id,
    give the two sets; the features' scale comes from all documents. The share of
    good texts is estimated from fits to half of the trusted texts, by the scores
    of the other half. None where there is no trusted text.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))

    def some(rows: DataFrame, n: int) -> np.ndarray:
        ids = rows.select(F.col(id_col).cast("long").alias("id")).where("id is not null")
        return _features(texts.join(F.broadcast(ids.orderBy(F.xxhash64("id"), "id").limit(n)), "id"))

    good = some(labels.where(F.col(label_col) == 1), trusted)
    if not len(good):
        return None
    everything = some(labels, unlabelled)
    mean, spread = _mean_and_spread(texts)
    prior = 0.5
    for _ in range(2):  # the first estimate only serves a fit that tells the classes apart better
        model = fit_positive_unlabelled(good[::2], everything, prior, mean, spread)
        prior = good_share(model.score(good[1::2] if len(good) > 1 else good), model.score(everything))
    return fit_positive_unlabelled(good, everything, prior, mean, spread)


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher is better) of every document.

    Null and empty texts are scored like any other; without a model every score is 0.5.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.full(batch.num_rows, 0.5)
            if model is not None and batch.num_rows:
                found = model.score(np.stack([text_features(t.as_py()) for t in batch.column("text")]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.float64())], names=["id", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(score, "id long, score double"))
