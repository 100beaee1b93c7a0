"""A quality classifier for documents: regularised quadratic discriminant analysis.

Each document becomes a vector of transformed text statistics.  Each class has
a mean and a covariance that is shrunk towards the covariance of both classes
and then towards a multiple of the identity, so it can always be inverted.
The score compares the two log densities, which need the Mahalanobis distance
to each mean; the inverted Cholesky factors for it are computed once per model.

Spark sums the moments over all labelled documents, so only a few hundred
numbers reach the driver, whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from alertlake.llm.workers import tidy
from alertlake.session import cut_lineage

N_STATISTICS = 10
SHRINKAGES = [(pooling, ridge) for pooling in (0.1, 0.5, 0.9) for ridge in (0.0001, 0.001, 0.01, 0.1)]
KINDS = np.zeros((4, 256), bool)  # byte values: upper-case letters, digits, sentence marks, symbols
KINDS[0, 65:91] = KINDS[1, 48:58] = True
KINDS[2, list(b".,;:?'\"-()")] = True
KINDS[3, list(b"!#$%&*+/<=>@[\\]^_`{|}~")] = True


def _log_odds(part: float, whole: float) -> float:
    return np.log((part + 0.5) / (whole - part + 0.5))


def statistics(text: str | None) -> list[float]:
    """Length, word length, line length, and the log odds of upper case, digits,
    sentence marks, symbols, distinct words, words that repeat the one before,
    and distinct lines.  An empty or null text has the values of no words."""
    data = (text or "").encode("utf-8", "replace")
    upper, digits, marks, symbols = KINDS @ np.bincount(
        np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), data.split(b"\n")
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    return [
        np.log1p(len(words)), np.log((len(data) + 1) / (len(words) + 1)),
        np.log((len(words) + 1) / len(lines)),
        _log_odds(upper, len(data)), _log_odds(digits, len(data)), _log_odds(marks, len(data)),
        _log_odds(symbols, len(data)), _log_odds(len(set(words)), len(words)),
        _log_odds(repeats, len(words)), _log_odds(len(set(lines)), len(lines)),
    ]


@dataclass(frozen=True)
class Discriminant:
    """Means, inverted Cholesky factors and constants of class 0 and class 1."""

    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        density = [c - 0.5 * np.square((x - m) @ w.T).sum(axis=1)
                   for m, w, c in zip(self.means, self.whiteners, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


@dataclass(frozen=True)
class Constant:
    """The model of labels that don't hold both classes."""

    score: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.full(len(x), self.score)


def text_statistics(text: Column | str) -> Column:
    """The statistics of a text column as an array."""
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(statistics)

    @pandas_udf("array<double>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from tidy(described)(batches)

    return run(text)


def _moments(labelled: DataFrame) -> dict[tuple[bool, int], np.ndarray]:
    """For both parts of the rows and both labels, the sums of 1, of each statistic and of
    each product of two.  ``tuning`` marks the part that shrinkages are compared on."""
    x = F.array(F.lit(1.0), *(F.col("statistics")[i] for i in range(N_STATISTICS)))
    n = N_STATISTICS + 1
    sums = [F.sum(x[i] * x[j]) for i in range(n) for j in range(n)]
    rows = labelled.groupBy("tuning", "label").agg(F.array(*sums)).collect()
    return {(r[0], r[1]): np.array(r[2]).reshape(n, n) for r in rows}


def discriminant(moments: list[np.ndarray], pooling: float, ridge: float) -> Discriminant:
    """The model of two classes' moments.  ``pooling`` and ``ridge`` are the weights of the
    common covariance and of the identity."""
    counts = np.array([m[0, 0] for m in moments])
    means = np.array([m[0, 1:] for m in moments]) / counts[:, None]
    covariances = [m[1:, 1:] / c - np.outer(u, u) for m, c, u in zip(moments, counts, means)]
    common = np.average(covariances, axis=0, weights=counts)
    whiteners, constants = [], []
    for covariance, count in zip(covariances, counts):
        shrunk = (1 - pooling) * covariance + pooling * common
        level = max(np.trace(shrunk) / N_STATISTICS, 1e-9)
        factor = np.linalg.cholesky((1 - ridge) * shrunk + ridge * level * np.eye(N_STATISTICS))
        whiteners.append(np.linalg.inv(factor))
        constants.append(np.log(count / counts.sum()) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(whiteners), np.array(constants))


def fit(labelled: DataFrame) -> Discriminant | Constant:
    """Learn from rows with the ``statistics`` of a text and a ``label`` (0 or 1; others are
    left out).  Repeated rows count as often as they are there.

    A quarter of the rows chooses among ``SHRINKAGES`` those whose model, learned from the
    other rows, gives them the smallest log loss; all rows then give the final model.  With
    labels of one class only, every score is that class; with none, every score is one half.
    """
    tuning = F.pmod(F.xxhash64("statistics"), F.lit(4)) == 0
    labelled = cut_lineage(labelled.where(F.col("label").isin(0, 1))
                           .select("statistics", F.col("label").cast("int"), tuning.alias("tuning")))
    moments = _moments(labelled)
    classes = {label for _, label in moments}
    if len(classes) < 2:
        return Constant(float(classes.pop()) if classes else 0.5)
    whole = [sum(m for (_, own), m in moments.items() if own == label) for label in (0, 1)]
    if len(moments) < 4:  # too few rows to hold some back
        return discriminant(whole, *SHRINKAGES[-1])
    models = [discriminant([moments[False, 0], moments[False, 1]], *s) for s in SHRINKAGES]

    @pandas_udf("array<double>")
    def losses(rows: pd.Series, labels: pd.Series) -> pd.Series:
        x, sure = np.stack(rows), np.where(labels == 1, 1.0, -1.0)
        chances = [0.5 + sure * (m.scores(x) - 0.5) for m in models]
        return pd.Series(list(-np.log(np.maximum(chances, 1e-12)).T))

    found = labelled.where("tuning").select(losses("statistics", "label").alias("loss"))
    means = found.agg(*(F.avg(F.col("loss")[i]) for i in range(len(models)))).first()
    return discriminant(whole, *SHRINKAGES[int(np.argmin(means))])


def quality_score(text: Column | str, model: Discriminant | Constant) -> Column:
    """The model's score of a text column, from 0 to 1."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([statistics(t) for t in texts], float).reshape(-1, N_STATISTICS)
            yield pd.Series(model.scores(x))

    @pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from tidy(score)(batches)

    return run(text)
