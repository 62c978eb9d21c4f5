"""Quality classifier by pairwise ranking.

A Bradley-Terry model learns from all pairs of a good and a poor document: the chance that the good one
wins is the logistic function of the difference of their strengths, and a strength is linear in
features of the whole text.  The decision threshold is the quantile of the strengths that
leaves the share of poor documents seen in training below it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.common import read_table
from taxilens.llm.labelled import fold, sigmoid

FOLDS = 5
HELD_OUT_FOLD = 0
#: Score at and above which a document is predicted to be good.
ACCEPT = 0.3
#: Documents of one label count together in pairs when their strengths lie in one step of this width.
STRENGTH_STEP = 1 / 16
BLOCK_ROWS = 4096

_SYMBOLS = [ord(c) for c in "#*$%&|<>{}[]\\^~_=+@"]
_MARKS = [ord(c) for c in ".,;:?'\"()-"]


def features(text: str | None) -> list[float]:
    """Language-neutral measures of a whole text; all are bounded or logarithmic, empty texts give the empty profile."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    n = max(1, len(words))
    size = max(1, len(data))
    kinds = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    upper, lower = kinds[65:91].sum(), kinds[97:123].sum()
    counts = Counter(words)
    repeated = sum(a == b for a, b in zip(words, words[1:]))
    triples = len(set(zip(words, words[1:], words[2:]))) if len(words) > 2 else max(0, len(words) - 2)
    lines = [line for line in data.split(b"\n") if line.strip()]
    return [
        np.log1p(len(words)),
        float(len(words) < 20),
        np.log1p(sum(map(len, words)) / n),
        upper / max(1, upper + lower),
        np.sqrt(kinds[_SYMBOLS].sum() / size),
        np.sqrt(kinds[33] / size),
        np.sqrt(kinds[_MARKS].sum() / size),
        np.sqrt(kinds[48:58].sum() / size),
        repeated / n,
        1 - triples / max(1, len(words) - 2),
        max(counts.values(), default=0) / n,
        len(counts) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        counts[b"|"] / n,
    ]


@dataclass(frozen=True)
class Ranking:
    """Feature centres and scales, strengths' weights, and the strength at the decision threshold."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def strengths(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.centre) / self.scale) @ self.weights

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Strengths on a scale from 0 to 1 that puts the threshold at ``ACCEPT``."""
        # Halving keeps far-off strengths apart where the logistic function would round to 0 or 1.
        return sigmoid((self.strengths(x) - self.threshold) / 2 + np.log(ACCEPT / (1 - ACCEPT)))


def _blocks(rows: Iterable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and labels of many rows as arrays."""
    rows = iter(rows)
    while block := list(islice(rows, BLOCK_ROWS)):
        yield np.array([row["x"] for row in block]), np.array([row["label"] for row in block])


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    found, starts = np.unique(keys[order], return_index=True)
    return found, np.add.reduceat(values[order], starts)


def _merged(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return _sum_by_key(np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]]))


def _moments(x: np.ndarray, label: np.ndarray, model: Ranking) -> tuple[np.ndarray, np.ndarray]:
    """Count, sums and products of the scaled features per label and step of strength."""
    z = np.column_stack([np.ones(len(x)), (x - model.centre) / model.scale])
    steps = np.floor(z[:, 1:] @ model.weights / STRENGTH_STEP).astype(int)
    return _sum_by_key(2 * steps + label, z[:, :, None] * z[:, None, :])


def _newton_step(keys: np.ndarray, moments: np.ndarray, weights: np.ndarray, penalty: float) -> np.ndarray:
    """Newton's step for the mean logistic loss over all pairs of a good and a poor document, with a ridge penalty."""
    good, poor = moments[keys % 2 == 1], moments[keys % 2 == 0]
    (n_good, x_good), (n_poor, x_poor) = [(m[:, 0, 0], m[:, 0, 1:]) for m in (good, poor)]
    lost = sigmoid((x_poor @ weights / n_poor)[None, :] - (x_good @ weights / n_good)[:, None])
    bend = lost * (1 - lost)
    pairs = n_good.sum() * n_poor.sum()
    slope = (n_good @ lost @ x_poor - lost @ n_poor @ x_good) / pairs + penalty * weights
    crossed = x_good.T @ bend @ x_poor
    curve = (np.tensordot(bend @ n_poor, good[:, 1:, 1:], 1) + np.tensordot(n_good @ bend, poor[:, 1:, 1:], 1)
             - crossed - crossed.T) / pairs + penalty * np.eye(len(weights))
    return np.linalg.solve(curve, slope)


def _between(strengths: RDD, below: int) -> float:
    """The middle between the ``below``-th smallest strength and the next."""
    ranked = strengths.sortBy(float).zipWithIndex()
    return float(np.mean(ranked.filter(lambda s: below - 1 <= s[1] <= below).keys().collect()))


def fit_ranking(blocks: RDD, penalty: float = 1e-3, steps: int = 30) -> Ranking:
    """Learn strengths from every pair of a good (1) and a poor (0) document in blocks of features and labels.

    Each step of Newton's method sums the documents by strength where they lie; the pairs are then weighed
    between these sums, whose number depends on the range of the strengths and not on the documents.
    With only one label, or none, nothing can be ranked: every strength is 0 and every document is accepted.
    """
    width = len(features(None))
    model = Ranking(np.zeros(width), np.ones(width), np.zeros(width), 0.0)

    def summed(model: Ranking) -> tuple[np.ndarray, np.ndarray]:
        none = np.zeros(0, dtype=int), np.zeros((0, width + 1, width + 1))
        return blocks.map(lambda block: _moments(*block, model)).treeAggregate(none, _merged, _merged)

    keys, moments = summed(model)
    if len(keys) < 2:
        return model
    total = moments.sum(0)
    centre = total[0, 1:] / total[0, 0]
    scale = np.sqrt(np.maximum(np.diag(total)[1:] / total[0, 0] - centre ** 2, 0)) + 1e-6
    # Sums differ in their last digits with the order of adding; rounding makes reruns agree.
    model = Ranking(centre.round(9), scale.round(9), np.zeros(width), 0.0)
    for _ in range(steps):
        step = _newton_step(*summed(model), model.weights, penalty)
        model = replace(model, weights=model.weights - step)
        # Smaller steps only follow documents that pass from one step of strength to the next.
        if np.abs(step).max() < 1e-3:
            break
    model = replace(model, weights=model.weights.round(6))
    poor = int(moments[keys % 2 == 0, 0, 0].sum())
    return replace(model, threshold=_between(blocks.flatMap(lambda block: model.strengths(block[0]).tolist()), poor))


def train(docs: DataFrame, labels: DataFrame, held_out: Column | None = None) -> Ranking:
    """Fit the ranking on every labelled document outside the held-out fold.

    Rows with a null id or label do not count.  Texts are measured where they lie; only their features meet the labels.
    """
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    seen = F.col("doc_id").isNotNull() if held_out is None else F.col("doc_id").isNotNull() & ~held_out
    marked = (labels.where(seen & F.col("quality").isin(0, 1))
              .groupBy("doc_id").agg(F.min("quality").cast("int").alias("label")))
    rows = docs.where(seen).select("doc_id", measured(F.col("text").cast("string")).alias("x")).join(marked, "doc_id")
    blocks = rows.select("x", "label").rdd.mapPartitions(_blocks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_ranking(blocks)
    finally:
        blocks.unpersist()


def score(text: Column, ranking: Ranking) -> Column:
    """Quality score of a text from 0 to 1."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([features(text) for text in texts]).reshape(len(texts), -1)
            yield pd.Series(ranking.scores(x) if len(texts) else [], dtype="float64")

    return scored(text.cast("string"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and prediction, learned without the held-out fold."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD
    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), train(docs, labels, held_out)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the classifier accepts; null and empty texts are judged by the empty profile."""
    ranking = train(docs, read_table(spark, data_dir, "labels"))
    return docs.where(score(F.col("text"), ranking) >= ACCEPT)
