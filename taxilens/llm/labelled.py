"""Bounded training samples of labelled documents and small dense models fitted on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a classifier learns from, taken in hash order.
MAX_LABELLED = 20_000


def fold(doc_id: Column, folds: int) -> Column:
    """The cross-validation fold of a document, from the CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(-1)).cast("int")


def training_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column | None = None,
                    limit: int = MAX_LABELLED) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of at most ``limit`` labelled documents outside the held-out fold.

    Rows with a null id or label do not count.  The sample is small by its limit, so it is broadcast
    and the texts stay where they are.
    """
    rows = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    if held_out is not None:
        rows = rows.where(~held_out)
    rows = (rows.select("doc_id", F.col(label).cast("int").alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit).dropDuplicates(["doc_id"]))
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(rows), "doc_id")


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -500, 500)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights of a logistic model without intercept, by Newton's method with a ridge penalty on the mean loss."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ weights)
        slope = x.T @ (p - y) / len(y) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(y) + penalty * np.eye(x.shape[1])
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
