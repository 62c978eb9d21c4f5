"""Quality rules: exact text statistics with fixed limits, then a calibrated n-gram classifier.

The classifier is a logistic regression over hashed word and character n-grams of the whole text.  It is
trained on labelled rows, its margin is turned into a probability on labelled rows that it has not seen,
and texts are scored in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.common import read_table
from taxilens.llm.hashing import MIX, PLACE_FACTORS, word_hashes
from taxilens.llm.labelled import fit_logistic, sigmoid, training_sample

MIN_WORDS = 50
#: Largest share of words in repeated three-word windows, in per cent.
MAX_REPEATED_PERCENT = 50
#: Probability of good quality below which a text is dropped.
MIN_PROBABILITY = 0.3

#: Most labelled rows used for training; every fifth of them calibrates.
TRAINING_ROWS = 8_000
CALIBRATION_SHARE = 5
#: Hash buckets of each n-gram family: words, word pairs, and strings of three and four bytes.
BUCKET_BITS = 13
FAMILIES = 4

_SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\x0c\r"
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, lines equal to an earlier line, and words in repeated three-word windows."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += 1
        elif line.strip(_SPACES):
            seen.add(line)
    in_windows = 0
    if len(words) > 3:
        codes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
        windows = (codes[:-2] * PLACE_FACTORS[0] ^ (codes[1:-1] * PLACE_FACTORS[1] + (codes[2:] * PLACE_FACTORS[2] ^ MIX))) * MIX
        _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
        repeats = counts[which] > 1
        again = np.zeros(len(words), dtype=bool)
        for place in range(3):
            again[place:place + len(repeats)] |= repeats
        in_windows = int(again.sum())
    return (len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, _SYMBOLS)), repeated_lines, in_windows)


def ngram_profile(text: str | None) -> np.ndarray:
    """Square roots of the n-gram shares in each hash bucket, one family after the other; zeros for an empty text."""
    size = 1 << BUCKET_BITS
    profile = np.zeros(FAMILIES * size)
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    words = word_hashes(data)
    codes = data.astype(np.uint64)
    threes = codes[:-2] << np.uint64(16) | codes[1:-1] << np.uint64(8) | codes[2:] if len(data) > 2 else codes[:0]
    fours = threes[:-1] << np.uint64(8) | codes[3:] if len(data) > 3 else codes[:0]
    for family, grams in enumerate((words, words[:-1] * PLACE_FACTORS[3] + words[1:], threes, fours)):
        if len(grams):
            buckets = (grams * MIX >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
            profile[family * size:(family + 1) * size] = np.sqrt(np.bincount(buckets, minlength=size) / len(grams))
    return profile


@dataclass(frozen=True)
class NgramModel:
    """Weights per hash bucket and the line that turns a margin into log-odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, text: str | None) -> float:
        return float(sigmoid(self.slope * (ngram_profile(text) @ self.weights) + self.offset))


def train(docs: DataFrame, labels: DataFrame) -> NgramModel:
    """Fit and calibrate the classifier on at most ``TRAINING_ROWS`` labelled documents.

    Without rows of both labels nothing is learned and every text has probability one half.
    """
    @F.udf(VectorUDT())
    def profile(text):
        values = ngram_profile(text)
        filled = np.flatnonzero(values)
        return Vectors.sparse(len(values), filled, values[filled])

    sample = (training_sample(docs, labels, "quality", limit=TRAINING_ROWS)
              .select("text", F.col("label").cast("double").alias("label"),
                      (F.crc32(F.concat(F.lit("calibrate"), F.col("doc_id").cast("string"))) % CALIBRATION_SHARE == 0).alias("calibrates")))
    fitting = sample.where("not calibrates").select("label", profile("text").alias("features"))
    if fitting.select("label").distinct().count() < 2:
        return NgramModel(np.zeros(FAMILIES << BUCKET_BITS), 1.0, 0.0)
    model = LogisticRegression(regParam=1e-3, maxIter=50, standardization=False).fit(fitting)
    weights = model.coefficients.toArray()

    @F.pandas_udf("double")
    def margin(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: float(ngram_profile(text) @ weights)).astype("float64")

    unseen = sample.where("calibrates").select("label", margin("text").alias("margin")).toPandas()
    if unseen["label"].nunique() < 2:
        return NgramModel(weights, 1.0, float(model.intercept))
    line = np.column_stack((unseen["margin"], np.ones(len(unseen))))
    slope, offset = fit_logistic(line, unseen["label"].to_numpy(), penalty=1e-4)
    return NgramModel(weights, float(slope), float(offset))


def judge(docs: DataFrame, model: NgramModel) -> DataFrame:
    """``doc_id``, the statistics, ``base_failed``, ``probability`` of good quality and ``kept`` for every document.

    Null texts count as empty; empty and short texts fail the limits.
    """
    def rated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in STATISTICS.split(", ")]
        for batch in batches:
            rows = pd.DataFrame([statistics(text) for text in batch["text"]], columns=names, index=batch.index)
            rows.insert(0, "doc_id", batch["doc_id"])
            yield rows.assign(probability=[model.probability(text) for text in batch["text"]])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rated_docs = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInPandas(
        rated, f"doc_id {id_type}, {STATISTICS}, probability double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return rated_docs.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("probability") >= MIN_PROBABILITY))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's statistics and whether the rules keep it."""
    docs = read_table(spark, data_dir, "documents")
    judged = judge(docs, train(docs, read_table(spark, data_dir, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "probability")
