"""Toxicity by gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is learned from labelled rows: words that stand in many different contexts of toxic texts
and hardly ever in others.  Counting contexts instead of texts keeps out the rare words of a toxic text that
was copied often.  The trees see how dense the lexicon words are, how close they stand to a second
person, and how much the text shouts or disguises its spelling.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.common import read_table, stage
from taxilens.llm.labelled import fold, training_sample

FOLDS = 4
HELD_OUT_FOLD = 2
#: Score at and above which a text is predicted to be toxic.
TOXIC = 0.3
#: Every fourth training row calibrates the trees' probabilities.
CALIBRATION_SHARE = 4

#: A lexicon word needs this many different preceding words in toxic texts, and this share of all its contexts.
MIN_CONTEXTS = 5
MIN_TOXIC_SHARE = 0.9
MAX_LEXICON = 1_000

#: Words that address the reader in English, German, French and Spanish.
SECOND_PERSON = frozenset("""
you your yours yourself u ur
du dich dir dein deine deiner deinen ihr euch euer eure
tu toi te ton ta tes vous votre vos
tú ti tuyo tuya usted ustedes vosotros vuestro vuestra
""".split())
#: Characters written in place of letters.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i",
                           "*": None, ".": None, "-": None, "_": None})

_LETTERS = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"\b[^\W\d_]++(?:[0-9@$!*._-]++[^\W\d_]++)++")


def features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """Dense features of a whole text; an empty text gives zeros."""
    text = text or ""
    spelled = _LETTERS.findall(text)
    words = [word.lower() for word in spelled]
    n = max(1, len(words))
    hits = [i for i, word in enumerate(words) if word in lexicon]
    disguised = [w.translate(DISGUISES) for w in _DISGUISED.findall(text.lower())]
    hidden = sum(word in lexicon for word in disguised)
    near = sum(any(word in SECOND_PERSON for word in words[max(0, i - 5):i + 6]) for i in hits)
    upper = sum(map(str.isupper, spelled))
    return [
        100 * (len(hits) + hidden) / n,
        float(np.log1p(len(hits) + hidden)),
        float(len({words[i] for i in hits})),
        near / max(1, len(hits)),
        100 * hidden / n,
        100 * len(disguised) / n,
        upper / n,
        100 * text.count("!") / max(1, len(text)),
        100 * text.count("?") / max(1, len(text)),
        float(np.log1p(len(words))),
    ]


def learn_lexicon(sample: DataFrame) -> frozenset[str]:
    """Words that mark toxic texts, from labelled rows; at most ``MAX_LEXICON`` of them, the widest used first."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    pairs = (sample.select("label", words.alias("words"))
             .select("label", F.explode(F.arrays_zip(F.slice("words", 2, 1 << 30).alias("word"), F.col("words").alias("before")))
                     .alias("pair")).select("label", "pair.*").where("word is not null"))
    contexts = pairs.distinct().groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    found = (contexts.where((F.col("toxic") >= MIN_CONTEXTS) & (F.col("toxic") >= MIN_TOXIC_SHARE * F.col("n")))
             .orderBy(F.desc("toxic"), "word").limit(MAX_LEXICON).select("word"))
    return frozenset(row["word"] for row in found.collect())


def _measured(text: Column, lexicon: frozenset[str]) -> Column:
    @F.pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda text: features(text, lexicon))

    return array_to_vector(measure(text))


def score_documents(docs: DataFrame, labels: DataFrame, held_out: Column | None = None) -> DataFrame:
    """``doc_id`` and a toxicity ``score`` from 0 to 1 for every document.

    Learns from a bounded sample of labelled rows outside ``held_out``.  Without rows of both labels,
    every score is the share of toxic rows in the sample, or 0 when there are none.
    """
    sample = stage(training_sample(docs, labels, "toxic", held_out), "toxicity-sample")
    counts = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(counts) < 2:
        return docs.select("doc_id", F.lit(float(1 in counts)).alias("score"))
    lexicon = learn_lexicon(sample)
    calibrates = F.crc32(F.concat(F.lit("calibrate"), F.col("doc_id").cast("string"))) % CALIBRATION_SHARE == 0
    rows = stage(sample.select("doc_id", F.col("label").cast("double").alias("label"), calibrates.alias("calibrates"),
                               _measured(F.col("text"), lexicon).alias("features")), "toxicity-features")
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=11).fit(rows.where("not calibrates"))

    def probability(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("p", vector_to_array("probability")[1])

    curve = IsotonicRegression(featuresCol="p", labelCol="label", predictionCol="calibrated").fit(
        probability(rows.where("calibrates")).select("p", "label"))
    scored = probability(docs.select("doc_id", _measured(F.col("text").cast("string"), lexicon).alias("features")))
    # The calibrated curve has level steps; a hundredth of the trees' own probability keeps their order inside a step.
    level = F.coalesce(F.nanvl("calibrated", F.col("p")), F.col("p"))
    return curve.transform(scored.select("doc_id", "p")).select("doc_id", (0.99 * level + 0.01 * F.col("p")).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score and prediction, learned without the held-out fold."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD
    scored = score_documents(docs, labels, held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
