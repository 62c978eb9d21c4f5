"""Mixing sources to target weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.common import read_table, running_totals, stage, word_count

#: The mix holds this multiple of all words, and no source is used more than ``MAX_REPEATS`` times.
TOTAL_SHARE = 1.5
MAX_REPEATS = 2.0
#: Weights given to the sources in name order, over and over.
WEIGHT_CYCLE = (3, 1, 2)
SEED = 20150301


def source_sizes(docs: DataFrame) -> DataFrame:
    """``source`` and its ``source_size`` in words; null is a source of its own."""
    return (docs.select("source", word_count(F.col("text")).alias("_words"))
            .groupBy("source").agg(F.sum("_words").alias("source_size")))


def cyclic_weights(sizes: DataFrame) -> DataFrame:
    """The sizes with a ``weight`` by code-point order of the source name, null last."""
    ranked = running_totals(sizes, [F.col("source").asc_nulls_last()], {})
    cycle = F.array(*[F.lit(float(w)) for w in WEIGHT_CYCLE])
    place = F.pmod(F.col("position") - 1, F.lit(len(WEIGHT_CYCLE))).cast("int")
    return ranked.select("source", "source_size", F.get(cycle, place).alias("weight"))


def source_targets(sizes: DataFrame, total_share: float = TOTAL_SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Share ``total_share`` of all words over the sources by ``weight`` and add each one's ``target`` and ``rate``.

    A target stops at ``max_repeats`` times its source; what is left over goes to the other sources by
    weight.  The level at which that settles follows from sums over the sources in the order in which
    they fill up, so no round of sharing has to be repeated.  ``rate`` is the repetition of a source's
    documents; an empty source has rate 0.
    """
    capped = sizes.withColumn("cap", F.col("source_size") * F.lit(max_repeats))
    order = [(F.col("cap") / F.col("weight")).asc(), F.col("source").asc_nulls_last()]
    filled = stage(running_totals(capped, order, {"caps": "cap", "weights": "weight"}), "filling")
    whole = filled.agg(F.sum("source_size").alias("all_size"), F.sum("weight").alias("all_weight"))
    budget, weight_total = whole.select(F.col("all_size") * F.lit(total_share), "all_weight").first()
    budget, weight_total = F.lit(budget), F.lit(weight_total)
    # What each unit of weight would get if exactly the sources before this one were full.
    level = (budget - (F.col("caps") - F.col("cap"))) / (weight_total - (F.col("weights") - F.col("weight")))
    is_full = level * F.col("weight") >= F.col("cap")
    full = filled.where(is_full).agg(F.coalesce(F.sum("cap"), F.lit(0.0)), F.coalesce(F.sum("weight"), F.lit(0.0))).first()
    share = F.try_divide(budget - F.lit(full[0]), weight_total - F.lit(full[1]))
    target = F.when(is_full, F.col("cap")).otherwise(share * F.col("weight"))
    return (filled.select("source", "source_size", "weight", target.alias("target"))
            .withColumn("rate", F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))))


def copies(key: Column, rate: Column, seed: int = SEED) -> Column:
    """How often a document enters the mix: floor(rate), and once more with the fraction as probability.

    The draw comes from a hash of the key, so reruns and recomputed tasks agree.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def with_copies(docs: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """``doc`` (the whole input row), ``rates`` (its source's row of ``targets``) and ``copies``, also where it is 0."""
    rates = stage(targets, "rates").select(F.struct("*").alias("rates"))
    rows = docs.select(F.struct("*").alias("doc"))
    return (rows.join(rates, F.col("doc.source").eqNullSafe(F.col("rates.source")))
            .withColumn("copies", copies(F.col("doc.doc_id"), F.col("rates.rate"), seed)))


def mix(docs: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """The mixed corpus: the input's columns, each document once per copy.

    Equal documents with one ``doc_id`` draw alike.  Documents of sources without a target row are
    left out; null and empty texts are repeated like others of their source.
    """
    planned = with_copies(docs, targets, seed).where("copies > 0")
    return planned.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words the mix takes from it."""
    docs = read_table(spark, data_dir, "documents")
    targets = source_targets(cyclic_weights(source_sizes(docs)))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return with_copies(sized, targets).select(
        "doc.doc_id", "doc.size", "rates.source_size", "rates.target",
        (F.col("doc.size") * F.col("copies")).alias("taken"), F.col("doc.source").alias("source"), "copies")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents repeated so that their sources meet the target weights."""
    return mix(docs, source_targets(cyclic_weights(source_sizes(docs))))
