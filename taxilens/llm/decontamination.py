"""Benchmark decontamination by template windows, which also finds re-parameterised questions.

Numbers, names and units become typed placeholders, so a question with other values keeps its template.
A capital may start a name or just a sentence, and copies may change case, so every text is read in three
ways and a window is shared if any reading agrees.  Windows of five template words are hashed and joined;
a document holds an item when one stretch of it has at least 80% of the item's windows.  Where the shared windows hold
placeholders, a slot check then requires that equal values in the item are equal in the document too: a
renamed question substitutes consistently, while unrelated text that only looks alike does not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.llm.common import read_table, stage

WINDOW_WORDS = 5
MIN_SHARE = 0.8
#: Words that a window of fewer words must keep beside its placeholders to count as a template.
MIN_LITERALS = 2

NUMBER = r"[0-9]+(?:[.,:/][0-9]+)*"
#: A capitalised word anywhere, and one that follows other words of its sentence.
NAME = r"(?=\p{Lu})(?<![\p{L}\p{M}\p{Nd}'’-])\p{Lu}(?:['’]\p{Lu})?\p{Ll}[\p{L}\p{M}'’-]*"
INNER_NAME = r"(?=\p{Lu})(?<=[\p{Ll}\p{Nd},;] )" + NAME
UNIT = (r"(?i)(?<=\x01n )(?:mm|cm|km|m|mg|kg|g|ml|l|s|min|h|hours?|days?|weeks?|years?|minutes?|seconds?|miles?|feet"
        r"|inch(?:es)?|percent|dollars?|euros?|pounds?|cents?|metres?|meters?|litres?|liters?|grams?)(?![\p{L}])")
#: Placeholders start with a control character, so no text contains them by itself.
PLACEHOLDER = "\x01"


def line(text: Column) -> Column:
    """The text with single spaces between its words and none around them; null gives an empty text."""
    return F.trim(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " "))


def readings(texts: DataFrame, key: str) -> DataFrame:
    """``key``, the lower-case ``words`` of every text that has any, and its template words in three readings.

    All readings have placeholders for numbers and units.  ``plain`` has no names, ``named`` takes every capitalised
    word for one, and ``inner`` only those inside a sentence.  Words have the same positions in each.
    """
    marked = F.regexp_replace(F.regexp_replace("line", NUMBER, f"{PLACEHOLDER}n"), UNIT, f"{PLACEHOLDER}u")
    marked = texts.select(key, line(F.col("text")).alias("line")).where("line <> ''").select(key, "line", marked.alias("marked"))
    read = {"words": F.col("line"), "plain": F.col("marked"), "named": F.regexp_replace("marked", NAME, f"{PLACEHOLDER}p"),
            "inner": F.regexp_replace("marked", INNER_NAME, f"{PLACEHOLDER}p")}
    return marked.select(key, *[F.split(F.lower(text), " ").alias(name) for name, text in read.items()])


def template_windows(texts: DataFrame, key: str, size: int = WINDOW_WORDS) -> DataFrame:
    """``key``, ``place``, ``window`` and the text's number of ``places`` for each different reading of each window.

    Windows have ``size`` words; shorter texts have none.
    """
    def at(reading: str) -> list[Column]:
        return [F.get(reading, F.col("place") + i) for i in range(size)]

    counted = at("named" if size == WINDOW_WORDS else "inner")
    literals = reduce(lambda a, b: a + b, [(~word.contains(PLACEHOLDER)).cast("int") for word in counted])
    if size == WINDOW_WORDS:
        # Capitalised words alone, as in a heading, are no template: they count in the other readings.
        hashes = [F.xxhash64(*at("plain")), F.xxhash64(*at("inner")),
                  F.when(literals > 0, F.xxhash64(*at("named"))).otherwise(F.xxhash64(*at("plain")))]
    else:
        # So few words say little once some are placeholders, so they also count with their own values.
        hashes = [F.xxhash64(*at("words")), *[F.when(literals >= MIN_LITERALS, F.xxhash64(*at(reading)))
                                              .otherwise(F.xxhash64(*at("words"))) for reading in ("plain", "inner")]]
    return (readings(texts, key).select("*", (F.size("plain") - (size - 1)).alias("places")).where("places > 0")
            .select("*", F.explode(F.sequence(F.lit(0), F.col("places") - 1)).alias("place"))
            .select(key, "place", "places", F.explode(F.array_distinct(F.array(*hashes))).alias("window")))


def item_windows(benchmark: DataFrame) -> DataFrame:
    """The windows of all items, with their ``size``; an item of fewer words is one window of its own size."""
    sized = [template_windows(benchmark, "item_id", size).withColumn("size", F.lit(size)) for size in range(1, WINDOW_WORDS + 1)]
    return reduce(DataFrame.union, sized).where((F.col("size") == WINDOW_WORDS) | (F.col("places") == 1)).distinct()


def _together(shared: DataFrame) -> DataFrame:
    """The shared windows that lie in a stretch of the document with enough of the item's windows, with its ``share``.

    A stretch is up to half as long again as the item, so that a copy may have words added, while windows
    scattered over a long text are no copy.
    """
    reach = F.col("places") + F.floor(F.col("places") / 2)
    # In this unit a stretch has length 1, and no two places are exactly that far apart.
    spot = 2 * F.col("doc_place") / (2 * reach + 1)
    pair = Window.partitionBy("doc_id", "item_id").orderBy("spot")
    ending = shared.withColumn("spot", spot).withColumn(
        "share", F.size(F.collect_set("place").over(pair.rangeBetween(-1, 0))) / F.col("places"))
    return ending.withColumn("share", F.max("share").over(pair.rangeBetween(0, 1))).where(F.col("share") >= MIN_SHARE).drop("spot")


def _consistent(shared: DataFrame, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How far the placeholders of each pair stand for the same values throughout, as ``agreeing``.

    Each slot value of the item must map to one value in the document, in at least ``MIN_SHARE`` of the slots.
    A capitalised word that only opens sentences, and is the same in the document, is no substitution and not counted.
    """
    item_slots = (readings(benchmark, "item_id").select("*", F.posexplode("named").alias("at", "word"))
                  .where(F.col("word").contains(PLACEHOLDER))
                  .select("item_id", "at", F.get("words", F.col("at")).alias("value"),
                          F.get("inner", F.col("at")).contains(PLACEHOLDER).alias("inside")))
    within = F.explode(F.sequence(F.col("place"), F.col("place") + WINDOW_WORDS - 1))
    slotted = stage(shared.select("doc_id", "item_id", (F.col("doc_place") - F.col("place")).alias("shift"), within.alias("at"))
                    .distinct().join(item_slots, ["item_id", "at"]).distinct(), "slotted-words")
    # The staged table's size is known, so that few such words are sent to the texts and not the texts to them.
    holders = docs.join(slotted.select("doc_id").distinct(), "doc_id", "left_semi")
    doc_words = readings(holders, "doc_id").select("doc_id", "words")
    slots = (slotted.join(doc_words, "doc_id")
             .select("doc_id", "item_id", "shift", "value", "inside", F.get("words", F.col("at") + F.col("shift")).alias("used")))
    # A document may hold an item more than once, with other values each time: check each occurrence.
    mapped = slots.groupBy("doc_id", "item_id", "shift", "value").agg(
        F.count_distinct("used").alias("n"), F.max(F.col("inside") | (F.col("used") != F.col("value"))).alias("counted"))
    agreeing = F.coalesce(F.avg(F.when(F.col("counted"), (F.col("n") == 1).cast("double"))), F.lit(1.0))
    rated = mapped.groupBy("doc_id", "item_id", "shift").agg(agreeing.alias("agreeing"))
    return rated.groupBy("doc_id", "item_id").agg(F.max("agreeing").alias("agreeing"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``share`` of the item's windows for every item that a document holds in one place.

    Null and empty texts hold nothing and items without words are held by nothing.  Items of fewer
    words than a window are looked up in windows of their own size.  Repeated rows count once.
    """
    items = stage(item_windows(benchmark), "item-windows")
    short = [row["size"] for row in items.where(F.col("size") < WINDOW_WORDS).select("size").distinct().collect()]
    shared = [template_windows(docs, "doc_id", size).select("doc_id", F.col("place").alias("doc_place"), "window")
              .join(items.where(F.col("size") == size), "window") for size in (WINDOW_WORDS, *short)]
    shared = stage(reduce(DataFrame.union, shared), "shared-windows")
    # Only pairs that share enough windows anywhere can do so in one place.
    likely = (shared.groupBy("doc_id", "item_id").agg((F.count_distinct("place") / F.first("places")).alias("share"))
              .where(F.col("share") >= MIN_SHARE).select("doc_id", "item_id"))
    together = stage(_together(shared.join(likely, ["doc_id", "item_id"], "left_semi")), "windows-together")
    held = together.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))
    slots = _consistent(together, docs, benchmark)
    return (held.join(slots, ["doc_id", "item_id"], "left")
            .where(F.coalesce("agreeing", F.lit(1.0)) >= MIN_SHARE).select("doc_id", "item_id", "share"))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains, word for word or with other values."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    found = contaminated(docs, read_table(spark, data_dir, "benchmark"))
    leaked = stage(found.select(F.col("doc_id").alias("_leaked")).distinct(), "leaked")
    return docs.join(leaked, docs["doc_id"] == leaked["_leaked"], "left_anti")
