"""Exact duplicates by progressive refinement: equal length, then equal beginning, then equal whole text.

Most texts differ from all others in their length or their first characters.  Only texts that share both with
another one are hashed in full, and only narrow rows of hashes and ids are ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.common import read_table, stage

#: Characters at the start of a text that the second step compares.
PREFIX_CHARS = 256
#: Groups of equal length and beginning that are sent to every task, about 100 MB; with more, each text is hashed in full.
MAX_BROADCAST_GROUPS = 1_000_000


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _outline(text: Column) -> list[Column]:
    whole = normalised(text)
    return [F.length(whole).alias("length"), F.xxhash64(F.substring(whole, 1, PREFIX_CHARS)).alias("prefix")]


def _shared_outlines(docs: DataFrame) -> DataFrame:
    """Lengths and prefix hashes that more than one text has."""
    outlines = stage(docs.select(*_outline(F.col("text"))).groupBy("length", "prefix").agg(F.count("*").alias("texts")),
                     "outlines")
    lengths = outlines.groupBy("length").agg(F.sum("texts").alias("alike")).where("alike > 1").select("length")
    return stage(outlines.join(lengths, "length", "left_semi").where("texts > 1").select("length", "prefix"), "shared-outlines")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every row with ``keep_id``, ``group_size`` and ``kept``; the rows with ``kept`` are the collection without copies.

    Texts are equal when they are identical once each run of ASCII white space is one space; null counts as empty.
    Of equal texts the row with the smallest ``doc_id`` stays, and ``keep_id`` names it; rows without an id come
    last, and of rows that repeat an id one stays.  ``group_size`` counts all rows with that text.  All columns
    of ``docs`` but ``text`` pass through, so texts never leave the task that reads them; columns named like the
    new ones are replaced.
    """
    shared = _shared_outlines(docs)
    digest = F.sha2(normalised(F.col("doc.text")), 256)
    rows = docs.select(F.struct("*").alias("doc"))
    if shared.count() <= MAX_BROADCAST_GROUPS:
        outlined = rows.select("doc", *_outline(F.col("doc.text")))
        rows = (outlined.join(F.broadcast(shared.withColumn("shared", F.lit(True))), ["length", "prefix"], "left")
                .withColumn("digest", F.when(F.col("shared"), digest)))
    else:
        rows = rows.withColumn("digest", digest)
    others = [F.col("doc")[name].alias(name) for name in docs.columns if name != "text"]
    rows = stage(rows.select(F.struct(*others).alias("doc"), "digest", F.monotonically_increasing_id().alias("row")), "digests")
    first = F.min(F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id").alias("id"), "row"))
    groups = stage(rows.where("digest is not null").groupBy("digest").agg(first.alias("first"), F.count("*").alias("size"))
                   .where("size > 1"), "copies")
    found = rows.where("digest is not null").join(groups, "digest", "left")
    alone = rows.where("digest is null").select("digest", "doc", "row", *[F.lit(None).cast(groups.schema[c].dataType).alias(c)
                                                                          for c in ("first", "size")])
    new = {"keep_id": F.when(F.col("size").isNull(), F.col("doc.doc_id")).otherwise(F.col("first.id")),
           "group_size": F.coalesce("size", F.lit(1).cast("long")),
           "kept": F.coalesce(F.col("first.row") == F.col("row"), F.lit(True))}
    passed = [F.col("doc")[name].alias(name) for name in docs.columns if name != "text" and name not in new]
    return found.unionByName(alone).select(*passed, *[value.alias(name) for name, value in new.items()])


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place and the SHA-256 of its text with single spaces."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = exact_duplicates(docs.withColumn("text_sha256", F.sha2(normalised(F.col("text")), 256)))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
