"""Near duplicates by SimHash: 64-bit fingerprints of word shingles linked at a small bit distance.

Two fingerprints that differ in at most three bits share at least five of their eight bytes at the
same position.  An inverted index over positional bytes finds such pairs.  Single bytes would give
posting lists that hold 1/256 of all documents, so a posting is keyed by three positional bytes of
one half: any five shared positions put three into one half.  Pairs from the postings count their
shared positional bytes, pairs below five drop out, and the rest verify their bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.common import read_table, stage
from taxilens.llm.graph import connected_components

MAX_DISTANCE = 3
SHARED_BYTES = 8 - MAX_DISTANCE
HASH_SEED = 42
#: Postings up to this length are compared pair by pair; members of longer ones link through shared midpoints.
PAIRWISE_POSTING = 64
#: Shingles hashed at a time, which bounds the memory that one very long text needs.
SHINGLE_BLOCK = 1 << 16

_BYTE_TRIPLES = [half for first in (0, 4) for half in combinations(range(first, first + 4), 3)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text as a signed 64-bit number; texts without words give 0.

    ASCII letters are lower-cased, shingles count as often as they occur, and a text with fewer words
    than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, SHINGLE_BLOCK):
        block = words[start:min(start + SHINGLE_BLOCK, count) + shingle_words - 1]
        shingles = (map(b" ".join, zip(*(block[i:] for i in range(shingle_words))))
                    if len(words) >= shingle_words else [b" ".join(words)])
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return _signed(int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0]))


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the text's ``fingerprint`` for every document."""
    @F.pandas_udf("long")
    def hashed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(text, shingle_words) for text in batch], dtype="int64")

    return docs.select("doc_id", hashed(F.col("text").cast("string")).alias("fingerprint"))


def _postings(prints: DataFrame) -> DataFrame:
    """One row per fingerprint and byte triple, keyed by the triple's number and its bytes."""
    keys = []
    for number, triple in enumerate(_BYTE_TRIPLES):
        mask = _signed(sum(0xFF << (8 * position) for position in triple))
        keys.append(F.struct(F.lit(number).alias("triple"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bytes")))
    return prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")


def _shared_bytes(a: Column, b: Column) -> Column:
    """Number of byte positions at which two fingerprints agree."""
    differing = a.bitwiseXOR(b)
    return sum((differing.bitwiseAND(F.lit(_signed(0xFF << (8 * p)))) == 0).cast("int") for p in range(8))


def _midpoint_links(prints: DataFrame) -> DataFrame:
    """Links that join everything within three bits, from a bounded number of rows per fingerprint.

    Two fingerprints at distance three or less have a midpoint within one bit of the first and two
    bits of the second.  The smallest fingerprint within one bit of a midpoint links to every
    fingerprint within two bits of it; all of these links span at most three bits.
    """
    singles = [_signed(1 << i) for i in range(64)]
    doubles = [_signed((1 << i) | (1 << j)) for i, j in combinations(range(64), 2)]

    def around(flips: list[int]) -> DataFrame:
        spread = F.explode(F.lit(flips).cast("array<bigint>"))
        return (prints.select("fingerprint", spread.alias("flip"))
                .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("midpoint")))

    centres = around([0, *singles]).groupBy("midpoint").agg(F.min("fingerprint").alias("a"))
    return (around([0, *singles, *doubles]).join(centres.hint("merge"), "midpoint")
            .where("a <> fingerprint").select("a", F.col("fingerprint").alias("b")).distinct())


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints within three bits that connect all such neighbours.

    Short postings yield every close pair.  In a long posting, which a large group of near copies
    makes, the same neighbours are connected through midpoints instead of all pairs.
    """
    postings = stage(_postings(prints), "postings")
    lengths = postings.groupBy("triple", "bytes").agg(F.count("*").alias("n")).where("n > 1")
    placed = stage(postings.join(lengths.hint("merge"), ["triple", "bytes"]), "shared-postings")
    short = placed.where(F.col("n") <= PAIRWISE_POSTING)
    other = short.select("triple", "bytes", F.col("fingerprint").alias("b"))
    a, b = F.col("fingerprint"), F.col("b")
    pairs = (short.join(other.hint("merge"), ["triple", "bytes"]).where(a < b)
             .where(_shared_bytes(a, b) >= SHARED_BYTES)
             .where(F.bit_count(a.bitwiseXOR(b)) <= MAX_DISTANCE)
             .select(a.alias("a"), "b"))
    crowded = placed.where(F.col("n") > PAIRWISE_POSTING).select("fingerprint").distinct()
    return pairs.union(_midpoint_links(crowded)).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    A component holds all documents reachable over links of at most three differing bits;
    its id is its smallest ``doc_id``.  Equal texts share a fingerprint, so copies are reduced to one
    node before any comparison.  Null and empty texts have fingerprint 0.  Repeated rows each get a
    row; a null ``doc_id`` never names a component unless all its members are null.  Tables that grow with the
    documents meet in sort-merge joins, so none of them passes through the driver.
    """
    marked = stage(with_fingerprints(docs, shingle_words), "fingerprints")
    prints = stage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(prints.select("fingerprint")))
    member = prints.join(groups.hint("merge"), prints["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    names = stage(member, "members")
    least = names.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = stage(names.join(least.hint("merge"), "component").select("fingerprint", "component_id"), "components")
    return marked.join(labels.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hex and the near-duplicate component it belongs to."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_component(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with one left of each near-duplicate component, the one with the smallest ``doc_id``.

    Rows that repeat a ``doc_id`` are one document and leave or stay together.
    """
    stays = F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id")))
    decided = near_duplicates(docs).groupBy(F.col("doc_id").alias("_dropped")).agg(stays.alias("stays"))
    # Fewer documents leave than stay, so their ids can be sent to the texts for longer before texts must move.
    dropped = stage(decided.where("not stays").select("_dropped"), "dropped")
    return docs.join(dropped, docs["doc_id"].eqNullSafe(F.col("_dropped")), "left_anti")
