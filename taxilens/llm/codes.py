"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

All arithmetic is on integers, so results do not depend on the order of rows or on the machine.  Distances need
dot products of integers; they come from floating-point matrix products whose operands are split into limbs so
short that every sum stays below 2**53 and is exact.  The limb products are put together as 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.common import read_table, stage

#: A component ``x`` is stored as floor(SCALE * x).
SCALE = 1024
#: Parts of a vector and entries of each part's codebook; an entry number fills two hexadecimal digits.
PARTS, ENTRIES = 4, 256
#: Rounds of assigning parts to entries and moving entries to the mean of their parts.
ROUNDS = 4
#: Stored components must be smaller than this, so that distances fit into 64 bits.
MAX_COMPONENT = 1 << 26


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Integers as limbs of so many bits, lowest first; the highest limb carries the sign."""
    limbs = []
    while (np.abs(values) >> bits).any():
        limbs.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*limbs, values.astype(np.float64)]


def exact_products(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """``rows @ columns.T`` of two integer matrices, exactly, for results within 64 bits."""
    bits = (53 - max(1, rows.shape[1]).bit_length()) // 2
    total = np.zeros((len(rows), len(columns)), dtype=np.int64)
    for i, left in enumerate(_limbs(rows, bits)):
        for j, right in enumerate(_limbs(columns, bits)):
            total += (left @ right.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of each part, the lower of equally near ones, and the squared distance to it."""
    distances = (entries * entries).sum(1) - 2 * exact_products(parts, entries)
    chosen = distances.argmin(1)
    return chosen, distances[np.arange(len(parts)), chosen] + (parts * parts).sum(1)


def _split(vectors: np.ndarray) -> np.ndarray:
    """Vectors as an array by vector, part and place within the part."""
    if len(vectors) and np.abs(vectors).max() >= MAX_COMPONENT:
        raise ValueError(f"vector components must stay below {MAX_COMPONENT // SCALE}")
    return vectors.reshape(len(vectors), PARTS, -1)


def whole_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector holds no null, NaN or infinite component, with the vector as integers."""
    broken = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where(F.col(column).isNotNull()).where(~broken)
            .withColumn(column, F.transform(column, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))))


def train_codebooks(vectors: DataFrame, column: str, id_column: str) -> np.ndarray:
    """Codebooks by part, entry and place, learned from all integer vectors of ``column``.

    The vectors with the smallest ids are the first entries; with fewer than ``ENTRIES`` vectors there are fewer
    entries.  Each round reads all vectors where they lie and sends one partial sum per entry and task.  The driver
    holds the codebooks only.
    """
    first = vectors.orderBy(F.col(id_column).asc_nulls_last(), column).limit(ENTRIES).select(column).collect()
    books = _split(np.array([row[0] for row in first], dtype=np.int64)).swapaxes(0, 1).copy()
    width = books.shape[2]
    for _ in range(ROUNDS):
        def partial_sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], dtype=np.int64)
            for batch in batches:
                parts = _split(batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1))
                for p in range(PARTS):
                    chosen, _ = nearest_entries(parts[:, p], books[p])
                    np.add.at(sums[p], chosen, parts[:, p])
                    counts[p] += np.bincount(chosen, minlength=len(books[p]))
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_pydict({"part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()),
                                              "n": pa.array(counts[part, entry]), "sums": pa.array(list(sums[part, entry]),
                                                                                                  pa.list_(pa.int64()))})

        sums = (vectors.select(column).mapInArrow(partial_sums, "part int, entry int, n long, sums array<long>")
                .groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)]))
        books = books.copy()
        for part, entry, n, *total in sums.collect():
            books[part, entry] = np.array(total, dtype=np.int64) // n
    return books


def encode(vectors: DataFrame, column: str, books: np.ndarray) -> DataFrame:
    """Add ``code``, two hexadecimal digits for each part, and ``error``, the squared distance between vector and code."""
    @F.pandas_udf("code string, error long")
    def coded(batch: pd.Series) -> pd.DataFrame:
        if not len(batch):
            return pd.DataFrame({"code": [], "error": []})
        parts = _split(np.stack(batch.to_numpy()).astype(np.int64))
        chosen, errors = zip(*[nearest_entries(parts[:, p], books[p]) for p in range(PARTS)])
        return pd.DataFrame({"code": [row.tobytes().hex() for row in np.stack(chosen, 1).astype(np.uint8)], "error": sum(errors)})

    return vectors.withColumn("_coded", coded(column)).withColumns({"code": F.col("_coded.code"), "error": F.col("_coded.error")}
                                                                   ).drop("_coded")


def compress_vectors(vectors: DataFrame, column: str = "embedding", id_column: str = "vec_id") -> tuple[DataFrame, np.ndarray]:
    """The rows with a whole vector and their ``code`` and ``error``, and the codebooks that turn codes into vectors.

    Rows whose vector is null or holds a null, NaN or infinite component are left out.  All vectors have the length
    of the one with the smallest id, which ``PARTS`` divides; vectors of another length stay in the result without code and error.
    Rows may repeat; each counts when entries move.  An empty table gives no rows and empty codebooks.
    ``column`` and columns named like the new ones are replaced; the others pass through.
    """
    whole = stage(whole_vectors(vectors.drop("code", "error"), column), "vectors")
    first = whole.orderBy(F.col(id_column).asc_nulls_last(), column).select(F.size(column)).first()
    length = first[0] if first else 0
    if not length:
        return whole.drop(column).withColumns({"code": F.lit(None).cast("string"), "error": F.lit(None).cast("long")}), \
            np.zeros((PARTS, 0, 0), dtype=np.int64)
    if length % PARTS:
        raise ValueError(f"{PARTS} equal parts need a vector length that {PARTS} divides, not {length}")
    fitting = whole.where(F.size(column) == length)
    books = train_codebooks(fitting, column, id_column)
    others = whole.where(F.size(column) != length).withColumns({"code": F.lit(None).cast("string"), "error": F.lit(None).cast("long")})
    return encode(fitting, column, books).unionByName(others).drop(column), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every whole embedding's code and error, its label's total error, and a digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding"))
    coded = stage(coded, "codes")
    labels = stage(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
