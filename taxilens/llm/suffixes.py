"""Repeated passages by sparse suffix arrays.

Of all suffixes of a text only those at minimisers are kept: positions whose next words hash lowest among
their neighbours.  The choice depends on content alone, so two texts that share a passage of at least
``MIN_WORDS`` words keep a suffix at the same place of it.  Suffixes are sorted twice, by what follows and by
what precedes, and each is compared with its sorted neighbours from other documents.  That extends a match
to the right and to the left.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.common import read_table, stage
from taxilens.llm.hashing import MIX, PLACE_FACTORS, word_hashes

#: Shortest passage that counts.
MIN_WORDS = 50
#: Words that a minimiser looks at, a power of two, and positions among which it is chosen.
ANCHOR_WORDS = 16
WINDOW = MIN_WORDS - ANCHOR_WORDS + 1
#: Words compared on each side of an anchor; the next anchor of a longer passage lies within them.
REACH = MIN_WORDS - ANCHOR_WORDS


def _hashes(text: str | None) -> np.ndarray:
    return word_hashes(np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8))


def minimisers(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the kept suffixes of a text given by its word hashes, and the hashes of their first words.

    Every ``WINDOW`` neighbouring positions keep at least one.  Where hashes tie, as in monotonous text, the position
    kept last stays the choice as long as it is in reach.
    """
    if len(words) < MIN_WORDS:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    grams, width = words, 1
    while width < ANCHOR_WORDS:
        grams = (grams[:-width] * PLACE_FACTORS[width] ^ (grams[:-width] >> np.uint64(31))) + grams[width:] * MIX
        width *= 2
    grams = (grams ^ (grams >> np.uint64(32))) * MIX
    chosen = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)[:, ::-1].argmin(1)
    chosen = np.arange(len(chosen)) + WINDOW - 1 - chosen
    firsts = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    places, lasts = chosen[firsts], np.append(firsts[1:], len(chosen)) - 1
    if (grams[places[1:]] == grams[places[:-1]]).any():
        kept = [0]
        for i in range(1, len(places)):
            last = places[kept[-1]]
            if grams[last] != grams[places[i]] or last < lasts[i]:
                kept.append(i)
        places = places[kept]
    return places, grams[places]


def _contexts(words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words before (nearest first) and after each anchor, as rows of 32-bit hashes; 0 stands beyond the text."""
    codes = np.concatenate((np.zeros(REACH, np.uint32), (words >> np.uint64(32)).astype(np.uint32) | np.uint32(1),
                            np.zeros(REACH + ANCHOR_WORDS, np.uint32)))
    steps = np.arange(REACH)
    return codes[places[:, None] + REACH - 1 - steps], codes[places[:, None] + REACH + ANCHOR_WORDS + steps]


def _anchors(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``anchor`` of every kept suffix, once per document."""
    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(minimisers(_hashes(text))[1]) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(f) for f in found]),
                                "anchor": np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)})

    return docs.mapInPandas(kept, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, anchor long")


def _suffixes(docs: DataFrame) -> DataFrame:
    """Suffixes whose anchor is in the row's list ``shared``, with their contexts and all places where they stand alike."""
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, shared in zip(batch["doc_id"], batch["text"], batch["shared"]):
                words = _hashes(text)
                places, anchors = minimisers(words)
                wanted = np.isin(anchors.view(np.int64), shared)
                places, anchors = places[wanted], anchors[wanted].view(np.int64)
                alike: dict[tuple, list[int]] = {}
                for place, anchor, before, after in zip(places.tolist(), anchors.tolist(), *_contexts(words, places)):
                    alike.setdefault((anchor, before.tobytes(), after.tobytes()), []).append(place)
                rows += [(doc_id, *key, where) for key, where in alike.items()]
            yield pd.DataFrame(rows, columns=["doc_id", "anchor", "before", "after", "places"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(found, f"doc_id {id_type}, anchor long, before binary, after binary, places array<int>")


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of leading words that the rows of two context tables share."""
    return np.logical_and.accumulate((a == b) & (a != 0), axis=1).sum(1)


def _codes(contexts: Collection[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(contexts), dtype=np.uint32).reshape(len(contexts), REACH)


def _with_reach(rows: pd.DataFrame) -> np.ndarray:
    """How far each sorted suffix agrees with the nearest suffix of another document, before or after it; -1 without one."""
    anchor, doc, codes = rows["anchor"].to_numpy(), rows["doc_id"].to_numpy(), _codes(rows["context"])
    starts = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])))
    run = np.cumsum(starts) - 1
    first = np.flatnonzero(starts)
    best = np.full(len(rows), -1)
    for other in (first[run] - 1, np.append(first[1:], len(rows))[run]):
        inside = np.flatnonzero((other >= 0) & (other < len(rows)))
        inside = inside[anchor[other[inside]] == anchor[inside]]
        best[inside] = np.maximum(best[inside], _common(codes[inside], codes[other[inside]]))
    return best


def _extensions(suffixes: DataFrame, side: str) -> DataFrame:
    """``doc_id``, ``place`` and how many words next to the anchor on one ``side`` repeat in another document.

    Suffixes are spread by ranges of the sort order, which also splits an anchor that a third of all documents
    share.  The outermost suffixes of each range are compared once more across the borders.
    """
    keys = ["anchor", "context", "doc_id", "places"]
    ordered = suffixes.select("doc_id", "anchor", F.col(side).alias("context"), "places")
    ordered = ordered.repartitionByRange(*keys).sortWithinPartitions(*keys)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, waiting, known, opened = TaskContext.get().partitionId(), None, 0, False

        def result(rows: pd.DataFrame, reach: np.ndarray, border: str | None = None) -> pd.DataFrame:
            border_only = {"anchor": rows["anchor"], "context": rows["context"]} if border else {"anchor": None, "context": None}
            return pd.DataFrame({"doc_id": rows["doc_id"], "places": rows["places"], "reach": reach, "range": number,
                                 "border": border, **border_only})

        for batch in batches:
            if not len(batch):
                continue
            if not opened:
                opened = True
                yield result(batch.iloc[:1], np.array([-1]), "first")
            rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            reach = _with_reach(rows)
            # The last document's suffixes wait for what follows; one row before them stays for comparison.
            same = (rows["anchor"].to_numpy() == rows["anchor"].iloc[-1]) & (rows["doc_id"].to_numpy() == rows["doc_id"].iloc[-1])
            start = 0 if same.all() else len(rows) - int(np.argmin(same[::-1]))
            yield result(rows.iloc[known:start], reach[known:start])
            keep = max(0, start - 1)
            waiting, known = rows.iloc[keep:].reset_index(drop=True), start - keep
        if waiting is not None:
            yield result(waiting.iloc[known:], _with_reach(waiting)[known:])
            yield result(waiting.iloc[-1:], np.array([-1]), "last")

    id_type = suffixes.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, places array<int>, reach int, range int, border string, anchor long, context binary"
    found = stage(ordered.mapInPandas(compared, schema), f"matches-{side}")
    across = _across_borders(found.where("border is not null").drop("reach"))
    matched = found.where("border is null and reach >= 0").select("doc_id", "places", "reach").union(across)
    return matched.select("doc_id", F.explode("places").alias("place"), F.col("reach").alias(side))


def _across_borders(borders: DataFrame) -> DataFrame:
    """Matches between the last suffix of a range and the first of the next; two rows per range come to the driver."""
    rows = sorted(borders.collect(), key=lambda row: (row["range"], row["border"]))
    found = []
    for a, b in zip(rows, rows[1:]):
        if a["border"] == "last" and b["border"] == "first" and a["anchor"] == b["anchor"] and a["doc_id"] != b["doc_id"]:
            reach = int(_common(_codes([a["context"]]), _codes([b["context"]]))[0])
            found += [(row["doc_id"], row["places"], reach) for row in (a, b)]
    id_type = borders.schema["doc_id"].dataType.simpleString()
    return borders.sparkSession.createDataFrame(found, f"doc_id {id_type}, places array<int>, reach int")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its ``passages`` that also stand in other documents, for every document that has some.

    A passage is a span of at least ``MIN_WORDS`` words, given by the numbers of its first word and of the word after
    it; overlapping spans are one.  Its left and right part may repeat in different documents, as long
    as the words between them do in both.  Null, empty and short texts have none.  Rows that repeat a ``doc_id``
    are one document, and rows without one are left out.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    anchors = stage(_anchors(texts), "anchors")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")
    wanted = stage(anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("shared")), "shared-anchors")
    suffixes = stage(_suffixes(texts.join(wanted, "doc_id")), "suffixes")
    before, after = _extensions(suffixes, "before"), _extensions(suffixes, "after")
    sides = (before.withColumn("after", F.lit(0)).unionByName(after.withColumn("before", F.lit(0)))
             .groupBy("doc_id", "place").agg(F.max("before").alias("before"), F.max("after").alias("after"))
             .where(F.col("before") + F.col("after") + ANCHOR_WORDS >= MIN_WORDS))
    span = F.struct((F.col("place") - F.col("before")).alias("start"), (F.col("place") + ANCHOR_WORDS + F.col("after")).alias("end"))
    spans = sides.groupBy("doc_id").agg(F.array_sort(F.collect_list(span)).alias("spans"))

    def joined(done, span):
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(span["start"] <= last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
                      ).otherwise(F.concat(done, F.array(span)))

    return spans.select("doc_id", F.aggregate("spans", F.slice("spans", 1, 1), joined).alias("passages"))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that shares a long passage with another, with the passages' word spans and total length."""
    found = repeated_passages(read_table(spark, data_dir, "documents"))
    words = F.aggregate("passages", F.lit(0).cast("long"), lambda total, p: total + p["end"] - p["start"])
    listed = F.array_join(F.transform("passages", lambda p: F.concat_ws(":", p["start"].cast("string"), p["end"].cast("string"))), ",")
    return found.select("doc_id", F.size("passages").cast("long").alias("n_passages"), words.alias("repeated_words"),
                        listed.alias("passages"))
