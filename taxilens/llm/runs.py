"""Periodic runs: stretches of words that repeat with one period, as looping generators and broken crawls write them.

The periods of a text are searched by octaves: periods from B to 2B - 1 belong to the octave of B.  A run of such a
period covers several multiples of B, so it is enough to look at these places.  Where a word equals the word one
period on at three of them in a row, the text around is cut into an overlapping tile of the octave.  Tiles are solved
on their own, wherever they are sent: Z-functions at the places tell how far the text agrees with itself one
period on, before and after the place.  What tiles find of one text and period is then joined into runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from taxilens.llm.common import stage

#: A run holds its period at least this often, and this many words.
MIN_REPEATS, MIN_WORDS = 4, 6
#: Words of a tile, or eight times B where that is more.
TILE_WORDS = 4096
#: Tiles that a task hands on together.
TILES_AT_ONCE = 256


def words(text: str | None) -> list[bytes]:
    """The words of a text: what stands between ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_numbers(text: list[bytes]) -> np.ndarray:
    """Equal words as equal numbers."""
    numbers: dict[bytes, int] = {}
    return np.fromiter((numbers.setdefault(word, len(numbers)) for word in text), dtype=np.int32, count=len(text))


def octaves(n_words: int) -> Iterator[int]:
    """The first period of each octave that a text of so many words has room for."""
    step = 1
    while MIN_REPEATS * step <= n_words:
        yield step
        step *= 2


def repeated_places(numbers: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Multiples of ``step``, counted, and periods of its octave at which a run may stand.

    Such a place and two neighbouring ones before, around or after it hold the same word as one period on.
    """
    n_places = -(-len(numbers) // step)
    later = np.full((n_places + 1) * step, -1, dtype=np.int32)
    later[:len(numbers)] = numbers
    equal = later[step:].reshape(n_places, step) == numbers[::step, None]
    three = equal[:-2] & equal[1:-1] & equal[2:]
    if not three.any():
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    part_of_three = np.zeros_like(equal)
    for shift in range(3):
        part_of_three[shift:n_places - 2 + shift] |= three
    places, periods = np.nonzero(part_of_three)
    return places, periods + step


def _has_tiles(text: str | None) -> bool:
    found = words(text)
    if len(found) < MIN_WORDS:
        return False
    numbers = word_numbers(found)
    return any(len(repeated_places(numbers, step)[0]) for step in octaves(len(numbers)))


@F.pandas_udf(StringType())
def text_without_tiles(texts: pd.Series) -> pd.Series:
    """The words joined by single spaces, or null where a run is possible."""
    return pd.Series([None if _has_tiles(text) else b" ".join(words(text)).decode("utf-8", "replace") for text in texts],
                     dtype=object)


def _tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per tile: its octave, first word, word numbers, and the places and periods to look at."""
    columns = ["row", "step", "first", "numbers", "places", "periods"]
    tiles: list[tuple] = []
    for batch in batches:
        for row, text in zip(batch["row"], batch["text"]):
            numbers = word_numbers(words(text))
            for step in octaves(len(numbers)):
                places, periods = repeated_places(numbers, step)
                tile = places // max(8, TILE_WORDS // step)
                borders = np.flatnonzero(np.diff(tile)) + 1
                for part in np.split(np.arange(len(places)), borders) if len(places) else []:
                    first = max(0, places[part[0]] - 1) * step
                    tiles.append((row, step, first, numbers[first:(places[part[-1]] + 3) * step].tobytes(),
                                  (places[part] * step - first).astype(np.int32), periods[part].astype(np.int32)))
                    if len(tiles) == TILES_AT_ONCE:
                        yield pd.DataFrame(tiles, columns=columns)
                        tiles = []
    yield pd.DataFrame(tiles, columns=columns)


def z_function(sequence: list[int]) -> list[int]:
    """For each place, how many items from there on equal the items from the start on."""
    n = len(sequence)
    z = [n] + [0] * (n - 1)
    left = right = 0
    for i in range(1, n):
        length = min(right - i, z[i - left]) if i < right else 0
        if i + length >= right:
            while i + length < n and sequence[length] == sequence[i + length]:
                length += 1
            left, right = i, i + length
        z[i] = length
    return z


def _composed_periods(z: list[int], limit: int) -> np.ndarray:
    """Periods below ``limit`` whose first words repeat a shorter word group, by the Z-function of the text from there on."""
    composed = np.zeros(limit, dtype=bool)
    for short in range(1, min(len(z), limit // 2 + 1)):
        if z[short] >= short and not composed[short]:
            composed[2 * short:short + z[short] + 1:short] = True
    return composed


def solve_tile(numbers: np.ndarray, step: int, places: np.ndarray, periods: np.ndarray) -> list[tuple[int, int, int]]:
    """Stretches ``(period, start, end)`` of a tile whose words equal the words one period on.

    Each place sees its own surroundings up to the next places, which is enough to join the stretches without
    gaps.  Periods that are multiples of a shorter one are left to the shorter one.
    """
    sequence, found, open_ends = numbers.tolist(), [], {}
    firsts = np.flatnonzero(np.diff(places, prepend=-1))
    for first, last in zip(firsts, np.append(firsts[1:], len(places))):
        place, before = int(places[first]), None
        after = z_function(sequence[place:place + 3 * step])
        composed = _composed_periods(after, 2 * step)
        for period in periods[first:last].tolist():
            if composed[period]:
                continue
            end = place + min(step, after[period])
            stretch = open_ends.get(period)
            if stretch and stretch[1] >= place:
                stretch[1] = end
                continue
            if before is None:
                # The words before the place, read backwards, against those one period on.
                back, top = sequence[max(0, place - step):place][::-1], min(len(sequence), place + 2 * step)
                before = z_function([*back, -1, *sequence[max(0, place - step):top][::-1]])[len(back) + 1:]
            start = place - min(step, before[top - place - period])
            if stretch:
                found.append((period, *stretch))
            open_ends[period] = [start, end]
    return found + [(period, *stretch) for period, stretch in open_ends.items()]


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for tile in batch.itertuples(index=False):
            solved = solve_tile(np.frombuffer(tile.numbers, dtype=np.int32), tile.step, tile.places, tile.periods)
            rows += [(tile.row, period, start + tile.first, end + tile.first) for period, start, end in solved]
        yield pd.DataFrame(rows, columns=["row", "period", "start", "end"])


def _joined_runs(stretches: DataFrame) -> DataFrame:
    """``row`` and its ``runs``, from stretches that touch or overlap."""
    by_period = Window.partitionBy("row", "period").orderBy("start", "end")
    furthest = F.max("end").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    numbered = (stretches.withColumn("opens", F.coalesce(F.col("start") > furthest, F.lit(True)).cast("int"))
                .withColumn("stretch", F.sum("opens").over(by_period)))
    whole = (numbered.groupBy("row", "period", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))
             .withColumn("length", F.col("end") - F.col("start") + F.col("period"))
             .where((F.col("length") >= MIN_REPEATS * F.col("period")) & (F.col("length") >= MIN_WORDS)))
    return whole.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))


@F.pandas_udf(StringType())
def _collapsed(texts: pd.Series, runs: pd.Series) -> pd.Series:
    """The words joined by single spaces, without those that repeat a run's first period."""
    def one(text: str | None, runs: np.ndarray | None) -> str:
        found = words(text)
        change = np.zeros(len(found) + 1, dtype=np.int64)
        for run in runs if runs is not None else []:
            change[run["start"] + run["period"]] += 1
            change[run["start"] + run["length"]] -= 1
        return b" ".join(word for word, dropped in zip(found, np.cumsum(change)) if not dropped).decode("utf-8", "replace")

    return pd.Series([one(*pair) for pair in zip(texts, runs)], dtype=object)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The same rows with ``runs`` and with a ``text`` that keeps the first period of each run only.

    A run is a longest stretch of words with one smallest period that it holds ``MIN_REPEATS`` times or more and that has
    ``MIN_WORDS`` words or more.  ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` of all runs
    by start, then period; they may overlap.  In every text, words stand apart by single spaces
    afterwards; null becomes empty.  Rows are told apart by a number of their own, so ids may be null or repeat.
    A column named ``runs`` is replaced, and all others pass through.
    """
    # Generators keep the optimizer from copying the expression behind a text into each use of it.
    others = [name for name in docs.columns if name != "text"]
    rows = docs.select(F.struct(*others).alias("doc"), F.explode(F.array(F.col("text").cast("string"))).alias("text"))
    quiet = rows.select("doc", F.explode(F.array(text_without_tiles("text"))).alias("text")).where("text is not null")
    suspect = stage(rows.where(text_without_tiles("text").isNull())
                    .withColumn("row", F.monotonically_increasing_id()), "suspect-texts")
    tiles = suspect.select("row", "text").mapInPandas(
        _tiles, "row long, step int, first int, numbers binary, places array<int>, periods array<int>")
    stretches = stage(tiles.repartition("row", "step", "first").mapInPandas(
        _stretches, "row long, period long, start long, end long"), "stretches")
    runs = _joined_runs(stretches)
    none = F.array().cast(runs.schema["runs"].dataType)
    found = suspect.join(runs, "row", "left").withColumn("text", _collapsed("text", "runs"))
    both = (found.select("doc", "text", F.coalesce("runs", none).alias("runs"))
            .unionByName(quiet.select("doc", "text", none.alias("runs"))))
    new: dict[str, Column] = {"text": F.col("text"), "runs": F.col("runs")}
    passed = [new.pop(name).alias(name) if name == "text" else F.col("doc")[name].alias(name) for name in docs.columns if name != "runs"]
    return both.select(*passed, *[value.alias(name) for name, value in new.items()])


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the run that repeats most, and digests of all runs and of the collapsed text.

    Of runs that repeat equally often, the first one counts, then the one with the shortest period.  Documents without runs have nulls there.
    """
    found = collapse_runs(docs)
    more_often = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more_often(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (found.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), *[F.col("best")[name].alias(name) for name in ("start", "length", "period")],
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
