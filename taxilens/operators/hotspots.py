"""Location hotspots: k-means over trip coordinates, and assignment to given centres.

Fitting uses Spark ML's distributed k-means; only the k centres reach the
driver.  Fits for many k that must converge share their passes over the rows.  Cluster numbers are made repeatable by sorting centres by their
coordinates, and sizes and costs are recomputed with one aggregation whose
nearest-centre rule breaks ties toward the lower cluster number.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Features of the pickup hotspots (pickup longitude, latitude and drop-off longitude).
PICKUP_FEATURES = ["pickup_longitude", "pickup_latitude", "dropoff_longitude"]
#: Features of the drop-off hotspots.
DROPOFF_FEATURES = ["dropoff_longitude", "dropoff_latitude"]
#: Given centres for cost and assignment reports, in PICKUP_FEATURES order.
GIVEN_CENTRES = [(-73.99, 40.75, -73.98), (-73.96, 40.79, -73.95), (-74.00, 40.72, -73.90)]
SEED = 42
#: Rows that one task holds as an array at a time, and rows that share a box there.
BLOCK_ROWS, BOX_ROWS = 200_000, 50


def feature_rows(df: DataFrame, features: list[str]) -> DataFrame:
    """Rows with all features present, as doubles."""
    cols = [F.col(c).cast("double").alias(c) for c in features]
    return df.select(*cols).dropna()


def fit_kmeans(rows: DataFrame, features: list[str], k: int, max_iter: int,
               tol: float = 0.0, seed: int = SEED) -> KMeansModel:
    """Distributed k-means (k-means|| start) on the feature columns."""
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(rows)
    return KMeans(k=k, maxIter=max_iter, tol=tol, seed=seed, featuresCol="features").fit(vectors)


def fit_converged(rows: DataFrame, features: list[str], k: int, max_iter: int = 1000) -> KMeansModel:
    """k-means until no row changes its nearest centre; the limit doubles until a fit ends below it."""
    while True:
        model = fit_kmeans(rows, features, k, max_iter)
        if model.summary.numIter < max_iter:
            return model
        max_iter *= 2


class Boxes(NamedTuple):
    """Rows grouped into small boxes: the rows, and per box its first row, middle, half widths and totals."""

    rows: np.ndarray
    first: np.ndarray
    middle: np.ndarray
    half: np.ndarray
    totals: tuple[np.ndarray, np.ndarray]


def _row_totals(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row its features, and as integers a count of one and a mark made of the features' bits."""
    odd = np.arange(1, 2 * x.shape[1], 2) * 0x9E3779B97F4A7C1 + 2
    return x, np.column_stack([np.ones(len(x), dtype=np.int64), (x.view(np.int64) * odd).sum(1)])


def boxed(x: np.ndarray) -> Boxes:
    """Cut rows into boxes of about equally many rows, feature by feature."""
    n, width = x.shape
    cuts = max(1, round((n / BOX_ROWS) ** (1 / width)))
    box = np.zeros(n, dtype=np.int64)
    for i in range(width):
        x = x[np.lexsort((x[:, i], box))]
        box = np.arange(n) * cuts ** (i + 1) // n
    first = np.unique(box, return_index=True)[1]
    low, high = np.minimum.reduceat(x, first), np.maximum.reduceat(x, first)
    return Boxes(x, first, (low + high) / 2, (high - low) / 2, tuple(np.add.reduceat(t, first) for t in _row_totals(x)))


def cluster_totals(boxes: Boxes, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per centre the totals of the rows nearest to it.

    The difference of a row's squared distances to two centres is linear in the row, so its range over a box is known.
    A box with one nearest centre throughout counts as a whole; only the rows of the others are looked at.
    """
    def distances(x: np.ndarray) -> np.ndarray:
        return np.stack([((x - c) ** 2).sum(1) for c in centres], axis=1)

    d2 = distances(boxes.middle)
    near = d2.argmin(1)
    reach = 2 * (np.abs(centres[near][:, None] - centres[None]) * boxes.half[:, None]).sum(2)
    # The small margin makes up for rounding; a centre does not compete with itself.
    apart = d2 - d2[np.arange(len(near)), near][:, None] > reach * (1 + 1e-9) + 1e-12
    apart[np.arange(len(near)), near] = True
    whole = apart.all(1)
    rows = boxes.rows[np.repeat(~whole, np.diff(np.append(boxes.first, len(boxes.rows))))]
    parts = [(near[whole], [t[whole] for t in boxes.totals]), (distances(rows).argmin(1), _row_totals(rows))]
    sums, marks = np.zeros(centres.shape), np.zeros((len(centres), 2), dtype=np.int64)
    for cluster, (x, counted) in parts:
        for c in range(len(centres)):
            sums[c] += x[cluster == c].sum(0)
            marks[c] += counted[cluster == c].sum(0)
    return sums, marks


def converged_centres(rows: DataFrame, starts: list[np.ndarray]) -> list[np.ndarray]:
    """k-means from each of the given starts until no row changes its nearest centre.

    All fits take their next step in one pass over the rows.  Rows lie in small boxes, most of which count as a
    whole, so a pass looks only at rows near the borders between clusters.
    """
    def arrays(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch.to_numpy(dtype=np.float64))
            size += len(batch)
            if size >= BLOCK_ROWS:
                yield pd.DataFrame({"block": [np.concatenate(held).tobytes()]})
                held, size = [], 0
        if size:
            yield pd.DataFrame({"block": [np.concatenate(held).tobytes()]})

    width = len(rows.columns)
    blocks = (rows.mapInPandas(arrays, "block binary").rdd
              .map(lambda row: boxed(np.frombuffer(row["block"]).reshape(-1, width))).persist(StorageLevel.MEMORY_AND_DISK))
    none = [(np.zeros(c.shape), np.zeros((len(c), 2), dtype=np.int64)) for c in starts]
    centres, before, moving = list(starts), [None] * len(starts), list(range(len(starts)))
    try:
        while moving:
            now = [centres[i] for i in moving]
            totals = blocks.map(lambda b: [cluster_totals(b, c) for c in now]).fold(
                [none[i] for i in moving], lambda a, b: [(s + t, m + n) for (s, m), (t, n) in zip(a, b)])
            for i, (sums, marks) in zip(list(moving), totals):
                if before[i] is not None and (marks == before[i]).all():
                    moving.remove(i)
                    continue
                size = marks[:, :1]
                centres[i], before[i] = np.where(size > 0, sums / np.maximum(size, 1), centres[i]), marks
    finally:
        blocks.unpersist()
    return centres


def _sorted(centres: np.ndarray) -> list[tuple[float, ...]]:
    return sorted(tuple(float(v) for v in c) for c in centres)


def sorted_centres(model: KMeansModel) -> list[tuple[float, ...]]:
    """Centres ordered by their coordinates, giving repeatable cluster numbers."""
    return _sorted(model.clusterCenters())


def nearest(features: list[str], centres: list[tuple[float, ...]]) -> Column:
    """struct(d2, cluster) of the nearest centre; ties go to the lower cluster number."""
    options = []
    for i, c in enumerate(centres):
        d2 = None
        for f, v in zip(features, c):
            diff = F.col(f) - F.lit(float(v))
            d2 = diff * diff if d2 is None else d2 + diff * diff
        options.append(F.struct(d2.alias("d2"), F.lit(i).alias("cluster")))
    return F.array_min(F.array(*options))


def assignment_summary(rows: DataFrame, features: list[str], centres: list[tuple[float, ...]],
                       mean_features: list[str] | None = None) -> DataFrame:
    """Per centre: cluster, size, cost share and optional feature means, one row per centre."""
    near = rows.select(*(mean_features or []), nearest(features, centres).alias("_n"))
    aggs = [F.count(F.lit(1)).alias("size"), F.sum("_n.d2").alias("cost")]
    aggs += [F.avg(c).alias(f"mean_{c}") for c in (mean_features or [])]
    per = near.groupBy(F.col("_n.cluster").alias("cluster")).agg(*aggs)
    spark = rows.sparkSession
    ids = spark.range(len(centres)).select(F.col("id").cast("int").alias("cluster"))
    return ids.join(F.broadcast(per), "cluster", "left").withColumn(
        "size", F.coalesce("size", F.lit(0)).cast("long"))


def centres_table(spark, centres: list[tuple[float, ...]], names: list[str]) -> DataFrame:
    rows = [(i, *c) for i, c in enumerate(centres)]
    schema = "cluster int, " + ", ".join(f"{n} double" for n in names)
    return spark.createDataFrame(rows, schema)


def total_cost(rows: DataFrame, features: list[str], centres: list[tuple[float, ...]]) -> DataFrame:
    """rows and the sum of squared distances to the nearest centre (0 for no rows)."""
    near = rows.select(nearest(features, centres)["d2"].alias("d2"))
    return near.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("d2"), F.lit(0.0)).alias("cost"))


def centre_name(feature: str) -> str:
    """Output column of a centre coordinate: pickup_longitude gives center_longitude."""
    return "center_" + feature.removeprefix("pickup_")


def elbow(rows: DataFrame, features: list[str], ks: range, parallelism: int = 4) -> DataFrame:
    """Converged k-means for each k: one row per (k, cluster) with centre, size and cost.

    Pass a cached input: every pass reads it.  The starts are independent, so up
    to ``parallelism`` of them are drawn by concurrent Spark jobs; the fits then
    converge together.  All sizes and costs come from one aggregation that
    explodes each row's nearest centre for every k.
    """
    cached = rows
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(cached).select("features").persist()
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            starts = list(pool.map(lambda k: KMeans(k=k, maxIter=0, seed=SEED).fit(vectors).clusterCenters(), ks))
    finally:
        vectors.unpersist()
    found = converged_centres(cached.select(*features), [np.array(c) for c in starts])
    fits = {k: _sorted(c) for k, c in zip(ks, found)}
    per_k = F.array(*[F.struct(F.lit(k).alias("k"), nearest(features, c).alias("n")) for k, c in fits.items()])
    exploded = cached.select(F.explode(per_k).alias("e"))
    agg = exploded.groupBy(F.col("e.k").alias("k"), F.col("e.n.cluster").alias("cluster")).agg(
        F.count(F.lit(1)).alias("size"), F.sum("e.n.d2").alias("_cost"))
    centre_rows = [(k, i, *c) for k, cs in fits.items() for i, c in enumerate(cs)]
    names = [centre_name(f) for f in features]
    spark = rows.sparkSession
    centres = spark.createDataFrame(
        centre_rows, "k int, cluster int, " + ", ".join(f"{n} double" for n in names))
    joined = centres.join(agg, ["k", "cluster"], "left").withColumn(
        "size", F.coalesce("size", F.lit(0)).cast("long"))
    out = joined.withColumn("cost", F.coalesce(F.sum("_cost").over(Window.partitionBy("k")), F.lit(0.0)))
    return out.drop("_cost")
