"""Fare model and hotspots: exact least squares, reload parity, planted clusters."""

from __future__ import annotations

import numpy as np
import pytest

from taxilens.operators import hotspots, scoring
from taxilens.plans.common import enriched


@pytest.fixture(scope="module")
def scored(spark, sf01):
    df = scoring.trip_scores(enriched(spark, sf01)).cache()
    yield df
    df.unpersist()


def test_planted_clusters_are_recovered(spark):
    rng = np.random.default_rng(7)
    centres = [(-74.0, 40.70, -73.9), (-73.95, 40.80, -73.8), (-73.90, 40.75, -74.0)]
    pts = np.vstack([rng.normal(c, 0.002, size=(200, 3)) for c in centres])
    schema = ", ".join(f"{c} double" for c in hotspots.PICKUP_FEATURES)
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], schema)
    model = hotspots.fit_kmeans(df, hotspots.PICKUP_FEATURES, k=3, max_iter=50)
    found = hotspots.sorted_centres(model)
    for got, want in zip(found, sorted(centres)):
        assert np.allclose(got, want, atol=0.002)
    summary = {r["cluster"]: r["size"]
               for r in hotspots.assignment_summary(df, hotspots.PICKUP_FEATURES, found).collect()}
    assert summary == {0: 200, 1: 200, 2: 200}


def test_given_centres_cost_and_ties(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0), (2.0, 0.0, 0.0), (1.0, 0.0, 0.0)],
                               ", ".join(f"{c} double" for c in hotspots.PICKUP_FEATURES))
    centres = [(0.0, 0.0, 0.0), (2.0, 0.0, 0.0)]
    r = hotspots.total_cost(df, hotspots.PICKUP_FEATURES, centres).first()
    assert r["rows"] == 3 and r["cost"] == 1.0
    sizes = {x["cluster"]: x["size"]
             for x in hotspots.assignment_summary(df, hotspots.PICKUP_FEATURES, centres).collect()}
    assert sizes == {0: 2, 1: 1}
    empty = hotspots.total_cost(df.limit(0), hotspots.PICKUP_FEATURES, centres).first()
    assert (empty["rows"], empty["cost"]) == (0, 0.0)


def test_elbow_centres_are_means(spark, sf001):
    from taxilens.operators import reports
    from taxilens.sources import tables
    fenced = reports.fence(tables.trips(spark, sf001))
    rows = hotspots.feature_rows(fenced, hotspots.PICKUP_FEATURES).cache()
    out = hotspots.elbow(rows, hotspots.PICKUP_FEATURES, range(2, 4)).collect()
    n = rows.count()
    pdf = rows.toPandas()
    rows.unpersist()
    for k in (2, 3):
        ks = [r for r in out if r["k"] == k]
        assert sum(r["size"] for r in ks) == n
        c = np.array([[r["center_longitude"], r["center_latitude"], r["center_dropoff_longitude"]] for r in ks])
        x = pdf[hotspots.PICKUP_FEATURES].to_numpy()
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        near = d.argmin(axis=1)
        for i in range(k):
            if (near == i).any():
                assert np.allclose(x[near == i].mean(axis=0), c[i], atol=1e-6)
        assert ks[0]["cost"] == pytest.approx(d.min(axis=1).sum(), rel=1e-9)


def test_converged_centres_equal_plain_k_means(spark):
    draw = np.random.default_rng(4)
    x = np.concatenate([draw.normal(c, 0.6, (3000, 3)) for c in ((0, 0, 0), (2, 0, 1), (0, 3, 0))] + [np.ones((500, 3))])
    rows = spark.createDataFrame(x.tolist(), "a double, b double, c double")
    starts = [x[:2], x[[5, 3000, 6000, 9400]], np.array([[0.0, 0, 0], [99, 99, 99]])]

    def plain(centres):
        near = None
        while True:
            now = ((x[:, None] - centres[None]) ** 2).sum(2).argmin(1)
            if near is not None and (now == near).all():
                return centres
            near = now
            centres = np.array([x[near == i].mean(0) if (near == i).any() else c for i, c in enumerate(centres)])

    for found, start in zip(hotspots.converged_centres(rows, starts), starts):
        assert np.allclose(found, plain(start), atol=1e-9)
    boxes = hotspots.boxed(x)
    sums, marks = hotspots.cluster_totals(boxes, starts[1])
    assert marks[:, 0].sum() == len(x) and np.allclose(sums.sum(0), x.sum(0))
