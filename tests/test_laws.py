"""Laws and brute-force checks for jobs without a SQL statement of their result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np

from taxilens.plans import models, reports
from taxilens.plans.common import enriched
from tests.test_rides import haversine


def test_trip_haversine(spark, sf01):
    rows = duckdb.sql(f"select medallion, pickup_datetime, pickup_latitude, pickup_longitude, dropoff_latitude, "
                      f"dropoff_longitude from '{sf01}/trips.parquet'").fetchall()
    want = sorted((m, t, haversine(a, b, c, d, 6372.8)) for m, t, a, b, c, d in rows
                  if None not in (a, b, c, d))
    got = sorted((r["medallion"], r["pickup_datetime"], r["distance_km"])
                 for r in reports.trip_haversine(spark, sf01).collect())
    assert len(got) == len(want)
    assert all(g[:2] == w[:2] and math.isclose(g[2], w[2], rel_tol=1e-12, abs_tol=1e-12) for g, w in zip(got, want))


def test_score_matrix_is_symmetric_and_matches_summary(spark, sf01):
    summary = {r["pickup_borough"]: r for r in reports.borough_score_summary(spark, sf01).collect()}
    weights = {(r["source"], r["target"]): r["weight"] for r in reports.score_matrix(spark, sf01).collect()}
    nodes = list(summary) + ["demand", "time", "fare"]
    assert set(weights) == {(a, b) for a in nodes for b in nodes}
    for (a, b), w in weights.items():
        assert weights[(b, a)] == w
        if a in summary and b in ("demand", "time", "fare"):
            assert w == summary[a][b]
        elif not (b in summary and a in ("demand", "time", "fare")):
            assert w == 0.0


def test_dropoff_hotspots_laws(spark, sf01):
    out = models.dropoff_hotspots(spark, sf01).orderBy("cluster").collect()
    fact = enriched(spark, sf01).where("dropoff_borough BETWEEN 2 AND 5 AND dropoff_longitude IS NOT NULL "
                                       "AND dropoff_latitude IS NOT NULL")
    pts = np.array(fact.select("dropoff_longitude", "dropoff_latitude").toPandas())
    centres = np.array([[r["center_longitude"], r["center_latitude"]] for r in out])
    assert [r["cluster"] for r in out] == [0, 1, 2]
    assert sorted(map(tuple, centres)) == list(map(tuple, centres))
    assert sum(r["size"] for r in out) == len(pts)
    nearest = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    for i, r in enumerate(out):
        assert (nearest == i).sum() == r["size"]
        assert np.allclose(pts[nearest == i].mean(axis=0), centres[i], atol=1e-6)
