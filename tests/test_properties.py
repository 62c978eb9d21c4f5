"""Properties: lookups agree with brute force on generated points; partitioning changes no score."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from taxilens.operators import scoring, spatial
from taxilens.plans.common import enriched
from taxilens.sources import geojson
from tests.geometry_helpers import box, feature, parse, priority_order, strictly_inside

# Invented shapes with a hole, an overlap, a shared edge and a diagonal edge.
SHAPES = [
    (1, feature([box(0, 0, 4, 4), box(1, 1, 2, 2)], code=1)),
    (2, feature([box(3, 3, 6, 6)], borough="Queens", code=1)),
    (3, feature([[[4, 0], [6, 0], [6, 2], [4, 0]]], borough="Bronx", code=2)),
]
PARSED = [(z, parse(f)) for z, f in SHAPES]
ORDER = priority_order(PARSED)
EDGES = dict(PARSED)

# Half-unit grid coordinates, so points often fall on vertices and edges.
coord = st.integers(min_value=-2, max_value=14).map(lambda v: v / 2)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(points=st.lists(st.tuples(coord, coord), min_size=1, max_size=40))
def test_first_zone_matches_brute_force(spark, points):
    zone = geojson.zones_from_features(spark.createDataFrame(SHAPES, "zone_id long, feature string"))
    index, grid = spatial.prepare_index(zone, band_height=0.25, cell_width=0.5)
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(points)], "pid int, lon double, lat double")
    got = {r["pid"]: r["zone"] for r in spatial.tag_first_zone(df, index, grid, "lon", "lat", "zone").collect()}
    want = {i: next((z for z in ORDER if strictly_inside(EDGES[z]["edges"], x, y)), None)
            for i, (x, y) in enumerate(points)}
    assert got == want


def test_partitioning_changes_no_score(spark, sf001):
    fact = enriched(spark, sf001).cache()
    cols = ["trip_time_in_secs", "total_amount", "pickup_longitude", "overall_score"]

    def bag(df):
        return Counter(tuple(r) for r in scoring.trip_scores(df).select(*cols).collect())

    assert bag(fact) == bag(fact.repartition(7)) == bag(fact.coalesce(1))
    fact.unpersist()
