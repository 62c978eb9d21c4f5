"""Zone jobs on the stored zones against plain-Python geometry over every zone."""

from __future__ import annotations

import json
import math
from collections import Counter

import duckdb
import pytest

from taxilens.plans import reports
from tests.geometry_helpers import on_edge, parse, priority_order, strictly_inside


@pytest.fixture(scope="module")
def stored(sf01):
    rows = duckdb.sql(f"select zone_id, feature from '{sf01}/zones.parquet'").fetchall()
    trips = duckdb.sql(f"select medallion, pickup_datetime, pickup_longitude, pickup_latitude "
                       f"from '{sf01}/trips.parquet'").fetchall()
    return {z: parse(f) for z, f in rows}, dict(rows), trips


def test_priority_matches(spark, sf01, stored):
    shapes, _, _ = stored
    order = priority_order(list(shapes.items()))
    got = [r["zone_id"] for r in reports.zone_priority(spark, sf01).orderBy("priority").collect()]
    assert got == order


def test_containment_and_outside(spark, sf01, stored):
    shapes, _, trips = stored
    want_pairs, want_out = Counter(), Counter()
    for med, ts, x, y in trips:
        if x is None or y is None:
            continue
        hits = [z for z, s in shapes.items() if strictly_inside(s["edges"], x, y)]
        for z in hits:
            want_pairs[(z, med, ts, x, y)] += 1
        if not any(strictly_inside(s["edges"], x, y) or on_edge(s["edges"], x, y) for s in shapes.values()):
            want_out[(med, ts, x, y)] += 1
    pairs = Counter(tuple(r) for r in reports.zone_containment_pairs(spark, sf01).collect())
    outside = Counter(tuple(r) for r in reports.points_outside_zones(spark, sf01).collect())
    assert pairs == want_pairs
    assert outside == want_out


def _segment_distance(e, x, y):
    x1, y1, x2, y2 = e
    dx, dy = x2 - x1, y2 - y1
    length2 = dx * dx + dy * dy
    t = 0.0 if length2 == 0 else max(0.0, min(1.0, ((x - x1) * dx + (y - y1) * dy) / length2))
    return math.hypot(x - (x1 + t * dx), y - (y1 + t * dy))


def test_zone_distances(spark, sf01, stored):
    shapes, _, trips = stored
    points = sorted({(x, y) for _, _, x, y in trips if x is not None and y is not None})[:1500]
    want = {}
    for x, y in points:
        for z, s in shapes.items():
            inside = strictly_inside(s["edges"], x, y) or on_edge(s["edges"], x, y)
            d = 0.0 if inside else min(_segment_distance(e, x, y) for e in s["edges"])
            if d <= 0.01:
                want[(x, y, z)] = d
    chosen = set(points)
    got = {(r["pickup_longitude"], r["pickup_latitude"], r["zone_id"]): r["distance"]
           for r in reports.zone_distances(spark, sf01).collect()
           if (r["pickup_longitude"], r["pickup_latitude"]) in chosen}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 1e-12 for k in want)


def test_hourly_demand(spark, sf01, stored):
    shapes, _, _ = stored
    order = priority_order(list(shapes.items()))
    rows = duckdb.sql(f"select pickup_longitude, pickup_latitude, date_trunc('hour', pickup_datetime), passenger_count "
                      f"from '{sf01}/trips.parquet'").fetchall()
    want = {}
    for x, y, hour, pax in rows:
        zone = None
        if x is not None and y is not None:
            zone = next((z for z in order if strictly_inside(shapes[z]["edges"], x, y)), None)
        n, p = want.get((zone, hour), (0, None))
        want[(zone, hour)] = (n + 1, p if pax is None else (p or 0) + pax)
    got = {(r["zone_id"], r["hour"]): (r["pickups"], r["passengers"])
           for r in reports.hourly_zone_demand(spark, sf01).collect()}
    assert got == want
