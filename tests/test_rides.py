"""Ride ratings against a plain-Python brute force on the stored requests."""

from __future__ import annotations

import math

import duckdb

from taxilens.plans import models
from tests.geometry_helpers import parse, priority_order, strictly_inside

WEIGHTS = [0.3, 0.2, 0.0, 0.1, 0.0, 0.0, 0.0, 0.0, 0.003, 0.8]


def haversine(lat1, lon1, lat2, lon2, radius):
    dlat, dlon = math.radians(lat2 - lat1), math.radians(lon2 - lon1)
    a = math.sin(dlat / 2) ** 2 + math.sin(dlon / 2) ** 2 * math.cos(math.radians(lat1)) * math.cos(math.radians(lat2))
    return radius * 2 * math.asin(min(1.0, math.sqrt(a)))


def slot(hour):
    return 1 if hour <= 10 else 2 if hour <= 16 else 3 if hour <= 19 else 4


def test_request_predictions_match_brute_force(spark, sf01):
    shapes = {z: parse(f) for z, f in duckdb.sql(f"select zone_id, feature from '{sf01}/zones.parquet'").fetchall()}
    order = priority_order(list(shapes.items()))

    def borough(x, y):
        z = next((z for z in order if strictly_inside(shapes[z]["edges"], x, y)), None)
        return shapes[z]["borough"] if z is not None else 6

    rows = duckdb.sql(f"select * from '{sf01}/ride_requests.parquet'").fetchall()
    cols = [c[0] for c in duckdb.sql(f"describe select * from '{sf01}/ride_requests.parquet'").fetchall()]
    want = {}
    for values in rows:
        r = dict(zip(cols, values))
        coords = [r["pickup_latitude"], r["pickup_longitude"], r["dropoff_latitude"], r["dropoff_longitude"]]
        if any(v is None for v in coords) or r["trip_time_in_secs"] is None:
            continue
        km = haversine(*coords, 6372.8)
        fare = (7.0 if r["trip_time_in_secs"] < 350 else 8.5) if km < 1 else 15.0
        pb = r["pickup_borough"] if r["pickup_borough"] is not None else borough(coords[1], coords[0])
        db = r["dropoff_borough"] if r["dropoff_borough"] is not None else borough(coords[3], coords[2])
        ts = r["request_ts"]
        x = [pb, db, ts.isoweekday(), slot(ts.hour), coords[1], coords[0], coords[3], coords[2],
             r["trip_time_in_secs"], 80.0 if km > 100 else km]
        want[r["request_id"]] = (km, fare, sum(w * v for w, v in zip(WEIGHTS, x)))
    got = {r["request_id"]: (r["distance_km"], r["estimated_fare"], r["prediction"])
           for r in models.request_predictions(spark, sf01).collect()}
    assert set(got) == set(want) and len(got) > 0
    for k, (km, fare, pred) in want.items():
        assert math.isclose(got[k][0], km, rel_tol=1e-12)
        assert got[k][1] == fare
        assert math.isclose(got[k][2], pred, rel_tol=1e-9, abs_tol=1e-9)


def band(p):
    if p is None:
        return None
    if p < 1:
        return 30.0
    for bound, rating in [(5, 40.0), (8, 50.0), (9, 65.0), (10, 75.0)]:
        if p <= bound:
            return rating
    return 85.0


def test_request_ratings_match_brute_force(spark, sf01):
    shapes = {z: parse(f) for z, f in duckdb.sql(f"select zone_id, feature from '{sf01}/zones.parquet'").fetchall()}
    order = priority_order(list(shapes.items()))

    def borough(x, y):
        z = next((z for z in order if strictly_inside(shapes[z]["edges"], x, y)), None)
        return shapes[z]["borough"] if z is not None else 6

    def key(a):
        return a.strip().lower() if a is not None else None

    best = {}
    for address, rank, lat, lon in duckdb.sql(f"select * from '{sf01}/gazetteer.parquet'").fetchall():
        if lat is None or lon is None:
            continue
        cand = (rank is None, rank if rank is not None else 0, lat, lon)
        k = key(address)
        if k not in best or cand < best[k]:
            best[k] = cand
    rows = duckdb.sql(f"select request_id, request_ts, pickup_address, dropoff_address, pickup_borough, "
                      f"dropoff_borough, trip_time_in_secs from '{sf01}/ride_requests.parquet'").fetchall()
    want = {}
    for rid, ts, pa, da, pb, db, secs in rows:
        p, d = best.get(key(pa)), best.get(key(da))
        if p is None or d is None:
            want[rid] = (None, None, None)
            continue
        miles = haversine(p[2], p[3], d[2], d[3], 3959.874334)
        fare = None if secs is None else (7.0 if secs < 350 else 8.5) if miles < 1 else 15.0
        pb = pb if pb is not None else borough(p[3], p[2])
        db = db if db is not None else borough(d[3], d[2])
        pred = None
        if secs is not None:
            x = [pb, db, ts.isoweekday(), slot(ts.hour), p[3], p[2], d[3], d[2], secs, 80.0 if miles > 100 else miles]
            pred = sum(w * v for w, v in zip(WEIGHTS, x))
        want[rid] = (miles, fare, pred)
    got = {r["request_id"]: (r["distance_miles"], r["estimated_fare"], r["prediction"], r["rating"])
           for r in models.request_ratings(spark, sf01).collect()}
    assert set(got) == set(want)
    for k, (miles, fare, pred) in want.items():
        g = got[k]
        assert (g[0] is None) == (miles is None) and (miles is None or math.isclose(g[0], miles, rel_tol=1e-12))
        assert g[1] == fare
        assert (g[2] is None) == (pred is None) and (pred is None or math.isclose(g[2], pred, rel_tol=1e-9))
        assert g[3] == band(g[2])
