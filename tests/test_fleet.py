"""Shifts, occupancy, pooling, fare matching and model checks against plain-Python brute force on the stored tables."""

from __future__ import annotations

import datetime as dt
import json
from bisect import bisect_left
from collections import Counter, defaultdict
from math import asin, cos, radians, sin, sqrt
from statistics import median

import numpy as np
import pytest
from taxilens.operators import  trips as trip_ops
from taxilens.plans import models, reports
from taxilens.plans.common import joined_trips
from taxilens.settings import work_path
from taxilens.sources import geojson, tables
from taxilens.sources.tables import TRIPS_SCHEMA

HOUR = dt.timedelta(hours=1)
TIED = [(0, 600), (600, 700), (4300, 4400), (8001, 8100), (8001, 8100)]


def rides_of(spark, folder):
    """Rides of the stored trips, rows that differ only in their load batch once."""
    rows = {tuple(r)[:-1] for r in tables.trips(spark, folder).collect()}
    names = TRIPS_SCHEMA.fieldNames()[:-1]
    return [r for r in (dict(zip(names, row)) for row in rows)
            if dt.timedelta(0) < r["dropoff_datetime"] - r["pickup_datetime"] < 3 * HOUR]


def test_driver_shifts(spark, sf001):
    by_driver = defaultdict(list)
    for r in {tuple(r): r for r in trip_ops.plausible_duration(joined_trips(spark, sf001)).collect()}.values():
        by_driver[r["hack_license"]].append((r["pickup_datetime"], max(r["pickup_datetime"], r["dropoff_datetime"]), r["total_amount"] or 0.0))
    want = {}
    for driver, trips in by_driver.items():
        shift = None
        for start, end, total in sorted(trips):
            if shift is None or start - shift[1] > HOUR:
                shift = want[(driver, start)] = [start, end, 0, 0.0]
            shift[1], shift[2], shift[3] = max(shift[1], end), shift[2] + 1, shift[3] + total
    got = {(r["hack_license"], r["shift_start"]): r for r in reports.driver_shifts(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for key, (start, end, trips, total) in want.items():
        row = got[key]
        assert (row["shift_end"], row["trips"]) == (end, trips)
        assert row["earnings"] == pytest.approx(total) and row["hours"] == pytest.approx((end - start) / HOUR)


def test_medallion_utilization(spark, sf001):
    busy = defaultdict(set)
    for r in rides_of(spark, sf001):
        at = r["pickup_datetime"]
        for i in range(int((r["dropoff_datetime"] - at).total_seconds())):
            second = at + dt.timedelta(seconds=i)
            busy[(r["medallion"], second.date())].add(second.time())
    got = {(r["medallion"], r["day"]): r["occupied_seconds"] for r in reports.medallion_utilization(spark, sf001).collect()}
    assert got == {key: len(seconds) for key, seconds in busy.items()}


def test_dropoff_prospects(spark, sf001):
    rides = rides_of(spark, sf001)
    pickups = defaultdict(list)
    for r in rides:
        pickups[r["hack_license"]].append(r["pickup_datetime"])
    for times in pickups.values():
        times.sort()
    zone_of = {(r["medallion"], r["pickup_datetime"], r["dropoff_longitude"], r["dropoff_latitude"]): r["dropoff_zone_id"]
               for r in trip_ops.tag_trip_ends(tables.trips(spark, sf001), geojson.zones_from_features(tables.zones(spark, sf001)),
                                               dropoff_zone="dropoff_zone_id").collect()}
    waits = defaultdict(list)
    for r in rides:
        times, end = pickups[r["hack_license"]], r["dropoff_datetime"]
        i = bisect_left(times, end)
        wait = (times[i] - end).total_seconds() if i < len(times) else None
        slot = 1 + sum(end.hour > last for last in (10, 16, 19))
        zone = zone_of[(r["medallion"], r["pickup_datetime"], r["dropoff_longitude"], r["dropoff_latitude"])]
        waits[(zone, slot)].append(wait if wait is not None and wait <= 3600 else None)
    got = {(r["zone_id"], r["slot_code"]): r for r in reports.dropoff_prospects(spark, sf001).collect()}
    assert got.keys() == waits.keys()
    for key, values in waits.items():
        onward = [v for v in values if v is not None]
        assert (got[key]["rides"], got[key]["onward"]) == (len(values), len(onward))
        assert got[key]["median_wait_minutes"] == (pytest.approx(median(onward) / 60) if onward else None)


def km(a, b, c, d):
    h = sin(radians(c - a) / 2) ** 2 + cos(radians(a)) * cos(radians(c)) * sin(radians(d - b) / 2) ** 2
    return 6372.8 * 2 * asin(min(1.0, sqrt(h)))


def test_trip_fare_reconciliation(spark, sf001):
    trips = {tuple(r)[:-1]: r for r in tables.trips(spark, sf001).collect()}.values()
    fares = {tuple(r)[:-1]: r for r in tables.fares(spark, sf001).collect()}.values()
    second = dt.timedelta(seconds=1)
    trips_at, fares_at = defaultdict(list), defaultdict(list)
    for rows, at in ((trips, trips_at), (fares, fares_at)):
        for r in rows:
            at[(r["medallion"], r["pickup_datetime"])].append(r)

    def near(at, r):
        return [x for shift in (-second, 0 * second, second) for x in at.get((r["medallion"], r["pickup_datetime"] + shift), [])]

    want = Counter()
    for t in trips:
        found = near(fares_at, t)
        matched = len(found) == 1 and len(near(trips_at, found[0])) == 1
        own = (found[0]["pickup_datetime"], found[0]["hack_license"] == t["hack_license"], found[0]["total_amount"]) if matched else (None,) * 3
        want[(t["medallion"], t["hack_license"], t["pickup_datetime"], t["dropoff_datetime"], len(found),
              "missing" if not found else "matched" if matched else "ambiguous", *own)] += 1
    assert Counter(tuple(r) for r in reports.trip_fare_reconciliation(spark, sf001).collect()) == want


def test_heatmap_adds_up_to_the_hourly_demand(spark, sf001):
    rows = reports.zone_hourly_heatmap(spark, sf001).collect()
    want = Counter()
    for r in reports.hourly_zone_demand(spark, sf001).where("zone_id is not null").collect():
        slot = 1 + sum(r["hour"].hour > last for last in (10, 16, 19))
        want[(r["zone_id"], r["hour"].isoweekday(), slot)] += r["pickups"]
    assert {(r["zone_id"], r["day_code"], r["slot_code"]): r["pickups"] for r in rows if r["pickups"]} == want
    shares = defaultdict(list)
    for r in rows:
        shares[r["zone_id"]].append(r["share"])
    assert all(len(s) == 28 and sum(s) == pytest.approx(1) for s in shares.values())


def test_saved_model_rates_again_without_training(spark, sf001):
    path = work_path(spark, "chosen_model")
    first = sorted(map(tuple, models.trained_request_ratings(spark, sf001, path).collect()))
    assert first == sorted(map(tuple, models.rate_with_model(spark, sf001, path).collect()))
    given = {r["request_id"]: r["prediction"] for r in models.request_ratings(spark, sf001).collect()}
    assert {r[0]: r[7] is None for r in first} == {k: v is None for k, v in given.items()}


def test_request_rating_accuracy(spark, sf01):
    fares = defaultdict(set)
    for r in tables.fares(spark, sf01).collect():
        fares[(r["medallion"], r["pickup_datetime"])].add(tuple(r)[:-1])
    rated = {r["request_id"]: r for r in models.request_ratings(spark, sf01).collect() if r["prediction"] is not None}
    errors = defaultdict(list)
    for request, medallion, pickup in {tuple(r) for r in tables.request_outcomes(spark, sf01).collect()}:
        found = list(fares.get((medallion, pickup), ()))
        if request in rated and len(found) == 1 and found[0][-1] is not None:
            errors[rated[request]["rating"]].append(rated[request]["prediction"] - int(found[0][-1]))
    got = {r["rating"]: r for r in models.request_rating_accuracy(spark, sf01).collect()}
    assert got.keys() == errors.keys() and errors
    for rating, e in errors.items():
        assert got[rating]["outcomes"] == len(e)
        assert [got[rating]["rmse"], got[rating]["mae"]] == pytest.approx([np.sqrt(np.mean(np.square(e))), np.mean(np.abs(e))])
