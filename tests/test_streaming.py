"""Streaming jobs resume from their checkpoints and end equal to the batch jobs."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from taxilens.operators import joins, trips
from taxilens.sources.tables import FARES_SCHEMA, TRIPS_SCHEMA
from tests.geometry_helpers import box, feature

T0 = dt.datetime(2015, 3, 2, 8, 15, 0)


def trip(med, minutes, lon, lat, pax, batch, hack="H1"):
    start = T0 + dt.timedelta(minutes=minutes)
    return (med, hack, "VTS", 1, None, start, start + dt.timedelta(minutes=9), pax, 540, 1.5,
            lon, lat, lon + 0.001, lat + 0.001, batch)


def fare(med, minutes, total, batch, hack="H1"):
    return (med, hack, "VTS", T0 + dt.timedelta(minutes=minutes), "CRD", total - 1.0, 0.5, 0.5, 0.0, 0.0, total, batch)


# Made-up deliveries: batch 3 carries a late trip for an hour already counted and a repeated row.
TRIPS = [[trip("M1", 0, 0.5, 0.5, 1, 1), trip("M2", 70, 0.5, 0.5, 2, 1)],
         [trip("M3", 5, 1.5, 0.5, 1, 2), trip("M1", 0, 0.5, 0.5, 1, 2)],
         [trip("M4", 10, 0.5, 0.5, 3, 3), trip("M5", 15, 9.0, 9.0, 1, 3, hack="H2")]]
# Fares arrive in other batches than their trips, one before its trip.
FARES = [[fare("M4", 10, 12.0, 1)], [fare("M1", 0, 9.0, 2), fare("M2", 70, 11.0, 2)],
         [fare("M3", 5, 7.5, 3), fare("M5", 15, 20.0, 3, hack="H9")]]
ZONES = [(1, feature([box(0, 0, 1, 1)])), (2, feature([box(1, 0, 2, 1)], borough="Queens", code=3))]


def land(spark, rows, schema, path, unit):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/unit={unit:06d}")


def bag(df, cols):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


def test_one_join_completes_only_pairs_with_a_new_half(spark):
    trips_seen = spark.createDataFrame([trip("M1", 0, 0.5, 0.5, 1, 1), trip("M2", 5, 0.5, 0.5, 1, 2)], TRIPS_SCHEMA)
    fares_seen = spark.createDataFrame([fare("M1", 0, 9.0, 1), fare("M1", 0, 8.0, 2), fare("M2", 5, 7.0, 1)], FARES_SCHEMA)
    sides = [df.withColumn("_new", df["load_batch"] == 2) for df in (trips_seen, fares_seen)]
    pairs = joins.trip_fare_join(*sides, "_new")
    assert pairs.columns == joins.JOINED_COLUMNS
    assert bag(pairs, ["medallion", "total_amount"]) == Counter([("M1", 8.0), ("M2", 7.0)])
