"""Point-in-zone lookups against plain-Python ray casting, on made-up and stored zones."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from taxilens.operators import spatial
from taxilens.plans.common import zone_table
from taxilens.sources import geojson, tables
from tests.geometry_helpers import box, feature, parse, priority_order, strictly_inside

# Invented shapes: a square with a hole, an overlapping square with a lower priority,
# a touching square, and a two-part zone with a lower-case borough name.
ZONES = [
    (1, feature([box(0, 0, 10, 10), box(4, 4, 6, 6)], borough="Manhattan", code=1)),
    (2, feature([box(8, 8, 12, 12)], borough="Bronx", code=2)),
    (3, feature([box(10, 0, 14, 4)], borough="Queens", code=3)),
    (4, feature([[box(20, 0, 21, 1)], [box(22, 0, 23, 1)]], geom_type="MultiPolygon",
                borough="brooklyn", code="4")),
]
POINTS = [
    (1, 1.0, 1.0),    # inside zone 1
    (2, 5.0, 5.0),    # in the hole
    (3, 4.0, 5.0),    # on the hole's edge
    (4, 9.0, 9.0),    # in zones 1 and 2: zone 1 wins on code
    (5, 11.0, 11.0),  # zone 2 only
    (6, 10.0, 2.0),   # on the shared edge of zones 1 and 3
    (7, 22.5, 0.5),   # second part of zone 4
    (8, 50.0, 50.0),  # no zone
    (9, None, 3.0),   # null coordinate
    (10, 0.0, 0.0),   # a corner of zone 1
]


def zone_df(spark, rows=ZONES):
    return geojson.zones_from_features(spark.createDataFrame(rows, "zone_id long, feature string"))


def points_df(spark):
    return spark.createDataFrame(POINTS, "pid int, lon double, lat double")


def test_zone_table_parses_codes_and_parts(spark):
    rows = {r["zone_id"]: r for r in zone_df(spark).collect()}
    assert rows[4]["borough_code"] == 4 and rows[4]["geom_type"] == "MultiPolygon"
    assert len(rows[4]["parts"]) == 2 and len(rows[1]["parts"][0]) == 2


def test_zone_priority_by_code_then_area(spark):
    got = {r["zone_id"]: (r["priority"], r["area"]) for r in spatial.zone_priority(zone_df(spark)).collect()}
    assert got[1][1] == 96.0 and got[4][1] == 2.0
    assert [z for z, _ in sorted(got.items(), key=lambda kv: kv[1][0])] == [1, 2, 3, 4]


def test_first_zone_tagging(spark):
    index, h = spatial.prepare_index(zone_df(spark), band_height=0.7)
    tagged = spatial.tag_first_zone(points_df(spark), index, h, "lon", "lat", "zone", "borough")
    got = {r["pid"]: (r["zone"], r["borough"]) for r in tagged.collect()}
    assert got == {1: (1, 1), 2: (None, 6), 3: (None, 6), 4: (1, 1), 5: (2, 5), 6: (None, 6),
                   7: (4, 6), 8: (None, 6), 9: (None, 6), 10: (None, 6)}


def test_containment_pairs_and_outside(spark):
    index, h = spatial.prepare_index(zone_df(spark), band_height=3.0)
    pairs = spatial.containing_zones(points_df(spark), index, h, "lon", "lat", "zone_id")
    assert sorted((r["pid"], r["zone_id"]) for r in pairs.collect()) == [(1, 1), (4, 1), (4, 2), (5, 2), (7, 4)]
    outside = spatial.outside_all_zones(points_df(spark), index, h, "lon", "lat")
    assert sorted(r["pid"] for r in outside.collect()) == [2, 8]


def test_zone_distances(spark):
    pts = spark.createDataFrame([(1.0, 1.0), (15.0, 2.0), (5.0, 5.0)], "lon double, lat double")
    got = {(r["lon"], r["zone_id"]): r["distance"]
           for r in spatial.zone_distances(pts, zone_df(spark), "lon", "lat", radius=1.5, band_height=0.5).collect()}
    assert got == {(1.0, 1): 0.0, (15.0, 3): 1.0, (5.0, 1): 1.0}


def test_tagging_matches_brute_force_on_stored_zones(spark, sf01):
    zone = geojson.zones_from_features(tables.zones(spark, sf01))
    index, h = spatial.prepare_index(zone)
    trips = tables.trips(spark, sf01)
    tagged = spatial.tag_first_zone(trips, index, h, "pickup_longitude", "pickup_latitude", "zone", "borough")
    got = tagged.select("pickup_longitude", "pickup_latitude", "zone", "borough").collect()
    assert len(got) == trips.count()
    parsed = [(z, parse(f)) for z, f in duckdb.sql(
        f"select zone_id, feature from '{sf01}/zones.parquet'").fetchall()]
    order = priority_order(parsed)
    shapes = dict(parsed)
    for r in got[:4000]:
        x, y = r["pickup_longitude"], r["pickup_latitude"]
        want = None
        if x is not None and y is not None:
            want = next((z for z in order if strictly_inside(shapes[z]["edges"], x, y)), None)
        assert r["zone"] == want, (x, y)
        assert r["borough"] == (shapes[want]["borough"] if want is not None else 6)


def test_band_index_is_broadcast(spark, sf001):
    zone = geojson.zones_from_features(tables.zones(spark, sf001))
    index, h = spatial.prepare_index(zone)
    tagged = spatial.tag_first_zone(tables.trips(spark, sf001), index, h,
                                    "pickup_longitude", "pickup_latitude", "zone")
    plan = tagged._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert tagged.where(F.col("zone").isNotNull()).count() > 0


def test_most_points_are_placed_by_their_cell_alone(spark, sf01):
    index, grid = spatial.prepare_index(zone_table(spark, sf01))
    trips = tables.trips(spark, sf01).where("pickup_latitude is not null and pickup_longitude is not null")
    band, cell = spatial.band_of(F.col("pickup_latitude"), grid.band_height), spatial.cell_of(F.col("pickup_longitude"), grid.cell_width)
    met = trips.select(band.alias("band"), cell.alias("cell")).join(index, ["band", "cell"]).select(F.inline("zones"))
    whole, tested = met.agg(F.count_if("whole"), F.count_if(~F.col("whole"))).first()
    assert whole > tested
