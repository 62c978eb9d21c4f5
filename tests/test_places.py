"""GeoJSON features of every geometry type, on stored places and on shapes made up for the tests."""

from __future__ import annotations

import json

import duckdb
import pytest

from taxilens.plans import models
from taxilens.sources import geojson
from tests.geometry_helpers import box

GEOMETRIES = [
    {"type": "Point", "coordinates": [1.5, 2, 30.25]},
    {"type": "Point", "coordinates": []},
    {"type": "MultiPoint", "coordinates": [[1, 2], [3, 4]]},
    {"type": "MultiPoint", "coordinates": []},
    {"type": "LineString", "coordinates": [[0, 0], [1e-5, 1], [2, 2]]},
    {"type": "MultiLineString", "coordinates": [[[0, 0], [1, 1]], [[2, 2], [3, 3], [4, 5]]]},
    {"type": "Polygon", "coordinates": [box(0, 0, 9, 9), box(1, 1, 2, 2)]},
    {"type": "MultiPolygon", "coordinates": [[box(0, 0, 1, 1)], [box(3, 3, 9, 9), box(4, 4, 5, 5)]]},
    None,
]
COLLECTION = {"type": "GeometryCollection", "geometries": [g for g in GEOMETRIES if g]}


def parts(geometry):
    """The one form that all geometries share."""
    at = geometry["coordinates"]
    return {"Point": [[[at]]] if at else [], "MultiPoint": [[[p]] for p in at], "LineString": [[at]],
            "MultiLineString": [[line] for line in at], "Polygon": [at], "MultiPolygon": at}[geometry["type"]]


def members(feature):
    geometry = feature["geometry"]
    if geometry and geometry["type"] == "GeometryCollection":
        return geometry["geometries"]
    return [geometry] if geometry else []


def test_every_geometry_type_survives_a_round_trip(spark, tmp_path):
    properties = [{"name": "É \"x\"", "n": 3, "share": 0.25, "on": True, "off": None, "deep": {"a": [1, "1"]}}, {}, None]
    shapes = [*GEOMETRIES, COLLECTION, {"type": "GeometryCollection", "geometries": []}]
    features = [{"type": "Feature", "properties": properties[i % 3], "geometry": g} for i, g in enumerate(shapes)]
    for number, value in enumerate([7, "7", "a,b"]):
        features[number]["id"] = value
    given = spark.createDataFrame([(i, json.dumps(f, indent=i % 2)) for i, f in enumerate(features)], "place_id long, feature string")
    path = str(tmp_path / "places")
    geojson.write_feature_table(geojson.feature_table(given, "place_id"), "place_id", path)
    assert {row["value"] for row in spark.read.text(path).collect() if not row["value"].startswith("{")} == set()
    written = {f.pop("place_id"): f for f in (json.loads(row["value"]) for row in spark.read.text(path).collect())}
    assert written == dict(enumerate(features))
    back = geojson.geometry_rows(geojson.read_feature_table(spark, "place_id", path), "place_id").collect()
    want = {(i, m): (f["geometry"]["type"], g["type"], parts(g)) for i, f in enumerate(features) for m, g in enumerate(members(f))}
    assert {(r["place_id"], r["member"]): (r["feature_type"], r["geom_type"], r["parts"]) for r in back} == want


def test_unknown_geometry_types_raise(spark):
    given = spark.createDataFrame([(1, '{"type":"Feature","properties":{},"geometry":{"type":"Circle","coordinates":[1,2]}}')],
                                  "place_id long, feature string")
    with pytest.raises(Exception, match="Circle"):
        geojson.feature_table(given, "place_id").collect()


def test_zones_may_be_points_and_lines(spark):
    rows = [(i, json.dumps({"type": "Feature", "properties": {"borough": "Queens"}, "geometry": g}))
            for i, g in enumerate([*GEOMETRIES[:-1], COLLECTION])]
    zone = geojson.zones_from_features(spark.createDataFrame(rows, "zone_id long, feature string")).collect()
    assert {r["zone_id"]: (r["geom_type"], r["parts"]) for r in zone} == {
        i: (g["type"], parts(g)) if "coordinates" in g else (g["type"], None) for i, g in enumerate([*GEOMETRIES[:-1], COLLECTION])}


def test_hotspots_accept_the_coded_fence(spark, sf001):
    trips = duckdb.sql(f"""select count(*) from '{sf001}/trips.parquet' where pickup_latitude > 40.70 and dropoff_longitude < -73.93
                           and pickup_longitude is not null""").fetchall()[0][0]
    assert models.hotspot_centers(spark, sf001, fence="coded").agg({"size": "sum"}).first()[0] == trips
