"""Round trips through the sinks, and the laws of the batch stores."""

from __future__ import annotations

import pathlib
from collections import Counter

import pytest

from taxilens.operators import joins
from taxilens.plans import models
from taxilens.settings import  work_path
from taxilens.sources import geojson, sinks, tables


def _hashable(value):
    if isinstance(value, list):
        return tuple(_hashable(v) for v in value)
    return value


def multiset(df):
    return Counter(tuple(_hashable(v) for v in r) for r in df.collect())


def test_tuple_text_round_trip(spark, sf001):
    joined = joins.trip_fare_join(tables.trips(spark, sf001), tables.fares(spark, sf001))
    path = work_path(spark, "test_tuple_text")
    sinks.write_tuple_text(joined.repartition(3), path)
    back = sinks.read_tuple_text(spark, path, joined.schema)
    assert multiset(back) == multiset(joined)


def test_csv_folder_round_trip_drops_repeated_headers(spark):
    df = spark.createDataFrame([(1, 0.1 + 0.2, "a"), (2, 1e-7, None), (3, -0.0, "c")], "k int, v double, s string")
    path = work_path(spark, "test_csv")
    sinks.write_csv_folder(df.repartition(3), path)
    back = sinks.read_csv_folder(spark, path, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_report_refuses_overwrite(spark):
    df = spark.createDataFrame([(1,)], "k int")
    path = work_path(spark, "test_report")
    sinks.write_report_csv(df, path)
    with pytest.raises(Exception):
        sinks.write_report_csv(df, path)
    assert sinks.read_csv_folder(spark, path, df.schema).collect()[0]["k"] == 1


def test_geojson_round_trip_is_stable(spark, sf001):
    zone = geojson.zones_from_features(tables.zones(spark, sf001))
    first, second = work_path(spark, "test_geojson_a"), work_path(spark, "test_geojson_b")
    geojson.write_features(zone, first)
    back = geojson.read_features(spark, first)
    assert multiset(back.select(*geojson.ZONE_COLUMNS)) == multiset(zone.select(*geojson.ZONE_COLUMNS))
    geojson.write_features(back, second)
    assert sorted(r[0] for r in spark.read.text(first).collect()) == sorted(r[0] for r in spark.read.text(second).collect())


def test_geometry_collection_order(spark, sf001):
    zone = geojson.zones_from_features(tables.zones(spark, sf001))
    members = geojson.geometries_from_collection(geojson.geometry_collection_json(zone)).orderBy("position").collect()
    ordered = zone.orderBy("zone_id").collect()
    assert [(m["geom_type"], m["parts"]) for m in members] == [(z["geom_type"], z["parts"]) for z in ordered]


def test_fitted_models_are_saved_where_named(spark, sf001):
    path = work_path(spark, "named_model")
    weights = models.regression_fit(spark, sf001, path)
    assert weights.count() > 0
    assert models.rate_with_model(spark, sf001, path).count() == tables.ride_requests(spark, sf001).count()
