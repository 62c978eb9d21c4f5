"""Column functions on fixed vectors, boundaries included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from taxilens.functions import (
    borough_code,
    cap_outliers,
    day_code,
    day_name,
    estimate_fare,
    iso_timestamp,
    prediction_band,
    round2,
    slot_code,
    slot_name,
    truncate2,
    truncate_amount,
    whole_hours_between,
)
from taxilens.functions.calendar import hour_start


def one(spark, expr, schema="x double", value=None):
    df = spark.createDataFrame([(value,)], schema)
    return df.select(expr.alias("r")).first()["r"]


def test_calendar_codes_and_names(spark):
    ts = dt.datetime(2016, 4, 19, 14, 0, 0)
    df = spark.createDataFrame([(ts,)], "t timestamp_ntz")
    r = df.select(day_code(F.col("t")).alias("d"), day_name(F.col("t")).alias("n"),
                  slot_code(F.col("t")).alias("s"), slot_name(F.col("t")).alias("sn")).first()
    assert (r["d"], r["n"], r["s"], r["sn"]) == (2, "Tuesday", 2, "Afternoon")


@pytest.mark.parametrize("hour,minute,slot", [(0, 0, 1), (10, 59, 1), (11, 0, 2), (16, 59, 2),
                                              (17, 0, 3), (19, 59, 3), (20, 0, 4), (23, 59, 4)])
def test_slot_boundaries(spark, hour, minute, slot):
    df = spark.createDataFrame([(dt.datetime(2015, 3, 2, hour, minute),)], "t timestamp_ntz")
    assert df.select(slot_code(F.col("t")).alias("s")).first()["s"] == slot


def test_sunday_is_seven(spark):
    df = spark.createDataFrame([(dt.datetime(2015, 3, 1, 12, 0),)], "t timestamp_ntz")
    assert df.select(day_code(F.col("t")).alias("d")).first()["d"] == 7


@pytest.mark.parametrize("seconds,hours", [(-3600, -1), (-3599, 0), (0, 0), (10799, 2), (10800, 3)])
def test_whole_hours_truncate_toward_zero(spark, seconds, hours):
    start = dt.datetime(2015, 3, 10, 12, 0, 0)
    end = start + dt.timedelta(seconds=seconds)
    df = spark.createDataFrame([(start, end)], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(whole_hours_between(F.col("a"), F.col("b")).alias("h")).first()["h"] == hours


def test_hour_start_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2015, 3, 8, 2, 30, 45),)], "t timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(hour_start(F.col("t")).alias("h")).first()["h"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == dt.datetime(2015, 3, 8, 2, 0, 0)


def test_iso_timestamp_offsets(spark):
    df = spark.createDataFrame([(dt.datetime(2015, 3, 10, 23, 41, 51),), (dt.datetime(2015, 3, 1, 0, 18, 39),)],
                               "t timestamp_ntz")
    got = [r["s"] for r in df.select(iso_timestamp(F.col("t")).alias("s")).collect()]
    assert got == ["2015-03-10T23:41:51.000-04:00", "2015-03-01T00:18:39.000-05:00"]


@pytest.mark.parametrize("value,expected", [(7.5, 7), (57.3, 57), (-7.5, -7), (1e12, None)])
def test_truncate_amount(spark, value, expected):
    assert one(spark, truncate_amount(F.col("x")), value=value) == expected


@pytest.mark.parametrize("value,expected", [(100.0, 100.0), (100.01, 80.0), (3.0, 3.0)])
def test_cap_outliers(spark, value, expected):
    assert one(spark, cap_outliers(F.col("x")), value=value) == expected


@pytest.mark.parametrize("secs,dist,fare", [(349, 0.99, 7.0), (350, 0.99, 8.5), (10, 1.0, 15.0), (None, 2.0, None)])
def test_estimate_fare(spark, secs, dist, fare):
    df = spark.createDataFrame([(secs, dist)], "s int, d double")
    assert df.select(estimate_fare(F.col("d"), F.col("s")).alias("f")).first()["f"] == fare


@pytest.mark.parametrize("pred,band", [(0.99, 30.0), (1.0, 40.0), (5.0, 40.0), (5.01, 50.0), (8.0, 50.0),
                                       (9.0, 65.0), (10.0, 75.0), (10.01, 85.0), (None, None)])
def test_prediction_band(spark, pred, band):
    assert one(spark, prediction_band(F.col("x")), value=pred) == band


def test_round_half_up_on_decimal_text(spark):
    assert one(spark, round2(F.col("x")), value=0.285) == 0.29
    assert one(spark, round2(F.col("x")), value=-0.125) == -0.13


def test_truncate_two_places(spark):
    assert one(spark, truncate2(F.col("x")), value=203 / 9) == 22.55
    assert one(spark, truncate2(F.col("x")), value=0.29) == 0.29
    assert one(spark, truncate2(F.col("x")), value=-1.239) == -1.23


def test_borough_codes_are_exact(spark):
    df = spark.createDataFrame([("Manhattan",), ("India",), ("brooklyn",), (None,), ("Staten Island",)], "n string")
    got = [r["c"] for r in df.select(borough_code(F.col("n")).alias("c")).collect()]
    assert got == [1, 6, 6, 6, 4]
