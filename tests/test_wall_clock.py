"""Elapsed time, text forms and distances do not depend on the session's zone or on the direction."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from taxilens.functions.calendar import iso_timestamp, seconds_between, whole_hours_between
from taxilens.operators.hotspots import fit_converged
from taxilens.operators.incremental import BatchStore
from taxilens.sources.sinks import tuple_text


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_around_a_clock_change(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # New York's clocks skip 02:00 to 03:00 on this day.
        rows = spark.createDataFrame([(datetime(2015, 3, 8, 2, 30), datetime(2015, 3, 8, 3, 10))],
                                     "a timestamp_ntz, b timestamp_ntz")
        a, b = F.col("a"), F.col("b")
        assert tuple(rows.select(seconds_between(a, b), whole_hours_between(b, a)).first()) == (2400, 0)
        assert rows.select(iso_timestamp(b)).first()[0] == "2015-03-08T03:10:00.000-04:00"
        assert tuple_text(rows).first()["line"] == "(2015-03-08 02:30:00,2015-03-08 03:10:00)"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_fractions_of_seconds_are_cut_toward_zero(spark):
    rows = spark.createDataFrame([(datetime(2015, 3, 8, 1, 0, 0, 600_000), datetime(2015, 3, 8, 1, 0, 2, 500_000)), (None, None)],
                                 "a timestamp_ntz, b timestamp_ntz")
    a, b = F.col("a"), F.col("b")
    assert [tuple(r) for r in rows.select(seconds_between(a, b), seconds_between(b, a)).collect()] == [(1, -1), (None, None)]


def test_store_takes_batches_that_arrive_out_of_order(spark, tmp_path):
    source = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3), ("c", 3)], "name string, load_batch int")
    store = BatchStore(spark, str(tmp_path / "store"), ["name"])
    assert store.merge(source, [3]) == [3]
    assert store.merge(source) == [1, 2]
    assert store.merge(source) == []
    assert {tuple(row) for row in store.view().collect()} == {("a", 1, 2), ("b", 2, 1), ("c", 3, 1)}


def test_hotspots_never_stop_before_they_converge(spark):
    rows = spark.range(400).select((F.rand(3) + F.col("id") % 4).alias("x"), F.rand(5).alias("y")).cache()
    low, high = (fit_converged(rows, ["x", "y"], 5, max_iter=limit) for limit in (1, 1000))
    assert sorted(map(tuple, low.clusterCenters())) == sorted(map(tuple, high.clusterCenters()))
