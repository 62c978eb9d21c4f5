"""Reports on made-up rows with known answers, and against brute force on stored data."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from taxilens.operators import joins, reports, scoring
from taxilens.plans import reports as report_jobs
from taxilens.plans.common import enriched
from taxilens.sources import tables


def test_card_payment_share_example(spark):
    counts = spark.createDataFrame([(1, 763), (2, 28), (3, 44), (4, 1)], "pickup_borough int, trips long")
    got = {r["borough"]: (r["trips"], r["percent"]) for r in reports.payment_share(counts).collect()}
    assert got == {"Manhattan": (763, 91.3), "Brooklyn": (28, 3.3), "Queens": (44, 5.3),
                   "Staten Island": (1, 0.1), "Bronx": (0, 0.0)}


def test_card_payment_share_empty(spark):
    counts = spark.createDataFrame([], "pickup_borough int, trips long")
    rows = reports.payment_share(counts).collect()
    assert len(rows) == 5 and all(r["percent"] is None and r["trips"] == 0 for r in rows)


def test_payments_match_exact_text(spark):
    # Made-up payment codes, including the case and spacing variants seen in deliveries.
    rows = [(1, "CRD"), (1, "crd"), (1, " CRD"), (2, "CRD"), (2, None), (2, "CSH")]
    df = spark.createDataFrame(rows, "pickup_borough int, payment_type string")
    card = {r["pickup_borough"]: r["trips"] for r in reports.payments_by_borough(df, "CRD").collect()}
    assert card == {1: 1, 2: 1}


def test_percentiles_match_nearest_rank(spark, sf01):
    fact = enriched(spark, sf01).cache()
    got = {(r["pickup_borough"], r["dropoff_borough"]): r for r in reports.route_fare_percentiles(fact).collect()}
    pdf = fact.select("pickup_borough", "dropoff_borough", "total_amount").toPandas().dropna()
    fact.unpersist()
    for (pb, db), grp in pdf.groupby(["pickup_borough", "dropoff_borough"]):
        values = np.sort(grp["total_amount"].to_numpy())
        n = len(values)
        for p, col in [(0.5, "median_total"), (0.9, "p90_total")]:
            rank = int(np.ceil(round(p * n, 9)))
            assert got[(pb, db)][col] == values[rank - 1]
        assert got[(pb, db)]["trips"] == n


def test_approx_quantiles_within_rank_tolerance(spark, sf01):
    fact = enriched(spark, sf01).cache()
    got = reports.approx_route_fare_quantiles(fact).collect()
    pdf = fact.select("pickup_borough", "dropoff_borough", "total_amount").toPandas().dropna()
    fact.unpersist()
    for r in got:
        values = pdf[(pdf.pickup_borough == r["pickup_borough"]) & (pdf.dropoff_borough == r["dropoff_borough"])]
        v = values["total_amount"].to_numpy()
        n = len(v)
        for p, col in [(0.5, "median_total"), (0.9, "p90_total")]:
            assert r[col] in set(v)
            assert abs((v <= r[col]).sum() - p * n) <= 0.01 * n + 1 or (v < r[col]).sum() <= p * n <= (v <= r[col]).sum()


def test_top_routes_rank_order(spark):
    # Made-up trips: route (1, b) earns 10 * b per trip and has b trips.
    rows = [(dt.datetime(2015, 3, 2, 1), 1, b, 10 * b) for b in range(1, 6) for _ in range(b)]
    rows += [(dt.datetime(2015, 3, 2, 2), 2, 1, 5), (dt.datetime(2015, 3, 2, 3), 3, 3, 5)]
    df = spark.createDataFrame(rows, "dropoff_datetime timestamp_ntz, pickup_borough int, dropoff_borough int, "
                                     "total_amount int")
    got = [(r["rank"], r["pickup_borough"], r["dropoff_borough"], r["revenue"])
           for r in reports.top_routes_by_revenue(df).orderBy("rank").collect()]
    assert got == [(1, 1, 5, 250), (2, 1, 4, 160), (3, 1, 3, 90), (4, 1, 2, 40), (5, 1, 1, 10)]


def test_join_law_and_unmatched(spark, sf01):
    trips, fares = tables.trips(spark, sf01), tables.fares(spark, sf01)
    joined = joins.trip_fare_join(trips, fares).count()
    t = trips.groupBy("medallion", "pickup_datetime").count().withColumnRenamed("count", "a")
    f = fares.groupBy("medallion", "pickup_datetime").count().withColumnRenamed("count", "b")
    expected = t.join(f, ["medallion", "pickup_datetime"]).select(F.sum(F.col("a") * F.col("b"))).first()[0]
    assert joined == expected
    matched_trip_rows = trips.join(fares.select("medallion", "pickup_datetime").distinct(),
                                   ["medallion", "pickup_datetime"], "left_semi").count()
    assert matched_trip_rows + joins.unmatched_trips(trips, fares).count() == trips.count()


def test_zero_coordinates_keep_nulls(spark):
    rows = [(0.0, 0.0, 0.0, 0.0), (-0.0, 0.0, 0.0, 0.0), (None, 0.0, 0.0, 0.0), (1.0, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "pickup_longitude double, pickup_latitude double, "
                                     "dropoff_longitude double, dropoff_latitude double")
    assert reports.zero_coordinate_filter(df).count() == 2


def test_heavy_medallions_exact_threshold(spark):
    # Made-up vehicle ids: one holds a quarter of the rows, one exactly one per cent.
    rows = [("hot",)] * 50 + [("warm",)] * 2 + [(f"m{i}",) for i in range(148)]
    got = {r["medallion"]: r["trips"] for r in reports.heavy_medallions(spark.createDataFrame(rows, "medallion string"),
                                                                        0.01).collect()}
    assert got == {"hot": 50, "warm": 2}


def test_late_arrivals(spark):
    # Made-up deliveries: an on-time row, a row two days late, a February pickup, a next-day row.
    rows = [(dt.datetime(2015, 3, 1, 10), 1), (dt.datetime(2015, 3, 1, 10), 3), (dt.datetime(2015, 2, 28, 23), 1),
            (dt.datetime(2015, 3, 2, 1), 2)]
    df = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, load_batch int")
    got = {r["load_batch"]: (r["rows"], r["late_rows"], r["max_delay_days"]) for r in reports.late_arrivals(df).collect()}
    assert got == {1: (2, 1, None), 2: (1, 0, None), 3: (1, 1, 2)}


def test_fence_reaches_the_scan(spark, sf01):
    plan = report_jobs.fenced_trip_count(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.split("\n") if "FileScan" in line)
    assert "GreaterThan(pickup_latitude,40.7)" in scan
    assert "ReadSchema: struct<pickup_longitude:double,pickup_latitude:double>" in scan


def test_approx_distinct_drivers_within_tolerance(spark, sf01):
    fact = enriched(spark, sf01).cache()
    approx = {tuple(r[:4]): (r["trips"], r["drivers"])
              for r in reports.approx_distinct_drivers(scoring.known_routes(fact)).collect()}
    exact = {tuple(r[:4]): r["drivers"] for r in scoring.group_stats(fact).collect()}
    fact.unpersist()
    assert set(approx) == set(exact)
    for key, (_, drivers) in approx.items():
        assert abs(drivers - exact[key]) <= 0.05 * exact[key] + 1
