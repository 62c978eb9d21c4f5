"""Reports over trips, fares and the trip fact table.

Each report is a grouped aggregate that Spark computes with map-side partial
aggregation, so hot keys (a vehicle or route holding a large share of rows)
are combined before the shuffle.  Where a report needs an ordered view of a
group (percentiles, top routes) it orders pre-aggregated rows, never the raw
rows of a group.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions.boroughs import KNOWN_BOROUGHS, borough_name
from taxilens.functions.calendar import (
    day_code,
    day_name,
    day_name_of_code,
    hour_start,
    seconds_between,
    slot_code,
    slot_name,
    wall_date,
)
from taxilens.functions.geo import EARTH_RADIUS_KM, EARTH_RADIUS_MILES, haversine
from taxilens.functions.money import estimate_fare, truncate2
from taxilens.operators.hotspots import PICKUP_FEATURES

# ------------------------------------------------------------------ payments

CARD, CASH = "CRD", "CSH"


def payments_by_borough(enriched: DataFrame, payment_type: str) -> DataFrame:
    """Trips per pickup borough with exactly this payment type, any drop-off."""
    return (enriched.where(F.col("payment_type") == payment_type)
                    .groupBy("pickup_borough").agg(F.count(F.lit(1)).alias("trips")))


def payment_share(counts: DataFrame) -> DataFrame:
    """Each of the five boroughs' percentage of the counted trips, zero-filled.

    percent = floor(1000 * trips / T + 0.5) / 10 with T the five boroughs' total.
    The borough dimension has five rows, so the total is a window over them.
    """
    spark = counts.sparkSession
    boroughs = spark.range(1, len(KNOWN_BOROUGHS) + 1).select(F.col("id").cast("int").alias("pickup_borough"))
    filled = boroughs.join(F.broadcast(counts), "pickup_borough", "left").select(
        "pickup_borough", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"))
    total = F.sum("trips").over(Window.partitionBy())
    percent = F.when(total > 0, F.floor(F.lit(1000) * F.col("trips") / total + 0.5) / 10)
    return filled.select(borough_name(F.col("pickup_borough")).alias("borough"), "trips",
                         percent.cast("double").alias("percent"))


# ------------------------------------------------------------------ chart reports

METRICS = ["demand", "time", "fare"]


def borough_score_summary(scores: DataFrame) -> DataFrame:
    """Per pickup borough: truncated means of the three group scores and their sum."""
    means = scores.groupBy("pickup_borough").agg(
        truncate2(F.avg("demand_score")).alias("demand"),
        truncate2(F.avg("time_score")).alias("time"),
        truncate2(F.avg("fare_score")).alias("fare"))
    return means.select(
        borough_name(F.col("pickup_borough")).alias("pickup_borough"), "demand", "time", "fare",
        (F.col("demand") + F.col("time") + F.col("fare")).alias("total"))


def score_matrix(summary: DataFrame) -> DataFrame:
    """Symmetric (source, target, weight) matrix over boroughs and the three metrics.

    The summary has at most five rows, so its nodes travel as one array.
    """
    rows = summary.agg(F.collect_list(F.struct("pickup_borough", *METRICS)).alias("b"))
    metric_names = F.array(*[F.lit(m) for m in METRICS])
    nodes = F.concat(F.transform("b", lambda r: r["pickup_borough"]), metric_names)
    pairs = rows.select("b", F.explode(nodes).alias("source"), nodes.alias("_nodes")) \
        .select("b", "source", F.explode("_nodes").alias("target"))

    def weight(borough: Column, metric: Column) -> Column:
        hit = F.try_element_at(F.filter("b", lambda r: r["pickup_borough"] == borough), F.lit(1))
        value = F.when(metric == "demand", hit["demand"]).when(metric == "time", hit["time"]) \
                 .when(metric == "fare", hit["fare"])
        return value

    src, tgt = F.col("source"), F.col("target")
    w = F.coalesce(weight(src, tgt), weight(tgt, src), F.lit(0.0))
    return pairs.select("source", "target", w.cast("double").alias("weight"))


def time_fare_report(stats: DataFrame) -> DataFrame:
    """Mean time and fare per group with names; the slot is dropped without regrouping."""
    return stats.select(
        borough_name(F.col("pickup_borough")).alias("pickup_borough"),
        borough_name(F.col("dropoff_borough")).alias("dropoff_borough"),
        "avg_time", "avg_fare", day_name_of_code(F.col("trip_day")).alias("trip_day"))


def score_report(scores: DataFrame) -> DataFrame:
    """Group scores with borough and weekday names and the numeric slot."""
    return scores.select(
        borough_name(F.col("pickup_borough")).alias("pickup_borough"),
        borough_name(F.col("dropoff_borough")).alias("dropoff_borough"),
        day_name_of_code(F.col("trip_day")).alias("trip_day"),
        "pickup_slot", "demand_score", "time_score", "fare_score")


def metric_extents(stats: DataFrame, scores: DataFrame) -> DataFrame:
    """(metric, low, high): each metric's minimum minus one and maximum plus one."""
    def extents(df: DataFrame, metrics: list[str]) -> DataFrame:
        aggs = []
        for m in metrics:
            aggs += [(F.min(m) - 1).cast("double").alias(f"{m}__low"),
                     (F.max(m) + 1).cast("double").alias(f"{m}__high")]
        one = df.agg(*aggs)
        stacked = ", ".join(f"'{m}', `{m}__low`, `{m}__high`" for m in metrics)
        return one.select(F.expr(f"stack({len(metrics)}, {stacked}) as (metric, low, high)"))
    return extents(stats, ["avg_time", "avg_fare"]).unionByName(
        extents(scores, ["demand_score", "time_score", "fare_score"]))


# ------------------------------------------------------------------ per-trip columns

def stage_preview(joined: DataFrame, n: int = 20) -> DataFrame:
    """First n joined trips ordered by all columns ascending, nulls first (a top-n sort)."""
    return joined.orderBy(*[F.col(c).asc_nulls_first() for c in joined.columns]).limit(n)


def zero_coordinate_filter(trips: DataFrame) -> DataFrame:
    """Drop rows whose four coordinates are all exactly 0; null coordinates stay."""
    zero = None
    for c in ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]:
        z = F.coalesce(F.col(c) == 0, F.lit(False))
        zero = z if zero is None else zero & z
    return trips.where(~zero)


def calendar_labels(trips: DataFrame) -> DataFrame:
    ts = F.col("pickup_datetime")
    return trips.select("medallion", "pickup_datetime", day_code(ts).alias("day_code"),
                        day_name(ts).alias("day_name"), slot_code(ts).alias("slot_code"),
                        slot_name(ts).alias("slot_name"))


def trip_haversine(trips: DataFrame) -> DataFrame:
    coords = ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]
    present = trips.where(F.col(coords[0]).isNotNull() & F.col(coords[1]).isNotNull()
                          & F.col(coords[2]).isNotNull() & F.col(coords[3]).isNotNull())
    args = [F.col(c) for c in coords]
    return present.select("medallion", "pickup_datetime",
                          haversine(*args, radius=EARTH_RADIUS_KM).alias("distance_km"),
                          haversine(*args, radius=EARTH_RADIUS_MILES).alias("distance_miles"))


def fare_estimates(joined: DataFrame) -> DataFrame:
    present = joined.where(F.col("trip_distance").isNotNull() & F.col("trip_time_in_secs").isNotNull())
    return present.select("medallion", "pickup_datetime", "trip_distance", "trip_time_in_secs",
                          estimate_fare(F.col("trip_distance"), F.col("trip_time_in_secs")).alias("estimated_fare"),
                          "fare_amount")


# ------------------------------------------------------------------ fact-table aggregates

def borough_od_matrix(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").cast("long").alias("passengers"),
        F.sum("total_amount").cast("long").alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"))


def tip_rate_by_borough(enriched: DataFrame) -> DataFrame:
    card = enriched.where((F.col("payment_type") == CARD) & (F.col("fare_amount") > 0)
                          & F.col("tip_amount").isNotNull())
    return card.groupBy("pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(F.col("tip_amount") / F.col("fare_amount")).alias("tip_rate"))


def _value_percentiles(df: DataFrame, keys: list[str], value: str,
                       fractions: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact nearest-rank percentiles per group from per-value counts.

    Rows are first counted per (group, value), which bounds what any window
    sees by the number of distinct values, not rows.  For p = num/den the
    percentile is the smallest v with den * count(<= v) >= num * n.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w_cum = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*keys)
    cum = counts.select(*keys, value, F.sum("_c").over(w_cum).alias("_cum"), F.sum("_c").over(w_all).alias("_n"))
    aggs = [F.first("_n").alias("trips")]
    for name, (num, den) in fractions.items():
        aggs.append(F.min(F.when(F.col("_cum") * den >= F.col("_n") * num, F.col(value))).alias(name))
    return cum.groupBy(*keys).agg(*aggs)


def route_fare_percentiles(enriched: DataFrame) -> DataFrame:
    out = _value_percentiles(enriched, ["pickup_borough", "dropoff_borough"], "total_amount",
                             {"median_total": (1, 2), "p90_total": (9, 10)})
    return out.select("pickup_borough", "dropoff_borough", F.col("trips").cast("long"),
                      F.col("median_total").cast("int"), F.col("p90_total").cast("int"))


def approx_route_fare_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per route with mergeable quantile sketches."""
    present = enriched.where(F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    out = present.groupBy("pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return out.select("pickup_borough", "dropoff_borough", "trips",
                      F.col("_q")[0].cast("int").alias("median_total"),
                      F.col("_q")[1].cast("int").alias("p90_total"))


def top_routes_by_revenue(enriched: DataFrame, n: int = 5) -> DataFrame:
    """Per drop-off date, the n routes with the highest revenue (route totals are ranked)."""
    routes = enriched.withColumn("dropoff_date", wall_date(F.col("dropoff_datetime"))).groupBy(
        "dropoff_date", "pickup_borough", "dropoff_borough").agg(
        F.sum("total_amount").cast("long").alias("revenue"), F.count(F.lit(1)).alias("trips"))
    order = Window.partitionBy("dropoff_date").orderBy(
        F.col("revenue").desc_nulls_last(), "pickup_borough", "dropoff_borough")
    ranked = routes.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= n).select(
        "dropoff_date", "rank", "pickup_borough", "dropoff_borough", "revenue", "trips")


# ------------------------------------------------------------------ trip and fare aggregates

def driver_daily_earnings(joined: DataFrame) -> DataFrame:
    secs = seconds_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    return joined.groupBy("hack_license", wall_date(F.col("pickup_datetime")).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("fare_amount"), F.lit(0.0)).alias("fares"),
        F.coalesce(F.sum("tip_amount"), F.lit(0.0)).alias("tips"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("totals"),
        F.coalesce(F.sum(F.greatest(secs, F.lit(0)) / 3600.0), F.lit(0.0)).alias("hours"))


def medallion_daily_activity(trips: DataFrame) -> DataFrame:
    return trips.groupBy("medallion", wall_date(F.col("pickup_datetime")).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("hack_license").alias("drivers"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("dropoff_datetime").alias("last_dropoff"),
        F.sum("trip_distance").alias("distance"))


def hourly_zone_demand(tagged: DataFrame, zone_col: str = "zone_id") -> DataFrame:
    """Pickups and passengers per (zone, clock hour); trips in no zone have a null zone."""
    return tagged.groupBy(F.col(zone_col).alias("zone_id"),
                          hour_start(F.col("pickup_datetime")).alias("hour")).agg(
        F.count(F.lit(1)).alias("pickups"), F.sum("passenger_count").cast("long").alias("passengers"))


def zone_heatmap(tagged: DataFrame) -> DataFrame:
    """Pickups per zone, weekday and time slot, and their share of the zone's pickups; empty cells included."""
    ts = F.col("pickup_datetime")
    cells = (tagged.where(F.col("zone_id").isNotNull())
             .groupBy("zone_id", day_code(ts).alias("day_code"), slot_code(ts).alias("slot_code")).agg(F.count(F.lit(1)).alias("n")))
    # At most 28 cells a zone meet here.
    zones = cells.groupBy("zone_id").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(
        F.struct(F.struct("day_code", "slot_code"), "n"))).alias("counts"))
    grid = zones.select("*", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("day_code")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(4))).alias("slot_code"))
    pickups = F.coalesce(F.try_element_at("counts", F.struct("day_code", "slot_code")), F.lit(0))
    return grid.select("zone_id", "day_code", "slot_code", pickups.alias("pickups"), (pickups / F.col("total")).alias("share"))


FARE_PARTS = ["fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount"]


def fare_component_check(fares: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Fare rows whose total differs from the sum of its parts (null parts count as 0)."""
    parts = None
    for c in FARE_PARTS:
        p = F.coalesce(F.col(c), F.lit(0.0))
        parts = p if parts is None else parts + p
    checked = fares.select("medallion", "pickup_datetime", "load_batch", "total_amount",
                           parts.alias("parts_sum"))
    checked = checked.withColumn("difference", F.col("total_amount") - F.col("parts_sum"))
    return checked.where(F.col("total_amount").isNotNull() & (F.abs("difference") > tolerance))


def implied_speed_outliers(trips: DataFrame, limit_mph: float = 100.0) -> DataFrame:
    secs = seconds_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    timed = trips.select("medallion", "pickup_datetime", "trip_distance", secs.alias("seconds"))
    timed = timed.where(F.col("trip_distance").isNotNull() & (F.col("seconds") > 0))
    speed = F.col("trip_distance") / (F.col("seconds") / 3600.0)
    return timed.withColumn("speed_mph", speed).where(F.col("speed_mph") > limit_mph)


def late_arrivals(trips: DataFrame, year: int = 2015, month: int = 3) -> DataFrame:
    """Per delivery batch: rows, rows delivered after their pickup day, largest delay in days.

    Batch b is the delivery for day b of the given month; pickups outside that
    month count as late.
    """
    ts = F.col("pickup_datetime")
    in_month = (F.year(ts) == year) & (F.month(ts) == month)
    delay = F.col("load_batch") - F.dayofmonth(ts)
    late = ~F.coalesce(in_month, F.lit(False)) | (delay > 0)
    return trips.groupBy("load_batch").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.max(F.when(delay > 0, delay)).cast("int").alias("max_delay_days"))


def fence(trips: DataFrame, lat_bounds=(40.70, 40.86), lon_bounds=(-74.02, -73.93),
          lat_col: str = "pickup_latitude", lon_col: str = "pickup_longitude", inside: bool = True) -> DataFrame:
    """Rows whose point lies strictly inside (or, with inside=False, outside) the box."""
    lat, lon = F.col(lat_col), F.col(lon_col)
    box = (lat > lat_bounds[0]) & (lat < lat_bounds[1]) & (lon > lon_bounds[0]) & (lon < lon_bounds[1])
    return trips.where(box if inside else ~box)


#: Named fences: every condition must hold.  "coded" mixes the two trip ends, as the first hotspot study did by mistake;
#: it is kept so that its figures can be repeated.
FENCES = {
    "box": [("pickup_latitude", ">", 40.70), ("pickup_latitude", "<", 40.86),
            ("pickup_longitude", ">", -74.02), ("pickup_longitude", "<", -73.93)],
    "coded": [("pickup_latitude", ">", 40.70), ("dropoff_longitude", "<", 40.86),
              ("pickup_latitude", ">", -74.02), ("dropoff_longitude", "<", -73.93)],
}


def inside_fence(name: str) -> Column:
    """Does a trip pass the named fence?  A null in a tested column fails it."""
    tests = [F.col(column) > limit if sign == ">" else F.col(column) < limit for column, sign, limit in FENCES[name]]
    return F.coalesce(reduce(and_, tests), F.lit(False))


def fence_comparison(trips: DataFrame) -> DataFrame:
    """Trips per combination of the named fences they pass, with the means of the hotspot features."""
    means = [F.avg(column).alias(column) for column in PICKUP_FEATURES]
    return (trips.groupBy(*[inside_fence(name).alias(f"in_{name}") for name in FENCES])
            .agg(F.count(F.lit(1)).alias("trips"), *means))


def fenced_trip_count(trips: DataFrame) -> DataFrame:
    return fence(trips).agg(F.count(F.lit(1)).alias("fenced_trips"))


# ------------------------------------------------------------------ approximate aggregates

def approx_distinct_drivers(known: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per route-time group: exact trips and HyperLogLog++ distinct drivers."""
    return known.groupBy("trip_day", "pickup_slot", "pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("hack_license", rsd).alias("drivers"))


def heavy_medallions(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Vehicles holding at least ``share`` of all trip rows.

    Counts are combined map-side per vehicle before the shuffle, so a vehicle
    with a third of all rows costs no more than any other.  The total is a
    scalar subquery, evaluated once and folded into the filter.
    """
    per = trips.groupBy("medallion").agg(F.count(F.lit(1)).alias("trips"))
    total = trips.select(F.count(F.lit(1))).scalar()
    return (per.withColumn("share", F.col("trips") / total)
               .where(F.col("share") >= share).select("medallion", "trips", "share"))
