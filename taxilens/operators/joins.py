"""Trip-fare matching: the inner join, its unmatched rows and its repeated keys.

Trips and fares match on (medallion, pickup_datetime).  The join shuffles
both sides on that key; the pickup second spreads even the placeholder
medallion that carries a large share of all rows, and adaptive execution
splits any partition that still ends up hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions.calendar import hour_start, wall_micros

JOIN_KEY = ["medallion", "pickup_datetime"]

TRIP_SIDE = [
    "medallion", "hack_license", "vendor_id", "pickup_datetime", "rate_code", "dropoff_datetime",
    "passenger_count", "trip_time_in_secs", "trip_distance", "pickup_longitude",
    "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
]
FARE_SIDE = ["payment_type", "fare_amount", "surcharge", "mta_tax", "tip_amount",
             "tolls_amount", "total_amount"]
#: Columns of a joined trip, in order.
JOINED_COLUMNS = TRIP_SIDE + FARE_SIDE


def trip_fare_join(trips: DataFrame, fares: DataFrame, fresh: str | None = None) -> DataFrame:
    """Every (trip, fare) pair with equal medallion and pickup second; repeats multiply.

    With ``fresh``, a boolean column of both sides, only pairs with a fresh trip or a fresh fare.

    The trip's licence and vendor are kept; load batches are ignored.  Both sides grow with the deliveries,
    and fares take far more memory than their files suggest, so they are never gathered for a broadcast.
    """
    is_fresh = F.col(fresh) if fresh else F.lit(True)
    t = trips.select(*TRIP_SIDE, is_fresh.alias("_fresh_trip"))
    f = fares.select(*JOIN_KEY, *FARE_SIDE, is_fresh.alias("_fresh_fare"))
    return t.join(f.hint("merge"), JOIN_KEY, "inner").where("_fresh_trip or _fresh_fare").select(*JOINED_COLUMNS)


def unmatched_trips(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Trip rows with no fare on the same key (a left anti join)."""
    return trips.join(fares.select(*JOIN_KEY), JOIN_KEY, "left_anti")


def unmatched_fares(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Fare rows with no trip on the same key."""
    return fares.join(trips.select(*JOIN_KEY), JOIN_KEY, "left_anti")


def duplicate_join_keys(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Keys held by more than one row on either side, with the joined rows they produce.

    Each side is counted per key before the outer join, so the join meets one
    row per key and side.
    """
    t = trips.groupBy(*JOIN_KEY).agg(F.count(F.lit(1)).alias("trip_rows"))
    f = fares.groupBy(*JOIN_KEY).agg(F.count(F.lit(1)).alias("fare_rows"))
    both = t.join(f, JOIN_KEY, "full_outer").select(
        *JOIN_KEY,
        F.coalesce("trip_rows", F.lit(0)).alias("trip_rows"),
        F.coalesce("fare_rows", F.lit(0)).alias("fare_rows"))
    return (both.where((F.col("trip_rows") > 1) | (F.col("fare_rows") > 1))
                .withColumn("joined_rows", F.col("trip_rows") * F.col("fare_rows")))


def trip_fare_reconciliation(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Every trip once, with its own fare where that is beyond doubt.

    A trip and a fare of one vehicle are candidates for each other when their pickup times differ by at
    most a second.  They match when neither has another candidate.  Both sides are dealt once, by vehicle
    and clock hour, and everything else happens where they land; rows within two seconds of another hour
    are seen there too, which is as far as the candidates of a trip's candidates can lie.
    """
    at, is_fare = F.col("pickup_datetime"), F.col("_fare").isNotNull()
    columns = ["medallion", "hack_license", "pickup_datetime"]
    trip_details = [c for c in trips.columns if c not in (*columns, "load_batch")]
    fare_details = [c for c in fares.columns if c not in (*columns, "load_batch")]
    both = (trips.select(*columns, F.struct(*trip_details).alias("_trip"))
            .unionByName(fares.select(*columns, F.struct(*fare_details).alias("_fare")), allowMissingColumns=True))
    margin = F.make_dt_interval(secs=F.lit(2))
    hours = F.array_distinct(F.array(*[hour_start(t) for t in (at, at - margin, at + margin)]))
    dealt = both.withColumn("_hour", F.explode(hours)).repartition("medallion", "_hour").distinct()

    near = Window.partitionBy("medallion", "_hour").orderBy("_at").rangeBetween(-1_000_000, 1_000_000)
    keyed = F.col("medallion").isNotNull() & at.isNotNull()
    others = F.when(is_fare, F.count_if(~is_fare & keyed).over(near)).otherwise(F.count_if(is_fare & keyed).over(near))
    fare = F.struct(at.alias("pickup"), "hack_license", F.col("_fare.total_amount").alias("total_amount"), "candidates")
    found = (dealt.withColumn("_at", wall_micros(at)).withColumn("candidates", others)
             .withColumn("_near", F.min(F.when(is_fare & keyed, fare)).over(near)))
    matched = (F.col("candidates") == 1) & (F.col("_near.candidates") == 1)
    status = F.when(F.col("candidates") == 0, "missing").when(matched, "matched").otherwise("ambiguous")
    return found.where(~is_fare & F.col("_hour").eqNullSafe(hour_start(at))).select(
        "medallion", "hack_license", "pickup_datetime", F.col("_trip.dropoff_datetime").alias("dropoff_datetime"),
        "candidates", status.alias("status"), F.when(matched, F.col("_near.pickup")).alias("fare_pickup"),
        F.when(matched, F.col("_near.hack_license") == F.col("hack_license")).alias("same_driver"),
        F.when(matched, F.col("_near.total_amount")).alias("total_amount"))
