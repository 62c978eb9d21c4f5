"""Route-time group statistics and the driver attractiveness score.

A group is (trip_day, pickup_slot, pickup_borough, dropoff_borough) over
trips whose both boroughs are known, so there are at most 7 x 4 x 5 x 5 = 700
groups whatever the data size.  The group tables are therefore safe to
broadcast, and the global maxima over groups are computed with an unpartitioned
window over at most 700 rows instead of round trips through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions.boroughs import KNOWN_BOROUGHS
from taxilens.functions.money import round2

GROUP_KEYS = ["trip_day", "pickup_slot", "pickup_borough", "dropoff_borough"]
RATIO_KEYS = ["pickup_borough", "dropoff_borough", "trip_day", "pickup_slot"]
#: Scales of the demand, time and fare scores.
DEMAND_SCALE, TIME_SCALE, FARE_SCALE = 33.0, 100.0, 100.0
#: Largest possible groups: weekdays x slots x known boroughs squared.
MAX_GROUPS = 7 * 4 * len(KNOWN_BOROUGHS) ** 2



def _all_groups() -> Window:
    """A window over every group row; group tables are bounded by MAX_GROUPS."""
    return Window.partitionBy()


def _div(a: Column, b: Column) -> Column:
    """Double division where a zero or null divisor gives null."""
    return F.try_divide(a.cast("double"), F.when(b != 0, b.cast("double")))


def known_routes(enriched: DataFrame) -> DataFrame:
    """Trips whose pickup and drop-off boroughs are both known (codes 1-5)."""
    return enriched.where(F.col("pickup_borough").isin(*KNOWN_BOROUGHS)
                          & F.col("dropoff_borough").isin(*KNOWN_BOROUGHS))


def group_stats(enriched: DataFrame) -> DataFrame:
    """Per group: exact distinct drivers, passengers, mean and maximum time and fare."""
    return known_routes(enriched).groupBy(*GROUP_KEYS).agg(
        F.count_distinct("hack_license").alias("drivers"),
        round2(F.avg("trip_time_in_secs")).alias("avg_time"),
        F.sum("passenger_count").cast("long").alias("passengers"),
        round2(F.avg("total_amount")).alias("avg_fare"),
        F.max("total_amount").alias("max_fare"),
        F.max("trip_time_in_secs").alias("max_time"),
    )


def group_ratios(stats: DataFrame) -> DataFrame:
    """Passengers per driver, and mean time and fare relative to the highest group mean."""
    return stats.select(
        *RATIO_KEYS,
        round2(_div(F.col("passengers"), F.col("drivers"))).alias("passengers_per_driver"),
        round2(_div(F.col("avg_time"), F.max("avg_time").over(_all_groups()))).alias("time_ratio"),
        round2(_div(F.col("avg_fare"), F.max("avg_fare").over(_all_groups()))).alias("fare_ratio"),
    )


def group_scores(ratios: DataFrame) -> DataFrame:
    """Demand score on 0-33, time and fare scores on 0-100."""
    top_demand = F.max("passengers_per_driver").over(_all_groups())
    return ratios.select(
        *RATIO_KEYS,
        (round2(_div(F.col("passengers_per_driver"), top_demand)) * DEMAND_SCALE).alias("demand_score"),
        round2(F.col("time_ratio") * TIME_SCALE).alias("time_score"),
        round2(F.col("fare_ratio") * FARE_SCALE).alias("fare_score"),
    )


def scoring_table(stats: DataFrame) -> DataFrame:
    """Group scores with the global maxima of trip time and fare attached (<= 700 rows)."""
    maxima = stats.select(*GROUP_KEYS,
                          F.max("max_time").over(_all_groups()).alias("_top_time"),
                          F.max("max_fare").over(_all_groups()).alias("_top_fare"))
    return group_scores(group_ratios(stats)).join(maxima, GROUP_KEYS)


def trip_scores(enriched: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Overall attractiveness score of every known-route trip.

    t = r(time / MT * 100 * time_score / 300), f = r(total / MF * 100 * fare_score / 300),
    score = ((demand_score + t) + f) * 3, with MT, MF the largest group maxima.
    The group table is bounded by :data:`MAX_GROUPS` rows and is broadcast.
    """
    trips = known_routes(enriched)
    table = scoring_table(stats if stats is not None else group_stats(enriched))
    joined = trips.join(F.broadcast(table), GROUP_KEYS, "inner")
    t = round2(_div(F.col("trip_time_in_secs"), F.col("_top_time")) * 100 * F.col("time_score") / 300)
    f = round2(_div(F.col("total_amount"), F.col("_top_fare")) * 100 * F.col("fare_score") / 300)
    return joined.select(
        *RATIO_KEYS, "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
        "trip_time_in_secs", "trip_distance", "total_amount",
        (((F.col("demand_score") + t) + f) * 3).alias("overall_score"),
    )


def global_maxima(stats: DataFrame) -> DataFrame:
    """The five normalising maxima over all groups, as one row."""
    ratios = group_ratios(stats)
    return stats.agg(
        F.max("avg_time").alias("max_avg_time"), F.max("avg_fare").alias("max_avg_fare"),
        F.max("max_time").alias("max_trip_time"), F.max("max_fare").alias("max_trip_fare"),
    ).withColumn("max_passengers_per_driver", ratios.select(F.max("passengers_per_driver")).scalar())
