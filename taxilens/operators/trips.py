"""The trip fact table: joined trips with plausible durations, boroughs and calendar codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions.boroughs import UNKNOWN_BOROUGH
from taxilens.functions.calendar import day_code, slot_code, whole_hours_between
from taxilens.functions.money import truncate_amount
from taxilens.operators import spatial

#: Columns of the trip fact table, in order.
ENRICHED_COLUMNS = [
    "hack_license", "medallion", "pickup_borough", "dropoff_borough", "trip_day", "pickup_slot",
    "dropoff_datetime", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
    "dropoff_latitude", "rate_code", "passenger_count", "trip_time_in_secs", "trip_distance",
    "fare_amount", "mta_tax", "payment_type", "surcharge", "tip_amount", "tolls_amount",
    "total_amount",
]


def plausible_duration(joined: DataFrame, min_hours: int = 0, max_hours: int = 2) -> DataFrame:
    """Keep trips whose whole elapsed hours (toward zero) lie in [min_hours, max_hours].

    With the defaults that is -3600 s < drop-off - pickup < 10800 s; the
    recorded trip_time_in_secs plays no part.
    """
    hours = whole_hours_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    return joined.where(hours.between(min_hours, max_hours))


def tag_trip_ends(df: DataFrame, zone: DataFrame, band_height: float = spatial.BAND_HEIGHT,
                  pickup_zone: str = "_pickup_zone", dropoff_zone: str = "_dropoff_zone",
                  prepared: tuple | None = None) -> DataFrame:
    """Add pickup/dropoff zone ids and borough codes by first-match point-in-zone lookup.

    ``prepared`` is an index from :func:`spatial.prepare_index` to reuse across calls.
    """
    index, h = prepared or spatial.prepare_index(zone, band_height)
    tagged = spatial.tag_first_zone(df, index, h, "pickup_longitude", "pickup_latitude",
                                    pickup_zone, "pickup_borough")
    return spatial.tag_first_zone(tagged, index, h, "dropoff_longitude", "dropoff_latitude",
                                  dropoff_zone, "dropoff_borough")


def enriched_trips(joined: DataFrame, zone: DataFrame, day_from: str = "dropoff",
                   band_height: float = spatial.BAND_HEIGHT, prepared: tuple | None = None) -> DataFrame:
    """Trip fact table from joined trips and the zone table.

    The weekday comes from the drop-off time (``day_from='dropoff'``) and the
    slot from the pickup time; totals lose their cents; pickups in no known
    borough are dropped, unknown drop-offs stay.
    """
    valid = plausible_duration(joined)
    tagged = tag_trip_ends(valid, zone, band_height, prepared=prepared)
    day_ts = F.col("dropoff_datetime") if day_from == "dropoff" else F.col("pickup_datetime")
    out = tagged.select(
        "hack_license", "medallion", "pickup_borough", "dropoff_borough",
        day_code(day_ts).alias("trip_day"),
        slot_code(F.col("pickup_datetime")).alias("pickup_slot"),
        "dropoff_datetime", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
        "dropoff_latitude", "rate_code", "passenger_count", "trip_time_in_secs", "trip_distance",
        "fare_amount", "mta_tax", "payment_type", "surcharge", "tip_amount", "tolls_amount",
        truncate_amount(F.col("total_amount")).alias("total_amount"),
    )
    return out.where(F.col("pickup_borough") != UNKNOWN_BOROUGH)


def nested_trip_records(joined: DataFrame) -> DataFrame:
    """Joined trips as nested records: the driver, a trip with pickup and drop-off points, a fare."""
    def point(end: str):
        return F.struct(F.col(f"{end}_longitude").alias("lon"), F.col(f"{end}_latitude").alias("lat"))
    trip = F.struct("medallion", "vendor_id", "rate_code", "pickup_datetime", "dropoff_datetime",
                    "passenger_count", "trip_time_in_secs", "trip_distance",
                    point("pickup").alias("pickup"), point("dropoff").alias("dropoff"))
    fare = F.struct("payment_type", "fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount",
                    "total_amount")
    return joined.select("hack_license", trip.alias("trip"), fare.alias("fare"))
