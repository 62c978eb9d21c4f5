"""Declared schemas of the stored tables and typed readers for them.

Tables are Parquet folders named ``<data_dir>/<name>.parquet``.  Reading with a
declared schema keeps types stable and lets Spark prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, I, L, D, T = StringType(), IntegerType(), LongType(), DoubleType(), TimestampNTZType()

TRIP_COLUMNS = [
    ("medallion", S), ("hack_license", S), ("vendor_id", S), ("rate_code", I),
    ("store_and_fwd_flag", S), ("pickup_datetime", T), ("dropoff_datetime", T),
    ("passenger_count", I), ("trip_time_in_secs", I), ("trip_distance", D),
    ("pickup_longitude", D), ("pickup_latitude", D), ("dropoff_longitude", D),
    ("dropoff_latitude", D),
]
FARE_COLUMNS = [
    ("medallion", S), ("hack_license", S), ("vendor_id", S), ("pickup_datetime", T),
    ("payment_type", S), ("fare_amount", D), ("surcharge", D), ("mta_tax", D),
    ("tip_amount", D), ("tolls_amount", D), ("total_amount", D),
]

TRIPS_SCHEMA = _schema(*TRIP_COLUMNS, ("load_batch", I))
FARES_SCHEMA = _schema(*FARE_COLUMNS, ("load_batch", I))
FEED_LINES_SCHEMA = _schema(("file_name", S), ("line_no", L), ("line", S), ("received_at", T))
ZONES_SCHEMA = _schema(("zone_id", L), ("feature", S))
PLACES_SCHEMA = _schema(("place_id", L), ("feature", S))
GAZETTEER_SCHEMA = _schema(("address", S), ("rank", I), ("latitude", D), ("longitude", D))
RIDE_REQUESTS_SCHEMA = _schema(
    ("request_id", L), ("request_ts", T), ("pickup_address", S), ("dropoff_address", S),
    ("pickup_borough", I), ("dropoff_borough", I), ("trip_time_in_secs", I),
    ("pickup_latitude", D), ("pickup_longitude", D), ("dropoff_latitude", D),
    ("dropoff_longitude", D),
)
REQUEST_OUTCOMES_SCHEMA = _schema(("request_id", L), ("medallion", S), ("pickup_datetime", T))

SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "fares": FARES_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "zones": ZONES_SCHEMA,
    "places": PLACES_SCHEMA,
    "gazetteer": GAZETTEER_SCHEMA,
    "ride_requests": RIDE_REQUESTS_SCHEMA,
    "request_outcomes": REQUEST_OUTCOMES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fares")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zones")


def places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "places")


def gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gazetteer")


def ride_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_requests")


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_outcomes")
