"""Report jobs over trips, fares, the trip fact table and the group scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.operators import joins, places, pooling, relations, reports, scoring, spans, spatial, trips as trip_ops
from taxilens.plans.common import (
    FACT_SQL,
    SCORES_SQL,
    ZONES_SQL,
    enriched,
    joined_trips,
    point_zone_sql,
    t2,
    zone_table,
)
from taxilens.settings import work_path
from taxilens.sources import geojson, sinks, tables


def _scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    stats = scoring.group_stats(enriched(spark, data_dir))
    return stats, scoring.group_scores(scoring.group_ratios(stats))


# ---- payments and chart reports

def card_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payments_by_borough(enriched(spark, data_dir), reports.CARD)


def cash_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payments_by_borough(enriched(spark, data_dir), reports.CASH)


def card_payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_share(card_payments(spark, data_dir))


def borough_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.borough_score_summary(_scores(spark, data_dir)[1])


def score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_matrix(borough_score_summary(spark, data_dir))


def time_fare_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.time_fare_report(_scores(spark, data_dir)[0])


def score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_report(_scores(spark, data_dir)[1])


def metric_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = sinks.stage_parquet(scoring.group_stats(enriched(spark, data_dir)), work_path(spark, "group_stats"))
    return reports.metric_extents(stats, scoring.group_scores(scoring.group_ratios(stats)))


# ---- per-trip views

def stage_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stage_preview(joined_trips(spark, data_dir), 20)


def zero_coordinate_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zero_coordinate_filter(tables.trips(spark, data_dir))


def trip_calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.calendar_labels(tables.trips(spark, data_dir))


def trip_haversine(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trip_haversine(tables.trips(spark, data_dir))


def fare_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fare_estimates(joined_trips(spark, data_dir))


def fence_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fence_comparison(tables.trips(spark, data_dir))


def fenced_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fenced_trip_count(tables.trips(spark, data_dir))


# ---- fact-table aggregates

def borough_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.borough_od_matrix(enriched(spark, data_dir))


def tip_rate_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tip_rate_by_borough(enriched(spark, data_dir))


def route_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_fare_percentiles(enriched(spark, data_dir))


def approx_route_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_route_fare_quantiles(enriched(spark, data_dir))


def top_routes_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_routes_by_revenue(enriched(spark, data_dir))


def approx_distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_drivers(scoring.known_routes(enriched(spark, data_dir)))


# ---- trips and fares

def driver_daily_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.driver_daily_earnings(joined_trips(spark, data_dir))


def medallion_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.medallion_daily_activity(tables.trips(spark, data_dir))


def hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    index, h = spatial.prepare_index(zone_table(spark, data_dir))
    tagged = spatial.tag_first_zone(tables.trips(spark, data_dir), index, h,
                                    "pickup_longitude", "pickup_latitude", "zone_id")
    return reports.hourly_zone_demand(tagged)


def zone_hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    index, h = spatial.prepare_index(zone_table(spark, data_dir))
    return reports.zone_heatmap(spatial.tag_first_zone(
        tables.trips(spark, data_dir), index, h, "pickup_longitude", "pickup_latitude", "zone_id"))


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spans.driver_shifts(trip_ops.plausible_duration(joined_trips(spark, data_dir)))


def medallion_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return spans.medallion_utilization(tables.trips(spark, data_dir))


def dropoff_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    index, h = spatial.prepare_index(zone_table(spark, data_dir))
    once = spans.without_resends(spans.rides(tables.trips(spark, data_dir)))
    return spans.dropoff_prospects(spatial.tag_first_zone(
        once, index, h, "dropoff_longitude", "dropoff_latitude", "dropoff_zone_id"))


def poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return pooling.poolable_trips(tables.trips(spark, data_dir))


def trip_fare_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.trip_fare_reconciliation(tables.trips(spark, data_dir), tables.fares(spark, data_dir))


def fare_component_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fares whose parts do not add up, written to a data-quality table."""
    flagged = reports.fare_component_check(tables.fares(spark, data_dir))
    path = work_path(spark, "fare_component_check")
    flagged.write.mode("errorifexists").parquet(path)
    return spark.read.schema(flagged.schema).parquet(path)


def implied_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.implied_speed_outliers(tables.trips(spark, data_dir))


def unmatched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = joins.unmatched_trips(tables.trips(spark, data_dir), tables.fares(spark, data_dir))
    return rows.select("medallion", "hack_license", "vendor_id", "pickup_datetime",
                       "dropoff_datetime", "trip_distance", "load_batch")


def unmatched_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = joins.unmatched_fares(tables.trips(spark, data_dir), tables.fares(spark, data_dir))
    return rows.select("medallion", "hack_license", "pickup_datetime", "payment_type",
                       "total_amount", "load_batch")


def duplicate_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.duplicate_join_keys(tables.trips(spark, data_dir), tables.fares(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_arrivals(tables.trips(spark, data_dir))


def approx_heavy_medallions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.heavy_medallions(tables.trips(spark, data_dir), 0.01)


# ---- zone tagging of raw trips

def trip_zone_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged = trip_ops.tag_trip_ends(tables.trips(spark, data_dir), zone_table(spark, data_dir),
                                    pickup_zone="pickup_zone_id", dropoff_zone="dropoff_zone_id")
    return tagged.select("medallion", "pickup_datetime", "load_batch", "pickup_zone_id",
                         "dropoff_zone_id", "pickup_borough", "dropoff_borough")


def zone_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.zone_priority(zone_table(spark, data_dir))


def zone_containment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    index, h = spatial.prepare_index(zone_table(spark, data_dir))
    pairs = spatial.containing_zones(tables.trips(spark, data_dir), index, h,
                                     "pickup_longitude", "pickup_latitude")
    return pairs.select("zone_id", "medallion", "pickup_datetime", "pickup_longitude", "pickup_latitude")


def points_outside_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    index, h = spatial.prepare_index(zone_table(spark, data_dir))
    rows = spatial.outside_all_zones(tables.trips(spark, data_dir), index, h,
                                     "pickup_longitude", "pickup_latitude")
    return rows.select("medallion", "pickup_datetime", "pickup_longitude", "pickup_latitude")


def zone_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    points = tables.trips(spark, data_dir).select("pickup_longitude", "pickup_latitude") \
        .where(F.col("pickup_longitude").isNotNull() & F.col("pickup_latitude").isNotNull()).distinct()
    return spatial.zone_distances(points, zone_table(spark, data_dir),
                                  "pickup_longitude", "pickup_latitude", radius=0.01)


# ---- shape relations

def zone_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    return relations.zone_touches(zone_table(spark, data_dir))


def zone_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return relations.zone_overlaps(zone_table(spark, data_dir))


def _place_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    return geojson.geometry_rows(geojson.feature_table(tables.places(spark, data_dir), "place_id"), "place_id")


def place_zone_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which zones every mapped place lies in, borders on or crosses."""
    return places.place_zone_relations(_place_geometries(spark, data_dir), zone_table(spark, data_dir))


def place_visits(spark: SparkSession, data_dir: str, radius: float = 0.0020005) -> DataFrame:
    """Rides that start and end within about 200 metres of every mapped place; re-sent rides count once."""
    rides = tables.trips(spark, data_dir).drop("load_batch").distinct()
    visits = places.place_visits(rides, _place_geometries(spark, data_dir), radius)
    return (tables.places(spark, data_dir).select("place_id").join(visits, "place_id", "left")
            .select("place_id", *[F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for name in ("pickups", "dropoffs")]))


def trip_crosses_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return relations.trips_crossing_zones(tables.trips(spark, data_dir), zone_table(spark, data_dir))


# ---- reference SQL (DuckDB) for the reports that need no zone geometry

STAGE_PREVIEW_SQL = """
SELECT * FROM (
  SELECT t.medallion, t.hack_license, t.vendor_id, t.pickup_datetime, t.rate_code, t.dropoff_datetime,
         t.passenger_count, t.trip_time_in_secs, t.trip_distance, t.pickup_longitude, t.pickup_latitude,
         t.dropoff_longitude, t.dropoff_latitude, f.payment_type, f.fare_amount, f.surcharge, f.mta_tax,
         f.tip_amount, f.tolls_amount, f.total_amount
  FROM trips t JOIN fares f ON t.medallion = f.medallion AND t.pickup_datetime = f.pickup_datetime)
ORDER BY ALL ASC NULLS FIRST LIMIT 20
"""

ZERO_COORDINATE_FILTER_SQL = """
SELECT * FROM trips
WHERE NOT (coalesce(pickup_longitude = 0, false) AND coalesce(pickup_latitude = 0, false)
           AND coalesce(dropoff_longitude = 0, false) AND coalesce(dropoff_latitude = 0, false))
"""

TRIP_CALENDAR_LABELS_SQL = """
SELECT medallion, pickup_datetime, CAST(isodow(pickup_datetime) AS INTEGER) AS day_code,
       dayname(pickup_datetime) AS day_name,
       CASE WHEN hour(pickup_datetime) <= 10 THEN 1 WHEN hour(pickup_datetime) <= 16 THEN 2
            WHEN hour(pickup_datetime) <= 19 THEN 3 ELSE 4 END AS slot_code,
       CASE WHEN hour(pickup_datetime) <= 10 THEN 'Morning' WHEN hour(pickup_datetime) <= 16 THEN 'Afternoon'
            WHEN hour(pickup_datetime) <= 19 THEN 'Evening' ELSE 'Night' END AS slot_name
FROM trips
"""

FARE_ESTIMATES_SQL = """
SELECT t.medallion, t.pickup_datetime, t.trip_distance, t.trip_time_in_secs,
       CASE WHEN t.trip_distance < 1 AND t.trip_time_in_secs < 350 THEN 7.0
            WHEN t.trip_distance < 1 THEN 8.5 ELSE 15.0 END AS estimated_fare,
       f.fare_amount
FROM trips t JOIN fares f ON t.medallion = f.medallion AND t.pickup_datetime = f.pickup_datetime
WHERE t.trip_distance IS NOT NULL AND t.trip_time_in_secs IS NOT NULL
"""

FENCE_COMPARISON_SQL = """
SELECT coalesce(pickup_latitude > 40.70 AND pickup_latitude < 40.86
                AND pickup_longitude > -74.02 AND pickup_longitude < -73.93, false) AS in_box,
       coalesce(pickup_latitude > 40.70 AND dropoff_longitude < 40.86
                AND pickup_latitude > -74.02 AND dropoff_longitude < -73.93, false) AS in_coded,
       count(*) AS trips, avg(pickup_longitude) AS pickup_longitude, avg(pickup_latitude) AS pickup_latitude,
       avg(dropoff_longitude) AS dropoff_longitude
FROM trips GROUP BY 1, 2
"""
FENCED_TRIP_COUNT_SQL = """
SELECT count(*) AS fenced_trips FROM trips
WHERE pickup_latitude > 40.70 AND pickup_latitude < 40.86
  AND pickup_longitude > -74.02 AND pickup_longitude < -73.93
"""

DRIVER_DAILY_EARNINGS_SQL = """
SELECT t.hack_license, CAST(t.pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       coalesce(sum(f.fare_amount), 0) AS fares, coalesce(sum(f.tip_amount), 0) AS tips,
       coalesce(sum(f.total_amount), 0) AS totals,
       coalesce(sum(greatest(epoch(t.dropoff_datetime) - epoch(t.pickup_datetime), 0) / 3600.0), 0) AS hours
FROM trips t JOIN fares f ON t.medallion = f.medallion AND t.pickup_datetime = f.pickup_datetime
GROUP BY ALL
"""

MEDALLION_DAILY_ACTIVITY_SQL = """
SELECT medallion, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       count(DISTINCT hack_license) AS drivers, min(pickup_datetime) AS first_pickup,
       max(dropoff_datetime) AS last_dropoff, sum(trip_distance) AS distance
FROM trips GROUP BY ALL
"""

FARE_COMPONENT_CHECK_SQL = """
SELECT medallion, pickup_datetime, load_batch, total_amount, parts_sum, total_amount - parts_sum AS difference
FROM (SELECT *, coalesce(fare_amount, 0) + coalesce(surcharge, 0) + coalesce(mta_tax, 0)
              + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) AS parts_sum FROM fares)
WHERE total_amount IS NOT NULL AND abs(total_amount - parts_sum) > 0.005
"""

IMPLIED_SPEED_OUTLIERS_SQL = """
SELECT medallion, pickup_datetime, trip_distance, seconds, trip_distance / (seconds / 3600.0) AS speed_mph
FROM (SELECT *, CAST(epoch(dropoff_datetime) - epoch(pickup_datetime) AS BIGINT) AS seconds FROM trips)
WHERE trip_distance IS NOT NULL AND seconds > 0 AND trip_distance / (seconds / 3600.0) > 100
"""

UNMATCHED_TRIPS_SQL = """
SELECT medallion, hack_license, vendor_id, pickup_datetime, dropoff_datetime, trip_distance, load_batch
FROM trips t WHERE NOT EXISTS (
  SELECT 1 FROM fares f WHERE f.medallion = t.medallion AND f.pickup_datetime = t.pickup_datetime)
"""

UNMATCHED_FARES_SQL = """
SELECT medallion, hack_license, pickup_datetime, payment_type, total_amount, load_batch
FROM fares f WHERE NOT EXISTS (
  SELECT 1 FROM trips t WHERE f.medallion = t.medallion AND f.pickup_datetime = t.pickup_datetime)
"""

DUPLICATE_JOIN_KEYS_SQL = """
WITH t AS (SELECT medallion, pickup_datetime, count(*) AS n FROM trips GROUP BY ALL),
     f AS (SELECT medallion, pickup_datetime, count(*) AS n FROM fares GROUP BY ALL)
SELECT coalesce(t.medallion, f.medallion) AS medallion, coalesce(t.pickup_datetime, f.pickup_datetime) AS pickup_datetime,
       coalesce(t.n, 0) AS trip_rows, coalesce(f.n, 0) AS fare_rows, coalesce(t.n, 0) * coalesce(f.n, 0) AS joined_rows
FROM t FULL JOIN f ON t.medallion = f.medallion AND t.pickup_datetime = f.pickup_datetime
WHERE coalesce(t.n, 0) > 1 OR coalesce(f.n, 0) > 1
"""

LATE_ARRIVALS_SQL = """
SELECT load_batch, count(*) AS rows,
       count(*) FILTER (WHERE NOT (year(pickup_datetime) = 2015 AND month(pickup_datetime) = 3)
                        OR load_batch > day(pickup_datetime)) AS late_rows,
       CAST(max(load_batch - day(pickup_datetime)) FILTER (WHERE load_batch - day(pickup_datetime) > 0) AS INTEGER)
         AS max_delay_days
FROM trips GROUP BY load_batch
"""

APPROX_HEAVY_MEDALLIONS_SQL = """
SELECT medallion, trips, trips / sum(trips) OVER () AS share
FROM (SELECT medallion, count(*) AS trips FROM trips GROUP BY medallion)
QUALIFY trips / sum(trips) OVER () >= 0.01
"""

_BOROUGH_NAMES = ("(VALUES (1, 'Manhattan'), (2, 'Brooklyn'), (3, 'Queens'), (4, 'Staten Island'), (5, 'Bronx'))"
                  " b(code, name)")
_DAY_NAMES = ("(VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'),"
              " (6, 'Saturday'), (7, 'Sunday')) w(code, name)")

CARD_PAYMENTS_SQL = ("WITH " + FACT_SQL + " SELECT pickup_borough, count(*) AS trips FROM fact "
                     "WHERE payment_type = 'CRD' GROUP BY pickup_borough")
CASH_PAYMENTS_SQL = ("WITH " + FACT_SQL + " SELECT pickup_borough, count(*) AS trips FROM fact "
                     "WHERE payment_type = 'CSH' GROUP BY pickup_borough")
CARD_PAYMENT_SHARE_SQL = "WITH " + FACT_SQL + f""",
c AS (SELECT pickup_borough, count(*) AS n FROM fact WHERE payment_type = 'CRD' GROUP BY pickup_borough),
f AS (SELECT b.name AS borough, coalesce(c.n, 0) AS trips FROM {_BOROUGH_NAMES} LEFT JOIN c ON c.pickup_borough = b.code)
SELECT borough, trips,
       CASE WHEN sum(trips) OVER () > 0 THEN floor(1000 * trips / sum(trips) OVER () + 0.5) / 10 END AS percent
FROM f
"""
BOROUGH_SCORE_SUMMARY_SQL = "WITH " + SCORES_SQL + f""",
m AS (SELECT pickup_borough, {t2('avg(demand_score)')} AS demand, {t2('avg(time_score)')} AS time,
             {t2('avg(fare_score)')} AS fare FROM scores GROUP BY pickup_borough)
SELECT b.name AS pickup_borough, demand, time, fare, demand + time + fare AS total
FROM m JOIN {_BOROUGH_NAMES} ON m.pickup_borough = b.code
"""
TIME_FARE_REPORT_SQL = "WITH " + SCORES_SQL + f"""
SELECT p.name AS pickup_borough, d.name AS dropoff_borough, s.avg_time, s.avg_fare, w.name AS trip_day
FROM stats s JOIN {_BOROUGH_NAMES.replace(' b(', ' p(')} ON s.pickup_borough = p.code
JOIN {_BOROUGH_NAMES.replace(' b(', ' d(')} ON s.dropoff_borough = d.code JOIN {_DAY_NAMES} ON s.trip_day = w.code
"""
SCORE_REPORT_SQL = "WITH " + SCORES_SQL + f"""
SELECT p.name AS pickup_borough, d.name AS dropoff_borough, w.name AS trip_day, s.pickup_slot,
       s.demand_score, s.time_score, s.fare_score
FROM scores s JOIN {_BOROUGH_NAMES.replace(' b(', ' p(')} ON s.pickup_borough = p.code
JOIN {_BOROUGH_NAMES.replace(' b(', ' d(')} ON s.dropoff_borough = d.code JOIN {_DAY_NAMES} ON s.trip_day = w.code
"""
METRIC_EXTENTS_SQL = "WITH " + SCORES_SQL + """
SELECT 'avg_time' AS metric, min(avg_time) - 1 AS low, max(avg_time) + 1 AS high FROM stats
UNION ALL SELECT 'avg_fare', min(avg_fare) - 1, max(avg_fare) + 1 FROM stats
UNION ALL SELECT 'demand_score', min(demand_score) - 1, max(demand_score) + 1 FROM scores
UNION ALL SELECT 'time_score', min(time_score) - 1, max(time_score) + 1 FROM scores
UNION ALL SELECT 'fare_score', min(fare_score) - 1, max(fare_score) + 1 FROM scores
"""
BOROUGH_OD_MATRIX_SQL = "WITH " + FACT_SQL + """
SELECT pickup_borough, dropoff_borough, count(*) AS trips, CAST(sum(passenger_count) AS BIGINT) AS passengers,
       CAST(sum(total_amount) AS BIGINT) AS revenue, avg(trip_distance) AS avg_distance
FROM fact GROUP BY ALL
"""
TIP_RATE_BY_BOROUGH_SQL = "WITH " + FACT_SQL + """
SELECT pickup_borough, count(*) AS trips, avg(tip_amount / fare_amount) AS tip_rate FROM fact
WHERE payment_type = 'CRD' AND fare_amount > 0 AND tip_amount IS NOT NULL GROUP BY pickup_borough
"""
ROUTE_FARE_PERCENTILES_SQL = "WITH " + FACT_SQL + """,
o AS (SELECT pickup_borough, dropoff_borough, total_amount,
             row_number() OVER (PARTITION BY pickup_borough, dropoff_borough ORDER BY total_amount) AS k,
             count(*) OVER (PARTITION BY pickup_borough, dropoff_borough) AS n
      FROM fact WHERE total_amount IS NOT NULL)
SELECT pickup_borough, dropoff_borough, count(*) AS trips,
       CAST(min(total_amount) FILTER (WHERE k * 2 >= n) AS INTEGER) AS median_total,
       CAST(min(total_amount) FILTER (WHERE k * 10 >= n * 9) AS INTEGER) AS p90_total
FROM o GROUP BY ALL
"""
TOP_ROUTES_BY_REVENUE_SQL = "WITH " + FACT_SQL + """,
r AS (SELECT CAST(dropoff_datetime AS DATE) AS dropoff_date, pickup_borough, dropoff_borough,
             CAST(sum(total_amount) AS BIGINT) AS revenue, count(*) AS trips FROM fact GROUP BY ALL),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY dropoff_date
                 ORDER BY revenue DESC NULLS LAST, pickup_borough, dropoff_borough) AS INTEGER) AS rank FROM r)
SELECT dropoff_date, rank, pickup_borough, dropoff_borough, revenue, trips FROM k WHERE rank <= 5
"""

_TRIP_POINTS = """,
trip_rows AS (SELECT row_number() OVER () AS rid, * FROM trips),
ends AS (
  SELECT rid * 2 AS pid, pickup_longitude AS x, pickup_latitude AS y FROM trip_rows
  WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
  UNION ALL
  SELECT rid * 2 + 1, dropoff_longitude, dropoff_latitude FROM trip_rows
  WHERE dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL),
""" + point_zone_sql("ends")

TRIP_ZONE_TAGGING_SQL = "WITH " + ZONES_SQL + _TRIP_POINTS + """
SELECT t.medallion, t.pickup_datetime, t.load_batch, p.zone_id AS pickup_zone_id, d.zone_id AS dropoff_zone_id,
       CAST(coalesce(p.borough_num, 6) AS INTEGER) AS pickup_borough,
       CAST(coalesce(d.borough_num, 6) AS INTEGER) AS dropoff_borough
FROM trip_rows t LEFT JOIN point_first p ON p.pid = t.rid * 2 LEFT JOIN point_first d ON d.pid = t.rid * 2 + 1
"""
HOURLY_ZONE_DEMAND_SQL = "WITH " + ZONES_SQL + _TRIP_POINTS + """
SELECT p.zone_id, date_trunc('hour', t.pickup_datetime) AS hour, count(*) AS pickups,
       CAST(sum(t.passenger_count) AS BIGINT) AS passengers
FROM trip_rows t LEFT JOIN point_first p ON p.pid = t.rid * 2 GROUP BY ALL
"""
ZONE_PRIORITY_SQL = "WITH " + ZONES_SQL + " SELECT zone_id, borough, borough_code, area, priority FROM zone_rank"
ZONE_CONTAINMENT_PAIRS_SQL = "WITH " + ZONES_SQL + _TRIP_POINTS + """
SELECT z.zone_id, t.medallion, t.pickup_datetime, t.pickup_longitude, t.pickup_latitude
FROM trip_rows t JOIN point_zone z ON z.pid = t.rid * 2 WHERE z.odd AND NOT z.on_edge
"""
POINTS_OUTSIDE_ZONES_SQL = "WITH " + ZONES_SQL + _TRIP_POINTS + """
SELECT t.medallion, t.pickup_datetime, t.pickup_longitude, t.pickup_latitude FROM trip_rows t
WHERE t.pickup_longitude IS NOT NULL AND t.pickup_latitude IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM point_zone z WHERE z.pid = t.rid * 2 AND (z.odd OR z.on_edge))
"""
