"""Shared inputs of the jobs: typed tables, the zone table, joined and enriched trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.operators import joins, trips as trip_ops
from taxilens.settings import work_path
from taxilens.sources import geojson, sinks, tables


def zone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed zones parsed from the stored GeoJSON features."""
    return geojson.zones_from_features(tables.zones(spark, data_dir))


def joined_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.trip_fare_join(tables.trips(spark, data_dir), tables.fares(spark, data_dir))


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip fact table as a plan (not persisted)."""
    return trip_ops.enriched_trips(joined_trips(spark, data_dir), zone_table(spark, data_dir))


def staged_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip fact table written once to the shared work folder and read back.

    Jobs that read the fact table more than once use this, so the join and the
    zone lookups run a single time.
    """
    return sinks.stage_parquet(enriched(spark, data_dir), work_path(spark, "enriched_trips"))


# ---- reference SQL (DuckDB): zones, first-match lookups and the trip fact table

#: Zones parsed from GeoJSON: attributes, area, lookup priority and ring edges.
ZONES_SQL = r"""
zone_doc AS (SELECT zone_id, feature::JSON AS doc FROM zones),
zone_attr AS (
  SELECT zone_id,
         json_extract_string(doc, '$.properties.borough') AS borough,
         CASE WHEN json_type(doc, '$.properties.boroughCode') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(doc, '$.properties.boroughCode') AS INTEGER)
              WHEN json_type(doc, '$.properties.boroughCode') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(doc, '$.properties.boroughCode'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(doc, '$.properties.boroughCode') AS INTEGER) END AS borough_code,
         CASE WHEN json_extract_string(doc, '$.geometry.type') = 'Polygon'
                THEN [json_transform(json_extract(doc, '$.geometry.coordinates'), '[[["DOUBLE"]]]')]
              ELSE json_transform(json_extract(doc, '$.geometry.coordinates'), '[[[["DOUBLE"]]]]') END AS parts
  FROM zone_doc),
zone_rings AS (
  SELECT zone_id, p, r, ring FROM (
    SELECT zone_id, p, unnest(part) AS ring, generate_subscripts(part, 1) AS r
    FROM (SELECT zone_id, unnest(parts) AS part, generate_subscripts(parts, 1) AS p FROM zone_attr))),
zone_area AS (
  SELECT zone_id, sum(CASE WHEN r = 1 THEN a ELSE -a END) AS area FROM (
    SELECT zone_id, p, r, abs(list_sum([ring[i][1] * ring[i + 1][2] - ring[i + 1][1] * ring[i][2]
                                        FOR i IN range(1, len(ring))])) / 2 AS a FROM zone_rings)
  GROUP BY zone_id),
zone_rank AS (
  SELECT a.zone_id, a.borough, a.borough_code, z.area,
         CAST(row_number() OVER (ORDER BY a.borough_code ASC NULLS LAST, round(z.area, 12) DESC, a.zone_id)
              AS INTEGER) AS priority,
         CASE a.borough WHEN 'Manhattan' THEN 1 WHEN 'Brooklyn' THEN 2 WHEN 'Queens' THEN 3
              WHEN 'Staten Island' THEN 4 WHEN 'Bronx' THEN 5 ELSE 6 END AS borough_num
  FROM zone_attr a JOIN zone_area z USING (zone_id)),
zone_edges AS (
  SELECT zone_id, e[1] AS x1, e[2] AS y1, e[3] AS x2, e[4] AS y2 FROM (
    SELECT zone_id, unnest([[ring[i][1], ring[i][2], ring[i + 1][1], ring[i + 1][2]]
                            FOR i IN range(1, len(ring))]) AS e
    FROM zone_rings))
"""


def point_zone_sql(points: str) -> str:
    """CTEs ``point_zone`` (pid, zone_id, inside, touches) and ``point_first`` (pid, zone_id, borough_num)
    for a CTE ``points`` with columns pid, x, y; even-odd rule, boundary excluded from inside."""
    return f"""
point_zone AS (
  SELECT p.pid, e.zone_id,
         bool_or((e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1) = 0
                 AND p.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)) AS on_edge,
         sum(CASE WHEN (e.y1 > p.y) <> (e.y2 > p.y)
                   AND (((e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1)) > 0) = (e.y2 > e.y1)
                  THEN 1 ELSE 0 END) % 2 = 1 AS odd
  FROM {points} p JOIN zone_edges e ON p.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
  GROUP BY ALL),
point_first AS (
  SELECT z.pid, arg_min(z.zone_id, r.priority) AS zone_id, arg_min(r.borough_num, r.priority) AS borough_num
  FROM point_zone z JOIN zone_rank r USING (zone_id) WHERE z.odd AND NOT z.on_edge GROUP BY z.pid)
"""


#: The trip fact table as CTE ``fact``, built on :data:`ZONES_SQL`.
FACT_SQL = ZONES_SQL + """,
joined AS (
  SELECT row_number() OVER () AS rid, t.hack_license, t.medallion, t.pickup_datetime, t.dropoff_datetime,
         t.pickup_longitude, t.pickup_latitude, t.dropoff_longitude, t.dropoff_latitude, t.rate_code,
         t.passenger_count, t.trip_time_in_secs, t.trip_distance, f.fare_amount, f.mta_tax, f.payment_type,
         f.surcharge, f.tip_amount, f.tolls_amount, f.total_amount
  FROM trips t JOIN fares f ON t.medallion = f.medallion AND t.pickup_datetime = f.pickup_datetime
  WHERE epoch(t.dropoff_datetime) - epoch(t.pickup_datetime) > -3600
    AND epoch(t.dropoff_datetime) - epoch(t.pickup_datetime) < 10800),
ends AS (
  SELECT rid * 2 AS pid, pickup_longitude AS x, pickup_latitude AS y FROM joined
  WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
  UNION ALL
  SELECT rid * 2 + 1, dropoff_longitude, dropoff_latitude FROM joined
  WHERE dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL),
""" + point_zone_sql("ends") + """,
fact AS (
  SELECT j.hack_license, j.medallion, CAST(coalesce(p.borough_num, 6) AS INTEGER) AS pickup_borough,
         CAST(coalesce(d.borough_num, 6) AS INTEGER) AS dropoff_borough,
         CAST(isodow(j.dropoff_datetime) AS INTEGER) AS trip_day,
         CASE WHEN hour(j.pickup_datetime) <= 10 THEN 1 WHEN hour(j.pickup_datetime) <= 16 THEN 2
              WHEN hour(j.pickup_datetime) <= 19 THEN 3 ELSE 4 END AS pickup_slot,
         j.dropoff_datetime, j.pickup_longitude, j.pickup_latitude, j.dropoff_longitude, j.dropoff_latitude,
         j.rate_code, j.passenger_count, j.trip_time_in_secs, j.trip_distance, j.fare_amount, j.mta_tax,
         j.payment_type, j.surcharge, j.tip_amount, j.tolls_amount,
         TRY_CAST(trunc(j.total_amount) AS INTEGER) AS total_amount
  FROM joined j LEFT JOIN point_first p ON p.pid = j.rid * 2 LEFT JOIN point_first d ON d.pid = j.rid * 2 + 1
  WHERE coalesce(p.borough_num, 6) <> 6)
"""


def r2(x: str) -> str:
    """SQL for rounding the shortest decimal text of a double half away from zero to 2 places."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)"


def t2(x: str) -> str:
    """SQL for truncating the shortest decimal text of a double toward zero to 2 places."""
    return f"CAST(trunc(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)) * 100) AS BIGINT) / 100.0"


#: CTEs ``stats``, ``ratios``, ``scores`` and ``scored`` of the score chain, built on :data:`FACT_SQL`.
SCORES_SQL = FACT_SQL + f""",
known AS (SELECT * FROM fact WHERE pickup_borough BETWEEN 1 AND 5 AND dropoff_borough BETWEEN 1 AND 5),
stats AS (
  SELECT trip_day, pickup_slot, pickup_borough, dropoff_borough,
         count(DISTINCT hack_license) AS drivers, {r2('avg(trip_time_in_secs)')} AS avg_time,
         CAST(sum(passenger_count) AS BIGINT) AS passengers, {r2('avg(total_amount)')} AS avg_fare,
         max(total_amount) AS max_fare, max(trip_time_in_secs) AS max_time
  FROM known GROUP BY ALL),
ratios AS (
  SELECT pickup_borough, dropoff_borough, trip_day, pickup_slot,
         {r2('passengers / nullif(drivers, 0)')} AS passengers_per_driver,
         {r2('avg_time / nullif(max(avg_time) OVER (), 0)')} AS time_ratio,
         {r2('avg_fare / nullif(max(avg_fare) OVER (), 0)')} AS fare_ratio
  FROM stats),
scores AS (
  SELECT pickup_borough, dropoff_borough, trip_day, pickup_slot,
         {r2('passengers_per_driver / nullif(max(passengers_per_driver) OVER (), 0)')} * 33 AS demand_score,
         {r2('time_ratio * 100')} AS time_score, {r2('fare_ratio * 100')} AS fare_score
  FROM ratios),
scored AS (
  SELECT k.pickup_borough, k.dropoff_borough, k.trip_day, k.pickup_slot, k.pickup_longitude, k.pickup_latitude,
         k.dropoff_longitude, k.dropoff_latitude, k.trip_time_in_secs, k.trip_distance, k.total_amount,
         ((g.demand_score + {r2('k.trip_time_in_secs / nullif(m.mt, 0) * 100 * g.time_score / 300')})
          + {r2('k.total_amount / nullif(m.mf, 0) * 100 * g.fare_score / 300')}) * 3 AS overall_score
  FROM known k JOIN scores g USING (trip_day, pickup_slot, pickup_borough, dropoff_borough)
  CROSS JOIN (SELECT max(max_time) AS mt, max(max_fare) AS mf FROM stats) m)
"""
