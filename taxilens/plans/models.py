"""Model jobs: fare regression, hotspot clustering and ride ratings."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.functions.calendar import wall_date
from taxilens.operators import hotspots, regression, reports, rides, scoring
from taxilens.plans.common import SCORES_SQL, enriched, staged_enriched, zone_table
from taxilens.settings import work_path
from taxilens.sources import sinks, tables


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored trips; the fact table feeds both the group table and the join, so it is staged once."""
    return scoring.trip_scores(staged_enriched(spark, data_dir))


def _fit_and_save(spark: SparkSession, data_dir: str, label: str, path: str | None) -> PipelineModel:
    rows = regression.regression_input(_scored(spark, data_dir), label).persist()
    try:
        model = regression.fit_linear(rows)
    finally:
        rows.unpersist()
    model.write().save(path or work_path(spark, f"fare_model_{label}"))
    return model


def regression_fit(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit the fare model on scored trips (label: truncated total) and save it, at ``path`` where given."""
    return regression.weights_table(_fit_and_save(spark, data_dir, "total_amount", path))


def score_regression_fit(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The same model with the overall score as the label."""
    return regression.weights_table(_fit_and_save(spark, data_dir, "overall_score", path))


def regression_error(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = regression.regression_input(_scored(spark, data_dir), "total_amount")
    return regression.regression_error(rows, regression.DEFAULT_WEIGHTS)


def trip_fare_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = regression.regression_input(_scored(spark, data_dir), "total_amount")
    prediction = regression.linear_prediction(regression.DEFAULT_WEIGHTS)
    return rows.select(
        *[F.col(c).cast("int").alias(c) for c in scoring.RATIO_KEYS],
        F.col("trip_time_in_secs").cast("int").alias("trip_time_in_secs"),
        "capped_distance", "label", prediction.alias("prediction"))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, reload; compare both models' predictions on every input row."""
    rows = regression.regression_input(_scored(spark, data_dir), "total_amount").persist()
    try:
        model = regression.fit_linear(rows)
        path = work_path(spark, "fare_model_roundtrip")
        model.write().save(path)
        reloaded = PipelineModel.load(path)
        fitted = model.transform(rows).select(*regression.FEATURES, F.col("prediction").alias("_fitted"))
        both = reloaded.transform(fitted)
        summary = both.agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.max(F.abs(F.col("_fitted") - F.col("prediction"))), F.lit(0.0)).alias("max_abs_diff"),
        ).withColumn("features", F.lit(len(regression.model_features(reloaded))).cast("int"))
        result = spark.createDataFrame(summary.collect(), summary.schema)
    finally:
        rows.unpersist()
    return result


# ---- ride requests

def address_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides.geocode_addresses(tables.ride_requests(spark, data_dir), tables.gazetteer(spark, data_dir))


def request_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides.request_predictions(tables.ride_requests(spark, data_dir), zone_table(spark, data_dir))


def request_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides.request_ratings(tables.ride_requests(spark, data_dir), tables.gazetteer(spark, data_dir),
                                 zone_table(spark, data_dir))


def request_rating_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides.rating_accuracy(request_ratings(spark, data_dir), tables.request_outcomes(spark, data_dir),
                                 tables.fares(spark, data_dir))


def save_fare_model(spark: SparkSession, data_dir: str, model_path: str) -> None:
    """Train the fare model on all scored trips and save it, with its feature list, under a new path."""
    regression.fit_linear(regression.regression_input(_scored(spark, data_dir))).write().save(model_path)


def rate_with_model(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Rate every ride request with a saved fare model; nothing is trained."""
    model = PipelineModel.load(model_path)
    saved = dict(zip(regression.model_features(model), regression.model_weights(model)))
    return rides.request_ratings(tables.ride_requests(spark, data_dir), tables.gazetteer(spark, data_dir),
                                 zone_table(spark, data_dir), [saved[name] for name in regression.FEATURES])


def trained_request_ratings(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train and save the fare model, then rate every ride request with the saved model."""
    model_path = model_path or work_path(spark, "fare_model")
    save_fare_model(spark, data_dir, model_path)
    return rate_with_model(spark, data_dir, model_path)


def regression_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare model's errors on each week that it has not seen, Monday to Sunday by drop-off date."""
    day = wall_date(F.col("dropoff_datetime"))
    known = scoring.known_routes(enriched(spark, data_dir)).withColumn("week_start", F.date_sub(day, F.weekday(day)))
    rows = regression.regression_input(known, keep=("week_start",))
    return regression.weekly_backtest(sinks.stage_parquet(rows, work_path(spark, "backtest_rows")))


# ---- hotspots

def _fenced(spark: SparkSession, data_dir: str, fence: str = "box") -> DataFrame:
    return hotspots.feature_rows(tables.trips(spark, data_dir).where(reports.inside_fence(fence)), hotspots.PICKUP_FEATURES)


def _centre_report(spark: SparkSession, rows: DataFrame, features: list[str],
                   centres: list[tuple[float, ...]]) -> DataFrame:
    names = [hotspots.centre_name(f) for f in features]
    summary = hotspots.assignment_summary(rows, features, centres)
    return hotspots.centres_table(spark, centres, names).join(summary, "cluster").select(
        "cluster", *names, "size").orderBy("cluster")


def hotspot_fit(spark: SparkSession, data_dir: str, path: str | None = None, fence: str = "box") -> DataFrame:
    """Three pickup hotspots among trips inside a named fence: k-means with one refinement step; the model is saved."""
    rows = _fenced(spark, data_dir, fence).persist()
    try:
        model = hotspots.fit_kmeans(rows, hotspots.PICKUP_FEATURES, k=3, max_iter=1)
        model.write().save(path or work_path(spark, "hotspot_model"))
        centres = hotspots.sorted_centres(model)
        out = _centre_report(spark, rows, hotspots.PICKUP_FEATURES, centres)
        out = spark.createDataFrame(out.collect(), out.schema)
    finally:
        rows.unpersist()
    return out


def hotspot_cost(spark: SparkSession, data_dir: str, fence: str = "box") -> DataFrame:
    return hotspots.total_cost(_fenced(spark, data_dir, fence), hotspots.PICKUP_FEATURES, hotspots.GIVEN_CENTRES)


def hotspot_centers(spark: SparkSession, data_dir: str, fence: str = "box") -> DataFrame:
    features = hotspots.PICKUP_FEATURES
    centres = hotspots.GIVEN_CENTRES
    summary = hotspots.assignment_summary(_fenced(spark, data_dir, fence), features, centres,
                                          mean_features=features[:2])
    points = hotspots.centres_table(spark, [c[:2] for c in centres], ["center_longitude", "center_latitude"])
    return points.join(summary, "cluster").select(
        "cluster", "center_longitude", "center_latitude", "size",
        F.col("mean_pickup_longitude").alias("mean_longitude"),
        F.col("mean_pickup_latitude").alias("mean_latitude"))


def dropoff_hotspots(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Three converged hotspots of drop-offs outside Manhattan; the model is saved."""
    fact = enriched(spark, data_dir).where(F.col("dropoff_borough").isin(2, 3, 4, 5))
    rows = hotspots.feature_rows(fact, hotspots.DROPOFF_FEATURES).persist()
    try:
        model = hotspots.fit_converged(rows, hotspots.DROPOFF_FEATURES, k=3)
        model.write().save(path or work_path(spark, "dropoff_hotspot_model"))
        centres = hotspots.sorted_centres(model)
        summary = hotspots.assignment_summary(rows, hotspots.DROPOFF_FEATURES, centres)
        out = hotspots.centres_table(spark, centres, ["center_longitude", "center_latitude"]) \
            .join(summary, "cluster").select("cluster", "center_longitude", "center_latitude", "size")
        out = spark.createDataFrame(out.collect(), out.schema)
    finally:
        rows.unpersist()
    return out


def hotspot_elbow(spark: SparkSession, data_dir: str, fence: str = "box") -> DataFrame:
    """Converged k-means for k = 2..8 on fenced pickups, with sizes and costs."""
    rows = _fenced(spark, data_dir, fence).persist()
    try:
        out = hotspots.elbow(rows, hotspots.PICKUP_FEATURES, range(2, 9))
        out = spark.createDataFrame(out.collect(), out.schema)
    finally:
        rows.unpersist()
    return out.orderBy("k", "cluster")


# ---- reference SQL (DuckDB)

ADDRESS_GEOCODE_SQL = """
WITH k AS (SELECT DISTINCT lower(regexp_replace(a, '^\\s+|\\s+$', '', 'g')) AS address_key
           FROM (SELECT pickup_address AS a FROM ride_requests UNION ALL SELECT dropoff_address FROM ride_requests)
           WHERE a IS NOT NULL AND lower(regexp_replace(a, '^\\s+|\\s+$', '', 'g')) <> ''),
g AS (SELECT lower(regexp_replace(address, '^\\s+|\\s+$', '', 'g')) AS address_key,
             arg_min(struct_pack(latitude := latitude, longitude := longitude),
                     struct_pack(no_rank := rank IS NULL, rank := rank, latitude := latitude, longitude := longitude)) AS b
      FROM gazetteer WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1)
SELECT k.address_key, g.b.latitude AS latitude, g.b.longitude AS longitude, g.b IS NOT NULL AS matched
FROM k LEFT JOIN g USING (address_key)
"""

_FENCED = """(SELECT pickup_longitude AS x, pickup_latitude AS y, dropoff_longitude AS z FROM trips
              WHERE pickup_latitude > 40.70 AND pickup_latitude < 40.86 AND pickup_longitude > -74.02
                AND pickup_longitude < -73.93 AND dropoff_longitude IS NOT NULL)"""
_NEAREST = """(SELECT *, list_min([struct_pack(d := (x + 73.99) ** 2 + (y - 40.75) ** 2 + (z + 73.98) ** 2, c := 0),
                                  struct_pack(d := (x + 73.96) ** 2 + (y - 40.79) ** 2 + (z + 73.95) ** 2, c := 1),
                                  struct_pack(d := (x + 74.00) ** 2 + (y - 40.72) ** 2 + (z + 73.90) ** 2, c := 2)]) AS n
               FROM """ + _FENCED + ")"

HOTSPOT_COST_SQL = "SELECT count(*) AS rows, coalesce(sum(n.d), 0) AS cost FROM " + _NEAREST

HOTSPOT_CENTERS_SQL = """
SELECT c.cluster, c.center_longitude, c.center_latitude, count(a.x) AS size,
       avg(a.x) AS mean_longitude, avg(a.y) AS mean_latitude
FROM (VALUES (0, -73.99, 40.75), (1, -73.96, 40.79), (2, -74.00, 40.72)) c(cluster, center_longitude, center_latitude)
LEFT JOIN """ + _NEAREST + """ a ON a.n.c = c.cluster
GROUP BY ALL
"""

_FEATURES_SQL = """,
rows AS (SELECT pickup_borough, dropoff_borough, trip_day, pickup_slot, trip_time_in_secs,
                CASE WHEN trip_distance > 100 THEN 80.0 ELSE trip_distance END AS capped_distance,
                CAST(total_amount AS DOUBLE) AS label,
                0.3 * pickup_borough + 0.2 * dropoff_borough + 0.0 * trip_day + 0.1 * pickup_slot
                + 0.0 * pickup_longitude + 0.0 * pickup_latitude + 0.0 * dropoff_longitude + 0.0 * dropoff_latitude
                + 0.003 * trip_time_in_secs
                + 0.8 * CASE WHEN trip_distance > 100 THEN 80.0 ELSE trip_distance END AS prediction
         FROM scored
         WHERE pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL AND trip_day IS NOT NULL
           AND pickup_slot IS NOT NULL AND pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
           AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL AND trip_time_in_secs IS NOT NULL
           AND trip_distance IS NOT NULL AND total_amount IS NOT NULL)
"""

TRIP_FARE_PREDICTIONS_SQL = "WITH " + SCORES_SQL + _FEATURES_SQL + " SELECT * FROM rows"
REGRESSION_ERROR_SQL = "WITH " + SCORES_SQL + _FEATURES_SQL + """
SELECT count(*) AS rows, avg((label - prediction) ** 2) AS mse, sqrt(avg((label - prediction) ** 2)) AS rmse FROM rows
"""
