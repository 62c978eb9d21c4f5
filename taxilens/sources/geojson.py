"""GeoJSON: features of every geometry type as typed tables, zones among them, geometry collections, and sinks.

All geometries share one form, ``parts`` of type ``array<array<array<array<double>>>>``: parts, their
lists, and [longitude, latitude] positions in stored order.  A Polygon is one part with its rings, a LineString
one part with one list, and a Point one part with one list of one position; multi types have one such part per
element.  A zone row is ``zone_id, feature_id, borough, borough_code, name, geom_type, parts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RING = "array<array<double>>"
POLYGON = f"array<{RING}>"
PARTS = f"array<{POLYGON}>"
MEMBERS = f"array<struct<geom_type:string,parts:{PARTS}>>"
COLLECTION = "GeometryCollection"
AREA_TYPES = ("Polygon", "MultiPolygon")
INTEGER_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

ZONE_COLUMNS = ["zone_id", "feature_id", "borough", "borough_code", "name", "geom_type", "parts"]


def _integer_property(value: Column) -> Column:
    """A JSON integer, or a JSON string of ASCII digits, as int; anything else null."""
    kind = F.schema_of_variant(value)
    as_text = F.try_variant_get(value, "$", "string")
    return (F.when(kind.isin(*INTEGER_VARIANT_TYPES), F.try_variant_get(value, "$", "int"))
            .when((kind == "STRING") & as_text.rlike("^[0-9]+$"), as_text.try_cast("int")))


def geometry_parts(geometry: Column) -> Column:
    """Parts of a parsed GeoJSON geometry (a variant); null for a collection."""
    kind = F.try_variant_get(geometry, "$.type", "string")

    def coordinates(as_type: str) -> Column:
        return F.try_variant_get(geometry, "$.coordinates", as_type)

    point = coordinates("array<double>")
    return (F.when(kind == "Point", F.when(F.size(point) > 0, F.array(F.array(F.array(point)))).otherwise(F.array().cast(PARTS)))
            .when(kind == "MultiPoint", F.transform(coordinates(RING), lambda p: F.array(F.array(p))))
            .when(kind == "LineString", F.array(F.array(coordinates(RING))))
            .when(kind == "MultiLineString", F.transform(coordinates(POLYGON), lambda line: F.array(line)))
            .when(kind == "Polygon", F.array(coordinates(POLYGON)))
            .when(kind == "MultiPolygon", coordinates(PARTS)))


def parse_geometry(geometry: Column) -> tuple[Column, Column]:
    """(geom_type, parts) of a parsed geometry; unknown types and unreadable coordinates raise."""
    kind = F.try_variant_get(geometry, "$.type", "string")
    parts = geometry_parts(geometry)
    checked = F.when((kind == COLLECTION) | parts.isNotNull(), kind).otherwise(
        F.raise_error(F.concat(F.lit("no GeoJSON geometry of a known type: "), F.coalesce(kind, F.lit("null")))))
    return checked, parts


def geometry_members(geometry: Column) -> Column:
    """The geometry itself, or the members of a collection, as ``array<struct<geom_type, parts>>``; none for null."""
    def one(member: Column) -> Column:
        kind, parts = parse_geometry(member)
        return F.struct(kind.alias("geom_type"), parts.alias("parts"))

    return (F.when(F.try_variant_get(geometry, "$.type", "string") == COLLECTION,
                   F.transform(F.try_variant_get(geometry, "$.geometries", "array<variant>"), one))
            .when(geometry.isNull() | (F.schema_of_variant(geometry) == "VOID"), F.array().cast(MEMBERS))
            .otherwise(F.array(one(geometry))))


def feature_table(features: DataFrame, key: str) -> DataFrame:
    """Typed rows of ``(key, feature)`` rows that hold GeoJSON Feature text of any geometry type.

    ``id`` and ``properties`` stay variants, so numbers, texts and nested values keep their JSON type, and an absent
    ``id`` is null.  ``feature_type`` is the type of the whole geometry and ``members`` lists its geometries: one, or those of a
    collection, or none where the feature has no geometry.
    """
    doc = F.parse_json("feature")
    geometry = F.try_variant_get(doc, "$.geometry", "variant")
    return features.select(key, F.try_variant_get(doc, "$.id", "variant").alias("id"),
                           F.try_variant_get(doc, "$.properties", "variant").alias("properties"),
                           F.try_variant_get(geometry, "$.type", "string").alias("feature_type"),
                           geometry_members(geometry).alias("members"))


def write_feature_table(table: DataFrame, key: str, path: str) -> None:
    """Write a feature table as GeoJSON text, one Feature per line, with ``key`` as a further member of each Feature."""
    texts = F.transform("members", lambda m: geometry_json(m["geom_type"], m["parts"]))
    geometry = (F.when(F.col("feature_type") == COLLECTION, F.concat(
        F.lit('{"type":"GeometryCollection","geometries":['), F.array_join(texts, ","), F.lit("]}")))
        .otherwise(F.coalesce(F.get(texts, F.lit(0)), F.lit("null"))))
    given_id = F.coalesce(F.concat(F.lit('"id":'), F.to_json("id"), F.lit(",")), F.lit(""))
    key_text = F.regexp_extract(F.to_json(F.array(key)), r"^\[(.*)\]$", 1)
    line = F.concat(F.lit('{"type":"Feature",'), given_id, F.lit('"properties":'), F.coalesce(F.to_json("properties"), F.lit("null")),
                    F.lit(',"geometry":'), geometry, F.lit(f',"{key}":'), key_text, F.lit("}"))
    table.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_feature_table(spark: SparkSession, key: str, path: str, key_type: str = "long") -> DataFrame:
    """Read a folder written by :func:`write_feature_table` back as a feature table."""
    lines = spark.read.text(path)
    return feature_table(lines.select(F.variant_get(F.parse_json("value"), f"$.{key}", key_type).alias(key),
                                      F.col("value").alias("feature")), key)


def geometry_rows(table: DataFrame, key: str) -> DataFrame:
    """One row per geometry of a feature table; ``member`` counts those of a collection from 0."""
    return (table.select(key, F.posexplode("members").alias("member", "g"), "feature_type",
                         F.try_variant_get("id", "$", "string").alias("feature_id"))
            .select(key, "member", "feature_type", "g.geom_type", "feature_id", "g.parts"))


def zones_from_features(zones: DataFrame) -> DataFrame:
    """Typed zone table from ``(zone_id, feature)`` rows holding GeoJSON Feature text.

    Zones may be of any geometry type.  Only areas hold points, so lookups pass over points and lines.  A collection has
    no ``parts``; :func:`feature_table` lists its geometries.
    """
    doc = F.parse_json(F.col("feature"))
    props = F.try_variant_get(doc, "$.properties", "variant")
    geometry = F.try_variant_get(doc, "$.geometry", "variant")
    checked_props = F.when(props.isNotNull(), props).otherwise(
        F.raise_error(F.lit("GeoJSON feature without properties")))
    checked_geometry = F.when(geometry.isNotNull(), geometry).otherwise(
        F.raise_error(F.lit("GeoJSON feature without geometry")))
    parsed = zones.select(
        "zone_id",
        F.try_variant_get(doc, "$.id", "string").alias("feature_id"),
        checked_props.alias("_props"),
        checked_geometry.alias("_geometry"),
    )
    geom_type, parts = parse_geometry(F.col("_geometry"))
    return parsed.select(
        F.col("zone_id").cast("long"),
        "feature_id",
        F.try_variant_get("_props", "$.borough", "string").alias("borough"),
        _integer_property(F.try_variant_get("_props", "$.boroughCode", "variant")).alias("borough_code"),
        F.try_variant_get("_props", "$.name", "string").alias("name"),
        geom_type.alias("geom_type"),
        parts.alias("parts"),
    )


def property_map(feature: Column) -> Column:
    """All properties of a GeoJSON feature text by name, each as a variant."""
    return F.try_variant_get(F.parse_json(feature), "$.properties", "map<string,variant>")


def optional_property(feature: Column, name: str) -> Column:
    """A feature's property as a variant; null when the feature has none of that name."""
    return F.try_element_at(property_map(feature), F.lit(name))


def required_property(feature: Column, name: str) -> Column:
    """A feature's property as a variant; fails when the feature has none of that name."""
    properties = property_map(feature)
    return F.when(F.map_contains_key(properties, name), F.try_element_at(properties, F.lit(name))).otherwise(
        F.raise_error(F.lit(f"GeoJSON feature without property {name!r}")))


def zone_properties(zones: DataFrame) -> DataFrame:
    """One row per property of every ``(zone_id, feature)`` row, with its JSON type, value and JSON text."""
    members = zones.select("zone_id", F.explode(property_map(F.col("feature"))).alias("property", "value"))
    value, kind = F.col("value"), F.schema_of_variant("value")
    name = (F.when(value.isNull() | (kind == "VOID"), "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object").otherwise("number"))
    return members.withColumn("type", name).select(
        "zone_id", "property", "type",
        F.when(F.col("type") == "string", F.try_variant_get("value", "$", "string")).alias("text"),
        F.when(F.col("type") == "number", F.try_variant_get("value", "$", "double")).alias("number"),
        F.when(F.col("type") == "boolean", F.try_variant_get("value", "$", "boolean")).alias("flag"),
        F.coalesce(F.to_json("value"), F.lit("null")).alias("json"))


def geometry_json(geom_type: Column, parts: Column) -> Column:
    """GeoJSON text of a geometry other than a collection."""
    first = F.get(parts, F.lit(0))
    line = F.get(first, F.lit(0))
    empty = F.lit("[]")
    coordinates = (F.when(geom_type == "Point", F.coalesce(F.to_json(F.get(line, F.lit(0))), empty))
                   .when(geom_type == "MultiPoint", F.to_json(F.transform(parts, lambda part: part[0][0])))
                   .when(geom_type == "LineString", F.coalesce(F.to_json(line), empty))
                   .when(geom_type == "MultiLineString", F.to_json(F.transform(parts, lambda part: part[0])))
                   .when(geom_type == "Polygon", F.coalesce(F.to_json(first), empty))
                   .when(geom_type == "MultiPolygon", F.to_json(parts))
                   .otherwise(F.raise_error(F.concat(F.lit("a zone row cannot hold the geometries of a "), geom_type))))
    return F.concat(F.lit('{"type":"'), geom_type, F.lit('","coordinates":'), coordinates, F.lit("}"))


def feature_json(zone: DataFrame) -> Column:
    """GeoJSON Feature text of a zone row; absent id and properties are omitted."""
    props = F.to_json(F.struct(
        F.col("borough").alias("borough"),
        F.col("borough_code").alias("boroughCode"),
        F.col("name").alias("name"),
    ))
    id_part = F.when(F.col("feature_id").isNotNull(),
                     F.concat(F.lit('"id":'), F.regexp_extract(F.to_json(F.array("feature_id")), r"^\[(.*)\]$", 1),
                              F.lit(",")))
    return F.concat(
        F.lit('{"type":"Feature",'), F.coalesce(id_part, F.lit("")),
        F.lit('"properties":'), props,
        F.lit(',"geometry":'), geometry_json(F.col("geom_type"), F.col("parts")), F.lit("}"),
    )


def write_features(zone: DataFrame, path: str) -> None:
    """Write zones as GeoJSON, one Feature per line, ordered by zone_id within a file.

    The zone id rides along as a ``zone_id`` member of the Feature so that a
    read-back can restore it wherever the line lands.
    """
    line = F.concat(F.lit('{"zone_id":'), F.col("zone_id").cast("string"), F.lit(","),
                    feature_json(zone).substr(F.lit(2), F.lit(1 << 30)))
    zone.select(line.alias("value"), "zone_id").sortWithinPartitions("zone_id") \
        .select("value").write.mode("errorifexists").text(path)


def read_features(spark, path: str) -> DataFrame:
    """Read a folder written by :func:`write_features` back as a typed zone table."""
    lines = spark.read.text(path)
    doc = F.parse_json(F.col("value"))
    rows = lines.select(F.variant_get(doc, "$.zone_id", "long").alias("zone_id"),
                        F.col("value").alias("feature"))
    return zones_from_features(rows)


def geometry_collection_json(zone: DataFrame) -> DataFrame:
    """One row holding a GeoJSON GeometryCollection of the zone geometries by zone_id."""
    members = F.sort_array(F.collect_list(F.struct(
        "zone_id", geometry_json(F.col("geom_type"), F.col("parts")).alias("g"))))
    text = F.concat(F.lit('{"type":"GeometryCollection","geometries":['),
                    F.array_join(F.transform(members, lambda m: m["g"]), ","), F.lit("]}"))
    return zone.agg(text.alias("collection"))


def geometries_from_collection(collections: DataFrame, column: str = "collection") -> DataFrame:
    """One row per member geometry of GeoJSON GeometryCollection texts."""
    doc = F.parse_json(F.col(column))
    members = F.try_variant_get(doc, "$.geometries", "array<variant>")
    exploded = collections.select(F.posexplode(members).alias("position", "geometry"))
    geom_type, parts = parse_geometry(F.col("geometry"))
    return exploded.select(F.col("position").cast("int"), geom_type.alias("geom_type"), parts.alias("parts"))
