"""Point-in-zone lookups as broadcast band joins.

Zones are cut into edges and the edges are bucketed into horizontal latitude
bands.  A horizontal ray from a point meets only edges whose latitude range
holds the point, and all of those sit in the point's own band; so the
even-odd crossing count and the on-edge test need only that band's edges.

The band index has one row per band (bounded by the zone table, not by the
trips), holding the zones present in the band with their bounding boxes and
band edges.  Trips join it on the band number with a many-to-one equi-join:
every trip row stays exactly once, needs no row id, and is never shuffled
when the index is broadcast.  The broadcast is gated on the measured index
size; above the limit the same join runs as a shuffle join, with adaptive
execution splitting hot bands.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from taxilens.functions.boroughs import UNKNOWN_BOROUGH, borough_code
from taxilens.settings import work_path
from taxilens.sources.geojson import AREA_TYPES

#: Default band height in degrees of latitude.
BAND_HEIGHT = 0.001
#: Default cell width in degrees of longitude within a band.
CELL_WIDTH = 0.005
#: Largest band index (in band-edge entries) that is broadcast to every executor.
MAX_BROADCAST_EDGES = 2_000_000


# ---------------------------------------------------------------- zone geometry

def _steps(ring: Column) -> Column:
    """Positions of a ring's edges; a ring of one position has none."""
    return F.when(F.size(ring) >= 2, F.sequence(F.lit(0), F.size(ring) - 2)).otherwise(F.array().cast("array<int>"))


def _ring_twice_area(ring: Column) -> Column:
    """Shoelace sum of a closed ring (twice its signed area)."""
    return F.aggregate(
        _steps(ring), F.lit(0.0),
        lambda acc, i: acc + ring[i][0] * ring[i + 1][1] - ring[i + 1][0] * ring[i][1])


def _part_area(rings: Column) -> Column:
    """Area of one polygon: its outer ring less its holes."""
    areas = F.transform(rings, lambda r: F.abs(_ring_twice_area(r)) / 2)
    return F.aggregate(F.slice(areas, 2, 1 << 30), F.element_at(areas, 1), lambda acc, a: acc - a)


def zone_area(parts: Column) -> Column:
    """Planar area in square degrees, holes removed, summed over parts."""
    return F.aggregate(F.transform(parts, _part_area), F.lit(0.0), lambda acc, a: acc + a)


def zone_priority(zone: DataFrame) -> DataFrame:
    """Zones ranked for first-match lookup: borough code (nulls last), larger area, zone id.

    The zone table is fixed and small, so the global rank runs in one task.
    """
    with_area = zone.select("zone_id", "borough", "borough_code", zone_area(F.col("parts")).alias("area"))
    order = Window.orderBy(F.col("borough_code").asc_nulls_last(),
                           F.round("area", 12).desc(), F.col("zone_id").asc())
    return with_area.withColumn("priority", F.row_number().over(order).cast("int"))


def ring_edges(areas: DataFrame, key: str) -> DataFrame:
    """One row per ring edge of every area: its ``key``, x1, y1, x2, y2 (x longitude, y latitude)."""
    return areas.select(key, F.explode(edge_array(F.col("parts"))).alias("e")).select(key, "e.*")


# ---------------------------------------------------------------- band index

def band_of(lat: Column, band_height: float = BAND_HEIGHT) -> Column:
    return F.floor(lat / F.lit(band_height)).cast("long")


def _ring_edges(ring: Column) -> Column:
    return F.transform(_steps(ring), lambda i: F.struct(
        ring[i][0].alias("x1"), ring[i][1].alias("y1"), ring[i + 1][0].alias("x2"), ring[i + 1][1].alias("y2")))


def edge_array(parts: Column) -> Column:
    """All ring edges of a zone as array<struct<x1, y1, x2, y2>>."""
    return F.flatten(F.transform(parts, lambda rings: F.flatten(F.transform(rings, _ring_edges))))


def zone_outlines(zone: DataFrame) -> DataFrame:
    """Per zone: priority, borough number, edge array and bounding box (no shuffle but the rank)."""
    ranked = zone_priority(zone).select("zone_id", "priority")
    shaped = zone.where(F.col("geom_type").isin(*AREA_TYPES)).select(
        "zone_id", borough_code(F.col("borough")).alias("borough_num"),
        edge_array(F.col("parts")).alias("edges")).where(F.size("edges") > 0)
    e = F.col("edges")
    boxed = shaped.select(
        "*",
        F.array_min(F.transform(e, lambda d: F.least(d["x1"], d["x2"]))).alias("minx"),
        F.array_min(F.transform(e, lambda d: F.least(d["y1"], d["y2"]))).alias("miny"),
        F.array_max(F.transform(e, lambda d: F.greatest(d["x1"], d["x2"]))).alias("maxx"),
        F.array_max(F.transform(e, lambda d: F.greatest(d["y1"], d["y2"]))).alias("maxy"))
    return boxed.join(ranked, "zone_id")


def edge_with_constants(d: Column) -> Column:
    """An edge with the constants the point tests reuse: direction and coordinate ranges."""
    return F.struct(
        d["x1"].alias("x1"), d["y1"].alias("y1"), d["x2"].alias("x2"), d["y2"].alias("y2"),
        (d["x2"] - d["x1"]).alias("dx"), (d["y2"] - d["y1"]).alias("dy"),
        F.least(d["x1"], d["x2"]).alias("xlo"), F.greatest(d["x1"], d["x2"]).alias("xhi"),
        F.least(d["y1"], d["y2"]).alias("ylo"), F.greatest(d["y1"], d["y2"]).alias("yhi"))


class Grid(NamedTuple):
    """How points find their index row: latitude band height and, optionally, longitude cell width."""

    band_height: float
    cell_width: float | None


def cell_of(lon: Column, cell_width: float | None) -> Column:
    return F.floor(lon / F.lit(cell_width)).cast("long") if cell_width else F.lit(0).cast("long")


def band_index(zone: DataFrame, band_height: float = BAND_HEIGHT, pad: float = 0.0,
               cell_width: float | None = CELL_WIDTH) -> DataFrame:
    """One row per (latitude band, longitude cell): ``band``, ``cell`` and ``zones``.

    ``zones`` is an array of structs ``priority, zone_id, borough_num, minx,
    miny, maxx, maxy, bminx, bmaxx, edges`` sorted by priority.  ``edges`` are
    the zone's edges whose latitude range, padded by ``pad``, meets the band;
    the box is the zone's whole bounding box; ``bminx``/``bmaxx`` bound the
    band's edges.  Inside a band a zone's points lie between those bounds, so
    the entry is listed in every cell that range (padded) touches, while the
    ray-crossing test still sees all the zone's edges of the band.  Without a
    cell width every band is one row with ``cell`` 0.

    A cell that no edge of a zone comes near lies wholly inside or outside of it.  Inside, the entry
    is marked ``whole`` and needs no edges; outside, there is none.  Most points are thus placed by their cell alone.
    """
    outlines = zone_outlines(zone)
    per_band = outlines.select(
        "*", F.explode(F.sequence(band_of(F.col("miny") - pad, band_height),
                                  band_of(F.col("maxy") + pad, band_height))).alias("band"))
    b = F.col("band")
    in_band = per_band.withColumn("edges", F.filter(
        "edges", lambda d: (band_of(F.least(d["y1"], d["y2"]) - pad, band_height) <= b)
        & (band_of(F.greatest(d["y1"], d["y2"]) + pad, band_height) >= b)))
    if cell_width:
        # Cells come from the band's edges; a band with none (a gap between parts) holds no point of the zone.
        in_band = in_band.where(F.size("edges") > 0)
    e = F.col("edges")
    bounded = in_band.select(
        "*",
        F.array_min(F.transform(e, lambda d: F.least(d["x1"], d["x2"]))).alias("bminx"),
        F.array_max(F.transform(e, lambda d: F.greatest(d["x1"], d["x2"]))).alias("bmaxx"))
    cells = (F.sequence(cell_of(F.col("bminx") - pad, cell_width), cell_of(F.col("bmaxx") + pad, cell_width))
             if cell_width else F.array(F.lit(0).cast("long")))
    bounded = bounded.withColumn("edges", F.transform("edges", edge_with_constants))
    placed = bounded.withColumn("cell", F.explode(cells)).withColumn("whole", F.lit(False))
    if cell_width and not pad:
        placed = _with_whole_cells(placed, band_height, cell_width)
    entry = F.struct("priority", "zone_id", "borough_num", "minx", "miny", "maxx", "maxy",
                     "bminx", "bmaxx", "whole", "edges")
    placed = placed.select("band", "cell", entry.alias("entry"))
    return placed.groupBy("band", "cell").agg(F.sort_array(F.collect_list("entry")).alias("zones"))


def _with_whole_cells(placed: DataFrame, band_height: float, cell_width: float) -> DataFrame:
    """Entries per cell with ``whole`` set and no edges where the cell lies inside the zone; those outside are dropped."""
    west, south = F.col("cell") * cell_width, F.col("band") * band_height
    # A hundredth of a cell on each side makes up for rounding at cell borders.
    near = F.exists("edges", lambda e: (e["xlo"] <= west + 1.01 * cell_width) & (e["xhi"] >= west - 0.01 * cell_width))
    state = crossing_state(F.col("edges"), west + cell_width / 2, south + band_height / 2)
    judged = placed.withColumn("near", near).withColumn("whole", ~F.col("near") & (state % 2 == 1)).where("near or whole")
    return judged.withColumn("edges", F.when(F.col("near"), F.col("edges")).otherwise(F.slice("edges", 1, 0))).drop("near")


def stage_table(df: DataFrame, kind: str) -> DataFrame:
    """Write a zone-derived table once below the shared checkpoint folder and read it back."""
    path = work_path(df.sparkSession, kind)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, weight: Column, limit: int) -> DataFrame:
    """Hint a broadcast when the summed ``weight`` of the rows is at most ``limit``.

    Used for tables derived from the zones, whose size does not grow with the
    trips but is not bounded by construction either; above the limit the join
    stays a shuffle join.
    """
    total = df.select(weight.alias("_w")).agg(F.sum("_w")).first()[0] or 0
    return F.broadcast(df) if total <= limit else df


def _index_weight() -> Column:
    """Size of an index row in entries: one per zone entry plus its edges."""
    return F.aggregate(F.col("zones"), F.lit(0).cast("long"), lambda acc, z: acc + F.size(z["edges"]) + 1)


def prepare_index(zone: DataFrame, band_height: float = BAND_HEIGHT, pad: float = 0.0,
                  max_broadcast_edges: int = MAX_BROADCAST_EDGES,
                  cell_width: float | None = CELL_WIDTH) -> tuple[DataFrame, Grid]:
    """Zone index ready to join, with the grid that keys it.

    The index is built once and written as a table below the shared checkpoint
    folder; its size is observed while it is written, and it is broadcast only
    when that size is under ``max_broadcast_edges``.
    """
    index = band_index(zone, band_height, pad, cell_width)
    size = Observation("zone_index_size")
    path = work_path(index.sparkSession, "zone_index")
    index.observe(size, F.coalesce(F.sum(_index_weight()), F.lit(0)).alias("entries")) \
        .write.mode("errorifexists").parquet(path)
    staged = index.sparkSession.read.schema(index.schema).parquet(path)
    small = size.get["entries"] <= max_broadcast_edges
    return (F.broadcast(staged) if small else staged), Grid(band_height, cell_width)


# ---------------------------------------------------------------- predicates

def _crosses_ray(e: Column, x: Column, y: Column) -> Column:
    """Does the ray from (x, y) toward +x cross edge e?  Sign test, no division."""
    straddle = (e["y1"] > y) != (e["y2"] > y)
    cross = (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])
    return straddle & ((cross > 0) == (e["y2"] > e["y1"]))


def on_segment(e: Column, x: Column, y: Column) -> Column:
    """Is (x, y) exactly on edge e (endpoints included)?"""
    cross = (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])
    return ((cross == 0)
            & (x >= F.least(e["x1"], e["x2"])) & (x <= F.greatest(e["x1"], e["x2"]))
            & (y >= F.least(e["y1"], e["y2"])) & (y <= F.greatest(e["y1"], e["y2"])))


def odd_crossings(edges: Column, x: Column, y: Column) -> Column:
    return (F.size(F.filter(edges, lambda e: _crosses_ray(e, x, y))) % 2) == 1


ON_EDGE = -(1 << 30)


def crossing_state(edges: Column, x: Column, y: Column) -> Column:
    """One pass over index edges: the ray-crossing count, or a negative value if (x, y) is on an edge.

    An edge whose latitude range misses y can neither hold the point nor cross
    its ray, so it costs two comparisons; the others need one cross product.
    A crossing needs y strictly between the ends' latitudes, counted with the
    upper end excluded: (y1 > y) != (y2 > y).
    """
    def step(acc: Column, e: Column) -> Column:
        cross = e["dx"] * (y - e["y1"]) - e["dy"] * (x - e["x1"])
        on = (cross == 0) & (x >= e["xlo"]) & (x <= e["xhi"])
        crosses = ((e["y1"] > y) != (e["y2"] > y)) & ((cross > 0) == (e["dy"] > 0))
        return (F.when((y < e["ylo"]) | (y > e["yhi"]), acc)
                .when(on, F.lit(ON_EDGE))
                .when(crosses & (acc >= 0), acc + 1)
                .otherwise(acc))
    return F.aggregate(edges, F.lit(0), step)


def strictly_inside(z: Column, x: Column, y: Column) -> Column:
    """Is (x, y) in the interior of band entry z (even-odd rule, boundary excluded)?"""
    in_box = (x > z["bminx"]) & (x < z["bmaxx"]) & (y > z["miny"]) & (y < z["maxy"])
    state = crossing_state(z["edges"], x, y)
    return F.when(z["whole"], F.lit(True)).otherwise(in_box & (state > 0) & (state % 2 == 1))


def meets(z: Column, x: Column, y: Column) -> Column:
    """Does (x, y) lie inside band entry z or on its boundary?"""
    in_box = (x >= z["bminx"]) & (x <= z["bmaxx"]) & (y >= z["miny"]) & (y <= z["maxy"])
    state = crossing_state(z["edges"], x, y)
    return F.when(z["whole"], F.lit(True)).otherwise(in_box & ((state < 0) | (state % 2 == 1)))


def segment_distance(e: Column, x: Column, y: Column) -> Column:
    """Planar distance from (x, y) to edge e."""
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
    length2 = dx * dx + dy * dy
    t = F.when(length2 == 0, F.lit(0.0)).otherwise(
        ((x - e["x1"]) * dx + (y - e["y1"]) * dy) / length2)
    t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    return F.hypot(x - (e["x1"] + t * dx), y - (e["y1"] + t * dy))


# ---------------------------------------------------------------- lookups

def _join_band(df: DataFrame, index: DataFrame, grid: Grid, lon: str, lat: str, tag: str) -> DataFrame:
    """Attach each row's index entry (many-to-one on band and cell; rows without one keep nulls)."""
    keys = [f"_band_{tag}", f"_cell_{tag}"]
    keyed = index.select(F.col("band").alias(keys[0]), F.col("cell").alias(keys[1]),
                         F.col("zones").alias(f"_zones_{tag}"))
    located = df.withColumn(keys[0], band_of(F.col(lat), grid.band_height)).withColumn(
        keys[1], cell_of(F.col(lon), grid.cell_width))
    return located.join(keyed, keys, "left").drop(*keys)


def tag_first_zone(df: DataFrame, index: DataFrame, grid: Grid, lon: str, lat: str,
                   zone_col: str, borough_col: str | None = None) -> DataFrame:
    """Add the first zone in priority order strictly containing (lon, lat), and its borough code.

    The zone is null, and the borough code 6, when no zone contains the point
    or a coordinate is null.  Row count and order of columns are kept.

    The lookup result leaves through a one-row ``inline`` generator: the
    optimizer does not copy generated columns into later filters and
    projections, so each point is tested once however often its zone is used.
    """
    tag = zone_col
    joined = _join_band(df, index, grid, lon, lat, tag)
    x, y = F.col(lon), F.col(lat)
    hits = F.filter(F.col(f"_zones_{tag}"), lambda z: strictly_inside(z, x, y))
    first = F.try_element_at(hits, F.lit(1))
    hit = f"_hit_{tag}"
    out = joined.select(*df.columns, F.inline(F.array(F.struct(first.alias(hit)))))
    cols = [F.col(hit)["zone_id"].alias(zone_col)]
    if borough_col:
        cols.append(F.coalesce(F.col(hit)["borough_num"], F.lit(UNKNOWN_BOROUGH)).cast("int").alias(borough_col))
    return out.select(*df.columns, *cols)


def containing_zones(df: DataFrame, index: DataFrame, grid: Grid, lon: str, lat: str,
                     zone_col: str = "zone_id") -> DataFrame:
    """One row per (input row, zone strictly containing its point); overlaps give several."""
    tag = zone_col
    joined = _join_band(df.where(F.col(lon).isNotNull() & F.col(lat).isNotNull()),
                        index, grid, lon, lat, tag)
    x, y = F.col(lon), F.col(lat)
    hits = F.filter(F.col(f"_zones_{tag}"), lambda z: strictly_inside(z, x, y))
    return (joined.withColumn(zone_col, F.explode(F.transform(hits, lambda z: z["zone_id"])))
                  .drop(f"_zones_{tag}"))


def outside_all_zones(df: DataFrame, index: DataFrame, grid: Grid, lon: str, lat: str) -> DataFrame:
    """Rows whose non-null point meets no zone, neither inside nor on a boundary."""
    tag = "outside"
    joined = _join_band(df.where(F.col(lon).isNotNull() & F.col(lat).isNotNull()),
                        index, grid, lon, lat, tag)
    x, y = F.col(lon), F.col(lat)
    touched = F.coalesce(F.exists(F.col(f"_zones_{tag}"), lambda z: meets(z, x, y)), F.lit(False))
    return joined.where(~touched).drop(f"_zones_{tag}")


def zone_distances(points: DataFrame, zone: DataFrame, lon: str, lat: str, radius: float,
                   band_height: float | None = None,
                   max_broadcast_edges: int = MAX_BROADCAST_EDGES) -> DataFrame:
    """(point, zone_id, distance) for zones within ``radius`` of each point.

    Distance is 0 inside or on the boundary, else the distance to the nearest
    edge.  Edges are banded with the radius as padding, so every edge within
    reach of a point sits in the point's band.  Bands are at least as high as the
    radius, which keeps the copies of a short edge to three or four.
    """
    band_height = band_height or max(BAND_HEIGHT, radius)
    index, grid = prepare_index(zone, band_height, pad=radius, max_broadcast_edges=max_broadcast_edges)
    tag = "dist"
    joined = _join_band(points, index, grid, lon, lat, tag)
    x, y = F.col(lon), F.col(lat)
    near = F.filter(F.col(f"_zones_{tag}"), lambda z: (x >= z["bminx"] - radius) & (x <= z["bmaxx"] + radius)
                    & (y >= z["miny"] - radius) & (y <= z["maxy"] + radius))
    measured = F.transform(near, lambda z: F.struct(
        z["zone_id"].alias("zone_id"),
        F.when(meets(z, x, y), F.lit(0.0)).otherwise(F.array_min(F.transform(
            F.filter(z["edges"], lambda e: (e["xlo"] <= x + radius) & (e["xhi"] >= x - radius)
                     & (e["ylo"] <= y + radius) & (e["yhi"] >= y - radius)),
            lambda e: segment_distance(e, x, y)))).alias("distance")))
    within = F.filter(measured, lambda m: m["distance"] <= radius)
    return (joined.select(lon, lat, F.explode(within).alias("m"))
                  .select(lon, lat, F.col("m")["zone_id"].alias("zone_id"),
                          F.col("m")["distance"].alias("distance")))
