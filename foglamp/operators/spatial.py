"""Spatial operators over area polygons.

Polygons are ``array<array<array<struct<lon,lat>>>>`` (parts, rings with the
outer ring first, vertices). The point-in-polygon join never compares every
point with every polygon:

1. Polygon edges are cut into latitude strips; per (area, strip) the edges and
   their longitude range are kept, and the range is spread over grid cells.
2. Points are reduced to distinct locations, matched to candidate areas by an
   equi-join on their grid cell, filtered by the strip's longitude range, and
   tested exactly against only the edges of their strip.
3. The located distinct points are joined back to the records.

Both index tables are sized by the boundary data, not by the number of points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foglamp import rules
from foglamp.functions import geo

STRIP_DEG = 0.05
CELL_DEG = 0.05


def boundary_edges(areas: DataFrame, id_col: str = "area_id", geom_col: str = "boundary") -> DataFrame:
    """One row per polygon edge: id, part, ring, x1, y1, x2, y2."""
    parts = areas.select(F.col(id_col).alias("area_id"), F.posexplode(geom_col).alias("part", "rings"))
    rings = parts.select("area_id", "part", F.posexplode("rings").alias("ring", "vertices"))
    edges = rings.select(
        "area_id", "part", "ring",
        F.explode(F.arrays_zip(
            F.slice("vertices", 1, F.greatest(F.size("vertices") - 1, F.lit(0))).alias("a"),
            F.slice("vertices", 2, F.greatest(F.size("vertices") - 1, F.lit(0))).alias("b"),
        )).alias("e"),
    )
    return edges.select(
        "area_id", "part", "ring",
        F.col("e.a.lon").alias("x1"), F.col("e.a.lat").alias("y1"),
        F.col("e.b.lon").alias("x2"), F.col("e.b.lat").alias("y2"),
    )


def _edge_col() -> Column:
    return geo.edge_struct(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"), F.col("part"))


def _plain_edge_col() -> Column:
    """The five fields the containment test reads; keeps the broadcast index small."""
    return F.struct("part", "x1", "y1", "x2", "y2")


def area_edge_arrays(areas: DataFrame, id_col: str = "area_id", geom_col: str = "boundary") -> DataFrame:
    """One row per area with all its edges as an array sorted by part."""
    edges = boundary_edges(areas, id_col, geom_col)
    return edges.groupBy("area_id").agg(F.array_sort(F.collect_list(_edge_col())).alias("edges"))


def polygon_index(areas: DataFrame, id_col: str = "area_id", geom_col: str = "boundary",
                  strip_deg: float = STRIP_DEG, cell_deg: float = CELL_DEG) -> tuple[DataFrame, DataFrame]:
    """Build the (cells, strips) index of the point-in-polygon join.

    strips: (area_id, strip, xmin, xmax, edges) - every edge whose latitude
    span touches the strip; cells: (cell_x, strip, area_id) for the cells that
    the strip's longitude range covers.
    """
    edges = boundary_edges(areas, id_col, geom_col)
    lo = F.floor(F.least("y1", "y2") / F.lit(strip_deg))
    hi = F.floor(F.greatest("y1", "y2") / F.lit(strip_deg))
    by_strip = edges.withColumn("strip", F.explode(F.sequence(lo, hi)))
    strips = by_strip.groupBy("area_id", "strip").agg(
        F.min(F.least("x1", "x2")).alias("xmin"),
        F.max(F.greatest("x1", "x2")).alias("xmax"),
        F.array_sort(F.collect_list(_plain_edge_col())).alias("edges"),
    )
    cells = strips.select(
        "area_id", "strip",
        F.explode(F.sequence(F.floor(F.col("xmin") / F.lit(cell_deg)),
                             F.floor(F.col("xmax") / F.lit(cell_deg)))).alias("cell_x"),
    )
    return cells, strips


def locate_points(points: DataFrame, cells: DataFrame, strips: DataFrame,
                  lon: str = "longitude", lat: str = "latitude",
                  strip_deg: float = STRIP_DEG, cell_deg: float = CELL_DEG) -> DataFrame:
    """Pair each point with every area that contains or touches it.

    ``points`` should hold distinct locations; rows with a NULL coordinate
    give no pair. Returns the point columns plus ``area_id``.
    """
    p = points.where(F.col(lon).isNotNull() & F.col(lat).isNotNull()).select(
        "*",
        F.floor(F.col(lon) / F.lit(cell_deg)).alias("_cell_x"),
        F.floor(F.col(lat) / F.lit(strip_deg)).alias("_strip"),
    )
    c = cells.select(F.col("cell_x").alias("_cell_x"), F.col("strip").alias("_strip"), "area_id")
    cand = p.join(c, ["_cell_x", "_strip"])
    s = strips.select("area_id", F.col("strip").alias("_strip"), "xmin", "xmax", "edges")
    tested = cand.join(s, ["area_id", "_strip"])
    inside = tested.where(
        (F.col(lon) >= F.col("xmin")) & (F.col(lon) <= F.col("xmax"))
        & geo.contains(F.col("edges"), F.col(lon), F.col(lat))
    )
    return inside.drop("_cell_x", "_strip", "xmin", "xmax", "edges")


def point_in_area(df: DataFrame, areas: DataFrame, lon: str = "longitude", lat: str = "latitude",
                  id_col: str = "area_id", geom_col: str = "boundary",
                  strip_deg: float = STRIP_DEG, cell_deg: float = CELL_DEG,
                  how: str = "inner", index: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Spatial join: each row of ``df`` with every area containing or touching its point.

    Only the distinct locations are tested; the located locations are joined
    back to ``df``, where adaptive execution splits hot locations. A point on a
    shared border gives one row per touching area. ``how='left'`` keeps rows
    that lie in no area, with a NULL ``area_id``. ``index`` may pass a
    prebuilt ``polygon_index`` of ``areas`` with the same strip and cell sizes.
    """
    cells, strips = index or polygon_index(areas, id_col, geom_col, strip_deg, cell_deg)
    distinct_points = df.select(lon, lat).where(F.col(lon).isNotNull() & F.col(lat).isNotNull()).distinct()
    located = locate_points(distinct_points, cells, strips, lon, lat, strip_deg, cell_deg)
    return df.join(located, [lon, lat], how=how)


def area_point_distances(areas: DataFrame, points: DataFrame, lon: str = "longitude", lat: str = "latitude",
                         id_col: str = "area_id", geom_col: str = "boundary",
                         radius: float = rules.EARTH_RADIUS_M) -> DataFrame:
    """Distance in metres from every point to every area: 0 inside or on it.

    The output is the full area x point product, which suits point sets such as
    weather stations.
    """
    edges = area_edge_arrays(areas, id_col, geom_col)
    vec = geo.unit_vector(F.col(lon), F.col(lat))
    pts = points.select("*", vec[0].alias("_ux"), vec[1].alias("_uy"), vec[2].alias("_uz"))
    pairs = edges.crossJoin(pts)
    p = (F.col("_ux"), F.col("_uy"), F.col("_uz"))
    return pairs.select(
        "area_id", *points.columns,
        geo.polygon_distance_m(F.col("edges"), F.col(lon), F.col(lat), p, radius).alias("distance_m"),
    )


def area_km2(areas: DataFrame, id_col: str = "area_id", geom_col: str = "boundary",
             radius: float = rules.EARTH_RADIUS_M) -> DataFrame:
    """Surface of each polygon in km^2: parts summed, holes subtracted, any orientation."""
    parts = areas.select(F.col(id_col).alias("area_id"), F.posexplode(geom_col).alias("part", "rings"))
    rings = parts.select("area_id", "part", F.posexplode("rings").alias("ring", "vertices"))
    signed = rings.select(
        "area_id",
        (F.when(F.col("ring") == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
         * geo.ring_solid_angle(F.col("vertices"))).alias("sr"),
    )
    ids = areas.select(F.col(id_col).alias("area_id"))
    sums = signed.groupBy("area_id").agg(F.sum("sr").alias("sr"))
    return ids.join(sums, "area_id", "left").select(
        "area_id", (F.coalesce(F.col("sr"), F.lit(0.0)) * F.lit(radius * radius / 1e6)).alias("area_km2"))


def attach_geometry(df: DataFrame, areas: DataFrame, id_col: str = "area_id", geom_col: str = "boundary") -> DataFrame:
    """Join each row's area polygon back after aggregating."""
    return df.join(areas.select(F.col(id_col).alias("area_id"), geom_col), "area_id", how="left")
