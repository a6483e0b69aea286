"""What lay near a flood: shares of areas within its radius, and their incidents of the month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foglamp import rules
from foglamp.functions import geo
from foglamp.operators import spatial

RADIUS_M = 10_000.0


def _around(lon: Column, lat: Column, lon0: Column, lat0: Column) -> tuple[Column, Column]:
    """A point on a map that keeps all surfaces and shows circles around (lon0, lat0) as circles, in metres."""
    turn, phi, phi0 = F.radians(lon - lon0), F.radians(lat), F.radians(lat0)
    scale = rules.EARTH_RADIUS_M * F.sqrt(2 / (1 + F.sin(phi0) * F.sin(phi) + F.cos(phi0) * F.cos(phi) * F.cos(turn)))
    return scale * F.cos(phi) * F.sin(turn), scale * (F.cos(phi0) * F.sin(phi) - F.sin(phi0) * F.cos(phi) * F.cos(turn))


def swept_in_circle(a: tuple[Column, Column], b: tuple[Column, Column], radius: Column) -> Column:
    """Surface inside a circle around the origin that the line from the origin sweeps on its way from a to b.

    It is a triangle where the way runs inside the circle and a sector where it runs outside. Summed around a polygon,
    this is the surface that polygon and circle share, with the sign of the polygon's direction.
    """
    cross = lambda p, q: p[0] * q[1] - p[1] * q[0]
    dot = lambda p, q: p[0] * q[0] + p[1] * q[1]
    sector = lambda p, q: radius * radius / 2 * F.atan2(cross(p, q), dot(p, q))
    way = (b[0] - a[0], b[1] - a[1])
    length, half = dot(way, way), dot(a, way)
    root = F.sqrt(F.greatest(half * half - length * (dot(a, a) - radius * radius), F.lit(0.0)))
    enter, leave = (F.greatest(F.lit(0.0), F.least(F.lit(1.0), t / length)) for t in (-half - root, -half + root))
    at = lambda t: (a[0] + t * way[0], a[1] + t * way[1])
    crosses = (half * half > length * (dot(a, a) - radius * radius)) & (enter < leave)
    inside = sector(a, at(enter)) + cross(at(enter), at(leave)) / 2 + sector(at(leave), b)
    return F.when(length == 0, 0.0).when(crosses, inside).otherwise(sector(a, b))


def zone_shares(near: DataFrame, areas: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """Adds zone_share to pairs of an event (event_id, longitude, latitude) and an area: the part of its surface in the radius."""
    centre = F.col("longitude"), F.col("latitude")
    edges = near.select("event_id", "area_id", *centre).join(spatial.boundary_edges(areas), "area_id")
    a, b = (_around(F.col(f"x{k}"), F.col(f"y{k}"), *centre) for k in (1, 2))
    placed = edges.select("event_id", "area_id", "part", "ring", *[c.alias(n) for c, n in zip((*a, *b), ("ax", "ay", "bx", "by"))])
    circle = F.lit(2.0) * rules.EARTH_RADIUS_M * F.sin(F.lit(radius_m / rules.EARTH_RADIUS_M / 2))
    rings = placed.groupBy("event_id", "area_id", "part", "ring").agg(F.abs(F.sum(
        swept_in_circle((F.col("ax"), F.col("ay")), (F.col("bx"), F.col("by")), circle))).alias("m2"))
    covered = rings.groupBy("event_id", "area_id").agg(F.sum(F.when(F.col("ring") == 0, F.col("m2")).otherwise(-F.col("m2"))).alias("m2"))
    share = F.try_divide(F.col("m2") / 1e6, F.col("area_km2"))
    return near.join(covered, ["event_id", "area_id"]).join(spatial.area_km2(areas), "area_id").select(
        *near.columns, F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)).alias("zone_share"))


def flood_area_exposure(events: DataFrame, areas: DataFrame, incidents: DataFrame, located_points: DataFrame,
                        radius_m: float = RADIUS_M) -> DataFrame:
    """One row per flood and area closer than the radius: the share of the area in it, and the area's incidents of the month.

    Incidents are counted by point before they meet the areas. Events are few, as they are declared by hand.
    """
    near = spatial.area_point_distances(areas.select("area_id", "boundary"), events).where(F.col("distance_m") < radius_m)
    shares = zone_shares(near, areas, radius_m)
    month = events.select("event_id", "year", "month", F.col("longitude").alias("_lon"), F.col("latitude").alias("_lat"))
    inside = geo.great_circle_m(F.col("longitude"), F.col("latitude"), F.col("_lon"), F.col("_lat")) <= radius_m
    points = incidents.join(month, ["year", "month"]).groupBy("event_id", "longitude", "latitude", "_lon", "_lat").agg(F.count("*").alias("n"))
    counts = points.join(located_points, ["longitude", "latitude"]).groupBy("event_id", "area_id").agg(
        F.sum("n").alias("incidents"), F.sum(F.when(inside, F.col("n")).otherwise(0)).alias("zone_incidents"))
    return shares.join(counts, ["event_id", "area_id"], "left").fillna(0, ["incidents", "zone_incidents"]).select(
        "event_id", "location", "date_id", "area_id", "zone_share", "incidents", "zone_incidents")
