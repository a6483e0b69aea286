"""Spherical geometry as Spark column expressions.

Points are (longitude, latitude) in WGS84 degrees. Containment treats polygon
edges as straight lines in longitude/latitude; distances and areas use great
circle arcs on a sphere of radius ``rules.EARTH_RADIUS_M``.

Polygon edges are carried as arrays of structs (see ``edge_struct``) so that
the per-point tests run as higher-order functions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from foglamp import rules


def unit_vector(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """3-D unit vector of a point given in degrees."""
    lo, la = F.radians(lon), F.radians(lat)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def _dot(a, b):
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def _cross(a, b):
    return (a[1] * b[2] - a[2] * b[1], a[2] * b[0] - a[0] * b[2], a[0] * b[1] - a[1] * b[0])


def _norm(a):
    return F.sqrt(_dot(a, a))


def _angle(a, b) -> Column:
    """Angle in radians between two unit vectors, stable for small angles."""
    return F.atan2(_norm(_cross(a, b)), _dot(a, b))


def great_circle_m(lon1, lat1, lon2, lat2, radius: float = rules.EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points."""
    return _angle(unit_vector(lon1, lat1), unit_vector(lon2, lat2)) * F.lit(radius)


def edge_struct(x1: Column, y1: Column, x2: Column, y2: Column, part: Column) -> Column:
    """One polygon edge with the values the point tests need precomputed.

    Holds the end points in degrees for containment and their unit vectors
    plus the unit normal of the great circle through them for distances.
    """
    a = unit_vector(x1, y1)
    b = unit_vector(x2, y2)
    n = _cross(a, b)
    nn = _norm(n)
    return F.struct(
        part.alias("part"),
        x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"),
        a[0].alias("ax"), a[1].alias("ay"), a[2].alias("az"),
        b[0].alias("bx"), b[1].alias("by"), b[2].alias("bz"),
        F.when(nn > 1e-15, n[0] / nn).alias("nx"),
        F.when(nn > 1e-15, n[1] / nn).alias("ny"),
        F.when(nn > 1e-15, n[2] / nn).alias("nz"),
    )


def _on_segment(e, px, py) -> Column:
    """Point lies on the straight lon/lat segment of edge ``e`` (edges included)."""
    cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
    return (
        (cross == 0)
        & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
        & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"]))
    )


def _crosses(e, px, py) -> Column:
    """The eastward ray from the point crosses edge ``e`` (half-open rule)."""
    straddles = (e["y1"] > py) != (e["y2"] > py)
    x_at = (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
    return straddles & (px < x_at)


def contains(edges: Column, px: Column, py: Column) -> Column:
    """True when the point lies inside or on the polygon described by ``edges``.

    ``edges`` is an array of ``edge_struct`` values. Inside a part means an
    odd number of eastward ray crossings over all rings of that part (outer
    ring and holes); a point on any edge counts as inside. The array may be
    any subset holding every edge that spans the point's latitude, which lets
    callers pass one latitude strip of a polygon.
    """
    on_edge = F.exists(edges, lambda e: _on_segment(e, px, py))
    crossed = F.transform(F.filter(edges, lambda e: _crosses(e, px, py)), lambda e: e["part"])
    odd_part = F.exists(F.array_distinct(crossed),
                        lambda part: F.size(F.filter(crossed, lambda x: x == part)) % 2 == 1)
    return on_edge | odd_part


def _arc_distance(e, p) -> Column:
    """Angle in radians from unit vector ``p`` to the great-circle arc of edge ``e``."""
    a = (e["ax"], e["ay"], e["az"])
    b = (e["bx"], e["by"], e["bz"])
    n = (e["nx"], e["ny"], e["nz"])
    ends = F.least(_angle(p, a), _angle(p, b))
    # The foot of the perpendicular lies on the arc when it is on the A->B side of A
    # and on the B->A side of B.
    within = (_dot(_cross(a, p), n) >= 0) & (_dot(_cross(p, b), n) >= 0)
    across = F.abs(F.asin(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), _dot(p, n)))))
    return F.when(n[0].isNotNull() & within, F.least(across, ends)).otherwise(ends)


def arc_distance_m(edge: Column, p: tuple[Column, Column, Column], radius: float = rules.EARTH_RADIUS_M) -> Column:
    """Least great-circle distance in metres from unit vector ``p`` to one edge (see ``edge_struct``)."""
    return _arc_distance(edge, p) * F.lit(radius)


def distance_to_edges_m(edges: Column, p: tuple[Column, Column, Column],
                        radius: float = rules.EARTH_RADIUS_M) -> Column:
    """Least great-circle distance in metres from unit vector ``p`` to any edge arc.

    Pass ``p`` as plain columns (see ``unit_vector``) computed before the
    call, so the trigonometry runs once per point rather than once per edge.
    """
    return F.array_min(F.transform(edges, lambda e: _arc_distance(e, p))) * F.lit(radius)


def polygon_distance_m(edges: Column, px: Column, py: Column, p: tuple[Column, Column, Column],
                       radius: float = rules.EARTH_RADIUS_M) -> Column:
    """Metres from the point to the polygon: 0 inside or on it, else to the nearest edge.

    ``px``, ``py`` are the point in degrees and ``p`` its unit vector columns.
    """
    return F.when(contains(edges, px, py), F.lit(0.0)).otherwise(distance_to_edges_m(edges, p, radius))


def ring_solid_angle(ring: Column) -> Column:
    """Unsigned solid angle (steradians) enclosed by a closed ring of great-circle arcs.

    Sums the signed angles of the triangles fanned out from the first vertex
    (Van Oosterom and Strackee), so the ring's orientation does not matter.
    """
    v0 = unit_vector(ring[0]["lon"], ring[0]["lat"])

    def tri(i):
        b = unit_vector(F.element_at(ring, i)["lon"], F.element_at(ring, i)["lat"])
        c = unit_vector(F.element_at(ring, i + 1)["lon"], F.element_at(ring, i + 1)["lat"])
        num = _dot(v0, _cross(b, c))
        den = F.lit(1.0) + _dot(v0, b) + _dot(b, c) + _dot(c, v0)
        return F.atan2(num, den) * 2

    # 1-based positions 2..n-2 pair each vertex with the next; the closing vertex repeats v0.
    idx = F.sequence(F.lit(2), F.size(ring) - 2)
    total = F.when(F.size(ring) >= 4, F.aggregate(F.transform(idx, tri), F.lit(0.0), lambda a, x: a + x))
    return F.abs(F.coalesce(total, F.lit(0.0)))
