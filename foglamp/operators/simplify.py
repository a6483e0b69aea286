"""Simplify area polygons together, so that neighbours keep their common border.

Vertices are left out in rounds. A vertex may go when, in every ring that has it, the edge that replaces it passes close
to all that it replaces, and when the triangle between the old border and the new edge holds no other vertex: then
nothing can cross. Of neighbours in a ring only one goes in a round, so a round's decisions don't depend on each other,
and a ring of four loses one vertex at most. The rounds end when no vertex may go any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foglamp.functions import geo
from foglamp.sources.publish import written

TOLERANCE_M = 1000.0
CELL_DEG = 0.1
RING = ["area_id", "part", "ring"]


def _point(p: Column) -> Column:
    return F.struct(p["lon"].alias("lon"), p["lat"].alias("lat"))


def _side(a: Column, b: Column, p: Column) -> Column:
    """Positive left of the line from a to b, negative right of it, 0 on it."""
    return (b["lon"] - a["lon"]) * (p["lat"] - a["lat"]) - (b["lat"] - a["lat"]) * (p["lon"] - a["lon"])


def _rings(areas: DataFrame) -> DataFrame:
    """One row per ring: its vertices without the closing one and without repeats in a row.

    Each vertex knows whether three or more areas meet there (fixed) and what has been left out behind it (gap).
    """
    parts = areas.select("area_id", F.posexplode("boundary").alias("part", "rings"))
    vertices = parts.select("area_id", "part", F.posexplode("rings").alias("ring", "v")).select(*RING, F.posexplode(F.filter(
        "v", lambda p, i: (i == 0) | (p != F.get("v", i - 1)))).alias("pos", "p"), F.get("v", F.lit(0)).alias("start"))
    open_ = vertices.where("pos = 0 or p != start").select(*RING, "pos", "p")
    meeting = open_.groupBy("p").agg((F.count_distinct("area_id") > 2).alias("fixed"))
    none = F.array().cast("array<struct<lon:double,lat:double>>")
    return open_.join(meeting, "p").groupBy(*RING).agg(F.array_sort(F.collect_list(F.struct(
        "pos", F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat"), "fixed", none.alias("gap")))).alias("vs"))


def _corners(rings: DataFrame) -> DataFrame:
    """One row per ring and vertex p, with its neighbours a and b, all that an edge from a to b would replace, and who is near."""
    n = F.size("vs")
    at = lambda i: F.get("vs", F.pmod(i, n))
    corner = lambda p, i: F.struct(
        p.alias("v"), _point(p).alias("p"), _point(at(i - 1)).alias("a"), _point(at(i + 1)).alias("b"),
        F.concat(at(i - 1)["gap"], F.array(_point(p)), p["gap"]).alias("replaced"),
        F.array(_point(at(i - 1)), _point(at(i + 1)), _point(at(i + F.when(n == 4, 2).otherwise(1)))).alias("near"))
    return rings.select(*RING, n.alias("n"), F.explode(F.transform("vs", corner)).alias("c")).select(*RING, "n", "c.*")


def _close_enough(corners: DataFrame, tolerance_m: float) -> DataFrame:
    """(p, off): vertices that every ring can spare, and how far the new edges pass from what they replace."""
    a, b = F.col("a"), F.col("b")
    may = (F.col("n") > 3) & ~F.col("v.fixed") & (a != b)
    edge = geo.edge_struct(a["lon"], a["lat"], b["lon"], b["lat"], F.lit(0))
    vectors = F.transform("replaced", lambda q: F.struct(*[c.alias(n) for c, n in zip(geo.unit_vector(q["lon"], q["lat"]), "xyz")]))
    points = corners.select("p", may.alias("may"), edge.alias("edge"), F.explode(vectors).alias("q"))
    off = geo.arc_distance_m(F.col("edge"), (F.col("q.x"), F.col("q.y"), F.col("q.z")))
    return points.select("p", "may", off.alias("off")).groupBy("p").agg(
        F.max("off").alias("off"), F.bool_and("may").alias("may")).where(F.col("may") & (F.col("off") <= tolerance_m)).drop("may")


def _in_the_way(corners: DataFrame, spare: DataFrame) -> DataFrame:
    """(p): vertices whose triangle with their neighbours holds another vertex, or whose ring would touch itself."""
    cell = lambda value: F.floor(value / CELL_DEG)
    span = lambda axis: F.explode(F.sequence(*[cell(pick(*[F.col(c)[axis] for c in "apb"])) for pick in (F.least, F.greatest)]))
    triangles = corners.join(spare, "p").select(*RING, "a", "p", "b", span("lon").alias("x")).select("*", span("lat").alias("y"))
    points = corners.select(*[F.col(c).alias(f"q_{c}") for c in RING], F.col("p").alias("q"), cell(F.col("p.lon")).alias("x"), cell(F.col("p.lat")).alias("y"))
    a, p, b, q = map(F.col, "apbq")
    turn = F.signum(_side(a, p, b))
    sides = [turn * _side(*line, q) for line in ((a, p), (p, b), (b, a))]
    same_ring = F.lit(True)
    for c in RING:
        same_ring &= F.col(c) == F.col(f"q_{c}")
    between = (F.least(a["lon"], b["lon"]) <= q["lon"]) & (q["lon"] <= F.greatest(a["lon"], b["lon"])) & (
        F.least(a["lat"], b["lat"]) <= q["lat"]) & (q["lat"] <= F.greatest(a["lat"], b["lat"]))
    inside = (turn != 0) & (sides[0] >= 0) & (sides[1] >= 0) & (sides[2] > 0)
    return triangles.join(points, ["x", "y"]).where((q != a) & (q != p) & (q != b) & (
        inside | (same_ring & between & (_side(a, b, q) == 0)))).select("p").distinct()


def _first_of_neighbours(corners: DataFrame, free: DataFrame) -> DataFrame:
    """(p): the vertices that go before every other free vertex next to them in any of their rings."""
    rivals = corners.select("p", F.explode("near").alias("rival")).where("p != rival").join(free, "p").join(
        free.select(F.col("p").alias("rival"), F.col("turn").alias("theirs")), "rival")
    return free.join(rivals.where("theirs < turn").select("p"), "p", "left_anti").select("p")


def _without(corners: DataFrame, gone: DataFrame) -> DataFrame:
    """The rings without the vertices that go; each is noted in the gap behind the vertex before it."""
    marked = corners.select(*RING, "p", "v").join(gone.withColumn("gone", F.lit(True)), "p", "left").groupBy(*RING).agg(F.array_sort(
        F.collect_list(F.struct("v.*", F.coalesce("gone", F.lit(False)).alias("gone")))).alias("vs"))
    after = lambda i: F.get("vs", F.pmod(i + 1, F.size("vs")))
    noted = F.transform("vs", lambda v, i: F.struct(v["gone"].alias("gone"), F.struct(
        v["pos"].alias("pos"), v["lon"].alias("lon"), v["lat"].alias("lat"), v["fixed"].alias("fixed"),
        F.when(after(i)["gone"], F.concat(v["gap"], F.array(_point(after(i))), after(i)["gap"])).otherwise(v["gap"]).alias("gap")).alias("v")))
    return marked.select(*RING, F.transform(F.filter(noted, lambda x: ~x["gone"]), lambda x: x["v"]).alias("vs"))


def simplified_areas(areas: DataFrame, tolerance_m: float = TOLERANCE_M) -> DataFrame:
    """Areas (area_id, boundary) with fewer vertices, and the number of vertices before and after.

    Vertices are left out, never moved or added. A vertex goes from all rings that have it or stays in all; where three or
    more areas meet it stays. What goes lies within ``tolerance_m`` of the edge that replaces it. Every ring stays, in its
    place, with at least three vertices. A null or empty boundary stays as it is. Each area_id may occur once.
    """
    areas = areas.select("area_id", "boundary")
    rings = written(_rings(areas))
    while True:
        corners = _corners(rings)
        spare = written(_close_enough(corners, tolerance_m))
        # Small changes first, and by chance among similar ones, so that many vertices of a long border go at once.
        order = F.struct(F.floor(F.log2(F.col("off") + 1)), F.xxhash64("p"), F.col("p"))
        free = written(spare.join(_in_the_way(corners, spare), "p", "left_anti").select("p", order.alias("turn")))
        if free.isEmpty():
            break
        rings = written(_without(corners, _first_of_neighbours(corners, free)))
    closed = F.transform(F.concat("vs", F.slice("vs", 1, 1)), _point)
    in_order = lambda key, value: F.transform(F.array_sort(F.collect_list(F.struct(key, value))), lambda x: x[value])
    kept = rings.select(*RING, closed.alias("line")).groupBy("area_id", "part").agg(in_order("ring", "line").alias("lines")).groupBy(
        "area_id").agg(in_order("part", "lines").alias("simple"))
    count = lambda shape: F.coalesce(F.aggregate(F.flatten(shape), F.lit(0), lambda n, ring: n + F.size(ring)), F.lit(0))
    return areas.join(kept, "area_id", "left").withColumn("simple", F.coalesce("simple", "boundary")).select(
        "area_id", F.col("simple").alias("boundary"), count("boundary").alias("vertices_before"), count("simple").alias("vertices_after"))
