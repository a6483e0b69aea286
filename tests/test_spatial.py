"""Spatial rules on hand-made areas: holes, shared edges, enclaves, distances, areas."""

import pytest
from pyspark.sql import types as T

from foglamp import schemas
from foglamp.operators import spatial
from foglamp.plans import star

AREAS = T.StructType([T.StructField("area_id", T.IntegerType()), T.StructField("boundary", schemas.POLYGON)])


def square(x0, y0, x1, y1, reverse=False):
    ring = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    if reverse:
        ring = ring[::-1]
    return [{"lon": float(x), "lat": float(y)} for x, y in ring]


@pytest.fixture(scope="module")
def areas(spark):
    a = [[square(0, 0, 2, 2), square(0.5, 0.5, 1, 1, reverse=True)]]
    b = [[square(2, 0, 4, 2)]]
    enclave = [[square(0.5, 0.5, 1, 1)]]
    two_parts = [[square(10, 10, 11, 11)], [square(12, 10, 13, 11)]]
    return spark.createDataFrame([(1, a), (2, b), (3, enclave), (4, two_parts)], AREAS)


POINTS = [(1, 1.5, 1.5), (2, 0.75, 0.75), (3, 2.0, 1.0), (4, 5.0, 5.0), (5, None, None), (6, 0.5, 0.75),
          (7, 2.0, 2.0), (8, 12.5, 10.5), (9, 11.5, 10.5)]
EXPECTED = {(1, 1), (2, 3), (3, 1), (3, 2), (6, 1), (6, 3), (7, 1), (7, 2), (8, 4)}


@pytest.mark.parametrize("cell", [0.05, 0.3, 1.0, 7.0])
def test_point_in_area_independent_of_cell_size(spark, areas, cell):
    pts = spark.createDataFrame(POINTS, "k int, longitude double, latitude double")
    got = {(r["k"], r["area_id"]) for r in spatial.point_in_area(pts, areas, strip_deg=cell, cell_deg=cell).collect()}
    assert got == EXPECTED


def test_station_distances_and_assignment(spark, areas):
    st = spark.createDataFrame([("s1", 1.5, 1.5), ("s2", 0.2, 0.2)], "station string, longitude double, latitude double")
    d = spatial.area_point_distances(areas.where("area_id <= 2"), st)
    dist = {(r["area_id"], r["station"]): r["distance_m"] for r in d.collect()}
    assert dist[(1, "s1")] == 0.0 and dist[(1, "s2")] == 0.0
    assert dist[(2, "s1")] == pytest.approx(55578.5, rel=1e-4)
    assigned = {(r["area_id"], r["station"]) for r in star.station_area_assignment(d).collect()}
    assert assigned == {(1, "s1"), (1, "s2"), (2, "s1")}


def test_area_km2(spark, areas):
    one = spark.createDataFrame([(9, [[square(0, 0, 1, 1)]]), (10, [[square(0, 0, 1, 1, reverse=True)]])], AREAS)
    got = {r["area_id"]: r["area_km2"] for r in spatial.area_km2(one).collect()}
    assert got[9] == pytest.approx(12364.03, rel=1e-5) and got[10] == pytest.approx(got[9])
    holes = {r["area_id"]: r["area_km2"] for r in spatial.area_km2(areas).collect()}
    assert holes[1] == pytest.approx(4 * 12364.03 * 0.9995 - holes[3], rel=5e-3)
