"""Spatial and temporal patterns against brute force over small rows."""

import math
from itertools import combinations

import numpy as np
import pytest

from foglamp import jobs, rules
from foglamp.plans import patterns
from foglamp.plans.warehouse import warehouse_for


def _square(x, y):
    return [[[(x, y), (x + 1.0, y), (x + 1.0, y + 1.0), (x, y + 1.0), (x, y)]]]


def test_neighbours_share_an_edge_not_a_corner(spark):
    hole = [(0.2, 0.2), (0.4, 0.2), (0.4, 0.4), (0.2, 0.2)]
    around = _square(0.0, 0.0)
    around[0].append(hole)
    areas = spark.createDataFrame(
        [(1, around), (2, _square(1.0, 0.0)), (3, _square(2.0, 1.0)), (4, [[hole[::-1]]]), (5, None)],
        "area_id int, boundary array<array<array<struct<lon:double,lat:double>>>>")
    assert sorted(map(tuple, patterns.area_neighbours(areas).collect())) == [(1, 2), (1, 4), (2, 1), (4, 1)]


def _metres(a, b):
    (lo1, la1), (lo2, la2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * rules.EARTH_RADIUS_M * math.asin(math.sqrt(h))


def test_near_repeats_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    places = [(-1.5 + 0.002 * i, 53.0 + 0.0015 * j) for i in range(5) for j in range(5)] + [(179.9999, 10.0), (-179.9999, 10.0)]
    rows = [("Burglary" if rng.random() < 0.6 else "Drugs", *places[rng.integers(len(places))],
             2013 + int(rng.integers(2)), int(rng.integers(1, 13))) for _ in range(300)]
    rows += [("Robbery", -1.5, 53.0, 2013, 12)]
    odd = [("Drugs", None, None, 2013, 1), (None, -1.5, 53.0, 2013, 1), ("Drugs", -1.5, 53.0, 2013, 13), ("Drugs", -1.5, 53.0, None, 1)]
    df = spark.createDataFrame(rows + odd, "crime_type string, longitude double, latitude double, year int, month int")
    got = {r["crime_type"]: r for r in patterns.near_repeat_incidents(df).collect()}
    assert set(got) == {"Burglary", "Drugs", "Robbery"}
    for kind, r in got.items():
        mine = [x for x in rows if x[0] == kind]
        pairs = [(_metres(a[1:3], b[1:3]) <= 400, abs(a[3] * 12 + a[4] - b[3] * 12 - b[4]) == 1) for a, b in combinations(mine, 2)]
        near, following, both = sum(p[0] for p in pairs), sum(p[1] for p in pairs), sum(all(p) for p in pairs)
        assert (r["incidents"], r["near_pairs"], r["next_pairs"], r["near_next_pairs"]) == (len(mine), near, following, both)
        if pairs:
            assert r["expected"] == pytest.approx(near * following / len(pairs))
            assert r["ratio"] == pytest.approx(both / r["expected"])
        else:
            assert r["expected"] is None and r["ratio"] is None


def test_unusual_weather_equals_full_grid(spark, sf001):
    wh = warehouse_for(spark, sf001)
    weather = wh.dim_area_weather().join(wh.dim_date(), "date_id").toPandas()
    weather = weather[weather.area_id.isin(set(wh.dim_area().toPandas().area_id))]
    monthly = wh.monthly_area_counts().toPandas()
    got = jobs.unusual_weather_effect(spark, sf001).toPandas().set_index("crime_type")
    assert set(got.index) == set(monthly.crime_type)
    for kind, r in got.iterrows():
        n = monthly[monthly.crime_type == kind][["area_id", "year", "month", "n"]]
        grid = weather.merge(n, on=["area_id", "year", "month"], how="left").fillna({"n": 0.0})
        assert r.area_months == len(grid) and r.mean_incidents == pytest.approx(grid.n.mean())
        for name, x in patterns.SLOPES.items():
            used = grid[grid[x].notna()]
            means = used.groupby(["area_id", "month"])[["n", x]].transform("mean")
            dn, dx = used.n - means.n, used[x] - means[x]
            assert r[name] == pytest.approx((dn * dx).sum() / (dx * dx).sum(), rel=1e-6, abs=1e-9)


def test_adjoining_areas_equal_a_matrix(spark, sf001):
    wh = warehouse_for(spark, sf001)
    got = jobs.adjoining_area_hotspots(spark, sf001).toPandas()
    pairs = patterns.area_neighbours(wh.clean_boundaries()).toPandas()
    assert not got.duplicated(["area_id", "crime_type"]).any()
    for _, rows in list(got.groupby("crime_type"))[:3]:
        rate = rows.set_index("area_id").rate_per_1000
        n, mean, deviation = len(rate), rate.mean(), rate.std(ddof=0)
        assert rate.max() > 0
        for row in rows.itertuples():
            beside = set(pairs[pairs.area_id == row.area_id].neighbour) & set(rate.index)
            k = len(beside) + 1
            assert row.neighbours == k - 1
            score = (rate[list(beside | {row.area_id})].sum() - k * mean) / (deviation * math.sqrt((n * k - k * k) / (n - 1)))
            assert row.score == pytest.approx(score, rel=1e-6, abs=1e-9)
