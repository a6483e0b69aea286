"""Outbreaks, level shifts, name matches and flood shares against brute force over small rows made up for the test."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from foglamp.operators import spatial
from foglamp.plans import floods, names, outbreaks, shifts
from tests.test_patterns import _metres, _square

AREAS = "area_id int, boundary array<array<array<struct<lon:double,lat:double>>>>"


def _grid(spark, width):
    return spark.createDataFrame([(10 * x + y, _square(float(x), float(y))) for x in range(width) for y in range(width)], AREAS)


def test_a_planted_outbreak_is_found(spark):
    draw = random.Random(1)
    months = [(2013 + k // 12, k % 12 + 1) for k in range(24)]
    ids = [10 * x + y for x in range(5) for y in range(5)]
    rows = [("Drugs", a, *m, draw.randrange(1, 7)) for a in ids for m in months] + [("Robbery", a, *m, draw.randrange(0, 4)) for a in ids for m in months]
    rows += [("Drugs", a, 2013, m, 9) for a in (22, 12, 32, 21, 23) for m in (12,)] + [("Drugs", a, 2014, 1, 9) for a in (22, 12, 32, 21, 23)]
    rows += [(None, 22, 2014, 1, 50), ("Drugs", 99, 2014, 1, 50), ("Drugs", 22, 2010, 1, 50)]
    counts = spark.createDataFrame(rows, "crime_type string, area_id int, year int, month int, n long")
    dates = spark.createDataFrame(months, "year int, month int")
    found = outbreaks.incident_outbreaks(counts, _grid(spark, 5), dates, shuffles=200)
    got = {(r["crime_type"], r["area_id"]): r for r in found.collect()}
    again = {(r["crime_type"], r["area_id"]): r for r in found.collect()}
    assert got == again
    centre = got["Drugs", 22]
    assert (centre["steps"], centre["first_year"], centre["first_month"], centre["months"]) == (1, 2013, 12, 2)
    assert centre["p_value"] < 0.02 and min(r["p_value"] for k, r in got.items() if k[0] == "Robbery") > 0.02

    apart = lambda a, b: abs(a // 10 - b // 10) + abs(a % 10 - b % 10)
    for kind in ("Drugs", "Robbery"):
        n = {(a, y * 12 + m): 0 for a in ids for y, m in months}
        for k, a, y, m, c in rows:
            if k == kind and (a, y * 12 + m) in n:
                n[a, y * 12 + m] += c
        total = sum(n.values())
        for area in ids:
            best = None
            for steps in range(3):
                inside = [a for a in ids if apart(a, area) <= steps]
                for length in range(1, 4):
                    for start in range(2013 * 12 + 1, 2015 * 12 + 1 - length + 1):
                        window = range(start, start + length)
                        c = sum(n[a, t] for a in inside for t in window)
                        e = sum(v for (a, _), v in n.items() if a in inside) * sum(v for (_, t), v in n.items() if t in window) / total
                        if c > e:
                            score = c * math.log(c / e) + ((total - c) * math.log((total - c) / (total - e)) if total > c else 0)
                            if best is None or score > best[0] * (1 + 1e-9):
                                best = (score, steps, length, start, c, e)
            row = got[kind, area]
            assert (row["steps"], row["months"], row["first_year"] * 12 + row["first_month"], row["incidents"]) == best[1:5]
            assert (row["score"], row["expected"]) == (pytest.approx(best[0]), pytest.approx(best[5]))


def test_shuffled_months_keep_both_totals():
    for most in (2, 9):
        table = np.random.default_rng(2).integers(0, most, (6, 8))
        new = outbreaks.shuffled(np.random.default_rng(3), table)
        assert (new.sum(axis=0) == table.sum(axis=0)).all() and (new.sum(axis=1) == table.sum(axis=1)).all() and (new != table).any()


def test_cuts_equal_exhaustive_search():
    draw = np.random.default_rng(4)
    for case in range(60):
        size = int(draw.integers(1, 20))
        values = draw.poisson(np.repeat(draw.integers(1, 12, 4), 5)[:size]).astype(float) if case % 5 else np.repeat([2.0, 7.0], 10)[:size]
        noise = np.mean(np.diff(values) ** 2) / 2 if size > 1 else 0
        best = None
        for k in range(0, max(1, size // 3)):
            for cuts in combinations(range(3, size - 2), k):
                ends = [0, *cuts, size]
                if min(np.diff(ends)) < 3 and k:
                    continue
                cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(ends, ends[1:])) + 2 * noise * math.log(size) * k
                if best is None or cost < best[0] - 1e-9 * max(best[0], 1):
                    best = (cost, ends)
        runs = shifts.level_runs(values, least=3)
        assert [r[0] for r in runs] + [size] == best[1]
        assert shifts.level_runs(values * 2 + 5, least=3) == runs


def test_series_fill_months_without_incidents(spark):
    months = [(k + 1, 2011 + k // 12, k % 12 + 1) for k in range(36)]
    dates = spark.createDataFrame(months, "date_id int, year int, month int")
    weather = spark.createDataFrame([(1, k) for k, *_ in months], "area_id int, date_id int")
    monthly = spark.createDataFrame([(1, "Drugs", y, m, 5.0 + m % 2) for _, y, m in months if y == 2012], "area_id int, crime_type string, year int, month int, n double")
    got = sorted(map(tuple, shifts.area_level_shifts(monthly, weather, dates).collect()))
    assert got == [(1, "Drugs", 1, 2011, 1, 12, 0.0), (1, "Drugs", 2, 2012, 1, 12, 5.5), (1, "Drugs", 3, 2013, 1, 12, 0.0)]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_names_equal_comparing_all(spark):
    draw = random.Random(5)
    base = ["Vale of Ash", "Ashford", "Ashfold", "Éton", "Up", "X", "North Moor", "South Moor"]
    def damage(name):
        for _ in range(draw.randrange(4)):
            k = draw.randrange(len(name) + 1)
            name = draw.choice([name[:k] + draw.choice("aé z") + name[k:], name[:k] + name[k + 1:], name[:k] + "o" + name[k + 1:]])
        return draw.choice([name, name.upper(), f" {name}\t", name.replace(" ", " \n ")])
    written = [damage(draw.choice(base)) for _ in range(250)] + [None, "", " \t"]
    areas = spark.createDataFrame(list(enumerate(base)), "area_id int, la_name string")
    table = spark.createDataFrame([(n,) for n in written], "n string")
    matches = names.area_name_matches(areas, {"population": (table, "n"), "lookup": (table.limit(0), "n")})
    got = {r["name"]: tuple(r)[2:] for r in matches.collect()}
    plain = lambda n: " ".join(n.split()).lower()
    assert set(got) == {n for n in written if n and plain(n)}
    for name, row in got.items():
        near = [(e, k) for k, b in enumerate(base) if (e := _edits(plain(name), plain(b))) <= 2]
        best = [x for x in near if x[0] == min(near)[0]] if near else []
        assert row == (written.count(name), len(best), *((best[0][1], best[0][0]) if len(best) == 1 else (None, None)))
    assert {r["area_id"] for r in names.unmatched_areas(areas, matches, "lookup").collect()} == set(range(len(base)))


def test_flood_shares_equal_dense_sampling(spark):
    ring = lambda *p: [*map(tuple, p), tuple(p[0])]
    outer, hole = ring((0.0, 51.0), (0.3, 51.02), (0.25, 51.2), (0.05, 51.15)), ring((0.1, 51.05), (0.1, 51.1), (0.18, 51.1))
    shapes = [(1, [[outer, hole]]), (2, [[hole[::-1]], [ring((0.4, 51.0), (0.5, 51.0), (0.5, 51.1))]]), (3, [[ring((0.11, 51.06), (0.12, 51.06), (0.12, 51.07))]])]
    areas = spark.createDataFrame(shapes, AREAS)
    at = (0.12, 51.08)
    events = spark.createDataFrame([(1, "Here", 2014, 2, 38, *at)], "event_id int, location string, year int, month int, date_id int, longitude double, latitude double")
    rows = [(2014, 2, 0.2, 51.05), (2014, 2, 0.2, 51.05), (2014, 2, 0.26, 51.05), (2014, 3, 0.2, 51.05), (2014, 2, None, None)]
    incidents = spark.createDataFrame(rows, "year int, month int, longitude double, latitude double")
    located = spatial.locate_points(incidents.select("longitude", "latitude").distinct(), *spatial.polygon_index(areas))
    got = {r["area_id"]: r for r in floods.flood_area_exposure(events, areas, incidents, located, 8000.0).collect()}
    assert (got[1]["incidents"], got[1]["zone_incidents"], got[2]["incidents"]) == (3, 2, 0)
    lon, lat = np.meshgrid(np.linspace(-.01, .51, 521), np.linspace(50.99, 51.21, 441))
    sample = spark.createDataFrame([(float(x), float(y)) for x, y in zip(lon.ravel(), lat.ravel())], "longitude double, latitude double")
    inside = spatial.locate_points(sample, *spatial.polygon_index(areas)).toPandas()
    inside["weight"] = np.cos(np.radians(inside.latitude))
    inside["zone"] = [_metres(at, p) <= 8000 for p in zip(inside.longitude, inside.latitude)]
    for area, row in got.items():
        mine = inside[inside.area_id == area]
        assert row["zone_share"] == pytest.approx((mine.weight * mine.zone).sum() / mine.weight.sum(), abs=0.006)
    assert got[3]["zone_share"] == pytest.approx(1.0, abs=1e-6)
