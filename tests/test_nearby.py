"""Local weather and map tiles against brute force. All readings and incidents are made up for the test."""

import math
import random

import pytest

from foglamp.plans import maps, nearby
from tests.test_patterns import _metres


def test_nearest_active_stations_equal_brute_force(spark):
    draw = random.Random(7)
    spots = [(draw.uniform(-6, 2), draw.uniform(50, 58)) for _ in range(25)] + [(0.0, 0.0), (179.9, -40.0), (-179.9, -40.0)]
    # Two stations at the same spot are equally far from everywhere.
    spots += [spots[0], spots[0], spots[1]]
    readings = [(f"s{k}", None, *spot, y, 1, *(draw.choice([None, draw.uniform(0, 9)]) for _ in range(5)))
                for k, spot in enumerate(spots) for y in (2013, 2014, 2015) if draw.random() < {2013: .9, 2014: .3, 2015: .0}[y]]
    readings += [("only", None, 1.0, 51.0, 2016, 1, 5.0, 1.0, 0.0, None, 3.0)] * 2
    weather = spark.createDataFrame(readings, "station string, area string, longitude double, latitude double, year int, month int, "
                                    "max_temp double, min_temp double, air_frost_days double, rainfall double, hours_of_sun double")
    rows = [(k, draw.choice([2013, 2014, 2015, 2016]), 1, *draw.choice([(draw.uniform(-7, 3), draw.uniform(49, 59)), spots[0], (178.0, -40.0)]), "Drugs")
            for k in range(300)] + [(900, 2013, None, 1.0, 51.0, "Drugs"), (901, 2013, 1, None, None, None)]
    incidents = spark.createDataFrame(rows, "crime_key long, year int, month int, longitude double, latitude double, crime_type string")
    got = {r["crime_key"]: r for r in nearby.incident_local_weather(incidents, weather).collect()}
    assert set(got) == set(range(300))
    for key, year, _, lon, lat, _ in rows[:300]:
        active = sorted(((_metres((lon, lat), r[2:4]), *r[6:]) for r in set(readings) if r[4] == year), key=lambda a: a[0])
        taken = [a for a in active if a[0] <= active[min(3, len(active)) - 1][0] + 1e-6]
        mean = lambda k: (lambda v: sum(v) / len(v) if v else None)([t[k] for t in taken if t[k] is not None])
        row = got[key]
        assert row["stations"] == len(taken)
        temps = [mean(1), mean(2)]
        want = [taken[-1][0] if taken else None, None if None in temps else sum(temps) / 2, mean(3), mean(4), mean(5)]
        for name, value in zip(("farthest_m", "average_temp", "air_frost_days", "rainfall", "hours_of_sun"), want):
            assert row[name] == (value if value is None else pytest.approx(value, rel=1e-6, abs=1e-3)), (name, key)


def test_map_tiles_at_every_zoom(spark):
    draw = random.Random(8)
    rows = [(draw.uniform(-180, 180), draw.uniform(-86, 86), draw.choice([2013, None]), draw.choice(["Drugs", None])) for _ in range(500)]
    rows += [(180.0, 0.0, 2013, "Drugs"), (0.0, 90.0, 2013, "Drugs"), (0.0, -90.0, 2013, "Drugs"), (None, None, 2013, "Drugs"), rows[0]]
    want: dict = {}
    for lon, lat, year, kind in rows:
        if lon is None or abs(lat) == 90:
            continue
        for z in range(5, 15):
            phi = math.radians(lat)
            x = math.floor(2 ** z * (lon + 180) / 360)
            y = math.floor(2 ** z * (1 - math.log(math.tan(phi) + 1 / math.cos(phi)) / math.pi) / 2)
            if 0 <= x < 2 ** z and 0 <= y < 2 ** z:
                want[z, x, y, year, kind] = want.get((z, x, y, year, kind), 0) + 1
    df = spark.createDataFrame(rows, "longitude double, latitude double, year int, crime_type string")
    assert {tuple(r)[:5]: r["incidents"] for r in maps.incident_map_tiles(df).collect()} == want
