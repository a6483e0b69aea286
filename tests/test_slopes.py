"""Slopes from stored sums against a plain fit over all months. Counts and weather are made up for the test."""

import random

import numpy as np
import pytest

from foglamp.plans.marts import SLOPES
from foglamp.streaming.slopes import batch_sums, slopes_from_sums


def test_any_split_into_batches_gives_the_plain_slopes(spark):
    draw = random.Random(4)
    months = [(a, y, m) for a in (1, 2) for y in (2013, 2014) for m in range(1, 13)] + [(3, 2013, 1)]
    weather = {k: [draw.choice([None, draw.uniform(-5, 20)]) if draw.random() < .3 else draw.uniform(-5, 20) for _ in SLOPES] for k in months}
    names = list(SLOPES.values())
    table = spark.createDataFrame([(*k, *v) for k, v in weather.items()], "area_id int, year int, month int, " + ", ".join(f"{x} double" for x in names))
    # Some months have no incidents, some records come late, one month has no weather.
    rows = [(a, draw.choice(["Drugs", None]), y, m, draw.randrange(1, 9)) for a, y, m in months for _ in range(3) if draw.random() < .6]
    rows += [(3, "Drugs", 2013, 1, 2), (1, "Drugs", 2016, 1, 50)]
    frame = lambda part: spark.createDataFrame(part, "area_id int, crime_type string, year int, month int, n long")
    want = {}
    for area, kind in {r[:2] for r in rows}:
        mine = [k for k in months if k[0] == area]
        y = np.array([sum(r[4] for r in rows if (r[0], r[2], r[3]) == k and r[1] == kind) for k in mine], dtype=float)
        for name, i in zip(SLOPES, range(len(names))):
            known = [j for j, k in enumerate(mine) if weather[k][i] is not None]
            x = np.array([weather[mine[j]][i] for j in known])
            want[area, kind, name] = np.polyfit(x, y[known], 1)[0] if len(set(x)) > 1 else None
        want[area, kind] = y.sum()
    for batches in (1, 4):
        draw.shuffle(rows)
        sums = [batch_sums(frame(rows[k::batches]), table) for k in range(batches)]
        for other in sums[1:]:
            sums[0] = sums[0].union(other)
        got = slopes_from_sums(sums[0], table).collect()
        assert {(r["area_id"], r["crime_type"]) for r in got} == {r[:2] for r in rows}
        for r in got:
            key = r["area_id"], r["crime_type"]
            assert r["incidents"] == want[key]
            for name in SLOPES:
                assert r[name] == (None if want[(*key, name)] is None else pytest.approx(want[(*key, name)], rel=1e-6, abs=1e-9))
