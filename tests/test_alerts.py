"""Alerts against plain Python, and their corrections. All counts are made up for the test."""

import os
import random
import tempfile
from statistics import fmean, pstdev

import pytest

from foglamp.streaming import alerts


def expected(counts, months):
    out = {}
    for force in {k[0] for k in counts}:
        for y, m in months:
            past = [(y - (k >= m), (m - k - 1) % 12 + 1) for k in range(1, 13)]
            if all(p in months for p in past):
                n, before = counts.get((force, y, m), 0), [counts.get((force, *p), 0) for p in past]
                if abs(n - fmean(before)) > 3 * pstdev(before) + 1e-9:
                    out[force, y, m] = (n, fmean(before), None if len(set(before)) == 1 else (n - fmean(before)) / pstdev(before))
    return out


def test_alerts_are_raised_corrected_and_withdrawn(spark):
    draw = random.Random(9)
    months = [(y, m) for y in (2012, 2013, 2014) for m in range(1, 13) if (y, m) != (2012, 5)]
    dates = spark.createDataFrame(months, "year int, month int")
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "changes")
    counts = {}
    for batch in range(3):
        for force in ("North", None, "Calm"):
            for y, m in months:
                if draw.random() < .7:
                    counts[force, y, m] = counts.get((force, y, m), 0) + (7 if force == "Calm" else draw.choice([4, 5, 6, 40]))
        counts["Calm", 2014, 6] = 8 + batch
        df = spark.createDataFrame([(*k, n) for k, n in counts.items()], "falls_within string, year int, month int, incidents long")
        found = alerts.unusual_months(df, dates)
        want = expected(counts, months)
        for _ in range(2):
            # A batch that runs again changes nothing.
            alerts.write_alert_changes(table, found, batch)
            got = {tuple(r)[:3]: tuple(r)[3:] for r in alerts.current_alerts(spark, table).collect()}
            assert set(got) == set(want)
            for key, (n, mean, deviation) in want.items():
                assert got[key] == (n, pytest.approx(mean), None if deviation is None else pytest.approx(deviation))
    assert {r[0] for r in spark.read.parquet(table).select("change").distinct().collect()} == {"raised", "corrected", "withdrawn"}


def test_a_first_batch_without_alerts_is_followed_by_others(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "changes")
    dates = spark.createDataFrame([(2013, m) for m in range(1, 13)] + [(2014, 1)], "year int, month int")
    counts = spark.createDataFrame([("North", 2014, 1, 5)], "falls_within string, year int, month int, incidents long")
    assert alerts.current_alerts(spark, table).count() == 0
    for batch, rows in enumerate((counts.limit(0), counts)):
        alerts.write_alert_changes(table, alerts.unusual_months(rows, dates), batch)
        assert [tuple(r) for r in alerts.current_alerts(spark, table).collect()] == [("North", 2014, 1, 5, 0.0, None)][:batch]
