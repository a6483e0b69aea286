"""Normalisation and slope rules on the hand-computed monthly table."""

import datetime as dt

import pytest

from foglamp.plans import analysis
from foglamp.plans import marts

ROWS = [  # area, category, year, month, n, temperature, frost, sun, rain
    (1, "X", 2011, 1, 2.0, 4.0, 0.0, 10.0, 50.0),
    (1, "X", 2011, 2, 4.0, 6.0, 0.0, 20.0, 50.0),
    (1, "X", 2012, 1, 3.0, 5.0, 0.0, None, 50.0),
]
SCHEMA = ("area_id int, crime_type string, year int, month int, n double, average_temp double, "
          "air_frost_days double, hours_of_sun double, rainfall double")


def test_normalisation(spark):
    m = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r["year"], r["month"]): r["normalised"] for r in marts.normalise_counts(m).collect()}
    assert got == pytest.approx({(2011, 1): 2.4, (2011, 2): 4.8, (2012, 1): 1.8})
    det = {(r["year"], r["month"]): r["normalised"] for r in marts.normalise_counts(m, "detrend").collect()}
    assert det == pytest.approx({(2011, 1): 2 * 5 / 6, (2011, 2): 4 * 5 / 6, (2012, 1): 3 * 5 / 3})


def test_slopes_as_written_and_pairwise(spark):
    m = spark.createDataFrame(ROWS, SCHEMA)
    s = marts.grouped_slopes(marts.normalise_counts(m)).first()
    assert s["average_crime_per_month"] == pytest.approx(3.0)
    assert s["slope_temp"] == pytest.approx(1.2)
    assert s["slope_frost"] is None and s["slope_rain"] is None
    assert s["slope_sun"] == pytest.approx(0.6)
    p = marts.grouped_slopes(marts.normalise_counts(m), pairwise=True).first()
    assert p["slope_sun"] == pytest.approx(0.24) and p["slope_temp"] == pytest.approx(1.2)


def test_outcome_history_of_reissued_records(spark):
    day = lambda d: dt.datetime(2014, 3, d)
    rows = [("a", "X", day(1)), ("a", "X ", day(2)), ("a", "Y", day(3)), ("a", "B", day(3)), ("a", "", day(5)), ("a", None, day(6)),
            ("a", "X", day(7)), ("a", "X", day(7)), ("", "X", day(1)), (None, "X", day(1)), ("b", None, day(4))]
    records = spark.createDataFrame(rows, "crime_id string, last_outcome_category string, published_at timestamp")
    got = sorted(map(tuple, analysis.incident_outcome_history(records).collect()), key=lambda r: r[:2])
    assert got == [("a", 1, "X", day(1), day(3), False), ("a", 2, "Y", day(3), day(5), False),
                   ("a", 3, None, day(5), day(7), False), ("a", 4, "X", day(7), None, True), ("b", 1, None, day(4), None, True)]


def test_density_by_force_weighs_incidents(spark):
    incidents = spark.createDataFrame([("F", 1.0, 1.0)] * 3 + [("F", 2.0, 2.0), (None, 2.0, 2.0), ("G", None, None)],
                                      "falls_within string, longitude double, latitude double")
    points = spark.createDataFrame([(1.0, 1.0, 1), (2.0, 2.0, 2), (2.0, 2.0, 3)], "longitude double, latitude double, area_id int")
    areas = spark.createDataFrame([(1, 100), (1, 300), (2, 50), (3, None)], "area_id int, population long")
    km2 = spark.createDataFrame([(1, 2.0), (2, 1.0), (3, 1.0)], "area_id int, area_km2 double")
    got = {r["falls_within"]: tuple(r)[1:] for r in analysis.area_density_by_force(incidents, points, areas, km2).collect()}
    assert got == {"F": (4, 2, 87.5), None: (1, 1, 50.0), "G": (0, 0, None)}


def test_exploration_counts_fact_rows_with_their_weather(spark):
    fact = spark.createDataFrame([(1, 1, 1, 10, 1), (2, 1, 1, 10, 1), (3, 1, 1, 20, 2), (4, 1, 2, 20, 2), (5, 2, 1, 10, 3)],
                                 "crime_key long, date_id int, crime_type_id int, area_id int, weather_id int")
    dims = {
        "date": spark.createDataFrame([(1, 2014, 1, "winter"), (2, 2014, 2, "winter")], "date_id int, year int, month int, season string"),
        "crime_type": spark.createDataFrame(
            [("Drugs", 1, 3, 0), ("Robbery", 2, 7, 1)], "crime_type string, crime_type_id int, severity int, is_stealing int"),
        "area_weather": spark.createDataFrame(
            [(10, 1, 1, 3.0, 6.0, None, 40.0), (20, 1, 2, 6.0, 0.0, 12.0, 70.0), (10, 2, 3, 5.0, 1.0, None, 10.0)],
            "area_id int, date_id int, weather_id int, average_temp double, air_frost_days double, hours_of_sun double, rainfall double"),
    }
    got = sorted(map(tuple, marts.exploration_summary(fact, dims).collect()))
    # Each row weighs the weather once, so an area with two incidents counts twice.
    assert got == [(2014, 1, "Drugs", 3, 4.0, 4.0, 12.0, 50.0), (2014, 1, "Robbery", 1, 6.0, 0.0, 12.0, 70.0),
                   (2014, 2, "Drugs", 1, 5.0, 1.0, None, 10.0)]
