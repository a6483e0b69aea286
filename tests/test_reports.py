"""Reports on the landed data, each against a result worked out by hand. All records are made up for the test."""

from datetime import datetime

from foglamp import schemas
from foglamp.plans import checks, cleanse


def _incidents(spark, rows):
    """Incident records from (crime_id, month, reported_by, falls_within, crime_type, published_at)."""
    return spark.createDataFrame([(i, m, r, f, None, None, "On or near A", None, None, c, None, None, p) for i, m, r, f, c, p in rows],
                                 schemas.INCIDENT_REPORTS)


def _rows(df):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}


def test_unreadable_readings_are_named(spark):
    good = dict(tmax="9.1", tmin="-2", af="0", rain="12.25", sun="7", f10=None)
    cases = [
        {}, {"tmax": "---", "tmin": " --- ", "sun": None}, {"tmax": None}, {"rain": " 4.0 "},
        {"tmax": "", "af": "1d"}, {"rain": "12.3*", "tmin": "NaN"}, {"sun": "7.0#"}, {"sun": None, "f10": "$8.1"}, {"sun": None, "f10": "8.1$x"},
        {"tmax": "+3"}, {"tmin": "4."},
    ]
    rows = [("s", 0.0, 50.0, None, 1950, k, *(good | case).values()) for k, case in enumerate(cases)]
    got = cleanse.reading_quarantine(spark.createDataFrame(rows + rows[4:5], schemas.STATION_READINGS))
    assert got.count() == 7
    assert _rows(got.select("mm", "bad_measures")) == {
        (4, ("af", "tmax")), (5, ("rain", "tmin")), (6, ("sun",)), (8, ("sun",)), (9, ("tmax",)), (10, ("tmin",))}


def test_late_records(spark):
    at = datetime
    rows = [("a", "2014-01", "F", "F", "Drugs", at(2014, 2, 28, 23, 59)), ("b", "2014-01", "F", None, "Drugs", at(2014, 3, 1)),
            ("b", "2014-01", "F", None, "Drugs", at(2014, 3, 1)), ("c", "2013-12", "F", "F", "Drugs", at(2014, 1, 31)),
            ("d", "2013-12", None, None, "Drugs", at(2015, 1, 1)), ("e", "2014-13", "F", "F", "Drugs", at(2015, 1, 1)), ("f", None, "F", "F", "Drugs", at(2015, 1, 1))]
    assert _rows(checks.late_release_report(_incidents(spark, rows))) == {("F", 2014, 1, 3, 2), ("F", 2013, 12, 1, 0), (None, 2013, 12, 1, 1)}


def test_repeats_and_reissued_records(spark):
    t = datetime(2014, 2, 1)
    a, again = ("a", "2014-01", "F", "F", "Drugs", t), ("a", "2014-01", "F", "F", "Robbery", t)
    rows = [a, a, a, again, ("b", "2014-01", "F", "F", "Drugs", t), ("b", "2014-01", "F", "F", "Drugs", t),
            (None, "2014-01", "F", None, "Drugs", t), (None, "2014-02", "F", None, "Drugs", t), ("", "2014-01", "F", "F", "Drugs", t),
            ("", "2014-02", "F", "F", "Drugs", t), ("c", None, None, None, None, t), ("c", None, None, None, None, t)]
    # The repeats are two of a, one of b and one of c; only a comes with different contents.
    assert _rows(checks.repeated_incident_report(_incidents(spark, rows))) == {("F", 10, 3, 1), (None, 2, 1, 0)}


def test_category_labels_are_counted_as_they_arrive(spark):
    t = datetime(2014, 2, 1)
    labels = [" Drugs", "Drugs ", "drugs", None, None, "No such label"]
    got = cleanse.category_fold_audit(_incidents(spark, [("a", "2014-01", "F", "F", c, t) for c in labels]))
    assert _rows(got.select("raw_label", "rows")) == {("Drugs", 2), ("drugs", 1), (None, 2), ("No such label", 1)}
    by_label = {r["raw_label"]: r for r in got.collect()}
    assert by_label["Drugs"]["folded_label"] == "Drugs" and by_label["Drugs"]["severity"] is not None
    assert by_label["No such label"]["severity"] is None and by_label[None]["severity"] is None


def test_station_coverage(spark):
    readings = spark.createDataFrame([("s",), ("s",), ("none",)], "station string")
    weather = spark.createDataFrame([("s", 2012, 12), ("s", 2013, 2), ("s", 2013, 2), ("s", 2019, 1)], "station string, year int, month int")
    dates = spark.createDataFrame([(2013, m) for m in (1, 2, 3)] + [(2012, 12)], "year int, month int")
    assert _rows(checks.station_coverage_report(readings, weather, dates)) == {
        ("s", 2012, 12, 2019, 1, 2, 2), ("none", None, None, None, None, 0, 4)}


def test_lookup_against_polygons(spark):
    incidents = spark.createDataFrame(
        [("F", 1.0, 1.0, "x"), ("F", 1.0, 1.0, "x"), ("F", 1.0, 1.0, "y"), ("F", 1.0, 1.0, None), ("F", None, None, "x"), ("F", 9.0, 9.0, "none"), (None, 2.0, 2.0, "x")],
        "falls_within string, longitude double, latitude double, lsoa_code string")
    located = spark.createDataFrame([(1.0, 1.0, 1), (1.0, 1.0, 2), (2.0, 2.0, 3)], "longitude double, latitude double, area_id int")
    codes = spark.createDataFrame([("x", 2), ("y", 3)], "_code string, area_id int")
    # The point on a border lies in areas 1 and 2, so code x agrees there and code y doesn't.
    assert _rows(checks.bridge_vs_spatial_comparison(incidents, located, codes)) == {("F", 6, 4, 4, 2, 1, 1), (None, 1, 1, 1, 0, 0, 0)}
