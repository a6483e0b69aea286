"""Sources: a CSV landing file reads back exactly like the Parquet one."""

import os
import tempfile

import pytest

from foglamp import schemas
from foglamp.plans import cleanse
from foglamp.functions.cleansing import plain_number
from foglamp.sources import read_incidents, read_stations, seed_events
from foglamp.sources.landing import CSV_OPTIONS, Landing


def test_incident_csv_round_trip(spark, sf0001):
    raw = read_incidents(spark, os.path.join(sf0001, "incident_reports.parquet"), with_position=False)
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "incidents_csv")
    raw.write.options(**CSV_OPTIONS).csv(out)
    back = read_incidents(spark, out, fmt="csv")
    cols = list(schemas.INCIDENT_REPORTS.fieldNames())
    assert back.columns == cols
    assert raw.exceptAll(back).count() == 0 and back.exceptAll(raw).count() == 0
    a = cleanse.clean_incidents(back)
    b = cleanse.clean_incidents(read_incidents(spark, os.path.join(sf0001, "incident_reports.parquet")))
    rest = [c for c in a.columns if c != "crime_key"]
    assert a.select(rest).exceptAll(b.select(rest)).count() == 0
    assert sorted(r[0] for r in a.select("crime_key").collect()) == list(range(1, a.count() + 1))


def test_position_keys_stable_across_files_and_splits(spark, sf001):
    raw = read_incidents(spark, os.path.join(sf001, "incident_reports.parquet"), with_position=False)
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "landing")
    raw.repartition(4).write.option("parquet.block.size", 64 * 1024).parquet(folder)
    results = []
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split in ("64k", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            df = cleanse.clean_incidents(read_incidents(spark, folder))
            results.append(sorted(map(tuple, df.collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert results[0] == results[1]
    assert sorted(r[0] for r in results[0]) == list(range(1, raw.count() + 1))


def test_station_files_with_different_layouts(spark):
    """Columns go by name; a file without station takes its own name; the damaged layout has f10 for sun."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {
        "first.csv": "mm,yyyy,station,tmax,tmin,longitude,latitude,sun\n2,2014,given,7.5,1.5,-1.5,54.7,30.1\n",
        "seconddata.csv": "yyyy,mm,longitude,latitude,tmax,tmin,f10,unknown\n2015,3,-2.5,51.0,9.0,2.0,44.0$,x\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as file:
            file.write(text)
    rows = {r["station"]: r for r in cleanse.clean_weather(read_stations(spark, folder, fmt="csv")).collect()}
    assert set(rows) == {"given", "seconddata"}
    assert (rows["given"]["year"], rows["given"]["month"], rows["given"]["latitude"]) == (2014, 2, 54.7)
    assert (rows["seconddata"]["longitude"], rows["seconddata"]["hours_of_sun"]) == (-2.5, 44.0)


def _incident_file(folder, name, headings, *values):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write("\n".join([headings, *values]) + "\n")


def test_headings_as_the_source_writes_them(spark):
    """All records are made up for the test."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(os.path.join(folder, "incident_reports.csv"))
    files = os.path.join(folder, "incident_reports.csv")
    headings = 'Month,Reported by,Falls within,Longitude,Latitude,LSOA code,Crime type,Last outcome category,"Context, if any"'
    _incident_file(files, "a.csv", headings, '2014-01,North,,-1.5,53.5,E1,Drugs,None,"x, y"', "2014-02,,South,,,E2,Robbery,,")
    _incident_file(files, "b.csv", "\ufeff" + ",".join(f'"{h}"' for h in [
        "CRIME TYPE", "latitude", "longitude", "lsoa_code", "Falls Within", "Reported By", "last outcome category", "month"]),
        "Burglary,51.5,0.5,E3,West,East,Charged,2014-03")
    landing = Landing(spark, folder, "csv")
    rows = {r["month"]: r for r in landing.incidents().collect()}
    assert (rows["2014-01"]["context"], rows["2014-01"]["reported_by"], rows["2014-03"]["crime_type"]) == ("x, y", "North", "Burglary")
    keyed = {(r["month"], r["crime_type"]): r["crime_key"] for r in cleanse.clean_incidents(landing.incidents()).collect()}
    assert keyed == {(1, "Drugs"): 1, (2, "Robbery"): 2, (3, "Burglary"): 3}
    assert landing.incident_files_set_aside().count() == 0

    _incident_file(files, "c.csv", "Month,Longitude,Latitude,LSOA code,Reported by,Falls within,Last outcome category", "2014-04,1,2,E,N,N,")
    with pytest.raises(ValueError, match="c.csv lacks crime_type"):
        Landing(spark, folder, "csv").incidents()
    careful = Landing(spark, folder, "csv", set_aside=True)
    assert careful.incidents().count() == 3
    (aside,) = careful.incident_files_set_aside().collect()
    assert aside["file"].endswith("c.csv") and aside["missing"] == ["crime_type"]


def test_declared_events_need_ids_of_their_own(spark):
    (row,) = seed_events(spark, [(1, "Here", 2, 2014, -0.5, 51.5)]).collect()
    assert (row["event_id"], row["year"], row["date_id"], row["latitude"]) == (1, 2014, None, 51.5)
    for ids in ((1, 1), (None, 2)):
        with pytest.raises(ValueError):
            seed_events(spark, [(i, "Here", 2, 2014, -0.5, 51.5) for i in ids])


def test_landing_of_delimited_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parquet, text = Landing(spark, sf0001), Landing(spark, folder, "csv")
    parquet.boundaries().write.parquet(os.path.join(folder, "area_boundaries.parquet"))
    for name in ("calendar_months", "area_population"):
        table = parquet.table(name)
        table.select(*reversed(table.columns)).write.options(**CSV_OPTIONS).csv(text.path(name))
        assert text.table(name).exceptAll(table).count() == 0 and text.table(name).count() == table.count()
    assert text.boundaries().count() == parquet.boundaries().count()


def test_a_number_ends_with_its_text(spark):
    rows = spark.createDataFrame([("7.5",), ("7.5\n",), (" -3 ",)], "c string")
    assert [r[0] for r in rows.select(plain_number("c")).collect()] == [7.5, None, -3.0]
