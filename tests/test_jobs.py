"""Jobs without a reference statement, checked against DuckDB on their other
columns, against brute force in pandas, or against their own invariants."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from foglamp import jobs
from foglamp.plans import analysis
from foglamp.plans.warehouse import Warehouse, warehouse_for
from foglamp.plans import reference_sql as R
from tests.compare import duckdb_over, rows_of, same_rows, spark_rows, diff


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_over(sf001)


def _sql(*ctes, select):
    return "WITH " + ",".join(ctes) + "\n" + select


STAR = R.STAR


def _check(df, duck, sql, cols):
    got = spark_rows(df, cols)
    want = rows_of(duck.execute(sql).df(), cols)
    assert same_rows(got, want), diff(got, want)


def test_clean_incidents_rows_and_keys(spark, sf001, duck):
    df = jobs.clean_incidents(spark, sf001)
    cols = [c for c in df.columns if c != "crime_key"]
    _check(df, duck, _sql(R.CLEAN_INCIDENTS_CTE, select="SELECT * FROM ci"), cols)
    keys = [r[0] for r in df.select("crime_key").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_keys_fixed_once_written(spark, sf001):
    a = jobs.clean_incidents(spark, sf001)
    from foglamp.plans import cleanse
    from foglamp.sources.landing import Landing
    again = cleanse.clean_incidents(Landing(spark, sf001).incidents())
    assert a.exceptAll(again).count() == 0 and again.exceptAll(a).count() == 0


def test_point_in_area(spark, sf001, duck):
    df = jobs.point_in_area(spark, sf001)
    _check(df, duck, _sql(*STAR, select="SELECT area_id, longitude, latitude FROM located"),
           ["area_id", "longitude", "latitude"])


def test_build_fact_without_keys(spark, sf001, duck):
    df = jobs.build_fact(spark, sf001)
    cols = ["date_id", "area_id", "weather_id", "crime_type_id", "longitude", "latitude"]
    _check(df, duck, _sql(*STAR, select="SELECT * FROM fact"), cols)


def test_border_incidents(spark, sf001, duck):
    df = jobs.border_incidents(spark, sf001)
    sql = _sql(*STAR, select="""SELECT longitude, latitude, list_sort(list(DISTINCT area_id)) AS area_ids,
        CAST(count(DISTINCT area_id) AS INTEGER) AS area_count FROM located GROUP BY rid, longitude, latitude
        HAVING count(DISTINCT area_id) >= 2""")
    _check(df, duck, sql, ["longitude", "latitude", "area_ids", "area_count"])


def test_unlocated_incidents_by_force(spark, sf001, duck):
    df = jobs.unlocated_incidents_by_force(spark, sf001)
    sql = _sql(*STAR, select="""SELECT falls_within, count(*) AS incidents,
        count(*) FILTER (WHERE longitude IS NULL) AS no_point,
        count(*) FILTER (WHERE longitude IS NOT NULL AND rid NOT IN (SELECT rid FROM located)) AS no_area,
        count(*) FILTER (WHERE rid IN (SELECT rid FROM located)) AS located FROM ci GROUP BY falls_within""")
    _check(df, duck, sql, df.columns)


def test_fact_loss_report_ends_at_fact_size(spark, sf001):
    rep = {r["stage"]: (r["incidents"], r["rows"]) for r in jobs.fact_loss_report(spark, sf001).collect()}
    assert rep["with_weather"][1] == jobs.build_fact(spark, sf001).count()
    assert rep["cleaned"][0] == jobs.clean_incidents(spark, sf001).count()
    order = ["cleaned", "in_calendar", "labelled", "located", "with_weather"]
    assert all(rep[a][0] >= rep[b][0] for a, b in zip(order, order[1:]))


def test_fresh_build_has_no_orphans(spark, sf001):
    assert jobs.fact_orphan_keys(spark, sf001).where("orphans > 0").count() == 0
    dup = jobs.duplicate_keys_report(spark, sf001)
    assert {r["key"] for r in dup.collect()} <= {"dim_area.area_id"}


def test_monthly_counts_add_up_to_yearly(spark, sf001):
    y = jobs.yearly_area_totals(spark, sf001)
    s = y.groupBy("area_id", "crime_type", "year").agg(F.sum("n").alias("s"), F.max("yearly").alias("y"))
    assert s.where(F.abs(F.col("s") - F.col("y")) > 1e-9).count() == 0


def test_slope_modes_agree_without_missing_values(spark, sf001):
    a = jobs.gradient_map(spark, sf001).select("area_id", "crime_type", "slope_temp").distinct()
    b = jobs.gradient_map_pairwise(spark, sf001).select("area_id", "crime_type",
                                                        F.col("slope_temp").alias("p")).distinct()
    j = a.join(b, ["area_id", "crime_type"]).where("slope_temp IS NOT NULL")
    assert j.where(F.abs(F.col("slope_temp") - F.col("p")) > 1e-6 * (1 + F.abs("p"))).count() == 0


def test_approximations_within_bounds(spark, sf001):
    exact = jobs.point_in_area(spark, sf001).groupBy("area_id").agg(
        F.countDistinct("longitude", "latitude").alias("e"))
    est = jobs.approx_distinct_locations_by_area(spark, sf001)
    bad = est.join(exact, "area_id").where(F.abs(F.col("distinct_points") - F.col("e")) > 0.05 * F.col("e"))
    assert bad.count() == 0
    q = jobs.approx_monthly_count_quantiles(spark, sf001).collect()
    m = jobs.monthly_area_counts(spark, sf001).toPandas()
    for r in q:
        ns = np.sort(m.loc[m.crime_type == r["crime_type"], "n"].to_numpy())
        assert r["rows"] == len(ns)
        for p, v in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            lo, hi = np.searchsorted(ns, v, "left"), np.searchsorted(ns, v, "right")
            target = p * len(ns)
            assert lo - 0.01 * len(ns) - 1 <= target <= hi + 0.01 * len(ns) + 1


def test_flood_radius_brute_force(spark, sf001):
    inc = jobs.clean_incidents(spark, sf001).where("longitude IS NOT NULL").toPandas()
    ev = jobs.flood_events_table(spark, sf001).toPandas()
    want = Counter()
    for e in ev.itertuples():
        sub = inc[(inc.year == e.year) & (inc.month == e.month)]
        for r in sub.itertuples():
            p1, p2 = math.radians(e.latitude), math.radians(r.latitude)
            dl = math.radians(r.longitude - e.longitude)
            c = math.sin(p1) * math.sin(p2) + math.cos(p1) * math.cos(p2) * math.cos(dl)
            if math.acos(max(-1, min(1, c))) * 6371008.8 <= 10000:
                want[(e.event_id, r.crime_key)] += 1
    got = Counter((r["event_id"], r["crime_key"]) for r in jobs.flood_radius_incidents(spark, sf001).collect())
    assert got == want


def test_weather_regression_matches_numpy(spark, sf001):
    from foglamp.plans import marts
    n = marts.normalise_counts(jobs.monthly_area_counts(spark, sf001)).toPandas().dropna(
        subset=["average_temp", "air_frost_days", "hours_of_sun", "rainfall"])
    got = {r["crime_type"]: r for r in jobs.weather_count_regression(spark, sf001).collect()}
    for ct, g in n.groupby("crime_type"):
        if len(g) < 20:
            continue
        X = np.column_stack([np.ones(len(g)), g[["average_temp", "air_frost_days", "hours_of_sun", "rainfall"]]])
        beta, *_ = np.linalg.lstsq(X, g["normalised"].to_numpy(), rcond=None)
        r = got[ct]
        assert r["rows_used"] == len(g)
        assert r["intercept"] == pytest.approx(beta[0], rel=1e-6, abs=1e-8)
        assert r["coef_temp"] == pytest.approx(beta[1], rel=1e-6, abs=1e-8)


def test_top_areas_ranked(spark, sf001):
    t = jobs.top_areas_by_rate(spark, sf001).toPandas()
    for _, g in t.groupby(["crime_type", "year"]):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1)) and len(g) <= 10
        assert (np.diff(g["rate"].to_numpy()) <= 1e-12).all()


def test_year_over_year_has_every_calendar_year(spark, sf001):
    y = jobs.year_over_year_change(spark, sf001)
    years = {r[0] for r in jobs.dim_date(spark, sf001).select("year").distinct().collect()}
    per = y.groupBy("area_id", "crime_type").agg(F.collect_set("year").alias("ys")).collect()
    assert all(set(r["ys"]) == years for r in per)


def test_quarantine_reasons(spark, sf001):
    q = jobs.incident_quarantine(spark, sf001)
    assert q.where(F.size("reasons") == 0).count() == 0
    valid = {"bad_month", "outside_calendar", "no_point", "no_force", "unknown_category"}
    assert {x for r in q.select(F.explode("reasons")).collect() for x in r} <= valid


def test_build_fact_by_lookup_without_keys(spark, sf001, duck):
    df = jobs.build_fact_by_lookup(spark, sf001)
    sql = _sql(*STAR, R.BRIDGE_CTE, select="""SELECT dd.date_id, b.area_id, daw.weather_id, d_ct.crime_type_id,
        ci.longitude, ci.latitude
      FROM ci JOIN bridge b ON b.code = ci.lsoa_code
      JOIN dd ON dd.year = ci.year AND dd.month = ci.month
      JOIN d_rb ON d_rb.reported_by = ci.reported_by JOIN d_fw ON d_fw.falls_within = ci.falls_within
      JOIN d_ct ON d_ct.crime_type = ci.crime_type
      JOIN daw ON daw.area_id = b.area_id AND daw.date_id = dd.date_id""")
    _check(df, duck, sql, ["date_id", "area_id", "weather_id", "crime_type_id", "longitude", "latitude"])


def test_lsoa_bridge_assignment_without_keys(spark, sf001, duck):
    df = jobs.lsoa_bridge_assignment(spark, sf001)
    sql = _sql(*STAR, R.BRIDGE_CTE, select="SELECT ci.lsoa_code, b.area_id FROM ci JOIN bridge b ON b.code = ci.lsoa_code")
    _check(df, duck, sql, ["lsoa_code", "area_id"])


def test_distinct_crime_ids_within_bounds(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/incident_reports.parquet").toPandas()
    raw = raw[raw.crime_id.notna() & (raw.crime_id != "")]
    force = raw.falls_within.where(raw.falls_within.notna(), raw.reported_by).str.strip(" ")
    exact = raw.assign(f=force.fillna("\0")).groupby("f").crime_id.nunique()
    got = {("\0" if r["falls_within"] is None else r["falls_within"]): r["distinct_ids"]
           for r in jobs.approx_distinct_crime_ids_by_force(spark, sf001).collect()}
    assert set(got) == set(exact.index)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_hotspot_clusters_match_connected_components(spark, sf001):
    inc = jobs.clean_incidents(spark, sf001).where("longitude IS NOT NULL").toPandas()
    inc["cx"] = np.floor(inc.longitude / 0.01).astype(int)
    inc["cy"] = np.floor(inc.latitude / 0.01).astype(int)
    inc["f"] = inc.falls_within.fillna("\0")
    cells = inc.groupby(["f", "cx", "cy"]).size()
    dense = {k: v for k, v in cells.items() if v >= 5}
    parent = {k: k for k in dense}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    for f, x, y in dense:
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                n = (f, x + dx, y + dy)
                if n in dense:
                    parent[find(n)] = find((f, x, y))
    want = Counter()
    for k, v in dense.items():
        want[(k[0], find(k))] += v
    got = jobs.hotspot_clusters(spark, sf001).collect()
    assert sorted(want.values()) == sorted(r["incidents"] for r in got)
    assert len(got) == len(want)


def test_long_chain_of_cells_is_one_cluster(spark):
    rows = [("Force A", k / 100 + 0.005, 0.005) for k in range(1000) for _ in range(5)] + [("Force B", 0.005, 0.005)] * 5
    incidents = spark.createDataFrame(rows, "falls_within string, longitude double, latitude double")
    got = analysis.hotspot_clusters(incidents).collect()
    assert sorted((r["falls_within"], r["cells"], r["incidents"]) for r in got) == [("Force A", 1000, 5000), ("Force B", 1, 5)]


def test_forecast_of_a_held_out_year(spark, sf001):
    """Over the full grid of areas, categories and months, empty ones included."""
    wh = warehouse_for(spark, sf001.replace("sf0.01", "sf0.1"))
    monthly, dates = wh.monthly_area_counts(), wh.dim_date()
    last = monthly.agg(F.max("year")).first()[0]
    fc = analysis.monthly_count_forecast(monthly, wh.dim_area_weather(), dates, train_until_year=last - 1)
    assert fc.where(F.col("year") != last).count() == 0
    actual = monthly.where(F.col("year") == last).select("area_id", "crime_type", "month", "n")
    months = dates.where(F.col("year") < last).count()
    mean = monthly.where(F.col("year") < last).groupBy("area_id", "crime_type").agg((F.sum("n") / months).alias("mean"))
    rows = fc.join(actual, ["area_id", "crime_type", "month"], "left").join(mean, ["area_id", "crime_type"], "left").fillna(0.0, ["n", "mean"])
    error = lambda c: F.sum(F.pow(F.col("n") - c, 2))
    r = rows.agg(F.sum("n").alias("n"), F.sum("forecast_n").alias("f"), error(F.col("forecast_n")).alias("error"),
                 error(F.lit(0.0)).alias("zero"), error(F.col("mean")).alias("mean")).first()
    assert abs(r["f"] - r["n"]) < 0.15 * r["n"]
    assert r["error"] < r["mean"] and r["error"] < r["zero"]


def test_full_refresh_twice(spark, sf0001):
    wh = Warehouse(spark, sf0001)
    wh.full_refresh()
    before = {name: getattr(wh, name)() for name in ("clean_incidents", "build_fact", "gradient_map")}
    first = {name: df.count() for name, df in before.items()}
    counts = wh.full_refresh().collect()
    assert len(counts) == 17 and len({r["table_name"] for r in counts}) == 17
    for name, old in before.items():
        new = getattr(wh, name)()
        assert old.count() == first[name] == new.count()  # tables handed out before the refresh stay readable
        if name != "gradient_map":
            assert old.exceptAll(new).count() == 0


def test_station_trends_use_complete_years_once(spark):
    rows = [("s", y, m, str(y - 2000.0), str(y - 2000.0), "1.0") for y in range(2001, 2011) for m in range(1, 13)]
    rows += rows[:30] + [("s", 2011, 1, "99.0", "99.0", "99.0")]
    rows = [r if (r[1], r[2]) != (2005, 3) else (*r[:3], "---", *r[4:]) for r in rows]
    got = analysis.station_climate_trends(spark.createDataFrame(
        rows, "station string, yyyy int, mm int, tmax string, tmin string, rain string")).first()
    assert (got["first_year"], got["last_year"], got["years"]) == (2001, 2010, 10)
    assert abs(got["temp_trend_per_decade"] - 10) < 1e-9 and abs(got["rain_trend_per_decade"]) < 1e-9
