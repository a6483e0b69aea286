"""Analyses over the cleaned incidents, the star schema and the monthly table.

Counts per area use the fact at (crime_key, area_id) grain (``fact_pairs``),
so an area listed twice in the area dimension counts once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


from foglamp.functions import cleansing as C
from foglamp.functions import geo
from foglamp.operators import stats
from foglamp.operators.graph import components
from foglamp.sources.publish import written
from foglamp.plans import marts


def force_month_category_counts(incidents: DataFrame) -> DataFrame:
    """Cleaned incidents per (falls_within, year, month, crime_type), NULL a value."""
    return incidents.groupBy("falls_within", "year", "month", "crime_type").agg(
        F.count(F.lit(1)).alias("incidents"))


def outcome_share_by_force(incidents: DataFrame) -> DataFrame:
    """Share of each outcome among a force's incidents."""
    g = incidents.groupBy("falls_within", "outcome").agg(F.count(F.lit(1)).alias("incidents"))
    total = F.sum("incidents").over(Window.partitionBy("falls_within"))
    return g.select("falls_within", "outcome", "incidents", (F.col("incidents") / total).alias("share"))


def severity_index_by_area_month(pairs: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Severity-weighted index per (area, year, month)."""
    rows = marts.star_rows(pairs, dims)
    g = rows.groupBy("area_id", "year", "month").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count("severity").alias("scored"),
        F.coalesce(F.sum("severity"), F.lit(0)).cast("long").alias("severity_sum"),
    )
    return g.withColumn("mean_severity", F.when(F.col("scored") > 0, F.col("severity_sum") / F.col("scored")))


def theft_share_by_area_year(pairs: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Share of theft among located incidents per (area, year)."""
    rows = marts.star_rows(pairs, dims)
    g = rows.groupBy("area_id", "year").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count(F.when(F.col("is_stealing") == 1, 1)).alias("thefts"))
    return g.withColumn("theft_share", F.col("thefts") / F.col("incidents"))


def seasonal_profile(pairs: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """How an area's incidents of a category spread over the seasons."""
    rows = marts.star_rows(pairs, dims)
    g = rows.groupBy("area_id", "crime_type", "season").agg(F.count(F.lit(1)).alias("incidents"))
    total = F.sum("incidents").over(Window.partitionBy("area_id", "crime_type"))
    return g.withColumn("share", F.col("incidents") / total)


def calendar_years(dates: DataFrame) -> list[int]:
    """The calendar's years (a small, bounded list)."""
    return sorted(r[0] for r in dates.select("year").distinct().collect())


def year_over_year_change(pairs: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Yearly incidents per (area, category) for every calendar year, against the year before."""
    rows = marts.star_rows(pairs, dims)
    counts = rows.groupBy("area_id", "crime_type", "year").agg(F.count(F.lit(1)).alias("incidents"))
    years = calendar_years(dims["date"])
    grid = counts.select("area_id", "crime_type").distinct().select(
        "area_id", "crime_type", F.explode(F.array(*[F.lit(y) for y in years])).alias("year"))
    j = grid.join(counts, ["area_id", "crime_type", "year"], "left").withColumn(
        "incidents", F.coalesce(F.col("incidents"), F.lit(0)).cast("long"))
    w = Window.partitionBy("area_id", "crime_type").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("incidents").over(w))
    j = j.withColumn("previous", prev.cast("long"))
    ratio = F.when(F.col("previous") > 0, F.col("incidents") / F.col("previous") - 1)
    return j.select("area_id", "crime_type", "year", "incidents", "previous", ratio.alias("change_ratio"))


def incident_rate_per_1000(pairs: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Located incidents per 1,000 residents per dim_area row and year."""
    rows = pairs.join(dims["date"].select("date_id", "year"), "date_id")
    g = rows.groupBy("area_id", "year").agg(F.count(F.lit(1)).alias("incidents"))
    a = dims["area"].select("area_id", "la_name", "population")
    j = g.join(a, "area_id")
    rate = F.when(F.col("population") > 0, F.col("incidents") * 1000 / F.col("population"))
    return j.select("area_id", "la_name", "population", "year", "incidents", rate.alias("rate_per_1000"))


def top_areas_by_rate(pairs: DataFrame, dims: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """The ``k`` areas with the highest incident rate per resident, per category and year.

    A rank filter over a window lets Spark keep only the top rows of each
    group before the shuffle.
    """
    rows = marts.star_rows(pairs, dims)
    g = rows.groupBy("area_id", "crime_type", "year").agg(F.count(F.lit(1)).alias("incidents"))
    a = dims["area"].where(F.col("population") > 0).select("area_id", "population")
    j = g.join(a, "area_id").withColumn("rate", F.col("incidents") * 1000 / F.col("population"))
    w = Window.partitionBy("crime_type", "year").orderBy(F.desc("rate"), "area_id", "population")
    ranked = j.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("crime_type", "year", "rank", "area_id", "population", "incidents", "rate")


def deprivation_rate_correlation(pairs: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per category, correlation across areas of income deprivation and incidents per resident."""
    rows = marts.star_rows(pairs, dims)
    counts = rows.groupBy("area_id", "crime_type").agg(F.count(F.lit(1)).alias("_n"))
    types = sorted(r[0] for r in counts.select("crime_type").distinct().collect())
    entries = dims["area"].where(F.col("population") > 0).select("area_id", "population", "deprivation_rating")
    grid = entries.select("*", F.explode(F.array(*[F.lit(t) for t in types])).alias("crime_type"))
    j = grid.join(counts, ["area_id", "crime_type"], "left")
    rate = F.coalesce(F.col("_n"), F.lit(0)) * 1000 / F.col("population")
    j = j.withColumn("_rate", rate)
    return j.groupBy("crime_type").agg(
        F.count("deprivation_rating").alias("entries"),
        stats.correlation(F.col("deprivation_rating"), F.col("_rate")).alias("correlation"))


def weather_correlation_by_category(monthly: DataFrame) -> DataFrame:
    """Per category, correlation of normalised monthly incidents with each weather measure."""
    n = marts.normalise_counts(monthly)
    names = {"corr_temp": "average_temp", "corr_frost": "air_frost_days",
             "corr_sun": "hours_of_sun", "corr_rain": "rainfall"}
    return n.groupBy("crime_type").agg(
        F.count(F.lit(1)).alias("monthly_rows"),
        *[stats.correlation(F.col("normalised"), F.col(x)).alias(k) for k, x in names.items()])


def time_trend_slopes(monthly: DataFrame) -> DataFrame:
    """Per (area, category), the yearly linear trend of normalised monthly incidents."""
    n = marts.normalise_counts(monthly).withColumn("_t", F.col("year") * 12 + F.col("month") - 1)
    slope = F.when(stats.varies(F.col("_t")), F.try_divide(F.covar_pop("_t", "normalised"), F.var_pop("_t")) * 12)
    return n.groupBy("area_id", "crime_type").agg(F.count(F.lit(1)).alias("months"), slope.alias("slope_per_year"))


def location_hotspots(incidents: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` exact locations with most incidents in each force."""
    pts = incidents.where(F.col("longitude").isNotNull())
    g = pts.groupBy("falls_within", "longitude", "latitude").agg(F.count(F.lit(1)).alias("incidents"))
    w = Window.partitionBy("falls_within").orderBy(F.desc("incidents"), "longitude", "latitude")
    r = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return r.select("falls_within", "rank", "longitude", "latitude", "incidents")


def approx_distinct_locations_by_area(located: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct incident locations per area (HyperLogLog++)."""
    return located.groupBy("area_id").agg(
        F.approx_count_distinct(F.struct("longitude", "latitude"), rsd).alias("distinct_points"))


def approx_distinct_crime_ids_by_force(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct crime ids per cleaned responsible force."""
    _, fw = C.mutual_fill("reported_by", "falls_within")
    df = raw.where(F.col("crime_id").isNotNull() & (F.col("crime_id") != "")).select(
        fw.alias("falls_within"), "crime_id")
    return df.groupBy("falls_within").agg(F.approx_count_distinct("crime_id", rsd).alias("distinct_ids"))


def approx_monthly_count_quantiles(monthly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of monthly area counts per category."""
    q = F.percentile_approx("n", [0.25, 0.5, 0.75], accuracy)
    g = monthly.groupBy("crime_type").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return g.select("crime_type", "rows", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75"))


REGRESSORS = {"coef_temp": "average_temp", "coef_frost": "air_frost_days",
              "coef_sun": "hours_of_sun", "coef_rain": "rainfall"}
REGRESSION_SCHEMA = ("crime_type string, rows_used long, intercept double, coef_temp double, "
                     "coef_frost double, coef_sun double, coef_rain double")


def _solve_moments(pdf: pd.DataFrame) -> pd.DataFrame:
    """Solve the centred normal equations of one group from its moments."""
    row = pdf.iloc[0]
    xs = list(REGRESSORS.values())
    k = len(xs)
    out = {"crime_type": [row["crime_type"]], "rows_used": [int(row["rows_used"])],
           "intercept": [None], **{c: [None] for c in REGRESSORS}}
    if row["rows_used"] >= 5:
        sxx = np.array([[row[f"c_{min(i, j)}_{max(i, j)}"] for j in range(k)] for i in range(k)], dtype=float)
        sxy = np.array([row[f"cy_{i}"] for i in range(k)], dtype=float)
        scale = np.sqrt(np.clip(np.diag(sxx), 0, None))
        if np.all(scale > 0):
            corr = sxx / np.outer(scale, scale)
            if np.linalg.matrix_rank(corr, tol=1e-10) == k:
                beta = np.linalg.solve(sxx, sxy)
                means = np.array([row[f"m_{i}"] for i in range(k)], dtype=float)
                out["intercept"] = [float(row["m_y"] - means @ beta)]
                for c, b in zip(REGRESSORS, beta):
                    out[c] = [float(b)]
    return pd.DataFrame(out)


def weather_count_regression(monthly: DataFrame) -> DataFrame:
    """Per category, least squares of normalised monthly incidents on the four weather measures.

    Centred moments are aggregated per category in Spark; each category's
    small system is solved from its one row of moments.
    """
    n = marts.normalise_counts(monthly)
    xs = list(REGRESSORS.values())
    complete = n.where(F.expr(" AND ".join(f"{x} IS NOT NULL" for x in xs)))
    aggs = [F.count(F.lit(1)).alias("rows_used"), F.avg("normalised").alias("m_y")]
    for i, a in enumerate(xs):
        aggs.append(F.avg(a).alias(f"m_{i}"))
        aggs.append(F.covar_pop(a, "normalised").alias(f"cy_{i}"))
        for j in range(i, len(xs)):
            aggs.append(F.covar_pop(a, xs[j]).alias(f"c_{i}_{j}"))
    moments = complete.groupBy("crime_type").agg(*aggs)
    types = n.select("crime_type").distinct()
    moments = types.join(moments, "crime_type", "left").fillna({"rows_used": 0})
    return moments.groupBy("crime_type").applyInPandas(_solve_moments, REGRESSION_SCHEMA)


def flood_radius_incidents(incidents: DataFrame, floods: DataFrame, radius_km: float) -> DataFrame:
    """Incidents within ``radius_km`` of each flood event in the event's month.

    Events are a small table joined on (year, month), so each incident is
    compared only with the events of its own month.
    """
    ev = floods.select("event_id", F.col("year").alias("_ey"), F.col("month").alias("_em"),
                       F.col("longitude").alias("_elon"), F.col("latitude").alias("_elat"))
    pts = incidents.where(F.col("longitude").isNotNull())
    j = pts.join(ev, (F.col("year") == F.col("_ey")) & (F.col("month") == F.col("_em")))
    d = geo.great_circle_m(F.col("_elon"), F.col("_elat"), F.col("longitude"), F.col("latitude"))
    j = j.withColumn("distance_m", d).where(F.col("distance_m") <= F.lit(radius_km * 1000.0))
    return j.select("event_id", "crime_key", "crime_type", "distance_m")


def flood_impact_comparison(incidents: DataFrame, floods: DataFrame, dates: DataFrame,
                            radius_km: float) -> DataFrame:
    """Incidents near each flood in its month against the same calendar month of other years."""
    ev = floods.select("event_id", F.col("year").alias("_ey"), F.col("month").alias("_em"),
                       F.col("longitude").alias("_elon"), F.col("latitude").alias("_elat"))
    pts = incidents.where(F.col("longitude").isNotNull()).join(
        dates.select("year", "month"), ["year", "month"], "left_semi")
    j = pts.join(ev, F.col("month") == F.col("_em"))
    d = geo.great_circle_m(F.col("_elon"), F.col("_elat"), F.col("longitude"), F.col("latitude"))
    near = j.where(d <= F.lit(radius_km * 1000.0))
    per_year = near.groupBy("event_id", "_ey", "crime_type", "year").agg(F.count(F.lit(1)).alias("_c"))
    years_with_month = dates.groupBy(F.col("month").alias("_em")).agg(F.countDistinct("year").alias("_years"))
    ev_years = ev.join(years_with_month, "_em").select("event_id", "_years")
    g = per_year.groupBy("event_id", "_ey", "crime_type").agg(
        F.sum(F.when(F.col("year") == F.col("_ey"), F.col("_c")).otherwise(0)).alias("event_count"),
        F.sum(F.when(F.col("year") != F.col("_ey"), F.col("_c")).otherwise(0)).alias("_other_sum"),
    )
    g = g.join(ev_years, "event_id")
    other_years = (F.col("_years") - 1).cast("int")
    other_mean = F.when(other_years > 0, F.col("_other_sum") / other_years).otherwise(F.lit(0.0))
    g = g.withColumn("other_years", other_years).withColumn("other_mean", other_mean)
    ratio = F.when(F.col("other_mean") > 0, F.col("event_count") / F.col("other_mean"))
    return g.select("event_id", "crime_type", F.col("event_count").cast("long"), "other_years",
                    "other_mean", ratio.alias("ratio"))


def active_station_area_weather(distances: DataFrame, weather: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly area weather from the nearest stations that reported in that month.

    Stations, areas and months are reference data, so the (area, active
    station, month) table is bounded by their product, not by incident volume.
    """
    months = weather.join(dates.select("year", "month"), ["year", "month"], "left_semi")
    active = months.select("station", "longitude", "latitude", "year", "month").distinct()
    cand = distances.join(active, ["station", "longitude", "latitude"])
    w = Window.partitionBy("area_id", "year", "month")
    chosen = cand.withColumn("_min", F.min("distance_m").over(w)).where(F.col("distance_m") == F.col("_min"))
    chosen = chosen.select("area_id", "station", "longitude", "latitude", "year", "month")
    j = months.join(chosen, ["station", "longitude", "latitude", "year", "month"])
    g = j.groupBy("area_id", "year", "month").agg(
        F.avg("max_temp").alias("max_temp"), F.avg("min_temp").alias("min_temp"),
        F.avg("air_frost_days").alias("air_frost_days"), F.avg("rainfall").alias("rainfall"),
        F.avg("hours_of_sun").alias("hours_of_sun"))
    return g.select("area_id", "year", "month", "max_temp", "min_temp",
                    ((F.col("max_temp") + F.col("min_temp")) / 2).alias("average_temp"),
                    "air_frost_days", "rainfall", "hours_of_sun")


def monthly_count_forecast(monthly: DataFrame, area_weather: DataFrame, dates: DataFrame,
                           train_until_year: int | None = None, prior_months: float = 24.0) -> DataFrame:
    """Forecast each calendar month of the next year per (area, category).

    The level is the mean count over all past calendar months, empty ones
    included. Most areas have few incidents of a category, so the level is
    drawn towards what the area's and the category's totals suggest, with the
    weight of ``prior_months`` months. It then follows the category's latest
    year and its response to temperature: the slope, pooled over all areas, of
    a month's count relative to the level on its temperature anomaly. Expected
    temperatures are the area's means by calendar month. Every area and
    category of the past gets a row per month. With ``train_until_year`` only
    months up to that year are used, so the year after it can be scored.
    """
    last = train_until_year if train_until_year is not None else monthly.agg(F.max("year")).first()[0]
    past = dates.where(F.col("year") <= last).select("date_id", "year", "month").dropDuplicates(["year", "month"])
    monthly = monthly.where(F.col("year") <= last)
    months = past.agg(F.count(F.lit(1)).alias("_months"), F.count_if(F.col("year") == last).alias("_latest"))
    groups = monthly.groupBy("area_id", "crime_type").agg(F.sum("n").alias("_n"))
    areas = groups.groupBy("area_id").agg(F.sum("_n").alias("_area_n"))
    kinds = monthly.groupBy("crime_type").agg(
        F.sum("n").alias("_kind_n"), F.sum(F.when(F.col("year") == last, F.col("n")).otherwise(0.0)).alias("_latest_n"))
    total = kinds.agg(F.sum("_kind_n").alias("_all_n"))
    grid = areas.join(kinds).join(total).join(months).join(groups, ["area_id", "crime_type"], "left")
    usual = F.col("_area_n") * F.col("_kind_n") / F.col("_all_n") / F.col("_months")
    level = (F.coalesce("_n", F.lit(0.0)) + prior_months * usual) / (F.col("_months") + prior_months)
    growth = F.try_divide(F.col("_latest_n") / F.col("_latest"), F.col("_kind_n") / F.col("_months"))
    levels = grid.select("area_id", "crime_type", level.alias("_level"), F.coalesce(growth, F.lit(1.0)).alias("_growth"))
    weather = area_weather.join(past, "date_id").select("area_id", "year", "month", "average_temp")
    normal = weather.groupBy("area_id").agg(F.avg("average_temp").alias("_mean_t"))
    expected = weather.groupBy("area_id", "month").agg(F.avg("average_temp").alias("expected_temp"))
    # Counts and anomalies by category and month of the calendar: the response needs no row per area.
    warmth = weather.join(normal, "area_id").groupBy("year", "month").agg(
        F.avg(F.col("average_temp") - F.col("_mean_t")).alias("_anomaly"))
    by_month = kinds.join(warmth).join(monthly.groupBy("crime_type", "year", "month").agg(F.sum("n").alias("_month_n")),
                                       ["crime_type", "year", "month"], "left")
    count = F.coalesce("_month_n", F.lit(0.0))
    share = F.try_divide(count, F.avg(count).over(Window.partitionBy("crime_type", "year")))
    response = by_month.select("crime_type", "_anomaly", share.alias("_share")).groupBy("crime_type").agg(
        stats.slope_pairwise(F.col("_share"), F.col("_anomaly")).alias("_slope"))
    j = levels.join(response, "crime_type").join(normal, "area_id").join(expected, "area_id")
    warm = F.coalesce(F.col("_slope") * (F.col("expected_temp") - F.col("_mean_t")), F.lit(0.0))
    return j.select("area_id", "crime_type", F.lit(last + 1).alias("year"), "month", "expected_temp",
                    F.greatest(F.col("_level") * F.col("_growth") * (1 + warm), F.lit(0.0)).alias("forecast_n"))


def hotspot_clusters(incidents: DataFrame, cell_deg: float = 0.01, min_incidents: int = 5) -> DataFrame:
    """Spatial hotspot clusters per force: connected groups of dense grid cells.

    Incidents are counted per (force, grid cell); cells with at least
    ``min_incidents`` are dense. Dense cells that touch, also at a corner, form
    one cluster. Returns one row per cluster with its size, centre and extent.
    """
    force = F.coalesce(F.col("falls_within"), F.lit("\u0000"))
    cell = F.struct(force.alias("force"), F.floor(F.col("longitude") / cell_deg).alias("cx"),
                    F.floor(F.col("latitude") / cell_deg).alias("cy"))
    cells = incidents.where(F.col("longitude").isNotNull()).groupBy(cell.alias("cell")).agg(
        F.first("falls_within", ignorenulls=True).alias("falls_within"),
        F.count(F.lit(1)).alias("incidents"), F.sum("longitude").alias("_slon"), F.sum("latitude").alias("_slat"),
        F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"),
        F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"))
    dense = written(cells.where(F.col("incidents") >= min_incidents))
    # Half of the eight neighbours: the others see the same pair from their side.
    beside = F.array(*[F.struct(F.col("cell.force").alias("force"), (F.col("cell.cx") + dx).alias("cx"),
                                (F.col("cell.cy") + dy).alias("cy")) for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1))])
    pairs = dense.select(F.col("cell").alias("a"), F.explode(beside).alias("b")).join(
        dense.select(F.col("cell").alias("b")), "b", "left_semi")
    clusters = components(pairs).withColumnRenamed("node", "cell")
    g = dense.join(clusters, "cell", "left").groupBy(F.coalesce("component", "cell").alias("label")).agg(
        F.first("falls_within", ignorenulls=True).alias("falls_within"),
        F.count(F.lit(1)).alias("cells"), F.sum("incidents").alias("incidents"),
        (F.sum("_slon") / F.sum("incidents")).alias("centre_lon"),
        (F.sum("_slat") / F.sum("incidents")).alias("centre_lat"),
        F.min("min_lon").alias("min_lon"), F.max("max_lon").alias("max_lon"),
        F.min("min_lat").alias("min_lat"), F.max("max_lat").alias("max_lat"))
    return g.select("falls_within", F.concat_ws(":", F.col("label.cx"), F.col("label.cy")).alias("cluster_id"),
                    "cells", "incidents", "centre_lon", "centre_lat", "min_lon", "max_lon", "min_lat", "max_lat")


FLOOD_RADIUS_KM = 10.0


def station_climate_trends(readings: DataFrame) -> DataFrame:
    """Per station, the long-run trend of yearly mean temperature and rainfall.

    Uses the whole record, not only recent years. Repeated readings count once.
    A year counts for a measure only when all twelve months have it, so gaps
    shift no yearly value; temperature and rainfall are judged apart. Slopes
    are least squares per decade over those years.
    """
    r = readings.select("station", F.col("yyyy").alias("year"), F.col("mm").alias("month"),
                        ((C.plain_number("tmax") + C.plain_number("tmin")) / 2).alias("t"),
                        C.plain_number("rain").alias("rain"))
    months = r.groupBy("station", "year", "month").agg(F.max("t").alias("t"), F.max("rain").alias("rain"))
    full = lambda c, value: F.when(F.count(c) == 12, value)
    yearly = months.groupBy("station", "year").agg(
        full("t", F.avg("t")).alias("mean_temp"), full("rain", F.sum("rain")).alias("rainfall"))
    year = F.col("year").cast("double")
    known = yearly.where(F.col("mean_temp").isNotNull() | F.col("rainfall").isNotNull())
    return known.groupBy("station").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count(F.lit(1)).alias("years"),
        F.avg("mean_temp").alias("mean_temp"),
        (stats.slope_pairwise(F.col("mean_temp"), year) * 10).alias("temp_trend_per_decade"),
        (stats.slope_pairwise(F.col("rainfall"), year) * 10).alias("rain_trend_per_decade"),
    )


def force_area_reach(located: DataFrame) -> DataFrame:
    """Per responsible force, how many areas its located incidents fall in and how concentrated they are.

    Counts (incident, area) pairs per (force, area) with a partial aggregate,
    then per force: areas reached, pairs, the busiest area and its share.
    """
    per = located.groupBy("falls_within", "area_id").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("falls_within").orderBy(F.desc("_n"), "area_id")
    ranked = per.withColumn("_r", F.row_number().over(w))
    g = ranked.groupBy("falls_within").agg(
        F.count(F.lit(1)).alias("areas"), F.sum("_n").alias("pairs"),
        F.max(F.when(F.col("_r") == 1, F.col("area_id"))).alias("top_area_id"),
        F.max(F.when(F.col("_r") == 1, F.col("_n"))).alias("_top"))
    return g.select("falls_within", "areas", "pairs", "top_area_id",
                    (F.col("_top") / F.col("pairs")).alias("top_area_share"))


def area_density_by_force(incidents: DataFrame, located_points: DataFrame, area_dim: DataFrame, km2: DataFrame) -> DataFrame:
    """People per square kilometre where each force's incidents happen.

    Every incident counts once for each area that contains its point and has a
    known density, so busy areas weigh more. Forces without such an incident
    have no mean. Incidents are summed up by point before they meet the areas.
    """
    density = area_dim.groupBy("area_id").agg(F.avg("population").alias("_people")).join(km2, "area_id").select(
        "area_id", F.try_divide("_people", "area_km2").alias("_density")).where("_density IS NOT NULL")
    points = incidents.groupBy("falls_within", "longitude", "latitude").agg(F.count(F.lit(1)).alias("_n"))
    areas = located_points.join(density, "area_id")
    return points.join(areas, ["longitude", "latitude"], "left").groupBy("falls_within").agg(
        F.coalesce(F.sum(F.when(F.col("area_id").isNotNull(), F.col("_n"))), F.lit(0)).alias("pairs"),
        F.count_distinct("area_id").alias("areas"),
        F.least(F.max("_density"), F.greatest(F.min("_density"), F.try_divide(
            F.sum(F.col("_n") * F.col("_density")), F.sum(F.when(F.col("area_id").isNotNull(), F.col("_n")))))).alias("people_per_km2"))


def incident_outcome_history(records: DataFrame) -> DataFrame:
    """Every outcome that each incident has had, with the time span in which it was current.

    Records without an id have no history. Of records published at the same
    time the greatest outcome counts. Neighbouring times with the same outcome
    form one version; an outcome that returns later starts a new one.
    """
    at = records.where(F.col("crime_id") != "").groupBy("crime_id", "published_at").agg(
        C.blank_to_null(F.max("last_outcome_category")).alias("outcome"))
    order = Window.partitionBy("crime_id").orderBy("published_at")
    before = at.withColumn("_first", F.row_number().over(order) == 1).withColumn("_before", F.lag("outcome").over(order))
    starts = before.where(F.col("_first") | ~F.col("outcome").eqNullSafe(F.col("_before")))
    until = F.lead("published_at").over(order)
    return starts.select("crime_id", F.row_number().over(order).alias("version"), "outcome",
                         F.col("published_at").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"))
