"""Checks and audits of the star schema and of the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foglamp import schemas
from foglamp.functions import cleansing as C
from foglamp.operators import quality


FACT_PARENTS = (
    ("outcome_id", "dim_outcome", "outcome"),
    ("area_id", "dim_area", "area"),
    ("crime_type_id", "dim_crime_type", "crime_type"),
    ("date_id", "dim_date", "date"),
    ("falls_within_id", "dim_falls_within", "falls_within"),
    ("reported_by_id", "dim_reported_by", "reported_by"),
    ("weather_id", "dim_area_weather", "area_weather"),
)


def fact_orphan_keys(fact: DataFrame, floods: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Orphan counts of the eight foreign keys of the star schema.

    The seven keys of the fact are checked in one pass over the fact.
    """
    parents = {col: (dims[dim], col) for col, _, dim in FACT_PARENTS}
    names = {col: f"{table}.{col}" for col, table, _ in FACT_PARENTS}
    fact_report = quality.orphan_counts(fact, parents)
    fact_report = fact_report.select(
        F.concat(F.lit("build_fact."), F.col("child_key")).alias("child"),
        quality_parent(names).alias("parent"), "orphans")
    flood = quality.orphan_keys(floods, "date_id", dims["date"], "date_id").select(
        F.lit("flood_events_table.date_id").alias("child"), F.lit("dim_date.date_id").alias("parent"), "orphans")
    return fact_report.unionByName(flood)


def quality_parent(names: dict[str, str]):
    """Parent name of each checked fact column."""
    return C.lookup(F.col("child_key"), names)


def duplicate_keys_report(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """NULL or repeated primary-key values of the built tables."""
    return quality.union_reports(
        ({"key": f"{name}.{col}"}, quality.duplicate_keys(df, col)) for name, (df, col) in tables.items()
    )


def located_points(located: DataFrame) -> DataFrame:
    """Distinct (longitude, latitude, area_id) of located incidents.

    Whether and where an incident is located depends only on its point, so
    the checks below work on points and pre-aggregated incident counts
    instead of shuffling incidents by key.
    """
    return located.select("longitude", "latitude", "area_id").distinct()


def fact_loss_report(incidents: DataFrame, located: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Incidents and fact rows surviving each cumulative filter of the fact build.

    ``located`` pairs incidents with clean_boundaries areas (point_in_area).
    The first three stages are conditional counts over the incidents; the
    last two are computed from incident counts per (point, month), joined to
    the areas of each point and their weather. Incidents count once; rows
    follow the fact's multiplicity (date keys of the month, dim_area rows of
    the area).
    """
    cal = dims["date"].groupBy("year", "month").agg(F.count(F.lit(1)).alias("_dm"))
    inc = incidents.join(cal, ["year", "month"], how="left")
    labelled = (F.col("_dm").isNotNull() & F.col("reported_by").isNotNull()
                & F.col("falls_within").isNotNull() & F.col("crime_type").isNotNull())
    first = inc.agg(
        F.count(F.lit(1)).alias("cleaned"),
        F.count("_dm").alias("in_calendar_i"),
        F.coalesce(F.sum("_dm"), F.lit(0)).alias("in_calendar_r"),
        F.count(F.when(labelled, 1)).alias("labelled_i"),
        F.coalesce(F.sum(F.when(labelled, F.col("_dm"))), F.lit(0)).alias("labelled_r"),
    )
    per_point = inc.where(labelled & F.col("longitude").isNotNull()).groupBy(
        "longitude", "latitude", "year", "month").agg(F.count(F.lit(1)).alias("_n"))
    mult = dims["area"].groupBy("area_id").agg(F.count(F.lit(1)).alias("_mult"))
    pts = located_points(located).join(mult, "area_id")
    aw = dims["area_weather"].select("area_id", "date_id", F.lit(True).alias("_w"))
    j = per_point.join(pts, ["longitude", "latitude"])
    j = j.join(dims["date"].select("year", "month", "date_id"), ["year", "month"])
    j = j.join(aw, ["area_id", "date_id"], how="left")
    per = j.groupBy("longitude", "latitude", "year", "month", "_n").agg(
        F.sum("_mult").alias("_rows_loc"),
        F.coalesce(F.sum(F.when(F.col("_w"), F.col("_mult"))), F.lit(0)).alias("_rows_w"))
    second = per.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("located_i"),
        F.coalesce(F.sum(F.col("_n") * F.col("_rows_loc")), F.lit(0)).alias("located_r"),
        F.coalesce(F.sum(F.when(F.col("_rows_w") > 0, F.col("_n"))), F.lit(0)).alias("weather_i"),
        F.coalesce(F.sum(F.col("_n") * F.col("_rows_w")), F.lit(0)).alias("weather_r"),
    )
    s = first.join(second)

    def stage(name, incidents_col, rows_col):
        return F.struct(F.lit(name).alias("stage"), F.col(incidents_col).cast("long").alias("incidents"),
                        F.col(rows_col).cast("long").alias("rows"))

    stages = F.array(
        stage("cleaned", "cleaned", "cleaned"),
        stage("in_calendar", "in_calendar_i", "in_calendar_r"),
        stage("labelled", "labelled_i", "labelled_r"),
        stage("located", "located_i", "located_r"),
        stage("with_weather", "weather_i", "weather_r"),
    )
    return s.select(F.inline(stages)).select("stage", "incidents", "rows")


def area_weather_gaps(incidents_located: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """(area, calendar month) pairs without area weather, with incidents located there.

    The area x month grid is reference-sized (areas times calendar months).
    """
    months = dims["date"].count()
    areas = dims["area"].select("area_id").distinct()
    grid = areas.select("area_id", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("date_id"))
    grid = grid.join(dims["date"].select("date_id", "year", "month"), "date_id")
    gaps = grid.join(dims["area_weather"].select("area_id", "date_id"), ["area_id", "date_id"], "left_anti")
    counts = incidents_located.groupBy("area_id", "year", "month").agg(
        F.count(F.lit(1)).alias("located_incidents"))
    j = gaps.join(counts, ["area_id", "year", "month"], "left")
    return j.select("area_id", "year", "month",
                    F.coalesce(F.col("located_incidents"), F.lit(0)).cast("long").alias("located_incidents"))


def border_points(located: DataFrame) -> DataFrame:
    """Points lying in two or more areas, with their sorted area ids."""
    g = located_points(located).groupBy("longitude", "latitude").agg(
        F.array_sort(F.collect_set("area_id")).alias("area_ids"))
    return g.where(F.size("area_ids") >= 2)


def border_incidents(incidents: DataFrame, located: DataFrame) -> DataFrame:
    """Incidents whose point is in two or more areas, with the sorted area ids."""
    j = incidents.select("crime_key", "longitude", "latitude").join(border_points(located), ["longitude", "latitude"])
    return j.select("crime_key", "longitude", "latitude", "area_ids", F.size("area_ids").alias("area_count"))


def unlocated_incidents_by_force(incidents: DataFrame, located: DataFrame) -> DataFrame:
    """Per force: incidents, without a point, with a point in no area, and located."""
    hit = located_points(located).select("longitude", "latitude").distinct().withColumn("_hit", F.lit(True))
    per = incidents.groupBy("falls_within", "longitude", "latitude").agg(F.count(F.lit(1)).alias("_n"))
    j = per.join(hit, ["longitude", "latitude"], how="left")
    return j.groupBy("falls_within").agg(
        F.sum("_n").alias("incidents"),
        F.coalesce(F.sum(F.when(F.col("longitude").isNull(), F.col("_n"))), F.lit(0)).alias("no_point"),
        F.coalesce(F.sum(F.when(F.col("longitude").isNotNull() & F.col("_hit").isNull(), F.col("_n"))),
                   F.lit(0)).alias("no_area"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("_n"))), F.lit(0)).alias("located"),
    )


def bridge_vs_spatial_comparison(incidents: DataFrame, located: DataFrame, bridge_codes: DataFrame) -> DataFrame:
    """Per force, how the lookup-table areas compare with the spatial join.

    ``located`` holds spatial (point, area) pairs restricted to dim_area
    areas; ``bridge_codes`` maps cleaned small-area codes to dim_area areas.
    Areas depend only on the point and the code, so incidents are counted per
    (force, point, code) first.
    """
    s = located_points(located).groupBy("longitude", "latitude").agg(F.collect_set("area_id").alias("_s"))
    b = bridge_codes.groupBy(F.col("_code").alias("lsoa_code")).agg(F.collect_set("area_id").alias("_b"))
    per = incidents.groupBy("falls_within", "longitude", "latitude", "lsoa_code").agg(
        F.count(F.lit(1)).alias("_n"))
    j = per.join(s, ["longitude", "latitude"], how="left")
    j = j.join(b, "lsoa_code", how="left")
    has_s, has_b = F.col("_s").isNotNull(), F.col("_b").isNotNull()
    agree = has_s & has_b & F.arrays_overlap(F.col("_s"), F.col("_b"))

    def n_if(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("long")

    return j.groupBy("falls_within").agg(
        F.sum("_n").cast("long").alias("incidents"),
        n_if(has_s).alias("spatial"), n_if(has_b).alias("bridge"), n_if(agree).alias("agree"),
        n_if(has_s & ~has_b).alias("spatial_only"), n_if(has_b & ~has_s).alias("bridge_only"),
    )


def station_coverage_report(readings: DataFrame, weather: DataFrame, dates: DataFrame) -> DataFrame:
    """Per station: first and last month of clean readings and calendar months covered."""
    stations = readings.select("station").distinct()
    ym = F.col("year") * 100 + F.col("month")
    span = weather.groupBy("station").agg(F.min(ym).alias("_first"), F.max(ym).alias("_last"))
    months = weather.select("station", "year", "month").distinct().join(
        dates.select("year", "month"), ["year", "month"])
    covered = months.groupBy("station").agg(F.count(F.lit(1)).alias("calendar_months_covered"))
    total = dates.count()
    j = stations.join(span, "station", "left").join(covered, "station", "left")
    cov = F.coalesce(F.col("calendar_months_covered"), F.lit(0)).cast("long")
    return j.select(
        "station",
        (F.col("_first") / 100).cast("int").alias("first_year"), (F.col("_first") % 100).cast("int").alias("first_month"),
        (F.col("_last") / 100).cast("int").alias("last_year"), (F.col("_last") % 100).cast("int").alias("last_month"),
        cov.alias("calendar_months_covered"), (F.lit(total) - cov).cast("long").alias("calendar_months_missing"),
    )


def repeated_incident_report(raw: DataFrame) -> DataFrame:
    """Per force: records, exact repeats and re-issued crime ids.

    Exact repeats are rows minus distinct rows; a re-issued id occurs in two or
    more rows that differ in some column. The distinct rows are counted after a
    map-side partial aggregation on the full row.
    """
    _, fw = C.mutual_fill("reported_by", "falls_within")
    cols = list(schemas.INCIDENT_REPORTS.fieldNames())
    rows = raw.select(*cols, fw.alias("_force"))
    distinct_rows = rows.groupBy(*cols, "_force").agg(F.count(F.lit(1)).alias("_copies"))
    per_force = distinct_rows.groupBy("_force").agg(
        F.sum("_copies").alias("records"), (F.sum("_copies") - F.count(F.lit(1))).alias("exact_repeats"))
    has_id = F.col("crime_id").isNotNull() & (F.col("crime_id") != "")
    versions = distinct_rows.where(has_id).groupBy("_force", "crime_id").agg(F.count(F.lit(1)).alias("_v"))
    reissued = versions.where(F.col("_v") >= 2).groupBy("_force").agg(F.count(F.lit(1)).alias("reissued_ids"))
    j = per_force.join(reissued, per_force["_force"].eqNullSafe(reissued["_force"]), "left")
    return j.select(per_force["_force"].alias("falls_within"), F.col("records").cast("long"),
                    F.col("exact_repeats").cast("long"),
                    F.coalesce(F.col("reissued_ids"), F.lit(0)).cast("long").alias("reissued_ids"))


def late_release_report(raw: DataFrame, lag_months: int = 2) -> DataFrame:
    """Records per (force, incident month) and how many arrived late.

    Late means published on or after the first day of the month ``lag_months``
    after the incident month: with two, January is late from 1 March.
    """
    year, month = C.split_period("month")
    _, fw = C.mutual_fill("reported_by", "falls_within")
    df = raw.select(fw.alias("falls_within"), year.alias("year"), month.alias("month"), "published_at")
    df = df.where(F.col("year").isNotNull() & F.col("month").between(1, 12))
    due = F.col("year") * 12 + F.col("month") - 1 + lag_months
    late = (F.year("published_at") * 12 + F.month("published_at") - 1) >= due
    return df.groupBy("falls_within", "year", "month").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(late, 1)).alias("late_records"))
