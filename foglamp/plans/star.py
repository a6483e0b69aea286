"""Star schema: dimensions, area weather and the incident fact table.

Dimensions are small (bounded by distinct labels, areas or months) and are
broadcast into the fact build after a size check, so building the fact never
shuffles the incident table: only its distinct locations are shuffled, for
the spatial join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foglamp import rules
from foglamp.functions import cleansing as C
from foglamp.operators import keys, spatial
from foglamp.operators import relational as R

LABEL_DIMENSIONS = {
    "outcome": "outcome_id",
    "reported_by": "reported_by_id",
    "falls_within": "falls_within_id",
    "crime_type": "crime_type_id",
}


def label_dimension(incidents: DataFrame, label: str, key: str) -> DataFrame:
    """Distinct labels, NULL included, keyed 1..n by label (NULL first, code-point order)."""
    distinct = incidents.select(label).distinct()
    return keys.ordered_keys(distinct, key, [F.col(label).asc_nulls_first()]).select(label, key)


def dim_outcome(incidents: DataFrame) -> DataFrame:
    return label_dimension(incidents, "outcome", "outcome_id")


def dim_reported_by(incidents: DataFrame) -> DataFrame:
    return label_dimension(incidents, "reported_by", "reported_by_id")


def dim_falls_within(incidents: DataFrame) -> DataFrame:
    return label_dimension(incidents, "falls_within", "falls_within_id")


def dim_crime_type(incidents: DataFrame, scores=rules.SEVERITY, thefts=rules.THEFT_CATEGORIES,
                   correlated=rules.CORRELATION_CATEGORIES) -> DataFrame:
    """Category dimension with severity score, theft flag and weather-correlation flag."""
    d = label_dimension(incidents, "crime_type", "crime_type_id")
    return d.select(
        "crime_type", "crime_type_id",
        C.severity_score("crime_type", scores).alias("severity"),
        C.membership_flag("crime_type", thefts).alias("is_stealing"),
        C.membership_flag("crime_type", correlated).alias("shows_correlation"),
    )


def dim_date(calendar: DataFrame) -> DataFrame:
    """Month dimension: date_id 1..n in (year, month) order, with the season."""
    d = keys.ordered_keys(calendar.select("year", "month"), "date_id", [F.col("year"), F.col("month")])
    return d.select("date_id", "year", "month", C.season("month").alias("season"))


def dim_area(areas: DataFrame, population: DataFrame, deprivation: DataFrame,
             excluded=rules.EXCLUDED_AREA_IDS, measurement: str = rules.DEPRIVATION_MEASUREMENT,
             domain: str = rules.DEPRIVATION_DOMAIN) -> DataFrame:
    """Areas outside the excluded id range with population and income deprivation.

    Areas pair with every population row of the same trimmed name (inner) and
    every matching deprivation row (left); repeated lookup rows repeat areas.
    The area id stays the source id.
    """
    lo, hi = excluded
    a = R.exclude_range(areas, "area_id", lo, hi).select("area_id", "la_code", "la_name")
    with_pop = R.join_population(a, population)
    with_dep = R.join_indicator(with_pop, deprivation, measurement, domain, "deprivation_rating")
    return with_dep.select("area_id", "la_code", "la_name", "population", "deprivation_rating")


def weather_stations(weather: DataFrame) -> DataFrame:
    """Distinct station positions of the cleaned weather table."""
    return weather.select("station", "longitude", "latitude").distinct()


def area_station_distances(areas: DataFrame, weather: DataFrame) -> DataFrame:
    """Metres from every station to every area polygon, 0 inside or on it."""
    d = spatial.area_point_distances(areas.select("area_id", "boundary"), weather_stations(weather))
    return d.select("area_id", "station", "longitude", "latitude", "distance_m")


def nearest_station_distance(distances: DataFrame) -> DataFrame:
    """Least station distance per area, over all time."""
    return distances.groupBy("area_id").agg(F.min("distance_m").alias("min_distance_m"))


def station_area_assignment(distances: DataFrame) -> DataFrame:
    """Stations at the area's least distance: all inside ones, else the nearest, ties kept.

    The distance column is compared with its own minimum, never recomputed,
    so exact ties survive.
    """
    w = Window.partitionBy("area_id")
    return distances.withColumn("_min", F.min("distance_m").over(w)).where(
        F.col("distance_m") == F.col("_min")).drop("_min")


def join_calendar(df: DataFrame, dates: DataFrame, year: str = "year", month: str = "month") -> DataFrame:
    """Inner join with the month dimension: adds date_id, drops rows outside the calendar."""
    d = dates.select(F.col("year").alias("_dy"), F.col("month").alias("_dm"), "date_id")
    return df.join(d, (F.col(year) == F.col("_dy")) & (F.col(month) == F.col("_dm"))).drop("_dy", "_dm")


def area_month_means(weather: DataFrame, assignment: DataFrame) -> DataFrame:
    """NULL-skipping means of the five measures per area and month over assigned stations."""
    st = assignment.select("area_id", "station", F.col("longitude").alias("_lon"), F.col("latitude").alias("_lat"))
    joined = weather.join(
        st,
        (weather["station"] == st["station"]) & (F.col("longitude") == F.col("_lon"))
        & (F.col("latitude") == F.col("_lat")),
    )
    g = joined.groupBy("area_id", "year", "month").agg(
        F.avg("max_temp").alias("max_temp"), F.avg("min_temp").alias("min_temp"),
        F.avg("air_frost_days").alias("air_frost_days"), F.avg("rainfall").alias("rainfall"),
        F.avg("hours_of_sun").alias("hours_of_sun"),
    )
    return g.withColumn("average_temp", (F.col("max_temp") + F.col("min_temp")) / 2)


def dim_area_weather(weather: DataFrame, assignment: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly weather per area for calendar months with readings, keyed by (area, date)."""
    means = join_calendar(area_month_means(weather, assignment), dates)
    keyed = keys.ordered_keys(means, "weather_id", [F.col("area_id"), F.col("date_id")])
    return keyed.select("area_id", "date_id", "weather_id", "max_temp", "min_temp", "average_temp",
                        "air_frost_days", "rainfall", "hours_of_sun")


FACT_COLUMNS = ("crime_key", "date_id", "reported_by_id", "falls_within_id", "crime_type_id",
                "area_id", "weather_id", "outcome_id", "longitude", "latitude")


def lookup_keys(df: DataFrame, dims: dict[str, DataFrame],
                labels: tuple[str, ...] = ("reported_by", "falls_within", "crime_type")) -> DataFrame:
    """Label to surrogate key by inner joins; plain equality, so NULL labels drop the row."""
    for label in labels:
        key = LABEL_DIMENSIONS[label]
        d = dims[label].select(F.col(label).alias("_l"), key)
        df = df.join(d, F.col(label) == F.col("_l")).drop("_l")
    return df


def lookup_optional(df: DataFrame, dim: DataFrame, on: str, key: str) -> DataFrame:
    """Left join from label to key with ``==`` (not NULL-safe): a NULL label gets a NULL key."""
    d = dim.select(F.col(on).alias("_l"), key)
    return df.join(d, F.col(on) == F.col("_l"), how="left").drop("_l")


def resolve_labels(incidents: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Calendar and label keys: inner joins for forces and category, left join for outcome."""
    df = lookup_keys(join_calendar(incidents, dims["date"]), dims)
    return lookup_optional(df, dims["outcome"], "outcome", "outcome_id")


def attach_area_weather(df: DataFrame, area_weather: DataFrame) -> DataFrame:
    """Inner join on (area, month) with the area weather; rows without weather drop."""
    w = area_weather.select(F.col("area_id").alias("_wa"), F.col("date_id").alias("_wd"), "weather_id")
    return df.join(w, (F.col("area_id") == F.col("_wa")) & (F.col("date_id") == F.col("_wd"))).drop(
        "_wa", "_wd")


def fact_pairs(incidents: DataFrame, areas: DataFrame, dims: dict[str, DataFrame],
               index: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """One row per (incident, area of dim_area) pair of the fact, each area once.

    This is the fact at (crime_key, area_id) grain, which the monthly marts
    count; ``build_fact`` repeats rows for areas listed twice in dim_area.
    Labels are resolved before the spatial join so that only usable
    incidents are located.
    """
    labelled = resolve_labels(incidents, dims)
    located = spatial.point_in_area(labelled, areas.select("area_id", "boundary"), index=index)
    return fact_pairs_from_located(located, dims, labelled=True)


def fact_pairs_from_located(located: DataFrame, dims: dict[str, DataFrame], labelled: bool = False) -> DataFrame:
    """The fact at (crime_key, area_id) grain from incidents already paired with areas."""
    area_ids = dims["area"].select("area_id").distinct()
    df = located.join(area_ids, "area_id", how="left_semi")
    if not labelled:
        df = resolve_labels(df, dims)
    return attach_area_weather(df, dims["area_weather"]).select(*FACT_COLUMNS)


def build_fact(pairs: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The incident fact: each pair once per dim_area row of its area."""
    ids = dims["area"].select(F.col("area_id").alias("_a"))
    return pairs.join(ids, F.col("area_id") == F.col("_a")).select(*FACT_COLUMNS)


def bridge_codes(bridge: DataFrame, area_dim: DataFrame) -> DataFrame:
    """Small-area code to area id: one row per lookup row and dim_area row of its name."""
    names = bridge.select(F.col("lsoacode").alias("_code"), C.trim_spaces("name").alias("_name"))
    codes = names.join(area_dim.select("area_id", "la_name"), F.col("_name") == F.col("la_name"))
    return codes.select("_code", "area_id")


def lsoa_bridge_assignment(incidents: DataFrame, bridge: DataFrame, area_dim: DataFrame) -> DataFrame:
    """Areas of incidents through the small-area lookup: exact code, trimmed name.

    The lookup is reference data (one row per small area)
    after a size check, else joined by a planner-chosen equi-join.
    """
    codes = bridge_codes(bridge, area_dim)
    return incidents.join(codes, F.col("lsoa_code") == F.col("_code")).drop("_code")


def fact_pairs_by_lookup(incidents: DataFrame, bridge: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The fact with areas from the small-area lookup instead of the polygon test."""
    labelled = resolve_labels(incidents, dims)
    assigned = lsoa_bridge_assignment(labelled, bridge, dims["area"])
    return attach_area_weather(assigned, dims["area_weather"]).select(*FACT_COLUMNS)


def flood_events_table(events: DataFrame, dates: DataFrame) -> DataFrame:
    """Flood events in calendar months with the calendar's date key (one row per event).

    Should the calendar list a month twice, the event takes the month's first date key.
    """
    first_keys = dates.groupBy("year", "month").agg(F.min("date_id").alias("date_id"))
    j = join_calendar(events.drop("date_id"), first_keys)
    return j.select("event_id", "location", "year", "month", "date_id", "longitude", "latitude")


def events_outside_calendar(events: DataFrame, dates: DataFrame) -> DataFrame:
    """Flood events whose month has no date key in the calendar."""
    d = dates.select(F.col("year").alias("_dy"), F.col("month").alias("_dm"))
    cond = (F.col("year") == F.col("_dy")) & (F.col("month") == F.col("_dm"))
    return events.join(d, cond, "left_anti")
