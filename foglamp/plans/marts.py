"""Reporting marts over the star schema.

The monthly table (incidents per area, category and month, with the month's
weather) is the only aggregation over fact rows; the normalisations, slopes
and series all work on it, so the fact is aggregated once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foglamp import rules
from foglamp.operators import spatial, stats
from foglamp.operators.relational import period_slice

WEATHER = ("average_temp", "air_frost_days", "hours_of_sun", "rainfall")
SLOPES = {"slope_temp": "average_temp", "slope_frost": "air_frost_days",
          "slope_sun": "hours_of_sun", "slope_rain": "rainfall"}


def star_rows(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with year, month, season, category label and the area weather values."""
    d = dims["date"].select("date_id", "year", "month", "season")
    c = dims["crime_type"].select("crime_type_id", "crime_type", "severity", "is_stealing")
    w = dims["area_weather"].select("weather_id", *WEATHER)
    df = fact.join(d, "date_id")
    df = df.join(c, "crime_type_id")
    return df.join(w, "weather_id")


def resolved_fact(pairs: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The fact with labels, area facts and weather values in place of keys, one row per fact row.

    ``pairs`` is the fact at (crime_key, area_id) grain; an area listed twice
    in the area dimension gives a row for each of its entries.
    """
    df = star_rows(pairs, dims).join(dims["area"], "area_id").join(dims["reported_by"], "reported_by_id").join(
        dims["falls_within"], "falls_within_id").join(dims["outcome"], "outcome_id", "left")
    return df.select("year", "month", "season", "reported_by", "falls_within", "crime_type", "outcome", "area_id",
                     "la_name", "population", "deprivation_rating", "longitude", "latitude", *WEATHER)


def exploration_summary(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows per (year, month, category) with the mean weather they occurred in."""
    g = star_rows(fact, dims).groupBy("year", "month", "crime_type").agg(
        F.count(F.lit(1)).alias("crime_count"),
        *[F.avg(c).alias(c) for c in WEATHER],
    )
    return g.select("year", "month", "crime_type", "crime_count", "average_temp", "air_frost_days",
                    "hours_of_sun", "rainfall")


def analysis_scope(df: DataFrame, after_year: int = rules.ANALYSIS_AFTER_YEAR,
                   excluded=rules.EXCLUDED_CATEGORIES) -> DataFrame:
    """Years after ``after_year`` without the excluded categories."""
    return df.where((F.col("year") > after_year) & ~F.col("crime_type").isin(list(excluded)))


def monthly_area_counts(pairs: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Incidents per (area, category, year, month) present, with that area-month's weather.

    ``pairs`` is the fact at (crime_key, area_id) grain, so each incident
    counts once per area; counting needs no distinct over the fact.
    """
    rows = analysis_scope(star_rows(pairs, dims))
    g = rows.groupBy("area_id", "crime_type", "year", "month").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        *[F.max(c).alias(c) for c in WEATHER],
    )
    return g.select("area_id", "crime_type", "year", "month", "n", *WEATHER)


def with_yearly(monthly: DataFrame) -> DataFrame:
    """Add ``yearly``: the sum of n over the (area, category, year).

    Rows are hash-partitioned by (area, category) once; that partitioning also
    serves the per-(area, category) window and aggregate that usually follow.
    """
    w = Window.partitionBy("area_id", "crime_type", "year")
    return monthly.repartition("area_id", "crime_type").withColumn("yearly", F.sum("n").over(w))


def normalise_counts(monthly: DataFrame, mode: str = "as_written") -> DataFrame:
    """Add ``normalised``.

    ``as_written``: n * yearly / mean(yearly); ``detrend``: n * mean(yearly) / yearly,
    the mean running over the (area, category)'s monthly rows.
    """
    w = Window.partitionBy("area_id", "crime_type")
    df = with_yearly(monthly).withColumn("_mean_yearly", F.avg("yearly").over(w))
    if mode == "as_written":
        norm = F.col("n") * F.col("yearly") / F.col("_mean_yearly")
    elif mode == "detrend":
        norm = F.col("n") * F.col("_mean_yearly") / F.col("yearly")
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return df.withColumn("normalised", norm).drop("_mean_yearly")


def mean_monthly_counts(monthly: DataFrame) -> DataFrame:
    """Mean monthly count per (area, category) over months with incidents."""
    return monthly.groupBy("area_id", "crime_type").agg(
        F.count(F.lit(1)).alias("months"), F.avg("n").alias("average_crime_per_month"))


def grouped_slopes(normalised: DataFrame, pairwise: bool = False) -> DataFrame:
    """Per (area, category): slopes of the normalised count on the four weather measures."""
    slope = stats.slope_pairwise if pairwise else stats.slope_as_written
    return normalised.groupBy("area_id", "crime_type").agg(
        F.avg("n").alias("average_crime_per_month"),
        *[slope(F.col("normalised"), F.col(x)).alias(name) for name, x in SLOPES.items()],
    )


def attach_area(df: DataFrame, area_dim: DataFrame) -> DataFrame:
    """Join the area attributes last, after aggregating, one row per dim_area row."""
    a = area_dim.select("area_id", "la_name", "population", "deprivation_rating")
    return df.join(a, "area_id")


MAP_COLUMNS = ("area_id", "la_name", "population", "deprivation_rating", "crime_type",
               "average_crime_per_month", "slope_temp", "slope_frost", "slope_sun", "slope_rain")


def gradient_map(monthly: DataFrame, area_dim: DataFrame, pairwise: bool = False) -> DataFrame:
    """Slopes per area and category with the area facts, for the map."""
    slopes = grouped_slopes(normalise_counts(monthly), pairwise)
    return attach_area(slopes, area_dim).select(*MAP_COLUMNS)


def population_density(gradients: DataFrame, areas: DataFrame) -> DataFrame:
    """Every map row plus people per square kilometre of its area."""
    km2 = spatial.area_km2(areas.select("area_id", "boundary"))
    j = gradients.join(km2, "area_id", how="left")
    return j.select(*MAP_COLUMNS, F.try_divide(F.col("population"), F.col("area_km2")).alias("pop_density"))


def gradient_series(monthly: DataFrame, area_dim: DataFrame, dates: DataFrame) -> DataFrame:
    """Normalised monthly counts with weather, season and area facts, for trend graphs."""
    n = normalise_counts(monthly)
    n = n.join(dates.select("year", "month", "season"), ["year", "month"], how="left")
    return attach_area(n, area_dim).select(
        "area_id", "la_name", "population", "deprivation_rating", "crime_type", "year", "month",
        "season", "normalised", *WEATHER)


def event_month_incidents(fact: DataFrame, dims: dict[str, DataFrame],
                          year: int = rules.FLOOD_MAP_MONTH[0], month: int = rules.FLOOD_MAP_MONTH[1]) -> DataFrame:
    """All fact rows of one month as points with their category."""
    d = period_slice(dims["date"], year, month).select("date_id")
    f = fact.join(d, "date_id")
    c = dims["crime_type"].select("crime_type_id", "crime_type")
    return f.join(c, "crime_type_id").select("latitude", "longitude", "crime_type")
