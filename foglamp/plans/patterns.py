"""Patterns of incidents in space and time: unusual weather, adjoining areas and near repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foglamp import rules
from foglamp.functions import geo
from foglamp.operators import spatial
from foglamp.plans.marts import SLOPES

NEAR_M = 400.0


def unusual_weather_effect(monthly: DataFrame, area_weather: DataFrame, area_dim: DataFrame,
                           dates: DataFrame) -> DataFrame:
    """Per category, extra incidents per area-month for one more unit of a weather measure than usual.

    Usual is the area's mean for that month of the year, so neither season nor
    place enters the slopes. Months without incidents count as zero: their
    products with the anomaly vanish, so they need no rows, only their number.
    A slope is NULL when its measure never departs from what is usual.
    """
    usual = Window.partitionBy("area_id", "month")
    anomalies = area_weather.join(area_dim.select("area_id"), "area_id", "left_semi").join(
        dates.select("date_id", "year", "month"), "date_id").select("area_id", "year", "month", *[
            F.when(F.min(x).over(usual) == F.max(x).over(usual), F.col(x) * 0).otherwise(
                F.col(x) - F.avg(x).over(usual)).alias(x) for x in SLOPES.values()])
    area_months, *squares = anomalies.agg(
        F.count(F.lit(1)), *[F.sum(F.col(x) * F.col(x)) for x in SLOPES.values()]).first()
    counts = monthly.select("area_id", "crime_type", "year", "month", "n").join(anomalies, ["area_id", "year", "month"])
    return counts.groupBy("crime_type").agg(
        F.lit(area_months).cast("long").alias("area_months"),
        (F.sum("n") / F.lit(area_months)).alias("mean_incidents"),
        *[F.try_divide(F.coalesce(F.sum(F.col("n") * F.col(x)), F.lit(0.0)), F.lit(square).cast("double")).alias(name)
          for (name, x), square in zip(SLOPES.items(), squares)])


def area_neighbours(areas: DataFrame) -> DataFrame:
    """Pairs (area_id, neighbour) of areas whose polygons share an edge, in both directions.

    An edge is shared when both polygons have its two vertices next to each
    other, in either order and in any ring, so an enclave neighbours the area around it.
    """
    a, b = F.struct(F.col("x1").alias("x"), F.col("y1").alias("y")), F.struct(F.col("x2").alias("x"), F.col("y2").alias("y"))
    edges = spatial.boundary_edges(areas).where(a != b).select(
        "area_id", F.least(a, b).alias("from"), F.greatest(a, b).alias("to")).distinct()
    other = edges.withColumnRenamed("area_id", "neighbour")
    return edges.join(other, ["from", "to"]).where("area_id != neighbour").select("area_id", "neighbour").distinct()


def adjoining_area_hotspots(incidents: DataFrame, located_points: DataFrame, areas: DataFrame, area_dim: DataFrame,
                            categories: DataFrame, dates: DataFrame) -> DataFrame:
    """Per area and category, how far the incident rate of the area and its neighbours lies from chance.

    The score is the Getis-Ord statistic with equal weights: above 2 the area
    and its neighbours together have unusually many incidents per resident,
    below -2 unusually few. It is NULL when all areas have the same rate, or
    when an area neighbours all others. Incidents are counted by point before they meet the areas.
    """
    people = area_dim.groupBy("area_id").agg(F.avg("population").alias("_people")).where("_people > 0")
    labels = [r[0] for r in categories.where("crime_type IS NOT NULL").select("crime_type").distinct().collect()]
    in_calendar = incidents.join(dates.select("year", "month"), ["year", "month"], "left_semi")
    points = in_calendar.groupBy("longitude", "latitude", "crime_type").agg(F.count(F.lit(1)).alias("_n"))
    counts = points.join(located_points, ["longitude", "latitude"]).groupBy("area_id", "crime_type").agg(
        F.sum("_n").alias("_n"))
    grid = people.withColumn("crime_type", F.explode(F.lit(labels).cast("array<string>")))
    rates = grid.join(counts, ["area_id", "crime_type"], "left").select(
        "area_id", "crime_type", (F.coalesce("_n", F.lit(0)) * 1000 / F.col("_people")).alias("rate_per_1000"))
    overall = rates.groupBy("crime_type").agg(
        F.count(F.lit(1)).alias("_areas"), F.avg("rate_per_1000").alias("_mean"),
        F.stddev_pop("rate_per_1000").alias("_deviation"), F.min("rate_per_1000").alias("_least"),
        F.max("rate_per_1000").alias("_most")).where("_most > 0")
    beside = area_neighbours(areas.join(people, "area_id", "left_semi"))
    around = beside.join(rates.withColumnRenamed("area_id", "neighbour"), "neighbour").groupBy("area_id", "crime_type").agg(
        F.count(F.lit(1)).cast("int").alias("neighbours"), F.sum("rate_per_1000").alias("_around"))
    n, k = F.col("_areas"), F.col("neighbours") + 1
    total = F.col("rate_per_1000") + F.coalesce("_around", F.lit(0.0))
    spread = F.col("_deviation") * F.sqrt((n * k - k * k) / (n - 1))
    return rates.join(overall, "crime_type").join(around, ["area_id", "crime_type"], "left").fillna(
        0, ["neighbours"]).select(
        "area_id", "crime_type", "rate_per_1000", "neighbours",
        F.when((F.col("_least") < F.col("_most")) & (k < n), (total - k * F.col("_mean")) / spread).alias("score"))


def near_points(points: DataFrame, metres: float = NEAR_M) -> DataFrame:
    """Ordered pairs of distinct points at most ``metres`` apart, each point with itself included.

    Points fall into cubes of that width on the sphere in space, so partners
    lie in the same cube or one that touches it, at any latitude and across the date line.
    """
    at = geo.unit_vector(F.col("longitude"), F.col("latitude"))
    cube = [F.floor(v * (rules.EARTH_RADIUS_M / metres)) for v in at]
    near = F.sequence(F.lit(-1), F.lit(1))
    left = points.select(F.struct("longitude", "latitude").alias("point"), *[c.alias(n) for c, n in zip(cube, "xyz")])
    right = left.withColumnRenamed("point", "other")
    for axis in "xyz":
        right = right.withColumn("_step", F.explode(near)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
    apart = geo.great_circle_m(F.col("point.longitude"), F.col("point.latitude"),
                               F.col("other.longitude"), F.col("other.latitude"))
    return left.join(right, ["x", "y", "z"]).where(
        (F.col("point") == F.col("other")) | (apart <= metres)).select("point", "other")


def near_repeat_incidents(incidents: DataFrame, metres: float = NEAR_M) -> DataFrame:
    """Per category, whether incidents are followed by others close by in the next month more often than by chance.

    Counts pairs of incidents that are near, in consecutive months, and both,
    and compares the last with what independence would give. Incidents are
    counted by point and month first and only distinct points are compared, so
    a place with very many incidents costs no more than any other and every pair counts.
    """
    month = F.col("year") * 12 + F.col("month")
    usable = incidents.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull() & F.col("year").isNotNull()
                             & F.col("crime_type").isNotNull() & F.col("month").between(1, 12))
    counts = usable.groupBy("crime_type", F.struct("longitude", "latitude").alias("point"), month.alias("at")).agg(
        F.count(F.lit(1)).alias("n"))
    histories = counts.groupBy("crime_type", "point").agg(
        F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("at", "n"))).alias("months"))
    pairs = near_points(counts.select("point.*").distinct(), metres)
    others = histories.select("crime_type", F.col("point").alias("other"), F.col("total").alias("other_total"),
                              F.col("months").alias("other_months"))
    followed = F.aggregate(F.map_entries("months"), F.lit(0).cast("long"), lambda total, e: total + e["value"] * F.coalesce(
        F.try_element_at(F.col("other_months"), e["key"] + 1), F.lit(0)))
    near = pairs.join(histories, "point").join(others, ["crime_type", "other"]).groupBy("crime_type").agg(
        F.sum(F.col("total") * F.col("other_total")).alias("_near"), F.sum(followed).alias("near_next_pairs"))
    months = counts.groupBy("crime_type", "at").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("crime_type").orderBy("at")
    next_n = F.when(F.lead("at").over(order) == F.col("at") + 1, F.lead("n").over(order)).otherwise(0)
    totals = months.withColumn("_next", F.col("n") * next_n).groupBy("crime_type").agg(
        F.sum("n").alias("incidents"), F.sum("_next").alias("next_pairs"))
    # Ordered pairs count twice, and each incident was paired with itself once.
    near_pairs = F.expr("(_near - incidents) div 2")
    all_pairs = F.col("incidents").cast("double") * (F.col("incidents") - 1) / 2
    expected = F.try_divide(F.col("near_pairs").cast("double") * F.col("next_pairs"), all_pairs)
    return totals.join(near, "crime_type").withColumn("near_pairs", near_pairs).withColumn("expected", expected).select(
        "crime_type", "incidents", "near_pairs", "next_pairs", "near_next_pairs", "expected",
        F.try_divide(F.col("near_next_pairs"), F.col("expected")).alias("ratio"))
