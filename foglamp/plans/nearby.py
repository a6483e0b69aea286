"""The weather at a place: means over the nearest stations that were active in the month."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foglamp import rules
from foglamp.functions import geo
from foglamp.sources.publish import written

MEASURES = ("max_temp", "min_temp", "air_frost_days", "rainfall", "hours_of_sun")
CELL_DEG = 0.25
#: No point of a cell is farther from its centre.
CELL_REACH_M = 1.01 * rules.EARTH_RADIUS_M * math.radians(CELL_DEG) * math.sqrt(0.5)
FIRST_SEARCH_M = 300_000.0


def _cubes(at: tuple[Column, Column, Column], metres: float) -> list[Column]:
    return [F.floor(v * (rules.EARTH_RADIUS_M / metres)) for v in at]


def station_candidates(cells: DataFrame, weather: DataFrame, k: int, first_search_m: float = FIRST_SEARCH_M) -> DataFrame:
    """For each grid cell and month, every station that may be among the k nearest active ones of some point in the cell.

    ``cells`` has cell_x, cell_y, year and month. Stations are first sought in the cubes of space around the cell's centre.
    The answer is complete when the k-th station lies so close that no unseen one can matter; the other cells search again
    at twice the distance, at last around the whole globe. Returns the cell with ``near``, an array of readings; a cell
    without any active station is missing.
    """
    centre = [(F.col(c) + 0.5) * CELL_DEG for c in ("cell_x", "cell_y")]
    open_ = cells.select("*", *[c.alias(n) for c, n in zip(centre, ("_lon", "_lat"))])
    found, metres = [], first_search_m
    while not open_.isEmpty():
        everywhere = metres >= 2 * rules.EARTH_RADIUS_M
        own = _cubes(geo.unit_vector(F.col("longitude"), F.col("latitude")), metres)
        stations = weather.select("*", *[c.alias(n) for c, n in zip(own, "xyz")])
        for axis in "xyz":
            stations = stations.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
        around = _cubes(geo.unit_vector(F.col("_lon"), F.col("_lat")), metres)
        distance = geo.great_circle_m(F.col("_lon"), F.col("_lat"), F.col("longitude"), F.col("latitude"))
        near = open_.select("*", *[c.alias(n) for c, n in zip(around, "xyz")]).join(stations, ["year", "month", "x", "y", "z"]).groupBy(
            "cell_x", "cell_y", "year", "month").agg(F.array_sort(F.collect_list(
                F.struct(distance.alias("centre_m"), "station", "longitude", "latitude", *MEASURES))).alias("near"))
        far_enough = F.coalesce(F.try_element_at("near", F.lit(k))["centre_m"] + 2 * CELL_REACH_M, F.lit(math.inf))
        done = written(near.where(F.lit(everywhere) | (far_enough <= metres)).select(
            "cell_x", "cell_y", "year", "month", F.filter("near", lambda s: s["centre_m"] <= far_enough).alias("near")))
        found.append(done)
        if everywhere:
            break
        open_ = written(open_.join(done, ["cell_x", "cell_y", "year", "month"], "left_anti"))
        metres *= 2
    return reduce(DataFrame.union, found) if found else cells.withColumn("near", F.array())


def place_weather(places: DataFrame, weather: DataFrame, k: int = 3) -> DataFrame:
    """Weather of each place (longitude, latitude, year, month) from its k nearest stations active that month.

    Stations as far as the k-th count as well. Adds stations, farthest_m, average_temp, air_frost_days, rainfall and
    hours_of_sun; a measure is the mean over the stations that have it. Places without an active station are missing.
    """
    readings = weather.dropDuplicates(["station", "year", "month"]).select("station", "longitude", "latitude", "year", "month", *MEASURES)
    cell = [F.floor(F.col(c) / CELL_DEG).alias(n) for c, n in (("longitude", "cell_x"), ("latitude", "cell_y"))]
    placed = places.select("*", *cell)
    months = readings.select("year", "month").distinct()
    cells = written(placed.select("cell_x", "cell_y", "year", "month").distinct().join(months, ["year", "month"], "left_semi"))
    candidates = station_candidates(cells, readings, k)
    distance = lambda s: geo.great_circle_m(F.col("longitude"), F.col("latitude"), s["longitude"], s["latitude"])
    ranked = placed.join(candidates, ["cell_x", "cell_y", "year", "month"]).withColumn("near", F.array_sort(F.transform(
        "near", lambda s: F.struct(distance(s).alias("m"), s["station"].alias("station"), *(s[c].alias(c) for c in MEASURES)))))
    last = F.element_at("near", F.least(F.lit(k), F.size("near")))["m"]
    chosen = ranked.withColumn("_last", last).withColumn("near", F.filter("near", lambda s: s["m"] <= F.col("_last")))

    def mean(measure: str) -> Column:
        values = F.filter(F.transform("near", lambda s: s[measure]), lambda v: v.isNotNull())
        return F.try_divide(F.aggregate(values, F.lit(0.0), lambda total, v: total + v), F.size(values))

    return chosen.select(
        "longitude", "latitude", "year", "month", F.size("near").alias("stations"), F.col("_last").alias("farthest_m"),
        ((mean("max_temp") + mean("min_temp")) / 2).alias("average_temp"), *(mean(m).alias(m) for m in MEASURES[2:]))


def incident_local_weather(incidents: DataFrame, weather: DataFrame, k: int = 3) -> DataFrame:
    """Every incident with a point and a month, with the weather there.

    The weather is found once for each place and month, however many incidents there are. In a month without any active
    station, stations is 0 and the weather NULL.
    """
    place = ["longitude", "latitude", "year", "month"]
    usable = incidents.dropna(subset=place)
    local = written(place_weather(usable.select(*place).distinct(), weather, k))
    return usable.join(local, place, "left").select(
        "crime_key", "year", "month", "longitude", "latitude", "crime_type", F.coalesce("stations", F.lit(0)).alias("stations"),
        "farthest_m", "average_temp", "air_frost_days", "rainfall", "hours_of_sun")
