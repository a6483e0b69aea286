"""Data for maps: incidents counted on the tiles of every zoom level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ZOOMS = (5, 14)


def incident_map_tiles(incidents: DataFrame, zooms: tuple[int, int] = ZOOMS) -> DataFrame:
    """Incidents by web map tile, year and category for all zoom levels from the first to the last.

    Incidents are counted once, on the deepest tiles; a tile's number at a lower zoom is that of its parent. Points beyond
    the map's edge, near the poles, have no tile.
    """
    low, high = zooms
    size, angle = 1 << high, F.radians("latitude")
    x = F.floor(size * (F.col("longitude") + 180) / 360)
    y = F.floor(size * (1 - F.ln(F.tan(angle) + 1 / F.cos(angle)) / F.pi()) / 2)
    deepest = incidents.where("longitude is not null and latitude is not null").select(x.alias("x"), y.alias("y"), "year", "crime_type").where(
        F.col("x").between(0, size - 1) & F.col("y").between(0, size - 1)).groupBy("x", "y", "year", "crime_type").agg(F.count("*").alias("n"))
    up = F.lit(high) - F.col("zoom")
    parent = lambda c: F.call_function("shiftright", F.col(c), up).cast("int")
    return deepest.withColumn("zoom", F.explode(F.sequence(F.lit(low), F.lit(high)))).groupBy(
        "zoom", parent("x").alias("tile_x"), parent("y").alias("tile_y"), "year", "crime_type").agg(F.sum("n").alias("incidents"))
