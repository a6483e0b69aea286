"""Weather slopes of monthly incidents, kept current from sums instead of a new scan.

A slope over all months needs the incidents only through two sums: the incidents, and the incidents times the weather of
their month. Both add up over any split of the records, so each batch stores its own sums per area and category. Months
without incidents count as zero and need no row, as the weather table has them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foglamp.operators import spatial, stats
from foglamp.plans import cleanse
from foglamp.plans.marts import SLOPES
from foglamp.sources.publish import written
from foglamp.streaming.incidents import FILES_PER_BATCH, _run, _write_partitions, records_to_cleanse, stored

KEY = ["area_id", "crime_type"]
SUMS = ", ".join(["area_id int, crime_type string, n long", *[f"n_{x} long, sum_{x} double" for x in SLOPES.values()], "batch_id int"])


def batch_sums(counts: DataFrame, weather: DataFrame) -> DataFrame:
    """Per area and category: incidents (n), and for each measure the incidents of months that have it, plain and times it.

    ``counts`` holds n per area_id, crime_type, year and month, in any number of rows; ``weather`` one row per area and
    month. Incidents of months without weather don't count.
    """
    sums = [F.sum("n").alias("n")]
    for x in SLOPES.values():
        sums += [F.sum(F.when(F.col(x).isNotNull(), F.col("n")).otherwise(0)).alias(f"n_{x}"),
                 F.coalesce(F.sum(F.col("n") * F.col(x)), F.lit(0.0)).alias(f"sum_{x}")]
    return counts.join(weather, ["area_id", "year", "month"]).groupBy(*KEY).agg(*sums)


def slopes_from_sums(sums: DataFrame, weather: DataFrame) -> DataFrame:
    """Per area and category, incidents and least-squares slopes of the monthly count on each measure.

    A slope runs over all of the area's months that have the measure, and is NULL unless the measure varies.
    """
    added = sums.groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in sums.columns if c not in (*KEY, "batch_id")])
    spread = weather.groupBy("area_id").agg(*[c for x in SLOPES.values() for c in (
        F.avg(x).alias(f"mean_{x}"), F.when(stats.varies(F.col(x)), F.var_pop(x) * F.count(x)).alias(f"spread_{x}"))])
    slope = lambda x: F.try_divide(F.col(f"sum_{x}") - F.col(f"mean_{x}") * F.col(f"n_{x}"), F.col(f"spread_{x}"))
    return added.join(spread, "area_id").select(*KEY, F.col("n").alias("incidents"), *[slope(x).alias(name) for name, x in SLOPES.items()])


def incremental_weather_slopes(spark: SparkSession, landing: str, root: str, checkpoint: str, areas: DataFrame, weather: DataFrame,
                               available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Slopes over all records landed so far; each record is read and located once, in its own batch.

    ``areas`` is the cleaned boundary table, ``weather`` has area_id, year, month and the measures. A batch that runs again
    replaces its own sums, and late records simply add to theirs.
    """
    index = tuple(written(t) for t in spatial.polygon_index(areas.select("area_id", "boundary")))
    path = os.path.join(root, "slope_sums")

    def write(batch: DataFrame, batch_id: int) -> None:
        points = cleanse.clean_incidents_unkeyed(batch).groupBy("longitude", "latitude", "crime_type", "year", "month").agg(F.count("*").alias("n"))
        counts = spatial.point_in_area(points, areas, index=index)
        _write_partitions(batch_sums(counts, weather).withColumn("batch_id", F.lit(batch_id)), path, ["batch_id"])

    _run(records_to_cleanse(spark, landing, files_per_batch).writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint), available_now)
    return slopes_from_sums(stored(spark, path, SUMS), weather)
