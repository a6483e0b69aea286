"""How incident rates respond to the weather: a count model that compares an area's months only with each other."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from foglamp import rules
from foglamp.sources.publish import written

MEASURES = ("average_temp", "air_frost_days", "rainfall", "hours_of_sun")
PAIRS = list(combinations_with_replacement(MEASURES, 2))
MOST_ROUNDS = 40
#: An effect that grows without end loses its information; below this share of the first round's it counts as undetermined.
LEAST_INFORMATION = 1e-4
STRATUM = ["crime_type", "area_id", "month"]


def comparable_months(monthly: DataFrame, area_weather: DataFrame, dates: DataFrame, after_year: int = rules.ANALYSIS_AFTER_YEAR) -> DataFrame:
    """Incidents n of a category in every year of an area's calendar month, with the weather's departure from these years' mean.

    Months without incidents count as 0; those without all four measures are left out, as are areas and calendar months
    in which a category never occurs, since they say nothing about its response.
    """
    weather = area_weather.join(dates.select("date_id", "year", "month"), "date_id").where(F.col("year") > after_year).dropna(
        subset=MEASURES).dropDuplicates(["area_id", "year", "month"])
    usual = weather.groupBy("area_id", "month").agg(*(F.avg(m).alias(f"usual_{m}") for m in MEASURES))
    departures = weather.join(usual, ["area_id", "month"]).select(
        "area_id", "year", "month", *((F.col(m) - F.col(f"usual_{m}")).alias(m) for m in MEASURES))
    counts = monthly.where("crime_type is not null").select(*STRATUM, "year", F.col("n").cast("double").alias("n"))
    return counts.select(STRATUM).distinct().join(departures, ["area_id", "month"]).join(counts, [*STRATUM, "year"], "left").fillna(0.0, ["n"])


def _sums(rows: DataFrame, effects: dict[str, np.ndarray]) -> list[Row]:
    """Gradient, information and fit of each category's likelihood at the given effects, as one row per category."""
    now = rows.sparkSession.createDataFrame(
        [(kind, *map(float, b)) for kind, b in effects.items()], "crime_type string, " + ", ".join(f"b_{m} double" for m in MEASURES))
    rate = F.exp(sum(F.col(m) * F.col(f"b_{m}") for m in MEASURES))
    strata = rows.join(now, "crime_type").withColumn("rate", rate).groupBy(STRATUM).agg(
        F.sum("n").alias("n"), F.sum("rate").alias("rate"), F.count("*").alias("months"), F.sum(F.col("n") ** 2 / F.col("rate")).alias("fit"),
        *(F.sum(F.col("n") * F.col(m)).alias(f"n_{m}") for m in MEASURES),
        *(F.sum(F.col("rate") * F.col(m)).alias(f"r_{m}") for m in MEASURES),
        *(F.sum(F.col("rate") * F.col(a) * F.col(b)).alias(f"r_{a}_{b}") for a, b in PAIRS)).where("n > 0")
    mean = {m: F.col(f"r_{m}") / F.col("rate") for m in MEASURES}
    return strata.groupBy("crime_type").agg(
        F.sum("n").alias("incidents"), F.sum(F.col("months") - 1).alias("free"),
        F.sum(F.col("fit") * F.col("rate") / F.col("n") - F.col("n")).alias("misfit"),
        *(F.sum(F.col(f"n_{m}") - F.col("n") * mean[m]).alias(f"g_{m}") for m in MEASURES),
        *(F.sum(F.col("n") * (F.col(f"r_{a}_{b}") / F.col("rate") - mean[a] * mean[b])).alias(f"i_{a}_{b}") for a, b in PAIRS)).collect()


def _information(sums: Row, first: dict[str, np.ndarray]) -> np.ndarray | None:
    """The information matrix, or None where some measure is constant, follows from the others or has no finite effect."""
    matrix = np.array([[sums[f"i_{min(a, b, key=MEASURES.index)}_{max(a, b, key=MEASURES.index)}"] for b in MEASURES] for a in MEASURES])
    scale = np.sqrt(np.clip(np.diag(matrix), 0, None))
    start = first.setdefault(sums["crime_type"], scale ** 2)
    usable = (scale > 1e-9).all() and (scale ** 2 > LEAST_INFORMATION * start).all() and np.linalg.matrix_rank(matrix / np.outer(scale, scale), tol=1e-8) == len(MEASURES)
    return matrix if usable else None


def weather_rate_effects(rows: DataFrame) -> DataFrame:
    """Per category and weather measure, the factor by which incidents change with one more unit of it.

    ``rows`` are comparable months. Fits a Poisson model with a level of its own for every area and calendar month, so neither
    an area's size nor the season passes for an effect of the weather. The levels cancel out of the likelihood; each Newton
    step needs one row of sums per category, and no other rows leave Spark. Standard errors allow for counts that vary more
    than Poisson counts do. Where the data determine no effect, coefficient, standard_error and rate_ratio are NULL.
    """
    rows = written(rows)
    open_ = {r["crime_type"]: np.zeros(len(MEASURES)) for r in rows.select("crime_type").distinct().collect()}
    first: dict[str, np.ndarray] = {}
    results = []
    for left in reversed(range(MOST_ROUNDS)):
        for sums in _sums(rows, open_) if open_ else ():
            kind, matrix = sums["crime_type"], _information(sums, first)
            errors = None
            if matrix is not None:
                step = np.linalg.solve(matrix, [sums[f"g_{m}"] for m in MEASURES])
                # A step changes the expected counts by a factor of about e at most.
                length = np.sqrt(max(step @ matrix @ step, 0.0) / sums["incidents"])
                open_[kind] = open_[kind] + step / max(1.0, length)
                if length > 1e-9 and left:
                    continue
                if length <= 1e-9:
                    spread = max(1.0, sums["misfit"] / max(sums["free"] - len(MEASURES), 1))
                    errors = np.sqrt(spread * np.diag(np.linalg.inv(matrix)))
            found = open_.pop(kind)
            results += [(kind, m, int(sums["incidents"]), *((None,) * 3 if errors is None else (float(found[k]), float(errors[k]), float(np.exp(found[k])))))
                        for k, m in enumerate(MEASURES)]
    return rows.sparkSession.createDataFrame(
        results, "crime_type string, measure string, incidents long, coefficient double, standard_error double, rate_ratio double")
