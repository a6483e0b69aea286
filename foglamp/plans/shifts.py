"""Lasting shifts in the level of an area's incidents: each series is cut where that explains it best."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foglamp import rules

LEAST_MONTHS = 12
#: Sums that differ by less than this share are equal.
SAME = 1e-9


def level_runs(values: np.ndarray, least: int = LEAST_MONTHS) -> list[tuple[int, int]]:
    """(start, end) of the runs of at least ``least`` values that fit a series best with a constant level each.

    Minimises the squared deviations from the runs' means plus a penalty per cut, twice the noise times the log of the
    length; noise is half the mean squared step between neighbours. Works from the last value to the first: the best
    cuts of a rest don't depend on what precedes it. Ties go to fewer cuts, then to the earliest.
    """
    size = len(values)
    if size < 2 * least:
        return [(0, size)] if size else []
    values = np.asarray(values, dtype=float)
    penalty = np.mean(np.diff(values) ** 2) * np.log(size)
    level = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (level, level * level))
    best: dict[int, tuple[float, int, int]] = {size: (-penalty, -1, size)}
    for start in range(size - least, -1, -1):
        if 0 < start < least:
            continue
        ends = np.array([e for e in range(start + least, size + 1) if e in best])
        own = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        costs = own + penalty + np.array([best[e][0] for e in ends])
        cuts = np.array([best[e][1] + 1 for e in ends])
        near = costs <= costs.min() + max(SAME * abs(costs.min()), 1e-13 * squares[-1])
        k = min(np.flatnonzero(near), key=lambda i: (cuts[i], ends[i]))
        best[start] = (costs[k], cuts[k], ends[k])
    runs, start = [], 0
    while start < size:
        runs.append((start, int(best[start][2])))
        start = runs[-1][1]
    return runs


def area_level_shifts(monthly: DataFrame, area_weather: DataFrame, dates: DataFrame, after_year: int = rules.ANALYSIS_AFTER_YEAR) -> DataFrame:
    """Per area and category, the runs of months with a level of their own.

    A series covers the area's months with weather; one without incidents counts as 0. A series is as long as the
    calendar at most, so each is cut in one piece.
    """
    calendar = area_weather.join(dates.select("date_id", "year", "month"), "date_id").where(F.col("year") > after_year).groupBy("area_id").agg(
        F.array_sort(F.collect_set(F.struct("year", "month"))).alias("calendar"))
    counts = monthly.groupBy("area_id", "crime_type").agg(F.map_from_entries(F.collect_list(F.struct(F.struct("year", "month"), "n"))).alias("counts"))
    series = counts.join(calendar, "area_id").select("area_id", "crime_type", F.col("calendar.year").alias("years"), F.col("calendar.month").alias("months"), F.transform(
        "calendar", lambda m: F.coalesce(F.try_element_at("counts", m), F.lit(0.0))).alias("n"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(s.area_id, s.crime_type, k, s.years[a], s.months[a], b - a, float(np.mean(s.n[a:b])))
                    for s in frame.itertuples() for k, (a, b) in enumerate(level_runs(s.n), 1)]
            yield pd.DataFrame(rows, columns=["area_id", "crime_type", "run", "first_year", "first_month", "months", "mean_incidents"])

    return series.mapInPandas(cut, "area_id int, crime_type string, run int, first_year int, first_month int, months int, mean_incidents double")
