"""Outbreaks: a scan of adjoining areas and neighbouring months for more incidents than place and month explain."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foglamp.plans.patterns import area_neighbours

STEPS, MONTHS = 2, 3
#: Random relabellings that a p-value is estimated from; its standard error is at most 0.016.
SHUFFLES, SHUFFLES_PER_TASK = 1000, 50
#: numpy draws from urns of fewer balls than this.
URN = 10 ** 9


def circles(areas: list[int], neighbours: list[tuple[int, int]], steps: int = STEPS) -> np.ndarray:
    """For every number of steps from 0, which areas (columns) lie within them from each area (rows), once for each steps."""
    place = {a: k for k, a in enumerate(areas)}
    beside = np.eye(len(areas), dtype=np.int64)
    for a, b in neighbours:
        if a in place and b in place:
            beside[place[a], place[b]] = 1
    out = [np.eye(len(areas), dtype=np.int64)]
    for _ in range(steps):
        out.append((out[-1] @ beside > 0).astype(np.int64))
    return np.stack(out)


def windows(table: np.ndarray, numbers: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums over ``length`` consecutive months along the last axis, and the columns where such a run begins."""
    starts = np.flatnonzero(numbers[length - 1:] - numbers[:len(numbers) - length + 1] == length - 1) if len(numbers) >= length else np.zeros(0, int)
    sums = np.concatenate([np.zeros((*table.shape[:-1], 1)), np.cumsum(table, axis=-1)], axis=-1)
    return sums[..., starts + length] - sums[..., starts], starts


class Cylinders:
    """All cylinders over a table of counts (areas by months), with the incidents that place and month lead to expect.

    Shuffling the months changes no total of an area or a month, so the expected numbers hold for every shuffle.
    """

    def __init__(self, counts: np.ndarray, rings: np.ndarray, numbers: np.ndarray):
        self.rings, self.numbers, self.total = rings.astype(float), numbers, float(counts.sum())
        months = counts.sum(axis=0).astype(float)
        self.expected = {(steps, length): np.outer(ring @ counts.sum(axis=1), windows(months, numbers, length)[0]) / max(self.total, 1)
                         for steps, ring in enumerate(self.rings) for length in range(1, MONTHS + 1)}

    def scores(self, counts: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(steps, months, starts, n, expected, score) for each size; the score is 0 unless n is above expected."""
        for (steps, length), expected in self.expected.items():
            if length == 1:
                around = self.rings[steps] @ counts.astype(float) if steps else counts.astype(float)
            n, starts = windows(around, self.numbers, length)
            more = n > expected
            k, e = n[more], expected[more]
            rest = self.total - k
            score = np.zeros_like(n)
            score[more] = k * np.log(k / e) + rest * np.log(np.where(rest > 0, rest, 1) / np.where(rest > 0, self.total - e, 1))
            yield steps, length, starts, n, expected, score


def shuffled(draw: np.random.Generator, counts: np.ndarray) -> np.ndarray:
    """The same incidents with their months dealt out anew: totals of areas and months stay."""
    left = counts.sum(axis=0)
    if left.sum() <= counts.size:
        # Few incidents: deal out their months one by one.
        cells = np.repeat(np.arange(len(counts)), counts.sum(axis=1)) * len(left) + draw.permutation(np.repeat(np.arange(len(left)), left))
        return np.bincount(cells, minlength=counts.size).reshape(counts.shape)
    out = np.zeros_like(counts)
    for k in np.flatnonzero(counts.sum(axis=1)):
        size = counts[k].sum()
        # From an urn this large, drawing with or without replacement is the same within the error of the estimate.
        out[k] = draw.multivariate_hypergeometric(left, size) if left.sum() < URN else np.minimum(draw.multinomial(size, left / left.sum()), left)
        left = left - out[k]
    return out


def _table(row) -> np.ndarray:
    counts = np.zeros((row.n_areas, row.n_months), dtype=np.int64)
    counts[np.asarray(row.areas, dtype=int), np.asarray(row.months, dtype=int)] = row.counts
    return counts


def incident_outbreaks(counts: DataFrame, areas: DataFrame, dates: DataFrame, shuffles: int = SHUFFLES, seed: int = 0) -> DataFrame:
    """Per category and centre area, the cylinder of areas and months whose incidents are least explained by chance.

    ``counts`` has crime_type, area_id, year, month and n; ``areas`` area_id and boundary; ``dates`` the calendar. A cylinder
    holds all areas up to two steps across shared borders from its centre, over up to three consecutive months. Its score is
    a log-likelihood ratio against what place and month lead to expect. The p-value says how often any cylinder of the category
    scores as high when the incidents' months are shuffled; the shuffles are shared out over tasks and seeded. Counts per
    area and month are bounded by the map and the calendar, whatever the number of incidents.
    """
    ids = sorted(r[0] for r in areas.select("area_id").distinct().collect())
    months = sorted({(r["year"], r["month"]) for r in dates.select("year", "month").collect()})
    rings = circles(ids, [tuple(r) for r in area_neighbours(areas).collect()])
    numbers = np.array([y * 12 + m for y, m in months])
    spark = counts.sparkSession
    place = spark.createDataFrame(list(zip(ids, range(len(ids)))), "area_id int, a int")
    time = spark.createDataFrame([(*m, k) for k, m in enumerate(months)], "year int, month int, m int")
    cells = counts.where("crime_type is not null").join(place, "area_id").join(time, ["year", "month"]).groupBy("crime_type", "a", "m").agg(F.sum("n").alias("n"))
    tables = cells.groupBy("crime_type").agg(F.array_sort(F.collect_list(F.struct("a", "m", "n"))).alias("c")).select(
        "crime_type", F.col("c.a").alias("areas"), F.col("c.m").alias("months"), F.col("c.n").alias("counts"),
        F.lit(len(ids)).alias("n_areas"), F.lit(len(months)).alias("n_months"))

    def best(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                found = [None] * len(ids)
                table = _table(row)
                for steps, length, starts, n, expected, score in Cylinders(table, rings, numbers).scores(table):
                    if not len(starts):
                        continue
                    # The earliest of equal scores, and a larger cylinder only if it is better by more than rounding.
                    k = (score >= score.max(axis=1, keepdims=True) * (1 - 1e-9)).argmax(axis=1)
                    for area in np.flatnonzero(score.max(axis=1) > 0):
                        s = score[area, k[area]]
                        if found[area] is None or s > found[area][-1] * (1 + 1e-9):
                            found[area] = (steps, *months[starts[k[area]]], length, int(n[area, k[area]]), expected[area, k[area]], s)
                yield pd.DataFrame([(row.crime_type, ids[a], *f) for a, f in enumerate(found) if f], columns=BEST)

    def chance(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                draw = np.random.default_rng([seed, row.task])
                table = _table(row)
                cylinders = Cylinders(table, rings, numbers)
                highest = [max(s.max(initial=0) for *_, s in cylinders.scores(shuffled(draw, table)))
                           for _ in range(min(SHUFFLES_PER_TASK, shuffles - row.task * SHUFFLES_PER_TASK))]
                yield pd.DataFrame({"crime_type": row.crime_type, "highest": highest})

    tasks = F.explode(F.sequence(F.lit(0), F.lit((shuffles - 1) // SHUFFLES_PER_TASK))).alias("task")
    # Fewer rows than tasks: each is a unit of work of its own.
    spread = tables.select("*", tasks).repartition(64, "crime_type", "task")
    random = spread.mapInPandas(chance, "crime_type string, highest double").groupBy("crime_type").agg(F.collect_list("highest").alias("highest"))
    above = F.size(F.filter("highest", lambda h: h >= F.col("score") * (1 - 1e-9)))
    return tables.mapInPandas(best, "crime_type string, area_id int, steps int, first_year int, first_month int, months int, "
                              "incidents long, expected double, score double").join(random, "crime_type").select(
        *BEST, ((above + 1) / (shuffles + 1)).alias("p_value"))


BEST = ["crime_type", "area_id", "steps", "first_year", "first_month", "months", "incidents", "expected", "score"]
