"""Small relational operators the jobs are composed of.

Each is a plain DataFrame transformation with column names as parameters,
so Catalyst sees one declarative plan and pushes filters and projections
down to the scans.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foglamp.functions import cleansing as C


def project_rename(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select and rename: ``{new_name: column name or expression}``, in order."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def recent_complete(df: DataFrame, after_year: int, required: Sequence[str], year: str = "year") -> DataFrame:
    """Rows after ``after_year`` whose ``required`` columns are all non-NULL."""
    cond = F.col(year) > after_year
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def exclude_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Drop rows whose ``col`` lies in [lo, hi]; NULL values are dropped too, as SQL does."""
    return df.where(~F.col(col).between(lo, hi))


def period_slice(df: DataFrame, year: int, month: int) -> DataFrame:
    """Keep one month (prunes partitions when the table is partitioned by year and month)."""
    return df.where((F.col("year") == year) & (F.col("month") == month))


def union_sources(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack sources by column name; duplicates stay (UNION ALL)."""
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    if out is None:
        raise ValueError("no sources to stack")
    return out


def label_source(df: DataFrame, labels: Mapping[str, str], key: str = "station", name: str = "area") -> DataFrame:
    """Replace ``name`` with a constant label for the sources listed in ``labels`` (key -> label)."""
    if not labels:
        return df
    return df.withColumn(name, C.lookup(F.col(key), labels, default=F.col(name)))


def repair_source(df: DataFrame, renames: Mapping[str, str], strip: Mapping[str, str] | None = None) -> DataFrame:
    """Rename misnamed columns and remove stray characters (``{column: characters}``)."""
    out = df.withColumnsRenamed(dict(renames)) if renames else df
    for c, chars in (strip or {}).items():
        for ch in chars:
            out = out.withColumn(c, F.replace(F.col(c), F.lit(ch), F.lit("")))
    return out


def join_population(areas: DataFrame, population: DataFrame, name: str = "la_name",
                    pop_name: str = "area_name", persons: str = "persons") -> DataFrame:
    """Inner join on the trimmed area name; unmatched areas vanish, repeated names repeat areas."""
    pop = population.select(C.trim_spaces(pop_name).alias("_pname"), F.col(persons).alias("population"))
    return areas.join(pop, F.col(name) == F.col("_pname")).drop("_pname")


def join_indicator(areas: DataFrame, indicators: DataFrame, measure: str, domain: str, out: str,
                   code: str = "la_code") -> DataFrame:
    """Left join one indicator of a long table; the filters apply to the indicator side only.

    The indicator value is read as a plain number (NULL otherwise).
    """
    ind = indicators.where(
        (C.trim_spaces("measurement") == F.lit(measure)) & (C.trim_spaces("indices_of_deprivation") == F.lit(domain))
    ).select(C.trim_spaces("feature_code").alias("_icode"), C.plain_number("value").alias(out))
    return areas.join(ind, F.col(code) == F.col("_icode"), "left").drop("_icode")
