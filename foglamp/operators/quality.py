"""Data-quality reports: key checks as distributed joins and aggregates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def orphan_keys(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Count of non-NULL child keys with no parent row (one-row DataFrame, column ``orphans``)."""
    p = parent.select(F.col(parent_key).alias("_pk")).distinct()
    c = child.select(F.col(child_key).alias("_ck")).where(F.col("_ck").isNotNull())
    missing = c.join(p, F.col("_ck") == F.col("_pk"), "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("orphans"))


def orphan_counts(child: DataFrame, parents: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Orphan counts of several foreign keys of one child table in a single pass.

    ``parents`` maps a child key column to (parent table, parent key). Each
    parent's distinct keys are joined as a
    flag, and one aggregate counts non-NULL child keys without a flag.
    Returns (child_key, orphans) rows.
    """
    df = child.select(*parents)
    for i, (col, (parent, pkey)) in enumerate(parents.items()):
        p = parent.select(F.col(pkey).alias(f"_p{i}")).distinct().withColumn(f"_hit{i}", F.lit(True))
        df = df.join(p, F.col(col) == F.col(f"_p{i}"), "left")
    counts = df.agg(*[
        F.count(F.when(F.col(col).isNotNull() & F.col(f"_hit{i}").isNull(), 1)).alias(f"_o{i}")
        for i, col in enumerate(parents)
    ])
    rows = F.array(*[F.struct(F.lit(col).alias("child_key"), F.col(f"_o{i}").alias("orphans"))
                     for i, col in enumerate(parents)])
    return counts.select(F.inline(rows))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or occur more than once, with their occurrences."""
    g = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = g.where(F.col("_k").isNull() | (F.col("occurrences") > 1))
    return bad.select(F.col("_k").cast("string").alias("value"), "occurrences")


def union_reports(reports: Iterable[tuple[dict, DataFrame]]) -> DataFrame:
    """Stack reports, adding literal label columns to each."""
    out = None
    for labels, df in reports:
        df = df.select(*[F.lit(v).alias(k) for k, v in labels.items()], *df.columns)
        out = df if out is None else out.unionByName(df)
    return out
