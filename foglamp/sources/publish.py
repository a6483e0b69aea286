"""Writers: publish a DataFrame as a table or a view.

Tables are written as Parquet under a root folder in three layers,
``staging`` (raw copies), ``core`` (cleansed tables and the star schema) and
``mart`` (reporting tables). Writing overwrites, so a rerun never appends.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("staging", "core", "mart")


def work_root(spark: SparkSession, name: str = "foglamp") -> str:
    """A fresh folder for this application under the session's checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder); the
    folder must be shared storage on a cluster, so it is never invented here.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    app = spark.sparkContext.applicationId
    return os.path.join(base, name, f"{app}-{uuid.uuid4().hex[:8]}")


def written(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and read back from a new folder under the session's checkpoint folder.

    Cuts the lineage: later steps read files that every executor can reach, so a lost executor repeats nothing.
    """
    path = os.path.join(work_root(df.sparkSession, "foglamp-steps"), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(root: str, layer: str, name: str) -> str:
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    return os.path.join(root, layer, name)


def publish_table(df: DataFrame, root: str, layer: str, name: str,
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace a table with the query result and return the written table."""
    path = table_path(root, layer, name)
    w = df.write.mode("overwrite")
    if partition_by:
        # One task writes a small partition, several share a large one.
        w = df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Replace a named temporary view with the query and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
