"""Readers for the raw inputs.

Every reader declares its schema instead of inferring it, reads Parquet by
default and CSV on request, and selects columns by name so that Catalyst can
prune unused columns at the scan.
"""

from __future__ import annotations

import csv
import os
import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foglamp import schemas
from foglamp.sources.publish import written

SOURCE_FILE = "_source_file"
SOURCE_ROW = "_source_row"
FILE_NAME = "_file_name"

# CSV text marking a missing value, beside an unquoted empty field; a quoted empty field ("") stays
# the empty string and surrounding spaces are kept, since the cleansing rules decide what they mean.
# Quoted fields may hold line breaks, so one task reads each file: land large tables as many files.
CSV_NULL = "\\N"
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "nullValue": CSV_NULL, "multiLine": True,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def column_of(heading: str) -> str:
    """Column that a heading names: ``Crime type``, ``crime type`` and ``crime_type`` are the same."""
    name = re.sub(r"[^a-z0-9]+", "_", heading.lower()).strip("_")
    return schemas.HEADINGS.get(name, name)


def text_layouts(spark: SparkSession, paths: str | Sequence[str]) -> list[tuple[list[str], list[str]]]:
    """The delimited files under ``paths``, grouped by their headings: (columns, files).

    Headings may be quoted, and the first may follow a byte order mark.
    """
    jvm = spark.sparkContext._jvm
    files = spark.read.format("binaryFile").load(paths).select("path").collect()
    out: dict[str, list[str]] = {}
    for (path,) in sorted(files):
        location = jvm.org.apache.hadoop.fs.Path(path)
        stream = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(location)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        header = reader.readLine()
        reader.close()
        if header is not None:
            out.setdefault(header, []).append(path)
    layouts = []
    for header, paths_ in out.items():
        columns = [column_of(h) for h in next(csv.reader([header.removeprefix("\ufeff")]), [])]
        if len(set(columns)) < len(columns):
            raise ValueError(f"{paths_[0]} has several headings for the same column: {header}")
        layouts.append((columns, paths_))
    return layouts


def lacking(layouts: Sequence[tuple[list[str], list[str]]], required: Sequence[str]) -> list[tuple[str, list[str]]]:
    """Files without a column that they need, and the columns they lack."""
    return [(file, missing) for columns, files in layouts if (missing := [c for c in required if c not in columns]) for file in files]


def _read_csv(spark: SparkSession, schema: T.StructType, paths: str | Sequence[str], required: Sequence[str] = (),
              set_aside: bool = False) -> DataFrame:
    """Delimited files matched to ``schema`` by their headings.

    Files may order their columns differently, lack some, which are then NULL,
    or have others, which are ignored. A file without a required column is an
    error, or left out with ``set_aside``. Files with the same headings are one scan.
    """
    layouts = text_layouts(spark, paths)
    bad = lacking(layouts, required)
    if bad and not set_aside:
        raise ValueError("files without a required column: " + "; ".join(f"{file} lacks {', '.join(m)}" for file, m in bad))
    left_out = {file for file, _ in bad}
    frames = []
    for names, files in layouts:
        files = [f for f in files if f not in left_out]
        if not files:
            continue
        places = [f"c{k}" for k in range(len(names))]
        rows = spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in places])).options(**CSV_OPTIONS).csv(files)
        frames.append(rows.select(*[
            (F.col(places[names.index(f.name)]) if f.name in names else F.lit(None)).try_cast(f.dataType).alias(f.name) for f in schema],
            F.col("_metadata.file_name").alias(FILE_NAME), F.col("_metadata.file_path").alias(SOURCE_FILE)))
    return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], schema).select(
        "*", F.lit("").alias(FILE_NAME), F.lit("").alias(SOURCE_FILE))


def with_text_positions(rows: DataFrame) -> DataFrame:
    """Written rows of delimited files with their position: SOURCE_FILE and SOURCE_ROW.

    One task reads a file from its first row to its last, so rows are numbered as they are read and then counted from
    their file's first row. Nothing is sorted or shuffled, and the positions are the same whenever the same files are read.
    """
    read = written(rows.withColumn(SOURCE_ROW, F.monotonically_increasing_id()))
    starts = read.groupBy(F.col(SOURCE_FILE).alias("_file")).agg(F.min(SOURCE_ROW).alias("_start"))
    return read.join(starts, F.col(SOURCE_FILE) == F.col("_file")).withColumn(SOURCE_ROW, F.col(SOURCE_ROW) - F.col("_start")).drop("_file", "_start")


def _read(spark: SparkSession, table: str, path: str | Sequence[str], fmt: str) -> DataFrame:
    schema = schemas.LANDING[table]
    return _read_csv(spark, schema, path, schemas.REQUIRED[table]) if fmt == "csv" else spark.read.schema(schema).format(fmt).load(path)


def read_incidents(spark: SparkSession, path: str | Sequence[str], fmt: str = "parquet",
                   with_position: bool = True) -> DataFrame:
    """Raw incident records as text, with their position in the landing files.

    The position (file path and row number, Parquet only) gives every record a
    stable identity, so surrogate keys can be assigned without a sort.
    """
    df = _read(spark, "incident_reports", path, fmt)
    cols = [F.col(c) for c in schemas.INCIDENT_REPORTS.fieldNames()]
    if with_position and fmt == "parquet":
        cols += [F.col("_metadata.file_path").alias(SOURCE_FILE),
                 F.col("_metadata.row_index").alias(SOURCE_ROW)]
    return df.select(*cols)


def read_stations(spark: SparkSession, paths: str | Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Monthly station readings from one or many station files in one scan.

    When a file lacks a ``station`` value, the file name (without extension)
    names the station, as it does for per-station deliveries.
    """
    df = _read(spark, "station_readings", paths, fmt)
    file_station = F.regexp_extract(F.col(FILE_NAME if fmt == "csv" else "_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1)
    return df.select(
        F.coalesce(F.col("station"), file_station).alias("station"),
        *[F.col(c) for c in schemas.STATION_READINGS.fieldNames() if c != "station"],
    )


def read_boundaries(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Area boundary records with their nested polygon column (Parquet or JSON)."""
    df = _read(spark, "area_boundaries", path, fmt)
    return df.select(*schemas.AREA_BOUNDARIES.fieldNames())


def read_lookup(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """A lookup table (population, deprivation, calendar, small-area bridge) by its landing name."""
    return _read(spark, table, path, fmt).select(*schemas.LANDING[table].fieldNames())


def seed_events(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """A flood event table from literal rows (event_id, location, month, year, longitude, latitude).

    An event without an id, or two with the same, is an error.
    """
    events = [tuple(r) for r in rows]
    ids = [r[0] for r in events]
    if None in ids or len(set(ids)) < len(ids):
        raise ValueError(f"event ids must be given and unique: {ids}")
    fields = [f for f in schemas.FLOOD_EVENTS if f.name != "date_id"]
    return spark.createDataFrame(events, T.StructType(fields)).select(
        *[F.lit(None).cast("int").alias("date_id") if f.name == "date_id" else f.name for f in schemas.FLOOD_EVENTS])


class Landing:
    """The raw landing folder: one ``<table>.<fmt>`` (file or folder) per input.

    Polygons are nested, so beside delimited files they land in ``polygon_fmt`` (Parquet or JSON). With ``set_aside``,
    delimited incident files that lack a required column are left out and listed by ``incident_files_set_aside``; else
    such a file is an error.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet", polygon_fmt: str = "parquet",
                 set_aside: bool = False):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self.polygon_fmt = polygon_fmt if fmt == "csv" else fmt
        self.set_aside = set_aside
        self._text_incidents: DataFrame | None = None

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.{self.fmt}")

    def incidents(self) -> DataFrame:
        """The incident records with their position in the landing files; text is parsed once."""
        if self.fmt != "csv":
            return read_incidents(self.spark, self.path("incident_reports"), self.fmt)
        if self._text_incidents is None:
            rows = _read_csv(self.spark, schemas.INCIDENT_REPORTS, self.path("incident_reports"), schemas.REQUIRED["incident_reports"], self.set_aside)
            self._text_incidents = with_text_positions(rows.drop(FILE_NAME))
        return self._text_incidents

    def incidents_raw(self) -> DataFrame:
        """The incident records exactly as landed, without file positions."""
        return self.incidents().select(*schemas.INCIDENT_REPORTS.fieldNames())

    def incident_files_set_aside(self) -> DataFrame:
        """(file, missing): delimited incident files that lack a required column, and the columns they lack."""
        layouts = text_layouts(self.spark, self.path("incident_reports")) if self.fmt == "csv" else []
        return self.spark.createDataFrame(lacking(layouts, schemas.REQUIRED["incident_reports"]), "file string, missing array<string>")

    def stations(self) -> DataFrame:
        return read_stations(self.spark, self.path("station_readings"), self.fmt)

    def boundaries(self) -> DataFrame:
        path = os.path.join(self.folder, f"area_boundaries.{self.polygon_fmt}")
        return read_boundaries(self.spark, path, self.polygon_fmt)

    def table(self, name: str) -> DataFrame:
        return read_lookup(self.spark, self.path(name), name, self.fmt)
