"""Streaming and incremental incident jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foglamp import schemas
from foglamp.functions import cleansing as C
from foglamp.plans import cleanse, star
from foglamp.sources.landing import SOURCE_FILE, SOURCE_ROW
from foglamp.sources.publish import written

BATCH_KEY_SHIFT = 1 << 36
LABELS = "dimension string, value string, id int, batch_id int"
CLEAN = ("crime_key long, year int, month int, reported_by string, falls_within string, longitude double, latitude double, "
         "lsoa_code string, crime_type string, outcome string, batch_id int")
FACT = ("crime_key long, date_id int, reported_by_id int, falls_within_id int, crime_type_id int, area_id int, weather_id int, "
        "outcome_id int, longitude double, latitude double")

FILES_PER_BATCH = 1000


def incident_stream(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Incident records arriving as files in ``landing``, oldest file first, with their position in the files."""
    return (spark.readStream.schema(schemas.INCIDENT_REPORTS)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(landing)
            .select("*", F.col("_metadata.file_path").alias(SOURCE_FILE), F.col("_metadata.row_index").alias(SOURCE_ROW)))


def records_to_cleanse(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The arriving records with only the columns that cleansing reads.

    Spark reads a batch with all columns of its stream each time it is used, so they are left out here.
    """
    return incident_stream(spark, landing, files_per_batch).select(*cleanse.CLEANSED_FROM, SOURCE_FILE, SOURCE_ROW)


def _run(writer, available_now: bool = True) -> None:
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def _write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df`` (replays are idempotent)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A table that batches write to, without rows while it has none.

    The schema is given because a batch without rows leaves a folder without files, from which none can be read.
    """
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


def cleanse_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    """Cleanse one batch; keys are unique across batches: batch id in the high bits."""
    first = F.lit(batch_id).cast("long") * F.lit(BATCH_KEY_SHIFT)
    return cleanse.clean_incidents(batch).withColumn("crime_key", first + F.col("crime_key"))


def append_clean_batch(table: str, batch: DataFrame, batch_id: int) -> None:
    """Cleanse one batch into the incident table under its batch id (a replay rewrites the same rows)."""
    out = cleanse_batch(batch, batch_id).withColumn("batch_id", F.lit(batch_id))
    _write_partitions(out, table, ["batch_id"])


def stream_clean_incidents(spark: SparkSession, landing: str, table: str, checkpoint: str,
                           available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Cleanse arriving incident records and append them to the incident table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_clean_batch(table, batch, batch_id)

    _run(records_to_cleanse(spark, landing, files_per_batch).writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint), available_now)
    return stored(spark, table, CLEAN).select(*cleanse.CLEAN_INCIDENT_COLUMNS)


def stream_force_month_counts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                              available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running incident counts per (force, year, month), kept as streaming state.

    The number of groups is bounded by forces times months, so each batch
    rewrites the whole small result table; no record is dropped for lateness.
    """
    raw = incident_stream(spark, landing, files_per_batch)
    year, month = C.split_period("month")
    _, fw = C.mutual_fill("reported_by", "falls_within")
    counts = raw.select(fw.alias("falls_within"), year.alias("year"), month.alias("month")).groupBy(
        "falls_within", "year", "month").agg(F.count(F.lit(1)).alias("incidents"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    _run(counts.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint), available_now)
    return spark.read.parquet(table)


def _latest_version(versions: DataFrame) -> DataFrame:
    """One row per crime id: latest published_at, then greatest outcome (NULL lowest).

    A ``max_by`` aggregate with partial aggregation, so an id with very many
    versions never gathers them in one task; the remaining columns break any
    tie deterministically.
    """
    cols = [c for c in versions.columns if c != "crime_id"]
    rest = [c for c in cols if c not in ("published_at", "last_outcome_category")]
    rank = F.struct(F.col("published_at"), F.col("last_outcome_category"), *[F.col(c) for c in rest])
    best = versions.groupBy("crime_id").agg(F.max_by(F.struct(*[F.col(c) for c in cols]), rank).alias("_v"))
    return best.select("crime_id", *[F.col("_v")[c].alias(c) for c in cols])


def upsert_batch(spark: SparkSession, table: str, batch: DataFrame, batch_id: int) -> None:
    """Add one batch to the table under its id; applying the same batch again changes nothing.

    Of each crime id the batch's latest version goes to ``keyed``, and records
    without an id to ``loose``. Files of other batches are never touched;
    ``current_incidents`` picks the latest version when it reads.
    """
    has_id = F.coalesce(F.col("crime_id") != "", F.lit(False))
    batch = batch.select(*schemas.INCIDENT_REPORTS.fieldNames())
    for name, rows in (("loose", batch.where(~has_id)), ("keyed", _latest_version(batch.where(has_id)))):
        _write_partitions(rows.withColumn("batch_id", F.lit(batch_id)), os.path.join(table, name), ["batch_id"])


def current_incidents(spark: SparkSession, table: str) -> DataFrame:
    """The merged table: latest version per crime id plus every record without an id."""
    cols = schemas.INCIDENT_REPORTS.fieldNames()
    loose, keyed = (stored(spark, os.path.join(table, p), schemas.INCIDENT_REPORTS).select(*cols) for p in ("loose", "keyed"))
    return loose.unionByName(_latest_version(keyed).select(*cols))


def latest_records(records: DataFrame) -> DataFrame:
    """The merged table of records that have all arrived: what the upsert leaves, computed at once."""
    has_id = F.coalesce(F.col("crime_id") != "", F.lit(False))
    records = records.select(*schemas.INCIDENT_REPORTS.fieldNames())
    return records.where(~has_id).unionByName(_latest_version(records.where(has_id)))


def compact_incidents(spark: SparkSession, table: str, target: str) -> None:
    """Write the merged table as the first batch of a new table, from which later batches can go on."""
    upsert_batch(spark, target, current_incidents(spark, table), -1)


def incremental_incident_upsert(spark: SparkSession, landing: str, table: str, checkpoint: str,
                                available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Merge arriving records into a current table where re-issued records replace older ones."""
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, table, batch, batch_id)

    _run(incident_stream(spark, landing, files_per_batch).writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint), available_now)
    return current_incidents(spark, table)


def append_labels(spark: SparkSession, dims_path: str, cleaned: DataFrame, batch_id: int) -> None:
    """Give labels not yet in their dimension new ids above the existing ones.

    Existing ids never change, whichever batch issued them: a batch that runs
    again finds its labels present and adds nothing.
    """
    known = stored(spark, dims_path, LABELS).select("dimension", F.col("value").alias("known"), "id")
    labels = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in star.LABEL_DIMENSIONS]))
    found = cleaned.select(labels.alias("label")).select("label.*").distinct().alias("found")
    same = (F.col("found.dimension") == F.col("known.dimension")) & F.col("value").eqNullSafe(F.col("known"))
    last = known.groupBy("dimension").agg(F.max("id").alias("last"))
    place = F.row_number().over(Window.partitionBy("dimension").orderBy(F.col("value").asc_nulls_first()))
    new = found.join(known.alias("known"), same, "left_anti").join(last, "dimension", "left").select(
        "dimension", "value", (F.coalesce("last", F.lit(0)) + place).cast("int").alias("id"))
    # Appended in one commit, so a batch that was cut off has left no labels behind.
    written(new.withColumn("batch_id", F.lit(batch_id))).write.mode("append").partitionBy("batch_id").parquet(dims_path)


def incremental_dimension_append(spark: SparkSession, landing: str, table: str, checkpoint: str,
                                 available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Label dimensions grown batch by batch with stable ids."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_labels(spark, table, batch.select(*cleanse.incident_columns(batch)), batch_id)

    _run(records_to_cleanse(spark, landing, files_per_batch).writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint), available_now)
    return stored(spark, table, LABELS).select("dimension", "value", "id")


def label_dims_from(spark: SparkSession, dims_path: str) -> dict[str, DataFrame]:
    """The four label dimensions in star-schema form from the appended label table."""
    t = stored(spark, dims_path, LABELS)
    return {dim: t.where(F.col("dimension") == dim).select(F.col("value").alias(dim), F.col("id").alias(key))
            for dim, key in star.LABEL_DIMENSIONS.items()}


def incremental_fact_refresh(spark: SparkSession, landing: str, root: str, checkpoint: str,
                             reference: dict[str, DataFrame], areas: DataFrame,
                             available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep the incident fact current, recomputing only the months a batch touches.

    ``reference`` holds the dimensions that do not depend on incidents (date,
    area, area_weather); ``areas`` is the cleaned boundary table. Each batch
    appends its cleaned incidents (under its batch id), extends the label
    dimensions, then rebuilds the fact partitions of the months it touched
    from all incidents of those months.
    """
    index = tuple(written(t) for t in star.spatial.polygon_index(areas.select("area_id", "boundary")))
    inc_path, dims_path, fact_path = (os.path.join(root, n) for n in ("incidents", "labels", "fact"))

    def write(batch: DataFrame, batch_id: int) -> None:
        cleaned = cleanse_batch(batch, batch_id).withColumn("batch_id", F.lit(batch_id)).checkpoint(eager=True)
        # Partitioned by month, so rebuilding a month reads only that month's incidents.
        _write_partitions(cleaned, inc_path, ["year", "month", "batch_id"])
        append_labels(spark, dims_path, cleaned, batch_id)
        months = star.join_calendar(cleaned.select("year", "month").distinct(), reference["date"])
        touched = [(r["year"], r["month"]) for r in months.select("year", "month").collect()]
        if not touched:
            return
        in_touched = None
        for y, m in touched:
            cond = (F.col("year") == y) & (F.col("month") == m)
            in_touched = cond if in_touched is None else in_touched | cond
        incidents = stored(spark, inc_path, CLEAN).where(in_touched)
        dims = {**reference, **label_dims_from(spark, dims_path)}
        pairs = star.fact_pairs(incidents.select(*cleanse.CLEAN_INCIDENT_COLUMNS), areas, dims, index)
        fact = star.build_fact(pairs, dims).checkpoint(eager=True)
        _write_partitions(fact, fact_path, ["date_id"])

    _run(records_to_cleanse(spark, landing, files_per_batch).writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint), available_now)
    fact = stored(spark, fact_path, FACT)
    labels = label_dims_from(spark, dims_path)
    for dim, key in star.LABEL_DIMENSIONS.items():
        fact = fact.join(labels[dim], key, "left")
    return fact.select("date_id", "area_id", "longitude", "latitude", "crime_type", "falls_within", "outcome")
