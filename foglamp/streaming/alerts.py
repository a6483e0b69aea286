"""Alerts for months in which a force's incidents depart from its past year, kept right while records arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foglamp.functions import cleansing as C
from foglamp.sources.publish import written
from foglamp.streaming.incidents import FILES_PER_BATCH, _run, _write_partitions, incident_stream, stored

ALERT = ("falls_within", "year", "month", "incidents", "expected", "deviation")
KEY = ("falls_within", "year", "month")
CHANGES = ("falls_within string, year int, month int, incidents long, expected double, deviation double, "
           "change string, batch_id int")
PAST_MONTHS, LEAST_DEVIATIONS = 12, 3


def unusual_months(counts: DataFrame, dates: DataFrame) -> DataFrame:
    """Months in which a force's incidents lie more than three standard deviations from its 12 months before.

    ``counts`` has falls_within, year, month and incidents; months of the calendar without a row count as 0, and only
    months are judged whose 12 preceding ones are all in the calendar. The comparison is exact, being one of whole numbers.
    """
    months = dates.select("year", "month").distinct().agg(F.collect_list(F.struct("year", "month")).alias("months"))
    forces = counts.select("falls_within").distinct()
    # The calendar is one row, so this adds a column.
    grid = forces.join(F.broadcast(months)).select("falls_within", F.explode("months").alias("m")).select("falls_within", "m.*")
    known = counts.select(F.col("falls_within").alias("_force"), F.col("year").alias("_year"), F.col("month").alias("_month"), "incidents")
    series = grid.join(known, F.col("falls_within").eqNullSafe(F.col("_force")) & (F.col("year") == F.col("_year")) & (F.col("month") == F.col("_month")),
                       "left").select(*KEY, F.coalesce("incidents", F.lit(0)).alias("incidents"))
    past = Window.partitionBy("falls_within").orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-PAST_MONTHS, -1)
    n = F.col("incidents").cast("decimal(18,0)")
    judged = series.select("*", F.count("*").over(past).alias("_months"), F.sum(n).over(past).alias("_sum"),
                           F.sum(n * n).over(past).alias("_squares")).where(F.col("_months") == PAST_MONTHS)
    off, spread = PAST_MONTHS * n - F.col("_sum"), PAST_MONTHS * F.col("_squares") - F.col("_sum") * F.col("_sum")
    return judged.where(off * off > LEAST_DEVIATIONS ** 2 * spread).select(
        *KEY, "incidents", (F.col("_sum").cast("double") / PAST_MONTHS).alias("expected"),
        F.when(spread > 0, off.cast("double") / F.sqrt(spread.cast("double"))).alias("deviation"))


def current_alerts(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The alerts that hold now, or held before a batch: of each month the last change, unless it withdrew the alert."""
    changes = stored(spark, table, CHANGES)
    if before is not None:
        changes = changes.where(F.col("batch_id") < before)
    last = changes.groupBy(*KEY).agg(F.max_by(F.struct("change", *ALERT[3:]), "batch_id").alias("_last"))
    return last.where("_last.change != 'withdrawn'").select(*KEY, *[F.col("_last")[c].alias(c) for c in ALERT[3:]])


def write_alert_changes(table: str, alerts: DataFrame, batch_id: int) -> None:
    """Append what a batch changed: alerts raised, corrected or withdrawn. A batch that runs again writes the same."""
    spark = alerts.sparkSession
    value = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in ALERT[3:]])
    new, old = alerts.alias("new"), current_alerts(spark, table, batch_id).alias("old")
    same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in KEY]
    both = new.join(old, same[0] & same[1] & same[2], "full").where(~value("new").eqNullSafe(value("old")))
    change = F.when(F.col("old.year").isNull(), "raised").when(F.col("new.year").isNull(), "withdrawn").otherwise("corrected")
    pick = [F.when(F.col("new.year").isNull(), F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c) for c in ALERT]
    changes = both.select(*pick, change.alias("change"))
    _write_partitions(written(changes.withColumn("batch_id", F.lit(batch_id))), table, ["batch_id"])


def force_month_alerts(spark: SparkSession, landing: str, root: str, checkpoint: str, dates: DataFrame,
                       available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Alerts over the arriving record stream, of which every batch writes the changes to ``root``.

    The stream keeps one count for each force and month, so late records correct earlier alerts however late they come. A
    stopped job resumes from its checkpoint, and each change is stored under its batch, so none is lost or repeated.
    """
    year, month = C.split_period("month")
    _, force = C.mutual_fill("reported_by", "falls_within")
    counts = incident_stream(spark, landing, files_per_batch).select(
        force.alias("falls_within"), year.alias("year"), month.alias("month")).groupBy(*KEY).agg(F.count("*").alias("incidents"))
    table = os.path.join(root, "alert_changes")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_alert_changes(table, unusual_months(written(batch), dates), batch_id)

    _run(counts.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint), available_now)
    return current_alerts(spark, table)
