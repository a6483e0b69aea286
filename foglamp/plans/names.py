"""Matches area names of other tables to areas despite case, white space and misspelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2


def plain_name(name: Column) -> Column:
    """The name in lower case, any white space within as one space and none at its ends."""
    return F.trim(F.lower(F.regexp_replace(name, r"(?U)\s+", " ")))


def similar_pairs(left: DataFrame, right: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """(a, b, edits) for all texts a of ``left`` and b of ``right`` with at most so many edits between them.

    Cut b into one piece more than there may be edits: one piece must occur in a unedited, and close to its place. So texts
    meet on equal pieces, never all with all, and only those that meet are compared.
    """
    pieces = most_edits + 1
    cut = lambda length, k: F.expr(f"{k} * {length} div {pieces}")
    held = right.select("b", F.length("b").alias("length"), F.explode(F.sequence(F.lit(0), F.lit(most_edits))).alias("piece"))
    start, end = cut("length", "piece"), cut("length", "(piece + 1)")
    held = held.select("b", "length", "piece", F.substring("b", (start + 1).cast("int"), (end - start).cast("int")).alias("text"))
    shifts = F.sequence(F.lit(-most_edits), F.lit(most_edits))
    sought = left.select("a", F.explode(shifts).alias("more")).select("a", (F.length("a") + F.col("more")).alias("length")).where("length >= 0").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(most_edits))).alias("piece")).select("*", F.explode(shifts).alias("shift"))
    at = start + F.col("shift")
    sought = sought.select("a", "length", "piece", at.alias("at"), (end - start).alias("size")).where("at >= 0 and at + size <= length(a)").select(
        "a", "length", "piece", F.substring("a", (F.col("at") + 1).cast("int"), F.col("size").cast("int")).alias("text"))
    met = sought.join(held, ["length", "piece", "text"]).select("a", "b").distinct()
    return met.select("a", "b", F.levenshtein("a", "b", most_edits).alias("edits")).where("edits >= 0")


def area_name_matches(areas: DataFrame, sources: dict[str, tuple[DataFrame, str]], most_edits: int = MOST_EDITS) -> DataFrame:
    """Every distinct name of the sources with the area whose name takes the fewest edits, if just one does.

    ``areas`` has area_id and la_name; ``sources`` gives a table and its name column. NULL and blank names are left out.
    ``candidates`` counts the areas that fit equally well; a name that fits several is matched to none.
    """
    named = None
    for source, (table, column) in sources.items():
        rows = table.groupBy(F.col(column).alias("name")).agg(F.count("*").alias("name_rows")).select(F.lit(source).alias("source"), "name", "name_rows")
        named = rows if named is None else named.union(rows)
    named = named.withColumn("a", plain_name(F.col("name"))).where("a != ''")
    known = areas.select("area_id", plain_name(F.col("la_name")).alias("b"))
    near = similar_pairs(named.select("a").distinct(), known.select("b").distinct(), most_edits).join(known, "b").groupBy("a", "edits").agg(
        F.count("*").alias("candidates"), F.min("area_id").alias("area_id"))
    best = near.groupBy("a").agg(F.min(F.struct("edits", "candidates", "area_id")).alias("best"))
    single = F.col("best.candidates") == 1
    return named.join(best, "a", "left").select(
        "source", "name", "name_rows", F.coalesce("best.candidates", F.lit(0)).cast("int").alias("candidates"),
        F.when(single, F.col("best.area_id")).alias("area_id"), F.when(single, F.col("best.edits")).alias("edits"))


def unmatched_areas(areas: DataFrame, matches: DataFrame, source: str) -> DataFrame:
    """Areas that no name of a source matches, and that joins by name would lose."""
    return areas.select("area_id", "la_name").join(matches.where(F.col("source") == source), "area_id", "left_anti")
