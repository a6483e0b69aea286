"""Cleansing jobs: raw landing tables to the core incident, weather and area tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foglamp import rules, schemas
from foglamp.functions import cleansing as C
from foglamp.operators import keys
from foglamp.operators import relational as R
from foglamp.sources.landing import SOURCE_FILE, SOURCE_ROW

CLEAN_INCIDENT_COLUMNS = (
    "crime_key", "year", "month", "reported_by", "falls_within", "longitude", "latitude",
    "lsoa_code", "crime_type", "outcome",
)
# The raw columns that ``incident_columns`` reads.
CLEANSED_FROM = (
    "month", "reported_by", "falls_within", "longitude", "latitude", "lsoa_code", "crime_type", "last_outcome_category",
)


def incident_columns(raw: DataFrame) -> list:
    """The cleansed incident columns (without the key) as expressions over raw text."""
    year, month = C.split_period("month")
    reported_by, falls_within = C.mutual_fill("reported_by", "falls_within")
    lon, lat = C.point_parts("longitude", "latitude")
    return [
        year.alias("year"), month.alias("month"),
        reported_by.alias("reported_by"), falls_within.alias("falls_within"),
        lon.alias("longitude"), lat.alias("latitude"),
        C.trim_spaces("lsoa_code").alias("lsoa_code"),
        C.recode("crime_type", rules.CATEGORY_FOLDS).alias("crime_type"),
        C.blank_to_null("last_outcome_category").alias("outcome"),
    ]


def with_incident_keys(raw: DataFrame, name: str = "crime_key") -> DataFrame:
    """Number raw incident rows 1..n: by landing-file position when known, else by content."""
    if SOURCE_FILE in raw.columns and SOURCE_ROW in raw.columns:
        return keys.position_keys(raw, name, SOURCE_FILE, SOURCE_ROW)
    return keys.content_keys(raw, name)


def clean_incidents(raw: DataFrame) -> DataFrame:
    """Cleanse raw incident records; every input row gives one output row.

    Splits the period, fills each force from the other, parses the point,
    folds categories, turns empty outcomes into NULL and adds ``crime_key``.
    Nothing is filtered or deduplicated: identical records are distinct incidents.
    """
    keyed = with_incident_keys(raw)
    return keyed.select(F.col("crime_key"), *incident_columns(keyed))


def clean_incidents_unkeyed(raw: DataFrame) -> DataFrame:
    """The cleansed columns without a key, for checks that only count rows."""
    return raw.select(*incident_columns(raw))


def sunshine_text(readings: DataFrame):
    """Sunshine text: ``sun``, or the damaged ``f10`` column with '$' removed when sun is NULL."""
    return F.coalesce(F.col("sun"), F.replace(F.col("f10"), F.lit("$"), F.lit("")))


def clean_weather(readings: DataFrame, after_year: int = rules.WEATHER_AFTER_YEAR) -> DataFrame:
    """Parse the five measures of every station reading and keep recent complete ones.

    Keeps readings after ``after_year`` whose maximum and minimum temperature
    both parse; repeated readings stay.
    """
    texts = {m: F.col(raw) for m, raw in rules.MEASURES.items()}
    texts["hours_of_sun"] = sunshine_text(readings)
    parsed = readings.select(
        "station",
        C.trim_spaces("area").alias("area"),
        "longitude", "latitude",
        F.col("yyyy").alias("year"), F.col("mm").alias("month"),
        *[C.parse_measure(t).alias(m) for m, t in texts.items()],
    )
    out = R.recent_complete(parsed, after_year, ["max_temp", "min_temp"])
    return out.select("station", "area", "longitude", "latitude", "year", "month",
                      "max_temp", "min_temp", "air_frost_days", "rainfall", "hours_of_sun")


def named_stations(weather: DataFrame) -> DataFrame:
    """Give every station a usable ``area`` name.

    A missing or empty name and a placeholder like ``Site 12`` become the
    station's own name without a final ``data``, its first letter in upper case.
    """
    short = F.regexp_replace("station", r"data\z", "")
    default = F.concat(F.upper(F.substring(short, 1, 1)), F.substring(short, 2, 2**31 - 1))
    given = C.trim_spaces("area")
    usable = given.isNotNull() & (given != "") & ~given.rlike(r"^Site [0-9]+\z")
    return weather.withColumn("area", F.when(usable, given).otherwise(default))


def clean_boundaries(raw: DataFrame, name_fix: tuple[str, str] = rules.AREA_NAME_PREFIX_FIX) -> DataFrame:
    """Trim area code and name, align one name's spelling, keep the polygon."""
    prefix, article = name_fix
    name = C.trim_spaces("lad17nm")
    fixed = F.when(name.startswith(prefix), F.concat(F.lit(article), name)).otherwise(name)
    return raw.select(
        F.col("objectid").alias("area_id"),
        C.trim_spaces("lad17cd").alias("la_code"),
        fixed.alias("la_name"),
        F.col("spatial_obj").alias("boundary"),
    )


def reading_quarantine(readings: DataFrame) -> DataFrame:
    """Station readings with measure text that is present but unreadable.

    A measure is bad when its text is not NULL, not the missing marker and not
    a plain number; sunshine is judged on the text ``clean_weather`` reads.
    """
    texts = {raw: F.col(raw) for raw in rules.MEASURES.values()}
    texts["sun"] = sunshine_text(readings)
    flags = [
        F.when(t.isNotNull() & (C.trim_spaces(t) != F.lit(rules.MISSING_MEASURE))
               & C.plain_number(t).isNull(), F.lit(name))
        for name, t in sorted(texts.items())
    ]
    bad = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return readings.select("station", "yyyy", "mm", bad.alias("bad_measures")).where(
        F.size("bad_measures") > 0)


def validated_incidents(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every raw incident row with the sorted reasons why it fails validation, if any.

    Checks: bad_month, outside_calendar, no_point, no_force, unknown_category.
    """
    cal = calendar.select(F.col("year").alias("_cy"), F.col("month").alias("_cm"),
                                      F.lit(True).alias("_in_cal")).distinct()
    cleaned = raw.select(*[F.col(c) for c in schemas.INCIDENT_REPORTS.fieldNames()],
                         *[c.alias("_" + n) for c, n in zip(incident_columns(raw),
                                                          ["year", "month", "rb", "fw", "lon", "lat",
                                                           "lsoa", "ct", "out"])])
    j = cleaned.join(cal, (F.col("_year") == F.col("_cy")) & (F.col("_month") == F.col("_cm")), "left")
    bad_month = F.col("_year").isNull() | F.col("_month").isNull() | ~F.col("_month").between(1, 12)
    checks = [
        ("bad_month", bad_month),
        ("no_force", F.col("_rb").isNull() | F.col("_fw").isNull() | (F.col("_rb") == "") | (F.col("_fw") == "")),
        ("no_point", F.col("_lon").isNull()),
        ("outside_calendar", ~bad_month & F.col("_in_cal").isNull()),
        ("unknown_category", C.severity_score(F.col("_ct")).isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda x: x.isNotNull())
    return j.select(*schemas.INCIDENT_REPORTS.fieldNames(), reasons.alias("reasons"))


def category_fold_audit(raw: DataFrame) -> DataFrame:
    """Every trimmed raw category label with its folded label, severity and row count."""
    g = raw.groupBy(C.trim_spaces("crime_type").alias("raw_label")).agg(F.count(F.lit(1)).alias("rows"))
    folded = C.fold_category("raw_label")
    return g.select("raw_label", folded.alias("folded_label"),
                    C.severity_score(folded).alias("severity"), "rows")
