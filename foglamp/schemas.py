"""Declared schemas of the raw landing tables.

Raw incident records are read as text whatever their storage format, so that
every value passes through the same cleansing rules.
"""

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
POLYGON = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

INCIDENT_TEXT_COLUMNS = (
    "crime_id", "month", "reported_by", "falls_within", "longitude", "latitude", "location",
    "lsoa_code", "lsoa_name", "crime_type", "last_outcome_category", "context",
)

INCIDENT_REPORTS = T.StructType(
    [T.StructField(c, T.StringType()) for c in INCIDENT_TEXT_COLUMNS]
    + [T.StructField("published_at", T.TimestampType())]
)

STATION_READINGS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("area", T.StringType()),
    T.StructField("yyyy", T.IntegerType()),
    T.StructField("mm", T.IntegerType()),
    T.StructField("tmax", T.StringType()),
    T.StructField("tmin", T.StringType()),
    T.StructField("af", T.StringType()),
    T.StructField("rain", T.StringType()),
    T.StructField("sun", T.StringType()),
    T.StructField("f10", T.StringType()),
])

AREA_BOUNDARIES = T.StructType([
    T.StructField("objectid", T.IntegerType()),
    T.StructField("lad17cd", T.StringType()),
    T.StructField("lad17nm", T.StringType()),
    T.StructField("spatial_obj", POLYGON),
])

LSOA_AREAS = T.StructType([
    T.StructField("lsoacode", T.StringType()),
    T.StructField("name", T.StringType()),
])

AREA_POPULATION = T.StructType([
    T.StructField("area_name", T.StringType()),
    T.StructField("persons", T.LongType()),
])

AREA_DEPRIVATION = T.StructType([
    T.StructField("feature_code", T.StringType()),
    T.StructField("measurement", T.StringType()),
    T.StructField("indices_of_deprivation", T.StringType()),
    T.StructField("value", T.StringType()),
])

CALENDAR_MONTHS = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

FLOOD_EVENTS = T.StructType([
    T.StructField("event_id", T.IntegerType(), nullable=False),
    T.StructField("location", T.StringType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
])

# Landing table name -> declared schema.
LANDING = {
    "incident_reports": INCIDENT_REPORTS,
    "station_readings": STATION_READINGS,
    "area_boundaries": AREA_BOUNDARIES,
    "lsoa_areas": LSOA_AREAS,
    "area_population": AREA_POPULATION,
    "area_deprivation": AREA_DEPRIVATION,
    "calendar_months": CALENDAR_MONTHS,
    "flood_events": FLOOD_EVENTS,
}

# Columns that delimited landing files must have; the others are NULL where a file lacks them.
REQUIRED = {
    "incident_reports": ("month", "reported_by", "falls_within", "longitude", "latitude", "lsoa_code", "crime_type",
                         "last_outcome_category"),
    "station_readings": ("longitude", "latitude", "yyyy", "mm", "tmax", "tmin"),
    "area_boundaries": tuple(AREA_BOUNDARIES.fieldNames()),
    "lsoa_areas": tuple(LSOA_AREAS.fieldNames()),
    "area_population": tuple(AREA_POPULATION.fieldNames()),
    "area_deprivation": tuple(AREA_DEPRIVATION.fieldNames()),
    "calendar_months": tuple(CALENDAR_MONTHS.fieldNames()),
    "flood_events": ("event_id", "location", "month", "year", "longitude", "latitude"),
}

# Headings that differ from their column by more than case, spaces and punctuation.
HEADINGS = {"context_if_any": "context"}
