"""Business rule values of the incident/weather analysis.

They are default parameters of the operators, kept together here so that a
team can review and change them in one place.
"""

# Old or fine-grained incident categories folded into the categories used by
# the analysis (raw label -> folded label).
CATEGORY_FOLDS = {
    "Violent crime": "Violence and sexual offences",
    "Bicycle theft": "Other theft",
    "Theft from the person": "Other theft",
    "Possession of weapons": "Public disorder and weapons",
    "Public order": "Public disorder and weapons",
}

# Severity score per category label, 1 (least) to 7 (most severe).
SEVERITY = {
    "Anti-social behaviour": 1,
    "Public order": 2,
    "Shoplifting": 2,
    "Drugs": 3,
    "Public disorder and weapons": 3,
    "Other crime": 4,
    "Other theft": 4,
    "Burglary": 5,
    "Possession of weapons": 5,
    "Vehicle crime": 5,
    "Criminal damage and arson": 6,
    "Robbery": 6,
    "Violence and sexual offences": 7,
}

# Categories that count as theft.
THEFT_CATEGORIES = ("Bicycle theft", "Burglary", "Other theft", "Robbery", "Shoplifting")

# Categories flagged as showing a relation with the weather (a fixed list).
CORRELATION_CATEGORIES = (
    "Anti-social behaviour",
    "Bicycle theft",
    "Other theft",
    "Public disorder and weapons",
)

# Area names starting with this text get the article below put in front, so
# that the boundary spelling matches the population and lookup tables.
AREA_NAME_PREFIX_FIX = ("Vale of ", "The ")

# Inclusive range of area ids of the two countries the analysis leaves out.
EXCLUDED_AREA_IDS = (327, 391)

# The deprivation indicator used as the area's deprivation rating.
DEPRIVATION_MEASUREMENT = (
    "Proportion of Lower-layer Super Output Areas (LSOAs) in most deprived 10% nationally"
)
DEPRIVATION_DOMAIN = "b. Income Deprivation Domain"

# Weather readings are kept from the year after this one.
WEATHER_AFTER_YEAR = 2009

# The reporting marts cover years after this one and leave these categories out.
ANALYSIS_AFTER_YEAR = 2010
EXCLUDED_CATEGORIES = ("Other crime",)

# The month of the flood map.
FLOOD_MAP_MONTH = (2014, 2)

# Mean Earth radius in metres used for all spherical distances and areas.
EARTH_RADIUS_M = 6371008.8

# Season of each calendar month.
SEASONS = {
    12: "Winter", 1: "Winter", 2: "Winter",
    3: "Spring", 4: "Spring", 5: "Spring",
    6: "Summer", 7: "Summer", 8: "Summer",
    9: "Autumn", 10: "Autumn", 11: "Autumn",
}

# Text that marks a missing weather measure.
MISSING_MEASURE = "---"

# Weather measures: cleaned column name -> raw column name.
MEASURES = {
    "max_temp": "tmax",
    "min_temp": "tmin",
    "air_frost_days": "af",
    "rainfall": "rain",
    "hours_of_sun": "sun",
}

# Floods that are declared here rather than read: event id, location, month, year, longitude, latitude.
DECLARED_FLOODS = (
    (1, "Staines", 2, 2014, -0.5399857, 51.4223626),
    (2, "Bridgewater", 1, 2014, -2.942568, 51.187486),
    (3, "Galgate", 9, 2017, -2.7986906, 53.9908008),
    (4, "Malmesbury", 9, 2012, -2.1164607, 51.5869547),
)
