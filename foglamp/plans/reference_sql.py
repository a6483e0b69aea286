"""Reference SQL: plain SQL statements of what the jobs compute.

Each constant states one dataset's result over the landing tables, which are
registered as views under their table names. The statements run on DuckDB in
the test suite and serve as an independent check of the Spark jobs; they use
no extension, so the spatial rules are written out with arithmetic.

Surrogate incident keys are any distinct numbers, so statements whose output
holds ``crime_key`` are not stated here; the tests compare those datasets on
their other columns.
"""

# Cleansing rules on raw incident records; ``rid`` is an arbitrary row identity.
CLEAN_INCIDENTS_CTE = r"""
ci AS (
  SELECT
    row_number() OVER () AS rid,
    TRY_CAST(substr(trim(month), 1, 4) AS INTEGER) AS year,
    TRY_CAST(CASE WHEN strpos(trim(month), '-') > 0
                  THEN substr(trim(month), strpos(trim(month), '-') + 1)
                  ELSE trim(month) END AS INTEGER) AS month,
    trim(coalesce(reported_by, falls_within)) AS reported_by,
    trim(coalesce(falls_within, reported_by)) AS falls_within,
    CASE WHEN regexp_full_match(trim(longitude), '-?[0-9]+(\.[0-9]+)?')
          AND regexp_full_match(trim(latitude), '-?[0-9]+(\.[0-9]+)?')
          AND abs(TRY_CAST(trim(longitude) AS DOUBLE)) <= 180 AND abs(TRY_CAST(trim(latitude) AS DOUBLE)) <= 90
         THEN CAST(trim(longitude) AS DOUBLE) END AS longitude,
    CASE WHEN regexp_full_match(trim(longitude), '-?[0-9]+(\.[0-9]+)?')
          AND regexp_full_match(trim(latitude), '-?[0-9]+(\.[0-9]+)?')
          AND abs(TRY_CAST(trim(longitude) AS DOUBLE)) <= 180 AND abs(TRY_CAST(trim(latitude) AS DOUBLE)) <= 90
         THEN CAST(trim(latitude) AS DOUBLE) END AS latitude,
    trim(lsoa_code) AS lsoa_code,
    CASE trim(crime_type)
      WHEN 'Violent crime' THEN 'Violence and sexual offences'
      WHEN 'Bicycle theft' THEN 'Other theft'
      WHEN 'Theft from the person' THEN 'Other theft'
      WHEN 'Possession of weapons' THEN 'Public disorder and weapons'
      WHEN 'Public order' THEN 'Public disorder and weapons'
      ELSE trim(crime_type) END AS crime_type,
    nullif(trim(last_outcome_category), '') AS outcome
  FROM incident_reports
)"""

SEVERITY_CASE = """CASE {c}
      WHEN 'Anti-social behaviour' THEN 1 WHEN 'Public order' THEN 2 WHEN 'Shoplifting' THEN 2
      WHEN 'Drugs' THEN 3 WHEN 'Public disorder and weapons' THEN 3 WHEN 'Other crime' THEN 4
      WHEN 'Other theft' THEN 4 WHEN 'Burglary' THEN 5 WHEN 'Possession of weapons' THEN 5
      WHEN 'Vehicle crime' THEN 5 WHEN 'Criminal damage and arson' THEN 6 WHEN 'Robbery' THEN 6
      WHEN 'Violence and sexual offences' THEN 7 END"""

PLAIN = r"regexp_full_match(trim({c}), '-?[0-9]+(\.[0-9]+)?')"


def _num(c: str) -> str:
    return f"CASE WHEN {PLAIN.format(c=c)} THEN CAST(trim({c}) AS DOUBLE) END"


CLEAN_WEATHER_CTE = f"""
cw AS (
  SELECT * FROM (
    SELECT station, trim(area) AS area, longitude, latitude, yyyy AS year, mm AS month,
      {_num('tmax')} AS max_temp, {_num('tmin')} AS min_temp, {_num('af')} AS air_frost_days,
      {_num('rain')} AS rainfall, {_num("coalesce(sun, replace(f10, '$', ''))")} AS hours_of_sun
    FROM station_readings WHERE yyyy > 2009
  ) WHERE max_temp IS NOT NULL AND min_temp IS NOT NULL
)"""

CLEAN_BOUNDARIES_CTE = """
cb AS (
  SELECT objectid AS area_id, trim(lad17cd) AS la_code,
    CASE WHEN starts_with(trim(lad17nm), 'Vale of ') THEN 'The ' || trim(lad17nm) ELSE trim(lad17nm) END AS la_name,
    spatial_obj AS boundary
  FROM area_boundaries
)"""

DIM_DATE_CTE = """
dd AS (
  SELECT row_number() OVER (ORDER BY year, month) AS date_id, year, month,
    CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring'
         WHEN month IN (6, 7, 8) THEN 'Summer' WHEN month IN (9, 10, 11) THEN 'Autumn' END AS season
  FROM calendar_months
)"""

DIM_AREA_CTE = """
da AS (
  SELECT a.area_id, a.la_code, a.la_name, p.persons AS population,
    CASE WHEN regexp_full_match(trim(d.value), '-?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(d.value) AS DOUBLE) END
      AS deprivation_rating
  FROM cb a
  JOIN area_population p ON trim(p.area_name) = a.la_name
  LEFT JOIN area_deprivation d ON trim(d.feature_code) = a.la_code
    AND trim(d.measurement) = 'Proportion of Lower-layer Super Output Areas (LSOAs) in most deprived 10% nationally'
    AND trim(d.indices_of_deprivation) = 'b. Income Deprivation Domain'
  WHERE a.area_id NOT BETWEEN 327 AND 391
)"""


def _label_dim(label: str, key: str, alias: str) -> str:
    return f"""
{alias} AS (
  SELECT {label}, CAST(row_number() OVER (ORDER BY {label} ASC NULLS FIRST) AS INTEGER) AS {key}
  FROM (SELECT DISTINCT {label} FROM ci)
)"""


LABEL_DIMS_CTE = ",".join([
    _label_dim("outcome", "outcome_id", "d_out"),
    _label_dim("reported_by", "reported_by_id", "d_rb"),
    _label_dim("falls_within", "falls_within_id", "d_fw"),
    _label_dim("crime_type", "crime_type_id", "d_ct"),
])

# Polygon edges, bounding boxes and the exact point-in-polygon rule.
EDGES_CTE = """
e_parts AS (SELECT area_id, boundary, generate_subscripts(boundary, 1) AS part FROM cb),
e_rings AS (SELECT area_id, part, boundary[part] AS rings, generate_subscripts(boundary[part], 1) AS ring FROM e_parts),
e_verts AS (SELECT area_id, part, ring, rings[ring] AS vs FROM e_rings),
e_idx AS (SELECT area_id, part, ring, vs, unnest(range(1, len(vs))) AS i FROM e_verts),
edges AS (
  SELECT area_id, part, ring, vs[i].lon AS x1, vs[i].lat AS y1, vs[i + 1].lon AS x2, vs[i + 1].lat AS y2 FROM e_idx
),
bbox AS (
  SELECT area_id, min(least(x1, x2)) AS xmin, max(greatest(x1, x2)) AS xmax,
         min(least(y1, y2)) AS ymin, max(greatest(y1, y2)) AS ymax
  FROM edges GROUP BY area_id
)"""

LOCATED_CTE = """
pts AS (SELECT DISTINCT longitude AS px, latitude AS py FROM ci WHERE longitude IS NOT NULL),
cand AS (
  SELECT px, py, area_id FROM pts JOIN bbox ON px BETWEEN xmin AND xmax AND py BETWEEN ymin AND ymax
),
part_tests AS (
  SELECT c.px, c.py, c.area_id, e.part,
    bool_or((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) = 0
            AND px BETWEEN least(x1, x2) AND greatest(x1, x2)
            AND py BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge,
    sum(CASE WHEN (y1 > py) <> (y2 > py) AND px < (x2 - x1) * (py - y1) / (y2 - y1) + x1 THEN 1 ELSE 0 END) % 2 = 1
      AS odd
  FROM cand c JOIN edges e ON e.area_id = c.area_id
  GROUP BY c.px, c.py, c.area_id, e.part
),
located_pts AS (
  SELECT px, py, area_id FROM part_tests GROUP BY px, py, area_id HAVING bool_or(on_edge OR odd)
),
located AS (
  SELECT ci.*, l.area_id FROM ci JOIN located_pts l ON ci.longitude = l.px AND ci.latitude = l.py
)"""

# Great-circle distance from each station to each area, 0 inside or on it.
STATION_DISTANCE_CTE = """
stations AS (SELECT DISTINCT station, longitude, latitude FROM cw),
st_inside AS (
  SELECT s.station, s.longitude, s.latitude, e.area_id, e.part,
    bool_or((x2 - x1) * (s.latitude - y1) - (y2 - y1) * (s.longitude - x1) = 0
            AND s.longitude BETWEEN least(x1, x2) AND greatest(x1, x2)
            AND s.latitude BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge,
    sum(CASE WHEN (y1 > s.latitude) <> (y2 > s.latitude)
              AND s.longitude < (x2 - x1) * (s.latitude - y1) / (y2 - y1) + x1 THEN 1 ELSE 0 END) % 2 = 1 AS odd
  FROM stations s CROSS JOIN edges e
  GROUP BY ALL
),
st_in AS (
  SELECT station, longitude, latitude, area_id, bool_or(on_edge OR odd) AS inside FROM st_inside GROUP BY ALL
),
ev AS (
  SELECT area_id,
    cos(radians(y1)) * cos(radians(x1)) AS ax, cos(radians(y1)) * sin(radians(x1)) AS ay, sin(radians(y1)) AS az,
    cos(radians(y2)) * cos(radians(x2)) AS bx, cos(radians(y2)) * sin(radians(x2)) AS by_, sin(radians(y2)) AS bz
  FROM edges
),
evn AS (
  SELECT *, ay * bz - az * by_ AS cx, az * bx - ax * bz AS cy, ax * by_ - ay * bx AS cz FROM ev
),
evu AS (
  SELECT *, sqrt(cx * cx + cy * cy + cz * cz) AS cn FROM evn
),
sv AS (
  SELECT station, longitude, latitude,
    cos(radians(latitude)) * cos(radians(longitude)) AS px, cos(radians(latitude)) * sin(radians(longitude)) AS py,
    sin(radians(latitude)) AS pz
  FROM stations
),
seg AS (
  SELECT s.station, s.longitude, s.latitude, e.area_id,
    least(
      atan2(sqrt((py * az - pz * ay) ^ 2 + (pz * ax - px * az) ^ 2 + (px * ay - py * ax) ^ 2), px * ax + py * ay + pz * az),
      atan2(sqrt((py * bz - pz * by_) ^ 2 + (pz * bx - px * bz) ^ 2 + (px * by_ - py * bx) ^ 2), px * bx + py * by_ + pz * bz)
    ) AS ends,
    CASE WHEN cn > 1e-15 THEN cx / cn END AS nx, CASE WHEN cn > 1e-15 THEN cy / cn END AS ny,
    CASE WHEN cn > 1e-15 THEN cz / cn END AS nz,
    ax, ay, az, bx, by_, bz, px, py, pz
  FROM sv s CROSS JOIN evu e
),
seg_d AS (
  SELECT station, longitude, latitude, area_id,
    CASE WHEN nx IS NOT NULL
          AND ((ay * pz - az * py) * nx + (az * px - ax * pz) * ny + (ax * py - ay * px) * nz) >= 0
          AND ((py * bz - pz * by_) * nx + (pz * bx - px * bz) * ny + (px * by_ - py * bx) * nz) >= 0
         THEN least(abs(asin(greatest(-1.0, least(1.0, px * nx + py * ny + pz * nz)))), ends)
         ELSE ends END AS ang
  FROM seg
),
asd AS (
  SELECT d.area_id, d.station, d.longitude, d.latitude,
    CASE WHEN i.inside THEN 0.0 ELSE min(d.ang) * 6371008.8 END AS distance_m
  FROM seg_d d JOIN st_in i USING (station, longitude, latitude, area_id)
  GROUP BY d.area_id, d.station, d.longitude, d.latitude, i.inside
),
assign AS (
  SELECT * FROM asd QUALIFY distance_m = min(distance_m) OVER (PARTITION BY area_id)
)"""

DIM_AREA_WEATHER_CTE = """
daw0 AS (
  SELECT a.area_id, dd.date_id, avg(w.max_temp) AS max_temp, avg(w.min_temp) AS min_temp,
    (avg(w.max_temp) + avg(w.min_temp)) / 2 AS average_temp, avg(w.air_frost_days) AS air_frost_days,
    avg(w.rainfall) AS rainfall, avg(w.hours_of_sun) AS hours_of_sun
  FROM cw w
  JOIN assign a ON a.station = w.station AND a.longitude = w.longitude AND a.latitude = w.latitude
  JOIN dd ON dd.year = w.year AND dd.month = w.month
  GROUP BY a.area_id, dd.date_id
),
daw AS (
  SELECT *, row_number() OVER (ORDER BY area_id, date_id) AS weather_id FROM daw0
)"""

# The fact at (incident, area) grain: each dim_area area once.
PAIRS_CTE = """
pairs AS (
  SELECT l.rid, l.area_id, dd.date_id, dd.year, dd.month, dd.season, l.crime_type, l.longitude, l.latitude,
         d_ct.crime_type_id, daw.weather_id, daw.average_temp, daw.air_frost_days, daw.hours_of_sun, daw.rainfall
  FROM located l
  JOIN dd ON dd.year = l.year AND dd.month = l.month
  JOIN d_rb ON d_rb.reported_by = l.reported_by
  JOIN d_fw ON d_fw.falls_within = l.falls_within
  JOIN d_ct ON d_ct.crime_type = l.crime_type
  JOIN daw ON daw.area_id = l.area_id AND daw.date_id = dd.date_id
  WHERE l.area_id IN (SELECT area_id FROM da)
),
fact AS (
  SELECT p.* FROM pairs p JOIN da ON da.area_id = p.area_id
),
monthly AS (
  SELECT area_id, crime_type, year, month, CAST(count(*) AS DOUBLE) AS n,
    max(average_temp) AS average_temp, max(air_frost_days) AS air_frost_days,
    max(hours_of_sun) AS hours_of_sun, max(rainfall) AS rainfall
  FROM pairs WHERE year > 2010 AND crime_type <> 'Other crime'
  GROUP BY area_id, crime_type, year, month
),
normed AS (
  SELECT *, n * yearly / avg(yearly) OVER (PARTITION BY area_id, crime_type) AS normalised
  FROM (SELECT *, sum(n) OVER (PARTITION BY area_id, crime_type, year) AS yearly FROM monthly)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


BASE = (CLEAN_INCIDENTS_CTE,)
STAR = (CLEAN_INCIDENTS_CTE, CLEAN_WEATHER_CTE, CLEAN_BOUNDARIES_CTE, DIM_DATE_CTE, DIM_AREA_CTE,
        LABEL_DIMS_CTE, EDGES_CTE, LOCATED_CTE, STATION_DISTANCE_CTE, DIM_AREA_WEATHER_CTE, PAIRS_CTE)

CLEAN_WEATHER = _with(CLEAN_WEATHER_CTE) + "SELECT * FROM cw"
CLEAN_BOUNDARIES = _with(CLEAN_BOUNDARIES_CTE) + "SELECT * FROM cb"
DIM_DATE = _with(DIM_DATE_CTE) + "SELECT date_id, year, month, season FROM dd"
DIM_OUTCOME = _with(CLEAN_INCIDENTS_CTE, LABEL_DIMS_CTE) + "SELECT * FROM d_out"
DIM_REPORTED_BY = _with(CLEAN_INCIDENTS_CTE, LABEL_DIMS_CTE) + "SELECT * FROM d_rb"
DIM_FALLS_WITHIN = _with(CLEAN_INCIDENTS_CTE, LABEL_DIMS_CTE) + "SELECT * FROM d_fw"
DIM_CRIME_TYPE = _with(CLEAN_INCIDENTS_CTE, LABEL_DIMS_CTE) + f"""
SELECT crime_type, crime_type_id, {SEVERITY_CASE.format(c='crime_type')} AS severity,
  CASE WHEN crime_type IN ('Bicycle theft', 'Burglary', 'Other theft', 'Robbery', 'Shoplifting') THEN 1 ELSE 0 END
    AS is_stealing,
  CASE WHEN crime_type IN ('Anti-social behaviour', 'Bicycle theft', 'Other theft', 'Public disorder and weapons')
    THEN 1 ELSE 0 END AS shows_correlation
FROM d_ct"""
DIM_AREA = _with(CLEAN_BOUNDARIES_CTE, DIM_AREA_CTE) + "SELECT * FROM da"
FLOOD_EVENTS_TABLE = _with(DIM_DATE_CTE) + """
SELECT f.event_id, f.location, f.year, f.month, d.date_id, f.longitude, f.latitude
FROM flood_events f
JOIN (SELECT year, month, min(date_id) AS date_id FROM dd GROUP BY year, month) d
  ON d.year = f.year AND d.month = f.month"""
CATEGORY_FOLD_AUDIT = _with(CLEAN_INCIDENTS_CTE) + f"""
SELECT raw_label, folded_label, {SEVERITY_CASE.format(c='folded_label')} AS severity, rows FROM (
  SELECT trim(crime_type) AS raw_label,
    CASE trim(crime_type)
      WHEN 'Violent crime' THEN 'Violence and sexual offences' WHEN 'Bicycle theft' THEN 'Other theft'
      WHEN 'Theft from the person' THEN 'Other theft' WHEN 'Possession of weapons' THEN 'Public disorder and weapons'
      WHEN 'Public order' THEN 'Public disorder and weapons' ELSE trim(crime_type) END AS folded_label,
    count(*) AS rows
  FROM incident_reports GROUP BY ALL)"""
FORCE_MONTH_CATEGORY_COUNTS = _with(*BASE) + """
SELECT falls_within, year, month, crime_type, count(*) AS incidents FROM ci GROUP BY ALL"""
OUTCOME_SHARE_BY_FORCE = _with(*BASE) + """
SELECT falls_within, outcome, count(*) AS incidents,
  count(*) / sum(count(*)) OVER (PARTITION BY falls_within) AS share
FROM ci GROUP BY falls_within, outcome"""
LATE_RELEASE_REPORT = """
WITH r AS (
  SELECT trim(coalesce(falls_within, reported_by)) AS falls_within,
    TRY_CAST(substr(trim(month), 1, 4) AS INTEGER) AS year,
    TRY_CAST(CASE WHEN strpos(trim(month), '-') > 0 THEN substr(trim(month), strpos(trim(month), '-') + 1)
                  ELSE trim(month) END AS INTEGER) AS month,
    published_at
  FROM incident_reports
)
SELECT falls_within, year, month, count(*) AS records,
  count(*) FILTER (WHERE year(published_at) * 12 + month(published_at) - 1 >= year * 12 + month - 1 + 2)
    AS late_records
FROM r WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY ALL"""
STATION_COVERAGE_REPORT = _with(CLEAN_WEATHER_CTE, DIM_DATE_CTE) + """
, s AS (SELECT DISTINCT station FROM station_readings),
span AS (SELECT station, min(year * 100 + month) AS f, max(year * 100 + month) AS l FROM cw GROUP BY station),
cov AS (
  SELECT station, count(*) AS c FROM (SELECT DISTINCT station, year, month FROM cw) w
  JOIN dd USING (year, month) GROUP BY station
)
SELECT s.station, CAST(span.f // 100 AS INTEGER) AS first_year, CAST(span.f % 100 AS INTEGER) AS first_month,
  CAST(span.l // 100 AS INTEGER) AS last_year, CAST(span.l % 100 AS INTEGER) AS last_month,
  coalesce(cov.c, 0) AS calendar_months_covered, (SELECT count(*) FROM dd) - coalesce(cov.c, 0)
    AS calendar_months_missing
FROM s LEFT JOIN span USING (station) LEFT JOIN cov USING (station)"""
REPEATED_INCIDENT_REPORT = """
WITH d AS (
  SELECT *, trim(coalesce(falls_within, reported_by)) AS force, count(*) AS copies
  FROM incident_reports GROUP BY ALL
),
f AS (SELECT force, sum(copies) AS records, sum(copies) - count(*) AS exact_repeats FROM d GROUP BY force),
r AS (
  SELECT force, count(*) AS reissued_ids FROM (
    SELECT force, crime_id FROM d WHERE crime_id IS NOT NULL AND crime_id <> ''
    GROUP BY force, crime_id HAVING count(*) >= 2) GROUP BY force
)
SELECT f.force AS falls_within, CAST(records AS BIGINT) AS records, CAST(exact_repeats AS BIGINT) AS exact_repeats,
  coalesce(reissued_ids, 0) AS reissued_ids
FROM f LEFT JOIN r ON f.force IS NOT DISTINCT FROM r.force"""
READING_QUARANTINE = r"""
WITH t AS (
  SELECT station, yyyy, mm, tmax, tmin, af, rain, coalesce(sun, replace(f10, '$', '')) AS sun FROM station_readings
)
SELECT station, yyyy, mm, list_filter([
  CASE WHEN af IS NOT NULL AND trim(af) <> '---' AND NOT regexp_full_match(trim(af), '-?[0-9]+(\.[0-9]+)?') THEN 'af' END,
  CASE WHEN rain IS NOT NULL AND trim(rain) <> '---' AND NOT regexp_full_match(trim(rain), '-?[0-9]+(\.[0-9]+)?') THEN 'rain' END,
  CASE WHEN sun IS NOT NULL AND trim(sun) <> '---' AND NOT regexp_full_match(trim(sun), '-?[0-9]+(\.[0-9]+)?') THEN 'sun' END,
  CASE WHEN tmax IS NOT NULL AND trim(tmax) <> '---' AND NOT regexp_full_match(trim(tmax), '-?[0-9]+(\.[0-9]+)?') THEN 'tmax' END,
  CASE WHEN tmin IS NOT NULL AND trim(tmin) <> '---' AND NOT regexp_full_match(trim(tmin), '-?[0-9]+(\.[0-9]+)?') THEN 'tmin' END
  ], lambda x: x IS NOT NULL) AS bad_measures
FROM t WHERE len(bad_measures) > 0"""
LOCATION_HOTSPOTS = _with(*BASE) + """
SELECT falls_within, rank, longitude, latitude, incidents FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY falls_within ORDER BY incidents DESC, longitude, latitude) AS INTEGER)
    AS rank
  FROM (SELECT falls_within, longitude, latitude, count(*) AS incidents FROM ci WHERE longitude IS NOT NULL
        GROUP BY falls_within, longitude, latitude)
) WHERE rank <= 20"""

AREA_STATION_DISTANCES = _with(CLEAN_WEATHER_CTE, CLEAN_BOUNDARIES_CTE, EDGES_CTE, STATION_DISTANCE_CTE) + \
    "SELECT area_id, station, longitude, latitude, distance_m FROM asd"
NEAREST_STATION_DISTANCE = _with(CLEAN_WEATHER_CTE, CLEAN_BOUNDARIES_CTE, EDGES_CTE, STATION_DISTANCE_CTE) + \
    "SELECT area_id, min(distance_m) AS min_distance_m FROM asd GROUP BY area_id"
STATION_AREA_ASSIGNMENT = _with(CLEAN_WEATHER_CTE, CLEAN_BOUNDARIES_CTE, EDGES_CTE, STATION_DISTANCE_CTE) + \
    "SELECT area_id, station, longitude, latitude, distance_m FROM assign"
DIM_AREA_WEATHER = _with(CLEAN_WEATHER_CTE, CLEAN_BOUNDARIES_CTE, DIM_DATE_CTE, EDGES_CTE, STATION_DISTANCE_CTE,
                         DIM_AREA_WEATHER_CTE) + """
SELECT area_id, date_id, weather_id, max_temp, min_temp, average_temp, air_frost_days, rainfall, hours_of_sun FROM daw"""

EXPLORATION_SUMMARY = _with(*STAR) + """
SELECT year, month, crime_type, count(*) AS crime_count, avg(average_temp) AS average_temp,
  avg(air_frost_days) AS air_frost_days, avg(hours_of_sun) AS hours_of_sun, avg(rainfall) AS rainfall
FROM fact GROUP BY year, month, crime_type"""
MONTHLY_AREA_COUNTS = _with(*STAR) + "SELECT * FROM monthly"
YEARLY_AREA_TOTALS = _with(*STAR) + "SELECT area_id, crime_type, year, month, n, yearly FROM normed"
NORMALISED_MONTHLY_COUNTS = _with(*STAR) + "SELECT area_id, crime_type, year, month, n, normalised FROM normed"
MEAN_MONTHLY_COUNTS = _with(*STAR) + """
SELECT area_id, crime_type, count(*) AS months, avg(n) AS average_crime_per_month FROM monthly GROUP BY ALL"""


def _slope_as_written(x: str) -> str:
    return (f"CASE WHEN min({x}) < max({x}) THEN (avg({x}) * avg(normalised) - avg({x} * normalised)) / "
            f"(avg({x}) * avg({x}) - avg({x} * {x})) END")


GRADIENT_MAP = _with(*STAR) + f"""
SELECT s.area_id, da.la_name, da.population, da.deprivation_rating, s.crime_type, s.average_crime_per_month,
  s.slope_temp, s.slope_frost, s.slope_sun, s.slope_rain
FROM (
  SELECT area_id, crime_type, avg(n) AS average_crime_per_month,
    {_slope_as_written('average_temp')} AS slope_temp, {_slope_as_written('air_frost_days')} AS slope_frost,
    {_slope_as_written('hours_of_sun')} AS slope_sun, {_slope_as_written('rainfall')} AS slope_rain
  FROM normed GROUP BY area_id, crime_type
) s JOIN da ON da.area_id = s.area_id"""
GRADIENT_SERIES = _with(*STAR) + """
SELECT m.area_id, da.la_name, da.population, da.deprivation_rating, m.crime_type, m.year, m.month, dd.season,
  m.normalised, m.average_temp, m.air_frost_days, m.hours_of_sun, m.rainfall
FROM normed m JOIN da ON da.area_id = m.area_id LEFT JOIN dd ON dd.year = m.year AND dd.month = m.month"""
FLOOD_MONTH_INCIDENTS = _with(*STAR) + """
SELECT latitude, longitude, crime_type FROM fact WHERE year = 2014 AND month = 2"""
SEVERITY_INDEX_BY_AREA_MONTH = _with(*STAR) + f"""
SELECT area_id, year, month, count(*) AS incidents, count(sev) AS scored, CAST(coalesce(sum(sev), 0) AS BIGINT)
  AS severity_sum, CASE WHEN count(sev) > 0 THEN sum(sev) / count(sev) END AS mean_severity
FROM (SELECT *, {SEVERITY_CASE.format(c='crime_type')} AS sev FROM pairs) GROUP BY area_id, year, month"""
THEFT_SHARE_BY_AREA_YEAR = _with(*STAR) + """
SELECT area_id, year, count(*) AS incidents,
  count(*) FILTER (WHERE crime_type IN ('Bicycle theft', 'Burglary', 'Other theft', 'Robbery', 'Shoplifting')) AS thefts,
  count(*) FILTER (WHERE crime_type IN ('Bicycle theft', 'Burglary', 'Other theft', 'Robbery', 'Shoplifting'))
    / count(*) AS theft_share
FROM pairs GROUP BY area_id, year"""
SEASONAL_PROFILE = _with(*STAR) + """
SELECT area_id, crime_type, season, count(*) AS incidents,
  count(*) / sum(count(*)) OVER (PARTITION BY area_id, crime_type) AS share
FROM pairs GROUP BY area_id, crime_type, season"""
INCIDENT_RATE_PER_1000 = _with(*STAR) + """
SELECT da.area_id, da.la_name, da.population, c.year, c.incidents,
  CASE WHEN da.population > 0 THEN c.incidents * 1000 / da.population END AS rate_per_1000
FROM (SELECT area_id, year, count(*) AS incidents FROM pairs GROUP BY ALL) c JOIN da ON da.area_id = c.area_id"""
TIME_TREND_SLOPES = _with(*STAR) + """
SELECT area_id, crime_type, count(*) AS months,
  CASE WHEN min(t) < max(t) THEN covar_pop(t, normalised) / var_pop(t) * 12 END AS slope_per_year
FROM (SELECT *, year * 12 + month - 1 AS t FROM normed) GROUP BY area_id, crime_type"""

BRIDGE_CTE = """
bridge AS (
  SELECT l.lsoacode AS code, da.area_id FROM lsoa_areas l JOIN da ON trim(l.name) = da.la_name
)"""

FACT_LOSS_REPORT = _with(*STAR, BRIDGE_CTE) + """
, cal AS (SELECT year, month, count(*) AS dm FROM dd GROUP BY year, month),
inc AS (
  SELECT ci.*, cal.dm,
    cal.dm IS NOT NULL AND reported_by IS NOT NULL AND falls_within IS NOT NULL AND crime_type IS NOT NULL AS labelled
  FROM ci LEFT JOIN cal ON cal.year = ci.year AND cal.month = ci.month
),
mult AS (SELECT area_id, count(*) AS m FROM da GROUP BY area_id),
per AS (
  SELECT i.rid, sum(mult.m) AS rows_loc, sum(CASE WHEN daw.weather_id IS NOT NULL THEN mult.m ELSE 0 END) AS rows_w
  FROM inc i JOIN located l ON l.rid = i.rid JOIN mult ON mult.area_id = l.area_id
  JOIN dd ON dd.year = i.year AND dd.month = i.month
  LEFT JOIN daw ON daw.area_id = l.area_id AND daw.date_id = dd.date_id
  WHERE i.labelled GROUP BY i.rid
)
SELECT * FROM (VALUES
  ('cleaned', (SELECT count(*) FROM inc), (SELECT count(*) FROM inc)),
  ('in_calendar', (SELECT count(dm) FROM inc), (SELECT CAST(coalesce(sum(dm), 0) AS BIGINT) FROM inc)),
  ('labelled', (SELECT count(*) FROM inc WHERE labelled),
   (SELECT CAST(coalesce(sum(dm), 0) AS BIGINT) FROM inc WHERE labelled)),
  ('located', (SELECT count(*) FROM per), (SELECT CAST(coalesce(sum(rows_loc), 0) AS BIGINT) FROM per)),
  ('with_weather', (SELECT count(*) FROM per WHERE rows_w > 0),
   (SELECT CAST(coalesce(sum(rows_w), 0) AS BIGINT) FROM per))
) t(stage, incidents, rows)"""

AREA_WEATHER_GAPS = _with(*STAR) + """
, grid AS (SELECT DISTINCT da.area_id, dd.date_id, dd.year, dd.month FROM da, dd),
gaps AS (SELECT g.* FROM grid g ANTI JOIN daw ON daw.area_id = g.area_id AND daw.date_id = g.date_id),
cnt AS (SELECT area_id, year, month, count(*) AS c FROM located GROUP BY ALL)
SELECT g.area_id, g.year, g.month, coalesce(c.c, 0) AS located_incidents
FROM gaps g LEFT JOIN cnt c ON c.area_id = g.area_id AND c.year = g.year AND c.month = g.month"""

BRIDGE_VS_SPATIAL_COMPARISON = _with(*STAR, BRIDGE_CTE) + """
, s AS (SELECT DISTINCT rid, area_id FROM located WHERE area_id IN (SELECT area_id FROM da)),
b AS (SELECT DISTINCT ci.rid, bridge.area_id FROM ci JOIN bridge ON bridge.code = ci.lsoa_code),
f AS (
  SELECT ci.rid, ci.falls_within,
    EXISTS (SELECT 1 FROM s WHERE s.rid = ci.rid) AS hs,
    EXISTS (SELECT 1 FROM b WHERE b.rid = ci.rid) AS hb,
    EXISTS (SELECT 1 FROM s JOIN b ON s.rid = b.rid AND s.area_id = b.area_id WHERE s.rid = ci.rid) AS ag
  FROM ci
)
SELECT falls_within, count(*) AS incidents, count(*) FILTER (WHERE hs) AS spatial, count(*) FILTER (WHERE hb) AS bridge,
  count(*) FILTER (WHERE ag) AS agree, count(*) FILTER (WHERE hs AND NOT hb) AS spatial_only,
  count(*) FILTER (WHERE hb AND NOT hs) AS bridge_only
FROM f GROUP BY falls_within"""

UNLOCATED_INCIDENTS_BY_FORCE = _with(*STAR) + """
SELECT falls_within, count(*) AS incidents,
  count(*) FILTER (WHERE longitude IS NULL) AS no_point,
  count(*) FILTER (WHERE longitude IS NOT NULL AND rid NOT IN (SELECT rid FROM located)) AS no_area,
  count(*) FILTER (WHERE rid IN (SELECT rid FROM located)) AS located
FROM ci GROUP BY falls_within"""

NORMALISED_MONTHLY_COUNTS_DETREND = _with(*STAR) + """
SELECT area_id, crime_type, year, month, n,
  n * avg(yearly) OVER (PARTITION BY area_id, crime_type) / yearly AS normalised
FROM (SELECT *, sum(n) OVER (PARTITION BY area_id, crime_type, year) AS yearly FROM monthly)"""


def _slope_pairwise(x: str) -> str:
    return (f"CASE WHEN min(CASE WHEN normalised IS NOT NULL THEN {x} END) < "
            f"max(CASE WHEN normalised IS NOT NULL THEN {x} END) THEN regr_slope(normalised, {x}) END")


GRADIENT_MAP_PAIRWISE = _with(*STAR) + f"""
SELECT s.area_id, da.la_name, da.population, da.deprivation_rating, s.crime_type, s.average_crime_per_month,
  s.slope_temp, s.slope_frost, s.slope_sun, s.slope_rain
FROM (
  SELECT area_id, crime_type, avg(n) AS average_crime_per_month,
    {_slope_pairwise('average_temp')} AS slope_temp, {_slope_pairwise('air_frost_days')} AS slope_frost,
    {_slope_pairwise('hours_of_sun')} AS slope_sun, {_slope_pairwise('rainfall')} AS slope_rain
  FROM normed GROUP BY area_id, crime_type
) s JOIN da ON da.area_id = s.area_id"""


def _corr(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
            f"AND min(CASE WHEN {both} THEN {a} END) < max(CASE WHEN {both} THEN {a} END) "
            f"AND min(CASE WHEN {both} THEN {b} END) < max(CASE WHEN {both} THEN {b} END) "
            f"THEN corr({a}, {b}) END")


WEATHER_CORRELATION_BY_CATEGORY = _with(*STAR) + f"""
SELECT crime_type, count(*) AS monthly_rows, {_corr('normalised', 'average_temp')} AS corr_temp,
  {_corr('normalised', 'air_frost_days')} AS corr_frost, {_corr('normalised', 'hours_of_sun')} AS corr_sun,
  {_corr('normalised', 'rainfall')} AS corr_rain
FROM normed GROUP BY crime_type"""

DEPRIVATION_RATE_CORRELATION = _with(*STAR) + f"""
, types AS (SELECT DISTINCT crime_type FROM pairs),
cnt AS (SELECT area_id, crime_type, count(*) AS c FROM pairs GROUP BY ALL),
ent AS (
  SELECT da.area_id, da.population, da.deprivation_rating, t.crime_type,
    coalesce(cnt.c, 0) * 1000 / da.population AS rate
  FROM da CROSS JOIN types t LEFT JOIN cnt ON cnt.area_id = da.area_id AND cnt.crime_type = t.crime_type
  WHERE da.population > 0
)
SELECT crime_type, count(deprivation_rating) AS entries, {_corr('deprivation_rating', 'rate')} AS correlation
FROM ent GROUP BY crime_type"""

YEAR_OVER_YEAR_CHANGE = _with(*STAR) + """
, cnt AS (SELECT area_id, crime_type, year, count(*) AS c FROM pairs GROUP BY ALL),
grid AS (SELECT DISTINCT c.area_id, c.crime_type, y.year FROM cnt c, (SELECT DISTINCT year FROM dd) y),
g AS (
  SELECT grid.*, coalesce(cnt.c, 0) AS incidents FROM grid
  LEFT JOIN cnt ON cnt.area_id = grid.area_id AND cnt.crime_type = grid.crime_type AND cnt.year = grid.year
)
SELECT a.area_id, a.crime_type, a.year, a.incidents, p.incidents AS previous,
  CASE WHEN p.incidents > 0 THEN a.incidents / p.incidents - 1 END AS change_ratio
FROM g a LEFT JOIN g p ON p.area_id = a.area_id AND p.crime_type = a.crime_type AND p.year = a.year - 1"""

TOP_AREAS_BY_RATE = _with(*STAR) + """
, cnt AS (SELECT area_id, crime_type, year, count(*) AS incidents FROM pairs GROUP BY ALL),
r AS (
  SELECT c.crime_type, c.year, c.area_id, da.population, c.incidents, c.incidents * 1000 / da.population AS rate
  FROM cnt c JOIN da ON da.area_id = c.area_id WHERE da.population > 0
)
SELECT crime_type, year, rank, area_id, population, incidents, rate FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY crime_type, year ORDER BY rate DESC, area_id, population)
    AS INTEGER) AS rank FROM r
) WHERE rank <= 10"""

INCIDENT_QUARANTINE = _with(DIM_DATE_CTE) + f"""
, c AS (
  SELECT r.*,
    TRY_CAST(substr(trim(r.month), 1, 4) AS INTEGER) AS y,
    TRY_CAST(CASE WHEN strpos(trim(r.month), '-') > 0 THEN substr(trim(r.month), strpos(trim(r.month), '-') + 1)
                  ELSE trim(r.month) END AS INTEGER) AS m,
    trim(coalesce(r.reported_by, r.falls_within)) AS rb, trim(coalesce(r.falls_within, r.reported_by)) AS fw,
    regexp_full_match(trim(r.longitude), '-?[0-9]+(\\.[0-9]+)?')
      AND regexp_full_match(trim(r.latitude), '-?[0-9]+(\\.[0-9]+)?')
      AND abs(TRY_CAST(trim(r.longitude) AS DOUBLE)) <= 180 AND abs(TRY_CAST(trim(r.latitude) AS DOUBLE)) <= 90
      AS has_point,
    CASE trim(r.crime_type)
      WHEN 'Violent crime' THEN 'Violence and sexual offences' WHEN 'Bicycle theft' THEN 'Other theft'
      WHEN 'Theft from the person' THEN 'Other theft' WHEN 'Possession of weapons' THEN 'Public disorder and weapons'
      WHEN 'Public order' THEN 'Public disorder and weapons' ELSE trim(r.crime_type) END AS ct
  FROM incident_reports r
),
q AS (
  SELECT c.*, list_filter([
    CASE WHEN y IS NULL OR m IS NULL OR m NOT BETWEEN 1 AND 12 THEN 'bad_month' END,
    CASE WHEN rb IS NULL OR fw IS NULL OR rb = '' OR fw = '' THEN 'no_force' END,
    CASE WHEN NOT coalesce(has_point, false) THEN 'no_point' END,
    CASE WHEN y IS NOT NULL AND m BETWEEN 1 AND 12
          AND NOT EXISTS (SELECT 1 FROM dd WHERE dd.year = y AND dd.month = m) THEN 'outside_calendar' END,
    CASE WHEN ({SEVERITY_CASE.format(c='ct')}) IS NULL THEN 'unknown_category' END
  ], lambda x: x IS NOT NULL) AS reasons FROM c
)
SELECT crime_id, month, reported_by, falls_within, longitude, latitude, location, lsoa_code, lsoa_name, crime_type,
  last_outcome_category, context, published_at, reasons
FROM q WHERE len(reasons) > 0"""

GREAT_CIRCLE = ("2 * asin(least(1.0, sqrt(sin(radians({la2} - {la1}) / 2) ^ 2 + cos(radians({la1})) * "
                "cos(radians({la2})) * sin(radians({lo2} - {lo1}) / 2) ^ 2))) * 6371008.8")

FLOOD_IMPACT_COMPARISON = _with(CLEAN_INCIDENTS_CTE, DIM_DATE_CTE) + f"""
, ev AS (SELECT f.event_id, f.year, f.month, f.longitude, f.latitude
         FROM flood_events f WHERE (f.year, f.month) IN (SELECT (year, month) FROM dd)),
yrs AS (SELECT month, count(DISTINCT year) AS ny FROM dd GROUP BY month),
near AS (
  SELECT e.event_id, e.year AS ey, ci.crime_type, ci.year, count(*) AS c
  FROM ev e JOIN ci ON ci.month = e.month AND ci.longitude IS NOT NULL
  WHERE (ci.year, ci.month) IN (SELECT (year, month) FROM dd) AND {GREAT_CIRCLE.format(lo1='e.longitude', la1='e.latitude', lo2='ci.longitude', la2='ci.latitude')} <= 10000
  GROUP BY ALL
),
g AS (
  SELECT n.event_id, n.crime_type, sum(CASE WHEN n.year = n.ey THEN c ELSE 0 END) AS event_count,
    sum(CASE WHEN n.year <> n.ey THEN c ELSE 0 END) AS other_sum, any_value(yrs.ny) - 1 AS other_years
  FROM near n JOIN ev USING (event_id) JOIN yrs ON yrs.month = ev.month GROUP BY n.event_id, n.crime_type
)
SELECT event_id, crime_type, CAST(event_count AS BIGINT) AS event_count, CAST(other_years AS INTEGER) AS other_years,
  CASE WHEN other_years > 0 THEN other_sum / other_years ELSE 0.0 END AS other_mean,
  CASE WHEN other_years > 0 AND other_sum > 0 THEN event_count / (other_sum / other_years) END AS ratio
FROM g"""

ACTIVE_STATION_AREA_WEATHER = _with(CLEAN_WEATHER_CTE, CLEAN_BOUNDARIES_CTE, DIM_DATE_CTE, EDGES_CTE,
                                    STATION_DISTANCE_CTE) + """
, act AS (SELECT DISTINCT w.station, w.longitude, w.latitude, w.year, w.month FROM cw w
          JOIN dd ON dd.year = w.year AND dd.month = w.month),
ch AS (
  SELECT a.area_id, a.station, a.longitude, a.latitude, act.year, act.month FROM asd a
  JOIN act ON act.station = a.station AND act.longitude = a.longitude AND act.latitude = a.latitude
  QUALIFY a.distance_m = min(a.distance_m) OVER (PARTITION BY a.area_id, act.year, act.month)
)
SELECT ch.area_id, ch.year, ch.month, avg(w.max_temp) AS max_temp, avg(w.min_temp) AS min_temp,
  (avg(w.max_temp) + avg(w.min_temp)) / 2 AS average_temp, avg(w.air_frost_days) AS air_frost_days,
  avg(w.rainfall) AS rainfall, avg(w.hours_of_sun) AS hours_of_sun
FROM ch JOIN cw w ON w.station = ch.station AND w.longitude = ch.longitude AND w.latitude = ch.latitude
  AND w.year = ch.year AND w.month = ch.month
GROUP BY ch.area_id, ch.year, ch.month"""

STATION_CLIMATE_TRENDS = f"""
WITH r AS (
  SELECT station, yyyy AS year, mm, max(({_num('tmax')} + {_num('tmin')}) / 2) AS t, max({_num('rain')}) AS rain
  FROM station_readings GROUP BY ALL
),
a AS (
  SELECT station, year, CASE WHEN count(t) = 12 THEN avg(t) END AS mean_temp,
    CASE WHEN count(rain) = 12 THEN sum(rain) END AS rainfall
  FROM r GROUP BY ALL
),
y AS (SELECT * FROM a WHERE mean_temp IS NOT NULL OR rainfall IS NOT NULL)
SELECT station, min(year) AS first_year, max(year) AS last_year, count(*) AS years, avg(mean_temp) AS mean_temp,
  CASE WHEN min(CASE WHEN mean_temp IS NOT NULL THEN year END) < max(CASE WHEN mean_temp IS NOT NULL THEN year END)
    THEN regr_slope(mean_temp, year) * 10 END AS temp_trend_per_decade,
  CASE WHEN min(CASE WHEN rainfall IS NOT NULL THEN year END) < max(CASE WHEN rainfall IS NOT NULL THEN year END)
    THEN regr_slope(rainfall, year) * 10 END AS rain_trend_per_decade
FROM y GROUP BY station"""

FORCE_AREA_REACH = _with(*STAR) + """
, per AS (SELECT falls_within, area_id, count(*) AS n FROM located GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY falls_within ORDER BY n DESC, area_id) AS r FROM per)
SELECT falls_within, count(*) AS areas, sum(n) AS pairs, max(CASE WHEN r = 1 THEN area_id END) AS top_area_id,
  max(CASE WHEN r = 1 THEN n END) / sum(n) AS top_area_share
FROM rk GROUP BY falls_within"""

# Ring areas as signed solid angles of triangles fanned from the first vertex.
AREA_KM2_CTE = """
rv AS (
  SELECT area_id, part, ring, vs, unnest(range(2, len(vs) - 1)) AS i FROM e_verts WHERE len(vs) >= 4
),
tri AS (
  SELECT area_id, ring,
    cos(radians(vs[1].lat)) * cos(radians(vs[1].lon)) AS ax, cos(radians(vs[1].lat)) * sin(radians(vs[1].lon)) AS ay,
    sin(radians(vs[1].lat)) AS az,
    cos(radians(vs[i].lat)) * cos(radians(vs[i].lon)) AS bx, cos(radians(vs[i].lat)) * sin(radians(vs[i].lon)) AS by_,
    sin(radians(vs[i].lat)) AS bz,
    cos(radians(vs[i + 1].lat)) * cos(radians(vs[i + 1].lon)) AS cx,
    cos(radians(vs[i + 1].lat)) * sin(radians(vs[i + 1].lon)) AS cy, sin(radians(vs[i + 1].lat)) AS cz,
    part
  FROM rv
),
ring_sr AS (
  SELECT area_id, part, ring, abs(sum(2 * atan2(
      ax * (by_ * cz - bz * cy) + ay * (bz * cx - bx * cz) + az * (bx * cy - by_ * cx),
      1 + (ax * bx + ay * by_ + az * bz) + (bx * cx + by_ * cy + bz * cz) + (cx * ax + cy * ay + cz * az)))) AS sr
  FROM tri GROUP BY area_id, part, ring
),
km2 AS (
  SELECT cb.area_id, coalesce(sum(CASE WHEN r.ring = 1 THEN r.sr ELSE -r.sr END), 0) * 6371008.8 * 6371008.8 / 1e6
    AS area_km2
  FROM cb LEFT JOIN ring_sr r ON r.area_id = cb.area_id GROUP BY cb.area_id
)"""

AREA_KM2 = _with(CLEAN_BOUNDARIES_CTE, EDGES_CTE, AREA_KM2_CTE) + "SELECT area_id, area_km2 FROM km2"

POPULATION_DENSITY = _with(*STAR, AREA_KM2_CTE) + f"""
SELECT s.area_id, da.la_name, da.population, da.deprivation_rating, s.crime_type, s.average_crime_per_month,
  s.slope_temp, s.slope_frost, s.slope_sun, s.slope_rain, da.population / km2.area_km2 AS pop_density
FROM (
  SELECT area_id, crime_type, avg(n) AS average_crime_per_month,
    {_slope_as_written('average_temp')} AS slope_temp, {_slope_as_written('air_frost_days')} AS slope_frost,
    {_slope_as_written('hours_of_sun')} AS slope_sun, {_slope_as_written('rainfall')} AS slope_rain
  FROM normed GROUP BY area_id, crime_type
) s JOIN da ON da.area_id = s.area_id LEFT JOIN km2 ON km2.area_id = s.area_id"""

def _dups(name: str, rel: str, col: str) -> str:
    return (f"SELECT '{name}.{col}' AS key, CAST({col} AS VARCHAR) AS value, count(*) AS occurrences FROM {rel} "
            f"GROUP BY {col} HAVING {col} IS NULL OR count(*) > 1")


DUPLICATE_KEYS_REPORT = _with(*STAR) + """
, fl AS (SELECT f.event_id FROM flood_events f JOIN (SELECT DISTINCT year, month FROM dd) d
         ON d.year = f.year AND d.month = f.month)
""" + "\nUNION ALL\n".join([
    _dups("clean_incidents", "(SELECT rid AS crime_key FROM ci)", "crime_key"),
    _dups("dim_outcome", "d_out", "outcome_id"), _dups("dim_reported_by", "d_rb", "reported_by_id"),
    _dups("dim_falls_within", "d_fw", "falls_within_id"), _dups("dim_crime_type", "d_ct", "crime_type_id"),
    _dups("dim_date", "dd", "date_id"), _dups("dim_area", "da", "area_id"),
    _dups("dim_area_weather", "daw", "weather_id"), _dups("flood_events_table", "fl", "event_id"),
])


def _orphans(child: str, col: str, parent: str, rel: str, prel: str) -> str:
    return (f"SELECT '{child}.{col}' AS child, '{parent}.{col}' AS parent, count(*) AS orphans FROM {rel} c "
            f"WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {col} FROM {prel} WHERE {col} IS NOT NULL)")


FACT_ORPHAN_KEYS = _with(*STAR) + """
, fk AS (
  SELECT f.area_id, f.date_id, f.crime_type_id, f.weather_id, d_rb.reported_by_id, d_fw.falls_within_id, d_out.outcome_id
  FROM fact f JOIN located l ON l.rid = f.rid AND l.area_id = f.area_id
  JOIN d_rb ON d_rb.reported_by = l.reported_by JOIN d_fw ON d_fw.falls_within = l.falls_within
  LEFT JOIN d_out ON d_out.outcome = l.outcome
),
fl AS (SELECT d.date_id FROM flood_events f JOIN (SELECT year, month, min(date_id) AS date_id FROM dd GROUP BY ALL) d
       ON d.year = f.year AND d.month = f.month)
""" + "\nUNION ALL\n".join([
    _orphans("build_fact", "outcome_id", "dim_outcome", "fk", "d_out"),
    _orphans("build_fact", "area_id", "dim_area", "fk", "da"),
    _orphans("build_fact", "crime_type_id", "dim_crime_type", "fk", "d_ct"),
    _orphans("build_fact", "date_id", "dim_date", "fk", "dd"),
    _orphans("build_fact", "falls_within_id", "dim_falls_within", "fk", "d_fw"),
    _orphans("build_fact", "reported_by_id", "dim_reported_by", "fk", "d_rb"),
    _orphans("build_fact", "weather_id", "dim_area_weather", "fk", "daw"),
    _orphans("flood_events_table", "date_id", "dim_date", "fl", "dd"),
])

REFERENCE_SQL = {
    "clean_weather": CLEAN_WEATHER,
    "clean_boundaries": CLEAN_BOUNDARIES,
    "dim_date": DIM_DATE,
    "dim_outcome": DIM_OUTCOME,
    "dim_reported_by": DIM_REPORTED_BY,
    "dim_falls_within": DIM_FALLS_WITHIN,
    "dim_crime_type": DIM_CRIME_TYPE,
    "dim_area": DIM_AREA,
    "flood_events_table": FLOOD_EVENTS_TABLE,
    "category_fold_audit": CATEGORY_FOLD_AUDIT,
    "force_month_category_counts": FORCE_MONTH_CATEGORY_COUNTS,
    "outcome_share_by_force": OUTCOME_SHARE_BY_FORCE,
    "late_release_report": LATE_RELEASE_REPORT,
    "station_coverage_report": STATION_COVERAGE_REPORT,
    "repeated_incident_report": REPEATED_INCIDENT_REPORT,
    "reading_quarantine": READING_QUARANTINE,
    "location_hotspots": LOCATION_HOTSPOTS,
    "area_station_distances": AREA_STATION_DISTANCES,
    "nearest_station_distance": NEAREST_STATION_DISTANCE,
    "station_area_assignment": STATION_AREA_ASSIGNMENT,
    "dim_area_weather": DIM_AREA_WEATHER,
    "exploration_summary": EXPLORATION_SUMMARY,
    "monthly_area_counts": MONTHLY_AREA_COUNTS,
    "yearly_area_totals": YEARLY_AREA_TOTALS,
    "normalised_monthly_counts": NORMALISED_MONTHLY_COUNTS,
    "mean_monthly_counts": MEAN_MONTHLY_COUNTS,
    "gradient_map": GRADIENT_MAP,
    "gradient_series": GRADIENT_SERIES,
    "flood_month_incidents": FLOOD_MONTH_INCIDENTS,
    "severity_index_by_area_month": SEVERITY_INDEX_BY_AREA_MONTH,
    "theft_share_by_area_year": THEFT_SHARE_BY_AREA_YEAR,
    "seasonal_profile": SEASONAL_PROFILE,
    "incident_rate_per_1000": INCIDENT_RATE_PER_1000,
    "time_trend_slopes": TIME_TREND_SLOPES,
    "fact_loss_report": FACT_LOSS_REPORT,
    "area_weather_gaps": AREA_WEATHER_GAPS,
    "bridge_vs_spatial_comparison": BRIDGE_VS_SPATIAL_COMPARISON,
    "unlocated_incidents_by_force": UNLOCATED_INCIDENTS_BY_FORCE,
    "normalised_monthly_counts_detrend": NORMALISED_MONTHLY_COUNTS_DETREND,
    "gradient_map_pairwise": GRADIENT_MAP_PAIRWISE,
    "weather_correlation_by_category": WEATHER_CORRELATION_BY_CATEGORY,
    "deprivation_rate_correlation": DEPRIVATION_RATE_CORRELATION,
    "year_over_year_change": YEAR_OVER_YEAR_CHANGE,
    "top_areas_by_rate": TOP_AREAS_BY_RATE,
    "incident_quarantine": INCIDENT_QUARANTINE,
    "flood_impact_comparison": FLOOD_IMPACT_COMPARISON,
    "active_station_area_weather": ACTIVE_STATION_AREA_WEATHER,
    "station_climate_trends": STATION_CLIMATE_TRENDS,
    "force_area_reach": FORCE_AREA_REACH,
    "area_km2": AREA_KM2,
    "population_density": POPULATION_DENSITY,
    "duplicate_keys_report": DUPLICATE_KEYS_REPORT,
    "fact_orphan_keys": FACT_ORPHAN_KEYS,
}
