"""Jobs: one callable per published dataset, each taking (spark, landing_folder).

``landing_folder`` holds the raw inputs as ``<table>.parquet``. Tables shared
between jobs (cleansed incidents, dimensions, the fact, the monthly table)
are built once per session by ``warehouse_for`` and written under the
session's checkpoint folder, then read back by every later job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foglamp import rules
from foglamp.operators.simplify import simplified_areas
from foglamp.plans import analysis, checks, cleanse, floods, maps, marts, names, nearby, outbreaks, patterns, rates, shifts, star
from foglamp.plans.warehouse import warehouse_for
from foglamp.sources.landing import seed_events
from foglamp.streaming.incidents import latest_records


def _wh(spark: SparkSession, folder: str):
    return warehouse_for(spark, folder)


# -- cleansing -----------------------------------------------------------
def clean_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed incident table, one row per raw record, keyed 1..n."""
    return _wh(spark, folder).clean_incidents()


def clean_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed station readings after 2009 with both temperatures."""
    return _wh(spark, folder).clean_weather()


def clean_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Area boundaries with trimmed code and aligned name."""
    return _wh(spark, folder).clean_boundaries()


def flood_events_table(spark: SparkSession, folder: str) -> DataFrame:
    """Flood events in calendar months with their date key."""
    return _wh(spark, folder).flood_events_table()


def incident_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw incident rows failing validation, with reasons, written apart from the clean table.

    Rows that pass and quarantined rows must add up to the input.
    """
    wh = _wh(spark, folder)
    checked = cleanse.validated_incidents(wh.raw("incident_reports"), wh.raw("calendar_months"))
    quarantined = wh._layer("incident_quarantine", "core", lambda: checked.where(F.size("reasons") > 0))
    passed, landed = checked.where(F.size("reasons") == 0).count(), wh.raw("incident_reports").count()
    if passed + quarantined.count() != landed:
        raise RuntimeError(f"{landed} incident rows landed, but {passed} passed and {quarantined.count()} are quarantined")
    return quarantined


def reading_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Station readings with unreadable measure text; written beside the weather table."""
    wh = _wh(spark, folder)
    return wh._layer("reading_quarantine", "core", lambda: cleanse.reading_quarantine(wh.raw("station_readings")))


def category_fold_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw category labels with folded label, severity and row counts."""
    return cleanse.category_fold_audit(_wh(spark, folder).raw("incident_reports"))


# -- dimensions and fact ---------------------------------------------------
def dim_outcome(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_outcome()


def dim_reported_by(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_reported_by()


def dim_falls_within(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_falls_within()


def dim_crime_type(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_crime_type()


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_date()


def dim_area(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_area()


def area_station_distances(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).area_station_distances()


def nearest_station_distance(spark: SparkSession, folder: str) -> DataFrame:
    return star.nearest_station_distance(_wh(spark, folder).area_station_distances())


def station_area_assignment(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).station_area_assignment()


def dim_area_weather(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_area_weather()


def build_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The incident fact table keyed to all seven dimensions."""
    return _wh(spark, folder).build_fact()


def point_in_area(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned incident paired with each area containing or touching its point."""
    return _wh(spark, folder).located_incidents().select("crime_key", "area_id", "longitude", "latitude")


def lsoa_bridge_assignment(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    inc = wh.clean_incidents().select("crime_key", "lsoa_code")
    return star.lsoa_bridge_assignment(inc, wh.raw("lsoa_areas"), wh.dim_area()).select(
        "crime_key", "lsoa_code", "area_id")


def build_fact_by_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The fact with areas from the small-area lookup table instead of the polygons."""
    wh = _wh(spark, folder)
    return wh._layer("build_fact_by_lookup", "core", lambda: star.fact_pairs_by_lookup(
        wh.clean_incidents(), wh.raw("lsoa_areas"), wh.dims()), partition_by=("date_id",))


def bridge_vs_spatial_comparison(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    area_ids = wh.dim_area().select("area_id").distinct()
    spatial_pairs = wh.located_points().join(area_ids, "area_id", "left_semi")
    codes = star.bridge_codes(wh.raw("lsoa_areas"), wh.dim_area())
    return checks.bridge_vs_spatial_comparison(wh.clean_incidents(), spatial_pairs, codes)


# -- checks ---------------------------------------------------------------
def fact_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return checks.fact_orphan_keys(wh.build_fact(), wh.flood_events_table(), wh.dims())


def duplicate_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    return checks.duplicate_keys_report(_wh(spark, folder).primary_keys())


def fact_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return checks.fact_loss_report(wh.clean_incidents(), wh.located_points(), wh.dims())


def area_weather_gaps(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return checks.area_weather_gaps(wh.located_incidents(), wh.dims())


def border_incidents(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return checks.border_incidents(wh.clean_incidents(), wh.located_points())


def unlocated_incidents_by_force(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return checks.unlocated_incidents_by_force(wh.clean_incidents(), wh.located_points())


def station_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return checks.station_coverage_report(wh.raw("station_readings"), wh.clean_weather(), wh.dim_date())


def repeated_incident_report(spark: SparkSession, folder: str) -> DataFrame:
    return checks.repeated_incident_report(_wh(spark, folder).raw("incident_reports"))


def late_release_report(spark: SparkSession, folder: str) -> DataFrame:
    return checks.late_release_report(_wh(spark, folder).raw("incident_reports"))


# -- reporting marts --------------------------------------------------------
def exploration_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).exploration_summary()


def monthly_area_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).monthly_area_counts()


def yearly_area_totals(spark: SparkSession, folder: str) -> DataFrame:
    return marts.with_yearly(_wh(spark, folder).monthly_area_counts()).select(
        "area_id", "crime_type", "year", "month", "n", "yearly")


def normalised_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return marts.normalise_counts(_wh(spark, folder).monthly_area_counts()).select(
        "area_id", "crime_type", "year", "month", "n", "normalised")


def normalised_monthly_counts_detrend(spark: SparkSession, folder: str) -> DataFrame:
    return marts.normalise_counts(_wh(spark, folder).monthly_area_counts(), mode="detrend").select(
        "area_id", "crime_type", "year", "month", "n", "normalised")


def mean_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mean_monthly_counts(_wh(spark, folder).monthly_area_counts())


def gradient_map(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).gradient_map()


def gradient_map_pairwise(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).gradient_map_pairwise()


def area_km2(spark: SparkSession, folder: str) -> DataFrame:
    return star.spatial.area_km2(_wh(spark, folder).clean_boundaries())


def population_density(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).population_density()


def gradient_series(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).gradient_series()


def flood_month_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).flood_month_incidents()


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every layer in order, check the keys, and report row counts."""
    wh = _wh(spark, folder)
    counts = wh.full_refresh()
    bad = fact_orphan_keys(spark, folder).where("orphans > 0").count()
    if bad:
        raise RuntimeError(f"{bad} foreign keys of the star schema have orphans")
    return counts


# -- analyses ---------------------------------------------------------------
def force_month_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.force_month_category_counts(_wh(spark, folder).clean_incidents())


def outcome_share_by_force(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.outcome_share_by_force(_wh(spark, folder).clean_incidents())


def severity_index_by_area_month(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return analysis.severity_index_by_area_month(wh.fact_pairs(), wh.dims())


def theft_share_by_area_year(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return analysis.theft_share_by_area_year(wh.fact_pairs(), wh.dims())


def seasonal_profile(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return analysis.seasonal_profile(wh.fact_pairs(), wh.dims())


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return analysis.year_over_year_change(wh.fact_pairs(), wh.dims())


def incident_rate_per_1000(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return analysis.incident_rate_per_1000(wh.fact_pairs(), wh.dims())


def top_areas_by_rate(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return analysis.top_areas_by_rate(wh.fact_pairs(), wh.dims())


def deprivation_rate_correlation(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return analysis.deprivation_rate_correlation(wh.fact_pairs(), wh.dims())


def weather_correlation_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.weather_correlation_by_category(_wh(spark, folder).monthly_area_counts())


def time_trend_slopes(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.time_trend_slopes(_wh(spark, folder).monthly_area_counts())


def location_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.location_hotspots(_wh(spark, folder).clean_incidents())


def approx_distinct_locations_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.approx_distinct_locations_by_area(_wh(spark, folder).located_incidents())


def approx_distinct_crime_ids_by_force(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.approx_distinct_crime_ids_by_force(_wh(spark, folder).raw("incident_reports"))


def approx_monthly_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.approx_monthly_count_quantiles(_wh(spark, folder).monthly_area_counts())


def weather_count_regression(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.weather_count_regression(_wh(spark, folder).monthly_area_counts())


def flood_radius_incidents(spark: SparkSession, folder: str,
                           radius_km: float = analysis.FLOOD_RADIUS_KM) -> DataFrame:
    wh = _wh(spark, folder)
    return analysis.flood_radius_incidents(wh.clean_incidents(), wh.flood_events_table(), radius_km)


def flood_impact_comparison(spark: SparkSession, folder: str,
                            radius_km: float = analysis.FLOOD_RADIUS_KM) -> DataFrame:
    wh = _wh(spark, folder)
    return analysis.flood_impact_comparison(wh.clean_incidents(), wh.flood_events_table(), wh.dim_date(),
                                            radius_km)


def active_station_area_weather(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return analysis.active_station_area_weather(wh.area_station_distances(), wh.clean_weather(), wh.dim_date())


def monthly_count_forecast(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return analysis.monthly_count_forecast(wh.monthly_area_counts(), wh.dim_area_weather(), wh.dim_date())


def hotspot_clusters(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return analysis.hotspot_clusters(wh.clean_incidents())


def station_climate_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Long-run temperature and rainfall trend of every station over its whole record."""
    return analysis.station_climate_trends(_wh(spark, folder).raw("station_readings"))


def force_area_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Areas reached by each responsible force and the share of its busiest area."""
    return analysis.force_area_reach(_wh(spark, folder).located_incidents())


def area_density_by_force(spark: SparkSession, folder: str) -> DataFrame:
    """Population density of the areas in which each force's incidents happen."""
    wh = _wh(spark, folder)
    km2 = star.spatial.area_km2(wh.clean_boundaries())
    return analysis.area_density_by_force(wh.clean_incidents(), wh.located_points(), wh.dim_area(), km2)


def incident_outcome_history(spark: SparkSession, folder: str) -> DataFrame:
    """History of every incident's outcome, written as a table."""
    wh = _wh(spark, folder)
    return wh._layer("incident_outcome_history", "core",
                     lambda: analysis.incident_outcome_history(wh.raw("incident_reports")))


def unusual_weather_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Extra incidents per category in months with unusual weather for their area and season."""
    wh = _wh(spark, folder)
    return patterns.unusual_weather_effect(wh.monthly_area_counts(), wh.dim_area_weather(), wh.dim_area(), wh.dim_date())


def adjoining_area_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Areas that together with their neighbours have unusually high or low incident rates."""
    wh = _wh(spark, folder)
    return patterns.adjoining_area_hotspots(wh.clean_incidents(), wh.located_points(), wh.clean_boundaries(),
                                            wh.dim_area(), wh.dim_crime_type(), wh.dim_date())


def near_repeat_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Whether incidents of a category are followed by others close by in the next month."""
    latest = latest_records(_wh(spark, folder).raw("incident_reports"))
    return patterns.near_repeat_incidents(cleanse.clean_incidents_unkeyed(latest))


def incident_local_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Every located incident with the weather of its month from the nearest stations active then."""
    wh = _wh(spark, folder)
    return nearby.incident_local_weather(wh.clean_incidents(), wh.clean_weather())


def incident_map_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents counted on the map tiles of every zoom level, published as a table."""
    wh = _wh(spark, folder)
    return wh._layer("incident_map_tiles", "mart", lambda: maps.incident_map_tiles(wh.clean_incidents()), partition_by=("zoom",)).select(
        "zoom", "tile_x", "tile_y", "year", "crime_type", "incidents")


def map_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Area polygons with fewer vertices for the maps; neighbours keep their common border. Published as a table."""
    wh = _wh(spark, folder)
    return wh._layer("map_boundaries", "mart", lambda: simplified_areas(wh.clean_boundaries()))


def incident_outbreaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and centre area, the areas and months with most incidents beyond what is to be expected there."""
    wh = _wh(spark, folder)
    latest = cleanse.clean_incidents_unkeyed(latest_records(wh.raw("incident_reports"))).join(
        wh.dim_date().select("year", "month").distinct(), ["year", "month"], "left_semi")
    counts = latest.groupBy("longitude", "latitude", "crime_type", "year", "month").agg(F.count("*").alias("n")).join(
        wh.located_points(), ["longitude", "latitude"]).groupBy("crime_type", "area_id", "year", "month").agg(F.sum("n").alias("n"))
    areas = wh.clean_boundaries().join(wh.dim_area().select("area_id"), "area_id", "left_semi")
    return outbreaks.incident_outbreaks(counts, areas, wh.dim_date())


def area_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of months in which an area's incidents of a category kept their level."""
    wh = _wh(spark, folder)
    return shifts.area_level_shifts(wh.monthly_area_counts(), wh.dim_area_weather(), wh.dim_date())


def weather_rate_effects(spark: SparkSession, folder: str) -> DataFrame:
    """How much a category's incidents change with each unit of the weather, comparing the same area and season over the years."""
    wh = _wh(spark, folder)
    return rates.weather_rate_effects(rates.comparable_months(wh.monthly_area_counts(), wh.dim_area_weather(), wh.dim_date()))


def area_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Area names of the population and lookup tables with the areas they mean; areas without population are written apart."""
    wh = _wh(spark, folder)
    matches = wh._layer("area_name_matches", "core", lambda: names.area_name_matches(wh.clean_boundaries(), {
        "population": (wh.raw("area_population"), "area_name"), "lookup": (wh.raw("lsoa_areas"), "name")}))
    wh._layer("areas_without_population", "core", lambda: names.unmatched_areas(wh.clean_boundaries(), matches, "population"))
    return matches


def flood_area_exposure(spark: SparkSession, folder: str, declared=rules.DECLARED_FLOODS) -> DataFrame:
    """How much of each area lay near a declared flood, and how many of its incidents that month happened there."""
    wh = _wh(spark, folder)
    events = wh._layer("declared_floods", "core", lambda: star.flood_events_table(seed_events(spark, declared), wh.dim_date()))
    return floods.flood_area_exposure(events, wh.clean_boundaries(), wh.clean_incidents(), wh.located_points())
