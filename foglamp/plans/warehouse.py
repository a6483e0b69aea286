"""The layered warehouse: builds each table once, writes it, and serves it.

``Warehouse`` reads the landing folder, builds tables on first use in
dependency order, writes them as Parquet under ``root`` (``core`` for the
cleansed tables and the star schema, ``mart`` for reporting tables) and
serves later reads from the written files. Writing fixes the incident keys
once and cuts each table's lineage, so a lost executor recomputes at most one
layer.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from foglamp.plans import checks, cleanse, marts, star
from foglamp.sources.landing import Landing
from foglamp.sources.publish import publish_table, publish_view, work_root

LANDING_TABLES = ("incident_reports", "station_readings", "area_boundaries", "lsoa_areas", "area_population",
                  "area_deprivation", "calendar_months", "flood_events")

# Tables that a full refresh publishes, in dependency order, with their layer.
REFRESH_ORDER = (
    ("clean_incidents", "core"), ("clean_weather", "core"), ("clean_boundaries", "core"),
    ("dim_date", "core"), ("flood_events_table", "core"),
    ("dim_outcome", "core"), ("dim_reported_by", "core"), ("dim_falls_within", "core"),
    ("dim_crime_type", "core"), ("dim_area", "core"), ("dim_area_weather", "core"),
    ("build_fact", "core"), ("exploration_summary", "mart"), ("gradient_map", "mart"),
    ("population_density", "mart"), ("gradient_series", "mart"), ("flood_month_incidents", "mart"),
)


class Warehouse:
    """Lazily built, written-once tables over one landing folder."""

    def __init__(self, spark: SparkSession, landing_folder: str, root: str | None = None,
                 fmt: str = "parquet", polygon_fmt: str = "parquet", set_aside: bool = False):
        self.spark = spark
        self.source = Landing(spark, landing_folder, fmt, polygon_fmt, set_aside)
        self.landing = self.source
        self.root = root or work_root(spark)
        self._tables: dict[str, DataFrame] = {}

    # -- plumbing ---------------------------------------------------------
    def _layer(self, name: str, layer: str, build: Callable[[], DataFrame],
               partition_by: tuple[str, ...] = (), with_polygon: bool = False) -> DataFrame:
        """Build, write and serve a table; ``with_polygon`` writes the area polygon too."""
        if name not in self._tables:
            df = build()
            cols = df.columns
            if with_polygon:
                df = polygons_attached(df, self.clean_boundaries())
            written = publish_table(df, self.root, layer, name, partition_by)
            self._tables[name] = written.select(*cols)
        return self._tables[name]

    def raw(self, name: str) -> DataFrame:
        if name == "incident_reports":
            return self.landing.incidents()
        if name == "station_readings":
            return self.landing.stations()
        if name == "area_boundaries":
            return self.landing.boundaries()
        return self.landing.table(name)

    # -- core -------------------------------------------------------------
    def clean_incidents(self) -> DataFrame:
        return self._layer("clean_incidents", "core",
                           lambda: cleanse.clean_incidents(self.raw("incident_reports")))

    def incident_files_set_aside(self) -> DataFrame:
        """Delimited incident files that were not loaded, with the columns they lack."""
        return self._layer("incident_files_set_aside", "staging", self.source.incident_files_set_aside)

    def clean_weather(self) -> DataFrame:
        return self._layer("clean_weather", "core",
                           lambda: cleanse.clean_weather(self.raw("station_readings")))

    def clean_boundaries(self) -> DataFrame:
        return self._layer("clean_boundaries", "core",
                           lambda: cleanse.clean_boundaries(self.raw("area_boundaries")))

    def dim_date(self) -> DataFrame:
        return self._layer("dim_date", "core", lambda: star.dim_date(self.raw("calendar_months")))

    def flood_events_table(self) -> DataFrame:
        """Flood events in calendar months; events outside the calendar are written apart."""
        if "flood_events_table" not in self._tables:
            self._layer("flood_events_outside_calendar", "core", lambda: star.events_outside_calendar(
                self.raw("flood_events"), self.dim_date()))
        return self._layer("flood_events_table", "core",
                           lambda: star.flood_events_table(self.raw("flood_events"), self.dim_date()))

    def dim_outcome(self) -> DataFrame:
        return self._layer("dim_outcome", "core", lambda: star.dim_outcome(self.clean_incidents()))

    def dim_reported_by(self) -> DataFrame:
        return self._layer("dim_reported_by", "core", lambda: star.dim_reported_by(self.clean_incidents()))

    def dim_falls_within(self) -> DataFrame:
        return self._layer("dim_falls_within", "core", lambda: star.dim_falls_within(self.clean_incidents()))

    def dim_crime_type(self) -> DataFrame:
        return self._layer("dim_crime_type", "core", lambda: star.dim_crime_type(self.clean_incidents()))

    def dim_area(self) -> DataFrame:
        return self._layer("dim_area", "core", lambda: star.dim_area(
            self.clean_boundaries(), self.raw("area_population"), self.raw("area_deprivation")),
                           with_polygon=True)

    def area_station_distances(self) -> DataFrame:
        return self._layer("area_station_distances", "core", lambda: star.area_station_distances(
            self.clean_boundaries(), self.clean_weather()))

    def station_area_assignment(self) -> DataFrame:
        return star.station_area_assignment(self.area_station_distances())

    def dim_area_weather(self) -> DataFrame:
        return self._layer("dim_area_weather", "core", lambda: star.dim_area_weather(
            self.clean_weather(), self.station_area_assignment(), self.dim_date()))

    def dims(self) -> dict[str, DataFrame]:
        return {
            "date": self.dim_date(), "outcome": self.dim_outcome(), "reported_by": self.dim_reported_by(),
            "falls_within": self.dim_falls_within(), "crime_type": self.dim_crime_type(),
            "area": self.dim_area(), "area_weather": self.dim_area_weather(),
        }

    def area_index(self) -> tuple[DataFrame, DataFrame]:
        """The polygon index of the spatial join (cells, strips), written once."""
        if "area_cells" not in self._tables:
            cells, strips = star.spatial.polygon_index(self.clean_boundaries().select("area_id", "boundary"))
            self._layer("area_strips", "core", lambda: strips)
            self._layer("area_cells", "core", lambda: cells)
        return self._tables["area_cells"], self._tables["area_strips"]

    def fact_pairs(self) -> DataFrame:
        """The fact at (crime_key, area_id) grain, partitioned by month key.

        Built from the located incidents, so the spatial join runs once for
        every job that needs incident areas.
        """
        return self._layer("fact_pairs", "core", lambda: star.fact_pairs_from_located(
            self.located_incidents(), self.dims()), partition_by=("date_id",))

    def build_fact(self) -> DataFrame:
        """The fact table, written after its dimensions; every foreign key is checked."""
        if "build_fact" not in self._tables:
            fact = self._layer("build_fact", "core", lambda: star.build_fact(self.fact_pairs(), self.dims()),
                               partition_by=("date_id",))
            report = checks.fact_orphan_keys(fact, self.flood_events_table(), self.dims())
            bad = report.where("orphans > 0").collect()
            if bad:
                raise RuntimeError(f"foreign keys with orphans: {[(r['child'], r['orphans']) for r in bad]}")
        return self._tables["build_fact"]

    def located_points(self) -> DataFrame:
        """Every distinct incident point with each clean_boundaries area that contains it."""
        return self._layer("located_points", "core", lambda: star.spatial.locate_points(
            self.clean_incidents().select("longitude", "latitude").distinct(), *self.area_index()))

    def located_incidents(self) -> DataFrame:
        """Every cleaned incident with each clean_boundaries area containing its point."""
        return self.clean_incidents().join(self.located_points(), ["longitude", "latitude"])

    def primary_keys(self) -> dict[str, tuple[DataFrame, str]]:
        """The built tables with their key columns."""
        return {
            "clean_incidents": (self.clean_incidents(), "crime_key"),
            "dim_outcome": (self.dim_outcome(), "outcome_id"),
            "dim_reported_by": (self.dim_reported_by(), "reported_by_id"),
            "dim_falls_within": (self.dim_falls_within(), "falls_within_id"),
            "dim_crime_type": (self.dim_crime_type(), "crime_type_id"),
            "dim_date": (self.dim_date(), "date_id"),
            "dim_area": (self.dim_area(), "area_id"),
            "dim_area_weather": (self.dim_area_weather(), "weather_id"),
            "flood_events_table": (self.flood_events_table(), "event_id"),
        }

    # -- marts ------------------------------------------------------------
    def monthly_area_counts(self) -> DataFrame:
        return self._layer("monthly_area_counts", "mart",
                           lambda: marts.monthly_area_counts(self.fact_pairs(), self.dims()))

    def exploration_summary(self) -> DataFrame:
        view = marts.exploration_summary(self.build_fact(), self.dims())
        return publish_view(view, "exploration_summary")

    def resolved_fact(self) -> DataFrame:
        """The fact as one flat table, every key replaced by what it stands for."""
        return self._layer("resolved_fact", "mart", lambda: marts.resolved_fact(self.fact_pairs(), self.dims()))

    def named_weather(self) -> DataFrame:
        """The cleaned readings with a usable name for every station."""
        return self._layer("named_weather", "core", lambda: cleanse.named_stations(
            cleanse.clean_weather(self.raw("station_readings"))))

    def gradient_map(self) -> DataFrame:
        return self._layer("gradient_map", "mart",
                           lambda: marts.gradient_map(self.monthly_area_counts(), self.dim_area()),
                           with_polygon=True)

    def gradient_map_pairwise(self) -> DataFrame:
        return self._layer("gradient_map_pairwise", "mart", lambda: marts.gradient_map(
            self.monthly_area_counts(), self.dim_area(), pairwise=True))

    def population_density(self) -> DataFrame:
        return self._layer("population_density", "mart", lambda: marts.population_density(
            self.gradient_map(), self.clean_boundaries()))

    def gradient_series(self) -> DataFrame:
        return self._layer("gradient_series", "mart", lambda: marts.gradient_series(
            self.monthly_area_counts(), self.dim_area(), self.dim_date()), with_polygon=True)

    def flood_month_incidents(self) -> DataFrame:
        return self._layer("flood_month_incidents", "mart",
                           lambda: marts.event_month_incidents(self.build_fact(), self.dims()))

    def stage_inputs(self) -> None:
        """Copy every landing table into the raw (staging) layer and build from the copies."""
        self.landing = self.source
        for name in LANDING_TABLES:
            df = self.source.incidents_raw() if name == "incident_reports" else self.raw(name)
            publish_table(df, self.root, "staging", f"{name}.parquet")
        self.landing = Landing(self.spark, os.path.join(self.root, "staging"), "parquet")

    def full_refresh(self) -> DataFrame:
        """Stage the inputs, rebuild every layer in dependency order and report row counts per table.

        The new tables go to a folder of their own and replace the current ones
        only when all are built and their keys hold. Tables handed out before
        stay readable, and a failed refresh changes nothing.
        """
        fresh = Warehouse(self.spark, self.source.folder, fmt=self.source.fmt, polygon_fmt=self.source.polygon_fmt,
                          set_aside=self.source.set_aside)
        fresh.stage_inputs()
        counts = [(name, getattr(fresh, name)().count()) for name, _layer in REFRESH_ORDER]
        # An area listed twice in the population table has two dimension rows by design.
        keys = {name: key for name, key in fresh.primary_keys().items() if name != "dim_area"}
        bad = checks.duplicate_keys_report(keys).take(10)
        if bad:
            raise RuntimeError(f"primary keys that are missing or repeated: {[tuple(r) for r in bad]}")
        self.root, self.landing, self._tables = fresh.root, fresh.landing, fresh._tables
        return self.spark.createDataFrame(counts, "table_name string, row_count long")


_WAREHOUSES: dict[tuple[str, str], Warehouse] = {}


def warehouse_for(spark: SparkSession, landing_folder: str) -> Warehouse:
    """The session's warehouse over a landing folder, created on first use."""
    key = (spark.sparkContext.applicationId, landing_folder)
    if key not in _WAREHOUSES:
        _WAREHOUSES[key] = Warehouse(spark, landing_folder)
    return _WAREHOUSES[key]


def polygons_attached(df: DataFrame, areas: DataFrame) -> DataFrame:
    """``df`` with the area polygon column joined on area_id."""
    return star.spatial.attach_geometry(df, areas)
