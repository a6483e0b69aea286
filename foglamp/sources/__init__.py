"""Readers for the raw landing tables and writers for published tables."""

from foglamp.sources.landing import (
    Landing,
    read_boundaries,
    read_incidents,
    read_lookup,
    read_stations,
    seed_events,
)
from foglamp.sources.publish import publish_table, publish_view, work_root

__all__ = [
    "Landing", "read_boundaries", "read_incidents", "read_lookup", "read_stations", "seed_events",
    "publish_table", "publish_view", "work_root",
]
