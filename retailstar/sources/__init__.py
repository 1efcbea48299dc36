"""Sources: the landed tables, landing-zone routing and raw file readers."""

from retailstar.sources.tables import read_source
from retailstar.sources.landing import (
    CATALOG_FILE_PATTERN,
    ORDER_FILE_PATTERN,
    feed_of,
    read_landing_csv,
    read_landing_json,
    list_landing,
    route_landing_files,
)

__all__ = [
    "CATALOG_FILE_PATTERN",
    "ORDER_FILE_PATTERN",
    "feed_of",
    "list_landing",
    "read_landing_csv",
    "read_landing_json",
    "read_source",
    "route_landing_files",
]
