"""Reading, normalising and writing tables."""

from revtide.sources.tables import TableStore, materialize, read_table, small_side
from revtide.sources.url_stats import (
    LoadedStats,
    in_range,
    load_url_stats,
    normalise_url_stats,
    quarantined_rows,
    validate,
)

__all__ = [
    "LoadedStats",
    "TableStore",
    "in_range",
    "load_url_stats",
    "materialize",
    "normalise_url_stats",
    "quarantined_rows",
    "read_table",
    "small_side",
    "validate",
]
