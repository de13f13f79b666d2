"""Column expressions used across the jobs.

All of them are built from ``pyspark.sql.functions`` so they run inside the
JVM; none calls Python per row.
"""

from revtide.functions.columns import (
    add_tag,
    empty_if_null,
    entries,
    from_entries,
    map_put,
    micros,
    sum_values,
    tag_set,
    utc_day_micros,
    weight,
    wrap_int32,
)

__all__ = [
    "add_tag",
    "empty_if_null",
    "entries",
    "from_entries",
    "map_put",
    "micros",
    "sum_values",
    "tag_set",
    "utc_day_micros",
    "weight",
    "wrap_int32",
]
