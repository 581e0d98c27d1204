"""Column expressions: dates, folder keys, means, text keys and geometry.

Every helper returns a built-in Spark ``Column`` so that it stays inside
whole-stage code generation; none of them evaluates Python per row.
"""

from aerolake.functions.dates import (
    calendar_date,
    day_folder,
    fetch_date_of_key,
    local_hour,
    utc_date,
    utc_hour_start,
    utc_instant,
)
from aerolake.functions.geo import haversine_km, valid_coordinates
from aerolake.functions.stats import mean_value

__all__ = [
    "calendar_date",
    "day_folder",
    "fetch_date_of_key",
    "haversine_km",
    "local_hour",
    "mean_value",
    "utc_date",
    "utc_hour_start",
    "utc_instant",
    "valid_coordinates",
]
