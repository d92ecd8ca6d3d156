"""Column expressions: text cleaning, points, times, geohash and fingerprints."""

from tripflow.functions.fingerprint import trip_fingerprint
from tripflow.functions.geohash import with_geohash6
from tripflow.functions.points import (
    in_range,
    with_double_text,
    with_export_point_text,
    with_point_parts,
    with_point_text,
)
from tripflow.functions.text import is_blank, last_line, strip_ws
from tripflow.functions.times import day_date, parse_trip_time, time_bucket, trip_time_text, week_start

__all__ = [
    "day_date",
    "in_range",
    "is_blank",
    "last_line",
    "parse_trip_time",
    "strip_ws",
    "time_bucket",
    "trip_fingerprint",
    "trip_time_text",
    "week_start",
    "with_double_text",
    "with_export_point_text",
    "with_geohash6",
    "with_point_parts",
    "with_point_text",
]
