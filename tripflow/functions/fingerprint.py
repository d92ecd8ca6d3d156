"""Trip fingerprint: SHA-256 of the five identifying fields joined by ``|``.

The separator is not escaped, so the hash stays comparable with rows that
earlier loads stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.times import trip_time_text

SEPARATOR = "|"


def trip_fingerprint(
    region: Column, origin_wkt: Column, destination_wkt: Column, trip_ts: Column, datasource: Column
) -> Column:
    """Lower-case hex SHA-256 of region|origin|destination|time|datasource (UTF-8)."""
    joined = F.concat(
        region,
        F.lit(SEPARATOR),
        origin_wkt,
        F.lit(SEPARATOR),
        destination_wkt,
        F.lit(SEPARATOR),
        trip_time_text(trip_ts),
        F.lit(SEPARATOR),
        datasource,
    )
    return F.sha2(joined, 256)
