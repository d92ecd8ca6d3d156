"""Derived trip columns: coordinates, geohash cells, time bucket, day and week.

Stored trips carry point texts and a wall-clock time; every derived column is
a narrow projection of those, computed once at write time by the loader and
recomputed here for tables that do not store them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.fingerprint import trip_fingerprint
from tripflow.functions.geohash import with_geohash6s
from tripflow.functions.points import STORED_POINT_PATTERN, with_points_parts
from tripflow.functions.times import day_date, time_bucket, week_start


def with_coordinates(trips: DataFrame) -> DataFrame:
    """Add the four coordinates read from ``origin_wkt`` and ``destination_wkt``."""
    return with_points_parts(
        trips,
        {"origin_wkt": ("origin_lon", "origin_lat"), "destination_wkt": ("destination_lon", "destination_lat")},
        STORED_POINT_PATTERN,
    )


def with_cells(trips: DataFrame) -> DataFrame:
    """Add origin and destination geohash cells (needs the four coordinates)."""
    return with_geohash6s(
        trips,
        {"origin_geohash": ("origin_lon", "origin_lat"), "destination_geohash": ("destination_lon", "destination_lat")},
    )


def with_calendar(trips: DataFrame) -> DataFrame:
    """Add ``time_bucket``, ``day_date`` and ``week_start`` from ``trip_ts``."""
    return trips.withColumns(
        {"time_bucket": time_bucket(F.col("trip_ts")), "day_date": day_date(F.col("trip_ts"))}
    ).withColumn("week_start", week_start(F.col("day_date")))


def with_stored_fingerprint(trips: DataFrame) -> DataFrame:
    """Add ``row_hash``: the fingerprint of the stored texts exactly as stored."""
    return trips.withColumn(
        "row_hash",
        trip_fingerprint(F.col("region"), F.col("origin_wkt"), F.col("destination_wkt"), F.col("trip_ts"), F.col("datasource")),
    )


def geohash_cells(stored_trips: DataFrame) -> DataFrame:
    """Per stored trip: its four coordinates and two geohash cells."""
    return with_cells(with_coordinates(stored_trips)).select(
        "trip_id",
        "origin_lon",
        "origin_lat",
        "destination_lon",
        "destination_lat",
        "origin_geohash",
        "destination_geohash",
    )


def time_buckets(stored_trips: DataFrame) -> DataFrame:
    """Per stored trip: its time-of-day bucket."""
    return stored_trips.select("trip_id", time_bucket(F.col("trip_ts")).alias("time_bucket"))


def calendar_columns(stored_trips: DataFrame) -> DataFrame:
    """Per stored trip: its calendar day and the Monday starting its week."""
    return with_calendar(stored_trips).select("trip_id", "day_date", "week_start")


ENRICHED_COLUMNS = [
    "trip_id",
    "region",
    "origin_wkt",
    "destination_wkt",
    "trip_ts",
    "datasource",
    "ingestion_job_id",
    "row_hash",
    "origin_lon",
    "origin_lat",
    "destination_lon",
    "destination_lat",
    "origin_geohash",
    "destination_geohash",
    "time_bucket",
    "week_start",
    "day_date",
]


def trips_enriched(stored_trips: DataFrame) -> DataFrame:
    """The full stored row: base columns plus fingerprint and every derived column."""
    enriched = with_calendar(with_cells(with_coordinates(with_stored_fingerprint(stored_trips))))
    return enriched.select(*ENRICHED_COLUMNS)


def analytic_trips(stored_trips: DataFrame) -> DataFrame:
    """Stored trips with the columns the analytics group and filter on."""
    return with_calendar(with_cells(with_coordinates(stored_trips)))
