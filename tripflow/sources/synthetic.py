"""Synthetic trips for load testing, generated as a distributed Spark job.

Each value is drawn from a hash of (seed, row id, field), so the rows do not
depend on how the work is partitioned and a seed always gives the same table.
Both ends of a trip lie in the same city box; times are whole minutes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.schemas import TRIP_FIELDS

# City boxes trips are drawn from: region, (lon min, lon max), (lat min, lat max).
CITY_BOXES = [
    ("Porto", (-8.70, -8.55), (41.10, 41.20)),
    ("Kyoto", (135.65, 135.85), (34.90, 35.10)),
    ("Quito", (-78.60, -78.40), (-0.35, -0.05)),
    ("Tromso", (18.80, 19.10), (69.60, 69.75)),
]
# Datasources trips are drawn from.
DATASOURCES = ["taxi_meters", "bike_share", "night_buses", "parcel_vans"]
# Trip times: whole minutes from this start through 90 days later, both ends included.
START = dt.datetime(2024, 1, 8)
SPAN_MINUTES = 60 * 24 * 90

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, field: str) -> Column:
    """A value in [0, 1) from a hash of the seed, the row id and the field name."""
    h = F.xxhash64(F.lit(seed), F.col("id"), F.lit(field)).bitwiseAND(F.lit(_MANTISSA))
    return h.cast("double") / F.lit(float(1 << 53))


def _pick(options: list[str], u: Column) -> Column:
    return F.element_at(F.array(*[F.lit(o) for o in options]), (u * len(options)).cast("int") + 1)


def _between(u: Column, bounds: list[tuple[float, float]], city: Column) -> Column:
    lo = F.element_at(F.array(*[F.lit(b[0]) for b in bounds]), city + 1)
    hi = F.element_at(F.array(*[F.lit(b[1]) for b in bounds]), city + 1)
    return lo + u * (hi - lo)


def synthetic_trips(spark: SparkSession, rows: int, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``rows`` trips in the five-column input format (``id`` kept as the row key)."""
    ids = spark.range(0, rows, numPartitions=partitions or spark.sparkContext.defaultParallelism)
    city = (uniform(seed, "city") * len(CITY_BOXES)).cast("int")
    lons = [box[1] for box in CITY_BOXES]
    lats = [box[2] for box in CITY_BOXES]
    staged = ids.select("id", city.alias("_city"))
    c = F.col("_city")

    def point(end: str) -> Column:
        lon = _between(uniform(seed, f"{end}_lon"), lons, c)
        lat = _between(uniform(seed, f"{end}_lat"), lats, c)
        return F.format_string("POINT (%.12f %.12f)", lon, lat)

    minutes = (uniform(seed, "minute") * (SPAN_MINUTES + 1)).cast("int")
    when = F.timestamp_add("MINUTE", minutes, F.lit(START).cast("timestamp_ntz"))
    return staged.select(
        "id",
        F.element_at(F.array(*[F.lit(b[0]) for b in CITY_BOXES]), c + 1).alias("region"),
        point("origin").alias("origin_coord"),
        point("destination").alias("destination_coord"),
        F.substring(when.cast("string"), 1, 19).alias("datetime"),
        _pick(DATASOURCES, uniform(seed, "datasource")).alias("datasource"),
    )


def as_landed(trips: DataFrame, files: int, landed_at: dt.datetime = START) -> tuple[DataFrame, DataFrame]:
    """Cut generated trips into ``files`` landed files: (landed_files, landed_trips) tables.

    File ``k`` holds the rows with ``id % files == k``; line numbers follow the
    ids and start after the header line.
    """
    spark = trips.sparkSession
    header = ",".join(TRIP_FIELDS)
    file_rows = spark.range(files).select(
        F.col("id").alias("file_id"),
        F.sha2(F.col("id").cast("string"), 256).substr(1, 32).alias("job_id"),
        F.format_string("landing/synthetic/%05d.csv", F.col("id")).alias("path"),
        F.format_string("synthetic_%05d.csv", F.col("id")).alias("original_filename"),
        F.lit(None).cast("string").alias("source_name"),
        F.lit("spark").alias("execution_mode"),
        F.lit(header).alias("header_line"),
        F.lit(0).cast("bigint").alias("byte_size"),
        F.timestamp_add("SECOND", F.col("id"), F.lit(landed_at).cast("timestamp_ntz")).alias("landed_at"),
    )
    records = trips.select(
        (F.col("id") % files).alias("file_id"),
        (F.floor(F.col("id") / files) + 2).cast("bigint").alias("line_no"),
        *TRIP_FIELDS,
    )
    return file_rows, records
