"""Record-level steps of a load: trim, parse, validate and fingerprint.

Every function here is a narrow, row-by-row projection in native Spark
expressions: no shuffle, no Python, one whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.fingerprint import trip_fingerprint
from tripflow.functions.points import POINT_PATTERN, in_range, with_point_texts, with_points_parts
from tripflow.functions.text import is_blank, strip_ws
from tripflow.functions.times import parse_trip_time
from tripflow.schemas import TRIP_FIELDS

MAX_TEXT_LENGTH = 255

# Reasons a record is malformed, in the order they are checked.
REJECT_REASONS = [
    "empty_region",
    "empty_datasource",
    "too_long",
    "bad_origin",
    "bad_destination",
    "origin_out_of_range",
    "destination_out_of_range",
    "bad_datetime",
]


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on columns derived by earlier projections without re-deriving them.

    Spark pushes a filter below the projections that compute its columns by
    inlining their expressions, and filter conditions get no common
    subexpression elimination; for the parse checks that evaluates every
    regular expression many times per row.  A task-id column, which the
    optimizer may not move a filter across, keeps the filter where it is, so
    each check runs once.  Use it only for derived columns: filters on stored
    columns should reach the scan.
    """
    pinned = df.withColumn("_task", F.spark_partition_id())
    return pinned.where(condition & (F.col("_task") >= 0)).drop("_task")


def clean_fields(records: DataFrame) -> DataFrame:
    """The five text fields with surrounding Unicode white space removed."""
    return records.select("file_id", "line_no", *[strip_ws(c).alias(c) for c in TRIP_FIELDS])


def parse_points(records: DataFrame) -> DataFrame:
    """Origin and destination coordinates and canonical point texts."""
    parsed = parse_records(records)
    return parsed.select(
        "file_id",
        "line_no",
        "origin_lon",
        "origin_lat",
        "origin_wkt",
        "destination_lon",
        "destination_lat",
        "destination_wkt",
    )


def parse_trip_times(records: DataFrame) -> DataFrame:
    """Trip time as a zone-free timestamp, null unless in the fixed shape."""
    return records.select("file_id", "line_no", parse_trip_time(strip_ws(F.col("datetime"))).alias("trip_ts"))


def reject_reason(
    region: Column,
    datasource: Column,
    o_lon: Column,
    o_lat: Column,
    d_lon: Column,
    d_lat: Column,
    trip_ts: Column,
) -> Column:
    """The first reason a parsed record is malformed, or null when it is valid."""
    too_long = (F.length(region) > MAX_TEXT_LENGTH) | (F.length(datasource) > MAX_TEXT_LENGTH)
    checks = [
        is_blank(region),
        is_blank(datasource),
        too_long,
        o_lon.isNull(),
        d_lon.isNull(),
        ~in_range(o_lon, o_lat),
        ~in_range(d_lon, d_lat),
        trip_ts.isNull(),
    ]
    expr = None
    for cond, reason in zip(checks, REJECT_REASONS):
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def parse_records(records: DataFrame, point_pattern: str = POINT_PATTERN) -> DataFrame:
    """Add trimmed, parsed and classified columns to raw records.

    Input columns are kept.  Added: ``clean_region``, ``clean_datasource``,
    the trimmed point texts as sent (``origin_sent``, ``destination_sent``),
    the four coordinates, the canonical ``origin_wkt`` and
    ``destination_wkt``, ``trip_ts``, ``reject_reason`` and ``valid``.
    Each step is its own projection, so every value is computed once.
    """
    c = F.col
    trimmed = records.withColumns(
        {
            "clean_region": strip_ws(c("region")),
            "clean_datasource": strip_ws(c("datasource")),
            "origin_sent": strip_ws(c("origin_coord")),
            "destination_sent": strip_ws(c("destination_coord")),
            "_clean_datetime": strip_ws(c("datetime")),
        }
    )
    parsed = with_points_parts(
        trimmed,
        {"origin_sent": ("origin_lon", "origin_lat"), "destination_sent": ("destination_lon", "destination_lat")},
        point_pattern,
    )
    parsed = parsed.withColumn("trip_ts", parse_trip_time(c("_clean_datetime"))).drop("_clean_datetime")
    parsed = with_point_texts(
        parsed, {"origin_wkt": ("origin_lon", "origin_lat"), "destination_wkt": ("destination_lon", "destination_lat")}
    )
    reason = reject_reason(
        c("clean_region"),
        c("clean_datasource"),
        c("origin_lon"),
        c("origin_lat"),
        c("destination_lon"),
        c("destination_lat"),
        c("trip_ts"),
    )
    return parsed.withColumn("reject_reason", reason).withColumn("valid", c("reject_reason").isNull())


def validate_rows(records: DataFrame) -> DataFrame:
    """Per record: valid, or the first reason it is malformed."""
    return parse_records(records).select("file_id", "line_no", "valid", "reject_reason")


def with_fingerprint(parsed: DataFrame, as_sent: bool = False) -> DataFrame:
    """Add ``row_hash`` to parsed records (null on invalid ones).

    With ``as_sent`` the point texts enter the hash as sent (trimmed only),
    the spelling some earlier loads stored.
    """
    o, d = ("origin_sent", "destination_sent") if as_sent else ("origin_wkt", "destination_wkt")
    h = trip_fingerprint(F.col("clean_region"), F.col(o), F.col(d), F.col("trip_ts"), F.col("clean_datasource"))
    return parsed.withColumn("row_hash", F.when(F.col("valid"), h))


def row_fingerprint(records: DataFrame, as_sent: bool = False) -> DataFrame:
    """Fingerprints of the valid records."""
    name = "row_hash_as_sent" if as_sent else "row_hash"
    hashed = with_fingerprint(parse_records(records), as_sent=as_sent)
    return keep_rows(hashed, F.col("valid")).select("file_id", "line_no", F.col("row_hash").alias(name))
