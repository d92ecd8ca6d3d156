"""Schemas of the tables the loader reads and writes.

Times are ``timestamp_ntz``: trip and job times are naive wall-clock values.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, TS, D = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The five text columns of an uploaded trip file, in their canonical order.
TRIP_FIELDS = ["region", "origin_coord", "destination_coord", "datetime", "datasource"]

RAW_TRIP_CSV = _schema(*[(name, S) for name in TRIP_FIELDS])

LANDED_FILES = _schema(
    ("file_id", L),
    ("job_id", S),
    ("path", S),
    ("original_filename", S),
    ("source_name", S),
    ("execution_mode", S),
    ("header_line", S),
    ("byte_size", L),
    ("landed_at", TS),
)

LANDED_TRIPS = _schema(("file_id", L), ("line_no", L), *[(name, S) for name in TRIP_FIELDS])

STORED_TRIPS = _schema(
    ("trip_id", L),
    ("region", S),
    ("origin_wkt", S),
    ("destination_wkt", S),
    ("trip_ts", TS),
    ("datasource", S),
    ("ingestion_job_id", S),
    ("created_at", TS),
)

INGESTION_JOBS = _schema(
    ("job_id", S),
    ("source_name", S),
    ("original_filename", S),
    ("storage_path", S),
    ("execution_mode", S),
    ("file_hash", S),
    ("status", S),
    ("rows_total", I),
    ("rows_processed", I),
    ("rows_failed", I),
    ("started_at", TS),
    ("finished_at", TS),
    ("error_message", S),
    ("created_at", TS),
    ("updated_at", TS),
)

JOB_EVENTS = _schema(
    ("event_id", L),
    ("job_id", S),
    ("seq", L),
    ("event", S),
    ("status", S),
    ("rows_total", L),
    ("rows_processed", L),
    ("rows_failed", L),
    ("error_message", S),
    ("event_ts", TS),
)

STATUS_WATCHES = _schema(("watch_id", L), ("job_id", S), ("watched_at", TS))

# The trips table as the loader stores it: base columns plus derived columns.
TRIPS = _schema(
    ("row_hash", S),
    ("ingestion_job_id", S),
    ("region", S),
    ("origin_wkt", S),
    ("destination_wkt", S),
    ("trip_ts", TS),
    ("datasource", S),
    ("origin_lon", T.DoubleType()),
    ("origin_lat", T.DoubleType()),
    ("destination_lon", T.DoubleType()),
    ("destination_lat", T.DoubleType()),
    ("origin_geohash", S),
    ("destination_geohash", S),
    ("time_bucket", S),
    ("day_date", D),
    ("created_at", TS),
    ("week_start", D),
)

# A load's part of it also says which record each trip came from.
ADDED_TRIPS = T.StructType([*TRIPS.fields, *_schema(("file_id", L), ("line_no", L)).fields])

# Quarantined records: the raw fields of a rejected record and why it was rejected.
QUARANTINE = _schema(
    ("job_id", S), ("file_id", L), ("line_no", L), ("reject_reason", S), *[(name, S) for name in TRIP_FIELDS]
)

TABLE_SCHEMAS = {
    "landed_files": LANDED_FILES,
    "landed_trips": LANDED_TRIPS,
    "stored_trips": STORED_TRIPS,
    "ingestion_jobs": INGESTION_JOBS,
    "job_events": JOB_EVENTS,
    "status_watches": STATUS_WATCHES,
}
