"""Runnable jobs: each reads the loader's tables from a folder and returns a DataFrame.

Every function takes ``(spark, folder)``, where ``folder`` holds the Parquet
tables ``landed_files``, ``landed_trips``, ``stored_trips``,
``ingestion_jobs``, ``job_events`` and ``status_watches``.  Request
parameters are keyword arguments with the defaults of the standard requests.
Jobs that write (loads, layouts, streams) write under a fresh folder inside
the session's shared work folder (``spark.checkpoint.dir``) and return what
they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import analytics as A
from tripflow.operators import enrich as E
from tripflow.operators import journeys as J
from tripflow.operators import ledger as L
from tripflow.operators import quality as Q
from tripflow.operators import records as R
from tripflow.operators import dedupe as D
from tripflow.operators.dedupe import loadable_records, owners, stored_hashes
from tripflow.plans import regions
from tripflow.plans.load import (
    LoadPaths,
    LoadResult,
    derived_job_id,
    first_owners,
    job_counters,
    new_trips_table,
    processing_events,
    progress_events,
    progress_steps,
    quarantine,
    queued_events,
    run_load,
    terminal_events,
)
from tripflow.plans.store import append_events, read_events, read_trips, write_version
from tripflow.session import new_run_dir
from tripflow.sources import landed as S
from tripflow.sources.landed import registered_files
from tripflow.sources.tables import Tables, stream_table, table_path
from tripflow.streaming.status_stream import StatusTables, current_dashboard, current_snapshot, start_status_stream
from tripflow.schemas import LANDED_FILES

# Parameters of the standard requests.
REGION = "Vellmora"
TIME_BUCKET = "morning"
START_DATE = dt.date(2025, 4, 1)
END_DATE = dt.date(2025, 4, 30)
BOX = (21.2, 48.6, 21.4, 48.8)
DATASOURCE = "night_owl_cabs"
FIRST_WEEK = dt.date(2025, 4, 7)
LAST_WEEK = dt.date(2025, 4, 28)


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return E.analytic_trips(Tables(spark, folder).stored_trips)


# ---------------------------------------------------------------- derived columns


def geohash_cells(spark: SparkSession, folder: str) -> DataFrame:
    return E.geohash_cells(Tables(spark, folder).stored_trips)


def time_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return E.time_buckets(Tables(spark, folder).stored_trips)


def calendar_columns(spark: SparkSession, folder: str) -> DataFrame:
    return E.calendar_columns(Tables(spark, folder).stored_trips)


def trips_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return E.trips_enriched(Tables(spark, folder).stored_trips)


# ---------------------------------------------------------------- analytics


def cell_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return A.cell_traffic(_trips(spark, folder))


def trip_groups_daily(spark: SparkSession, folder: str) -> DataFrame:
    return A.trip_groups_daily(_trips(spark, folder))


def trip_groups_weekly(spark: SparkSession, folder: str, region: str | None = REGION,
                       time_bucket: str | None = TIME_BUCKET, start_date=START_DATE, end_date=END_DATE) -> DataFrame:
    return A.trip_groups_weekly(
        _trips(spark, folder), region=region, time_bucket=time_bucket, start_date=start_date, end_date=end_date
    )


def top_trip_groups(spark: SparkSession, folder: str, limit: int = A.DEFAULT_GROUP_LIMIT, region: str | None = None,
                    time_bucket: str | None = None, start_date=None, end_date=None) -> DataFrame:
    return A.top_trip_groups(
        _trips(spark, folder), limit=limit, region=region, time_bucket=time_bucket, start_date=start_date, end_date=end_date
    )


def weekly_trip_counts(spark: SparkSession, folder: str, region: str = REGION, start_date=None, end_date=None) -> DataFrame:
    counts = A.weekly_trip_counts(_trips(spark, folder), region=region, start_date=start_date, end_date=end_date)
    return counts.orderBy("week_start")


def weekly_average_region(spark: SparkSession, folder: str, region: str = REGION, start_date=None, end_date=None) -> DataFrame:
    return A.weekly_average(_trips(spark, folder), region=region, start_date=start_date, end_date=end_date)


def weekly_average_bbox(spark: SparkSession, folder: str, box: tuple[float, float, float, float] = BOX,
                        start_date=None, end_date=None) -> DataFrame:
    min_lon, min_lat, max_lon, max_lat = box
    return A.weekly_average(_trips(spark, folder), min_lon=min_lon, min_lat=min_lat, max_lon=max_lon, max_lat=max_lat,
                            start_date=start_date, end_date=end_date)


def weekly_average_all_regions(spark: SparkSession, folder: str) -> DataFrame:
    return A.weekly_average_all_regions(_trips(spark, folder))


def weekly_counts_all_regions(spark: SparkSession, folder: str) -> DataFrame:
    return A.weekly_counts_all_regions(_trips(spark, folder))


def filter_trips(spark: SparkSession, folder: str, region: str | None = REGION, time_bucket: str | None = TIME_BUCKET,
                 start_date=START_DATE, end_date=END_DATE) -> DataFrame:
    kept = A.filter_trips(
        _trips(spark, folder), region=region, time_bucket=time_bucket, start_date=start_date, end_date=end_date
    )
    return kept.select("trip_id", "region", "time_bucket", "day_date")


def filter_bbox(spark: SparkSession, folder: str, box: tuple[float, float, float, float] = BOX) -> DataFrame:
    return A.filter_bbox(_trips(spark, folder), *box).select("trip_id", "origin_inside", "destination_inside")


def top_regions(spark: SparkSession, folder: str, k: int = A.DEFAULT_TOP_REGIONS) -> DataFrame:
    return A.top_regions(Tables(spark, folder).stored_trips, k)


def trips_in_top_regions(spark: SparkSession, folder: str, k: int = A.DEFAULT_TOP_REGIONS) -> DataFrame:
    return A.trips_in_top_regions(Tables(spark, folder).stored_trips, k).select("trip_id", "region")


def latest_datasource(spark: SparkSession, folder: str, k: int = A.DEFAULT_TOP_REGIONS) -> DataFrame:
    return A.latest_datasource(Tables(spark, folder).stored_trips, k)


def regions_for_datasource(spark: SparkSession, folder: str, datasource: str = DATASOURCE) -> DataFrame:
    return A.regions_for_datasource(Tables(spark, folder).stored_trips, datasource)


def region_report(spark: SparkSession, folder: str) -> DataFrame:
    return A.region_report(_trips(spark, folder))


def datasource_report(spark: SparkSession, folder: str) -> DataFrame:
    return A.datasource_report(Tables(spark, folder).stored_trips)


def time_bucket_profile(spark: SparkSession, folder: str) -> DataFrame:
    return A.time_bucket_profile(_trips(spark, folder))


def region_datasource_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.region_datasource_counts(Tables(spark, folder).stored_trips)


def similar_trips(spark: SparkSession, folder: str) -> DataFrame:
    return J.similar_trips(Tables(spark, folder).stored_trips)


def missing_regions(spark: SparkSession, folder: str) -> DataFrame:
    """The likely region of each record that was sent without one."""
    t = Tables(spark, folder)
    return regions.missing_regions(t.landed_files, t.landed_trips, t.stored_trips)


def stored_text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return Q.stored_text_duplicates(Tables(spark, folder).stored_trips)


# ---------------------------------------------------------------- landed files and records


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return S.file_manifest(Tables(spark, folder).landed_files)


def csv_header_audit(spark: SparkSession, folder: str) -> DataFrame:
    return S.csv_header_audit(Tables(spark, folder).landed_files)


def job_register(spark: SparkSession, folder: str) -> DataFrame:
    """Registered jobs; their ``queued`` events are appended to an event table in the work folder."""
    t = Tables(spark, folder)
    run = new_run_dir(spark, "job_register")
    jobs = S.job_register(t.landed_files)
    queued_events(jobs, dt.datetime.now().replace(microsecond=0)).write.parquet(f"{run}/job_events")
    return jobs


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return S.csv_scan(t.landed_files, t.landed_trips)


def clean_fields(spark: SparkSession, folder: str) -> DataFrame:
    return R.clean_fields(Tables(spark, folder).landed_trips)


def parse_points(spark: SparkSession, folder: str) -> DataFrame:
    return R.parse_points(Tables(spark, folder).landed_trips)


def parse_trip_time(spark: SparkSession, folder: str) -> DataFrame:
    return R.parse_trip_times(Tables(spark, folder).landed_trips)


def validate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return R.validate_rows(Tables(spark, folder).landed_trips)


def row_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    return R.row_fingerprint(Tables(spark, folder).landed_trips)


def row_fingerprint_as_sent(spark: SparkSession, folder: str) -> DataFrame:
    return R.row_fingerprint(Tables(spark, folder).landed_trips, as_sent=True)


def _loadable(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loadable_records(t.landed_files, t.landed_trips)


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records of loadable files, written to a quarantine table and read back."""
    path = f"{new_run_dir(spark, 'rejected_rows')}/quarantine"
    quarantine(_loadable(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return Q.reject_summary(quarantine(_loadable(spark, folder)))


def region_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return Q.region_name_variants(_loadable(spark, folder))


def repeated_uploads(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return Q.repeated_uploads(t.landed_files, t.landed_trips)


def dedupe_batch(spark: SparkSession, folder: str) -> DataFrame:
    return D.dedupe_batch(_loadable(spark, folder))


def new_trips_only(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    first = D.dedupe_batch(loadable_records(t.landed_files, t.landed_trips))
    return D.new_trips_only(first, stored_hashes(t.stored_trips))


def raw_weekly_average(spark: SparkSession, folder: str, region: str = REGION) -> DataFrame:
    """A region's weekly average straight from the landed records (batch owners, nothing stored)."""
    # A fingerprint covers the region, so the other regions' records need not be de-duplicated
    first = owners(R.keep_rows(_loadable(spark, folder), F.col("clean_region") == F.lit(region)), ["trip_ts"])
    weekly = E.with_calendar(first).groupBy("week_start").agg(F.count(F.lit(1)).alias("trip_count"))
    return A.weekly_average_row(weekly, "region", region)


# ---------------------------------------------------------------- loads


def _full_load(spark: SparkSession, folder: str, purpose: str) -> tuple[LoadPaths, LoadResult]:
    t = Tables(spark, folder)
    paths = new_trips_table(spark, folder, purpose)
    return paths, run_load(spark, t.landed_files, t.landed_trips, paths)


TRIPS_INGEST_COLUMNS = [
    "row_hash",
    "ingestion_job_id",
    "region",
    "origin_wkt",
    "destination_wkt",
    "trip_ts",
    "datasource",
    "origin_lon",
    "origin_lat",
    "destination_lon",
    "destination_lat",
    "origin_geohash",
    "destination_geohash",
    "time_bucket",
    "week_start",
    "day_date",
    "created_at",
]


def trips_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landed files against the stored trips; the rows appended."""
    _, result = _full_load(spark, folder, "trips_ingest")
    return result.appended.select(*TRIPS_INGEST_COLUMNS)


def _planned_new_trips(t: Tables) -> tuple[DataFrame, DataFrame]:
    """The classified records of a load and the owner records it would store, without storing them.

    What the reports need of each record is written once, so the landed records are read and parsed once.
    """
    path = f"{new_run_dir(t.spark, 'planned-load')}/records"
    classified = loadable_records(t.landed_files, t.landed_trips)
    classified.select(*D.ORDER_KEY, "job_id", "trip_ts", "valid", "row_hash").write.parquet(path)
    hashed = t.spark.read.parquet(path)
    known = stored_hashes(t.stored_trips).select(F.unhex("row_hash").alias("row_hash"))
    return hashed, D.new_trips_only(first_owners(hashed, ["job_id", "trip_ts"]), known)


def ingest_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Final status and counters per job of a load of all landed files, without storing trips.

    The counters are those the load records: rows read, rows rejected and
    owner records whose fingerprint is not stored yet.
    """
    t = Tables(spark, folder)
    hashed, fresh = _planned_new_trips(t)
    counters = job_counters(registered_files(t.landed_files), hashed, fresh.withColumnRenamed("job_id", "ingestion_job_id"))
    return counters.select("job_id", "status", "rows_total", "rows_processed", "rows_failed", "error_message")


def load_job_events(spark: SparkSession, folder: str) -> DataFrame:
    """The status events a load of all landed files publishes, appended to an event table."""
    t = Tables(spark, folder)
    hashed, fresh = _planned_new_trips(t)
    registered = registered_files(t.landed_files)
    counters = job_counters(registered, hashed, fresh.withColumnRenamed("job_id", "ingestion_job_id"))
    progress = progress_steps(hashed, fresh, registered)
    now = dt.datetime.now().replace(microsecond=0)
    jobs = registered.select("job_id", "file_id", "source_name", "original_filename", "execution_mode")
    path = f"{new_run_dir(spark, 'load_job_events')}/job_events"
    started = queued_events(jobs, now).unionByName(processing_events(jobs, now))
    later = progress_events(progress, now).unionByName(terminal_events(counters, progress, now))
    append_events(started.unionByName(later), path)
    return read_events(spark, path).select(
        "job_id", "seq", "event", "status", "rows_total", "rows_processed", "rows_failed", "error_message"
    )


def job_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Progress counters local-mode jobs publish during a load of all landed files, without storing trips."""
    t = Tables(spark, folder)
    hashed, fresh = _planned_new_trips(t)
    return progress_steps(hashed, fresh, registered_files(t.landed_files))


def reingest_idempotence(spark: SparkSession, folder: str) -> DataFrame:
    """Load everything, then load every loadable file again under new jobs; nothing may be appended."""
    t = Tables(spark, folder)
    paths, _ = _full_load(spark, folder, "reingest_idempotence")
    again_files = t.landed_files.withColumn("job_id", derived_job_id(F.col("job_id"), "reload"))
    second_paths = replace(paths, rejected=f"{paths.rejected}-again", staged=f"{paths.staged}-again")
    second = run_load(spark, again_files, t.landed_trips, second_paths)
    loadable = S.loadable_files(again_files).select("file_id", "job_id")
    appended = second.appended.groupBy(F.col("ingestion_job_id").alias("job_id")).agg(
        F.count(F.lit(1)).alias("appended_rows")
    )
    return (
        loadable.join(second.counters.select("job_id", "rows_total", "rows_failed", "rows_processed"), "job_id")
        .join(appended, "job_id", "left")
        .select(
            "file_id",
            "rows_total",
            "rows_failed",
            "rows_processed",
            F.coalesce(F.col("appended_rows"), F.lit(0)).cast("bigint").alias("appended_rows"),
        )
    )


def ingest_upload(spark: SparkSession, folder: str, file_id: int | None = None) -> DataFrame:
    """Load one file on its own (default: the first loadable file in landed order)."""
    t = Tables(spark, folder)
    if file_id is None:
        chosen = S.loadable_files(t.landed_files).orderBy("landed_at", "file_id").limit(1).select("file_id")
    else:
        chosen = spark.createDataFrame([(file_id,)], "file_id bigint")
    files = t.landed_files.join(chosen, "file_id", "left_semi")
    paths = new_trips_table(spark, folder, "ingest_upload")
    result = run_load(spark, files, t.landed_trips.join(chosen, "file_id", "left_semi"), paths)
    return result.appended.select(
        "row_hash", "ingestion_job_id", "region", "origin_wkt", "destination_wkt", "trip_ts", "datasource", "week_start"
    )


# ---------------------------------------------------------------- ledger and events


def jobs_backfill_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Job rows of both schema versions read as one table, old rows given mode 'local'."""
    jobs = (
        spark.read.option("mergeSchema", "true")
        .option("recursiveFileLookup", "true")
        .parquet(table_path(folder, "ingestion_jobs"))
    )
    return L.jobs_backfill_mode(jobs)


def job_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return L.job_transitions(Tables(spark, folder).job_events)


def job_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return L.job_snapshot(Tables(spark, folder).job_events)


def job_event_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return L.job_event_payloads(Tables(spark, folder).job_events)


def job_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.job_event_stream(t.status_watches, t.job_events)


def ingest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return L.ingest_metrics(L.job_snapshot(Tables(spark, folder).job_events))


def job_lineage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.job_lineage(t.stored_trips, t.ingestion_jobs)


def ledger_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.ledger_reconcile(t.ingestion_jobs, t.stored_trips)


def stuck_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return L.stuck_jobs(Tables(spark, folder).job_events)


def close_stuck_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Fail the jobs that a crashed load left open: a new ledger version and one event per closed job."""
    t = Tables(spark, folder)
    run = new_run_dir(spark, "close_stuck_jobs")
    now = dt.datetime.now().replace(microsecond=0)
    path = write_version(L.close_stuck_jobs(t.ingestion_jobs, t.job_events, now), f"{run}/ingestion_jobs", 1)
    ledger = spark.read.parquet(path)
    append_events(L.closing_events(ledger.where("closed"), t.job_events, now), f"{run}/job_events")
    return ledger.select("job_id", "status", "closed", "rows_total", "rows_processed", "rows_failed", "error_message")


def failed_jobs_report(spark: SparkSession, folder: str) -> DataFrame:
    return L.failed_jobs_report(Tables(spark, folder).ingestion_jobs)


def orphan_job_events(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.orphan_job_events(t.job_events, t.ingestion_jobs)


# ---------------------------------------------------------------- streams


def _landed_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "landed_files")


def _status_stream(spark: SparkSession, folder: str, purpose: str) -> StatusTables:
    run = new_run_dir(spark, purpose)
    tables = StatusTables(f"{run}/status")
    events = stream_table(spark, folder, "job_events")
    start_status_stream(spark, events, tables, f"{run}/checkpoint").awaitTermination()
    return tables


def job_snapshot_stream(spark: SparkSession, folder: str) -> DataFrame:
    return current_snapshot(spark, _status_stream(spark, folder, "job_snapshot_stream"))


def ingest_dashboard_stream(spark: SparkSession, folder: str) -> DataFrame:
    return current_dashboard(spark, _status_stream(spark, folder, "ingest_dashboard_stream"))


