"""One idempotent load of landed trip files into the trips table.

Steps, all as Spark jobs over the landed tables:

1. register one queued job per admitted file and publish its ``queued`` event;
2. audit each file's header; a failing header fails only its own job;
3. parse and classify the records of loadable files; quarantine the rejects;
4. keep one owner record per fingerprint in landed order, drop fingerprints
   already stored (reading only the stored fingerprints of the weeks the load
   touches), and write the rest as a new part of the trips table, by ``week_start``;
5. publish the progress of local-mode jobs, then commit the part, from which moment
   queries see it;
6. count per job what was read, rejected and newly stored, save the counters and publish
   the terminal events.

``processing`` is published before the records are read.  When a step throws, the
load's open jobs are published as ``failed`` with the end of the error.

Counters of newly stored rows come from the rows written, never from
re-running the plan, because the plan reads the table it adds to.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.fingerprint import trip_fingerprint
from tripflow.functions.points import with_point_texts
from tripflow.functions.times import day_date, time_bucket, week_start
from tripflow.operators.dedupe import CARRIED, loadable_records, owners
from tripflow.operators.enrich import with_cells
from tripflow.operators.records import keep_rows
from tripflow.operators.running import running_totals
from tripflow.plans.store import (
    append_events,
    commit_trips,
    import_stored_trips,
    part_path,
    read_events,
    read_trips,
    replace_events,
    start_trips,
    write_part,
)
from tripflow.schemas import ADDED_TRIPS, QUARANTINE, TRIP_FIELDS, TRIPS
from tripflow.session import new_run_dir
from tripflow.sources.landed import loadable_files, registered_files
from tripflow.sources.tables import read_table, table_path

PROGRESS_EVERY = 500
TERMINAL_EVENTS = ["completed", "failed"]
MAX_ERROR_CHARS = 4000


def derived_job_id(job_id: Column, salt: str) -> Column:
    """A new UUID-shaped job id derived from another id and a salt (for reloads)."""
    h = F.sha2(F.concat(job_id, F.lit(":"), F.lit(salt)), 256)
    return F.concat_ws("-", *[F.substr(h, F.lit(a), F.lit(n)) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


@dataclass
class LoadResult:
    """Tables a load produced.  ``appended`` and the counters are read back from storage."""

    jobs: DataFrame
    counters: DataFrame
    appended: DataFrame
    added: DataFrame  # the same rows with the record each came from
    rejected: DataFrame
    events: DataFrame
    progress: DataFrame
    load_time: dt.datetime
    load: str  # its name among the commits of the trips table


@dataclass
class LoadPaths:
    """Where a load writes: trips table, event log, quarantine, staging and per-job counters."""

    trips: str
    events: str
    rejected: str
    staged: str
    counters: str | None = None


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def file_jobs(landed_files: DataFrame) -> DataFrame:
    """The job of each loadable file; if a file has several, that of its first landing."""
    first = F.min(F.struct("landed_at", "job_id")).alias("first")
    return loadable_files(landed_files).groupBy("file_id").agg(first).select("file_id", "first.job_id")


def trip_rows(fresh: DataFrame, jobs: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Trips-table rows for new owner records; ``jobs`` has the job of each file.

    The records are gathered by week first, with nothing that follows from their other columns:
    fingerprints and job ids are as long as all the rest and hardly compress.  They are put in the
    order of the table before the long texts are added, so that the sort takes little memory.
    """
    c = F.col
    points = {"origin_wkt": ("origin_lon", "origin_lat"), "destination_wkt": ("destination_lon", "destination_lat")}
    moved = fresh.select("file_id", "line_no", *CARRIED, "week_start").hint("rebalance", "week_start")
    ordered = with_cells(moved.join(F.broadcast(jobs), "file_id")).sortWithinPartitions("week_start", "clean_region", "origin_geohash")
    return with_point_texts(ordered, points).select(
        trip_fingerprint(c("clean_region"), c("origin_wkt"), c("destination_wkt"), c("trip_ts"), c("clean_datasource")).alias("row_hash"),
        c("job_id").alias("ingestion_job_id"),
        c("clean_region").alias("region"),
        "origin_wkt",
        "destination_wkt",
        "trip_ts",
        c("clean_datasource").alias("datasource"),
        "origin_lon",
        "origin_lat",
        "destination_lon",
        "destination_lat",
        "origin_geohash",
        "destination_geohash",
        time_bucket(c("trip_ts")).alias("time_bucket"),
        day_date(c("trip_ts")).alias("day_date"),
        F.lit(load_time).cast("timestamp_ntz").alias("created_at"),
        "file_id",
        "line_no",
        "week_start",
    )


def first_owners(hashed: DataFrame, carried: list[str] = CARRIED) -> DataFrame:
    """Owner records of the batch, fingerprints as bytes, with the week their trip falls in."""
    return owners(hashed.withColumn("row_hash", F.unhex("row_hash")), carried).withColumn("week_start", week_start(day_date(F.col("trip_ts"))))


def batch_weeks(hashed: DataFrame) -> DataFrame:
    """The weeks that valid records of the batch fall in."""
    return hashed.select(F.when(F.col("valid"), week_start(day_date(F.col("trip_ts")))).alias("week_start")).distinct()


def unseen_owners(first: DataFrame, trips: DataFrame, weeks: DataFrame | None = None) -> DataFrame:
    """Owner records whose fingerprint ``trips`` does not hold.

    Only the stored fingerprints of the weeks the batch touches are read: the
    set of weeks is bounded by the calendar (a few thousand at most), so it is
    broadcast, which lets the scan of a week-partitioned table skip the rest
    (dynamic partition pruning).  ``weeks`` saves finding the owners a second time
    for their weeks.  The join is by fingerprint alone, which also groups the
    owners, so they are not moved again for it.
    """
    weeks = F.broadcast(first.select("week_start").distinct() if weeks is None else weeks)
    known = trips.join(weeks, "week_start", "left_semi").select(F.unhex("row_hash").alias("row_hash"))
    return first.join(known, "row_hash", "left_anti")


# Columns of a classified record that the later steps of a load read.
STAGED_RECORD_COLUMNS = [
    "file_id",
    "line_no",
    "job_id",
    "landed_at",
    *TRIP_FIELDS,
    "clean_region",
    "clean_datasource",
    "origin_lon",
    "origin_lat",
    "destination_lon",
    "destination_lat",
    "trip_ts",
    "reject_reason",
    "valid",
    "row_hash",
]


def quarantine(hashed: DataFrame) -> DataFrame:
    """Rejected records of loadable files with their reason and raw fields."""
    return keep_rows(hashed, ~F.col("valid")).select(
        "job_id", "file_id", "line_no", "reject_reason", *TRIP_FIELDS
    )


def job_counters(registered: DataFrame, hashed: DataFrame, appended: DataFrame) -> DataFrame:
    """Final status and counters per registered job."""
    read = hashed.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("rows_total"), F.count_if(~F.col("valid")).alias("rows_failed")
    )
    stored = appended.groupBy(F.col("ingestion_job_id").alias("job_id")).agg(
        F.count(F.lit(1)).alias("rows_processed")
    )
    joined = registered.join(read, "job_id", "left").join(stored, "job_id", "left")
    ok = F.col("header_ok")

    def counter(name: str) -> Column:
        return F.when(ok, F.coalesce(F.col(name), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(name)

    return joined.select(
        "job_id",
        "file_id",
        "landed_at",
        "execution_mode",
        "source_name",
        "original_filename",
        F.when(ok, F.lit("completed")).otherwise(F.lit("failed")).alias("status"),
        counter("rows_total"),
        counter("rows_processed"),
        counter("rows_failed"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.col("error_message")).alias("error_message"),
    )


def progress_steps(hashed: DataFrame, fresh: DataFrame, registered: DataFrame) -> DataFrame:
    """Running counters a local-mode job publishes after every 500 valid records."""
    local = registered.where(F.col("header_ok") & (F.col("execution_mode") == "local")).select("job_id")
    records = hashed.join(local, "job_id", "left_semi")
    new_flags = fresh.select("file_id", "line_no", F.lit(1).alias("is_new"))
    flagged = records.join(new_flags, ["file_id", "line_no"], "left").select(
        "job_id",
        "line_no",
        F.lit(1).alias("one"),
        F.col("valid").cast("int").alias("ok"),
        (~F.col("valid")).cast("int").alias("bad"),
        F.coalesce(F.col("is_new"), F.lit(0)).alias("is_new"),
    )
    running = running_totals(flagged, ["job_id"], "line_no", ["one", "ok", "bad", "is_new"])
    steps = running.where((F.col("ok") == 1) & (F.col("ok_running") % PROGRESS_EVERY == 0))
    return steps.select(
        "job_id",
        (F.col("ok_running") / PROGRESS_EVERY).cast("bigint").alias("step"),
        F.col("one_running").cast("bigint").alias("rows_total"),
        F.col("is_new_running").cast("bigint").alias("rows_processed"),
        F.col("bad_running").cast("bigint").alias("rows_failed"),
    )


def _event(job_id: Column, seq: Column, event: str | Column, status: str | Column, counters: list[Column],
           error: Column, ts: dt.datetime) -> list[Column]:
    ev = F.lit(event) if isinstance(event, str) else event
    st = F.lit(status) if isinstance(status, str) else status
    return [
        F.xxhash64(job_id, seq).alias("event_id"),
        job_id.alias("job_id"),
        seq.cast("bigint").alias("seq"),
        ev.alias("event"),
        st.alias("status"),
        counters[0].cast("bigint").alias("rows_total"),
        counters[1].cast("bigint").alias("rows_processed"),
        counters[2].cast("bigint").alias("rows_failed"),
        error.cast("string").alias("error_message"),
        F.lit(ts).cast("timestamp_ntz").alias("event_ts"),
    ]


def queued_events(jobs: DataFrame, ts: dt.datetime) -> DataFrame:
    zero = [F.lit(0)] * 3
    return jobs.select(*_event(F.col("job_id"), F.lit(1), "queued", "queued", zero, F.lit(None), ts))


def processing_events(jobs: DataFrame, ts: dt.datetime) -> DataFrame:
    zero = [F.lit(0)] * 3
    return jobs.select(*_event(F.col("job_id"), F.lit(2), "processing", "processing", zero, F.lit(None), ts))


def with_last_seq(jobs: DataFrame, progress: DataFrame | None) -> DataFrame:
    """``jobs`` with ``last_seq``, the place of their terminal event: after queued, processing and the progress steps."""
    if progress is None:
        return jobs.withColumn("last_seq", F.lit(3))
    steps = progress.groupBy("job_id").agg((F.max("step") + 3).alias("last_seq"))
    return jobs.join(steps, "job_id", "left").withColumn("last_seq", F.coalesce("last_seq", F.lit(3)))


def broken_off_events(jobs: DataFrame, progress: DataFrame | None, error: str, ts: dt.datetime) -> DataFrame:
    """A ``failed`` event per job of a load that threw, with the last part of the error."""
    zero, text = [F.lit(0)] * 3, F.lit(error[-MAX_ERROR_CHARS:])
    return with_last_seq(jobs, progress).select(*_event(F.col("job_id"), F.col("last_seq"), "failed", "failed", zero, text, ts))


def progress_events(progress: DataFrame, ts: dt.datetime) -> DataFrame:
    """One event per progress step (sequence 3 onwards)."""
    counters = [F.col("rows_total"), F.col("rows_processed"), F.col("rows_failed")]
    return progress.select(*_event(F.col("job_id"), F.col("step") + 2, "progress", "processing", counters, F.lit(None), ts))


def terminal_events(counters: DataFrame, progress: DataFrame, ts: dt.datetime) -> DataFrame:
    """The last event of each job, with its final counters."""
    totals, status = [F.col("rows_total"), F.col("rows_processed"), F.col("rows_failed")], F.col("status")
    return with_last_seq(counters, progress).select(
        *_event(F.col("job_id"), F.col("last_seq"), status, status, totals, F.col("error_message"), ts)
    )


def new_trips_table(spark: SparkSession, folder: str, purpose: str, many_loads: bool = False) -> LoadPaths:
    """A new trips table that begins with the folder's stored trips, and where its loads write.

    For ``many_loads`` the stored trips are laid out by week with their fingerprints once.
    """
    run = new_run_dir(spark, purpose)
    if many_loads:
        import_stored_trips(read_table(spark, folder, "stored_trips"), f"{run}/trips")
    else:
        start_trips(spark, f"{run}/trips", table_path(folder, "stored_trips"))
    return LoadPaths(f"{run}/trips", f"{run}/job_events", f"{run}/rejected", f"{run}/staged", f"{run}/job_counters")


def run_load(
    spark: SparkSession,
    landed_files: DataFrame,
    landed_trips: DataFrame,
    paths: LoadPaths,
    load_time: dt.datetime | None = None,
    batch: str | None = None,
    published: Callable[[], None] = lambda: None,
) -> LoadResult:
    """Load every admitted file of ``landed_files`` into the trips table at ``paths.trips``.

    ``batch`` names a load that may run again (a stream's replay): its trips take the
    place of those its earlier run committed, and all folders but the trips table belong to
    the batch alone and are replaced.  ``published`` is called each time events were
    published, while the load goes on.  Independent writes are submitted as concurrent
    Spark jobs from driver threads, so the cluster is not idle while one of them plans or
    commits.
    """
    scratch_mode, log_mode = ("overwrite", "overwrite") if batch else ("errorifexists", "append")
    load_time = load_time or _now()
    load = batch or f"load-{uuid.uuid4().hex[:12]}"

    def publish(events: DataFrame, part: str) -> None:
        if batch:
            replace_events(events, f"{paths.events}/{part}")
        else:
            append_events(events, paths.events)
        published()

    registered = registered_files(landed_files)
    jobs = registered.select("job_id", "file_id", "source_name", "original_filename", "execution_mode")
    publish(queued_events(jobs, load_time).unionByName(processing_events(jobs, _now())), "started")
    progress = None
    try:
        with ThreadPoolExecutor(max_workers=2) as pool:
            # The classified batch is written once; every later step reads it, so each
            # record is parsed once and a lost executor costs a re-read, not a re-parse.
            records_path = f"{paths.staged}/records"
            # Only the quarantine needs the fields as they were sent.
            sent = {name: F.when(~F.col("valid"), F.col(name)) for name in TRIP_FIELDS}
            classified = loadable_records(landed_files, landed_trips).withColumns(sent).select(*STAGED_RECORD_COLUMNS)
            classified.write.mode(scratch_mode).option("compression", "zstd").parquet(records_path)
            hashed = spark.read.parquet(records_path)
            rejects = pool.submit(quarantine(hashed).write.mode(log_mode).parquet, paths.rejected)
            fresh = unseen_owners(first_owners(hashed), read_trips(spark, paths.trips, without=load), batch_weeks(hashed))
            part = write_part(trip_rows(fresh, file_jobs(landed_files), load_time), paths.trips, in_order=True)
            rejects.result()

        added = spark.read.schema(ADDED_TRIPS).parquet(part_path(paths.trips, part))
        steps_path = f"{paths.staged}/progress"
        progress_steps(hashed, added, registered).write.mode(scratch_mode).parquet(steps_path)
        progress = spark.read.parquet(steps_path)
        publish(progress_events(progress, _now()), "progress")
        commit_trips(spark, paths.trips, load, part=part)

        appended = added.select(*TRIPS.fieldNames())
        counters = job_counters(registered, hashed, appended)
        publish(terminal_events(counters, progress, _now()), "ended")
    except Exception as error:
        publish(broken_off_events(jobs, progress, str(error), _now()), "ended")
        raise
    if paths.counters is not None:
        saved = counters.withColumn("saved_at", F.lit(load_time).cast("timestamp_ntz"))
        saved.write.mode(log_mode).parquet(paths.counters)

    events = read_events(spark, paths.events).join(jobs.select("job_id"), "job_id", "left_semi")
    rejected = spark.read.schema(QUARANTINE).parquet(paths.rejected).join(jobs.select("job_id"), "job_id", "left_semi")
    return LoadResult(jobs, counters, appended, added, rejected, events, progress, load_time, load)
