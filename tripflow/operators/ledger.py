"""The job ledger and its status events.

Job state is folded from an append-only event table.  Events are ordered per
job by ``seq`` (then ``event_id``), never by their clock, which may run behind.
An event is accepted while no earlier event of its job is terminal, so the
first terminal event is a job's last accepted one.

The fold is two ordinary aggregations with map-side combining (the first
terminal event per job, then the last accepted event per job), never a
collected group, so a job with very many progress events is no hot spot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.text import last_line
from tripflow.operators.running import running_totals

TERMINAL = ["completed", "failed"]
ACTIVE = ["queued", "processing"]
STUCK_AFTER_SECONDS = 3600
DEFAULT_MODE = "local"

_ORDER = ["seq", "event_id"]
_CARRIED = ["event", "status", "rows_total", "rows_processed", "rows_failed", "error_message", "event_ts"]


def distinct_events(job_events: DataFrame) -> DataFrame:
    """Each event once: repeated deliveries repeat the whole row."""
    return job_events.dropDuplicates(["event_id"])


def _is_terminal(col: str = "event") -> Column:
    return F.col(col).isin(TERMINAL)


def accepted_events(job_events: DataFrame) -> DataFrame:
    """Distinct events up to and including each job's first terminal event."""
    events = distinct_events(job_events)
    first_terminal = events.groupBy("job_id").agg(
        F.min(F.when(_is_terminal(), F.struct(*_ORDER))).alias("_terminal")
    )
    joined = events.join(first_terminal, "job_id", "left")
    keep = F.col("_terminal").isNull() | (F.struct(*_ORDER) <= F.col("_terminal"))
    return joined.where(keep).drop("_terminal")


def job_transitions(job_events: DataFrame) -> DataFrame:
    """The accepted history of every job."""
    return accepted_events(job_events).select("event_id", "job_id", "seq", "event", "status")


def snapshots(accepted: DataFrame) -> DataFrame:
    """Current state per job from its accepted events."""
    last = F.max(F.struct(*_ORDER, *_CARRIED)).alias("last")
    started = F.min(F.when(F.col("event") == "processing", F.struct(*_ORDER, "event_ts"))).alias("started")
    finished = F.min(F.when(_is_terminal(), F.struct(*_ORDER, "event_ts"))).alias("finished")
    folded = accepted.groupBy("job_id").agg(last, started, finished)
    return folded.select(
        "job_id",
        F.col("last.status").alias("status"),
        F.col("last.rows_total").alias("rows_total"),
        F.col("last.rows_processed").alias("rows_processed"),
        F.col("last.rows_failed").alias("rows_failed"),
        F.col("last.error_message").alias("error_message"),
        F.col("started.event_ts").alias("started_at"),
        F.col("finished.event_ts").alias("finished_at"),
        F.col("last.event_ts").alias("updated_at"),
        F.col("last.seq").alias("last_seq"),
    )


def job_snapshot(job_events: DataFrame) -> DataFrame:
    """Status, counters, times and error of every job in the event log."""
    return snapshots(accepted_events(job_events))


def iso_utc(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00`` for a naive UTC time."""
    text = ts.cast("string")
    base = F.regexp_replace(F.substring(text, 1, 19), " ", "T")
    fraction = F.regexp_extract(text, r"\.([0-9]+)$", 1)
    micros = F.when(F.length(fraction) > 0, F.concat(F.lit("."), F.rpad(fraction, 6, "0"))).otherwise(F.lit(""))
    return F.concat(base, micros, F.lit("+00:00"))


def job_event_payloads(job_events: DataFrame) -> DataFrame:
    """Each distinct event as the eight-field JSON message subscribers receive."""
    message = F.struct(
        "event",
        "job_id",
        "status",
        "rows_total",
        "rows_processed",
        "rows_failed",
        "error_message",
        iso_utc(F.col("event_ts")).alias("timestamp"),
    )
    return distinct_events(job_events).select(
        "event_id", F.to_json(message, {"ignoreNullFields": "false"}).alias("payload")
    )


def _seconds_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1_000_000.0)


def ingest_metrics(snapshot: DataFrame) -> DataFrame:
    """Per finished job: duration in seconds, rows per minute and failed share."""
    finished = snapshot.where(F.col("started_at").isNotNull() & F.col("finished_at").isNotNull())
    duration = _seconds_between(F.col("started_at"), F.col("finished_at"))
    return finished.select(
        "job_id",
        "status",
        duration.alias("duration_seconds"),
        F.when(duration > 0, F.col("rows_total") * F.lit(60.0) / duration).alias("rows_per_minute"),
        F.when(F.col("rows_total") != 0, F.col("rows_failed") / F.col("rows_total")).alias("failed_share"),
    )


def stuck_jobs(job_events: DataFrame, idle_after_seconds: int = STUCK_AFTER_SECONDS) -> DataFrame:
    """Queued or processing jobs with no status change for over ``idle_after_seconds``.

    The reference time is the latest event time in the log.
    """
    as_of = job_events.select(F.max("event_ts")).scalar()
    idle = _seconds_between(F.col("updated_at"), as_of)
    return (
        job_snapshot(job_events)
        .where(F.col("status").isin(ACTIVE))
        .select("job_id", "status", "updated_at", idle.alias("idle_seconds"))
        .where(F.col("idle_seconds") > idle_after_seconds)
    )


def close_stuck_jobs(jobs: DataFrame, job_events: DataFrame, closed_at: dt.datetime) -> DataFrame:
    """The ledger with its stuck open jobs set to failed; ``closed`` marks them.

    Counters are kept (widened to 64 bits), as the trips that such a job stored stay.
    """
    stuck = stuck_jobs(job_events).select("job_id", F.col("updated_at").alias("_last_change"))
    closed, now = F.col("closed"), F.lit(closed_at).cast("timestamp_ntz")
    reason = F.concat(
        F.lit("Closed as its load broke off: still '"), F.col("status"),
        F.lit("', with no status change since "), F.col("_last_change").cast("string"),
    )
    marked = jobs.join(stuck, "job_id", "left").withColumn(
        "closed", F.coalesce(F.col("_last_change").isNotNull() & F.col("status").isin(ACTIVE), F.lit(False))
    )
    changed = {
        "error_message": F.when(closed, reason).otherwise(F.col("error_message")),
        "status": F.when(closed, F.lit("failed")).otherwise(F.col("status")),
        "finished_at": F.when(closed, now).otherwise(F.col("finished_at")),
        "updated_at": F.when(closed, now).otherwise(F.col("updated_at")),
    }
    counters = {name: F.col(name).cast("bigint") for name in ("rows_total", "rows_processed", "rows_failed")}
    return marked.withColumns(changed | counters).drop("_last_change")


def closing_events(closed: DataFrame, job_events: DataFrame, closed_at: dt.datetime) -> DataFrame:
    """One ``failed`` event per closed job, placed after the job's last event."""
    last = job_events.groupBy("job_id").agg(F.max("seq").alias("_last_seq"))
    return closed.join(last, "job_id").select(
        F.xxhash64("job_id", F.col("_last_seq") + 1).alias("event_id"),
        "job_id",
        (F.col("_last_seq") + 1).alias("seq"),
        F.lit("failed").alias("event"),
        "status",
        "rows_total",
        "rows_processed",
        "rows_failed",
        "error_message",
        F.lit(closed_at).cast("timestamp_ntz").alias("event_ts"),
    )


def with_backfilled_mode(jobs: DataFrame) -> DataFrame:
    """Job rows with ``execution_mode`` set to 'local' where it was never recorded."""
    if "execution_mode" not in jobs.columns:
        jobs = jobs.withColumn("execution_mode", F.lit(None).cast("string"))
    return jobs.withColumn("execution_mode", F.coalesce(F.col("execution_mode"), F.lit(DEFAULT_MODE)))


def jobs_backfill_mode(jobs: DataFrame) -> DataFrame:
    return with_backfilled_mode(jobs).select(
        "job_id", "execution_mode", "status", "rows_total", "rows_processed", "rows_failed"
    )


def failed_jobs_report(jobs: DataFrame) -> DataFrame:
    """Failed jobs with counters, error length and the last line of the error."""
    return jobs.where(F.col("status") == "failed").select(
        "job_id",
        "execution_mode",
        F.col("rows_total").cast("bigint").alias("rows_total"),
        F.col("rows_processed").cast("bigint").alias("rows_processed"),
        F.col("rows_failed").cast("bigint").alias("rows_failed"),
        F.coalesce(F.length("error_message"), F.lit(0)).cast("bigint").alias("error_length"),
        last_line(F.col("error_message")).alias("error_last_line"),
    )


def job_lineage(trips: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each trip with the status and mode of the job that inserted it; orphans flagged."""
    ledger = jobs.select(
        F.col("job_id").alias("ingestion_job_id"),
        F.col("status").alias("job_status"),
        "execution_mode",
        F.lit(True).alias("_known"),
    )
    return trips.join(ledger, "ingestion_job_id", "left").select(
        "trip_id",
        "ingestion_job_id",
        "job_status",
        "execution_mode",
        F.col("_known").isNull().alias("orphan"),
    )


def ledger_reconcile(jobs: DataFrame, trips: DataFrame) -> DataFrame:
    """Each job's recorded processed-row counter against the trips stored under it."""
    stored = trips.groupBy(F.col("ingestion_job_id").alias("job_id")).agg(F.count(F.lit(1)).alias("stored_rows"))
    return jobs.join(stored, "job_id", "left").select(
        "job_id",
        "status",
        F.col("rows_processed").cast("bigint").alias("recorded"),
        F.coalesce(F.col("stored_rows"), F.lit(0)).alias("stored_rows"),
        (F.col("rows_processed") == F.coalesce(F.col("stored_rows"), F.lit(0))).alias("matches"),
    )


def orphan_job_events(job_events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Jobs that publish events but have no ledger row, with event count and last status."""
    events = distinct_events(job_events).join(jobs.select("job_id"), "job_id", "left_anti")
    counts = events.groupBy("job_id").agg(F.count(F.lit(1)).alias("events"))
    status = snapshots(accepted_events(events)).select("job_id", F.col("status").alias("last_status"))
    return counts.join(status, "job_id")


# Width of the time buckets used to find each subscription's snapshot event.
SNAPSHOT_BUCKET_SECONDS = 60
_EPOCH = dt.datetime(1970, 1, 1)


def event_positions(accepted: DataFrame) -> DataFrame:
    """Add ``idx``: the 1-based position of each accepted event in its job's order.

    A chunked running count, so a job with very many events is not one task.
    """
    counted = running_totals(accepted.withColumn("_one", F.lit(1)), ["job_id"], "seq", ["_one"], tiebreak=["event_id"])
    return counted.withColumnRenamed("_one_running", "idx").drop("_one")


def snapshot_positions(watches: DataFrame, indexed: DataFrame, bucket_seconds: int = SNAPSHOT_BUCKET_SECONDS) -> DataFrame:
    """Per subscription, the position of the last accepted event published at or before it.

    An as-of lookup without a window over a job's events: events are first
    summarised per job and time bucket (the highest position in the bucket);
    a running maximum over those summaries, merged in time order with the
    subscriptions, gives the best position in earlier buckets, and events of
    the subscription's own bucket are compared one by one.
    """
    def bucket(ts: Column) -> Column:
        micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts)
        return F.floor(micros / F.lit(bucket_seconds * 1_000_000))

    events = indexed.select("job_id", "event_ts", "idx", bucket(F.col("event_ts")).alias("bucket"))
    subs = watches.select("watch_id", "job_id", "watched_at", bucket(F.col("watched_at")).alias("bucket"))
    per_bucket = events.groupBy("job_id", "bucket").agg(F.max("idx").alias("bucket_max"))
    # A subscription sorts before the summary of its own bucket, so the running
    # maximum it sees covers strictly earlier buckets only.
    marks = subs.select(
        "job_id", "bucket", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("bucket_max"), "watch_id"
    ).unionByName(
        per_bucket.select(
            "job_id", "bucket", F.lit(1).alias("kind"), "bucket_max", F.lit(None).cast("bigint").alias("watch_id")
        )
    )
    before = Window.partitionBy("job_id").orderBy("bucket", "kind").rowsBetween(Window.unboundedPreceding, 0)
    earlier = (
        marks.withColumn("best", F.max("bucket_max").over(before))
        .where(F.col("kind") == 0)
        .select("watch_id", F.col("best").alias("earlier_max"))
    )
    same_bucket = (
        subs.join(events, ["job_id", "bucket"])
        .where(F.col("event_ts") <= F.col("watched_at"))
        .groupBy("watch_id")
        .agg(F.max("idx").alias("bucket_best"))
    )
    return (
        subs.join(earlier, "watch_id", "left")
        .join(same_bucket, "watch_id", "left")
        .select("watch_id", "job_id", F.greatest("earlier_max", "bucket_best").alias("snap_idx"))
        .where(F.col("snap_idx").isNotNull())
    )


def job_event_stream(watches: DataFrame, job_events: DataFrame) -> DataFrame:
    """Per subscription: a snapshot event, then the job's later accepted events through
    the first terminal one.

    The snapshot is the last accepted event (by order) published at or before
    the subscription time.  Events between the snapshot and the subscription
    are delivered after it, so none is lost.
    """
    indexed = event_positions(accepted_events(job_events))
    snap = snapshot_positions(watches, indexed)
    joined = snap.join(indexed, "job_id").where(F.col("idx") >= F.col("snap_idx"))
    position = (F.col("idx") - F.col("snap_idx")).cast("bigint")
    return joined.select(
        "watch_id",
        position.alias("position"),
        "job_id",
        F.when(position == 0, F.lit("snapshot")).otherwise(F.col("event")).alias("event"),
        "status",
        "rows_total",
        "rows_processed",
        "rows_failed",
        "error_message",
    )
