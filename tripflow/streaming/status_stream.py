"""Job status kept current while status events stream in.

Each micro-batch appends its not-yet-seen events (by ``event_id``) to an
event log, then recomputes the snapshot of only the jobs the batch touched
from their full history in the log.  Recomputing rather than patching makes
every batch idempotent and handles any arrival order: an event arriving
before an earlier-``seq`` event of its job is placed by ``seq``, and a
terminal event arriving late still ends the job's history where it belongs.

The snapshot and the daily dashboard are written as one version per batch;
a small commit log names the latest complete version.  Restarting replays at
most the last batch, which rewrites the same version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.ledger import accepted_events, distinct_events, snapshots
from tripflow.schemas import JOB_EVENTS

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_total", T.LongType()),
        T.StructField("rows_processed", T.LongType()),
        T.StructField("rows_failed", T.LongType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("last_seq", T.LongType()),
    ]
)
COMMITS_SCHEMA = T.StructType([T.StructField("version", T.LongType())])


@dataclass
class StatusTables:
    """Folders of the status stream's state: event log, snapshot and dashboard versions, commits."""

    root: str

    @property
    def events(self) -> str:
        return f"{self.root}/event_log"

    @property
    def commits(self) -> str:
        return f"{self.root}/commits"

    def snapshot(self, version: int) -> str:
        return f"{self.root}/snapshots/version={version:09d}"

    def dashboard(self, version: int) -> str:
        return f"{self.root}/dashboard/version={version:09d}"


def daily_throughput(snapshot: DataFrame) -> DataFrame:
    """Finished jobs and rows per day of their accepted terminal event."""
    finished = snapshot.where(F.col("finished_at").isNotNull())
    return finished.groupBy(F.to_date("finished_at").alias("day")).agg(
        F.count_if(F.col("status") == "completed").alias("completed_jobs"),
        F.count_if(F.col("status") == "failed").alias("failed_jobs"),
        F.sum("rows_processed").alias("rows_processed"),
        F.sum("rows_failed").alias("rows_failed"),
    )


def _latest_version(spark: SparkSession, tables: StatusTables, before: int | None = None) -> int | None:
    try:
        commits = spark.read.schema(COMMITS_SCHEMA).parquet(tables.commits)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if before is not None:
        commits = commits.where(F.col("version") < before)
    row = commits.agg(F.max("version")).first()
    return None if row is None else row[0]


def _read_or_empty(spark: SparkSession, path: str | None, schema: T.StructType) -> DataFrame:
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def apply_status_batch(spark: SparkSession, batch: DataFrame, tables: StatusTables, batch_id: int) -> None:
    """Fold one micro-batch of events into the status tables (idempotent per batch id)."""
    previous = _latest_version(spark, tables, before=batch_id)
    has_log = previous is not None
    incoming = distinct_events(batch.select(*JOB_EVENTS.fieldNames()))
    if has_log:
        log = spark.read.schema(JOB_EVENTS).parquet(tables.events)
        incoming = incoming.join(log.select("event_id"), "event_id", "left_anti")
    incoming.write.mode("append").parquet(tables.events)

    log = spark.read.schema(JOB_EVENTS).parquet(tables.events)
    touched = batch.select("job_id").distinct()
    fresh = snapshots(accepted_events(log.join(touched, "job_id", "left_semi")))
    old = _read_or_empty(spark, tables.snapshot(previous) if has_log else None, SNAPSHOT_SCHEMA)
    current = old.join(touched, "job_id", "left_anti").unionByName(fresh)
    current.write.mode("overwrite").parquet(tables.snapshot(batch_id))
    written = spark.read.schema(SNAPSHOT_SCHEMA).parquet(tables.snapshot(batch_id))
    daily_throughput(written).write.mode("overwrite").parquet(tables.dashboard(batch_id))
    spark.createDataFrame([(batch_id,)], COMMITS_SCHEMA).write.mode("append").parquet(tables.commits)


def start_status_stream(
    spark: SparkSession, events: DataFrame, tables: StatusTables, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start folding a stream of job events into snapshots and the daily dashboard."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            apply_status_batch(spark, batch, tables, batch_id)
        finally:
            batch.unpersist()

    writer = events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_snapshot(spark: SparkSession, tables: StatusTables) -> DataFrame:
    """The latest complete snapshot (empty before the first batch)."""
    version = _latest_version(spark, tables)
    return _read_or_empty(spark, None if version is None else tables.snapshot(version), SNAPSHOT_SCHEMA)


def current_dashboard(spark: SparkSession, tables: StatusTables) -> DataFrame:
    """The latest complete daily dashboard."""
    version = _latest_version(spark, tables)
    if version is None:
        return daily_throughput(spark.createDataFrame([], SNAPSHOT_SCHEMA))
    return spark.read.parquet(tables.dashboard(version))
