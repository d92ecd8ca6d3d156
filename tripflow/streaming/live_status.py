"""Follow jobs live: the messages a subscriber receives while a load runs.

The event log is read as a stream.  For each job the stream keeps the last event it passed
on, how many messages that made, and whether the job has ended.  The first event gives the
subscriber a snapshot of the job, later ones follow in their order, and nothing follows the
first terminal event.  That state is in the stream's checkpoint and messages are written
exactly once, so a restart neither loses nor repeats one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tripflow.schemas import JOB_EVENTS

TERMINAL = ("completed", "failed")
COUNTERS = ["rows_total", "rows_processed", "rows_failed"]
MESSAGES = (
    "job_id string, position bigint, event string, status string, rows_total bigint, rows_processed bigint, "
    "rows_failed bigint, error_message string, received_at timestamp_ntz"
)


def pass_on(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The new messages of one job.  A micro-batch holds few events of a job: one for every 500 of its records."""
    last_seq, sent, ended = state.get if state.exists else (0, 0, False)
    events = pd.concat(frames).drop_duplicates("seq").sort_values("seq")
    events = events[events["seq"] > last_seq]
    over = events["status"].isin(TERMINAL).cumsum()
    events = events[(over - events["status"].isin(TERMINAL)) == 0]
    if ended or events.empty:
        return
    made = events[["event", "status", *COUNTERS, "error_message"]].reset_index(drop=True)
    made.insert(0, "job_id", key[0])
    made.insert(1, "position", range(sent, sent + len(made)))
    made.loc[made["position"] == 0, "event"] = "snapshot"
    made["received_at"] = dt.datetime.now()
    state.update((int(events["seq"].iloc[-1]), sent + len(made), bool(over.iloc[-1] > 0)))
    yield made


def follow_jobs(spark: SparkSession, events_path: str, inbox: str) -> StreamingQuery:
    """Write what subscribers of all jobs in the event log receive to the folder ``inbox``, as it comes."""
    # The log's folder must exist for a stream to read it
    spark.createDataFrame([], JOB_EVENTS).write.mode("append").parquet(events_path)
    events = spark.readStream.schema(JOB_EVENTS).parquet(events_path)
    messages = events.groupBy("job_id").applyInPandasWithState(
        pass_on, MESSAGES, "last_seq bigint, sent bigint, ended boolean", "append", GroupStateTimeout.NoTimeout
    )
    return messages.writeStream.option("checkpointLocation", f"{inbox}-checkpoint").format("parquet").start(inbox)


def received_messages(spark: SparkSession, inbox: str) -> DataFrame:
    return spark.read.schema(MESSAGES).parquet(inbox)
