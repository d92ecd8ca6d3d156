"""Subscribers receive each job's messages while its load runs, across restarts too."""

from __future__ import annotations

import datetime as dt

from tripflow.plans.store import append_events
from tripflow.schemas import JOB_EVENTS
from tripflow.session import new_run_dir
from tripflow.streaming.live_status import follow_jobs, received_messages

AT = dt.datetime(2025, 5, 1)


def event(job, seq, name, rows=0, error=None):
    status = "processing" if name == "progress" else name
    return (hash((job, seq)), job, seq, name, status, rows, rows, 0, error, AT)


def test_messages_arrive_live_and_once(spark):
    run = new_run_dir(spark, "test-live")
    log, inbox = f"{run}/events", f"{run}/inbox"

    def publish(*events):
        append_events(spark.createDataFrame(list(events), JOB_EVENTS), log)
        live.processAllAvailable()
        return received_messages(spark, inbox).count()

    live = follow_jobs(spark, log, inbox)
    assert publish(event("a", 2, "processing"), event("a", 1, "queued"), event("b", 1, "queued")) == 3
    assert publish(event("a", 3, "progress", 500), event("a", 2, "processing")) == 4  # one is delivered again
    live.stop()
    live = follow_jobs(spark, log, inbox)
    assert publish(event("a", 4, "completed", 700), event("a", 5, "failed"), event("b", 2, "failed", error="bad header")) == 6
    assert publish(event("a", 6, "failed"), event("a", 3, "progress", 500)) == 6  # nothing follows the end
    live.stop()

    got = received_messages(spark, inbox).orderBy("job_id", "position").collect()
    assert [(r.job_id, r.position, r.event, r.status, r.rows_total, r.error_message) for r in got] == [
        ("a", 0, "snapshot", "queued", 0, None), ("a", 1, "processing", "processing", 0, None),
        ("a", 2, "progress", "processing", 500, None), ("a", 3, "completed", "completed", 700, None),
        ("b", 0, "snapshot", "queued", 0, None), ("b", 1, "failed", "failed", 0, "bad header"),
    ]
    times = [r.received_at for r in got if r.job_id == "a"]
    assert times == sorted(times) and times[1] < times[2] < times[3]
