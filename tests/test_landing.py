"""Loads of actual CSV files, and the clean-up jobs, on small rows made for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from tripflow.operators.analytics import cell_traffic
from tripflow.operators.dedupe import renormalised
from tripflow.operators.ledger import close_stuck_jobs, closing_events, stuck_jobs
from tripflow.plans import load
from tripflow.plans.store import read_events, start_trips
from tripflow.schemas import INGESTION_JOBS, JOB_EVENTS, LANDED_FILES, LANDED_TRIPS, STORED_TRIPS
from tripflow.session import new_run_dir

NAMES = "region,origin_coord,destination_coord,datetime,datasource"
TURNED = "datasource,datetime,region,destination_coord,origin_coord"
POINTS = "POINT (1.5 2.0),POINT (1.6 2.0)"
AT = dt.datetime(2025, 5, 1)

# Made-up uploads: a byte-order mark, CRLF ends, blank lines, quoted line breaks, short and long
# records, another order of names, a repeated upload, a wrong header and an empty file.
FILES = {
    1: f'﻿{NAMES}\r\nNorth,{POINTS},2025-05-01 10:00:00,a\r\n\r\n"Old\nTown, ""East""",{POINTS},2025-05-01 11:00:00,a\r\nNorth\r\n',
    2: f"{TURNED}\na,2025-05-01 10:00:00,North,POINT (1.60 2.0),POINT (1.5 2.00)\nb,2025-05-09 10:00:00,North,POINT (1.6 2),POINT (1.5 2),extra",
    3: f"{TURNED}\na,2025-05-01 10:00:00,North,POINT (1.60 2.0),POINT (1.5 2.00)\nb,2025-05-09 10:00:00,North,POINT (1.6 2),POINT (1.5 2),extra",
    4: f"Region,{NAMES}\nx,North,{POINTS},2025-05-01 10:00:00,c\n",
    5: "",
}
FOLDERS = {1: NAMES, 2: TURNED, 3: TURNED, 4: "other", 5: "other"}


def manifest(spark, ids):
    rows = [(i, f"job-{i}", f"/in/{i}.csv", f"{i}.csv", None, "local", None, 0, AT + dt.timedelta(hours=i)) for i in ids]
    return spark.createDataFrame(rows, LANDED_FILES)


def test_a_load_that_breaks_off_fails_its_jobs(spark, monkeypatch):
    def broken(*_):
        raise ValueError("x" * 5000 + "disk full")

    monkeypatch.setattr(load, "job_counters", broken)
    run = new_run_dir(spark, "test-broken")
    paths = load.LoadPaths(f"{run}/trips", f"{run}/events", f"{run}/rejected", f"{run}/staged")
    start_trips(spark, paths.trips)
    files = manifest(spark, [1]).withColumn("header_line", F.lit(NAMES))
    with pytest.raises(ValueError):
        load.run_load(spark, files, spark.createDataFrame([], LANDED_TRIPS), paths)
    events = read_events(spark, paths.events).orderBy("seq").collect()
    assert [e.event for e in events] == ["queued", "processing", "failed"]
    assert len(events[-1].error_message) == 4000 and events[-1].error_message.endswith("disk full")


def test_stuck_jobs_are_closed_once(spark):
    def job(name, status):
        return (name, "s", "f.csv", "/f", "local", "h", status, 5, 4, 1, AT, None, None, AT, AT)

    def event(at, name, status, hours):
        return (at, name, at, status, status, 5, 4, 1, None, AT + dt.timedelta(hours=hours))

    jobs = spark.createDataFrame(
        [job("stuck", "processing"), job("busy", "processing"), job("silent", "queued"), job("done", "completed")], INGESTION_JOBS)
    events = spark.createDataFrame(
        [event(1, "stuck", "queued", 0), event(2, "stuck", "processing", 1), event(3, "busy", "processing", 9),
         event(4, "done", "processing", 0), event(5, "unlisted", "processing", 0)], JOB_EVENTS)
    now = AT + dt.timedelta(hours=10)
    ledger = close_stuck_jobs(jobs, events, now)
    got = {r.job_id: r for r in ledger.collect()}
    assert {k: (r.status, r.closed) for k, r in got.items()} == {
        "stuck": ("failed", True), "busy": ("processing", False), "silent": ("queued", False), "done": ("completed", False)}
    assert got["stuck"].finished_at == now and got["stuck"].error_message and got["stuck"].rows_processed == 4
    added = closing_events(ledger.where("closed"), events, now)
    assert [(r.job_id, r.seq, r.event) for r in added.collect()] == [("stuck", 3, "failed")]
    after = events.unionByName(added)
    assert "stuck" not in {r.job_id for r in stuck_jobs(after).collect()}
    assert close_stuck_jobs(ledger.drop("closed"), after, now).where("closed and job_id = 'stuck'").count() == 0


def test_trips_in_several_spellings_become_one(spark):
    def trip(at, origin, created):
        return (at, " North ", origin, "POINT (1.6 2.0)", AT, "a", f"job-{at}", AT + dt.timedelta(days=created))

    rows = [trip(1, "POINT (1.50 2)", 3), trip(2, "POINT (1.5 2.0)", 1), trip(3, "POINT (1.500 2.0)", 1), trip(4, "nowhere", 0)]
    once = renormalised(spark.createDataFrame(rows, STORED_TRIPS))
    got = once.orderBy("trip_id").collect()
    assert [(r.trip_id, r.region, r.origin_wkt) for r in got] == [(2, "North", "POINT (1.5 2.0)"), (4, "North", "nowhere")]
    again = renormalised(once.select(*STORED_TRIPS.fieldNames()))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got))


def test_cell_traffic_counts_both_ends(spark):
    week = dt.date(2025, 4, 28)
    trips = spark.createDataFrame(
        [("a", "b", week), ("a", "a", week), ("b", None, week)], "origin_geohash string, destination_geohash string, week_start date")
    assert sorted(map(tuple, cell_traffic(trips).collect())) == [("a", week, 2, 1), ("b", week, 1, 1)]
