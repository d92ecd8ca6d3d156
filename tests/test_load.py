"""The load and the jobs that write, checked against brute-force versions."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tripflow import queries
from tripflow.plans.load import LoadPaths, derived_job_id, new_trips_table, run_load
from tripflow.plans.store import compact_trips, import_stored_trips, read_trips, trip_commits, write_part
from tripflow.session import new_run_dir
from tripflow.sources.tables import Tables
from tripflow.schemas import TABLE_SCHEMAS


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.sql(sql).df()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def loaded(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    t = Tables(spark, folder)
    run = new_run_dir(spark, "test-load")
    paths = LoadPaths(f"{run}/trips", f"{run}/events", f"{run}/rejected", f"{run}/staged")
    import_stored_trips(t.stored_trips, paths.trips)
    result = run_load(spark, t.landed_files, t.landed_trips, paths)
    return folder, t, run, paths, result


def test_second_load_appends_nothing(spark, loaded):
    _, t, run, paths, first = loaded
    before = read_trips(spark, paths.trips).count()
    again = t.landed_files.withColumn("job_id", derived_job_id(F.col("job_id"), "again"))
    second_paths = LoadPaths(paths.trips, paths.events, f"{run}/rejected_2", f"{run}/staged_2")
    second = run_load(spark, again, t.landed_trips, second_paths)
    assert second.appended.count() == 0
    assert read_trips(spark, paths.trips).count() == before
    assert second.counters.where("rows_processed <> 0").count() == 0
    table = read_trips(spark, paths.trips)
    assert table.select("row_hash").distinct().count() == table.count()


def test_the_same_files_and_jobs_again_append_nothing(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    t, paths = Tables(spark, folder), new_trips_table(spark, folder, "test-repeat")
    first = run_load(spark, t.landed_files, t.landed_trips, paths)
    second = run_load(spark, t.landed_files, t.landed_trips, replace(paths, staged=f"{paths.staged}-2", rejected=f"{paths.rejected}-2"))
    assert first.appended.count() > 0 == second.appended.count()
    assert second.counters.where("rows_processed <> 0").count() == 0


def test_trips_table_lasts_between_loads(spark, data_dir):
    """Each load adds one part; queries see it from its commit on, and earlier versions stay readable."""
    folder = f"{data_dir}/sf0.001"
    t, paths = Tables(spark, folder), new_trips_table(spark, folder, "test-lasting")
    counts, stored = [read_trips(spark, paths.trips).count()], t.stored_trips.count()
    for file in sorted(row.file_id for row in t.landed_files.select("file_id").collect()):
        own = replace(paths, staged=f"{paths.staged}-{file}")
        result = run_load(spark, t.landed_files.where(F.col("file_id") == file), t.landed_trips.where(F.col("file_id") == file), own)
        counts.append(read_trips(spark, paths.trips).count())
        assert counts[-1] == counts[-2] + result.appended.count()
    assert counts[0] == stored < counts[-1]
    # No stored trip was written again: the parts hold the new trips only
    assert spark.read.parquet(f"{paths.trips}/parts").count() == counts[-1] - stored
    assert [read_trips(spark, paths.trips, version).count() for version in range(len(counts))] == counts

    write_part(read_trips(spark, paths.trips), paths.trips)  # a load that broke off before its commit
    assert read_trips(spark, paths.trips).count() == counts[-1]
    before = sorted(map(tuple, read_trips(spark, paths.trips).collect()))
    compact_trips(spark, paths.trips)
    assert sorted(map(tuple, read_trips(spark, paths.trips).collect())) == before
    assert len(trip_commits(spark, paths.trips)) == 1 and read_trips(spark, paths.trips, 1).count() == counts[1]


def test_events_follow_the_job_lifecycle(loaded):
    _, _, _, _, result = loaded
    events = result.events.toPandas().sort_values(["job_id", "seq"])
    counters = result.counters.toPandas().set_index("job_id")
    progress = result.progress.toPandas()
    for job_id, ev in events.groupby("job_id"):
        kinds = list(ev.event)
        steps = len(progress[progress.job_id == job_id])
        assert list(ev.seq) == list(range(1, len(ev) + 1))
        assert kinds[:2] == ["queued", "processing"] and kinds[2:-1] == ["progress"] * steps
        last = ev.iloc[-1]
        assert last.event == counters.loc[job_id, "status"]
        assert (last.rows_total, last.rows_processed, last.rows_failed) == tuple(
            counters.loc[job_id, ["rows_total", "rows_processed", "rows_failed"]])


def test_upload_of_one_file(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = queries.ingest_upload(spark, folder).toPandas()
    files = queries.file_manifest(spark, folder).toPandas()
    audit = queries.csv_header_audit(spark, folder).toPandas()
    jobs = queries.job_register(spark, folder).toPandas()
    ok = files.merge(audit[audit.header_ok], on="file_id").merge(jobs[["file_id"]], on="file_id")
    first = ok.sort_values(["landed_at", "file_id"]).iloc[0]
    prints = queries.row_fingerprint(spark, folder).toPandas()
    stored = duck(folder, "SELECT sha256(region || '|' || origin_wkt || '|' || destination_wkt || '|' || "
                          "strftime(trip_ts, '%Y-%m-%d %H:%M:%S') || '|' || datasource) AS h FROM stored_trips")
    want = set(prints[prints.file_id == first.file_id].row_hash) - set(stored.h)
    assert set(got.row_hash) == want and len(got) == len(want)
    assert set(got.ingestion_job_id) <= {first.job_id}


def test_planned_reports_equal_what_the_load_records(spark, loaded):
    folder, _, _, _, result = loaded
    events = ["job_id", "seq", "event", "status", "rows_total", "rows_processed", "rows_failed", "error_message"]
    assert sorted(map(tuple, queries.load_job_events(spark, folder).collect()), key=repr) == sorted(
        map(tuple, result.events.select(*events).collect()), key=repr)
    assert sorted(map(tuple, queries.job_progress(spark, folder).collect())) == sorted(map(tuple, result.progress.collect()))
    counters = ["job_id", "status", "rows_total", "rows_processed", "rows_failed", "error_message"]
    assert sorted(map(tuple, queries.ingest_counters(spark, folder).collect()), key=repr) == sorted(
        map(tuple, result.counters.select(*counters).collect()), key=repr)
