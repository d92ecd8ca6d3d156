"""Physical plans: pruning reaches the scans, no Python runs on the record path,
and results do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from tripflow import queries
from tripflow.operators.dedupe import dedupe_batch, loadable_records
from tripflow.plans.load import batch_weeks, file_jobs, first_owners, trip_rows, unseen_owners
from tripflow.plans.store import import_stored_trips, read_trips
from tripflow.schemas import LANDED_FILES, LANDED_TRIPS, STORED_TRIPS, TRIPS
from tripflow.session import new_run_dir
from tripflow.sources.tables import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_region_filter_reaches_the_scan(spark, data_dir):
    plan = plan_text(queries.weekly_average_region(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(region), EqualTo(region,Vellmora)]" in plan


def test_record_path_has_no_python(spark, data_dir):
    for name in ("validate_rows", "row_fingerprint", "dedupe_batch", "new_trips_only", "trip_groups_daily"):
        plan = plan_text(getattr(queries, name)(spark, f"{data_dir}/sf0.01"))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_known_fingerprints_are_read_for_touched_weeks_only(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    path = f"{new_run_dir(spark, 'plan-test')}/trips"
    import_stored_trips(t.stored_trips, path)
    fresh = unseen_owners(first_owners(loadable_records(t.landed_files, t.landed_trips)), read_trips(spark, path))
    assert "dynamicpruning" in plan_text(fresh)


def test_results_ignore_the_session_time_zone(spark, data_dir):
    folder = f"{data_dir}/odd"
    names = ["calendar_columns", "time_buckets", "parse_trip_time", "job_event_payloads", "ingest_metrics",
             "row_fingerprint", "weekly_trip_counts"]
    results = {}
    for zone in ("UTC", "America/New_York", "Europe/Prague"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        results[zone] = {n: sorted(map(repr, getattr(queries, n)(spark, folder).collect())) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results["UTC"] == results["America/New_York"] == results["Europe/Prague"]


NOON = dt.datetime(2025, 4, 7, 12)


def one_stored_trip(spark):
    return spark.createDataFrame([(1, "North", "POINT (1.0 2.0)", "POINT (1.1 2.0)", NOON, "cabs", "job", NOON)], STORED_TRIPS)


def exchanges(df, *columns: str) -> int:
    """How often rows are moved by a key that holds all these columns."""
    keys = [line.split("hashpartitioning(")[1] for line in plan_text(df).splitlines() if "hashpartitioning(" in line]
    return sum(all(f"{column}#" in key for column in columns) for key in keys)


def test_owners_are_not_moved_again_to_leave_out_stored_trips(spark):
    record = ("ab", True, NOON, 1, 2, "job", "North", "cabs", 1.0, 2.0, 1.1, 2.0, NOON)
    hashed = spark.createDataFrame([record], """row_hash string, valid boolean, landed_at timestamp_ntz, file_id long,
        line_no long, job_id string, clean_region string, clean_datasource string, origin_lon double, origin_lat double,
        destination_lon double, destination_lat double, trip_ts timestamp_ntz""")
    stored = spark.createDataFrame([tuple([None] * len(TRIPS))], TRIPS)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fresh = unseen_owners(first_owners(hashed), stored, batch_weeks(hashed))
        assert exchanges(fresh, "row_hash") == 2  # the records and the stored fingerprints
        assert fresh.count() == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_new_trips_are_gathered_by_week_without_fingerprint_and_job(spark):
    header, at = "region,origin_coord,destination_coord,datetime,datasource", dt.datetime(2025, 5, 1)
    files = spark.createDataFrame([(i, f"job-{i}", "/in", f"{i}.csv", "a", "local", header, 0, at) for i in (1, 2)], LANDED_FILES)
    sent = [(i, line, "North", "POINT (1.5 2.0)", "POINT (1 2)", f"2025-05-0{line} 10:00:00", "a") for i, line in ((1, 2), (2, 2), (2, 3))]
    records = loadable_records(files, spark.createDataFrame(sent, LANDED_TRIPS))
    rows = trip_rows(first_owners(records), file_jobs(files), at)
    node = rows._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "RebalancePartitions":
        node = node.children().head()
    moved = node.output().mkString(" ")
    assert "trip_ts" in moved and "row_hash" not in moved and "job_id" not in moved
    want = {(r.row_hash, r.file_id, r.line_no, r.job_id) for r in dedupe_batch(records).collect()}
    assert len(want) == 2 and {(r.row_hash, r.file_id, r.line_no, r.ingestion_job_id) for r in rows.collect()} == want
