"""Reports without reference SQL, checked against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import json
import unicodedata

import pandas as pd

from tripflow import queries
from tripflow.operators import ledger as L
from tripflow.operators.dedupe import dedupe_batch
from tripflow.operators.records import parse_records, with_fingerprint
from tripflow.schemas import JOB_EVENTS, STATUS_WATCHES
from tripflow.sources.tables import Tables

T0 = dt.datetime(2025, 5, 1, 12, 0, 0)


def ev(event_id, job, seq, event, status, minutes, total=0, done=0, failed=0, error=None):
    return (event_id, job, seq, event, status, total, done, failed, error, T0 + dt.timedelta(minutes=minutes))


# Made-up status events for three jobs: "a" completes, then a late 'failed' arrives;
# "b" has clocks running behind and a repeated delivery; "c" never finishes.
EVENTS = [
    ev(1, "a", 1, "queued", "queued", 0),
    ev(2, "a", 2, "processing", "processing", 1),
    ev(3, "a", 3, "completed", "completed", 2, 10, 9, 1),
    ev(4, "a", 4, "failed", "failed", 3, 10, 9, 1, "late"),
    ev(5, "b", 1, "queued", "queued", 5),
    ev(6, "b", 2, "processing", "processing", 4),
    ev(7, "b", 3, "progress", "processing", 6, 500, 400, 3),
    ev(7, "b", 3, "progress", "processing", 6, 500, 400, 3),
    ev(8, "b", 4, "failed", "failed", 7, 700, 400, 5, "boom\nlast line\n"),
    ev(9, "c", 1, "queued", "queued", 0),
]


def events_df(spark):
    return spark.createDataFrame(EVENTS, JOB_EVENTS)


def test_snapshot_ignores_late_and_repeated_events(spark):
    snap = {r.job_id: r for r in L.job_snapshot(events_df(spark)).collect()}
    assert snap["a"].status == "completed" and snap["a"].last_seq == 3 and snap["a"].finished_at == T0 + dt.timedelta(minutes=2)
    assert snap["b"].status == "failed" and snap["b"].started_at == T0 + dt.timedelta(minutes=4)
    assert snap["b"].error_message == "boom\nlast line\n"
    assert snap["c"].status == "queued" and snap["c"].finished_at is None
    kept = {r.event_id for r in L.job_transitions(events_df(spark)).collect()}
    assert kept == {1, 2, 3, 5, 6, 7, 8, 9}


def test_event_stream_per_subscription(spark):
    # Made-up subscriptions: before any event, during job a, after job b ended, unknown job.
    watches = spark.createDataFrame(
        [(1, "a", T0 - dt.timedelta(minutes=1)), (2, "a", T0 + dt.timedelta(minutes=1, seconds=30)),
         (3, "b", T0 + dt.timedelta(minutes=30)), (4, "zzz", T0)], STATUS_WATCHES)
    rows = L.job_event_stream(watches, events_df(spark)).orderBy("watch_id", "position").collect()
    got = [(r.watch_id, r.position, r.event, r.status) for r in rows]
    assert got == [(2, 0, "snapshot", "processing"), (2, 1, "completed", "completed"), (3, 0, "snapshot", "failed")]


def test_payloads_are_eight_field_json(spark):
    rows = {r.event_id: json.loads(r.payload) for r in L.job_event_payloads(events_df(spark)).collect()}
    assert len(rows) == 9
    assert rows[4] == {"event": "failed", "job_id": "a", "status": "failed", "rows_total": 10, "rows_processed": 9,
                       "rows_failed": 1, "error_message": "late", "timestamp": "2025-05-01T12:03:00+00:00"}
    assert rows[1]["error_message"] is None and "error_message" in rows[1]
    micro = spark.createDataFrame([ev(1, "x", 1, "queued", "queued", 0)], JOB_EVENTS).withColumn(
        "event_ts", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(dt.datetime(2025, 1, 2, 3, 4, 5, 120000)))
    payload = json.loads(L.job_event_payloads(micro).collect()[0].payload)
    assert payload["timestamp"] == "2025-01-02T03:04:05.120000+00:00"


def test_metrics_and_stuck_jobs(spark):
    metrics = {r.job_id: r for r in L.ingest_metrics(L.job_snapshot(events_df(spark))).collect()}
    assert metrics["a"].duration_seconds == 60.0 and metrics["a"].rows_per_minute == 10.0
    assert metrics["b"].failed_share == 5 / 700
    stuck = [r.job_id for r in L.stuck_jobs(events_df(spark), idle_after_seconds=60).collect()]
    assert stuck == ["c"]


def test_region_name_variants_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {(r.spelling, r.region_key, r.records) for r in queries.region_name_variants(spark, folder).collect()}
    t = Tables(spark, folder)
    from tripflow.operators.dedupe import loadable_records
    valid = loadable_records(t.landed_files, t.landed_trips).where("valid").select("clean_region").toPandas()
    counts = valid.clean_region.value_counts()
    keys = {s: unicodedata.normalize("NFC", s).casefold() for s in counts.index}
    by_key = pd.Series(keys).groupby(lambda s: keys[s]).size()
    want = {(s, keys[s], int(counts[s])) for s in counts.index if by_key[keys[s]] > 1}
    assert got == want


def test_repeated_uploads_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    t = Tables(spark, folder)
    files = t.landed_files.toPandas().sort_values(["landed_at", "file_id"])
    recs = t.landed_trips.toPandas()
    content = {}
    for fid, part in recs.groupby("file_id"):
        content[fid] = tuple(sorted(map(tuple, part.drop(columns="file_id").astype(object).where(part.notna(), None)
                                        .drop(columns=[]).values.tolist()), key=repr))
    seen, want = {}, set()
    for f in files.itertuples():
        key = (f.header_line, content.get(f.file_id, ()))
        if key in seen:
            want.add((f.file_id, seen[key]))
        else:
            seen[key] = f.file_id
    got = {(r.file_id, r.first_file_id) for r in queries.repeated_uploads(spark, folder).collect()}
    assert got == want


def test_backfill_reads_both_schema_versions(spark, tmp_path):
    old = spark.createDataFrame([("j1", "completed", 1, 1, 0)], "job_id string, status string, rows_total int, rows_processed int, rows_failed int")
    new = spark.createDataFrame([("j2", "failed", 2, 0, 2, "spark")],
                                "job_id string, status string, rows_total int, rows_processed int, rows_failed int, execution_mode string")
    old.write.parquet(str(tmp_path / "ingestion_jobs.parquet" / "v1"))
    new.write.parquet(str(tmp_path / "ingestion_jobs.parquet" / "v2"))
    got = {r.job_id: r.execution_mode for r in queries.jobs_backfill_mode(spark, str(tmp_path)).collect()}
    assert got == {"j1": "local", "j2": "spark"}


def test_owners_do_not_depend_on_partitioning(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    from tripflow.sources.landed import loadable_files
    records = t.landed_trips.join(loadable_files(t.landed_files), "file_id")
    results = []
    for parts in (1, 7):
        shuffled = records.repartition(parts)
        results.append(sorted(map(tuple, dedupe_batch(with_fingerprint(parse_records(shuffled))).collect())))
    assert results[0] == results[1]


def brute_force_stream(events, watches):
    distinct = {e[0]: e for e in events}.values()
    by_job = {}
    for e in distinct:
        by_job.setdefault(e[1], []).append(e)
    accepted = {}
    for job, evs in by_job.items():
        evs = sorted(evs, key=lambda e: (e[2], e[0]))
        kept = []
        for e in evs:
            kept.append(e)
            if e[3] in ("completed", "failed"):
                break
        accepted[job] = kept
    out = []
    for watch_id, job, at in watches:
        evs = accepted.get(job, [])
        seen = [i for i, e in enumerate(evs) if e[9] <= at]
        if not seen:
            continue
        snap = max(seen)
        for pos, e in enumerate(evs[snap:]):
            out.append((watch_id, pos, job, "snapshot" if pos == 0 else e[3], e[4], e[5], e[6], e[7], e[8]))
    return sorted(out, key=repr)


def test_event_stream_matches_brute_force_on_dense_random_events(spark):
    import random

    rng = random.Random(11)
    # Made-up events: three jobs, clocks jumping back and forth within a few minutes.
    events, watches, eid = [], [], 0
    for job in ("j1", "j2", "j3"):
        for seq in range(1, 40):
            eid += 1
            kind = rng.choice(["progress"] * 8 + ["processing", "completed", "failed"])
            ts = T0 + dt.timedelta(seconds=rng.randint(0, 300))
            events.append(ev(eid, job, seq if rng.random() > 0.1 else seq - 1, kind, kind, 0, seq, seq, 0)[:9] + (ts,))
            if rng.random() < 0.2:
                events.append(events[-1])
    for wid in range(60):
        watches.append((wid, rng.choice(["j1", "j2", "j3", "nope"]), T0 + dt.timedelta(seconds=rng.randint(-30, 330))))
    watches.append((100, "j1", events[0][9]))
    got = L.job_event_stream(spark.createDataFrame(watches, STATUS_WATCHES), spark.createDataFrame(events, JOB_EVENTS))
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force_stream(events, watches)


def test_stored_point_texts_may_hold_exponents(spark):
    from tripflow.operators.enrich import geohash_cells
    from tripflow.operators.quality import stored_text_duplicates
    from tripflow.schemas import STORED_TRIPS

    # Made-up stored rows: one trip stored twice, once with an exponent in its point text.
    rows = [
        (1, "R", "POINT (5e-05 1.0)", "POINT (2.0 3.0)", T0, "d", "j", T0),
        (2, "R", "POINT (0.00005 1.0)", "POINT (2.0 3.0)", T0, "d", "j", T0),
        (3, "R", "POINT (1.5E+01 1.0)", "POINT (2.0 3.0)", T0, "d", "j", T0),
    ]
    stored = spark.createDataFrame(rows, STORED_TRIPS)
    cells = {r.trip_id: (r.origin_lon, r.origin_geohash) for r in geohash_cells(stored).collect()}
    assert cells[1][0] == 5e-05 and cells[3][0] == 15.0 and cells[1][1] == cells[2][1]
    dupes = {r.trip_id: r.copies for r in stored_text_duplicates(stored).collect()}
    assert dupes == {1: 2, 2: 2}
