"""Streams equal their batch forms, also across a stop and restart."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tripflow.operators.ledger import job_snapshot
from tripflow.plans.load import LoadPaths, run_load
from tripflow.schemas import TABLE_SCHEMAS
from tripflow.session import new_run_dir
from tripflow.sources.tables import Tables, stream_table
from tripflow.streaming.status_stream import StatusTables, current_dashboard, current_snapshot, daily_throughput, start_status_stream


ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "timestamp_ntz": pa.timestamp("us")}


def drop_files(root: str, name: str, frames, start: int) -> None:
    """Add each pandas frame as a part file of the table, modification times in order."""
    folder = os.path.join(root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([(f.name, ARROW_TYPES[f.dataType.simpleString()]) for f in TABLE_SCHEMAS[name].fields])
    base = time.time() - 10_000 + start * 10
    for i, frame in enumerate(frames, start):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False), path)
        os.utime(path, (base + i * 10, base + i * 10))


TRIP_COLUMNS = ["row_hash", "ingestion_job_id", "region", "origin_wkt", "destination_wkt", "trip_ts", "datasource",
                "origin_geohash", "destination_geohash", "time_bucket", "week_start", "day_date"]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_status_stream_equals_batch_snapshot_across_restart(spark, data_dir, tmp_path, folder_name):
    events = Tables(spark, f"{data_dir}/{folder_name}").job_events
    frame = events.toPandas()
    shuffled = frame.sample(frac=1.0, random_state=5)
    repeated = frame.sample(frac=0.3, random_state=6)
    frames = [part for part in (shuffled.iloc[i::4] for i in range(4))] + [repeated]
    landing = str(tmp_path / "events")
    run = new_run_dir(spark, "test-status")
    tables = StatusTables(f"{run}/status")

    drop_files(landing, "job_events", frames[:2], 0)
    start_status_stream(spark, stream_table(spark, landing, "job_events"), tables, f"{run}/checkpoint").awaitTermination()
    drop_files(landing, "job_events", frames[2:], 2)
    start_status_stream(spark, stream_table(spark, landing, "job_events"), tables, f"{run}/checkpoint").awaitTermination()

    want = job_snapshot(events)
    got = current_snapshot(spark, tables)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
    dash = current_dashboard(spark, tables)
    want_dash = daily_throughput(want)
    assert sorted(map(tuple, dash.collect())) == sorted(map(tuple, want_dash.select(*dash.columns).collect()))
