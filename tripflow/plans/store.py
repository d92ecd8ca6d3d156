"""The loader's own tables on shared storage.

The trips table lasts from load to load.  It is a folder with a log of commits and, per
load, one part laid out by ``week_start`` that stores the fingerprint, so the
de-duplication of a later load reads only the fingerprints of the weeks that load touches.
Parts never change: a load that breaks off leaves a part without a commit, which no reader
sees, and a load that runs again commits a new part in place of its earlier one.  Trips
stored before the table began stay where they are; a commit names their folder.

One load may write a trips table at a time.  Other tables (quarantine, job events, ledger
versions) are plain Parquet folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.enrich import with_calendar, with_cells, with_coordinates, with_stored_fingerprint
from tripflow.schemas import JOB_EVENTS, STORED_TRIPS, TRIPS

PART_ORDER = ["week_start", "region", "origin_geohash"]

# One row per commit: its number, the load, the part it wrote or the folder of trips it took
# over, and whether the table begins anew with it.
STORED = "stored"  # the load that a table's first trips count as
COMMITS = "version int, load string, part string, stored_at string, anew boolean"


def trip_commits(spark: SparkSession, path: str, version: int | None = None) -> list[Row]:
    """The commits that make up the table now, or after commit ``version``: the last of each load."""
    log = spark.read.schema(COMMITS).parquet(f"{path}/commits").orderBy("version").collect()
    live: dict[str, Row] = {}
    for row in log:
        if version is None or row.version <= version:
            live = {} if row.anew else live
            live[row.load] = row
    return list(live.values())


def commit_trips(spark: SparkSession, path: str, load: str, part: str | None = None, stored_at: str | None = None,
                 anew: bool = False) -> int:
    """Make a written part, or a folder of stored trips, belong to the table; the number of the commit."""
    version = 0 if anew and part is None else max((row.version for row in trip_commits(spark, path)), default=0) + 1
    row = spark.createDataFrame([(version, load, part, stored_at, anew)], COMMITS)
    row.coalesce(1).write.mode("append").parquet(f"{path}/commits")
    return version


def start_trips(spark: SparkSession, path: str, stored_at: str | None = None) -> None:
    """Begin a trips table, empty or with the stored trips in the folder ``stored_at``, which are not copied."""
    commit_trips(spark, path, STORED, stored_at=stored_at, anew=True)


def read_trips(spark: SparkSession, path: str, version: int | None = None, without: str | None = None) -> DataFrame:
    """The trips of the table now or after commit ``version``, those of the load ``without`` left out."""
    commits = [row for row in trip_commits(spark, path, version) if row.load != without]
    trips = spark.createDataFrame([], TRIPS)
    parts = [row.part for row in commits if row.part is not None]
    if parts:
        schema = spark.createDataFrame([], TRIPS).withColumn("part", F.lit("")).schema
        trips = spark.read.schema(schema).parquet(f"{path}/parts").where(F.col("part").isin(parts)).select(*TRIPS.fieldNames())
    for row in commits:
        if row.stored_at is not None:
            stored = stored_as_trips(spark.read.schema(STORED_TRIPS).parquet(row.stored_at))
            trips = trips.unionByName(stored) if parts else stored
    return trips


def write_part(rows: DataFrame, path: str, in_order: bool = False) -> str:
    """Write trip rows as a part of the table that does not count yet; the part's name.

    One folder per week, files sorted by region and cell.  The rebalance hint lets adaptive
    execution cut the rows into output files of the advisory size per week: a busy week is
    split over several tasks and quiet weeks are coalesced, instead of every task writing a
    small file for every week it happens to hold.  ``in_order`` tells that the rows have been
    gathered and sorted so already.
    """
    part = f"part-{uuid.uuid4().hex[:12]}"
    (
        (rows if in_order else rows.hint("rebalance", "week_start").sortWithinPartitions(*PART_ORDER))
        .write.partitionBy("week_start")
        .option("compression", "zstd")
        .parquet(part_path(path, part))
    )
    return part


def part_path(path: str, part: str) -> str:
    return f"{path}/parts/part={part}"


def stored_as_trips(stored_trips: DataFrame) -> DataFrame:
    """Stored trips in the loader's table layout, fingerprint taken over the texts as stored."""
    enriched = with_calendar(with_cells(with_coordinates(with_stored_fingerprint(stored_trips))))
    return enriched.select(*TRIPS.fieldNames())


def import_stored_trips(stored_trips: DataFrame, path: str) -> None:
    """Begin a trips table with a copy of stored trips, laid out by week with their fingerprints.

    Worth its one rewrite for a table that many loads will add to: each then reads the
    fingerprints of its own weeks only.
    """
    part = write_part(stored_as_trips(stored_trips), path)
    start_trips(stored_trips.sparkSession, path)
    commit_trips(stored_trips.sparkSession, path, STORED, part=part)


def compact_trips(spark: SparkSession, path: str) -> None:
    """Rewrite all parts and stored trips of the table as one part; earlier versions can still be read."""
    commit_trips(spark, path, "compacted", part=write_part(read_trips(spark, path), path), anew=True)


def append_events(events: DataFrame, path: str) -> None:
    events.select(*JOB_EVENTS.fieldNames()).write.mode("append").parquet(path)


def replace_events(events: DataFrame, path: str) -> None:
    """Write one part of an event log, replacing what an earlier run of the same batch wrote there."""
    events.select(*JOB_EVENTS.fieldNames()).write.mode("overwrite").parquet(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The events of a log, those in folders per batch included."""
    return spark.read.schema(JOB_EVENTS).option("recursiveFileLookup", "true").parquet(path)


def write_version(df: DataFrame, table_dir: str, version: int) -> str:
    """Write ``df`` as version ``version`` of a table and return its folder."""
    path = f"{table_dir.rstrip('/')}/version={version:06d}"
    df.write.mode("errorifexists").parquet(path)
    return path
