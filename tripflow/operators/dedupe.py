"""Which records a load stores: one owner per fingerprint, minus stored trips.

Landed order sorts files by landing time, then file id, and records within a
file by line number.  The owner of a fingerprint is its first record in that
order.  ``min`` over a struct led by the order key is an ordinary aggregate,
so each task keeps one candidate per fingerprint before the shuffle: a trip
repeated in a third of all records costs one row per task, not one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.points import with_point_texts, with_points_parts
from tripflow.functions.text import strip_ws
from tripflow.operators.enrich import with_stored_fingerprint
from tripflow.operators.records import parse_records, with_fingerprint
from tripflow.sources.landed import loadable_files

ORDER_KEY = ["landed_at", "file_id", "line_no"]

# Columns of a valid record that a load stores, besides the order key.  The point texts follow from the coordinates,
# the job from the file.
CARRIED = [
    "clean_region",
    "clean_datasource",
    "origin_lon",
    "origin_lat",
    "destination_lon",
    "destination_lat",
    "trip_ts",
]


def loadable_records(landed_files: DataFrame, landed_trips: DataFrame) -> DataFrame:
    """Parsed, classified and fingerprinted records of loadable files, with their job."""
    files = loadable_files(landed_files)
    records = landed_trips.join(files, "file_id")
    return with_fingerprint(parse_records(records))


def owners(hashed: DataFrame, carried: list[str] = CARRIED) -> DataFrame:
    """One row per fingerprint among valid records: its first record in landed order.

    Output: ``row_hash``, the order key and the ``carried`` columns of the owner.
    Invalid records share the null fingerprint and carry no candidate, so
    their group is dropped after the aggregate instead of filtering before it.
    """
    first = F.min(F.when(F.col("valid"), F.struct(*ORDER_KEY, *carried))).alias("owner")
    grouped = hashed.groupBy("row_hash").agg(first)
    return grouped.where(F.col("owner").isNotNull()).select("row_hash", "owner.*")


def dedupe_batch(hashed: DataFrame) -> DataFrame:
    """``row_hash`` with the owner's ``file_id``, ``line_no`` and ``job_id``."""
    return owners(hashed, ["job_id"]).select("row_hash", "file_id", "line_no", "job_id")


def stored_hashes(stored_trips: DataFrame) -> DataFrame:
    """Fingerprints of stored trips over their texts exactly as stored."""
    return with_stored_fingerprint(stored_trips).select("row_hash")


def new_trips_only(owner_rows: DataFrame, known_hashes: DataFrame) -> DataFrame:
    """Owners whose fingerprint is not already stored."""
    return owner_rows.join(known_hashes, "row_hash", "left_anti")


def renormalised(stored_trips: DataFrame) -> DataFrame:
    """Stored trips in normalised spelling, each once, with the fingerprint of that spelling.

    Of the rows that become equal the one stored first stays, then the smallest ``trip_id``.
    Point texts that an upload could not hold stay as they are.
    """
    names = stored_trips.columns
    ends = ["origin", "destination"]
    parts = {end: (f"_{end}_lon", f"_{end}_lat") for end in ends}
    trimmed = stored_trips.withColumns(
        {"region": strip_ws(F.col("region")), "datasource": strip_ws(F.col("datasource"))}
        | {f"_{end}_sent": strip_ws(F.col(f"{end}_wkt")) for end in ends}
    )
    parsed = with_points_parts(trimmed, {f"_{end}_sent": parts[end] for end in ends})
    spelled = with_point_texts(parsed, {f"_{end}_text": parts[end] for end in ends})
    spelled = spelled.withColumns({f"{end}_wkt": F.coalesce(f"_{end}_text", f"{end}_wkt") for end in ends})
    first = F.min(F.struct("created_at", "trip_id", *[n for n in names if n not in ("created_at", "trip_id")]))
    hashed = with_stored_fingerprint(spelled.select(*names))
    return hashed.groupBy("row_hash").agg(first.alias("trip")).select("row_hash", "trip.*")
