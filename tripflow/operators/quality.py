"""Data-quality reports on incoming records and stored trips."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tripflow.functions.fingerprint import trip_fingerprint
from tripflow.functions.points import STORED_POINT_PATTERN, with_point_texts, with_points_parts
from tripflow.operators.records import keep_rows
from tripflow.schemas import TRIP_FIELDS


def reject_summary(rejected: DataFrame) -> DataFrame:
    """Malformed records per job and reason; repeated records counted each time."""
    return rejected.groupBy("job_id", "reject_reason").agg(F.count(F.lit(1)).alias("rejected"))


@pandas_udf(T.StringType())
def region_key(spelling: pd.Series) -> pd.Series:
    """NFC form with full Unicode case folding; Spark has neither built in."""
    return spelling.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).casefold())


def region_name_variants(hashed: DataFrame) -> DataFrame:
    """Trimmed region spellings that share their case- and form-folded key with another spelling.

    Spellings are counted first, so the Python folding runs once per distinct
    spelling, not once per record.
    """
    spellings = (
        keep_rows(hashed, F.col("valid"))
        .groupBy(F.col("clean_region").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("region_key", region_key(F.col("spelling")))
    )
    shared = spellings.groupBy("region_key").agg(F.count(F.lit(1)).alias("_spellings")).where("_spellings > 1")
    return spellings.join(shared.select("region_key"), "region_key").select("spelling", "region_key", "records")


def with_normal_fingerprint(trips: DataFrame) -> DataFrame:
    """Add ``normal_hash``: the fingerprint with the stored point texts in canonical form."""
    df = with_points_parts(
        trips, {"origin_wkt": ("_o_lon", "_o_lat"), "destination_wkt": ("_d_lon", "_d_lat")}, STORED_POINT_PATTERN
    )
    df = with_point_texts(df, {"_o_wkt": ("_o_lon", "_o_lat"), "_d_wkt": ("_d_lon", "_d_lat")})
    h = trip_fingerprint(F.col("region"), F.col("_o_wkt"), F.col("_d_wkt"), F.col("trip_ts"), F.col("datasource"))
    return df.withColumn("normal_hash", h).drop("_o_lon", "_o_lat", "_d_lon", "_d_lat", "_o_wkt", "_d_wkt")


def stored_text_duplicates(stored_trips: DataFrame) -> DataFrame:
    """Stored rows whose canonical fingerprint is shared with another stored row."""
    hashed = keep_rows(with_normal_fingerprint(stored_trips), F.col("normal_hash").isNotNull())
    hashed = hashed.select("trip_id", "normal_hash")
    copies = hashed.groupBy("normal_hash").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return hashed.join(copies, "normal_hash").select("trip_id", "normal_hash", "copies")


def _row_hash(seed: int) -> Column:
    parts = [F.lit(seed), F.col("line_no")]
    for name in TRIP_FIELDS:
        parts += [F.col(name), F.col(name).isNull()]
    return F.xxhash64(*parts).cast("decimal(20,0)")


def file_contents(landed_files: DataFrame, landed_trips: DataFrame) -> DataFrame:
    """Per file an order-free signature of its records: two 64-bit multiset hashes and a count.

    Two files get equal signatures when their records match one to one on
    line number and all five fields (nulls equal to nulls), up to a 128-bit
    hash collision.
    """
    sums = landed_trips.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"), F.sum(_row_hash(1)).alias("h1"), F.sum(_row_hash(2)).alias("h2")
    )
    return landed_files.join(sums, "file_id", "left").select(
        "file_id",
        "landed_at",
        F.coalesce(F.col("header_line"), F.lit("")).alias("header"),
        F.col("header_line").isNull().alias("no_header"),
        F.coalesce(F.col("records"), F.lit(0)).alias("records"),
        F.coalesce(F.col("h1"), F.lit(0).cast("decimal(30,0)")).alias("h1"),
        F.coalesce(F.col("h2"), F.lit(0).cast("decimal(30,0)")).alias("h2"),
    )


def repeated_uploads(landed_files: DataFrame, landed_trips: DataFrame) -> DataFrame:
    """Files whose content repeats an earlier upload, with the first file of that content."""
    content = ["header", "no_header", "records", "h1", "h2"]
    first = Window.partitionBy(*content).orderBy("landed_at", "file_id")
    ranked = file_contents(landed_files, landed_trips).select(
        "file_id", F.first("file_id").over(first).alias("first_file_id"), F.row_number().over(first).alias("_n")
    )
    return ranked.where(F.col("_n") > 1).select("file_id", "first_file_id")
