"""Name the region of records that were sent without one, from the nearest known trip.

The search widens in steps: every place first looks within 100 metres, and those that find
nothing look eight times as far, up to the other side of the earth.  Most places have a trip
nearby, so few take part in the wide steps.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.places import EARTH_RADIUS, cubes, in_space, metres_apart, within
from tripflow.functions.points import in_range, with_point_parts
from tripflow.functions.text import is_blank, strip_ws
from tripflow.operators.records import keep_rows, parse_records
from tripflow.session import new_run_dir
from tripflow.sources.landed import loadable_files

FIRST_REACH, WIDER = 100.0, 8


def nearest_regions(places: DataFrame, known: DataFrame) -> DataFrame:
    """For each distinct ``place`` the region of the nearest in ``known`` (at, region) and its ``distance_m``.

    Of regions at the same distance the first in order counts.  Places get no row if nothing is known.
    """
    spark, run = places.sparkSession, new_run_dir(places.sparkSession, "nearest-regions")
    known.groupBy("at").agg(F.min("region").alias("region")).write.parquet(f"{run}/known")
    places.select("place").distinct().write.parquet(f"{run}/open-0")
    known, step, reach = spark.read.parquet(f"{run}/known"), 0, FIRST_REACH
    found = "place array<double>, region string, distance_m double"
    while not known.isEmpty():
        still_open = spark.read.parquet(f"{run}/open-{step}")
        if still_open.isEmpty():
            break
        # The last step reaches every place on earth
        last = reach >= math.pi * EARTH_RADIUS
        cells = still_open.withColumn("cube", F.explode(cubes(F.col("place"), 2 * reach, reach)))
        near = cells.join(known.withColumn("cube", F.get(cubes(F.col("at"), 2 * reach, 0), 0)), "cube")
        near = near if last else near.where(within(F.col("place"), F.col("at"), reach))
        best = F.min(F.struct(metres_apart(F.col("place"), F.col("at")).alias("distance_m"), "region")).alias("best")
        near.groupBy("place").agg(best).select("place", "best.region", "best.distance_m").write.mode("append").parquet(f"{run}/found")
        if last:
            break
        step, reach = step + 1, reach * WIDER
        still_open.join(spark.read.schema(found).parquet(f"{run}/found"), "place", "left_anti").write.parquet(f"{run}/open-{step}")
    return spark.read.schema(found).parquet(f"{run}/found") if step else spark.createDataFrame([], found)


def missing_regions(landed_files: DataFrame, landed_trips: DataFrame, stored_trips: DataFrame) -> DataFrame:
    """file_id, line_no, region and distance_m of the records that lack a region and are valid otherwise.

    Stored trips without a region or a readable origin are ignored; without any others both are null.
    """
    without = landed_trips.where(is_blank(strip_ws(F.col("region")))).join(loadable_files(landed_files).select("file_id"), "file_id")
    judged = parse_records(without.withColumn("region", F.lit("to be found")))
    records = keep_rows(judged, F.col("valid")).select("file_id", "line_no", in_space(F.col("origin_lon"), F.col("origin_lat")).alias("place"))

    named = stored_trips.where(~is_blank(strip_ws(F.col("region")))).select("region", strip_ws(F.col("origin_wkt")).alias("sent"))
    parsed = with_point_parts(named, "sent", "lon", "lat")
    known = keep_rows(parsed, in_range(F.col("lon"), F.col("lat"))).select("region", in_space(F.col("lon"), F.col("lat")).alias("at"))
    return records.join(nearest_regions(records, known), "place", "left").select("file_id", "line_no", "region", "distance_m")
