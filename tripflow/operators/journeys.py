"""Regular journeys: trips that start, end and run at similar places and times of day.

A trip lies in one cube of space at each end, much wider than the reach, and in one part of
the day; it looks for others there and in those within its reach, which is an equality join.

Trips with the same places, time of day and date are counted together first, so one very
frequent journey does not compare all its trips with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.places import cubes, in_space, within
from tripflow.functions.points import in_range, with_points_parts
from tripflow.functions.text import strip_ws

DAY = 24 * 3600
ENDS = {"origin": "o", "destination": "d"}
ASKED = ["asked_1", "asked_2"]


def asked(same: list[str]) -> list[Column]:
    """A short name of 128 bits for what trips with the same places and time of day look for."""
    return [F.xxhash64(F.lit(seed), *same).alias(name) for seed, name in enumerate(ASKED)]


def similar_trips(stored_trips: DataFrame, metres: float = 1000.0, hours: float = 3.0) -> DataFrame:
    """Per trip: how many others are similar to it, and on how many days it and they ran.

    Similar trips have the same region, both ends at most ``metres`` apart, and times of day at
    most ``hours`` apart round the clock.  Trips with an unreadable point are similar to none.
    """
    sent = stored_trips.select("trip_id", "region", "trip_ts", *(strip_ws(F.col(f"{end}_wkt")).alias(end) for end in ENDS))
    known = with_points_parts(sent, {end: (f"{short}_lon", f"{short}_lat") for end, short in ENDS.items()})
    readable = in_range(F.col("o_lon"), F.col("o_lat")) & in_range(F.col("d_lon"), F.col("d_lat"))
    since_midnight = F.hour("trip_ts") * 3600 + F.minute("trip_ts") * 60 + F.second("trip_ts")
    known = known.select(
        "trip_id", "region", since_midnight.alias("clock"), F.to_date("trip_ts").alias("day"), F.coalesce(readable, F.lit(False)).alias("readable"),
        *(in_space(F.col(f"{short}_lon"), F.col(f"{short}_lat")).alias(short) for short in ENDS.values()),
    )
    same = ["region", "o", "d", "clock"]
    by_day = known.where("readable").groupBy(*same, "day").agg(F.count("*").alias("n"))

    width, seconds = 8 * metres, int(hours * 3600)
    parts = max(DAY // (2 * seconds), 1) if seconds else 24  # parts of the day, no shorter than twice the reach
    part = lambda clock: F.floor(F.pmod(clock, F.lit(DAY)) * parts / DAY)
    others = by_day.select(
        *(F.col(name).alias(f"other_{name}") for name in same), "day", "n", F.col("region").alias("of_region"),
        *(F.get(cubes(F.col(short), width, 0), 0).alias(f"{short}_cube") for short in ENDS.values()), part(F.col("clock")).alias("part"),
    )
    asking = known.where("readable").select(*same).distinct()
    for short in ENDS.values():
        asking = asking.withColumn(f"{short}_cube", F.explode(cubes(F.col(short), width, metres)))
    at = [part(F.col("clock") + shift) for shift in (-seconds, 0, seconds)]
    asking = asking.withColumn("part", F.explode(F.array_distinct(F.array(*at))))

    apart = F.abs(F.col("clock") - F.col("other_clock"))
    found = (
        asking.join(others.withColumnRenamed("of_region", "region"), ["region", "o_cube", "d_cube", "part"])
        .where(within(F.col("o"), F.col("other_o"), metres) & within(F.col("d"), F.col("other_d"), metres))
        .where(F.least(apart, DAY - apart) <= seconds)
        .select(*asked(same), F.unix_date("day").alias("date"), "n")
        # Days as bits of a number for 64 of them: a trip has few rows to move, on however many days others ran
        .groupBy(*ASKED, F.floor(F.col("date") / 64).alias("days_from"))
        .agg(F.sum("n").alias("n"), F.bit_or(F.expr("shiftleft(1L, CAST(pmod(date, 64) AS INT))")).alias("ran"))
        .groupBy(*ASKED).agg(F.sum("n").alias("n"), F.sum(F.bit_count("ran")).alias("days"))
    )
    return known.select("trip_id", *asked(same)).join(found, ASKED, "left").select(
        "trip_id", F.coalesce(F.col("n") - 1, F.lit(0)).cast("bigint").alias("similar_count"),
        F.coalesce("days", F.lit(1)).cast("bigint").alias("days"),
    )
