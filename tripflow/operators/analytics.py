"""Analytics over the trips table: similar-trip groups, weekly series and averages,
top-k requests and region / datasource reports.

Inputs are trips carrying the derived columns (``analytic_trips`` or the
loader's stored table).  Every aggregation groups on low-cardinality keys with
map-side partial aggregation, so a hot region or datasource collapses to one
row per task before the shuffle.  Filters are plain column predicates that
reach the Parquet scan; date filters also bound ``week_start`` so a table laid
out by week skips the partitions outside the range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.records import keep_rows

GROUP_KEYS = ["region", "origin_geohash", "destination_geohash", "time_bucket", "week_start"]
DAILY_GROUP_KEYS = GROUP_KEYS + ["day_date"]

DEFAULT_GROUP_LIMIT = 100
DEFAULT_TOP_REGIONS = 2


def _as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def _monday(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.weekday())


def trip_filter(
    region: str | None = None,
    time_bucket: str | None = None,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
) -> Column:
    """AND of the filters given: exact region, bucket, and inclusive day range."""
    cond = F.lit(True)
    if region is not None:
        cond = cond & (F.col("region") == F.lit(region))
    if time_bucket is not None:
        cond = cond & (F.col("time_bucket") == F.lit(time_bucket))
    start, end = _as_date(start_date), _as_date(end_date)
    if start is not None:
        cond = cond & (F.col("day_date") >= F.lit(start)) & (F.col("week_start") >= F.lit(_monday(start)))
    if end is not None:
        cond = cond & (F.col("day_date") <= F.lit(end)) & (F.col("week_start") <= F.lit(end))
    return cond


def filter_trips(trips: DataFrame, **filters) -> DataFrame:
    """Trips passing ``trip_filter``; all columns kept."""
    return trips.where(trip_filter(**filters))


def ordered_box(min_lon: float, min_lat: float, max_lon: float, max_lat: float) -> tuple[float, float, float, float]:
    """Box corners put in order: (min_lon, min_lat, max_lon, max_lat)."""
    lo_lon, hi_lon = sorted((float(min_lon), float(max_lon)))
    lo_lat, hi_lat = sorted((float(min_lat), float(max_lat)))
    return lo_lon, lo_lat, hi_lon, hi_lat


def filter_bbox(trips: DataFrame, min_lon: float, min_lat: float, max_lon: float, max_lat: float) -> DataFrame:
    """Trips with origin or destination inside the box (edges included), each once.

    Adds ``origin_inside`` and ``destination_inside``.
    """
    lo_lon, lo_lat, hi_lon, hi_lat = ordered_box(min_lon, min_lat, max_lon, max_lat)

    def inside(end: str) -> Column:
        return F.coalesce(
            F.col(f"{end}_lon").between(lo_lon, hi_lon) & F.col(f"{end}_lat").between(lo_lat, hi_lat),
            F.lit(False),
        )

    flagged = trips.withColumns({"origin_inside": inside("origin"), "destination_inside": inside("destination")})
    return keep_rows(flagged, F.col("origin_inside") | F.col("destination_inside"))


def trip_groups_daily(trips: DataFrame) -> DataFrame:
    """Trip counts per region, both cells, bucket, week and day."""
    return trips.groupBy(*DAILY_GROUP_KEYS).agg(F.count(F.lit(1)).alias("trip_count"))


def trip_groups_weekly(trips: DataFrame, **filters) -> DataFrame:
    """Trip counts per region, both cells, bucket and week, after optional filters."""
    return filter_trips(trips, **filters).groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("trip_count"))


def with_rank(top: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows of an already limited result 1..n in the given order."""
    return top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_trip_groups(trips: DataFrame, limit: int = DEFAULT_GROUP_LIMIT, **filters) -> DataFrame:
    """The first ``limit`` weekly groups by week, then size, then the other keys."""
    if limit < 0:
        raise ValueError("limit must not be negative")
    order = [
        F.col("week_start").asc(),
        F.col("trip_count").desc(),
        F.col("region").asc(),
        F.col("origin_geohash").asc(),
        F.col("destination_geohash").asc(),
        F.col("time_bucket").asc(),
    ]
    top = trip_groups_weekly(trips, **filters).orderBy(*order).limit(limit)
    return with_rank(top, order).select("rank_no", *GROUP_KEYS[:-1], "week_start", "trip_count")


def weekly_trip_counts(trips: DataFrame, **filters) -> DataFrame:
    """Trips per week after the filters; empty weeks are absent.  Sort by week to present it."""
    return filter_trips(trips, **filters).groupBy("week_start").agg(F.count(F.lit(1)).alias("trip_count"))


def weekly_average_row(weekly: DataFrame, filter_type: str, filter_value: str) -> DataFrame:
    """One row: the mean of a weekly series and the series sorted by week.

    Weeks without trips are not in the series and do not count; an empty
    series gives 0.0 and an empty array.
    """
    series = F.array_sort(F.collect_list(F.struct("week_start", "trip_count")))
    return weekly.agg(
        F.coalesce(F.avg("trip_count"), F.lit(0.0)).alias("average_trips_per_week"),
        series.alias("weekly_trip_counts"),
    ).select(
        F.lit(filter_type).alias("filter_type"),
        F.lit(filter_value).alias("filter_value"),
        "average_trips_per_week",
        "weekly_trip_counts",
    )


def weekly_average(
    trips: DataFrame,
    region: str | None = None,
    min_lon: float | None = None,
    min_lat: float | None = None,
    max_lon: float | None = None,
    max_lat: float | None = None,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
) -> DataFrame:
    """Average trips per week for a region or a box, with its weekly series.

    Exactly one of a region or a full box must be given; an empty region
    means no region, and a region with a partial box ignores the box.
    """
    region = region or None
    box = [min_lon, min_lat, max_lon, max_lat]
    full_box = all(v is not None for v in box)
    if region is None and not full_box:
        raise ValueError("give a region or a full bounding box")
    if region is not None and full_box:
        raise ValueError("give a region or a bounding box, not both")
    dates = {"start_date": start_date, "end_date": end_date}
    if region is not None:
        weekly = weekly_trip_counts(trips, region=region, **dates)
        return weekly_average_row(weekly, "region", region)
    lo_lon, lo_lat, hi_lon, hi_lat = ordered_box(*box)
    boxed = filter_bbox(trips, lo_lon, lo_lat, hi_lon, hi_lat)
    weekly = weekly_trip_counts(boxed, **dates)
    value = ",".join(repr(v) for v in (lo_lon, lo_lat, hi_lon, hi_lat))
    return weekly_average_row(weekly, "bounding_box", value)


def weekly_counts_all_regions(trips: DataFrame) -> DataFrame:
    """Trips per region and week; weeks without trips are absent."""
    return trips.groupBy("region", "week_start").agg(F.count(F.lit(1)).alias("trip_count"))


def weekly_average_all_regions(trips: DataFrame) -> DataFrame:
    """Per region: weeks with trips, trips, and their ratio (the weekly average)."""
    weekly = weekly_counts_all_regions(trips)
    return weekly.groupBy("region").agg(
        F.count(F.lit(1)).alias("weeks_with_trips"),
        F.sum("trip_count").alias("trip_count"),
        (F.sum("trip_count") / F.count(F.lit(1))).alias("average_trips_per_week"),
    )


def region_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy("region").agg(F.count(F.lit(1)).alias("trip_count"))


def top_regions(trips: DataFrame, k: int = DEFAULT_TOP_REGIONS) -> DataFrame:
    """The ``k`` regions with most trips; ties go to the name that sorts first."""
    if k < 0:
        raise ValueError("k must not be negative")
    order = [F.col("trip_count").desc(), F.col("region").asc()]
    top = region_counts(trips).orderBy(*order).limit(k)
    return with_rank(top, order).select("rank_no", "region", "trip_count")


def trips_in_top_regions(trips: DataFrame, k: int = DEFAULT_TOP_REGIONS) -> DataFrame:
    """Trips of the top ``k`` regions.  The top list has at most ``k`` rows, so it is broadcast."""
    top = F.broadcast(top_regions(trips, k).select("region"))
    return trips.join(top, "region", "left_semi")


def latest_datasource(trips: DataFrame, k: int = DEFAULT_TOP_REGIONS) -> DataFrame:
    """For each top region, its latest trip time and the smallest datasource at that time."""
    in_top = trips_in_top_regions(trips, k)
    latest = in_top.groupBy("region").agg(F.max("trip_ts").alias("latest_trip_ts"))
    at_latest = in_top.join(F.broadcast(latest), "region").where(F.col("trip_ts") == F.col("latest_trip_ts"))
    return at_latest.groupBy("region", "latest_trip_ts").agg(F.min("datasource").alias("datasource")).select(
        "region", "datasource", "latest_trip_ts"
    )


def regions_for_datasource(trips: DataFrame, datasource: str) -> DataFrame:
    """Sorted distinct regions where a datasource has trips."""
    return trips.where(F.col("datasource") == F.lit(datasource)).select("region").distinct().orderBy("region")


def region_report(trips: DataFrame) -> DataFrame:
    """Per region: trips, datasources, first and last trip, active weeks and weekly average."""
    per_ds = trips.groupBy("region", "datasource").agg(
        F.count(F.lit(1)).alias("n"), F.min("trip_ts").alias("first"), F.max("trip_ts").alias("last")
    )
    by_ds = per_ds.groupBy("region").agg(
        F.sum("n").alias("trip_count"),
        F.count(F.lit(1)).alias("datasource_count"),
        F.min("first").alias("first_trip_ts"),
        F.max("last").alias("last_trip_ts"),
    )
    weeks = weekly_counts_all_regions(trips).groupBy("region").agg(F.count(F.lit(1)).alias("weeks_with_trips"))
    return by_ds.join(weeks, "region").select(
        "region",
        "trip_count",
        "datasource_count",
        "first_trip_ts",
        "last_trip_ts",
        "weeks_with_trips",
        (F.col("trip_count") / F.col("weeks_with_trips")).alias("average_trips_per_week"),
    )


def datasource_report(trips: DataFrame) -> DataFrame:
    """Per datasource: trips, regions served, first and last trip, and share of all trips."""
    per_pair = trips.groupBy("datasource", "region").agg(
        F.count(F.lit(1)).alias("n"), F.min("trip_ts").alias("first"), F.max("trip_ts").alias("last")
    )
    total = trips.select(F.count(F.lit(1))).scalar()
    return per_pair.groupBy("datasource").agg(
        F.sum("n").alias("trip_count"),
        F.count(F.lit(1)).alias("region_count"),
        F.min("first").alias("first_trip_ts"),
        F.max("last").alias("last_trip_ts"),
    ).withColumn("share", F.col("trip_count") / total)


def time_bucket_profile(trips: DataFrame) -> DataFrame:
    """Trips per region and time-of-day bucket; empty buckets are absent."""
    return trips.groupBy("region", "time_bucket").agg(F.count(F.lit(1)).alias("trip_count"))


def region_datasource_counts(trips: DataFrame) -> DataFrame:
    """Trips per region and datasource pair."""
    return trips.groupBy("region", "datasource").agg(F.count(F.lit(1)).alias("trip_count"))


def cell_traffic(trips: DataFrame) -> DataFrame:
    """Per map cell and week, the trips that start there and the trips that end there."""
    one, none = F.lit(1), F.lit(0)
    ends = F.array(
        F.struct(F.col("origin_geohash").alias("cell"), one.alias("departs"), none.alias("arrives")),
        F.struct(F.col("destination_geohash").alias("cell"), none.alias("departs"), one.alias("arrives")),
    )
    return (
        trips.select("week_start", F.inline(ends))
        .where(F.col("cell").isNotNull())
        .groupBy("cell", "week_start")
        .agg(F.sum("departs").alias("departures"), F.sum("arrives").alias("arrivals"))
    )
