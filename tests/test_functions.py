"""Column functions against plain Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from tripflow.functions.geohash import GEOHASH_ALPHABET, with_geohash6
from tripflow.functions.points import with_double_text, with_export_point_text
from tripflow.functions.text import last_line, strip_ws
from tripflow.functions.times import parse_trip_time, time_bucket, week_start
from tripflow.operators.records import parse_records, with_fingerprint


def bisection_geohash(lon: float, lat: float, chars: int = 6) -> str:
    lo_lon, hi_lon, lo_lat, hi_lat = -180.0, 180.0, -90.0, 90.0
    bits = []
    for i in range(chars * 5):
        if i % 2 == 0:
            mid = (lo_lon + hi_lon) / 2
            bits.append(1 if lon >= mid else 0)
            lo_lon, hi_lon = (mid, hi_lon) if lon >= mid else (lo_lon, mid)
        else:
            mid = (lo_lat + hi_lat) / 2
            bits.append(1 if lat >= mid else 0)
            lo_lat, hi_lat = (mid, hi_lat) if lat >= mid else (lo_lat, mid)
    return "".join(GEOHASH_ALPHABET[int("".join(map(str, bits[k:k + 5])), 2)] for k in range(0, len(bits), 5))


def test_geohash_matches_bisection_on_edges_and_random_points(spark):
    rng = random.Random(7)
    points = [(10.40744, 57.64911), (-5.6, 42.6), (0.0, 0.0), (180.0, 90.0), (-180.0, -90.0)]
    step_lon, step_lat = 360.0 / 2**15, 180.0 / 2**15
    for _ in range(3000):
        k, j = rng.randrange(-2**14, 2**14), rng.randrange(-2**14, 2**14)
        edge_lon, edge_lat = k * step_lon, j * step_lat
        for lon in (edge_lon, edge_lon - 1e-12, edge_lon + 1e-12):
            points.append((max(-180.0, min(180.0, lon)), max(-90.0, min(90.0, edge_lat))))
        points.append((rng.uniform(-180, 180), rng.uniform(-90, 90)))
    df = spark.createDataFrame(points, "lon double, lat double")
    got = with_geohash6(df, "lon", "lat", "g").collect()
    bad = [(r.lon, r.lat, r.g) for r in got if r.g != bisection_geohash(r.lon, r.lat)]
    assert not bad, bad[:5]


def test_geohash_of_null_point_is_null(spark):
    df = spark.createDataFrame([(None, 1.0), (1.0, None)], "lon double, lat double")
    assert [r.g for r in with_geohash6(df, "lon", "lat", "g").collect()] == [None, None]


def test_double_text_is_python_repr(spark):
    rng = random.Random(3)
    values = [0.0, -0.0, 1e16, 1e-4, 9.999999e-5, 1e7, 123456789012345.6, 1e-300, 2.5e-310, 1e22, 50.0, 14.5, 0.00005]
    values += [rng.uniform(1, 10) * 10 ** rng.randint(-9, 15) * rng.choice([1, -1]) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = with_double_text(df, "v", "t").collect()
    bad = [(r.v, r.t) for r in got if r.t != repr(r.v)]
    assert not bad, bad[:5]


def test_export_point_text_has_no_exponent(spark):
    rows = [("POINT (0.0005 5e-05)",), ("POINT (14.50 50)",), ("POINT (-1.5e-07 2.0)",)]
    df = with_export_point_text(spark.createDataFrame(rows, "w string"), "w", "out")
    assert [r.out for r in df.collect()] == ["POINT (0.0005 0.00005)", "POINT (14.50 50)", "POINT (-0.00000015 2.0)"]


def test_strip_matches_python_strip(spark):
    # made-up field values with assorted white space around them
    samples = [" a ", "\ta\t", " a ", "\r\na b\n", "　", "", None, "\x1c x \x1f", "a​b"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(strip_ws(F.col("s"))).collect()]
    assert got == [None if s is None else s.strip() for s in samples]


def python_trip_time(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", text.strip())
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None


def test_trip_time_parse_rules(spark):
    texts = ["2025-5-1 1:2:3", "2018-02-30 00:00:00", "2018-05-01 24:00:00", "2018-05-01", "2018-05-01T01:02:03",
             "2018-05-01 01:02:03.5", " 2018-05-01 01:02:03\t", "2018-05-01 01:02:60", "0000-01-01 00:00:00",
             "2024-02-29 23:59:59", "2023-02-29 00:00:00", "2018-5-1  1:2:3", None, "yesterday"]
    spark.conf.set("spark.sql.session.timeZone", "Europe/Prague")
    try:
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        got = [r[0] for r in df.select(parse_trip_time(strip_ws(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [python_trip_time(t) for t in texts]


def test_buckets_and_weeks(spark):
    times = [dt.datetime(2018, 5, 6, h, m, s) for h, m, s in [(5, 59, 59), (6, 0, 0), (11, 59, 59), (12, 0, 0), (17, 59, 59), (18, 0, 0)]]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    assert [r[0] for r in df.select(time_bucket(F.col("t"))).collect()] == [
        "night", "morning", "morning", "afternoon", "afternoon", "evening"]
    days = spark.createDataFrame([(dt.date(2018, 5, 6),), (dt.date(2018, 5, 7),), (dt.date(2021, 1, 1),)], "d date")
    assert [r[0] for r in days.select(week_start(F.col("d"))).collect()] == [
        dt.date(2018, 4, 30), dt.date(2018, 5, 7), dt.date(2020, 12, 28)]


def test_fingerprint_and_reject_reasons(spark):
    rows = [
        ("Prague", "POINT (14.5 50.0)", "POINT (14.25 50.125)", "2018-05-07 06:00:00", "funny_car"),
        (" Prague\t", "POINT (14.50 50)", "POINT (14.25 50.1250)", "2018-5-7 6:0:0", "funny_car "),
        ("", "POINT (1 2)", "POINT (1 2)", "2018-05-01 01:02:03", "d"),
        ("x", "POINT (1 2)", "POINT (1 2)", "2018-05-01 01:02:03", "\t"),
        ("x" * 256, "POINT (1 2)", "POINT (1 2)", "2018-05-01 01:02:03", "d"),
        ("x", "POINT(1 2)", "POINT (1 2)", "2018-05-01 01:02:03", "d"),
        ("x", "POINT (1 2)", "point (1 2)", "2018-05-01 01:02:03", "d"),
        ("x", "POINT (180.5 2)", "POINT (1 2)", "2018-05-01 01:02:03", "d"),
        ("x", "POINT (1 2)", "POINT (1 -90.01)", "2018-05-01 01:02:03", "d"),
        ("x", "POINT (1 2)", "POINT (1 2)", "2018-05-01T01:02:03", "d"),
        ("x", "POINT (+1 2)", "POINT (1e1 2)", "bad", None),
    ]
    df = spark.createDataFrame([(1, i, *r) for i, r in enumerate(rows)],
                               "file_id long, line_no long, region string, origin_coord string, "
                               "destination_coord string, datetime string, datasource string")
    out = with_fingerprint(parse_records(df)).orderBy("line_no").collect()
    expected_hash = "7d2aef88a9921e244ca3a678612db0087f619fd0953649d99624dea268d2a2cf"
    assert out[0].row_hash == expected_hash and out[1].row_hash == expected_hash
    assert [r.reject_reason for r in out] == [
        None, None, "empty_region", "empty_datasource", "too_long", "bad_origin", "bad_destination",
        "origin_out_of_range", "destination_out_of_range", "bad_datetime", "empty_datasource"]


def test_last_error_line(spark):
    texts = ["a\nb\n\n  \n", "only", None, "  \n\t", "x\ny"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(last_line(F.col("t"))).collect()] == ["b", "only", None, None, "y"]
