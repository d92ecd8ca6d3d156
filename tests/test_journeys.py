"""Similar trips, compared with a look at every pair."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

from tripflow.functions.places import EARTH_RADIUS
from tripflow.operators.journeys import similar_trips
from tripflow.plans.regions import missing_regions
from tripflow.schemas import LANDED_FILES, LANDED_TRIPS, STORED_TRIPS


def over_ground(a, b):
    (lon, lat), (lon2, lat2) = (tuple(map(math.radians, place)) for place in (a, b))
    half = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * EARTH_RADIUS * math.asin(min(math.sqrt(half), 1))


def test_similar_trips_equal_a_look_at_every_pair(spark):
    rng = random.Random(9)
    # Around the 180th meridian, a pole, the equator and a town
    centres = [(180.0, 10.0), (30.0, 89.999), (0.0, 0.0), (18.05, 59.3)]

    def place(centre):
        lon, lat = centre[0] + rng.uniform(-0.02, 0.02), min(centre[1] + rng.uniform(-0.01, 0.01), 90.0)
        return round((lon + 180) % 360 - 180, 6), round(lat, 6)

    rows = []
    for at in range(500):
        centre = centres[at % 4]
        time = dt.datetime(2025, 5, 1) + dt.timedelta(days=rng.randrange(4), seconds=rng.randrange(86400))
        rows.append((at, rng.choice("AAB"), place(centre), place(centre), time))
    rows += [(500 + at, *rows[at][1:]) for at in range(40)]  # the same trips again
    text = lambda place: f"POINT ({place[0]:f} {place[1]:f})"
    stored = [(i, region, text(o), text(d), time, "s", "j", time) for i, region, o, d, time in rows]
    stored.append((999, "A", "nowhere", text((0, 0)), rows[0][4], "s", "j", rows[0][4]))

    clock = lambda time: time.hour * 3600 + time.minute * 60 + time.second
    want = {999: (0, 1)}
    for i, region, o, d, time in rows:
        near = []
        for _, region2, o2, d2, time2 in rows:
            apart = abs(clock(time) - clock(time2))
            if region == region2 and min(apart, 86400 - apart) <= 10800 and over_ground(o, o2) <= 1000 and over_ground(d, d2) <= 1000:
                near.append(time2.date())
        want[i] = len(near) - 1, len(set(near))
    got = {r.trip_id: (r.similar_count, r.days) for r in similar_trips(spark.createDataFrame(stored, STORED_TRIPS)).collect()}
    assert got == want and sum(n for n, _ in want.values()) > 300


def test_days_of_similar_trips_are_counted_without_moving_a_row_for_each(spark):
    start = dt.datetime(1969, 11, 1, 8)
    times = [start + dt.timedelta(days=3 * at // 2) for at in range(200)]
    ends = ["POINT (0.0 -0.0)", "POINT (-0.0 0.0)"]
    rows = [(at, "A", f"POINT (18.05 {59.3 + at // 4 * 1e-6:f})", ends[at % 2], time, "s", "j", time) for at, time in enumerate(times)]
    similar = similar_trips(spark.createDataFrame(rows, STORED_TRIPS))
    moved_by = re.findall(r"hashpartitioning\(([^)]*)\)", similar._jdf.queryExecution().executedPlan().toString())
    assert sum("day#" in keys for keys in moved_by) == 1  # trips are counted by day before they are compared, not afterwards
    assert {(r.similar_count, r.days) for r in similar.collect()} == {(199, len({time.date() for time in times}))}


def test_missing_regions_are_those_of_the_nearest_trips(spark):
    rng = random.Random(10)
    AT, header = dt.datetime(2025, 5, 1), "region,origin_coord,destination_coord,datetime,datasource"
    anywhere = lambda: (round(rng.uniform(-180, 180), 5), round(rng.uniform(-90, 90), 5))
    near = lambda place: (place[0], round(max(min(place[1] + rng.uniform(-0.01, 0.01), 90), -90), 5))
    text = lambda place: f"POINT ({place[0]:f} {place[1]:f})"
    known = [(rng.choice("DCBA"), anywhere()) for _ in range(60)]
    known += [("Z", known[0][1]), ("A", known[0][1])]  # several regions at one place
    stored = [(i, region, text(place), text((0, 0)), AT, "s", "j", AT) for i, (region, place) in enumerate(known)]
    stored += [(90, "", text((1, 1)), text((0, 0)), AT, "s", "j", AT), (91, "A", "nowhere", text((0, 0)), AT, "s", "j", AT)]
    asked = [anywhere() for _ in range(30)] + [near(place) for _, place in known[:30]] + [known[0][1], known[0][1]]
    row = lambda line, region, origin, time="2025-05-01 10:00:00": (1, line, region, origin, text((0, 0)), time, "a")
    records = [row(line, " ", text(place)) for line, place in enumerate(asked)]
    records += [row(900, "A", text((1, 1))), row(901, None, "nowhere"), row(902, "", text((1, 1)), "2025-05-01")]
    files = spark.createDataFrame([(1, "job", "/in", "1.csv", None, "local", header, 0, AT)], LANDED_FILES)
    landed = spark.createDataFrame(records, LANDED_TRIPS)

    got = {r.line_no: (r.region, r.distance_m) for r in missing_regions(files, landed, spark.createDataFrame(stored, STORED_TRIPS)).collect()}
    assert set(got) == set(range(len(asked)))
    for line, place in enumerate(asked):
        distance = min(over_ground(place, other) for _, other in known)
        region = min(region for region, other in known if over_ground(place, other) <= distance + 1e-6)
        assert got[line][0] == region and abs(got[line][1] - distance) < 1e-3
    none = missing_regions(files, landed, spark.createDataFrame([], STORED_TRIPS)).collect()
    assert len(none) == len(asked) and {(r.region, r.distance_m) for r in none} == {(None, None)}
