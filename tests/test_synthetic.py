"""Synthetic trips: stable under repartitioning, inside their boxes, all valid."""

from __future__ import annotations

from tripflow.operators.records import validate_rows
from tripflow.sources.synthetic import CITY_BOXES, DATASOURCES, as_landed, synthetic_trips


def test_rows_do_not_depend_on_partitioning(spark):
    a = sorted(map(tuple, synthetic_trips(spark, 2000, seed=3, partitions=1).collect()))
    b = sorted(map(tuple, synthetic_trips(spark, 2000, seed=3, partitions=7).collect()))
    assert a == b
    assert a != sorted(map(tuple, synthetic_trips(spark, 2000, seed=4).collect()))


def test_rows_are_valid_and_inside_their_city_box(spark):
    trips = synthetic_trips(spark, 3000, seed=1)
    files, records = as_landed(trips, files=3)
    assert validate_rows(records).where("not valid").count() == 0
    boxes = {name: (lon, lat) for name, lon, lat in CITY_BOXES}
    for r in trips.collect():
        (lo0, lo1), (la0, la1) = boxes[r.region]
        for text in (r.origin_coord, r.destination_coord):
            lon, lat = map(float, text[len("POINT ("):-1].split())
            assert lo0 <= lon <= lo1 and la0 <= lat <= la1
        assert r.datasource in DATASOURCES
        assert "2024-01-08 00:00:00" <= r.datetime <= "2024-04-07 00:00:00"
    assert files.count() == 3 and records.select("file_id", "line_no").distinct().count() == 3000
