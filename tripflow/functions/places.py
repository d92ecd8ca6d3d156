"""Places in space, not on a map: metres from the centre of the earth along three axes.

No cell edge, pole or meridian parts neighbours there, and the straight distance between two
points tells their distance over ground.  Space is cut into cubes, so that looking for places
within reach is a join on equal cubes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_008.8


def in_space(lon: Column, lat: Column) -> Column:
    """A place as x, y and z in metres."""
    ring = F.cos(F.radians(lat)) * EARTH_RADIUS
    return F.array(ring * F.cos(F.radians(lon)), ring * F.sin(F.radians(lon)), F.sin(F.radians(lat)) * EARTH_RADIUS)


def straight(metres: float) -> float:
    """The straight distance between two points that lie ``metres`` apart over ground."""
    return 2 * EARTH_RADIUS * math.sin(min(metres / (2 * EARTH_RADIUS), math.pi / 2))


def within(a: Column, b: Column, metres: float) -> Column:
    """Whether two places lie at most ``metres`` apart over ground."""
    squares = (F.pow(F.get(a, axis) - F.get(b, axis), 2) for axis in range(3))
    return sum(squares, F.lit(0.0)) <= straight(metres) ** 2


def cubes(place: Column, width: float, reach: float) -> Column:
    """The numbers of the cubes that lie within ``reach`` of a place; with 0, of its own."""
    spans = []
    for axis in range(3):
        first, last = (F.floor((F.get(place, axis) + side) / width) for side in (-reach, reach))
        spans.append(F.sequence(first, last) if reach else F.array(first))
    x, y, z = spans
    side = 2 * int(EARTH_RADIUS / width + 4)
    number = lambda i: lambda j: lambda k: (i * side + j) * side + k
    return F.flatten(F.flatten(F.transform(x, lambda i: F.transform(y, lambda j: F.transform(z, lambda k: number(i)(j)(k))))))


def metres_apart(a: Column, b: Column) -> Column:
    """The distance over ground between two places, exact for near and for opposite ones."""
    (x, y, z), (u, v, w) = (tuple(F.get(place, axis) for axis in range(3)) for place in (a, b))
    across = F.sqrt(F.pow(y * w - z * v, 2) + F.pow(z * u - x * w, 2) + F.pow(x * v - y * u, 2))
    return EARTH_RADIUS * F.atan2(across, x * u + y * v + z * w)
