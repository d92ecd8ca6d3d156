"""Six-character geohash cells computed with native integer arithmetic.

A 6-character geohash holds 30 bits: 15 per axis, interleaved with longitude
first.  Each axis index is the number of halvings of its range that put the
value in the upper half, i.e. ``floor(lon / (360 / 2**15)) + 2**14`` for
longitude.  Dividing by that exact dyadic step is correctly rounded and never
crosses a cell edge, so the result equals plain bisection, where a value on
a midpoint goes to the upper half.  The top edge (180 or 90) is folded into
the last cell.

The cell is built in staged projections (axis indexes, then the interleaved
code, then the letters) so each stage refers to the previous one by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 32-letter geohash alphabet, in value order.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

CELL_CHARS = 6
_AXIS_BITS = CELL_CHARS * 5 // 2
_CELLS = 1 << _AXIS_BITS


def axis_index(value: Column, span: float) -> Column:
    """Cell index along one axis of total width ``span`` (360 or 180 degrees)."""
    raw = F.floor(value / F.lit(span / _CELLS)) + F.lit(_CELLS // 2)
    return F.when(value.isNotNull(), F.least(F.greatest(raw, F.lit(0)), F.lit(_CELLS - 1)))


def interleave_sql(x: str, y: str) -> str:
    """SQL for the 30-bit code with the bits of ``x`` and ``y`` alternating, ``x`` higher."""
    terms = []
    for bit in range(_AXIS_BITS):
        terms.append(f"shiftleft(shiftright({x}, {bit}) & 1, {2 * bit + 1})")
        terms.append(f"shiftleft(shiftright({y}, {bit}) & 1, {2 * bit})")
    return " | ".join(terms)


def cell_letters_sql(code: str) -> str:
    """SQL for the base-32 letters of a 30-bit code, most significant first."""
    letters = [
        f"substr('{GEOHASH_ALPHABET}', (shiftright({code}, {5 * (CELL_CHARS - 1 - i)}) & 31) + 1, 1)"
        for i in range(CELL_CHARS)
    ]
    return f"concat({', '.join(letters)})"


def with_geohash6s(df: DataFrame, cells: dict[str, tuple[str, str]]) -> DataFrame:
    """Add, per ``out: (lon, lat)``, the six-character geohash; null when either part is null."""
    temps = {out: (f"_{out}_x", f"_{out}_y", f"_{out}_code") for out in cells}
    axes = {}
    for out, (lon, lat) in cells.items():
        x, y, _ = temps[out]
        axes[x] = axis_index(F.col(lon), 360.0)
        axes[y] = axis_index(F.col(lat), 180.0)
    df = df.withColumns(axes)
    df = df.withColumns({code: F.expr(interleave_sql(f"`{x}`", f"`{y}`")) for x, y, code in temps.values()})
    df = df.withColumns({out: F.expr(cell_letters_sql(f"`{temps[out][2]}`")) for out in cells})
    return df.drop(*[n for group in temps.values() for n in group])


def with_geohash6(df: DataFrame, lon: str, lat: str, out: str) -> DataFrame:
    """Add ``out``: six-character geohash of (``lon``, ``lat``); null when either is null."""
    return with_geohash6s(df, {out: (lon, lat)})
