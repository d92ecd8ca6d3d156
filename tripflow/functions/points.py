"""Point text parsing and the canonical text form of a coordinate.

A point field is ``POINT (lon lat)`` with single spaces and upper-case
``POINT``; each number is an optional minus sign and digits with at most one
decimal point.  The canonical text writes each double as the shortest text that
reads back to the same double, with a ``.`` or an exponent, using exponent form
below 1e-4 and from 1e16 (the same text Python's ``repr`` of a float gives).

The text rebuild refers to the same intermediate values many times, so it is
done in staged projections (``with_*`` helpers on DataFrames): each
intermediate is a column computed once, and later steps refer to it by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER = r"(-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))"
# Point text as sent in an uploaded record: no exponents.
POINT_PATTERN = rf"^POINT \({_NUMBER} {_NUMBER}\)\z"
# Point text as stored: canonical text may write small or huge numbers with an exponent.
_STORED_NUMBER = r"(-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)"
STORED_POINT_PATTERN = rf"^POINT \({_STORED_NUMBER} {_STORED_NUMBER}\)\z"


def with_points_parts(
    df: DataFrame, points: dict[str, tuple[str, str]], pattern: str = POINT_PATTERN
) -> DataFrame:
    """Add, per ``text: (lon, lat)``, the two coordinates parsed from the point text column.

    One pattern match validates each whole text; the two numbers are then cut
    out by position, without more pattern matching.  Use
    ``STORED_POINT_PATTERN`` for stored texts, which may hold exponents.
    """
    staged = {}
    for text, (lon, _) in points.items():
        t = F.col(text)
        staged[f"_{lon}_ok"] = t.rlike(pattern)
        staged[f"_{lon}_numbers"] = F.split(F.substr(t, F.lit(8), F.length(t) - 8), " ")
    df = df.withColumns(staged)
    parsed = {}
    for lon, lat in points.values():
        ok, numbers = F.col(f"_{lon}_ok"), F.col(f"_{lon}_numbers")
        parsed[lon] = F.when(ok, F.get(numbers, 0).try_cast("double"))
        parsed[lat] = F.when(ok, F.get(numbers, 1).try_cast("double"))
    return df.withColumns(parsed).drop(*staged)


def with_point_parts(df: DataFrame, text: str, lon: str, lat: str) -> DataFrame:
    """Add ``lon`` and ``lat`` parsed from the point text column ``text``."""
    return with_points_parts(df, {text: (lon, lat)})


# The text rendering below is Spark SQL text: the expressions are long, and one
# SQL string is parsed in the JVM in one call while the plan is built.


def _fixed_sql(d: str, e: str) -> str:
    """Plain decimal text of 0.d1d2...dn x 10^(e+1), at least one decimal."""
    return (
        f"CASE WHEN {e} < 0 THEN concat('0.', repeat('0', -{e} - 1), {d}) "
        f"WHEN length({d}) <= {e} + 1 THEN concat({d}, repeat('0', {e} + 1 - length({d})), '.0') "
        f"ELSE concat(substr({d}, 1, {e} + 1), '.', substr({d}, {e} + 2)) END"
    )


def _scientific_sql(d: str, e: str) -> str:
    """``d.ddde±NN`` text of the same value."""
    return (
        f"concat(CASE WHEN length({d}) > 1 THEN concat(substr({d}, 1, 1), '.', substr({d}, 2)) ELSE {d} END, "
        f"'e', CASE WHEN {e} < 0 THEN '-' ELSE '+' END, CASE WHEN abs({e}) < 10 THEN '0' ELSE '' END, "
        f"cast(abs({e}) AS STRING))"
    )


def _digit_sql(j: str) -> tuple[str, str, str]:
    """Sign, significant digits and decimal exponent of a ``d.dddE±n`` text (null otherwise)."""
    sign = f"CASE WHEN startswith({j}, '-') THEN '-' ELSE '' END"
    digits = (
        f"CASE WHEN contains({j}, 'E') THEN regexp_replace(regexp_replace("
        f"regexp_extract({j}, '^-?([0-9.]+)E', 1), '[.]', ''), '(?<=.)0+$', '') END"
    )
    exponent = f"CASE WHEN contains({j}, 'E') THEN try_cast(regexp_extract({j}, 'E(-?[0-9]+)$', 1) AS INT) END"
    return sign, digits, exponent


def _with_texts(df: DataFrame, values: dict[str, str], render) -> DataFrame:
    """Add one text column per ``out: value`` pair in three staged projections.

    ``render(java, sign, digits, exponent)`` gives the SQL of the text from
    Spark's text of the double and its parts; every stage refers to the
    previous one by name.
    """
    names = {out: [f"_{out}_{n}" for n in ("java", "sign", "digits", "exp")] for out in values}
    df = df.withColumns({names[out][0]: F.col(value).cast("string") for out, value in values.items()})
    parts = {}
    for out in values:
        java, sign, digits, exponent = names[out]
        for name, sql in zip((sign, digits, exponent), _digit_sql(f"`{java}`")):
            parts[name] = F.expr(sql)
    df = df.withColumns(parts)
    df = df.withColumns({out: F.expr(render(*[f"`{n}`" for n in names[out]])) for out in values})
    return df.drop(*[n for group in names.values() for n in group])


def _shortest_sql(j: str, s: str, d: str, e: str) -> str:
    special = f"CASE WHEN {j} = 'Infinity' THEN 'inf' WHEN {j} = '-Infinity' THEN '-inf' WHEN {j} = 'NaN' THEN 'nan' END"
    rebuilt = f"concat({s}, CASE WHEN {e} >= -4 AND {e} < 16 THEN {_fixed_sql(d, e)} ELSE {_scientific_sql(d, e)} END)"
    return f"coalesce({special}, CASE WHEN contains({j}, 'E') THEN {rebuilt} ELSE {j} END)"


def _plain_sql(j: str, s: str, d: str, e: str) -> str:
    return f"CASE WHEN contains({j}, 'E') THEN concat({s}, {_fixed_sql(d, e)}) ELSE {j} END"


def with_double_texts(df: DataFrame, values: dict[str, str]) -> DataFrame:
    """Add, per ``out: value`` pair, the shortest round-trip text of the double column ``value``.

    Spark's cast gives the shortest digits but switches to ``d.dddE±n`` below
    1e-3 and from 1e7.  Those cases are rebuilt from the digits and exponent:
    plain decimals for exponents -4..15, otherwise ``d.ddde±NN``.
    """
    return _with_texts(df, values, _shortest_sql)


def with_double_text(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``: the shortest round-trip text of the double column ``value``."""
    return with_double_texts(df, {out: value})


def with_point_texts(df: DataFrame, points: dict[str, tuple[str, str]]) -> DataFrame:
    """Add, per ``out: (lon, lat)``, the canonical ``POINT (lon lat)`` text; null when a part is null."""
    parts = {}
    for out, (lon, lat) in points.items():
        parts[f"_{out}_lon_text"] = lon
        parts[f"_{out}_lat_text"] = lat
    df = with_double_texts(df, parts)
    return df.withColumns(
        {
            out: F.concat(F.lit("POINT ("), F.col(f"_{out}_lon_text"), F.lit(" "), F.col(f"_{out}_lat_text"), F.lit(")"))
            for out in points
        }
    ).drop(*parts)


def with_point_text(df: DataFrame, lon: str, lat: str, out: str) -> DataFrame:
    """Add ``out``: canonical ``POINT (lon lat)`` text; null when either part is null."""
    return with_point_texts(df, {out: (lon, lat)})


def with_plain_decimal_text(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``: the double column ``value`` as a plain decimal, never in exponent form.

    Used when writing points back to CSV, whose point format has no exponent.
    The digits are the shortest round-trip digits.
    """
    return _with_texts(df, {out: value}, _plain_sql)


def with_export_point_text(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the point text ``text`` with exponent-form numbers written as plain decimals.

    Texts without an exponent are kept exactly, spelling included.
    """
    shape = r"^POINT \((\S+) (\S+)\)$"
    a, b = f"_{out}_a", f"_{out}_b"
    has_exponent = F.lower(F.col(text)).rlike(r"[0-9]e[-+]?[0-9]") & F.col(text).rlike(shape)
    df = df.withColumns(
        {
            a: F.when(has_exponent, F.regexp_extract(F.col(text), shape, 1).try_cast("double")),
            b: F.when(has_exponent, F.regexp_extract(F.col(text), shape, 2).try_cast("double")),
        }
    )
    df = with_plain_decimal_text(with_plain_decimal_text(df, a, f"{a}_text"), b, f"{b}_text")
    rebuilt = F.concat(F.lit("POINT ("), F.col(f"{a}_text"), F.lit(" "), F.col(f"{b}_text"), F.lit(")"))
    return df.withColumn(out, F.when(F.col(a).isNotNull(), rebuilt).otherwise(F.col(text))).drop(
        a, b, f"{a}_text", f"{b}_text"
    )


def in_range(lon: Column, lat: Column) -> Column:
    """Longitude within -180..180 and latitude within -90..90, bounds included."""
    return lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0)
