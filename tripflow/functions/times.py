"""Wall-clock trip times, time-of-day buckets and calendar columns.

Trip times are ``timestamp_ntz`` throughout: they carry no zone, so neither
the session time zone nor daylight-saving changes move them.  Only casts and
field extraction on ``timestamp_ntz`` are used, never zone-aware formatting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Y-M-D H:M:S with a four-digit year and one- or two-digit other fields.
TRIP_TIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
)

# Time-of-day buckets: first hour of each six-hour bucket and its name.
TIME_BUCKETS = [(0, "night"), (6, "morning"), (12, "afternoon"), (18, "evening")]


def parse_trip_time(text: Column) -> Column:
    """Parse a trimmed ``Y-M-D H:M:S`` text into ``timestamp_ntz``, else null.

    Impossible calendar dates, hour 24, minute or second 60 and year 0 give
    null, as does any other shape (bare dates, ``T`` separators, fractions).
    """
    fields = F.split(text, "[- :]")
    year, month, day, hour, minute, second = [F.get(fields, i).try_cast("int") for i in range(6)]
    ts = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    ok = text.rlike(TRIP_TIME_PATTERN) & (year >= 1) & (second <= 59)
    return F.when(ok, ts)


def trip_time_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text of a whole-second ``timestamp_ntz``."""
    return F.substring(ts.cast("string"), 1, 19)


def time_bucket(ts: Column) -> Column:
    """Bucket name by the wall-clock hour: 0-5 night, 6-11 morning, 12-17 afternoon, else evening."""
    hour = F.hour(ts)
    expr = None
    for (_, name), (next_start, _) in zip(TIME_BUCKETS, TIME_BUCKETS[1:] + [(24, None)]):
        cond = hour < next_start
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def day_date(ts: Column) -> Column:
    """Calendar day of a wall-clock time."""
    return ts.cast("date")


def week_start(day: Column) -> Column:
    """The Monday on or before a day."""
    return F.trunc(day, "week")
