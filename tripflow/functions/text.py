"""Text clean-up expressions shared by every loader step.

Everything here returns a ``Column`` built from Spark's native functions, so
the work stays inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming a field: the characters for
# which Python's ``str.isspace`` is true (ASCII controls 0x09-0x0D and
# 0x1C-0x1F, space, NEL, no-break space and the Unicode space separators and
# line/paragraph separators).
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

# The same characters as one string, for character-set trimming.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; keep inner text as is.

    Spark's one-argument ``trim`` only removes the space character, which would
    leave tabs and no-break spaces around a field; ``btrim`` with the full set
    removes any of them without a regular expression.  Null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def is_blank(col: Column) -> Column:
    """True when a (trimmed) field is null or empty."""
    return col.isNull() | (F.length(col) == 0)


def last_line(col: Column) -> Column:
    """The last line of a text after dropping trailing white space.

    Lines are split at line feeds.  Trailing white space (which includes
    trailing empty lines) is removed first.  Null or all-white-space text gives
    null.
    """
    trimmed = F.regexp_replace(col, f"{WHITESPACE_CLASS}+\\z", "")
    tail = F.regexp_extract(trimmed, "([^\\n]*)\\z", 1)
    return F.when(is_blank(trimmed), F.lit(None).cast("string")).otherwise(tail)
