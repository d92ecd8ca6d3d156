"""Running totals over an ordered key without putting a whole group in one task.

A plain ``sum().over(partitionBy(key).orderBy(pos))`` sends every row of a
key to one task; one key (one uploaded file, say) may hold a large share of
all rows.  Here rows are cut into chunks of at most ``chunk_size`` positions:
chunk sums are aggregated (map-side combined), a small window over the chunk
sums gives each chunk its starting offset, and the per-row running sum is
taken within its chunk only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 20


def running_totals(
    df: DataFrame,
    keys: list[str],
    position: str,
    measures: list[str],
    chunk_size: int = DEFAULT_CHUNK,
    tiebreak: list[str] | None = None,
) -> DataFrame:
    """Add ``<m>_running`` for each measure: its sum over rows of the same keys up
    to and including this row in the order (``position``, *``tiebreak``), which
    must be unique per key.  Chunks are ranges of ``position``."""
    chunk = F.floor(F.col(position) / F.lit(chunk_size)).alias("_chunk")
    chunked = df.select("*", chunk)
    sums = chunked.groupBy(*keys, "_chunk").agg(*[F.sum(m).alias(m) for m in measures])
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *keys, "_chunk", *[F.coalesce(F.sum(m).over(before), F.lit(0)).alias(f"_{m}_offset") for m in measures]
    )
    upto = Window.partitionBy(*keys, "_chunk").orderBy(position, *(tiebreak or [])).rowsBetween(
        Window.unboundedPreceding, 0
    )
    joined = chunked.join(offsets, [*keys, "_chunk"])
    return joined.select(
        *df.columns,
        *[(F.col(f"_{m}_offset") + F.sum(m).over(upto)).alias(f"{m}_running") for m in measures],
    )
