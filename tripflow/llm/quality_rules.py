"""Text quality rules whose cutoffs follow each language and source.

Every document is measured (share of symbols, of repeated lines, of repeated
wording, mean word length).  For each measure a mergeable KLL quantile sketch
is built per language and source; sketches of the sources merge into one per
language and one for all.  A document is rejected when a measure lies far
outside the middle of its own group.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tripflow.llm.common import SPACE, stored

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

# Measure: the least half-width of the middle of a group, so that a group whose
# documents are all alike does not reject small deviations.
LEAST_SPREAD = {"symbol_share": 0.01, "repeated_lines": 0.08, "repeated_wording": 0.08, "word_length": 0.4}


def measure_text(text: str | None) -> tuple[int, int, int, int, int, int]:
    """(words, their characters, symbols, repeated lines, words in repeated 3-word windows, lines with a word)."""
    if not text:
        return 0, 0, 0, 0, 0, 0
    found = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    windows = list(zip(found, found[1:], found[2:]))
    distinct = set(windows)
    repeated = 0
    if len(distinct) < len(windows):
        counts = Counter(windows)
        covered = -1  # last word position already counted
        for start, window in enumerate(windows):
            if counts[window] > 1:
                repeated += start + 2 - max(covered, start - 1)
                covered = start + 2
    return (
        len(found),
        len(text) - sum(map(text.count, SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
    )


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def measure(texts: pa.Array) -> pa.Array:
    made = zip(*(measure_text(text.as_py()) for text in texts)) if len(texts) else [[]] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in made], COUNTS)


def _shares(counts: str) -> dict[str, Column]:
    count = lambda name: F.col(f"{counts}.{name}")
    return {
        "symbol_share": F.try_divide(count("n_symbols"), count("word_chars")),
        "repeated_lines": F.try_divide(count("n_dup_lines"), count("n_lines")),
        "repeated_wording": F.try_divide(count("n_repeat_words"), count("n_words")),
        "word_length": F.try_divide(count("word_chars"), count("n_words")),
    }


def fails_base(counts: str) -> Column:
    """Too short, or mostly repeated wording, whatever the group."""
    n, repeated = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    return (n < 50) | (100 * repeated > 50 * n)


def group_limits(measured: DataFrame, reach: float = 5.0, settled: int = 200) -> DataFrame:
    """Lower and upper limit of each measure per (lang, source).

    ``measured`` has lang, source and the struct ``counts``.  The limits are
    ``reach`` half-widths (median to upper or lower quartile) from the median.
    A group of n documents has its own limits by the share n / (n + ``settled``)
    and its language's by the rest; a language's blend with those of all
    documents in the same way, so no single document switches a group's limits.
    """
    shares = _shares("counts")
    sketches = (
        measured.where(~fails_base("counts"))
        .groupBy("lang", "source")
        .agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(share).alias(name) for name, share in shares.items()))
    )
    sketches = stored(sketches, "quality-sketches")
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(name).alias(name) for name in shares)]

    def limits(level: str) -> list[Column]:
        made = []
        for name in shares:
            low, middle, high = (F.kll_sketch_get_quantile_double(name, F.lit(rank)) for rank in (0.25, 0.5, 0.75))
            least = F.lit(LEAST_SPREAD[name])
            made += [
                (middle - reach * F.greatest(middle - low, least)).alias(f"{name}_from"),
                (middle + reach * F.greatest(high - middle, least)).alias(f"{name}_to"),
            ]
        return [(F.col("n") / (F.col("n") + settled)).alias(f"{level}_share"), F.struct(*made).alias(level)]

    by_lang = sketches.groupBy("lang").agg(*merged).select(F.col("lang").alias("of_lang"), *limits("by_lang"))
    of_all = sketches.groupBy(F.lit(1).alias("one")).agg(*merged).select("one", *limits("of_all"))

    def blended(name: str) -> Column:
        wider = F.col("by_lang_share") * F.col(f"by_lang.{name}") + (1 - F.col("by_lang_share")) * F.col(f"of_all.{name}")
        return (F.col("own_share") * F.col(f"own.{name}") + (1 - F.col("own_share")) * wider).alias(name)

    return stored(
        sketches.select("lang", "source", F.lit(1).alias("one"), *limits("own"))
        .join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
        .join(of_all, "one")
        .select("lang", "source", F.struct(*(blended(f"{name}_{end}") for name in shares for end in ("from", "to"))).alias("limits")),
        "quality-limits",
    )


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``; groups without limits are judged by the base rules alone."""
    group = limits.select(F.col("lang").alias("_of_lang"), F.col("source").alias("_of_source"), F.col("limits").alias("_limits"))
    inside = F.lit(True)
    for name, share in _shares("counts").items():
        inside &= share.between(F.col(f"_limits.{name}_from"), F.col(f"_limits.{name}_to"))
    return (
        measured.join(
            group,
            F.col("lang").eqNullSafe(F.col("_of_lang")) & F.col("source").eqNullSafe(F.col("_of_source")),
            "left",
        )
        .withColumn("base_failed", fails_base("counts"))
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
        .drop("_of_lang", "_of_source", "_limits")
    )


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail.  Null languages and sources
    are groups of their own.  Repeated rows are judged each.
    """
    measured = stored(docs.select("doc_id", "lang", "source", measure("text").alias("counts")), "quality-counts")
    judged = judge(measured, group_limits(measured))
    return judged.select("doc_id", *(f"counts.{name}" for name in COUNTS[:-1]), "base_failed", "kept", "lang", "source")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns.

    Texts are measured a second time instead of being joined with the verdicts,
    so no text is shuffled.
    """
    row = docs.select(F.struct("*").alias("row"), "lang", "source", measure("text").alias("counts"))
    limits = group_limits(stored(row.select("lang", "source", "counts"), "quality-counts"))
    return judge(row, limits).where("kept").select("row.*")
