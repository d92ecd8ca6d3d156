"""Find stretches of a text in which the same words keep coming round.

A run is a longest stretch of words that repeats with some period at least twice:
``a b c a b c a``.  Texts are read block by block.  For every size 2**k each completed
aligned block of words becomes a catcher, which watches for the block to recur 2**(k+1) - 1
to 2**(k+2) - 2 words later.  Every repeated passage (square) holds a whole block of the
size that belongs to its period, so no period is missed.  What neighbouring catchers see at
one distance is one stretch; its ends are then compared word by word, in halving steps.

A text of n words costs some n log n comparisons of numbers, done for many texts at once.
"""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.common import map_batches, text_chunks

MIX = np.uint64(0x9E3779B97F4A7C15)
RUNS = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def doubled(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all stretches of ``2 * size`` numbers from those of ``size``."""
    made = (hashes[:-size] * MIX) ^ (hashes[size:] + (hashes[:-size] >> np.uint64(31)))
    made *= MIX
    return made ^ (made >> np.uint64(29))


def caught(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first block, last block, distance) of neighbouring blocks that all recur at that distance."""
    blocks = len(hashes) // size + 1
    padded = np.concatenate([hashes, np.zeros((blocks + 4) * size - len(hashes), np.uint64)])
    ahead = np.lib.stride_tricks.sliding_window_view(padded[2 * size - 1 :], 2 * size)[::size][:blocks]
    own = padded[: blocks * size : size]
    found = np.flatnonzero((ahead == own[:, None]) & (own != 0)[:, None])
    block, distance = found // (2 * size), found % (2 * size) + 2 * size - 1
    order = np.lexsort((block, distance))
    block, distance = block[order], distance[order]
    breaks = np.flatnonzero((np.diff(block) != 1) | (np.diff(distance) != 0))
    first, last = np.append(0, breaks + 1), np.append(breaks, len(block) - 1)
    return (block[first], block[last], distance[first]) if len(block) else (block, block, distance)


def find_runs(codes: np.ndarray, longest: int, least: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all runs of at least ``least`` numbers, by start and end.

    ``codes`` are positive; no run is longer than ``longest``.  The period is the smallest one.
    """
    levels = [codes.astype(np.uint64)]
    made = [np.zeros((3, 0), np.int64)]
    size = 1
    while 2 * (2 * size - 1) <= min(longest, len(codes)):
        first, last, period = caught(levels[-1], size)
        start, end = first * size, (last + 1) * size  # each number from start to end recurs a period later
        for step, hashes in zip([size >> k for k in range(1, len(levels))], levels[-2::-1]):
            for at, edge in ((start - step, start), (end, end)):
                inside = (at >= 0) & (at + period < len(hashes))
                same = inside & (hashes[np.where(inside, at, 0)] == hashes[np.where(inside, at + period, 1)])
                edge += np.where(same, step if edge is end else -step, 0)
        found = np.stack([start, end + period, period])
        made.append(found[:, found[1] - found[0] >= np.maximum(least, 2 * period)])
        levels.append(doubled(levels[-1], size))
        size *= 2
    start, end, period = np.concatenate(made, axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)  # the same stretch also has multiples of its period
    return start[new], end[new], period[new]


def numbered(words: list[bytes]) -> np.ndarray:
    """Equal words as equal numbers from 1."""
    numbers: defaultdict = defaultdict(lambda: len(numbers) + 1)
    return np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, its ``runs`` by start and period, and the text ``collapsed``.

    ``docs`` has doc_id and text; other columns are left out.  Words are numbered from 0.  Runs have at least
    12 words and two periods.  ``collapsed`` keeps the first period of each run only, its words joined by one
    space.  Null and empty texts have no words and no runs; repeated rows are searched each.  A very long text
    is searched whole, which takes about 8 bytes per word for every power of two up to its length.
    """

    def search(batch: pa.RecordBatch):
        rows = pa.array(range(batch.num_rows))
        empty = [at for at, text in enumerate(batch.column("text").to_pylist()) if not text or not text.split()]
        ids = batch.column("doc_id")
        if empty:
            yield {"doc_id": ids.take(empty), "n_words": [0] * len(empty), "runs": [[]] * len(empty), "collapsed": [""] * len(empty)}
        for of, found, firsts in text_chunks(rows, batch.column("text"), 100_000):
            sizes = np.diff([*firsts, len(found)])
            # A number of its own after each text keeps runs inside it
            codes = np.insert(numbered(found), firsts[1:], np.arange(1, len(of), dtype=np.uint64) + np.uint64(1 << 63))
            start, end, period = find_runs(codes, int(sizes.max()))
            begins = firsts + np.arange(len(of))
            text = np.searchsorted(begins, start, "right") - 1
            again = np.zeros(len(codes) + 1, np.int64)
            np.add.at(again, start + period, 1)
            np.add.at(again, end, -1)
            kept = np.cumsum(again) == 0
            bounds = np.searchsorted(text, np.arange(len(of) + 1))
            order = np.lexsort((period, start))
            listed = list(zip((start - begins[text])[order].tolist(), (end - start)[order].tolist(), period[order].tolist()))
            runs = [[dict(zip(("start", "length", "period"), run)) for run in listed[a:b]] for a, b in itertools.pairwise(bounds)]
            collapsed = []
            for at, first, size, own in zip(begins.tolist(), firsts.tolist(), sizes.tolist(), runs):
                words = found[first : first + size]
                collapsed.append(b" ".join(itertools.compress(words, kept[at : at + size].tolist()) if own else words).decode())
            yield {"doc_id": ids.take(of), "n_words": sizes, "runs": runs, "collapsed": collapsed}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), search, RUNS)


def run_report(found: DataFrame) -> DataFrame:
    """``periodic_runs`` in figures: the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"], -run["start"], -run["period"], run.alias("run"))))["run"]
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return found.select("*", longest.alias("longest")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words",
    )
