"""Find benchmark questions in documents, also with other numbers, names or units.

Words become canonical: numbers, names and units turn into typed slots, and names
or numbers in a row into one.  Runs of canonical words of every question are hashed;
documents are scanned for runs in a fixed-size filter of those hashes, and the few
that pass are joined with the questions.  A question counts as found when its runs
line up over most of its words, words more or less between them aside, and each of
its slot values stands for one value throughout.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.common import WordCodes, hash_filter, in_filter, map_batches, stored, text_chunks, window_hashes, words

NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(?:%|st|nd|rd|th)?")
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces "
    "pound pounds ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours "
    "day days week weeks month months year years cent cents dollar dollars euro euros degree degrees percent "
    "metre metres meter meters kilometre kilometres kilometer kilometers".split()
)
_UNIT_WORDS = frozenset(map(str.encode, UNITS))
EDGES = ".,;:!?\"'()[]{}<>*_#&|…«»“”‘’-"

# The low three bits of a word's code: whether it ends a sentence, and its slot type.
ENDS, SLOTS = np.uint64(1), np.uint64(6)
NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = 2, 4, 6


def word_code(word: bytes) -> int:
    if word.isalpha() and word.islower() and word not in _UNIT_WORDS:
        return xxhash.xxh64_intdigest(word) & ~7
    text = word.decode()
    core = text.strip(EDGES)
    small = core.lower()
    if NUMBER.fullmatch(core):
        kind = NUMBER_SLOT
    elif small in UNITS:
        kind = UNIT_SLOT
    else:
        kind = NAME_SLOT if len(core) > 1 and core[0].isupper() and core[1:].islower() else 0
    return xxhash.xxh64_intdigest(small) & ~7 | kind | (text[-1:] in ".!?:" or text.endswith((".\"", "!\"", "?\"")))


_codes = WordCodes(word_code)


class Canonical:
    """The words of several texts with names or numbers in a row as one slot; ``firsts`` are the positions where texts start.

    A capitalised word is a name unless it starts the text or a sentence.
    """

    def __init__(self, found: list[bytes], firsts: list[int] | np.ndarray):
        codes = _codes.of(found)
        kinds = codes & SLOTS
        starts = np.ones(len(codes), bool)
        starts[1:] = (codes[:-1] & ENDS) > 0
        starts[firsts] = True
        kinds[starts & (kinds == NAME_SLOT)] = 0
        alone = starts | (kinds == 0) | (kinds == UNIT_SLOT)
        alone[1:] |= kinds[1:] != kinds[:-1]
        self.found = found
        self.at = np.flatnonzero(alone)  # where each slot or other word starts
        self.ends = np.append(self.at[1:], len(codes))
        self.kinds = kinds[self.at]
        self.literal = codes[self.at] & ~np.uint64(7)
        for i in np.flatnonzero(self.ends - self.at > 1):
            self.literal[i] = xxhash.xxh64_intdigest(self.value(i)) & ~7
        self.firsts = np.searchsorted(self.at, firsts)

    def value(self, i: int) -> str:
        return " ".join(word.decode().strip(EDGES).lower() for word in self.found[self.at[i] : self.ends[i]])

    def windows(self, sizes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hashes, positions, sizes) of all runs of each size; runs may reach over the start of a text.

        Runs with fewer than half of their words outside slots are hashed with their own values, as their
        form says too little.
        """
        slots = self.kinds > 0
        general = np.where(slots, self.kinds, self.literal)
        before = np.concatenate([[0], np.cumsum(slots)])
        hashes, positions, of_size = [], [], []
        for size in sizes:
            n = max(len(slots) - size + 1, 0)
            vague = 2 * (before[size : size + n] - before[:n]) > size
            hashes.append(np.where(vague, window_hashes(self.literal, size), window_hashes(general, size)))
            positions.append(np.arange(n))
            of_size.append(np.full(n, size))
        return np.concatenate(hashes), np.concatenate(positions), np.concatenate(of_size)

    def row(self, key: int, first: int, at: int, size: int, code: np.uint64) -> tuple:
        """(key, position of each word or slot in its text, hash, slots with their values) of the run at ``at``."""
        values = [(int(i), self.value(at + i)) for i in np.flatnonzero(self.kinds[at : at + size])]
        return key, (np.append(self.at[at : at + size], self.ends[at + size - 1]) - first).tolist(), int(code.view(np.int64)), values


WINDOWS = "places array<int>, hash long, slots array<struct<at:int,value:string>>"


def _as_columns(rows: list[tuple], key: str) -> dict:
    columns = list(zip(*rows)) or [[], [], [], []]
    slots = [[{"at": at, "value": value} for at, value in row] for row in columns[3]]
    return {key: columns[0], "places": columns[1], "hash": columns[2], "slots": slots}


def question_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Runs of each question: of ``size`` words or slots, or of all when it is shorter."""

    def scan(batch: pa.RecordBatch) -> dict:
        made = []
        for item, text in zip(*(column.to_pylist() for column in batch.columns)):
            found = words(text)
            if found:
                text = Canonical(found, [0])
                own = min(size, len(text.at))
                hashes, positions, _ = text.windows([own])
                made += [(*text.row(item, 0, at, own, code), len(found), own) for code, at in zip(hashes, positions)]
        return _as_columns([row[:4] for row in made], "item_id") | {"n_words": [r[4] for r in made], "size": [r[5] for r in made]}

    rows = benchmark.select(F.col("item_id").cast("long"), "text")
    return stored(map_batches(rows, scan, f"item_id long, {WINDOWS}, n_words long, size int"), "benchmark-windows")


def matches(bits: np.ndarray, sizes: list[int], keys: list, found: list[bytes], firsts: np.ndarray) -> list[tuple]:
    """Rows of the runs that pass the filter, in several texts whose words are in ``found``."""
    if not found or not sizes:
        return []
    texts = Canonical(found, firsts)
    hashes, positions, of_size = texts.windows(sizes)
    passed = np.flatnonzero(in_filter(bits, hashes))
    made = []
    for i in passed:
        at, size = positions[i], of_size[i]
        text = np.searchsorted(texts.firsts, at, "right") - 1
        if text + 1 == len(firsts) or at + size <= texts.firsts[text + 1]:
            made.append(texts.row(keys[text], firsts[text], at, size, hashes[i]))
    return made


def best_place(parts: list[dict], n_words: int) -> tuple[int, int]:
    """(words covered, first word) of the place that covers most of a question, given its ``parts`` by offset.

    Around each part, those at offsets that differ by up to a quarter of the question add the words that are
    not covered yet, the largest first, unless a slot value would stand for two values.
    """
    offsets = [part["offset"] for part in parts]
    slack = n_words // 4 + 1
    best = (0, 0)
    for part in parts:
        near = parts[bisect_left(offsets, part["offset"] - slack) : bisect_right(offsets, part["offset"] + slack)]
        near = sorted(near, key=lambda other: (other is not part, -len(other["covered"]), abs(other["offset"] - part["offset"])))
        covered: set[int] = set()
        stands_for: dict[str, str] = {}
        first = (n_words, 0)
        for other in near:
            new = set(other["covered"]) - covered
            values = [(value["asked"], value["found"]) for value in other["values"] if value["at"] in new]
            merged = stands_for | dict(values)
            if new and all(merged[asked] == found for asked, found in [*stands_for.items(), *values]):
                covered |= new
                stands_for = merged
                first = min(first, (min(new), other["offset"]))
            if not covered or len(covered) == n_words:
                break
        best = max(best, (len(covered), -first[1]))
    return best[0], -best[1]


def find_questions(docs: DataFrame, benchmark: DataFrame, size: int = 8, least: float = 0.7) -> DataFrame:
    """Questions found in documents: doc_id, item_id, first_word, covered (share of the question's words).

    One row per document and question, for the place that covers most.  Null and empty texts and
    questions match nothing; repeated questions are found each.
    """
    windows = question_windows(benchmark, size)
    sizes = sorted(row["size"] for row in windows.select("size").distinct().collect())
    held = docs.sparkSession.sparkContext.broadcast(hash_filter(windows, "hash"))

    def scan(batch: pa.RecordBatch) -> dict:
        made = []
        for chunk in text_chunks(batch.column(0), batch.column(1)):
            made += matches(held.value, sizes, *chunk)
        return _as_columns(made, "doc_id")

    hits = map_batches(docs.select(F.col("doc_id").cast("long"), "text"), scan, f"doc_id long, {WINDOWS}")
    asked = windows.select("item_id", "n_words", F.col("places").alias("asked_at"), "hash", F.col("slots").alias("asked"))
    values = F.zip_with("asked", "slots", lambda a, b: F.struct(
        F.get("asked_at", a["at"]).alias("at"), a["value"].alias("asked"), b["value"].alias("found")
    ))
    parts = (
        hits.join(asked, "hash")
        .groupBy("doc_id", "item_id", (F.get("places", F.lit(0)) - F.get("asked_at", F.lit(0))).alias("offset"))
        .agg(
            F.max("n_words").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_set(F.sequence(F.get("asked_at", F.lit(0)), F.element_at("asked_at", -1) - 1)))).alias("covered"),
            F.array_distinct(F.flatten(F.collect_set(values))).alias("values"),
        )
    )
    # A document has at most one part per word and question
    places = (
        parts.groupBy("doc_id", "item_id")
        .agg(F.max("n_words").alias("n_words"), F.sum(F.size("covered")).alias("most"), F.array_sort(F.collect_list(F.struct("offset", "covered", "values"))).alias("parts"))
        .where(F.col("most") >= least * F.col("n_words"))
    )

    def choose(batch: pa.RecordBatch) -> dict:
        sizes = batch.column("n_words").to_pylist()
        best = [best_place(own.as_py(), n) for own, n in zip(batch.column("parts"), sizes)]
        return {"doc_id": batch.column("doc_id"), "item_id": batch.column("item_id"), "first_word": [first for _, first in best],
                "covered": [n / size for (n, _), size in zip(best, sizes)]}

    return map_batches(places, choose, "doc_id long, item_id long, first_word long, covered double").where(F.col("covered") >= least)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no question was found, with all their columns."""
    found = stored(find_questions(docs, benchmark).select(F.col("doc_id").alias("_found_in")).distinct(), "contaminated")
    return docs.join(found, docs["doc_id"] == found["_found_in"], "left_anti")
