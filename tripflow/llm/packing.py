"""Pack tokenized documents into few fixed-length training sequences.

Only the histogram of piece lengths reaches the driver: at most one count per
length up to the sequence length.  Best-fit decreasing runs over those counts,
placing whole groups of equal pieces into whole groups of equally filled
sequences.  Pieces then take the planned places by joining on their length and
their rank within it.
"""

from __future__ import annotations

import bisect
import re
import zlib
from array import array

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripflow.llm.common import map_batches, stored

END_OF_DOCUMENT = 1
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit bytes.

    The vocabulary splits at white space, so each distinct word is encoded once
    and kept; ``most`` bounds the words kept at a time.
    """

    def __init__(self, path: str, most: int = 300_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.most = most
        self.known: dict[bytes, bytes] = {}
        # Latin letters that lower case and normalization leave as one letter, as the model spells them
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        letters = (chr(code) for code in range(0xAA, 0x250) if chr(code).isalpha() and len(chr(code).lower()) == 1)
        self.spelling = {ord(letter): spell(letter)[0][0] for letter in letters}
        self.plain = re.compile("[A-Za-z" + "".join(map(chr, self.spelling)) + "]+")

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if self.plain.fullmatch(text):  # one unit to the tokenizer: go straight to its model, which is faster
            small = text.lower()
            spelled = small if small.isascii() else small.translate(self.spelling)
            return array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()
        if text[-1] in ".," and self.plain.fullmatch(text, 0, len(text) - 1):
            return self[word[:-1]] + self[word[-1:]]
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __getitem__(self, word: bytes) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = self.known[word] = self._encode_word(word)
        return ids

    def encode(self, text: str | None) -> bytes:
        words = text.encode("utf-8", "replace").split() if text else []
        if len(self.known) > self.most:
            self.known.clear()
        known = self.known
        return b"".join([known[word] if word in known else self[word] for word in words])


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of this Python process for the vocabulary file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 4096) -> DataFrame:
    """Each document's ids and an end id, cut every ``capacity`` ids. Null texts are empty."""
    end = array("I", [END_OF_DOCUMENT]).tobytes()

    def cut(batch: pa.RecordBatch) -> dict:
        made: dict[str, list] = {name: [] for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encoder(vocabulary).encode(text.as_py()) + end
            for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[start : start + 4 * capacity]
                for name, value in zip(made, (doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part))):
                    made[name].append(value)
        return made

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), cut, PIECES)


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts of lengths.

    Returns runs (length, first_rank, n, first_sequence, per_sequence, offset): the ``n`` pieces of
    that length from ``first_rank`` on fill consecutive sequences, ``per_sequence`` in each, from
    ``offset`` on.  Their number depends on ``capacity``, not on how many pieces there are.
    """
    groups: dict[int, list[tuple[int, int]]] = {}  # free ids: (first sequence, sequences)
    free: list[int] = []
    runs = []
    sequences = 0

    def put(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in groups:
                groups[room] = []
                bisect.insort(free, room)
            groups[room].append((first, n))

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            at = bisect.bisect_left(free, length)
            if at == len(free):
                n = max(1, left // (capacity // length))
                put(capacity, sequences, n)
                sequences += n
                continue
            room = free[at]
            first, n = groups[room].pop()
            if not groups[room]:
                del groups[room], free[at]
            each = min(room // length, left)
            used = min(n, left // each)
            runs.append((length, rank, used * each, first, each, capacity - room))
            put(room - each * length, first, used)
            put(room, first + used, n - used)
            rank += used * each
            left -= used * each
    return runs


def ranked_within_length(pieces: DataFrame, total: int, rows_per_group: int = 100_000) -> DataFrame:
    """``pieces`` with ``rank`` from 0 within each length; a common length is numbered in many groups."""
    groups = total // rows_per_group + 1
    keyed = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        keyed.groupBy("length", "part").count()
        .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    )
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    return (
        keyed.withColumn("at", F.row_number().over(order) - 1)
        .join(firsts, ["length", "part"])
        .withColumn("rank", F.col("first") + F.col("at"))
        .drop("part", "first", "at")
    )


def pack(docs: DataFrame, vocabulary: str, capacity: int = 4096) -> DataFrame:
    """One row per piece: which ids it holds and its place (``sequence_id``, ``offset``).

    Only documents longer than ``capacity`` are cut.  Repeated rows are packed each.
    """
    pieces = stored(token_pieces(docs, vocabulary, capacity), "packing-pieces")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs = docs.sparkSession.createDataFrame(
        plan_slots(histogram, capacity),
        "length long, first_rank long, n long, first_sequence long, per_sequence long, offset long",
    )
    slots = runs.groupBy("length").agg(
        F.collect_list(F.struct("first_rank", "n", "first_sequence", "per_sequence", "offset")).alias("runs")
    )
    run = F.filter("runs", lambda r: (F.col("rank") >= r.first_rank) & (F.col("rank") < r.first_rank + r.n))[0]
    place = F.col("rank") - F.col("run.first_rank")
    return (
        ranked_within_length(pieces, sum(histogram.values()))
        .join(slots, "length")
        .withColumn("run", run)
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("run.first_sequence") + F.floor(place / F.col("run.per_sequence"))).alias("sequence_id"),
            (F.col("run.offset") + F.pmod(place, F.col("run.per_sequence")) * F.col("length")).alias("offset"),
        )
    )
