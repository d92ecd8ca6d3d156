"""Chat conversations as token ids with a loss mask.

Each turn's text is encoded by itself and control ids are put around it, so no
text can produce one.  Control strings that occur in a text are escaped, so the
conversation can also be printed and read back.  Positions and the loss mask
follow from running sums of the turns' lengths.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.common import map_batches

# The vocabulary's split pattern, and its size with the end-of-text id.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FIRST_CONTROL = 50_257

OPEN = {"system": "<<SYS>>", "user": "[INST]", "assistant": "[/INST]"}
ROLE, ROLE_END, END = "[ROLE]", "[/ROLE]", "</s>"  # other roles are spelled out; every turn ends with END
CONTROL = (*OPEN.values(), ROLE, ROLE_END, END)
CONTROL_ID = {text: FIRST_CONTROL + at for at, text in enumerate(CONTROL)}
OPENED_ROLE = {CONTROL_ID[text]: role for role, text in OPEN.items()}

_rest = "|".join(re.escape(text[1:]) for text in CONTROL)
_ESCAPE = re.compile(rf"([<\[])(?=\\*(?:{_rest}))")
_UNESCAPE = re.compile(rf"([<\[])\\(?=\\*(?:{_rest}))")


def escape(text: str) -> str:
    """Put a backslash after the first character of each control string, escaped ones included."""
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


_codecs: dict = {}


def codec(path: str):
    """The byte-level encoding of this Python process for the rank file."""
    if path not in _codecs:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _codecs[path] = tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _codecs[path]


def encode_turn(encoding, role: str, text: str) -> tuple[array, int, int]:
    """(ids of the turn, first and end position of its text)."""
    if role in OPEN:
        ids = array("I", [CONTROL_ID[OPEN[role]]])
    else:
        ids = array("I", [CONTROL_ID[ROLE], *encoding.encode_ordinary(escape(role)), CONTROL_ID[ROLE_END]])
    start = len(ids)
    ids.extend(encoding.encode_ordinary(escape(text)))
    end = len(ids)
    ids.append(CONTROL_ID[END])
    return ids, start, end


def format_turns(conversations: DataFrame, ranks: str, learn: str = "assistant") -> DataFrame:
    """The turns of each conversation in order, as ids with their place in the conversation.

    Columns: conv_id, position (from 0), ids (unsigned 32-bit little-endian), start (ids of the
    conversation before the turn), loss_from and loss_to (places under the loss mask; equal if
    none).  Rows are taken by turn, then role and text; null turns come first, null texts and roles
    are empty.  Repeated rows are turns of their own.  A conversation's rows stream through one
    task, so its length is not bounded by memory.
    """

    def encode(batch: pa.RecordBatch) -> dict:
        encoding = codec(ranks)
        made: dict[str, list] = {"ids": [], "text_from": [], "text_to": []}
        for role, text in zip(batch.column("role").to_pylist(), batch.column("text")):
            for name, value in zip(made, encode_turn(encoding, role or "", text.as_py() or "")):
                made[name].append(value.tobytes() if name == "ids" else value)
        return {name: batch.column(name) for name in ("conv_id", "turn", "role", "order")} | made

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, position, start = object(), 0, 0
        for batch in batches:
            rows = []
            columns = (batch.column(name).to_pylist() for name in ("conv_id", "role", "ids", "text_from", "text_to"))
            for conv_id, role, ids, text_from, text_to in zip(*columns):
                if conv_id != conv:
                    conv, position, start = conv_id, 0, 0
                learned = role == learn
                rows.append((position, start, start + text_from, start + (text_to if learned else text_from)))
                position += 1
                start += len(ids) // 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("ids"), *(pa.array(column, pa.int64()) for column in zip(*rows))]
                if rows else [pa.array([], field.type) for field in target],
                schema=target,
            )

    target = pa.schema(
        [("conv_id", pa.int64()), ("ids", pa.binary())]
        + [(name, pa.int64()) for name in ("position", "start", "loss_from", "loss_to")]
    )
    turns = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text",
        F.sha2(F.concat_ws("\n", "role", "text"), 256).alias("order"),
    )
    encoded = map_batches(
        turns, encode, "conv_id long, turn long, role string, order string, ids binary, text_from long, text_to long"
    )
    return (
        encoded.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "order")
        .mapInArrow(place, "conv_id long, ids binary, position long, start long, loss_from long, loss_to long")
    )


class ReadBack:
    """Digests of one conversation, read from its ids turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.n_turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def turn(self, encoding, data: bytes, start: int, loss_from: int, loss_to: int) -> None:
        ids = array("I")
        ids.frombytes(data)
        text = lambda part: encoding.decode_bytes(part.tolist()).decode("utf-8")
        head = ids.index(CONTROL_ID[ROLE_END]) if ids[0] == CONTROL_ID[ROLE] else 0
        role = unescape(text(ids[1:head])) if head else OPENED_ROLE[ids[0]]
        printed = text(ids[head + 1 : -1])
        self.turns.update(f"{role}\n{unescape(printed)}\n".encode())
        learned = unescape(text(ids[loss_from - start : loss_to - start]))
        self.loss.update(learned.encode())
        self.loss_chars += len(learned)
        self.formatted_chars += len(printed) + len(END)
        self.formatted_chars += len(ROLE + escape(role) + ROLE_END) if head else len(OPEN[role])
        self.n_turns += 1

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
            "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.formatted_chars,
        }


def conversation_digests(formatted: DataFrame, ranks: str) -> DataFrame:
    """What ``format_turns`` made, read back: one row per conversation."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = codec(ranks)
        current: ReadBack | None = None
        for batch in batches:
            done = []
            columns = (batch.column(name).to_pylist() for name in ("conv_id", "ids", "start", "loss_from", "loss_to"))
            for conv_id, *turn in zip(*columns):
                if current is None or current.conv_id != conv_id:
                    if current:
                        done.append(current.row())
                    current = ReadBack(conv_id)
                current.turn(encoding, *turn)
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()])

    return formatted.mapInArrow(digest, schema)
