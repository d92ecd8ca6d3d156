"""Find and mask personal data: fixed forms, and identifiers known by their context.

E-mail addresses, IP addresses, card and phone numbers are found by form.  They
and key-like strings are the seeds from which contexts are learned.  A context is
a label with its separator, such as ``token = "``, or the one to three words before
a value with a digit, such as ``passport number``.  Over several rounds a context is
scored by the values seen in it and a value by its contexts; values in trusted
contexts are personal data whatever their form.  Words also must lead up to a value
often enough: ``of the`` says nothing about what follows it.
"""

from __future__ import annotations

import bisect
import hashlib
import itertools
import re
import string

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripflow.llm.common import WordCodes, hash_filter, in_filter, map_batches, may_be_in, stored, text_chunks, window_hashes

# E-mail addresses: what may stand before the @, and what must follow
LOCAL = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
FORMS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
KINDS = ("email", *FORMS)
LEARNED = "secret"
LABELLED = re.compile(r"(?<![\w-])([A-Za-z][\w-]*)(\x20?[=:]\x20?[\"']?)([^\s\"'<>]*[^\s\"'<>.,;:!?()])")
KEY_LIKE = re.compile(r"(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])[A-Za-z0-9+/_-]{12,}={0,2}")


# A word with a digit, with the groups of digits that follow it, and how far before it its context may start
NUMBERED = re.compile(r"(?<!\S)[(\"']?([^\s0-9\"'<>=:(]*[0-9](?:[^\s\"'<>]*[^\s\"'<>.,;:!?()])?(?:\x20[0-9][0-9-]*(?![^\s.,;:!?)]))*)")
REACH = 80


def passes_luhn(digits: str) -> bool:
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(value - 9 if value > 9 else value for value in doubled)) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    if kind == "ip":
        parts = (part.lstrip("0") for part in text.split("."))
        return all(len(part) < 4 and int(part or 0) <= 255 for part in parts)
    digits = "".join(filter(str.isdigit, text))
    return 8 <= len(digits) <= 15 if kind == "phone" else 16 <= len(digits) <= 19 and passes_luhn(digits)


def emails(text: str) -> list[tuple[str, int, int]]:
    """Addresses from the left, none overlapping.  Each @ is looked at once, so time grows with the text's length."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        free = at + 1
        if start < at and (domain := DOMAIN.match(text, free)):
            found.append(("email", start, free := domain.end()))
        at = text.find("@", free)
    return found


def spans_by_form(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind, then start."""
    found = emails(text)
    for kind, form in FORMS.items():
        if kind == "phone" and "+" not in text:
            continue
        found += [(kind, *match.span()) for match in form.finditer(text) if is_valid(kind, match[0])]
    return found


def words_before(text: str, at: int) -> list[str]:
    """One to three plain words that lead up to a place in the same sentence, as contexts from short to long."""
    near = text[max(at - REACH, 0) : at].split()
    if at > REACH:
        near = near[1:]  # its start may be cut off
    made: list[str] = []
    for word in reversed(near[-3:]):
        if not word.isalpha():
            break
        made.append(f"{word.lower()} {made[-1]}" if made else word.lower())
    return made


def values_in_context(text: str, known: list[tuple[str, int, int]]) -> list[dict]:
    """Values with a context: place and context, whether they are seeds and whether their form tells them already."""
    found = []
    if "=" in text or ":" in text:
        found += [(*match.span(3), [match[1].lower() + match[2].replace(" ", "")]) for match in LABELLED.finditer(text)]
    found += [(*match.span(1), words_before(text, match.start())) for match in NUMBERED.finditer(text)]
    starts = sorted((start, end) for _, start, end in known)
    reached = list(itertools.accumulate((end for _, end in starts), max))
    made = []
    for start, end, contexts in found:
        before = bisect.bisect_left(starts, (end,))
        by_form = before > 0 and reached[before - 1] > start
        value = text[start:end]
        key = hashlib.blake2b(value.encode("utf-8", "replace"), digest_size=16).hexdigest()
        seed = by_form or bool(KEY_LIKE.fullmatch(value))
        made += [{"start": start, "end": end, "context": context, "value": key, "seed": seed, "by_form": by_form} for context in contexts]
    return made


SCANNED = (
    "doc_id long, text_key long, n_email long, n_ip long, n_card long, n_phone long, by_form string, "
    "in_context array<struct<start:long,end:long,context:string,value:string,seed:boolean,by_form:boolean>>"
)


def scan(docs: DataFrame) -> DataFrame:
    """One row per document: what its text has by form, and its values in a context."""

    def find(batch: pa.RecordBatch) -> dict:
        made: dict[str, list] = {name: [] for name in (*(f"n_{kind}" for kind in KINDS), "by_form", "in_context")}
        for value in batch.column("text"):
            text = value.as_py() or ""
            found = spans_by_form(text)
            kinds = [kind for kind, _, _ in found]
            for kind in KINDS:
                made[f"n_{kind}"].append(kinds.count(kind))
            made["by_form"].append(",".join(f"{kind}:{start}:{end}" for kind, start, end in found))
            made["in_context"].append(values_in_context(text, found))
        return {"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key")} | made

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return stored(map_batches(rows, find, SCANNED), "private-scan")


def trusted_contexts(in_context: DataFrame, rounds: int = 3, least_score: float = 0.6, least_seeds: int = 3) -> DataFrame:
    """Contexts whose values are mostly identifiers.

    ``in_context`` has context, value and seed.  A context's score is the mean score of its distinct
    values, with one unscored value added; a value's is 1 for seeds and else its best context's.
    """
    edges = stored(in_context.groupBy("context", "value").agg(F.max("seed").alias("seed")), "private-values")
    # Contexts with too few seeds cannot come to be trusted and leave the graph at once
    known = edges.where("seed").groupBy("context").count().where(F.col("count") >= least_seeds)
    edges = stored(edges.join(known.select("context"), "context"), "private-contexts")
    score = F.sum("score") / (F.count("*") + 1)
    contexts = edges.withColumn("score", F.col("seed").cast("double")).groupBy("context").agg(
        score.alias("trust"), F.sum(F.col("seed").cast("long")).alias("seeds")
    )
    for _ in range(rounds):
        contexts = stored(contexts, "private-trust")
        values = edges.join(contexts.select("context", "trust"), "context").groupBy("value").agg(
            F.when(F.max("seed"), F.lit(1.0)).otherwise(F.max("trust")).alias("score")
        )
        contexts = edges.join(values, "value").groupBy("context").agg(
            score.alias("trust"), F.sum(F.col("seed").cast("long")).alias("seeds")
        )
    return stored(contexts.where((F.col("trust") >= least_score) & (F.col("seeds") >= least_seeds)).select("context"), "private-trusted")


_codes = WordCodes(lambda word: xxhash.xxh64_intdigest(word.decode("utf-8", "replace").lower()))


def leading_words(docs: DataFrame, contexts: DataFrame, least_share: float = 0.2) -> DataFrame:
    """Of the contexts made of words, those followed by a value in at least ``least_share`` of all their places.

    ``contexts`` has context and n, the number of its values.  Every text is searched for them.
    """

    def hashed(batch: pa.RecordBatch) -> dict:
        found = [context.encode().split() for context in batch.column("context").to_pylist()]
        keys = [int(window_hashes(_codes.of(words), len(words)).view(np.int64)[0]) for words in found]
        return {"context": batch.column("context"), "n": batch.column("n"), "key": keys}

    keys = stored(map_batches(contexts.select("context", "n"), hashed, "context string, n long, key long"), "context-keys")
    held = docs.sparkSession.sparkContext.broadcast(hash_filter(keys, "key"))

    def count(batch: pa.RecordBatch) -> list[dict]:
        made = []
        for _, words, firsts in text_chunks(batch.column("text"), batch.column("text")):
            codes, text = _codes.of(words), np.repeat(np.arange(len(firsts)), np.diff([*firsts, len(words)]))
            places = []
            for size in range(1, 4):
                hashes = window_hashes(codes, size)
                inside = text[: len(hashes)] == text[size - 1 : size - 1 + len(hashes)]
                places.append(hashes[inside & in_filter(held.value, hashes)])
            found, counts = np.unique(np.concatenate(places), return_counts=True)
            made.append({"key": found.view(np.int64), "places": counts})
        return made

    places = map_batches(docs.select("text"), count, "key long, places long").groupBy("key").agg(F.sum("places").alias("places"))
    return keys.join(places, "key").where(F.col("n") >= least_share * F.col("places")).select("context")


def private_spans(docs: DataFrame) -> DataFrame:
    """One row per document: counts by form, ``by_form`` and ``spans`` (kind:start:end, comma-joined).

    Places count code points.  Spans by form come by kind and start, then learned ones, which never
    overlap them.  Null texts are empty.  Also returns ``text_key``, a hash of the text.
    """
    scanned = scan(docs)
    one = scanned.where(F.size("in_context") > 0).select("doc_id", "text_key", F.explode("in_context").alias("one"))
    one = one.select("doc_id", "text_key", "one.*")
    trusted = trusted_contexts(one)
    is_label = F.col("context").rlike("[=:]")
    words = one.join(trusted.where(~is_label), "context").groupBy("context").agg(F.count("*").alias("n"))
    trusted = stored(trusted.where(is_label).unionByName(leading_words(docs, words)), "private-contexts-kept")
    learned = (
        one.where("not by_form")
        .join(trusted, "context")
        .groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text"))
        .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("learned"))
    )
    texts = F.transform("learned", lambda span: F.concat_ws(":", F.lit(LEARNED), span["start"], span["end"]))
    own = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_text"))
    return scanned.drop("in_context").join(learned, own, "left").select(
        "doc_id", "text_key", "n_email", "n_ip", "n_card", "n_phone", "by_form",
        F.coalesce(F.size("learned"), F.lit(0)).cast("long").alias(f"n_{LEARNED}"),
        F.concat_ws(",", F.when(F.col("by_form") != "", F.col("by_form")), F.array_join(texts, ",")).alias("spans"),
    )


def mask_text(text: str, spans: str) -> str:
    """Each span replaced by its kind in angle brackets; where spans overlap, the first in place counts."""
    found = sorted((int(start), -int(end), kind) for kind, start, end in (span.split(":") for span in spans.split(",")))
    parts, at = [], 0
    for start, end, kind in found:
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, -end)
    return "".join(parts) + text[at:]


@F.pandas_udf(StringType())
def _masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([mask_text(text, found) if found else text for text, found in zip(texts, spans)], dtype=object)


def mask_private_data(docs: DataFrame) -> DataFrame:
    """All documents with personal data masked in ``text`` and ``n_chars`` recounted; other columns stay."""
    found = private_spans(docs).where("spans != ''").select(F.col("doc_id").alias("of_doc"), "text_key", "spans")
    found = stored(found.dropDuplicates(["of_doc", "text_key"]), "private-spans")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("key"))
    # Only texts that may have spans are moved by the join
    likely = may_be_in(found, "text_key")(F.col("key"))
    own = F.col("row.doc_id").cast("long").eqNullSafe(F.col("of_doc")) & (F.col("key") == F.col("text_key"))
    some = rows.where(likely).join(found, own, "left").select(
        "row", F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(_masked("row.text", "spans")).alias("masked")
    )
    made = rows.where(~likely).select("row", F.col("row.text").alias("masked")).unionByName(some)
    changed = {"text": F.col("masked"), "n_chars": F.length("masked")}
    return made.select(*(
        changed.get(field.name, F.col(f"row.`{field.name}`")).cast(field.dataType).alias(field.name) for field in docs.schema
    ))
