"""Language identification by the nearest of several centroids per language.

Texts become normalised TF-IDF vectors of letter pairs and triples.  A bounded
sample of labelled documents per language is clustered; every text takes the
language of the centroid with the highest cosine, and counts as rejected when it
lies farther from it than nearly all sampled texts do.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.common import map_batches, stored

SIZE = 4096  # cells that letter groups are hashed to
UNDETERMINED = "und"

_letters: list[np.ndarray] = []


def letter_codes(text: str) -> np.ndarray:
    """Code points with letters in lower case and everything else 0."""
    if not _letters:
        table = np.zeros(0x110000, np.uint32)
        for code in range(0x33480):  # no letters are assigned beyond
            if chr(code).isalpha():
                table[code] = ord(chr(code).lower()[0])
        _letters.append(table)
    return _letters[0][np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]


def term_weights(text: str | None) -> np.ndarray | None:
    """Damped counts of letter pairs and triples; None without a letter."""
    codes = letter_codes(text or "")
    if not codes.any():
        return None
    codes = np.concatenate([np.zeros(1, np.uint32), codes, np.zeros(1, np.uint32)])
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
    cells = np.concatenate([pairs >> np.uint32(20), triples >> np.uint32(20)])
    return np.log1p(np.bincount(cells, minlength=SIZE)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, clusters: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from far-apart first centroids: (centroids, each row's cosine to its own)."""
    centroids = rows[:1]
    while len(centroids) < min(clusters, len(rows)):
        centroids = np.vstack([centroids, rows[(rows @ centroids.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        own = (rows @ centroids.T).argmax(axis=1)
        centroids = np.vstack([_unit(rows[own == k].mean(axis=0)) if (own == k).any() else centroids[k] for k in range(len(centroids))])
    return centroids, (rows @ centroids.T).max(axis=1)


def sample_per_language(labelled: DataFrame, per_language: int) -> DataFrame:
    """At most ``per_language`` rows (lang, cell, text) of each language, picked by hash of doc_id."""
    draw = F.xxhash64("doc_id")
    cell = F.pmod(draw, F.lit(per_language))
    rows = labelled.where("lang is not null and doc_id is not null")
    picked = stored(rows.groupBy("lang", cell.alias("cell")).agg(F.min(F.struct(draw, "doc_id")).alias("row")), "language-sample")
    picked = picked.select(F.col("lang").alias("of_lang"), "cell", F.col("row.doc_id").alias("of_doc"))
    found = rows.join(picked, (rows.doc_id == picked.of_doc) & (rows.lang == picked.of_lang))
    return found.select("lang", "cell", "text").dropDuplicates(["lang", "cell"])


class Centroids:
    def __init__(self, langs: list[str], rows: np.ndarray, limits: np.ndarray, idf: np.ndarray):
        self.langs, self.rows, self.limits, self.idf = langs, rows, limits, idf

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, cosine, whether it is near enough)."""
        weights = term_weights(text)
        if weights is None or not self.langs:
            return UNDETERMINED, 0.0, False
        cosines = self.rows @ _unit(weights * self.idf)
        best = int(cosines.argmax())
        return self.langs[best], float(min(max(cosines[best], 0.0), 1.0)), bool(cosines[best] >= self.limits[best])


def fit(labelled: DataFrame, per_language: int = 400, clusters: int = 4) -> Centroids:
    """Centroids from at most ``per_language`` documents of each language (columns doc_id, text, lang)."""

    def weigh(batch: pa.RecordBatch) -> dict:
        kept = [(lang, cell, w.tobytes()) for lang, cell, text in zip(*(c.to_pylist() for c in batch.columns))
                if (w := term_weights(text)) is not None]
        return dict(zip(("lang", "cell", "weights"), zip(*kept))) if kept else {"lang": [], "cell": [], "weights": []}

    def count(batch: pa.RecordBatch) -> dict:
        rows = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.float32).reshape(-1, SIZE)
        return {"n": [len(rows)], "found": [(rows > 0).sum(axis=0).astype(np.int64).tobytes()]}

    weights = stored(map_batches(sample_per_language(labelled, per_language), weigh, "lang string, cell long, weights binary"), "language-weights")
    counts = map_batches(weights.select("weights"), count, "n long, found binary").collect()
    found = sum((np.frombuffer(row.found, np.int64) for row in counts), np.zeros(SIZE, np.int64))
    idf = np.log((1 + sum(row.n for row in counts)) / (1 + found)).astype(np.float32) + 1

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("cell")
        rows = _unit(np.frombuffer(b"".join(group["weights"]), np.float32).reshape(-1, SIZE) * idf)
        made, cosines = cluster(rows, clusters)
        limit = float(np.quantile(cosines, 0.01)) * 0.8
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [row.astype(np.float32).tobytes() for row in made], "nearest": limit})

    made = sorted(weights.groupBy("lang").applyInPandas(centroids, "lang string, centroid binary, nearest double").collect())
    rows = np.frombuffer(b"".join(row.centroid for row in made), np.float32).reshape(-1, SIZE)
    return Centroids([row.lang for row in made], rows, np.array([row.nearest for row in made]), idf)


def identify(docs: DataFrame, model: Centroids) -> DataFrame:
    """doc_id, lang_pred, score and accepted for every row.

    Null texts and texts without a letter are ``und`` with score 0, and so is every text when nothing was learned.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> dict:
        found = [held.value.predict(text.as_py()) for text in batch.column(1)]
        langs, scores, accepted = zip(*found) if found else ((), (), ())
        return {"doc_id": batch.column(0), "lang_pred": langs, "score": scores, "accepted": accepted}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), predict, "doc_id long, lang_pred string, score double, accepted boolean")
