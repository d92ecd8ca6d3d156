"""The text operators applied to whole tables: functions of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import (
    decontamination, jaccard_join, language_id, license_scan, packing, private_data, quality_rules, top_search,
)
from tripflow.llm.common import read


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    return quality_rules.quality_report(read(spark, folder, "documents"))


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096 ids."""
    return packing.pack(read(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def doc_remainder(parts: int) -> Column:
    """A fixed fold of each document: CRC-32 of its id's decimal text, modulo ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(-1))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    docs = read(spark, folder, "documents")
    model = language_id.fit(docs.where(doc_remainder(4) != 2))
    return language_id.identify(docs, model).select(
        "doc_id", (doc_remainder(4) == 2).alias("held_out"), "lang_pred", "score", "accepted"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark questions found in documents, re-parameterised ones included."""
    return decontamination.find_questions(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has personal data, by form and by learned context."""
    return private_data.private_spans(read(spark, folder, "documents")).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("by_form", 256).alias("base_sha256"), "spans", "n_secret"
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents, with the share of each notice that is there."""
    return license_scan.find_notices(read(spark, folder, "documents"))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The class of similar documents that each document belongs to, and its number of links."""
    return jaccard_join.similar_documents(read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others, by inner product in steps of 1/1024."""
    vectors = read(spark, folder, "embeddings").select("vec_id", top_search.whole_vectors(F.col("embedding"), 1024).alias("vector"))
    return top_search.top_matches(vectors, F.col("vec_id") % 100 == 0)
