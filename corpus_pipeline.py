"""From raw documents to packed training sequences, stage by stage.

Low-quality texts go, one document of each group of similar ones stays, documents
with benchmark questions go, personal data is masked, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm.common import read, stored
from tripflow.llm.decontamination import drop_contaminated
from tripflow.llm.jaccard_join import keep_one_of_each
from tripflow.llm.packing import pack
from tripflow.llm.private_data import mask_private_data
from tripflow.llm.quality_rules import keep_good
from tripflow.llm.queries import vocabulary


# Documents are long, some very long, so fewer of them than by default go to a Python worker at a time.
BATCH_LIMITS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 1000,
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20,
}


def _bound_batches(spark: SparkSession) -> None:
    for name, limit in BATCH_LIMITS.items():
        spark.conf.set(name, limit)


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    _bound_batches(spark)
    return keep_good(docs)


def similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    _bound_batches(spark)
    return keep_one_of_each(docs)


def benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    _bound_batches(spark)
    return drop_contaminated(docs, read(spark, folder, "benchmark"))


def private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    _bound_batches(spark)
    return mask_private_data(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    _bound_batches(spark)
    return pack(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality),
    ("similar documents", similar),
    ("benchmark decontamination", benchmark),
    ("personal data", private),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to ``documents``; each one's result is stored and read by the next."""
    before = {name: spark.conf.get(name) for name in BATCH_LIMITS}
    docs = read(spark, folder, "documents")
    try:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    finally:
        for name, limit in before.items():
            spark.conf.set(name, limit)
    return docs
