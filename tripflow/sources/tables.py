"""Read the loader's tables from a folder of Parquet tables.

Each table is read with its declared schema, never an inferred one, so a
type change in the files fails loudly instead of changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of landed_files, landed_trips, stored_trips, ingestion_jobs, job_events, status_watches."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table read as a stream: all files waiting in it are one micro-batch, later ones arrive as new rows."""
    # A file stream takes a folder or a pattern; this pattern also fits a table that is a single file.
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


class Tables:
    """Lazy access to the tables in one folder: ``Tables(spark, folder).stored_trips``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
