"""Landed files: admission by name, header audit, job registration, record scan.

All of these work on the per-file table (one row per uploaded file) except
``csv_scan``, which selects the records of files whose header passes.  The
per-file table is small next to the records; joins against it are left to
adaptive execution, which broadcasts it when it is small and splits a file
that holds a large share of all records when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.text import is_blank, strip_ws
from tripflow.schemas import TRIP_FIELDS

# Names the header of an uploaded file must hold, in sorted order.
REQUIRED_HEADER = sorted(TRIP_FIELDS)
HEADER_ERROR = "CSV header must be exactly: [" + ", ".join(f"'{n}'" for n in REQUIRED_HEADER) + "]"

# Execution modes a job may request.
EXECUTION_MODES = ["local", "spark"]
DEFAULT_EXECUTION_MODE = "local"

_COMMA_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def file_status(landed_files: DataFrame) -> DataFrame:
    """Every file-level check in one projection (no joins): admission by name,
    base name, stem, effective source name, normalised mode and header verdict."""
    name = F.col("original_filename")
    stem = F.regexp_replace(name, r"\.[^.]*\z", "")
    mode = normalized_mode(F.col("execution_mode"))
    header_ok = header_passes(F.col("header_line"))
    staged = landed_files.select(
        "file_id",
        "job_id",
        "path",
        "landed_at",
        name.alias("file_name"),
        stem.alias("stem"),
        F.when(is_blank(F.col("source_name")), stem).otherwise(F.col("source_name")).alias("source_name"),
        F.coalesce(F.lower(name).endswith(".csv"), F.lit(False)).alias("admitted"),
        mode.alias("execution_mode"),
        header_ok.alias("header_ok"),
    )
    return staged.withColumns(
        {
            "registered": F.col("admitted") & F.col("execution_mode").isin(EXECUTION_MODES),
            "error_message": F.when(F.col("header_ok"), F.lit(None).cast("string")).otherwise(F.lit(HEADER_ERROR)),
        }
    )


def file_manifest(landed_files: DataFrame) -> DataFrame:
    """Admitted files (name ends in ``.csv``, any case) with base name, stem and source name."""
    return file_status(landed_files).where("admitted").select(
        "file_id", "job_id", "file_name", "stem", "source_name", "landed_at"
    )


def header_names(header_line: Column) -> Column:
    """The column names of a header line, parsed as one CSV record."""
    line = F.regexp_replace(header_line, "^\\uFEFF", "")
    line = F.regexp_replace(line, "\\r\\z", "")
    fields = F.split(line, _COMMA_OUTSIDE_QUOTES, -1)
    return F.transform(
        fields,
        lambda f: F.when(
            f.rlike('^".*"\\z'), F.regexp_replace(F.regexp_extract(f, '^"(.*)"\\z', 1), '""', '"')
        ).otherwise(f),
    )


def header_passes(header_line: Column) -> Column:
    """True when a header line names exactly the five required columns (any order)."""
    required = F.array(*[F.lit(n) for n in REQUIRED_HEADER])
    names = header_names(header_line)
    ok = header_line.isNotNull() & (F.array_sort(F.array_distinct(names)) == required)
    return F.coalesce(ok, F.lit(False))


def csv_header_audit(landed_files: DataFrame) -> DataFrame:
    """Per file: whether its header holds exactly the five required names, and the error if not."""
    return file_status(landed_files).select("file_id", "header_ok", "error_message")


def normalized_mode(mode: Column) -> Column:
    """Requested execution mode trimmed and lower-cased; null means the default."""
    return F.when(mode.isNull(), F.lit(DEFAULT_EXECUTION_MODE)).otherwise(F.lower(strip_ws(mode)))


def job_register(landed_files: DataFrame) -> DataFrame:
    """One queued job per admitted file whose requested mode is accepted, counters at zero."""
    zero = F.lit(0).cast("bigint")
    return file_status(landed_files).where("registered").select(
        "job_id",
        "file_id",
        "source_name",
        F.col("file_name").alias("original_filename"),
        "execution_mode",
        F.lit("queued").alias("status"),
        zero.alias("rows_total"),
        zero.alias("rows_processed"),
        zero.alias("rows_failed"),
    )


def registered_files(landed_files: DataFrame) -> DataFrame:
    """Registered jobs with their file's landing time and header verdict."""
    return file_status(landed_files).where("registered").select(
        "job_id",
        "file_id",
        "path",
        "source_name",
        F.col("file_name").alias("original_filename"),
        "execution_mode",
        "header_ok",
        "error_message",
        "landed_at",
    )


def loadable_files(landed_files: DataFrame) -> DataFrame:
    """Files with a registered job and a passing header: the files a load reads."""
    return file_status(landed_files).where(F.col("registered") & F.col("header_ok")).select(
        "file_id", "job_id", "landed_at", "execution_mode"
    )


def csv_scan(landed_files: DataFrame, landed_trips: DataFrame) -> DataFrame:
    """Records of files whose header passes the audit, fields exactly as stored."""
    passing = file_status(landed_files).where("header_ok").select("file_id")
    return landed_trips.join(passing, "file_id", "left_semi").select("file_id", "line_no", *TRIP_FIELDS)
