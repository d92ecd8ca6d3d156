"""Shared fixtures: a local Spark session and the test table folders.

The folder holding the table sets (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
import tempfile

import pytest
from pyspark.sql import Row, SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tripflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripflow-test-"))
    yield session
    session.stop()


def normalize(value):
    """A comparable, hashable form of a result value (floats to 9 significant digits,
    JSON objects compared as parsed values)."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        v = float(value)
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, str) and value.startswith("{"):
        try:
            return "json:" + json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value


def sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def as_rows(rows) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=sort_key)
