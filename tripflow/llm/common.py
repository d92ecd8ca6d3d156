"""Helpers that the text operators share: reading, storing and mapping tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import new_run_dir

FILTER_BITS = 23
SPACE = " \t\n\v\f\r"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    This cuts the lineage in a way that survives lost executors, keeps costly
    Python work from running twice, and tells the optimizer the real size, so
    that it broadcasts the table only when it is small.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: str | None) -> list[bytes]:
    """The words of a text: runs of characters other than the six ASCII white spaces, as UTF-8."""
    return text.encode("utf-8", "replace").split() if text else []


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[dict] | dict | None], schema: str) -> DataFrame:
    """Apply ``function`` to each Arrow batch; it returns columns by name (or several such dicts)."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from mapped(batches)
        release_memory()

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = function(batch)
            for columns in [made] if isinstance(made, dict) else made or ():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[field.name], type=field.type) for field in target], schema=target
                )

    return df.mapInArrow(run, schema)


class WordCodes(dict):
    """64-bit codes of words, computed once per word and task by ``code``; ``most`` bounds the words kept."""

    in_process: list[WordCodes] = []

    def __init__(self, code: Callable[[bytes], int], most: int = 150_000):
        super().__init__()
        self.code, self.most = code, most
        self.in_process.append(self)

    def __missing__(self, word: bytes) -> int:
        made = self[word] = self.code(word)
        return made

    def of(self, found: list[bytes]) -> np.ndarray:
        if len(self) > self.most:
            self.clear()
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


def release_memory() -> None:
    """Give back what a task has gathered: Python processes stay on and serve the tasks of other operators."""
    for codes in WordCodes.in_process:
        codes.clear()
    pa.default_memory_pool().release_unused()


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` codes."""
    n = max(len(codes) - size + 1, 0)
    made = np.full(n, size, np.uint64)
    for at in range(size):
        made = (made ^ codes[at : at + n]) * np.uint64(0x9E3779B97F4A7C15)
        made ^= made >> np.uint64(29)
    return made


def text_chunks(keys: pa.Array, texts: pa.Array, most: int = 200_000) -> Iterator[tuple[list, list[bytes], np.ndarray]]:
    """Texts with a word, several at a time: (their keys, all their words, where each text's words start).

    A chunk ends with the text that takes it to ``most`` words, so array operations are few and bounded.
    """
    of, found, firsts = [], [], []
    for key, text in zip(keys.to_pylist(), texts):
        if own := words(text.as_py()):
            of.append(key)
            firsts.append(len(found))
            found += own
            if len(found) >= most:
                yield of, found, np.array(firsts)
                of, found, firsts = [], [], []
    if found:
        yield of, found, np.array(firsts)


def map_groups(df: DataFrame, keys: list[str], function: Callable[[dict[str, list]], dict], schema: str) -> DataFrame:
    """Apply ``function`` to the columns (as lists) of each group of rows with equal ``keys``.

    Unlike a grouped pandas function this costs little per group, so it suits many small groups.
    The caller bounds the groups' size.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(schema))
    columns = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: dict[str, list] = {field.name: [] for field in target}
        current, rows = None, []

        def finish() -> None:
            for name, values in function(dict(zip(columns, map(list, zip(*rows))))).items():
                made[name].extend(values)

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(made[field.name], field.type) for field in target], schema=target)
            for values in made.values():
                values.clear()
            return batch

        for batch in batches:
            of = [batch.column(key).to_pylist() for key in keys]
            for key, row in zip(zip(*of), zip(*(column.to_pylist() for column in batch.columns))):
                if key != current and rows:
                    finish()
                    rows = []
                current = key
                rows.append(row)
            yield flush()
        if rows:
            finish()
        yield flush()

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def hash_filter(df: DataFrame, column: str) -> np.ndarray:
    """A bit for each value of the first bits of a 64-bit hash; its size is fixed, however many rows there are."""
    cell = F.shiftrightunsigned(column, 64 - FILTER_BITS) + 1
    parts = df.groupBy(F.bitmap_bucket_number(cell).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS) + 32768, bool)
    for row in parts.collect():
        found = np.unpackbits(np.frombuffer(bytes(row["bits"]), np.uint8), bitorder="little")
        at = (row["part"] - 1) * 32768
        bits[at : at + len(found)] = found
    return np.packbits(bits)


def in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned hash may be among those the filter was made of; never false for one that is."""
    cells = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8)) & 1 > 0


def may_be_in(keys: DataFrame, column: str) -> Callable[[Column], Column]:
    """A test for 64-bit hashes: true for all in ``column`` of ``keys`` and for few others.

    Rows that fail it need not be moved by a join with ``keys``.
    """
    held = keys.sparkSession.sparkContext.broadcast(hash_filter(keys, column))

    @F.pandas_udf("boolean")
    def test(values: pd.Series) -> pd.Series:
        return pd.Series(in_filter(held.value, values.to_numpy().astype(np.int64).view(np.uint64)))

    return test
