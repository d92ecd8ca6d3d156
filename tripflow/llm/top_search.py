"""Exact search for the vectors with the highest inner products: the threshold algorithm.

Vectors are searched in blocks.  For each dimension a block lists its vectors by value.  A query
reads the lists from the end that suits its sign, scores every vector it meets in full, and stops
when no unread vector can beat the k-th best score so far.  Two limits on unread vectors hold at
once: their values are at most those where reading stopped, and they are no longer than the
block's longest vector, so those that lie far from the query in some dimension score less.

Each task carries the best scores of its queries from block to block, so later blocks stop early.
Queries are sent to the tasks in sets of bounded size; every set reads the vectors once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.common import stored

FOUND = "query int, query_id long, vec_id long, score long"


class Block:
    """Vectors (one per row) with their ids, and for each dimension their order by value."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.single = values.astype(np.float32)
        self.order = np.argsort(values, axis=0).T.copy()
        self.lists = np.take_along_axis(values.T, self.order, axis=1).astype(float)
        self.length = float(np.sqrt((values.astype(float) ** 2).sum(axis=1).max()))

    def scores(self, rows: np.ndarray, query: np.ndarray, norm: float) -> np.ndarray:
        if norm * self.length < 2**24:  # then single precision holds every partial sum exactly, and is faster
            return (self.single[rows] @ query.astype(np.float32)).astype(np.int64)
        return self.values[rows] @ query


class Best:
    """The k best (score, id) of one query; of equal scores the smaller ids."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def floor(self) -> float:
        return float(self.scores[-1]) if len(self.scores) == self.k else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        likely = scores >= self.floor
        scores, ids = np.append(self.scores, scores[likely]), np.append(self.ids, ids[likely])
        best = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[best], ids[best]


def search(block: Block, query: np.ndarray, own_id: int, best: Best, first: int = 32) -> int:
    """Add the block's vectors to ``best`` as far as they count; returns how many were scored.

    Of all lists, those are read on whose next part lowers the limit most for its length.
    """
    n, width = len(block.ids), len(query)
    size, dims = np.abs(query).astype(float), np.arange(width)
    norm = float(np.sqrt((size**2).sum()))
    # The vector of the block's greatest length in the query's direction: the best one there could be
    ideal = size * (block.length / norm) if norm else size
    read = np.zeros(width, np.int64)
    scored = np.zeros(n, bool)

    def values_at(depth: np.ndarray) -> np.ndarray:
        return np.where(query > 0, block.lists[dims, n - 1 - depth], -block.lists[dims, depth])

    now = values_at(read)
    while True:
        gap = np.maximum(ideal - now, 0) ** 2
        limit = min(float(size @ now), norm * block.length - gap.sum() * norm / max(2 * block.length, 1e-9))
        if limit * (1 + 1e-12 * np.sign(limit)) + 1e-6 < best.floor:
            break
        ahead = np.minimum(np.maximum(4 * read, first), n - 1)
        then = values_at(ahead)
        gain = (np.maximum(ideal - then, 0) ** 2 - gap + 1e-9 * size * (now - then)) / np.maximum(ahead - read, 1)
        chosen = np.argsort(-gain)[:4]
        met = np.concatenate([
            block.order[dim, n - 1 - ahead[dim] : n - read[dim]] if query[dim] > 0 else block.order[dim, read[dim] : ahead[dim] + 1] for dim in chosen
        ])
        new = np.zeros(n, bool)
        new[met] = True
        met = np.flatnonzero(new & ~scored)
        scored |= new
        others = met[block.ids[met] != own_id]
        best.add(block.scores(others, query, norm), block.ids[others])
        read[chosen], now[chosen] = ahead[chosen], then[chosen]
        if (read[chosen] == n - 1).any():
            break  # one list was read to its end, and it holds every vector
    return int(scored.sum())


def _blocks(batches: Iterator[pa.RecordBatch], width: int, most: int) -> Iterator[Block]:
    """Blocks of up to ``most`` vectors; shorter vectors end in zeros."""

    def block(rows: pa.Table) -> Block:
        vectors = rows.column("vector").combine_chunks()
        sizes = vectors.value_lengths().to_numpy()
        values = np.zeros((len(sizes), width), np.int64)
        values[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
        return Block(rows.column("vec_id").to_numpy(), values)

    held, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, most):
            held.append(batch.slice(at, most))
            size += held[-1].num_rows
            if size >= most:
                yield block(pa.Table.from_batches(held))
                held, size = [], 0
    if size:
        yield block(pa.Table.from_batches(held))


def whole_vectors(vectors: Column, scale: int) -> Column:
    """Each value times ``scale``, rounded down; null for vectors that are null or hold null or non-finite values."""
    finite = lambda value: value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))
    numbers = vectors.cast("array<double>")
    return F.when(F.forall(numbers, finite), F.transform(numbers, lambda value: F.floor(value * scale)))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, per_set: int = 20_000, per_block: int = 8_192) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: query_id, rank from 1, vec_id and score.

    ``vectors`` has vec_id and vector, a list of whole numbers; null vectors take no part.  Queries are the
    rows for which ``is_query`` holds, and all rows with another id than the query's are searched.  Ties go
    to the smaller id.  Vectors that are too short end in zeros.  Repeated rows are found, and answered, each.
    ``per_set`` bounds the queries that tasks hold at once, ``per_block`` the vectors listed together.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vector").isNotNull()).select(F.col("vec_id").cast("long"), "vector", is_query.alias("is_query"))
    sizes = rows.agg(F.count_if("is_query").alias("queries"), F.max(F.size("vector")).alias("width")).first()
    width, sets = max(sizes.width or 0, 1), -(-sizes.queries // per_set)
    queries = rows.where("is_query").select("vec_id", "vector").repartition(max(sets, 1))
    queries = stored(queries.withColumn("part", F.spark_partition_id()), "search-queries")
    answers = spark.createDataFrame([], FOUND)
    for part in range(sets):
        own = queries.where(F.col("part") == part).select("vec_id", "vector").toArrow()  # at most per_set rows
        held = spark.sparkContext.broadcast(own)

        def find(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            asked = [block for block in _blocks(iter(held.value.to_batches()), width, per_set)]
            best = [Best(k) for block in asked for _ in block.ids]
            ids = np.concatenate([block.ids for block in asked])
            asked = np.concatenate([block.values for block in asked])
            for block in _blocks(batches, width, per_block):
                for query, own_id, found in zip(asked, ids.tolist(), best):
                    search(block, query, own_id, found)
            counts = [len(found.ids) for found in best]
            yield pa.RecordBatch.from_pydict({
                "query": pa.array(np.repeat(np.arange(len(best)), counts), pa.int32()), "query_id": np.repeat(ids, counts),
                "vec_id": np.concatenate([found.ids for found in best]), "score": np.concatenate([found.scores for found in best]),
            })

        found = rows.select("vec_id", "vector").mapInArrow(find, FOUND)
        place = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        answers = answers.unionByName(stored(found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k), "search-answers"), allowMissingColumns=True)
    return answers.select("query_id", "rank", "vec_id", "score") if sets else spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
