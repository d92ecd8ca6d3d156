"""Exact search, compared with all inner products."""

import random

from pyspark.sql import functions as F

from tripflow.llm.top_search import top_matches, whole_vectors

VECTORS = "vec_id long, vector array<long>"


def best_of_all(rows, k):
    made = []
    for query_id, query in rows:
        if query_id % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, vector)), vec_id) for vec_id, vector in rows if vec_id != query_id)
            made += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(scores[:k], 1)]
    return sorted(made)


def test_search_equals_all_products(spark):
    rng = random.Random(7)
    centres = [[rng.randint(-900, 900) for _ in range(6)] for _ in range(4)]
    rows = [(i, [value + rng.randint(-20, 20) for value in centres[i % 4]]) for i in range(400)]
    rows += [(i, [5, 5, 0, 0, 0, 0]) for i in range(400, 600)] + [(600, [0] * 6), (610, [10**9, 0, 0, 0, 0, -(10**9)])]  # ties, zeros, large
    vectors = spark.createDataFrame(rows, VECTORS).repartition(3)
    found = top_matches(vectors, F.col("vec_id") % 10 == 0, k=5, per_set=25, per_block=64)
    assert sorted(map(tuple, found.collect())) == best_of_all(rows, 5)


def test_odd_vectors(spark):
    rows = [(0, [1, 2]), (10, [1]), (10, [1]), (3, None), (4, [])]
    vectors = spark.createDataFrame([(*row, 1) for row in rows], VECTORS + ", score int")
    found = sorted(map(tuple, top_matches(vectors, F.col("vec_id") % 10 == 0).collect()))
    assert found == [(0, 1, 10, 1), (0, 2, 10, 1), (0, 3, 4, 0), (10, 1, 0, 1), (10, 1, 0, 1), (10, 2, 4, 0), (10, 2, 4, 0)]
    assert top_matches(vectors, F.lit(False)).count() == 0 == top_matches(vectors.limit(0), F.lit(True)).count()


def test_values_are_rounded_down_and_bad_vectors_left_out(spark):
    rows = [([0.5, -0.0001],), ([float("nan")],), ([float("inf")],), ([None],), (None,)]
    found = spark.createDataFrame(rows, "v array<float>").select(whole_vectors(F.col("v"), 1024)).collect()
    assert [row[0] for row in found] == [[512, -1], None, None, None, None]
