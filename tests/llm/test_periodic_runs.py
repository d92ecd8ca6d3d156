"""Runs of repeated words, compared with a plain search of every period."""

import random

import numpy as np

from tripflow.llm.periodic_runs import find_runs, periodic_runs, run_report


def every_run(words, least):
    """(start, end, period) by trying each period from the smallest on."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((*ends, period) for ends, period in found.items())


def test_runs_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(800):
        n, kinds, least = rng.randrange(90), rng.choice([1, 2, 3, 30]), rng.choice([2, 12])
        words = [rng.randint(1, kinds) for _ in range(n)]
        if n and rng.random() < 0.6:  # a repeated end
            first, period = rng.randrange(n), rng.randint(1, n)
            words = [words[i if i < first else first + (i - first) % min(period, n - first)] for i in range(n)]
        found = zip(*(part.tolist() for part in find_runs(np.array(words, np.uint64), n, least)))
        assert list(found) == every_run(words, least)


def test_documents_are_searched_alone_and_whole(spark):
    long = " ".join(f"w{i % 7000}" for i in range(20_000))
    rows = [(1, "a b c " * 5), (2, "a b c " * 5), (2, "a b c " * 5), (3, None), (4, ""), (5, " \n\t "), (6, "x " + "é ü\n" * 6 + "y"), (7, long)]
    docs = spark.createDataFrame([(*row, "kept out") for row in rows], "doc_id long, text string, runs string")
    found = sorted((r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs).collect())
    assert found[:-1] == [
        (1, 15, [(0, 15, 3)], "a b c"), (2, 15, [(0, 15, 3)], "a b c"), (2, 15, [(0, 15, 3)], "a b c"),
        (3, 0, [], ""), (4, 0, [], ""), (5, 0, [], ""), (6, 14, [(1, 12, 2)], "x é ü y"),
    ]
    assert found[-1][:3] == (7, 20_000, [(0, 20_000, 7000)]) and found[-1][3] == " ".join(f"w{i}" for i in range(7000))
    assert periodic_runs(docs.limit(0)).count() == 0


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a " * 12 + "b " + "c d " * 6 + "e"), (2, "no run")], "doc_id long, text string")
    first, second = sorted(run_report(periodic_runs(docs)).collect())
    assert first[:6] == (1, 2, 0, 12, 1, 12_000) and second[1:6] == (0, None, None, None, None)
