"""The manifest's digests, compared with trees built node by node."""

import hashlib
import random

from pyspark.sql import functions as F

from tripflow.llm.merkle import audit

DOCS = "doc_id long, source string, lang string, n_chars int, text string, tree string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in values))


def top_and_proofs(nodes):
    proofs, below = [[] for _ in nodes], [[at] for at in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 3, len(nodes))) for at in range(0, len(nodes), 3)]
        for run in runs:
            for node in run:
                for at in below[node]:
                    proofs[at] += [nodes[other] for other in run if other != node]
        below = [[at for node in run for at in below[node]] for run in runs]
        nodes = [digest(*(nodes[node] for node in run)) for run in runs]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda row: (row[0], leaf(row))):
        groups.setdefault(row[1], []).append(row)
    sources = sorted(groups, key=lambda source: (source is not None, (source or "").encode()))
    trees = [top_and_proofs([leaf(row) for row in groups[source]]) for source in sources]
    root, last = top_and_proofs([top for top, _ in trees])
    return sorted(
        (row[0], leaf(row), subroot, root, digest(*proof, *above))
        for source, (subroot, proofs), above in zip(sources, trees, last) for row, proof in zip(groups[source], proofs)
    )


def test_manifest_equals_trees_built_node_by_node(spark):
    rng = random.Random(5)
    rows = [(i * 3, rng.choice(["hot", "hot", "", None, "é", f"s{i}"]), None, i, rng.choice([None, "", "x\ny", "long " * 5000])) for i in range(700)]
    rows += rows[:3]  # repeated rows are leaves of their own
    for some in (rows, rows[:1], rows[:4]):
        docs = spark.createDataFrame([(*row, "another column") for row in some], DOCS)
        found = audit(docs, F.translate("text", "\n", "")).collect()
        assert sorted(row[:5] for row in found) == expected(some)
        changed = {row[0] for row in some if row[4] == "x\ny"}
        assert {r.doc_id for r in found if not r.verified} == changed == {r.doc_id for r in found if r.folded_root != r.root}


def test_manifest_of_no_rows(spark):
    assert audit(spark.createDataFrame([], DOCS), F.col("text")).count() == 0
