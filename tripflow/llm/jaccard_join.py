"""Similar documents by the Jaccard similarity of their word shingles: a chosen-path join.

Each distinct set of shingles has a signature of min-hash tokens.  Sets that
share a token, sampled anew at every node, go down the same path; buckets that
are still large are split again, small ones are compared by brute force, and
several runs reach the wanted recall.  Signatures only propose groups: inside a
group every pair of sets is compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.common import WordCodes, map_batches, map_groups, may_be_in, stored, text_chunks, unused_name, window_hashes
from tripflow.llm.components import components

TOKENS = 128
FIRST_DEPTH, MOST_DEPTH = 2, 6
SECOND_BRANCH = 0.5  # chance that a node samples a second token

_codes = WordCodes(xxhash.xxh64_intdigest)
_random = np.random.default_rng(20)
_factors = (_random.integers(0, 2**32, TOKENS, np.uint32) | np.uint32(1))[:, None]
_shifts = _random.integers(0, 2**32, TOKENS, np.uint32)[:, None]


def shingle_set(hashes: np.ndarray) -> np.ndarray:
    return np.unique((hashes >> np.uint64(32)).astype(np.uint32))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low half of each min-hash; two sets agree in a place with the chance of their similarity."""
    least = np.full(TOKENS, 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[None, start : start + 4096] * _factors + _shifts).min(axis=1))
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16)


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def branch(paths: np.ndarray, signatures: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Paths of the next depth: (rows that take the branch, their new paths), for one or two sampled tokens."""
    draw = mix(paths)
    made = []
    for at, taken in ((0, np.ones(len(paths), bool)), (8, (draw >> np.uint64(40)) < int(SECOND_BRANCH * 2**24))):
        rows = np.flatnonzero(taken)
        place = (draw[rows] >> np.uint64(at)) % np.uint64(TOKENS)
        token = signatures[rows, place.astype(np.int64)].astype(np.uint64)
        made.append((rows, mix(paths[rows] ^ mix(place << np.uint64(16) | token | np.uint64(1 << 40)))))
    return made


def runs_for(recall: float, similarity: float) -> int:
    """Runs after which a pair at the threshold shares a last bucket with the wanted chance."""
    meet = 1.0
    for _ in range(MOST_DEPTH):
        meet = 1 - (1 - similarity * meet) * (1 - SECOND_BRANCH * similarity * meet)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def first_paths(signatures: np.ndarray, runs: int) -> list[list[int]]:
    """For each set its paths at the first depth, over all runs."""
    made: list[list[int]] = [[] for _ in signatures]
    for run in range(runs):
        level = [(np.arange(len(signatures)), np.full(len(signatures), run + 1, np.uint64))]
        for _ in range(FIRST_DEPTH):
            level = [(rows[kept], paths) for rows, old in level for kept, paths in branch(old, signatures[rows])]
        for rows, paths in level:
            for row, path in zip(rows.tolist(), paths.view(np.int64).tolist()):
                made[row].append(path)
    return made


def shingled(docs: DataFrame, size: int, runs: int) -> DataFrame:
    """doc_id, set_key, signature, paths and shingles of every text with a word; shorter texts are one shingle."""

    def scan(batch: pa.RecordBatch) -> list[dict]:
        made = []
        for keys, found, firsts in text_chunks(batch.column(0), batch.column(1)):
            codes = _codes.of(found)
            hashes = window_hashes(codes, size)
            sets = []
            for start, end in zip(firsts, [*firsts[1:], len(found)]):
                own = hashes[start : end - size + 1] if end - start >= size else window_hashes(codes[start:end], end - start)
                sets.append(shingle_set(own))
            signatures = np.array([signature(own) for own in sets])
            made.append({
                "doc_id": keys, "set_key": [xxhash.xxh64_intdigest(own.tobytes()) - 2**63 for own in sets],
                "signature": [own.tobytes() for own in signatures], "paths": first_paths(signatures, runs),
                "shingles": [own.tobytes() for own in sets],
            })
        return made

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return stored(map_batches(rows, scan, "doc_id long, set_key long, signature binary, paths array<long>, shingles binary"), "shingles")


def in_block_pairs(rows: DataFrame, key: str, n: Column, most: int) -> DataFrame:
    """Deal each group into blocks of about ``most`` rows and repeat the rows for every pair of blocks.

    Any two rows of a group meet in some (``key``, i, j), and none of these is larger than two blocks.
    """
    blocks = F.ceil(n / most)
    block = F.pmod(F.xxhash64("set_key"), blocks)
    dealt = rows.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return dealt.select("*", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).drop("other")


def close_groups(columns: dict[str, list], least: float) -> dict:
    """Edges that join the sets of a bucket whose signatures agree in a share of ``least`` places or more.

    A breadth-first search: each set reached is compared with those not reached yet.
    """
    keys = columns["set_key"]
    signatures = np.frombuffer(b"".join(columns["signature"]), np.uint16).reshape(-1, TOKENS)
    rest = np.arange(len(keys))
    edges: dict[str, list] = {"a": [], "b": []}
    while len(rest):
        root, rest = int(rest[0]), rest[1:]
        queue = [root]
        while queue and len(rest):
            near = (signatures[rest] == signatures[queue.pop()]).mean(axis=1) >= least
            reached, rest = rest[near], rest[~near]
            queue += reached.tolist()
            edges["a"] += [keys[i] for i in reached]
            edges["b"] += [keys[root]] * len(reached)
    return edges


def proposed_groups(scanned: DataFrame, similarity: float, most: int = 5000) -> DataFrame:
    """node and component of sets that may have a similar one."""
    rows = scanned.select("set_key", F.explode("paths").alias("path")).distinct()
    done = []

    def split(batch: pa.RecordBatch) -> list[dict]:
        paths = batch.column("path").to_numpy().view(np.uint64)
        found = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, TOKENS)
        return [{"set_key": batch.column("set_key").take(pa.array(taken)), "path": new.view(np.int64)} for taken, new in branch(paths, found)]

    def signatures_of(members: DataFrame) -> DataFrame:
        return scanned.where(may_be_in(members, "set_key")("set_key")).select("set_key", "signature").dropDuplicates(["set_key"])

    for depth in range(FIRST_DEPTH, MOST_DEPTH + 1):
        # Buckets with the same members are one; those with a single member are done.
        members = F.sum(F.xxhash64("set_key").cast("decimal(38,0)")).alias("members")
        sizes = rows.groupBy("path").agg(F.count("*").alias("n"), members).where("n > 1")
        sizes = stored(sizes.groupBy("n", "members").agg(F.min("path").alias("path")).select("path", "n"), "buckets")
        if depth == MOST_DEPTH:
            done.append(rows.join(sizes, "path"))
            break
        done.append(rows.join(sizes.where(F.col("n") <= most), "path"))
        large = sizes.where(F.col("n") > most)
        if large.isEmpty():
            break
        again = stored(rows.join(large, "path").select("set_key", "path"), "large-buckets")
        again = again.join(signatures_of(again), "set_key").select("set_key", "path", "signature")
        rows = stored(map_batches(again, split, "set_key long, path long").distinct(), "paths")
    buckets = done[0]
    for other in done[1:]:
        buckets = buckets.unionByName(other)
    buckets = stored(buckets, "bucket-members")
    compared = in_block_pairs(buckets.join(signatures_of(buckets), "set_key"), "path", F.col("n"), most)
    # Four standard errors of the agreement of two signatures below the threshold
    least = similarity - 4 * math.sqrt(similarity * (1 - similarity) / TOKENS)
    return components(map_groups(compared.drop("n"), ["path", "i", "j"], lambda group: close_groups(group, least), "a long, b long"))


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right."""
    common = np.intersect1d(np.unique(np.concatenate(left)), np.unique(np.concatenate(right)))
    counts = np.zeros((len(left), len(right)), np.float32)

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        values = np.concatenate(sets)
        at = np.minimum(np.searchsorted(common, values), len(common) - 1)
        kept = common[at] == values
        return np.repeat(np.arange(len(sets)), [len(own) for own in sets])[kept], at[kept]

    if len(common):
        sides = places(left), places(right)
        for start in range(0, len(common), 4096):
            tables = []
            for (row, at), sets in zip(sides, (left, right)):
                table = np.zeros((len(sets), min(4096, len(common) - start)), np.float32)
                inside = (at >= start) & (at < start + 4096)
                table[row[inside], at[inside] - start] = 1
                tables.append(table)
            counts += tables[0] @ tables[1].T
    return counts


def exact_links(group: dict[str, list], similarity: float) -> dict:
    """For each set its linked documents in the other sets of the group, and an edge for each newly joined set."""
    i, j = group["i"][0], group["j"][0]
    keys, copies = np.array(group["set_key"]), np.array(group["copies"])
    sets = [np.frombuffer(own, np.uint32) for own in group["shingles"]]
    sizes, blocks = np.array([len(own) for own in sets]), np.array(group["block"])
    left, right = np.flatnonzero(blocks == i), np.flatnonzero(blocks == j)
    made: dict[str, list] = {"a": [], "b": [], "links": []}
    if not len(left) or not len(right):
        return made
    shared = shared_counts([sets[k] for k in left], [sets[k] for k in right])
    linked = shared >= similarity * (sizes[left][:, None] + sizes[right][None, :] - shared) - 1e-3
    if i == j:
        np.fill_diagonal(linked, False)
    links = np.zeros(len(keys), np.int64)
    links[left] += linked @ copies[right]
    if i != j:
        links[right] += linked.T @ copies[left]
    root = np.arange(len(keys))
    near = np.zeros((len(keys),) * 2, bool)
    near[np.ix_(left, right)] = linked
    near |= near.T
    rest = np.ones(len(keys), bool)
    for start in range(len(keys)):
        queue = [start] if rest[start] else []
        rest[start] = False
        while queue:
            reached = np.flatnonzero(near[queue.pop()] & rest)
            rest[reached] = False
            root[reached] = start
            queue += reached.tolist()
    made["a"], made["b"], made["links"] = keys.tolist(), keys[root].tolist(), links.tolist()
    return made


def similar_documents(
    docs: DataFrame, similarity: float = 0.8, size: int = 5, recall: float = 0.999, block: int = 1000
) -> DataFrame:
    """doc_id, class_id and n_links of every row.

    Two documents are linked when the Jaccard similarity of their sets of ``size``-word shingles is at
    least ``similarity``; equal sets always are.  ``n_links`` counts a document's links, ``class_id`` is
    the smallest doc_id it is joined with by links.  Null texts and texts without a word have no links
    and their own id as class.  Repeated rows link to each other.
    """
    scanned = shingled(docs, size, runs_for(recall, similarity))
    copies = stored(scanned.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "shingle-sets")
    groups = stored(proposed_groups(scanned, similarity), "proposed")
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    members = (
        scanned.where(may_be_in(groups, "node")("set_key")).select("set_key", "shingles").dropDuplicates(["set_key"])
        .join(groups.join(sizes, "component").withColumnRenamed("node", "set_key"), "set_key")
        .join(copies.select("set_key", "copies"), "set_key")
    )
    pairs = in_block_pairs(members, "component", F.col("n"), block).drop("n")
    links = stored(
        map_groups(pairs, ["component", "i", "j"], lambda group: exact_links(group, similarity), "a long, b long, links long"), "links"
    )
    joined = components(links.select("a", "b"))
    near = links.groupBy(F.col("a").alias("set_key")).agg(F.sum("links").alias("links"))
    classes = copies.join(near, "set_key", "left").join(joined, F.col("set_key") == F.col("node"), "left").select(
        "set_key", "first", "copies", "links", F.coalesce("component", "set_key").alias("component")
    )
    least = classes.groupBy("component").agg(F.min("first").alias("class_id"))
    found = classes.join(least, "component").select(
        "set_key", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    linked = scanned.select("doc_id", "set_key").join(found, "set_key").select("doc_id", "class_id", "n_links")
    without = docs.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))).select(F.col("doc_id").cast("long"))
    return linked.unionByName(without.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each class, with all its columns; rows that repeat its id stay with it."""
    copy = unused_name(docs, "copy_of")
    others = similar_documents(docs).where("doc_id != class_id").select(F.col("doc_id").alias(copy)).distinct()
    return docs.join(stored(others, "copies"), docs["doc_id"] == F.col(copy), "left_anti")
