"""A manifest of a dataset: a tree of digests that proves each row belongs to it.

Rows are leaves of one tree per group, in a given order; every ``FAN`` neighbours hash into
their parent until one node is left.  The groups' last nodes form a tree of their own, whose
last node stands for the dataset.  A row's proof lists the digests beside its path to the top.

Trees are built in blocks of ``FAN ** LEVELS`` consecutive nodes, each a window of its own, so a
group with most of the rows is spread over many tasks.  Within a block every row keeps its
place: at each level a node lies at its first leaf, its siblings a fixed number of rows before
and behind it.  The blocks' tops are the leaves of the next round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.common import stored

FAN, LEVELS = 3, 5
ROW_BITS = 33  # the partition stands above these bits of an increasing row number


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts' texts put together, as lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """The leaf of a row: each value's UTF-8 length, a colon and the value; ``-`` for null."""
    texts = (value.cast("string") for value in values)
    return digest(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts))


def with_places(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, their number from 0 in their ``tree``, and ``size``, the tree's number of rows.

    Rows are sorted by ranges and numbered within each; a small table of counts adds what lies before.
    """
    by_range = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    numbered = by_range.withColumn("number", F.monotonically_increasing_id())
    numbered = stored(numbered.withColumn("part", F.shiftright("number", ROW_BITS)), "manifest-order")
    parts = numbered.groupBy("tree", "part").agg(F.count("*").alias("own"), F.min("number").alias("first"))
    whole = Window.partitionBy("tree")
    before = F.sum("own").over(whole.orderBy("part")) - F.col("own")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("own").over(whole).alias("size"))
    return numbered.join(parts, ["tree", "part"]).withColumn("place", F.col("number") + F.col("shift")).drop("number", "part", "shift")


def _climbed(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``block``, ``top`` (the block's last node, at its first row) and ``path``, each row's way to it."""
    window = Window.partitionBy("tree", "block").orderBy("place")
    made = nodes.withColumns({"block": F.floor(F.col("place") / FAN**LEVELS), "top": F.col("node")})
    for level in range(LEVELS):
        step = FAN**level  # rows from one node to the next
        slot = F.floor(F.col("place") / step) % FAN
        open_node = F.col("top").isNotNull() & (F.col("size") > step)
        near = lambda at: F.when((slot + at).between(0, FAN - 1), (F.lead if at > 0 else F.lag)("top", abs(at) * step).over(window))
        made = made.withColumns({
            "earlier": F.concat_ws("", *(near(-at) for at in range(FAN - 1, 0, -1))),
            "later": F.concat_ws("", *(near(at) for at in range(1, FAN))),
        })
        made = made.withColumns({
            f"beside{level}": F.when(open_node, F.struct("earlier", "later")),
            "top": F.when(open_node, F.when(slot == 0, digest(F.col("top"), F.col("later")))).otherwise(F.col("top")),
        })
    # A row's ancestor at each level is the last node at or before it
    up_to = window.rowsBetween(Window.unboundedPreceding, 0)
    path = F.array_compact(F.array(*(F.last(f"beside{level}", ignorenulls=True).over(up_to) for level in range(LEVELS))))
    return made.withColumn("path", path).drop("earlier", "later", *(f"beside{level}" for level in range(LEVELS)))


def with_proofs(rows: DataFrame) -> DataFrame:
    """``rows`` (tree, node, place, size and others) with ``top``, their tree's last node, and ``proof``.

    A proof has, for each level, the digests earlier and later than the path to the top.
    """
    climbed, block = _climbed(rows), FAN**LEVELS
    if (rows.agg(F.max("size")).first()[0] or 0) <= block:
        top = F.max("top").over(Window.partitionBy("tree", "block"))
        return climbed.select(*rows.columns, top.alias("top"), F.col("path").alias("proof"))
    tops = climbed.where("top is not null").select(
        "tree", F.col("top").alias("node"), F.col("block").alias("place"), F.ceil(F.col("size") / block).alias("size")
    )
    above = with_proofs(stored(tops, "manifest-tops")).select("tree", F.col("place").alias("block"), "top", "proof")
    return climbed.drop("top").join(stored(above, "manifest-above"), ["tree", "block"]).select(
        *rows.columns, "top", F.concat("path", "proof").alias("proof")
    )


def folded(leaf: Column, proof: Column) -> Column:
    """The top that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, beside: digest(beside["earlier"], node, beside["later"]))


def manifest(rows: DataFrame) -> DataFrame:
    """``rows`` (doc_id, source, leaf and others) with subroot, root and proof.

    Rows of one source form a tree in the order of doc_id, then of leaf; equal rows are a leaf each.
    Sources are ordered by their UTF-8 bytes, null first.
    """
    # Text that keeps the order and tells null from the empty source
    keyed = rows.withColumns({"tree": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")), "node": F.col("leaf")})
    of_source = with_proofs(with_places(keyed, "doc_id", "leaf"))
    subroots = of_source.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("top").alias("node"))
    of_all = with_proofs(with_places(stored(subroots, "manifest-subroots"), "of"))
    of_all = of_all.select(F.col("of").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("last"))
    return of_source.join(stored(of_all, "manifest-root"), "tree").select(
        *rows.columns, F.col("top").alias("subroot"), "root", F.concat("proof", "last").alias("proof")
    )


def audit(docs: DataFrame, received_text: Column) -> DataFrame:
    """One row per document: its leaf, subroot, root and proof digest, and whether a received text belongs to the manifest.

    ``docs`` has doc_id, source, lang, n_chars and text, any of them null; ``received_text`` is the copy to check.
    """
    own = lambda text: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    leaves = stored(docs.select("doc_id", "source", own(F.col("text")).alias("leaf"), own(received_text).alias("received")), "manifest-leaves")
    beside = F.array_join(F.transform("proof", lambda level: F.concat(level["earlier"], level["later"])), "")
    return manifest(leaves).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), folded(F.col("received"), F.col("proof")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
