"""Merkle manifest of a table: one root digest, and for every row the digests that prove it belongs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.llm.common import materialise
from tripwire.operators.position import number_rows

# Nodes that one window partition holds at most: the most that Spark's window buffer keeps in memory.
_BLOCK = 4096


def digest(*parts: Column) -> Column:
    """SHA-256 of the concatenated texts, in lower-case hex."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field as the byte length of its text, a colon and the text; null as a hyphen."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to when it is hashed with its siblings, level by level."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def path_digest(path: Column) -> Column:
    """One digest for a whole path: of all siblings, level by level and left to right."""
    return digest(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""))


def merkle_paths(spark: SparkSession, leaves: DataFrame, arity: int = 2) -> DataFrame:
    """``(*leaves, subroot, root, path)`` for ``leaves(part, id, leaf)``.

    The leaves of each part are taken by ascending id, equal ids by digest. While a
    part has several nodes, every ``arity`` consecutive ones become the digest of their
    concatenation; the last run may be shorter, even a single node. What remains is the
    subroot. The subroots, by part, lead to the root in the same way. ``path`` lists,
    from the leaf upward, the siblings ``before`` and ``after`` each node on the way to
    the root as concatenated digests, so ``folded(leaf, path)`` is the root.

    Null parts are a part of their own and come first, as do null ids. An empty table
    gives an empty result. Other columns of ``leaves`` are kept.
    """
    placed = number_rows(leaves, ["part"], ["id", "leaf"], "place", "n")
    placed = materialise(spark, placed.withColumn("tree", F.xxhash64(F.col("part").isNull(), "part")), "leaves")
    inner = _climb(spark, placed, arity)
    tops = placed.filter("place = 0").select("tree", "part")
    tops = tops.join(inner.filter("place = 0").select("tree", F.col("top").alias("leaf")), "tree")
    parts = number_rows(tops.withColumnRenamed("tree", "of"), [], ["part"], "place", "n").withColumn("tree", F.lit(0).cast("long"))
    outer = _climb(spark, materialise(spark, parts, "subroots"), arity)
    outer = outer.select(F.col("of").alias("tree"), F.col("path").alias("upper"), F.col("top").alias("root"))
    return inner.join(outer, "tree").select(*leaves.columns, F.col("top").alias("subroot"), "root",
                                            F.concat("path", "upper").alias("path"))


def _climb(spark: SparkSession, nodes: DataFrame, arity: int) -> DataFrame:
    """Add ``path`` and ``top`` to ``nodes(tree, place, n, leaf)``.

    Trees are cut into blocks of whole subtrees, so that a large tree spreads over many
    tasks. The tops of the blocks are the leaves of a smaller tree, climbed in turn.
    """
    levels = 1
    while arity ** (levels + 1) <= _BLOCK:
        levels += 1
    size = arity**levels
    hashed = _hash_levels(nodes, arity, levels)
    block = Window.partitionBy("tree", "block").orderBy("place")
    # A node's siblings stand on the row of its first leaf, the last such row before any of its leaves.
    above = [F.last(f"level{i}", ignorenulls=True).over(block.rowsBetween(Window.unboundedPreceding, 0)) for i in range(levels)]
    path = F.filter(F.array(*above), lambda level: level.isNotNull())
    paths = hashed.select(*nodes.columns, "block", path.alias("path"),
                          F.first("node").over(block.rowsBetween(Window.unboundedPreceding, 0)).alias("top"))
    if (nodes.agg(F.max("n")).first()[0] or 0) <= size:
        return paths.drop("block")
    tops = hashed.filter(F.col("place") % size == 0).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("n") / size).alias("n"), F.col("node").alias("leaf"))
    upper = _climb(spark, materialise(spark, tops, "blocks"), arity)
    upper = upper.select("tree", F.col("place").alias("block"), F.col("path").alias("upper"), F.col("top").alias("highest"))
    return paths.join(upper, ["tree", "block"]).select(
        *nodes.columns, F.concat("path", "upper").alias("path"), F.col("highest").alias("top"))


def _hash_levels(nodes: DataFrame, arity: int, levels: int) -> DataFrame:
    """Hash ``levels`` levels inside blocks; a node stands on the row of its first leaf.

    On each level the siblings of a node are a fixed number of rows away. Lag and lead
    fetch them, masked by the node's slot in its run and the run's length, and the
    first child hashes the run into its parent.
    """
    rows = nodes.withColumns({"block": F.floor(F.col("place") / arity**levels), "node": F.col("leaf")})
    block = Window.partitionBy("tree", "block").orderBy("place")
    none = F.lit("")
    for level in range(levels):
        step = arity**level
        at, count = F.floor(F.col("place") / step), F.ceil(F.col("n") / step)
        slot = at % arity
        length = F.least(F.lit(arity), count - (at - slot))
        others = range(1, arity)
        before = F.concat(none, *[F.when(slot >= k, F.lag("node", k * step).over(block)).otherwise(none) for k in reversed(others)])
        after = F.concat(none, *[F.when(slot + k < length, F.lead("node", k * step).over(block)).otherwise(none) for k in others])
        here = (count > 1) & (F.col("place") % step == 0)
        rows = rows.withColumn("siblings", F.when(here, F.struct(before.alias("before"), after.alias("after"))))
        rows = rows.withColumns({
            f"level{level}": F.col("siblings"),
            "node": F.when(here & (slot == 0), digest(F.col("node"), F.col("siblings.after"))).otherwise(F.col("node"))})
    return rows.drop("siblings")
