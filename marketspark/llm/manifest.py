"""A Merkle tree over a dataset: one digest for all rows, and a proof for each.

Rows become leaves, ordered within their group.  Every ``FANOUT`` neighbours
are spread into one row of as many columns by conditional aggregates; the
digest of the columns together is their parent.  The trees' roots are the
leaves of one more tree, whose root stands for the whole dataset.  On the way
back down, each node learns its siblings: the columns without its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.llm.staging import staged

FANOUT = 16
SLOTS = [f"slot{k}" for k in range(FANOUT)]


def digest(*texts: Column) -> Column:
    """Lower-case hex SHA-256 of texts put together; null ones count as empty."""
    return F.sha2(F.concat_ws("", *texts), 256)


def field(value: Column) -> Column:
    """A value with its length in bytes before it, so that neighbours can't run into each other; null is ``-``."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def placed(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Number the leaves of each ``tree`` from 0 by ``order``, which must start with what tells trees apart.

    Adds ``place`` and ``n``, the tree's number of leaves.  Rows are sorted in
    ranges, and only the ranges' sizes are added up, so one tree may hold most rows.
    """
    sorted_rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = staged(sorted_rows.withColumn("row", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("row", 33).alias("part")
    runs = rows.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part")) - F.col("size")
    runs = staged(runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n")), "leaf-ranges")
    return rows.select("*", part).join(runs, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees over leaves (tree, place, n, node, ...), lowest first.

    A row holds a parent's children in the columns ``SLOTS`` and its digest in
    ``node``.  A tree that is down to one node hands it on unchanged.
    """
    extra = [c for c in leaves.columns if c not in ("tree", "place", "n")]
    found, nodes = [], leaves.select("tree", "place", "n", F.struct(*extra).alias("child"))
    while True:
        slots = [F.max(F.when(F.col("place") % FANOUT == k, F.col("child"))).alias(name) for k, name in enumerate(SLOTS)]
        spread = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(F.max("n").alias("n"), *slots)
        joined = digest(*(F.col(name)["node"] for name in SLOTS))
        found.append(staged(spread.withColumn("node", F.when(F.col("n") > 1, joined).otherwise(F.col(SLOTS[0])["node"])), "tree-level"))
        widest = found[-1].agg(F.max("n")).first()[0] or 0
        if widest <= FANOUT:
            return found
        nodes = found[-1].select("tree", "place", F.ceil(F.col("n") / FANOUT).alias("n"), F.struct("node").alias("child"))


def with_paths(trees: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The trees' leaves, each with ``path``: its siblings on both sides, level by level up to the root.

    ``tops`` has each tree's own path (tree, path), which continues those of its leaves.
    """
    paths = tops.withColumn("place", F.lit(0).cast("long"))
    for level in reversed(trees):
        children = F.array(*[
            F.struct(
                F.lit(k).alias("slot"), F.col(own).alias("child"),
                F.concat_ws("", *(F.col(s)["node"] for s in SLOTS[:k])).alias("left"),
                F.concat_ws("", *(F.col(s)["node"] for s in SLOTS[k + 1 :])).alias("right"),
            )
            for k, own in enumerate(SLOTS)
        ])
        one = level.join(paths, ["tree", "place"]).select("tree", "place", "n", "path", F.explode(children).alias("c")).where("c.child is not null")
        step = F.when(F.col("n") > 1, F.array(F.struct("c.left", "c.right"))).otherwise(F.array().cast("array<struct<left:string,right:string>>"))
        paths = one.select("tree", (F.col("place") * FANOUT + F.col("c.slot")).alias("place"), F.concat(step, "path").alias("path"), "c.child")
        if level is not trees[0]:
            paths = paths.drop("child")
    return paths.select("tree", "path", "child.*")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def proof(path: Column) -> Column:
    """One digest of all siblings on a path."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))


def build(rows: DataFrame, group: str, order: str, carried: Sequence[str] = ()) -> DataFrame:
    """The dataset's tree over rows with a digest in the column ``leaf``.

    Rows are grouped by ``group`` (null is a group, and comes first) and
    ordered by ``order``; ties go by leaf, so that repeated rows can change
    places only with their equals.  Returns ``order``, ``leaf``, the
    ``carried`` columns, ``subroot``, ``root`` and ``path``.
    """
    leaves = rows.select(
        field(F.col(group)).alias("tree"), F.col(group).alias("group"), F.col(order).alias("key"), F.col("leaf").alias("node"),
        F.struct(F.lit(0), *carried).alias("carried"),
    )
    trees = levels(placed(leaves, ["group", "key", "node"]).drop("group"))
    groups = rows.select(field(F.col(group)).alias("below"), F.col(group).alias("group")).distinct()
    subroots = trees[-1].select(F.col("tree").alias("below"), "node").join(groups, "below").withColumn("tree", F.lit(""))
    top = levels(placed(subroots, ["group"]).drop("group"))
    root = top[-1].select(F.col("node").alias("root"))
    start = root.select(F.lit("").alias("tree"), F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    tops = staged(with_paths(top, start).select(F.col("below").alias("tree"), F.col("node").alias("subroot"), "path"), "subroot-paths")
    found = with_paths(trees, tops.drop("subroot")).join(tops.select("tree", "subroot"), "tree")
    value = root.first()
    return found.select(
        F.col("key").alias(order), F.col("node").alias("leaf"), *(F.col("carried")[c].alias(c) for c in carried),
        "subroot", F.lit(value["root"] if value else None).cast("string").alias("root"), "path",
    )
