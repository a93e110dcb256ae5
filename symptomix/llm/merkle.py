"""A Merkle manifest of a dataset: one digest per row, folded group by group to a single root.

Rows are numbered inside their group, and every run of ``FANOUT`` consecutive nodes has one
parent.  Conditional aggregates spread a parent's children into one column per slot.  All these
columns joined give the parent's digest; without a child's own column they are its siblings,
split into those left and right of it.  The siblings on the way up to the root are a row's path:
they prove, without any other row, that its leaf belongs to the root.

Every level is one aggregation over an eighth of the level below, keyed by position, so a group
with a third of all rows is spread over all tasks like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from symptomix.functions.frames import write_parquet
from symptomix.operators.ordering import rank_with_totals
from symptomix.session import new_run_dir

FANOUT = 8
SLOTS = [f"slot_{i}" for i in range(FANOUT)]
NO_SIBLINGS = "cast(array() as array<struct<left: string, right: string>>)"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 over values as text: ``-`` for a null, else the number of bytes, a colon and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf's digest leads to with the siblings of ``path``."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, at: F.sha2(F.concat(at["left"], node, at["right"]), 256))


def siblings_digest(path: Column | str = "path") -> Column:
    """SHA-256 over all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda at: F.concat(at["left"], at["right"])), ""), 256)


def joined(slots: list[str]) -> Column:
    return F.concat(F.lit(""), *[F.coalesce(F.col(slot)["digest"], F.lit("")) for slot in slots])


def numbered(nodes: DataFrame, order: list[Column], path: str) -> DataFrame:
    """Give the nodes (tree, digest, row) of every tree a position from 0 and the tree's size."""
    ranked = rank_with_totals(nodes.withColumn("one", F.lit(1)), order, sums=("one",), group=("tree",), rank_type="long")
    return write_parquet(ranked.select("tree", (F.col("rank") - 1).alias("position"), F.col("total_one").alias("size"), "digest", "row"), path)


def grow(nodes: DataFrame, path: str) -> list[DataFrame]:
    """The levels above the leaves, lowest first: tree, position, size, digest and the slots of each parent."""
    levels, size = [], nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        child = F.struct(*[c for c in nodes.columns if c in ("digest", "row")])
        slots = [F.first(F.when(F.col("position") % FANOUT == i, child), ignorenulls=True).alias(slot) for i, slot in enumerate(SLOTS)]
        parents = nodes.where("size > 1").groupBy(
            "tree", F.expr(f"position div {FANOUT}").alias("position"), F.expr(f"(size + {FANOUT - 1}) div {FANOUT}").alias("size")).agg(*slots)
        levels.append(write_parquet(parents.withColumn("digest", F.sha2(joined(SLOTS), 256)), f"{path}_{len(levels)}"))
        nodes, size = levels[-1].select("tree", "position", "size", "digest"), -(-size // FANOUT)
    return levels


def roots(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The last node of every tree: tree, digest."""
    found = nodes.where("size = 1").select("tree", "digest")
    for level in levels:
        found = found.union(level.where("size = 1").select("tree", "digest"))
    return found


def with_paths(nodes: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf's digest and row, the columns of ``above`` for its tree, and its path.

    ``above`` holds, by tree, the path from the tree's root on, and any columns to hand down.
    """
    handed = [c for c in above.columns if c not in ("tree", "path")]
    below = None
    for level in reversed(levels):
        parents = level.where("size = 1").join(above, "tree").select("tree", "position", *SLOTS, *handed, "path")
        if below is not None:
            inner = level.where("size > 1").join(below.drop("child"), ["tree", "position"])
            parents = parents.union(inner.select(*parents.columns))
        children = [F.when(F.col(slot).isNotNull(), F.struct(
            (F.col("position") * FANOUT + i).alias("position"), F.col(slot).alias("child"),
            F.concat(F.array(F.struct(joined(SLOTS[:i]).alias("left"), joined(SLOTS[i + 1:]).alias("right"))), "path").alias("path")))
            for i, slot in enumerate(SLOTS)]
        below = parents.select("tree", *handed, F.inline(F.array_compact(F.array(*children))))
    lone = nodes.where("size = 1").join(above, "tree").select("digest", "row", *handed, "path")
    return lone if below is None else lone.union(below.select("child.digest", "child.row", *handed, "path"))


def manifest(rows: DataFrame, columns: list[str], group: str, key: str, **carried: Column) -> DataFrame:
    """One row per input row: ``key``, the ``carried`` columns, leaf, subroot, root, path.

    A leaf covers ``columns``.  Inside a group, leaves are in order of ``key``; the groups' roots
    (``subroot``), in order of the group's name, make up the root.  Nulls come first in both
    orders, and a null group is a group of its own.  Rows with one key are ordered by their
    digest, so repeated rows are repeated leaves and the root doesn't depend on partitioning.
    An empty table has no rows and no root.  Other columns of ``rows`` are ignored.
    """
    run_dir = new_run_dir(rows.sparkSession, "merkle")
    row = F.struct(F.col(key).alias("key"), *[value.alias(name) for name, value in carried.items()])
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null before empty text
    leaves = numbered(rows.select(tree.alias("tree"), row_digest(*columns).alias("digest"), row.alias("row")),
                      [F.col("row.key").asc(), F.col("digest").asc()], f"{run_dir}/leaves")
    levels = grow(leaves, f"{run_dir}/level")

    groups = roots(leaves, levels).select(F.lit("").alias("tree"), "digest", F.struct("tree").alias("row"))
    groups = numbered(groups, [F.col("row.tree").asc()], f"{run_dir}/groups")
    group_levels = grow(groups, f"{run_dir}/group_level")
    top = roots(groups, group_levels).select("tree", F.col("digest").alias("root"), F.expr(NO_SIBLINGS).alias("path"))
    above = with_paths(groups, group_levels, top).select("row.tree", F.col("digest").alias("subroot"), "root", "path")
    return with_paths(leaves, levels, write_parquet(above, f"{run_dir}/above")).select(
        F.col("row.key").alias(key), *[F.col("row")[name].alias(name) for name in carried],
        F.col("digest").alias("leaf"), "subroot", "root", "path")
