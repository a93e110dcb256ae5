"""Mixing sources to target weights with a hierarchical token budget.

Sources form a tree, such as domain, language, source.  The budget flows from the root to
the leaves by weight.  A node that can't use its share, because its documents and the
allowed epochs are used up, leaves the rest to its siblings; only what a whole family can't
use goes to the family's own siblings.  Each leaf then takes full epochs and a prefix of
one more, in a seeded random order of its own.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

SLICES = 1024


def path(levels: list[str]) -> Column:
    """The place of a row in the tree, as JSON; levels that are null are left out."""
    return F.to_json(F.struct(*levels)) if levels else F.lit("{}")


def whole_budget(sizes: dict[str, int], weights: dict[str, float], epochs: int = 2) -> float:
    """The smallest budget that reaches the weights without leaving out any document.

    ``sizes`` has the tokens of each top-level node.  The node that is largest for its weight
    gets one whole epoch, the others are repeated up to their weight or to ``epochs``.
    """
    level = max((n / weights[k] for k, n in sizes.items()), default=0.0)
    # A trifle more, so that rounding doesn't leave out the last document of a very large node.
    return (1 + 1e-12) * sum(min(epochs * n, weights[k] * level) for k, n in sizes.items())


def node_budgets(sizes: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float], budget: float, epochs: int,
                 by_size: bool = False) -> DataFrame:
    """Budget of each leaf.  ``sizes`` has the levels and ``tokens``, one row per leaf.

    Siblings share by weight.  Sorted by how soon they fill up, those that fill before the
    common level is reached get all they can use; the others split the rest by weight.  The
    common level is that of the first which doesn't fill; after it the running value falls.
    """
    named = {json.dumps(dict(zip(levels, k)), separators=(",", ":"), ensure_ascii=False): float(v) for k, v in weights.items()}
    weight = F.create_map(*[F.lit(x) for kv in named.items() for x in kv]) if named else None
    above = sizes.sparkSession.range(1).select(path([]).alias("parent"), F.lit(float(budget)).alias("budget"))
    for depth in range(1, len(levels) + 1):
        nodes = sizes.groupBy(path(levels[:depth - 1]).alias("parent"), path(levels[:depth]).alias("node"), F.lit(depth).alias("depth")).agg(
            (F.sum("tokens") * epochs).cast("double").alias("most"))
        unnamed = F.col("most") if by_size else F.lit(1.0)
        nodes = nodes.withColumn("weight", F.coalesce(weight[F.col("node")], unnamed) if named else unnamed).where("weight > 0")
        family = W.partitionBy("parent")
        order = family.orderBy(F.col("most") / F.col("weight"), "node")
        before, onwards = order.rowsBetween(W.unboundedPreceding, -1), order.rowsBetween(0, W.unboundedFollowing)
        nodes = (nodes.join(above, "parent")
                 .withColumn("filled", F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                 .withColumn("level", (F.col("budget") - F.col("filled")) / F.sum("weight").over(onwards))
                 .withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
                 .withColumn("rest", F.max(F.when(~F.col("full"), F.col("level"))).over(family)))
        above = nodes.select(F.col("node").alias("parent"), F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * F.col("rest")).alias("budget"))
    return above.withColumnRenamed("parent", "leaf")


def mix(docs: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float], budget: float,
        tokens: str = "n_tokens", epochs: int = 2, seed: int = 1, by_size: bool = False) -> DataFrame:
    """All rows of ``docs`` with one more column, ``copies``: how often the mix holds the row.

    ``weights`` maps paths such as ("web",) or ("web", "en") to weights among siblings; a
    path that isn't named weighs 1, or with ``by_size`` as much as it holds, and one that
    weighs 0 gets nothing.  ``budget`` is in tokens.  Nulls in a level are a value of their own, rows without tokens are never
    taken, and an empty table gives an empty mix.  ``docs`` needs ``doc_id``.
    """
    row = docs.select(F.struct(*docs.columns).alias("row"), path(levels).alias("leaf"),
                      F.coalesce(F.col(tokens), F.lit(0)).cast("long").alias("tokens"))
    sizes = docs.groupBy(*levels).agg(F.sum(tokens).alias("tokens")).where("tokens > 0")
    leaves = sizes.select(path(levels).alias("leaf"), "tokens").join(node_budgets(sizes, levels, weights, budget, epochs, by_size), "leaf")
    # Rounding could leave a full leaf a fraction of a token short of its last epoch.
    leaves = leaves.select("leaf", F.floor((F.col("budget") + 1e-3) / F.col("tokens")).alias("whole"), "budget", "tokens").select(
        "leaf", "whole", (F.col("budget") + 1e-3 - F.col("whole") * F.col("tokens")).alias("part"))

    # The order within an epoch is that of a seeded hash.  Slices of it are summed first, so
    # that running totals are needed only within a slice, also for a leaf with most rows.
    row = (row.withColumn("order", F.xxhash64(F.lit(seed), "row.doc_id"))
           .withColumn("slice", F.pmod("order", F.lit(SLICES))))
    slices = row.groupBy("leaf", "slice").agg(F.sum("tokens").alias("n"))
    start = F.sum("n").over(W.partitionBy("leaf").orderBy("slice")) - F.col("n")
    slices = slices.select("leaf", "slice", start.alias("start")).join(leaves, "leaf")
    running = F.sum("tokens").over(W.partitionBy("leaf", "slice").orderBy("order", "row.doc_id").rowsBetween(W.unboundedPreceding, 0))
    taken = row.withColumn("running", running).join(slices, ["leaf", "slice"], "left")
    copies = F.when(F.col("tokens") > 0, F.col("whole") + (F.col("start") + F.col("running") <= F.col("part")).cast("long"))
    return taken.select("row.*", F.coalesce(copies, F.lit(0)).cast("long").alias("copies"))
