"""Class sizes, ranking, the k largest classes and the class dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from symptomix.operators.ordering import rank_with_totals

LABEL = "diagnosis"


def class_order(label: str = LABEL):
    """Largest class first; equal sizes by label ascending in code-point order."""
    return [F.col("n").desc(), F.col(label).asc()]


def count_classes(kept: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per distinct label, compared exactly (case, spacing and Unicode form matter)."""
    return kept.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def rank_classes(counts: DataFrame, label: str = LABEL) -> DataFrame:
    """Rank classes by size with share and cumulative share of all rows."""
    ranked = rank_with_totals(counts, class_order(label), sums=("n",))
    return ranked.select(label, "n", "rank",
                         (F.col("n") / F.col("total_n")).alias("share"),
                         (F.col("running_n") / F.col("total_n")).alias("cumulative_share"))


def top_classes(counts: DataFrame, k: int = 10, label: str = LABEL) -> DataFrame:
    """The ``k`` largest classes (all when fewer), ranked 1..k; planned as a top-k, not a sort.

    Only these ``k`` rows reach the window that numbers them.
    """
    top = counts.orderBy(*class_order(label)).limit(k)
    return top.select(label, "n", F.row_number().over(Window.orderBy(*class_order(label))).alias("rank"))


def class_dictionary(ranked: DataFrame, label: str = LABEL) -> DataFrame:
    """Class ids from ranks: ``class_id = rank - 1`` as a double (0.0 = largest)."""
    return ranked.select((F.col("rank") - 1).cast("double").alias("class_id"), label, "n")


def with_class_ids(rows: DataFrame, dictionary: DataFrame, label: str = LABEL,
                   bounded: bool = True) -> DataFrame:
    """Attach ``class_id`` to rows of dictionary classes; rows of other classes drop out.

    A top-k dictionary has at most k rows and is broadcast as is; a dictionary of all
    classes (``bounded=False``) is joined as adaptive execution sees fit.
    """
    lookup = dictionary.select(label, "class_id")
    return rows.join(F.broadcast(lookup) if bounded else lookup, label)
