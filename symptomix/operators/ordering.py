"""Global ranks and running totals without funnelling a table through one task.

A window with no ``partitionBy`` sends every row to a single task.  Here the rows
are range-partitioned on the sort order, each range is ranked and summed on its
own, and a per-range offset (one row per range) is added back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from symptomix.functions.frames import write_parquet
from symptomix.session import new_run_dir


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def rank_with_totals(df: DataFrame, order: list[Column], sums: tuple[str, ...] = (),
                     group: tuple[str, ...] = (), rank_col: str = "rank",
                     partitions: int | None = None, rank_type: str = "int") -> DataFrame:
    """Add a 1-based ``rank`` in ``order``, and ``running_<c>`` and ``total_<c>`` per ``sums`` column.

    ``order`` must be a total order (add a unique tie-break), so ranks have no ties
    and do not depend on partitioning.  With ``group``, ranks and totals restart for
    every group value.  Running totals include the current row.
    """
    group_cols = [F.col(g) for g in group]
    # Written once: ranks and offsets must see the same ranges, and each run samples its own.
    ranged = write_parquet(df.repartitionByRange(_partitions(df, partitions), *group_cols, *order)
                             .withColumn("_range", F.spark_partition_id()),
                           new_run_dir(df.sparkSession, "ranges"))
    local = Window.partitionBy("_range", *group_cols).orderBy(*order)
    cumulative = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranged.withColumn("_local_rank", F.row_number().over(local))
    for c in sums:
        ranked = ranked.withColumn(f"_local_{c}", F.sum(c).over(cumulative))
    per_range = ranked.groupBy("_range", *group).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_t_{c}") for c in sums])
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = per_range.select(
        "_range", *group,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rank_offset"),
        *[F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0)).alias(f"_offset_{c}") for c in sums],
        *[F.sum(f"_t_{c}").over(whole).alias(f"total_{c}") for c in sums])
    out = ranked.join(F.broadcast(offsets), ["_range", *group])
    out = out.withColumn(rank_col, (F.col("_rank_offset") + F.col("_local_rank")).cast(rank_type))
    for c in sums:
        out = out.withColumn(f"running_{c}", F.col(f"_offset_{c}") + F.col(f"_local_{c}"))
    helpers = ["_range", "_local_rank", "_rank_offset",
               *[f"_local_{c}" for c in sums], *[f"_offset_{c}" for c in sums]]
    return out.drop(*helpers)
