"""Deliveries and current versions of cases.

A sheet can arrive twice as an exact copy (same ``case_id`` and ``received_at``) or
be resubmitted later with a new ``received_at``.  The current version of a case is
its delivery with the greatest ``received_at``.

Every operator here is an aggregation with partial (map-side) aggregation, so a hot
case or a large group of copies collapses inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "case_id"
ARRIVAL = "received_at"


def latest_by_case(df: DataFrame, key: str = KEY, order: str = ARRIVAL) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (ties are exact copies)."""
    others = [c for c in df.columns if c != key]
    return (df.groupBy(key)
              .agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_latest"))
              .select(key, "_latest.*"))


def deliveries(sheet: DataFrame, columns: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct (case_id, received_at) with ``copies`` and the given columns.

    Rows that agree on (case_id, received_at) are identical, so any copy's values stand.
    """
    return (sheet.groupBy(KEY, ARRIVAL)
                 .agg(F.count(F.lit(1)).alias("copies"),
                      *[F.any_value(F.col(c)).alias(c) for c in columns]))


def case_versions(sheet: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Merge deliveries into one current row per case.

    Carries ``columns`` of the current version plus ``received_at``,
    ``first_received_at``, ``n_deliveries`` (input rows, copies included) and
    ``n_versions`` (distinct ``received_at``).
    """
    cols = [c for c in columns if c not in (KEY, ARRIVAL)]
    per_delivery = deliveries(sheet, cols)
    latest = F.max_by(F.struct(*[F.col(c) for c in cols], F.col(ARRIVAL)), F.col(ARRIVAL))
    return (per_delivery.groupBy(KEY)
                        .agg(latest.alias("_latest"),
                             F.min(ARRIVAL).alias("first_received_at"),
                             F.sum("copies").alias("n_deliveries"),
                             F.count(F.lit(1)).alias("n_versions"))
                        .select(KEY, "_latest.*", "first_received_at", "n_deliveries", "n_versions"))


def merge_case_versions(current: DataFrame | None, stored: DataFrame | None,
                        incoming: DataFrame, columns: list[str] | tuple[str, ...],
                        add_copies: bool = False) -> tuple[DataFrame, DataFrame]:
    """Merge sheet rows into a current-case table; returns (current, deliveries).

    ``current`` is a table made by :func:`case_versions` and ``stored`` its delivery
    table (``case_id, received_at, copies``); both are None for an empty table.
    Per case the delivery with the greatest ``received_at`` wins, so an older
    delivery never replaces a newer stored version.

    With ``add_copies=False`` the incoming rows are the full set of copies of the
    deliveries they hold: merging the same rows again, or rows the table already
    holds, changes nothing.  A stream, whose rows each arrive exactly once, passes
    ``add_copies=True`` so copies split across micro-batches add up.
    """
    cols = [c for c in columns if c not in (KEY, ARRIVAL)]
    # Copies are counted on the narrow key columns; the wide rows are shuffled once,
    # by the latest-version aggregation below (copies are identical, so any one wins).
    batch_counts = deliveries(incoming.select(KEY, ARRIVAL))
    if stored is None:
        merged_counts = batch_counts
    elif add_copies:
        merged_counts = (stored.unionByName(batch_counts)
                               .groupBy(KEY, ARRIVAL).agg(F.sum("copies").alias("copies")))
    else:
        merged_counts = (stored.join(batch_counts, [KEY, ARRIVAL], "left_anti")
                               .unionByName(batch_counts))
    candidates = incoming.select(KEY, ARRIVAL, *cols)
    if current is not None:
        candidates = current.select(KEY, ARRIVAL, *cols).unionByName(candidates)
    latest = latest_by_case(candidates)
    totals = (merged_counts.groupBy(KEY)
                           .agg(F.min(ARRIVAL).alias("first_received_at"),
                                F.sum("copies").alias("n_deliveries"),
                                F.count(F.lit(1)).alias("n_versions")))
    merged = latest.join(totals, KEY).select(KEY, *cols, ARRIVAL, "first_received_at",
                                             "n_deliveries", "n_versions")
    return merged, merged_counts
