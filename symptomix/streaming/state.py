"""What each micro-batch changes, worked out against the rows that earlier batches stored.

Every batch stores its own news beside its totals: the versions that became current, or the
deliveries seen for the first time.  A later batch finds a case's stored rows with one join
on ``case_id``.  Only snapshots below the batch's own number are read, so a replayed batch
gives the same result; rows that a failed attempt left behind equal those of the attempt
that replaced it, and both operators here are unaffected by such repeats.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from symptomix.functions.frames import utc_day, write_parquet
from symptomix.operators.versions import ARRIVAL, KEY, latest_by_case
from symptomix.streaming.sinks import BatchSink

VERSIONS = "versions"
DELIVERIES = "deliveries"


def version_changes(batch: DataFrame, sink: BatchSink, payload: tuple[str, ...]) -> DataFrame:
    """Signed payload rows for every change of a case's current version.

    A newer delivery gives ``sign`` +1 with its payload and, if the case had a current
    version, -1 with the old payload.  Adding payloads up by sign gives totals over current
    versions.  Exact copies and deliveries older than the current version change nothing.
    """
    fresh = latest_by_case(batch.select(KEY, ARRIVAL, *payload))
    row = F.struct(ARRIVAL, *payload)
    stored = sink.stored(VERSIONS)
    if stored is None:
        news = fresh.select(KEY, row.alias("now"), F.lit(None).cast(fresh.select(row.alias("r")).schema["r"].dataType).alias("before"))
    else:
        # Both sides of the join use it; without this copy each would read, code and score the whole batch.
        fresh = fresh.persist(StorageLevel.DISK_ONLY)
        known = stored.select(KEY, "now").join(fresh.select(KEY), KEY, "left_semi")
        known = known.groupBy(KEY).agg(F.max_by("now", F.col(f"now.{ARRIVAL}")).alias("before"))
        news = (fresh.select(KEY, row.alias("now")).join(known, KEY, "left")
                     .filter(F.col("before").isNull() | (F.col(f"now.{ARRIVAL}") > F.col(f"before.{ARRIVAL}"))))
    news = write_parquet(news, f"{sink.attempt}/{VERSIONS}")
    fresh.unpersist()
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("version")),
                     F.struct(F.lit(-1).alias("sign"), F.col("before").alias("version")))
    return (news.select(KEY, F.inline(signed)).filter(F.col("version").isNotNull())
                .select(KEY, "sign", *[F.col(f"version.{c}").alias(c) for c in payload]))


def new_deliveries(batch: DataFrame, sink: BatchSink) -> DataFrame:
    """One row per (case_id, received_at) not seen before, with ``recorded_at`` and its UTC ``day``.

    ``first_of_day`` marks one delivery per case and recording day.
    """
    rows = batch.select(KEY, "recorded_at", ARRIVAL, utc_day("recorded_at").alias("day")).dropDuplicates([KEY, ARRIVAL])
    order = F.row_number().over(Window.partitionBy(KEY, "day").orderBy(ARRIVAL))
    stored = sink.stored(DELIVERIES)
    if stored is None:
        news = rows.withColumn("first_of_day", order == 1)
    else:
        days = stored.select(KEY, "day", F.lit(True).alias("_known")).distinct()
        news = (rows.join(stored.select(KEY, ARRIVAL), [KEY, ARRIVAL], "left_anti").join(days, [KEY, "day"], "left")
                    .withColumn("first_of_day", F.col("_known").isNull() & (order == 1)).drop("_known"))
    return write_parquet(news, f"{sink.attempt}/{DELIVERIES}")
