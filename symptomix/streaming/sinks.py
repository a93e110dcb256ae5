"""Idempotent micro-batch sinks: small totals tables kept as per-batch snapshots.

A sink folds a batch's signed deltas into the previous snapshot and writes
snapshot ``batch_id``.  When Spark replays a batch after a failure, the snapshot
is rebuilt from the same predecessor (or found complete and left alone), so
nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from symptomix.functions.frames import write_parquet
from symptomix.functions.sql import element_sums
from symptomix.sources import snapshots

TOTALS = "totals"


@dataclass(frozen=True)
class BatchSink:
    """Where one attempt at one micro-batch writes, and what earlier batches wrote."""

    spark: SparkSession
    root: str
    batch_id: int
    attempt: str
    previous: str | None  # the latest complete snapshot before this batch

    def stored(self, part: str) -> DataFrame | None:
        """The rows that all earlier batches wrote to ``part``; None before the first."""
        if self.previous is None:
            return None
        rows = self.spark.read.option("basePath", self.root).parquet(
            f"{self.root}/{snapshots.PREFIX}*/{snapshots.ATTEMPT}*/{part}")
        return rows.filter(F.col("snapshot").cast("long") < self.batch_id)


def each_batch(root: str, last_part: str, write: Callable[[DataFrame, BatchSink], None]):
    """A ``foreachBatch`` function that runs ``write`` unless the batch is already complete.

    ``last_part`` is the part that ``write`` writes last; once it is there, so are the others.
    """
    root = root.rstrip("/")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if snapshots.complete_attempt(spark, snapshots.snapshot_path(root, batch_id), (last_part,)):
            return
        previous = snapshots.latest_complete(spark, root, (last_part,), below=batch_id)
        write(batch, BatchSink(spark, root, batch_id, snapshots.new_attempt(root, batch_id), previous))
    return run


def merge_totals(deltas: DataFrame, sink: BatchSink, keys: list[str],
                 sums: tuple[str, ...] = (), maxes: tuple[str, ...] = ()) -> DataFrame:
    """Write and return the previous totals plus this batch's deltas, per ``keys``."""
    combined = deltas.select(*keys, *sums, *maxes)
    if sink.previous:
        stored = sink.spark.read.parquet(f"{sink.previous}/{TOTALS}")
        combined = stored.select(*keys, *sums, *maxes).unionByName(combined)
    totals = combined.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums],
                                         *[F.max(c).alias(c) for c in maxes])
    return write_parquet(totals, f"{sink.attempt}/{TOTALS}")


def merge_vector_totals(deltas: DataFrame, sink: BatchSink, key: str, count: str,
                        vector: str, width: int) -> DataFrame:
    """Like :func:`merge_totals` for a count and an array of sums per key (added elementwise)."""
    combined = deltas.select(key, count, vector)
    if sink.previous:
        combined = sink.spark.read.parquet(f"{sink.previous}/{TOTALS}").select(key, count, vector).unionByName(combined)
    totals = combined.groupBy(key).agg(F.sum(count).alias(count), element_sums(vector, width, vector))
    return write_parquet(totals, f"{sink.attempt}/{TOTALS}")


def read_latest(spark: SparkSession, root: str, part: str = TOTALS) -> DataFrame:
    """``part`` as the latest complete snapshot holds it."""
    path = snapshots.latest_complete(spark, root, (part,))
    if path is None:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    return spark.read.parquet(f"{path}/{part}")


def read_appended(spark: SparkSession, root: str, part: str) -> DataFrame:
    """The rows that all complete batches appended to ``part``."""
    found = [snapshots.complete_attempt(spark, snapshots.snapshot_path(root, n), (part,))
             for n in snapshots.snapshot_numbers(spark, root)]
    paths = [f"{path}/{part}" for path in found if path]
    if not paths:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    return spark.read.parquet(*paths)
