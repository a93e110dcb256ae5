"""Structured Streaming jobs over case sheets arriving in ``received_at`` order.

Every job reads a file stream of sheets, keeps its progress and state in a
checkpoint folder, and writes through an idempotent sink, so it can be stopped
and restarted at any point without losing or double-counting deliveries.
Columns are chosen before the sink: a micro-batch reads every column that its stream has.
``run_available`` processes whatever has arrived and returns, the way a
scheduled job runs; the same queries run continuously with another trigger.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from symptomix.functions.frames import MICROS_PER_DAY, hours_between, utc_day, write_parquet
from symptomix.functions.split import TEST, TRAIN, split_side
from symptomix.functions.sql import element_sums, number_array
from symptomix.operators import cleaning, models, naive_bayes
from symptomix.operators.ordering import rank_with_totals
from symptomix.plans import prepare, scoring
from symptomix.sources.packed_sheets import pack_sheet
from symptomix.sources.tables import SheetLayout
from symptomix.streaming import sinks, state


def sheet_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000) -> DataFrame:
    """A stream of sheet rows from Parquet files landing under ``path`` (a folder or glob)."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
                 .parquet(path))


def run_available(writer, checkpoint: str) -> None:
    """Start a write with an available-now trigger and wait until it has caught up."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# Current-case table ------------------------------------------------------------------

def upsert_case_versions(stream: DataFrame, table_root: str, checkpoint: str) -> None:
    """Merge each micro-batch into the current-case table (snapshot per batch id)."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        # A merge reads its rows several times; unpacked and without this copy, each time costs a scan of all columns.
        rows = pack_sheet(batch).persist(StorageLevel.DISK_ONLY)
        prepare.upsert_case_versions(rows, table_root, add_copies=True, number=batch_id)
        rows.unpersist()
    run_available(stream.writeStream.foreachBatch(merge), checkpoint)


# Class counts ------------------------------------------------------------------------

def class_counts(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Cases per diagnosis of their current version; resubmissions move cases between classes."""
    def merge(batch: DataFrame, sink: sinks.BatchSink) -> None:
        changes = state.version_changes(batch, sink, ("diagnosis",))
        deltas = (changes.filter(F.col("diagnosis").isNotNull())
                         .groupBy("diagnosis").agg(F.sum("sign").cast("long").alias("n")))
        sinks.merge_totals(deltas, sink, ["diagnosis"], sums=("n",))
    run_available(stream.select("case_id", "received_at", "diagnosis").writeStream.foreachBatch(sinks.each_batch(root, sinks.TOTALS, merge)), checkpoint)


def read_class_counts(spark: SparkSession, root: str) -> DataFrame:
    return sinks.read_latest(spark, root).filter(F.col("n") > 0).select("diagnosis", "n")


# Intake by recording day --------------------------------------------------------------

def intake_by_day(stream: DataFrame, root: str, checkpoint: str, late_days: int = 7) -> None:
    """Deliveries, cases, late deliveries and the longest delay per UTC recording day.

    Late sheets count in their recording day whenever they arrive; exact copies count once.
    """
    late = (F.unix_micros("received_at") - F.unix_micros("recorded_at")) > F.lit(late_days * MICROS_PER_DAY)

    def merge(batch: DataFrame, sink: sinks.BatchSink) -> None:
        deltas = state.new_deliveries(batch, sink).groupBy("day").agg(
            F.count(F.lit(1)).alias("n_deliveries"),
            F.sum(F.col("first_of_day").cast("long")).alias("n_cases"),
            F.sum(late.cast("long")).alias("n_late"),
            F.max(hours_between("received_at", "recorded_at")).alias("max_delay_hours"))
        sinks.merge_totals(deltas, sink, ["day"], sums=("n_deliveries", "n_cases", "n_late"),
                           maxes=("max_delay_hours",))
    run_available(stream.select("case_id", "recorded_at", "received_at").writeStream.foreachBatch(sinks.each_batch(root, sinks.TOTALS, merge)), checkpoint)


def read_intake_by_day(spark: SparkSession, root: str) -> DataFrame:
    return sinks.read_latest(spark, root).select(
        "day", F.col("n_deliveries").cast("long"), F.col("n_cases").cast("long"),
        F.col("n_late").cast("long"), "max_delay_hours")


# Naive Bayes sufficient statistics ----------------------------------------------------

PARAMETERS = "parameters"


def _labelled(stream: DataFrame, layout: SheetLayout, dictionary: DataFrame, seed, train_percent):
    coded = cleaning.with_status(cleaning.coded(stream, layout, carry=("diagnosis",)))
    lookup = F.broadcast(dictionary.select("diagnosis", "class_id"))
    return (coded.join(lookup, "diagnosis", "left")
                 .withColumn("split", split_side("case_id", seed, train_percent)))


def naive_bayes_statistics(stream: DataFrame, layout: SheetLayout, dictionary: DataFrame,
                           root: str, checkpoint: str, seed: int | str = 1234,
                           train_percent: int = 80, smoothing: float = 1.0) -> None:
    """Keep per-class counts and feature sums of complete training cases current.

    Only a case's latest delivery counts; a resubmission retracts the old version.
    After every batch the refreshed parameters are published next to the totals.
    """
    width = len(layout.features)
    eligible = (F.col("status") == cleaning.OK) & F.col("class_id").isNotNull() & (F.col("split") == TRAIN)

    labelled = _labelled(stream, layout, dictionary, seed, train_percent).select(
        "case_id", "received_at", F.when(eligible, F.col("class_id")).alias("class_id"),
        F.when(eligible, F.col("codes")).alias("flags"))

    def merge(batch: DataFrame, sink: sinks.BatchSink) -> None:
        changes = state.version_changes(batch, sink, ("class_id", "flags"))
        signed = changes.filter(F.col("class_id").isNotNull()).select(
            "class_id", F.col("sign").cast("long").alias("n"),
            F.transform("flags", lambda x: x.cast("long") * F.col("sign")).alias("sums"))
        deltas = signed.groupBy("class_id").agg(F.sum("n").alias("n"), element_sums("sums", width, "sums"))
        totals = sinks.merge_vector_totals(deltas, sink, "class_id", "n", "sums", width)
        stats = totals.select("class_id", "n", F.transform("sums", lambda x: x.cast("double")).alias("sums"))
        write_parquet(naive_bayes.parameters(stats, layout.features, dictionary, smoothing),
                      f"{sink.attempt}/{PARAMETERS}")
    run_available(labelled.writeStream.foreachBatch(sinks.each_batch(root, PARAMETERS, merge)), checkpoint)


def read_naive_bayes_parameters(spark: SparkSession, root: str) -> DataFrame:
    """The model parameters that the latest batch published."""
    return sinks.read_latest(spark, root, PARAMETERS)


# Running accuracy of a saved model ------------------------------------------------------

def running_accuracy(stream: DataFrame, layout: SheetLayout, saved: scoring.SavedModel,
                     root: str, checkpoint: str, seed: int | str = 1234,
                     train_percent: int = 80) -> None:
    """Correct and scored test cases per UTC day of their current version's arrival."""
    eligible = (F.col("status") == cleaning.OK) & F.col("class_id").isNotNull() & (F.col("split") == TEST)
    zeros = number_array([0.0] * len(layout.features))

    coded = _labelled(stream, layout, saved.dictionary, seed, train_percent).select(
        "case_id", "received_at", "class_id", "codes", eligible.alias("_eligible"))

    def scored(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("features", F.when(F.col("_eligible"), cleaning.feature_vector("codes")).otherwise(zeros))
        right = F.col("_eligible") & (F.col("predicted_class_id") == F.col("class_id"))
        return models.score(saved.model, rows, saved.labels).select(
            "case_id", "received_at", utc_day("received_at").alias("day"),
            F.col("_eligible").cast("int").alias("scored"), right.cast("int").alias("correct"))

    def merge(batch: DataFrame, sink: sinks.BatchSink) -> None:
        changes = state.version_changes(scored(batch), sink, ("day", "scored", "correct"))
        deltas = changes.groupBy("day").agg(
            F.sum(F.col("sign") * F.col("scored")).cast("long").alias("n_scored"),
            F.sum(F.col("sign") * F.col("correct")).cast("long").alias("n_correct"))
        sinks.merge_totals(deltas, sink, ["day"], sums=("n_scored", "n_correct"))
    run_available(coded.writeStream.foreachBatch(sinks.each_batch(root, sinks.TOTALS, merge)), checkpoint)


def read_running_accuracy(spark: SparkSession, root: str) -> DataFrame:
    days = sinks.read_latest(spark, root).filter(F.col("n_scored") > 0)
    ranked = rank_with_totals(days, [F.col("day").asc()], sums=("n_scored", "n_correct"))
    return ranked.select("day", "n_scored", "n_correct",
                         (F.col("n_correct") / F.col("n_scored")).alias("accuracy"),
                         (F.col("running_n_correct") / F.col("running_n_scored")).alias("cumulative_accuracy"))


# Scoring arrivals -------------------------------------------------------------------------

SCORES = "scores"


def score_arrivals(stream: DataFrame, layout: SheetLayout, saved: scoring.SavedModel,
                   output: str, checkpoint: str) -> None:
    """Score each new undiagnosed delivery once, however late it or its copies arrive.

    Each batch appends its scores as its own snapshot under ``output``; deliveries that an
    earlier batch scored are left out.
    """
    keys = ["case_id", "received_at"]

    def append(batch: DataFrame, sink: sinks.BatchSink) -> None:
        rows = batch.dropDuplicates(keys)
        stored = sink.stored(SCORES)
        if stored is not None:
            rows = rows.join(stored.select(*keys), keys, "left_anti")
        write_parquet(scoring.suggest(rows, saved), f"{sink.attempt}/{SCORES}")
    undiagnosed = cleaning.coded(stream.filter(cleaning.is_blank("diagnosis")), layout)
    run_available(undiagnosed.writeStream.foreachBatch(sinks.each_batch(output, SCORES, append)), checkpoint)


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """All scores appended so far, one row per scored delivery."""
    return sinks.read_appended(spark, output, SCORES)
