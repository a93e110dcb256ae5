"""Loading intake CSV lines as they arrive, each line once, with a running tally per file.

Two streams share the work.  The first parses every new line once and appends it through Spark's
file sink to a table partitioned by status, so good lines and quarantined ones lie apart.  The
second follows that table and counts its new rows per file in Spark's state store.  Both keep
their progress in checkpoints: after a stop they go on where they were, and no line is lost or
counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from symptomix.sources import intake_csv as csv
from symptomix.streaming.jobs import run_available

STATUSES = (csv.OK, csv.HEADER, csv.BLANK, csv.WRONG_WIDTH, csv.BAD_CELL, csv.NO_LABEL)
COUNTS = ("n_lines", *(f"n_{status}" for status in STATUSES))
QUARANTINED = (csv.WRONG_WIDTH, csv.BAD_CELL, csv.NO_LABEL)


def load_lines(stream: DataFrame, header: list[str], output_dir: str, checkpoint: str) -> None:
    """Append every new line to ``lines/`` with its status; 'ok' lines have their flags as typed columns.

    ``stream`` holds file_name, line_no and line, in any order.  A line that is sent again is
    left out; to know it, the state store keeps the file and number of every line.
    """
    new = stream.select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"])
    parsed = csv.line_status(new, len(header)).withColumn("fields", F.when(F.col("status") == csv.OK, F.col("fields")))
    rows = parsed.selectExpr("file_name", "line_no", "status", "diagnosis", *csv.flag_columns(header))
    run_available(rows.writeStream.format("parquet").partitionBy("status").option("path", f"{output_dir}/lines"), checkpoint)


def tally_files(spark: SparkSession, output_dir: str, checkpoint: str) -> None:
    """Count the new rows of ``lines/`` per file; every batch appends the files whose counts changed to ``tally/``."""
    loaded = spark.readStream.schema("file_name string, line_no int, status string").parquet(f"{output_dir}/lines")
    counts = loaded.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), *[F.count_if(F.col("status") == status).alias(f"n_{status}") for status in STATUSES])

    def append(changed: DataFrame, batch_id: int) -> None:
        # A batch that is run again appends equal rows, which change no file's latest counts.
        changed.withColumn("batch", F.lit(batch_id)).write.mode("append").parquet(f"{output_dir}/tally")

    run_available(counts.writeStream.outputMode("update").foreachBatch(append), checkpoint)


def load_intake_files(stream: DataFrame, header: list[str], output_dir: str, checkpoint: str) -> None:
    """Load all lines that have arrived and bring the tally up to date."""
    load_lines(stream, header, output_dir, f"{checkpoint}/lines")
    tally_files(stream.sparkSession, output_dir, f"{checkpoint}/tally")


def read_tally(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest counts of every file: file_name, n_lines and one count per status."""
    latest = spark.read.parquet(f"{output_dir}/tally").groupBy("file_name").agg(F.max_by(F.struct(*COUNTS), "batch").alias("now"))
    return latest.select("file_name", "now.*")


def read_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """The 'ok' lines: file_name, line_no, diagnosis and one flag per symptom column."""
    return spark.read.parquet(f"{output_dir}/lines").where(F.col("status") == csv.OK).drop("status")


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Broken and unlabelled lines: file_name, line_no, status."""
    return spark.read.parquet(f"{output_dir}/lines").where(F.col("status").isin(*QUARANTINED)).select("file_name", "line_no", "status")
