"""Intake jobs over raw CSV lines: validate and load, infer the schema, train on CSV rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from symptomix.functions.frames import write_parquet
from symptomix.functions.split import split_side
from symptomix.functions.sql import ident
from symptomix.operators import classes
from symptomix.operators.models import NaiveBayesSettings
from symptomix.plans.jobs import ModelRun, train_and_evaluate
from symptomix.plans.prepare import PreparedInput
from symptomix.sources import intake_csv as csv
from symptomix.sources.tables import DUPLICATE_COLUMNS, SheetLayout


@dataclass(frozen=True)
class IntakeRun:
    status: DataFrame        # file_name, line_no, status, diagnosis, n_fields
    rows: DataFrame          # 'ok' lines of accepted files as typed rows
    quarantine: DataFrame    # every other line: file_name, line_no, status
    failed_files: DataFrame  # files whose header differs from the expected columns
    header: list[str]


def ingest(lines: DataFrame, output_dir: str, expected: list[str] | None = None) -> IntakeRun:
    """Validate every line, load 'ok' lines as typed rows and quarantine the rest.

    ``expected`` is the column list every file's header must equal (by default the
    header most files carry); files with another header fail as a whole: their
    lines are quarantined and none of them is loaded.
    """
    header = expected or csv.common_header(lines)
    status = csv.line_status(lines, len(header))
    file_headers = csv.headers(lines)
    failed = file_headers.filter(F.concat_ws("\u0001", "header") != "\u0001".join(header)).select("file_name")
    failed = write_parquet(failed, f"{output_dir}/failed_files")
    status = write_parquet(status, f"{output_dir}/line_status")
    accepted = status.join(failed, "file_name", "left_anti")
    rows = write_parquet(csv.typed_rows(accepted, header), f"{output_dir}/rows")
    quarantine = status.filter(F.col("status") != csv.OK).select("file_name", "line_no", "status").unionByName(
        status.join(failed, "file_name", "left_semi").filter(F.col("status") == csv.OK)
              .select("file_name", "line_no", F.lit("failed_file").alias("status")))
    quarantine = write_parquet(quarantine, f"{output_dir}/quarantine")
    return IntakeRun(status.select("file_name", "line_no", "status", "diagnosis", "n_fields"),
                     rows, quarantine, failed, header)


def intake_schema(lines: DataFrame) -> DataFrame:
    """The schema a type-inferring CSV reader would give the intake files, with flag-domain counts."""
    header = csv.common_header(lines)
    return csv.inferred_schema(csv.line_status(lines, len(header)), header)


def prepare_csv_rows(intake: IntakeRun, output_dir: str, k: int = 10, seed: int | str = 1234,
                     train_percent: int = 80,
                     duplicates: tuple[str, ...] = DUPLICATE_COLUMNS) -> PreparedInput:
    """Model input from typed intake rows: ten largest labels, class ids, hash split on the row key."""
    features = tuple(c for c in intake.header[1:] if c not in duplicates)
    layout = SheetLayout(symptoms=tuple(intake.header[1:]), features=features,
                         types={c: "int" for c in intake.header[1:]})
    rows = intake.rows.select(
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("case_id"),
        "diagnosis", F.expr("array(" + ", ".join(f"cast({ident(c)} as double)" for c in features) + ")")
                     .alias("features"))
    counts = rows.groupBy("diagnosis").agg(F.count(F.lit(1)).alias("n"))
    dictionary = write_parquet(classes.class_dictionary(classes.top_classes(counts, k)),
                               f"{output_dir}/classes")
    labelled = classes.with_class_ids(rows, dictionary)
    prepared = labelled.withColumn("split", split_side("case_id", seed, train_percent))
    prepared = write_parquet(prepared.select("case_id", "diagnosis", "class_id", "features", "split"),
                             f"{output_dir}/prepared")
    return PreparedInput(prepared, dictionary, None, None, layout, output_dir)


def naive_bayes_csv_job(spark: SparkSession, input_path: str, output_dir: str, k: int = 10,
                        seed: int | str = 1234, train_percent: int = 80,
                        settings: NaiveBayesSettings = NaiveBayesSettings()) -> ModelRun:
    """From raw CSV files to metrics: read with header, clean, trim, split, train, report.

    ``input_path`` is a folder of intake CSV files, or a ``.parquet`` table of their lines.
    """
    lines = spark.read.parquet(input_path) if input_path.endswith(".parquet") else csv.read_intake_files(spark, input_path)
    intake = ingest(lines, f"{output_dir}/intake")
    run = prepare_csv_rows(intake, f"{output_dir}/input", k, seed, train_percent)
    return train_and_evaluate(run, "naive_bayes_csv", settings, output_dir)
