"""Reports over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Jobs that must write
outputs (prepared tables, models, predictions) write them to a fresh folder under
the session's shared folder (``spark.checkpoint.dir``) and return their main
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from symptomix.functions.frames import write_parquet
from symptomix.operators import audits, catalog, classes, cleaning, features, frequent_sets, profiles, similar_cases, sketches
from symptomix.plans import checks, scoring
from symptomix.plans import prepare as prep
from symptomix.session import new_run_dir
from symptomix.sources.tables import (CASE_SHEET, DISEASE_CATALOG, SHEET_LINES, SYMPTOM_CATALOG, read_table,
                                      sheet_layout)


def _sheet(spark: SparkSession, tables_dir: str):
    sheet = read_table(spark, tables_dir, CASE_SHEET)
    return sheet, sheet_layout(sheet.schema)


def _kept(spark: SparkSession, tables_dir: str, carry=("diagnosis",)) -> DataFrame:
    sheet, layout = _sheet(spark, tables_dir)
    return cleaning.kept_cases(cleaning.current_cases(sheet, layout, carry))


def prepared_input(spark: SparkSession, tables_dir: str, k: int | None = 10) -> prep.PreparedInput:
    """Run the preparation job on the tables into a fresh run folder."""
    sheet, _ = _sheet(spark, tables_dir)
    return prep.prepare_model_input(sheet, new_run_dir(spark, "prepare_model_input"), k=k)


def feature_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model features of the case sheet in order, with their sheet types."""
    _, layout = _sheet(spark, tables_dir)
    return features.feature_table(spark, layout)


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current, labelled cases whose every feature is a 0/1 flag, with their count of 1s.

    The dropped current cases are written with their reason beside the result.
    """
    sheet, layout = _sheet(spark, tables_dir)
    current = write_parquet(cleaning.current_cases(sheet, layout), new_run_dir(spark, "current_cases"))
    write_parquet(cleaning.dropped_cases(current), new_run_dir(spark, "dropped_cases"))
    return cleaning.kept_cases(current).select("case_id", "diagnosis", "n_present")


def upsert_case_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all deliveries into a new current-case table; one row per case."""
    sheet, _ = _sheet(spark, tables_dir)
    table = prep.upsert_case_versions(sheet, new_run_dir(spark, "current_cases"))
    return table.select("case_id", "diagnosis", "clinic_id", "recorded_at", "received_at",
                        "first_received_at", "n_deliveries", "n_versions")


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete cases per diagnosis text."""
    return classes.count_classes(_kept(spark, tables_dir))


def rank_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes ranked by size, with share and cumulative share."""
    return classes.rank_classes(classes.count_classes(_kept(spark, tables_dir)))


def top_k_classes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten largest classes."""
    return classes.top_classes(classes.count_classes(_kept(spark, tables_dir)), k)


def trim_to_top_classes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Complete cases of the ten largest classes."""
    kept = _kept(spark, tables_dir).select("case_id", "diagnosis")
    top = classes.top_classes(classes.count_classes(kept), k)
    return kept.join(F.broadcast(top.select("diagnosis")), "diagnosis", "left_semi") \
               .select("case_id", "diagnosis")


def index_labels(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The class dictionary: class ids 0.0, 1.0, ... by descending size, written for decoding later."""
    top = classes.top_classes(classes.count_classes(_kept(spark, tables_dir)), k)
    return write_parquet(classes.class_dictionary(top), new_run_dir(spark, "class_dictionary"))


def assemble_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complete case's 376 flags as one array<double>."""
    return features.assemble(_kept(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash-seeded 80/20 split of the complete cases."""
    return features.with_split(_kept(spark, tables_dir).select("case_id")).select("case_id", "split")


def prepare_model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared labelled feature table (written, then read back)."""
    return prepared_input(spark, tables_dir).prepared.select(
        "case_id", "diagnosis", "class_id", "features", "split")


def split_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and test rows per kept class."""
    run = prepared_input(spark, tables_dir)
    sides = run.prepared.groupBy("class_id").agg(
        F.sum((F.col("split") == "train").cast("long")).alias("n_train"),
        F.sum((F.col("split") == "test").cast("long")).alias("n_test"))
    out = (run.dictionary.join(sides, "class_id", "left")
              .select("class_id", "diagnosis",
                      F.coalesce("n_train", F.lit(0)).alias("n_train"),
                      F.coalesce("n_test", F.lit(0)).alias("n_test"))
              .withColumn("test_share", F.try_divide(F.col("n_test"), F.col("n_train") + F.col("n_test"))))
    return out


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DISEASE_CATALOG)


def _symptoms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SYMPTOM_CATALOG)


def match_labels_to_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw diagnosis text with its catalog disease (null when none matches)."""
    sheet, _ = _sheet(spark, tables_dir)
    return checks.write_label_mapping(sheet, _catalog(spark, tables_dir), new_run_dir(spark, "label_mapping"))


def validate_case_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label status and null/invalid cell counts of every distinct delivery."""
    sheet, _ = _sheet(spark, tables_dir)
    routed = checks.validate_and_route(sheet, _catalog(spark, tables_dir), new_run_dir(spark, "validated"))
    return routed.checks.select("case_id", "received_at", "label_status", "n_null_cells", "n_invalid_cells",
                                "copy_consistent", "is_valid")


def feature_cell_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, zero, one and other cells per symptom column."""
    sheet, layout = _sheet(spark, tables_dir)
    return audits.cell_audit(sheet, layout)


def identical_symptom_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of symptom columns equal in every row."""
    sheet, layout = _sheet(spark, tables_dir)
    return profiles.identical_columns(sheet, layout)


def check_sheet_against_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sheet's symptom columns against the symptom catalog."""
    sheet, _ = _sheet(spark, tables_dir)
    return checks.check_against_catalog(sheet, _symptoms(spark, tables_dir))


def exact_duplicate_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that arrived more than once as exact copies."""
    sheet, _ = _sheet(spark, tables_dir)
    return audits.exact_duplicates(sheet.select("case_id", "received_at"))


def clinic_intake_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, repeats, resubmissions, late and undiagnosed cases per clinic."""
    sheet, _ = _sheet(spark, tables_dir)
    return audits.clinic_summary(sheet)


def label_changes_on_resubmission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases whose diagnosis changed between first and latest delivery."""
    sheet, _ = _sheet(spark, tables_dir)
    return audits.label_changes(sheet, _catalog(spark, tables_dir))


def disease_occurrence_vs_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published occurrence weight against observed share, per catalog disease."""
    sheet, _ = _sheet(spark, tables_dir)
    return audits.occurrence_vs_observed(sheet, _catalog(spark, tables_dir))


def diagnosis_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog disease's share of diagnosed current cases per recording month."""
    sheet, _ = _sheet(spark, tables_dir)
    return audits.share_by_month(sheet, _catalog(spark, tables_dir))


def disease_severity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical symptom count and severity of each catalog disease's complete cases."""
    sheet, layout = _sheet(spark, tables_dir)
    kept = cleaning.kept_cases(cleaning.current_cases(sheet, layout))
    weights = catalog.severity_weights(_symptoms(spark, tables_dir), layout)
    return audits.severity_profile(kept, weights, _catalog(spark, tables_dir))


def symptom_prevalence_by_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each symptom is present among each diagnosis's complete cases."""
    sheet, layout = _sheet(spark, tables_dir)
    kept = cleaning.kept_cases(cleaning.current_cases(sheet, layout))
    return profiles.prevalence(kept, layout.features)


def top_symptoms_per_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most prevalent symptoms of each diagnosis."""
    sheet, layout = _sheet(spark, tables_dir)
    kept = cleaning.kept_cases(cleaning.current_cases(sheet, layout))
    prev = profiles.prevalence(kept, layout.features)
    return profiles.top_symptoms(prev, _symptoms(spark, tables_dir))


def _chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = prepared_input(spark, tables_dir)
    return profiles.chi_square(run.prepared, run.layout.features)


def symptom_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test of each symptom against the diagnosis over the ten kept classes."""
    return _chi_square(spark, tables_dir).select("symptom", "chi_square", "dof", "p_value")


def select_top_symptoms(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The k symptoms most associated with the diagnosis (also written for training jobs)."""
    top = write_parquet(profiles.select_top(_chi_square(spark, tables_dir), k),
                        new_run_dir(spark, "selected_symptoms"))
    return top


def rare_symptom_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symptom columns too rare or too constant to help a classifier."""
    sheet, layout = _sheet(spark, tables_dir)
    kept = cleaning.kept_cases(cleaning.current_cases(sheet, layout))
    return profiles.rare_columns(kept, layout.features)


def conflicting_symptom_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical symptom profiles recorded under different diagnoses."""
    sheet, layout = _sheet(spark, tables_dir)
    kept = cleaning.kept_cases(cleaning.current_cases(sheet, layout))
    return profiles.conflicting_profiles(kept, layout.features)


def symptom_pair_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each pair of symptoms is present together, with Jaccard similarity."""
    sheet, layout = _sheet(spark, tables_dir)
    kept = cleaning.kept_cases(cleaning.current_cases(sheet, layout))
    return profiles.cooccurrence(kept, layout.features)


def approx_top_classes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Estimated ten largest classes from a bounded-memory sketch."""
    return sketches.approximate_top_classes(_kept(spark, tables_dir), k)


def approx_distinct_profiles(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Estimated distinct symptom profiles overall and per large class."""
    sheet, layout = _sheet(spark, tables_dir)
    kept = cleaning.kept_cases(cleaning.current_cases(sheet, layout))
    top = classes.top_classes(classes.count_classes(kept), k)
    return sketches.approximate_distinct_profiles(kept, top)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SHEET_LINES)


def ingest_intake_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every intake CSV line; good lines are loaded, the rest quarantined."""
    from symptomix.plans import intake
    return intake.ingest(_lines(spark, tables_dir), new_run_dir(spark, "ingest_intake_csv")).status


def intake_csv_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred column types of the intake CSV files and cells outside the flag domain."""
    from symptomix.plans import intake
    return intake.intake_schema(_lines(spark, tables_dir))


def naive_bayes_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics row of Naive Bayes trained on the raw intake CSV rows."""
    from symptomix.plans import intake
    run = intake.naive_bayes_csv_job(spark, f"{tables_dir.rstrip('/')}/{SHEET_LINES}.parquet",
                                     new_run_dir(spark, "naive_bayes_csv_job"))
    return run.metrics


def frequent_symptom_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three or more symptoms that at least 0.1 % of the complete cases have together."""
    _, layout = _sheet(spark, tables_dir)
    return frequent_sets.frequent_sets(_kept(spark, tables_dir), layout.features, new_run_dir(spark, "frequent_symptom_sets"))


def similar_past_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five diagnosed cases most like each undiagnosed one, as evidence to check."""
    sheet, layout = _sheet(spark, tables_dir)
    run_dir = new_run_dir(spark, "similar_past_cases")
    current = write_parquet(cleaning.current_cases(sheet, layout), f"{run_dir}/current_cases")
    undiagnosed = scoring.scorable(current.where(cleaning.is_blank("diagnosis"))).select("case_id", F.col("codes").alias("flags"))
    return similar_cases.similar_cases(undiagnosed, cleaning.kept_cases(current), len(layout.features), run_dir)
