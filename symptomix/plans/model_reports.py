"""Model reports over a folder of tables: each takes ``(spark, tables_dir)``.

Each report runs its job into a fresh folder under the session's shared folder
and returns the part the report is about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from symptomix.functions.frames import write_parquet
from symptomix.functions.split import TRAIN
from symptomix.operators import components, metrics, models, naive_bayes, profiles, selection
from symptomix.operators.versions import latest_by_case
from symptomix.plans import backtest, calibration, confidence, jobs, scoring, tuning
from symptomix.plans.prepare import prepare_model_input
from symptomix.session import new_run_dir
from symptomix.sources.tables import CASE_SHEET


def _sheet_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/{CASE_SHEET}.parquet"


def _naive_bayes(spark: SparkSession, tables_dir: str) -> jobs.ModelRun:
    return jobs.naive_bayes_disease_job(spark, _sheet_path(tables_dir),
                                        new_run_dir(spark, "naive_bayes_disease_job"))


def naive_bayes_disease_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics row of the ten-class Naive Bayes diagnosis job."""
    return _naive_bayes(spark, tables_dir).metrics


def decision_tree_disease_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics row of the depth-5 decision tree job."""
    run = jobs.decision_tree_disease_job(spark, _sheet_path(tables_dir),
                                         new_run_dir(spark, "decision_tree_disease_job"))
    return run.metrics


def logistic_disease_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics row of softmax regression at the project's regularisation."""
    run = jobs.logistic_disease_job(spark, _sheet_path(tables_dir),
                                    new_run_dir(spark, "logistic_disease_job"))
    return run.metrics


def logistic_tuned_disease_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics row of softmax regression with a weak penalty."""
    run = jobs.logistic_disease_job(spark, _sheet_path(tables_dir),
                                    new_run_dir(spark, "logistic_tuned_disease_job"),
                                    settings=models.TUNED_LOGISTIC, name=jobs.LOGISTIC_TUNED)
    return run.metrics


def compare_disease_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three classifiers ranked on one shared split."""
    return jobs.compare_disease_models(
        spark, _sheet_path(tables_dir), new_run_dir(spark, "compare_disease_models"))


def naive_bayes_all_classes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics row of Naive Bayes over every diagnosis."""
    run = jobs.naive_bayes_all_classes_job(spark, _sheet_path(tables_dir),
                                           new_run_dir(spark, "naive_bayes_all_classes_job"))
    return run.metrics


def naive_bayes_selected_symptoms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What training on the 50 most telling symptoms costs in accuracy."""
    return jobs.naive_bayes_selected_symptoms_job(
        spark, _sheet_path(tables_dir), new_run_dir(spark, "naive_bayes_selected_symptoms_job"))


def clinic_accuracy_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes test accuracy per sending clinic, to spot clinics the model serves badly."""
    predictions = _naive_bayes(spark, tables_dir).predictions
    sheet = spark.read.parquet(_sheet_path(tables_dir))
    clinics = latest_by_case(sheet.select("case_id", "received_at", "clinic_id")).select("case_id", "clinic_id")
    # Both sides grow with the sheet, but well-compressed files look small enough to send to every task.
    return metrics.accuracy_by(predictions.hint("merge").join(clinics, "case_id"), "clinic_id")


def naive_bayes_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class priors and per-symptom log probabilities of the fitted Naive Bayes model."""
    run = _naive_bayes(spark, tables_dir)
    prep = run.prepared
    stats = naive_bayes.class_statistics(prep.split(TRAIN), len(prep.layout.features))
    return naive_bayes.parameters(stats, prep.layout.features, prep.dictionary)


def naive_bayes_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-row predictions of the Naive Bayes model with decoded diagnosis and posterior."""
    run = _naive_bayes(spark, tables_dir)
    return run.predictions.select(
        "case_id", "class_id", "diagnosis", "predicted_class_id", "predicted_diagnosis", "probability")


def decision_tree_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-row predictions of the depth-5 tree."""
    run = jobs.decision_tree_disease_job(spark, _sheet_path(tables_dir),
                                         new_run_dir(spark, "decision_tree_predictions"))
    return run.predictions.select("case_id", "class_id", "predicted_class_id", "predicted_diagnosis")


def logistic_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-row predictions of softmax regression at the project's settings."""
    run = jobs.logistic_disease_job(spark, _sheet_path(tables_dir),
                                    new_run_dir(spark, "logistic_predictions"))
    return run.predictions.select("case_id", "class_id", "predicted_class_id",
                                                "probability")


def logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted softmax coefficients per (class, symptom), and each class's intercept.

    Intercepts have ``feature_index`` -1 and ``term`` '(intercept)'.
    """
    run = jobs.logistic_disease_job(spark, _sheet_path(tables_dir),
                                    new_run_dir(spark, "logistic_coefficients"))
    lr = run.model.stages[-1]
    names = list(run.prepared.layout.features)
    matrix = lr.coefficientMatrix.toArray()
    intercepts = lr.interceptVector.toArray()
    rows = []
    for c in range(matrix.shape[0]):
        rows.append((float(c), -1, "(intercept)", float(intercepts[c])))
        rows.extend((float(c), j, names[j], float(matrix[c, j])) for j in range(matrix.shape[1]))
    coefficients = spark.createDataFrame(
        rows, "class_id double, feature_index int, term string, coefficient double")
    out = coefficients.join(F.broadcast(run.prepared.dictionary.select("class_id", "diagnosis")),
                            "class_id", "left")
    return out.select("class_id", "diagnosis", "feature_index", "term", "coefficient")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes test rows: actual class by predicted class, ten fixed columns."""
    run = _naive_bayes(spark, tables_dir)
    return metrics.confusion_matrix(metrics.pair_counts(run.predictions), run.prepared.dictionary)


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 per class for the Naive Bayes test predictions."""
    run = _naive_bayes(spark, tables_dir)
    return metrics.per_class_metrics(metrics.pair_counts(run.predictions),
                                                   run.prepared.dictionary)


def one_vs_rest_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class, ROC-AUC of its Naive Bayes posterior against all other test rows."""
    run = _naive_bayes(spark, tables_dir)
    return metrics.one_vs_rest_auc(run.predictions, run.labels, run.prepared.dictionary)


def misclassified_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test cases the Naive Bayes model gets wrong, with both posteriors."""
    run = _naive_bayes(spark, tables_dir)
    wrong = run.predictions.filter(F.col("predicted_class_id") != F.col("class_id"))
    return wrong.select("case_id", "diagnosis", "predicted_diagnosis", "probability",
                                      "true_probability")


def most_confused_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of diagnoses the Naive Bayes model confuses most often."""
    run = _naive_bayes(spark, tables_dir)
    return metrics.confused_pairs(metrics.pair_counts(run.predictions),
                                                run.prepared.dictionary)


def batch_score_undiagnosed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagnosis suggestions for undiagnosed current cases from the saved Naive Bayes model."""
    run = _naive_bayes(spark, tables_dir)
    saved = scoring.load_saved_model(spark, run.output_dir)
    result = scoring.score_undiagnosed(run.prepared.current, saved,
                                       new_run_dir(spark, "undiagnosed_scores"))
    return result.scores


def naive_bayes_monthly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the accuracy of a model of all earlier months and of one never refreshed."""
    return backtest.naive_bayes_monthly_backtest(spark, _sheet_path(tables_dir), new_run_dir(spark, "monthly_backtest"))


def tune_disease_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classifiers and settings ranked by cross-validation, the best one checked on the test split."""
    return tuning.tune_disease_models(spark, _sheet_path(tables_dir), new_run_dir(spark, "tune_disease_models"))


def suggestion_confidence_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many suggestions are right above each probability, most cases being outside the model."""
    run = _naive_bayes(spark, tables_dir)
    saved = scoring.load_saved_model(spark, run.output_dir)
    return confidence.confidence_levels(run.prepared.current, saved, new_run_dir(spark, "suggestion_confidence"))


def decision_tree_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symptom's share in the impurity that the saved tree removes, next to its chi-square rank."""
    run = jobs.decision_tree_disease_job(spark, _sheet_path(tables_dir), new_run_dir(spark, "decision_tree_importance"))
    saved = scoring.load_saved_model(spark, run.output_dir)
    names = run.prepared.layout.features
    shares = saved.model.stages[-1].featureImportances.toArray().tolist() if saved.model else [0.0] * len(names)
    importance = spark.createDataFrame(list(enumerate(shares)), "feature_index int, importance double")
    order = Window.orderBy(F.desc("chi_square"), "symptom")  # one row per symptom column
    return profiles.chi_square(run.prepared.prepared, names).join(importance, "feature_index").select(
        "symptom", "feature_index", "importance", "chi_square", F.row_number().over(order).alias("chi_square_rank"))


def symptom_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 principal components of the training cases, also written for reuse."""
    output_dir = new_run_dir(spark, "symptom_components")
    run = prepare_model_input(spark.read.parquet(_sheet_path(tables_dir)), f"{output_dir}/input")
    return write_parquet(components.principal_components(run.split(TRAIN), len(run.layout.features)), f"{output_dir}/components")


def components_disease_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What training on 50 principal components instead of all symptoms costs in accuracy."""
    return jobs.components_disease_job(spark, _sheet_path(tables_dir), new_run_dir(spark, "components_disease_job"))


def non_redundant_symptoms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 50 symptoms that each add information about the class, also written for training jobs."""
    output_dir = new_run_dir(spark, "non_redundant_symptoms")
    run = prepare_model_input(spark.read.parquet(_sheet_path(tables_dir)), f"{output_dir}/input")
    return write_parquet(selection.non_redundant_symptoms(run.split(TRAIN), run.layout.features), f"{output_dir}/selected")


def calibrated_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggestions for undiagnosed cases, with how often suggestions as sure as each prove right."""
    run = _naive_bayes(spark, tables_dir)
    saved = scoring.load_saved_model(spark, run.output_dir)
    current = run.prepared.current
    curve = calibration.fit_curve(confidence.judged_suggestions(current, saved), saved, new_run_dir(spark, "calibration"))
    return calibration.calibrate(scoring.score_undiagnosed(current, saved, new_run_dir(spark, "undiagnosed_scores")).scores, curve)
