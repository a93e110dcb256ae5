"""End-to-end diagnosis classifier jobs.

Each job takes the case-sheet location, an output folder and its parameters
(k, split seed, training share, model settings), and writes everything it makes
under the output folder:

``prepared/``, ``classes/``, ``current_cases/``, ``left_out/``  the model input
``model/``                                                   the fitted MLlib pipeline
``predictions/``                                             test-row predictions
``confusion/``                                               confusion matrix (Naive Bayes, tree)
``metrics/``                                                 the one-row metrics table

Models are trained on the training split only and judged on the test split.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from symptomix.functions.frames import write_parquet
from symptomix.functions.split import TEST, TRAIN
from symptomix.operators import components, metrics, models, profiles
from symptomix.plans.prepare import PreparedInput, prepare_model_input

NAIVE_BAYES = "naive_bayes"
DECISION_TREE = "decision_tree"
LOGISTIC = "logistic"
LOGISTIC_TUNED = "logistic_tuned"


@dataclass(frozen=True)
class ModelRun:
    """What a model job wrote, read back from its output folder."""

    name: str
    model: PipelineModel | None      # None without training rows
    labels: list[float] | None       # training labels when outputs are positions (Naive Bayes)
    predictions: DataFrame           # case_id, class_id, diagnosis, predicted_class_id, ...
    metrics: DataFrame               # the one-row metrics table
    prepared: PreparedInput
    output_dir: str


def metrics_row(name: str, n_train: int, pairs: DataFrame) -> DataFrame:
    summary = metrics.summary_metrics(pairs)
    return summary.select(F.lit(name).alias("model"), F.lit(n_train).cast("long").alias("n_train"),
                          "n_test", *metrics.METRIC_COLUMNS)


def decode(predictions: DataFrame, dictionary: DataFrame, bounded: bool = True) -> DataFrame:
    """Add ``predicted_diagnosis`` from the class dictionary.

    A top-k dictionary is broadcast; one of all classes is joined as adaptive execution sees fit.
    """
    names = dictionary.select(F.col("class_id").alias("predicted_class_id"),
                              F.col("diagnosis").alias("predicted_diagnosis"))
    return predictions.join(F.broadcast(names) if bounded else names, "predicted_class_id", "left")


def train_and_evaluate(run: PreparedInput, name: str, settings, output_dir: str,
                       confusion: bool = True, bounded: bool = True) -> ModelRun:
    """Fit on the training split, score the test split, write model, predictions and metrics.

    With ``bounded=False``, for Naive Bayes over any number of classes, predictions keep the probabilities of
    the predicted and the true class only, not one per class.  Without training rows there is
    no model and no prediction, and the metrics are null.
    """
    train = run.split(TRAIN)
    test = run.split(TEST)
    n_train = train.count()
    if not n_train:
        return untrained(run, name, output_dir)
    model = models.fit(settings, train)
    labels = models.training_labels(train) if isinstance(settings, models.NaiveBayesSettings) else None
    models.save(model, labels, output_dir)
    if bounded:
        scored = models.score(model, test, labels).withColumn("true_probability", models.probability_of(labels))
    else:
        scored = models.score_among_many(model, test, labels)
    scored = decode(scored, run.dictionary, bounded).select(
        "case_id", "class_id", "diagnosis", "predicted_class_id", "predicted_diagnosis",
        "probability", "true_probability", *(["probabilities"] if bounded else []))
    predictions = write_parquet(scored, f"{output_dir}/predictions")
    pairs = metrics.pair_counts(predictions)
    if confusion:
        write_parquet(metrics.confusion_matrix(pairs, run.dictionary, max(10, run.dictionary.count())), f"{output_dir}/confusion")
    summary = write_parquet(metrics_row(name, n_train, pairs), f"{output_dir}/metrics")
    return ModelRun(name, model, labels, predictions, summary, run, output_dir)


def untrained(run: PreparedInput, name: str, output_dir: str) -> ModelRun:
    """The outputs of a job that had no training rows."""
    nothing = run.prepared.where("false").selectExpr(
        "case_id", "class_id", "diagnosis", "cast(null as double) predicted_class_id", "cast(null as string) predicted_diagnosis",
        "cast(null as double) probability", "cast(null as double) true_probability", "cast(null as array<double>) probabilities")
    predictions = write_parquet(nothing, f"{output_dir}/predictions")
    summary = metrics_row(name, 0, metrics.pair_counts(predictions)).withColumn("n_test", F.lit(run.split(TEST).count()).cast("long"))
    return ModelRun(name, None, [], predictions, write_parquet(summary, f"{output_dir}/metrics"), run, output_dir)


def _prepare(spark: SparkSession, sheet_path: str, output_dir: str, k, seed, train_percent):
    sheet = spark.read.parquet(sheet_path)
    return prepare_model_input(sheet, f"{output_dir}/input", k=k, seed=seed, train_percent=train_percent)


def naive_bayes_disease_job(spark: SparkSession, sheet_path: str, output_dir: str, k: int = 10,
                            seed: int = 1234, train_percent: int = 80,
                            settings: models.NaiveBayesSettings = models.NaiveBayesSettings()) -> ModelRun:
    """Prepare sheets, train multinomial Naive Bayes, score the test split, report metrics."""
    run = _prepare(spark, sheet_path, output_dir, k, seed, train_percent)
    return train_and_evaluate(run, NAIVE_BAYES, settings, output_dir)


def naive_bayes_all_classes_job(spark: SparkSession, sheet_path: str, output_dir: str,
                                seed: int = 1234, train_percent: int = 80,
                                settings: models.NaiveBayesSettings = models.NaiveBayesSettings()) -> ModelRun:
    """Naive Bayes over every diagnosis text of the complete cases (no class trimming)."""
    run = _prepare(spark, sheet_path, output_dir, None, seed, train_percent)
    return train_and_evaluate(run, "naive_bayes_all", settings, output_dir, confusion=False, bounded=False)


def naive_bayes_selected_symptoms_job(spark: SparkSession, sheet_path: str, output_dir: str, k: int = 10,
                                      symptoms: int = 50, seed: int = 1234, train_percent: int = 80,
                                      settings: models.NaiveBayesSettings = models.NaiveBayesSettings()) -> DataFrame:
    """Naive Bayes on the ``symptoms`` most telling symptoms, next to the model on all of them.

    Both models share rows, classes and split.  Writes the kept symptoms under
    ``selected_symptoms/``, the models' outputs under ``all_symptoms/`` and ``selected/``,
    and returns the metrics row with the accuracy that the smaller feature set costs.
    """
    run = _prepare(spark, sheet_path, output_dir, k, seed, train_percent)
    names = run.layout.features
    kept = write_parquet(profiles.select_top(profiles.chi_square(run.prepared, names), symptoms),
                         f"{output_dir}/selected_symptoms")
    positions = sorted(r["feature_index"] for r in kept.select("feature_index").collect())
    narrow = run.prepared.withColumn("features", F.array(*[F.col("features")[i] for i in positions]))
    smaller = replace(run, prepared=narrow, layout=replace(run.layout, features=tuple(names[i] for i in positions)))
    full = train_and_evaluate(run, NAIVE_BAYES, settings, f"{output_dir}/all_symptoms").metrics.first()
    result = train_and_evaluate(smaller, "naive_bayes_selected", settings, f"{output_dir}/selected")
    full_accuracy = F.lit(full["accuracy"]).cast("double")
    return write_parquet(result.metrics.select(
        "model", F.lit(len(positions)).alias("n_features"), "n_train", "n_test", *metrics.METRIC_COLUMNS,
        full_accuracy.alias("full_accuracy"), (full_accuracy - F.col("accuracy")).alias("accuracy_loss")),
        f"{output_dir}/comparison")


def decision_tree_disease_job(spark: SparkSession, sheet_path: str, output_dir: str, k: int = 10,
                              seed: int = 1234, train_percent: int = 80,
                              settings: models.TreeSettings = models.TreeSettings()) -> ModelRun:
    """Prepare sheets, train a depth-5 Gini tree, score the test split, report metrics."""
    run = _prepare(spark, sheet_path, output_dir, k, seed, train_percent)
    return train_and_evaluate(run, DECISION_TREE, settings, output_dir)


def logistic_disease_job(spark: SparkSession, sheet_path: str, output_dir: str, k: int = 10,
                         seed: int = 1234, train_percent: int = 80,
                         settings: models.LogisticSettings = models.PROJECT_LOGISTIC,
                         name: str = LOGISTIC) -> ModelRun:
    """Prepare sheets, train elastic-net softmax regression, score the test split, report metrics."""
    run = _prepare(spark, sheet_path, output_dir, k, seed, train_percent)
    return train_and_evaluate(run, name, settings, output_dir, confusion=False)


def components_disease_job(spark: SparkSession, sheet_path: str, output_dir: str, k: int = 10, n_components: int = 50,
                           seed: int = 1234, train_percent: int = 80,
                           settings: models.LogisticSettings = models.TUNED_LOGISTIC) -> DataFrame:
    """Softmax regression on a few principal components, next to the same model on all symptoms.

    Components come from the training split alone.  Writes them under ``components/`` beside the
    fitted ``model/``, so that new cases can be scored, and returns the metrics row with the
    accuracy that the reduction costs.  Without components or test rows all figures are null.
    """
    run = _prepare(spark, sheet_path, output_dir, k, seed, train_percent)
    found = write_parquet(components.principal_components(run.split(TRAIN), len(run.layout.features), n_components), f"{output_dir}/components")
    used, explained = found.agg(F.count("*"), F.max("cumulative_share")).first()
    if used:
        scores = run.prepared.withColumn("features", components.component_scores("features", found))
        full = train_and_evaluate(run, LOGISTIC_TUNED, settings, f"{output_dir}/all_symptoms", confusion=False).metrics.first()["accuracy"]
        smaller = train_and_evaluate(replace(run, prepared=write_parquet(scores, f"{output_dir}/scores")), "logistic_components", settings,
                                     output_dir, confusion=False).metrics
    else:
        full = None
        smaller = untrained(run, "logistic_components", output_dir).metrics.withColumn("n_train", F.lit(run.split(TRAIN).count()).cast("long"))
    full_accuracy = F.lit(full).cast("double")
    tested = F.when(F.col("n_test") > 0, F.lit(explained).cast("double"))
    return write_parquet(smaller.select(
        "model", F.lit(used).cast("int").alias("n_components"), tested.alias("explained_share"), "n_train", "n_test", *metrics.METRIC_COLUMNS,
        full_accuracy.alias("full_accuracy"), (full_accuracy - F.col("accuracy")).alias("accuracy_loss")), f"{output_dir}/comparison")


def compare_disease_models(spark: SparkSession, sheet_path: str, output_dir: str, k: int = 10,
                           seed: int = 1234, train_percent: int = 80,
                           candidates: tuple = ((NAIVE_BAYES, models.NaiveBayesSettings()),
                                                (DECISION_TREE, models.TreeSettings()),
                                                (LOGISTIC, models.PROJECT_LOGISTIC))) -> DataFrame:
    """Train every candidate on one prepared split and rank them by test accuracy.

    Ties go to the higher weighted F1, then to the model name.  Writes each model's
    outputs under ``<output_dir>/<model>/`` and the ranking under ``comparison/``.
    """
    run = _prepare(spark, sheet_path, output_dir, k, seed, train_percent)
    rows = None
    for name, settings in candidates:
        result = train_and_evaluate(run, name, settings, f"{output_dir}/{name}",
                                    confusion=not isinstance(settings, models.LogisticSettings))
        rows = result.metrics if rows is None else rows.unionByName(result.metrics)
    order = Window.orderBy(F.col("accuracy").desc_nulls_last(), F.col("weighted_f1").desc_nulls_last(),
                           F.col("model").asc())
    ranked = rows.withColumn("rank", F.row_number().over(order).cast("int"))
    ranked = ranked.select("model", "rank", (F.col("rank") == 1).alias("is_best"), "n_train", "n_test",
                           *metrics.METRIC_COLUMNS)
    return write_parquet(ranked, f"{output_dir}/comparison")
