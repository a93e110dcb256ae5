"""Training and scoring with Spark MLlib: Naive Bayes, decision tree, softmax regression.

Models read the prepared table (``class_id`` double, ``features`` array<double>).
MLlib fits them with distributed aggregations and keeps only the parameters on
the driver; scoring is a per-row transform with the model broadcast to tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression,
                                       NaiveBayes)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from symptomix.functions.sql import number_array
from symptomix.operators import naive_bayes

LABEL = "class_id"
VECTOR = "vector"
# A tree keeps a number for each symptom of each row while it grows: about 150 MB for this many rows.
ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class NaiveBayesSettings:
    smoothing: float = 1.0


@dataclass(frozen=True)
class TreeSettings:
    max_depth: int = 5
    max_bins: int = 32
    min_instances_per_node: int = 1
    min_info_gain: float = 0.0
    seed: int = 1234


@dataclass(frozen=True)
class LogisticSettings:
    reg_param: float = 0.3
    elastic_net_param: float = 0.8
    max_iter: int = 10
    tol: float = 1e-6


# Strong regularisation, which can shrink every coefficient to zero.
PROJECT_LOGISTIC = LogisticSettings()
# A weak penalty that keeps the model informative.
TUNED_LOGISTIC = LogisticSettings(reg_param=0.01, elastic_net_param=0.8, max_iter=50, tol=1e-6)


def estimator(settings):
    """The MLlib estimator for a settings object."""
    if isinstance(settings, NaiveBayesSettings):
        return NaiveBayes(featuresCol=VECTOR, labelCol=LABEL, smoothing=settings.smoothing,
                          modelType="multinomial")
    if isinstance(settings, TreeSettings):
        return DecisionTreeClassifier(featuresCol=VECTOR, labelCol=LABEL, impurity="gini",
                                      maxDepth=settings.max_depth, maxBins=settings.max_bins,
                                      minInstancesPerNode=settings.min_instances_per_node,
                                      minInfoGain=settings.min_info_gain, seed=settings.seed)
    if isinstance(settings, LogisticSettings):
        return LogisticRegression(featuresCol=VECTOR, labelCol=LABEL, family="multinomial",
                                  regParam=settings.reg_param,
                                  elasticNetParam=settings.elastic_net_param,
                                  maxIter=settings.max_iter, tol=settings.tol,
                                  standardization=True, fitIntercept=True)
    raise TypeError(f"unknown model settings {settings!r}")


def with_vector(df: DataFrame, width: int | None = None) -> DataFrame:
    """Add the MLlib vector column built from ``features``.

    If their number ``width`` is given, the assembler keeps only the symptoms that are present if that is smaller, so training and
    scoring need not go through the hundreds that a case does not have.  Rows that were stored with their vector keep it.
    """
    if VECTOR in df.columns:
        return df
    if width is None:
        return df.withColumn(VECTOR, array_to_vector("features"))
    dense = df.withColumn("_dense", array_to_vector("features")).withMetadata("_dense", {"ml_attr": {"num_attrs": width}})
    return VectorAssembler(inputCols=["_dense"], outputCol=VECTOR).transform(dense).drop("_dense")


def fit(settings, train: DataFrame) -> PipelineModel:
    """Fit a one-stage pipeline on the training rows."""
    stage = estimator(settings)
    if isinstance(settings, NaiveBayesSettings) and VECTOR not in train.columns:
        # Sums by task and class are all that it needs; one vector per case takes many times as long.
        return Pipeline(stages=[stage.setWeightCol("weight")]).fit(with_vector(naive_bayes.weighted_sums(train)))
    return Pipeline(stages=[stage]).fit(training_rows(train))


def training_rows(train: DataFrame) -> DataFrame:
    """Label and vector of every row, in tasks of a bounded number of rows.

    Flags compress so well that a single split of a file can hold millions of rows.
    """
    width = None if VECTOR in train.columns else train.select(F.size("features")).first()[0]
    rows, tasks = with_vector(train, width).select(LABEL, VECTOR), ceil(train.count() / ROWS_PER_TASK)
    if tasks > 1:
        rows = rows.repartition(max(tasks, train.sparkSession.sparkContext.defaultParallelism))
    return rows


def save(model: PipelineModel, labels: list[float] | None, output_dir: str) -> None:
    """Write a fitted pipeline and, where its outputs are positions, the training labels."""
    model.write().save(f"{output_dir}/model")
    if labels is not None:
        spark = SparkSession.active()
        spark.createDataFrame([(v,) for v in labels], "class_id double").write.parquet(f"{output_dir}/model_labels")


def training_labels(train: DataFrame) -> list[float]:
    """Distinct class ids present in training, ascending (at most the dictionary size)."""
    return sorted(r[0] for r in train.select(LABEL).distinct().collect())


def score(model: PipelineModel, rows: DataFrame, labels: list[float] | None = None) -> DataFrame:
    """Score rows; adds ``predicted_class_id``, ``probabilities`` (array) and ``probability``.

    MLlib's Naive Bayes numbers its outputs by position among the training labels,
    so with ``labels`` (the training label list) positions are decoded back to class
    ids, and ``probabilities[i]`` belongs to ``labels[i]``.  Without it, positions
    are class ids, as for trees and softmax regression.
    """
    scored = model.transform(with_vector(rows, model.stages[-1].numFeatures))
    probs = vector_to_array("probability")
    position = F.col("prediction").cast("int")
    if labels is None:
        predicted = F.col("prediction")
    else:
        predicted = F.element_at(number_array(labels), position + 1)
    return (scored.withColumn("probabilities", probs)
                  .withColumn("predicted_class_id", predicted)
                  .withColumn("probability", F.element_at("probabilities", position + 1))
                  .drop(VECTOR, "rawPrediction", "probability_vector")
                  .drop("prediction"))


def score_among_many(model: PipelineModel, rows: DataFrame, labels: list[float]) -> DataFrame:
    """Like :func:`score` for Naive Bayes with any number of classes.

    Adds ``true_probability``, the posterior of the row's own class, in place of ``probabilities``.
    """
    fitted = model.stages[-1]
    truth = F.coalesce(F.array_position(number_array(labels), F.col(LABEL)), F.lit(0)).cast("int") - 1
    judged = naive_bayes.judged_among_many("features", truth, fitted.pi.toArray(), fitted.theta.toArray())
    return (rows.withColumn("_judged", judged)
                .withColumn("predicted_class_id", F.element_at(number_array(labels), F.col("_judged.position") + 1))
                .withColumn("probability", F.col("_judged.probability"))
                .withColumn("true_probability", F.nanvl("_judged.true_probability", F.lit(None).cast("double")))
                .drop("_judged"))


def probability_of(labels: list[float] | None, class_col: str = LABEL):
    """The posterior a scored row gave to the class in ``class_col`` (null if not a model class)."""
    if labels is None:
        return F.try_element_at("probabilities", F.col(class_col).cast("int") + 1)
    index = F.array_position(number_array(labels), F.col(class_col))
    return F.when(index > 0, F.try_element_at("probabilities", index.cast("int")))
