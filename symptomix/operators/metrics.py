"""Classifier quality from predictions: five summary metrics, per-class figures,
confusion counts, one-vs-rest ROC-AUC.

Everything starts from ``pair_counts``: test rows per (actual, predicted) class,
at most K x K rows however many test rows there are, so the metric arithmetic
runs on a table whose size depends on the classes, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from symptomix.functions.sql import number_array
from symptomix.operators.ordering import rank_with_totals

ACTUAL = "class_id"
PREDICTED = "predicted_class_id"
METRIC_COLUMNS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "roc_auc")


def pair_counts(predictions: DataFrame, actual: str = ACTUAL, predicted: str = PREDICTED) -> DataFrame:
    """Rows per (actual, predicted) pair: ``actual, predicted, n``."""
    return (predictions.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted"))
                       .agg(F.count(F.lit(1)).alias("n")))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def class_figures(pairs: DataFrame) -> DataFrame:
    """Per class seen as actual or predicted: support, n_predicted, tp, precision, recall, f1.

    precision is 0 when the class is never predicted; recall is null without support.
    """
    support = pairs.groupBy(F.col("actual").alias("cls")).agg(F.sum("n").alias("support"))
    predicted = pairs.groupBy(F.col("predicted").alias("cls")).agg(F.sum("n").alias("n_predicted"))
    tp = (pairs.filter(F.col("actual") == F.col("predicted"))
               .select(F.col("actual").alias("cls"), F.col("n").alias("tp")))
    out = (support.join(predicted, "cls", "full").join(tp, "cls", "left")
                  .select(F.col("cls"),
                          F.coalesce("support", F.lit(0)).alias("support"),
                          F.coalesce("n_predicted", F.lit(0)).alias("n_predicted"),
                          F.coalesce("tp", F.lit(0)).alias("tp")))
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("n_predicted")), F.lit(0.0))
    recall = F.try_divide(F.col("tp"), F.col("support"))
    return (out.withColumn("precision", precision.cast("double"))
               .withColumn("recall", recall.cast("double"))
               .withColumn("f1", F.when(F.col("recall").isNull(), F.lit(None).cast("double"))
                                  .otherwise(_f1(F.col("precision"), F.col("recall")))))


def id_score_auc(pairs: DataFrame, negative: float = 0.0) -> DataFrame:
    """ROC-AUC with class ``negative`` as negatives, all others positive, and the predicted
    class id as the score: P(score_pos > score_neg) + 0.5 P(equal); null if a side is empty.

    This is the figure a binary evaluator gives when handed class ids; it is kept for
    comparison with earlier reports and is not a multiclass AUC (see one-vs-rest).
    """
    by_score = (pairs.groupBy(F.col("predicted").alias("score"))
                     .agg(F.sum(F.when(F.col("actual") == negative, F.col("n")).otherwise(0)).alias("neg"),
                          F.sum(F.when(F.col("actual") != negative, F.col("n")).otherwise(0)).alias("pos")))
    return auc_from_counts(by_score, group=())


def auc_from_counts(counts: DataFrame, group: tuple[str, ...]) -> DataFrame:
    """AUC per group from (``score``, ``pos``, ``neg``) counts of distinct scores.

    Negatives below a positive's score count 1, ties count 1/2.  The running sum
    over scores is computed per range of a range-partitioned sort, so a group with
    millions of distinct scores never lands in one task.
    """
    ranked = rank_with_totals(counts, [F.col("score").asc()], sums=("neg", "pos"), group=group)
    below = F.col("running_neg") - F.col("neg")
    contribution = F.col("pos") * (below + 0.5 * F.col("neg"))
    out = ranked.groupBy(*group).agg(F.sum(contribution).alias("_area"),
                                     F.max("total_pos").alias("n_pos"),
                                     F.max("total_neg").alias("n_neg"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_area") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return out.select(*group, F.col("n_pos").cast("long").alias("n_pos"),
                      F.col("n_neg").cast("long").alias("n_neg"), auc.cast("double").alias("auc"))


def summary_metrics(pairs: DataFrame, negative: float = 0.0) -> DataFrame:
    """One row: n_test, accuracy, weighted precision, recall, F1 and the class-id ROC-AUC."""
    figures = class_figures(pairs)
    weighted = figures.agg(
        F.coalesce(F.sum("support"), F.lit(0)).alias("n_test"),
        F.sum("tp").alias("_tp"),
        F.sum(F.col("support") * F.col("precision")).alias("_wp"),
        F.sum(F.col("support") * F.coalesce(F.col("recall"), F.lit(0.0))).alias("_wr"),
        F.sum(F.col("support") * F.coalesce(F.col("f1"), F.lit(0.0))).alias("_wf"))
    n = F.col("n_test")
    base = weighted.select(
        n.cast("long").alias("n_test"),
        F.try_divide(F.col("_tp"), n).cast("double").alias("accuracy"),
        F.try_divide(F.col("_wp"), n).cast("double").alias("weighted_precision"),
        F.try_divide(F.col("_wr"), n).cast("double").alias("weighted_recall"),
        F.try_divide(F.col("_wf"), n).cast("double").alias("weighted_f1"),
        F.lit(1).alias("_one"))
    auc = id_score_auc(pairs, negative).select(F.col("auc").alias("roc_auc"), F.lit(1).alias("_one"))
    return base.join(auc, "_one", "left").drop("_one")


def confusion_matrix(pairs: DataFrame, dictionary: DataFrame, width: int = 10) -> DataFrame:
    """Actual class rows (every dictionary class) by predicted class columns ``pred_0..``.

    Columns are fixed by ``width``, so a class never predicted still has its column;
    cells with no rows are 0.
    """
    cells = [F.sum(F.when(F.col("predicted") == float(i), F.col("n")).otherwise(0)).alias(f"pred_{i}")
             for i in range(width)]
    wide = pairs.groupBy(F.col("actual").alias("class_id")).agg(*cells)
    out = dictionary.select("class_id", "diagnosis").join(wide, "class_id", "left")
    return out.select("class_id", "diagnosis",
                      *[F.coalesce(F.col(f"pred_{i}"), F.lit(0)).cast("long").alias(f"pred_{i}")
                        for i in range(width)])


def per_class_metrics(pairs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Precision, recall and F1 for every class of the dictionary."""
    figures = class_figures(pairs).withColumnRenamed("cls", "class_id")
    out = dictionary.select("class_id", "diagnosis").join(figures, "class_id", "left")
    return out.select("class_id", "diagnosis",
                      F.coalesce("support", F.lit(0)).cast("long").alias("support"),
                      F.coalesce("n_predicted", F.lit(0)).cast("long").alias("n_predicted"),
                      F.coalesce("tp", F.lit(0)).cast("long").alias("tp"),
                      F.coalesce("precision", F.lit(0.0)).alias("precision"),
                      "recall", "f1")


def one_vs_rest_auc(scored: DataFrame, labels: list[float], dictionary: DataFrame) -> DataFrame:
    """Per dictionary class: AUC of its posterior, the class against all other test rows.

    ``scored`` has ``class_id`` and ``probabilities`` (positions as in ``labels``).
    A class the model does not know scores 0 for every row.
    """
    per_class = scored.select(
        "class_id",
        F.posexplode(F.col("probabilities")).alias("_pos", "score"))
    label_of = F.element_at(number_array(labels), F.col("_pos") + 1)
    per_class = per_class.select(label_of.alias("cls"), "score",
                                 (F.col("class_id") == label_of).alias("_is_pos"))
    counts = (per_class.groupBy("cls", "score")
                       .agg(F.sum(F.col("_is_pos").cast("long")).alias("pos"),
                            F.sum((~F.col("_is_pos")).cast("long")).alias("neg")))
    auc = auc_from_counts(counts, group=("cls",)).withColumnRenamed("cls", "class_id")
    sizes = (scored.groupBy("class_id").agg(F.count(F.lit(1)).alias("_support")))
    total = scored.agg(F.count(F.lit(1)).alias("_total"), F.lit(1).alias("_one"))
    out = (dictionary.select("class_id", "diagnosis").withColumn("_one", F.lit(1))
                     .join(F.broadcast(total), "_one").drop("_one")
                     .join(sizes, "class_id", "left")
                     .join(auc.select("class_id", "auc"), "class_id", "left"))
    n_pos = F.coalesce(F.col("_support"), F.lit(0)).cast("long")
    n_neg = (F.col("_total") - n_pos).cast("long")
    auc_col = F.when((n_pos > 0) & (n_neg > 0), F.coalesce(F.col("auc"), F.lit(0.5)))
    return out.select("class_id", "diagnosis", n_pos.alias("n_pos"), n_neg.alias("n_neg"),
                      auc_col.cast("double").alias("auc"))


def confused_pairs(pairs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Pairs of different classes with test rows, ranked by count (ties by texts)."""
    names = dictionary.select("class_id", "diagnosis")
    support = pairs.groupBy("actual").agg(F.sum("n").alias("_support"))
    wrong = (pairs.filter(F.col("actual") != F.col("predicted"))
                  .join(support, "actual")
                  .join(F.broadcast(names.withColumnRenamed("class_id", "actual")), "actual")
                  .join(F.broadcast(names.withColumnRenamed("class_id", "predicted")
                                         .withColumnRenamed("diagnosis", "predicted_diagnosis")),
                        "predicted"))
    ranked = rank_with_totals(wrong, [F.col("n").desc(), F.col("diagnosis").asc(),
                                      F.col("predicted_diagnosis").asc()])
    return ranked.select("diagnosis", "predicted_diagnosis", F.col("n").cast("long").alias("n"),
                         (F.col("n") / F.col("_support")).alias("share_of_actual"), "rank")


def accuracy_by(predictions: DataFrame, group: str) -> DataFrame:
    """Per ``group``: n_test, n_correct, accuracy, and its gap to the accuracy of all rows."""
    right = F.sum((F.col(PREDICTED) == F.col(ACTUAL)).cast("long"))
    groups = predictions.groupBy(group).agg(F.count(F.lit(1)).alias("n_test"), right.alias("n_correct"))
    overall = groups.agg((F.sum("n_correct") / F.sum("n_test")).alias("overall"))
    accuracy = F.col("n_correct") / F.col("n_test")
    return groups.join(F.broadcast(overall)).select(
        group, "n_test", "n_correct", accuracy.alias("accuracy"), (accuracy - F.col("overall")).alias("accuracy_gap"))
