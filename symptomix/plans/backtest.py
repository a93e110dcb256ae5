"""Replaying the past: what a Naive Bayes model retrained every month would have achieved.

Sums per month and class are all that a month's model needs from the months before, so one
aggregation over the cases gives every model, and one pass scores every month with its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from symptomix.functions.frames import utc_day, write_parquet
from symptomix.operators import classes, cleaning, models, naive_bayes
from symptomix.plans.prepare import prepare_model_input

COLUMNS = "month date, n_train long, n_test long, accuracy double, first_model_accuracy double"


def naive_bayes_monthly_backtest(spark: SparkSession, sheet_path: str, output_dir: str, k: int = 10,
                                 settings: models.NaiveBayesSettings = models.NaiveBayesSettings()) -> DataFrame:
    """One row per month of arrival but the first: the accuracy of a model of all earlier months.

    ``first_model_accuracy`` is that of a model which saw the earliest month only.  Cases of a
    class that a model never saw count as wrong.  Writes the monthly results under ``months/``
    and, for scoring new cases, the model of all months under ``model/`` with the class
    dictionary.  Without cases there are no rows and no model.
    """
    run = prepare_model_input(spark.read.parquet(sheet_path), f"{output_dir}/input", k=k)
    kept = classes.with_class_ids(cleaning.kept_cases(run.current), run.dictionary)
    rows = kept.select(F.trunc(utc_day("received_at"), "month").alias("month"), "class_id", F.col("flags").alias("features"))
    by_month = naive_bayes.grouped_statistics(rows, "month", len(run.layout.features))
    if not by_month.groups:
        return write_parquet(spark.createDataFrame([], COLUMNS), f"{output_dir}/months")

    before = by_month.running()
    candidates = {month: [before.model(i - 1, settings.smoothing), before.model(0, settings.smoothing)]
                  for i, month in enumerate(by_month.groups) if i}
    right = naive_bayes.right_by_candidate(rows, "month", candidates, by_month.class_ids)
    sizes = spark.createDataFrame([(m, int(before.counts[i - 1].sum())) for i, m in enumerate(by_month.groups) if i], "month date, n_train long")
    months = sizes.join(right, "month").select(
        "month", "n_train", F.col("n").alias("n_test"), (F.col("right")[0] / F.col("n")).alias("accuracy"),
        (F.col("right")[1] / F.col("n")).alias("first_model_accuracy"))

    models.save(models.fit(settings, run.prepared), by_month.class_ids, output_dir)
    return write_parquet(months, f"{output_dir}/months")
