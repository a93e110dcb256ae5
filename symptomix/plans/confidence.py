"""How far diagnosis suggestions can be trusted, judged on test cases of every diagnosis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from symptomix.functions.frames import write_parquet
from symptomix.functions.labels import normalize_label_text, normalized_label
from symptomix.functions.split import TEST, split_side
from symptomix.functions.sql import number_array
from symptomix.operators import cleaning
from symptomix.plans.scoring import SavedModel, suggest

LEVELS = (0.0, 0.5, 0.8, 0.9, 0.95, 0.99, 0.999)


def judged_suggestions(current: DataFrame, saved: SavedModel, seed: int | str = 1234, train_percent: int = 80) -> DataFrame:
    """The saved model's suggestion for every complete test case, also of diseases it never learned.

    Columns: case_id, diagnosis, predicted_diagnosis, probability.
    """
    complete = current.where(F.col("status") == cleaning.OK)
    tests = complete.where(split_side("case_id", seed, train_percent) == TEST)
    return suggest(tests, saved, carry=("diagnosis",)).select("case_id", "diagnosis", "predicted_diagnosis", "probability")


def outcomes(groups: DataFrame, saved: SavedModel) -> DataFrame:
    """Add ``right`` and ``outside`` (the true disease is none of the model's) to grouped suggestions.

    Diagnoses are compared without regard to case, spacing and Unicode form.  ``groups`` should
    hold each pair of diagnosis and predicted_diagnosis few times: texts are normalised in Python.
    """
    learned = saved.dictionary.where(F.col("class_id").isin(saved.labels or []))
    known = [normalize_label_text(r["diagnosis"]) for r in learned.select("diagnosis").collect()]
    told, suggested = F.col("_told"), F.col("_suggested")
    named = groups.withColumns({"_told": normalized_label("diagnosis"), "_suggested": normalized_label("predicted_diagnosis")})
    return named.withColumns({"right": told == suggested, "outside": ~told.isin(known)}).drop("_told", "_suggested")


def confidence_levels(current: DataFrame, saved: SavedModel, output_dir: str, levels: tuple[float, ...] = LEVELS,
                      seed: int | str = 1234, train_percent: int = 80) -> DataFrame:
    """Per lowest probability: suggestions made, right ones, and ones for diseases outside the model.

    ``coverage`` is the share of all complete test cases that get a suggestion.  Without a model
    nothing is suggested.  Writes the counts behind the table under ``counts/``.
    """
    ascending = number_array(sorted(levels))
    passed = F.size(F.filter(ascending, lambda level: level <= F.col("probability")))
    counts = (judged_suggestions(current, saved, seed, train_percent).withColumn("passed", passed)
              .groupBy("diagnosis", "predicted_diagnosis", "passed").agg(F.count(F.lit(1)).alias("n")))
    counts = write_parquet(outcomes(counts, saved), f"{output_dir}/counts")
    n_cases = current.where((F.col("status") == cleaning.OK) & (split_side("case_id", seed, train_percent) == TEST)).count()

    met = counts.select(F.explode(F.slice(ascending, F.lit(1), F.col("passed"))).alias("min_probability"), "n", "right", "outside")
    sums = met.groupBy("min_probability").agg(
        F.sum("n").alias("n_suggested"), F.sum(F.when(F.col("right"), F.col("n"))).alias("n_right"),
        F.sum(F.when(F.col("outside"), F.col("n"))).alias("n_outside"))
    table = current.sparkSession.createDataFrame([(float(level),) for level in levels], "min_probability double")
    return write_parquet(table.join(sums, "min_probability", "left").na.fill(0).select(
        "min_probability", "n_suggested", "n_right", "n_outside", F.try_divide("n_right", "n_suggested").alias("precision"),
        F.try_divide(F.col("n_suggested"), F.lit(n_cases)).alias("coverage")), f"{output_dir}/levels")
