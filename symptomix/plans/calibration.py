"""Honest probabilities for diagnosis suggestions.

Naive Bayes takes symptoms as independent and so is far too sure of itself, and it knows ten
classes only.  The curve fitted here tells how often suggestions of a given probability proved
right on test cases of every diagnosis.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from symptomix.functions.frames import write_parquet
from symptomix.plans.confidence import outcomes
from symptomix.plans.scoring import SavedModel

DECIMALS = 6


def fit_curve(judged: DataFrame, saved: SavedModel, output_dir: str) -> IsotonicRegressionModel | None:
    """The non-decreasing curve closest to the outcomes of ``judged`` suggestions; None without any.

    ``judged`` has diagnosis, predicted_diagnosis and probability.  Cases are first counted per
    rounded probability, so that the fit sees a million points at most.  Writes these under
    ``points/`` and the curve, to be loaded for later suggestions, under ``curve/``.
    """
    pair = ["diagnosis", "predicted_diagnosis"]
    counts = write_parquet(judged.groupBy(*pair, F.round("probability", DECIMALS).alias("probability")).agg(F.count("*").alias("n")),
                           f"{output_dir}/counts")
    right = outcomes(counts.select(*pair).distinct(), saved).where("right").select(*pair, F.lit(1.0).alias("right"))
    points = write_parquet(
        counts.join(right, pair, "left").groupBy("probability").agg(
            F.sum("n").cast("double").alias("n"), (F.sum(F.col("n") * F.coalesce("right", F.lit(0.0))) / F.sum("n")).alias("share_right")),
        f"{output_dir}/points")
    if points.isEmpty():
        return None
    curve = IsotonicRegression(featuresCol="probability", labelCol="share_right", weightCol="n", predictionCol="calibrated_probability").fit(points)
    curve.save(f"{output_dir}/curve")
    return curve


def calibrate(suggestions: DataFrame, curve: IsotonicRegressionModel | None) -> DataFrame:
    """Each suggestion with its rounded probability and the share of such suggestions that prove right.

    Between the points of the curve the share runs in a straight line, beyond them it is constant.
    Without a curve it is null.
    """
    rounded = suggestions.select("case_id", "predicted_diagnosis", F.round("probability", DECIMALS).alias("probability"))
    return curve.transform(rounded) if curve else rounded.withColumn("calibrated_probability", F.lit(None).cast("double"))
