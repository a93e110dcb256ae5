"""Principal components of the symptoms: few numbers per case that keep most of the variance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMNS = "component int, variance double, share double, cumulative_share double, loadings array<double>"
NEGLIGIBLE = 1e-9


def pair_sums(rows: DataFrame, n_features: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, the sum of each feature, and the sum of the product of each two features.

    Every task adds up its own rows in NumPy; Spark adds up the tasks' sums one feature at a
    time, so the driver gets one row per feature, however many cases there are.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n_features + 1, n_features + 1))
        for batch in batches:
            if len(batch):
                x = np.column_stack([np.ones(len(batch)), np.stack(batch["features"]).astype(float)])
                total += x.T @ x
        if total[0, 0]:
            yield pd.DataFrame({"feature": range(n_features + 1), "sums": list(total)})

    partial = rows.select("features").mapInPandas(add, "feature int, sums array<double>")
    added = partial.select("feature", F.posexplode("sums").alias("other", "s")).groupBy("feature", "other").agg(F.sum("s").alias("s"))
    total = np.zeros((n_features + 1, n_features + 1))
    for feature, found in added.groupBy("feature").agg(F.sort_array(F.collect_list(F.struct("other", "s")))["s"]).collect():
        total[feature] = found
    return int(total[0, 0]), total[0, 1:], total[1:, 1:]


def principal_components(rows: DataFrame, n_features: int, count: int = 50) -> DataFrame:
    """The ``count`` components of largest variance, of centred but not rescaled ``features``.

    One row per component: its variance (divisor n - 1), its share in the variance of all
    features, the running share, and its weights in feature order.  Components without variance
    are left out, and fewer than two rows have none.  A feature that is constant has weight 0.
    """
    spark = rows.sparkSession
    n, sums, products = pair_sums(rows, n_features)
    if n < 2:
        return spark.createDataFrame([], COLUMNS)
    covariance = (products - np.outer(sums, sums) / n) / (n - 1)
    varying = np.flatnonzero(covariance.diagonal() > NEGLIGIBLE / n_features)
    variances, vectors = np.linalg.eigh(covariance[np.ix_(varying, varying)])
    total, running, found = float(covariance.trace()), 0.0, []
    for i in np.argsort(-variances, kind="stable")[:count]:
        if variances[i] < NEGLIGIBLE:
            break
        loadings = np.zeros(n_features)
        loadings[varying] = vectors[:, i]
        running += variances[i] / total
        found.append((len(found) + 1, float(variances[i]), float(variances[i] / total), float(running), loadings.tolist()))
    return spark.createDataFrame(found, COLUMNS)


def component_scores(features: str, components: DataFrame) -> F.Column:
    """A case's position on each component, as the ``features`` of a smaller model input.

    Positions are not centred: a shift is the same for every case.
    """
    loadings = np.array([r["loadings"] for r in components.orderBy("component").select("loadings").collect()])

    def project(column: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(column).astype(float) @ loadings.T)) if len(column) else pd.Series([], dtype=object)

    return F.pandas_udf(project, "array<double>")(features)
