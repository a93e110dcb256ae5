"""Choosing symptoms that each tell something new about the diagnosis.

A symptom's score is the least it tells about the class, on its own or once any symptom chosen
before is known.  A copy of a chosen symptom therefore scores 0, however telling it is.  All
scores follow from how often two symptoms are present together in each class, which one pass
over the cases counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from symptomix.functions.sql import element_sums

COLUMNS = "rank int, symptom string, feature_index int, score double, information double"
NEGLIGIBLE = 1e-9  # scores this close are ties, and a lower one tells nothing


def class_pair_counts(rows: DataFrame, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Cases per class, and per class how often each two features are present together.

    ``rows`` has class_id and 0/1 ``features``.  Tasks count their own rows in NumPy and Spark adds
    the counts up, so the driver gets one row per class and feature, however many cases there are.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[float, np.ndarray] = {}
        for batch in batches:
            for class_id, features in batch.groupby("class_id")["features"]:
                x = np.column_stack([np.ones(len(features)), np.stack(features.to_numpy())]).astype(float)
                totals[class_id] = totals.get(class_id, 0) + x.T @ x
        for class_id, total in totals.items():
            yield pd.DataFrame({"class_id": class_id, "feature": range(n_features + 1), "together": list(total.astype(np.int64))})

    width = n_features + 1  # position 0 stands for every case
    partial = rows.select("class_id", "features").mapInPandas(count, "class_id double, feature int, together array<long>")
    found = partial.groupBy("class_id", "feature").agg(element_sums("together", width, "together")).orderBy("class_id", "feature").toArrow()
    counts = found["together"].combine_chunks().flatten().to_numpy().reshape(-1, width, width)
    return counts[:, 0, 0], counts[:, 1:, 1:]


def _information(present: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Mutual information, in nats times cases, of each feature and the class.

    ``present`` counts cases per class and feature, ``size`` cases per class.
    """
    total = np.zeros(present.shape[1])
    for cells in (present, size[:, None] - present):
        expected = cells.sum(axis=0) * (size[:, None] / max(size.sum(), 1))
        total += (cells * np.log(np.divide(cells, expected, out=np.ones(cells.shape), where=cells > 0))).sum(axis=0)
    return total


def non_redundant_symptoms(rows: DataFrame, features: tuple[str, ...], limit: int = 50) -> DataFrame:
    """Up to ``limit`` symptoms in order of choice: rank, symptom, feature_index, score, information.

    Each time the symptom of highest score is chosen, the first by name among ties, until none
    tells anything new.  ``information`` is what a symptom tells on its own; both are in nats.
    Without cases, or with a single class, nothing is chosen.
    """
    size, together = class_pair_counts(rows, len(features))
    n = max(size.sum(), 1)
    present = np.diagonal(together, axis1=1, axis2=2)
    alone = _information(present, size) / n
    score, chosen = alone.copy(), []
    while len(chosen) < min(limit, len(features)):
        left = np.setdiff1d(np.arange(len(features)), [c[2] for c in chosen])
        best = score[left].max()
        if best <= NEGLIGIBLE:
            break
        j = int(min(left[score[left] >= best - NEGLIGIBLE], key=lambda i: features[i]))
        chosen.append((len(chosen) + 1, features[j], j, float(score[j]), float(alone[j])))
        with_j, having_j = together[:, :, j], present[:, j]
        known = _information(with_j, having_j) + _information(present - with_j, size - having_j)
        score = np.minimum(score, known / n)
    return rows.sparkSession.createDataFrame(chosen, COLUMNS)
