"""Multinomial Naive Bayes parameters as DataFrame aggregations.

The sufficient statistics are, per class, the row count and the sum of every
feature: one grouped aggregation with partial sums, so a class holding a third of
the rows is summed inside each task before the shuffle.  The same statistics can
be kept current by a stream (see ``symptomix.streaming``) and turned into the
model's parameters at any time:

    log_prior[c]   = ln((n_c + a) / (N + K a))
    log_theta[c,j] = ln((s_cj + a) / (s_c + D a))

with smoothing ``a``, N rows, K classes present, D features and s_c = sum_j s_cj.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from symptomix.functions.sql import element_sums, string_array


def class_statistics(rows: DataFrame, n_features: int) -> DataFrame:
    """Per class: ``n`` rows and ``sums`` (array of per-feature sums, feature order)."""
    return rows.groupBy("class_id").agg(F.count(F.lit(1)).alias("n"),
                                        element_sums("features", n_features, "sums"))


def parameters(stats: DataFrame, feature_names: list[str] | tuple[str, ...],
               dictionary: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """One row per (class, feature): class_id, diagnosis, feature_index, feature_name,
    log_prior, log_theta.  ``stats`` has one row per class present (K rows)."""
    a = float(smoothing)
    d = len(feature_names)
    everyone = Window.partitionBy()
    per_class = (stats.filter(F.col("n") > 0)
                      .withColumn("_N", F.sum("n").over(everyone))
                      .withColumn("_K", F.count(F.lit(1)).over(everyone))
                      .withColumn("_s_c", F.aggregate("sums", F.lit(0.0), lambda acc, x: acc + x)))
    log_prior = F.log((F.col("n") + a) / (F.col("_N") + F.col("_K") * a))
    exploded = per_class.select("class_id", log_prior.alias("log_prior"), "_s_c",
                                F.posexplode("sums").alias("feature_index", "_s_cj"))
    names = string_array(feature_names)
    out = exploded.select(
        "class_id",
        F.col("feature_index").cast("int").alias("feature_index"),
        F.element_at(names, F.col("feature_index") + 1).alias("feature_name"),
        "log_prior",
        F.log((F.col("_s_cj") + a) / (F.col("_s_c") + d * a)).alias("log_theta"))
    labels = F.broadcast(dictionary.select("class_id", "diagnosis"))
    return out.join(labels, "class_id").select(
        "class_id", "diagnosis", "feature_index", "feature_name", "log_prior", "log_theta")


def weighted_sums(rows: DataFrame) -> DataFrame:
    """Few rows ``class_id, weight, features`` from which Naive Bayes learns exactly what it learns from all ``rows``.

    Every task adds up its own rows by class in NumPy.  One row holds a class's sums with weight 1, a
    second one without symptoms has the weight of the other rows, so all numbers stay whole.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, sums = {}, {}
        for batch in batches:
            if len(batch):
                order = np.argsort(batch["class_id"].to_numpy(), kind="stable")
                found, starts, sizes = np.unique(batch["class_id"].to_numpy()[order], return_index=True, return_counts=True)
                for class_id, n, added in zip(found, sizes, np.add.reduceat(np.stack(batch["features"])[order], starts, axis=0)):
                    counts[class_id] = counts.get(class_id, 0) + n
                    sums[class_id] = sums.get(class_id, 0) + added
        found = list(sums)
        for start in range(0, len(found), 1000):
            part = found[start:start + 1000]
            yield pd.DataFrame({"class_id": part, "weight": 1.0, "features": [sums[c] for c in part]})
            more = [c for c in part if counts[c] > 1]
            if more:
                yield pd.DataFrame({"class_id": more, "weight": [counts[c] - 1.0 for c in more], "features": [np.zeros_like(sums[c]) for c in more]})

    return rows.select("class_id", "features").mapInPandas(add, "class_id double, weight double, features array<double>")


def judged_among_many(features: str, truth: Column, log_prior: np.ndarray, log_theta: np.ndarray) -> Column:
    """``position`` of the likeliest class, its ``probability`` and that of the class at position ``truth``.

    For thousands of classes, whose probabilities would take more room than the case itself.  Equal scores
    go to the smaller position; classes with equal parameters are scored once, so that rounding cannot part them.
    """
    _, first, group, size = np.unique(np.column_stack([log_prior, log_theta]), axis=0, return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(first)
    first, size, group = first[order], size[order], np.argsort(order)[group.ravel()]
    prior, theta = log_prior[first], np.ascontiguousarray(log_theta[first].T)
    step = max(1, 2_000_000 // len(first))  # cases at a time: 16 MB of scores

    def judge(column: pd.Series, truth: pd.Series) -> pd.DataFrame:
        parts = [pd.DataFrame({"position": pd.Series(dtype="int32"), "probability": pd.Series(dtype=float), "true_probability": pd.Series(dtype=float)})]
        for start in range(0, len(column), step):
            scores = np.stack(column.iloc[start:start + step]) @ theta + prior
            rows, best = np.arange(len(scores)), scores.argmax(axis=1)
            scores = np.exp(scores - scores[rows, best, None])
            total, at = scores @ size, truth.iloc[start:start + step].to_numpy()
            parts.append(pd.DataFrame({"position": first[best].astype("int32"), "probability": 1 / total,
                                       "true_probability": np.where(at >= 0, scores[rows, group[at]] / total, np.nan)}))
        return pd.concat(parts[1:] or parts, ignore_index=True)

    return F.pandas_udf(judge, "position int, probability double, true_probability double")(features, truth)


@dataclass(frozen=True)
class GroupedStatistics:
    """The statistics of each group of rows, such as a month or a fold.

    A model of several groups needs only their sums, so one aggregation serves many models.
    """

    groups: list             # ascending
    class_ids: list[float]   # ascending
    counts: np.ndarray       # rows by group and class
    sums: np.ndarray         # feature sums by group, class and feature

    def running(self) -> GroupedStatistics:
        """Each group with all groups before it."""
        return replace(self, counts=self.counts.cumsum(axis=0), sums=self.sums.cumsum(axis=0))

    def others(self) -> GroupedStatistics:
        """All groups but each group itself."""
        return replace(self, counts=self.counts.sum(axis=0) - self.counts, sums=self.sums.sum(axis=0) - self.sums)

    def model(self, group: int, smoothing: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """log_prior by class and log_theta by class and feature; a class without rows is never predicted."""
        n, sums = self.counts[group], self.sums[group]
        prior = np.full(len(n), -np.inf)
        seen = n > 0
        prior[seen] = np.log((n[seen] + smoothing) / (n.sum() + seen.sum() * smoothing))
        return prior, np.log((sums + smoothing) / (sums.sum(axis=1, keepdims=True) + sums.shape[1] * smoothing))


def grouped_statistics(rows: DataFrame, group: str, n_features: int) -> GroupedStatistics:
    """Statistics per value of ``group``, collected: one row per group and class."""
    found = rows.groupBy(group, "class_id").agg(F.count(F.lit(1)).alias("n"), element_sums("features", n_features, "sums")).collect()
    groups, class_ids = (sorted({r[c] for r in found}) for c in (group, "class_id"))
    counts, sums = np.zeros((len(groups), len(class_ids))), np.zeros((len(groups), len(class_ids), n_features))
    for r in found:
        at = groups.index(r[group]), class_ids.index(r["class_id"])
        counts[at], sums[at] = r["n"], r["sums"]
    return GroupedStatistics(groups, class_ids, counts, sums)


def right_by_candidate(rows: DataFrame, group: str, candidates: dict, class_ids: list[float]) -> DataFrame:
    """Per group that has candidates: ``n`` rows, and how many of them each candidate model gets ``right``.

    ``candidates`` maps a group to its models, as many for each group.  Equal scores go to the smaller class id.
    """
    names = np.array(class_ids)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for value, part in batch.groupby(group):
                if value in candidates:
                    x, truth = np.stack(part["features"]).astype(float), part["class_id"].to_numpy()
                    right = [int((names[(x @ theta.T + prior).argmax(axis=1)] == truth).sum()) for prior, theta in candidates[value]]
                    yield pd.DataFrame({group: [value], "n": [len(part)], "right": [right]})

    width = max(map(len, candidates.values()), default=0)
    kind = rows.schema[group].dataType.simpleString()
    counted = rows.select(group, "class_id", "features").mapInPandas(count, f"{group} {kind}, n long, right array<long>")
    return counted.groupBy(group).agg(F.sum("n").alias("n"), element_sums("right", width, "right"))
