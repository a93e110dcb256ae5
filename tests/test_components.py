"""Principal components against NumPy's singular value decomposition of the same rows."""

from __future__ import annotations

import numpy as np
import pytest

from symptomix.operators.components import principal_components
from symptomix.plans import model_reports as M
from symptomix.plans import reports as R


def check(found, x, count):
    """``found`` must be the components of the matrix ``x``."""
    centred = x - x.mean(axis=0)
    variances = np.linalg.svd(centred, compute_uv=False) ** 2 / (len(x) - 1)
    rows = sorted(found.collect(), key=lambda r: r["component"])
    assert len(rows) == min(count, (variances > 1e-9).sum())
    assert [r["component"] for r in rows] == list(range(1, len(rows) + 1))
    assert [r["variance"] for r in rows] == pytest.approx(variances[:len(rows)].tolist())
    assert [r["share"] for r in rows] == pytest.approx((variances / variances.sum())[:len(rows)].tolist())
    assert [r["cumulative_share"] for r in rows] == pytest.approx(np.cumsum(variances / variances.sum())[:len(rows)].tolist())
    loadings = np.array([r["loadings"] for r in rows])
    assert loadings @ loadings.T == pytest.approx(np.eye(len(rows)), abs=1e-9)
    scores = np.cov(centred @ loadings.T, rowvar=False)
    assert np.atleast_2d(scores) == pytest.approx(np.diag([r["variance"] for r in rows]), abs=1e-9)
    assert not loadings[:, x.std(axis=0) == 0].any()


def test_small_table(spark):
    """Made-up flags: one column is constant, two are equal."""
    x = np.random.default_rng(3).integers(0, 2, (40, 6)).astype(float)
    x[:, 2], x[:, 4] = 1, x[:, 0]
    rows = spark.createDataFrame([(v.tolist(),) for v in x], "features array<double>").repartition(5)
    check(principal_components(rows, 6, 50), x, 50)
    check(principal_components(rows, 6, 2), x, 2)
    assert principal_components(rows.limit(1), 6).count() == 0
    assert principal_components(rows.limit(0), 6).count() == 0


def test_components_of_the_sheet(spark, tiny):
    train = R.prepared_input(spark, tiny).split("train").collect()
    check(M.symptom_components(spark, tiny), np.array([r["features"] for r in train]), 50)


def test_model_on_components(spark, tiny, tmp_path):
    row = M.components_disease_job(spark, tiny).first()
    full = M.logistic_tuned_disease_job(spark, tiny).first()
    assert (row["model"], row["n_components"], row["n_train"], row["n_test"]) == ("logistic_components", 50, full["n_train"], full["n_test"])
    assert row["full_accuracy"] == pytest.approx(full["accuracy"]) and row["weighted_recall"] == pytest.approx(row["accuracy"])
    assert row["accuracy_loss"] == pytest.approx(full["accuracy"] - row["accuracy"]) and 0 < row["explained_share"] <= 1
    spark.read.parquet(f"{tiny}/case_sheet.parquet").limit(0).write.parquet(str(tmp_path / "case_sheet.parquet"))
    empty = M.components_disease_job(spark, str(tmp_path)).first().asDict()
    assert empty.pop("model") == "logistic_components" and set(empty.values()) == {0, None}
