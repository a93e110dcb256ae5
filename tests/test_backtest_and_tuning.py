"""Backtest, tuning, confidence levels and tree importance against calculations in plain Python."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict
from hashlib import md5

import numpy as np
import pytest

from symptomix.operators import models
from symptomix.plans import confidence, jobs
from symptomix.plans import model_reports as M


@pytest.fixture(scope="module")
def bayes(spark, tiny, tmp_path_factory):
    return jobs.naive_bayes_disease_job(spark, f"{tiny}/case_sheet.parquet", str(tmp_path_factory.mktemp("bayes") / "run"))


@pytest.fixture(scope="module")
def cases(bayes):
    """Prepared cases with the time their current version arrived: id, class, features, side, month."""
    arrived = {r["case_id"]: r["received_at"] for r in bayes.prepared.current.select("case_id", "received_at").collect()}
    return [(r["case_id"], r["class_id"], np.array(r["features"]), r["split"], arrived[r["case_id"]].date().replace(day=1))
            for r in bayes.prepared.prepared.collect()]


def accuracy(train, test, smoothing=1.0):
    """Share of ``test`` that multinomial Naive Bayes trained on ``train`` predicts right, worked out case by case."""
    by_class = defaultdict(list)
    for _, label, x, *_ in train:
        by_class[label].append(x)
    scores = {}
    for label, xs in sorted(by_class.items()):
        sums = np.sum(xs, axis=0)
        scores[label] = (math.log((len(xs) + smoothing) / (len(train) + smoothing * len(by_class))),
                         np.log((sums + smoothing) / (sums.sum() + smoothing * len(sums))))
    return sum(max(scores, key=lambda c: (scores[c][0] + x @ scores[c][1], -c)) == label for _, label, x, *_ in test) / len(test)


@pytest.fixture
def no_cases(spark, tiny, tmp_path):
    """A folder whose case sheet has no rows."""
    spark.read.parquet(f"{tiny}/case_sheet.parquet").limit(0).write.parquet(str(tmp_path / "case_sheet.parquet"))
    return str(tmp_path)


def test_every_month_is_judged_by_the_months_before(spark, tiny, cases):
    months = sorted({c[4] for c in cases})
    found = {r["month"]: r for r in M.naive_bayes_monthly_backtest(spark, tiny).collect()}
    assert sorted(found) == months[1:]
    for month, r in found.items():
        earlier, own = [c for c in cases if c[4] < month], [c for c in cases if c[4] == month]
        assert (r["n_train"], r["n_test"]) == (len(earlier), len(own))
        assert r["accuracy"] == pytest.approx(accuracy(earlier, own))
        assert r["first_model_accuracy"] == pytest.approx(accuracy([c for c in cases if c[4] == months[0]], own))


def plain(text):
    return " ".join(unicodedata.normalize("NFC", text).split()).upper()


def gini(labels):
    return 1 - sum((n / len(labels)) ** 2 for n in Counter(labels).values())


def test_importance_is_the_impurity_that_splits_remove(spark, tiny, cases, tmp_path, monkeypatch):
    """The training cases are sent down the saved tree once more, and every split is weighed again."""
    run = jobs.decision_tree_disease_job(spark, f"{tiny}/case_sheet.parquet", str(tmp_path / "run"))
    monkeypatch.setattr(jobs, "decision_tree_disease_job", lambda *args, **kwargs: run)
    nodes = {r["id"]: r for r in spark.read.parquet(f"{run.output_dir}/model/stages/*/data").collect()}
    weights = Counter()

    def descend(node, part):
        if node["leftChild"] >= 0:
            feature, (threshold,) = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"]
            sides = [[c for c in part if (c[2][feature] <= threshold) == left] for left in (True, False)]
            weights[feature] += len(part) * gini([c[1] for c in part]) - sum(len(s) * gini([c[1] for c in s]) for s in sides)
            for child, side in zip(("leftChild", "rightChild"), sides):
                descend(nodes[node[child]], side)

    descend(nodes[0], [c for c in cases if c[3] == "train"])
    found = M.decision_tree_feature_importance(spark, tiny).collect()
    assert len(found) == 376 and sum(r["importance"] for r in found) == pytest.approx(1)
    assert all(r["importance"] == pytest.approx(weights[r["feature_index"]] / weights.total()) for r in found)
    assert [r["symptom"] for r in sorted(found, key=lambda r: r["chi_square_rank"])] == [
        r["symptom"] for r in sorted(found, key=lambda r: (-r["chi_square"], r["symptom"]))]


def test_jobs_without_cases(spark, no_cases):
    assert M.naive_bayes_monthly_backtest(spark, no_cases).count() == 0
    assert M.tune_disease_models(spark, no_cases).count() == 0
    levels = M.suggestion_confidence_levels(spark, no_cases).collect()
    assert [(r["n_suggested"], r["precision"], r["coverage"]) for r in levels] == [(0, None, None)] * 7
    assert {(r["importance"], r["chi_square"]) for r in M.decision_tree_feature_importance(spark, no_cases).collect()} == {(0.0, 0.0)}
    for job in (M.naive_bayes_disease_job, M.logistic_disease_job, M.naive_bayes_selected_symptoms_job):
        row = job(spark, no_cases).first().asDict()
        assert row["n_train"] == row["n_test"] == 0
        assert all(row[c] is None for c in row if c not in ("model", "n_train", "n_test", "n_features"))
    assert M.batch_score_undiagnosed(spark, no_cases).count() == 0
