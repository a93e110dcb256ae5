"""Model jobs: what they write must agree with the predictions they wrote."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from symptomix.operators import models
from symptomix.plans import intake, jobs
from symptomix.plans import model_reports as M
from symptomix.plans import reports as R


@pytest.fixture(scope="module")
def bayes(spark, tiny, tmp_path_factory):
    return jobs.naive_bayes_disease_job(spark, f"{tiny}/case_sheet.parquet", str(tmp_path_factory.mktemp("bayes") / "run"))


@pytest.fixture
def shared_run(bayes, monkeypatch):
    """Let the reports share one trained model."""
    monkeypatch.setattr(M, "_naive_bayes", lambda spark, tables_dir: bayes)
    return bayes.predictions.collect()


def test_errors_and_confused_pairs(spark, tiny, shared_run):
    wrong = {r["case_id"]: (r["diagnosis"], r["predicted_diagnosis"]) for r in shared_run if r["class_id"] != r["predicted_class_id"]}
    found = M.misclassified_cases(spark, tiny).collect()
    assert {r["case_id"]: (r["diagnosis"], r["predicted_diagnosis"]) for r in found} == wrong
    assert all(r["true_probability"] <= r["probability"] for r in found)
    pairs = M.most_confused_pairs(spark, tiny).collect()
    assert {(r["diagnosis"], r["predicted_diagnosis"]): r["n"] for r in pairs} == Counter(wrong.values())
    assert sorted(r["rank"] for r in pairs) == list(range(1, len(pairs) + 1))


def test_clinic_accuracy(spark, tiny, shared_run):
    sheet = spark.read.parquet(f"{tiny}/case_sheet.parquet").select("case_id", "received_at", "clinic_id")
    clinic = {r["case_id"]: r["clinic_id"] for r in sheet.orderBy("received_at").collect()}
    n = Counter(clinic[r["case_id"]] for r in shared_run)
    right = Counter(clinic[r["case_id"]] for r in shared_run if r["class_id"] == r["predicted_class_id"])
    overall = sum(right.values()) / len(shared_run)
    found = {r["clinic_id"]: r for r in M.clinic_accuracy_breakdown(spark, tiny).collect()}
    assert {c: (r["n_test"], r["n_correct"]) for c, r in found.items()} == {c: (n[c], right[c]) for c in n}
    assert all(r["accuracy_gap"] == pytest.approx(right[c] / n[c] - overall) for c, r in found.items())


def test_undiagnosed_cases_get_known_diagnoses(spark, tiny, bayes, shared_run):
    found = M.batch_score_undiagnosed(spark, tiny).collect()
    blank = bayes.prepared.current.filter("diagnosis is null or trim(diagnosis) = ''")
    scorable = {r["case_id"] for r in blank.filter(~F.exists("codes", lambda x: x > 1)).collect()}
    assert {r["case_id"] for r in found} == scorable and len(found) == len(scorable)
    known = {r["diagnosis"] for r in bayes.prepared.dictionary.collect()}
    assert all(r["predicted_diagnosis"] in known and 0 < r["probability"] <= 1 for r in found)


def test_selected_symptoms(spark, tiny, bayes, tmp_path):
    row = jobs.naive_bayes_selected_symptoms_job(spark, f"{tiny}/case_sheet.parquet", str(tmp_path / "run"), symptoms=20).first()
    assert row["n_features"] == 20 and row["weighted_recall"] == pytest.approx(row["accuracy"])
    assert row["full_accuracy"] == pytest.approx(bayes.metrics.first()["accuracy"])
    assert row["accuracy_loss"] == pytest.approx(row["full_accuracy"] - row["accuracy"])
    kept = spark.read.parquet(str(tmp_path / "run" / "selected_symptoms")).collect()
    ranked = R.symptom_chi_square(spark, tiny).orderBy(F.desc("chi_square"), "symptom").limit(20).collect()
    assert {r["symptom"] for r in kept} == {r["symptom"] for r in ranked}


def test_all_classes_count_unknown_ones_as_wrong(spark, tiny, tmp_path):
    run = jobs.naive_bayes_all_classes_job(spark, f"{tiny}/case_sheet.parquet", str(tmp_path / "run"))
    assert "probabilities" not in run.predictions.columns
    rows = run.predictions.collect()
    unknown = [r for r in rows if r["class_id"] not in run.labels]
    assert unknown and all(r["true_probability"] is None and r["predicted_class_id"] in run.labels for r in unknown)
    metrics = run.metrics.first()
    assert metrics["n_test"] == len(rows) == run.prepared.split("test").count()
    assert metrics["accuracy"] == pytest.approx(sum(r["class_id"] == r["predicted_class_id"] for r in rows) / len(rows))


def test_more_classes_than_ten_fill_the_matrix(spark, tiny, tmp_path):
    run = jobs.naive_bayes_disease_job(spark, f"{tiny}/case_sheet.parquet", str(tmp_path / "run"), k=12)
    matrix = spark.read.parquet(str(tmp_path / "run" / "confusion")).collect()
    assert sum(r[f"pred_{i}"] for r in matrix for i in range(12)) == run.predictions.count()


def test_models_are_ranked_by_accuracy(spark, tiny):
    rows = sorted(M.compare_disease_models(spark, tiny).collect(), key=lambda r: r["rank"])
    assert {r["model"] for r in rows} == {"naive_bayes", "decision_tree", "logistic"}
    assert [r["accuracy"] for r in rows] == sorted((r["accuracy"] for r in rows), reverse=True)
    assert [r["is_best"] for r in rows] == [True, False, False]
    assert all(r["weighted_recall"] == pytest.approx(r["accuracy"]) for r in rows)


def test_job_reads_csv_files(spark, tmp_path):
    """Made-up intake files with two diagnoses, each with a symptom of its own."""
    folder = tmp_path / "intake"
    folder.mkdir()
    lines = ["flu,1,0,0", "cold,0,1,0"] * 40 + ["flu,1,0", ",1,0,0"]
    (folder / "one.csv").write_text("\n".join(["diagnosis,fever,cough,rash", *lines]) + "\n")
    run = intake.naive_bayes_csv_job(spark, str(folder), str(tmp_path / "run"))
    row = run.metrics.first()
    assert row["n_train"] + row["n_test"] == 80 and row["accuracy"] == 1.0
    assert spark.read.parquet(str(tmp_path / "run" / "confusion")).count() == 2


def test_softmax_predictions_follow_from_coefficients(spark, tiny, tmp_path, monkeypatch):
    """The weakly regularised model, whose coefficients are not all zero, is worked out again in NumPy."""
    run = jobs.logistic_disease_job(spark, f"{tiny}/case_sheet.parquet", str(tmp_path / "run"), settings=models.TUNED_LOGISTIC)
    monkeypatch.setattr(jobs, "logistic_disease_job", lambda *args, **kwargs: run)
    terms = M.logistic_coefficients(spark, tiny).collect()
    names = {r["class_id"]: r["diagnosis"] for r in run.prepared.dictionary.collect()}
    features = run.prepared.layout.features
    weights = np.zeros((len(names), len(features) + 1))
    for r in terms:
        assert r["diagnosis"] == names[r["class_id"]]
        assert r["term"] == ("(intercept)" if r["feature_index"] < 0 else features[r["feature_index"]])
        weights[int(r["class_id"]), r["feature_index"]] = r["coefficient"]
    assert len(terms) == weights.size and np.count_nonzero(weights[:, :-1])

    tests = {r["case_id"]: r for r in run.prepared.split("test").collect()}
    found = M.logistic_predictions(spark, tiny).collect()
    assert len(found) == len(tests) and {r["case_id"] for r in found} == set(tests)
    for r in found:
        scores = np.exp(weights @ np.append(tests[r["case_id"]]["features"], 1.0))
        assert r["class_id"] == tests[r["case_id"]]["class_id"]
        assert r["probability"] == pytest.approx(scores.max() / scores.sum())
        assert scores[int(r["predicted_class_id"])] == pytest.approx(scores.max())


def test_weak_penalty_beats_strong_one(spark, tiny):
    strong, weak = M.logistic_disease_job(spark, tiny).first(), M.logistic_tuned_disease_job(spark, tiny).first()
    assert (strong["model"], weak["model"]) == ("logistic", "logistic_tuned")
    assert (strong["n_train"], strong["n_test"]) == (weak["n_train"], weak["n_test"])
    assert weak["accuracy"] > strong["accuracy"]


def test_tree_predicts_the_majority_of_each_leaf(spark, tiny, tmp_path, monkeypatch):
    run = jobs.decision_tree_disease_job(spark, f"{tiny}/case_sheet.parquet", str(tmp_path / "run"))
    monkeypatch.setattr(jobs, "decision_tree_disease_job", lambda *args, **kwargs: run)
    tree = run.model.stages[-1]
    assert 1 <= tree.depth <= 5
    leaves = defaultdict(Counter)
    train = models.with_vector(run.prepared.split("train")).select("class_id", "vector").collect()
    leaf = lambda vector: tuple(tree.predictProbability(vector))
    for r in train:
        leaves[leaf(r["vector"])][r["class_id"]] += 1
    names = {r["class_id"]: r["diagnosis"] for r in run.prepared.dictionary.collect()}
    tests = {r["case_id"]: r for r in models.with_vector(run.prepared.split("test")).collect()}
    found = M.decision_tree_predictions(spark, tiny).collect()
    assert len(found) == len(tests)
    for r in found:
        votes = leaves[leaf(tests[r["case_id"]]["vector"])]
        assert votes[r["predicted_class_id"]] == max(votes.values())
        assert r["class_id"] == tests[r["case_id"]]["class_id"] and r["predicted_diagnosis"] == names[r["predicted_class_id"]]
    assert run.metrics.first()["accuracy"] == pytest.approx(sum(r["class_id"] == r["predicted_class_id"] for r in found) / len(found))
