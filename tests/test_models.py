"""Metrics, Naive Bayes parameters and scoring on small hand-checked tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from symptomix.operators import metrics, models, naive_bayes


@pytest.fixture()
def predictions(spark):
    # (actual, predicted); class 3 is never predicted.
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 1), (1, 2), (2, 2), (2, 0), (2, 2), (3, 2)]
    return spark.createDataFrame([(float(a), float(p)) for a, p in pairs],
                                 "class_id double, predicted_class_id double")


def test_summary_metrics(predictions):
    row = metrics.summary_metrics(metrics.pair_counts(predictions)).first()
    assert row["n_test"] == 10
    assert row["accuracy"] == pytest.approx(0.6)
    assert row["weighted_precision"] == pytest.approx(0.55)
    assert row["weighted_recall"] == pytest.approx(0.6)
    assert row["weighted_f1"] == pytest.approx(0.571429, abs=1e-6)
    assert row["roc_auc"] == pytest.approx(0.857143, abs=1e-6)


def test_metrics_match_mllib(spark, predictions):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    row = metrics.summary_metrics(metrics.pair_counts(predictions)).first()
    for ours, name in (("accuracy", "accuracy"), ("weighted_precision", "weightedPrecision"),
                       ("weighted_recall", "weightedRecall"), ("weighted_f1", "f1")):
        mllib = MulticlassClassificationEvaluator(labelCol="class_id", predictionCol="predicted_class_id",
                                                  metricName=name).evaluate(predictions)
        assert row[ours] == pytest.approx(mllib, abs=1e-9)


def test_confusion_matrix_has_every_column(spark, predictions):
    dictionary = spark.createDataFrame([(float(i), f"d{i}", 1) for i in range(4)],
                                       "class_id double, diagnosis string, n long")
    rows = {r["class_id"]: r for r in metrics.confusion_matrix(metrics.pair_counts(predictions),
                                                               dictionary).collect()}
    assert [rows[0.0][f"pred_{i}"] for i in range(4)] == [2, 1, 0, 0]
    assert [rows[3.0][f"pred_{i}"] for i in range(4)] == [0, 0, 1, 0]
    assert sum(rows[c][f"pred_{i}"] for c in rows for i in range(10)) == 10


def test_per_class_metrics_weighted_precision(spark, predictions):
    dictionary = spark.createDataFrame([(float(i), f"d{i}", 1) for i in range(5)],
                                       "class_id double, diagnosis string, n long")
    rows = metrics.per_class_metrics(metrics.pair_counts(predictions), dictionary).collect()
    by_id = {r["class_id"]: r for r in rows}
    assert by_id[3.0]["precision"] == 0.0 and by_id[3.0]["recall"] == 0.0
    assert by_id[4.0]["recall"] is None and by_id[4.0]["support"] == 0
    weighted = sum(r["support"] * r["precision"] for r in rows) / 10
    assert weighted == pytest.approx(0.55)


def test_auc_one_side_missing_is_null(spark):
    only_negatives = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0)], "class_id double, predicted_class_id double")
    assert metrics.summary_metrics(metrics.pair_counts(only_negatives)).first()["roc_auc"] is None


def test_naive_bayes_decodes_gaps_in_class_ids(spark):
    train = spark.createDataFrame([(0.0, [2.0, 0.0]), (0.0, [1.0, 0.0]), (5.0, [0.0, 3.0])],
                                  "class_id double, features array<double>")
    model = models.fit(models.NaiveBayesSettings(), train)
    labels = models.training_labels(train)
    scored = models.score(model, train, labels).orderBy("features").collect()
    assert labels == [0.0, 5.0]
    assert sorted(r["predicted_class_id"] for r in scored) == [0.0, 0.0, 5.0]


def test_naive_bayes_parameters_match_mllib(spark):
    rows = [(float(c), [float((i * 7 + j * 3 + c) % 2) for j in range(4)]) for i in range(30) for c in range(3)]
    train = spark.createDataFrame(rows, "class_id double, features array<double>")
    dictionary = spark.createDataFrame([(float(c), f"d{c}", 0) for c in range(3)],
                                       "class_id double, diagnosis string, n long")
    params = naive_bayes.parameters(naive_bayes.class_statistics(train, 4), ["a", "b", "c", "d"], dictionary)
    nb = models.fit(models.NaiveBayesSettings(), train).stages[-1]
    theta = nb.theta.toArray()
    pi = nb.pi.toArray()
    for r in params.collect():
        c = int(r["class_id"])
        assert r["log_prior"] == pytest.approx(pi[c], abs=1e-9)
        assert r["log_theta"] == pytest.approx(theta[c, r["feature_index"]], abs=1e-9)
    per_class = params.groupBy("class_id").agg(F.sum(F.exp("log_theta")).alias("t")).collect()
    assert all(r["t"] == pytest.approx(1.0) for r in per_class)
    priors = params.select("class_id", "log_prior").distinct().agg(F.sum(F.exp("log_prior"))).first()[0]
    assert priors == pytest.approx(1.0)


def test_one_vs_rest_auc_brute_force(spark):
    rows = [(1, 0.0, [0.9, 0.1]), (2, 0.0, [0.6, 0.4]), (3, 1.0, [0.6, 0.4]), (4, 1.0, [0.2, 0.8]),
            (5, 0.0, [0.3, 0.7])]
    scored = spark.createDataFrame(rows, "case_id int, class_id double, probabilities array<double>")
    dictionary = spark.createDataFrame([(0.0, "a", 3), (1.0, "b", 2), (2.0, "c", 0)],
                                       "class_id double, diagnosis string, n long")
    got = {r["class_id"]: r for r in metrics.one_vs_rest_auc(scored, [0.0, 1.0], dictionary).collect()}

    def brute(c):
        pos = [p[int(c)] for _, k, p in rows if k == c]
        neg = [p[int(c)] for _, k, p in rows if k != c]
        wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
        return wins / (len(pos) * len(neg))

    assert got[0.0]["auc"] == pytest.approx(brute(0.0))
    assert got[1.0]["auc"] == pytest.approx(brute(1.0))
    assert got[2.0]["auc"] is None and got[2.0]["n_pos"] == 0


def test_rank_with_totals_is_global(spark):
    from symptomix.operators.ordering import rank_with_totals
    df = spark.createDataFrame([(i, (i * 37) % 11) for i in range(200)], "k int, v int")
    ranked = rank_with_totals(df.repartition(5), [F.col("v").desc(), F.col("k").asc()], sums=("v",),
                              partitions=4).collect()
    expected = sorted(((v, k) for k, v in [(r["k"], r["v"]) for r in ranked]), key=lambda t: (-t[0], t[1]))
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [(r["v"], r["k"]) for r in by_rank] == expected
    running = 0
    for r in by_rank:
        running += r["v"]
        assert r["running_v"] == running and r["total_v"] == sum(v for v, _ in expected)


def test_naive_bayes_parameters_match_sql(spark, sf001):
    from table_comparison import assert_same, duck, rows_of
    from symptomix.plans import expected_sql as X
    from symptomix.plans import model_reports as M
    assert_same(rows_of(M.naive_bayes_parameters(spark, sf001)), duck(sf001, X.NAIVE_BAYES_PARAMETERS))


def test_naive_bayes_predictions_match_sql(spark, sf001):
    from table_comparison import assert_same, duck, rows_of
    from symptomix.plans import expected_sql as X
    from symptomix.plans import model_reports as M
    assert_same(rows_of(M.naive_bayes_predictions(spark, sf001)), duck(sf001, X.NAIVE_BAYES_PREDICTIONS))


@pytest.mark.parametrize("name", ["confusion_matrix", "per_class_metrics", "naive_bayes_disease_job"])
def test_naive_bayes_reports_match_sql(spark, sf001, name):
    from table_comparison import assert_same, duck, rows_of
    from symptomix.plans import expected_sql as X
    from symptomix.plans import model_reports as M
    assert_same(rows_of(getattr(M, name)(spark, sf001)), duck(sf001, getattr(X, name.upper())))


def test_ranks_of_a_large_input_with_a_carried_column(spark):
    from symptomix.operators.ordering import rank_with_totals
    n = 1_500_000
    rows = spark.range(n, numPartitions=6).select(F.xxhash64("id").alias("v"), "id", F.concat(F.lit("case "), "id").alias("note"))
    ranked = rank_with_totals(rows, [F.col("v").asc(), F.col("id").asc()])
    found = ranked.agg(F.count("*"), F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(found) == (n, n, 1, n)


def test_auc_of_billions_of_rows(spark):
    """Made-up counts: 4 billion rows a side, of which a quarter of the positives tie with the negatives."""
    from symptomix.operators.metrics import auc_from_counts
    counts = spark.createDataFrame([(0.1, 0, 3 * 10**9), (0.5, 10**9, 10**9), (0.9, 3 * 10**9, 0)], "score double, pos long, neg long")
    row = auc_from_counts(counts, group=()).first()
    assert (row["n_pos"], row["n_neg"]) == (4 * 10**9, 4 * 10**9)
    assert row["auc"] == pytest.approx((3 * 4 + 1 * 3 + 0.5) / 16)


def test_training_rows_are_dealt_by_their_number(spark, monkeypatch):
    """However small the file, a task gets a bounded number of rows, with only the flags that are set."""
    rows = spark.createDataFrame([(0.0, [0.0] * 9 + [float(i % 2)]) for i in range(100)], "class_id double, features array<double>").coalesce(1)
    monkeypatch.setattr(models, "ROWS_PER_TASK", 10)
    dealt = models.training_rows(rows)
    assert dealt.rdd.getNumPartitions() == 10
    assert sorted(len(r["vector"].indices) for r in dealt.collect()) == [0] * 50 + [1] * 50


def test_clinic_join_does_not_pass_through_the_driver(spark, tiny):
    from symptomix.plans import model_reports
    plan = model_reports.clinic_accuracy_breakdown(spark, tiny)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_rows_stored_with_their_vector_need_no_other_features(spark, tmp_path):
    """Many fits on the same rows then read a few numbers per case instead of every symptom."""
    rows = spark.createDataFrame([(float(i % 2), [float(i % 2), 1.0, 0.0]) for i in range(20)], "class_id double, features array<double>")
    models.with_vector(rows, 3).drop("features").write.parquet(str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows"))
    scored = models.score(models.fit(models.TreeSettings(), stored), stored)
    assert {(r["class_id"], r["predicted_class_id"]) for r in scored.collect()} == {(0.0, 0.0), (1.0, 1.0)}


def test_naive_bayes_learns_the_same_from_sums(spark):
    """MLlib gets at most two rows per task and class, and its parameters are those of all rows."""
    rows = spark.range(0, 600, 1, 3).selectExpr("cast(id % 4 as double) class_id", "array(cast(id % 2 as double), cast(id % 5 = 0 as double), 1D) features")
    few = naive_bayes.weighted_sums(rows)
    assert few.count() <= 2 * 3 * 4 and few.agg(F.sum("weight")).first()[0] == 600
    learned = models.fit(models.NaiveBayesSettings(), rows).stages[-1]
    whole = models.estimator(models.NaiveBayesSettings()).fit(models.with_vector(rows))
    assert learned.pi == whole.pi and learned.theta == whole.theta


def test_many_classes_are_judged_as_by_their_probabilities(spark):
    """Classes 2 and 5 have the same cases, so the smaller id stands for both; class 9 is in no training row."""
    flags = {2.0: (1.0, 0.0, 1.0), 5.0: (1.0, 0.0, 1.0), 7.0: (0.0, 1.0, 0.0)}
    train = spark.createDataFrame([(c, list(x)) for c, x in flags.items()], "class_id double, features array<double>")
    test = train.union(spark.createDataFrame([(9.0, [0.0, 1.0, 1.0])], train.schema))
    model, labels = models.fit(models.NaiveBayesSettings(), train), sorted(flags)
    plain = models.score(model, test, labels).withColumn("true_probability", models.probability_of(labels))
    expected = {r["class_id"]: r for r in plain.collect()}
    found = {r["class_id"]: r for r in models.score_among_many(model, test, labels).collect()}
    assert found.keys() == expected.keys() and found[5.0]["predicted_class_id"] == 2.0 and found[9.0]["true_probability"] is None
    for c, row in found.items():
        assert row["predicted_class_id"] == expected[c]["predicted_class_id"]
        assert row["probability"] == pytest.approx(expected[c]["probability"])
        assert row["true_probability"] == (None if c == 9.0 else pytest.approx(expected[c]["true_probability"]))
