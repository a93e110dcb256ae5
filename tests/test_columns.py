"""Column-level reports checked against brute force on small made-up sheets."""

from __future__ import annotations

import itertools
from symptomix.plans import reports as R


def _sheet(spark, rows):
    schema = ("case_id long, diagnosis string, clinic_id int, recorded_at timestamp, received_at timestamp, "
              "a int, b int, c string, d int, a_1 int")
    return spark.createDataFrame(rows, schema)


def test_sheet_reports_on_tables(spark, sf001, odd):
    assert ("hand_redness", "hand_redness_1") in {tuple(r) for r in R.identical_symptom_columns(spark, sf001).collect()}
    # The odd copy of the tables breaks the duplicate column in some rows.
    assert ("hand_redness", "hand_redness_1") not in {tuple(r) for r in R.identical_symptom_columns(spark, odd).collect()}
    checked = {r["column_name"]: r for r in R.check_sheet_against_catalog(spark, odd).collect()}
    assert checked["hand_redness_1"]["status"] == "not_in_catalog"
    assert checked["balance_swelling"]["status"] == "wrong_type"
    assert not [r for r in checked.values() if r["status"] == "missing_in_sheet"]


def test_sketches_within_bounds(spark, sf001):
    exact = {r["diagnosis"]: r["n"] for r in R.class_counts(spark, sf001).collect()}
    total = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[9]
    approx = R.approx_top_classes(spark, sf001).collect()
    assert len(approx) == 10
    for r in approx:
        assert abs(r["est_n"] - exact[r["diagnosis"]]) <= 0.001 * total
        assert exact[r["diagnosis"]] >= c10 - 0.002 * total
    profiles = R.approx_distinct_profiles(spark, sf001).collect()
    overall = [r for r in profiles if r["diagnosis"] == "*"][0]
    assert overall["n_cases"] == total and overall["est_profiles"] <= total
    distinct = R.assemble_feature_vectors(spark, sf001).select("features").distinct().count()
    assert abs(overall["est_profiles"] - distinct) <= 0.05 * distinct
