"""Audit, catalog and profile reports against their reference SQL."""

from __future__ import annotations

import pytest

from table_comparison import assert_same, duck, rows_of
from symptomix.plans import expected_sql as X
from symptomix.plans import reports as R

CASES = [
    ("match_labels_to_catalog", X.MATCH_LABELS_TO_CATALOG),
    ("exact_duplicate_cases", X.EXACT_DUPLICATE_CASES),
    ("clinic_intake_summary", X.CLINIC_INTAKE_SUMMARY),
    ("label_changes_on_resubmission", X.LABEL_CHANGES_ON_RESUBMISSION),
    ("disease_occurrence_vs_observed", X.DISEASE_OCCURRENCE_VS_OBSERVED),
    ("diagnosis_share_by_month", X.DIAGNOSIS_SHARE_BY_MONTH),
    ("symptom_prevalence_by_disease", X.SYMPTOM_PREVALENCE_BY_DISEASE),
    ("rare_symptom_columns", X.RARE_SYMPTOM_COLUMNS),
    ("top_symptoms_per_disease", X.TOP_SYMPTOMS_PER_DISEASE),
    ("disease_severity_profile", X.DISEASE_SEVERITY_PROFILE),
    ("symptom_pair_cooccurrence", X.SYMPTOM_PAIR_COOCCURRENCE),
    ("feature_cell_audit", X.FEATURE_CELL_AUDIT),
    ("validate_case_rows", X.VALIDATE_CASE_ROWS),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(rows_of(getattr(R, name)(spark, odd)), duck(odd, sql))


def test_validation_routes_every_delivery(spark, odd, tmp_path):
    from symptomix.plans.checks import validate_and_route
    sheet = spark.read.parquet(f"{odd}/case_sheet.parquet")
    cat = spark.read.parquet(f"{odd}/disease_catalog.parquet")
    routed = validate_and_route(sheet, cat, str(tmp_path / "v"))
    n = routed.checks.count()
    assert routed.valid.count() + routed.quarantine.count() == n
    assert routed.quarantine.filter("size(reasons) = 0").count() == 0


def test_missing_catalog_symptom_fails(spark, odd):
    from symptomix.plans.checks import MissingSymptomColumns, check_against_catalog
    sheet = spark.read.parquet(f"{odd}/case_sheet.parquet").drop("knee_pain")
    cat = spark.read.parquet(f"{odd}/symptom_catalog.parquet")
    with pytest.raises(MissingSymptomColumns):
        check_against_catalog(sheet, cat)


def test_valid_rows_keep_every_cell_as_delivered(spark, tiny, tmp_path):
    """Valid rows are packed on their way, yet come out with all columns, types and texts of the sheet."""
    from symptomix.plans.checks import validate_and_route
    sheet = spark.read.parquet(f"{tiny}/case_sheet.parquet")
    routed = validate_and_route(sheet, spark.read.parquet(f"{tiny}/disease_catalog.parquet"), str(tmp_path / "v"))
    keys = ["case_id", "received_at"]
    expected = sheet.dropDuplicates(keys).join(routed.checks.where("is_valid").select(*keys), keys, "left_semi")
    assert routed.valid.dtypes == expected.dtypes
    assert routed.valid.count() == expected.count() > 0
    assert routed.valid.exceptAll(expected).isEmpty()
