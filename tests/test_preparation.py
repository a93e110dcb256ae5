"""Preparation reports against their reference SQL, plus the laws they must keep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_comparison import assert_same, duck, rows_of
from symptomix.plans.prepare import prepare_model_input
from symptomix.plans import expected_sql as X
from symptomix.plans import reports as R

CASES = [
    ("feature_columns", X.FEATURE_COLUMNS),
    ("drop_incomplete_rows", X.DROP_INCOMPLETE_ROWS),
    ("class_counts", X.CLASS_COUNTS),
    ("rank_classes", X.RANK_CLASSES),
    ("top_k_classes", X.TOP_K_CLASSES),
    ("trim_to_top_classes", X.TRIM_TO_TOP_CLASSES),
    ("index_labels", X.INDEX_LABELS),
    ("train_test_split", X.TRAIN_TEST_SPLIT),
    ("upsert_case_versions", X.UPSERT_CASE_VERSIONS),
    ("split_class_balance", X.SPLIT_CLASS_BALANCE),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    got = rows_of(getattr(R, name)(spark, sf001))
    assert_same(got, duck(sf001, sql))


@pytest.mark.parametrize("name,sql", CASES[1:6], ids=[c[0] for c in CASES[1:6]])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(rows_of(getattr(R, name)(spark, odd)), duck(odd, sql))


def test_feature_layout(spark, sf001):
    rows = rows_of(R.feature_columns(spark, sf001))
    assert len(rows) == 376
    names = [r[1] for r in rows]
    assert "hand_redness_1" not in names and "hand_redness" in names
    assert not set(names) & {"case_id", "diagnosis", "clinic_id", "recorded_at", "received_at"}


def test_class_counts_add_up(spark, sf001):
    kept = R.drop_incomplete_rows(spark, sf001).count()
    total = R.class_counts(spark, sf001).agg(F.sum("n")).first()[0]
    assert kept == total


def test_trim_law(spark, sf001):
    n = R.trim_to_top_classes(spark, sf001).count()
    assert n == R.top_k_classes(spark, sf001).agg(F.sum("n")).first()[0]


def test_prepared_table(spark, sf001):
    df = R.prepare_model_input(spark, sf001)
    assert [f.name for f in df.schema.fields] == ["case_id", "diagnosis", "class_id", "features", "split"]
    assert df.select("case_id").distinct().count() == df.count()
    sizes = {r[0] for r in df.select(F.size("features")).distinct().collect()}
    assert sizes == {376}
    ids = sorted(r[0] for r in df.select("class_id").distinct().collect())
    assert ids == [float(i) for i in range(len(ids))]
    expected = duck(sf001, "WITH " + X.KEPT_CASES + " SELECT case_id, class_id, split FROM model_rows")
    assert_same(rows_of(df.select("case_id", "class_id", "split")), expected)


def test_prepared_cases_are_stored_packed(spark, tiny, tmp_path):
    run = prepare_model_input(spark.read.parquet(f"{tiny}/case_sheet.parquet"), str(tmp_path / "run"))
    assert spark.read.parquet(str(tmp_path / "run" / "prepared")).columns == ["case_id", "diagnosis", "class_id", "packed", "split"]
    both = run.prepared.join(run.current.select("case_id", "codes"), "case_id")
    assert both.count() == both.where(F.col("features") == F.col("codes").cast("array<double>")).count() > 0


def test_split_ignores_partitioning(spark, sf001):
    from symptomix.operators.features import with_split
    base = R.drop_incomplete_rows(spark, sf001).select("case_id")
    one = rows_of(with_split(base.coalesce(1)))
    many = rows_of(with_split(base.repartition(7)))
    assert sorted(one) == sorted(many)
