"""Physical-plan checks: bounded broadcasts, pushed-down scans, no Python in the core path."""

from __future__ import annotations

from symptomix.plans import reports as R


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trim_broadcasts_the_top_k(spark, tiny):
    plan = _plan(R.trim_to_top_classes(spark, tiny))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_preparation_stays_in_the_jvm(spark, tiny):
    for name in ("drop_incomplete_rows", "class_counts", "train_test_split", "top_k_classes"):
        plan = _plan(getattr(R, name)(spark, tiny))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_narrow_reports_prune_columns(spark, tiny):
    plan = _plan(R.exact_duplicate_cases(spark, tiny))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "hand_redness" not in scan and "case_id" in scan
