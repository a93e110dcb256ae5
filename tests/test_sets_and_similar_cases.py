"""Frequent symptom sets and similar past cases against searches over all sets and all pairs."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from symptomix.operators import cleaning
from symptomix.operators.frequent_sets import _packed, frequent_sets, set_counts
from symptomix.plans import reports as R
from symptomix.sources.tables import read_table, sheet_layout

FLAGS = "case_id long, diagnosis string, flags array<tinyint>"


def closed_sets(rows, names, share, least=3):
    """Every set of columns is counted; a set stays if no larger one has the same cases."""
    x, found = np.array(rows, bool), {}
    for size in range(least, len(names) + 1):
        for chosen in combinations(range(len(names)), size):
            holders = x[:, chosen].all(axis=1)
            if holders.sum() and 1000 * holders.sum() >= share * len(x) and x[holders].all(axis=0).sum() == size:
                found[tuple(sorted(names[j] for j in chosen))] = int(holders.sum())
    return found


@pytest.mark.parametrize("share", [1, 30, 290])
def test_frequent_sets(spark, tmp_path, share):
    """Made-up flags with a copied column and names that sort differently by case and accent."""
    rng = np.random.default_rng(3)
    x = (rng.random((100, 8)) < [0.9, 0.2, 0.6, 0.5, 0.7, 0.3, 0.8, 0]).astype(int)
    x[:, 7] = x[:, 2]
    x[:4] = 0
    names = ("b", "B", "é", "a'", "z", "c", "Z", "aa")
    kept = spark.createDataFrame([(i, "x", v) for i, v in enumerate(x.tolist())], FLAGS)
    found = frequent_sets(kept, names, str(tmp_path / "sets"), f"0.{share:03}").collect()
    assert {tuple(r["symptoms"]): r["n_cases"] for r in found} == closed_sets(x, names, share)
    assert all(r["n_symptoms"] == len(r["symptoms"]) and r["share"] == r["n_cases"] / 100 for r in found)
    assert frequent_sets(kept.where("false"), names, str(tmp_path / "none")).count() == 0


def test_set_counts_add_up_over_tasks_and_batches(spark):
    """Each task counts its own cases, so no task needs a tree of all cases that share a symptom."""
    x = np.random.default_rng(5).random((700, 11)) < 0.6
    kept = spark.createDataFrame([(i, "x", v) for i, v in enumerate(x.astype(int).tolist())], FLAGS).repartition(3)
    groups = [((), [0, 10]), ((4,), [5, 9]), ((1, 7, 3), [10])]
    expected = [int(x[:, [*first, j]].all(axis=1).sum()) for first, last in groups for j in last]
    assert set_counts(kept.select("flags").mapInArrow(_packed, "bits binary"), 11, groups) == expected


def nearest(queries, past, k=5):
    """All pairs: {(case, rank): (past case, diagnosis, differing flags)}."""
    if not past:
        return {}
    flags = np.array([p[2] for p in past], np.int16)
    ids = np.array([p[0] for p in past])
    found = {}
    for case_id, own in queries:
        differing = np.abs(flags - np.array(own, np.int16)).sum(axis=1)
        for rank, i in enumerate(np.lexsort((ids, differing))[:k], 1):
            found[case_id, rank] = (past[i][0], past[i][1], int(differing[i]))
    return found


def by_rank(found):
    rows = found.collect()
    result = {(r["case_id"], r["rank"]): (r["similar_case_id"], r["diagnosis"], r["n_differing"]) for r in rows}
    assert len(result) == len(rows)
    return result


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_similar_cases_of_the_sheet(spark, request, folder):
    tables = request.getfixturevalue(folder)
    sheet = read_table(spark, tables, "case_sheet")
    current = cleaning.current_cases(sheet, sheet_layout(sheet.schema)).cache()
    past = [tuple(r) for r in cleaning.kept_cases(current).select("case_id", "diagnosis", "flags").collect()]
    undiagnosed = current.where(cleaning.is_blank("diagnosis") & F.forall("codes", lambda x: x < 2))
    queries = [tuple(r) for r in undiagnosed.select("case_id", "codes").collect()]
    assert by_rank(R.similar_past_cases(spark, tables)) == nearest(queries, past)
