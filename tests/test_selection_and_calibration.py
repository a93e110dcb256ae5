"""Symptom selection and calibrated probabilities against plain calculations, row by row."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from symptomix.operators.selection import non_redundant_symptoms
from symptomix.plans import model_reports as M


def information(xs, ys):
    n, both, x, y = len(xs), Counter(zip(xs, ys)), Counter(xs), Counter(ys)
    return sum(k / n * math.log(k * n / (x[a] * y[b])) for (a, b), k in both.items())


def chosen_one_by_one(rows, labels, names, limit):
    """Greedy choice that looks at every row again for each score."""
    columns, labels, chosen = np.array(rows).T.tolist(), np.array(labels), []
    alone = [information(c, labels.tolist()) for c in columns]
    score = list(alone)
    while len(chosen) < limit:
        left = [j for j in range(len(names)) if j not in [c[2] for c in chosen]]
        best = max((score[j] for j in left), default=0)
        if best <= 1e-9:
            break
        t = min((j for j in left if score[j] >= best - 1e-9), key=lambda j: names[j])
        chosen.append((len(chosen) + 1, names[t], t, score[t], alone[t]))
        for j in left:
            parts = [np.array(columns[t]) == v for v in (0, 1)]
            known = sum(p.mean() * information(np.array(columns[j])[p].tolist(), labels[p].tolist()) for p in parts if p.any())
            score[j] = min(score[j], known)
    return chosen


@pytest.mark.parametrize("limit", [3, 50])
def test_selection(spark, limit):
    """Made-up flags: three depend on the class, one is a copy, one is constant, two only tell together."""
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 3, 200)
    x = rng.integers(0, 2, (200, 9))
    x[:, 0], x[:, 3], x[:, 5] = labels == 1, (labels == 2) ^ (rng.random(200) < 0.1), 1
    x[:, 7] = x[:, 0]
    x[:, 8] = x[:, 6] ^ (labels == 0)
    names = ("z", "b", "é", "B", "c", "d", "e", "a", "f")
    rows = spark.createDataFrame([(float(c), v) for c, v in zip(labels, x.astype(float).tolist())], "class_id double, features array<double>").repartition(5)
    found = [tuple(r) for r in non_redundant_symptoms(rows, names, limit).collect()]
    expected = chosen_one_by_one(x.tolist(), labels.tolist(), names, limit)
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert [r[3:] for r in found] == [pytest.approx(r[3:]) for r in expected]
    assert {"a", "z"} & {r[1] for r in found} == {"a"}
    for few in (rows.where("false"), rows.where("class_id = 1")):
        assert non_redundant_symptoms(few, names).count() == 0


def test_selection_on_the_sheet(spark, tiny):
    found = sorted(M.non_redundant_symptoms(spark, tiny).collect())
    assert [r["rank"] for r in found] == list(range(1, 51))
    scores = [r["score"] for r in found]
    assert all(a >= b - 1e-9 for a, b in zip(scores, scores[1:])) and all(r["score"] <= r["information"] for r in found)


def pooled(points):
    """Isotonic regression by merging neighbours that fall: {probability: share}."""
    blocks = []
    for p, outcomes in sorted(points.items()):
        blocks.append([sum(outcomes), len(outcomes), [p]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            right, n, ps = blocks.pop()
            blocks[-1] = [blocks[-1][0] + right, blocks[-1][1] + n, blocks[-1][2] + ps]
    return {p: right / n for right, n, ps in blocks for p in ps}


def test_no_calibration_cases(spark, tiny, tmp_path):
    spark.read.parquet(f"{tiny}/case_sheet.parquet").where("diagnosis is null").write.parquet(str(tmp_path / "case_sheet.parquet"))
    found = M.calibrated_probabilities(spark, str(tmp_path))
    assert found.columns == ["case_id", "predicted_diagnosis", "probability", "calibrated_probability"] and found.count() == 0
