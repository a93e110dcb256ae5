"""The stream of intake lines: any order, any batches, repeated deliveries and restarts."""

from __future__ import annotations

from collections import Counter

import pytest

from symptomix.sources import intake_csv as csv
from symptomix.streaming import intake
from symptomix.streaming.jobs import sheet_stream

HEADER = ["diagnosis", "a", "b"]
# Made-up lines of two files.
LINES = [("f1", 1, "diagnosis,a,b"), ("f1", 2, "flu,0,1"), ("f1", 3, ""), ("f1", 4, "flu,0"), ("f1", 5, "cold,1,x"), ("f1", 6, ",1,1"),
         ("f2", 1, "﻿diagnosis,a,b"), ("f2", 2, '"flu, severe",1,1\r'), ("f2", 3, "cold,0,0")]


@pytest.mark.parametrize("batches", [[LINES], [LINES[::-2], LINES[:3], LINES[::-1]], [[line] for line in LINES[::3]] + [LINES]])
def test_every_line_once(spark, tmp_path, batches):
    source, out, ckpt = (str(tmp_path / name) for name in ("source", "out", "ckpt"))
    schema = spark.createDataFrame(LINES, "file_name string, line_no int, line string").schema
    for rows in batches:  # each run goes on from the checkpoint of the one before
        spark.createDataFrame(rows, schema).coalesce(2).write.mode("append").parquet(source)
        intake.load_intake_files(sheet_stream(spark, source, schema, files_per_batch=1), HEADER, out, ckpt)
    status = {tuple(r)[:2]: r["status"] for r in csv.line_status(spark.createDataFrame(LINES, schema), 3).collect()}
    for r in intake.read_tally(spark, out).collect():
        own = Counter(s for (name, _), s in status.items() if name == r["file_name"])
        assert [r["n_lines"], *(r[f"n_{s}"] for s in intake.STATUSES)] == [own.total(), *(own[s] for s in intake.STATUSES)]
    assert sorted(map(tuple, intake.read_rows(spark, out).select("file_name", "line_no", "diagnosis", "a", "b").collect())) == [
        ("f1", 2, "flu", 0, 1), ("f2", 2, "flu, severe", 1, 1), ("f2", 3, "cold", 0, 0)]
    assert sorted(map(tuple, intake.read_quarantine(spark, out).collect())) == [
        ("f1", 4, "wrong_width"), ("f1", 5, "bad_cell"), ("f1", 6, "no_label")]
