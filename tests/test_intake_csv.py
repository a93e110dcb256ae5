"""Intake CSV line rules on small made-up files, and the lines table."""

from __future__ import annotations

from symptomix.plans import intake
from symptomix.plans import reports as R
from symptomix.sources import intake_csv as csv

HEADER = "diagnosis,a,b,c"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_line_status_rules(spark):
    # Made-up intake lines covering each rule.
    rows = [
        ("f1", 1, "\ufeff" + HEADER),
        ("f1", 2, '"flu, severe",0,1,0'),
        ("f1", 3, "cold,0, 1,1\r"),
        ("f1", 4, ""),
        ("f1", 5, "   "),
        ("f1", 6, "cold,0,1"),
        ("f1", 7, "cold,0,1,0,"),
        ("f1", 8, "cold,0,yes,0"),
        ("f1", 9, " ,0,1,0"),
        ("f1", 10, HEADER),
        ("f1", 11, '"say ""hi""",1,1,1'),
        ("f1", 12, ",0,1,0"),
    ]
    status = {r["line_no"]: r for r in csv.line_status(_lines(spark, rows), 4).collect()}
    assert status[1]["status"] == "header"
    assert status[2]["status"] == "ok" and status[2]["diagnosis"] == "flu, severe"
    assert status[3]["status"] == "ok" and status[3]["diagnosis"] == "cold"
    assert status[4]["status"] == "blank" and status[4]["n_fields"] is None
    assert status[5]["status"] == "blank"
    assert status[6]["status"] == "wrong_width" and status[6]["n_fields"] == 3
    assert status[7]["status"] == "wrong_width" and status[7]["n_fields"] == 5
    assert status[8]["status"] == "bad_cell"
    assert status[9]["status"] == "no_label"
    assert status[12]["status"] == "no_label" and status[12]["n_fields"] == 4
    assert status[10]["status"] == "header"
    assert status[11]["status"] == "ok" and status[11]["diagnosis"] == 'say "hi"'


def test_ingest_quarantines_and_fails_files(spark, tmp_path):
    rows = [("f1", 1, HEADER), ("f1", 2, "flu,0,1,0"), ("f1", 3, "flu,0,x,0"),
            ("f2", 1, HEADER), ("f2", 2, "cold,1,1,0"),
            ("f3", 1, "diagnosis,a,b,z"), ("f3", 2, "cold,1,1,0")]
    run = intake.ingest(_lines(spark, rows), str(tmp_path / "out"), expected=HEADER.split(","))
    loaded = {(r["file_name"], r["line_no"]): r for r in run.rows.collect()}
    assert set(loaded) == {("f1", 2), ("f2", 2)}
    assert loaded[("f2", 2)]["a"] == 1 and loaded[("f2", 2)]["c"] == 0
    quarantined = {(r["file_name"], r["line_no"]): r["status"] for r in run.quarantine.collect()}
    assert quarantined[("f1", 3)] == "bad_cell" and quarantined[("f3", 2)] == "failed_file"
    assert [r["file_name"] for r in run.failed_files.collect()] == ["f3"]


def test_inferred_schema(spark):
    rows = [("f1", 1, HEADER), ("f1", 2, "flu,0,1,0"), ("f1", 3, "flu,0,x,2"), ("f1", 4, "flu,,1,0")]
    header = HEADER.split(",")
    out = {r["position"]: r for r in csv.inferred_schema(csv.line_status(_lines(spark, rows), 4), header).collect()}
    assert out[1]["inferred_type"] == "string" and out[1]["n_not_flag"] == 0
    assert out[2]["inferred_type"] == "int" and out[2]["n_nonempty"] == 2
    assert out[3]["inferred_type"] == "string" and out[3]["n_not_flag"] == 1
    assert out[4]["inferred_type"] == "int" and out[4]["n_not_flag"] == 1


def test_intake_tables(spark, sf001):
    status = R.ingest_intake_csv(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/sheet_lines.parquet")
    assert status.count() == lines.count()
    counts = {r["status"]: r["count"] for r in status.groupBy("status").count().collect()}
    assert counts.get("ok", 0) > 0 and counts.get("header", 0) >= lines.select("file_name").distinct().count()
    schema = R.intake_csv_schema(spark, sf001).collect()
    assert len(schema) == 378 and schema and all(r["n_nonempty"] >= 0 for r in schema)
    assert R.naive_bayes_csv_job(spark, sf001).first()["model"] == "naive_bayes_csv"


def test_reads_real_files(spark, tmp_path):
    folder = tmp_path / "intake"
    folder.mkdir()
    (folder / "one.csv").write_text(HEADER + "\nflu,0,1,0\n\ncold,1,1,1\n")
    lines = csv.read_intake_files(spark, str(folder)).orderBy("line_no").collect()
    assert [r["line_no"] for r in lines] == [1, 2, 3, 4]
    assert lines[2]["line"] == "" and lines[3]["line"] == "cold,1,1,1"


def split_by_hand(line):
    """Fields of a CSV line, character by character: quotes switch commas off, doubled ones inside stand for one."""
    fields, quoted, i = [""], False, 0
    while i < len(line):
        if line[i] == '"' and quoted and line[i + 1:i + 2] == '"':
            fields[-1] += '"'
            i += 1
        elif line[i] == '"':
            quoted = not quoted
        elif line[i] == "," and not quoted:
            fields.append("")
        else:
            fields[-1] += line[i]
        i += 1
    return fields


def test_quotes_anywhere(spark):
    """Made-up lines with quotes in odd places, and fields too long for a recursive match."""
    lines = ['x"a,b",0,1,0', '"a,b"c,0,1,0', '"a""b,""c""",1', '""', '"",""', 'a""b,c', '"open, to the end', 'a,"b', '"""",x', ",,", 'p"q"r"s,t"u',
             '"' + "long, " * 200_000 + '",0,1,0', '"' + "x" * 1_000_000, '""' * 300_000 + ",1", '"' + HEADER]
    rows = csv.with_fields(_lines(spark, [("f", i, line) for i, line in enumerate(lines)])).collect()
    for r in rows:
        assert r["fields"] == split_by_hand(lines[r["line_no"]]), lines[r["line_no"]][:50]
    status = {r["line_no"]: r["status"] for r in csv.line_status(_lines(spark, [("f", i, line) for i, line in enumerate(lines)]), 4).collect()}
    assert [status[i] for i in (0, 1, 11, 14)] == ["ok", "ok", "ok", "wrong_width"]


def test_statuses_of_real_lines(spark, sf001):
    found = {(r["file_name"], r["line_no"]): r for r in R.ingest_intake_csv(spark, sf001).collect()}
    for file_name, line_no, line in spark.read.parquet(f"{sf001}/sheet_lines.parquet").select("file_name", "line_no", "line").collect():
        line = line.removesuffix("\r")
        fields = split_by_hand(line.removeprefix("﻿") if line_no == 1 else line)
        if fields[0] == "diagnosis":
            expected = "header"
        elif not line.strip():
            expected = "blank"
        elif len(fields) != 378:
            expected = "wrong_width"
        elif any(f.strip() not in ("0", "1") for f in fields[1:]):
            expected = "bad_cell"
        else:
            expected = "ok" if fields[0].strip() else "no_label"
        r = found[file_name, line_no]
        assert (r["status"], r["diagnosis"]) == (expected, fields[0].strip() if expected == "ok" else None)
        assert r["n_fields"] == (None if expected == "blank" else len(fields))
