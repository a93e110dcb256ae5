"""Sheets and cases whose cells are stored packed come back as they were."""

from __future__ import annotations

from symptomix.operators import cleaning
from symptomix.plans import prepare
from symptomix.sources.packed_sheets import CELLS, pack_sheet, unpack_sheet
from symptomix.sources.tables import sheet_layout

# More symptoms than one packed number holds.
SYMPTOMS = [f"s{i}" for i in range(70)]
SCHEMA = "case_id long, diagnosis string, received_at timestamp, " + ", ".join(f"{s} {'string' if s == 's3' else 'int'}" for s in SYMPTOMS)


def _sheet(spark):
    """Rows made up for the test: flags, nulls, other numbers and a text column."""
    import datetime as dt
    rows = []
    for n in range(12):
        cells = [(i * n) % 3 % 2 for i in range(70)]
        cells[3] = ("1", " 0 ", None, "yes")[n % 4]
        if n % 3 == 1:
            cells[30], cells[31], cells[69] = None, None, None
        if n % 3 == 2:
            cells[30], cells[61], cells[69] = -7, 2_000_000_000, 0
        rows.append((n // 2, "flu" if n % 5 else " ", dt.datetime(2024, 1, 1 + n), *cells))
    return spark.createDataFrame(rows, SCHEMA)


def test_a_written_packed_sheet_comes_back_unchanged(spark, tmp_path):
    sheet = _sheet(spark)
    pack_sheet(sheet).write.parquet(str(tmp_path / "packed"))
    stored = spark.read.parquet(str(tmp_path / "packed"))
    assert len(stored.columns) == 5
    back = unpack_sheet(stored)
    assert back.dtypes == sheet.dtypes
    assert sorted(map(repr, back.collect())) == sorted(map(repr, sheet.collect()))


def test_current_table_stores_packed_cells_and_returns_every_column(spark, tmp_path):
    sheet, root = _sheet(spark), str(tmp_path / "table")
    prepare.upsert_case_versions(sheet.where("case_id < 4"), root)
    prepare.upsert_case_versions(sheet.where("case_id > 1"), root)
    stored = spark.read.parquet(*[str(p) for p in (tmp_path / "table").glob("*/*/current")])
    assert CELLS in stored.columns and not set(stored.columns) & {"s0", "s69"}
    found = prepare.read_current_table(spark, root).select(*sheet.columns).collect()
    latest = [r for r in sheet.collect() if r["received_at"].day % 2 == 0]
    assert sorted(map(repr, found)) == sorted(map(repr, latest))


def test_packed_cases_have_the_codes_and_status_of_their_cells(spark):
    sheet = _sheet(spark)
    layout = sheet_layout(sheet.schema)
    expected = cleaning.with_status(cleaning.coded(sheet, layout)).collect()
    by_row = {(r["case_id"], r["received_at"]): (r["codes"], r["status"]) for r in expected}
    found = cleaning.current_cases(sheet, layout).collect()
    assert len(found) == 6 and {r["status"] for r in found} > {"null_cell", "invalid_cell"}
    assert all(by_row[r["case_id"], r["received_at"]] == (r["codes"], r["status"]) for r in found)
