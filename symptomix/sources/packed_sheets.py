"""Case sheets with their symptom columns packed into one, for tables that are written and merged.

A sheet's rows come back unchanged, column by column.  Writing hundreds of columns costs several
times as much as reading them, and most cells are 0, 1 or null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from symptomix.functions.packing import code_sql, pack_codes
from symptomix.functions.sql import ident
from symptomix.sources.tables import sheet_layout

CELLS = "cells"


def is_packed(rows: DataFrame) -> bool:
    return CELLS in rows.columns and "packed" in rows.schema[CELLS].metadata


def pack_sheet(sheet: DataFrame) -> DataFrame:
    """The same rows with all integer symptom columns in one column, ``cells``.

    It holds their codes and, in rows where some cell is neither 0, 1 nor null, all values.  The
    names and types of the columns are kept in its metadata, also in a written table.
    """
    if is_packed(sheet):
        return sheet
    layout = sheet_layout(sheet.schema)
    names = [c for c in layout.symptoms if layout.is_integer(c)]
    if not names:
        return sheet
    values = ", ".join(f"cast({ident(c)} as bigint)" for c in names)
    others = F.expr(f"CASE WHEN greatest({values}, 0L) > 1L OR least({values}, 0L) < 0L THEN array({values}) END")
    about = {"columns": sheet.columns, "packed": names, "types": [layout.types[c] for c in names]}
    packed = set(names)
    return sheet.select(*[F.col(ident(c)) for c in sheet.columns if c not in packed],
                        F.struct(pack_codes(names, layout).alias("codes"), others.alias("others")).alias(CELLS, metadata=about))


def unpack_sheet(rows: DataFrame) -> DataFrame:
    """The rows with their symptom columns, in the sheet's order; columns added since come last."""
    if not is_packed(rows):
        return rows
    about = rows.schema[CELLS].metadata
    cells = {name: f"cast(if({CELLS}.others IS NULL, nullif({code_sql(j, CELLS + '.codes')}, 2L), {CELLS}.others[{j}]) as {kind}) AS {ident(name)}"
             for j, (name, kind) in enumerate(zip(about["packed"], about["types"]))}
    added = [c for c in rows.columns if c != CELLS and c not in about["columns"]]
    return rows.selectExpr(*[cells.get(c, ident(c)) for c in (*about["columns"], *added)])


def packed_like(rows: DataFrame, sheet: DataFrame) -> DataFrame:
    """``rows`` of a stored table packed in the way of the packed ``sheet``, however they were stored."""
    if not is_packed(sheet):
        return unpack_sheet(rows)
    about = sheet.schema[CELLS].metadata
    if is_packed(rows) and rows.schema[CELLS].metadata == about:
        return rows
    return pack_sheet(unpack_sheet(rows).select(*[F.col(ident(c)) for c in about["columns"]]))
