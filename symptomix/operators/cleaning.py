"""Cleaning case sheets: cell codes, row status and the complete cases.

Each symptom cell is coded 0/1 (a valid flag), 2 (null) or 3 (invalid: a value
outside {0, 1} or text that denotes no number).  A case's codes are packed, in
feature order, into a few numbers before any shuffle or write, and unpacked into one
``codes`` array<tinyint> where an operator reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from symptomix.functions.cells import INVALID_CELL, NULL_CELL, ONE, codes_array, count_code, has_code, is_blank
from symptomix.functions.packing import pack_codes, packed_has, unpack_codes

__all__ = ["coded", "with_status", "current_cases", "kept_cases", "dropped_cases", "left_out_counts",
           "feature_vector", "is_blank", "OK", "NO_LABEL", "NULL", "INVALID", "REASONS"]
from symptomix.operators.versions import ARRIVAL, KEY, latest_by_case
from symptomix.sources.tables import SheetLayout

OK = "ok"
NO_LABEL = "no_label"
NULL = "null_cell"
INVALID = "invalid_cell"
# Reasons a current case is left out, in the order they are tested.
REASONS = (NO_LABEL, NULL, INVALID)


def coded(sheet: DataFrame, layout: SheetLayout, carry: tuple[str, ...] = ("diagnosis",),
          columns: tuple[str, ...] | None = None) -> DataFrame:
    """Narrow projection: key, arrival, ``carry`` columns and the packed ``codes`` array."""
    cols = layout.features if columns is None else columns
    codes = codes_array(cols, layout).alias("codes")
    keep = [c for c in (KEY, ARRIVAL, *carry) if c in sheet.columns]
    return sheet.select(*keep, codes)


def with_status(df: DataFrame, label: str = "diagnosis") -> DataFrame:
    """Add ``status``: 'no_label', 'null_cell', 'invalid_cell' (first that applies) or 'ok'."""
    return df.withColumn("status", _status(label, has_code(NULL_CELL), has_code(INVALID_CELL)))


def _status(label: str, null: Column, invalid: Column) -> Column:
    return (F.when(is_blank(label), F.lit(NO_LABEL)).when(null, F.lit(NULL))
             .when(invalid, F.lit(INVALID)).otherwise(F.lit(OK)))


def packed_cases(sheet: DataFrame, layout: SheetLayout, carry: tuple[str, ...] = ("diagnosis",)) -> DataFrame:
    """:func:`current_cases` in the form in which they are stored: ``packed`` in place of ``codes``."""
    keep = [c for c in (KEY, ARRIVAL, *carry) if c in sheet.columns]
    cases = latest_by_case(sheet.select(*keep, pack_codes(layout.features, layout).alias("packed")))
    return cases.withColumn("status", _status("diagnosis", packed_has(NULL_CELL), packed_has(INVALID_CELL)))


def unpacked(cases: DataFrame, layout: SheetLayout) -> DataFrame:
    """Stored cases with their ``codes``."""
    codes = unpack_codes(len(layout.features)).alias("codes")
    return cases.select(*[codes if c == "packed" else c for c in cases.columns])


def current_cases(sheet: DataFrame, layout: SheetLayout,
                  carry: tuple[str, ...] = ("diagnosis",)) -> DataFrame:
    """One row per case: its current version's ``carry`` columns, ``codes`` and ``status``."""
    return unpacked(packed_cases(sheet, layout, carry), layout)


def kept_cases(current: DataFrame) -> DataFrame:
    """The complete cases: labelled, every feature a valid 0/1 flag.

    ``flags`` is the codes array itself (only 0 and 1 remain) and ``n_present``
    the number of features equal to 1.
    """
    return (current.filter(F.col("status") == OK)
                   .withColumn("n_present", count_code(ONE))
                   .withColumnRenamed("codes", "flags")
                   .drop("status"))


def dropped_cases(current: DataFrame) -> DataFrame:
    """Current cases left out of training, with their ``status`` as the reason."""
    return current.filter(F.col("status") != OK).select(KEY, ARRIVAL, "diagnosis", "status")


def left_out_counts(current: DataFrame) -> DataFrame:
    """Number of current cases per reason for leaving them out (and 'ok' for the kept)."""
    return current.groupBy(F.col("status").alias("reason")).agg(F.count(F.lit(1)).alias("n_cases"))


def feature_vector(flags: str = "flags"):
    """The packed flags as array<double>, the feature vector of a case."""
    return F.col(flags).cast("array<double>")
