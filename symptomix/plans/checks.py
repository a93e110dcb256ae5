"""Jobs that check deliveries and labels and route rows onward or to quarantine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from symptomix.functions.cells import INVALID_CELL, NULL_CELL, codes_array, has_code
from symptomix.functions.frames import write_parquet
from symptomix.functions.sql import ident
from symptomix.operators import audits, catalog
from symptomix.sources.tables import SheetLayout, sheet_layout


@dataclass(frozen=True)
class Routed:
    checks: DataFrame      # one row per distinct delivery with its label status and cell counts
    valid: DataFrame       # sheet rows fit for training (one per delivery), all columns
    quarantine: DataFrame  # other deliveries with their reasons


def flawless_deliveries(sheet: DataFrame, layout: SheetLayout, keys: list[str]) -> DataFrame:
    """One whole row per delivery without null or invalid cells.

    An integer cell of such a row is 0 or 1, so its code stands for it: the hundreds of
    symptom columns move between tasks as one small array.
    """
    packed = [c for c in layout.symptoms if layout.is_integer(c)]
    others = [c for c in sheet.columns if c not in keys and c not in packed]
    cells = sheet.select(*keys, *others, codes_array(packed, layout).alias("codes"),
                         codes_array([c for c in layout.symptoms if c not in packed], layout).alias("other_codes"))
    for code in (NULL_CELL, INVALID_CELL):
        cells = cells.where(~has_code(code) & ~has_code(code, "other_codes"))
    one = cells.groupBy(*keys).agg(F.any_value(F.struct(*others, "codes")).alias("row"))
    unpacked = {c: f"cast(row.codes[{j}] as {layout.types[c]}) as {ident(c)}" for j, c in enumerate(packed)}
    return one.selectExpr(*[unpacked.get(c, ident(c) if c in keys else f"row.{ident(c)}") for c in sheet.columns])


def validate_and_route(sheet: DataFrame, disease_catalog: DataFrame, output_dir: str) -> Routed:
    """Check every delivery, write valid rows onward and quarantine the rest with reasons.

    Reasons are 'missing_label', 'unknown_label', 'null_cells' and 'invalid_cells'
    (all that apply, in that order).
    """
    layout = sheet_layout(sheet.schema)
    checks = write_parquet(audits.validate_rows(sheet, layout, disease_catalog).drop("diagnosis"),
                           f"{output_dir}/checks")
    reasons = F.filter(F.array(
        F.when(F.col("label_status") == "missing", F.lit("missing_label")),
        F.when(F.col("label_status") == "unknown", F.lit("unknown_label")),
        F.when(F.col("n_null_cells") > 0, F.lit("null_cells")),
        F.when(F.col("n_invalid_cells") > 0, F.lit("invalid_cells"))), lambda x: x.isNotNull())
    keys = ["case_id", "received_at"]
    valid = flawless_deliveries(sheet, layout, keys).join(checks.filter("is_valid").select(*keys), keys, "left_semi")
    valid = write_parquet(valid, f"{output_dir}/valid")
    quarantine = write_parquet(checks.filter(~F.col("is_valid")).withColumn("reasons", reasons),
                               f"{output_dir}/quarantine")
    return Routed(checks, valid, quarantine)


def write_label_mapping(sheet: DataFrame, disease_catalog: DataFrame, output_dir: str) -> DataFrame:
    """Write the raw-text to catalog mapping, and the texts that match nothing, separately."""
    mapping = write_parquet(catalog.label_mapping(sheet, disease_catalog), f"{output_dir}/mapping")
    write_parquet(mapping.filter(F.col("disease_id").isNull()), f"{output_dir}/unmatched")
    return mapping


class MissingSymptomColumns(ValueError):
    """A catalog symptom has no column in the case sheet."""


def check_against_catalog(sheet: DataFrame, symptom_catalog: DataFrame, output_dir: str | None = None,
                          fail_on_missing: bool = True) -> DataFrame:
    """Compare the sheet's symptom columns with the catalog; fail when a catalog symptom is missing."""
    report = catalog.check_columns(catalog.sheet_columns(sheet.sparkSession, sheet.schema), symptom_catalog)
    if output_dir:
        report = write_parquet(report, f"{output_dir}/column_check")
    if fail_on_missing:
        missing = [r[0] for r in report.filter(F.col("status") == "missing_in_sheet")
                                     .select("column_name").collect()]
        if missing:
            raise MissingSymptomColumns(f"catalog symptoms missing from the sheet: {missing}")
    return report
