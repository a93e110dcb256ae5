"""Reading the project's Parquet tables and naming the roles of their columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CASE_SHEET = "case_sheet"
SHEET_LINES = "sheet_lines"
DISEASE_CATALOG = "disease_catalog"
SYMPTOM_CATALOG = "symptom_catalog"

# Columns of a case sheet that describe the case rather than a symptom.
ID_COLUMNS = ("case_id", "diagnosis", "clinic_id", "recorded_at", "received_at")
# The last identifying column; every column after it is a symptom.
LAST_ID_COLUMN = "received_at"
# Exported copies of another symptom column; kept in audits, never a feature.
DUPLICATE_COLUMNS = ("hand_redness_1",)
# Names that must never reach a feature vector.
FORBIDDEN_FEATURES = ("case_id", "diagnosis", "class_id", "clinic_id", "recorded_at",
                      "received_at", "split", "label")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class SheetLayout:
    """Column roles of a case sheet, taken from its schema alone.

    ``symptoms`` are all symptom columns in sheet order (duplicates included),
    ``features`` the model features in sheet order, and ``types`` the Spark
    type name of every symptom column.
    """

    symptoms: tuple[str, ...]
    features: tuple[str, ...]
    types: dict[str, str]

    def is_text(self, name: str) -> bool:
        return self.types[name] == "string"

    def is_integer(self, name: str) -> bool:
        return self.types[name] in ("tinyint", "smallint", "int", "bigint")


def sheet_layout(schema: StructType, duplicates: tuple[str, ...] = DUPLICATE_COLUMNS) -> SheetLayout:
    """Assign column roles: symptoms follow ``received_at``; features drop the duplicates.

    Raises ``ValueError`` when an identifier, label or class id would become a feature.
    """
    names = [f.name for f in schema.fields]
    if LAST_ID_COLUMN not in names:
        raise ValueError(f"case sheet has no {LAST_ID_COLUMN} column")
    start = names.index(LAST_ID_COLUMN) + 1
    symptoms = tuple(names[start:])
    features = tuple(c for c in symptoms if c not in duplicates)
    leaked = sorted(set(features) & set(FORBIDDEN_FEATURES))
    if leaked:
        raise ValueError(f"identifier or label columns among the features: {leaked}")
    types = {f.name: f.dataType.simpleString() for f in schema.fields[start:]}
    return SheetLayout(symptoms=symptoms, features=features, types=types)
