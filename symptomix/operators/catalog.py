"""Matching raw diagnosis texts to the disease catalog, and the sheet to the symptom catalog.

Texts are normalised (Unicode NFC, white-space runs collapsed, trimmed,
upper-cased) only after grouping sheet rows by their raw text, so the Python
normaliser sees each distinct text once and the sheet itself is never joined
row by row against the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from symptomix.functions.labels import normalized_label
from symptomix.sources.tables import ID_COLUMNS, SheetLayout

KEY = "_label_key"


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """disease_id, disease_name and the normalised name (the catalog is small and fixed)."""
    return catalog.select("disease_id", "disease_name", normalized_label("disease_name").alias(KEY))


def match_texts(texts: DataFrame, catalog: DataFrame, text: str = "raw_diagnosis") -> DataFrame:
    """Attach disease_id and disease_name to distinct texts (null when nothing matches).

    ``texts`` holds one row per distinct text, so the normaliser runs once per text.
    """
    keyed = texts.withColumn(KEY, normalized_label(text))
    return keyed.join(F.broadcast(catalog_keys(catalog)), KEY, "left").drop(KEY)


def text_counts(rows: DataFrame, label: str = "diagnosis") -> DataFrame:
    """Rows per distinct non-null raw text: ``raw_diagnosis, n_rows``."""
    return (rows.filter(F.col(label).isNotNull())
                .groupBy(F.col(label).alias("raw_diagnosis"))
                .agg(F.count(F.lit(1)).alias("n_rows")))


def label_mapping(sheet: DataFrame, catalog: DataFrame, label: str = "diagnosis") -> DataFrame:
    """The mapping table: raw_diagnosis, disease_id, disease_name, is_canonical, n_rows."""
    matched = match_texts(text_counts(sheet, label), catalog)
    canonical = F.coalesce(F.col("raw_diagnosis") == F.col("disease_name"), F.lit(False))
    return matched.select("raw_diagnosis", "disease_id", "disease_name",
                          canonical.alias("is_canonical"), "n_rows")


def sheet_columns(spark: SparkSession, schema) -> DataFrame:
    """The sheet's symptom columns (every column but the identifiers) with their types."""
    rows = [(f.name, f.dataType.simpleString()) for f in schema.fields if f.name not in ID_COLUMNS]
    return spark.createDataFrame(rows, "column_name string, sheet_type string")


def check_columns(sheet_cols: DataFrame, symptom_catalog: DataFrame) -> DataFrame:
    """Each sheet symptom column or catalog column name with its status.

    'missing_in_sheet' (catalog only), 'not_in_catalog' (sheet only), 'wrong_type'
    (in both, not int) or 'ok'.
    """
    cat = symptom_catalog.select("column_name", "symptom_id", F.lit(True).alias("_in_catalog"))
    both = sheet_cols.join(cat, "column_name", "full")
    status = (F.when(F.col("sheet_type").isNull(), F.lit("missing_in_sheet"))
               .when(F.col("_in_catalog").isNull(), F.lit("not_in_catalog"))
               .when(F.col("sheet_type") != "int", F.lit("wrong_type"))
               .otherwise(F.lit("ok")))
    return both.select("column_name", "symptom_id", "sheet_type", status.alias("status"))


def severity_weights(symptom_catalog: DataFrame, layout: SheetLayout, limit: int = 100_000) -> list[int]:
    """Catalog severity per feature in feature order (null or uncatalogued = 0).

    The symptom catalog is a small reference table; it is read to the driver only
    after its size is checked, and becomes a constant vector in the plan.
    """
    if symptom_catalog.count() > limit:
        raise ValueError("symptom catalog too large to use as constant weights")
    severity = {r[0]: r[1] for r in symptom_catalog.select("column_name", "severity").collect()}
    return [int(severity.get(c) or 0) for c in layout.features]
