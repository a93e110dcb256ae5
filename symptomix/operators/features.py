"""Feature roles, feature vectors and the train/test split of cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from symptomix.functions.split import split_side
from symptomix.operators.cleaning import feature_vector
from symptomix.sources.tables import SheetLayout


def feature_table(spark: SparkSession, layout: SheetLayout) -> DataFrame:
    """One row per feature: 1-based ``position``, ``column_name`` and its sheet ``source_type``.

    Built from the schema, so it costs no scan.
    """
    rows = [(i + 1, name, layout.types[name]) for i, name in enumerate(layout.features)]
    return spark.createDataFrame(rows, "position int, column_name string, source_type string")


def assemble(kept: DataFrame) -> DataFrame:
    """Each complete case's flags as ``features`` array<double>, in feature order."""
    return kept.select("case_id", feature_vector().alias("features"), "n_present")


def with_split(df: DataFrame, seed: int | str = 1234, train_percent: int = 80,
               key: str = "case_id") -> DataFrame:
    """Add ``split`` ('train'/'test') from the hash of the key, independent of partitioning."""
    return df.withColumn("split", split_side(key, seed, train_percent))
