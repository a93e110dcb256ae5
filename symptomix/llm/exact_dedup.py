"""Exact deduplication of texts that differ only in white space.

Copies are combined in three steps, and each compares whole contents, not only digests:
inside every map task, then per content and salt (the salt spreads the tasks that met a
very common text over several reducers), then once more over the salts.  A text that
makes up a third of the corpus therefore reaches any reducer as a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SALTS = 16


def without_white_space(text: Column) -> Column:
    """The text as it is compared; a null text counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def winners(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per distinct content: text_sha256, keep_id and group_size.

    The row that stays has the most code points in its original text, then the smallest
    doc_id.  ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    """
    content = without_white_space(F.col("text"))
    # Longest first, then smallest id, as one number: it fits the fixed-width buffer of a
    # hash aggregation, which a struct would not.
    rank = (F.length(F.coalesce("text", F.lit(""))).cast("decimal(10,0)") * F.lit("20000000000000000000").cast("decimal(20,0)")
            - F.coalesce("doc_id", F.lit(2**63 - 1)).cast("decimal(19,0)"))
    rows = docs.select("doc_id", content.alias("content"), rank.alias("rank"),
                       (F.spark_partition_id() % salts).alias("salt"))
    rows = rows.withColumn("text_sha256", F.sha2("content", 256))
    salted = rows.groupBy("text_sha256", "content", "salt").agg(
        F.max_by("doc_id", "rank").alias("keep_id"), F.max("rank").alias("rank"), F.count("*").alias("n"))
    return salted.groupBy("text_sha256", "content").agg(
        F.max_by("keep_id", "rank").alias("keep_id"), F.sum("n").alias("group_size")).drop("content")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Rows that repeat both id and text share their flags.  A group whose ids are all null
    keeps a null id, and its rows are not marked as kept.  An empty table gives no rows.
    """
    rows = docs.select("doc_id", F.sha2(without_white_space(F.col("text")), 256).alias("text_sha256"))
    return rows.join(winners(docs), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, one row each, with all their columns.  Rows without a doc_id go."""
    kept = winners(docs).select(F.col("keep_id").alias("doc_id"))
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
