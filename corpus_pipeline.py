"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from symptomix.functions.frames import write_parquet
from symptomix.llm.bpe import Tokenizer
from symptomix.llm.exact_dedup import drop_exact_copies
from symptomix.llm.language_id import UNKNOWN, fit, language_of
from symptomix.llm.near_dedup import drop_near_copies
from symptomix.llm.queries import with_whole_mix
from symptomix.session import new_run_dir

TEXTS_PER_BATCH = 1_000


def hand_over_few_texts(spark: SparkSession) -> None:
    """Give Python workers 1,000 texts at a time, or fewer if the session says so: documents can be long."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(setting))
    spark.conf.set(setting, min(now, TEXTS_PER_BATCH) if now > 0 else TEXTS_PER_BATCH)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be told; the others get the predicted one."""
    hand_over_few_texts(spark)
    found = docs.withColumn("lang", language_of(spark, fit(docs), F.col("text"))["lang"])
    return found.where(F.col("lang") != UNKNOWN).select(*docs.columns)


def exact_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that differs in white space only."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    hand_over_few_texts(spark)
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that curated sources get their weight; none is left out."""
    mixed = with_whole_mix(docs).where("copies > 0").select(F.col("doc_id").alias("id"), F.sequence(F.lit(1), F.col("copies")).alias("turns"))
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("doc")).join(mixed, F.col("doc_id") == F.col("id"))
    return rows.select("doc", F.explode("turns")).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, ready for training."""
    hand_over_few_texts(spark)
    return Tokenizer(spark).encode(docs, ["doc_id", "lang", "source"]).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language", keep_known_languages),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    run_dir = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, tables_dir), f"{run_dir}/{name}")
    return docs
