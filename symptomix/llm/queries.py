"""The operators applied to whole tables of a folder; each query takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from symptomix.functions.frames import write_parquet
from symptomix.llm.bpe import Tokenizer
from symptomix.llm.exact_dedup import duplicate_groups
from symptomix.llm.language_id import fit, language_of
from symptomix.llm.mixing import mix, whole_budget
from symptomix.llm.near_dedup import near_duplicates
from symptomix.llm.sharding import assign_shards
from symptomix.llm.substring_dedup import remove_repeated_passages
from symptomix.llm.target_sampling import resample
from symptomix.llm.vector_search import top_matches
from symptomix.llm.warc import read_archives, write_archives
from symptomix.session import new_run_dir

SHARDS = 40
HELD_OUT = 2  # of the four parts that documents fall into by a checksum of their id
# The largest source is a crawl, the others are curated; curated text is preferred.
LEVELS = ["domain", "lang", "source"]
WEIGHTS = {("crawl",): 0.3, ("curated",): 0.7}
CRAWL = "src0"
MIX_TOKENS = 0.8  # of all tokens of the corpus


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal documents to 40 shards whose row counts differ by one at most."""
    return assign_shards(table(spark, tables_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove runs of 13 words or more that an earlier document holds; return what is left as a digest."""
    return remove_repeated_passages(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share at least 85 % of their joint five-word shingles."""
    return near_duplicates(table(spark, tables_dir, "documents"), percent=85)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def token_counts(docs: DataFrame) -> DataFrame:
    """Columns doc_id, lang, source, n_tokens, domain.

    Words are counted once, and the counts are written to the shared folder, since every
    level of the tree needs them.
    """
    counts = write_parquet(docs.select("doc_id", "lang", "source", word_count(F.col("text")).alias("n_tokens")),
                           new_run_dir(docs.sparkSession, "token_counts"))
    return counts.withColumn("domain", F.when(F.col("source") == CRAWL, "crawl").otherwise("curated"))


def with_whole_mix(docs: DataFrame) -> DataFrame:
    """How often each document occurs in a training mix that prefers curated sources to the crawl.

    No document is left out: curated ones are repeated until they have their weight.  Inside
    a domain, languages and sources keep their own proportions.  Columns: those of
    ``token_counts`` and copies.
    """
    counts = token_counts(docs)
    sizes = {r["domain"]: r["n"] for r in counts.groupBy("domain").agg(F.sum("n_tokens").alias("n")).collect()}
    return mix(counts, LEVELS, WEIGHTS, budget=whole_budget(sizes, {k[0]: w for k, w in WEIGHTS.items()}), by_size=True)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document occurs in a mix of 80 % of the corpus's size, 70 % of it curated."""
    counts = token_counts(table(spark, tables_dir, "documents"))
    total = counts.agg(F.sum("n_tokens")).first()[0] or 0
    return mix(counts, LEVELS, WEIGHTS, budget=MIX_TOKENS * total)


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three of four parts of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == HELD_OUT, F.lit(False))
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = fit(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", language_of(spark, model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to token ids and decode it again; return both as digests."""
    return Tokenizer(spark).encode(table(spark, tables_dir, "documents"), ["doc_id"], decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest of all vectors for every fiftieth one."""
    vectors = table(spark, tables_dir, "embeddings")
    return top_matches(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space, and which one stays."""
    return duplicate_groups(table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives without repeated payloads, and list what the archives hold."""
    folder = new_run_dir(spark, "archives")
    write_archives(table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those most like the benchmark's texts first."""
    return resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
