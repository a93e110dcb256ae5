"""Resample a corpus towards a target: importance weights from hashed n-gram features.

A document's features are its runs of consecutive words, each hashed to a bucket by its
CRC-32.  A document weighs more the more its buckets are those of the target texts, and the
draw takes the highest of weight plus Gumbel noise, which is sampling without replacement.

Every text is scanned once.  The scan keeps the running CRC of the normalised text at each
word, and the CRC of any run of words follows from two of these: the CRC up to the run's end,
with the one up to its start shifted over the run's length and cancelled.
"""

from __future__ import annotations

from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from symptomix.functions.frames import write_parquet
from symptomix.operators.ordering import rank_with_totals
from symptomix.session import new_run_dir

# Bytes of words stay (A-Z in lower case); all others separate words.
KEPT = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
SPACE = crc32(b" ")


def shifted(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """Apply a linear map of 32-bit values, given as one table per byte."""
    return tables[0][crcs & 255] ^ tables[1][crcs >> 8 & 255] ^ tables[2][crcs >> 16 & 255] ^ tables[3][crcs >> 24]


def shift_tables() -> list[np.ndarray]:
    """Maps that move a CRC over 1, 2, 4, ... 2**31 further bytes."""
    one = [[crc32(b"\0", value << 8 * byte) ^ crc32(b"\0") for value in range(256)] for byte in range(4)]
    tables = [np.array(one, np.uint32)]
    while len(tables) < 32:
        tables.append(np.stack([shifted(tables[-1], row) for row in tables[-1]]))
    return tables


SHIFTS = shift_tables()


def over_bytes(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC moved over its number of bytes: its share in the CRC of a text that goes on."""
    crcs = crcs.copy()
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        at = np.flatnonzero(lengths >> bit & 1)
        crcs[at] = shifted(SHIFTS[bit], crcs[at])
    return crcs


def feature_crcs(text: str | None, longest: int) -> tuple[int, np.ndarray]:
    """The number of words, and the CRC-32 of every run of up to ``longest`` words joined by spaces."""
    words = (text or "").encode().translate(KEPT).split()
    n = len(words)
    # Running CRCs and offsets after each word of the text " word word ...".
    after = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, n + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, n) + 1)
    starts = np.append(0, ends)[:n] + 1
    before = shifted(SHIFTS[0], after[:n]) ^ np.uint32(SPACE)
    runs = [after[k:] ^ over_bytes(before[:n - k + 1], ends[k - 1:] - starts[:n - k + 1]) for k in range(1, min(longest, n) + 1)]
    return n, np.concatenate(runs) if runs else after[:0]


def bucket_features(docs: DataFrame, longest: int, buckets: int, path: str) -> DataFrame:
    """Scan all texts once and store, beside ``doc_id`` if there is one, n_words and the buckets of all features."""

    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = [feature_crcs(text, longest) for text in texts]
        return pd.DataFrame({"n_words": [n for n, _ in rows], "buckets": [(crcs % buckets).astype(np.int32) for _, crcs in rows]})

    found = F.pandas_udf(scan, "n_words long, buckets array<int>")("text").alias("f")
    ids = [c for c in ("doc_id",) if c in docs.columns]
    return write_parquet(docs.select(*ids, found).select(*ids, "f.*"), path)


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs; at most ``buckets`` rows reach the driver."""
    rows = features.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect()
    counts = np.zeros(buckets)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    size = len(corpus)
    ratio = ((target + 1) * (corpus.sum() + size)) / ((corpus + 1) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, percent: int = 10,
             min_words: int = 20, seed: int = 2024) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score, rank (all long).

    ``rank`` numbers the drawn documents from the highest score on and is null for the others.
    Of the documents with at least ``min_words`` words, ``percent`` % are drawn; equal scores go
    to the smaller doc_id.  ``docs`` needs doc_id and text, ``target`` text; other columns are
    ignored.  A null text has no features and weight 0.  The noise depends on seed and doc_id
    alone; a null doc_id counts as empty text there.  Repeated rows are drawn one by one.
    """
    run_dir = new_run_dir(docs.sparkSession, "target_sampling")
    features = bucket_features(docs, longest, buckets, f"{run_dir}/features")
    wanted = bucket_features(target.select("text"), longest, buckets, f"{run_dir}/target")
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))

    def weigh(column: pd.Series) -> pd.Series:
        return pd.Series([gains[found].sum() // len(found) if len(found) else 0 for found in column], dtype="int64")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = features.select("doc_id", "n_words", F.size("buckets").cast("long").alias("n_features"),
                             F.pandas_udf(weigh, "long")("buckets").alias("weight"))
    scored = write_parquet(scored.withColumn("score", F.col("weight") + noise), f"{run_dir}/scores")

    large = F.coalesce(F.col("n_words") >= min_words, F.lit(False))
    ranked = rank_with_totals(scored.where(large).withColumn("one", F.lit(1)),
                              [F.desc("score"), F.asc("doc_id"), F.asc("n_features")], sums=("one",), rank_type="long")
    drawn = F.when(100 * F.col("rank") <= percent * F.col("total_one"), F.col("rank"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, drawn.alias("rank")).union(scored.where(~large).select(*columns, F.lit(None).cast("long")))
