"""Language identification with multinomial naive Bayes over hashed character trigrams.

Counting trigrams is a Spark aggregation; the model that comes out of it is a small matrix
(languages x 65,536 buckets) of log probabilities, which is broadcast.  A text is scored
by summing the rows of its trigrams in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16
PIECE = 1 << 14  # characters hashed at once, so that a very long text needs little memory
UNKNOWN = "und"


def trigram_buckets(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of all trigrams of the lower-cased text, which is padded by spaces."""
    text = f" {text.lower()} "
    for at in range(0, max(1, len(text) - 2), PIECE):
        c = np.frombuffer(text[at:at + PIECE + 2].encode("utf-32-le", "replace"), np.uint32)
        h = (c[:-2] * np.uint32(0x9E3779B1) + c[1:-1]) * np.uint32(0x85EBCA6B) + c[2:]
        yield (h * np.uint32(0xC2B2AE35)) >> np.uint32(16)


@dataclass
class LanguageModel:
    """``languages`` in order, and per bucket and language a log probability."""

    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray


def fit(labelled: DataFrame, docs_per_language: int = 10_000, seed: int = 1) -> LanguageModel:
    """Learn from columns ``text`` and ``lang`` (the labels, a small closed set).

    At most about ``docs_per_language`` documents of each language are counted, chosen by a
    hash of their text; the priors come from all rows.  Rows without text or label teach
    nothing.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.empty(0), np.empty((BUCKETS, 0)))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, int(1e6 * min(1.0, docs_per_language / sizes[k])))])
    sample = rows.where(F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000)) < share[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for buckets in trigram_buckets(text):
                    total += np.bincount(buckets, minlength=BUCKETS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})

    counts = sample.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    matrix = np.ones((BUCKETS, len(languages)))  # add-one smoothing
    matrix[counts["bucket"], pd.Categorical(counts["lang"], categories=languages).codes] += counts["n"]
    prior = np.array([sizes[k] for k in languages], float)
    return LanguageModel(languages, np.log(prior / prior.sum()), np.log(matrix / matrix.sum(axis=0)))


def language_of(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct column (lang, score): the likeliest language and its posterior probability.

    A null text, one without any letter, and every text under a model that has learned
    nothing get the language ``und`` and the score 0.
    """
    shared = spark.sparkContext.broadcast((model.languages, model.log_prior, model.log_prob))

    def classify(texts: pd.Series) -> pd.DataFrame:
        languages, prior, log_prob = shared.value
        found = []
        for t in texts:
            if not languages or not t or not any(map(str.isalpha, t)):
                found.append((UNKNOWN, 0.0))
                continue
            scores = prior + sum(log_prob.take(b, axis=0).sum(axis=0) for b in trigram_buckets(t))
            best = int(scores.argmax())
            found.append((languages[best], float(1 / np.exp(scores - scores[best]).sum())))
        return pd.DataFrame(found, columns=["lang", "score"])

    # Called non-deterministic so that Spark never repeats it: a filter on the language would else score each text twice.
    return F.pandas_udf(classify, "lang string, score double").asNondeterministic()(text)
