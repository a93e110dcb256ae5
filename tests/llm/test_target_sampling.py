"""Importance resampling against a brute-force version that hashes every run of words itself."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from symptomix.llm.target_sampling import feature_crcs, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(rows, target, longest, buckets, percent, min_words):
    found = {d: features(t, longest) for d, t in rows}
    corpus = Counter(crc32(f) % buckets for _, fs in found.values() for f in fs)
    wanted = Counter(crc32(f) % buckets for t in target for f in features(t, longest)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets)))) for b in range(buckets)]
    out = {}
    for d, (_, fs) in found.items():
        weight = sum(gain[crc32(f) % buckets] for f in fs) // len(fs) if fs else 0
        h = int(sha256(f"2024:{d}".encode()).hexdigest()[:8], 16)
        out[d] = [len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    large = sorted((d for d in found if found[d][0] >= min_words), key=lambda d: (-out[d][2], d))
    for rank, d in enumerate(large[:percent * len(large) // 100], 1):
        out[d][3] = rank
    return {d: tuple(v) for d, v in out.items()}


@pytest.mark.parametrize("longest, percent", [(1, 10), (3, 45)])
def test_equals_brute_force(spark, docs, rows, longest, percent):
    target = ["Éö ab, one two ONE", None, "", rows[3][1] or "x"]
    found = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, buckets=997, percent=percent, min_words=9)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"] and {t for _, t in found.dtypes} == {"bigint"}
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected([r[:2] for r in rows], target, longest, 997, percent, 9)


def test_crcs_of_runs():
    text = "One-two, ÉTÉ\n3  " + "x" * 70_000 + " end"
    words, found = feature_crcs(text, 4)
    assert (words, [crc32(f) for f in features(text, 4)[1]]) == (6, found.tolist())
    assert feature_crcs(None, 2)[0] == 0 and not len(feature_crcs("--", 2)[1])


def test_repeated_rows_and_empty_tables(docs, no_docs):
    assert resample(no_docs, docs).count() == 0
    assert resample(docs, no_docs).where("rank is not null").count() > 0
    twice = resample(docs.union(docs), docs)
    assert twice.count() == 2 * docs.count()
    ranks = sorted(r["rank"] for r in twice.where("rank is not null").collect())
    assert ranks == list(range(1, len(ranks) + 1))
