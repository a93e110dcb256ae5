"""Winnowing: what it chooses, and what it guarantees about common passages."""

import random

import numpy as np
from pyspark.sql import functions as F

from symptomix.llm.fingerprints import as_text, gram_hashes, likeness, winnow, with_fingerprints


def plain(text, gram, window):
    """Each window's smallest hash, the rightmost of equal ones."""
    chars = np.array([ord(c) for c in text], np.uint64)
    gram = min(gram, len(text))
    hashes = [int(gram_hashes(chars[i:i + gram], gram)[0]) for i in range(len(text) - gram + 1)]
    window = min(window, len(hashes))
    return sorted({min((hashes[j], -j) for j in range(i, i + window)) for i in range(len(hashes) - window + 1)}, key=lambda x: -x[1])


def test_chooses_the_rightmost_smallest_hash():
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab é𝄞", k=n)) for n in (1, 2, 5, 6, 7, 40, 300)] + ["a" * 50, "abab" * 20]
    for text in texts:
        for gram, window in ((1, 1), (5, 4), (6, 9)):
            hashes, positions = winnow(text, gram, window)
            assert list(zip(hashes.tolist(), (-positions.astype(np.int64)).tolist())) == plain(text, gram, window)
    assert not len(winnow("")[0]) and not len(winnow(None)[0])


def test_long_enough_common_passages_share_a_hash():
    rng = random.Random(2)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    for _ in range(300):
        passage = letters(8 + 13 - 1)
        a, b = (letters(rng.randrange(60)) + passage + letters(rng.randrange(60)) for _ in range(2))
        (hashes, at), (others, _) = winnow(a, 8, 13), winnow(b, 8, 13)
        common = set(hashes.tolist()) & set(others.tolist())
        assert common and all(a[p:p + 8] in b for h, p in zip(hashes.tolist(), at.tolist()) if h in common)


def test_likeness(docs, no_docs):
    texts = docs.select("text", F.col("text").alias("own"), F.concat("text", F.lit(" and more")).alias("longer"))
    chosen = with_fingerprints(texts, ["own", "longer"])
    rows = chosen.select("text", likeness("own", "own").alias("same"), likeness("own", "longer").alias("near"), as_text("own").alias("t")).collect()
    assert all(r["same"] == 1.0 and 0 <= r["near"] <= 1 for r in rows)
    assert all(r["near"] > 0.5 for r in rows if len(r["text"] or "") > 300 and len(set(r["text"])) > 1)
    assert len({(r["text"] or "", r["t"]) for r in rows}) == len({r["text"] or "" for r in rows})
    assert all((r["t"] == "") == (not r["text"]) for r in rows)
    assert with_fingerprints(no_docs, ["text"]).select(as_text("text")).count() == 0
