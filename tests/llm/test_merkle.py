"""Merkle manifests against trees folded in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from symptomix.llm.merkle import folded, manifest, row_digest, siblings_digest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def value(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def fold(nodes):
    """The root of a list of nodes, and the siblings of each."""
    proofs, members = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for own in run:
                for leaf in members[own]:
                    proofs[leaf] += "".join(nodes[i] for i in run if i != own)
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def expected(rows):
    """By doc_id: leaf, subroot, root and digest of the proof, given rows (doc_id, text, lang, source, n_chars)."""
    by_lang = {}
    for doc_id, text, lang, source, n_chars in sorted(rows, key=lambda r: r[0]):
        by_lang.setdefault(lang, []).append((doc_id, digest(*map(value, (doc_id, source, lang, n_chars, text)))))
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: fold([leaf for _, leaf in by_lang[lang]]) for lang in langs}
    root, above = fold([trees[lang][0] for lang in langs])
    return {doc_id: (leaf, trees[lang][0], root, digest(proof + above[i]))
            for i, lang in enumerate(langs) for (doc_id, leaf), proof in zip(by_lang[lang], trees[lang][1])}


def result(docs):
    return {r[0]: tuple(r[1:]) for r in manifest(docs, COLUMNS, "lang", "doc_id").select("doc_id", "leaf", "subroot", "root", siblings_digest()).collect()}


@pytest.mark.parametrize("langs", [("en", "de", None, ""), ("one",), tuple(f"l{i}" for i in range(11))])
def test_equals_plain_trees(spark, rows, langs):
    # The last two rows are alone in their languages.
    texts = [(r[0], r[1], langs[i * i % len(langs)], r[3], r[4]) for i, r in enumerate(rows)] + [(-1, None, "ß", None, None), (10**12, "x", "zz", "s", 1)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string, n_chars long").repartition(7)
    assert result(docs) == expected(texts)


def test_a_single_row_is_its_own_root(spark, rows):
    docs = spark.createDataFrame([rows[0][:5]], "doc_id long, text string, lang string, source string, n_chars long")
    assert result(docs) == expected([rows[0][:5]])


def test_only_the_covered_values_lead_to_the_root(docs):
    changed = F.when(F.col("doc_id") % 2 == 0, row_digest(*COLUMNS[:4], F.concat("text", F.lit("."))))
    found = manifest(docs, COLUMNS, "lang", "doc_id", changed=changed, missing=F.col("text").isNull())
    rows = found.select("doc_id", "missing", (folded("leaf") == F.col("root")).alias("whole"),
                        (folded(F.coalesce("changed", "leaf")) == F.col("root")).alias("same")).collect()
    assert len(rows) == docs.count()
    assert all(r["whole"] and r["same"] == (r["doc_id"] % 2 == 1 or r["missing"]) for r in rows)


def test_repeated_rows_and_empty_tables(docs, no_docs):
    assert manifest(no_docs, COLUMNS, "lang", "doc_id").count() == 0
    twice = manifest(docs.union(docs), COLUMNS, "lang", "doc_id")
    assert twice.where(folded("leaf") == F.col("root")).count() == 2 * docs.count()
    assert twice.select("root").distinct().count() == 1
