"""Language identification: held-out accuracy and texts that have no language."""

from pyspark.sql import functions as F

from symptomix.llm.language_id import UNKNOWN, fit, language_of
from symptomix.llm.queries import predicted_languages


def test_held_out_accuracy(spark, data_root, documents):
    found = predicted_languages(spark, f"{data_root}/sf0.01").join(documents["sf0.01"].select("doc_id", "lang", "text"), "doc_id")
    rows = found.where("held_out and lang is not null and text rlike '[a-z]{20}|([a-z]+ ){5}'").collect()
    assert len(rows) > 100
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in found.collect())


def test_texts_without_letters(spark, docs):
    rows = docs.select("text", language_of(spark, fit(docs), F.col("text")).alias("found")).collect()
    for r in rows:
        assert (r["found"]["lang"] == UNKNOWN) == (not any(c.isalpha() for c in r["text"] or ""))


def test_nothing_learned(spark, docs, no_docs):
    assert {r[0] for r in docs.select(language_of(spark, fit(no_docs), F.col("text"))["lang"]).collect()} == {UNKNOWN}


def test_bounded_sample_is_enough(spark, documents):
    docs = documents["sf0.01"]
    small = docs.select("doc_id", language_of(spark, fit(docs, docs_per_language=40), F.col("text"))["lang"].alias("small"))
    same = small.join(docs.select("doc_id", language_of(spark, fit(docs), F.col("text"))["lang"].alias("whole")), "doc_id")
    assert same.where("small = whole").count() >= 0.98 * same.count()
