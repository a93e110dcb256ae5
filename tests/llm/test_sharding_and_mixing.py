"""Laws of sharding and of mixing to target weights."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from symptomix.llm.mixing import mix, node_budgets, whole_budget
from symptomix.llm.sharding import assign_shards


def test_shards_are_even_and_slots_gapless(docs, rows):
    found = assign_shards(docs, 7).collect()
    text = {r[0]: (r[1] or "").encode() for r in rows}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in found} == {d: (len(t) + 16, zlib.crc32(t)) for d, t in text.items()}
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert len(slots) == 7 and len(found) == len(rows)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_few_rows_move_when_shards_grow(spark):
    many = spark.range(20_000).selectExpr("id as doc_id", "'x' as text")
    shards = [{r["doc_id"]: r["shard"] for r in assign_shards(many, n, slack=0.25).collect()} for n in (10, 11)]
    assert max(Counter(shards[0].values()).values()) <= 2501
    assert sum(shards[0][d] != shards[1][d] for d in shards[0]) < 20_000 * 0.3


def test_sharding_odd_tables(spark, docs, no_docs):
    assert assign_shards(no_docs).count() == 0
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert assign_shards(nameless.union(nameless), 3).count() == 2 * docs.count()


def filled(children, budget):
    """Share a budget by weight; what some can't use goes to the others."""
    found, left = {}, dict(children)
    while left:
        level = budget / sum(w for _, w in left.values())
        full = {k: most for k, (most, w) in left.items() if most <= level * w + 1e-9}
        if not full:
            return found | {k: level * w for k, (_, w) in left.items()}
        for k, most in full.items():
            found[k] = most
            budget -= most
            del left[k]
    return found


def test_shortages_go_to_siblings_first(spark):
    sizes = {("web", "en"): 1000, ("web", "de"): 10, ("books", "en"): 50, ("books", "de"): 30, ("code", None): 500}
    weights = {("web",): 1, ("books",): 2, ("web", "en"): 1, ("web", "de"): 3}
    table = spark.createDataFrame([(*k, v) for k, v in sizes.items()], "domain string, lang string, tokens long")
    found = {r["leaf"]: r["budget"] for r in node_budgets(table, ["domain", "lang"], weights, 600, 2).collect()}
    domains = defaultdict(int)
    for (d, _), n in sizes.items():
        domains[d] += 2 * n
    top = filled({d: (n, weights.get((d,), 1)) for d, n in domains.items()}, 600)
    for (d, lang), n in sizes.items():
        expected = filled({k: (2 * m, weights.get(k, 1)) for k, m in sizes.items() if k[0] == d}, top[d])[d, lang]
        leaf = f'{{"domain":"{d}"' + (f',"lang":"{lang}"}}' if lang else "}")
        assert found[leaf] == pytest.approx(expected)


def test_mix_takes_whole_epochs_and_a_prefix(docs):
    rows = docs.withColumn("n_tokens", docs.n_chars % 50)
    total = sum(r["n_tokens"] for r in rows.collect())
    for share, epochs in ((0.5, 1), (1.5, 2), (9, 3)):
        found = mix(rows, ["source", "lang"], {("src0",): 2.0}, share * total, epochs=epochs).collect()
        assert len(found) == docs.count()
        taken = sum(r["copies"] * r["n_tokens"] for r in found)
        assert taken <= min(share, epochs) * total + 1
        assert taken >= min(share, epochs) * total - 50 * 9  # each leaf stops before the document that would go over
        for leaf in {(r["source"], r["lang"]) for r in found}:
            copies = {r["copies"] for r in found if (r["source"], r["lang"]) == leaf and r["n_tokens"]}
            assert max(copies) - min(copies) <= 1


@pytest.mark.parametrize("crawl", [100, 3000, 90_000])
def test_whole_mix_leaves_nothing_out(spark, crawl):
    docs = spark.range(crawl + 3000).selectExpr("id as doc_id", f"if(id < {crawl}, 'crawl', 'curated') as domain", "if(id % 50 = 0, 'de', 'en') as lang", "7L as n_tokens")
    sizes, weights = {"crawl": 7 * crawl, "curated": 21_000}, {"crawl": 0.3, "curated": 0.7}
    found = mix(docs, ["domain", "lang"], {(k,): w for k, w in weights.items()}, whole_budget(sizes, weights), by_size=True)
    copies = {r["domain"]: (r["low"], r["n"]) for r in found.groupBy("domain").agg(F.min("copies").alias("low"), F.sum("copies").alias("n")).collect()}
    assert min(low for low, _ in copies.values()) >= 1
    expected = {100: (200, 3000), 3000: (3000, 6000), 90_000: (90_000, 6000)}[crawl]  # at most two epochs
    assert (copies["crawl"][1], copies["curated"][1]) == pytest.approx(expected, abs=2)


def test_mix_of_nothing(no_docs, docs):
    assert mix(no_docs.withColumn("n_tokens", no_docs.n_chars), ["lang"], {}, 100).count() == 0
    assert mix(docs.withColumn("n_tokens", docs.n_chars), ["lang"], {}, 0).where("copies > 0").count() == 0
