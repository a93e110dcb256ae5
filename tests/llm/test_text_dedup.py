"""Exact, near and passage deduplication against brute force."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from symptomix.llm.exact_dedup import drop_exact_copies, duplicate_groups
from symptomix.llm.near_dedup import drop_near_copies, near_duplicates
from symptomix.llm.substring_dedup import remove_repeated_passages


def texts_of(df):
    return sorted((r["doc_id"], r["text"] or "") for r in df.select("doc_id", "text").collect())


@pytest.fixture(params=["made up", "sf0.01", "odd"])
def any_docs(request, docs, documents):
    return docs if request.param == "made up" else documents[request.param]


def test_exact_groups(any_docs):
    groups = defaultdict(list)
    for doc_id, text in texts_of(any_docs):
        groups[text.translate(dict.fromkeys(map(ord, " \t\n\x0b\x0c\r")))].append((-len(text), doc_id))
    expected = {d: (min(g)[1], len(g), d == min(g)[1], sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, d in g}
    found = {r[0]: tuple(r[1:]) for r in duplicate_groups(any_docs).collect()}
    assert found == expected
    kept = drop_exact_copies(any_docs)
    assert kept.columns == any_docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(k for k, v in expected.items() if v[2])


def shingles(text):
    words = text.encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("percent", [80, 85])
def test_near_components(any_docs, percent):
    sets = {d: shingles(t) for d, t in texts_of(any_docs)}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    where = defaultdict(list)
    for d, s in sets.items():
        shared = defaultdict(int)
        for x in s:
            for other in where[x]:
                shared[other] += 1
            where[x].append(d)
        for other, n in shared.items():
            if 100 * n >= percent * (len(s) + len(sets[other]) - n):
                a, b = sorted((find(d), find(other)))
                root[b] = a
    expected = {d: (len(s), find(d), find(d) == d) for d, s in sets.items()}
    found = near_duplicates(any_docs, percent).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected
    assert len(found) == any_docs.count()


def test_repeated_passages(any_docs):
    first = {}
    documents = [(d, t.encode().split()) for d, t in texts_of(any_docs)]
    for d, words in documents:
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i:i + 13]), d)
    expected = {}
    for d, words in documents:
        gone = {k for i in range(len(words) - 12) if first[tuple(words[i:i + 13])] < d for k in range(i, i + 13)}
        expected[d] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    for block_bytes in (20_000, 1 << 30):
        found = remove_repeated_passages(any_docs, block_bytes=block_bytes).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in found} == expected
        assert all(sum(s["words"] for s in r["spans"]) == r["n_removed"] for r in found)


def test_repeated_rows(docs):
    twice = docs.union(docs)
    assert drop_exact_copies(twice).count() == drop_exact_copies(docs).count()
    assert sorted(near_duplicates(twice).distinct().collect()) == sorted(near_duplicates(docs).collect())
    once = {r["doc_id"]: r["n_removed"] for r in remove_repeated_passages(docs).collect()}
    assert {r["doc_id"]: r["n_removed"] for r in remove_repeated_passages(twice).collect()} == once


def test_near_copies_leave_one(docs):
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert kept.where("text like '%changed%'").count() == 1


def test_empty_tables(no_docs):
    for f in (duplicate_groups, near_duplicates, remove_repeated_passages, drop_exact_copies, drop_near_copies):
        assert f(no_docs).count() == 0


def test_edited_copies_meet_through_their_original(spark):
    """Made-up family: each copy is like the original, no copy is like another."""
    rng = random.Random(3)
    original = [f"word{i}" for i in range(400)]
    rows = []
    for doc_id in range(300):
        words = list(original)
        if doc_id != 150:
            for at in rng.sample(range(5, 395), 5):
                words[at] = f"edit{rng.randrange(10**9)}"
        rows.append((doc_id, " ".join(words)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 85)
    assert {r["component_id"] for r in found.collect()} == {0}


def test_pairs_among_documents_of_one_template(spark):
    """Made-up forms, filled in differently: only 200 and 201 are alike, and they meet in crowded buckets only."""
    rng = random.Random(0)
    slots = range(5, 395, 6)
    rows = []
    for doc_id in range(400):
        words = [f"word{i}" for i in range(400)]
        for at in {200: slots[:3], 201: slots[3:6]}.get(doc_id) or rng.sample(slots[6:], 7):
            words[at] = f"entry{rng.randrange(10**9)}"
        rows.append((doc_id, " ".join(words)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 85)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {d: 200 if d == 201 else d for d in range(400)}
