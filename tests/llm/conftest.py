"""Documents for the corpus operators: odd rows made up for the tests, and samples of real tables."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank int, leaf string, score string"


def made_up_texts() -> list:
    """Invented words with copies, near copies, shared passages, odd white space and empty texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéöß", k=rng.randint(1, 7))) for _ in range(3000)]
    words = lambda n: rng.choices(vocabulary, k=n)
    passage = words(30)
    texts = [" ".join(words(rng.randint(1, 80))) for _ in range(60)]
    texts += [" ".join(words(10) + passage + words(10)) for _ in range(20)]
    base = words(120)
    for _ in range(20):  # near copies of one text
        near = list(base)
        near[rng.randrange(120)] = "changed"
        texts.append(" ".join(near))
    texts += texts[:15] + [t.replace(" ", "\t\n ") for t in texts[10:20]]
    texts += [None, None, "", "", " \n", "one", "one", "ONE two", "one two", "!!! ...", "　", "a\x1cb́ <|endoftext|>x", " ".join(words(40_000)),
              "x" * 50_000, "123 456"]
    return texts


@pytest.fixture(scope="session")
def rows():
    texts = made_up_texts()
    random.Random(6).shuffle(texts)
    return [(i * 7, t, ("en", "de", None)[i % 3], ("src0", "src1", None)[i % 2 + (i % 11 == 0)], i, 1, "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def documents(spark, data_root):
    """The documents of two sample folders: ordinary ones, and ones with odd rows."""
    return {name: spark.read.parquet(f"{data_root}/{name}/documents.parquet") for name in ("sf0.01", "odd")}
