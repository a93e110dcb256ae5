"""Encoding and decoding against the tokenizers library."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

from symptomix.llm.bpe import Encoder, Tokenizer


@pytest.fixture(scope="module")
def library():
    return Library.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("name", ["made up", "sf0.01", "odd"])
def test_same_ids_and_text_as_library(spark, docs, documents, library, name):
    docs = docs if name == "made up" else documents[name]
    tokenizer = Tokenizer(spark)
    rows = tokenizer.encode(docs, ["text"], decoded=True).withColumn("again", tokenizer.decode(F.col("ids"))).collect()
    assert len(rows) == docs.count()
    for r in rows:
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)
        assert r["again"] == r["decoded"]


def test_random_characters(library):
    import json
    encoder = Encoder(json.loads(library.to_str()))
    rng = random.Random(3)
    alphabet = "aabbcdeehilmnorstuxyz  '''.,!-01é́ßΣσİŁ中文字日本🎉‍\x1c\x85\xa0\n<|endoftext|>"
    for _ in range(20_000):
        text = "".join(rng.choices(alphabet, k=rng.randint(1, 25)))
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
